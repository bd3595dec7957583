"""Approximate aggregations over the full archive, using fixed-size sketches to avoid shuffling its rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecast.operators.series import not_null
from casecast.schemas import SERIES_KEYS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def yearly_quantiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Compute the non-null count and one column per named quantile for each year, within ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        F.col(value_col).cast("double"), list(quantiles.values()), int(4 / rank_error)
    )
    return (
        df.filter(not_null("yr", value_col))
        .groupBy("yr")
        .agg(F.count("*").alias("n_rows"), estimates.alias("estimates"))
        .select(
            "yr",
            "n_rows",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )


def count_active_series(observations: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct counts of reporting series.

    A single scan builds one HyperLogLog sketch per day; weekly and cumulative counts come from their unions.
    """
    daily_sketches = (
        observations.filter(not_null(*SERIES_KEYS, "reported_at"))
        .groupBy(F.col("reported_at").cast("date").alias("report_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*SERIES_KEYS), REGISTER_BITS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy(F.unix_date("report_day"))
    sketches = {
        "day_series": F.col("sketch"),
        "week_series": F.hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0)),
        "total_series": F.hll_union_agg("sketch").over(
            date_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
    }
    estimates = (
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return daily_sketches.select("report_day", "n_rows", *estimates)


def find_heavy_hitters(observations: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the series that account for at least ``min_share`` of all reports.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A second pass
    counts each candidate and groups all other series together, so the global window only sees a few rows.
    """
    reports = observations.filter(not_null(*SERIES_KEYS)).select(
        *SERIES_KEYS, F.xxhash64(*SERIES_KEYS).alias("fingerprint")
    )
    frequent_items = reports.stat.freqItems(["fingerprint"], min_share / 2)
    candidates = frequent_items.select(
        F.explode("fingerprint_freqItems").alias("fingerprint"),
        F.lit(True).alias("named"),
    )
    return (
        reports.join(F.broadcast(candidates), "fingerprint", "left")
        .groupBy(
            *(F.when(F.col("named"), F.col(key)).alias(key) for key in SERIES_KEYS)
        )
        .agg(F.count("*").alias("est_rows"))
        .withColumn("n_total", F.sum("est_rows").over(Window.partitionBy()))
        .filter(
            not_null(*SERIES_KEYS) & (F.col("est_rows") >= min_share * F.col("n_total"))
        )
    )
