"""Build the dataset for each dashboard panel. All inputs come from ``cleaning``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.functions.numbers import percent_change, percent_text, thousands_text
from casecast.operators.cleaning import filter_mappable_rows, with_clean_code
from casecast.operators.ordering import top_n_rows, overall_quantile

TOP_PLACES = 20
DEFAULT_PLACES = 3
HISTOGRAM_BINS = 20
SCALE_QUANTILE = 0.95


def forecast_rank_order() -> list[Column]:
    """Return the sort order for all forecast rankings. Entity and raw code form a unique key, so there are no ties."""
    return [F.desc("predicted_cases"), F.asc("entity"), F.asc("code")]


def leader(value_col: str) -> Column:
    """Build an aggregate for the entity with the highest value, breaking ties by ascending name."""
    return F.min(F.struct(-F.col(value_col), "entity")).entity


def headline_aggregates(value_col: str) -> list[Column]:
    """Build aggregates for a column's sum, mean and maximum, and the entity with the maximum."""
    return [
        F.sum(value_col).alias("total_cases"),
        F.avg(value_col).alias("mean_cases"),
        F.max(value_col).alias("max_cases"),
        leader(value_col).alias("top_entity"),
    ]


def headline(forecasts: DataFrame) -> DataFrame:
    """Return the total, mean and top entity as raw values and formatted text. Empty input produces no rows."""
    summary = forecasts.agg(
        F.count("*").alias("n_forecasts"), *headline_aggregates("predicted_cases")
    )
    text_columns = {
        "total_text": thousands_text(F.col("total_cases")),
        "mean_text": thousands_text(F.col("mean_cases")),
        "top_text": F.format_string(
            "%s (%s)", "top_entity", thousands_text(F.col("max_cases"))
        ),
    }
    return summary.filter(F.col("n_forecasts") > 0).withColumns(text_columns)


def top_forecasts(forecasts: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Return the top ``n`` forecasts by predicted cases, with their ``rank_no``."""
    return top_n_rows(forecasts, forecast_rank_order(), n)


def _top_entities(forecasts: DataFrame, n: int) -> DataFrame:
    """Return the distinct entities in the top ``n`` forecasts. At most ``n`` rows, so safe to broadcast."""
    return F.broadcast(top_forecasts(forecasts, n).select("entity").distinct())


def get_top_entity_history(
    forecasts: DataFrame, history: DataFrame, n: int = TOP_PLACES
) -> DataFrame:
    """Filter history to the entities in the top ``n`` forecasts, using a broadcast semi join to avoid a shuffle."""
    return history.join(_top_entities(forecasts, n), "entity", "semi")


def get_latest_cases(history: DataFrame) -> DataFrame:
    """Return each entity's latest year and its case count. Both are null if all of the entity's years are null.

    Ties within that year are broken by raw code ascending, then count descending, with nulls last.
    """
    yr = F.col("yr")
    code = F.col("code")
    cases = F.col("cases")
    sort_key = F.struct(-yr.cast("long"), code.isNull(), code, cases.isNull(), -cases)
    return history.groupBy("entity").agg(
        F.max(yr).alias("latest_yr"),
        F.min_by(cases, F.when(yr.isNotNull(), sort_key)).alias("latest_cases"),
    )


def compare_top(
    forecasts: DataFrame, history: DataFrame, n: int = TOP_PLACES
) -> DataFrame:
    """Compare the top ``n`` forecasts with their entities' latest case counts.

    Entities without history are dropped after ranking, which leaves gaps in ``rank_no``. ``label_y`` is the
    height of the taller bar, where the chart puts ``evolution_text``.
    """
    latest = get_latest_cases(get_top_entity_history(forecasts, history, n))
    change_pct = percent_change(F.col("predicted_cases"), F.col("latest_cases"))
    return latest.join(F.broadcast(top_forecasts(forecasts, n)), "entity").select(
        "rank_no",
        "entity",
        "predicted_cases",
        "latest_yr",
        "latest_cases",
        change_pct.alias("evolution_pct"),
        percent_text(change_pct).alias("evolution_text"),
        F.greatest("predicted_cases", "latest_cases").alias("label_y"),
    )


def comparison_table(comparison: DataFrame) -> DataFrame:
    """Format the comparison for the table below its chart, sorted by rank."""
    return comparison.select(
        "rank_no",
        "entity",
        thousands_text(F.col("predicted_cases")).alias("predicted_text"),
        "latest_yr",
        thousands_text(F.col("latest_cases")).alias("latest_text"),
        "evolution_text",
    ).orderBy("rank_no")


def shade(value_col: str) -> Column:
    """Cap a value at the ``scale_max`` column and normalize it to [0, 1]."""
    return F.try_divide(F.least(value_col, "scale_max"), "scale_max")


def map_rows(forecasts: DataFrame, quantile: float = SCALE_QUANTILE) -> DataFrame:
    """Shade forecasts that have a country code, capping the colour scale at a quantile so outliers do not dominate."""
    mappable = filter_mappable_rows(forecasts).select(
        "code", "entity", "yr", "predicted_cases"
    )
    scale_max = F.lit(overall_quantile(mappable, "predicted_cases", quantile)).cast(
        "double"
    )
    return mappable.withColumn("scale_max", scale_max).withColumn(
        "shade", shade("predicted_cases")
    )


def aggregate_by_country(
    forecasts: DataFrame, quantile: float = SCALE_QUANTILE
) -> DataFrame:
    """Sum forecasts by country code and year, since the map shows only one colour per country."""
    # There are at most 26**3 country codes, so a single task can compute the quantile.
    scale_max = F.percentile("total_cases", quantile).over(Window.partitionBy("yr"))
    return (
        filter_mappable_rows(forecasts)
        .groupBy("code", "yr")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.sum("predicted_cases").alias("total_cases"),
            leader("predicted_cases").alias("top_entity"),
        )
        .withColumn("scale_max", scale_max)
        .withColumn("shade", shade("total_cases"))
    )


def histogram(forecasts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count forecasts in equal-width bins from the minimum to the maximum value, including empty bins."""
    value = F.col("predicted_cases")
    bin_no = F.col("bin_no")
    extent = forecasts.agg(
        F.struct(F.min(value).alias("low"), (F.max(value) - F.min(value)).alias("span"))
    )
    low = F.col("extent.low")
    span = F.col("extent.span")
    bin_idx = F.when(
        span > 0, F.least(F.floor(bins * (value - low) / span), F.lit(bins - 1))
    ).otherwise(0)
    bin_counts = (
        forecasts.withColumn("extent", extent.scalar())
        .groupBy("extent", bin_idx.cast("int").alias("bin_no"))
        .count()
        .groupBy("extent")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        bin_no,
        (low + bin_no * span / bins).alias("bin_from"),
        (low + (bin_no + 1) * span / bins).alias("bin_to"),
        F.coalesce(F.try_element_at("counts", bin_no), F.lit(0)).alias("n_forecasts"),
    )


def entity_options(forecasts: DataFrame, n_default: int = DEFAULT_PLACES) -> DataFrame:
    """Return the selectable entities, flagging those in the top ``n_default`` forecasts as defaults."""
    defaults = _top_entities(forecasts, n_default).withColumn("is_default", F.lit(True))
    options = forecasts.groupBy("entity").agg(F.count("*").alias("n_forecasts"))
    return options.join(defaults, "entity", "left").fillna({"is_default": False})


def timeline(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Union history and forecasts with a shared ``cases`` column and a ``kind`` column identifying the source."""
    forecast_rows = forecasts.withColumnRenamed("predicted_cases", "cases").withColumn(
        "kind", F.lit("forecast")
    )
    return history.withColumn("kind", F.lit("history")).unionByName(forecast_rows)


def _sort_for_chart(series: DataFrame) -> DataFrame:
    """Sort by entity and year. The extra sort keys spread a year's rows, even exact duplicates, across tasks."""
    # A global sort reads its input twice, first to sample it. Shuffling beforehand avoids a second history scan.
    rebalanced = with_clean_code(series).hint("rebalance")
    return rebalanced.orderBy(
        "entity", "yr", "kind", "code", "cases", F.spark_partition_id()
    )


def default_series(
    forecasts: DataFrame, history: DataFrame, n: int = DEFAULT_PLACES
) -> DataFrame:
    """Return the timeline for the entities in the top ``n`` forecasts, sorted by entity and year."""
    return _sort_for_chart(
        timeline(forecasts, history).join(_top_entities(forecasts, n), "entity", "semi")
    )


def get_selected_series(
    forecasts: DataFrame,
    history: DataFrame,
    entities: Sequence[str],
    from_yr: int | None = None,
    to_yr: int | None = None,
) -> DataFrame:
    """Return the timeline for the given entities, sorted by entity and year. Both year bounds are inclusive."""
    series = timeline(forecasts, history).filter(F.col("entity").isin(list(entities)))
    if from_yr is not None:
        series = series.filter(F.col("yr") >= from_yr)
    if to_yr is not None:
        series = series.filter(F.col("yr") <= to_yr)
    return _sort_for_chart(series)
