"""Operators on the forecast write log: deduplicate writes and track how forecasts change between runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.functions.numbers import finite_or_null, finite_or_zero, percent_change
from casecast.operators.cleaning import drop_aggregate_regions
from casecast.operators.panels import headline_aggregates, leader
from casecast.operators.series import not_null
from casecast.schemas import SERIES_YEAR_KEYS, TARGET_YEAR
from casecast.sources.stores import WRITE_ORDER

RUN_ID_BITS = 64
LEAST_RUN_ID = -(1 << RUN_ID_BITS - 1)
GREATEST_RUN_ID = (1 << RUN_ID_BITS - 1) - 1


def get_latest_writes(
    writes: DataFrame, group_keys: Sequence[str] = SERIES_YEAR_KEYS
) -> DataFrame:
    """Return the latest write per group, ignoring rows with a null series or year key. Supports streaming input."""
    latest_write = F.max(F.struct(*WRITE_ORDER, "predicted_cases")).alias("last")
    return (
        writes.filter(not_null(*SERIES_YEAR_KEYS))
        .groupBy(*group_keys)
        .agg(latest_write)
        .select(*group_keys, "last.*")
    )


def trace_revisions(writes: DataFrame) -> DataFrame:
    """Compare each run's forecast with the forecast from the previous run that wrote the same key."""
    run_window = Window.partitionBy(*SERIES_YEAR_KEYS).orderBy("run_id")
    predicted = F.col("predicted_cases")
    return (
        get_latest_writes(writes, [*SERIES_YEAR_KEYS, "run_id"])
        .select(
            *SERIES_YEAR_KEYS,
            "run_id",
            finite_or_null(predicted).alias("predicted_cases"),
        )
        .withColumns(
            {
                "previous_run_id": F.lag("run_id").over(run_window),
                "previous_cases": F.lag(predicted).over(run_window),
            }
        )
        .withColumn("change_pct", percent_change(predicted, F.col("previous_cases")))
    )


def _validity_intervals(stored_forecasts: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each key's forecast versions, valid for run ids in ``[since, until)``. A null bound means unbounded."""
    run_window = Window.partitionBy(*SERIES_YEAR_KEYS).orderBy("run_id")
    changes = get_latest_writes(writes, [*SERIES_YEAR_KEYS, "run_id"]).unionByName(
        stored_forecasts.select(*SERIES_YEAR_KEYS, "predicted_cases"),
        allowMissingColumns=True,
    )
    effective_write = F.max(F.struct(*WRITE_ORDER, "predicted_cases")).over(run_window)
    return changes.select(
        *SERIES_YEAR_KEYS,
        effective_write.predicted_cases.alias("predicted_cases"),
        F.col("run_id").alias("since"),
        F.lead("run_id").over(run_window).alias("until"),
    )


def _dyadic_levels() -> Column:
    return F.sequence(F.lit(0), F.lit(RUN_ID_BITS - 1))


def _dyadic_interval(level: Column, index: Column) -> Column:
    """Build the struct identifying the dyadic interval where ``run_id >> level == index``."""
    return F.struct(level.alias("level"), index.alias("number"))


def _intervals_containing(run_id: Column) -> Column:
    """Return the dyadic interval containing ``run_id`` at each level."""
    return F.transform(
        _dyadic_levels(),
        lambda level: _dyadic_interval(
            level, F.call_function("shiftright", run_id, level)
        ),
    )


def _intervals_covering(first: Column, last: Column) -> Column:
    """Decompose the run id range ``[first, last]`` into the fewest disjoint dyadic intervals, at most two per level."""

    def get_boundary_intervals(level: Column) -> Column:
        high_bits = F.call_function("shiftleft", F.lit(-1).cast("long"), level)
        low = F.call_function("shiftright", first, level) + (
            first.bitwiseAND(high_bits) != first
        ).cast("int")
        high = F.call_function("shiftright", last, level) - (
            last.bitwiseOR(high_bits) != -1
        ).cast("int")
        return F.array(
            F.when((low <= high) & (low % 2 != 0), _dyadic_interval(level, low)),
            F.when((low <= high) & (high % 2 == 0), _dyadic_interval(level, high)),
        )

    return F.array_compact(
        F.flatten(F.transform(_dyadic_levels(), get_boundary_intervals))
    )


def _merge_partial_headlines() -> list[Column]:
    """Return the aggregate expressions that merge partial headline metrics."""
    sums = [F.sum(name).alias(name) for name in ("n_forecasts", "total_cases")]
    return [
        *sums,
        F.max("max_cases").alias("max_cases"),
        leader("max_cases").alias("entity"),
    ]


def headlines_by_run(
    stored_forecasts: DataFrame, writes: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Compute the dashboard's headline metrics as of the end of each run.

    To avoid rebuilding the table per run, forecasts with the same validity interval are aggregated once and stored
    in a segment tree over the run ids. Each run then merges one node per level, regardless of the number of runs.
    """
    display_forecasts = drop_aggregate_regions(
        _validity_intervals(stored_forecasts, writes)
    ).filter(F.col("yr") == year)
    interval_aggregates = (
        display_forecasts.withColumn(
            "predicted_cases", finite_or_zero(F.col("predicted_cases"))
        )
        .groupBy("since", "until")
        .agg(F.count("*").alias("n_forecasts"), *headline_aggregates("predicted_cases"))
        .withColumnRenamed("top_entity", "entity")
    )
    first_run_id = F.coalesce("since", F.lit(LEAST_RUN_ID))
    last_run_id = F.when(F.isnull("until"), GREATEST_RUN_ID).otherwise(
        F.try_subtract("until", F.lit(1))
    )
    segment_tree = interval_aggregates.withColumn(
        "span", F.explode(_intervals_covering(first_run_id, last_run_id))
    ).groupBy("span")
    runs = writes.select(F.col("run_id").cast("long")).dropna().distinct()
    mean = (F.col("total_cases") / F.col("n_forecasts")).alias("mean_cases")
    return (
        runs.withColumn("span", F.explode(_intervals_containing(F.col("run_id"))))
        .join(segment_tree.agg(*_merge_partial_headlines()), "span")
        .groupBy("run_id")
        .agg(*_merge_partial_headlines())
        .select(
            "run_id",
            "n_forecasts",
            "total_cases",
            mean,
            "max_cases",
            F.col("entity").alias("top_entity"),
        )
    )
