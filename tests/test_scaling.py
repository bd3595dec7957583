"""Tests for the skew-handling and distributed ordering operators, and the query plans that use them."""

import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from casecast.jobs.writes import label_upsert_outcomes
from casecast.models.line import compare_actual_to_fitted
from casecast.operators.ordering import (
    exact_quantile,
    overall_quantile,
    rank_descending,
    running_max,
    running_totals,
)
from casecast.operators.panels import get_selected_series
from casecast.operators.revisions import headlines_by_run
from casecast.operators.skew import find_hot_keys, join_lookup, join_many_to_many
from casecast.plans.catalog import QUERIES
from casecast.schemas import STORED_FORECASTS
from casecast.session import overridden
from casecast.sources.stores import forecast_table
from tests.building import make_df
from tests.comparing import assert_rows_equal, sum_plan_metric

NUM_PARTITIONS = 12


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    conf = {
        "spark.sql.shuffle.partitions": NUM_PARTITIONS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, conf):
        yield


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def compute_max_partition_fraction(df) -> float:
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    return spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 900, 3).selectExpr("id AS key", "-id AS found")
    assert_rows_equal(
        join_lookup(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="copies"):
        join_lookup(skewed, skewed, ["key"], "full")


def test_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same type"):
        join_lookup(skewed, make_df([(0,)], "key int"), ["key"])


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key")
    assert find_hot_keys(skewed, ["key"]).count() == 1
    assert compute_max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        compute_max_partition_fraction(join_lookup(skewed, lookup_df, ["key"])) < 0.25
    )


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 4800, numPartitions=48).selectExpr(
        "id DIV 100000 AS key"
    )
    assert (
        compute_max_partition_fraction(
            join_lookup(duplicates_df, spark.range(3).selectExpr("id AS key"), ["key"])
        )
        < 0.3
    )


def test_many_to_many_join_distributes_hot_keys_without_duplicating_matches(
    spark, skewed
):
    left_df = skewed.filter("id < 600")
    right_df = spark.range(120).selectExpr(
        "if(id % 3 = 0, id % 2, id) AS key", "id AS other"
    )
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    assert compute_max_partition_fraction(joined_df) < 0.2


def test_scoring_distributes_skewed_series_across_partitions(skewed):
    reports_df = skewed.selectExpr(
        "string(key) AS entity",
        "'X' AS code",
        "int(2000 + id % 23) AS yr",
        "id AS cases",
    )
    assert compute_max_partition_fraction(compare_actual_to_fitted(reports_df)) < 0.25


def test_sorting_distributes_duplicate_history_rows_across_partitions(spark):
    history_df = spark.range(6000).selectExpr(
        "string(id DIV 9000) AS entity", "'X' AS code", "2000 AS yr", "1d AS cases"
    )
    assert (
        compute_max_partition_fraction(
            get_selected_series(make_df([], STORED_FORECASTS), history_df, ["0"])
        )
        < 0.25
    )


@pytest.fixture
def values() -> list[tuple]:
    """Return (group, name, value) rows, about a third of them tied at 0, including one single-row group."""
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), name, rng.choice([0.0, rng.random(), rng.randrange(-5, 5)]))
        for name in range(900)
    ]
    return [
        (group, name, float(value)) for group, name, value in [*rows, ("c", 900, 1)]
    ]


def test_running_totals_accumulate_across_partitions(values):
    df = make_df(values, "part string, name int, value double")
    result_df = running_totals(
        df,
        [F.desc("value"), "name"],
        {"place": F.lit(1), "so_far": F.col("value")},
        ["part"],
    )
    expected = []
    for group in "abc":
        group_rows = sorted(
            (row for row in values if row[0] == group),
            key=lambda row: (-row[2], row[1]),
        )
        sums = np.cumsum([row[2] for row in group_rows]).tolist()
        expected += [
            (*row, row_num, sums[row_num - 1], len(group_rows), sums[-1])
            for row_num, row in enumerate(group_rows, 1)
        ]
    assert_rows_equal(result_df, expected)


def test_running_max_carries_across_partitions():
    random_walk = np.random.default_rng(8).normal(size=500).cumsum()
    result_df = running_max(
        make_df(enumerate(random_walk), "step int, value double"),
        ["step"],
        "value",
        "record",
    )
    assert compute_max_partition_fraction(result_df) < 1.5 / NUM_PARTITIONS
    assert_rows_equal(
        result_df,
        zip(
            range(500),
            random_walk.tolist(),
            np.maximum.accumulate(random_walk).tolist(),
        ),
    )


def test_ties_share_a_rank_and_nulls_are_unranked(values):
    ranked_df = rank_descending(
        make_df([*values, ("c", 901, None)], "part string, name int, value double"),
        "value",
        "rank",
    )
    expected = [
        (*row, 1 + sum(other[2] > row[2] for other in values)) for row in values
    ]
    assert_rows_equal(ranked_df, [*expected, ("c", 901, None, None)])


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.713, 1.0])
def test_exact_quantiles(values, fraction):
    df = make_df(values, "part string, name int, value double")
    expected = [
        (
            group,
            float(np.quantile([row[2] for row in values if row[0] == group], fraction)),
        )
        for group in "abc"
    ]
    assert_rows_equal(
        exact_quantile(df, "value", fraction, "quantile", ["part"]), expected
    )


@pytest.mark.parametrize("accuracy", [8, 10_000])
@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.713, 1.0])
def test_overall_quantile_is_exact_regardless_of_sketch_accuracy(
    values, fraction, accuracy
):
    actual = overall_quantile(
        make_df(values, "part string, name int, value double"),
        "value",
        fraction,
        accuracy,
    )
    assert actual == pytest.approx(
        np.quantile([row[2] for row in values], fraction), rel=1e-12
    )


@pytest.mark.parametrize(
    ("column", "expected"),
    [([], None), ([None], None), ([4.0], 4), ([1.0, None, 3.0, 11.0], 7)],
)
def test_overall_quantile_handles_empty_null_and_small_inputs(column, expected):
    assert (
        overall_quantile(make_df(zip(column), "value double"), "value", 0.75)
        == expected
    )


def test_exact_quantile_interpolates_across_partitions():
    df = make_df([(1.0,), (None,), (3.0,), (11.0,)], "value double")
    assert_rows_equal(exact_quantile(df, "value", 0.75, "quantile"), [(7.0,)])


def test_headlines_by_run_matches_sequential_replay_without_collect_aggregates(capsys):
    rng = random.Random(5)
    run_ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(-40, 40),
            *(rng.randrange(-(2**63), 2**63) for _ in range(120)),
        }
    )
    forecasts = {f"P{entity_id}": float(entity_id) for entity_id in range(10)}
    stored_df = make_df(
        [(entity, "AAA", 2026, cases) for entity, cases in forecasts.items()],
        STORED_FORECASTS,
    )
    writes, expected = [], []
    for run_id in run_ids:
        for entity_id in rng.sample(range(30), 2):
            forecasts[f"P{entity_id}"] = cases = float(rng.randrange(20))
            writes.append(
                (
                    len(writes),
                    run_id,
                    datetime(2025, 1, 1),
                    f"P{entity_id}",
                    "AAA",
                    2026,
                    cases,
                )
            )
        total = sum(forecasts.values())
        top_entity = min(forecasts, key=lambda entity: (-forecasts[entity], entity))
        expected.append(
            (
                run_id,
                len(forecasts),
                total,
                total / len(forecasts),
                forecasts[top_entity],
                top_entity,
            )
        )
    write_log_df = make_df(
        writes,
        f"write_id bigint, run_id bigint, written_at timestamp_ntz, {STORED_FORECASTS}",
    )
    headlines_df = headlines_by_run(stored_df, write_log_df)
    assert "collect_" not in get_query_plan(headlines_df, capsys)
    assert sorted(map(tuple, headlines_df.collect())) == expected


def test_fitting_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_dir, capsys
):
    plan = get_query_plan(QUERIES["fit_status"](spark, sample_dir), capsys)
    assert (
        len(re.findall(r"\(\d+\) Scan", plan))
        == len(re.findall(r"\(\d+\) Exchange", plan))
        == 1
    )
    assert "partial_count" in plan
    assert "ReadSchema: struct<entity:string,code:string,yr:int,cases:int>" in plan


@pytest.mark.parametrize(
    "name",
    ["trend_break", "cross_validated_error", "model_selection", "epidemic_curve_fit"],
)
def test_models_shuffle_once_for_points_and_once_for_series(
    spark, sample_dir, capsys, name
):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_query_plan(QUERIES[name](spark, sample_dir), capsys),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["recover_topic_values", "message_health_daily", "lenient_forecast"]
)
def test_filters_do_not_reparse_json_payload(spark, sample_dir, capsys, name):
    from_json_lines = [
        line
        for line in get_query_plan(
            QUERIES[name](spark, sample_dir), capsys
        ).splitlines()
        if "from_json" in line
    ]
    assert len(from_json_lines) == 1 and from_json_lines[0].startswith(
        "Arguments: explode("
    )


@pytest.mark.parametrize(
    "name",
    ["map_rows", "forecast_histogram", "requested_series", "headlines_after_each_run"],
)
def test_totals_and_periods_avoid_cross_joins(spark, sample_dir, capsys, name):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        get_query_plan(QUERIES[name](spark, sample_dir), capsys),
    )


def test_year_filter_prunes_partitions_in_every_forecast_table_scan(spark, at, capsys):
    table = forecast_table(spark, at("forecasts"))
    for _ in range(2):
        table.upsert(
            make_df(
                [("A", "AAA", 2025, 1.0), ("A", "AAA", 2026, 2.0)], STORED_FORECASTS
            )
        )
    plan = get_query_plan(table.read().filter("yr = 2026"), capsys)
    scans = [
        node
        for node in plan.split("\n\n")
        if re.search("ReadSchema: .*predicted_cases", node)
    ]
    assert len(scans) == 3 and all(
        re.search("PartitionFilters: .* = 2026", scan) for scan in scans
    )


def test_labeling_small_upsert_outcomes_does_not_shuffle_table(spark, at):
    table = forecast_table(spark, at("forecasts"))
    forecast_exprs = [
        "string(id) AS entity",
        "'AAA' AS code",
        "2026 AS yr",
        "1d AS predicted_cases",
    ]
    table.replace(spark.range(5000).selectExpr(*forecast_exprs))
    before_df = table.read()
    table.upsert(
        make_df(
            [("7", "AAA", 2026, None), ("new", "AAA", 2026, 2.0)], STORED_FORECASTS
        ),
        "few",
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        outcomes_df = label_upsert_outcomes(
            before_df, table.written("few"), table.read()
        )
        rows = outcomes_df.collect()
    expected_changes = [
        ("7", "AAA", 2026, None, "updated"),
        ("new", "AAA", 2026, 2.0, "inserted"),
    ]
    assert_rows_equal([row for row in rows if row.outcome != "kept"], expected_changes)
    assert len(rows) == 5001
    assert sum_plan_metric(outcomes_df, "Exchange", "shuffleRecordsWritten") < 10
