"""Tests for tables with atomic writes and for shared scratch storage."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from casecast.schemas import STORED_FORECASTS
from casecast.sources import files, tables
from casecast.sources.stores import forecast_table
from casecast.sources.tables import (
    KeyedTable,
    ConcurrentWriteError,
    Table,
    read_table_or_parquet,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, sum_plan_metric

SCHEMA = "name string, amount int"


@pytest.fixture
def table(spark, at):
    return KeyedTable(spark, at("table"), SCHEMA, key=["name"], compact_after=3)


def test_new_table_is_empty(table):
    assert table.read().collect() == []
    assert table.read().columns == ["name", "amount"]


def test_upsert_overwrites_even_with_null_and_resolves_columns_by_name(table):
    table.upsert(make_df([("a", 1), ("b", 2), (None, 3)], SCHEMA))
    table.upsert(
        make_df(
            [(None, "a", "ignored"), (4, None, "ignored")],
            "amount int, name string, extra string",
        )
    )
    assert_rows_equal(table.read(), [("a", None), ("b", 2), (None, 4)])
    with pytest.raises(ValueError, match="key columns"):
        table.upsert(make_df([(1,)], "amount int"))


def test_compaction_preserves_rows_and_snapshot_isolation(table):
    table.upsert(make_df([("kept", 0), ("moving", 0)], SCHEMA))
    snapshot_df = table.read()
    for amount in range(1, 5):
        table.upsert(make_df([("moving", amount)], SCHEMA), label=f"batch_{amount}")
    assert len(table.versions.current()) == 2
    assert table.versions.include("batch_1")
    assert_rows_equal(table.read(), [("kept", 0), ("moving", 4)])
    assert_rows_equal(snapshot_df, [("kept", 0), ("moving", 0)])


def test_only_versions_before_latest_snapshot_are_superseded(table):
    for amount in range(5):
        table.upsert(make_df([("a", amount)], SCHEMA), label=f"batch_{amount}")
    assert table.versions.superseded() == [
        table.versions.find(f"batch_{amount}") for amount in range(4)
    ]


def test_reads_by_key_or_write_label(table):
    keys_df = make_df([("a",), (None,), ("unknown",)], "name string")
    assert table.read(keys_df).collect() == []
    table.upsert(make_df([("a", 1), ("b", 2), (None, 3)], SCHEMA))
    table.upsert(make_df([("a", 4)], SCHEMA), label="second")
    assert_rows_equal(table.read(keys_df), [("a", 4), (None, 3)])
    assert_rows_equal(table.written("second"), [("a", 4)])
    with pytest.raises(KeyError, match="third"):
        table.written("third")


def test_partial_write_failure_leaves_table_unchanged(spark, table, caplog):
    table.replace(make_df([("0", -1)], SCHEMA))
    df = spark.range(0, 100, numPartitions=4).selectExpr(
        "string(id) AS name", "int(id) AS amount"
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            df.filter("amount < 90 OR raise_error('disk full')"), label="batch"
        )
    assert "did not finish" in caplog.text
    assert not table.versions.include("batch")
    assert_rows_equal(table.read(), [("0", -1)])
    table.upsert(df, label="batch")
    assert_rows_equal(table.read(), df.collect())


def test_late_arriving_stale_write_is_ignored_even_after_compaction(spark, at):
    table = forecast_table(spark, at("forecasts"))
    for value, day in ((2.0, 2), (1.0, 1)):
        row = ("A", "AAA", 2026, value, datetime(2025, 1, day))
        table.upsert(make_df([row], f"{STORED_FORECASTS}, written_at timestamp_ntz"))
        table.compact()
    assert_rows_equal(table.read().select("predicted_cases"), [(2.0,)])


def test_latest_upsert_wins_in_every_partition_and_upserts_share_one_scan(
    spark, at, capsys
):
    table = forecast_table(spark, at("v9-forecasts"))
    for value, years in enumerate([[2025, 2026], [2026, 2027], [], [2026]]):
        table.upsert(
            make_df([("A", "AAA", yr, float(value)) for yr in years], STORED_FORECASTS)
        )
    assert_rows_equal(
        table.read().select("yr", "predicted_cases"),
        [(2025, 0.0), (2026, 3.0), (2027, 1.0)],
    )
    table.read().explain()
    assert set(re.findall(r"FileIndex\((\d+) paths", capsys.readouterr().out)) == {
        "1",
        "3",
    }


def test_append_and_replace(spark, at):
    table = Table(spark, at("table"), SCHEMA)
    for _ in range(2):
        table.append(make_df([("a", 1)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 1)] * 2)
    table.replace(table.read().distinct())
    assert_rows_equal(table.read(), [("a", 1)])


def test_plain_parquet_directory_is_read_only(table, at):
    make_df([("a", 1)], SCHEMA).write.parquet(at("table"))
    with pytest.raises(ValueError, match="holds other files"):
        table.upsert(make_df([("b", 2)], SCHEMA))
    assert_rows_equal(read_table_or_parquet(table), [("a", 1)])


def make_mock_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        files.get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert files.get_shared_folder(make_mock_session("local[2]", {})).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(make_mock_session("yarn", {}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = files.materialize(make_df([("a", 1)], SCHEMA), "test")
    assert_rows_equal(materialized_df, [("a", 1)])
    assert all(
        files.get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_concurrent_write_conflict_raises(spark, at, table):
    table.upsert(make_df([("a", 1)], SCHEMA))
    concurrent_writer = KeyedTable(spark, at("table"), SCHEMA, key=["name"])
    with pytest.raises(ConcurrentWriteError):
        table.upsert(
            make_df([("b", 2)], SCHEMA), before_commit=concurrent_writer.compact
        )
    table.upsert(make_df([("b", 2)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


@pytest.fixture
def large(spark, at):
    table = forecast_table(spark, at("forecasts"))
    table.replace(
        spark.range(0, 100_000, 1, 2).selectExpr(
            "string(id) entity", "'X' code", "2026 yr", "1d predicted_cases"
        )
    )
    return table


@pytest.mark.parametrize("broadcast_bytes", [tables.MAX_BROADCAST_BYTES, 0])
def test_read_shuffles_snapshot_only_when_upserts_exceed_broadcast_threshold(
    large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    large.upsert(
        make_df([("7", "X", 2026, 3.0), ("new", "X", 2026, 1.0)], STORED_FORECASTS)
    )
    total_df = large.read().groupBy().sum("predicted_cases")
    assert total_df.collect()[0][0] == 100_003
    assert (sum_plan_metric(total_df, "Exchange", "shuffleRecordsWritten") < 20) == (
        broadcast_bytes > 0
    )


def test_key_lookups_and_incremental_reads_avoid_full_table_scan(large):
    previous_state = large.state()
    updates_df = make_df([("7", "X", 2026, 3.0)], STORED_FORECASTS)
    large.upsert(updates_df)
    for subset_df in (
        large.read(keys=updates_df),
        large.changed_buckets(previous_state.__eq__),
    ):
        assert max(row.predicted_cases for row in subset_df.collect()) == 3
        assert 0 < sum_plan_metric(subset_df, "Scan parquet", "numOutputRows") < 5_000
    assert large.changed_buckets(lambda state: False) is None
