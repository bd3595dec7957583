"""Tests for the streaming jobs' output after each micro-batch and their idempotency when a batch is redelivered."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casecast.schemas import FORECAST_WRITES, OBSERVATIONS, STORED_FORECASTS
from casecast.session import overridden, shuffle_partitions
from casecast.sources.stores import forecast_table, model_table
from casecast.sources.tables import Table
from casecast.sources.topic import open_topic, read_parquet_stream
from casecast.streaming import figures, forecasting, intake, serving
from casecast.streaming.replay import Replay
from casecast.streaming.runner import STREAM_DEFAULTS
from tests.building import make_df, publish_messages, write_csv
from tests.comparing import assert_rows_equal

EARLY = datetime(2025, 3, 9, 2, 30)
LATE = datetime(2025, 3, 9, 3, 10)


class StreamingJobRunner:
    """Runs a streaming job one micro-batch at a time."""

    def __init__(self, at, start, *args):
        self.progress = at("progress")
        self.start = lambda: start(*args, self.progress, catch_up=True)

    def run(self) -> None:
        self.start().awaitTermination()

    def run_last_batch_again(self) -> None:
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        last_commit = max(Path(self.progress, "commits").glob("[0-9]*"))

        def ignore_last_commit(directory: str, names: list[str]) -> list[str]:
            return (
                [last_commit.name, f".{last_commit.name}.crc"]
                if Path(directory) == last_commit.parent
                else []
            )

        self.progress = shutil.copytree(
            self.progress, f"{self.progress}-crashed", ignore=ignore_last_commit
        )
        self.run()


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests can append rows to."""

    def __init__(self, spark, folder: str, schema: str):
        Path(folder).mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, folder, schema)

    def add(self, *rows) -> None:
        make_df(rows, self.schema).write.mode("append").parquet(self.folder)


@pytest.fixture
def reports(spark, at) -> FileStreamSource:
    return FileStreamSource(spark, at("reports"), OBSERVATIONS)


@pytest.fixture
def writes(spark, at) -> FileStreamSource:
    return FileStreamSource(spark, at("writes"), FORECAST_WRITES)


def read_last_write(spark, table):
    return spark.read.schema(table.schema).parquet(table.versions.current()[-1])


def test_publishes_each_file_exactly_once(spark, at):
    job = StreamingJobRunner(
        at, intake.start_publishing, spark, at("uploads"), at("topic")
    )
    write_csv(at("uploads"), "1.csv", "A,AAA,1990,1", "A,AAA,1990,1")
    job.run()
    write_csv(at("uploads"), "2.csv", "B,BBB,1990,2")
    job.run_last_batch_again()
    job.run()
    assert_rows_equal(
        open_topic(spark, at("topic")).read().select("origin"),
        [("1.csv",), ("1.csv",), ("2.csv",)],
    )


def test_writes_each_message_exactly_once_after_quarantine_write_failure(
    spark, at, monkeypatch
):
    original_append = Table.append

    def fail_quarantine_append(table, df, label):
        if "payload" in table.schema.names:
            raise OSError("disk full")
        original_append(table, df, label)

    job = StreamingJobRunner(
        at, intake.start_decoding, spark, at("topic"), at("decoded"), at("quarantine")
    )
    publish_messages(at("topic"), [("A", "AAA", 1990, 1), b"junk", b"{}"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "append", fail_quarantine_append)
        job.run()
    job.run()
    assert_rows_equal(
        intake.decoded_table(spark, at("decoded")).read().select("entity", "cases"),
        [("A", 1)],
    )
    quarantined_df = (
        intake.quarantine_table(spark, at("quarantine"))
        .read()
        .select("route", "payload")
    )
    assert_rows_equal(quarantined_df, [("malformed", b"junk"), ("no_key", b"{}")])


def test_deduplication_appends_first_report_per_key_exactly_once(spark, at, reports):
    job = StreamingJobRunner(
        at, intake.start_deduplicating, reports.stream, at("firsts")
    )
    reports.add((2, "A", "AAA", 1990, 5, LATE), (1, "A", "AAA", 1990, None, LATE))
    job.run()
    reports.add((3, "A", "AAA", 1990, 6, LATE), (4, "A", "AAA", 1991, 7, None))
    job.run()
    job.run_last_batch_again()
    first_reports_df = intake.first_reports_table(spark, at("firsts")).read()
    assert_rows_equal(
        first_reports_df, [("A", "AAA", 1990, 1, None), ("A", "AAA", 1991, 4, 7)]
    )
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_late_report_updates_only_its_hourly_window(spark, at, reports):
    job = StreamingJobRunner(
        at, intake.start_counting_hours, reports.stream, at("hours")
    )
    table = intake.hourly_table(spark, at("hours"))
    reports.add((1, "A", "AAA", 1990, 5, EARLY), (2, "A", None, 1990, 5, LATE))
    job.run()
    reports.add((3, "A", "AAA", 1991, 5, EARLY), (4, "B", "BBB", 1990, 5, EARLY))
    job.run()
    job.run_last_batch_again()
    expected = [(EARLY.replace(minute=0), 3, 3, 2), (LATE.replace(minute=0), 1, 0, 0)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(read_last_write(spark, table), expected[:1])


def test_publishes_only_changed_trend_lines(spark, at, reports):
    job = StreamingJobRunner(
        at, forecasting.start_trend_lines, reports.stream, at("models")
    )
    reports.add(
        (1, "A", "AAA", 1990, 1, None),
        (2, "B", "BBB", 1990, 1, None),
        (3, "B", "BBB", 1991, 2, None),
    )
    job.run()
    reports.add((4, "A", "AAA", 1991, 4, None))
    job.run()
    assert_rows_equal(
        read_last_write(spark, model_table(spark, at("models"))).select(
            "entity", "slope"
        ),
        [("A", 3.0)],
    )


def test_corrections_apply_in_event_time_order_and_replays_write_nothing(
    spark, at, reports
):
    job = StreamingJobRunner(
        at, forecasting.start_corrected_forecasts, reports.stream, at("forecasts")
    )
    table = forecast_table(spark, at("forecasts"))
    reports.add((1, "A", "AAA", 2024, 10, LATE), (2, "A", "AAA", 2025, 99, None))
    reports.add((3, "B", "BBB", 2024, 1, EARLY), (4, "B", "BBB", 2025, 2, EARLY))
    job.run()
    job.run_last_batch_again()
    reports.add(
        (5, "A", "AAA", 2024, 77, EARLY),
        (6, "A", "AAA", 2025, 20, EARLY),
        (7, "B", "BBB", 2025, 2, LATE),
    )
    job.run()
    assert_rows_equal(
        table.read().select("entity", "n_years", "predicted_cases"),
        [("A", 2, 30.0), ("B", 2, 3.0)],
    )
    assert_rows_equal(read_last_write(spark, table).select("entity"), [("A",)])


def test_replayed_reports_are_partially_aggregated_before_shuffle(spark, capsys):
    replayed_df = spark.range(3000).selectExpr(
        "'A' AS entity",
        "'AAA' AS code",
        "2000 + id % 2 AS yr",
        "0 AS priority",
        "id AS tiebreak",
        "id AS cases",
    )
    deduplicated_df = figures.select_highest_priority_reports(replayed_df)
    assert sorted(report.cases for report in deduplicated_df.first().arrived) == [
        2998,
        2999,
    ]
    deduplicated_df.explain()
    assert "partial_max" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_restart_updates_forecasts_from_case_counts_merged_before_crash(
    spark, at, reports, monkeypatch
):
    def raise_disk_full(forecasts_df):
        raise OSError("disk full")

    job = StreamingJobRunner(
        at, forecasting.start_corrected_forecasts, reports.stream, at("forecasts")
    )
    reports.add((1, "A", "AAA", 2024, 10, None), (2, "A", "AAA", 2025, 20, None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(forecasting, "written_now", raise_disk_full)
        job.run()
    job.run()
    assert_rows_equal(
        forecast_table(spark, at("forecasts"))
        .read()
        .select("entity", "predicted_cases"),
        [("A", 30.0)],
    )


def test_replaying_all_writes_from_new_checkpoint_is_idempotent(spark, at, writes):
    job = StreamingJobRunner(
        at, serving.start_applying_writes, writes.stream, at("forecasts"), at("rejects")
    )
    table = forecast_table(spark, at("forecasts"))
    for write in (
        (1, 2, LATE, "A", "AAA", 2026, 2.0),
        (2, 1, EARLY, "A", "AAA", 2026, 1.0),
    ):
        writes.add(write)
        job.run()
    rows_before_replay = table.read().collect()
    job.progress = at("progress-anew")
    job.run()
    assert [(row.predicted_cases, row.write_id) for row in rows_before_replay] == [
        (2.0, 1)
    ]
    assert_rows_equal(table.read(), rows_before_replay)


def test_ranking_updates_when_forecast_is_revised_downward(spark, at, writes):
    job = StreamingJobRunner(
        at, serving.start_ranking, writes.stream, at("forecasts"), at("ranking")
    )

    def get_first_and_last_ranked() -> list[tuple]:
        ranking = (
            serving.ranking_table(spark, at("ranking"))
            .read()
            .orderBy("rank_no")
            .collect()
        )
        return [
            (row.rank_no, row.entity, row.total_cases)
            for row in (ranking[0], ranking[-1])
        ]

    writes.add(*((i, 1, EARLY, f"P{i}", "XXX", 2026, float(i)) for i in range(1, 22)))
    job.run()
    assert get_first_and_last_ranked() == [(1, "P21", 231), (20, "P2", 231)]
    writes.add((22, 2, LATE, "P21", "XXX", 2026, None))
    job.run()
    assert get_first_and_last_ranked() == [(1, "P20", 210), (20, "P1", 210)]


def test_appends_each_forecast_error_exactly_once(spark, at, reports):
    forecast_table(spark, at("forecasts")).replace(
        make_df([("A", "AAA", 2024, 8.0)], STORED_FORECASTS)
    )
    job = StreamingJobRunner(
        at, serving.start_comparing, reports.stream, at("forecasts"), at("misses")
    )
    reports.add((1, "A", "AAA", 2024, 10, None), (2, "A", "AAA", 2023, 10, None))
    job.run()
    job.run_last_batch_again()
    assert_rows_equal(
        serving.forecast_errors_table(spark, at("misses")).read(),
        [(1, "A", "AAA", 2024, 10, 8.0, 2.0, 25.0)],
    )


def test_small_replay_uses_three_batches_and_limits_state_partitions(spark, at):
    df = make_df(
        [(i, "A", "AAA", 1990 + i % 4, i, None) for i in range(9)], OBSERVATIONS
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        replay = Replay.in_order(df, "obs_id")
        stream_df = read_parquet_stream(spark, replay.inbox, OBSERVATIONS)
        replay.play(intake.start_deduplicating, stream_df, at("firsts"))
        assert shuffle_partitions(spark) == 200
    table = intake.first_reports_table(spark, at("firsts"))
    assert_rows_equal(table.read().select("obs_id"), [(0,), (1,), (2,), (3,)])
    assert len(table.versions.current()) == 3
    assert (
        len(list(Path(replay.progress, "state/0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_ranking_includes_external_writes_between_batches(spark, at, writes):
    job = StreamingJobRunner(
        at, serving.start_ranking, writes.stream, at("forecasts"), at("ranking")
    )
    for i in (1, 2):
        forecast_table(spark, at("forecasts")).upsert(
            make_df([(f"O{i}", "XXX", 2026, 10.0 * i)], STORED_FORECASTS)
        )
        writes.add((i, 1, EARLY, f"P{i}", "XXX", 2026, 1.0))
        job.run()
    ranking_df = serving.ranking_table(spark, at("ranking")).read()
    assert_rows_equal(
        ranking_df.filter("rank_no = 1").select("entity", "total_cases"), [("O2", 32.0)]
    )
