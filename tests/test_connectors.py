"""Kafka and Cassandra connector tests. The servers are faked with Parquet directories using the connectors' schemas."""

import pytest
from pyspark.sql import functions as F

from casecast.cli import main
from casecast.jobs.dashboard import read_panels
from casecast.schemas import CASES_FIELD, STORED_FORECASTS
from casecast.sources import cassandra, topic
from casecast.sources.stores import forecast_table
from tests.building import make_df, publish_messages, write_csv
from tests.comparing import assert_rows_equal


@pytest.fixture(autouse=True)
def folders_for_servers(monkeypatch):
    monkeypatch.setattr(cassandra, "FORMAT", "parquet")
    monkeypatch.setattr(topic, "KAFKA_FORMAT", "parquet")


def test_parses_cassandra_uri_into_connector_options():
    options = cassandra.connector_options(
        "cassandra://one:9042,two:9042/health/forecasts?ttl=60"
    )
    host_options = {"spark.cassandra.connection.host": "one:9042,two:9042"}
    assert options == host_options | {
        "keyspace": "health",
        "table": "forecasts",
        "ttl": "60",
    }


@pytest.mark.parametrize(
    "location",
    ["cassandra://one/health", "cassandra:///health/forecasts", "hdfs://one/a/b"],
)
def test_invalid_cassandra_uri_raises(location):
    with pytest.raises(ValueError, match="keyspace/table"):
        cassandra.connector_options(location)


@pytest.mark.parametrize(
    "kind, cases", [("string", "20,000,000"), ("int", 20_000_000), ("double", 2e7)]
)
def test_dashboard_reads_exported_forecasts_and_history_from_cassandra(
    spark, at, kind, cases
):
    forecasts_uri, history_uri = (
        f"cassandra://one/health/{name}?path={at(name)}"
        for name in ("served", "recorded")
    )
    history_df = make_df(
        [("AAA", 2024, "A", cases)],
        f"Code string, Year int, Entity string, `{CASES_FIELD}` {kind}",
    )
    history_df.write.parquet(at("recorded"))
    forecast_table(spark, at("forecasts")).replace(
        make_df([("A", "AAA", 2026, 3e7)], STORED_FORECASTS)
    )

    main(["export-forecasts", at("forecasts"), forecasts_uri])
    main(["refresh-dashboard", forecasts_uri, history_uri, at("dashboard")])
    exported = spark.read.parquet(at("served")).first().asDict()
    assert exported == {
        "entity": "A",
        "code": "AAA",
        "year": 2026,
        "predicted_cases": 3e7,
    }
    assert_rows_equal(
        read_panels(spark, at("dashboard"))["top20"].select(
            "latest_cases", "evolution_pct"
        ),
        [(2e7, 50.0)],
    )


def test_forecast_consumes_messages_published_to_kafka(spark, at):
    write_csv(at("uploads"), "cases.csv", "A,AAA,2023,10", "A,AAA,2024,20")
    main(["publish", at("uploads"), f"kafka://one:9092/cases?path={at('sent')}"])
    kafka_metadata = {
        "partition": F.lit(0),
        "offset": F.monotonically_increasing_id(),
        "timestamp": F.current_timestamp(),
    }
    spark.read.parquet(at("sent")).withColumns(kafka_metadata).write.parquet(at("log"))

    main(
        [
            "forecast",
            f"kafka://one:9092/cases?path={at('log')}",
            at("forecasts"),
            at("models"),
            "--holdout",
            "0",
        ]
    )
    assert_rows_equal(
        forecast_table(spark, at("forecasts"))
        .read()
        .select("entity", "predicted_cases"),
        [("A", 40.0)],
    )


def test_max_files_per_trigger_in_uri_splits_backlog_into_micro_batches(spark, at):
    for yr in (2022, 2023, 2024):
        publish_messages(at("topic"), [("A", "AAA", yr, yr - 2020)])
    main(
        [
            "stream-forecast",
            f"{at('topic')}?maxFilesPerTrigger=1",
            at("forecasts"),
            at("progress"),
            "--catch-up",
        ]
    )
    table = forecast_table(spark, at("forecasts"))
    assert len(table.versions.current()) == 3
    assert_rows_equal(table.read().select("n_years", "predicted_cases"), [(3, 6.0)])


def test_forecast_job_writes_to_cassandra_in_bounded_batches(spark, at):
    publish_messages(
        at("topic"), [(f"P{n}", "XXX", yr, n) for n in range(45) for yr in (2023, 2024)]
    )
    for option in (f"path={at('served')}", f"dry_run={at('recorded')}"):
        main(
            [
                "forecast",
                at("topic"),
                f"cassandra://one/health/forecasts?{option}",
                at("models"),
                "--holdout",
                "0",
            ]
        )
    assert_rows_equal(
        spark.read.parquet(at("served")),
        [(f"P{n}", "XXX", 2026, float(n)) for n in range(45)],
    )
    batch_sizes = [
        size
        for _, size in spark.read.parquet(at("recorded"))
        .groupBy("batch_no")
        .count()
        .collect()
    ]
    assert sum(batch_sizes) == 45 and max(batch_sizes) <= 20


def test_cassandra_write_failure_is_logged_and_raised(at, caplog):
    failing_df = make_df([("A", "AAA", 2026, 1.0)], STORED_FORECASTS).filter(
        "raise_error('timed out') IS NULL"
    )
    with pytest.raises(Exception, match="timed out"):
        cassandra.write_forecasts(
            failing_df, f"cassandra://one/health/forecasts?path={at('served')}"
        )
    assert "the write to health.forecasts failed" in caplog.text
