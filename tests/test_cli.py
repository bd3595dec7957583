"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

from pathlib import Path

import pytest

from casecast.cli import COMMANDS, STREAMS, build_parser, main
from casecast.jobs.dashboard import read_panels
from casecast.sources.dataset import get_table_path
from casecast.sources.stores import forecast_table, history_table, model_table
from tests.building import make_reports_df, publish_messages, write_csv
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(at):
    """Write a sample CSV and return a CLI runner that resolves locations in the test's temporary directory."""

    def run_command(command: str, locations: str, *options: str) -> None:
        main([command, *map(at, locations.split()), *options])

    write_csv(
        at("uploads"),
        "cases.csv",
        "A,AAA,2023,10",
        "A,AAA,2024,20",
        "B,,2023,5",
        "B,,2024,5",
    )
    return run_command


def test_csv_upload_to_dashboard_end_to_end(spark, at, run):
    run("publish", "uploads topic")
    run("load-history", "uploads history")
    run(
        "forecast",
        "topic forecasts models",
        "--holdout",
        "0",
        "--years",
        "2027",
        "--keep-missing-codes",
    )
    run("refresh-dashboard", "forecasts history dashboard", "--year", "2027")
    top_df = read_panels(spark, at("dashboard"))["top20"]
    assert_rows_equal(
        top_df.select("entity", "predicted_cases", "evolution_text"),
        [("A", 50.0, "150.0%"), ("B", 5.0, "0.0%")],
    )


def test_forecast_with_growth_model_deduplicates_corrected_reports(spark, at):
    doubling_series = [("A", "AAA", 2020 + step, 2**step) for step in range(5)]
    publish_messages(
        at("topic"),
        [("A", "AAA", 2024, 999), *doubling_series, ("Short", "SHO", 2024, 1)],
    )
    main(["forecast-with", "growth", at("topic"), at("forecasts"), "--year", "2027"])
    forecasts_df = forecast_table(spark, at("forecasts")).read()
    assert_rows_equal(
        forecasts_df.select("entity", "yr", "predicted_cases"), [("A", 2027, 128.0)]
    )


def test_audit_counts_issues_and_quarantines_malformed_rows(spark, at, run):
    write_csv(at("uploads"), "broken.csv", "A,AAA,2023", "A,AAA,later,1")
    run("audit", "uploads quarantine", "--output", at("audit"))
    audit_df = spark.read.parquet(at("audit")).select(
        "file_name", "n_records", "n_no_code", "n_bad_yr"
    )
    assert_rows_equal(audit_df, [("cases.csv", 4, 2, 0), ("broken.csv", 1, 0, 1)])
    assert_rows_equal(
        spark.read.parquet(at("quarantine")), [("broken.csv", 2, "A,AAA,2023")]
    )


def test_run_all_series_and_list_superseded_commands(spark, at, run, capsys):
    for _ in range(2):
        run("load-history", "uploads history")
    run("run-all", "uploads topic forecasts models history")
    assert "100.0%" in capsys.readouterr().out
    run(
        "series",
        "forecasts history",
        "A",
        "--from-year",
        "2024",
        "--output",
        at("series"),
    )
    assert_rows_equal(
        spark.read.parquet(at("series")).select("yr", "cases"),
        [(2024, 20.0), (2026, 40.0)],
    )
    history_table(spark, at("history")).compact()
    run("list-superseded", "history")
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_streaming_from_topic_and_directory_sources(spark, at, run):
    run("stream-publish", "uploads topic publishing", "--catch-up")
    run("stream-forecast", "topic forecasts forecasting", "--catch-up")
    assert_rows_equal(
        forecast_table(spark, at("forecasts"))
        .read()
        .select("entity", "predicted_cases"),
        [("A", 40.0)],
    )
    make_reports_df([("A", "AAA", 2023, 10), ("A", "AAA", 2024, 20)]).write.parquet(
        at("reports")
    )
    run("stream-lines", "reports models fitting", "--catch-up")
    assert_rows_equal(
        model_table(spark, at("models")).read().select("slope"), [(10.0,)]
    )


def test_import_forecasts_and_write_query_output(spark, at, sample_dir):
    main(
        [
            "import-forecasts",
            get_table_path(sample_dir, "stored_forecasts"),
            at("forecasts"),
        ]
    )
    main(["query", "top_forecasts", sample_dir, "--output", at("top")])
    source_df = spark.read.parquet(get_table_path(sample_dir, "stored_forecasts"))
    assert_rows_equal(
        forecast_table(spark, at("forecasts")).read().select(source_df.columns),
        source_df.collect(),
    )
    assert spark.read.parquet(at("top")).count() == 20
    assert Path(at("top"), "_SUCCESS").exists()


@pytest.mark.parametrize("command", ["--help", *COMMANDS, *STREAMS])
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "usage: casecast" in capsys.readouterr().out
