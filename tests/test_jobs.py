"""Test batch job output tables, including reruns, interrupted runs and empty input."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from casecast.jobs.dashboard import read_panels, refresh_dashboard
from casecast.jobs.end_to_end import run_pipeline
from casecast.jobs.forecast import run_forecast, update_forecast
from casecast.jobs.writes import apply_writes
from casecast.models.holdout import HoldoutConfig
from casecast.operators import panels
from casecast.operators.cleaning import (
    prepare_display_forecasts,
    prepare_display_history,
)
from casecast.schemas import CASE_HISTORY, FORECAST_WRITES, STORED_FORECASTS
from casecast.sources.stores import (
    forecast_table,
    history_table,
    model_table,
    rejects_table,
)
from tests.building import make_df, publish_messages
from tests.comparing import assert_rows_equal

RISING_SERIES = [("A", "AAA", yr, 2 * (yr - 2000)) for yr in range(2000, 2020)]
STORED = [("A", "AAA", 2026, 1.0), ("A", "AAA", 2025, 2.0), ("B", '"bbb"', 2026, 21.0)]
HISTORY = [
    ("A", "AAA", 2019, "4"),
    ("B", "BBB", 2018, "1,000"),
    ("B", "BBB", 2020, "14"),
    ("B", "nan", None, "3"),
]


@pytest.fixture
def forecasts(spark, at):
    """Seed the forecast table with ``STORED`` and return a function that reads its current rows."""
    table = forecast_table(spark, at("forecasts"))
    table.replace(make_df(STORED, STORED_FORECASTS))
    return lambda: table.read().select("entity", "code", "yr", "predicted_cases")


def test_forecast_job_upserts_idempotently_and_logs_failed_series(
    spark, at, forecasts, caplog
):
    publish_messages(
        at("topic"), [*RISING_SERIES, b"not json", ("Single", "SIN", 2000, 1)]
    )
    for _ in range(2):
        run_forecast(
            spark, at("topic"), at("forecasts"), at("models"), years=[2026, 2030]
        )
        assert_rows_equal(
            forecasts(),
            [("A", "AAA", 2026, 52.0), ("A", "AAA", 2030, 60.0), *STORED[1:]],
        )
        assert len(forecast_table(spark, at("forecasts")).versions.current()) == 2
    statuses_df = model_table(spark, at("models")).read().select("entity", "status")
    assert_rows_equal(statuses_df, [("A", "ok"), ("Single", "insufficient_rows")])
    assert "1 series have the status insufficient_rows" in caplog.text


def test_lenient_mode_accepts_float_counts(spark, at, forecasts):
    publish_messages(
        at("topic"), [(*report[:3], float(report[3])) for report in RISING_SERIES]
    )
    run_forecast(spark, at("topic"), at("forecasts"), at("models"), lenient=True)
    assert_rows_equal(forecasts(), [("A", "AAA", 2026, 52.0), *STORED[1:]])


def test_forecast_job_writes_nothing_for_empty_topic(spark, at, tmp_path):
    publish_messages(at("topic"), [])
    run_forecast(spark, at("topic"), at("forecasts"), at("models"))
    assert [path.name for path in tmp_path.iterdir()] == ["topic"]


def test_interrupted_run_leaves_forecasts_unchanged_and_can_be_retried(
    spark, at, forecasts
):
    def interrupt():
        raise KeyboardInterrupt

    publish_messages(at("topic"), RISING_SERIES)
    with pytest.raises(KeyboardInterrupt):
        run_forecast(
            spark, at("topic"), at("forecasts"), at("models"), before_commit=interrupt
        )
    assert_rows_equal(forecasts(), STORED)
    run_forecast(
        spark,
        at("topic"),
        at("forecasts"),
        at("models"),
        holdout=HoldoutConfig(share=0),
    )
    assert_rows_equal(forecasts(), [("A", "AAA", 2026, 52.0), *STORED[1:]])


def test_incremental_update_reads_only_new_messages_and_skips_empty_writes(
    spark, at, forecasts
):
    locations = (at("topic"), at("forecasts"), at("models"), at("progress"))
    publish_messages(at("topic"), [("A", "AAA", 2024, 10)])
    update_forecast(spark, *locations)
    consumed_files = list(Path(at("topic")).rglob("*.parquet"))
    publish_messages(at("topic"), [("A", "AAA", 2025, 15)])
    # Deliberately corrupt the files consumed by the first run so that rereading them would fail.
    for path in consumed_files:
        path.write_bytes(b"unreadable")
    update_forecast(spark, *locations)
    assert_rows_equal(forecasts(), [("A", "AAA", 2026, 20.0), *STORED[1:]])
    versions = forecast_table(spark, at("forecasts")).versions.current()
    update_forecast(spark, *locations)
    assert forecast_table(spark, at("forecasts")).versions.current() == versions


def test_apply_writes_is_idempotent_and_stores_rejected_rows(
    spark, at, forecasts, caplog
):
    timestamp = datetime(2025, 1, 6)
    writes = [
        (2, 1, timestamp, "A", "AAA", 2026, None),
        (1, 1, timestamp, "A", "AAA", 2026, 5.0),
    ]
    null_key_write = (3, 1, timestamp, "A", None, 2026, 7.0)
    for batch in (writes, writes, writes[1:]):
        apply_writes(
            make_df([*batch, null_key_write, null_key_write], FORECAST_WRITES),
            at("forecasts"),
            at("rejects"),
        )
        assert_rows_equal(forecasts(), [("A", "AAA", 2026, None), *STORED[1:]])
    assert_rows_equal(rejects_table(spark, at("rejects")).read(), [null_key_write])
    assert "1 writes lack a part of their key" in caplog.text


def test_ingestion_failure_stops_downstream_stages(spark, at):
    publish_messages(at("topic"), RISING_SERIES)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_pipeline(
            spark,
            at("missing"),
            at("topic"),
            at("forecasts"),
            at("models"),
            at("history"),
        )
    assert not Path(at("forecasts")).exists()


@pytest.fixture
def refresh(spark, at, forecasts):
    """Return a function that overwrites the history table, refreshes the dashboard and returns its panels."""

    def run_refresh(history_rows, year=2026):
        history_table(spark, at("history")).replace(make_df(history_rows, CASE_HISTORY))
        refresh_dashboard(spark, at("forecasts"), at("history"), at("dashboard"), year)
        return read_panels(spark, at("dashboard"))

    return run_refresh


def test_refresh_writes_expected_panel_data(refresh):
    panel_dfs = refresh(HISTORY)
    top_df = panel_dfs["top20"].select(
        "rank_no", "entity", "latest_cases", "evolution_pct", "evolution_text"
    )
    assert_rows_equal(
        top_df, [(1, "B", 14.0, 50.0, "50.0%"), (2, "A", 4.0, -75.0, "-75.0%")]
    )
    assert_rows_equal(
        panel_dfs["map"].select("code", "scale_max", "shade"),
        [("AAA", 20.0, 0.05), ("BBB", 20.0, 1.0)],
    )
    assert_rows_equal(
        panel_dfs["headline"].select("total_text", "top_text"), [("22", "B (21)")]
    )
    assert_rows_equal(
        panel_dfs["top20_table"],
        [(1, "B", "21", 2020, "14", "50.0%"), (2, "A", "1", 2019, "4", "-75.0%")],
    )
    assert set(panel_dfs) == {
        "headline",
        "options",
        "series",
        "histogram",
        "map",
        "top20",
        "top20_table",
    }


def test_refresh_skips_panels_without_input_and_drops_stale_panels(refresh, caplog):
    assert set(refresh([(None, "AAA", 2019, "4")], year=2025)) == {
        "headline",
        "options",
        "histogram",
        "map",
    }
    assert "there is no history at all" in caplog.text
    assert refresh(HISTORY, year=2040) == {}
    assert "no forecasts to show" in caplog.text


def test_series_panel_includes_top_entities_without_history_or_country_code(
    spark, at, refresh, caplog
):
    forecast_table(spark, at("forecasts")).replace(
        make_df([("C", "nan", 2026, 3.0)], STORED_FORECASTS)
    )
    panel_dfs = refresh(HISTORY)
    assert set(panel_dfs) == {"headline", "options", "series", "histogram"}
    assert_rows_equal(
        panel_dfs["series"].select("entity", "yr", "cases"), [("C", 2026, 3.0)]
    )
    assert (
        "no history of the leading places" in caplog.text
        and "the map is skipped" in caplog.text
    )


def test_failed_refresh_preserves_previous_dashboard(spark, at, refresh, monkeypatch):
    refresh(HISTORY)
    monkeypatch.setattr(
        panels, "histogram", lambda df: df.filter("raise_error('disk full') IS NULL")
    )
    with pytest.raises(Exception, match="disk full"):
        refresh(HISTORY, year=2025)
    assert_rows_equal(
        read_panels(spark, at("dashboard"))["headline"].select("total_cases"), [(22.0,)]
    )


def test_series_are_sorted_by_entity_and_year():
    display_dfs = prepare_display_forecasts(
        make_df(STORED, STORED_FORECASTS)
    ), prepare_display_history(make_df(HISTORY, CASE_HISTORY))

    def collect_entity_years(series_df):
        return [(row.entity, row.yr) for row in series_df.collect()]

    expected = [
        ("A", 2019),
        ("A", 2026),
        ("B", None),
        ("B", 2018),
        ("B", 2020),
        ("B", 2026),
    ]
    assert collect_entity_years(panels.default_series(*display_dfs)) == expected
    assert (
        collect_entity_years(panels.get_selected_series(*display_dfs, ["B", "Unknown"]))
        == expected[2:]
    )
    assert collect_entity_years(
        panels.get_selected_series(*display_dfs, ["A", "B"], from_yr=2019, to_yr=2020)
    ) == [("A", 2019), ("B", 2020)]
