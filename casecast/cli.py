"""Command-line interface for all jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casecast.jobs import dashboard, end_to_end, forecast, ingest, writes
from casecast.models.holdout import HoldoutConfig
from casecast.operators.cleaning import (
    prepare_display_forecasts,
    prepare_display_history,
)
from casecast.operators.panels import get_selected_series
from casecast.plans.catalog import QUERIES
from casecast.schemas import FORECAST_WRITES, OBSERVATIONS, TARGET_YEAR
from casecast.session import build_session
from casecast.sources import cassandra, stores
from casecast.sources.tables import VersionLog
from casecast.sources.topic import read_parquet_stream
from casecast.sources.uploads import read_lines
from casecast.streaming import forecasting, intake, serving

LOCATIONS = {
    "uploads": "folder of CSV files",
    "topic": "kafka://host:port/name, or a folder that stands in for the topic",
    "reports": "folder of Parquet files with decoded reports",
    "writes": "folder of Parquet files with forecast writes",
    "source": "plain Parquet files with the table's columns, or cassandra://host:port/keyspace/table",
    "target": "cassandra://host:port/keyspace/table",
    "table": "any table, or the dashboard's folder",
    "forecasts": "the forecast table; the forecast job and all readers also take cassandra://host:port/keyspace/table",
    "history": "the history table",
    "models": "table of every series' line and status",
    "rejects": "table of writes with an incomplete key",
    "dashboard": "folder of the dashboard's panels",
    "decoded": "table of decoded reports",
    "quarantine": "where unusable lines or messages are kept",
    "first_reports": "table of the first report per series and year",
    "hourly": "table of counts per hour",
    "ranking": "table of the 20 greatest forecasts",
    "misses": "table of reports beside their forecasts",
    "progress": "folder in which the job keeps its position and state",
    "data_dir": "folder of the standard tables",
}

OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "model": {
        "choices": forecast.MODELS,
        "metavar": "model",
        "help": ", ".join(forecast.MODELS),
    },
    "entities": {"nargs": "+", "metavar": "entity", "help": "exact name of a place"},
    "--from-year": {"type": int, "help": "first year of the period"},
    "--to-year": {"type": int, "help": "last year of the period"},
    "--year": {"type": int, "default": TARGET_YEAR, "help": "the target year"},
    "--years": {
        "type": int,
        "nargs": "+",
        "default": [TARGET_YEAR],
        "help": "the years to forecast",
    },
    "--holdout": {
        "type": float,
        "default": HoldoutConfig.share,
        "help": "share of years held out for testing",
    },
    "--seed": {"type": int, "default": HoldoutConfig.seed, "help": "seed of the split"},
    "--require-holdout": {
        "action": "store_true",
        "help": "skip series without a held-out year",
    },
    "--lenient": {
        "action": "store_true",
        "help": 'also read numbers like 123.0 and "1,234"',
    },
    "--keep-missing-codes": {
        "action": "store_true",
        "help": "forecast places without a code too",
    },
    "--catch-up": {"action": "store_true", "help": "work off what is there, then stop"},
    "--output": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
}

# Each streaming job's CLI location arguments are named after its function parameters.
STREAMS = {
    "stream-publish": intake.start_publishing,
    "stream-decode": intake.start_decoding,
    "stream-dedup": intake.start_deduplicating,
    "stream-hours": intake.start_counting_hours,
    "stream-lines": forecasting.start_trend_lines,
    "stream-forecast": forecasting.start_topic_forecasts,
    "stream-corrections": forecasting.start_corrected_forecasts,
    "stream-writes": serving.start_applying_writes,
    "stream-ranking": serving.start_ranking,
    "stream-misses": serving.start_comparing,
}
STREAM_OPTIONS = {"year": "--year", "catch_up": "--catch-up"}
STREAM_SOURCE_SCHEMAS = {"reports": OBSERVATIONS, "writes": FORECAST_WRITES}


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(100, truncate=40)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report data quality issues per uploaded CSV file and quarantine malformed lines in a new directory."""
    _write_or_show(
        ingest.validate_uploads(read_lines(spark, args.uploads), args.quarantine), args
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every record of the uploaded CSV files to the topic."""
    ingest.publish_uploads(spark, args.uploads, args.topic)


def _publish_by_header(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish CSV files with any schema, using headers as field names, and count rejected lines per file."""
    _write_or_show(
        ingest.publish_by_header(spark, args.uploads, args.topic, args.quarantine), args
    )


def _load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the uploaded CSV files into the history table."""
    ingest.load_history(spark, args.uploads, args.history)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and evaluate a linear model per series on the full topic, and upsert the forecasts."""
    forecast.run_forecast(
        spark,
        args.topic,
        args.forecasts,
        args.models,
        years=args.years,
        holdout=HoldoutConfig(args.holdout, args.seed, args.require_holdout),
        lenient=args.lenient,
        require_code=not args.keep_missing_codes,
    )


def _forecast_with(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the selected model on the latest count per series and year, and upsert the forecasts."""
    forecast.forecast_with(spark, args.model, args.topic, args.forecasts, args.year)


def _update_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the forecasts from messages added since the last run."""
    forecast.update_forecast(
        spark, args.topic, args.forecasts, args.models, args.progress, years=args.years
    )


def _apply_writes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a write log to the forecast table."""
    writes.apply_writes(
        spark.read.schema(FORECAST_WRITES).parquet(args.writes),
        args.forecasts,
        args.rejects,
    )


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the data for every dashboard panel."""
    dashboard.refresh_dashboard(
        spark, args.forecasts, args.history, args.dashboard, args.year
    )


def _show_series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the history and forecasts for the selected entities and year range."""
    forecasts_df = prepare_display_forecasts(
        stores.read_forecasts(spark, args.forecasts), args.year
    )
    history_df = prepare_display_history(stores.read_history(spark, args.history))
    _write_or_show(
        get_selected_series(
            forecasts_df, history_df, args.entities, args.from_year, args.to_year
        ),
        args,
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the uploads, run the forecast, and compare the top 20 forecasts with the history."""
    locations = (args.uploads, args.topic, args.forecasts, args.models, args.history)
    _write_or_show(
        end_to_end.run_pipeline(spark, *locations, args.year).orderBy("rank_no"), args
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the history table from Parquet files or a Cassandra table."""
    stores.history_table(spark, args.history).replace(
        stores.read_history(spark, args.source)
    )


def _import_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the forecast table from a source with unique keys."""
    stores.forecast_table(spark, args.forecasts).replace(
        stores.read_forecasts(spark, args.source)
    )


def _export_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert all forecasts into a Cassandra table."""
    cassandra.write_forecasts(stores.read_forecasts(spark, args.forecasts), args.target)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's superseded version directories, which new readers no longer need."""
    for version_dir in VersionLog(spark, args.table).superseded():
        print(version_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_fn = STREAMS[args.command]
    job_args = {"spark": spark, **vars(args)}
    for name in STREAM_SOURCE_SCHEMAS.keys() & job_args.keys():
        job_args[name] = read_parquet_stream(
            spark, job_args[name], STREAM_SOURCE_SCHEMAS[name]
        )
    start_fn(
        **{name: job_args[name] for name in inspect.signature(start_fn).parameters}
    ).awaitTermination()


# Maps each batch command to its handler and argument names, which are keys of LOCATIONS or OPTIONS.
COMMANDS = {
    "audit": (_audit, "uploads quarantine --output"),
    "publish": (_publish, "uploads topic"),
    "publish-by-header": (_publish_by_header, "uploads topic quarantine --output"),
    "load-history": (_load_history, "uploads history"),
    "forecast": (
        _forecast,
        "topic forecasts models --years --holdout --seed --require-holdout --lenient --keep-missing-codes",
    ),
    "forecast-with": (_forecast_with, "model topic forecasts --year"),
    "update-forecast": (_update_forecast, "topic forecasts models progress --years"),
    "apply-writes": (_apply_writes, "writes forecasts rejects"),
    "refresh-dashboard": (_refresh_dashboard, "forecasts history dashboard --year"),
    "series": (
        _show_series,
        "forecasts history entities --from-year --to-year --year --output",
    ),
    "run-all": (_run_all, "uploads topic forecasts models history --year --output"),
    "import-history": (_import_history, "source history"),
    "import-forecasts": (_import_forecasts, "source forecasts"),
    "export-forecasts": (_export_forecasts, "forecasts target"),
    "list-superseded": (_list_superseded, "table"),
    "query": (_run_query, "name data_dir --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. The parsed arguments expose the command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="casecast", description="Forecast yearly case counts with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, arguments: Sequence[str]
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(
                argument, **(OPTIONS.get(argument) or {"help": LOCATIONS[argument]})
            )

    for name, (handler, arguments) in COMMANDS.items():
        add_command(name, handler, handler.__doc__, arguments.split())
    for name, start_fn in STREAMS.items():
        parameters = (
            parameter
            for parameter in inspect.signature(start_fn).parameters
            if parameter != "spark"
        )
        arguments = [
            STREAM_OPTIONS.get(parameter, parameter) for parameter in parameters
        ]
        add_command(name, _run_stream, start_fn.__doc__.splitlines()[0], arguments)
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casecast").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
