"""CLI commands for the batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cli import options
from shelfcast.cli.options import CommandRegistry, Option, grain_from_args
from shelfcast.jobs import document_database, documents, history, moving_averages
from shelfcast.jobs.backfill import backfill_surge_alerts
from shelfcast.jobs.daily_cycle import DailyCycle
from shelfcast.jobs.dashboard import Dashboard
from shelfcast.jobs.demand_alerts import publish_demand_alerts, publish_stock_alerts
from shelfcast.jobs.extract import STORES, YEAR, extract_stores
from shelfcast.jobs.forecast import forecast_from_csv, forecast_from_history
from shelfcast.jobs.what_if import publish_answers
from shelfcast.operators.cleaning import filter_sales
from shelfcast.sources.csv_exports import restore_files
from shelfcast.sources.documents import read_alerts_at, read_forecasts_at
from shelfcast.sources.tables import read_parquet_table
from shelfcast.storage.day_table import DayTable
from shelfcast.storage.tables import Table

COMMANDS = CommandRegistry()

_STORE = Option("--store", "the historical store")
_LINES = Option("--lines", "line archive, or Parquet table of export lines")
_FORECAST_TABLE = Option("--forecasts", "the forecasts table")
_DATABASE = Option(
    "--database", "MongoDB database with the collections forecasts and alerts"
)
_INITIAL = Option(
    "--initial-history", "Parquet sales history for the first run", default=None
)


def _read_optional_table(
    spark: SparkSession, path: str | None, name: str
) -> DataFrame | None:
    return read_parquet_table(spark, path, name) if path else None


def _read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    archive = Table(spark, path)
    return (
        archive.read()
        if archive.exists()
        else read_parquet_table(spark, path, "sales_csv_lines")
    )


@COMMANDS.add(
    options.CSV,
    _FORECAST_TABLE,
    options.ALERT_STORE,
    options.QUARANTINE,
    *options.FORECAST,
)
def forecast(spark: SparkSession, args: Namespace) -> dict:
    """Train on CSV exports, then publish the forecast and its restock, spike and drop alerts."""
    settings = options.forecast_settings_from_args(args)
    return forecast_from_csv(
        spark, args.csv, args.forecasts, args.alerts, args.quarantine, settings
    )


@COMMANDS.add(*options.HISTORY, _FORECAST_TABLE, options.ALERT_STORE, *options.FORECAST)
def forecast_history(spark: SparkSession, args: Namespace) -> dict:
    """Train on stored sales history, then publish the forecast and its alerts."""
    sales = options.load_history_from_args(spark, args).rows
    settings = options.forecast_settings_from_args(args)
    return forecast_from_history(sales, args.forecasts, args.alerts, settings)


@COMMANDS.add(
    *options.HISTORY,
    options.FORECASTS,
    options.ALERT_STORE,
    *options.BASELINE,
    *options.RULES,
)
def demand_alerts(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the batch alerts with alerts computed from existing forecasts."""
    return publish_demand_alerts(
        options.load_history_from_args(spark, args).rows,
        read_forecasts_at(spark, options.require_existing_path(spark, args.forecasts)),
        args.alerts,
        args.since,
        options.rules_from_args(args),
        args.baseline,
    )


@COMMANDS.add(
    Option("--stock", "Parquet table of stock counts"),
    options.FORECASTS,
    options.ALERT_STORE,
)
def stock_alerts(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the stock alerts with the series whose stock won't cover their forecast."""
    forecasts = read_forecasts_at(
        spark, options.require_existing_path(spark, args.forecasts)
    )
    return publish_stock_alerts(
        read_parquet_table(spark, args.stock, "stock_levels"), forecasts, args.alerts
    )


@COMMANDS.add(
    options.CSV,
    options.OUTPUT,
    Option("--stores", "store numbers", type=int, nargs="+", default=list(STORES)),
    Option("--year", "the year to keep", type=int, default=YEAR),
)
def extract(spark: SparkSession, args: Namespace) -> dict:
    """Extract one year of data for the selected stores from a CSV export."""
    return extract_stores(spark, args.csv, args.output, args.stores, args.year)


@COMMANDS.add(
    *options.HISTORY,
    options.FORECASTS,
    options.ALERTS,
    options.OUTPUT,
    options.STORES,
    Option("--year", "the year to show; all if not given", type=int, default=None),
)
def dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the tables behind the dashboard's panels."""
    source, sales = options.load_history_from_args(spark, args)
    sales = filter_sales(sales, year=args.year, stores=args.stores)
    row_counts = Dashboard(spark, args.output).refresh(
        sales,
        read_forecasts_at(spark, args.forecasts),
        read_alerts_at(spark, args.alerts),
    )
    return {"history_source": source, **row_counts}


@COMMANDS.add(
    *options.HISTORY,
    Option("--scenarios", "Parquet table of what-if scenarios"),
    options.OUTPUT,
    options.SEED,
)
def what_if(spark: SparkSession, args: Namespace) -> dict:
    """Score what-if scenarios with one random forest per series."""
    scenarios = read_parquet_table(spark, args.scenarios, "what_if_scenarios")
    sales = options.load_history_from_args(spark, args).rows
    return publish_answers(sales, scenarios, args.output, args.seed)


@COMMANDS.add(options.CSV, Option("--archive", "the line archive"))
def archive_csv(spark: SparkSession, args: Namespace) -> dict:
    """Add new CSV export files to the line archive."""
    return history.archive_exports(spark, args.csv, args.archive)


@COMMANDS.add(_LINES, Option("--csv", "a new folder for the CSV files"))
def restore_csv(spark: SparkSession, args: Namespace) -> dict:
    """Write archived export lines back to CSV files."""
    restore_files(_read_export_lines(spark, args.lines), args.csv)
    return {"folder": args.csv}


@COMMANDS.add(_LINES, options.QUARANTINE)
def validate_lines(spark: SparkSession, args: Namespace) -> dict:
    """Quarantine malformed export lines with their rejection reasons."""
    return history.quarantine_malformed_lines(
        _read_export_lines(spark, args.lines), args.quarantine
    )


@COMMANDS.add(_LINES, _STORE, options.QUARANTINE, *options.GRAIN)
def load_history(spark: SparkSession, args: Namespace) -> dict:
    """Load export lines into the historical store."""
    lines = _read_export_lines(spark, args.lines)
    return history.load_exports(
        lines, args.store, args.quarantine, grain_from_args(args)
    )


@COMMANDS.add(options.UPDATES, _STORE, options.QUARANTINE, _INITIAL, *options.GRAIN)
def merge_updates(spark: SparkSession, args: Namespace) -> dict:
    """Merge nightly batches and their corrections into the historical store."""
    initial_history = _read_optional_table(spark, args.initial_history, "sales_history")
    init_report = (
        {}
        if initial_history is None
        else history.initialize_store(
            initial_history, args.store, grain_from_args(args)
        )
    )
    updates = read_parquet_table(spark, args.updates, "sales_updates")
    return init_report | history.merge_updates(updates, args.store, args.quarantine)


@COMMANDS.add(
    options.UPDATES,
    Option("--table", "the table of moving averages"),
    _INITIAL,
    *options.GRAIN,
)
def refresh_averages(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the stored moving averages affected by nightly batches."""
    initial_history = _read_optional_table(spark, args.initial_history, "sales_history")
    if initial_history is not None and not DayTable(spark, args.table).exists():
        moving_averages.build_averages(
            initial_history, args.table, grain_from_args(args)
        )
    updates = read_parquet_table(spark, args.updates, "sales_updates")
    return {
        "refreshed_days": moving_averages.refresh_averages(updates, args.table).count()
    }


@COMMANDS.add(
    Option("--documents", "Parquet forecast documents"),
    options.OUTPUT,
    options.QUARANTINE,
)
def publish_forecasts(spark: SparkSession, args: Namespace) -> dict:
    """Validate forecast documents and publish them as a typed snapshot."""
    stored_forecasts = read_parquet_table(spark, args.documents, "stored_forecasts")
    return documents.publish_forecast_snapshot(
        stored_forecasts, args.output, args.quarantine
    )


@COMMANDS.add(Option("--documents", "Parquet alert documents"), options.OUTPUT)
def compact_alerts(spark: SparkSession, args: Namespace) -> dict:
    """Deduplicate stored real-time alerts."""
    stored_alerts = read_parquet_table(spark, args.documents, "stored_alerts")
    return documents.compact_realtime_alerts(stored_alerts, args.output)


@COMMANDS.add(options.EVENTS, options.ALERT_STORE, *options.SURGE)
def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Recompute real-time alerts from archived events."""
    events = read_parquet_table(spark, args.events, "pos_events")
    return backfill_surge_alerts(
        events, args.alerts, options.surge_rule_from_args(args)
    )


@COMMANDS.add(
    Option("--root", "the folder that holds all of the cycle's tables"),
    Option("--run-id", "a name for this run, such as its date; repeat it to resume"),
    options.UPDATES,
    _INITIAL,
    Option("--alert-documents", "Parquet alert documents to carry over", default=None),
    *options.FORECAST,
    *options.GRAIN,
)
def daily_cycle(spark: SparkSession, args: Namespace) -> dict:
    """Merge nightly batches, retrain, publish, and refresh the dashboard."""
    return DailyCycle(
        spark,
        args.root,
        options.forecast_settings_from_args(args),
        grain_from_args(args),
    ).run(
        args.run_id,
        read_parquet_table(spark, args.updates, "sales_updates"),
        _read_optional_table(spark, args.initial_history, "sales_history"),
        _read_optional_table(spark, args.alert_documents, "stored_alerts"),
    )


@COMMANDS.add(_DATABASE, Option("--data", "the data folder to copy them into"))
def import_documents(spark: SparkSession, args: Namespace) -> dict:
    """Import the forecast and alert documents from MongoDB."""
    return document_database.import_documents(spark, args.database, args.data)


@COMMANDS.add(options.FORECASTS, options.ALERTS, _DATABASE)
def export_documents(spark: SparkSession, args: Namespace) -> dict:
    """Replace the forecast and alert documents in MongoDB with the published ones."""
    forecasts = read_forecasts_at(
        spark, options.require_existing_path(spark, args.forecasts)
    )
    alerts = read_alerts_at(spark, options.require_existing_path(spark, args.alerts))
    return document_database.export_documents(forecasts, alerts, args.database)
