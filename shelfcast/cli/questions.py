"""CLI commands for ad hoc queries. Result rows are printed before the JSON report."""

import datetime as dt
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.cli import options
from shelfcast.cli.options import CommandRegistry, Option
from shelfcast.jobs.dashboard import Dashboard, live_feed
from shelfcast.models.what_if import predict_scenario
from shelfcast.operators.alerts import join_history_baselines
from shelfcast.operators.views import register_demand_views
from shelfcast.plans.catalog import discover_queries
from shelfcast.sources.documents import read_forecasts_at
from shelfcast.storage.day_table import DayTable
from shelfcast.storage.tables import Table
from shelfcast.storage.versions import VersionedFolder

COMMANDS = CommandRegistry()

_ROWS = Option("--rows", "rows to print", type=int, default=20)
_OUTPUT = Option(
    "--output", "publish the whole result here instead of printing", default=None
)
_SERIES = (
    Option("--store", "the store number", type=int),
    Option("--family", "the family"),
)


def _print_or_publish(df: DataFrame, args: Namespace) -> dict:
    if args.output:
        return {"rows": Table(df.sparkSession, args.output).replace(df)}
    df.show(args.rows, truncate=False)
    return {"columns": df.columns}


@COMMANDS.add()
def queries(_spark: SparkSession, _args: Namespace) -> dict:
    """List the predefined queries and their descriptions."""
    catalog = discover_queries()
    for name, query_fn in catalog.items():
        print(f"{name:28} {query_fn.__doc__}")
    return {"queries": len(catalog)}


@COMMANDS.add(
    Option(
        "--name",
        "see the command 'queries'",
        choices=list(discover_queries()),
        metavar="NAME",
    ),
    Option("--data", "the folder that holds the standard tables"),
    _OUTPUT,
    _ROWS,
)
def query(spark: SparkSession, args: Namespace) -> dict:
    """Run a predefined query on a data directory."""
    return _print_or_publish(discover_queries()[args.name](spark, args.data), args)


@COMMANDS.add(
    Option(
        "--statement",
        "SQL on forecast_baselines, demand_classes or classify_demand(...)",
    ),
    *options.HISTORY,
    options.FORECASTS,
    options.SINCE,
    *options.RULES,
    _OUTPUT,
    _ROWS,
)
def sql(spark: SparkSession, args: Namespace) -> dict:
    """Query the forecasts, their baselines and their demand classes in SQL."""
    forecasts = read_forecasts_at(
        spark, options.require_existing_path(spark, args.forecasts)
    )
    forecast_baselines = join_history_baselines(
        forecasts, options.load_history_from_args(spark, args).rows, args.since
    )
    register_demand_views(forecast_baselines, options.rules_from_args(args))
    return _print_or_publish(spark.sql(args.statement), args)


@COMMANDS.add(
    *options.HISTORY,
    *_SERIES,
    Option("--date", "the day to predict", type=dt.date.fromisoformat),
    Option(
        "--promotion",
        "whether it is a promotion day",
        choices=["no", "yes"],
        default="no",
    ),
    options.SEED,
)
def predict(spark: SparkSession, args: Namespace) -> dict:
    """Predict sales for one series on a given date, with or without a promotion."""
    history = options.load_history_from_args(spark, args).rows
    is_promo = args.promotion == "yes"
    return predict_scenario(
        history, args.store, args.family, args.date, is_promo, args.seed
    )


@COMMANDS.add(
    Option("--dashboard", "the folder of the dashboard's panels"),
    *_SERIES,
    Option(
        "--panel",
        "which panel",
        choices=["trend", "latest_rows"],
        default="latest_rows",
    ),
    _OUTPUT,
    _ROWS,
)
def series(spark: SparkSession, args: Namespace) -> dict:
    """Show one series' latest rows, or its history and forecast points, in date order."""
    df = Dashboard(spark, args.dashboard).series_panel(
        args.panel, args.store, args.family
    )
    return _print_or_publish(df, args)


@COMMANDS.add(options.ALERTS, _OUTPUT, _ROWS)
def feed(spark: SparkSession, args: Namespace) -> dict:
    """Show the current alert feed, newest first."""
    alerts = live_feed(spark, options.require_existing_path(spark, args.alerts))
    return _print_or_publish(alerts.orderBy(F.desc("alert_time"), "label"), args)


@COMMANDS.add(Option("--table", "a published table"), _ROWS)
def show(spark: SparkSession, args: Namespace) -> dict:
    """Print the first rows of a published table and list its unused directories."""
    is_partitioned = "partitions" in VersionedFolder(spark, args.table).require_latest()
    table = (DayTable if is_partitioned else Table)(spark, args.table)
    df = table.read()
    df.show(args.rows, truncate=False)
    unused_paths = (table if is_partitioned else table.folder).unused_locations()
    return {"rows": df.count(), "unused_folders": unused_paths}
