"""Shared CLI options and helpers that build settings from parsed arguments."""

import datetime as dt
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from shelfcast.functions.rules import DemandRules, SurgeRule
from shelfcast.jobs.forecast import ForecastSettings
from shelfcast.models.forest import ForestSettings
from shelfcast.operators.averages import BASELINE_COLUMNS
from shelfcast.sources.history import (
    NO_SOURCE,
    CassandraSource,
    CsvSource,
    LoadedHistory,
    TableSource,
    load_first_usable,
)
from shelfcast.storage import files
from shelfcast.storage.day_table import PartitionSpec
from shelfcast.streaming.runner import StreamOptions

Command = Callable[[SparkSession, Namespace], dict]


class Option:
    """A command-line option, required unless a default is given (including ``default=None``)."""

    def __init__(self, flag: str, text: str, **kwargs):
        self.flag = flag
        self.text = (
            text if kwargs.get("default") is None else f"{text} (default: %(default)s)"
        )
        self.details = kwargs

    def add_to(self, parser: ArgumentParser) -> None:
        required = "default" not in self.details
        parser.add_argument(
            self.flag, help=self.text, required=required, **self.details
        )


class CommandRegistry(list):
    """Registry of commands and their options. Each command is named after its handler function."""

    def add(self, *options: Option) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self.append((handler, options))
            return handler

        return register


CSV = Option("--csv", "CSV export: a file, a folder or a glob")
EVENTS = Option("--events", "Parquet table of till events")
UPDATES = Option("--updates", "Parquet table of nightly sales batches")
OUTPUT = Option("--output", "where to publish the result")
QUARANTINE = Option("--quarantine", "table for the rows that are set aside")
ALERT_STORE = Option("--alerts", "the alert store")
FORECASTS = Option("--forecasts", "published forecasts, or Parquet forecast documents")
ALERTS = Option("--alerts", "the alert store, or Parquet alert documents")
SEED = Option(
    "--seed", "seed of the random forest", type=int, default=ForestSettings.seed
)

HISTORY = (
    Option(
        "--history", "historical store or Parquet table of daily sales", default=None
    ),
    Option("--history-cassandra", "keyspace.table to fall back on", default=None),
    Option(
        "--history-csv",
        "CSV exports to fall back on, in order",
        nargs="+",
        default=None,
    ),
    Option(
        "--if-unreadable",
        "what to do about a history source that can't be reached",
        choices=["fail", "fall-back"],
        default="fail",
    ),
)

GRAIN = (
    Option(
        "--partition-days",
        "days per partition of a new table",
        type=int,
        default=PartitionSpec.days,
    ),
    Option(
        "--store-buckets",
        "groups of stores in a new table",
        type=int,
        default=PartitionSpec.buckets,
    ),
)

RULES = tuple(
    Option(flag, help_text, type=float, default=default)
    for flag, help_text, default in (
        ("--stock-limit", "units that call for a restock", DemandRules.stock_limit),
        (
            "--baseline-gate",
            "baseline to exceed for a spike or drop",
            DemandRules.baseline_gate,
        ),
        ("--change", "relative change that is a spike or drop", DemandRules.change),
    )
)

SINCE = Option(
    "--since",
    "first day of the period",
    type=dt.date.fromisoformat,
    default=ForecastSettings.since,
)

BASELINE = (
    SINCE,
    Option(
        "--baseline",
        "which moving average to compare with",
        choices=list(BASELINE_COLUMNS),
        default=ForecastSettings.baseline,
    ),
)

STORES = Option(
    "--stores", "store numbers; all if not given", type=int, nargs="+", default=None
)

FORECAST = (
    *BASELINE,
    *RULES,
    STORES,
    Option("--horizon", "days to forecast", type=int, default=ForecastSettings.horizon),
    SEED,
)

WINDOW = (
    Option(
        "--window",
        "window length in seconds",
        type=int,
        default=SurgeRule.window_seconds,
    ),
    Option(
        "--slide", "seconds between windows", type=int, default=SurgeRule.slide_seconds
    ),
)
SURGE = (
    *WINDOW,
    Option(
        "--threshold",
        "units that a surge exceeds",
        type=int,
        default=SurgeRule.threshold,
    ),
)

STREAM = (
    Option("--checkpoint", "shared folder from which the job resumes"),
    Option(
        "--every", "keep running, with a batch every e.g. '10 seconds'", default=None
    ),
)
DEBUG = Option("--debug-rows", "changed rows to print per batch", type=int, default=0)


def load_history_from_args(spark: SparkSession, args: Namespace) -> LoadedHistory:
    """Load sales history from the first usable source among the ``HISTORY`` options."""
    sources = [TableSource("table", args.history)] if args.history else []
    if args.history_cassandra:
        sources.append(CassandraSource("cassandra", args.history_cassandra))
    sources += [CsvSource(path, path) for path in args.history_csv or []]
    history = load_first_usable(
        spark, sources, skip_unreadable=args.if_unreadable == "fall-back"
    )
    if history.source == NO_SOURCE:
        raise FileNotFoundError("none of the --history options leads to any sales")
    return history


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it is missing so that a typo can't publish an empty result."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    return path


def grain_from_args(args: Namespace) -> PartitionSpec:
    return PartitionSpec(args.partition_days, args.store_buckets)


def rules_from_args(args: Namespace) -> DemandRules:
    return DemandRules(args.stock_limit, args.baseline_gate, args.change)


def forecast_settings_from_args(args: Namespace) -> ForecastSettings:
    return ForecastSettings(
        since=args.since,
        stores=args.stores,
        horizon=args.horizon,
        baseline=args.baseline,
        rules=rules_from_args(args),
        forest=ForestSettings(seed=args.seed),
    )


def surge_rule_from_args(args: Namespace) -> SurgeRule:
    return SurgeRule(
        getattr(args, "threshold", SurgeRule.threshold), args.window, args.slide
    )


def stream_options_from_args(args: Namespace) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.every, getattr(args, "debug_rows", 0))
