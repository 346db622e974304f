"""CLI commands for the streaming jobs. Without ``--every``, each stops once it has caught up."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cli import options
from shelfcast.cli.options import (
    CommandRegistry,
    Option,
    stream_options_from_args,
    surge_rule_from_args,
)
from shelfcast.models.forest import ForestSettings
from shelfcast.sources.streams import LINE_FORMATS, stream_parquet_table, stream_lines
from shelfcast.sources.tables import read_parquet_table
from shelfcast.sources.till_lines import parse_till_lines
from shelfcast.streaming.feed_health import FeedHealth
from shelfcast.streaming.first_alerts import FirstAlerts
from shelfcast.streaming.monitor import (
    ALLOWED_LATENESS,
    start_closed_windows,
    start_live_feed,
    start_surge_monitor,
    start_window_totals,
)
from shelfcast.streaming.product_days import DailySpikeDetector, start_daily_totals
from shelfcast.streaming.runner import await_completion
from shelfcast.streaming.scoring import start_scoring, train_if_missing
from shelfcast.streaming.series_baselines import LiveBaselines

COMMANDS = CommandRegistry()

_EVENT_JOB_OPTIONS = (options.EVENTS, options.OUTPUT, *options.STREAM)
_UPDATE_JOB_OPTIONS = (
    options.UPDATES,
    *options.HISTORY,
    options.OUTPUT,
    *options.STREAM,
)
_LATENESS = Option(
    "--lateness", "stop waiting for late events after e.g. '1 hour'", default=None
)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet_table(spark, args.events, "pos_events")


@COMMANDS.add(
    Option("--source", "a path; host:port/topic for kafka; host:port for socket"),
    Option("--format", "the kind of source", choices=LINE_FORMATS, default="text"),
    options.ALERT_STORE,
    *options.STREAM,
    *options.SURGE,
    _LATENESS,
    options.DEBUG,
)
def monitor(spark: SparkSession, args: Namespace) -> dict:
    """Raise real-time surge alerts from raw point-of-sale (POS) lines."""
    events = parse_till_lines(stream_lines(spark, args.source, args.format))
    stream_options = stream_options_from_args(args)
    rule = surge_rule_from_args(args)
    return await_completion(
        start_surge_monitor(events, args.alerts, stream_options, rule, args.lateness)
    )


@COMMANDS.add(
    options.EVENTS,
    Option("--documents", "Parquet alert documents that the store begins with"),
    options.ALERT_STORE,
    *options.STREAM,
    *options.SURGE,
    _LATENESS,
)
def live_feed(spark: SparkSession, args: Namespace) -> dict:
    """Update the dashboard's alert feed with surges detected in POS events."""
    events = _read_event_stream(spark, args)
    documents = read_parquet_table(spark, args.documents, "stored_alerts")
    stream_options = stream_options_from_args(args)
    rule = surge_rule_from_args(args)
    return await_completion(
        start_live_feed(
            events, documents, args.alerts, stream_options, rule, args.lateness
        )
    )


@COMMANDS.add(*_EVENT_JOB_OPTIONS, *options.WINDOW, _LATENESS, options.DEBUG)
def window_totals(spark: SparkSession, args: Namespace) -> dict:
    """Maintain a live table of sliding-window sales per product and store."""
    stream_options = stream_options_from_args(args)
    rule = surge_rule_from_args(args)
    return await_completion(
        start_window_totals(
            _read_event_stream(spark, args),
            args.output,
            stream_options,
            rule,
            args.lateness,
        )
    )


@COMMANDS.add(
    *_EVENT_JOB_OPTIONS,
    *options.WINDOW,
    Option(
        "--lateness", "how long after its end a window closes", default=ALLOWED_LATENESS
    ),
)
def closed_windows(spark: SparkSession, args: Namespace) -> dict:
    """Append each window's final totals once it has closed."""
    stream_options = stream_options_from_args(args)
    rule = surge_rule_from_args(args)
    return await_completion(
        start_closed_windows(
            _read_event_stream(spark, args),
            args.output,
            stream_options,
            rule,
            args.lateness,
        )
    )


@COMMANDS.add(*_EVENT_JOB_OPTIONS, *options.SURGE)
def first_alerts(spark: SparkSession, args: Namespace) -> dict:
    """Record when each surge was first detectable, and whether returns cancelled it."""
    job = FirstAlerts(spark, args.output, surge_rule_from_args(args))
    return await_completion(
        job.start(_read_event_stream(spark, args), stream_options_from_args(args))
    )


@COMMANDS.add(*_EVENT_JOB_OPTIONS, _LATENESS, options.DEBUG)
def daily_totals(spark: SparkSession, args: Namespace) -> dict:
    """Build the daily product sales table from POS events, deduplicating redeliveries."""
    stream_options = stream_options_from_args(args)
    return await_completion(
        start_daily_totals(
            _read_event_stream(spark, args), args.output, stream_options, args.lateness
        )
    )


@COMMANDS.add(
    *_EVENT_JOB_OPTIONS,
    Option(
        "--product-sales", "Parquet table of daily product sales, for the baselines"
    ),
    *options.RULES,
    _LATENESS,
    options.DEBUG,
)
def daily_spikes(spark: SparkSession, args: Namespace) -> dict:
    """Flag products whose sales today spike above their seven-day average."""
    job = DailySpikeDetector(spark, args.output, options.rules_from_args(args))
    product_sales = read_parquet_table(spark, args.product_sales, "product_daily_sales")
    stream_options = stream_options_from_args(args)
    return await_completion(
        job.start(
            _read_event_stream(spark, args),
            product_sales,
            stream_options,
            args.lateness,
        )
    )


@COMMANDS.add(
    Option("--lines", "Parquet table of raw till lines"),
    options.OUTPUT,
    *options.STREAM,
)
def feed_health(spark: SparkSession, args: Namespace) -> dict:
    """Count valid and invalid POS lines per hour, and store the invalid ones."""
    lines = stream_parquet_table(spark, args.lines, "pos_lines")
    return await_completion(
        FeedHealth(spark, args.output).start(lines, stream_options_from_args(args))
    )


@COMMANDS.add(*_UPDATE_JOB_OPTIONS)
def live_baselines(spark: SparkSession, args: Namespace) -> dict:
    """Update each series' latest moving average as batches arrive."""
    updates = stream_parquet_table(spark, args.updates, "sales_updates")
    history = options.load_history_from_args(spark, args).rows
    job = LiveBaselines(spark, args.output)
    return await_completion(job.start(updates, history, stream_options_from_args(args)))


@COMMANDS.add(
    *_UPDATE_JOB_OPTIONS,
    Option("--model", "the stored model; trained if there is none"),
    options.SEED,
)
def score(spark: SparkSession, args: Namespace) -> dict:
    """Score incoming sales batches with a saved random forest model."""
    train_if_missing(
        options.load_history_from_args(spark, args).rows,
        args.model,
        ForestSettings(seed=args.seed),
    )
    updates = stream_parquet_table(spark, args.updates, "sales_updates")
    return await_completion(
        start_scoring(updates, args.model, args.output, stream_options_from_args(args))
    )
