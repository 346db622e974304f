"""Streaming surge detection and windowed sales totals.

A demand surge can cause a stockout long before the nightly forecast reflects it. The monitor sums
each product's sales per store over sliding windows, and alerts as soon as a total exceeds the
threshold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.rules import SurgeRule
from shelfcast.operators.surges import (
    WINDOW_KEY,
    find_surge_candidates,
    compute_window_totals,
)
from shelfcast.sources.documents import parse_alert_documents
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table
from shelfcast.streaming.runner import (
    StreamOptions,
    observe_input_rows,
    apply_watermark,
    start_appends,
    start_upserts,
    state_layout,
    with_late_count,
)

ALLOWED_LATENESS = "2 minutes"

# With four windows per state row, a sale in two windows updates 1.25 rows on average. Much wider
# rows would cost more memory than the lower row count saves.
WINDOWS_PER_ROW = 4

_TOTALS_SCHEMA = (
    "window_start timestamp, window_end timestamp, product_id string, store_id string, "
    "event_count bigint, total_sales bigint"
)


def start_surge_monitor(
    events: DataFrame,
    alerts_path: str,
    options: StreamOptions,
    rule: SurgeRule = SurgeRule(),
    lateness: str | None = None,
) -> StreamingQuery:
    """Keep the alert store's real-time alerts in sync with the surging windows.

    An alert is raised in the batch where its window exceeds the threshold, updated with the total,
    and withdrawn if returns cancel the surge. Without ``lateness`` all late events are counted, at
    the cost of unbounded state; with it, older windows are finalised and evicted from state.
    """
    spark = events.sparkSession
    table = AlertStore(spark, alerts_path).realtime
    # Pack windows into one state row only if they overlap and don't need to expire individually.
    can_pack = rule.window_seconds >= 2 * rule.slide_seconds and not lateness
    preferred = WINDOWS_PER_ROW if can_pack else 1
    windows_per_row = state_layout(
        spark, options, "windows-per-row", preferred, unrecorded=1
    )
    candidates = find_surge_candidates(
        apply_watermark(events, lateness), rule, windows_per_row
    )
    return start_upserts(
        candidates, table, options, withdraw=~rule.is_surge("total_sales")
    )


def start_live_feed(
    events: DataFrame,
    alert_documents: DataFrame,
    alerts_path: str,
    options: StreamOptions,
    rule: SurgeRule = SurgeRule(),
    lateness: str | None = None,
) -> StreamingQuery:
    """Run the surge monitor on an alert store seeded with ``alert_documents``.

    The first run loads them, including duplicates, and surge alerts never overwrite them. The
    dashboard reads its feed from this store, so each batch is visible as soon as it is committed.
    """
    documents_table = AlertStore(events.sparkSession, alerts_path).documents
    if not documents_table.exists():
        documents_table.replace(parse_alert_documents(alert_documents))
    return start_surge_monitor(events, alerts_path, options, rule, lateness)


def start_window_totals(
    events: DataFrame,
    table_path: str,
    options: StreamOptions,
    rule: SurgeRule = SurgeRule(),
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain a table of running totals per window, product and store."""
    table = Table(events.sparkSession, table_path, key=WINDOW_KEY)
    return start_upserts(
        compute_window_totals(apply_watermark(events, lateness), rule), table, options
    )


def start_closed_windows(
    events: DataFrame,
    output_path: str,
    options: StreamOptions,
    rule: SurgeRule = SurgeRule(),
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window's totals once, when event time has passed its end by ``lateness``.

    Closed windows are evicted, so state stays bounded however long the job runs. Events that
    arrive too late for at least one of their windows are reported as ``dropped_as_late``.
    """
    totals = compute_window_totals(
        apply_watermark(observe_input_rows(events), lateness), rule
    )
    totals = with_late_count(totals, events, lateness, rule.first_to_close())
    return start_appends(totals, output_path, options)


def read_closed_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the windows that :func:`start_closed_windows` has emitted so far."""
    return spark.read.schema(_TOTALS_SCHEMA).parquet(output_path)
