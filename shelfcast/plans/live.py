"""Queries on POS events and streamed batches. Streaming queries process all available input."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.rules import SurgeRule
from shelfcast.jobs.backfill import backfill_surge_alerts
from shelfcast.jobs.dashboard import live_feed
from shelfcast.operators import surges
from shelfcast.operators.quantiles import compute_threshold_profile
from shelfcast.plans import sql
from shelfcast.plans.dashboard import ALERT_FEED_SQL
from shelfcast.scratch import scratch_folder
from shelfcast.sources.streams import Replay, stream_table
from shelfcast.sources.tables import read_table
from shelfcast.sources.till_lines import parse_till_lines
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table
from shelfcast.streaming import monitor
from shelfcast.streaming.feed_health import FeedHealth
from shelfcast.streaming.first_alerts import FirstAlerts
from shelfcast.streaming.product_days import DailySpikeDetector, start_daily_totals
from shelfcast.streaming.runner import (
    NO_DELAY_INTERVAL,
    StreamOptions,
    await_completion,
    run_replay,
)
from shelfcast.streaming.series_baselines import LiveBaselines


def _prepare_stream_run(
    spark: SparkSession, purpose: str, every: str | None = None
) -> tuple[str, StreamOptions]:
    """Return a new output path and stream options with a new checkpoint location."""
    work_dir = scratch_folder(spark, purpose)
    return f"{work_dir}/output", StreamOptions(f"{work_dir}/checkpoint", every)


def spike_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw POS lines through the surge monitor and return the real-time alerts."""
    output_path, options = _prepare_stream_run(spark, "surge-monitor")
    events = parse_till_lines(stream_table(spark, data_dir, "pos_lines"))
    await_completion(monitor.start_surge_monitor(events, output_path, options))
    return AlertStore(spark, output_path).realtime.read()


LINE_SURGE_ALERTS_SQL = f"""
WITH {sql.TILL_EVENTS}, {sql.sliding_window_ctes("till_events")} {sql.SURGE_ALERTS}
"""


def spike_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the real-time alerts from archived events in one batch and return them."""
    alerts_path = scratch_folder(spark, "backfill")
    backfill_surge_alerts(read_table(spark, data_dir, "pos_events"), alerts_path)
    return AlertStore(spark, alerts_path).realtime.read()


EVENT_SURGE_ALERTS_SQL = (
    f"WITH {sql.sliding_window_ctes('pos_events')} {sql.SURGE_ALERTS}"
)


def live_alert_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's live feed from stored alerts and surges in the POS event stream."""
    output_path, options = _prepare_stream_run(spark, "live-feed")
    events = stream_table(spark, data_dir, "pos_events")
    stored_alerts = read_table(spark, data_dir, "stored_alerts")
    await_completion(
        monitor.start_live_feed(events, stored_alerts, output_path, options)
    )
    return live_feed(spark, output_path).drop("icon")


LIVE_ALERT_FEED_SQL = f"""
SELECT * EXCLUDE (icon) FROM ({ALERT_FEED_SQL})
UNION ALL
SELECT NULL, product_id, store_id, alert_date, alert_type, message, severity,
    alert_type || ': ' || product_id || ' (Store ' || store_id || ')'
FROM ({EVENT_SURGE_ALERTS_SQL})
"""


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streamed sales per product and store in one-minute windows sliding every 30 seconds."""
    output_path, options = _prepare_stream_run(spark, "window-totals")
    events = stream_table(spark, data_dir, "pos_events")
    await_completion(monitor.start_window_totals(events, output_path, options))
    return Table(spark, output_path).read()


WINDOW_TOTALS_SQL = f"WITH {sql.sliding_window_ctes('pos_events')} SELECT * FROM totals"


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events in arrival order and return the windows closed by a two-minute watermark."""
    output_path, options = _prepare_stream_run(
        spark, "closed-windows", every=NO_DELAY_INTERVAL
    )
    replay = Replay(read_table(spark, data_dir, "pos_events"), ["received_at"])
    run_replay(
        monitor.start_closed_windows(replay.stream, output_path, options), replay
    )
    return monitor.read_closed_windows(spark, output_path)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected lines in the POS feed per hour."""
    output_path, options = _prepare_stream_run(spark, "feed-health")
    health = FeedHealth(spark, output_path)
    await_completion(health.start(stream_table(spark, data_dir, "pos_lines"), options))
    return health.hourly_counts()


LINE_STATUS_COUNTS_SQL = f"""
WITH {sql.TILL_EVENTS}
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS received_hour,
    CASE WHEN NOT is_object THEN 'not_object' WHEN event_time IS NULL THEN 'no_timestamp'
        WHEN sales IS NULL THEN 'no_sales' WHEN product_id IS NULL OR store_id IS NULL THEN 'no_id'
        ELSE 'ok' END AS status,
    count(*) AS line_count
FROM till_events GROUP BY ALL
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the POS stream into daily product sales, deduplicating redelivered events."""
    output_path, options = _prepare_stream_run(spark, "daily-totals")
    await_completion(
        start_daily_totals(
            stream_table(spark, data_dir, "pos_events"), output_path, options
        )
    )
    return Table(spark, output_path).read()


DAILY_PRODUCT_TOTALS_SQL = """
SELECT make_timestamp(epoch_us(event_time))::DATE AS sale_date, product_id, store_id,
    sum(sales)::BIGINT AS sales, count(*) AS event_count
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM pos_events WHERE COLUMNS(*) IS NOT NULL)
GROUP BY ALL
"""


def stream_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's streamed sales exceed its seven-day average by more than 30%."""
    output_path, options = _prepare_stream_run(spark, "daily-spikes")
    detector = DailySpikeDetector(spark, output_path)
    events = stream_table(spark, data_dir, "pos_events")
    await_completion(
        detector.start(
            events, read_table(spark, data_dir, "product_daily_sales"), options
        )
    )
    return detector.alerts.read()


DAILY_SPIKES_SQL = f"""
WITH {sql.PRODUCT_DAILY},
usual AS (
    SELECT product_id, store_id,
        list_avg(list(sales::DOUBLE ORDER BY sale_date DESC)[:7]) AS baseline
    FROM product_daily GROUP BY product_id, store_id
),
today AS (
    SELECT product_id, store_id, make_timestamp(epoch_us(event_time))::DATE AS sale_date,
        sum(sales)::BIGINT AS total_sales
    FROM pos_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT *, (total_sales - baseline) / baseline AS relative_change
FROM today JOIN usual USING (product_id, store_id)
WHERE baseline > 10 AND relative_change > 0.30::DOUBLE
"""


def stream_series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the nightly batches and return the latest moving average for each series."""
    output_path, options = _prepare_stream_run(spark, "live-baselines")
    baselines = LiveBaselines(spark, output_path)
    updates = stream_table(spark, data_dir, "sales_updates")
    await_completion(
        baselines.start(updates, read_table(spark, data_dir, "sales_history"), options)
    )
    return baselines.read()


LATEST_BASELINES_SQL = f"""
WITH {sql.LATEST_REVISIONS},
latest AS (
    SELECT * FROM winners
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY sale_date DESC) <= 7
)
SELECT store_nbr, family, max(sale_date) AS last_date,
    (count(*) FILTER (isfinite(sales)))::INTEGER AS values_used,
    avg(sales) FILTER (isfinite(sales)) AS latest_ma
FROM latest GROUP BY store_nbr, family
"""


def stream_first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each POS surge was first detectable and whether its alert was withdrawn."""
    output_path, options = _prepare_stream_run(spark, "first-alerts")
    first_alerts = FirstAlerts(spark, output_path)
    await_completion(
        first_alerts.start(stream_table(spark, data_dir, "pos_events"), options)
    )
    return first_alerts.alerts.read()


FIRST_ALERTS_SQL = f"""
WITH {sql.sliding_window_ctes("pos_events")},
running AS (
    SELECT window_end, product_id, store_id, received_at,
        (sum(sales) OVER (one_window ORDER BY received_at))::BIGINT AS so_far,
        (sum(sales) OVER one_window)::BIGINT AS final_total
    FROM windowed WINDOW one_window AS (PARTITION BY window_end, product_id, store_id)
)
SELECT window_end, product_id, store_id,
    make_timestamp(epoch_us(min(received_at))) AS first_alert_at,
    arg_min(so_far, received_at) AS total_at_alert, final_total, final_total <= 50 AS withdrawn
FROM running WHERE so_far > 50 GROUP BY ALL
"""


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent alert windows into one row per surge episode."""
    return surges.find_surge_episodes(read_table(spark, data_dir, "pos_events"))


SURGE_EPISODES_SQL = f"""
WITH {sql.sliding_window_ctes("pos_events")},
hot AS (
    SELECT *, coalesce(window_start > lag(window_end) OVER (
        PARTITION BY product_id, store_id ORDER BY window_start
    ), true) AS opens
    FROM totals WHERE total_sales > 50
),
labelled AS (
    SELECT *, max(window_start) FILTER (opens) OVER (
        PARTITION BY product_id, store_id ORDER BY window_start
    ) AS episode_start
    FROM hot
),
episodes AS (
    SELECT product_id, store_id, episode_start, max(window_end) AS episode_end,
        count(*) AS window_count, max(total_sales) AS peak_total
    FROM labelled GROUP BY ALL
)
SELECT episodes.*, sum(sales)::BIGINT AS units
FROM episodes JOIN pos_events
    ON pos_events.product_id IS NOT DISTINCT FROM episodes.product_id
    AND pos_events.store_id IS NOT DISTINCT FROM episodes.store_id
    AND epoch_us(event_time) >= epoch_us(episode_start)
    AND epoch_us(event_time) < epoch_us(episode_end)
GROUP BY ALL
"""


def event_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise POS event arrival delays per store."""
    return surges.lateness_by_store(read_table(spark, data_dir, "pos_events"))


EVENT_LATENESS_SQL = """
SELECT store_id, count(*) AS event_count, count(*) - count(delay) AS untimed,
    count(*) FILTER (delay < 0) AS clock_ahead, count(*) FILTER (delay > 30) AS over_30s,
    count(*) FILTER (delay > 120) AS over_2m, count(*) FILTER (delay > 600) AS over_10m,
    count(*) FILTER (delay > 3600) AS over_1h, max(delay) AS max_delay_seconds
FROM (
    SELECT store_id, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM pos_events
)
GROUP BY store_id
"""


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of one-minute totals per store to evaluate the surge threshold."""
    rule = SurgeRule()
    totals = surges.compute_window_totals(
        read_table(spark, data_dir, "pos_events").dropna(), rule
    )
    profile = compute_threshold_profile(
        totals, "store_id", "total_sales", rule.threshold
    )
    return profile.withColumnsRenamed(
        {"row_count": "window_count", "maximum": "max_total"}
    )
