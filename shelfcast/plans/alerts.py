"""Queries that publish, tune and evaluate forecasts and their restock, spike and drop alerts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.demand_alerts import publish_demand_alerts
from shelfcast.jobs.documents import compact_realtime_alerts, publish_forecast_snapshot
from shelfcast.operators import alerts, hindsight, panels, restock
from shelfcast.operators.cleaning import filter_sales
from shelfcast.operators.daily import daily_totals
from shelfcast.operators.features import PERIOD_START, compute_period_baselines
from shelfcast.operators.views import register_demand_views
from shelfcast.plans import sql
from shelfcast.scratch import scratch_folder
from shelfcast.sources.documents import read_alerts, read_forecasts
from shelfcast.sources.streams import stream_table
from shelfcast.sources.tables import read_table
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table
from shelfcast.streaming.monitor import start_surge_monitor
from shelfcast.streaming.runner import StreamOptions, await_completion


def _forecasts_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "sales_history")
    return alerts.join_history_baselines(read_forecasts(spark, data_dir), history)


def demand_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish batch alerts for the stored forecasts and return them with their messages."""
    alerts_path = scratch_folder(spark, "alerts")
    history = read_table(spark, data_dir, "sales_history")
    publish_demand_alerts(history, read_forecasts(spark, data_dir), alerts_path)
    published = AlertStore(spark, alerts_path).batch.read()
    return published.select(
        "doc_id", "family", "store_nbr", "alert_date", "alert_type", "message"
    )


DEMAND_ALERTS_SQL = f"""
WITH {sql.FORECASTS_WITH_BASELINES},
judged AS (
    SELECT *, {sql.demand_class("predicted_sales", "max_ma")} AS alert_type,
        round(try_cast(predicted_sales::TEXT AS DECIMAL(38, 18)), 1) AS units,
        round(try_cast(((predicted_sales - max_ma) / max_ma * 100)::TEXT AS DECIMAL(38, 18)), 1)
            AS change
    FROM compared
)
SELECT doc_id, family, store_nbr, forecast_date AS alert_date, alert_type,
    CASE alert_type
        WHEN 'RESTOCK' THEN 'High demand predicted (' || units || '). Check stock levels.'
        WHEN 'SPIKE' THEN 'Demand Spike: ' || change || '% increase expected.'
        WHEN 'DROP' THEN 'Demand Drop: ' || change || '% decrease expected.'
    END AS message
FROM judged WHERE alert_type <> 'NORMAL'
"""


def forecast_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid forecast documents as a typed snapshot and return it."""
    work_dir = scratch_folder(spark, "forecast-snapshot")
    documents = read_table(spark, data_dir, "stored_forecasts")
    publish_forecast_snapshot(
        documents, f"{work_dir}/forecasts", f"{work_dir}/quarantine"
    )
    return Table(spark, f"{work_dir}/forecasts").read()


FORECAST_SNAPSHOT_SQL = f"WITH {sql.CURRENT_FORECASTS} SELECT * FROM current_forecasts"


def shared_alert_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batch and streaming alerts concurrently to one alert store and return its feed."""
    work_dir = scratch_folder(spark, "shared-alerts")
    alerts_path = f"{work_dir}/alerts"
    events = stream_table(spark, data_dir, "pos_events")
    monitor = start_surge_monitor(
        events, alerts_path, StreamOptions(f"{work_dir}/checkpoint")
    )
    try:
        history = read_table(spark, data_dir, "sales_history")
        publish_demand_alerts(history, read_forecasts(spark, data_dir), alerts_path)
        await_completion(monitor)
    finally:
        monitor.stop()
    feed = panels.build_alert_feed(AlertStore(spark, alerts_path).read())
    return feed.select("item", "store", "alert_time", "alert_type", "units", "severity")


SHARED_ALERT_FEED_SQL = f"""
WITH {sql.FORECASTS_WITH_BASELINES}, {sql.sliding_window_ctes("pos_events")}
SELECT family AS item, store_nbr::TEXT AS store, forecast_date::TIMESTAMP AS alert_time,
    {sql.demand_class("predicted_sales", "max_ma")} AS alert_type,
    predicted_sales AS units, NULL AS severity
FROM compared WHERE alert_type <> 'NORMAL'
UNION ALL
SELECT product_id, store_id, window_end, 'REALTIME_SPIKE', total_sales, 'CRITICAL'
FROM totals WHERE total_sales > 50
"""


def realtime_alert_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored real-time alerts by product, store and window."""
    output_path = scratch_folder(spark, "compacted-alerts")
    compact_realtime_alerts(read_table(spark, data_dir, "stored_alerts"), output_path)
    return Table(spark, output_path).read()


COMPACTED_ALERTS_SQL = f"""
WITH realtime AS (
    SELECT product_id, store_id, {sql.parse_timestamp("alert_date")} AS alert_time, doc_id,
        try_cast(regexp_extract(message, '^[^0-9]*([0-9]{{1,18}})([^0-9]|$)', 1) AS BIGINT)
            AS total_sales,
        message
    FROM stored_alerts WHERE alert_type = 'REALTIME_SPIKE'
)
SELECT *, count(*) OVER (PARTITION BY product_id, store_id, alert_time) AS copies
FROM realtime WHERE alert_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, store_id, alert_time ORDER BY total_sales DESC NULLS LAST, doc_id DESC
) = 1
"""


def restock_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's families whose forecast exceeds the stock limit, largest excess first."""
    return restock.rank_restocks(read_forecasts(spark, data_dir))


RESTOCK_PRIORITIES_SQL = f"""
WITH {sql.CURRENT_FORECASTS},
short AS (
    SELECT store_nbr, family, count(*) AS restock_days, min(forecast_date) AS first_date,
        max(predicted_sales) AS peak_sales, sum(predicted_sales - 500) AS excess_units
    FROM current_forecasts WHERE predicted_sales > 500 GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY store_nbr ORDER BY excess_units DESC, family))::INTEGER
        AS priority
FROM short
"""


def stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' target stock over its forecast horizon, including safety stock."""
    period_sales = filter_sales(
        read_table(spark, data_dir, "sales_history"), since=PERIOD_START
    )
    return restock.compute_stock_targets(
        read_forecasts(spark, data_dir), daily_totals(period_sales)
    )


STOCK_TARGETS_SQL = f"""
WITH {sql.CURRENT_FORECASTS}, {sql.DAILY},
demand AS (
    SELECT store_nbr, family, count(*) AS forecast_days,
        sum(greatest(predicted_sales, 0)) AS forecast_units
    FROM current_forecasts GROUP BY ALL
),
swings AS (
    SELECT store_nbr, family, var_samp(sales) AS variance
    FROM daily WHERE sale_date >= DATE '2017-07-01' GROUP BY ALL
)
SELECT demand.*, 1.6448536269514722 * sqrt(variance * forecast_days) AS safety_stock,
    forecast_units + coalesce(safety_stock, 0) AS target_stock
FROM demand LEFT JOIN swings USING (store_nbr, family)
"""


def observed_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days in the history on which actual sales triggered an alert rule."""
    return alerts.detect_observed_alerts(
        daily_totals(read_table(spark, data_dir, "sales_history"))
    )


OBSERVED_DEMAND_ALERTS_SQL = f"""
WITH {sql.DAILY},
averaged AS (
    SELECT *, avg(sales) OVER (
        PARTITION BY store_nbr, family ORDER BY sale_date ROWS 6 PRECEDING
    ) AS moving_avg_7d
    FROM daily
)
SELECT *, (sales - moving_avg_7d) / nullif(moving_avg_7d, 0) AS relative_change,
    {sql.demand_class("sales", "moving_avg_7d")} AS alert_type
FROM averaged WHERE alert_type <> 'NORMAL'
"""


def demand_alert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each series' consecutive daily alerts of the same type into one row per run."""
    return alerts.group_consecutive_alerts(observed_demand_alerts(spark, data_dir))


DEMAND_ALERT_RUNS_SQL = f"""
SELECT store_nbr, family, alert_type, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*) AS day_count, sum(sales) AS total_sales
FROM (
    SELECT *, sale_date - (row_number() OVER (
        PARTITION BY store_nbr, family, alert_type ORDER BY sale_date
    ))::INTEGER AS run
    FROM ({OBSERVED_DEMAND_ALERTS_SQL})
)
GROUP BY store_nbr, family, alert_type, run
"""


def alert_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with batch alert coverage gaps due to a missing forecast or baseline."""
    baselines = compute_period_baselines(read_table(spark, data_dir, "sales_history"))
    return alerts.find_alert_coverage_gaps(read_forecasts(spark, data_dir), baselines)


ALERT_BLIND_SPOTS_SQL = f"""
WITH {sql.BASELINES}, {sql.FORECASTS},
usable AS (SELECT * FROM forecasts WHERE COLUMNS(*) IS NOT NULL AND isfinite(predicted_sales))
SELECT store_nbr, family, 'forecast' AS missing, last_date, latest_ma, NULL AS peak_forecast
FROM baselines ANTI JOIN usable USING (store_nbr, family)
UNION ALL
SELECT store_nbr, family, 'baseline', NULL, NULL, max(predicted_sales)
FROM usable ANTI JOIN baselines USING (store_nbr, family) GROUP BY store_nbr, family
"""


def demand_classes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the SQL view that classifies each forecast against both baselines."""
    return register_demand_views(_forecasts_with_baselines(spark, data_dir))


DEMAND_CLASSES_SQL = f"""
WITH {sql.FORECASTS_WITH_BASELINES}
SELECT *, {sql.demand_class("predicted_sales", "max_ma")} AS class_by_max,
    {sql.demand_class("predicted_sales", "latest_ma")} AS class_by_latest
FROM compared
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by type for the stored forecasts under 27 threshold combinations."""
    return alerts.sweep_thresholds(_forecasts_with_baselines(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.FORECASTS_WITH_BASELINES},
settings AS (
    SELECT [250, 500, 1000][n // 9 + 1] AS stock_limit,
        [5, 10, 20][n // 3 % 3 + 1] AS baseline_gate,
        [20, 30, 50][n % 3 + 1] AS change_percent
    FROM range(27) AS combination(n)
),
changes AS (SELECT *, (predicted_sales - max_ma) / max_ma AS change FROM compared),
counted AS (
    SELECT *,
        (SELECT count(*) FROM changes WHERE predicted_sales > stock_limit) AS restocks,
        (SELECT count(*) FROM changes WHERE predicted_sales <= stock_limit
            AND max_ma > baseline_gate AND change > change_percent / 100) AS spikes,
        (SELECT count(*) FROM changes WHERE predicted_sales <= stock_limit
            AND max_ma > baseline_gate AND change < -change_percent / 100) AS drops
    FROM settings
)
SELECT *, (SELECT count(*) FROM changes) - restocks - spikes - drops AS normals FROM counted
"""


def alert_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of past batch alerts confirmed by sales, per family and alert type."""
    history = read_table(spark, data_dir, "sales_history")
    return hindsight.compute_hit_rates(read_alerts(spark, data_dir), history)


ALERT_HIT_RATES_SQL = f"""
WITH {sql.DAILY},
raised AS (
    SELECT DISTINCT store_nbr, family, {sql.parse_date("alert_date")} AS sale_date, alert_type
    FROM stored_alerts WHERE alert_type IN ('RESTOCK', 'SPIKE', 'DROP') AND {sql.KEY_NOT_NULL}
),
outcomes AS (
    SELECT *, avg(sales) OVER (
        PARTITION BY store_nbr, family ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual
    FROM daily
)
SELECT family, alert_type, count(*) AS alerts, count(sales) AS checked,
    count(*) FILTER (CASE alert_type
        WHEN 'RESTOCK' THEN sales > 500
        WHEN 'SPIKE' THEN usual > 10 AND (sales - usual) / usual > 0.30::DOUBLE
        ELSE usual > 10 AND (sales - usual) / usual < -0.30::DOUBLE
    END) AS confirmed,
    confirmed / nullif(checked, 0) AS hit_rate
FROM raised LEFT JOIN outcomes USING (store_nbr, family, sale_date) GROUP BY family, alert_type
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored forecasts' error metrics against actual sales, per family and day."""
    history = read_table(spark, data_dir, "sales_history")
    return hindsight.compute_forecast_errors(read_forecasts(spark, data_dir), history)


FORECAST_ACCURACY_SQL = f"""
WITH {sql.CURRENT_FORECASTS}, {sql.DAILY},
errors AS (
    SELECT family, forecast_date, predicted_sales - sales AS error
    FROM current_forecasts JOIN daily USING (store_nbr, family) WHERE sale_date = forecast_date
)
SELECT family, forecast_date, count(*) AS compared, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM errors GROUP BY ALL
"""
