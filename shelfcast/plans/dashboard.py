"""Queries for the dashboard's KPIs and panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.dashboard import Dashboard
from shelfcast.operators import kpis, panels
from shelfcast.plans import sql
from shelfcast.schemas import SERIES_DAY_KEY
from shelfcast.scratch import scratch_folder
from shelfcast.sources.documents import read_alerts, read_forecasts
from shelfcast.sources.tables import read_table


def _load_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.compute_series_totals(read_table(spark, data_dir, "sales_history"))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard panel tables and return the series overview."""
    dashboard = Dashboard(spark, scratch_folder(spark, "dashboard"))
    dashboard.refresh(
        read_table(spark, data_dir, "sales_history"),
        read_forecasts(spark, data_dir),
        read_alerts(spark, data_dir),
    )
    return dashboard.panel("series_overview")


SERIES_OVERVIEW_SQL = f"""
WITH {sql.FORECASTS},
sold AS (
    SELECT store_nbr, family, count(*) AS history_rows,
        sum(sales) FILTER (NOT isnan(sales)) AS total_sales,
        min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM sales_history GROUP BY ALL
),
expected AS (
    SELECT store_nbr, family, count(forecast_date) AS forecast_rows,
        sum(predicted_sales) FILTER (forecast_date IS NOT NULL AND isfinite(predicted_sales))
            AS forecast_total
    FROM forecasts GROUP BY ALL
),
raised AS (
    SELECT store_nbr, family, count(*) FILTER (alert_type = 'RESTOCK') AS restocks,
        count(*) FILTER (alert_type = 'SPIKE') AS spikes,
        count(*) FILTER (alert_type = 'DROP') AS drops
    FROM stored_alerts GROUP BY ALL
)
SELECT store_nbr, family, coalesce(history_rows, 0) AS history_rows,
    coalesce(total_sales, 0) AS total_sales, first_date, last_date,
    coalesce(forecast_rows, 0) AS forecast_rows, forecast_total,
    coalesce(restocks, 0) AS restock_alerts, coalesce(spikes, 0) AS spike_alerts,
    coalesce(drops, 0) AS drop_alerts
FROM sold FULL JOIN expected USING (store_nbr, family) FULL JOIN raised USING (store_nbr, family)
WHERE store_nbr IS NOT NULL AND family IS NOT NULL
"""


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall KPIs: total sales and the number of product families and stores."""
    return kpis.compute_overall_kpis(_load_series_totals(spark, data_dir))


_KPI_AGGREGATES = """count(*) AS row_count,
    coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS total_sales,
    count(DISTINCT store_nbr) AS stores, count(DISTINCT family) AS families"""

SALES_KPIS_SQL = f"""
SELECT row_count, total_sales,
    format('{{:,}}', try_cast(round_even(total_sales, 0) AS BIGINT)) AS total_sales_text,
    families, stores
FROM (SELECT {_KPI_AGGREGATES} FROM sales_history)
"""


def kpis_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs at the chain, store, family and series levels."""
    return kpis.compute_kpis_by_level(_load_series_totals(spark, data_dir))


KPIS_BY_LEVEL_SQL = f"""
SELECT ['series', 'store', 'family', 'all'][grouping(store_nbr, family) + 1] AS level,
    store_nbr, family, {_KPI_AGGREGATES}
FROM sales_history WHERE store_nbr IS NOT NULL AND family IS NOT NULL
GROUP BY CUBE (store_nbr, family)
"""


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and overall KPIs, using sketches for approximate distinct counts."""
    return kpis.estimate_monthly_kpis(read_table(spark, data_dir, "sales_history"))


def selector_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store and family selector options in order of first appearance."""
    return kpis.get_selector_choices(_load_series_totals(spark, data_dir))


SELECTOR_VALUES_SQL = """
SELECT 'store_nbr' AS dimension, store_nbr::TEXT AS choice,
    row_number() OVER (ORDER BY min(id)) AS list_position
FROM sales_history WHERE store_nbr IS NOT NULL GROUP BY store_nbr
UNION ALL
SELECT 'family', family, row_number() OVER (ORDER BY min(id))
FROM sales_history WHERE family IS NOT NULL GROUP BY family
"""


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend chart's history and forecast points for each selected series."""
    points = panels.build_selected_trends(
        read_table(spark, data_dir, "sales_history"),
        read_forecasts(spark, data_dir),
        read_table(spark, data_dir, "dashboard_picks"),
    )
    return points.withColumn("point_no", F.col("point_no").cast("int"))


SERIES_TREND_SQL = f"""
WITH {sql.FORECASTS}
SELECT store_nbr, family, 'Historical Sales' AS kind,
    (row_number() OVER (PARTITION BY store_nbr, family ORDER BY sale_date, id))::INTEGER
        AS point_no,
    sale_date AS point_date, sales AS units
FROM sales_history SEMI JOIN dashboard_picks USING (store_nbr, family) WHERE sale_date IS NOT NULL
UNION ALL
SELECT store_nbr, family, 'Forecasted Sales',
    (row_number() OVER (PARTITION BY store_nbr, family ORDER BY forecast_date, doc_id))::INTEGER,
    forecast_date, predicted_sales
FROM forecasts SEMI JOIN dashboard_picks USING (store_nbr, family) WHERE forecast_date IS NOT NULL
"""


def series_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest history rows per series for the raw data panel."""
    latest_rows = panels.get_latest_history(
        read_table(spark, data_dir, "sales_history")
    )
    return latest_rows.select("id", *SERIES_DAY_KEY, "sales", "onpromotion", "recency")


SERIES_LATEST_ROWS_SQL = f"""
WITH {sql.KEYED}
SELECT id, store_nbr, family, sale_date, sales, onpromotion, (row_number() OVER (
    PARTITION BY store_nbr, family ORDER BY sale_date DESC, id DESC
))::INTEGER AS recency
FROM keyed QUALIFY recency <= 10
"""


def latest_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently stored forecast documents for the forecast panel."""
    return panels.latest_forecasts(read_forecasts(spark, data_dir))


LATEST_FORECAST_ROWS_SQL = f"""
WITH {sql.FORECASTS}
SELECT (row_number() OVER (ORDER BY doc_id DESC))::INTEGER AS recency,
    store_nbr, family, forecast_date, predicted_sales
FROM forecasts QUALIFY recency <= 10
"""


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored batch and real-time alerts into one typed, labelled feed."""
    return panels.build_alert_feed(read_alerts(spark, data_dir)).select(
        "doc_id", *panels.FEED_COLUMNS
    )


ALERT_FEED_SQL = f"""
SELECT doc_id, coalesce(family, product_id) AS item, coalesce(store_nbr::TEXT, store_id) AS store,
    coalesce({sql.parse_timestamp("alert_date")}, ({sql.parse_date("alert_date")})::TIMESTAMP)
        AS alert_time,
    alert_type, message, severity,
    alert_type || ': ' || item || ' (Store ' || store || ')' AS label,
    CASE alert_type WHEN 'RESTOCK' THEN '📦' WHEN 'SPIKE' THEN '🔥' WHEN 'REALTIME_SPIKE' THEN '⚡'
        ELSE '📉' END AS icon
FROM stored_alerts
"""
