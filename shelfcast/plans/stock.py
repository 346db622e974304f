"""Queries that compare stock counts with forecasts and sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.demand_alerts import publish_stock_alerts
from shelfcast.operators.stock import estimate_lost_sales
from shelfcast.plans import sql
from shelfcast.scratch import scratch_folder
from shelfcast.sources.documents import read_forecasts
from shelfcast.sources.tables import read_table
from shelfcast.storage.alert_store import AlertStore

_STOCK_COUNTS_CTE = """counts AS (
    SELECT * FROM stock_levels WHERE COLUMNS(*) IS NOT NULL AND isfinite(on_hand)
)"""


def stock_cover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return alerts for series whose forecast demand exceeds the latest stock count."""
    alerts_path = scratch_folder(spark, "stock-alerts")
    stock = read_table(spark, data_dir, "stock_levels")
    publish_stock_alerts(stock, read_forecasts(spark, data_dir), alerts_path)
    return AlertStore(spark, alerts_path).stock.read().drop("message")


STOCK_COVER_ALERTS_SQL = f"""
WITH {_STOCK_COUNTS_CTE}, {sql.CURRENT_FORECASTS},
shelves AS (
    SELECT DISTINCT ON (store_nbr, family) store_nbr, family, stock_date,
        greatest(on_hand, 0) AS on_hand
    FROM counts ORDER BY stock_date DESC, count_id DESC
),
demand AS (
    SELECT *, sum(greatest(predicted_sales, 0)) OVER (
        PARTITION BY store_nbr, family ORDER BY forecast_date
    ) AS so_far
    FROM shelves JOIN current_forecasts USING (store_nbr, family) WHERE forecast_date > stock_date
)
SELECT store_nbr, family, stock_date, on_hand,
    min(forecast_date) FILTER (so_far > on_hand) AS alert_date, 'RESTOCK' AS alert_type,
    (count(*) FILTER (so_far <= on_hand))::INT AS covered_days,
    max(so_far) AS forecast_units, max(so_far) - on_hand AS shortfall_units
FROM demand GROUP BY store_nbr, family, stock_date, on_hand HAVING max(so_far) > on_hand
"""


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost sales for each stockout day and flag days that resemble a drop in demand."""
    history = read_table(spark, data_dir, "sales_history")
    return estimate_lost_sales(read_table(spark, data_dir, "stock_levels"), history)


LOST_SALES_SQL = f"""
WITH {_STOCK_COUNTS_CTE}, {sql.DAILY},
outs AS (
    SELECT store_nbr, family, stock_date AS sale_date FROM counts
    GROUP BY ALL HAVING arg_max(on_hand, count_id) <= 0
),
stocked AS (SELECT * FROM daily ANTI JOIN outs USING (store_nbr, family, sale_date)),
levels AS (
    SELECT outs.*, (list(sales ORDER BY stocked.sale_date DESC))[:7] AS week
    FROM outs LEFT JOIN stocked ON stocked.store_nbr = outs.store_nbr
        AND stocked.family = outs.family AND stocked.sale_date < outs.sale_date
    GROUP BY ALL
)
SELECT store_nbr, family, sale_date AS stock_date, sales, list_avg(week) AS baseline,
    list_count(week)::INT AS baseline_days,
    if(sales > baseline, 0, baseline - sales) AS lost_units,
    coalesce(baseline > 10 AND (sales - baseline) / baseline < -0.3, false) AS looks_like_drop
FROM levels LEFT JOIN daily USING (store_nbr, family, sale_date)
"""
