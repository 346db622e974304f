"""Queries that filter, clean and resample the sales history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, daily
from shelfcast.operators.features import PERIOD_START
from shelfcast.plans import sql
from shelfcast.sources.tables import read_table


def picked_store_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent sales history for the stores selected by dashboard users."""
    history = read_table(spark, data_dir, "sales_history")
    selected_stores = read_table(spark, data_dir, "dashboard_picks")
    return cleaning.filter_sales(history, since=PERIOD_START, stores=selected_stores)


PICKED_STORE_PERIOD_SQL = """
SELECT * FROM sales_history
WHERE sale_date >= DATE '2017-07-01' AND store_nbr IN (SELECT store_nbr FROM dashboard_picks)
"""


def complete_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales history rows that contain a null or NaN."""
    return cleaning.drop_incomplete(read_table(spark, data_dir, "sales_history"))


COMPLETE_SALES_ROWS_SQL = """
SELECT * FROM sales_history WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(sales)
"""


def daily_sales_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales history and aggregate it to one row per series and day."""
    return daily.deduplicated_daily_totals(read_table(spark, data_dir, "sales_history"))


DAILY_SALES_GRAIN_SQL = f"""
WITH {sql.KEYED},
marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_nbr, family, sale_date, sales, onpromotion ORDER BY id
    ) = 1 AS is_first
    FROM keyed
)
SELECT store_nbr, family, sale_date,
    sum(sales) FILTER (is_first AND isfinite(sales)) AS sales,
    (sum(onpromotion) FILTER (is_first))::BIGINT AS onpromotion,
    count(*) AS source_rows, count(*) FILTER (is_first) AS distinct_rows
FROM marked GROUP BY store_nbr, family, sale_date
"""


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per store, how many sales history rows cleaning would drop and why."""
    return cleaning.build_quality_report(read_table(spark, data_dir, "sales_history"))


HISTORY_QUALITY_SQL = f"""
SELECT store_nbr, count(*) AS row_count,
    count(*) - count(sale_date) AS null_dates,
    count(*) - count(family) AS null_families,
    count(*) - count(onpromotion) AS null_promotions,
    count(*) FILTER (sales IS NULL OR isnan(sales)) AS missing_sales,
    count(*) FILTER (sales < 0) AS negative_sales,
    count(*) - count(onpromotion) FILTER ({sql.KEY_NOT_NULL} AND NOT isnan(sales)) AS incomplete_rows,
    count(sale_date::TEXT || family) - count(DISTINCT sale_date::TEXT || family) AS repeated_days
FROM sales_history GROUP BY store_nbr
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a series has no sales data."""
    return daily.find_gaps(
        daily.daily_totals(read_table(spark, data_dir, "sales_history"))
    )


SERIES_GAPS_SQL = f"""
WITH {sql.DAILY},
steps AS (
    SELECT *, lag(sale_date) OVER (PARTITION BY store_nbr, family ORDER BY sale_date) AS day_before
    FROM daily
)
SELECT store_nbr, family, day_before + 1 AS gap_start, sale_date - 1 AS gap_end,
    (sale_date - day_before - 1)::INTEGER AS missing_days
FROM steps WHERE sale_date - day_before > 1
"""


def series_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing days between the first and last date of each series."""
    return daily.fill_calendar(
        daily.daily_totals(read_table(spark, data_dir, "sales_history"))
    )


FILLED_CALENDAR_SQL = f"""
WITH {sql.DAILY},
calendar AS (
    SELECT store_nbr, family,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily GROUP BY store_nbr, family
)
SELECT store_nbr, family, sale_date, coalesce(daily.sales, 0) AS sales,
    daily.sales IS NULL AS is_filled
FROM calendar LEFT JOIN daily USING (store_nbr, family, sale_date)
"""
