"""Queries on how sales vary by weekday, month, promotion and family."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import is_finite
from shelfcast.functions.rules import DemandRules
from shelfcast.operators import seasonality
from shelfcast.operators.cleaning import filter_valid_sales, filter_trainable_rows
from shelfcast.operators.quantiles import compute_threshold_profile
from shelfcast.plans import sql
from shelfcast.sources.tables import read_table


def promotion_weekday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion lift by family and weekday, and compare with non-promotional weekends."""
    return seasonality.compute_promotion_lift(
        filter_trainable_rows(read_table(spark, data_dir, "sales_history"))
    )


PROMOTION_WEEKDAY_LIFT_SQL = f"""
WITH {sql.TRAINABLE},
weekdays AS (
    SELECT family, (dayofweek(sale_date) + 1)::INTEGER AS day_of_week,
        count(*) FILTER (onpromotion > 0) AS promo_rows,
        count(*) FILTER (onpromotion <= 0) AS plain_rows,
        avg(sales) FILTER (onpromotion > 0) AS promo_mean,
        avg(sales) FILTER (onpromotion <= 0) AS plain_mean
    FROM trainable GROUP BY ALL
),
weekends AS (
    SELECT family, avg(sales) AS weekend_plain_mean
    FROM trainable WHERE onpromotion <= 0 AND isodow(sale_date) >= 6 GROUP BY family
)
SELECT weekdays.*, promo_mean / nullif(plain_mean, 0) AS lift, weekend_plain_mean,
    promo_mean > weekend_plain_mean AS beats_weekend
FROM weekdays LEFT JOIN weekends USING (family)
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekday's mean sales with the overall daily mean of its series."""
    return seasonality.compute_weekday_pattern(
        filter_valid_sales(read_table(spark, data_dir, "sales_history"))
    )


WEEKDAY_PROFILE_SQL = f"""
WITH {sql.DAILY},
levelled AS (SELECT *, avg(sales) OVER (PARTITION BY store_nbr, family) AS average_day FROM daily)
SELECT store_nbr, family, (dayofweek(sale_date) + 1)::INTEGER AS day_of_week, count(*) AS day_count,
    avg(sales) AS mean_sales, avg(sales) / nullif(min(average_day), 0) AS weekday_index
FROM levelled GROUP BY ALL
"""


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals, daily means and month-over-month growth for each series."""
    return seasonality.compute_monthly_pattern(
        filter_valid_sales(read_table(spark, data_dir, "sales_history"))
    )


MONTHLY_SALES_TREND_SQL = f"""
WITH {sql.DAILY},
months AS (
    SELECT store_nbr, family, date_trunc('month', sale_date)::DATE AS month_start,
        sum(sales) AS total_sales, count(*) AS day_count, avg(sales) AS daily_mean
    FROM daily GROUP BY ALL
)
SELECT months.*, months.daily_mean / nullif(earlier.daily_mean, 0) AS growth_ratio
FROM months LEFT JOIN months AS earlier
    ON (earlier.store_nbr, earlier.family) = (months.store_nbr, months.family)
    AND earlier.month_start = (months.month_start - INTERVAL 1 MONTH)::DATE
"""


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quantiles per family to evaluate how well the global stock limit fits each."""
    history = read_table(spark, data_dir, "sales_history")
    sales = history.where(F.col("family").isNotNull() & is_finite("sales"))
    return compute_threshold_profile(
        sales, "family", "sales", DemandRules().stock_limit
    ).drop("maximum")
