"""Queries for moving averages, baselines and other model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.moving_averages import build_averages, refresh_averages
from shelfcast.models.grid import build_forecast_grid
from shelfcast.models.inputs import CALENDAR_FEATURES, encode_updates
from shelfcast.models.numbering import FamilyNumbering
from shelfcast.operators import averages
from shelfcast.operators.averages import MOVING_AVERAGE
from shelfcast.operators.cleaning import (
    filter_sales,
    drop_null_keys,
    filter_trainable_rows,
)
from shelfcast.operators.daily import daily_totals, product_daily_totals
from shelfcast.operators.features import (
    PERIOD_START,
    compute_period_baselines,
    build_training_table,
    with_calendar_features,
)
from shelfcast.plans import sql
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.scratch import materialize, scratch_folder
from shelfcast.sources.tables import read_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar and promotion features for each history row."""
    return with_calendar_features(read_table(spark, data_dir, "sales_history")).select(
        "id",
        "sale_date",
        "year",
        "month",
        "day_of_month",
        "day_of_year",
        "day_of_week",
        "is_promo",
    )


CALENDAR_FEATURES_SQL = """
SELECT id, sale_date, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
    day(sale_date)::INTEGER AS day_of_month, dayofyear(sale_date)::INTEGER AS day_of_year,
    (dayofweek(sale_date) + 1)::INTEGER AS day_of_week, if(onpromotion > 0, 1, 0) AS is_promo
FROM sales_history
"""


def moving_average_7_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing average over seven rows, regardless of date gaps."""
    history = drop_null_keys(read_table(spark, data_dir, "sales_history"))
    return averages.row_moving_average(history.select("id", *SERIES_DAY_KEY, "sales"))


MOVING_AVERAGE_7_ROWS_SQL = f"""
WITH {sql.KEYED}
SELECT id, store_nbr, family, sale_date, sales, avg(sales) OVER (
    PARTITION BY store_nbr, family ORDER BY sale_date, id ROWS 6 PRECEDING
) AS moving_avg_7d
FROM keyed
"""


def moving_average_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing seven-day average; date gaps don't extend the window."""
    daily_sales = daily_totals(read_table(spark, data_dir, "sales_history"))
    return averages.calendar_moving_average(daily_sales)


MOVING_AVERAGE_7_DAYS_SQL = f"""
WITH {sql.DAILY}
SELECT *, (count(*) OVER last_week)::INTEGER AS days_used,
    avg(sales) OVER last_week AS moving_avg_7d
FROM daily
WINDOW last_week AS (
    PARTITION BY store_nbr, family ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING
)
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned training table for the recent period, with features and moving averages."""
    history = read_table(spark, data_dir, "sales_history")
    return build_training_table(history).select(
        *history.columns, *CALENDAR_FEATURES, MOVING_AVERAGE
    )


FEATURE_TABLE_SQL = f"""
WITH {sql.TRAINING}
SELECT id, sale_date, store_nbr, family, sales, onpromotion,
    dayofyear(sale_date)::INTEGER AS day_of_year,
    (dayofweek(sale_date) + 1)::INTEGER AS day_of_week,
    month(sale_date)::INTEGER AS month, moving_avg_7d
FROM training
"""


def series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum and latest moving average over the recent period."""
    return compute_period_baselines(read_table(spark, data_dir, "sales_history"))


SERIES_BASELINES_SQL = f"WITH {sql.BASELINES} SELECT * FROM baselines"


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-day forecast grid for the recent period's stores and families."""
    period_sales = filter_sales(
        read_table(spark, data_dir, "sales_history"), since=PERIOD_START
    )
    grid = build_forecast_grid(filter_trainable_rows(period_sales))
    return grid.select(*SERIES_KEY, "forecast_date", *CALENDAR_FEATURES, "onpromotion")


FUTURE_GRID_SQL = f"""
WITH {sql.TRAINABLE},
axes AS (
    SELECT list(DISTINCT store_nbr) AS stores, list(DISTINCT family) AS families,
        max(sale_date) AS last_date
    FROM trainable WHERE sale_date >= DATE '2017-07-01'
),
days AS (SELECT *, last_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date FROM axes),
family_days AS (SELECT *, unnest(families) AS family FROM days)
SELECT unnest(stores) AS store_nbr, family, forecast_date,
    dayofyear(forecast_date)::INTEGER AS day_of_year,
    (dayofweek(forecast_date) + 1)::INTEGER AS day_of_week,
    month(forecast_date)::INTEGER AS month, 0 AS onpromotion
FROM family_days
"""


def _fit_family_index(spark: SparkSession, data_dir: str) -> FamilyNumbering:
    sales = filter_trainable_rows(read_table(spark, data_dir, "sales_history"))
    counts = sales.groupBy("family").agg(F.count("*").alias("row_count"))
    return FamilyNumbering.learn(materialize(counts, "family-counts"))


def family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index families by frequency, reserving an extra index for unseen families."""
    return _fit_family_index(spark, data_dir).listing()


_FAMILY_INDEX_CTE = f"""{sql.TRAINABLE},
numbered AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, family) - 1)::INTEGER AS family_idx,
        family, count(*) AS row_count
    FROM trainable GROUP BY family
)"""

FAMILY_INDEX_SQL = f"""
WITH {_FAMILY_INDEX_CTE}
SELECT * FROM numbered UNION ALL SELECT count(*)::INTEGER, NULL, 0 FROM numbered
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode nightly updates as feature vectors using the family index fitted on the history."""
    updates = read_table(spark, data_dir, "sales_updates")
    return encode_updates(updates, _fit_family_index(spark, data_dir))


FEATURE_VECTORS_SQL = f"""
WITH {_FAMILY_INDEX_CTE},
encoded AS (
    SELECT DISTINCT sales_updates.*,
        coalesce(family_idx, (SELECT count(*) FROM numbered))::INTEGER AS family_idx
    FROM sales_updates LEFT JOIN numbered USING (family)
    WHERE sale_date IS NOT NULL AND onpromotion IS NOT NULL
)
SELECT update_id, family_idx,
    [dayofyear(sale_date), dayofweek(sale_date) + 1, month(sale_date), family_idx, onpromotion]
        ::DOUBLE[] AS features,
    sales
FROM encoded
"""


def product_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily sales per product and store, with the maximum and latest moving average."""
    daily_sales = product_daily_totals(
        read_table(spark, data_dir, "product_daily_sales")
    )
    return averages.summarize_products(daily_sales)


PRODUCT_SERIES_SUMMARY_SQL = f"""
WITH {sql.PRODUCT_DAILY},
averaged AS (
    SELECT *, avg(sales) OVER (
        PARTITION BY product_id, store_id ORDER BY sale_date ROWS 6 PRECEDING
    ) AS average
    FROM product_daily
)
SELECT product_id, store_id, count(*) AS day_count, sum(sales)::BIGINT AS total_sales,
    min(sales) AS min_sales, max(sales) AS max_sales,
    max(average) AS max_ma, arg_max(average, sale_date) AS latest_ma
FROM averaged GROUP BY product_id, store_id
"""


def moving_average_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the moving averages affected by nightly batches and return old and new values."""
    table_path = scratch_folder(spark, "moving-averages")
    build_averages(read_table(spark, data_dir, "sales_history"), table_path)
    return refresh_averages(read_table(spark, data_dir, "sales_updates"), table_path)


REFRESHED_AVERAGES_SQL = f"""
WITH {sql.LATEST_REVISIONS},
earlier AS (
    SELECT store_nbr, family, sale_date, avg(sales) FILTER (isfinite(sales)) OVER (
        PARTITION BY store_nbr, family ORDER BY sale_date ROWS 6 PRECEDING
    ) AS previous_avg
    FROM loaded
),
reached AS (
    SELECT store_nbr, family, sale_date,
        avg(sales) FILTER (isfinite(sales)) OVER last_seven AS moving_avg_7d
    FROM winners
    WINDOW last_seven AS (PARTITION BY store_nbr, family ORDER BY sale_date ROWS 6 PRECEDING)
    QUALIFY bool_or(status <> 'kept') OVER last_seven
)
SELECT * FROM reached LEFT JOIN earlier USING (store_nbr, family, sale_date)
"""
