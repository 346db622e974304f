"""Aggregation of sales history to one row per series and day, with gap detection and filling.

At this grain a series has at most one row per calendar day, regardless of duplicate loads. This
bounds the partition size, so plain window functions are safe to use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.cleaning import drop_null_keys, filter_valid_sales
from shelfcast.operators.partitioning import reduce_by_key
from shelfcast.schemas import PRODUCT_STORE_KEY, SERIES_KEY, SERIES_DAY_KEY


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date, for tables at the daily grain."""
    return Window.partitionBy(*SERIES_KEY).orderBy("sale_date")


def daily_totals(history: DataFrame) -> DataFrame:
    """Sum finite sales per series and day, including duplicate rows."""
    return _sum_by_day(filter_valid_sales(history), SERIES_KEY)


def product_daily_totals(product_sales: DataFrame) -> DataFrame:
    """Sum units sold per product, store and day, excluding rows with nulls."""
    return _sum_by_day(product_sales.dropna(), PRODUCT_STORE_KEY)


def _sum_by_day(sales: DataFrame, key: Sequence[str]) -> DataFrame:
    def sum_sales(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key, "sale_date").agg(F.sum("sales").alias("sales"))

    return reduce_by_key(sales, key, sum_sales)


def deduplicated_daily_totals(history: DataFrame) -> DataFrame:
    """Compute daily totals after deduplicating rows that differ only in their id."""
    return reduce_by_key(drop_null_keys(history), SERIES_KEY, _deduplicate_and_sum)


def _deduplicate_and_sum(rows: DataFrame) -> DataFrame:
    deduplicated = rows.groupBy(*SERIES_DAY_KEY, "sales", "onpromotion").count()
    return deduplicated.groupBy(*SERIES_DAY_KEY).agg(
        F.sum(finite_or_null("sales")).alias("sales"),
        F.sum("onpromotion").alias("onpromotion"),
        F.sum("count").alias("source_rows"),
        F.count("*").alias("distinct_rows"),
    )


def _with_gap_length(daily: DataFrame) -> DataFrame:
    """Add ``absent_after``: the number of missing days between a row and the next in its series."""
    days_to_next = F.datediff(
        F.lead("sale_date").over(series_date_window()), "sale_date"
    )
    return daily.withColumn("absent_after", F.coalesce(days_to_next - 1, F.lit(0)))


def find_gaps(daily: DataFrame) -> DataFrame:
    """Return one row per run of missing days between two recorded days of a series."""
    return (
        _with_gap_length(daily)
        .where(F.col("absent_after") > 0)
        .select(
            *SERIES_KEY,
            F.date_add("sale_date", 1).alias("gap_start"),
            F.date_add("sale_date", "absent_after").alias("gap_end"),
            F.col("absent_after").alias("missing_days"),
        )
    )


def fill_calendar(daily: DataFrame) -> DataFrame:
    """Fill missing days in each series' date range with zero sales, flagged as ``is_filled``."""
    is_filled = F.col("offset") > 0
    return (
        _with_gap_length(daily)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "absent_after")))
        .select(
            *SERIES_KEY,
            F.date_add("sale_date", "offset").alias("sale_date"),
            F.when(is_filled, 0.0).otherwise(F.col("sales")).alias("sales"),
            is_filled.alias("is_filled"),
        )
    )
