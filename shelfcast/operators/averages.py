"""Trailing moving averages and alert baselines."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.keyed import get_latest_rows_per_key
from shelfcast.operators.lookup import prefilter_by_keys
from shelfcast.operators.ordered import trailing_mean
from shelfcast.operators.partitioning import repartition_unless_skewed
from shelfcast.schemas import HISTORY_ORDER, PRODUCT_STORE_KEY, SERIES_KEY
from shelfcast.scratch import materialize

DAYS_PER_WEEK = 7
MOVING_AVERAGE = "moving_avg_7d"

# Maps each supported baseline to its column in the output of ``baselines``.
BASELINE_COLUMNS = {"max": "max_ma", "latest": "latest_ma"}


def row_moving_average(
    history: DataFrame,
    order: Sequence[str] = HISTORY_ORDER,
    window_size: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Add each series' mean sales over the last ``window_size`` rows, including the current row.

    The first rows of a series use a partial window. Nulls count towards the window size but are not
    averaged, and a NaN propagates to every window containing it. Dates may repeat without limit.
    """
    return trailing_mean(
        history, SERIES_KEY, order, "sales", MOVING_AVERAGE, window_size
    )


def daily_moving_average(
    daily: DataFrame, key: Sequence[str] = SERIES_KEY, window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add the mean over the last ``window_size`` recorded days. Expects one row per key and day."""
    window = (
        Window.partitionBy(*key).orderBy("sale_date").rowsBetween(1 - window_size, 0)
    )
    return daily.withColumn(MOVING_AVERAGE, F.avg("sales").over(window))


def calendar_moving_average(
    daily: DataFrame, window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Add the mean and the count of recorded days over the last ``window_size`` calendar days."""
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - window_size, 0)
    )
    return daily.withColumns(
        {
            "days_used": F.count("*").over(window).cast("int"),
            MOVING_AVERAGE: F.avg("sales").over(window),
        }
    )


def recent_mean(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    output_col: str,
    window_size: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return the mean sales of each key's latest ``window_size`` rows as ``output_col``."""
    return (
        get_latest_rows_per_key(df, key, order, window_size)
        .groupBy(*key)
        .agg(F.avg("sales").alias(output_col))
    )


def prune_to_lookback(
    sales: DataFrame, cutoff_date: dt.date | None, window_size: int = DAYS_PER_WEEK
) -> DataFrame:
    """Keep at least each series' last ``window_size`` rows up to ``cutoff_date``, and all later rows.

    Most series have enough rows just before the cutoff. Older rows are kept only for sparse series,
    to avoid sorting a long history. The result is repartitioned by series unless it is skewed.
    ``sales`` must have non-null series keys and dates.
    """
    sale_date = F.col("sale_date")
    cutoff = F.lit(cutoff_date).cast("date")
    is_recent = sale_date > F.date_sub(cutoff, 2 * window_size)
    df = sales.select(*SERIES_KEY, *HISTORY_ORDER, "sales")
    recent_count = F.count_if(is_recent & (sale_date <= cutoff)).alias("at_hand")
    sparse_series = (
        df.groupBy(*SERIES_KEY).agg(recent_count).where(F.col("at_hand") < window_size)
    )
    pruned = df.where(is_recent).unionByName(
        prefilter_by_keys(df.where(~is_recent), sparse_series, SERIES_KEY)
    )
    return repartition_unless_skewed(materialize(pruned, "recent-rows"), SERIES_KEY)


def baselines(
    moving_averages: DataFrame, order: Sequence[str] = HISTORY_ORDER
) -> DataFrame:
    """Compute each series' maximum (``max_ma``) and latest (``latest_ma``) moving average."""
    return moving_averages.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.max("sale_date").alias("last_date"),
        F.max(MOVING_AVERAGE).alias("max_ma"),
        F.max_by(MOVING_AVERAGE, F.struct(*order)).alias("latest_ma"),
    )


def summarize_products(product_daily: DataFrame) -> DataFrame:
    """Compute daily sales statistics and the max and latest moving average per product and store."""
    return (
        daily_moving_average(product_daily, PRODUCT_STORE_KEY)
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(
            F.count("*").alias("day_count"),
            F.sum("sales").alias("total_sales"),
            F.min("sales").alias("min_sales"),
            F.max("sales").alias("max_sales"),
            F.max(MOVING_AVERAGE).alias("max_ma"),
            F.max_by(MOVING_AVERAGE, "sale_date").alias("latest_ma"),
        )
    )
