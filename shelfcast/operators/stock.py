"""Stockout projections and lost sales estimates from stock on hand and demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import is_finite
from shelfcast.functions.rules import RESTOCK, DemandRules
from shelfcast.operators.alerts import deduplicate_forecasts
from shelfcast.operators.averages import DAYS_PER_WEEK
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import series_date_window
from shelfcast.operators.keyed import newest
from shelfcast.operators.lookup import prefilter_by_keys
from shelfcast.operators.partitioning import repartition_unless_skewed
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY


def filter_valid_stock_counts(stock: DataFrame) -> DataFrame:
    """Return the stock counts with a non-null series key and date, and a finite ``on_hand``."""
    return stock.dropna(subset=[*SERIES_KEY, "stock_date"]).where(is_finite("on_hand"))


def build_stock_cover_alerts(stock: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build a restock alert for each series whose cumulative forecast exceeds its latest stock count.

    Only forecasts for days after the count are used, and no replenishment is assumed. Negative stock
    and predictions are clamped to 0. The alert date is the first day the stock does not cover.
    """
    latest_stock_df = newest(
        filter_valid_stock_counts(stock), SERIES_KEY, ["stock_date", "count_id"]
    )
    joined_df = deduplicate_forecasts(forecasts).join(latest_stock_df, list(SERIES_KEY))
    # Both sides are deduplicated, per series or per series and day, so window partitions are small.
    forecast_window = Window.partitionBy(*SERIES_KEY).orderBy("forecast_date")
    demand_df = joined_df.where("forecast_date > stock_date").withColumns(
        {
            "on_hand": F.greatest("on_hand", F.lit(0.0)),
            "so_far": F.sum(F.greatest("predicted_sales", F.lit(0.0))).over(
                forecast_window
            ),
        }
    )
    exceeds_stock = F.col("so_far") > F.col("on_hand")
    coverage_df = demand_df.groupBy(*SERIES_KEY, "stock_date", "on_hand").agg(
        F.min(F.when(exceeds_stock, F.col("forecast_date"))).alias("alert_date"),
        F.lit(RESTOCK).alias("alert_type"),
        F.count_if(~exceeds_stock).cast("int").alias("covered_days"),
        F.max("so_far").alias("forecast_units"),
    )
    shortfall = F.col("forecast_units") - F.col("on_hand")
    return coverage_df.dropna(subset="alert_date").withColumn(
        "shortfall_units", shortfall
    )


def estimate_lost_sales(
    stock: DataFrame, history: DataFrame, rules: DemandRules = DemandRules()
) -> DataFrame:
    """Estimate the units lost against the baseline for each day a series closed out of stock.

    The baseline is the mean of the last seven in-stock days with recorded sales, however far back.
    ``looks_like_drop`` flags the days that the drop rule would classify as falling demand.
    """
    counts_df = filter_valid_stock_counts(stock).withColumnRenamed(
        "stock_date", "sale_date"
    )
    sales_df = prefilter_by_keys(
        filter_valid_sales(history), counts_df.where("on_hand <= 0"), SERIES_KEY
    )
    daily_df = (
        repartition_unless_skewed(
            sales_df.unionByName(counts_df, allowMissingColumns=True), SERIES_KEY
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("sales").alias("sales"),
            (F.max_by("on_hand", "count_id") <= 0).eqNullSafe(True).alias("is_out"),
        )
        .where("is_out OR sales IS NOT NULL")
    )
    window = (
        Window.partitionBy(*SERIES_KEY, "is_out")
        .orderBy("sale_date")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    rolling_stats = F.struct(
        F.avg("sales").over(window).alias("mean"),
        F.count("*").over(window).alias("days"),
    )
    baselines_df = daily_df.withColumn("level", F.when(~F.col("is_out"), rolling_stats))
    forward_filled_df = baselines_df.withColumn(
        "level", F.last("level", ignorenulls=True).over(series_date_window())
    )
    sales = F.col("sales")
    baseline = F.col("level.mean")
    return forward_filled_df.where("is_out").select(
        *SERIES_KEY,
        F.col("sale_date").alias("stock_date"),
        sales,
        baseline.alias("baseline"),
        F.zeroifnull("level.days").cast("int").alias("baseline_days"),
        F.when(sales > baseline, 0.0).otherwise(baseline - sales).alias("lost_units"),
        rules.is_drop(sales, baseline).eqNullSafe(True).alias("looks_like_drop"),
    )
