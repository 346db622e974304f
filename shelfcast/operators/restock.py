"""Restock priorities and target stock levels derived from forecasts."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.rules import DemandRules
from shelfcast.operators.alerts import deduplicate_forecasts
from shelfcast.schemas import SERIES_KEY

# The target fraction of forecast periods without a stockout.
SERVICE_LEVEL = 0.95


def rank_restocks(
    forecasts: DataFrame, rules: DemandRules = DemandRules()
) -> DataFrame:
    """Rank each store's families forecast above the stock limit by total excess, descending."""
    demand = F.col("predicted_sales")
    # Aggregation leaves one row per family, so the catalogue size bounds each window partition.
    priority_window = Window.partitionBy("store_nbr").orderBy(
        F.desc("excess_units"), "family"
    )
    return (
        deduplicate_forecasts(forecasts)
        .where(rules.needs_restock(demand))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("restock_days"),
            F.min("forecast_date").alias("first_date"),
            F.max(demand).alias("peak_sales"),
            F.sum(demand - rules.stock_limit).alias("excess_units"),
        )
        .withColumn("priority", F.row_number().over(priority_window))
    )


def compute_stock_targets(
    forecasts: DataFrame, daily_sales: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Compute the target stock per series as total forecast demand plus safety stock.

    Safety stock uses the standard formula for independent, normally distributed daily demand, with
    the standard deviation of the series' ``daily_sales``. For a series with fewer than two days of
    sales it is null and adds nothing to the target.
    """
    demand_df = (
        deduplicate_forecasts(forecasts)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("forecast_days"),
            F.sum(F.greatest("predicted_sales", F.lit(0.0))).alias("forecast_units"),
        )
    )
    stddev_df = daily_sales.groupBy(*SERIES_KEY).agg(
        F.stddev_samp("sales").alias("spread")
    )
    safety_stock = (
        NormalDist().inv_cdf(service_level) * F.col("spread") * F.sqrt("forecast_days")
    )
    return (
        demand_df.join(stddev_df, list(SERIES_KEY), "left")
        .withColumn("safety_stock", safety_stock)
        .withColumn(
            "target_stock", F.col("forecast_units") + F.zeroifnull("safety_stock")
        )
        .drop("spread")
    )
