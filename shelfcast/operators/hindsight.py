"""Evaluation of past forecasts and alerts against actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_range_aggregates
from shelfcast.functions.rules import (
    BATCH_ALERT_TYPES,
    DROP,
    RESTOCK,
    SPIKE,
    DemandRules,
)
from shelfcast.operators.alerts import FORECAST_KEY, deduplicate_forecasts
from shelfcast.operators.averages import DAYS_PER_WEEK
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import daily_totals
from shelfcast.operators.partitioning import reduce_by_key
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.scratch import materialize_observed


def compute_forecast_errors(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias per family and date for forecasts that have actual sales."""
    date_aggregates = date_range_aggregates("forecast_date")
    latest_forecasts, bounds = materialize_observed(
        deduplicate_forecasts(forecasts), "forecasts", **date_aggregates
    )
    # Forecasts span days while the history spans years; literal bounds enable predicate pushdown.
    actuals = daily_totals(
        history.where(F.col("sale_date").between(bounds["first"], bounds["last"]))
    )
    error = F.col("predicted_sales") - F.col("sales")
    return (
        latest_forecasts.join(
            actuals.withColumnRenamed("sale_date", "forecast_date"), list(FORECAST_KEY)
        )
        .groupBy("family", "forecast_date")
        .agg(
            F.count("*").alias("compared"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )


def compute_hit_rates(
    alerts: DataFrame, history: DataFrame, rules: DemandRules = DemandRules()
) -> DataFrame:
    """Compute the share of checked batch alerts confirmed by sales, per family and alert type.

    An alert is checked if its date has sales, and confirmed if they trigger the same rule against
    the mean of the previous seven recorded days. Duplicate alerts count once.
    """
    alert_type = F.col("alert_type")
    sales = F.col("sales")
    baseline_col = F.col("level")
    is_confirmed = (
        F.when(alert_type == RESTOCK, rules.needs_restock(sales))
        .when(alert_type == SPIKE, rules.is_spike(sales, baseline_col))
        .when(alert_type == DROP, rules.is_drop(sales, baseline_col))
    )
    return (
        _alerts_with_outcomes(alerts, history)
        .groupBy("family", "alert_type")
        .agg(
            F.count("*").alias("alerts"),
            F.count(sales).alias("checked"),
            F.count_if(is_confirmed).alias("confirmed"),
        )
        .withColumn("hit_rate", F.try_divide("confirmed", "checked"))
    )


def _alerts_with_outcomes(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Return distinct batch alerts with that day's ``sales`` and the prior days' mean as ``level``."""
    batch_alerts = (
        alerts.where(F.col("alert_type").isin(*BATCH_ALERT_TYPES))
        .select(*SERIES_KEY, F.col("alert_date").alias("sale_date"), "alert_type")
        .dropna()
    )
    # Union alerts with sales, since a join after the window would shuffle the history again.
    sales = filter_valid_sales(history).select(*SERIES_DAY_KEY, "sales")
    facts = sales.unionByName(batch_alerts, allowMissingColumns=True)
    # Partition alert-only days separately to keep them out of the window frames of days with sales.
    window = Window.partitionBy(*SERIES_KEY, F.isnull("sales")).orderBy("sale_date")
    return (
        reduce_by_key(facts, SERIES_KEY, _aggregate_daily_sales_and_alerts)
        .withColumn(
            "level", F.avg("sales").over(window.rowsBetween(-DAYS_PER_WEEK, -1))
        )
        .withColumn("alert_type", F.explode("alert_types"))
        .dropna(subset="alert_type")
    )


def _aggregate_daily_sales_and_alerts(facts: DataFrame) -> DataFrame:
    alert_types = [
        F.when(F.bool_or(F.col("alert_type") == label), label)
        for label in BATCH_ALERT_TYPES
    ]
    grouped = facts.groupBy(*SERIES_DAY_KEY)
    return grouped.agg(
        F.sum("sales").alias("sales"), F.array(*alert_types).alias("alert_types")
    )
