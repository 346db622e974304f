"""Batch alerting that compares existing forecasts with baselines or stock levels.

This allows changing thresholds and baselines, or evaluating another method's forecasts, without
retraining.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import DemandRules
from shelfcast.operators.alerts import (
    build_batch_alerts,
    classify_forecasts,
    join_history_baselines,
)
from shelfcast.operators.features import PERIOD_START
from shelfcast.operators.stock import build_stock_cover_alerts
from shelfcast.storage.alert_store import AlertStore

SHORTFALL_MESSAGE = "Stock runs out: %.1f units short of the forecast."


def publish_demand_alerts(
    history: DataFrame,
    forecasts: DataFrame,
    alerts_path: str,
    since: dt.date = PERIOD_START,
    rules: DemandRules = DemandRules(),
    baseline: str = "max",
) -> dict[str, int]:
    """Classify typed forecasts against their series' baselines and replace the batch alerts.

    A run that produces no alerts clears the existing batch alerts. Real-time alerts are
    unaffected.
    """
    with_baselines = join_history_baselines(forecasts, history, since)
    alerts = build_batch_alerts(classify_forecasts(with_baselines, rules, baseline))
    return {
        "alerts": AlertStore(history.sparkSession, alerts_path).batch.replace(alerts)
    }


def publish_stock_alerts(
    stock: DataFrame, forecasts: DataFrame, alerts_path: str
) -> dict[str, int]:
    """Replace the stock alerts with the stockouts predicted by typed forecasts.

    An empty result clears the existing stock alerts. Other alert types are unaffected.
    """
    message = F.format_string(SHORTFALL_MESSAGE, "shortfall_units")
    alerts = build_stock_cover_alerts(stock, forecasts).withColumn("message", message)
    return {
        "stock_alerts": AlertStore(stock.sparkSession, alerts_path).stock.replace(
            alerts
        )
    }
