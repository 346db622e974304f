"""Classification of forecasts and actual sales using the restock, spike and drop rules."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import is_finite, relative_change
from shelfcast.functions.rules import (
    BATCH_ALERT_TYPES,
    DROP,
    NORMAL,
    RESTOCK,
    SPIKE,
    DemandRules,
    demand_message,
)
from shelfcast.operators.averages import (
    BASELINE_COLUMNS,
    MOVING_AVERAGE,
    daily_moving_average,
)
from shelfcast.operators.daily import series_date_window
from shelfcast.operators.features import PERIOD_START, compute_period_baselines
from shelfcast.operators.keyed import newest
from shelfcast.operators.lookup import Lookup
from shelfcast.schemas import SERIES_KEY

FORECAST_KEY = (*SERIES_KEY, "forecast_date")


def forecast_rejection_reason() -> Column:
    """Return the first invalid column's name, or null. Zero and negative predictions are valid."""
    return F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in FORECAST_KEY],
        F.when(is_finite("predicted_sales"), None).otherwise("predicted_sales"),
    )


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with no :func:`forecast_rejection_reason`."""
    return forecasts.where(forecast_rejection_reason().isNull())


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently stored valid forecast for each series and date."""
    return newest(filter_valid_forecasts(forecasts), FORECAST_KEY, ["doc_id"]).drop(
        "doc_id"
    )


def join_history_baselines(
    forecasts: DataFrame, history: DataFrame, since: dt.date = PERIOD_START
) -> DataFrame:
    """Inner-join valid forecasts to their series' baselines, computed from ``since`` onwards."""
    baselines = compute_period_baselines(history, since).select(
        *SERIES_KEY, *BASELINE_COLUMNS.values()
    )
    forecasts_with_baselines = Lookup(baselines, SERIES_KEY).join_to(
        filter_valid_forecasts(forecasts)
    )
    return forecasts_with_baselines.select(
        *forecasts.columns, *BASELINE_COLUMNS.values()
    )


def classify_forecasts(
    forecasts_with_baselines: DataFrame,
    rules: DemandRules = DemandRules(),
    baseline: str = "max",
) -> DataFrame:
    """Add the selected baseline as ``current_ma``, and ``alert_type`` where it is not null."""
    baseline_col = F.col(BASELINE_COLUMNS[baseline])
    alert_type = F.when(
        baseline_col.isNotNull(), rules.classify(F.col("predicted_sales"), baseline_col)
    )
    classified = forecasts_with_baselines.withColumns(
        {"current_ma": baseline_col, "alert_type": alert_type}
    )
    return classified.drop(*BASELINE_COLUMNS.values())


def build_batch_alerts(classified: DataFrame) -> DataFrame:
    """Filter classified forecasts to the batch alert types and add an alert message."""
    message = demand_message(
        F.col("alert_type"), F.col("predicted_sales"), F.col("current_ma")
    )
    return (
        classified.where(F.col("alert_type").isin(*BATCH_ALERT_TYPES))
        .withColumnRenamed("forecast_date", "alert_date")
        .withColumn("message", message)
    )


def detect_observed_alerts(
    daily: DataFrame, rules: DemandRules = DemandRules()
) -> DataFrame:
    """Return the days whose actual sales trigger a rule, with that day's moving average as baseline."""
    sales = F.col("sales")
    baseline_col = F.col(MOVING_AVERAGE)
    return (
        daily_moving_average(daily)
        .withColumns(
            {
                "relative_change": relative_change(sales, baseline_col),
                "alert_type": rules.classify(sales, baseline_col),
            }
        )
        .where(F.col("alert_type") != NORMAL)
    )


def group_consecutive_alerts(observed_alerts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days with the same series and observed alert type."""

    def previous_value(name: str) -> Column:
        return F.lag(name).over(series_date_window())

    is_next_day = F.datediff("sale_date", previous_value("sale_date")) == 1
    is_same_run = is_next_day & (F.col("alert_type") == previous_value("alert_type"))
    return (
        observed_alerts.withColumn(
            "opened_on", F.when(is_same_run, None).otherwise(F.col("sale_date"))
        )
        .withColumn("first_date", F.max("opened_on").over(series_date_window()))
        .groupBy(*SERIES_KEY, "alert_type", "first_date")
        .agg(
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("sales").alias("total_sales"),
        )
    )


def sweep_thresholds(
    forecasts_with_baselines: DataFrame,
    stock_limits: Sequence[int] = (250, 500, 1000),
    baseline_thresholds: Sequence[int] = (5, 10, 20),
    change_percents: Sequence[int] = (20, 30, 50),
    baseline: str = "max",
) -> DataFrame:
    """Count the forecasts of each alert type for every combination of thresholds.

    The forecasts are read once, and only the counts per combination are shuffled.
    """
    param_grid = {
        "stock_limit": stock_limits,
        "baseline_gate": baseline_thresholds,
        "change_percent": change_percents,
    }

    def explode_param_grid(df: DataFrame) -> DataFrame:
        for name, values in param_grid.items():
            df = df.withColumn(name, F.explode(F.lit(sorted(set(values)))))
        return df

    rules = DemandRules(
        F.col("stock_limit"), F.col("baseline_gate"), F.col("change_percent") / 100
    )
    alert_type = rules.classify(
        F.col("predicted_sales"), F.col(BASELINE_COLUMNS[baseline])
    )
    classified = explode_param_grid(forecasts_with_baselines).select(
        *param_grid, alert_type.alias("alert_type")
    )
    # Add a placeholder row with a null alert type per combination, so that it is reported even
    # when there are no forecasts.
    placeholders = explode_param_grid(
        forecasts_with_baselines.sparkSession.range(1)
    ).select(*param_grid)
    labels = {"restocks": RESTOCK, "spikes": SPIKE, "drops": DROP, "normals": NORMAL}
    counts = [
        F.count_if(F.col("alert_type") == label).alias(name)
        for name, label in labels.items()
    ]
    return (
        classified.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*param_grid)
        .agg(*counts)
    )


def find_alert_coverage_gaps(forecasts: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the series that cannot raise a batch alert, with the absent input in ``missing``.

    An alert needs both a valid ``forecast`` and a ``baseline``. A series that has only one of the
    two is silently excluded from the comparison, regardless of its demand.
    """
    forecasts_by_series = filter_valid_forecasts(forecasts).groupBy(*SERIES_KEY)
    peak_forecasts = forecasts_by_series.agg(
        F.max("predicted_sales").alias("peak_forecast")
    )
    missing_input = F.when(F.isnull("peak_forecast"), "forecast").when(
        F.isnull("max_ma"), "baseline"
    )
    return (
        baselines.join(peak_forecasts, list(SERIES_KEY), "full")
        .select(
            *SERIES_KEY,
            missing_input.alias("missing"),
            "last_date",
            "latest_ma",
            "peak_forecast",
        )
        .dropna(subset="missing")
    )
