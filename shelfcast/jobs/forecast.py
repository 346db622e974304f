"""Batch forecast job: train on sales, then publish forecasts and restock, spike and drop alerts.

It gives buyers a week's notice of shortages and demand shifts. Recent sales are enriched with
moving averages and cleaned, a single random forest is trained on them, and its predictions for the
coming days are compared with each series' baseline. Training and publishing are separate steps so
that the daily cycle can resume between them.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.rules import DemandRules
from shelfcast.models.cells import aggregate_lossless_cells
from shelfcast.models.forecasts import forecast_all_stores
from shelfcast.models.forest import ForestSettings, SalesForest, fit_forest
from shelfcast.models.grid import HORIZON
from shelfcast.models.inputs import CALENDAR_FEATURES
from shelfcast.operators.alerts import build_batch_alerts, classify_forecasts
from shelfcast.operators.averages import BASELINE_COLUMNS, baselines
from shelfcast.operators.cleaning import filter_sales, build_sales_predicate
from shelfcast.operators.features import PERIOD_START, build_training_table
from shelfcast.schemas import HISTORY_ORDER, SERIES_KEY
from shelfcast.scratch import materialize
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_exports import (
    filter_malformed,
    read_csv_files,
    filter_well_formed,
)
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table, publish_atomically

# Exports can have null ids and duplicate lines, so ordering a series needs extra tiebreakers.
_EXPORT_SORT_KEYS = (*HISTORY_ORDER, "sales", "onpromotion", "row_no")


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for training, the forecast horizon and alerting.

    ``stores=None`` selects all stores. ``baseline`` is ``max`` for a series' highest moving
    average in the period or ``latest`` for its most recent one.
    """

    since: dt.date = PERIOD_START
    stores: Sequence[int] | None = None
    horizon: int = HORIZON
    baseline: str = "max"
    rules: DemandRules = DemandRules()
    forest: ForestSettings = ForestSettings()


def forecast_from_csv(
    spark: SparkSession,
    csv_path: str,
    forecasts_path: str,
    alerts_path: str,
    quarantine_path: str,
    settings: ForecastSettings = ForecastSettings(),
) -> dict[str, int]:
    """Train and publish from CSV exports, quarantining malformed lines."""
    predicate = build_sales_predicate(since=settings.since, stores=settings.stores)
    lines = read_csv_files(spark, csv_path).where(
        predicate | F.col("reason").isNotNull()
    )
    lineage_cols = {
        "file_name": F.input_file_name(),
        "row_no": F.monotonically_increasing_id(),
    }
    # Parsing is expensive, so materialize once and let downstream steps read typed columns.
    lines = materialize(lines.withColumns(lineage_cols), "export")
    malformed_count, (forest, series_baselines) = run_concurrently(
        spark,
        lambda: Table(spark, quarantine_path).replace(
            filter_malformed(lines).drop("row_no")
        ),
        lambda: train(
            filter_well_formed(lines).drop("file_name"), settings, _EXPORT_SORT_KEYS
        ),
    )
    row_counts = publish(
        forest, series_baselines, forecasts_path, alerts_path, settings
    )
    return {"malformed_lines": malformed_count, **row_counts}


def forecast_from_history(
    history: DataFrame,
    forecasts_path: str,
    alerts_path: str,
    settings: ForecastSettings = ForecastSettings(),
) -> dict[str, int]:
    """Train and publish from a typed sales history."""
    return publish(*train(history, settings), forecasts_path, alerts_path, settings)


def train(
    history: DataFrame, settings: ForecastSettings, order: Sequence[str] = HISTORY_ORDER
) -> tuple[SalesForest, DataFrame]:
    """Fit the forest and compute per-series baselines for the period and stores in ``settings``."""
    training_data = build_training_table(
        filter_sales(history, stores=settings.stores), settings.since, order
    )
    training_data = materialize(training_data.drop(*CALENDAR_FEATURES), "training")
    forest, series_baselines = run_concurrently(
        training_data.sparkSession,
        lambda: fit_forest(
            aggregate_lossless_cells(training_data, "onpromotion"),
            settings=settings.forest,
        ),
        lambda: materialize(baselines(training_data, order), "baselines"),
    )
    return forest, series_baselines


def publish(
    forest: SalesForest,
    series_baselines: DataFrame,
    forecasts_path: str,
    alerts_path: str,
    settings: ForecastSettings,
) -> dict[str, int]:
    """Replace the forecasts and batch alerts in one atomic commit.

    Every store gets a forecast for every family, but only a series with history can raise an alert.
    """
    spark = series_baselines.sparkSession
    predictions = forecast_all_stores(forest, series_baselines, settings.horizon)
    baseline_values = series_baselines.select(*SERIES_KEY, *BASELINE_COLUMNS.values())
    with_baselines = predictions.join(baseline_values, list(SERIES_KEY), "left")

    forecasts_table = Table(spark, forecasts_path)
    alerts_table = AlertStore(spark, alerts_path).batch
    staged_forecasts = forecasts_table.stage(
        classify_forecasts(with_baselines, settings.rules, settings.baseline)
    )
    staged_alerts = alerts_table.stage(build_batch_alerts(staged_forecasts.read()))
    return dict(
        zip(
            ("forecasts", "alerts"), publish_atomically(staged_forecasts, staged_alerts)
        )
    )
