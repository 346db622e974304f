"""Queries for model training, forecasting and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.daily_cycle import DailyCycle
from shelfcast.jobs.forecast import forecast_from_csv
from shelfcast.jobs.what_if import publish_answers
from shelfcast.models import forecasts, intervals, selection, what_if
from shelfcast.operators.cleaning import filter_trainable_rows
from shelfcast.plans import sql
from shelfcast.scratch import scratch_folder
from shelfcast.sources.csv_exports import restore_files
from shelfcast.sources.streams import stream_table
from shelfcast.sources.tables import read_table
from shelfcast.storage.tables import Table
from shelfcast.streaming import scoring
from shelfcast.streaming.runner import StreamOptions, await_completion


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trainable_rows(read_table(spark, data_dir, "sales_history"))


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a seven-day forecast from CSV files and return it with baselines and alert types."""
    work_dir = scratch_folder(spark, "forecast")
    restore_files(read_table(spark, data_dir, "sales_csv_lines"), f"{work_dir}/export")
    forecast_from_csv(
        spark,
        f"{work_dir}/export",
        f"{work_dir}/forecasts",
        f"{work_dir}/alerts",
        f"{work_dir}/quarantine",
    )
    return Table(spark, f"{work_dir}/forecasts").read()


def daily_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline once and return the refreshed dashboard's series overview."""
    cycle = DailyCycle(spark, scratch_folder(spark, "daily-cycle"))
    cycle.run(
        "first",
        updates=read_table(spark, data_dir, "sales_updates"),
        initial_history=read_table(spark, data_dir, "sales_history"),
        alert_documents=read_table(spark, data_dir, "stored_alerts"),
    )
    return cycle.dashboard.panel("series_overview")


def what_if_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return what-if scenario predictions from per-series random forests."""
    output_path = scratch_folder(spark, "what-if")
    history = read_table(spark, data_dir, "sales_history")
    publish_answers(
        history, read_table(spark, data_dir, "what_if_scenarios"), output_path
    )
    return Table(spark, output_path).read()


def what_if_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every what-if scenario with one random forest pooled across all series."""
    history = read_table(spark, data_dir, "sales_history")
    return what_if.predict_pooled(
        history, read_table(spark, data_dir, "what_if_scenarios")
    )


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per store and family with a pooled random forest fit on all history."""
    return forecasts.forecast_with_forest(_load_training_rows(spark, data_dir))


def store_aware_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per series, adding its recent sales level as a random forest feature."""
    return forecasts.forecast_with_store_level(_load_training_rows(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days with intervals from per-family forest errors on a four-week holdout."""
    return intervals.forecast_with_bounds(_load_training_rows(spark, data_dir))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per store and family with linear regression."""
    return forecasts.forecast_with_linear_regression(
        _load_training_rows(spark, data_dir)
    )


def promotion_uplift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each family's next week with and without promotion; find its best promotion day."""
    return forecasts.estimate_promotion_uplift(_load_training_rows(spark, data_dir))


def recursive_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per series with a recursive moving average."""
    return forecasts.forecast_with_recursive_average(
        read_table(spark, data_dir, "sales_history")
    )


RECURSIVE_AVERAGE_FORECAST_SQL = f"""
WITH RECURSIVE {sql.DAILY},
rolled AS (
    SELECT store_nbr, family, 1 AS step, list(sales ORDER BY sale_date DESC)[:7] AS latest
    FROM daily GROUP BY store_nbr, family
    UNION ALL
    SELECT store_nbr, family, step + 1, list_prepend(list_avg(latest), latest)[:7]
    FROM rolled WHERE step < 7
)
SELECT store_nbr, family, step, (SELECT max(sale_date) FROM daily) + step AS forecast_date,
    list_avg(latest) AS predicted_sales
FROM rolled
"""


def weekday_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per active series from day-of-week averages over the last four weeks."""
    return forecasts.forecast_with_weekday_average(
        read_table(spark, data_dir, "sales_history")
    )


WEEKDAY_AVERAGE_FORECAST_SQL = f"""
WITH {sql.DAILY},
recent AS (
    SELECT *, max(sale_date) OVER () AS last_date FROM daily QUALIFY sale_date > last_date - 28
),
steps AS (SELECT *, last_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date FROM recent)
SELECT store_nbr, family, forecast_date,
    coalesce(avg(sales) FILTER ((forecast_date - sale_date) % 7 = 0), avg(sales)) AS predicted_sales
FROM steps GROUP BY store_nbr, family, forecast_date
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with linear regression on the last week of history."""
    return selection.compare_models(_load_training_rows(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six combinations of tree count and depth on the last week of history."""
    return selection.tune_forest(_load_training_rows(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the calendar, family and promotion features by random forest importance."""
    return selection.rank_features(_load_training_rows(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly forecast over the last four weeks against two simple benchmarks."""
    return selection.backtest(_load_training_rows(spark, data_dir))


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to score the stream of nightly updates."""
    work_dir = scratch_folder(spark, "scoring")
    scoring.train_if_missing(
        read_table(spark, data_dir, "sales_history"), f"{work_dir}/model"
    )
    updates = stream_table(spark, data_dir, "sales_updates")
    options = StreamOptions(f"{work_dir}/checkpoint")
    await_completion(
        scoring.start_scoring(
            updates, f"{work_dir}/model", f"{work_dir}/scores", options
        )
    )
    return Table(spark, f"{work_dir}/scores").read()
