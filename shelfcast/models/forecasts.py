"""Forecasting methods. Model-based methods expect cleaned, training-ready input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    SATURDAY,
    SUNDAY,
    date_range_aggregates,
    count_distinct_days,
    promo_flag,
)
from shelfcast.functions.numbers import array_mean
from shelfcast.models.cells import aggregate_lossless_cells, aggregate_sales_cells
from shelfcast.models.forest import ForestSettings, SalesForest, fit_forest
from shelfcast.models.grid import HORIZON, replicate_per_store, with_forecast_dates
from shelfcast.models.inputs import CALENDAR_FEATURES, FEATURES
from shelfcast.models.linear import FamilyInterceptModel, fit_family_intercepts
from shelfcast.operators.averages import DAYS_PER_WEEK, recent_mean, prune_to_lookback
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import daily_totals
from shelfcast.operators.keyed import get_latest_rows_per_key
from shelfcast.operators.ordered import trailing_mean
from shelfcast.schemas import HISTORY_ORDER, SERIES_KEY
from shelfcast.scratch import materialize_observed

# Lookback window of the weekday-average forecast, in days.
RECENT_DAYS = 4 * DAYS_PER_WEEK


def forecast_all_stores(
    model: SalesForest | FamilyInterceptModel, stores: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast every store, known family and date with a pooled model, assuming no promotions.

    The store is not a feature, so each family and date is scored once and replicated per store.
    """
    future_df = with_forecast_dates(
        model.numbering.families(), model.last_date, horizon
    )
    predictions = model.predict(future_df, day="forecast_date").drop("onpromotion")
    grid = replicate_per_store(predictions, model.numbering, stores)
    return grid.select(*SERIES_KEY, "forecast_date", "predicted_sales")


def forecast_with_forest(
    sales: DataFrame,
    settings: ForestSettings = ForestSettings(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast with a random forest on calendar, family and promotions; identical across stores."""
    forest = fit_forest(
        aggregate_lossless_cells(sales, "onpromotion"), FEATURES, settings
    )
    return forecast_all_stores(forest, sales, horizon)


def forecast_with_linear_regression(
    sales: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast with least squares and per-family intercepts; identical across stores."""
    return forecast_all_stores(
        fit_family_intercepts(aggregate_sales_cells(sales, "onpromotion")),
        sales,
        horizon,
    )


def forecast_with_store_level(
    sales: DataFrame,
    settings: ForestSettings = ForestSettings(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each series with a random forest that uses ``recent_level`` as an extra feature.

    During training, the level is the mean of the previous seven rows, excluding the current row.
    """
    sales_with_level = trailing_mean(
        sales,
        SERIES_KEY,
        HISTORY_ORDER,
        "sales",
        "recent_level",
        DAYS_PER_WEEK,
        include_current=False,
    )
    cells = aggregate_lossless_cells(sales_with_level, "onpromotion", "recent_level")
    train_cells = cells.where(F.isnotnull("recent_level"))
    forest = fit_forest(train_cells, (*FEATURES, "recent_level"), settings)

    recent_sales = prune_to_lookback(sales, cells.last_date)
    levels = recent_mean(recent_sales, SERIES_KEY, HISTORY_ORDER, "recent_level")
    future_df = with_forecast_dates(levels, cells.last_date, horizon)
    predictions = forest.predict(future_df, day="forecast_date")
    return predictions.select(
        *SERIES_KEY, "forecast_date", "recent_level", "predicted_sales"
    )


def estimate_promotion_uplift(
    sales: DataFrame,
    settings: ForestSettings = ForestSettings(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict a store's daily sales with and without promotion, and flag each family's best day."""
    cells = aggregate_lossless_cells(sales, promo_flag().alias("is_promo"))
    forest = fit_forest(cells, (*CALENDAR_FEATURES, "family_idx", "is_promo"), settings)

    future_df = with_forecast_dates(
        forest.numbering.families(), forest.last_date, horizon
    )
    for is_promo, output_col in enumerate(("plain_sales", "promo_sales")):
        future_df = forest.predict(
            future_df.withColumn("is_promo", F.lit(is_promo)),
            "forecast_date",
            output_col,
        )
    uplift_window = Window.partitionBy("family").orderBy(
        F.desc("uplift"), "forecast_date"
    )
    return (
        future_df.drop("family_idx", "onpromotion", "is_promo")
        .withColumn("uplift", F.col("promo_sales") - F.col("plain_sales"))
        .withColumn("is_best_day", F.row_number().over(uplift_window) == 1)
    )


def forecast_with_recursive_average(
    history: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each day as the mean of the previous seven values, actual or predicted.

    Date gaps are ignored, and all series use the latest date in the history as the forecast origin.
    """
    sorted_sales = F.sort_array(F.collect_list(F.struct("sale_date", "sales")))["sales"]
    last_week = get_latest_rows_per_key(
        daily_totals(history), SERIES_KEY, ["sale_date"], DAYS_PER_WEEK
    )
    actuals = last_week.groupBy(*SERIES_KEY).agg(
        sorted_sales.alias("known"), F.max("sale_date").alias("end")
    )
    actuals, metrics = materialize_observed(
        actuals, "last-weeks", **date_range_aggregates("end")
    )

    def append_forecast(acc: Column, _step: Column) -> Column:
        recent = F.slice(
            acc, -F.least(F.size(acc), F.lit(DAYS_PER_WEEK)), DAYS_PER_WEEK
        )
        return F.array_append(acc, array_mean(recent))

    extended_sales = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), "known", append_forecast
    )
    steps = F.posexplode(F.slice(extended_sales, -horizon, horizon)).alias(
        "offset", "predicted_sales"
    )
    step = F.col("offset") + 1
    last_date = F.lit(metrics["last"]).cast("date")
    return actuals.select(*SERIES_KEY, steps).select(
        *SERIES_KEY,
        step.alias("step"),
        F.date_add(last_date, step).alias("forecast_date"),
        "predicted_sales",
    )


def forecast_with_weekday_average(
    history: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each day as the mean of the same weekday over the last four weeks.

    A missing weekday falls back to the series' daily mean over that window. Series with no sales
    records in the window are omitted. Only that window is aggregated, in a single shuffle.
    """
    sales = filter_valid_sales(history)
    sale_date = F.col("sale_date")
    last_date = sales.agg(F.max(sale_date)).first()[0]

    def daily_mean(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sales"))) / count_distinct_days(
            F.when(condition, sale_date)
        )

    weekday_means = [
        daily_mean(F.dayofweek(sale_date) == weekday)
        for weekday in range(SUNDAY, SATURDAY + 1)
    ]
    means = (
        sales.where(sale_date > F.date_sub(F.lit(last_date).cast("date"), RECENT_DAYS))
        .groupBy(*SERIES_KEY)
        .agg(
            F.array(*weekday_means).alias("by_weekday"),
            daily_mean(F.lit(True)).alias("any_day"),
        )
    )
    prediction = F.coalesce(
        F.element_at("by_weekday", F.dayofweek("forecast_date")), "any_day"
    )
    future_df = with_forecast_dates(means, last_date, horizon)
    return future_df.select(
        *SERIES_KEY, "forecast_date", prediction.alias("predicted_sales")
    )
