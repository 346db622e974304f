"""Prediction intervals based on the random forest's errors over a holdout period."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.cells import aggregate_lossless_cells
from shelfcast.models.forest import ForestSettings, fit_forest
from shelfcast.models.grid import HORIZON, replicate_per_store, with_forecast_dates
from shelfcast.models.numbering import FamilyNumbering
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordered import running_total
from shelfcast.schemas import SERIES_KEY
from shelfcast.scratch import materialize

HELD_OUT_DAYS = 28


def compute_error_percentiles(errors: DataFrame, lower: int, upper: int) -> DataFrame:
    """Compute two nearest-rank percentiles of ``error`` per family, weighted by ``row_count``.

    Ranks are computed as running totals, so no family has to fit in a single task.
    """
    error_counts = errors.groupBy("family", "error").agg(
        F.sum("row_count").alias("row_count")
    )
    error_counts = materialize(error_counts, "errors")
    family_counts = Lookup(
        error_counts.groupBy("family").agg(F.sum("row_count").alias("error_rows")),
        ["family"],
    )
    ranked = family_counts.join_to(
        running_total(error_counts, ["family"], ["error"], "row_count", "rank")
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("rank") >= percent * F.col("error_rows"), F.col("error"))
        )

    return ranked.groupBy("family", "error_rows").agg(
        percentile(lower).alias("lower_error"), percentile(upper).alias("upper_error")
    )


def forecast_with_bounds(
    sales: DataFrame,
    percentiles: tuple[int, int] = (5, 95),
    settings: ForestSettings = ForestSettings(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Return a pooled forecast per store and family, with ``lower_sales`` and ``upper_sales``.

    The last four weeks are held out from training. The bounds are the prediction plus the given
    ``percentiles`` of the family's holdout errors, or null if the family has no holdout rows.
    The result is empty if there is no training data.
    """
    cells = aggregate_lossless_cells(sales, "onpromotion")
    cutoff_date = cells.last_date and cells.last_date - dt.timedelta(days=HELD_OUT_DAYS)
    is_held_out = F.col("sale_date") > cutoff_date
    forest = fit_forest(cells.where(~is_held_out), settings=settings)

    holdout_predictions = forest.predict(cells.table.where(is_held_out))
    errors = holdout_predictions.withColumn(
        "error", F.col("sales") - F.col("predicted_sales")
    )
    full_numbering = FamilyNumbering.learn(cells.table)
    future_df = with_forecast_dates(
        full_numbering.table.select("family"), cells.last_date, horizon
    )
    forecast = forest.predict(future_df, day="forecast_date").dropna(
        subset="predicted_sales"
    )
    forecast_with_errors = forecast.join(
        compute_error_percentiles(errors, *percentiles), "family", "left"
    )
    return replicate_per_store(forecast_with_errors, full_numbering, sales).selectExpr(
        *SERIES_KEY,
        "forecast_date",
        "predicted_sales",
        "predicted_sales + lower_error AS lower_sales",
        "predicted_sales + upper_error AS upper_sales",
        "zeroifnull(error_rows) AS error_rows",
    )
