"""Model selection and feature importance. Test dates are always held out from training."""

import datetime as dt
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.cells import SalesCells, rmse, aggregate_lossless_cells
from shelfcast.models.forest import ForestSettings, SalesForest, fit_forest, fit_forests
from shelfcast.models.inputs import FEATURES
from shelfcast.models.linear import fit_plain_linear
from shelfcast.operators.averages import DAYS_PER_WEEK, recent_mean, prune_to_lookback
from shelfcast.operators.keyed import get_latest_rows_per_key
from shelfcast.operators.lookup import Lookup
from shelfcast.schemas import HISTORY_ORDER, SERIES_KEY
from shelfcast.session import run_concurrently, literal_frame


class _Score(NamedTuple):
    """Holdout metrics. ``mean_rmse`` is the baseline RMSE of predicting the training mean."""

    test_rows: int | None
    mean_rmse: float | None
    forest_rmse: float | None


class _HoldOut:
    """A time-based split: train on cells through ``origin`` and test on the following week."""

    def __init__(self, cells: SalesCells, weeks_before_end: int = 1):
        self.origin = cells.last_date and cells.last_date - dt.timedelta(
            weeks=weeks_before_end
        )
        self.training = cells.where(F.col("sale_date") <= self.origin)
        training_mean = F.lit(self.training.mean_sales).cast("double")
        self.test = cells.table.where(self.is_tested()).withColumn(
            "training_mean", training_mean
        )

    def is_tested(self) -> Column:
        origin = F.lit(self.origin).cast("date")
        return F.col("sale_date").between(
            F.date_add(origin, 1), F.date_add(origin, DAYS_PER_WEEK)
        )

    def score(self, forest: SalesForest) -> _Score:
        metrics = [F.sum("row_count"), rmse("training_mean"), rmse("predicted_sales")]
        return _Score(*forest.predict(self.test).agg(*metrics).first())


def compare_models(
    sales: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return linear regression and forest predictions for the last week, with each model's RMSE.

    ``mean_rmse`` is the baseline RMSE of always predicting the training mean.
    """
    split = _HoldOut(aggregate_lossless_cells(sales, "onpromotion"))
    forest = fit_forest(split.training, FEATURES, settings)
    linear_model = fit_plain_linear(split.training, forest.numbering)

    def add_predictions(df: DataFrame) -> DataFrame:
        linear_predictions = linear_model.predict(
            forest.numbering.encode(df), name="linear_sales"
        )
        return forest.predict(linear_predictions, name="forest_sales")

    rmse_df = add_predictions(split.test).agg(
        rmse("linear_sales").alias("linear_rmse"),
        rmse("forest_sales").alias("forest_rmse"),
        rmse("training_mean").alias("mean_rmse"),
    )
    rmse_cols = {
        name: F.lit(value).cast("double")
        for name, value in rmse_df.first().asDict().items()
    }
    predictions = add_predictions(
        sales.where(split.is_tested() & F.lit(split.training.size > 0))
    )
    return predictions.select(
        "id", "sales", "linear_sales", "forest_sales"
    ).withColumns(rmse_cols)


def tune_forest(
    sales: DataFrame,
    trees: Sequence[int] = (10, 20),
    depths: Sequence[int] = (3, 5, 8),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid-search tree count and depth by RMSE on the last week. Ties go to the smaller forest."""
    spark = sales.sparkSession
    split = _HoldOut(aggregate_lossless_cells(sales, "onpromotion"))
    param_grid = list(itertools.product(trees, depths)) if split.training.size else []
    candidates = [
        replace(settings, trees=num_trees, depth=depth)
        for num_trees, depth in param_grid
    ]
    forests = fit_forests(split.training, FEATURES, candidates)
    score_jobs = [partial(split.score, forest) for forest in forests]
    scores = dict(zip(param_grid, run_concurrently(spark, *score_jobs)))

    best_params = min(
        param_grid,
        key=lambda params: (scores[params].forest_rmse, params),
        default=None,
    )
    return literal_frame(
        spark,
        [
            (*params, split.training.row_count, *scores[params], params == best_params)
            for params in param_grid
        ],
        "num_trees int, max_depth int, train_rows bigint, test_rows bigint, mean_rmse double, "
        "rmse double, is_best boolean",
    )


def rank_features(
    sales: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank features by descending importance in a forest trained on all of ``sales``."""
    cells = aggregate_lossless_cells(sales, "onpromotion")
    importances = fit_forest(cells, FEATURES, settings).importances()
    importances["family"] = importances.pop("family_idx")
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    return literal_frame(
        sales.sparkSession,
        [
            (name, cells.row_count, importances[name], rank)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, train_rows bigint, importance double, importance_rank int",
    )


def backtest(
    sales: DataFrame, weeks: int = 4, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run a rolling-origin backtest over the last ``weeks`` weeks, retraining at each origin.

    The forest's RMSE is reported with two baselines: the training mean, and each series' moving
    average at the origin. Origins without training or test rows are skipped.
    """
    spark = sales.sparkSession
    cells = aggregate_lossless_cells(sales, "onpromotion")
    all_splits = run_concurrently(
        spark, *[partial(_HoldOut, cells, n) for n in range(1, weeks + 1)]
    )
    splits = {split.origin: split for split in all_splits if split.training.size}

    def fit_and_score(split: _HoldOut) -> _Score:
        return split.score(fit_forest(split.training, FEATURES, settings))

    train_means = {
        origin: split.training.mean_sales for origin, split in splits.items()
    }
    score_jobs = [partial(fit_and_score, split) for split in splits.values()]
    average_rmse, *scores = run_concurrently(
        spark, lambda: _moving_average_rmse(sales, train_means), *score_jobs
    )
    results = [
        (
            origin,
            split.training.row_count,
            test_rows,
            mean_rmse,
            average_rmse[origin],
            forest_rmse,
        )
        for (origin, split), (test_rows, mean_rmse, forest_rmse) in zip(
            splits.items(), scores
        )
        if test_rows
    ]
    return literal_frame(
        spark,
        results,
        "origin_date date, train_rows bigint, test_rows bigint, mean_rmse double, "
        "average_rmse double, forest_rmse double",
    )


def _moving_average_rmse(
    sales: DataFrame, train_means: Mapping[dt.date, float]
) -> dict[dt.date, float]:
    """Compute the moving-average baseline's RMSE on the week after each origin in ``train_means``.

    A series with no rows on or before an origin falls back to that origin's training mean.
    """
    if not train_means:
        return {}
    sale_date = F.col("sale_date")
    origins = sorted(train_means)

    def lookup_by_test_week(values: Mapping[dt.date, object]) -> Column:
        in_week = {
            origin: F.datediff(sale_date, F.lit(origin)).between(1, DAYS_PER_WEEK)
            for origin in origins
        }
        return F.coalesce(
            *[F.when(in_week[origin], values[origin]) for origin in origins]
        )

    origin_col = lookup_by_test_week({origin: origin for origin in origins})
    test_df = sales.where(sale_date > origins[0]).withColumn("origin", origin_col)
    error = F.col("sales") - F.coalesce("level", lookup_by_test_week(train_means))
    by_origin = (
        _moving_averages_at_origins(sales, origins)
        .join_to(test_df, "left")
        .groupBy("origin")
    )
    return dict(by_origin.agg(F.sqrt(F.avg(error * error))).collect())


def _moving_averages_at_origins(sales: DataFrame, origins: Sequence[dt.date]) -> Lookup:
    """Compute each series' moving average (``level``) per origin; ``origins`` must be ascending."""
    earliest_origin = F.coalesce(
        *[F.when(F.col("sale_date") <= origin, origin) for origin in origins]
    )
    # Only the latest rows up to each origin contribute to an average, so prune the history to
    # those rows before replicating it for the later origins.
    recent_sales = prune_to_lookback(sales, origins[0])
    sales_with_origin = recent_sales.withColumn("known_at", earliest_origin).dropna(
        subset="known_at"
    )
    candidates = (
        get_latest_rows_per_key(
            sales_with_origin, [*SERIES_KEY, "known_at"], HISTORY_ORDER, DAYS_PER_WEEK
        )
        .withColumn("origin", F.explode(F.lit(origins)))
        .where(F.col("known_at") <= F.col("origin"))
    )
    key_cols = [*SERIES_KEY, "origin"]
    return Lookup(recent_mean(candidates, key_cols, HISTORY_ORDER, "level"), key_cols)
