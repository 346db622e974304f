"""Ordinary least squares on sales cells, used as a baseline for the random forest.

Spark aggregates the cross products for the normal equations, and the resulting small system is
solved by pseudo-inverse. The solution stays exact when features are constant or collinear, as
month and day of year are in a short history.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns
from shelfcast.models.cells import SalesCells, mean_over_rows
from shelfcast.models.inputs import CALENDAR_FEATURES, FEATURES, with_model_features
from shelfcast.models.numbering import FamilyNumbering
from shelfcast.scratch import materialize

_TARGET_COL = "mean_sales"

# Relative cutoff below which singular values of the correlation matrix count as rounding noise.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FamilyInterceptModel:
    """A linear model with per-family intercepts and slopes shared by all families."""

    intercepts: DataFrame
    slopes: dict[str, float]
    numbering: FamilyNumbering
    last_date: dt.date | None

    def predict(
        self, df: DataFrame, day: str = "sale_date", name: str = "predicted_sales"
    ) -> DataFrame:
        """Add a prediction column. Values may be negative, and are null for unseen families."""
        features_df = df.join(self.intercepts, "family", "left").withColumns(
            calendar_columns(day)
        )
        return features_df.select(
            *df.columns,
            (F.col("intercept") + _linear_combination(self.slopes)).alias(name),
        )


@dataclass(frozen=True)
class PlainLinearModel:
    """A single-intercept linear model on the forest's features, with a numeric family index."""

    numbering: FamilyNumbering
    intercept: float | None
    slopes: dict[str, float]

    def predict(
        self, df: DataFrame, day: str = "sale_date", name: str = "predicted_sales"
    ) -> DataFrame:
        """Add a prediction column. Values may be negative."""
        prediction = F.lit(self.intercept).cast("double") + _linear_combination(
            self.slopes
        )
        return with_model_features(df, self.numbering, day).select(
            *df.columns, prediction.alias(name)
        )


def fit_family_intercepts(cells: SalesCells) -> FamilyInterceptModel:
    """Fit a fixed-effects model by demeaning within each family, which avoids one-hot encoding."""
    features = (*CALENDAR_FEATURES, "onpromotion")
    features_df = cells.table.withColumns(calendar_columns("sale_date"))
    columns = [*features, _TARGET_COL]
    means = materialize(
        features_df.groupBy("family").agg(
            *[mean_over_rows(name).alias(name) for name in columns]
        ),
        "family-means",
    )
    centred_df = features_df.join(means, "family").select(
        "row_count",
        *[(features_df[name] - means[name]).alias(name) for name in columns],
    )
    slopes = _solve_least_squares(centred_df, features)
    intercepts = means.select(
        "family", (F.col(_TARGET_COL) - _linear_combination(slopes)).alias("intercept")
    )
    numbering = FamilyNumbering.learn(cells.table)
    return FamilyInterceptModel(intercepts, slopes, numbering, cells.last_date)


def fit_plain_linear(cells: SalesCells, numbering: FamilyNumbering) -> PlainLinearModel:
    """Fit OLS on the forest's features. If ``cells`` is empty, the model predicts null."""
    if not cells.size:
        return PlainLinearModel(numbering, None, {})
    features_df = with_model_features(cells.table, numbering)
    columns = [*FEATURES, _TARGET_COL]
    means = features_df.agg(
        *[mean_over_rows(name).alias(name) for name in columns]
    ).first()
    centred_df = features_df.withColumns(
        {name: F.col(name) - means[name] for name in columns}
    )
    slopes = _solve_least_squares(centred_df, FEATURES)
    intercept = means[_TARGET_COL] - sum(
        means[name] * slope for name, slope in slopes.items()
    )
    return PlainLinearModel(numbering, intercept, slopes)


def _linear_combination(slopes: dict[str, float]) -> Column:
    return sum((F.col(name) * slope for name, slope in slopes.items()), F.lit(0.0))


def _solve_least_squares(
    centred_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return the least-squares slopes for cells with mean-centred features and target."""
    cross_products = [
        mean_over_rows(f"{feature} * {other}")
        for feature in features
        for other in (*features, _TARGET_COL)
    ]
    moments = np.reshape(
        [m or 0.0 for m in centred_df.agg(*cross_products).first()], (len(features), -1)
    )
    covariance = moments[:, :-1]
    target_covariance = moments[:, -1]
    stddev = np.sqrt(np.diag(covariance))
    stddev[stddev == 0] = 1.0
    correlation = covariance / np.outer(stddev, stddev)
    standardised_slopes = np.linalg.lstsq(
        correlation, target_covariance / stddev, rcond=_RANK_TOLERANCE
    )[0]
    return dict(zip(features, (standardised_slopes / stddev).tolist()))
