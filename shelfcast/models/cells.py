"""Training data pre-aggregated into *cells*: one row per distinct combination of feature values.

The pooled models use only the date, the family and a few low-cardinality features, so rows with the
same values differ only in sales. A cell stores their count, mean and variance, the sufficient
statistics for squared error. The history is therefore read once and aggregated before the shuffle.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.scratch import materialize_observed


@dataclass(frozen=True)
class SalesCells:
    """A ``table`` of ``size`` cells, with summary statistics for the underlying sales rows."""

    table: DataFrame
    size: int
    row_count: int
    mean_sales: float | None
    least_sales: float | None
    most_sales: float | None
    last_date: dt.date | None

    def where(self, condition: Column) -> "SalesCells":
        """Filter the cells by ``condition`` and recompute the summary statistics."""
        filtered = self.table.where(condition)
        return SalesCells(
            filtered,
            *filtered.agg(F.count("*"), *_summary_aggregates().values()).first(),
        )


def _summary_aggregates(
    mean_col: str = "mean_sales",
    min_col: str = "least_sales",
    max_col: str = "most_sales",
) -> dict[str, Column]:
    return {
        "row_count": sum_or_zero("row_count"),
        "mean_sales": mean_over_rows(mean_col),
        "least_sales": F.min(min_col),
        "most_sales": F.max(max_col),
        "last_date": F.max("sale_date"),
    }


def aggregate_sales_cells(sales: DataFrame, *features: Column | str) -> SalesCells:
    """Aggregate ``sales`` by date, family and ``features``, and materialise to scratch storage."""
    cells = sales.groupBy("sale_date", "family", *features).agg(
        F.count("*").alias("row_count"),
        F.avg("sales").alias("mean_sales"),
        F.var_pop("sales").alias("variance"),
        F.min("sales").alias("least_sales"),
        F.max("sales").alias("most_sales"),
    )
    table, metrics = materialize_observed(cells, "cells", **_summary_aggregates())
    return SalesCells(table, size=metrics.pop("rows"), **metrics)


def aggregate_lossless_cells(sales: DataFrame, *features: Column | str) -> SalesCells:
    """Aggregate into cells also keyed by ``sales``, so every row can be recovered to fit a forest.

    Only counts are shuffled and stored, since the other statistics can be derived from ``sales``.
    """
    cells = sales.groupBy("sale_date", "family", *features, "sales")
    cells = cells.agg(F.count("*").alias("row_count"))
    table, metrics = materialize_observed(
        cells, "cells", **_summary_aggregates("sales", "sales", "sales")
    )
    stat_columns = dict.fromkeys(
        ("mean_sales", "least_sales", "most_sales"), F.col("sales")
    )
    table = table.withColumns(stat_columns | {"variance": F.lit(0.0)})
    return SalesCells(table, size=metrics.pop("rows"), **metrics)


def mean_over_rows(expression: str) -> Column:
    """Return the mean of a SQL ``expression`` over cells, weighted by ``row_count``."""
    return F.expr(f"sum(row_count * double({expression})) / sum(row_count)")


def rmse(prediction_col: str) -> Column:
    """Return the root mean squared error of per-cell predictions over the underlying rows."""
    return F.sqrt(mean_over_rows(f"variance + pow(mean_sales - {prediction_col}, 2)"))
