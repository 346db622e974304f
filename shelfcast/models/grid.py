"""The forecast grid: one row per store, family and forecast date."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns, days_after
from shelfcast.models.numbering import FamilyNumbering
from shelfcast.operators.partitioning import repartition_evenly
from shelfcast.schemas import SERIES_KEY
from shelfcast.scratch import materialize_observed

# Default forecast horizon, in days.
HORIZON = 7

# Broadcast the per-family rows for up to this many families; above it, use a sort-merge join.
MAX_BROADCAST_FAMILIES = 10_000


def with_forecast_dates(
    rows: DataFrame, last_date: dt.date | None, horizon: int = HORIZON
) -> DataFrame:
    """Repeat each row per ``forecast_date`` after ``last_date``, with ``onpromotion`` set to 0."""
    forecast_dates = days_after(F.lit(last_date).cast("date"), horizon)
    return rows.select(
        "*",
        F.explode(forecast_dates).alias("forecast_date"),
        F.lit(0).alias("onpromotion"),
    )


def replicate_per_store(
    family_df: DataFrame, numbering: FamilyNumbering, stores: DataFrame
) -> DataFrame:
    """Replicate the rows of ``family_df`` for each distinct ``store_nbr`` in ``stores``.

    Stores are exploded by family index and equi-joined on it. Neither side has to fit in memory,
    and the join produces only the rows of the result.
    """
    # Repartition before exploding, since a small set of stores fans out into a large result.
    distinct_stores = repartition_evenly(stores.select("store_nbr").distinct())
    family_idx = F.explode(F.sequence(F.lit(0), F.lit(numbering.size - 1))).alias(
        "family_idx"
    )
    store_families = distinct_stores.select("store_nbr", family_idx)
    # Spark's size estimate ignores the explode, so without a hint it might broadcast that side.
    join_hint = "broadcast" if numbering.size <= MAX_BROADCAST_FAMILIES else "merge"
    return store_families.join(
        numbering.encode(family_df).hint(join_hint), "family_idx"
    ).drop("family_idx")


def build_forecast_grid(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build the grid for all stores and families in ``sales``, including pairs with no history."""
    series = sales.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"), F.max("sale_date").alias("last_date")
    )
    series, metrics = materialize_observed(
        series, "series", last_date=F.max("last_date")
    )
    numbering = FamilyNumbering.learn(series)
    future_df = with_forecast_dates(numbering.families(), metrics["last_date"], horizon)
    return replicate_per_store(
        future_df.withColumns(calendar_columns("forecast_date")), numbering, series
    )
