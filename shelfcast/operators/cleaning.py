"""Filtering, cleaning and data quality reporting for sales rows."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import count_distinct_days, in_year
from shelfcast.functions.numbers import is_finite, sum_or_zero
from shelfcast.operators.lookup import Lookup
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def has_full_key() -> Column:
    """Return whether a row's store, family and date are all non-null."""
    return all_not_null(SERIES_DAY_KEY)


def drop_null_keys(sales: DataFrame) -> DataFrame:
    """Drop rows with a null store, family or date."""
    return sales.where(has_full_key())


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with finite sales and a non-null store, family and date."""
    return sales.where(has_full_key() & is_finite("sales"))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=list(columns or df.columns))


def filter_trainable_rows(df: DataFrame) -> DataFrame:
    """Keep rows that are valid for training: no nulls, and all double columns finite."""
    is_valid = all_not_null(df.columns)
    for name, dtype in df.dtypes:
        if dtype == "double":
            is_valid &= is_finite(name)
    return df.where(is_valid)


def build_sales_predicate(
    since: dt.date | None = None,
    year: int | None = None,
    stores: Sequence[int] | None = None,
) -> Column:
    """Build a predicate that matches sales satisfying all the given filters."""
    predicate = F.lit(True)
    if since is not None:
        predicate &= F.col("sale_date") >= since
    if year is not None:
        predicate &= in_year(F.col("sale_date"), year)
    if stores is not None:
        predicate &= F.col("store_nbr").isin(list(stores))
    return predicate


def filter_sales(
    sales: DataFrame,
    since: dt.date | None = None,
    year: int | None = None,
    stores: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Filter by :func:`build_sales_predicate`. ``stores`` may also be a DataFrame with ``store_nbr``."""
    if not isinstance(stores, DataFrame):
        return sales.where(build_sales_predicate(since, year, stores))
    store_lookup = Lookup(stores.select("store_nbr").distinct(), ["store_nbr"])
    return store_lookup.join_to(
        sales.where(build_sales_predicate(since, year)), "semi"
    ).select(*sales.columns)


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count, per store, the rows that fail each quality check or duplicate a date in their series."""
    missing_sales = F.col("sales").isNull() | F.isnan("sales")
    quality_checks = {
        "null_dates": F.col("sale_date").isNull(),
        "null_families": F.col("family").isNull(),
        "null_promotions": F.col("onpromotion").isNull(),
        "missing_sales": missing_sales,
        "negative_sales": F.col("sales") < 0,
        "incomplete_rows": ~has_full_key()
        | missing_sales
        | F.col("onpromotion").isNull(),
    }
    monthly_counts = history.groupBy(*SERIES_KEY, F.trunc("sale_date", "month")).agg(
        F.count("*").alias("row_count"),
        count_distinct_days("sale_date").alias("day_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    duplicate_count = F.when(
        F.col("family").isNotNull(), F.col("row_count") - F.col("day_count")
    )
    return monthly_counts.groupBy("store_nbr").agg(
        *[F.sum(name).alias(name) for name in ("row_count", *quality_checks)],
        sum_or_zero(duplicate_count).alias("repeated_days"),
    )
