"""Deduplication of daily sales records that were loaded or delivered more than once.

History rows and delivered updates are both *revisions* of the record for a series and day. Updates
take precedence over history rows, later deliveries over earlier ones, and the highest id breaks
ties. The result depends only on which revisions exist, not on the order in which they are applied.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_range_aggregates
from shelfcast.functions.numbers import finite_or_null, sum_or_zero
from shelfcast.operators.cleaning import drop_null_keys
from shelfcast.operators.keyed import newest
from shelfcast.operators.lookup import prefilter_by_keys
from shelfcast.operators.partitioning import reduce_by_key
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.scratch import materialize_observed

# History rows have no delivery time, and null ranks lowest.
PRECEDENCE = ("delivered_at", "id")


def _deduplicate_history(
    history: DataFrame,
    partition_cols: Sequence[str],
    sample: DataFrame | None = None,
    **aggregates: Column
) -> DataFrame:
    # Duplicates are rare, so map-side aggregation would hold a whole input split in memory.
    deduplicate = partial(newest, key=SERIES_DAY_KEY, order=["id"], **aggregates)
    latest_df = reduce_by_key(
        drop_null_keys(history), partition_cols, deduplicate, sample
    )
    return latest_df.withColumn("delivered_at", F.lit(None).cast("timestamp"))


def latest_history_revisions(history: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest sales history row for each series and day."""
    return _deduplicate_history(history, SERIES_DAY_KEY, **aggregates)


def latest_history_revisions_by_series(
    history: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Return :func:`latest_history_revisions`, partitioned by series for a downstream window."""
    return _deduplicate_history(history, SERIES_KEY, sample)


def latest_update_revisions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each series and day in the nightly batches."""
    valid_df = drop_null_keys(updates).withColumnRenamed("update_id", "id")
    return reduce_by_key(
        valid_df, SERIES_DAY_KEY, partial(newest, key=SERIES_DAY_KEY, order=PRECEDENCE)
    )


def audit_corrections(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize how the nightly batches would change each store's history.

    Each delivered day is counted as new, corrected or confirmed against the loaded sales. Net and
    absolute unit changes only include corrections where both the old and new values are finite.
    """
    date_aggregates = date_range_aggregates("sale_date")
    latest_updates_df, date_range = materialize_observed(
        latest_update_revisions(updates), "updates", **date_aggregates
    )
    # Prefilter the history to approximately the updated days before shuffling it.
    in_range_df = history.where(
        F.col("sale_date").between(date_range["first"], date_range["last"])
    )
    candidates_df = prefilter_by_keys(in_range_df, latest_updates_df, ["sale_date"])
    existing_df = latest_history_revisions(
        prefilter_by_keys(candidates_df, latest_updates_df, SERIES_DAY_KEY)
    )
    loaded_sales_df = existing_df.select(
        *SERIES_DAY_KEY, "id", F.col("sales").alias("loaded_sales")
    )

    is_matched = F.isnotnull("id")
    is_unchanged = F.equal_null("sales", "loaded_sales")
    sales_delta = finite_or_null("sales") - finite_or_null("loaded_sales")
    return (
        latest_updates_df.drop("id")
        .join(loaded_sales_df, list(SERIES_DAY_KEY), "left")
        .groupBy("store_nbr")
        .agg(
            F.count_if(~is_matched).alias("new_days"),
            F.count_if(is_matched & is_unchanged).alias("confirmed_days"),
            F.count_if(is_matched & ~is_unchanged).alias("corrected_days"),
            F.min(F.when(is_matched & ~is_unchanged, F.col("sale_date"))).alias(
                "first_corrected"
            ),
            sum_or_zero(sales_delta).alias("net_units"),
            sum_or_zero(F.abs(sales_delta)).alias("moved_units"),
        )
    )
