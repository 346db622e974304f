"""Build and incrementally refresh a table of daily moving averages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.averages import MOVING_AVERAGE, DAYS_PER_WEEK
from shelfcast.operators.cleaning import drop_null_keys
from shelfcast.operators.daily import series_date_window
from shelfcast.operators.keyed import newest
from shelfcast.operators.lookup import prefilter_by_keys
from shelfcast.operators.partitioning import repartition_by_key, sample_for_skew
from shelfcast.operators.revisions import (
    PRECEDENCE,
    latest_update_revisions,
    latest_history_revisions_by_series,
)
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.scratch import materialize, materialize_observed
from shelfcast.storage.day_table import PARTITION, DayTable, PartitionSpec

# Column holding the first date in a stored average's window frame.
FRAME_START = "averaged_from"

_REVISION_COLUMNS = (*SERIES_DAY_KEY, "sales", *PRECEDENCE)


def _over_trailing_week(aggregate: Column) -> Column:
    return aggregate.over(series_date_window().rowsBetween(1 - DAYS_PER_WEEK, 0))


def _with_moving_average(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.withColumns(
        {
            MOVING_AVERAGE: _over_trailing_week(F.avg(finite_or_null("sales"))),
            FRAME_START: _over_trailing_week(F.min("sale_date")),
        }
    )


def build_averages(
    history: DataFrame, table_path: str, partition_spec: PartitionSpec = PartitionSpec()
) -> int:
    """Replace the table with each day's latest sales revision and trailing seven-day average."""
    table = DayTable(history.sparkSession, table_path, partition_spec)
    # Reuse one sample to size both shuffles: the one by series and the one for the table write.
    skew_sample = materialize(
        sample_for_skew(drop_null_keys(history).select(*SERIES_DAY_KEY)), "probe"
    )
    daily_sales = latest_history_revisions_by_series(history, skew_sample).select(
        *_REVISION_COLUMNS
    )
    return table.replace(
        _with_moving_average(daily_sales),
        table.count_by_partition(skew_sample.distinct()),
    )


def refresh_averages(updates: DataFrame, table_path: str) -> DataFrame:
    """Apply nightly batches incrementally, producing the same table as a full rebuild.

    Return the rows whose seven-day window contains an update, with their prior average as
    ``previous_avg``. Only the partitions containing those rows are rewritten.
    """
    table = DayTable(updates.sparkSession, table_path)
    latest_updates = materialize(
        latest_update_revisions(updates).select(*_REVISION_COLUMNS), "updates"
    )
    stored = _read_days_around_updates(table, latest_updates).drop(FRAME_START)
    revisions = stored.withColumn("is_update", F.lit(False)).unionByName(
        latest_updates.withColumn("is_update", F.lit(True)), allowMissingColumns=True
    )
    # With at most two revisions per day, the merge and the window can share one shuffle by series.
    daily_sales = newest(
        repartition_by_key(revisions, SERIES_KEY),
        SERIES_DAY_KEY,
        PRECEDENCE,
        is_update=F.bool_or("is_update"),
        previous_avg=F.max(MOVING_AVERAGE),
    )
    recomputed = _with_moving_average(daily_sales).withColumn(
        "is_reached", _over_trailing_week(F.max("is_update"))
    )
    refreshed = materialize(
        recomputed.where("is_reached").drop("is_update", "is_reached"), "averages"
    )
    table.merge(refreshed.drop("previous_avg"), materialized=True)
    return refreshed.select(*SERIES_DAY_KEY, MOVING_AVERAGE, "previous_avg")


def _read_days_around_updates(table: DayTable, updates: DataFrame) -> DataFrame:
    """Read each updated series from at least six stored days before its updates to six after.

    These rows are almost always within a week of the updates. For a series with gaps, the read
    extends back to the start of its stored window frames, or across all periods where no bound
    is known.
    """
    period = table.grain.period
    low = F.col("low")
    high = F.col("high")
    update_ranges = updates.groupBy(*SERIES_KEY).agg(
        F.min("sale_date").alias("first"),
        F.max("sale_date").alias("last"),
        period(F.date_sub(F.min("sale_date"), DAYS_PER_WEEK)).alias("low"),
        period(F.date_add(F.max("sale_date"), DAYS_PER_WEEK)).alias("high"),
    )
    nearby_days = materialize(
        _read_series_periods(table, update_ranges, lambda p: p.between(low, high)),
        "near-days",
    )
    coverage = update_ranges.join(nearby_days, list(SERIES_KEY), "left").groupBy(
        *update_ranges.columns
    )
    coverage = coverage.agg(
        (F.count_if(F.expr("sale_date < first")) < DAYS_PER_WEEK - 1).alias(
            "lacks_earlier"
        ),
        (F.count_if(F.expr("sale_date > last")) < DAYS_PER_WEEK - 1).alias(
            "lacks_later"
        ),
        period(F.min(FRAME_START)).alias("reach"),
    )

    def needs_extra_period(p: Column) -> Column:
        within_lookback = F.isnull("reach") | (p >= F.col("reach"))
        return F.col("lacks_earlier") & within_lookback & (p < low) | F.col(
            "lacks_later"
        ) & (p > high)

    return nearby_days.unionByName(
        _read_series_periods(table, coverage, needs_extra_period)
    )


def _read_series_periods(
    table: DayTable, series: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Read each series' rows in the periods matching ``predicate``, pruning other partitions."""
    periods = F.filter(F.lit(table.periods()).cast("array<long>"), predicate)
    lookup = series.select(*SERIES_KEY, F.explode(periods).alias("period"))
    lookup = lookup.select(
        *SERIES_KEY, table.grain.partition(F.col("period")).alias(PARTITION)
    )
    lookup, metrics = materialize_observed(
        lookup, "periods", partitions=F.collect_set(PARTITION)
    )
    stored = table.with_partition(table.read_partitions(metrics["partitions"]))
    join_key = [*SERIES_KEY, PARTITION]
    return (
        prefilter_by_keys(stored, lookup, join_key)
        .join(lookup, join_key, "semi")
        .drop(PARTITION)
    )
