"""Partition sizing and data skew handling.

The estimates made here only affect the execution strategy, never the results.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.keyed import join_null_safe
from shelfcast.scratch import materialize_observed

MAX_GROUP_ROWS = "spark.shelfcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# 4 MB of sales history files hold about a million rows, which use 300 MB of task memory.
INPUT_BYTES_PER_TASK = "spark.shelfcast.inputBytesPerTask"
DEFAULT_INPUT_BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 20_000

# This much input yields about 1 MB of shuffle data, below which Spark also coalesces partitions.
_MIN_BYTES_PER_TASK = 1 << 17

# The column in which repartition_by_range stores each row's target partition id.
TASK = "_task"

# Highly compressed files hold many more rows per megabyte, so also cap the row count when known.
_ROWS_PER_TASK = 500_000

# Spark streams shuffle writes for up to this many partitions. Above it, each task buffers its rows.
_STREAMED_PARTITIONS = 200

# Buffered rows are compact: the rows of this many tasks use about 700 MB.
_BUFFERED_TASKS = 16

# The optimizer's default estimate for an input of unknown size.
_UNKNOWN_BYTES = 2**63 - 1

MAX_BROADCAST_ROWS = 100_000

# At the default group size limit this gives 4 MB, Spark's minimum input split size.
_BYTES_PER_ROW = 40

# Sampling this many rows from a group at the size limit estimates its size to within about 5%.
_SAMPLE_ROWS_PER_MAX_GROUP = 500


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows of one group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly prevents coalescing. Adaptive query execution (AQE) uses compressed sizes,
    and would otherwise put highly compressible or expensive rows into too few tasks.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources of ``rows``, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _estimate_task_count(rows: DataFrame, row_count: float = 0) -> int | None:
    """Return a task count proportional to the input size, or None if default parallelism suffices.

    AQE sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
    That gives too few tasks, because sales rows expand considerably when grouped or sorted.
    """
    spark = rows.sparkSession
    bytes_per_task = int(
        spark.conf.get(INPUT_BYTES_PER_TASK, str(DEFAULT_INPUT_BYTES_PER_TASK))
    )
    num_tasks = math.ceil(_input_bytes(rows) / bytes_per_task)
    num_tasks = max(num_tasks, math.ceil(row_count / _ROWS_PER_TASK))
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return min(num_tasks, max(_MAX_TASKS, get_shuffle_partitions(rows)))


def _needs_two_stage_shuffle(rows: DataFrame, num_tasks: int | None) -> bool:
    """Return whether shuffling into ``num_tasks`` would make map tasks buffer too many rows."""
    if num_tasks is None or num_tasks <= _STREAMED_PARTITIONS:
        return False
    spark = rows.sparkSession
    scan_bytes = (
        _input_bytes(rows)
        + len(rows.inputFiles()) * spark._jconf.filesOpenCostInBytes()
    )
    num_splits = scan_bytes / spark._jconf.filesMaxPartitionBytes()
    return num_tasks > _BUFFERED_TASKS * max(
        num_splits, spark.sparkContext.defaultParallelism
    )


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition ``rows`` by ``key``, scaling the partition count with the input size."""
    return Spread.sized(rows, key).deal(rows)


def repartition_by_range(
    rows: DataFrame, order: Sequence[str], sizes: Mapping[int, float] | None = None
) -> DataFrame:
    """Range-partition ``rows`` by ``order``, sizing partitions like :func:`repartition_by_key`.

    Spark evaluates ``rows`` an extra time to sample range boundaries. Passing the relative ``sizes``
    of the first column's values avoids that pass. A value spanning several partitions is then
    distributed among them by a hash of the other columns, and the ``TASK`` column is added.
    """
    num_tasks = _estimate_task_count(rows)
    if sizes is None:
        return (
            rows.repartitionByRange(num_tasks, *order)
            if num_tasks
            else rows.repartitionByRange(*order)
        )
    if num_tasks is None:
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(num_cores, math.ceil(_input_bytes(rows) / _MIN_BYTES_PER_TASK))
    return _repartition_by_sizes(
        rows, order, sizes, num_tasks or get_shuffle_partitions(rows)
    )


def _repartition_by_sizes(
    rows: DataFrame, order: Sequence[str], sizes: Mapping[int, float], num_tasks: int
) -> DataFrame:
    """Split ``rows`` into equal partitions by the cumulative sizes of the first column's values."""
    range_col = order[0]
    values = sorted(sizes)
    total_size = sum(sizes.values())
    widths = [num_tasks * sizes[value] / total_size for value in values]
    ranges = pa.table(
        {range_col: values, "_width": widths, "_start": [0.0, *accumulate(widths)][:-1]}
    )
    ranges = rows.sparkSession.createDataFrame(
        ranges, f"{range_col} long, _width double, _start double"
    )
    hash_fraction = F.hash(*order) / 2**32 + 0.5
    bucket = F.floor(F.col("_start") + F.col("_width") * hash_fraction)
    # Values too rare to appear in sizes can go to any partition.
    partition_id = F.pmod(F.coalesce(bucket, F.hash(range_col)), F.lit(num_tasks)).cast(
        "int"
    )
    assigned_df = rows.join(F.broadcast(ranges), range_col, "left").select(
        *rows.columns, partition_id.alias(TASK)
    )
    return assigned_df.repartitionById(num_tasks, TASK)


def _fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough that its partitioning does not matter."""
    return estimated_bytes(rows) <= _BYTES_PER_ROW * max_group_rows(rows.sparkSession)


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_MAX_GROUP / max_group_rows(spark))


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` to estimate group sizes. Materialize the sample to reuse it across keys."""
    return rows.sample(_sample_fraction(rows.sparkSession), seed=0)


def _estimate_group_sizes(
    rows: DataFrame, key: Sequence[str], sample: DataFrame | None = None
) -> DataFrame:
    """Estimate the number of rows per key as ``count``. Keys with few rows may be missing.

    Sizes are estimated by sampling, as Spark does for range boundaries. Exact counts would shuffle
    nearly every row of a sales history, where each file holds a few days of many series.
    """
    grouped = (sample_for_skew(rows) if sample is None else sample).groupBy(*key)
    return grouped.agg(
        (F.count("*") / _sample_fraction(rows.sparkSession)).alias("count")
    )


def _find_skewed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that have too many rows for one task."""
    return _estimate_group_sizes(rows, key).where(
        F.col("count") > max_group_rows(rows.sparkSession)
    )


def repartition_unless_skewed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition for an aggregation by ``key`` or a superset, followed by a per-``key`` operation.

    If no key is skewed, the rows are shuffled by key and both steps run without another shuffle.
    Rows with skewed keys stay in their current partitions, so that partial aggregation reduces them
    first.
    """
    return Spread.of(rows, key).apply(rows, lambda df: df)


def reduce_by_key(
    rows: DataFrame,
    key: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return ``reducer(rows)`` partitioned by ``key``, with bounded task sizes regardless of skew.

    ``reducer`` must process each key independently, and its output per key must fit in one task.
    """
    shuffle_plan = Spread.of(rows, key, sample)
    reduced_df = shuffle_plan.apply(rows, reducer)
    return (
        replace(shuffle_plan, relay=False).deal(reduced_df)
        if shuffle_plan.hot
        else reduced_df
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast join hint to ``table`` if ``row_count`` is within the broadcast limit."""
    return table.hint("broadcast") if is_broadcastable(row_count) else table


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a DataFrame, materialized so that every use sees the same set."""

    key: Sequence[str]
    table: DataFrame
    count: int

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> "HotKeys | None":
        """Return the hot keys of ``rows``, including null keys, or None if there are none."""
        if _fits_one_task(rows):
            return None
        keys_df, metrics = materialize_observed(
            _find_skewed_keys(rows, key), "hot-keys"
        )
        return cls(key, keys_df, metrics["rows"]) if metrics["rows"] else None

    def rows_in(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that match a hot key."""
        return join_null_safe(
            rows, broadcast_if_small(self.table, self.count), self.key, "semi"
        )

    def others_in(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that do not match any hot key."""
        return join_null_safe(
            rows, broadcast_if_small(self.table, self.count), self.key, "anti"
        )


@dataclass(frozen=True)
class Spread:
    """A plan for a shuffle by ``key``: the number of ``tasks`` and the ``hot`` keys to exclude.

    A file split can hold tens of millions of rows, too many to buffer for a shuffle with many
    partitions. ``relay`` enables a two-stage shuffle: rows are first streamed into fewer partitions,
    which Spark splits into small chunks for the second stage.
    """

    key: Sequence[str]
    tasks: int | None
    hot: HotKeys | None = None
    relay: bool = False

    @classmethod
    def sized(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        row_count: float = 0,
        hot_keys: HotKeys | None = None,
    ) -> "Spread":
        """Build a plan from the input size and known statistics without triggering a job."""
        num_tasks = _estimate_task_count(rows, row_count)
        return cls(key, num_tasks, hot_keys, _needs_two_stage_shuffle(rows, num_tasks))

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], sample: DataFrame | None = None
    ) -> "Spread":
        """Build a plan by profiling ``rows`` or ``sample``, in one pass unless there are hot keys."""
        if _fits_one_task(rows):
            return cls.sized(rows, key)
        group_sizes_df = _estimate_group_sizes(rows, key, sample)
        row_count, max_group_size = group_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        is_balanced = (max_group_size or 0) <= max_group_rows(rows.sparkSession)
        hot_keys = None if is_balanced else HotKeys.find(rows, key)
        return cls.sized(rows, key, row_count or 0, hot_keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by the key."""
        if self.tasks is None:
            return rows.repartition(*self.key)
        if self.relay:
            rows = rows.hint("rebalance", _STREAMED_PARTITIONS, *map(F.col, self.key))
        return rows.repartition(self.tasks, *self.key)

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to non-skewed keys after repartitioning, and to hot keys directly."""
        if self.hot is None:
            return transform(self.deal(rows))
        non_skewed_df = transform(self.deal(self.hot.others_in(rows)))
        return non_skewed_df.unionByName(transform(self.hot.rows_in(rows)))


def repartition_evenly(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ``rows`` evenly. Without a unique key, Spark has to sort them first."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *unique_key
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of ``rows``, without a shuffle.

    On a stream, ``dropDuplicates`` has no map-side aggregation and would send every duplicate of a
    row to one task. After this step, that task receives at most one copy per batch.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
