"""Skew-tolerant row numbers, trailing means and running totals.

A window function processes each group in a single task, which adaptive query execution (AQE)
cannot split. These operators therefore estimate group sizes first. Non-skewed groups use a regular
window. Skewed groups are range-partitioned, sorted and split into blocks of consecutive rows, and
each block receives the state it needs from preceding blocks. Both paths give the same results.

``order`` must be unique within a group; end it with a unique id as a tiebreaker.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.keyed import join_null_safe
from shelfcast.operators.partitioning import (
    HotKeys,
    broadcast_if_small,
    repartition_by_key,
    max_group_rows,
    get_shuffle_partitions,
)
from shelfcast.scratch import materialize, materialize_observed

_POSITION = "_position"
_BLOCK = "_block"
_CARRY = "_carry"


def number_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number per group as ``output_col``. An empty key numbers all rows."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return _apply_by_group_size(
        df,
        key,
        order,
        whole=lambda group_df: group_df.withColumn(
            output_col, row_number.cast("bigint")
        ),
        split=lambda group_df: group_df.withColumn(output_col, F.col(_POSITION) + 1),
    )


def trailing_mean(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    width: int,
    include_current: bool = True,
) -> DataFrame:
    """Add the mean of non-null ``value_col`` values over up to ``width`` rows as ``output_col``.

    The window frame ends at the current row, or at the previous row if ``include_current`` is false.
    """
    if width < 1:
        raise ValueError(f"a mean needs at least one row, got a width of {width}")
    frame_end = 0 if include_current else -1
    lookback = width - 1 - frame_end
    block_size = max(max_group_rows(df.sparkSession), lookback)

    def add_window_mean(
        group_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(-lookback, frame_end)
        )
        return group_df.withColumn(output_col, F.avg(value_col).over(window))

    def add_blockwise_mean(group_df: DataFrame) -> DataFrame:
        # Replicate each block's last rows into the next block to complete its first window frames.
        own_block = F.floor(F.col(_POSITION) / block_size)
        last_block = F.floor((F.col(_POSITION) + lookback) / block_size)
        replicated_df = group_df.withColumn(
            _BLOCK, F.explode(F.sequence(own_block, last_block))
        )
        averaged_df = add_window_mean(
            _repartition_by_block(replicated_df, key), [*key, _BLOCK], [_POSITION]
        )
        return averaged_df.where(F.col(_BLOCK) == own_block)

    return _apply_by_group_size(
        df,
        key,
        order,
        whole=lambda group_df: add_window_mean(
            repartition_by_key(group_df, key) if key else group_df, key, order
        ),
        split=add_blockwise_mean,
    )


def running_total(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` as ``output_col``, treating nulls as 0."""

    def cumulative_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str], frame_end: int
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        total = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.coalesce(total, F.lit(0))

    def add_blockwise_total(group_df: DataFrame) -> DataFrame:
        block_id = F.floor(F.col(_POSITION) / max_group_rows(df.sparkSession))
        blocks_df = group_df.withColumn(_BLOCK, block_id)
        offsets_df = (
            blocks_df.groupBy(*key, _BLOCK)
            .agg(sum_or_zero(value_col).alias(value_col))
            .select(*key, _BLOCK, cumulative_sum(key, [_BLOCK], -1).alias(_CARRY))
        )
        joined_df = join_null_safe(blocks_df, offsets_df, [*key, _BLOCK], "inner")
        return _repartition_by_block(joined_df, key).withColumn(
            output_col, F.col(_CARRY) + cumulative_sum([*key, _BLOCK], [_POSITION], 0)
        )

    return _apply_by_group_size(
        df,
        key,
        order,
        whole=lambda group_df: group_df.withColumn(
            output_col, cumulative_sum(key, order, 0)
        ),
        split=add_blockwise_total,
    )


def _apply_by_group_size(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    whole: Callable[[DataFrame], DataFrame],
    split: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``whole`` to non-skewed groups, and ``split`` to skewed groups with row positions."""
    hot_keys = HotKeys.find(df, key)
    if hot_keys is None:
        return whole(df)
    skewed_df = _with_positions(hot_keys.rows_in(df) if key else df, key, order)
    blockwise_df = split(skewed_df).drop(_POSITION, _BLOCK, _CARRY)
    return (
        whole(hot_keys.others_in(df)).unionByName(blockwise_df) if key else blockwise_df
    )


def _repartition_by_block(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), *key, _BLOCK)


def _with_positions(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based position in its group without shuffling the group to one partition."""
    # Range boundaries are resampled on every execution, so materialize the partitions once.
    sorted_df = materialize(
        df.repartitionByRange(get_shuffle_partitions(df), *key, *order)
        .sortWithinPartitions(*key, *order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_serial", F.monotonically_increasing_id()),
        "sorted-slices",
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
    offsets_df, metrics = materialize_observed(
        sorted_df.groupBy(*key, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*key, "_slice", (preceding_rows - F.col("_first")).alias("_shift")),
        "slice-offsets",
    )
    offsets_df = broadcast_if_small(offsets_df, metrics["rows"])
    return join_null_safe(sorted_df, offsets_df, [*key, "_slice"], "inner").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(_POSITION)
    )
