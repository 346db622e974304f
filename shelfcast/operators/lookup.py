"""Skew-aware joins to lookup tables of any size that have one row per key."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.partitioning import (
    HotKeys,
    Spread,
    broadcast_if_small,
    is_broadcastable,
)
from shelfcast.scratch import materialize_observed

# Number of hash buckets in the prefilter, which caps the size of its broadcast table.
SIEVE_SLOTS = 1 << 21


def prefilter_by_keys(
    df: DataFrame, target_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``target_keys``, without shuffling ``df``.

    Keys are hashed into a fixed number of buckets, so any number of them can be broadcast. There
    are no false negatives, but false positives grow with the key count, so an exact join must follow.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(SIEVE_SLOTS)).alias("_slot")
    target_buckets = F.broadcast(target_keys.select(bucket).distinct())
    return (
        df.select("*", bucket).join(target_buckets, "_slot", "semi").select(*df.columns)
    )


class Lookup:
    """A lookup table with at most one row per ``key``, materialized and counted in a single pass."""

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self.key = list(key)
        self.table, metrics = materialize_observed(table, "lookup")
        self.size = metrics["rows"]

    def select(self, *columns: str) -> "Lookup":
        """Return a copy of this lookup with only its key and ``columns``."""
        projected = copy(self)
        projected.table = self.table.select(*self.key, *columns)
        return projected

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an ``inner``, ``left`` or ``semi`` join with ``df`` on the left.

        A small lookup table is broadcast. A large one uses a shuffle join, except for hot keys:
        their few lookup rows are broadcast to avoid shuffling the skewed rows.
        """
        hot_keys = None if is_broadcastable(self.size) else HotKeys.find(df, self.key)
        if hot_keys is None:
            return df.join(broadcast_if_small(self.table, self.size), self.key, how)
        non_skewed = hot_keys.others_in(df).join(self.table, self.key, how)
        return non_skewed.unionByName(self._join_in_place(df, hot_keys, how))

    def join_in_small_tasks(self, df: DataFrame) -> DataFrame:
        """Inner-join like :meth:`join_to`, for a downstream step that buffers a whole partition.

        Rows with non-skewed keys are repartitioned first, and the join reuses that shuffle.
        """
        partition_plan = Spread.of(df, self.key)
        hot_keys = partition_plan.hot
        repartitioned = partition_plan.deal(hot_keys.others_in(df) if hot_keys else df)
        table = self.table.hint(
            "broadcast" if is_broadcastable(self.size) else "shuffle_hash"
        )
        non_skewed = repartitioned.join(table, self.key)
        return (
            non_skewed.unionByName(self._join_in_place(df, hot_keys, "inner"))
            if hot_keys
            else non_skewed
        )

    def _join_in_place(self, df: DataFrame, hot_keys: HotKeys, how: str) -> DataFrame:
        hot_lookup_rows = broadcast_if_small(
            hot_keys.rows_in(self.table), hot_keys.count
        )
        return hot_keys.rows_in(df).join(hot_lookup_rows, self.key, how)
