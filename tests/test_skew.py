"""Test that skewed groups are split across tasks and results match a pure Python reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import partitioning
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordered import number_rows, running_total, trailing_mean
from shelfcast.operators.partitioning import (
    MAX_GROUP_ROWS,
    repartition_unless_skewed,
    deduplicate_within_batches,
)
from shelfcast.session import default_settings
from tests.helpers import NAN, assert_rows, make_df, get_physical_plan, collect_rows

GROUP_SIZES = {"dominant": 400, None: 90, "just over": 41, "just fits": 40, "single": 1}
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = [key for key, size in GROUP_SIZES.items() for _ in range(size)]
    rng.shuffle(keys)
    steps = rng.sample(range(-(10**15), 10**15), len(keys))
    values = [rng.choice([None, *map(float, range(-3, 9))]) for _ in keys]
    return list(zip(keys, steps, values))


def table(spark, rows):
    return make_df(spark, "key string, step bigint, value double", rows)


def compute_running_aggregate(rows, agg_func):
    """Yield each row with ``agg_func`` applied to its group's values up to and including that row."""
    values_by_key = defaultdict(list)
    for key, step, value in sorted(rows, key=lambda row: row[1]):
        values_by_key[key].append(value)
        yield key, step, value, agg_func(values_by_key[key])


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def get_max_task_share(df, key):
    key_count = F.count_if(F.col("key") == key)
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        key_count, F.max(df.columns[-1])
    )
    return max(row[1] for row in collect_rows(partition_counts)) / GROUP_SIZES[key]


def test_rows_are_numbered_within_groups(spark, small_tasks, rows):
    assert_rows(
        number_rows(table(spark, rows), ["key"], ["step"], "place"),
        compute_running_aggregate(rows, len),
    )


def test_rows_are_numbered_globally(spark, small_tasks, rows):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(rows, key=lambda r: r[1]), 1)
    ]
    assert_rows(number_rows(table(spark, rows), [], ["step"], "place"), expected)


@pytest.mark.parametrize("task_rows", [2, 40, 1000])
def test_trailing_mean_spans_block_boundaries(spark, rows, task_rows):
    rows = [*rows, ("dominant", 0, NAN)]
    with default_settings(spark, {MAX_GROUP_ROWS: str(task_rows)}):
        result = trailing_mean(
            table(spark, rows), ["key"], ["step"], "value", "mean", 7
        )
    assert_rows(
        result, compute_running_aggregate(rows, lambda values: mean(values[-7:]))
    )


def test_trailing_mean_can_exclude_current_row(spark, small_tasks, rows):
    result = trailing_mean(
        table(spark, rows), ["key"], ["step"], "value", "mean", 7, False
    )
    assert_rows(
        result, compute_running_aggregate(rows, lambda values: mean(values[-8:-1]))
    )


def test_running_total_spans_block_boundaries(spark, small_tasks, rows):
    result = running_total(table(spark, rows), ["key"], ["step"], "value", "total")
    assert_rows(
        result,
        compute_running_aggregate(
            rows, lambda values: float(sum(filter(None, values)))
        ),
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_skewed_keys_are_broadcast_only_within_limit(
    spark, small_tasks, rows, monkeypatch, limit
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", limit)
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        result = number_rows(table(spark, rows), ["key"], ["step"], "place")
        assert ("Broadcast" in get_physical_plan(result)) == (limit > 0)
        assert_rows(result, compute_running_aggregate(rows, len))


def test_split_group_is_recomputed_after_shuffle_and_cache_loss(
    spark, small_tasks, rows
):
    result = trailing_mean(table(spark, rows), ["key"], ["step"], "value", "mean", 7)
    result.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows(
        result, compute_running_aggregate(rows, lambda values: mean(values[-7:]))
    )


def test_skewed_group_is_split_across_tasks(spark, small_tasks, rows):
    args = (table(spark, rows), ["key"], ["step"], "value", "figure")
    for result in (trailing_mean(*args, width=7), running_total(*args)):
        assert get_max_task_share(result, "dominant") <= 0.5


def test_repartitions_by_key_only_when_no_key_is_skewed(spark, rows):
    input_df = table(spark, rows).repartition(8)
    with default_settings(spark, NO_PARTITION_COALESCING):
        assert (
            get_max_task_share(repartition_unless_skewed(input_df, ["key"]), "dominant")
            == 1
        )
        with default_settings(spark, {MAX_GROUP_ROWS: "399"}):
            assert (
                get_max_task_share(
                    repartition_unless_skewed(input_df, ["key"]), "dominant"
                )
                < 0.3
            )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_large_lookup_join_does_not_shuffle_hot_keys(spark, small_tasks, rows, how):
    lookup_keys = ["dominant", "just fits", None, *map(str, range(20))]
    lookup_df = make_df(
        spark, "key string, rank int", [(key, n) for n, key in enumerate(lookup_keys)]
    )
    input_df = table(spark, rows).repartition(8)
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = Lookup(lookup_df, ["key"]).join_to(input_df, how)
        assert_rows(joined_df, collect_rows(input_df.join(lookup_df, "key", how)))
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert get_max_task_share(joined_df, "dominant") < 0.3


def test_batch_deduplication_keeps_every_distinct_row(spark):
    distinct_rows = [("a", 1, 1.0), ("a", 1, None), (None, 1, 1.0), ("", 1, 1.0)]
    assert_rows(
        deduplicate_within_batches(table(spark, distinct_rows * 50).coalesce(1)),
        distinct_rows,
    )
