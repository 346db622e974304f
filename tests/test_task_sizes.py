"""Tests that task count, rather than task size, scales with the input. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs.moving_averages import build_averages
from shelfcast.models.forecasts import forecast_with_store_level
from shelfcast.models.forest import ForestSettings
from shelfcast.models.what_if import predict_pooled
from shelfcast.operators import partitioning
from shelfcast.operators.partitioning import (
    INPUT_BYTES_PER_TASK,
    MAX_GROUP_ROWS,
    estimated_bytes,
)
from shelfcast.operators.revisions import audit_corrections
from shelfcast.plans.catalog import discover_queries
from shelfcast.session import default_settings
from shelfcast.sources.tables import read_table, table_path
from shelfcast.storage.day_table import DayTable
from shelfcast.streaming.first_alerts import _sum_units_by_timestamp
from tests.helpers import assert_rows, day, collect_rows, second

DAYS, STORES = 100, 200
ROW_COUNT = DAYS * STORES
STUMP_SETTINGS = ForestSettings(trees=2, depth=1, features_per_split="all")


@pytest.fixture(scope="module")
def chain_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("chain"))
    sales_df = spark.range(ROW_COUNT, numPartitions=1).select(
        "id",
        F.date_add(F.lit(day(1)), F.expr(f"int(id DIV {STORES})")).alias("sale_date"),
        F.expr(f"id % {STORES} AS store_nbr"),
        F.lit("TEA").alias("family"),
        F.expr("double(id % 601) AS sales"),
        F.lit(0).alias("onpromotion"),
    )
    last_day_df = sales_df.where(F.col("sale_date") == day(DAYS))
    series_keys = "store_nbr", "family"
    update_cols = {"update_id": F.col("id"), "delivered_at": F.lit(second(0))}
    stock_exprs = "id count_id", "sale_date stock_date", "0D on_hand"
    tables = {
        "sales_history": sales_df,
        "sales_updates": last_day_df.withColumns(update_cols),
        "stock_levels": last_day_df.selectExpr(*series_keys, *stock_exprs),
        "stored_forecasts": last_day_df.selectExpr(
            *series_keys,
            "string(id) doc_id",
            "string(sale_date) forecast_date",
            "sales predicted_sales",
        ),
        "stored_alerts": last_day_df.selectExpr(
            *series_keys,
            "string(id) doc_id",
            "string(sale_date) alert_date",
            "'SPIKE' alert_type",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def lopsided_dir(spark, chain_dir, tmp_path_factory):
    """Write a skewed version of the chain dataset with ten extra copies of one store's sales rows."""
    data_dir = str(tmp_path_factory.mktemp("lopsided"))
    sales_df = read_table(spark, chain_dir, "sales_history")
    new_ids = F.expr(
        f"explode(sequence(id + {ROW_COUNT}, id + {10 * ROW_COUNT}, {ROW_COUNT}))"
    )
    duplicates_df = sales_df.where("store_nbr = 7").withColumn("id", new_ids)
    sales_df.union(duplicates_df).write.parquet(table_path(data_dir, "sales_history"))
    for name in ("sales_updates", "stored_alerts"):
        read_table(spark, chain_dir, name).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture(autouse=True)
def history_fills_many_tasks(spark, chain_dir):
    history_bytes = estimated_bytes(read_table(spark, chain_dir, "sales_history"))
    bytes_per_task = history_bytes // max(12, spark.sparkContext.defaultParallelism + 1)
    with default_settings(
        spark, {"spark.shelfcast.inputBytesPerTask": str(bytes_per_task)}
    ):
        yield


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = int(context.dagScheduler().nextStageId())
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, int(context.dagScheduler().nextStageId()))
    return list(map(context.statusStore().lastStageAttempt, stage_ids))


def measure_rows_per_task(spark, action) -> float:
    """Run ``action`` and return the highest per-stage average of shuffle records read per task."""
    stages = collect_stage_metrics(spark, action)
    return max(
        stage.shuffleReadRecords() / max(1, stage.numTasks()) for stage in stages
    )


@pytest.mark.parametrize(
    "name",
    [
        "series_gaps",
        "daily_sales_grain",
        "demand_alert_runs",
        "moving_average_7_days",
        "observed_demand_alerts",
        "recursive_average_forecast",
        "series_calendar_fill",
        "history_upsert_job",
        "alert_hit_rates",
        "dashboard_refresh_job",
        "stream_series_baselines",
        "moving_average_refresh",
        "stockout_lost_sales",
    ],
)
def test_query_shuffle_read_per_task_is_bounded(spark, chain_dir, name):
    query = discover_queries()[name]
    assert (
        measure_rows_per_task(spark, lambda: query(spark, chain_dir).collect())
        < ROW_COUNT / 2
    )


PER_SERIES_QUERIES = [
    "daily_sales_grain",
    "demand_alert_runs",
    "moving_average_7_days",
    "observed_demand_alerts",
    "recursive_average_forecast",
    "series_calendar_fill",
    "alert_hit_rates",
    "stream_series_baselines",
]


@pytest.mark.parametrize("name", PER_SERIES_QUERIES)
def test_other_series_stay_distributed_when_one_is_skewed(spark, lopsided_dir, name):
    query = discover_queries()[name]
    expected = collect_rows(query(spark, lopsided_dir))
    with default_settings(spark, {MAX_GROUP_ROWS: "500"}):
        rows_per_task = measure_rows_per_task(
            spark, lambda: assert_rows(query(spark, lopsided_dir), expected)
        )
    assert rows_per_task < ROW_COUNT / 2


@pytest.mark.parametrize("name", PER_SERIES_QUERIES)
def test_highly_compressed_input_is_partitioned_by_row_count(
    spark, chain_dir, large_plans, monkeypatch, name
):
    rows_per_task = ROW_COUNT // (2 * spark.sparkContext.defaultParallelism + 4)
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", rows_per_task)
    spark.conf.set(INPUT_BYTES_PER_TASK, str(1 << 30))
    query = discover_queries()[name]
    assert (
        measure_rows_per_task(spark, lambda: query(spark, chain_dir).collect())
        < ROW_COUNT / 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "moving_average_7_rows",
        "moving_average_7_days",
        "observed_demand_alerts",
        "recursive_average_forecast",
        "series_calendar_fill",
    ],
)
def test_no_task_buffers_whole_file_with_many_shuffle_partitions(
    spark, chain_dir, name
):
    query = discover_queries()[name]
    expected = collect_rows(query(spark, chain_dir))
    history_bytes = estimated_bytes(read_table(spark, chain_dir, "sales_history"))
    num_tasks = max(210, 20 * spark.sparkContext.defaultParallelism)
    spark.conf.set(INPUT_BYTES_PER_TASK, str(history_bytes // num_tasks))
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with default_settings(spark, small_partition_settings):
        stages = collect_stage_metrics(
            spark, lambda: assert_rows(query(spark, chain_dir), expected)
        )
    buffering_stages = [stage for stage in stages if stage.peakExecutionMemory()]
    assert (
        max(
            stage.shuffleWriteRecords() / stage.numTasks() for stage in buffering_stages
        )
        < ROW_COUNT / 4
    )


def test_range_partitioning_with_known_sizes_balances_skewed_key(spark, chain_dir):
    # Part 0 holds over half of the rows. Part -1 has a single row and no entry in the size map.
    part_expr = F.expr(
        "CASE WHEN id = 0 THEN -1 WHEN id % 2 = 0 THEN 0 ELSE id % 5 END"
    )
    df = read_table(spark, chain_dir, "sales_history").withColumn("part", part_expr)
    repartitioned_df = partitioning.repartition_by_range(
        df, ["part", "id"], {0: 6, 1: 1, 2: 1, 3: 1, 4: 1}
    )
    grouped_by_task = repartitioned_df.withColumn(
        "task", F.spark_partition_id()
    ).groupBy("task")
    row_counts, part_counts = zip(
        *collect_rows(
            grouped_by_task.agg(F.count("*"), F.count_distinct("part")).drop("task")
        )
    )
    assert (
        sum(row_counts) == ROW_COUNT
        and len(row_counts) >= 12
        and max(row_counts) < 1.2 * ROW_COUNT / len(row_counts)
    )
    assert sum(part_counts) < len(row_counts) + 6


def test_moving_average_write_tasks_stay_balanced_with_heavily_duplicated_series(
    spark, chain_dir, tmp_path
):
    sales_df = read_table(spark, chain_dir, "sales_history")
    new_ids = F.expr(
        f"explode(sequence(id + {ROW_COUNT}, id + {900 * ROW_COUNT}, {ROW_COUNT}))"
    )
    duplicates_df = sales_df.where("store_nbr = 7").withColumn("id", new_ids)
    with default_settings(spark, {MAX_GROUP_ROWS: "500"}):
        assert build_averages(sales_df.union(duplicates_df), str(tmp_path)) == ROW_COUNT
    writer_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    rows_per_writer = collect_rows(
        DayTable(spark, str(tmp_path)).read().groupBy(writer_id).count(), "count"
    )
    assert max(rows_per_writer)[0] < 2 * ROW_COUNT / len(rows_per_writer)


def test_audit_stays_distributed_when_prefilter_passes_all_rows(
    spark, chain_dir, monkeypatch
):
    monkeypatch.setattr("shelfcast.operators.lookup.SIEVE_SLOTS", 1)
    history_df = read_table(spark, chain_dir, "sales_history")
    latest_df = read_table(spark, chain_dir, "sales_updates")
    updates_df = latest_df.union(latest_df.withColumn("sale_date", F.lit(day(1))))
    assert (
        measure_rows_per_task(
            spark, lambda: audit_corrections(history_df, updates_df).collect()
        )
        < ROW_COUNT / 2
    )


def test_audit_stays_distributed_when_full_history_is_redelivered(
    spark, chain_dir, monkeypatch
):
    # Simulate a large update batch, which has far more days than the prefilter has slots.
    monkeypatch.setattr("shelfcast.operators.lookup.SIEVE_SLOTS", 64)
    history_df = read_table(spark, chain_dir, "sales_history")
    update_cols = {"delivered_at": F.lit(second(0)), "sales": F.col("sales") + 1}
    updates_df = history_df.withColumnRenamed("id", "update_id").withColumns(
        update_cols
    )
    expected = [
        (n, 0, 0, DAYS, day(1), float(DAYS), float(DAYS)) for n in range(STORES)
    ]
    rows_per_task = measure_rows_per_task(
        spark, lambda: assert_rows(audit_corrections(history_df, updates_df), expected)
    )
    assert rows_per_task < ROW_COUNT / 2


def test_large_pos_event_batch_is_aggregated_in_parallel(spark, chain_dir):
    id_exprs = "family product_id", "store_nbr store_id"
    timestamp_exprs = (
        "timestamp(sale_date) window_end",
        "timestamp_seconds(id) received_at",
    )
    sales_df = read_table(spark, chain_dir, "sales_history").selectExpr(
        *id_exprs, *timestamp_exprs, "sales"
    )
    assert (
        measure_rows_per_task(
            spark, lambda: _sum_units_by_timestamp(sales_df).collect()
        )
        < ROW_COUNT / 2
    )


def make_two_level_sales(spark, data_dir):
    """Return the history in ``data_dir`` with sales set to 0 for even-numbered stores and 10 for odd."""
    sales_df = read_table(spark, data_dir, "sales_history")
    return sales_df.withColumn("sales", F.expr("store_nbr % 2 * 10D"))


@pytest.mark.parametrize("group_rows", [500, 100_000])
def test_pooled_scenarios_are_prepared_in_parallel(
    spark, lopsided_dir, monkeypatch, group_rows
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 9)
    sales_df = make_two_level_sales(spark, lopsided_dir)
    scenario_exprs = (
        "id scenario_id",
        "store_nbr",
        "family",
        "sale_date target_date",
        "false is_promo",
    )
    scenarios_df = sales_df.where(f"id < {STORES}").selectExpr(*scenario_exprs)

    def check_predictions():
        predictions_df = predict_pooled(sales_df, scenarios_df, STUMP_SETTINGS)
        expected = [
            (n, DAYS * (11 if n == 7 else 1), n % 2 * 10.0) for n in range(STORES)
        ]
        metric_cols = "history_rows", F.round("predicted_sales", 6)
        assert_rows(predictions_df.select("store_nbr", *metric_cols), expected)

    settings = {
        MAX_GROUP_ROWS: str(group_rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        assert measure_rows_per_task(spark, check_predictions) < ROW_COUNT / 2


def test_store_levels_are_computed_in_parallel_including_closed_store(spark, chain_dir):
    is_open = (F.col("store_nbr") != 1) | (F.col("sale_date") <= day(9))
    sales_df = make_two_level_sales(spark, chain_dir).where(is_open)

    def check_store_levels():
        levels_df = forecast_with_store_level(
            sales_df, STUMP_SETTINGS, horizon=1
        ).select("store_nbr", "recent_level")
        assert_rows(levels_df, [(n, n % 2 * 10.0) for n in range(STORES)])

    assert measure_rows_per_task(spark, check_store_levels) < ROW_COUNT / 2
