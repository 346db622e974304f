"""Test job read and shuffle volumes under large-table query plans. All rows are synthetic."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs.dashboard import Dashboard
from shelfcast.jobs.history import merge_updates, initialize_store
from shelfcast.jobs.moving_averages import build_averages, refresh_averages
from shelfcast.models.selection import _moving_average_rmse
from shelfcast.models.what_if import predict_per_series
from shelfcast.operators.revisions import audit_corrections
from shelfcast.sources.documents import read_alerts_at, read_forecasts_at
from shelfcast.storage.day_table import DayTable
from shelfcast.storage.history_store import HistoryStore
from tests.helpers import day, append_parquet_file, make_df, get_physical_plan, second

pytestmark = pytest.mark.usefixtures("large_plans")

DAYS, STORES, FAMILIES = 560, 20, 5
ROW_COUNT = DAYS * STORES * FAMILIES


@dataclass
class JobCost:
    read: int = 0
    shuffled: int = 0
    fetched: int = 0


def measure_cost(spark, action) -> JobCost:
    """Run ``action`` and sum its input and shuffle record counts from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return int(context.dagScheduler().nextStageId())

    first_stage_id = get_next_stage_id()
    action()
    context.listenerBus().waitUntilEmpty()
    cost = JobCost()
    for stage_id in range(first_stage_id, get_next_stage_id()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        cost.read += stage.inputRecords()
        cost.shuffled += stage.shuffleWriteRecords()
        cost.fetched += stage.shuffleReadRecords()
    return cost


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("long") / "history")
    spark.range(ROW_COUNT, numPartitions=4).select(
        "id",
        F.date_add(F.lit(day(1)), F.expr(f"int(id DIV {STORES * FAMILIES})")).alias(
            "sale_date"
        ),
        F.expr(f"id % {STORES} AS store_nbr"),
        F.expr(f"concat('F', id DIV {STORES} % {FAMILIES}) AS family"),
        F.expr("double(id % 13) AS sales"),
        F.lit(0).alias("onpromotion"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def batch(spark, day_number: int, stores=range(STORES)):
    """Build one day of sales updates for every family in the given stores."""
    series_keys = [(store, f"F{n}") for store in stores for n in range(FAMILIES)]
    rows = [
        (n, second(0), day(day_number), *key, 77.0, 0)
        for n, key in enumerate(series_keys)
    ]
    return make_df(spark, "sales_updates", rows)


def test_merge_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, long_history
):
    path = str(tmp_path / "store")
    initialize_store(long_history, path)
    files_before = set(HistoryStore(spark, path).read().inputFiles())
    updates_df = batch(spark, 3, [7]).union(batch(spark, DAYS, [7]))
    cost = measure_cost(
        spark, lambda: merge_updates(updates_df, path, str(tmp_path / "quarantine"))
    )

    stored_df = HistoryStore(spark, path).read()
    replaced_files = files_before - set(stored_df.inputFiles())
    rewritten_count = spark.read.parquet(*replaced_files).count()
    assert len({Path(name).parent for name in replaced_files}) == 2
    unused_dirs = HistoryStore(spark, path).table.unused_locations()
    assert {f"file://{folder}" for folder in unused_dirs} == {
        n.rpartition("/")[0] for n in replaced_files
    }
    assert cost.read < 2.1 * rewritten_count and cost.shuffled < 1.1 * rewritten_count
    assert "Exchange" not in get_physical_plan(
        stored_df
    ) and "Join" not in get_physical_plan(stored_df)
    assert (stored_df.count(), stored_df.where("sales = 77").count()) == (
        ROW_COUNT,
        2 * FAMILIES,
    )

    recent_df = HistoryStore(spark, path).read_sales(store=7, since=day(DAYS))
    assert len({Path(name).parent for name in recent_df.inputFiles()}) == 1


def test_single_day_refresh_does_not_scan_older_averages(spark, tmp_path, long_history):
    build_averages(long_history, str(tmp_path))
    cost = measure_cost(
        spark, lambda: refresh_averages(batch(spark, DAYS + 1), str(tmp_path))
    )
    assert cost.read < ROW_COUNT / 2 and cost.shuffled < ROW_COUNT / 3


def test_build_averages_computes_averages_once(spark, tmp_path, long_history):
    cost = measure_cost(spark, lambda: build_averages(long_history, str(tmp_path)))
    assert (
        cost.read < 2.1 * ROW_COUNT and cost.fetched == cost.shuffled < 2.1 * ROW_COUNT
    )


def test_refresh_reads_partition_once_for_rewrite(spark, tmp_path, long_history):
    build_averages(long_history, str(tmp_path))
    files_before = set(DayTable(spark, str(tmp_path)).read().inputFiles())
    # Day 54 falls in the middle of its partition's date range.
    cost = measure_cost(
        spark, lambda: refresh_averages(batch(spark, 54, [7]), str(tmp_path))
    )
    replaced_files = files_before - set(
        DayTable(spark, str(tmp_path)).read().inputFiles()
    )
    rewritten_count = spark.read.parquet(*replaced_files).count()
    assert cost.read < 2.8 * rewritten_count


def test_audit_shuffles_only_updated_dates(spark, long_history):
    updates_df = batch(spark, 1).union(batch(spark, DAYS))
    cost = measure_cost(
        spark, lambda: audit_corrections(long_history, updates_df).collect()
    )
    assert cost.shuffled < 10 * updates_df.count()


def test_dashboard_reads_history_twice_and_shuffles_once(spark, tmp_path, long_history):
    empty_dfs = read_forecasts_at(spark, f"{tmp_path}/none"), read_alerts_at(
        spark, f"{tmp_path}/none"
    )
    cost = measure_cost(
        spark, lambda: Dashboard(spark, str(tmp_path)).refresh(long_history, *empty_dfs)
    )
    assert cost.read < 2.1 * ROW_COUNT and cost.shuffled < 1.1 * ROW_COUNT


def test_what_if_reads_history_once_and_shuffles_only_requested_series(
    spark, long_history
):
    scenarios_df = make_df(spark, "what_if_scenarios", [(1, 3, "F1", day(600), True)])
    cost = measure_cost(
        spark, lambda: predict_per_series(long_history, scenarios_df).collect()
    )
    assert cost.read < 1.1 * ROW_COUNT and cost.shuffled < 2 * DAYS


def test_backtest_shuffles_old_rows_only_for_series_with_gaps(spark):
    # Each partition holds one week. Store 0 has no rows from day 11 until the holdout week.
    sales_df = spark.range(DAYS * STORES, numPartitions=DAYS // 7).select(
        "id",
        F.date_add(F.lit(day(1)), F.expr(f"int(id DIV {STORES})")).alias("sale_date"),
        F.expr(f"id % {STORES} AS store_nbr"),
        F.lit("TEA").alias("family"),
        F.expr(f"double(id DIV {STORES} + 1) AS sales"),
    )
    origin, rmse_by_origin = DAYS - 7, {}
    sales_df = sales_df.where(f"store_nbr > 0 OR sales NOT BETWEEN 11 AND {origin}")
    cost = measure_cost(
        spark,
        lambda: rmse_by_origin.update(
            _moving_average_rmse(sales_df, {day(origin): 0.0})
        ),
    )

    baselines = [7] + [origin - 3] * (STORES - 1)
    squared_errors = [
        (origin + n - baseline) ** 2 for baseline in baselines for n in range(1, 8)
    ]
    assert rmse_by_origin == {
        day(origin): pytest.approx((sum(squared_errors) / len(squared_errors)) ** 0.5)
    }
    assert cost.shuffled < DAYS * STORES / 2


def test_live_feed_does_not_shuffle_events_once_per_window(spark, run, tmp_path):
    unique_key_events = [
        (n, second(n), second(n), f"P{n}", "S", 1) for n in range(1200)
    ]
    paths = {
        "events": append_parquet_file(
            tmp_path / "inbox", "pos_events", unique_key_events
        ),
        "documents": append_parquet_file(tmp_path / "stored", "stored_alerts", []),
        "alerts": tmp_path / "alerts",
        "checkpoint": tmp_path / "state",
    }
    assert measure_cost(spark, lambda: run("live-feed", **paths)).shuffled < 1.3 * len(
        unique_key_events
    )


def test_cost_does_not_grow_across_equal_sized_pos_batches(spark, run, tmp_path):
    def ingest_batch(minute: int) -> None:
        start = 60 * minute
        events = [
            (n, second(start + n % 50), second(start), f"P{n % 40}", "S", 3)
            for n in range(2000)
        ]
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", events)
        run(
            "first-alerts",
            events=input_dir,
            output=tmp_path / "out",
            checkpoint=tmp_path / "state",
        )

    first, *_, last = [
        measure_cost(spark, lambda: ingest_batch(minute)) for minute in (0, 5, 10, 15)
    ]
    assert last.read <= 1.05 * first.read and last.shuffled <= 1.05 * first.shuffled
