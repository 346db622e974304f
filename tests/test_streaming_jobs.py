"""Tests that streaming job results are independent of batching, arrival order, restarts and replays.

All point-of-sale (POS) lines and events are synthetic.
"""

import json
import random
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs.dashboard import Dashboard, live_feed
from shelfcast.plans import forecasting, live, sql
from shelfcast.sources import streams
from shelfcast.storage import tables
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table
from shelfcast.streaming import scoring
from shelfcast.streaming.feed_health import FeedHealth
from shelfcast.streaming.first_alerts import FirstAlerts
from shelfcast.streaming.monitor import (
    read_closed_windows,
    start_live_feed,
    start_surge_monitor,
)
from shelfcast.streaming.product_days import DailySpikeDetector
from shelfcast.streaming.runner import StreamOptions
from shelfcast.streaming.series_baselines import LiveBaselines
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_rows,
    day,
    append_parquet_file,
    make_df,
    collect_rows,
    second,
    fetch_sql_rows,
)


@pytest.fixture
def rough_ride(run, tmp_path, monkeypatch):
    """Process shuffled edge-case rows in two job runs, with a failed run in between.

    The failure is injected right after that run's first write commits, so the batch is replayed.
    """

    def fail_after_commit(table, *args, **kwargs):
        original_add(table, *args, **kwargs)
        raise InterruptedError("lost the cluster")

    def run_with_failure(
        command: str, table: str, source_option: str, **options
    ) -> None:
        rows = generate_edge_case_rows()[table]
        random.Random(5).shuffle(rows)
        input_dir = tmp_path / "inbox"
        options[source_option] = input_dir
        run_job = partial(run, command, checkpoint=tmp_path / "state", **options)
        append_parquet_file(input_dir, table, rows[::2])
        run_job()
        append_parquet_file(input_dir, table, rows[1::2])
        expected_failure = pytest.raises(StreamingQueryException, match="lost the")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(Table, "_add", fail_after_commit)
            run_job()
        assert run_job()["batches"] == 1

    original_add = Table._add
    return run_with_failure


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_surge_alerts_recover_from_failure(spark, rough_ride, output, awkward_dir):
    rough_ride("monitor", "pos_lines", "source", format="parquet", alerts=output)
    alerts_df = AlertStore(spark, output).realtime.read()
    assert_matches_sql(alerts_df, live.LINE_SURGE_ALERTS_SQL, awkward_dir)


def test_live_feed_recovers_from_failure(spark, rough_ride, output, awkward_dir):
    documents_path = f"{awkward_dir}/stored_alerts.parquet"
    rough_ride(
        "live-feed", "pos_events", "events", documents=documents_path, alerts=output
    )
    assert_matches_sql(
        live_feed(spark, output).drop("icon"), live.LIVE_ALERT_FEED_SQL, awkward_dir
    )


def test_window_totals_recover_from_failure(spark, rough_ride, output, awkward_dir):
    rough_ride("window-totals", "pos_events", "events", output=output)
    assert_matches_sql(Table(spark, output).read(), live.WINDOW_TOTALS_SQL, awkward_dir)


def test_daily_totals_recover_from_failure(spark, rough_ride, output, awkward_dir):
    rough_ride("daily-totals", "pos_events", "events", output=output)
    assert_matches_sql(
        Table(spark, output).read(), live.DAILY_PRODUCT_TOTALS_SQL, awkward_dir
    )


def test_daily_spikes_recover_from_failure(spark, rough_ride, output, awkward_dir):
    sales_path = f"{awkward_dir}/product_daily_sales.parquet"
    rough_ride(
        "daily-spikes", "pos_events", "events", output=output, product_sales=sales_path
    )
    assert_matches_sql(
        DailySpikeDetector(spark, output).alerts.read(),
        live.DAILY_SPIKES_SQL,
        awkward_dir,
    )


def test_first_alerts_recover_from_failure(spark, rough_ride, output, awkward_dir):
    rough_ride("first-alerts", "pos_events", "events", output=output)
    assert_matches_sql(
        FirstAlerts(spark, output).alerts.read(), live.FIRST_ALERTS_SQL, awkward_dir
    )


def test_feed_health_recovers_from_failure(spark, rough_ride, output, awkward_dir):
    rough_ride("feed-health", "pos_lines", "lines", output=output)
    health = FeedHealth(spark, output)
    assert_matches_sql(health.hourly_counts(), live.LINE_STATUS_COUNTS_SQL, awkward_dir)
    invalid_lines_sql = f"""
        WITH {sql.TILL_EVENTS}
        SELECT line_id, line FROM pos_lines
        ANTI JOIN (SELECT * FROM till_events WHERE COLUMNS(*) IS NOT NULL) USING (line_id)
    """
    assert_matches_sql(
        health.quarantine.read().select("line_id", "line"),
        invalid_lines_sql,
        awkward_dir,
    )


def test_live_baselines_recover_from_failure(spark, rough_ride, output, awkward_dir):
    history_path = f"{awkward_dir}/sales_history.parquet"
    rough_ride(
        "live-baselines",
        "sales_updates",
        "updates",
        output=output,
        history=history_path,
    )
    assert_matches_sql(
        LiveBaselines(spark, output).read(), live.LATEST_BASELINES_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("window-totals", "", live.WINDOW_TOTALS_SQL),
        ("first-alerts", "alerts", live.FIRST_ALERTS_SQL),
    ],
    ids=["window-totals", "first-alerts"],
)
def test_backlog_is_processed_in_micro_batches_with_compaction(
    spark, run, tmp_path, output, awkward_dir, monkeypatch, command, table, statement
):
    monkeypatch.setattr(streams, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    events = generate_edge_case_rows()["pos_events"]
    for batch in (events[0::3], [], events[1::3], events[2::3]):
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", batch)
    assert (
        run(command, events=input_dir, output=output, checkpoint=tmp_path / "state")[
            "batches"
        ]
        == 4
    )
    assert_matches_sql(Table(spark, f"{output}/{table}").read(), statement, awkward_dir)


def test_running_monitor_picks_up_new_files(spark, tmp_path, output):
    input_dir = append_parquet_file(
        tmp_path / "inbox", "pos_events", [(1, second(1), second(0), "P", "S", 30)]
    )
    staging_dir = append_parquet_file(
        tmp_path / "later", "pos_events", [(2, second(2), second(30), "P", "S", 30)]
    )
    options = StreamOptions(str(tmp_path / "state"), every="100 milliseconds")
    query = start_surge_monitor(
        streams.stream_parquet_table(spark, input_dir, "pos_events"), output, options
    )
    alerts_table = AlertStore(spark, output).realtime
    try:
        query.processAllAvailable()
        assert_rows(alerts_table.read(), [])
        Path(staging_dir, "0.parquet").rename(Path(input_dir, "1.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(alerts_table.read(), "alert_date", "total_sales") == [
        (second(60), 60)
    ]


def test_alert_feed_reflects_running_stream_without_refresh(
    spark, run, tmp_path, output
):
    stored_alert = ("a1", "TEA", 1, None, None, "2017-07-01", "DROP", "old", None)
    input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", [])
    options = StreamOptions(str(tmp_path / "state"), every="100 milliseconds")
    events_df = streams.stream_parquet_table(spark, input_dir, "pos_events")
    query = start_live_feed(
        events_df, make_df(spark, "stored_alerts", [stored_alert]), output, options
    )
    dashboard = Dashboard(spark, str(tmp_path / "never-refreshed"), output)

    def ingest_and_get_labels(units: int) -> set[str]:
        sale = (1, second(1), second(0), "P", "S", units)
        staging_dir = append_parquet_file(
            tmp_path / f"sale{units}", "pos_events", [sale]
        )
        Path(staging_dir, "0.parquet").rename(Path(input_dir, f"sale{units}.parquet"))
        query.processAllAvailable()
        return {
            label for (label,) in collect_rows(dashboard.panel("alert_feed"), "label")
        }

    try:
        assert ingest_and_get_labels(60) == {
            "DROP: TEA (Store 1)",
            "REALTIME_SPIKE: P (Store S)",
        }
        run("feed", alerts=output, rows=1)
        assert "60 items sold" in run.printed
        assert ingest_and_get_labels(-10) == {"DROP: TEA (Store 1)"}
    finally:
        query.stop()


def test_alert_is_raised_immediately_and_retracted_after_return(
    spark, run, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    run_job = partial(
        run, "monitor", source=input_dir, alerts=output, checkpoint=tmp_path / "state"
    )
    sale = {"timestamp": "2017-08-16T10:00:00", "product_id": "P1", "store_id": "S1"}
    alerts_table = AlertStore(spark, output).realtime

    (input_dir / "1.txt").write_text(
        "\n".join([json.dumps(sale | {"sales": 60}), "PING", "{}"])
    )
    report = run_job(debug_rows=5)
    assert (report["input_rows"], report["skipped_rows"]) == (3, 2)
    assert "Real-time surge! 60 items sold in last minute." in run.printed
    alerts_df = alerts_table.read().select("alert_date", "total_sales")
    assert_rows(alerts_df, [(second(30), 60), (second(60), 60)])

    return_event = sale | {"timestamp": "2017-08-16T10:00:30", "sales": -10}
    (input_dir / "2.txt").write_text(json.dumps(return_event))
    run_job()
    assert collect_rows(alerts_table.read(), "alert_date", "total_sales") == [
        (second(30), 60)
    ]


@pytest.fixture
def alerts_after(spark, run, tmp_path, output):
    """Run the live feed on new (offset in seconds, units) sales and return the alert totals."""
    documents_path = append_parquet_file(tmp_path / "stored", "stored_alerts", [])
    paths = {
        "documents": documents_path,
        "alerts": output,
        "checkpoint": tmp_path / "state",
    }

    def ingest_batch(*sales, **options):
        events = [
            (1, second(0), second(offset), "P", "S", units) for offset, units in sales
        ]
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", events)
        run("live-feed", events=input_dir, **paths, **options)
        return (
            AlertStore(spark, output)
            .realtime.read()
            .select("alert_date", "total_sales")
        )

    return ingest_batch


def test_resumes_from_checkpoint_with_one_state_row_per_window(
    alerts_after, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            "shelfcast.streaming.monitor.state_layout",
            lambda *_, unrecorded: unrecorded,
        )
        assert_rows(alerts_after((0, 30)), [])
    assert_rows(alerts_after((30, 30)), [(second(60), 60)])


def test_watermark_closes_each_surge_window_independently(alerts_after):
    alerts_after((30, 60), (120, 1), lateness="1 minute")
    assert_rows(
        alerts_after((30, 5), lateness="1 minute"), [(second(60), 60), (second(90), 65)]
    )


def test_return_in_later_batch_is_applied_in_received_at_order(
    spark, run, tmp_path, output
):
    def ingest_batch(*sales):
        events = [
            (1, second(offset), second(0), product, "S", units)
            for offset, product, units in sales
        ]
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", events)
        run(
            "first-alerts",
            events=input_dir,
            output=output,
            checkpoint=tmp_path / "state",
        )
        alerts_df = FirstAlerts(spark, output).alerts.read()
        return alerts_df.select("product_id", "total_at_alert", "withdrawn").distinct()

    assert_rows(
        ingest_batch((5, "A", 60), (5, "B", 60)), [("A", 60, False), ("B", 60, False)]
    )
    assert_rows(ingest_batch((4, "A", -20), (6, "B", -20)), [("B", 60, True)])


def test_closed_window_is_emitted_once_and_late_events_are_reported(
    spark, run, tmp_path, output
):
    def ingest_batch(*offsets):
        events = [
            (n, second(999), second(offset), "P", None, 1)
            for n, offset in enumerate(offsets)
        ]
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", events)
        return run(
            "closed-windows",
            events=input_dir,
            output=output,
            checkpoint=tmp_path / "state",
        )

    def read_window_counts():
        return read_closed_windows(spark, output).select("window_end", "event_count")

    assert ingest_batch(0, 150)["dropped_as_late"] == 0
    assert_rows(read_window_counts(), [(second(30), 1)])
    assert ingest_batch(5, 180)["dropped_as_late"] == 1
    assert_rows(read_window_counts(), [(second(30), 1), (second(60), 2)])
    report = ingest_batch(*[n % 60 for n in range(1000)], 60)
    assert (report["input_rows"], report["dropped_as_late"]) == (1001, 1000)
    assert report["late_partial_sums"] == read_window_counts().count() == 2


def test_daily_totals_with_watermark_evict_old_state_and_deduplicate(
    spark, run, tmp_path, output
):
    checkpoint_dir = tmp_path / "state"

    def ingest_batch(*hours):
        events = [(hour, second(0), second(3600 * hour), "P", "S", 2) for hour in hours]
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", events)
        return run(
            "daily-totals",
            events=input_dir,
            output=output,
            checkpoint=checkpoint_dir,
            lateness="1 hour",
        )

    ingest_batch(0, 48)
    assert ingest_batch(0, 48, 49)["dropped_as_late"] == 1
    totals_df = Table(spark, output).read().select("sale_date", "sales")
    assert_rows(totals_df, [(day(47), 2), (day(49), 4)])
    assert spark.read.load(str(checkpoint_dir), format="statestore").count() == 1


@pytest.mark.parametrize("day_type", ["date", "struct"])
def test_daily_totals_state_is_keyed_by_date_unless_checkpoint_uses_windows(
    spark, run, tmp_path, output, monkeypatch, day_type
):
    checkpoint_dir = tmp_path / "state"
    midnight_offset = 14 * 3600
    pre_epoch_offset = -20_000 * 86_400

    def ingest_batch(*sales):
        events = [
            (1, second(0), event_time, product, "S", units)
            for event_time, product, units in sales
        ]
        input_dir = append_parquet_file(tmp_path / "inbox", "pos_events", events)
        run("daily-totals", events=input_dir, output=output, checkpoint=checkpoint_dir)

    end_of_day_sale = (second(midnight_offset - 0.000001), "", 2)
    with monkeypatch.context() as patch:
        if day_type == "struct":
            patch_target = "shelfcast.streaming.product_days.state_layout"
            patch.setattr(patch_target, lambda *_, unrecorded: unrecorded)
        ingest_batch(
            end_of_day_sale,
            end_of_day_sale,
            (None, "", 9),
            (second(0), None, 9),
            (second(0), "", None),
        )
    pre_epoch_sale = (second(pre_epoch_offset + midnight_offset - 0.5), "", 4)
    ingest_batch(
        end_of_day_sale,
        pre_epoch_sale,
        (second(0), "", -5),
        (second(midnight_offset), "", 1),
    )

    totals_df = Table(spark, output).read().select("sale_date", "sales", "event_count")
    assert_rows(
        totals_df, [(day(47), -3, 2), (day(48), 1, 1), (day(47 - 20_000), 4, 1)]
    )
    state_keys_df = spark.read.load(str(checkpoint_dir), format="statestore").select(
        "key.*"
    )
    assert state_keys_df.schema[0].dataType.typeName() == day_type


def test_replay_drops_only_late_events_from_closed_windows(spark, any_data_dir):
    bounds_sql = f"""
        WITH marked AS (
            SELECT *, event_time + INTERVAL 2 MINUTES >= max(event_time) OVER (ORDER BY received_at)
                AS on_time
            FROM pos_events
        ),
        {sql.sliding_window_ctes("marked")}
        SELECT window_start, window_end, product_id, store_id,
            count(*) FILTER (on_time), count(*), sum(sales)::BIGINT
        FROM windowed
        WHERE epoch_us(window_end) + 120000000 <= (SELECT epoch_us(max(event_time)) FROM pos_events)
        GROUP BY ALL
    """
    rows = collect_rows(live.stream_closed_windows(spark, any_data_dir))
    emitted = {row[:4]: row[4:] for row in rows}
    assert len(emitted) == len(rows)
    for *window_key, on_time_count, total_count, total_sales in fetch_sql_rows(
        bounds_sql, any_data_dir
    ):
        event_count, sales = emitted.pop(tuple(window_key), (0, None))
        assert on_time_count <= event_count <= total_count
        assert event_count < total_count or sales == total_sales
    assert emitted == {}


def test_updates_are_scored_once_and_restart_does_not_retrain(
    spark, run, tmp_path, output, monkeypatch
):
    sales = [(n, day(n), 1, "A", 8.0, 0) for n in range(9)]
    history_path = append_parquet_file(tmp_path / "h", "sales_history", sales)
    paths = {
        "model": tmp_path / "model",
        "output": output,
        "checkpoint": tmp_path / "state",
    }

    def ingest_batch(*updates):
        rows = [(update_id, second(0), *sale) for update_id, *sale in updates]
        input_dir = append_parquet_file(tmp_path / "in", "sales_updates", rows)
        run("score", updates=input_dir, history=history_path, **paths)

    first_update = (1, day(10), 1, "A", 11.0, 0)
    ingest_batch(first_update, first_update, (2, day(10), None, None, NAN, 0))
    monkeypatch.delattr(scoring, "fit_forest")
    ingest_batch(
        first_update, (3, None, 1, "A", 1.0, 0), (4, day(10), 1, "NEW", 1.0, None)
    )
    assert_rows(
        Table(spark, output).read(),
        [
            (1, 11.0, 8.0, 3.0),
            (2, NAN, 8.0, None),
            (3, 1.0, None, None),
            (4, 1.0, None, None),
        ],
    )


def test_streaming_predictions_outperform_training_mean_baseline(spark, filled_dir):
    scores_pdf = forecasting.stream_model_scoring(spark, filled_dir).toPandas()
    updates_pdf = pd.read_parquet(f"{filled_dir}/sales_updates.parquet")
    assert sorted(scores_pdf.update_id) == sorted(set(updates_pdf.update_id))
    [(training_mean,)] = fetch_sql_rows(
        f"WITH {sql.TRAINABLE} SELECT avg(sales) FROM trainable", filled_dir
    )
    valid_pdf = scores_pdf.dropna()
    assert (valid_pdf.residual**2).mean() < 0.8**2 * (
        (valid_pdf.sales - training_mean) ** 2
    ).mean()
