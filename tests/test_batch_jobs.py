"""Test the batch jobs through the CLI: published output, reports and rerun behavior.

All CSV lines and documents are synthetic.
"""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest

from shelfcast.jobs import dashboard as dashboard_job
from shelfcast.jobs import forecast, moving_averages
from shelfcast.jobs.dashboard import Dashboard, EmptyHistoryError
from shelfcast.operators.cleaning import drop_incomplete, filter_trainable_rows
from shelfcast.plans import forecasting, ingestion, sql
from shelfcast.plans.dashboard import series_latest_rows
from shelfcast.sources.csv_exports import HEADER
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.day_table import DayTable
from shelfcast.storage.history_store import HistoryStore
from shelfcast.storage.tables import Table
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    day,
    append_parquet_file,
    make_df,
    history,
    collect_rows,
    second,
    fetch_sql_rows,
)

EXPORT_TRAINING_SQL = f"""{sql.CSV_ROWS},
training AS (
    SELECT * FROM (
        SELECT id, sale_date, store_nbr, family, sales, onpromotion, avg(sales) OVER (
            PARTITION BY store_nbr, family
            ORDER BY sale_date, id NULLS FIRST, sales NULLS FIRST, onpromotion NULLS FIRST
            ROWS 6 PRECEDING
        ) AS average
        FROM csv_rows WHERE reason IS NULL AND sale_date >= DATE '2017-07-01'
    ) WHERE COLUMNS(*) IS NOT NULL AND isfinite(average)
)"""


def write_csv_export(path: Path, *lines: str) -> Path:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([HEADER, *lines, ""]))
    return path


def read(spark, path: Path):
    return Table(spark, str(path)).read()


def test_forecast_job_predicts_and_classifies_every_series(
    spark, filled_dir, sample_dir
):
    result = forecasting.forecast_job(spark, filled_dir).toPandas()
    columns = ["store_nbr", "family", "sale_date", "sales", "average"]
    query = f"WITH {EXPORT_TRAINING_SQL} SELECT {', '.join(columns)} FROM training"
    sales = pd.DataFrame(fetch_sql_rows(query, filled_dir), columns=columns)

    assert len(result) == 7 * sales.store_nbr.nunique() * sales.family.nunique()
    assert {(d - sales.sale_date.max()).days for d in result.forecast_date} == set(
        range(1, 8)
    )
    baselines = result.dropna().groupby(columns[:2]).current_ma.first().to_dict()
    assert baselines == pytest.approx(
        sales.groupby(columns[:2]).average.max().to_dict()
    )
    assert result.predicted_sales.between(sales.sales.min(), sales.sales.max()).all()
    # The edge-case export has a 12-million-unit outlier that would dominate the correlation.
    if filled_dir == sample_dir:
        family_means = result.family.map(sales.groupby("family").sales.mean())
        assert result.predicted_sales.corr(family_means) > 0.7
    for demand, baseline, alert_type in result[
        ["predicted_sales", "current_ma", "alert_type"]
    ].values:
        change = (demand - baseline) / baseline if baseline > 10 else 0
        change_type = "SPIKE" if change > 0.3 else "DROP" if change < -0.3 else "NORMAL"
        assert alert_type == (
            None if pd.isna(baseline) else "RESTOCK" if demand > 500 else change_type
        )


def test_forecast_rerun_overwrites_output_and_preserves_realtime_alerts(
    spark, run, tmp_path
):
    events = append_parquet_file(
        tmp_path / "events", "pos_events", [(1, second(1), second(0), "P", "S", 60)]
    )
    paths = {name: tmp_path / name for name in ("forecasts", "alerts", "quarantine")}
    for _ in range(2):
        assert run("backfill", events=events, alerts=paths["alerts"]) == {"alerts": 2}
    lines = [f"{n},{day(n)},{store},TEA,600,0" for n in range(1, 9) for store in (1, 2)]
    csv = write_csv_export(tmp_path / "sales.csv", *lines, "oops")
    alert_store = AlertStore(spark, str(paths["alerts"]))

    report = run("forecast", csv=csv, **paths)
    assert report == {"malformed_lines": 1, "forecasts": 14, "alerts": 14}
    assert_rows(
        read(spark, paths["quarantine"]), [("field_count", "oops", csv.as_uri())]
    )
    assert_rows(
        alert_store.read().groupBy("message").count(),
        [
            ("High demand predicted (600.0). Check stock levels.", 14),
            ("Real-time surge! 60 items sold in last minute.", 2),
        ],
    )

    report = run("forecast", csv=csv, **paths, stores=[2], horizon=1, stock_limit=600)
    assert (report["forecasts"], report["alerts"]) == (1, 0)
    assert_rows(
        read(spark, paths["forecasts"]), [(2, "TEA", day(9), 600.0, 600.0, "NORMAL")]
    )
    assert collect_rows(alert_store.read(), "alert_type") == [("REALTIME_SPIKE",)] * 2


def test_forecast_history_trains_only_on_requested_period(spark, run, tmp_path):
    sales = [(n, day(n), 1, "TEA", 900.0 if n < 5 else 40.0, 0) for n in range(1, 9)]
    paths = {name: tmp_path / name for name in ("forecasts", "alerts")}
    history_path = append_parquet_file(tmp_path / "history", "sales_history", sales)
    report = run(
        "forecast-history", history=history_path, **paths, since=day(5), horizon=1
    )
    assert report == {"forecasts": 1, "alerts": 0}
    assert_rows(
        read(spark, paths["forecasts"]), [(1, "TEA", day(9), 40.0, 40.0, "NORMAL")]
    )


def test_demand_alerts_support_max_and_latest_baselines(spark, run, tmp_path):
    csv = write_csv_export(
        tmp_path / "sales.csv", f"1,{day(1)},1,TEA,100,0", f"2,{day(2)},1,TEA,0,0"
    )
    documents = append_parquet_file(
        tmp_path / "f", "stored_forecasts", [("f1", 1, "TEA", str(day(3)), 68.0)]
    )
    paths = {"history_csv": csv, "forecasts": documents, "alerts": tmp_path}
    for baseline, message in [
        ("max", "Demand Drop: -32.0% decrease expected."),
        ("latest", "Demand Spike: 36.0% increase expected."),
    ]:
        run("demand-alerts", **paths, baseline=baseline)
        assert collect_rows(AlertStore(spark, str(tmp_path)).read(), "message") == [
            (message,)
        ]


def test_extract_writes_plain_csv_and_is_idempotent(run, tmp_path):
    included = [
        '1,2017-01-01,1," A ""B"", C",NaN,',
        ",2017-12-31,3,,2.5,0",
        ",2017-12-31,3,,2.5,0",
    ]
    excluded = [
        "2,2016-12-31,1,A,1,0",
        "3,2017-05-05,4,A,1,0",
        "4,,1,A,1,0",
        "5,2017-05-05,1,A,x,0",
    ]
    csv = write_csv_export(tmp_path / "sales.csv", *included, HEADER, *excluded)
    output = tmp_path / "extract"
    for source, malformed_count in [(csv, 1), (output, 0)]:
        report = run("extract", csv=source, output=output)
        [output_file] = Path(report.pop("folder")).glob("*.csv")
        assert output_file.read_text().splitlines() == [HEADER, *included]
        assert report == {
            "rows": 3,
            "stores": [1, 3],
            "malformed_lines": malformed_count,
        }


def test_extract_overwrites_previous_extract(spark, run, tmp_path):
    csv = write_csv_export(
        tmp_path / "sales.csv", *[f"{n},{day(1)},{n},TEA,1,0" for n in (1, 2, 3)]
    )
    output = tmp_path / "extract"
    run("extract", csv=csv, output=output, stores=[1, 2])
    (output / "_notes.txt").write_text("not the job's")
    run("extract", csv=csv, output=output, stores=[3])
    for recursive in (False, True):
        df = spark.read.csv(str(output), header=True, recursiveFileLookup=recursive)
        assert collect_rows(df, "store_nbr") == [("3",)]
    assert (output / "_notes.txt").exists()


def test_export_overrides_initial_history_regardless_of_ids(spark, run, tmp_path):
    paths = {"store": tmp_path / "store"}
    initial_path = append_parquet_file(
        tmp_path / "history", "sales_history", [(500, day(1), 1, "TEA", 1.0, 0)]
    )
    batch = append_parquet_file(tmp_path / "batch", "sales_updates", [])
    run(
        "merge-updates",
        updates=batch,
        initial_history=initial_path,
        quarantine=tmp_path / "q",
        **paths,
    )
    lines = append_parquet_file(
        tmp_path / "lines", "sales_csv_lines", [(2, "a.csv", f"1,{day(1)},1,TEA,99,0")]
    )
    run("load-history", lines=lines, quarantine=tmp_path / "bad-lines", **paths)
    assert collect_rows(HistoryStore(spark, str(paths["store"])).read(), "sales") == [
        (99.0,)
    ]
    assert run("show", table=paths["store"])["rows"] == 1


def test_load_history_upserts_later_exports_and_is_idempotent(spark, run, tmp_path):
    exports = tmp_path / "exports"
    archive = tmp_path / "archive"
    paths = {"store": tmp_path / "store", "quarantine": tmp_path / "quarantine"}
    write_csv_export(
        exports / "b.csv",
        f"1,{day(1)},1,TEA,1,0",
        f"2,{day(2)},1,TEA,2,0",
        "3,,1,TEA,3,0",
        "?",
    )
    assert run("archive-csv", csv=exports, archive=archive) == {"archived_lines": 5}
    run("load-history", lines=archive, **paths)
    write_csv_export(exports / "a.csv", f"9,{day(2)},1,TEA,7,0", f"8,{day(2)},1,TEA,,0")
    assert run("archive-csv", csv=exports, archive=archive) == {"archived_lines": 3}

    for _ in range(2):
        assert run("load-history", lines=archive, **paths) == {
            "days": 2,
            "quarantined_lines": 2,
        }
        stored_df = HistoryStore(spark, str(paths["store"])).read(store=1)
        assert DayTable(spark, str(paths["store"])).folder.latest()["number"] == 2
        assert_rows(
            stored_df.select("sale_date", "sales", "file_name", "versions"),
            [(day(1), 1.0, "b.csv", 1), (day(2), None, "a.csv", 3)],
        )
        assert_rows(
            read(spark, paths["quarantine"]),
            [
                (4, "b.csv", "missing_key", "3,,1,TEA,3,0"),
                (5, "b.csv", "field_count", "?"),
            ],
        )
    report = run("validate-lines", lines=archive, quarantine=tmp_path / "rejects")
    assert report == {"malformed_lines": 1}
    run("restore-csv", lines=archive, csv=tmp_path / "restored")
    report = run("extract", csv=tmp_path / "restored", output=tmp_path / "extract")
    assert (report["rows"], report["malformed_lines"]) == (4, 1)


@pytest.fixture
def batches_newest_first(spark, tmp_path):
    """Split the edge-case updates into two overlapping batches, latest delivery first."""
    updates = generate_edge_case_rows()["sales_updates"]
    return [
        append_parquet_file(
            tmp_path / "newer",
            "sales_updates",
            [u for u in updates if u[1] >= second(2)],
        ),
        append_parquet_file(
            tmp_path / "older",
            "sales_updates",
            [u for u in updates if u[1] <= second(2)],
        ),
    ]


def test_older_batch_does_not_overwrite_newer_batch(
    spark, run, tmp_path, awkward_dir, batches_newest_first
):
    paths = {"store": tmp_path / "store", "quarantine": tmp_path / "quarantine"}
    initial_path = f"{awkward_dir}/sales_history.parquet"
    for batch in batches_newest_first:
        run("merge-updates", updates=batch, initial_history=initial_path, **paths)
    stored_df = HistoryStore(spark, str(paths["store"])).read()
    merged_df = stored_df.select(
        "store_nbr", "family", "sale_date", "sales", "onpromotion", "status"
    )
    assert_matches_sql(merged_df, ingestion.MERGED_HISTORY_SQL, awkward_dir)
    null_key_sql = (
        f"SELECT DISTINCT update_id FROM sales_updates WHERE NOT ({sql.KEY_NOT_NULL})"
    )
    assert_matches_sql(
        read(spark, paths["quarantine"]).select("update_id"), null_key_sql, awkward_dir
    )


def test_late_arriving_export_does_not_revert_correction(spark, run, tmp_path):
    store = tmp_path / "store"
    batch = append_parquet_file(
        tmp_path / "batch", "sales_updates", [(1, second(0), day(1), 1, "TEA", 9.0, 0)]
    )
    lines = append_parquet_file(
        tmp_path / "lines", "sales_csv_lines", [(7, "a.csv", f"1,{day(1)},1,TEA,2,0")]
    )
    run(
        "merge-updates", updates=batch, store=store, quarantine=tmp_path / "bad-updates"
    )
    run("load-history", lines=lines, store=store, quarantine=tmp_path / "bad-lines")
    assert collect_rows(HistoryStore(spark, str(store)).read(), "sales", "status") == [
        (9.0, "updated")
    ]


def test_merge_handles_ancient_dates(spark, run, tmp_path):
    paths = {"store": tmp_path / "store", "quarantine": tmp_path / "quarantine"}
    for update_id in (2, 1):
        update = (
            update_id,
            second(update_id),
            dt.date(17, 8, 16),
            1,
            "TEA",
            float(update_id),
            0,
        )
        batch = append_parquet_file(
            tmp_path / f"batch-{update_id}", "sales_updates", [update]
        )
        run("merge-updates", updates=batch, **paths)
    assert collect_rows(HistoryStore(spark, str(paths["store"])).read(), "sales") == [
        (2.0,)
    ]


def test_refresh_averages_matches_full_rebuild(
    spark, run, tmp_path, awkward_dir, batches_newest_first
):
    initial_path = f"{awkward_dir}/sales_history.parquet"
    for batch in batches_newest_first:
        run(
            "refresh-averages",
            updates=batch,
            table=tmp_path / "averages",
            initial_history=initial_path,
        )
    rebuild_sql = f"""
        WITH {sql.LATEST_REVISIONS}
        SELECT store_nbr, family, sale_date, avg(sales) FILTER (isfinite(sales)) OVER (
            PARTITION BY store_nbr, family ORDER BY sale_date ROWS 6 PRECEDING
        ) AS moving_avg_7d,
        min(sale_date) OVER (
            PARTITION BY store_nbr, family ORDER BY sale_date ROWS 6 PRECEDING
        ) AS averaged_from
        FROM winners
    """
    stored_df = (
        DayTable(spark, f"{tmp_path}/averages")
        .read()
        .drop("sales", "delivered_at", "id")
    )
    assert_matches_sql(stored_df, rebuild_sql, awkward_dir)


def test_refresh_averages_handles_long_date_gaps(spark, tmp_path):
    existing_rows = [
        (day(90 * n), store, "TEA", float(n), 0)
        for n in range(16)
        for store in (1, 2, 3)
    ]
    new_rows = [
        (day(n), store, "TEA", 500.0, 0)
        for n, store in [(675, 1), (2000, 2), (271, 3), (9, 4)]
    ]
    moving_averages.build_averages(
        history(spark, existing_rows), f"{tmp_path}/refreshed"
    )
    updates_df = make_df(
        spark, "sales_updates", [(n, second(0), *row) for n, row in enumerate(new_rows)]
    )
    assert (
        moving_averages.refresh_averages(updates_df, f"{tmp_path}/refreshed").count()
        == 16
    )
    moving_averages.build_averages(
        history(spark, existing_rows + new_rows), f"{tmp_path}/rebuilt"
    )
    refreshed_df, rebuilt_df = [
        DayTable(spark, f"{tmp_path}/{name}").read().drop("id", "delivered_at")
        for name in ("refreshed", "rebuilt")
    ]
    assert_rows(refreshed_df, collect_rows(rebuilt_df))


def test_refresh_averages_ignores_null_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    keyed_rows = [
        (day(1), 1, "", 2.0, 0),
        (day(1), 1, "", 4.0, 0),
        (day(2), 1, "", None, 0),
    ]
    null_key_rows = [
        (None, 1, "", 9.0, 0),
        (day(1), None, "", 9.0, 0),
        (day(1), 1, None, 9.0, 0),
    ]
    assert (
        moving_averages.build_averages(
            history(spark, keyed_rows + null_key_rows), str(tmp_path)
        )
        == 2
    )

    def refresh(sales):
        duplicated_rows = [(n, second(0), *row) for n, row in enumerate(sales)] * 2
        return moving_averages.refresh_averages(
            make_df(spark, "sales_updates", duplicated_rows), str(tmp_path)
        )

    assert_rows(refresh([]), [])
    assert_rows(
        refresh([(day(2), 1, "", 8.0, 0), *null_key_rows]), [(1, "", day(2), 6.0, 4.0)]
    )
    stored_df = DayTable(spark, str(tmp_path)).read()
    assert_rows(
        stored_df.select("sale_date", "moving_avg_7d"), [(day(1), 4.0), (day(2), 6.0)]
    )


def test_stock_alerts_job_overwrites_only_stock_alerts(spark, run, tmp_path):
    events = append_parquet_file(
        tmp_path / "events", "pos_events", [(1, second(1), second(0), "P", "S", 60)]
    )
    documents = append_parquet_file(
        tmp_path / "f", "stored_forecasts", [("f1", 1, "TEA", str(day(2)), 8.0)]
    )
    paths = {"forecasts": documents, "alerts": tmp_path / "alerts"}
    run("backfill", events=events, alerts=paths["alerts"])
    surge_alerts = [("Real-time surge! 60 items sold in last minute.",)] * 2
    for row_id, (units, stock_alerts) in enumerate(
        [(5.0, [("Stock runs out: 3.0 units short of the forecast.",)]), (8.0, [])]
    ):
        stock = append_parquet_file(
            tmp_path / "stock", "stock_levels", [(row_id, day(1), 1, "TEA", units)]
        )
        assert run("stock-alerts", stock=stock, **paths) == {
            "stock_alerts": len(stock_alerts)
        }
        stored_df = AlertStore(spark, str(paths["alerts"])).read()
        assert_rows(stored_df.select("message"), surge_alerts + stock_alerts)


def test_unreadable_history_fallback_is_opt_in(run, tmp_path):
    (tmp_path / "broken.parquet").write_text("deliberately not Parquet")
    csv = write_csv_export(tmp_path / "sales.csv", f"1,{day(1)},1,TEA,3,0")
    sources = {"history": tmp_path / "broken.parquet", "history_csv": csv}
    predict_args = {"store": 1, "family": "TEA", "date": day(2)}
    with pytest.raises(Exception, match="broken.parquet"):
        run("predict", **sources, **predict_args)
    assert (
        run("predict", **sources, **predict_args, if_unreadable="fall-back")[
            "history_rows"
        ]
        == 1
    )


@pytest.mark.parametrize("points_per_file", [50, 10**6])
def test_latest_rows_are_correct_regardless_of_file_partitioning(
    spark, run, tmp_path, awkward_dir, monkeypatch, points_per_file
):
    monkeypatch.setattr(dashboard_job, "POINTS_PER_FILE", points_per_file)
    tables = dict(
        history="sales_history", forecasts="stored_forecasts", alerts="stored_alerts"
    )
    inputs = {
        option: f"{awkward_dir}/{name}.parquet" for option, name in tables.items()
    }
    run("dashboard", **inputs, output=tmp_path)
    expected_df = series_latest_rows(spark, awkward_dir)
    latest_df = Dashboard(spark, str(tmp_path)).panel("latest_rows")
    assert_rows(latest_df.select(*expected_df.columns), collect_rows(expected_df))


def test_publish_forecasts_quarantines_invalid_documents_and_overwrites_snapshot(
    spark, run, tmp_path
):
    paths = {"output": tmp_path / "forecasts", "quarantine": tmp_path / "quarantine"}
    valid_path = append_parquet_file(
        tmp_path / "good", "stored_forecasts", [("f1", 1, "", "2017-08-16", -1.0)]
    )
    assert run("publish-forecasts", documents=valid_path, **paths)["forecasts"] == 1
    invalid_rows = [
        ("f2", None, "TEA", "2017-08-16", 1.0, "store_nbr"),
        ("f3", 1, "TEA", "16/08/2017", 1.0, "forecast_date"),
        ("f4", 1, "TEA", "2017-08-16", INF, "predicted_sales"),
    ]
    invalid_path = append_parquet_file(
        tmp_path / "bad", "stored_forecasts", [row[:-1] for row in invalid_rows]
    )
    report = run("publish-forecasts", documents=invalid_path, **paths)
    assert report == {"forecasts": 0, "quarantined_documents": 3}
    assert_rows(read(spark, paths["quarantine"]), invalid_rows)
    table_info = run("show", table=paths["output"])
    assert (table_info["rows"], len(table_info["unused_folders"])) == (0, 1)


def test_dashboard_tolerates_missing_inputs_but_requires_history(spark, run, tmp_path):
    lines = [
        f"{n},{day(n)},{store},TEA,100.25,0" for n in range(1, 13) for store in (7, 9)
    ]
    csv = write_csv_export(tmp_path / "sales.csv", "0,2016-12-31,7,TEA,5,0", *lines)
    missing_paths = dict.fromkeys(
        ("history", "forecasts", "alerts"), tmp_path / "missing"
    )
    paths = {**missing_paths, "history_csv": csv, "output": tmp_path / "panels"}
    assert run("dashboard", **paths)["trend"] == 25
    assert run("dashboard", **paths, stores=[7], year=2017) == {
        "history_source": str(csv),
        "trend": 12,
        "latest_rows": 10,
        "kpis": 1,
        "selectors": 2,
        "latest_forecasts": 0,
        "alert_feed": 0,
        "series_overview": 1,
    }
    with pytest.raises(EmptyHistoryError):
        run("dashboard", **paths, stores=[8])

    dashboard = Dashboard(spark, str(paths["output"]))
    assert_rows(dashboard.panel("kpis"), [(12, 1203.0, "1,203", 1, 1)])
    latest_df = dashboard.series_panel("latest_rows", 7, "TEA")
    assert collect_rows(latest_df, "sale_date") == [(day(n),) for n in range(3, 13)]


def test_what_if_job_reports_rejected_scenarios(run, tmp_path):
    csv = write_csv_export(
        tmp_path / "sales.csv", *[f"{n},{day(n)},1,TEA,3,0" for n in range(11)]
    )
    rows = [
        (1, 1, "TEA", day(50), True),
        (2, 1, "TEA", None, True),
        (3, 2, "TEA", day(50), True),
    ]
    scenarios = append_parquet_file(tmp_path / "scenarios", "what_if_scenarios", rows)
    assert run(
        "what-if", history_csv=csv, scenarios=scenarios, output=tmp_path / "answers"
    ) == {
        "scenarios": 3,
        "answered": 1,
        "refused_for_short_history": 1,
        "without_date": 1,
    }


def test_daily_cycle_resumes_from_failed_stage(spark, run, tmp_path, monkeypatch):
    surge = (
        None,
        None,
        "P",
        "S",
        "2017-07-05 10:00:00",
        "REALTIME_SPIKE",
        "60 sold",
        "CRITICAL",
    )
    outdated = ("TEA", 1, None, None, "2017-07-01", "DROP", "old", None)
    sales = [(n, day(n), 1, "TEA", 600.0, 0) for n in range(1, 9)]
    tables = {
        "initial_history": ("sales_history", sales),
        "updates": ("sales_updates", [(1, second(0), day(9), 1, "TEA", 600.0, 0)]),
        "alert_documents": (
            "stored_alerts",
            [("a", *surge), ("b", *surge), ("c", *outdated)],
        ),
    }
    inputs = {
        name: append_parquet_file(tmp_path / name, *table)
        for name, table in tables.items()
    }
    root = tmp_path / "cycle"

    def simulate_failure(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast, "publish", simulate_failure)
        run("daily-cycle", root=root, run_id="night-1", **inputs)
    merged_version = Table(spark, f"{root}/history").folder.latest()

    monkeypatch.setattr(forecast, "train", simulate_failure)
    report = run("daily-cycle", root=root, run_id="night-1", **inputs)
    assert Table(spark, f"{root}/history").folder.latest() == merged_version
    assert report["merge"] == {
        "initial_days": 8,
        "merged_days": 1,
        "quarantined_updates": 0,
    }
    assert report["publish"] == {"forecasts": 7, "alerts": 7, "imported_alerts": 1}
    dashboard = Dashboard(spark, f"{root}/dashboard")
    expected_overview = (1, "TEA", 9, 5400.0, day(1), day(9), 7, 4200.0, 7, 0, 0)
    assert_rows(dashboard.panel("series_overview"), [expected_overview])
    trend_df = dashboard.series_panel("trend", 1, "TEA")
    assert collect_rows(trend_df, "point_date") == [(day(n),) for n in range(1, 17)]
    assert_rows(
        dashboard.panel("alert_feed").groupBy("label").count(),
        [("RESTOCK: TEA (Store 1)", 7), ("REALTIME_SPIKE: P (Store S)", 1)],
    )
    compaction_report = run(
        "compact-alerts", documents=inputs["alert_documents"], output=tmp_path / "once"
    )
    assert compaction_report == {"alerts": 1}


def test_daily_cycle_overview_includes_merged_history_and_seven_day_forecast(
    spark, awkward_dir
):
    overview_df = forecasting.daily_cycle_job(spark, awkward_dir)
    expected_sql = f"""
        WITH {sql.LATEST_REVISIONS}
        SELECT store_nbr, family, count(*) AS history_rows,
            coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS total_sales,
            min(sale_date) AS first_date, max(sale_date) AS last_date, 7::BIGINT AS forecast_rows
        FROM winners GROUP BY ALL
    """
    with_history_df = overview_df.where("history_rows > 0").select(
        overview_df.columns[:7]
    )
    assert_matches_sql(with_history_df, expected_sql, awkward_dir)


def test_infinite_sales_are_complete_but_not_trainable(spark):
    sales_df = history(
        spark, [(day(1), 1, "", units, 0) for units in (-1.0, INF, NAN, None)]
    )
    assert_rows(drop_incomplete(sales_df).select("sales"), [(-1.0,), (INF,)])
    assert_rows(filter_trainable_rows(sales_df).select("sales"), [(-1.0,)])
