"""Test the ad hoc query commands. All sales and documents are synthetic."""

import pytest

from shelfcast import scratch
from shelfcast.plans import dashboard
from shelfcast.storage.tables import Table
from tests.helpers import assert_matches_sql, day, append_parquet_file, collect_rows


@pytest.fixture
def history(spark, tmp_path):
    """Write 40 days of sales for one series: 1,200 units on promotion days and 20 otherwise."""
    sales = [
        (n, day(n), 1, "TEA", 1200.0 if n % 2 else 20.0, n % 2) for n in range(1, 41)
    ]
    return append_parquet_file(tmp_path / "history", "sales_history", sales)


@pytest.fixture
def forecasts(spark, tmp_path):
    return append_parquet_file(
        tmp_path / "f", "stored_forecasts", [("f1", 1, "TEA", str(day(41)), 450.0)]
    )


def test_named_query_is_listed_printed_and_published(spark, run, tmp_path, awkward_dir):
    run("queries")
    assert dashboard.sales_kpis.__doc__ in run.printed
    run("query", name="sales_kpis", data=awkward_dir)
    assert "total_sales_text" in run.printed
    assert run("query", name="sales_kpis", data=awkward_dir, output=tmp_path) == {
        "rows": 1
    }
    assert_matches_sql(
        Table(spark, str(tmp_path)).read(), dashboard.SALES_KPIS_SQL, awkward_dir
    )


def test_command_cleans_up_only_its_own_scratch_dirs(
    run, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "scratch_root", lambda _spark: str(tmp_path))
    other_run_dir = tmp_path / "shelfcast-of-another-run"
    other_run_dir.mkdir()
    run("query", name="family_index", data=awkward_dir)
    assert list(tmp_path.iterdir()) == [other_run_dir]


def test_sql_command_applies_threshold_options(run, history, forecasts):
    inputs = {"history": history, "forecasts": forecasts}
    statement = "SELECT class_by_max FROM demand_classes"
    run("sql", statement=statement, **inputs)
    assert "DROP" in run.printed
    run("sql", statement=statement, **inputs, stock_limit=400)
    assert "RESTOCK" in run.printed


def test_predict_command_scores_scenario_from_series_history(run, history):
    options = {"history": history, "family": "TEA", "date": day(60)}
    assert run("predict", **options, store=1, promotion="yes") == {
        "history_rows": 40,
        "predicted_sales": 1200.0,
        "predicted_sales_text": "1,200",
    }
    assert run("predict", **options, store=1)["predicted_sales"] == 20.0
    assert run("predict", **options, store=2)["predicted_sales"] is None


def test_series_command_lists_forecast_after_history(
    spark, run, tmp_path, history, forecasts
):
    panels = tmp_path / "panels"
    output = tmp_path / "points"
    run(
        "dashboard",
        history=history,
        forecasts=forecasts,
        alerts=tmp_path / "none",
        output=panels,
    )
    run("series", dashboard=panels, store=1, family="TEA", panel="trend", output=output)
    points = collect_rows(Table(spark, str(output)).read(), "point_date", "kind")
    assert points[-2:] == [(day(40), "Historical Sales"), (day(41), "Forecasted Sales")]


def test_missing_forecast_path_raises_instead_of_clearing_alerts(
    run, tmp_path, history
):
    with pytest.raises(FileNotFoundError, match="typo"):
        run(
            "demand-alerts",
            history=history,
            forecasts=tmp_path / "typo",
            alerts=tmp_path / "a",
        )
