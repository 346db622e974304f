"""Small test cases with hand-calculated expected results. All sales and documents are synthetic."""

import math

import pytest

from shelfcast.models.forecasts import forecast_with_weekday_average
from shelfcast.models.intervals import forecast_with_bounds
from shelfcast.operators import alerts, hindsight, restock, stock
from shelfcast.operators.daily import daily_totals
from shelfcast.operators.features import compute_period_baselines
from shelfcast.operators.revisions import audit_corrections
from shelfcast.sources.documents import parse_forecast_documents
from tests.helpers import NAN, assert_rows, day, make_df, history, second


def make_tea_history(spark, *sales, store=1):
    """Build one store's tea sales history from (day number, sales) tuples."""
    return history(
        spark, [(day(n), store, "TEA", float(units), 0) for n, units in sales]
    )


def forecasts(spark, *rows):
    """Build parsed tea forecasts from (store, day number, prediction) tuples in write order."""
    docs = [
        (f"{n:03}", s, "TEA", str(day(d)), units)
        for n, (s, d, units) in enumerate(rows)
    ]
    return parse_forecast_documents(make_df(spark, "stored_forecasts", docs))


def make_stock_counts(spark, *rows):
    """Build tea stock counts from (store, day number, units) tuples in recording order."""
    records = [
        (n, day(d), store, "TEA", units) for n, (store, d, units) in enumerate(rows)
    ]
    return make_df(spark, "stock_levels", records)


def test_audit_distinguishes_new_confirmed_and_corrected_days(spark):
    sales_df = make_tea_history(spark, (1, 10), (2, 99), (2, 20), (3, 30), (4, 40))
    incoming = [(1, 10.0), (2, 1.0), (2, 25.0), (3, 22.0), (4, NAN), (9, 7.0)]
    updates = [
        (n, second(n), day(d), 1, "TEA", units, 0)
        for n, (d, units) in enumerate(incoming)
    ]
    audit_df = audit_corrections(sales_df, make_df(spark, "sales_updates", updates))
    assert_rows(audit_df, [(1, 1, 1, 3, day(2), 5.0 - 8.0, 5.0 + 8.0)])


def test_consecutive_alerts_split_on_date_gap_or_type_change(spark):
    sales_df = make_tea_history(spark, (1, 600), (2, 700), (4, 800), (5, 100), (6, 90))
    assert_rows(
        alerts.group_consecutive_alerts(
            alerts.detect_observed_alerts(daily_totals(sales_df))
        ).drop("store_nbr", "family"),
        [
            ("RESTOCK", day(1), day(2), 2, 1300.0),
            ("RESTOCK", day(4), day(4), 1, 800.0),
            ("DROP", day(5), day(6), 2, 190.0),
        ],
    )


def test_coverage_gaps_report_missing_forecast_or_baseline(spark):
    baselines_df = compute_period_baselines(
        make_tea_history(spark, (1, 10), (2, 20)).union(
            make_tea_history(spark, (1, 5), store=2)
        )
    )
    forecast_df = forecasts(spark, (1, 3, NAN), (2, 3, 6.0), (3, 3, 8.0), (3, 4, 9.0))
    assert_rows(
        alerts.find_alert_coverage_gaps(forecast_df, baselines_df),
        [
            (1, "TEA", "forecast", day(2), 15.0, None),
            (3, "TEA", "baseline", None, None, 9.0),
        ],
    )


def test_safety_stock_scales_with_stddev_and_sqrt_of_days(spark):
    forecast_df = forecasts(
        spark, (1, 4, 5.0), (1, 5, 5.0), (1, 6, -3.0), (1, 7, 5.0), (2, 4, 8.0)
    )
    targets_df = restock.compute_stock_targets(
        forecast_df, daily_totals(make_tea_history(spark, (1, 7), (2, 10), (3, 13)))
    )
    safety_stock = 1.6448536269514722 * 3 * 2
    assert_rows(
        targets_df,
        [
            (1, "TEA", 4, 15.0, safety_stock, 15 + safety_stock),
            (2, "TEA", 1, 8.0, None, 8.0),
        ],
    )


def test_weekday_forecast_averages_same_weekday_over_last_four_weeks(spark):
    sales_df = make_tea_history(spark, (1, 999), (8, 10), (22, 20), (22, 10), (35, 50))
    assert_rows(
        forecast_with_weekday_average(sales_df, horizon=2),
        [(1, "TEA", day(36), 20.0), (1, "TEA", day(37), 30.0)],
    )


def test_alert_is_a_hit_when_actual_sales_trigger_the_same_rule(spark):
    raised_alerts = [
        (2, "SPIKE"),
        (3, "SPIKE"),
        (3, "SPIKE"),
        (9, "SPIKE"),
        (4, "DROP"),
        (9, "RESTOCK"),
    ]
    schema = "store_nbr long, family string, alert_date date, alert_type string"
    alerts_df = make_df(
        spark,
        schema,
        [(1, "TEA", day(n), alert_type) for n, alert_type in raised_alerts],
    )
    sales_df = make_tea_history(spark, (1, 100), (2, 130), (3, 150), (4, 80))
    assert_rows(
        hindsight.compute_hit_rates(alerts_df, sales_df).drop("family"),
        [("SPIKE", 3, 2, 1, 0.5), ("DROP", 1, 1, 1, 1.0), ("RESTOCK", 1, 0, 0, None)],
    )


def test_threshold_sweep_counts_every_forecast_for_each_combination(spark):
    rows = [(300.0, 300.0), (125.0, 100.0), (40.0, 100.0), (1.0, 10.0)]
    comparison_df = make_df(spark, "predicted_sales double, max_ma double", rows)
    assert_rows(
        alerts.sweep_thresholds(comparison_df, (250, 500), (10,), (20, 50)),
        [
            *[(250, 10, 20, 1, 1, 1, 1), (250, 10, 50, 1, 0, 1, 2)],
            *[(500, 10, 20, 0, 1, 1, 2), (500, 10, 50, 0, 0, 1, 3)],
        ],
    )


def test_forecast_errors_compare_latest_forecast_to_daily_total(spark):
    forecast_df = forecasts(
        spark, (1, 1, 99.0), (1, 1, 13.0), (2, 1, 16.0), (1, 2, 5.0)
    )
    sales_df = make_tea_history(spark, (1, 4), (1, 6)).union(
        make_tea_history(spark, (1, 20), store=2)
    )
    assert_rows(
        hindsight.compute_forecast_errors(forecast_df, sales_df),
        [("TEA", day(1), 2, math.sqrt(12.5), 3.5, -0.5)],
    )


def test_stockout_date_is_first_day_cumulative_demand_exceeds_stock(spark):
    stock_df = make_stock_counts(
        spark, (1, 2, 99.0), (1, 2, 30.0), (1, 1, 0.0), (2, 2, 9.0), (3, 2, -4.0)
    )
    forecast_rows = [
        (1, 2, 500.0),
        (1, 3, 30.0),
        (1, 4, -5.0),
        (1, 6, 1.0),
        (1, 7, 9.0),
    ]
    forecast_df = forecasts(
        spark, *forecast_rows, (2, 3, 9.0), (3, 3, 2.0), (4, 3, 1.0)
    )
    assert_rows(
        stock.build_stock_cover_alerts(stock_df, forecast_df),
        [
            (1, "TEA", day(2), 30.0, day(6), "RESTOCK", 2, 40.0, 10.0),
            (3, "TEA", day(2), 0.0, day(3), "RESTOCK", 0, 2.0, 2.0),
        ],
    )


def test_lost_sales_baseline_excludes_stockout_days(spark):
    stockout_rows = [(1, n, 0.0) for n in (1, 3, 4, 5, 6)]
    sales_df = make_tea_history(spark, (1, 5), (2, 30), (3, 50), (4, 4), (6, 45))
    assert_rows(
        stock.estimate_lost_sales(
            make_stock_counts(spark, *stockout_rows, (1, 3, 8.0)), sales_df
        ).drop("store_nbr", "family"),
        [
            *[(day(1), 5.0, None, 0, None, False), (day(4), 4.0, 40.0, 2, 36.0, True)],
            *[
                (day(5), None, 40.0, 2, None, False),
                (day(6), 45.0, 40.0, 2, 0.0, False),
            ],
        ],
    )


def test_bounds_add_nearest_rank_percentiles_of_holdout_errors(spark):
    rows = [
        (day(n), 1, family, 50.0, 0) for n in range(1, 11) for family in ("TEA", "GONE")
    ]
    rows += [(day(11 + n % 28), 1, "TEA", 40.0 + n, 0) for n in range(40)]
    rows += [(day(38), 2, "NEW", 57.0, 0)] * 2
    expected = [
        ("TEA", 41.0, 77.0, 40),
        ("GONE", None, None, 0),
        ("NEW", 57.0, 57.0, 2),
    ]
    assert_rows(
        forecast_with_bounds(history(spark, rows), horizon=1),
        [
            (store, family, day(39), 50.0, *rest)
            for store in (1, 2)
            for family, *rest in expected
        ],
    )


@pytest.mark.parametrize("days", [0, 28])
def test_bounds_require_more_than_four_weeks_of_history(spark, days):
    assert_rows(
        forecast_with_bounds(make_tea_history(spark, *[(n, 5) for n in range(days)])),
        [],
    )
