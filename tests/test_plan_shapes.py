"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from shelfcast.models import grid
from shelfcast.plans import (
    alerts,
    dashboard,
    features,
    forecasting,
    ingestion,
    live,
    patterns,
    preparation,
    stock,
)
from shelfcast.sources.csv_exports import parse_csv_lines, filter_well_formed
from shelfcast.sources.tables import read_table
from shelfcast.sources.till_lines import parse_till_lines
from tests.helpers import get_physical_plan

EXPECTED_SHUFFLES = {
    features.calendar_features: 0,
    features.moving_average_7_rows: 1,
    features.moving_average_7_days: 1,
    features.series_baselines: 1,
    features.product_series_summary: 1,
    preparation.picked_store_period: 0,
    preparation.daily_sales_grain: 1,
    preparation.series_calendar_fill: 1,
    dashboard.alert_feed: 0,
    dashboard.latest_forecast_rows: 0,
    dashboard.series_latest_rows: 1,
    alerts.observed_demand_alerts: 1,
    patterns.approx_sales_quantiles: 1,
    # One of these shuffles only repartitions the lines because the input table is small.
    ingestion.csv_type_inference: 2,
    alerts.demand_alert_runs: 1,
    alerts.alert_hit_rates: 2,
    forecasting.weekday_average_forecast: 1,
    live.event_lateness_audit: 1,
    live.surge_episodes: 2,
    stock.stockout_lost_sales: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("size", ["small", "large"])
def test_query_has_expected_shuffle_count_and_no_python_udfs(
    spark, awkward_dir, request, query, size
):
    if size == "large":
        request.getfixturevalue("large_plans")
    plan = get_physical_plan(query(spark, awkward_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[query]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", plan
    )


def test_date_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(features.feature_table(spark, awkward_dir))
    assert "GreaterThanOrEqual(sale_date,2017-07-01)" in plan


def test_unused_columns_are_pruned(spark, awkward_dir):
    plan = get_physical_plan(dashboard.sales_kpis(spark, awkward_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<store_nbr:bigint,family:string,sales:double>"
    ]


@pytest.mark.parametrize("query", [dashboard.kpis_by_level, dashboard.approx_kpis])
def test_kpi_aggregation_levels_share_one_scan(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    result.collect()
    assert (
        get_physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_latest_rows_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(dashboard.series_latest_rows(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan.partition("Exchange")[2])


def test_filter_on_parsed_fields_does_not_reparse_lines(spark, awkward_dir):
    sales = filter_well_formed(
        parse_csv_lines(read_table(spark, awkward_dir, "sales_csv_lines"))
    )
    events = parse_till_lines(read_table(spark, awkward_dir, "pos_lines"))
    assert get_physical_plan(sales.dropna()).count("from_csv") == 1
    assert get_physical_plan(events.dropna()).count("from_json") == 1


@pytest.mark.parametrize(("limit", "join"), [(100, "BuildRight"), (2, "SortMergeJoin")])
def test_grid_broadcasts_families_only_within_limit(
    spark, awkward_dir, monkeypatch, limit, join
):
    monkeypatch.setattr(grid, "MAX_BROADCAST_FAMILIES", limit)
    plan = get_physical_plan(features.future_grid(spark, awkward_dir))
    [family_join] = re.findall(r"\w+Join \[family_idx.*", plan)
    assert join in family_join and not re.search("Cartesian|NestedLoop", plan)
