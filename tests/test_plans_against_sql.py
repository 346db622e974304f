"""Test that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from shelfcast.jobs.dashboard import EmptyHistoryError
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
from tests.helpers import assert_matches_sql

REFERENCE_QUERIES = {
    ingestion.store_year_extract_job: ingestion.STORE_YEAR_EXTRACT_SQL,
    ingestion.history_load_job: ingestion.LOADED_HISTORY_SQL,
    ingestion.history_upsert_job: ingestion.MERGED_HISTORY_SQL,
    ingestion.correction_audit: ingestion.CORRECTION_AUDIT_SQL,
    ingestion.csv_line_rejects: ingestion.CSV_LINE_REJECTS_SQL,
    ingestion.csv_type_inference: ingestion.CSV_COLUMN_TYPES_SQL,
    ingestion.pos_line_parse: ingestion.TILL_EVENTS_SQL,
    preparation.picked_store_period: preparation.PICKED_STORE_PERIOD_SQL,
    preparation.complete_sales_rows: preparation.COMPLETE_SALES_ROWS_SQL,
    preparation.daily_sales_grain: preparation.DAILY_SALES_GRAIN_SQL,
    preparation.history_quality_report: preparation.HISTORY_QUALITY_SQL,
    preparation.series_gaps: preparation.SERIES_GAPS_SQL,
    preparation.series_calendar_fill: preparation.FILLED_CALENDAR_SQL,
    features.calendar_features: features.CALENDAR_FEATURES_SQL,
    features.moving_average_7_rows: features.MOVING_AVERAGE_7_ROWS_SQL,
    features.moving_average_7_days: features.MOVING_AVERAGE_7_DAYS_SQL,
    features.feature_table: features.FEATURE_TABLE_SQL,
    features.series_baselines: features.SERIES_BASELINES_SQL,
    features.future_grid: features.FUTURE_GRID_SQL,
    features.family_index: features.FAMILY_INDEX_SQL,
    features.feature_vectors: features.FEATURE_VECTORS_SQL,
    features.product_series_summary: features.PRODUCT_SERIES_SUMMARY_SQL,
    features.moving_average_refresh: features.REFRESHED_AVERAGES_SQL,
    dashboard.dashboard_refresh_job: dashboard.SERIES_OVERVIEW_SQL,
    dashboard.sales_kpis: dashboard.SALES_KPIS_SQL,
    dashboard.kpis_by_level: dashboard.KPIS_BY_LEVEL_SQL,
    dashboard.selector_values: dashboard.SELECTOR_VALUES_SQL,
    dashboard.series_trend: dashboard.SERIES_TREND_SQL,
    dashboard.series_latest_rows: dashboard.SERIES_LATEST_ROWS_SQL,
    dashboard.latest_forecast_rows: dashboard.LATEST_FORECAST_ROWS_SQL,
    dashboard.alert_feed: dashboard.ALERT_FEED_SQL,
    alerts.demand_alert_job: alerts.DEMAND_ALERTS_SQL,
    alerts.forecast_snapshot_publish: alerts.FORECAST_SNAPSHOT_SQL,
    alerts.shared_alert_store_job: alerts.SHARED_ALERT_FEED_SQL,
    alerts.realtime_alert_compaction: alerts.COMPACTED_ALERTS_SQL,
    alerts.restock_priorities: alerts.RESTOCK_PRIORITIES_SQL,
    alerts.stock_targets: alerts.STOCK_TARGETS_SQL,
    alerts.observed_demand_alerts: alerts.OBSERVED_DEMAND_ALERTS_SQL,
    alerts.demand_alert_runs: alerts.DEMAND_ALERT_RUNS_SQL,
    alerts.alert_blind_spots: alerts.ALERT_BLIND_SPOTS_SQL,
    alerts.demand_classes_view: alerts.DEMAND_CLASSES_SQL,
    alerts.alert_threshold_sweep: alerts.THRESHOLD_SWEEP_SQL,
    alerts.alert_hit_rates: alerts.ALERT_HIT_RATES_SQL,
    alerts.forecast_accuracy: alerts.FORECAST_ACCURACY_SQL,
    patterns.promotion_weekday_lift: patterns.PROMOTION_WEEKDAY_LIFT_SQL,
    patterns.weekday_profile: patterns.WEEKDAY_PROFILE_SQL,
    patterns.monthly_sales_trend: patterns.MONTHLY_SALES_TREND_SQL,
    live.spike_monitor_job: live.LINE_SURGE_ALERTS_SQL,
    live.spike_alert_backfill: live.EVENT_SURGE_ALERTS_SQL,
    live.stream_window_totals: live.WINDOW_TOTALS_SQL,
    live.stream_reject_counts: live.LINE_STATUS_COUNTS_SQL,
    live.stream_daily_totals: live.DAILY_PRODUCT_TOTALS_SQL,
    live.stream_baseline_spikes: live.DAILY_SPIKES_SQL,
    live.stream_series_baselines: live.LATEST_BASELINES_SQL,
    live.stream_first_alerts: live.FIRST_ALERTS_SQL,
    live.surge_episodes: live.SURGE_EPISODES_SQL,
    live.event_lateness_audit: live.EVENT_LATENESS_SQL,
    forecasting.recursive_average_forecast: forecasting.RECURSIVE_AVERAGE_FORECAST_SQL,
    forecasting.weekday_average_forecast: forecasting.WEEKDAY_AVERAGE_FORECAST_SQL,
    live.live_alert_feed_job: live.LIVE_ALERT_FEED_SQL,
    stock.stock_cover_alerts: stock.STOCK_COVER_ALERTS_SQL,
    stock.stockout_lost_sales: stock.LOST_SALES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_data_dir, empty_dir, query):
    if query is dashboard.dashboard_refresh_job and any_data_dir == empty_dir:
        with pytest.raises(EmptyHistoryError):
            query(spark, any_data_dir)
    else:
        assert_matches_sql(
            query(spark, any_data_dir), REFERENCE_QUERIES[query], any_data_dir
        )
