"""Schemas and key columns of the standard input tables."""

# A series is one family in one store; a pair is one product in one store.
SERIES_KEY = ("store_nbr", "family")
SERIES_DAY_KEY = (*SERIES_KEY, "sale_date")
PRODUCT_STORE_KEY = ("product_id", "store_id")

# Rows of a series are ordered by day, and by load order within a day.
HISTORY_ORDER = ("sale_date", "id")

_SALE_SCHEMA = (
    "sale_date date, store_nbr bigint, family string, sales double, onpromotion int"
)

TABLE_SCHEMAS = {
    "sales_history": f"id bigint, {_SALE_SCHEMA}",
    "sales_updates": f"update_id bigint, delivered_at timestamp, {_SALE_SCHEMA}",
    "sales_csv_lines": "line_id bigint, file_name string, line string",
    "product_daily_sales": "sale_date date, product_id string, store_id string, sales int",
    "pos_lines": "line_id bigint, received_at timestamp, line string",
    "pos_events": (
        "event_id bigint, received_at timestamp, event_time timestamp, "
        "product_id string, store_id string, sales int"
    ),
    "stored_forecasts": (
        "doc_id string, store_nbr bigint, family string, forecast_date string, "
        "predicted_sales double"
    ),
    "stored_alerts": (
        "doc_id string, family string, store_nbr bigint, product_id string, store_id string, "
        "alert_date string, alert_type string, message string, severity string"
    ),
    "what_if_scenarios": (
        "scenario_id bigint, store_nbr bigint, family string, target_date date, is_promo boolean"
    ),
    "dashboard_picks": "store_nbr bigint, family string",
    "stock_levels": (
        "count_id bigint, stock_date date, store_nbr bigint, family string, on_hand double"
    ),
}
