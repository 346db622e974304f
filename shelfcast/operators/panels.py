"""Datasets for the dashboard's chart, raw data panels, alert feed and series overview."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import finite_or_null, sum_or_zero
from shelfcast.functions.rules import BATCH_ALERT_TYPES, REALTIME_SPIKE, RESTOCK, SPIKE
from shelfcast.operators.cleaning import drop_null_keys
from shelfcast.operators.keyed import get_latest_rows_per_key
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ordered import number_rows
from shelfcast.schemas import HISTORY_ORDER, SERIES_KEY
from shelfcast.scratch import materialize

# The number of rows in each raw data panel.
PANEL_ROWS = 10

# Sort order of a line's points: by date, then by row or document insertion order.
POINT_ORDER = ("point_date", "id", "doc_id")

# Columns shown in the feed for every alert, regardless of its source.
FEED_COLUMNS = (
    "item",
    "store",
    "alert_time",
    "alert_type",
    "message",
    "severity",
    "label",
    "icon",
)

# The names of the chart's two lines, and the feed's icon for each alert type.
HISTORY_LINE = "Historical Sales"
FORECAST_LINE = "Forecasted Sales"
ICONS = {RESTOCK: "📦", SPIKE: "🔥", REALTIME_SPIKE: "⚡"}
DEFAULT_ICON = "📉"


def filter_series(df: DataFrame, store: int, family: str) -> DataFrame:
    """Return the rows for one store and product family."""
    return df.where((F.col("store_nbr") == store) & (F.col("family") == family))


def filter_selected_series(df: DataFrame, selected_series: DataFrame) -> DataFrame:
    """Return the rows matching ``selected_series``. Duplicate selections do not duplicate rows."""
    return Lookup(selected_series.select(*SERIES_KEY).distinct(), SERIES_KEY).join_to(
        df, "semi"
    )


def build_trend_lines(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the dated history and forecast points of every series; see ``POINT_ORDER``."""
    history_points_df = history.select(
        *SERIES_KEY,
        F.lit(HISTORY_LINE).alias("kind"),
        F.col("sale_date").alias("point_date"),
        F.col("sales").alias("units"),
        "id",
        "onpromotion",
    )
    forecast_points_df = forecasts.select(
        *SERIES_KEY,
        F.lit(FORECAST_LINE).alias("kind"),
        F.col("forecast_date").alias("point_date"),
        F.col("predicted_sales").alias("units"),
        "doc_id",
    )
    points_df = history_points_df.unionByName(
        forecast_points_df, allowMissingColumns=True
    )
    return points_df.dropna(subset=[*SERIES_KEY, "point_date"])


def build_selected_trends(
    history: DataFrame, forecasts: DataFrame, selected_series: DataFrame
) -> DataFrame:
    """Return the trend lines of the selected series, with each line's points numbered from 1."""
    points_df = materialize(
        filter_selected_series(build_trend_lines(history, forecasts), selected_series),
        "points",
    )
    numbered_df = number_rows(points_df, [*SERIES_KEY, "kind"], POINT_ORDER, "point_no")
    return numbered_df.select(*SERIES_KEY, "kind", "point_no", "point_date", "units")


def get_latest_history(history: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the latest ``limit`` rows per series, where ``recency`` 1 is the most recent."""
    return get_latest_rows_per_key(
        drop_null_keys(history), SERIES_KEY, HISTORY_ORDER, limit
    )


def latest_forecasts(forecasts: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the last ``limit`` forecasts stored, where ``recency`` 1 is the most recent."""
    newest_first = F.desc("doc_id")
    recency = F.row_number().over(Window.orderBy(newest_first)).alias("recency")
    latest_df = forecasts.orderBy(newest_first).limit(limit)
    return latest_df.select(recency, *SERIES_KEY, "forecast_date", "predicted_sales")


def build_alert_feed(alerts: DataFrame) -> DataFrame:
    """Normalize batch and real-time alert keys to ``item`` and ``store``, and add label and icon."""
    icon = F.coalesce(
        *[
            F.when(F.col("alert_type") == alert_type, icon)
            for alert_type, icon in ICONS.items()
        ],
        F.lit(DEFAULT_ICON),
    )
    label = F.concat(
        "alert_type", F.lit(": "), "item", F.lit(" (Store "), "store", F.lit(")")
    )
    return (
        alerts.withColumns(
            {
                "item": F.coalesce("family", "product_id"),
                "store": F.coalesce(F.col("store_nbr").cast("string"), "store_id"),
            }
        )
        .withColumns({"label": label, "icon": icon})
        .drop("family", "product_id", "store_nbr", "store_id")
    )


def series_overview(
    totals: DataFrame, forecasts: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return dashboard summary metrics for each series with history, a forecast or an alert."""
    has_date = F.col("forecast_date").isNotNull()
    forecast_values_df = forecasts.select(
        *SERIES_KEY,
        has_date.alias("is_forecast"),
        F.when(has_date, finite_or_null("predicted_sales")).alias("predicted_sales"),
    )
    # A union of the three inputs needs one shuffle, whereas two full outer joins would need three.
    combined_df = totals.unionByName(
        forecast_values_df, allowMissingColumns=True
    ).unionByName(alerts.select(*SERIES_KEY, "alert_type"), allowMissingColumns=True)
    return (
        combined_df.dropna(subset=list(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            sum_or_zero("row_count").alias("history_rows"),
            sum_or_zero("total_sales").alias("total_sales"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count_if("is_forecast").alias("forecast_rows"),
            F.sum("predicted_sales").alias("forecast_total"),
            *[
                F.count_if(F.col("alert_type") == alert_type).alias(
                    f"{alert_type.lower()}_alerts"
                )
                for alert_type in BATCH_ALERT_TYPES
            ],
        )
    )
