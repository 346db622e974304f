"""Serving tables for every panel of the sales dashboard, covering all series.

A front end can't load a retail chain's full history to draw one chart. This job does the expensive
scans up front and writes tables that are either small or can be read one store at a time.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import kpis, panels
from shelfcast.schemas import HISTORY_ORDER, SERIES_KEY
from shelfcast.scratch import materialize_observed
from shelfcast.session import run_concurrently
from shelfcast.sources.documents import read_alerts_at
from shelfcast.storage.layout import (
    STORE_BUCKET,
    STORE_BUCKETS,
    Layout,
    store_bucket_layout,
    filter_by_store,
    with_store_bucket,
)
from shelfcast.storage.tables import Table, WriteResult, publish_atomically

# Approximate number of trend points sorted and written per task.
POINTS_PER_FILE = 1_000_000

# Partition column flagging the points that may be among their series' latest rows.
_IS_RECENT = "is_recent"

# Sort keys for the panels that are read one series at a time.
_SERIES_PANEL_SORT_KEYS = {"trend": panels.POINT_ORDER, "latest_rows": HISTORY_ORDER}
_LAYOUTS = {
    "trend": Layout([_IS_RECENT, STORE_BUCKET], [*SERIES_KEY, *panels.POINT_ORDER]),
    "latest_rows": store_bucket_layout(HISTORY_ORDER),
}


class EmptyHistoryError(ValueError):
    """Raised when the dashboard is refreshed from an empty sales history."""


def live_feed(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Return the current alert feed directly from the alert store; no refresh is needed."""
    return _build_alert_feed(read_alerts_at(spark, alerts_path))


def _build_alert_feed(alerts: DataFrame) -> DataFrame:
    return panels.build_alert_feed(alerts).select("doc_id", *panels.FEED_COLUMNS)


def _partition_trend_points(
    points: DataFrame, history_rows: int, largest_series: int
) -> DataFrame:
    """Repartition by salted series key and flag each trend line's latest points per partition.

    The number of salts is chosen so that each split of the largest series fits in one file.
    """
    num_salts = math.ceil(largest_series / POINTS_PER_FILE)
    files_per_bucket = max(
        num_salts, math.ceil(history_rows / (STORE_BUCKETS * POINTS_PER_FILE))
    )
    file_index = F.pmod(
        F.hash(*SERIES_KEY) + F.pmod(F.xxhash64("id"), F.lit(num_salts)),
        F.lit(files_per_bucket),
    )
    # Assign explicit partition ids, since hash partitioning would give some tasks several files.
    partition_id = (F.col(STORE_BUCKET) * files_per_bucket + file_index).cast("int")
    bucketed = with_store_bucket(points).withColumn("file", partition_id)
    repartitioned = bucketed.repartitionById(STORE_BUCKETS * files_per_bucket, "file")
    line_window = Window.partitionBy(STORE_BUCKET, "file", *SERIES_KEY, "kind")
    recency_rank = F.row_number().over(
        line_window.orderBy(*map(F.desc, panels.POINT_ORDER))
    )
    return repartitioned.withColumn(_IS_RECENT, recency_rank <= panels.PANEL_ROWS).drop(
        "file"
    )


class Dashboard:
    """A directory of panel tables that lets a front end read only the data it displays.

    The panels are ``kpis``, ``selectors``, ``trend``, ``latest_rows``, ``latest_forecasts``,
    ``alert_feed`` and ``series_overview``. If ``alerts_path`` is set, the feed comes from
    :func:`live_feed` instead of the last refresh.
    """

    def __init__(self, spark: SparkSession, path: str, alerts_path: str | None = None):
        self.spark = spark
        self.path = path
        self.alerts_path = alerts_path

    def refresh(
        self, history: DataFrame, forecasts: DataFrame, alerts: DataFrame
    ) -> dict[str, int]:
        """Rebuild all panels from history, typed forecasts and typed alerts; return row counts.

        The history is scanned twice, to aggregate and to sort. All panels are published in one
        atomic commit. Empty forecasts or alerts produce empty panels. An empty history raises
        :class:`EmptyHistoryError` and nothing is replaced.
        """
        size_aggs = {
            "history_rows": F.sum("row_count"),
            "largest_series": F.max("row_count"),
        }
        totals, metrics = materialize_observed(
            kpis.compute_series_totals(history), "series-totals", **size_aggs
        )
        if not metrics.pop("rows"):
            raise EmptyHistoryError(
                "the sales history is empty; load it before the dashboard"
            )
        points = _partition_trend_points(
            panels.build_trend_lines(history, forecasts), **metrics
        )
        small_panels = {
            "kpis": kpis.compute_overall_kpis(totals),
            "selectors": kpis.get_selector_choices(totals),
            "latest_forecasts": panels.latest_forecasts(forecasts),
            "alert_feed": _build_alert_feed(alerts),
            "series_overview": panels.series_overview(totals, forecasts, alerts),
        }
        series_writes, *small_writes = run_concurrently(
            self.spark,
            partial(self._stage_series_panels, points),
            *[
                partial(self._table(name).stage, df)
                for name, df in small_panels.items()
            ],
        )
        return dict(
            zip(
                [*_SERIES_PANEL_SORT_KEYS, *small_panels],
                publish_atomically(*series_writes, *small_writes),
            )
        )

    def _stage_series_panels(
        self, points: DataFrame
    ) -> tuple[WriteResult, WriteResult]:
        trend_write = self._table("trend").stage(points)
        recent_points = trend_write.read().where(
            F.col(_IS_RECENT) & (F.col("kind") == panels.HISTORY_LINE)
        )
        recent_sales = recent_points.selectExpr(
            "id",
            "point_date AS sale_date",
            *SERIES_KEY,
            "units AS sales",
            "onpromotion",
            STORE_BUCKET,
        )
        return trend_write, self._table("latest_rows").stage(
            panels.get_latest_history(recent_sales)
        )

    def panel(self, name: str) -> DataFrame:
        """Return all rows of a panel."""
        if name == "alert_feed" and self.alerts_path:
            return live_feed(self.spark, self.alerts_path)
        return filter_by_store(self._table(name).read()).drop(_IS_RECENT)

    def series_panel(self, name: str, store: int, family: str) -> DataFrame:
        """Return one series' rows from ``trend`` or ``latest_rows``, sorted by date."""
        df = panels.filter_series(
            filter_by_store(self._table(name).read(), store), store, family
        )
        return df.drop(_IS_RECENT).orderBy(*_SERIES_PANEL_SORT_KEYS[name])

    def _table(self, name: str) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", layout=_LAYOUTS.get(name, Layout())
        )
