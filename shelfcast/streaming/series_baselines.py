"""Maintain each series' latest moving average from a stream of nightly batches and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numbers import array_mean, is_finite
from shelfcast.operators.averages import DAYS_PER_WEEK
from shelfcast.operators.keyed import get_latest_rows_per_key, newest
from shelfcast.operators.partitioning import repartition_by_key
from shelfcast.operators.revisions import (
    PRECEDENCE,
    latest_update_revisions,
    latest_history_revisions_by_series,
)
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.session import cached
from shelfcast.storage.tables import Table
from shelfcast.streaming.runner import StreamOptions, start_foreach_batch

_DAY_COLUMNS = ("sale_date", "sales", *PRECEDENCE)


def _summarise_recent_days(daily_sales: DataFrame) -> DataFrame:
    """Collect each series' last seven days into ``recent_days`` and compute summary statistics."""
    finite_sales = F.filter(F.col("recent_days.sales"), is_finite)
    return (
        get_latest_rows_per_key(daily_sales, SERIES_KEY, ["sale_date"], DAYS_PER_WEEK)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("sale_date").alias("last_date"),
            F.sort_array(F.collect_list(F.struct(*_DAY_COLUMNS))).alias("recent_days"),
        )
        .withColumns(
            {"values_used": F.size(finite_sales), "latest_ma": array_mean(finite_sales)}
        )
    )


class LiveBaselines:
    """A table with one row per series, holding its moving average and the seven underlying days.

    Days are inserted and updated but never deleted, so a day that leaves the window can't re-enter
    it. A batch therefore needs only the rows of the series it affects, never the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, key=SERIES_KEY)

    def start(
        self, updates: DataFrame, history: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Start the query on ``updates``; the first run initialises the table from ``history``."""
        if not self._table.exists():
            self._table.replace(
                _summarise_recent_days(latest_history_revisions_by_series(history))
            )
        return start_foreach_batch(updates, self._apply, options)

    def read(self) -> DataFrame:
        """Return each series' last date and the mean of the finite sales in its last seven days."""
        return self._table.read().drop("recent_days")

    def _apply(self, updates: DataFrame, _batch_id: int) -> None:
        # A large batch is probed before deduplication; cache it so the stream counts its rows once.
        with (
            cached(updates),
            cached(
                latest_update_revisions(updates).select(*SERIES_KEY, *_DAY_COLUMNS)
            ) as incoming_days,
        ):
            affected_series = self._table.read().join(
                incoming_days, list(SERIES_KEY), "semi"
            )
            existing_days = affected_series.select(*SERIES_KEY, F.inline("recent_days"))
            # Each side has at most one row per series and day, so no series is too large for a task.
            revisions = repartition_by_key(
                existing_days.unionByName(incoming_days), SERIES_KEY
            )
            self._table.upsert(
                _summarise_recent_days(newest(revisions, SERIES_DAY_KEY, PRECEDENCE))
            )
