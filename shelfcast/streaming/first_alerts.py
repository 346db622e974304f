"""Track when each surge first became detectable and whether returns later cancelled it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.functions.dates import to_utc_date
from shelfcast.functions.rules import SurgeRule
from shelfcast.operators.keyed import join_null_safe
from shelfcast.operators.lookup import prefilter_by_keys
from shelfcast.operators.ordered import running_total
from shelfcast.operators.partitioning import repartition_unless_skewed
from shelfcast.operators.surges import purchased_units
from shelfcast.schemas import PRODUCT_STORE_KEY
from shelfcast.scratch import materialize, materialize_observed
from shelfcast.storage.layout import Layout
from shelfcast.storage.tables import Table
from shelfcast.streaming.runner import (
    StreamOptions,
    observe_input_rows,
    start_foreach_batch,
)

_GROUP_KEY = ("window_end", *PRODUCT_STORE_KEY)
_SCHEMA = (
    "window_end timestamp, product_id string, store_id string, first_alert_at timestamp, "
    "total_at_alert bigint, final_total bigint, withdrawn boolean"
)


def _sum_units_by_timestamp(sales: DataFrame, *extra_group_cols: str) -> DataFrame:
    # Few sales share a timestamp, so map-side aggregation would hold a whole split in memory.
    timestamp_key = (*_GROUP_KEY, "received_at")
    grouped = repartition_unless_skewed(sales, timestamp_key).groupBy(
        *timestamp_key, *extra_group_cols
    )
    return grouped.agg(F.sum("sales").alias("sales"))


class FirstAlerts:
    """Maintain ``alerts``, the windows whose running total has ever exceeded the threshold.

    The running total is ordered by ``received_at``, not by micro-batch, and a batch can contain
    timestamps at or before those already processed. The job therefore keeps a ledger of units per
    window and timestamp. Each window's purchases are kept as streaming state, and a batch
    recomputes only the windows that it updated and whose purchases exceed the threshold.
    """

    def __init__(self, spark: SparkSession, path: str, rule: SurgeRule = SurgeRule()):
        self.alerts = Table(spark, f"{path}/alerts", key=_GROUP_KEY)
        self.rule = rule
        self._ledger = Table(
            spark, f"{path}/ledger", layout=Layout(["day"], order=["second"])
        )

    def start(self, events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the query on a stream of point-of-sale (POS) events."""
        self.alerts.create_if_missing(StructType.fromDDL(_SCHEMA))
        purchases = self._in_windows(events).groupBy("window", *PRODUCT_STORE_KEY)
        purchases = purchases.agg(purchased_units().alias("purchases"))
        # Each batch contains its sales, plus a row for each updated window that may have alerted.
        combined = self._in_windows(observe_input_rows(events)).unionByName(
            purchases.where(self.rule.is_surge("purchases")), allowMissingColumns=True
        )
        with_window_end = combined.withColumn("window_end", F.col("window.end")).drop(
            "window"
        )
        return start_foreach_batch(with_window_end, self._record, options)

    def _in_windows(self, events: DataFrame) -> DataFrame:
        sales = events.dropna(subset="sales")
        return sales.select(
            self.rule.window(), *PRODUCT_STORE_KEY, "received_at", "sales"
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        # Numeric time columns let Parquet statistics skip irrelevant ledger files.
        time_cols = {
            "day": F.unix_date(to_utc_date("window_end")),
            "second": F.unix_seconds("window_end"),
        }
        is_candidate = F.isnotnull("purchases")
        batch, bounds = materialize_observed(
            batch.withColumns(time_cols),
            "batch",
            days=F.collect_set(F.when(is_candidate, F.col("day"))),
            first=F.min(F.when(is_candidate, F.col("second"))),
            last=F.max(F.when(is_candidate, F.col("second"))),
        )
        self._ledger.append(
            _sum_units_by_timestamp(batch.where(~is_candidate), *time_cols), batch_id
        )
        if bounds["days"]:
            in_range = F.col("second").between(bounds["first"], bounds["last"])
            ledger = self._ledger.read().where(
                F.col("day").isin(bounds["days"]) & in_range
            )
            increments = materialize(
                self._steps_of(batch.where(is_candidate), ledger), "steps"
            )
            # A return that was received early but is processed late can undo a threshold crossing.
            self.alerts.upsert(
                self._first_crossings(increments), withdraw=F.isnull("first_alert_at")
            )

    def _steps_of(self, windows: DataFrame, ledger: DataFrame) -> DataFrame:
        """Sum units per timestamp for ``windows`` without shuffling the rest of the ledger."""
        increments = _sum_units_by_timestamp(
            prefilter_by_keys(ledger, windows, _GROUP_KEY)
        )
        return join_null_safe(
            increments, windows.select(*_GROUP_KEY), _GROUP_KEY, "semi"
        )

    def _first_crossings(self, increments: DataFrame) -> DataFrame:
        alert_time = F.when(self.rule.is_surge("so_far"), F.col("received_at"))
        return (
            running_total(increments, _GROUP_KEY, ["received_at"], "sales", "so_far")
            .groupBy(*_GROUP_KEY)
            .agg(
                F.min(alert_time).alias("first_alert_at"),
                F.min_by("so_far", alert_time).alias("total_at_alert"),
                F.sum("sales").alias("final_total"),
            )
            .withColumn("withdrawn", ~self.rule.is_surge("final_total"))
        )
