"""Streaming daily sales totals per product and store, from point-of-sale (POS) events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import to_utc_date
from shelfcast.functions.numbers import relative_change
from shelfcast.functions.rules import DemandRules
from shelfcast.operators.averages import recent_mean
from shelfcast.operators.daily import product_daily_totals
from shelfcast.operators.partitioning import deduplicate_within_batches
from shelfcast.operators.surges import purchased_units
from shelfcast.schemas import PRODUCT_STORE_KEY
from shelfcast.storage.tables import Table
from shelfcast.streaming.runner import (
    StreamOptions,
    apply_watermark,
    start_upserts,
    state_layout,
)

_SALE_COLUMNS = ["event_time", *PRODUCT_STORE_KEY, "sales"]
_PRODUCT_DAY_KEY = ("sale_date", *PRODUCT_STORE_KEY)


def _aggregate_by_product_day(
    events: DataFrame, as_windows: bool = True, **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` by UTC day, product and store.

    Grouping by window lets a watermark evict old days. Grouping by date reduces shuffle and state.
    """
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    if not as_windows:
        return events.groupBy(
            to_utc_date("event_time").alias("sale_date"), *PRODUCT_STORE_KEY
        ).agg(*agg_exprs)
    totals = events.groupBy(F.window("event_time", "1 day"), *PRODUCT_STORE_KEY).agg(
        *agg_exprs
    )
    return totals.select(
        to_utc_date("window.start").alias("sale_date"), *PRODUCT_STORE_KEY, *metrics
    )


def start_daily_totals(
    events: DataFrame,
    table_path: str,
    options: StreamOptions,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain a table of unit totals and event counts per UTC day, product and store.

    Redelivered events are deduplicated regardless of delay and across restarts. POS terminals
    reuse ids, so the deduplication key is the id plus the event's content. With ``lateness``,
    events older than the watermark are evicted from state, and any that still arrive are dropped.
    """
    spark = events.sparkSession
    as_windows = state_layout(
        spark, options, "days-as-windows", bool(lateness), unrecorded=True
    )
    batch_deduped = deduplicate_within_batches(
        events.select("event_id", *_SALE_COLUMNS)
    )
    deduped = (
        apply_watermark(batch_deduped, lateness)
        .dropna(subset=_SALE_COLUMNS)
        .dropDuplicates()
    )
    # Deduplicating and aggregating in one shuffle would send a hot product's whole day to one task.
    totals = _aggregate_by_product_day(
        deduped, as_windows, sales=F.sum("sales"), event_count=F.count("*")
    )
    return start_upserts(
        totals, Table(spark, table_path, key=_PRODUCT_DAY_KEY), options
    )


class DailySpikeDetector:
    """Apply the batch spike rule to a stream: ``alerts`` holds the days that spike above baseline.

    A baseline is the mean of a product's last seven daily totals in a store. Baselines are
    persisted on the first run, so that a restarted job compares against the same values.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: DemandRules = DemandRules()
    ):
        self.baselines = Table(spark, f"{path}/baselines")
        self.alerts = Table(spark, f"{path}/alerts", key=_PRODUCT_DAY_KEY)
        self.rules = rules

    def start(
        self,
        events: DataFrame,
        product_sales: DataFrame,
        options: StreamOptions,
        lateness: str | None = None,
    ) -> StreamingQuery:
        """Start the query on POS events; the first run computes baselines from ``product_sales``."""
        if not self.baselines.exists():
            daily_totals = product_daily_totals(product_sales)
            self.baselines.replace(
                recent_mean(daily_totals, PRODUCT_STORE_KEY, ["sale_date"], "baseline")
            )
        valid_events = apply_watermark(events, lateness).dropna(subset=_SALE_COLUMNS)
        total = F.col("total_sales")
        baseline = F.col("baseline")
        # Aggregate first so the join gets one row per product and day, not one per sale. Only
        # a day whose purchases alone are a spike can have an alert to raise or to withdraw.
        candidates = (
            _aggregate_by_product_day(
                valid_events, total_sales=F.sum("sales"), purchases=purchased_units()
            )
            .join(self.baselines.read(), list(PRODUCT_STORE_KEY))
            .where(self.rules.is_spike(F.col("purchases"), baseline))
            .withColumn("relative_change", relative_change(total, baseline))
            .drop("purchases")
        )
        withdraw = ~self.rules.is_spike(total, baseline)
        return start_upserts(candidates, self.alerts, options, withdraw)
