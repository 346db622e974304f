"""Sliding-window aggregation and surge detection for point-of-sale events.

:func:`compute_window_totals` and :func:`find_surge_candidates` accept both streaming and batch
DataFrames, which keeps the live monitor and backfills consistent. Totals are grouped by window as
well as by product and store, which distributes even a heavily skewed product across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.rules import CRITICAL, REALTIME_SPIKE, SurgeRule, surge_message
from shelfcast.schemas import PRODUCT_STORE_KEY

WINDOW_KEY = ("window_start", *PRODUCT_STORE_KEY)

# Delay thresholds in seconds. The lateness audit counts the events that exceed each one.
DELAY_THRESHOLDS = {"over_30s": 30, "over_2m": 120, "over_10m": 600, "over_1h": 3600}

_MICROS_PER_SECOND = 1_000_000


def purchased_units(where: Column | None = None) -> Column:
    """Sum gross sales (before returns), an upper bound on the running total of net sales."""
    units = F.greatest("sales", F.lit(0))
    return F.sum(units if where is None else F.when(where, units))


def _aggregate_by_window(
    events: DataFrame, rule: SurgeRule, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per window, product and store, excluding events with no event time."""
    return (
        events.groupBy(rule.window(), *PRODUCT_STORE_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *PRODUCT_STORE_KEY,
            *aggregates,
        )
    )


def compute_window_totals(
    events: DataFrame, rule: SurgeRule = SurgeRule()
) -> DataFrame:
    """Compute the event count and total sales per window, product and store."""
    return _aggregate_by_window(
        events, rule, event_count=F.count("*"), total_sales=F.sum("sales")
    )


def _sum_sales_and_purchases(
    events: DataFrame, rule: SurgeRule, windows_per_row: int
) -> DataFrame:
    """Sum net and gross sales in wide rows of consecutive windows, then unpivot by window."""
    offset_seconds = F.unix_seconds("event_time") - F.unix_seconds("window.start")
    aggregates, stack_args = {}, []
    for i in range(windows_per_row):
        start = i * rule.slide_seconds
        end = start + rule.window_seconds
        in_window = (offset_seconds >= start) & (offset_seconds < end)
        aggregates[f"sales_{i}"] = F.sum(F.when(in_window, F.col("sales")))
        aggregates[f"purchases_{i}"] = purchased_units(where=in_window)
        window_end = F.timestamp_seconds(F.unix_seconds("window_start") + end)
        stack_args += [window_end, f"sales_{i}", f"purchases_{i}"]
    unpivoted = F.stack(F.lit(windows_per_row), *stack_args).alias(
        "window_end", "total_sales", "purchases"
    )
    return _aggregate_by_window(
        events, rule.spanning(windows_per_row), **aggregates
    ).select(*PRODUCT_STORE_KEY, unpivoted)


def find_surge_candidates(
    events: DataFrame, rule: SurgeRule = SurgeRule(), windows_per_row: int = 1
) -> DataFrame:
    """Return an alert for every window whose gross sales (before returns) exceed the threshold.

    Candidates whose ``total_sales`` also exceeds it are surges. The rest may have been surges before
    their returns arrived. Gross sales never decrease, so no other window can have alerted, and a
    sink can retract alerts without looking up what it has already emitted.

    An isolated sale is shuffled once per aggregate row it contributes to, so a higher
    ``windows_per_row`` makes overlapping windows cheaper. Windows that share a row are finalized
    together, when the watermark passes the last of them.
    """
    totals_df = _sum_sales_and_purchases(events, rule, windows_per_row)
    return totals_df.where(rule.is_surge("purchases")).select(
        *PRODUCT_STORE_KEY,
        F.col("window_end").alias("alert_date"),
        "total_sales",
        F.lit(REALTIME_SPIKE).alias("alert_type"),
        surge_message("total_sales").alias("message"),
        F.lit(CRITICAL).alias("severity"),
    )


def find_surge_episodes(events: DataFrame, rule: SurgeRule = SurgeRule()) -> DataFrame:
    """Merge overlapping or adjacent surge windows into episodes, with the units sold in each."""
    if rule.window_seconds % rule.slide_seconds:
        raise ValueError("episodes need a window that is a whole number of slides")
    offset_seconds = F.unix_seconds("event_time") - F.unix_seconds("window.start")
    # Sum the sales from each slide offset to the end of the window.
    suffix_sums = [
        F.sum(F.when(offset_seconds >= slide_offset, F.col("sales")))
        for slide_offset in range(0, rule.window_seconds, rule.slide_seconds)
    ]
    surges_df = (
        events.select("*", rule.window())
        .groupBy(
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            *PRODUCT_STORE_KEY,
        )
        .agg(suffix_sums[0].alias("total"), F.array(*suffix_sums).alias("tails"))
        .where(rule.is_surge("total"))
    )
    # Each product-store pair has at most one row per slide here, regardless of its event count.
    time_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy("start")
    overlap_seconds = F.unix_seconds(F.lag("end").over(time_window)) - F.unix_seconds(
        "start"
    )
    # Skip the slides shared with the previous window to avoid double counting.
    shared_slides = (F.greatest(overlap_seconds, F.lit(0)) / rule.slide_seconds).cast(
        "int"
    )
    return (
        surges_df.withColumns(
            {
                "opens": F.when(overlap_seconds >= 0, 0).otherwise(1),
                "new_units": F.col("tails")[shared_slides],
            }
        )
        .withColumn("episode", F.sum("opens").over(time_window))
        .groupBy(*PRODUCT_STORE_KEY, "episode")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.count("*").alias("window_count"),
            F.max("total").alias("peak_total"),
            F.sum("new_units").alias("units"),
        )
        .drop("episode")
    )


def lateness_by_store(events: DataFrame) -> DataFrame:
    """Summarize event arrival delays per store, to help choose a monitor's watermark delay."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return events.groupBy("store_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_time").isNull()).alias("untimed"),
        F.count_if(delay_micros < 0).alias("clock_ahead"),
        *[
            F.count_if(delay_micros > seconds * _MICROS_PER_SECOND).alias(name)
            for name, seconds in DELAY_THRESHOLDS.items()
        ],
        (F.max(delay_micros) / _MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
