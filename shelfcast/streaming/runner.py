"""Helpers for starting, monitoring and awaiting streaming queries."""

import json
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.scratch import passing_scratch
from shelfcast.session import default_settings, is_local_mode
from shelfcast.sources.streams import Replay
from shelfcast.storage import files
from shelfcast.storage.tables import Table

log = logging.getLogger(__name__)

Choice = TypeVar("Choice")

# State grows with the size of the retail chain, so default to off-heap RocksDB with changelog
# checkpointing instead of full snapshots. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

PROGRESS_POLL_SECONDS = 15
NO_DELAY_INTERVAL = "0 seconds"

_LATE_COUNT_SALTS = 32


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``checkpoint`` is a shared directory; a query restarted with the same one resumes where it
    stopped. ``every`` is a trigger interval such as ``"10 seconds"``. If it is set the query runs
    until stopped; otherwise it processes the available data and terminates. ``debug_rows`` prints
    that many changed rows per batch, untruncated.
    """

    checkpoint: str
    every: str | None = None
    debug_rows: int = 0


def state_layout(
    spark: SparkSession,
    options: StreamOptions,
    name: str,
    preferred: Choice,
    unrecorded: Choice,
) -> Choice:
    """Resolve a setting that affects the state schema and so must not change across restarts.

    A new checkpoint persists ``preferred``. An existing checkpoint with no persisted value falls
    back to ``unrecorded``.
    """
    setting_path = f"{options.checkpoint}/{name}.json"
    if not files.exists(spark, setting_path):
        if files.exists(spark, f"{options.checkpoint}/offsets"):
            return unrecorded
        files.create_text(spark, setting_path, json.dumps(preferred))
    return json.loads(files.read_text(spark, setting_path))


def apply_watermark(events: DataFrame, lateness: str | None) -> DataFrame:
    """Count null event times as ``skipped_rows`` and set a watermark delay of ``lateness``.

    Without ``lateness`` there is no watermark, so every event counts and state is unbounded.
    """
    events = events.observe(
        "events", F.count_if(F.isnull("event_time")).alias("skipped_rows")
    )
    return events.withWatermark("event_time", lateness) if lateness else events


def observe_input_rows(events: DataFrame) -> DataFrame:
    """Report the event count as ``input_rows``. Spark's own metric counts a source once per branch."""
    return events.observe("input", F.count("*").alias("input_rows"))


def with_late_count(
    df: DataFrame, events: DataFrame, lateness: str, window: Column
) -> DataFrame:
    """Add a branch to ``df`` that counts the ``events`` arriving after their ``window`` closed.

    An aggregation computes partial sums before it checks the watermark, so it can't count them.
    Deduplication checks every event. The branch stores a few keys per open window and emits no rows.
    """
    salt = F.pmod(F.hash(*events.columns), F.lit(_LATE_COUNT_SALTS)).alias("salt")
    keys = (
        events.withWatermark("event_time", lateness)
        .select(window, salt)
        .dropDuplicates()
    )
    return df.unionByName(keys.where("salt < 0").select(), allowMissingColumns=True)


def _start_query(
    df: DataFrame, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    spark = df.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Every batch commits one state store per partition; Spark's 200 is too many for a few cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.trigger(**trigger).start(checkpointLocation=options.checkpoint)


def start_foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], object], options: StreamOptions
) -> StreamingQuery:
    """Pass each micro-batch's new or changed rows to ``handler``, which must be idempotent.

    Any scratch data it writes is cleaned up after the batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with passing_scratch(batch.sparkSession):
            handler(batch, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(df, writer, options)


def start_upserts(
    df: DataFrame, table: Table, options: StreamOptions, withdraw: Column | None = None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each batch's changed rows."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        written = table.upsert(batch, withdraw)
        if options.debug_rows:
            written.read().show(options.debug_rows, truncate=False)
        if not written.row_count:
            table.folder.discard(written.part)

    table.create_if_missing(df.schema)
    return start_foreach_batch(df, upsert_batch, options)


def start_appends(df: DataFrame, path: str, options: StreamOptions) -> StreamingQuery:
    """Append finalised rows to a Parquet directory using Spark's exactly-once file sink."""
    files.make_folder(df.sparkSession, path)
    return _start_query(
        df, df.writeStream.format("parquet").option("path", path), options
    )


class _ProgressTracker:
    """Accumulate per-batch metrics. Spark retains only recent progress updates, so poll often."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self.totals = Counter()
        self._last_batch_id = -1

    def catch_up(self) -> None:
        for progress in self.query.recentProgress:
            if (
                progress.batchId <= self._last_batch_id
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._last_batch_id = progress.batchId
            metrics = {"batches": 1, "input_rows": progress.numInputRows}
            for state in progress.stateOperators:
                name = (
                    "dropped_as_late"
                    if state.operatorName == "dedupe"
                    else "late_partial_sums"
                )
                metrics[name] = state.numRowsDroppedByWatermark
            for observed in progress.observedMetrics.values():
                metrics |= observed.asDict()
            log.info("batch %d: %s", progress.batchId, metrics)
            self.totals.update(metrics)


def await_completion(query: StreamingQuery) -> Counter:
    """Wait for a query to terminate and return its accumulated metrics, propagating any failure.

    The metrics are ``batches``, ``input_rows`` and any observed metrics. ``late_partial_sums``
    counts partial aggregates, not events, dropped by the watermark. Queries that check each
    event against the watermark report late events as ``dropped_as_late``.
    """
    tracker = _ProgressTracker(query)
    while not query.awaitTermination(PROGRESS_POLL_SECONDS):
        tracker.catch_up()
    tracker.catch_up()
    return tracker.totals


def run_replay(query: StreamingQuery, replay: Replay) -> Counter:
    """Replay all slices, then stop the query and return its accumulated metrics.

    The query must have been started with ``every=NO_DELAY_INTERVAL``.
    """
    tracker = _ProgressTracker(query)
    try:
        for _ in replay.release_slices():
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError("the job ended before the replay did")
            tracker.catch_up()
    finally:
        query.stop()
    return tracker.totals
