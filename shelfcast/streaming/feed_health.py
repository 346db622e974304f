"""Data quality monitoring for the POS feed: count valid lines and classify invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import truncate_to_utc_hour
from shelfcast.session import cached
from shelfcast.sources.till_lines import STATUS_OK, parse_till_lines
from shelfcast.storage.tables import Table
from shelfcast.streaming.runner import StreamOptions, start_foreach_batch


def _count_lines(lines: DataFrame) -> DataFrame:
    hour = truncate_to_utc_hour("received_at").alias("received_hour")
    return lines.groupBy(hour, "status").agg(F.count("*").alias("line_count"))


class FeedHealth:
    """Tracks hourly line counts by status and writes invalid lines to a ``quarantine`` table.

    Each micro-batch appends its own counts, which are summed on read, so the job is stateless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.quarantine = Table(spark, f"{path}/quarantine")
        self._batch_counts = Table(spark, f"{path}/counts")

    def start(self, lines: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start monitoring a stream with ``received_at`` and ``line`` columns."""
        parsed = parse_till_lines(lines).select(*lines.columns, "status")
        # Only invalid lines are stored, so avoid caching the text of valid lines between writes.
        parsed = parsed.withColumn(
            "line", F.when(F.col("status") != STATUS_OK, F.col("line"))
        )
        self.quarantine.create_if_missing(parsed.schema)
        self._batch_counts.create_if_missing(_count_lines(parsed).schema)
        return start_foreach_batch(parsed, self._record, options)

    def hourly_counts(self) -> DataFrame:
        """Return the line counts so far, grouped by UTC arrival hour and status."""
        by_hour = self._batch_counts.read().groupBy("received_hour", "status")
        return by_hour.agg(F.sum("line_count").alias("line_count"))

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(
                batch_df.where(F.col("status") != STATUS_OK), batch_id
            )
            self._batch_counts.append(_count_lines(batch_df), batch_id)
