"""Streaming sources: Parquet tables, raw line feeds and archive replays."""

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.scratch import scratch_folder
from shelfcast.sources.tables import repartition_if_few_lines, table_path
from shelfcast.storage import files

LINE_FORMATS = ("text", "parquet", "kafka", "socket")

# Approximate per-core limits on micro-batch size when processing a backlog.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
BATCH_ROWS_PER_CORE = 4_000_000


def _file_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    if not files.is_file(spark, path):
        return path
    return re.sub(r"[^/]+\Z", r"{\g<0>}", path)


def stream_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the schema of table ``name``."""
    df = (
        _file_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(_to_stream_path(spark, path))
    )
    # A directory can grow, so the size check is only reliable for a single file.
    return (
        repartition_if_few_lines(df, path, name) if files.is_file(spark, path) else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the standard table ``name`` from ``data_dir``."""
    return stream_parquet_table(spark, table_path(data_dir, name), name)


def stream_lines(
    spark: SparkSession, source: str, source_format: str = "text"
) -> DataFrame:
    """Return a stream of raw point-of-sale (POS) lines in a ``line`` column.

    ``source`` is a path for ``text`` and ``parquet``, ``host:port/topic`` for ``kafka`` (which
    requires Spark's Kafka connector) and ``host:port`` for ``socket``. The socket source can't be
    replayed after a failure, so use it for testing only.
    """
    if source_format == "parquet":
        return stream_parquet_table(spark, source, "pos_lines")
    if source_format == "text":
        raw_df = _file_reader(spark).text(_to_stream_path(spark, source))
    elif source_format == "kafka":
        servers, _, topic = source.rpartition("/")
        options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": BATCH_ROWS_PER_CORE
            * spark.sparkContext.defaultParallelism,
        }
        raw_df = spark.readStream.load(format="kafka", **options)
    elif source_format == "socket":
        host, _, port = source.rpartition(":")
        raw_df = spark.readStream.load(format="socket", host=host, port=port)
    else:
        raise ValueError(
            f"unknown source format {source_format!r}; choose from {LINE_FORMATS}"
        )
    return raw_df.select(F.col("value").cast("string").alias("line"))


class Replay:
    """Replays an archived table as an ordered stream, one slice at a time.

    Jobs that use a watermark need this, since Spark would otherwise read the archive's files in
    arbitrary order. Slices are released to ``stream`` by renaming their directories, so the scratch
    file system must support atomic renames.
    """

    def __init__(self, archive: DataFrame, order: Sequence[str], min_slices: int = 3):
        self._spark = archive.sparkSession
        replay_dir = scratch_folder(self._spark, "replay")
        self._waiting = f"{replay_dir}/waiting"
        self._released = f"{replay_dir}/released"

        cores = self._spark.sparkContext.defaultParallelism
        num_slices = max(
            min_slices, math.ceil(archive.count() / (cores * BATCH_ROWS_PER_CORE))
        )
        # A unique tiebreaker lets rows with equal sort keys spread across tasks, avoiding skew.
        indexed = archive.withColumn("_serial", F.monotonically_increasing_id())
        ranged = indexed.repartitionByRange(num_slices * cores, *order, "_serial").drop(
            "_serial"
        )
        slice_name = F.format_string("%08d", F.floor(F.spark_partition_id() / cores))
        ranged.withColumn("slice", slice_name).write.partitionBy("slice").parquet(
            self._waiting
        )

        files.make_folder(self._spark, self._released)
        reader = self._spark.readStream.schema(archive.schema)
        self.stream = reader.parquet(self._released, recursiveFileLookup=True)

    def release_slices(self) -> Iterator[str]:
        """Release each slice and yield its name. Let the query catch up between iterations."""
        for name in files.matching_names(self._spark, f"{self._waiting}/slice=*"):
            files.move(
                self._spark, f"{self._waiting}/{name}", f"{self._released}/{name}"
            )
            yield name
