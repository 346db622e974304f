"""Large tables keyed by series and day, where a merge rewrites only the affected partitions."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.keyed import newest
from shelfcast.operators.partitioning import TASK, repartition_by_range, estimated_bytes
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.scratch import materialize_observed, observe_metrics
from shelfcast.session import empty_frame
from shelfcast.storage import files
from shelfcast.storage.versions import VersionedFolder

PARTITION = "day_partition"

_FILE_ORDER = (PARTITION, *SERIES_DAY_KEY)


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table into periods of ``days`` days, each split into ``buckets`` store buckets.

    Use ``days=1`` if a single day of data fills many files. A prime number of buckets works well
    with any store numbering scheme.
    """

    days: int = 28
    buckets: int = 5

    def period(self, date_col: Column | str) -> Column:
        """Return the index of the period that contains the date."""
        return F.floor(F.unix_date(date_col) / self.days)

    def partition(self, period: Column) -> Column:
        """Return the partition ID for ``period`` and the row's store."""
        return period * self.buckets + F.pmod("store_nbr", F.lit(self.buckets))


class DayTable:
    """A published table with one row per series and day, read from a snapshot taken when opened.

    The commit maps each partition to one subdirectory, so reads never need a join. Files within a
    partition are evenly sized and sorted by series. ``grain`` is fixed when the table is created.
    If two writers open the same version, the second commit fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, grain: PartitionSpec = PartitionSpec()
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._commit = self.folder.latest()
        self.grain = PartitionSpec(**self._commit["grain"]) if self._commit else grain

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return self._commit is not None

    def _homes(self) -> dict[int, str]:
        """Return a mapping from partition ID to the subdirectory that contains it."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        return dict(self._commit["partitions"])

    def periods(self) -> list[int]:
        """Return the non-empty periods in ascending order."""
        return sorted({pid // self.grain.buckets for pid in self._homes()})

    def read(self, store: int | None = None, since: dt.date | None = None) -> DataFrame:
        """Read the table, with optional store and start date filters that prune partitions."""
        partition_ids, predicate, buckets = (
            list(self._homes()),
            F.lit(True),
            self.grain.buckets,
        )
        if store is not None:
            partition_ids = [
                pid for pid in partition_ids if pid % buckets == store % buckets
            ]
            predicate &= F.col("store_nbr") == store
        if since is not None:
            first_period = (since - dt.date(1970, 1, 1)).days // self.grain.days
            partition_ids = [
                pid for pid in partition_ids if pid // buckets >= first_period
            ]
            predicate &= F.col("sale_date") >= since
        return self.read_partitions(partition_ids).where(predicate)

    def read_partitions(self, partition_ids: Iterable[int]) -> DataFrame:
        """Read the given partitions, skipping any that don't exist."""
        paths = self._locations(partition_ids).values()
        schema = StructType.fromJson(self._commit["schema"])
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition ID column."""
        return df.withColumn(
            PARTITION, self.grain.partition(self.grain.period("sale_date"))
        )

    def count_by_partition(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(self.with_partition(df).groupBy(PARTITION).count().collect())

    def replace(self, df: DataFrame, sizes: Mapping[int, float] | None = None) -> int:
        """Overwrite the table with ``df`` and return the row count.

        Passing approximate relative partition ``sizes`` avoids computing ``df`` twice.
        """
        output_df = _repartition_for_write(self.with_partition(df), sizes)
        output_df, metrics = observe_metrics(
            output_df, partitions=F.collect_set(PARTITION)
        )
        part = self._write(output_df)
        self._publish(
            dict.fromkeys(metrics.get["partitions"], part), df.schema.jsonValue()
        )
        return metrics.get["rows"]

    def merge(
        self,
        df: DataFrame,
        precedence: Sequence[str] = (),
        materialized: bool = False,
        **aggregations: Column,
    ) -> int:
        """Upsert ``df``, which must be unique by series and day, and return its row count.

        An incoming row replaces the existing row unless that ranks higher by ``precedence``.
        ``aggregations`` are computed over both rows. Only affected partitions are read, and only
        changed partitions get a new version, so the merge is idempotent.

        If ``df`` is already ``materialized``, it is counted instead of copied. The counts and
        existing file sizes determine the new file layout, which avoids reading partitions twice.
        """
        if not self.exists():
            return self.replace(df)
        columns, row = df.columns, F.struct(*df.columns)
        incoming_df, sizes = self.with_partition(df), None
        if materialized:
            counts = self.count_by_partition(df)
            incoming_stats = {
                "rows": sum(counts.values()),
                "partitions": sorted(counts),
            }
            sizes = self._bytes_to_merge(counts, estimated_bytes(df))
        else:
            incoming_df, incoming_stats = materialize_observed(
                incoming_df, "merge", partitions=F.collect_set(PARTITION)
            )
        if not incoming_stats["rows"]:
            return 0
        existing_df = self.with_partition(
            self.read_partitions(incoming_stats["partitions"])
        )
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        # A single shuffle co-locates rows with the same key and determines the file layout.
        merged_df = newest(
            _repartition_for_write(combined_df, sizes),
            [*_FILE_ORDER, TASK] if sizes else _FILE_ORDER,
            [*precedence, "is_new"],
            before=F.max(F.when(~F.col("is_new"), row)),
            **aggregations,
        )
        changed_ids = F.collect_set(
            F.when(~row.eqNullSafe(F.col("before")), F.col(PARTITION))
        )
        merged_df, metrics = observe_metrics(merged_df, changed=changed_ids)
        part = self._write(merged_df.select(PARTITION, *columns))
        if metrics.get["changed"]:
            partition_map = self._homes() | dict.fromkeys(metrics.get["changed"], part)
            self._publish(partition_map, self._commit["schema"])
        else:
            self.folder.discard(part)
        return incoming_stats["rows"]

    def unused_locations(self) -> list[str]:
        """List superseded subdirectories and partitions for a retention policy to expire."""
        in_use = {f"{part}/{PARTITION}={pid}" for pid, part in self._homes().items()}
        partition_dirs = (
            f"{part}/{name}"
            for part in self._commit["parts"]
            for name in files.matching_names(
                self.spark, self.folder.location(f"{part}/*=*")
            )
        )
        superseded = [
            self.folder.location(name) for name in partition_dirs if name not in in_use
        ]
        return self.folder.unused_locations() + superseded

    def _locations(self, partition_ids: Iterable[int]) -> dict[int, str]:
        """Map the given partition IDs to their paths, skipping any that don't exist."""
        dirs = self._homes()
        location = self.folder.location
        return {
            p: location(f"{dirs[p]}/{PARTITION}={p}")
            for p in partition_ids
            if p in dirs
        }

    def _bytes_to_merge(
        self, counts: Mapping[int, int], new_bytes: int
    ) -> dict[int, float]:
        """Estimate existing plus incoming bytes for each partition in ``counts``."""
        new_row_count = sum(counts.values())
        sizes = {
            pid: new_bytes * count / new_row_count for pid, count in counts.items()
        }
        for pid, location in self._locations(counts).items():
            sizes[pid] += files.size(self.spark, location)
        return sizes

    def _write(self, df: DataFrame) -> str:
        part = self.folder.new_part()
        sorted_df = df.drop(TASK).sortWithinPartitions(*_FILE_ORDER)
        sorted_df.write.partitionBy(PARTITION).parquet(self.folder.location(part))
        return part

    def _publish(self, dirs: dict[int, str], schema: dict) -> None:
        metadata = {
            "parts": sorted(set(dirs.values())),
            "partitions": sorted(dirs.items()),
        }
        metadata |= {"grain": asdict(self.grain), "schema": schema}
        self._commit = self.folder.commit(metadata, after=self._commit)


def _repartition_for_write(
    df: DataFrame, sizes: Mapping[int, float] | None
) -> DataFrame:
    # When a partition is split by hash, all days of a series must stay in the same file.
    return repartition_by_range(
        df, _FILE_ORDER if sizes is None else [PARTITION, *SERIES_KEY], sizes
    )
