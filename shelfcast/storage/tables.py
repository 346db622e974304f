"""Parquet tables with atomic overwrite, upsert and append.

Spark's own overwrite deletes the old files before it writes the new ones, and plain Parquet has no
upsert. To use Delta Lake or Iceberg instead, :class:`Table` is the only class to adapt.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.keyed import join_null_safe, newest
from shelfcast.scratch import observe_metrics
from shelfcast.session import run_concurrently, empty_frame
from shelfcast.storage.layout import Layout
from shelfcast.storage.versions import VersionedFolder, commit_together

# A table's newest parts are compacted once its part count exceeds this limit.
MAX_PARTS = 24

_TOMBSTONE = "_withdrawn"
_PART_NUMBER = "_part_number"


@dataclass(frozen=True)
class WriteResult:
    """The result of one write: the subdirectory ``part``, which contains ``row_count`` rows."""

    folder: VersionedFolder
    part: str
    schema: StructType
    row_count: int

    def read(self) -> DataFrame:
        """Read only the rows from this write."""
        return _read_part(self.folder, self.part, self.schema)

    def as_whole_table(self, key: Sequence[str] = ()) -> dict:
        """Build the commit metadata that overwrites the table with this write."""
        schema = self.schema.jsonValue()
        return {
            "parts": [self.part],
            "sizes": [self.row_count],
            "schema": schema,
            "key": key,
        }


class Table:
    """A published table: the base data from its last overwrite, plus one part per later write.

    ``key`` identifies a row for :meth:`upsert`, using null-safe equality. Only writers need ``key``
    and ``layout``; readers need only the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.key = list(key)
        self.layout = layout

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return self.folder.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        commit = self.folder.require_latest()
        if not commit["parts"]:
            return empty_frame(self.spark, StructType.fromJson(commit["schema"]))
        return _drop_tombstones(self._combine(commit, commit["parts"]))

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            metadata = {
                "parts": [],
                "sizes": [],
                "schema": schema.jsonValue(),
                "key": self.key,
            }
            with suppress(FileExistsError):
                self.folder.commit(metadata, after=None)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, even if empty, and return the row count."""
        staged = self.stage(rows)
        self.folder.commit(staged.as_whole_table(self.key), after=self.folder.latest())
        return staged.row_count

    def stage(self, rows: DataFrame) -> WriteResult:
        """Write ``rows`` to a new, uncommitted part that is not visible to readers."""
        rows, metrics = observe_metrics(self.layout.arrange(rows))
        part = self.folder.new_part()
        rows.write.partitionBy(*self.layout.folders).parquet(self.folder.location(part))
        return WriteResult(self.folder, part, rows.schema, metrics.get["rows"])

    def upsert(self, rows: DataFrame, withdraw: Column | None = None) -> WriteResult:
        """Upsert ``rows`` by key, deleting the keys of rows that match the ``withdraw`` condition.

        ``rows`` must be unique by key. Only these rows are written, and the operation is
        idempotent, so retrying a job or replaying a micro-batch is safe.
        """
        if not self.key:
            raise ValueError(
                f"the table at {self.folder.path} needs a key to be upserted"
            )
        self._prepare_for(rows)
        staged = self.stage(
            rows if withdraw is None else rows.withColumn(_TOMBSTONE, withdraw)
        )
        self._add(staged)
        return staged

    def append(self, rows: DataFrame, batch_id: int) -> WriteResult:
        """Append a micro-batch to a table without a key. A replayed batch adds no rows."""
        if self.key:
            raise ValueError(
                f"the table at {self.folder.path} has a key; upsert into it instead"
            )
        last_batch_id = self._prepare_for(rows).get("batch_id", -1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"the table at {self.folder.path} is ahead of the stream's checkpoint: it has "
                f"batch {last_batch_id}, the stream offers batch {batch_id}"
            )
        staged = self.stage(rows)
        if batch_id > last_batch_id:
            self._add(staged, batch_id=batch_id)
        return staged

    def compact(self) -> None:
        """Compact the table into a single part without changing its contents."""
        commit = self.folder.require_latest()
        if len(commit["parts"]) > 1:
            self._merge_parts(commit, first=0)

    def _prepare_for(self, rows: DataFrame) -> dict:
        """Create the table if needed, validate the schema and key, and return the latest commit."""
        self.create_if_missing(rows.schema)
        commit = self.folder.require_latest()
        table_schema = StructType.fromJson(commit["schema"])
        dtypes = {field.name: field.dataType.simpleString() for field in table_schema}
        if dict(rows.dtypes) != dtypes or self.key != commit["key"]:
            raise ValueError(
                f"the table at {self.folder.path} has columns {dtypes} and key {commit['key']}; "
                f"the new rows have columns {dict(rows.dtypes)} and key {self.key}"
            )
        return commit

    def _add(self, staged: WriteResult, **metadata) -> None:
        """Commit an additional part, retrying on conflicts with concurrent writers."""
        while staged.row_count:
            commit = self.folder.require_latest()
            parts = [*commit["parts"], staged.part]
            sizes = [*commit["sizes"], staged.row_count]
            try:
                self.folder.commit(
                    {**commit, **metadata, "parts": parts, "sizes": sizes}, commit
                )
            except FileExistsError:
                continue
            if len(parts) > MAX_PARTS:
                self._merge_newest_parts()
            return

    def _merge_newest_parts(self) -> None:
        """Compact the newest parts, skipping leading parts larger than all later parts combined.

        This prevents a small stream of changes from triggering a rewrite of a large table.
        """
        commit = self.folder.require_latest()
        sizes = commit["sizes"]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        self._merge_parts(commit, first=next(start_indices, max(len(sizes) - 2, 0)))

    def _merge_parts(self, commit: dict, first: int) -> None:
        """Compact the parts from index ``first`` on, keeping tombstones if older parts remain."""
        parts, sizes = commit["parts"], commit["sizes"]
        merged_df = self._combine(commit, parts[first:])
        staged = self.stage(merged_df if first else _drop_tombstones(merged_df))
        metadata = {
            **commit,
            "parts": [*parts[:first], staged.part],
            "sizes": [*sizes[:first], staged.row_count],
        }
        # On a commit conflict the table is still correct, and the next write retries compaction.
        with suppress(FileExistsError):
            self.folder.commit(metadata, after=commit)

    def _combine(self, commit: dict, parts: Sequence[str]) -> DataFrame:
        """Merge consecutive parts, keeping the latest row per key, including tombstones."""
        schema = StructType.fromJson(commit["schema"]).add(_TOMBSTONE, "boolean")
        base_df, *deltas = [_read_part(self.folder, part, schema) for part in parts]
        key = commit["key"]
        if not key or not deltas:
            return _union([base_df, *deltas])
        # Only the changes are aggregated. While they are small, the base data isn't shuffled.
        changes = _union(
            [df.withColumn(_PART_NUMBER, F.lit(i)) for i, df in enumerate(deltas)]
        )
        unchanged_df = join_null_safe(base_df, changes, key, "anti")
        latest_df = newest(changes, key, [_PART_NUMBER]) if len(deltas) > 1 else changes
        return unchanged_df.unionByName(latest_df.drop(_PART_NUMBER))


def _read_part(folder: VersionedFolder, part: str, schema: StructType) -> DataFrame:
    # Spark moves partition columns to the end, so restore the schema's column order.
    return (
        folder.spark.read.schema(schema)
        .parquet(folder.location(part))
        .selectExpr(*schema.names)
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(f"{_TOMBSTONE} IS NOT TRUE").drop(_TOMBSTONE)


def publish_atomically(*staged: WriteResult) -> list[int]:
    """Overwrite tables with their staged writes in one atomic commit and return the row counts."""
    commit_together({result.folder: result.as_whole_table() for result in staged})
    return [result.row_count for result in staged]


def replace_atomically(dfs_by_table: Mapping[Table, DataFrame]) -> list[int]:
    """Stage several tables concurrently, then commit them with :func:`publish_atomically`."""
    writes = [partial(table.stage, df) for table, df in dfs_by_table.items()]
    return publish_atomically(
        *run_concurrently(next(iter(dfs_by_table)).spark, *writes)
    )
