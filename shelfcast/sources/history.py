"""Load the sales history from a table, falling back to CSV exports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.session import empty_frame
from shelfcast.sources.csv_exports import read_csv_files, filter_well_formed
from shelfcast.sources.databases import read_cassandra_sales
from shelfcast.sources.tables import read_parquet_table
from shelfcast.storage import files
from shelfcast.storage.history_store import HistoryStore

log = logging.getLogger(__name__)

NO_SOURCE = "none"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read sales from a history store or plain Parquet files."""
    store = HistoryStore(spark, path)
    return (
        store.read_sales()
        if store.exists()
        else read_parquet_table(spark, path, "sales_history")
    )


class HistorySource(Protocol):
    """A candidate data source for the sales history."""

    name: str

    def load(self, spark: SparkSession) -> DataFrame | None:
        """Return the sales history, or None if the source isn't usable."""


@dataclass(frozen=True)
class CassandraSource:
    """A Cassandra table, specified as ``keyspace.table``. Usable if it is non-empty."""

    name: str
    table: str

    def load(self, spark: SparkSession) -> DataFrame | None:
        keyspace, _, table = self.table.partition(".")
        df = read_cassandra_sales(spark, keyspace, table)
        return None if df.isEmpty() else df


@dataclass(frozen=True)
class TableSource:
    """A history table. Usable if it exists and is non-empty."""

    name: str
    path: str

    def load(self, spark: SparkSession) -> DataFrame | None:
        if not files.exists(spark, self.path):
            return None
        df = read_history(spark, self.path)
        return None if df.isEmpty() else df


@dataclass(frozen=True)
class CsvSource:
    """A CSV export. Usable if it exists; malformed lines are dropped."""

    name: str
    path: str

    def load(self, spark: SparkSession) -> DataFrame | None:
        if not files.exists(spark, self.path):
            return None
        return filter_well_formed(read_csv_files(spark, self.path))


class LoadedHistory(NamedTuple):
    """A sales history and the name of its source."""

    source: str
    rows: DataFrame


def load_first_usable(
    spark: SparkSession, sources: Sequence[HistorySource], skip_unreadable: bool = False
) -> LoadedHistory:
    """Load the first usable source, or return an empty history with the same schema.

    Sources are never combined. An unreachable or unreadable source raises an error instead of
    falling back to older data, unless ``skip_unreadable`` is set.
    """
    for source in sources:
        try:
            df = source.load(spark)
        except (PySparkException, Py4JJavaError) as error:
            if not skip_unreadable:
                raise
            log.warning("passing over %s, which can't be read: %s", source, error)
            continue
        if df is not None:
            log.info("reading the sales history from %s", source)
            return LoadedHistory(source.name, df)
    log.warning("no sales history in any of %s", [source.name for source in sources])
    return LoadedHistory(NO_SOURCE, empty_frame(spark, TABLE_SCHEMAS["sales_history"]))
