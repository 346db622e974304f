"""The sales history store, with one row per store, family and day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import empty_frame
from shelfcast.storage.day_table import DayTable, PartitionSpec

_SCHEMA = (
    "store_nbr bigint, family string, sale_date date, sales double, onpromotion int, "
    "delivered_at timestamp, id bigint, file_name string, versions bigint"
)

# Batches take precedence over exports, and exports over the initial history. IDs are only
# comparable within the same source.
_PRECEDENCE = ("delivered_at", "exported", "id", "versions")


class HistoryStore:
    """Daily sales with row-level lineage, so loads and corrections can arrive in any order.

    Each row keeps the ``delivered_at`` and ``id`` of its highest-precedence revision. Rows from CSV
    exports also record their ``file_name`` and the number of ``versions`` of that day in the load.
    """

    def __init__(
        self, spark: SparkSession, path: str, grain: PartitionSpec = PartitionSpec()
    ):
        self.spark = spark
        self.table = DayTable(spark, path, grain)

    def exists(self) -> bool:
        """Return whether anything has been merged into the store yet."""
        return self.table.exists()

    def merge(self, revisions: DataFrame) -> int:
        """Upsert one revision per series and day, and return the incoming row count.

        Existing rows are replaced according to precedence, so the merge is idempotent.
        """
        incoming = empty_frame(self.spark, _SCHEMA).unionByName(
            revisions, allowMissingColumns=True
        )
        source_flags = {
            "loaded": F.isnull("delivered_at"),
            "exported": F.isnotnull("file_name"),
        }
        df = incoming.withColumns(source_flags)
        return self.table.merge(df, _PRECEDENCE, loaded=F.bool_or("loaded"))

    def read(self, store: int | None = None) -> DataFrame:
        """Read daily sales with a ``status`` column, optionally filtered to one store.

        The status is ``kept`` for a row unchanged since it was loaded, ``updated`` for a loaded row
        corrected by a batch, and ``inserted`` for a row that came only from batches.
        """
        status = (
            F.when(F.col("delivered_at").isNull(), "kept")
            .when(F.col("loaded"), "updated")
            .otherwise("inserted")
        )
        return (
            self.table.read(store)
            .withColumn("status", status)
            .drop("loaded", "exported")
        )

    def read_sales(
        self, store: int | None = None, since: dt.date | None = None
    ) -> DataFrame:
        """Read daily sales in the sales history schema used by models and reports."""
        return self.table.read(store, since).select(
            "id", "sale_date", "store_nbr", "family", "sales", "onpromotion"
        )
