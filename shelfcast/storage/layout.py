"""Table partitioning and sort order, so that selective reads can skip most files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import SERIES_KEY

STORE_BUCKET = "store_bucket"
STORE_BUCKETS = 16


@dataclass(frozen=True)
class Layout:
    """A table's partition columns (``folders``) and the sort ``order`` within each file.

    ``across_files`` sorts globally across all files of a write. This requires a range shuffle,
    which also produces evenly sized files even if a key is skewed.
    """

    folders: Sequence[str] = ()
    order: Sequence[str] = ()
    across_files: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` as configured, for a write partitioned by ``folders``."""
        sort_columns = [*self.folders, *self.order]
        if self.across_files:
            df = df.repartitionByRange(*sort_columns)
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def store_bucket_layout(order: Sequence[str]) -> Layout:
    """Return the layout for :func:`with_store_bucket` output, sorting each series by ``order``.

    A single-store read scans one partition and uses Parquet statistics to skip files without that
    store. Partitioning by store would create too many small files for a large chain.
    """
    return Layout([STORE_BUCKET], [*SERIES_KEY, *order], across_files=True)


def _store_bucket_expr(store: Column) -> Column:
    return F.pmod(F.hash(store.cast("bigint")), STORE_BUCKETS)


def with_store_bucket(df: DataFrame) -> DataFrame:
    """Add the store bucket partition column."""
    return df.withColumn(STORE_BUCKET, _store_bucket_expr(F.col("store_nbr")))


def filter_by_store(df: DataFrame, store: int | None = None) -> DataFrame:
    """Filter a :func:`store_bucket_layout` table to ``store``, if given; drop the bucket column."""
    if store is not None:
        in_bucket = F.col(STORE_BUCKET) == _store_bucket_expr(F.lit(store))
        df = df.where(in_bucket & (F.col("store_nbr") == store))
    return df.drop(STORE_BUCKET)
