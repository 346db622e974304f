"""Read the standard input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.partitioning import estimated_bytes, repartition_evenly
from shelfcast.schemas import TABLE_SCHEMAS

# Tables of raw lines, which are much more expensive to parse than to shuffle.
_LINE_TABLES = ("sales_csv_lines", "pos_lines")

# Spark's input splits are at least twice this size, so a smaller table leaves most cores idle.
_IDLE_BYTES_PER_CORE = 2 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet file or directory path of the standard table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def repartition_if_few_lines(df: DataFrame, path: str, name: str) -> DataFrame:
    """Repartition raw lines read from ``path`` if too few tasks would otherwise parse them."""
    spark = df.sparkSession
    if name in _LINE_TABLES:
        threshold_bytes = _IDLE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        if estimated_bytes(_scan(spark, path, name)) < threshold_bytes:
            return repartition_evenly(df, "line_id")
    return df


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of the standard table ``name``."""
    return repartition_if_few_lines(_scan(spark, path, name), path, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``."""
    return read_parquet_table(spark, table_path(data_dir, name), name)
