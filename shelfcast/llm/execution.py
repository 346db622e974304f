"""Corpus operator helpers: size-bounded batching and checkpoints that survive executor loss.

Spark splits a skewed join only if neither side comes directly from an aggregation. The operators
therefore cache or materialize a per-key aggregate before joining it to rows with hot keys.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.arrays import run_start_mask
from shelfcast.scratch import materialize_observed, observe_metrics
from shelfcast.session import default_settings
from shelfcast.storage.versions import VersionedFolder

BATCH_BYTES = 4 << 20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES),
}


def materialize_and_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Write ``rows`` to shared scratch storage and return the reloaded DataFrame and row count.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        materialized, metrics = materialize_observed(rows, purpose)
    return materialized, metrics["rows"]


def step(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` with :func:`materialize_and_count` and return only the DataFrame."""
    return materialize_and_count(rows, purpose)[0]


def write_rows(rows: DataFrame, path: str) -> int:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and return the row count."""
    rows, observation = observe_metrics(rows)
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(path)
    return observation.get["rows"]


def load_or_materialize(
    spark: SparkSession, path: str, make_rows: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Like :func:`materialize_and_count`, but store the result at ``path`` for reuse across runs.

    ``make_rows`` is called only if ``path`` has no completed result. Partial writes are never read.
    """
    folder = VersionedFolder(spark, path)
    if folder.latest() is None:
        part = folder.new_part()
        folder.publish(part, rows=write_rows(make_rows(), folder.location(part)))
    manifest = folder.require_latest()
    return spark.read.parquet(folder.location(manifest["parts"][0])), manifest["rows"]


def fingerprint_input_files(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files containing the table's rows."""
    meta_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes = table.select(F.xxhash64(*meta_cols).alias("mark")).distinct()
    return file_hashes.agg(F.hex(F.bit_xor("mark"))).first()[0] or "empty"


def encode_utf8(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def bounded_batches(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of texts or numeric lists, each at most ``BATCH_BYTES`` plus its first value."""
    if pa.types.is_list(values.type):
        sizes = values.value_lengths().to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    batch_ids = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(batch_ids)), len(values)]
    ):
        yield values[start:end]


def map_texts(
    func: Callable[[bytes], object], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to every value of the binary column ``text`` using a batched Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in bounded_batches(batch):
                yield pa.array([func(value) for value in texts.to_pylist()], arrow_type)

    return F.arrow_udf(apply, spark_type)(text)
