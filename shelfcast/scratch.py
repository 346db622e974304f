"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import is_local_mode
from shelfcast.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Each process writes all of its scratch data under its own unique directory.
_PROCESS_FOLDER = f"shelfcast-{uuid.uuid4().hex}"
_current_folder = ContextVar("scratch_folder", default=_PROCESS_FOLDER)


@functools.cache
def _local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_scratch_root()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared scratch storage."""
    return f"{scratch_root(spark)}/{_current_folder.get()}/{purpose}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    files.remove(spark, f"{scratch_root(spark)}/{_PROCESS_FOLDER}")


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's scratch data to a temporary directory that is deleted on exit."""
    temp_dir = f"{_PROCESS_FOLDER}/passing-{uuid.uuid4().hex}"
    token = _current_folder.set(temp_dir)
    try:
        yield
    finally:
        _current_folder.reset(token)
        files.remove(spark, f"{scratch_root(spark)}/{temp_dir}")


def observe_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` to the DataFrame and return both.

    The row count (named ``rows``) and the metrics in ``figures`` are collected during the write.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in figures.items()]
    return (
        rows.observe(observation, F.expr("count(*) AS rows"), *metric_cols),
        observation,
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read the result back.

    This avoids recomputing a result with several consumers, truncates its lineage, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame, purpose: str, **figures: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect the :func:`observe_metrics` metrics in the same pass."""
    rows, observation = observe_metrics(rows, **figures)
    return materialize(rows, purpose), observation.get
