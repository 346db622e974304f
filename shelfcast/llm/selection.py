"""Corpus row selection: filtering by key and sampling training data."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.execution import materialize_and_count, step, encode_utf8
from shelfcast.operators.partitioning import broadcast_if_small


def row_key(id_col: str, text_col: str) -> Column:
    """Build a deduplication key from the id and text hash, since ids may be null or non-unique."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(encode_utf8(text_col)).alias("text_hash")
    )


def select_rows_by_key(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``.

    A single aggregation matches rows to keys, so texts are shuffled once and deduplicated map-side.
    """
    rows = docs.select(
        F.struct("*").alias("row"), row_key(id_col, text_col).alias("row_key")
    )
    unioned = rows.unionByName(
        keys.selectExpr("row_key", "true AS wanted"), allowMissingColumns=True
    )
    deduplicated = unioned.groupBy("row_key").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.bool_or("wanted").alias("wanted"),
    )
    return deduplicated.where(F.col("wanted") & F.col("row").isNotNull()).select(
        "row.*"
    )


def _sample_ids_by_hash(labels: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` ids with the lowest hash (``draw``) for each label.

    Pre-filters on a hash cutoff estimated from each label's count, so only slightly more than
    ``limit`` ids per label are shuffled and ranked.
    """
    label_counts, num_labels = materialize_and_count(
        labels.groupBy("label").count(), "label-sizes"
    )
    hashed = labels.withColumn("draw", F.shiftrightunsigned(F.xxhash64("id"), 1))
    fraction = (limit + 6 * math.sqrt(limit) + 30) / F.col("count")
    candidates = hashed.join(
        broadcast_if_small(label_counts, num_labels), "label"
    ).where(F.col("draw") < fraction * 2.0**63)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    return (
        candidates.withColumn("place", rank)
        .where(F.col("place") <= limit)
        .drop("place", "count")
    )


def sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Take a deterministic sample of ``texts`` (id, text), stratified by ``labels`` (id, label).

    The result (label, draw, text) has at most ``max_docs`` whole texts and ``max_bytes`` per label,
    so one task can fit a model to it; ``draw`` is a pseudorandom sort key. Null ids and labels, and
    texts that are empty or over ``max_bytes``, are excluded. Duplicate rows count once. Ids are
    sampled before any text is read, and only the sampled texts are shuffled.
    """
    valid_labels = labels.dropna().join(texts.select("id"), "id", "semi").distinct()
    sampled_ids, num_sampled = materialize_and_count(
        _sample_ids_by_hash(step(valid_labels, "labels"), max_docs), "training-ids"
    )
    sample = texts.join(broadcast_if_small(sampled_ids, num_sampled), "id")
    sample = sample.where(F.length("text").between(1, max_bytes))
    sample = sample.groupBy("label", "draw").agg(F.min("text").alias("text"))
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    return (
        sample.withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .drop("so_far")
    )
