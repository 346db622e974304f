"""Exact deduplication that avoids skew when a single text dominates the corpus.

Duplicates are aggregated in three stages, each grouping by the full content as well as its digest:
within each input partition, then per digest and salt, then across salts. The final stage sees at
most ``SALTS`` rows per text, regardless of how many duplicates it has.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.execution import materialize_and_count, step
from shelfcast.llm.selection import row_key, select_rows_by_key

SALTS = 64

# Number of salt buckets (lanes) for joining a group to its canonical row, one per bit of a long.
_LANES = 64


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the content's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def _select_canonical_rows(df: DataFrame) -> DataFrame:
    """Return one row per distinct content, with its smallest id, row count and lane bitmask."""
    # Rows in a partition share a salt, so Spark's partial aggregation acts as the local stage.
    salted = df.withColumn("salt", F.spark_partition_id() % SALTS)
    canonical_per_salt = salted.groupBy("digest", "salt", "content").agg(
        F.min("id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.expr("bit_or(shiftleft(1L, lane)) AS lanes"),
    )
    return canonical_per_salt.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("lanes").alias("lanes"),
    )


def _replicate_per_lane(canonical: DataFrame) -> DataFrame:
    """Replicate each canonical row to every lane that contains a member of its group."""
    used_lanes = f"filter(sequence(0, {_LANES - 1}), lane -> getbit(lanes, lane) = 1)"
    return canonical.withColumn("lane", F.explode(F.expr(used_lanes))).drop("lanes")


def _join_canonical_rows(df: DataFrame) -> DataFrame:
    """Join each row to the canonical row of its duplicate group.

    The join key is the digest, salted by lane. Rows affected by a hash collision are also joined
    on their full content.
    """
    canonical = step(_select_canonical_rows(df).drop("content"), "exact-winners")
    shared_digests = (
        canonical.groupBy("digest").count().where("count > 1").select("digest")
    )
    collisions, n_collisions = materialize_and_count(
        shared_digests, "digest-collisions"
    )
    if not n_collisions:
        return df.join(_replicate_per_lane(canonical), ["digest", "lane"])
    by_digest = df.join(
        _replicate_per_lane(canonical.join(collisions, "digest", "anti")),
        ["digest", "lane"],
    )
    colliding = df.join(collisions, "digest", "semi")
    by_content = colliding.join(
        _replicate_per_lane(_select_canonical_rows(colliding)),
        ["digest", "lane", "content"],
    )
    return by_digest.unionByName(by_content)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = single_spaced,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group rows whose text is identical after ``normalise`` and mark the smallest id as kept.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and
    ``row_key``. Other columns are ignored. Null text is treated as empty, and empty texts form an
    ordinary group. Duplicate rows are all counted and get the same result. A null id is kept only
    if its group has no non-null id.
    """
    normalised = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        normalise(F.coalesce(text_col, F.lit(""))).alias("content"),
    )
    # Make the join key non-nullable, or Spark would recompute it for a null filter below the join.
    join_key = F.coalesce(digest(F.col("content")).cast("string"), F.lit(""))
    df = normalised.withColumns(
        {"digest": join_key, "lane": F.pmod(F.hash("id"), F.lit(_LANES))}
    )
    is_canonical = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return _join_canonical_rows(df).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        is_canonical,
        "digest",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one unmodified copy of each row that :func:`find_exact_duplicates` marks as kept."""
    canonical_keys = (
        find_exact_duplicates(docs, id_col, text_col).where("kept").select("row_key")
    )
    return select_rows_by_key(docs, step(canonical_keys, "kept-rows"), id_col, text_col)
