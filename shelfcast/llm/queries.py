"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import build_corpus_codec
from shelfcast.llm.embedding_dedup import cluster_similar_vectors
from shelfcast.llm.exact_dedup import find_exact_duplicates, sha256
from shelfcast.llm.language_id import fit_language_identifier
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.quality import QualityClassifier, fit_quality_classifier
from shelfcast.llm.substring_dedup import remove_repeated_substrings
from shelfcast.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Favor recall: dropping a good document is assumed to cost more than keeping a bad one.
MIN_QUALITY = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def fit_quality(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on ``docs`` with the labels in ``data_dir``, holding out 20%."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_classifier(docs, labels.where(~_in_fold(0, 5)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    codec = build_corpus_codec(docs, tokenizer_path())
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("coded.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        sha256(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity of at least 0.95."""
    return cluster_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication stats per document, and a digest of the remaining text.

    Spans of at least 50 bytes that occur in an earlier document are removed.
    """
    return remove_repeated_substrings(read_corpus_table(spark, data_dir), 50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    prediction = fit_language_identifier(docs.where(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.nearest AS lang_pred",
        "found.score",
        "found.language != found.nearest AS rejected",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources, returning one row per sampled document and epoch."""
    mixture = mix_sources(
        read_corpus_table(spark, data_dir), columns=["doc_id", "source"]
    )
    return mixture.select("doc.*", "n_tokens", "epoch", "weight", "position")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice, or one with null fields for a document that has none."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    notices = scanned.select("doc_id", F.inline_outer("notices"))
    return notices.select("doc_id", "license", "containment", "first_word", "last_word")


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard threshold of 0.85 over five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir), 0.85).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir)
    score = fit_quality(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
