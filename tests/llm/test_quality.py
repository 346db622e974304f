"""Test the quality classifier on held-out labels and with limited training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.quality import fit_quality_classifier
from shelfcast.llm.queries import quality_scores
from shelfcast.llm.selection import sample_training_texts
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm.corpus import documents, prose, read_table_rows, with_clashing_columns


def junk(words: int, seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(words, seed).upper().replace(" ", "$$$ ")


def train_and_score(
    spark, train_rows: list[tuple], texts: list[str | None]
) -> list[float]:
    """Train on (doc_id, text, quality) rows and score ``texts``."""
    docs = documents(spark, train_rows, "quality int")
    labels = with_clashing_columns(docs.select("doc_id", "quality"))
    classifier = fit_quality_classifier(docs, labels)
    scored = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    return [score for _, score in sorted(collect_rows(scored))]


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = collect_rows(quality_scores(spark, sample_dir))
    assert len(predictions) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    held_out = [
        (labels[doc_id], *rest)
        for doc_id, is_held_out, *rest in predictions
        if is_held_out and doc_id in labels
    ]
    y_true, y_score, y_pred = np.array(held_out).T
    assert np.mean(y_pred[y_true == 1]) >= 0.95 and np.mean(y_pred[y_true == 0]) <= 0.25
    assert np.mean((y_score - y_true) ** 2) < y_true.var() / 3


def test_scores_full_text_and_handles_edge_case_rows(spark):
    train_rows = [(n, (prose if n % 2 else junk)(150, n), n % 2) for n in range(80)]
    train_rows += [
        train_rows[0],
        (90, None, 1),
        (91, "", 0),
        (92, "ka", None),
        (None, "ka", 1),
    ]
    texts = [
        prose(100, 99),
        junk(100, 99),
        f"{prose(500, 98)} {junk(200_000, 98)}",
        "",
        None,
    ]
    clean_score, corrupt_score, corrupt_suffix_score, empty_score, null_score = (
        train_and_score(spark, train_rows, texts)
    )
    assert clean_score > 0.9 and corrupt_score < 0.1 and corrupt_suffix_score < 0.1
    assert 0 <= empty_score == null_score <= 1


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, share):
    train_rows = [(n, prose(50, n), label) for n, label in enumerate(labels)]
    scores = train_and_score(spark, train_rows, [prose(50, 9), junk(50, 9), None])
    assert scores == pytest.approx([share] * 3, abs=1e-3)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        "id", F.expr("int(id < 3) AS label"), F.lit(b"0123456789").alias("text")
    )

    def sample(num_partitions: int, max_docs: int, max_bytes: int):
        repartitioned = df.repartition(num_partitions)
        return sample_training_texts(
            repartitioned.drop("label"), repartitioned.drop("text"), max_docs, max_bytes
        )

    assert_rows(sample(2, 20, 1000).groupBy("label").count(), [(0, 20), (1, 3)])
    assert_rows(sample(7, 50, 200), collect_rows(sample(2, 20, 1000)))
