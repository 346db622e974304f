"""Test temperature sampling weights and how closely the sampled mixture matches them."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import MixtureSettings, mix_sources
from shelfcast.llm.queries import source_mixture
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import documents, prose, read_table_rows

TOKENS = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)
SOURCES = ["big"] * 900 + ["small"] * 90 + [None] * 10
ROWS = [(n, prose(4 + n % 11, n), source) for n, source in enumerate(SOURCES)]


def weights(settings: MixtureSettings) -> np.ndarray:
    unnormalized = TOKENS ** settings.exponent(TOKENS, ONE_EACH)
    return unnormalized / unnormalized.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped = weights(MixtureSettings(0.8, max_epochs=100))
    assert -uncapped @ np.log(uncapped) == pytest.approx(0.8 * math.log(3))
    assert weights(MixtureSettings(0.8, max_epochs=4))[2] == pytest.approx(0.04)
    assert weights(MixtureSettings(0.1)) == pytest.approx([0.9, 0.09, 0.01])
    assert weights(MixtureSettings(1.0, max_epochs=100)) == pytest.approx([1 / 3] * 3)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        weights(MixtureSettings(max_epochs=2, budget=20_001))


def test_each_source_fills_quota_and_samples_documents_evenly(spark):
    settings = MixtureSettings(0.7, max_epochs=8, budget=8000)
    mixture = mix_sources(
        documents(spark, ROWS, "source string"), settings, block_tokens=60
    )
    rows = collect_rows(
        mixture, "doc.source", "doc.doc_id", "n_tokens", "weight", "position"
    )
    assert sum(
        {source: weight for source, _, _, weight, _ in rows}.values()
    ) == pytest.approx(1)
    for source in set(SOURCES):
        source_rows = sorted(
            (row for row in rows if row[0] == source), key=lambda row: row[4]
        )
        sizes = np.array([row[2] for row in source_rows])
        quota = math.floor(source_rows[0][3] * 8000)
        assert quota - 15 < sizes.sum() <= quota
        assert [row[4] for row in source_rows] == pytest.approx(
            (sizes.cumsum() - sizes / 2) / quota
        )
        sample_counts = Counter(row[1] for row in source_rows)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in ROWS
                    if doc_source == source
                ]
            )
            <= 1
        )


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    def collect_mixture(num_partitions: int, seed: int) -> set:
        docs = documents(spark, ROWS, "source string").repartition(num_partitions)
        return set(
            collect_rows(
                mix_sources(docs, block_tokens=60, seed=seed), "doc.doc_id", "position"
            )
        )

    assert collect_mixture(2, 0) == collect_mixture(5, 0) != collect_mixture(2, 1)


def test_proportional_weights_sample_each_edge_case_row_once(spark):
    rows = [
        (1, None, "a"),
        (2, "", ""),
        (3, "x y", None),
        (3, "x y", None),
        (None, "x", "a"),
    ]
    rows.append((4, prose(100_000, 1), "b"))
    docs = documents(spark, rows, "source string")
    mixture = mix_sources(docs, MixtureSettings(entropy=0))
    assert mixture.select("doc.*").columns == docs.columns
    expected = [(*row, len((row[1] or "").split()) + 1, 0) for row in rows]
    actual = mixture.select("doc.doc_id", "doc.text", "doc.source", "n_tokens", "epoch")
    assert_rows(actual, expected)


def test_accepts_token_count_column(spark):
    docs = documents(
        spark, [(1, "", "a", 30), (2, "", "b", 10)], "source string, n long"
    )
    mixture = mix_sources(
        docs, MixtureSettings(entropy=1, budget=62), tokens=F.col("n")
    )
    assert_rows(mixture.select("doc.doc_id", "epoch"), [(1, 0), (2, 0), (2, 1), (2, 2)])


def test_query_token_total_stays_within_corpus_size(spark, sample_dir):
    corpus_tokens = sum(
        len(text.split()) + 1
        for (text,) in read_table_rows(sample_dir, "documents", "text")
    )
    assert (
        0.9 * corpus_tokens
        < source_mixture(spark, sample_dir).agg(F.sum("n_tokens")).first()[0]
        <= corpus_tokens
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], "source string")).count() == 0
