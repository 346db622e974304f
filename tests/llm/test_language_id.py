"""Test language identification on held-out documents and edge cases."""

import numpy as np
import pytest

from shelfcast.llm import language_id
from shelfcast.llm.language_id import fit_language_identifier, count_ngrams
from shelfcast.llm.queries import document_languages
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import SYLLABLES, documents, prose, read_table_rows

OTHER_SCRIPT_SYLLABLES = "жа ло ми не су та ри во".split()
OTHER_LANGUAGE_SYLLABLES = "qu ez wy ox jaf gh yc".split()


@pytest.fixture(scope="module")
def identifier(spark):
    variants = [
        ("aa", SYLLABLES),
        ("aa", OTHER_SCRIPT_SYLLABLES),
        ("bb", OTHER_LANGUAGE_SYLLABLES),
    ] * 30
    rows = [
        (n, prose(80, n, syllables), lang)
        for n, (lang, syllables) in enumerate(variants)
    ]
    rows += [
        rows[0],
        (900, None, "aa"),
        (901, "123", "cc"),
        (902, "ka", None),
        (None, "ka", "bb"),
    ]
    return fit_language_identifier(documents(spark, rows, "lang string"))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    held_out = [
        (lang == labels[doc_id], rejected)
        for doc_id, is_held_out, lang, _, rejected in predictions
        if is_held_out
    ]
    accuracy, rejection_rate = np.mean(held_out, axis=0)
    assert accuracy >= 0.97 and rejection_rate <= 0.1


def test_outliers_are_rejected_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    texts = [
        prose(60, 500, syllables)
        for syllables in (SYLLABLES, OTHER_SCRIPT_SYLLABLES, OTHER_LANGUAGE_SYLLABLES)
    ]
    texts += [
        prose(300_000, 501).upper(),
        "καλημέρα κόσμε και ουρανέ qu",
        None,
        "",
        "12 ½ _!",
    ]
    predictions = documents(spark, enumerate(texts)).withColumn(
        "it", identifier.identify("text")
    )
    assert_rows(
        predictions.selectExpr("doc_id", "it.language", "it.nearest", "it.score > 0"),
        [
            *[(0, "aa", "aa", True), (1, "aa", "aa", True), (2, "bb", "bb", True)],
            *[(3, "aa", "aa", True), (4, "und", "bb", True)],
            *[(doc_id, "und", "und", False) for doc_id in (5, 6, 7)],
        ],
    )


def test_scripts_of_same_language_get_separate_centroids(identifier):
    centroids = identifier.centroids[:, np.array(identifier.languages) == "aa"]
    assert (
        set(identifier.languages) == {"aa", "bb"}
        and (centroids.T @ centroids).min() < 0.1
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = prose(500, 1, [*SYLLABLES, "é,", "7"]).encode()
    expected = count_ngrams(text)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 37)
    assert np.array_equal(count_ngrams(text), expected)


def test_empty_training_set_predicts_undetermined(spark):
    identifier = fit_language_identifier(documents(spark, [], "lang string"))
    predictions = documents(spark, [(1, "ka lo")]).select(
        identifier.identify("text").alias("it")
    )
    assert_rows(predictions.select("it.*"), [("und", "und", 0.0)])
