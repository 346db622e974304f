"""Test near-duplicate clusters against brute-force pairwise Jaccard similarity."""

import re
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import set_tiles
from shelfcast.llm.minhash import MinHasher
from shelfcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shelfcast.llm.queries import near_copies
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    find_connected_components,
    read_table_rows,
)


def get_shingles(text: str | None) -> set[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {""}


def brute_force_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 0 < 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(near_copies(spark, sample_dir), brute_force_dedup(rows, 85))


@pytest.mark.parametrize("block_shingles", [3000, set_tiles.BLOCK_SHINGLES])
def test_finds_pairs_that_match_no_initial_bucket_representative(
    spark, monkeypatch, block_shingles
):
    """Boilerplate and loosely similar documents fill the LSH buckets and have the smallest ids."""
    monkeypatch.setattr(set_tiles, "BLOCK_SHINGLES", block_shingles)
    boilerplate = prose(120, 1)
    original = prose(200, 2)
    texts = [f"{boilerplate} {prose(14 + n % 20, 100 + n)}" for n in range(150)]
    texts += [replace_words(original, 2 + n % 5, n) for n in range(200)]
    texts += [replace_words(text, 1, 900 + n) for n, text in enumerate(texts[::7])]
    mutated = prose(150, 3)
    texts += [mutated := replace_words(mutated, 2, 2000 + n) for n in range(25)]
    rows = list(enumerate(texts))
    actual = find_near_duplicates(documents(spark, rows)).drop("row_key")
    assert_rows(actual, brute_force_dedup(rows, 80))


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = prose(350_000, 4)
    rows = [
        *[(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))],
        *[
            (4, "Two\tWords"),
            (5, " two words "),
            (5, " two words "),
            (6, "two words more"),
        ],
        *[(7, None), (8, ""), (9, " \n"), (10, "É"), (11, "é")],
        *[(13, long_text), (12, replace_words(long_text, 50, 5))],
    ]
    actual = find_near_duplicates(
        documents(spark, [*rows, (None, "two words")]), 0.85
    ).drop("row_key")
    expected = brute_force_dedup(rows, 85)
    assert expected[1:3] == [(2, 17, 1, False), (3, 16, 3, True)]
    assert_rows(actual, [*expected, (None, 1, None, True)])


def test_dedup_keeps_one_unchanged_row_per_cluster(spark):
    text = prose(200, 6)
    rows = [
        (1, text),
        (3, None),
        (None, text),
        (1, text),
        (2, replace_words(text, 1, 7)),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), rows[:3])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    """With few words most bins are empty, so this holds only if densification is unbiased."""
    hasher, errors = MinHasher(), []
    for seed in range(200):
        text = prose(words, seed)
        pair = text.encode(), replace_words(text, 1 + words // 40, seed).encode()
        left, right = (get_shingles(text.decode()) for text in pair)
        signatures = [hasher.signature(hasher.shingle_hashes(text)) for text in pair]
        errors.append(
            np.mean(np.equal(*signatures)) - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06
