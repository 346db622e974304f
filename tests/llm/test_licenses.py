"""Test license detection on notices inserted into synthetic documents."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.license_templates import TEMPLATES
from shelfcast.llm.licenses import Banding, scan_licenses
from shelfcast.llm.queries import license_notices
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import documents, replace_words, prose, read_table_rows

SAMPLE_NOTICES = {
    "MIT": "released under the mit license",
    "Apache-2.0": "apache license, version 2.0",
    "GPL-3.0": "gnu general public license, version 3",
    "CC-BY-NC-4.0": "cc by-nc 4.0",
    "All-Rights-Reserved": "all rights reserved",
}


def test_query_matches_substring_search(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        matches = [
            name for name, notice in SAMPLE_NOTICES.items() if notice in text.lower()
        ]
        expected += [(doc_id, name) for name in matches or [None]]
    assert_rows(
        license_notices(spark, sample_dir).select("doc_id", "license"), expected
    )


def test_detects_every_template_at_every_offset_without_matching_similar_licenses(
    spark,
):
    cases = [
        (name, notice, offset) for name, notice in TEMPLATES for offset in range(9)
    ]
    texts = [
        f"{prose(offset, 1)}\n{notice.upper()} {prose(offset, 2)}"
        for _, notice, offset in cases
    ]
    scanned = scan_licenses(documents(spark, enumerate(texts)))
    assert_rows(
        scanned.select("doc_id", F.inline("notices")).drop("last_word"),
        [(doc_id, offset, name, 1.0) for doc_id, (name, _, offset) in enumerate(cases)],
    )


def test_containment_is_exact_fraction_of_template_shingles(spark):
    def get_shingles(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    template = prose(120, 3)
    texts = [
        f"{prose(n, n)} {replace_words(template, n % 14, n)} {prose(30, n)}"
        for n in range(10, 90)
    ]
    scores = [
        len(get_shingles(text) & get_shingles(template)) / len(get_shingles(template))
        for text in texts
    ]
    scanned = scan_licenses(documents(spark, enumerate(texts)), [("Own", template)])
    assert_rows(
        scanned.select("doc_id", F.explode("notices.containment")),
        [(doc_id, score) for doc_id, score in enumerate(scores) if score >= 0.8],
    )


def test_handles_edge_case_rows_and_ignores_fragmented_notices(spark):
    fragmented = f" {prose(100, 4)} ".join(
        ["released under the", "under the mit", "the mit license"]
    )
    two_notices = (
        f"All rights reserved. {prose(200_000, 5)} Released under\nthe MIT license"
    )
    rows = [(1, None), (2, ""), (3, fragmented), (4, two_notices), (4, two_notices)]
    rows += [(4, "CC BY 4.0"), (None, "CC BY 4.0")]
    both_licenses = ["All-Rights-Reserved", "MIT"]
    cc_by = ["CC-BY-4.0"]
    assert_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "notices.license"),
        [
            (1, []),
            (2, []),
            (3, []),
            (4, both_licenses),
            (4, both_licenses),
            (4, cc_by),
            (None, cc_by),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT License")])


@pytest.mark.parametrize("similarity", [0.0625, 0.35, 0.8])
def test_lsh_banding_meets_target_recall(similarity):
    banding = Banding.for_similarity(similarity, 0.9999)
    assert 1 - (1 - similarity**banding.rows) ** banding.bands >= 0.9999
