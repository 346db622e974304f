"""Test substring deduplication and its index against brute-force implementations."""

import hashlib
import random
import re
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.queries import repeated_substrings
from shelfcast.llm.run_length_index import RunLengthIndex
from shelfcast.llm.substring_dedup import _SubstringSearch, remove_repeated_substrings
from tests.helpers import assert_rows
from tests.llm.corpus import documents, replace_words, prose, read_table_rows


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed, kept_bytes) rows using a set of previously seen windows."""
    seen, results = set(), []
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, doc_rows in groupby(sorted_rows, key=lambda row: row[0]):
        doc_windows = set()
        for data in ((text or "").encode() for _, text in doc_rows):
            duplicate_mask = bytearray(len(data))
            for offset in range(len(data) - width + 1):
                doc_windows.add(window := data[offset : offset + width])
                if window in seen:
                    duplicate_mask[offset : offset + width] = b"\1" * width
            runs = re.finditer(b"\1+", duplicate_mask)
            spans = [{"start": run.start(), "end": run.end()} for run in runs]
            kept_bytes = bytes(
                byte for byte, masked in zip(data, duplicate_mask) if not masked
            )
            results.append((doc_id, len(data), spans, kept_bytes))
        seen |= doc_windows
    return results


def make_repetitive_rows() -> list[tuple]:
    passage = prose(60, 1)
    line = prose(7, 2)
    long_text = prose(40_000, 3)
    texts = [
        f"{prose(n % 9, 10 + n)} {passage} {prose(n % 7, 200 + n)}" for n in range(60)
    ]
    texts += [f"{prose(5, n % 11)} {line} {prose(5, n % 13)}" for n in range(120)]
    texts += [
        long_text,
        replace_words(long_text, 300, 4),
        "ab" * 4000,
        "ba" * 30,
        "é" * 25,
        "é" * 25,
        "a" * 49,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "\0" * 70,
        "\0" * 60,
        passage[:30],
        passage[30:60],
        "",
        None,
    ]
    texts += [prose(30, 5) * 3]
    random.Random(6).shuffle(texts)
    duplicate = (500, prose(30, 7))
    return [
        *enumerate(texts, -20),
        duplicate,
        duplicate,
        (500, passage),
        (None, duplicate[1]),
        (None, None),
    ]


def test_repeated_substrings_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 50)
    ]
    assert_rows(repeated_substrings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (50, {}),
        (50, {"chunk_bytes": 9000, "index_bytes": 700, "max_load": 5}),
        (8, {"max_load": 50}),
        (37, {}),
        (37, {"index_bytes": 5000, "max_load": 1}),
    ],
)
def test_dedup_is_exact_regardless_of_partitioning(spark, width, limits):
    rows = make_repetitive_rows()
    result = remove_repeated_substrings(documents(spark, rows), width, **limits)
    assert_rows(result, brute_force_dedup(rows, width))


def test_heavily_duplicated_passage_is_not_shuffled_per_window():
    text = prose(500, 9).encode()
    search = _SubstringSearch(window=50, buckets=1, max_load=2, index_bytes=1 << 19)
    chunks = [pa.table({"doc": [n], "text": [text], "chunk": [n]}) for n in range(5)]
    replies = search.reply(pa.concat_tables(map(search.report, chunks)))
    sent = pa.concat_tables(
        search.send(docs, replies[n : n + 1]) for n, docs in enumerate(chunks)
    )
    assert sent["texts"].nbytes < 6 * len(chunks) * len(text)

    def count_window_bytes(payloads: pa.Table) -> int:
        marked = pa.Table.from_batches(search.mark(payloads.to_batches()))
        return sum(map(len, marked["windows"].to_pylist()))

    assert count_window_bytes(sent) == count_window_bytes(sent[:1]) > 0


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=6))
def test_matching_statistics_agree_with_naive_suffix_array(passages):
    index = RunLengthIndex(passages)
    statistics = index.matching_statistics()
    suffix_array = sorted(
        range(len(index.text)), key=lambda offset: index.text[offset:].tolist()
    )
    suffixes = [
        passage[offset:] for passage in passages for offset in range(len(passage) + 1)
    ]
    for rank, offset in enumerate(suffix_array):
        prev_offset = suffix_array[rank - 1]
        assert (statistics.row[offset], statistics.pointer[offset]) == (
            rank,
            prev_offset,
        )
        assert statistics.length[offset] == len(
            commonprefix([suffixes[offset], suffixes[prev_offset]])
        )


def test_near_duplicates_add_few_index_runs():
    text = prose(300, 8)
    single_doc_index = RunLengthIndex([text.encode()])
    near_dup_index = RunLengthIndex(
        [replace_words(text, 1, seed).encode() for seed in range(50)]
    )
    assert len(near_dup_index.run_starts) < 4 * len(single_doc_index.run_starts)
