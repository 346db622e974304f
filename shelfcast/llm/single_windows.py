"""Fixed-width record arrays for windows shuffled individually because of an overloaded anchor."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm.anchors import WORD_BYTES
from shelfcast.llm.arrays import run_start_mask, mix64, lengths_to_offsets

# (passage text, document rank, chunk id, start offset within the chunk)
Occurrence = tuple[bytes, int, int, int]


def window_record_dtype(window_size: int) -> np.dtype:
    """Return the dtype for a window of ``window_size`` bytes, with the ``Occurrence`` fields."""
    return np.dtype(
        [
            ("text", f"V{window_size}"),
            ("rank", "<i8"),
            ("chunk", "<i4"),
            ("start", "<i8"),
        ]
    )


def extract_windows(passages: Sequence[Occurrence], window_size: int) -> np.ndarray:
    """Return one record for each sliding window of ``passages``."""
    texts, ranks, chunks, starts = zip(*passages)
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    counts = lengths - window_size + 1
    offsets = np.arange(counts.sum()) - np.repeat(
        lengths_to_offsets(counts)[:-1], counts
    )
    window_view = np.ndarray(
        len(data) - window_size + 1, f"V{window_size}", data, strides=(1,)
    )
    records = np.empty(len(offsets), window_record_dtype(window_size))
    records["text"] = window_view[
        np.repeat(lengths_to_offsets(lengths)[:-1], counts) + offsets
    ]
    records["rank"], records["chunk"] = np.repeat(ranks, counts), np.repeat(
        chunks, counts
    )
    records["start"] = np.repeat(starts, counts) + offsets
    return records


def is_duplicate_window(records: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that are byte-identical to a lower-ranked window."""
    texts = np.ascontiguousarray(records["text"])
    buffers = [None, pa.py_buffer(texts)]
    values = pa.Array.from_buffers(pa.binary(texts.itemsize), len(texts), buffers)
    text_ids = values.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, text_ids, records["rank"].copy())
    return records["rank"] > min_ranks[text_ids]


def merge_windows_into_spans(records: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Merge consecutive windows into (chunk, start, end) spans."""
    order = np.lexsort((records["start"], records["chunk"]))
    chunks = records["chunk"][order]
    starts = records["start"][order]
    is_span_start = run_start_mask(chunks) | run_start_mask(
        starts - np.arange(len(starts))
    )
    ends = starts[np.roll(is_span_start, -1)] + records["text"].itemsize
    return zip(
        chunks[is_span_start].tolist(), starts[is_span_start].tolist(), ends.tolist()
    )


def partition_by_bucket(
    records: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (bucket, packed records), hash-partitioned so identical windows share a bucket."""
    window_size = records["text"].itemsize
    hashes = np.zeros(len(records), np.uint64)
    for offset in (
        *range(0, window_size - WORD_BYTES, WORD_BYTES),
        window_size - WORD_BYTES,
    ):
        hashes = mix64(hashes ^ records.getfield("<u8", offset))
    bucket_ids = hashes % np.uint64(num_buckets)
    order = np.argsort(bucket_ids)
    bucket_ids = bucket_ids[order]
    records = records.take(order)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(bucket_ids)), len(records)]
    ):
        yield int(bucket_ids[start]), records[start:stop].tobytes()
