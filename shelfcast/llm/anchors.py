"""Compute anchors (minimizers) for the sliding byte windows in a chunk of documents.

A window's anchor is the minimum hash over its substrings of about half the window length. Identical
windows have the same anchor regardless of position, and most adjacent windows share one too.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import run_start_mask, mix64, lengths_to_offsets

WORD_BYTES = 8

# Windows hashed per batch, sized so that the working arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15

_MAX_RANK = np.iinfo(np.int64).max


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, as ``[start, stop)`` ranges with their document row."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    anchor: np.ndarray


def _compute_window_anchors(data: bytes, window_size: int) -> np.ndarray:
    """Return the anchor of every sliding window in ``data``."""
    shingle_size = max(WORD_BYTES, window_size // 2 // WORD_BYTES * WORD_BYTES)
    word_hashes = mix64(
        np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
    )
    hashes = word_hashes[: len(data) - shingle_size + 1]
    for offset in range(WORD_BYTES, shingle_size, WORD_BYTES):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(hashes)]
        )
    covered = 1
    shingles_per_window = window_size - shingle_size + 1
    while covered < shingles_per_window:
        shift = min(covered, shingles_per_window - covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        covered = covered + shift
    return hashes


class DocumentChunk:
    """Documents (doc, text) concatenated in a deterministic, task-independent order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc", "ascending"), ("text", "ascending")])
        texts = docs["text"].to_pylist()
        self.ids = docs["doc"]
        self.ranks = self.ids.fill_null(_MAX_RANK).to_numpy()
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        self.data = b"".join(texts)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, window_size: int) -> AnchorRuns:
        """Return anchor runs for all ``window_size``-byte windows within document boundaries."""
        num_windows = max(0, len(self.data) - window_size + 1)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = is_boundary[
            np.maximum(self.offsets - window_size + 1, 0)
        ] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
            data = self.data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
            batch_anchors = _compute_window_anchors(data, window_size)
            run_starts = np.flatnonzero(
                run_start_mask(batch_anchors)
                | is_boundary[offset : offset + len(batch_anchors)]
            )
            starts.append(offset + run_starts)
            anchors.append(batch_anchors[run_starts])
        start = np.concatenate(starts)
        anchor = mix64(np.concatenate(anchors))
        stop = np.append(start, num_windows)[1:]
        row = self.rows_at(start)
        within_doc = start + window_size <= self.offsets[row + 1]
        return AnchorRuns(
            start[within_doc], stop[within_doc], row[within_doc], anchor[within_doc]
        )
