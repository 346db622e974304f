"""Word shingling and MinHash sketches using one-permutation hashing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import xxhash

from shelfcast.llm.arrays import run_start_mask, mix64

SKETCH_SCHEMA = "size long, digest binary, buckets array<long>"

# Densification attempts per empty bin in each batch. One of the first few nearly always succeeds.
_ATTEMPTS_PER_BATCH = 16

# Matches about 1 MB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


def _iter_words(text: bytes) -> Iterator[bytes]:
    """Iterate over the lowercased words of ``text``, chunk by chunk to limit memory use."""
    return chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash sketches of ``bands * rows`` bins over shingles of ``shingle_words`` words.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    yields one shingle, and a text without words yields none. Two sets with Jaccard similarity s
    share a band with probability 1 - (1 - s ** rows) ** bands: by default 0.99994 at s = 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of the distinct shingles of ``text``, in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _iter_words(text)), np.uint64
        )
        width = max(1, min(self.shingle_words, len(word_hashes)))
        hashes = np.full(len(word_hashes) - width + 1, self.seed, np.uint64)
        for offset in range(width):
            hashes = mix64(hashes ^ word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[run_start_mask(hashes)]

    @cached_property
    def _donors(self) -> np.ndarray:
        """Each bin's probe order for densification: a random permutation shared by all texts."""
        num_bins = self.bands * self.rows
        sort_keys = mix64(
            np.arange(num_bins * num_bins) + self.seed * num_bins * num_bins
        )
        return np.argsort(sort_keys.reshape(num_bins, num_bins), axis=1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-bin minimum of the ascending ``hashes``, with optimal densification.

        An empty bin copies the value of the first filled bin in its probe order. Each bin has its
        own probe order, so adjacent empty bins don't all copy the same value.
        """
        num_bins = self.bands * self.rows
        bin_ids = ((hashes >> np.uint64(32)) * np.uint64(num_bins)) >> np.uint64(32)
        is_min = run_start_mask(bin_ids)
        values = np.zeros(num_bins, np.uint64)
        is_filled = np.zeros(num_bins, bool)
        values[bin_ids[is_min]], is_filled[bin_ids[is_min]] = hashes[is_min], True
        empty_bins = np.flatnonzero(~is_filled)
        for start in range(0, num_bins, _ATTEMPTS_PER_BATCH):
            if not len(empty_bins):
                break
            candidates = self._donors[empty_bins, start : start + _ATTEMPTS_PER_BATCH]
            source_bins = candidates[
                np.arange(len(empty_bins)), is_filled[candidates].argmax(axis=1)
            ]
            values[empty_bins] = values[source_bins]
            empty_bins = empty_bins[~is_filled[source_bins]]
        return values

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the size and digest of the text's shingle set, and one LSH bucket per band."""
        hashes = self.shingle_hashes(text)
        values = mix64(
            self.signature(hashes) + np.arange(self.bands * self.rows, dtype=np.uint64)
        )
        buckets = values.reshape(self.bands, self.rows).sum(axis=1)
        return len(hashes), xxhash.xxh3_128_digest(hashes), buckets.view(np.int64)
