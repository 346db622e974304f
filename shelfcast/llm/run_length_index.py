"""A run-length Burrows-Wheeler transform (BWT) index over the passages in one task.

The BWT is run-length encoded, and the suffix array is sampled only at the ends of the runs
(Gagie, Navarro and Prezza, 2018). More repetitive passages produce fewer runs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import run_start_mask, lengths_to_offsets

# A symbol is the end-of-text sentinel, a passage separator, or a byte offset by _FIRST_BYTE.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, whose last symbol must be its only zero.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each iteration.
    """
    size, prefix_len = len(text), 63 // _SYMBOL_BITS
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = (keys << _SYMBOL_BITS) | padded[offset : offset + size]
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        is_first = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class MatchingStatistics(NamedTuple):
    """The BWT row of each position's suffix, and its longest match among the preceding rows."""

    row: np.ndarray
    pointer: np.ndarray
    length: np.ndarray


class RunLengthIndex:
    """An index of one or more ``passages``. Positions are global offsets, including separators."""

    def __init__(self, passages: Sequence[bytes]):
        self.lengths = np.array([len(passage) for passage in passages])
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]
        self.ends = self.starts + self.lengths
        joined = np.frombuffer(b"\0".join([*passages, b""]), np.uint8)
        self.text = joined.astype(np.uint16) + _FIRST_BYTE
        self.text[self.ends], self.text[-1] = _SEPARATOR, _END

        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]
        self.run_starts = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(self.run_starts, append=len(suffix_array))
        self.run_end_samples = suffix_array[self.run_starts + run_lengths - 1]

        # The LF mapping sends each run to consecutive rows, ordered by symbol.
        symbol_order = np.argsort(bwt[self.run_starts], kind="stable")
        self.run_targets = np.empty_like(symbol_order)
        self.run_above = np.empty_like(symbol_order)
        self.run_targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        self.run_above[symbol_order] = np.roll(symbol_order, 1)

        # Separators sort first. Each passage's scan starts at the row of its own separator.
        self.end_rows = np.argsort(suffix_array[: len(passages)])
        self.end_pointers = suffix_array[self.end_rows - 1]

    def matching_statistics(self) -> MatchingStatistics:
        """Compute matching statistics for all passages in one vectorised right-to-left scan.

        Within a run, the previous row has the same preceding symbol, so the match grows by one. At
        a run start, the pointer jumps to the end sample of ``run_above`` and the match length is
        recomputed.
        """
        size = len(self.text)
        rows = np.empty(size, np.int64)
        pointers = np.empty(size, np.int64)
        is_jump = np.ones(size, bool)
        rows[self.ends], pointers[self.ends] = self.end_rows, self.end_pointers

        position = self.ends[np.argsort(-self.lengths)]
        row, pointer = rows[position], pointers[position]
        for num_active in len(self.lengths) - np.cumsum(np.bincount(self.lengths))[:-1]:
            position = position[:num_active] - 1
            row = row[:num_active]
            run = np.searchsorted(self.run_starts, row, side="right") - 1
            run_offset = row - self.run_starts[run]
            sample = self.run_end_samples[self.run_above[run]]
            pointer = np.where(run_offset > 0, pointer[:num_active], sample) - 1
            row = self.run_targets[run] + run_offset
            rows[position], pointers[position], is_jump[position] = (
                row,
                pointer,
                run_offset == 0,
            )

        pointers %= size
        jumps = np.flatnonzero(is_jump)
        match_ends = self._match_ends(jumps, pointers[jumps])
        lengths = np.repeat(match_ends, np.diff(jumps, prepend=-1)) - np.arange(size)
        return MatchingStatistics(rows, pointers, lengths)

    def _match_ends(self, positions: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        """Return where each position stops matching its pointer, at a mismatch or passage end."""
        ends = positions.copy()
        active = np.arange(len(positions))
        while len(active):
            symbols = self.text[positions]
            is_match = (symbols == self.text[pointers]) & (symbols >= _FIRST_BYTE)
            active = active[is_match]
            positions = positions[is_match] + 1
            pointers = pointers[is_match] + 1
            ends[active] = positions
        return ends

    def later_matches(
        self, ranks: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the spans (passage, start, end) that duplicate text in a lower-ranked passage.

        Every substring of ``min_length`` in a span occurs in such a passage. Its occurrences occupy
        consecutive BWT rows, with adjacent rows sharing a prefix of at least that length.
        """
        stats = self.matching_statistics()
        passage_ids = np.repeat(np.arange(len(ranks)), self.lengths + 1)
        rank_by_row = np.empty(len(passage_ids), ranks.dtype)
        is_group_start = np.empty(len(passage_ids), bool)
        rank_by_row[stats.row] = ranks[passage_ids]
        is_group_start[stats.row] = stats.length < min_length
        min_ranks = np.minimum.reduceat(rank_by_row, np.flatnonzero(is_group_start))
        is_duplicate = (min_ranks[np.cumsum(is_group_start) - 1] < rank_by_row)[
            stats.row
        ]
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        offsets = self.starts[passage_ids[starts]]
        return passage_ids[starts], starts - offsets, stops - offsets + min_length - 1
