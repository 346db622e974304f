"""A word-to-token-id lexicon, stored as a minimal acyclic transducer in a memory-mapped file.

Words share prefixes as in a trie. Each id is emitted on the earliest arc where it is common to all
words using that arc, so that words can share suffixes too: states with identical transitions and
outputs are deduplicated.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import concat_lists, lengths_to_offsets

# This byte never occurs in UTF-8. It terminates every word, so a single final state is enough.
_END_OF_WORD = b"\xff"
_NUM_LABELS = 256

TokenIds = tuple[int, ...]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Serialize ``entries`` to a lexicon file: an Arrow table of arcs sorted by state and label."""
    ids_by_word = {word + _END_OF_WORD: tuple(ids) for word, ids in entries.items()}
    states: dict[tuple[tuple[int, int, TokenIds], ...], int] = {(): 0}

    def build_state(words: list[bytes], depth: int) -> tuple[int, TokenIds]:
        """Return the state after ``depth`` bytes of ``words``, and their common token id prefix."""
        if len(words[0]) == depth:
            return 0, ids_by_word[words[0]]
        branches = groupby(words, key=lambda word: word[depth])
        arcs = [
            (label, *build_state(list(branch), depth + 1)) for label, branch in branches
        ]
        prefix = (
            commonprefix([ids for _, _, ids in arcs]) if len(arcs) > 1 else arcs[0][2]
        )
        state = tuple(
            (label, target, ids[len(prefix) :]) for label, target, ids in arcs
        )
        return states.setdefault(state, len(states)), prefix

    # The start state has no incoming arcs, so its arcs keep all their ids. It is numbered last.
    branches = groupby(sorted(ids_by_word), key=lambda word: word[0])
    start_state = tuple(
        (label, *build_state(list(branch), 1)) for label, branch in branches
    )
    keys, targets, outputs = [], [], []
    for state_id, arcs in enumerate([*states, start_state]):
        for label, target, ids in arcs:
            keys.append(state_id * _NUM_LABELS + label)
            targets.append(target)
            outputs.append(ids)
    schema = pa.schema(
        {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch([keys, targets, outputs], schema=schema))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A lexicon file, memory-mapped so that workers on the same machine share its pages."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.keys = arcs["key"].to_numpy()
        self.targets = arcs["target"].to_numpy()
        self.outputs = arcs["ids"]
        self.start = int(self.keys[-1]) // _NUM_LABELS if len(arcs) else 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the ``words`` found in the lexicon, and the token ids of those words.

        The traversal is vectorized: all words advance through the transducer one byte per step.
        """
        terminated = pc.binary_join_element_wise(
            words.cast(pa.binary()), b"", _END_OF_WORD
        )
        lengths = pc.binary_length(terminated).to_numpy()
        labels = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, lengths.sum())
        arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)

        active = np.arange(len(words) if self.start else 0)
        position = lengths_to_offsets(lengths)[active]
        state = np.full(len(active), self.start)
        while len(active):
            key = state * _NUM_LABELS + labels[position]
            arcs[position] = arc = np.searchsorted(self.keys[:-1], key)
            has_arc = self.keys[arc] == key
            state = self.targets[arc]
            is_known[active[has_arc & (state == 0)]] = True
            has_next = has_arc & (state != 0)
            active = active[has_next]
            position = position[has_next] + 1
            state = state[has_next]

        outputs = self.outputs.take(arcs[np.repeat(is_known, lengths)])
        return is_known, concat_lists(outputs, lengths_to_offsets(lengths[is_known]))
