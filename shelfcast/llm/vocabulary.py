"""Pre-tokenisation and byte-pair encoding (BPE) for a vocabulary with end-of-word suffixes."""

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shelfcast.llm.arrays import interleave, to_list_array, lengths_to_offsets

# The only supported normaliser. Like the word pattern, it uses no context across whitespace.
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 upwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_HIDDEN_BYTES)
}

# Vectorised merging is quadratic in word length, so longer words use a priority queue.
_SHORT_WORD_BYTES = 32


def _join_with_trailing_spaces(segments: pa.Array) -> str:
    """Concatenate the segments, appending a space to each."""
    return " ".join([*segments.to_numpy(zero_copy_only=False), ""])


def _has_stable_unicode_category(character: str) -> bool:
    """Check whether the character was assigned in Unicode 3.2 and still has the same category."""
    return (
        "Cn"
        != unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
    )


class WordSplitter:
    """Splits text segments that contain no ASCII whitespace into normalised words."""

    def __init__(self, spec: dict):
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )[::-1]
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._gap_or_word = regex.compile(f" |{_WORD_PATTERN}")
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules_json = json.dumps(spec | empty_model)

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules_json)

    def split(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into words, treating special tokens as separate words."""
        needs_fallback = self._are_unusual(segments)
        fallback_words = [
            list(self._split_by_library(segment.as_py()))
            for segment in segments.filter(needs_fallback)
        ]
        batch_words = self._split_at_once(segments.filter(~needs_fallback))
        return interleave(
            needs_fallback, pa.array(fallback_words, batch_words.type), batch_words
        )

    def _are_unusual(self, segments: pa.Array) -> np.ndarray:
        """Flag segments with a special token or a character whose Unicode category is unstable."""
        text = _join_with_trailing_spaces(segments)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unstable = [
            code
            for code in np.flatnonzero(np.bincount(code_points))
            if not _has_stable_unicode_category(chr(code))
        ]
        needs_fallback = np.isin(code_points, unstable)
        needs_fallback[[match.start() for match in self._special.finditer(text)]] = True
        return (
            np.diff(np.cumsum(needs_fallback)[code_points == ord(" ")], prepend=0) > 0
        )

    def _split_at_once(self, segments: pa.Array) -> pa.ListArray:
        # The normaliser lowercases each character independently, so it never produces final sigma.
        normalized = unicodedata.normalize(
            "NFC", _join_with_trailing_spaces(segments)
        ).replace("Σ", "σ")
        matches = pa.array(self._gap_or_word.findall(normalized.lower()), pa.string())
        is_word = pc.not_equal(matches, " ").to_numpy(zero_copy_only=False)
        return to_list_array(
            matches.filter(is_word), np.append(0, np.cumsum(is_word)[~is_word])
        )

    def _split_by_library(self, segment: str) -> Iterator[str]:
        """Split using ``tokenizers``, whose Unicode data may differ for newer characters."""
        for i, part in enumerate(self._special.split(segment)):
            if i % 2:
                yield part
                continue
            normalized = self._rules.normalizer.normalize_str(part)
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(normalized):
                yield bytes(_SYMBOL_TO_BYTE[symbol] for symbol in word).decode()


class Vocabulary:
    """Tokens and merges from a ``tokenizers`` file for lowercase BPE with end-of-word suffixes."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        has_pattern = json.dumps(_WORD_PATTERN) in json.dumps(spec["pre_tokenizer"])
        if (
            not (suffix and has_pattern)
            or spec["normalizer"] != _NORMALIZER
            or spec["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-cased byte-level BPE with word ends"
            )
        vocab = model["vocab"]
        self.splitter = WordSplitter(spec)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._special_ids = {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        symbols = sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)
        self._inner_ids = [vocab[symbol] for symbol in symbols]
        self._final_ids = [vocab[symbol + suffix] for symbol in symbols]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self._merged_ids = [vocab[left + right] for left, right in merges]

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Encode ``words`` as token ids, equivalent to calling :meth:`merge` on each."""
        words = words.cast(pa.binary())
        is_special = pc.is_in(words, pa.array(list(self._special_ids), pa.binary()))
        is_long = pc.greater(pc.binary_length(words), _SHORT_WORD_BYTES)
        needs_fallback = pc.or_(is_special, is_long).to_numpy(zero_copy_only=False)
        batch_ids = self._merge_side_by_side(words.filter(~needs_fallback))
        fallback_ids = pa.array(
            map(self.merge, words.filter(needs_fallback).to_pylist()), batch_ids.type
        )
        return interleave(needs_fallback, fallback_ids, batch_ids)

    def _merge_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorised BPE merges by descending token count, one merge per word per pass."""
        counts = pc.binary_length(words).to_numpy().copy()
        offsets = lengths_to_offsets(counts)
        merged_ids = np.array(self._merged_ids)
        data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ids = np.take(self._inner_ids, data)
        last_idx = offsets[1:] - 1
        ids[last_idx] = np.take(self._final_ids, data[last_idx])
        for count in range(counts.max(initial=0), 1, -1):
            rows = np.flatnonzero(counts == count)
            positions = offsets[rows, None] + np.arange(count - 1)
            ranks = pc.index_in(
                (ids[positions] << 32 | ids[positions + 1]).ravel(), self._pairs
            )
            ranks = ranks.fill_null(len(merged_ids)).to_numpy().reshape(positions.shape)
            can_merge = ranks.min(axis=1) < len(merged_ids)
            rows = rows[can_merge]
            positions = positions[can_merge]
            ranks = ranks[can_merge]
            merge_idx = offsets[rows] + ranks.argmin(axis=1)
            ids[positions] = ids[positions + (positions > merge_idx[:, None])]
            ids[merge_idx], ids[offsets[rows] + count - 1] = (
                merged_ids[ranks.min(axis=1)],
                -1,
            )
            counts[rows] -= 1
        return to_list_array(ids[ids >= 0].astype(np.int32), lengths_to_offsets(counts))

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids, merging the lowest-ranked pair first (leftmost on ties).

        A priority queue of pairs keeps this O(n log n) for words of any length.
        """
        if word in self._special_ids:
            return [self._special_ids[word]]
        get_rank = self._ranks.get
        ids = [
            *map(self._inner_ids.__getitem__, word[:-1]),
            self._final_ids[word[-1]],
            None,
        ]
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 1))
        ranks = enumerate(map(get_rank, zip(ids, ids[1:])))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_idx[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = self._merged_ids[rank], None
            next_idx[left] = right = next_idx[right]
            prev_idx[right] = left
            if (rank := get_rank((ids[prev_idx[left]], ids[left]))) is not None:
                heapq.heappush(heap, (rank, prev_idx[left]))
            if (rank := get_rank((ids[left], ids[right]))) is not None:
                heapq.heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id is not None]
