"""Byte-pair encoding (BPE) and decoding of a corpus.

Spark computes word frequencies. BPE merges for the most frequent words are precomputed into a
lexicon that every executor memory-maps; other words are merged on the fly. The lexicon only affects
performance: token ids always match those of the ``tokenizers`` library.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    interleave,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
)
from shelfcast.llm.execution import bounded_batches, step
from shelfcast.llm.lexicon import Lexicon, compile_lexicon
from shelfcast.llm.vocabulary import Vocabulary, WordSplitter

MAX_LEXICON_WORD_BYTES = 48

Arrays = Iterator[pa.Array]


class _Distinct(NamedTuple):
    """Dictionary-encoded string lists, where ``numbers`` indexes into the distinct ``values``."""

    values: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "_Distinct":
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lists.offsets.to_numpy()
        )

    def gather(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each list, given the token ids of each distinct value."""
        return concat_lists(ids.take(self.numbers), self.offsets)

    def count(self, list_counts: np.ndarray) -> np.ndarray:
        """Count the occurrences of each distinct value, weighted by each list's frequency."""
        return np.bincount(self.numbers, np.repeat(list_counts, np.diff(self.offsets)))


def _pre_tokenize(
    texts: pa.Array, splitter: WordSplitter
) -> tuple[_Distinct, _Distinct]:
    """Split ``texts`` into whitespace-delimited segments, and each distinct segment into words."""
    segments = _Distinct.of(pc.ascii_split_whitespace(texts))
    return segments, _Distinct.of(splitter.split(segments.values))


def _sanitize_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def count_words(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Return the ``count`` of each ``word``, using the vocabulary's splitting and normalization."""
    splitter = vocabulary.splitter

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chain.from_iterable(
            bounded_batches(batch["text"]) for batch in batches
        ):
            segments, words = _pre_tokenize(texts, splitter)
            counts = words.count(segments.count(np.ones(len(texts))))
            yield pa.record_batch(
                {"word": words.values, "count": counts.astype(np.int64)}
            )

    partial_counts = docs.select(_sanitize_utf8(text_col).alias("text")).mapInArrow(
        count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_frequent_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Return repeated words above the lowest frequency cutoff that keeps at most ``max_words``."""
    predicate = f"count > 1 AND octet_length(word) <= {MAX_LEXICON_WORD_BYTES}"
    candidates = step(counts.where(predicate), "word-counts")
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = candidates.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    selected = candidates.where(F.col("count") > int(excluded_counts.max(initial=0)))
    return (
        selected.select(F.col("word").cast("binary"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec backed by a vocabulary and a broadcast lexicon file, cached as ``lexicon_name``."""

    vocabulary: Vocabulary
    lexicon: Broadcast
    lexicon_name: str

    def _mapped_lexicon(self) -> Lexicon:
        """Memory-map the lexicon from a local file written by the first task on each executor."""
        path = Path(SparkFiles.getRootDirectory(), self.lexicon_name)
        if not path.exists():
            path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = path.with_suffix(f".{uuid.uuid4().hex}")
            temp_path.write_bytes(self.lexicon.value)
            temp_path.replace(path)
        return Lexicon(str(path))

    def _word_ids(self, words: pa.Array, lexicon: Lexicon) -> pa.ListArray:
        in_lexicon, cached_ids = lexicon.look_up(words)
        return interleave(
            in_lexicon, cached_ids, self.vocabulary.merge_all(words.filter(~in_lexicon))
        )

    def _encode(self, batches: Arrays) -> Arrays:
        lexicon = self._mapped_lexicon()
        for texts in chain.from_iterable(map(bounded_batches, batches)):
            segments, words = _pre_tokenize(texts, self.vocabulary.splitter)
            yield segments.gather(words.gather(self._word_ids(words.values, lexicon)))

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self.vocabulary.tokens
        flat_ids = ids.flatten()
        is_known = pc.is_in(
            flat_ids, pc.indices_nonzero(tokens.is_valid()).cast(flat_ids.type)
        )
        offsets = lengths_to_offsets(is_known.to_numpy(False))[
            lengths_to_offsets(ids.value_lengths())
        ]
        return pc.binary_join(
            to_list_array(tokens.take(flat_ids.filter(is_known)), offsets), " "
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without adding special tokens, truncating or padding.

        Null text yields an empty array. Special tokens in the text map to their own ids, and
        invalid UTF-8 bytes are treated as U+FFFD.
        """

        def encode(batches: Arrays) -> Arrays:
            return self._encode(batches)

        return F.arrow_udf(encode, "array<int>")(_sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to their vocabulary tokens, joined by spaces.

        Special tokens are kept. Null and unknown ids are skipped; a null list is treated as empty.
        """

        def decode(batches: Arrays) -> Arrays:
            return map(self._decode, chain.from_iterable(map(bounded_batches, batches)))

        return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""

        def round_trip(batches: Arrays) -> Arrays:
            for ids in self._encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return F.arrow_udf(round_trip, "ids array<int>, decoded string")(
            _sanitize_utf8(text)
        )


def build_corpus_codec(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    max_words: int = 300_000,
) -> BytePairCodec:
    """Build a codec with a lexicon of up to ``max_words`` of the most frequent words in ``docs``."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    words = _select_frequent_words(count_words(docs, vocabulary, text_col), max_words)
    content = compile_lexicon(
        dict(zip(words.to_pylist(), vocabulary.merge_all(words).to_pylist()))
    )
    name = f"lexicon-{hashlib.sha256(content).hexdigest()}.arrow"
    return BytePairCodec(vocabulary, spark.sparkContext.broadcast(content), name)
