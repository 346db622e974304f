"""Exact substring deduplication across documents, using run-length suffix indexes.

No task can index a whole corpus, and indexing arbitrary shards would miss cross-shard matches, so
text is first shuffled to co-locate potential matches:

1. Each chunk of documents reports the anchors of its windows. An anchor found in only one document
   can't be part of a match. Every other anchor is assigned a *group* (the ``homes`` column),
   derived from a block of one document that contains it. The anchors of a duplicated passage
   resolve to the same group, so the passage is shuffled in one piece.
2. Each chunk shuffles its passages by group, which co-locates all occurrences of a window. Passages
   with an *overloaded* anchor (a hot key) are grouped only with their exact duplicates, so no group
   grows with the corpus.
3. Each task builds run-length indexes over its groups' distinct passages, computes their matching
   statistics, and marks long matches with earlier documents.
4. The first occurrence of each overloaded passage is split into windows, which are hash-partitioned
   to find partial matches. A larger corpus has more overloaded anchors, but their duplicates add no
   work to this step.
5. The marked spans are shuffled back to their chunks and removed.

Hashes are used only for partitioning; matching compares the actual bytes. All data exchanged
between a chunk and a bucket of anchors or groups is packed into one row.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm import single_windows
from shelfcast.llm.anchors import WORD_BYTES, DocumentChunk, AnchorRuns
from shelfcast.llm.arrays import (
    run_start_mask,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
)
from shelfcast.llm.execution import encode_utf8
from shelfcast.llm.run_length_index import RunLengthIndex
from shelfcast.operators.partitioning import get_shuffle_partitions

# The size of the document block that defines a group. Also bounds the windows per passage.
_BLOCK_BYTES = 512
_MAX_CHUNKS_PER_TASK = 32
_NO_GROUP = 0
_OVERLOADED = -1

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_ADDRESS_FIELDS = {"chunk": pa.int32(), "bucket": pa.int32(), "anchors": _INTS}
_REPORT_SCHEMA = pa.schema(
    _ADDRESS_FIELDS | {"bids": _INTS, "loads": _INTS, "shared": pa.list_(pa.bool_())}
)
_REPLY_SCHEMA = pa.schema(_ADDRESS_FIELDS | {"homes": _INTS})
_PASSAGE_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "bucket": pa.int32(),
        "homes": _INTS,
        "texts": pa.list_(pa.binary()),
    }
    | {"counts": _INTS, "ranks": _LONGS, "starts": _LONGS}
)
# A row holds either spans for a chunk, or packed windows for the bucket whose id is in ``chunk``.
_SPAN_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "starts": _LONGS, "ends": _LONGS, "windows": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
    }
)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


Span = tuple[int, int, int]
Batches = Iterator[pa.RecordBatch]


def _group_spans_by_chunk(spans: Iterable[Span]) -> pa.RecordBatch:
    """Group (chunk, start, end) spans into one row per chunk."""
    bounds_by_chunk = defaultdict(list)
    for chunk, start, end in spans:
        bounds_by_chunk[chunk].append((start, end))
    return _to_record_batch(
        [(chunk, *zip(*bounds), b"") for chunk, bounds in bounds_by_chunk.items()],
        _SPAN_SCHEMA,
    )


class _PassageGroups:
    """Distinct passages by group, each with its locations in the earliest document that has it."""

    def __init__(self):
        self.firsts: dict[int, dict[bytes, tuple[int, list[tuple[int, int]]]]] = (
            defaultdict(dict)
        )

    def take_in(self, batch: pa.RecordBatch) -> Iterator[Span]:
        """Add a batch of passages and yield the spans that fully duplicate an earlier passage."""
        for chunk, _, group_ids, texts, counts, ranks, starts in zip(
            *batch.to_pydict().values()
        ):
            occurrences = zip(ranks, starts)
            for group_id, text, count in zip(group_ids, texts, counts):
                for rank, offset in islice(occurrences, count):
                    min_rank, locations = self.firsts[group_id].setdefault(
                        text, (rank, [])
                    )
                    if rank == min_rank:
                        locations.append((chunk, offset))
                    elif rank > min_rank:
                        yield chunk, offset, offset + len(text)
                    else:
                        self.firsts[group_id][text] = (rank, [(chunk, offset)])
                        yield from (
                            (dup_chunk, start, start + len(text))
                            for dup_chunk, start in locations
                        )

    def _shards(self, index_bytes: int) -> Iterator[list[tuple]]:
        """Pack whole groups with multiple passages into shards of about ``index_bytes``."""
        shard, size = [], 0
        for group_id, passages in self.firsts.items():
            if group_id == _OVERLOADED or len(passages) == 1:
                continue
            shard += [
                (text, rank, locations) for text, (rank, locations) in passages.items()
            ]
            size += sum(map(len, passages))
            if size >= index_bytes:
                yield shard
                shard, size = [], 0
        if shard:
            yield shard

    def matches(self, window_size: int, index_bytes: int) -> Iterator[Span]:
        """Yield the spans of first occurrences that match part of an earlier passage."""
        for shard in self._shards(index_bytes):
            texts, ranks, locations = zip(*shard)
            match_spans = RunLengthIndex(texts).later_matches(
                np.array(ranks), window_size
            )
            for passage, start, end in zip(
                *(column.tolist() for column in match_spans)
            ):
                yield from (
                    (chunk, offset + start, offset + end)
                    for chunk, offset in locations[passage]
                )

    def crowded(self, batch_bytes: int) -> Iterator[list[single_windows.Occurrence]]:
        """Yield first occurrences of overloaded passages, in batches of about ``batch_bytes``."""
        batch, size = [], 0
        for text, (rank, locations) in self.firsts.get(_OVERLOADED, {}).items():
            for chunk, offset in locations:
                batch.append((text, rank, chunk, offset))
                size += len(text)
                if size >= batch_bytes:
                    yield batch
                    batch, size = [], 0
        if batch:
            yield batch


def _hash_to_group(text: bytes, seed: int = 0) -> int:
    return xxhash.xxh32_intdigest(text, seed) >> 1


@dataclass(frozen=True)
class _SubstringSearch:
    """Executor-side logic for steps 1 to 4."""

    window: int
    buckets: int
    max_load: int
    index_bytes: int

    def _keys(self, runs: AnchorRuns) -> np.ndarray:
        """Pack each anchor's bucket and low 32 bits. A collision only shuffles extra text."""
        bucket = (runs.anchor >> np.uint64(32)).astype(np.int64) % self.buckets
        return (bucket << 32) | runs.anchor.astype(np.uint32)

    def report(self, docs: pa.Table) -> pa.Table:
        """Return a chunk's distinct anchors by bucket, each with a candidate group (``bids``)."""
        chunk = DocumentChunk(docs)
        runs = chunk.runs(self.window)
        keys = self._keys(runs)
        order = np.argsort(keys)
        key_starts = np.flatnonzero(run_start_mask(keys[order]))
        keys, rows = keys[order[key_starts]], runs.row[order]
        block = (runs.start[order] - chunk.offsets[rows]) // _BLOCK_BYTES
        candidates = (mix64(chunk.ranks).view(np.int64)[rows] + block).astype(np.int32)
        loads = 1 + (runs.stop - runs.start)[order] // self.window
        columns = (
            keys.astype(np.int32),
            np.minimum.reduceat(candidates, key_starts),
            np.add.reduceat(loads, key_starts).astype(np.int32),
            np.minimum.reduceat(rows, key_starts)
            < np.maximum.reduceat(rows, key_starts),
        )
        bucket_starts = np.flatnonzero(run_start_mask(keys >> 32))
        list_columns = [
            to_list_array(column, np.append(bucket_starts, len(keys)))
            for column in columns
        ]
        chunk_ids = np.full(len(bucket_starts), docs["chunk"][0].as_py())
        return pa.table(
            [chunk_ids, keys[bucket_starts] >> 32, *list_columns], schema=_REPORT_SCHEMA
        )

    def reply(self, reports: pa.Table) -> pa.Table:
        """Assign groups to a bucket's repeated anchors, for each chunk that reported them."""
        sizes = pc.list_value_length(reports["anchors"]).to_numpy()
        anchors = flatten_lists(reports["anchors"])
        _, anchor_idx, chunk_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        candidates = flatten_lists(reports["bids"]).astype(np.int64) << 32
        min_candidates = np.full(len(chunk_counts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_candidates,
            anchor_idx,
            candidates | np.repeat(reports["chunk"].to_numpy(), sizes),
        )
        group_ids = (mix64(min_candidates) >> np.uint64(33)).astype(np.int32) | 1
        group_ids[
            np.bincount(anchor_idx, flatten_lists(reports["loads"])) > self.max_load
        ] = _OVERLOADED
        is_repeated = (chunk_counts[anchor_idx] > 1) | flatten_lists(reports["shared"])
        offsets = lengths_to_offsets(is_repeated)[lengths_to_offsets(sizes)]
        list_columns = [
            to_list_array(column[is_repeated], offsets)
            for column in (anchors, group_ids[anchor_idx])
        ]
        assignments = pa.table(
            [reports["chunk"], reports["bucket"], *list_columns], schema=_REPLY_SCHEMA
        )
        return assignments.filter(np.diff(offsets) > 0)

    def _stretches(
        self, chunk: DocumentChunk, assignments: pa.Table
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return maximal ranges of windows in the same group, as (group id, rank, start, stop)."""
        runs = chunk.runs(self.window)
        sizes = pc.list_value_length(assignments["anchors"]).to_numpy()
        assigned_keys = (
            np.repeat(assignments["bucket"].to_numpy(), sizes).astype(np.int64) << 32
        )
        assigned_keys |= flatten_lists(assignments["anchors"]).view(np.uint32)
        key_idx = pc.index_in(self._keys(runs), pa.array(assigned_keys))
        group_ids = (
            pc.list_flatten(assignments["homes"])
            .take(key_idx)
            .fill_null(_NO_GROUP)
            .to_numpy()
        )
        first_idx = np.flatnonzero(
            run_start_mask(group_ids)
            | run_start_mask(runs.row)
            | (group_ids == _OVERLOADED)
        )
        last_idx = np.append(first_idx[1:], len(group_ids)) - 1
        first_idx, last_idx = (
            first_idx[group_ids[first_idx] != _NO_GROUP],
            last_idx[group_ids[first_idx] != _NO_GROUP],
        )
        columns = (
            group_ids[first_idx],
            chunk.ranks[runs.row[first_idx]],
            runs.start[first_idx],
            runs.stop[last_idx],
        )
        return zip(*(column.tolist() for column in columns))

    def send(self, docs: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return a chunk's distinct passages with their groups and occurrences, by group bucket."""
        if not len(assignments):
            return _PASSAGE_SCHEMA.empty_table()
        chunk = DocumentChunk(docs)
        chunk_id = docs["chunk"][0].as_py()
        passages = defaultdict(list)
        overloaded = defaultdict(list)
        for group_id, rank, start, stop in self._stretches(chunk, assignments):
            for offset in range(start, stop, 2 * _BLOCK_BYTES):
                text = chunk.data[
                    offset : min(offset + 2 * _BLOCK_BYTES, stop) + self.window - 1
                ]
                (
                    overloaded[text]
                    if group_id == _OVERLOADED
                    else passages[group_id, text]
                ).append((rank, offset))
        for text, occurrences in overloaded.items():
            # Deduplicate within the chunk under a salted key. Only the first is compared globally.
            earliest = [
                (rank, offset)
                for rank, offset in occurrences
                if rank == occurrences[0][0]
            ]
            if len(earliest) < len(occurrences):
                passages[_hash_to_group(text, chunk_id + 1), text] += occurrences
            passages[_OVERLOADED, text] = earliest
        passages_by_bucket, rows = defaultdict(list), []
        for (group_id, text), occurrences in passages.items():
            partition_key = (
                _hash_to_group(text) if group_id == _OVERLOADED else group_id
            )
            passages_by_bucket[(partition_key >> 1) % self.buckets].append(
                (group_id, text, occurrences)
            )
        for bucket, bucket_passages in passages_by_bucket.items():
            group_ids, texts, occurrences = zip(*bucket_passages)
            ranks, starts = zip(*chain.from_iterable(occurrences))
            rows.append(
                (
                    chunk_id,
                    bucket,
                    group_ids,
                    texts,
                    list(map(len, occurrences)),
                    ranks,
                    starts,
                )
            )
        return pa.table(_to_record_batch(rows, _PASSAGE_SCHEMA))

    def mark(self, batches: Batches) -> Batches:
        """Yield a bucket's duplicate spans, and the windows that need another shuffle."""
        groups = _PassageGroups()
        for batch in batches:
            yield _group_spans_by_chunk(groups.take_in(batch))
        yield _group_spans_by_chunk(groups.matches(self.window, self.index_bytes))
        for passages in groups.crowded(self.index_bytes):
            windows = single_windows.extract_windows(passages, self.window)
            is_duplicate = single_windows.is_duplicate_window(windows)
            yield _group_spans_by_chunk(
                single_windows.merge_windows_into_spans(windows[is_duplicate])
            )
            partitions = single_windows.partition_by_bucket(
                windows[~is_duplicate], self.buckets
            )
            yield _to_record_batch(
                [(bucket, [], [], packed) for bucket, packed in partitions],
                _SPAN_SCHEMA,
            )

    def settle(self, marked: pa.Table) -> pa.Table:
        """Combine one chunk's marked spans with the duplicates among one bucket's windows."""
        packed = b"".join(marked["windows"].to_pylist())
        windows = np.frombuffer(packed, single_windows.window_record_dtype(self.window))
        window_spans = _group_spans_by_chunk(
            single_windows.merge_windows_into_spans(
                windows[single_windows.is_duplicate_window(windows)]
            )
        )
        bounds = flatten_lists(marked["starts"]), flatten_lists(marked["ends"])
        marked_spans = _to_record_batch(
            [(marked["chunk"][0].as_py(), *bounds, b"")], _SPAN_SCHEMA
        )
        return pa.Table.from_batches([marked_spans, window_spans])


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the bytes covered by any of ``spans`` from a chunk's documents."""
    chunk = DocumentChunk(docs)
    starts = np.sort(flatten_lists(spans["starts"]))
    ends = np.sort(flatten_lists(spans["ends"]))
    rows = chunk.rows_at(starts)
    is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
    bounds = (
        np.column_stack([starts[is_span_start], ends[np.roll(is_span_start, -1)]])
        .ravel()
        .tolist()
    )
    bound_offsets = 2 * np.searchsorted(
        rows[is_span_start], np.arange(len(chunk.offsets))
    )
    offsets, results = chunk.offsets.tolist(), []
    for row, doc_id in enumerate(chunk.ids.to_pylist()):
        doc_start, doc_end, doc_bounds = (
            offsets[row],
            offsets[row + 1],
            bounds[bound_offsets[row] : bound_offsets[row + 1]],
        )
        kept_bytes = b"".join(
            chunk.data[start:stop]
            for start, stop in batched([doc_start, *doc_bounds, doc_end], 2)
        )
        results.append(
            (
                doc_id,
                doc_end - doc_start,
                list(batched((offset - doc_start for offset in doc_bounds), 2)),
                kept_bytes,
            )
        )
    return pa.table(_to_record_batch(results, _RESULT_SCHEMA))


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    chunk_bytes: int = 4 << 20,
    index_bytes: int = 1 << 19,
    max_load: int = 2048,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches may overlap, never cross document boundaries, and are
    computed on the original input. Returns one row per input row: ``id_col`` (an integer),
    ``n_bytes``, ``removed`` (the maximal spans, as start and end) and ``kept_bytes``, which may be
    cut mid-character.

    Null texts are treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Null ids sort last. Other columns are ignored.

    The last three parameters bound task memory and don't affect the result: ``chunk_bytes`` is the
    text size per chunk, ``index_bytes`` the text size per index, and ``max_load`` the occurrence
    count above which an anchor is overloaded.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), encode_utf8(text_col).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + min_bytes)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(math.ceil(total_bytes / chunk_bytes), 2 * parallelism)
    num_partitions = max(
        get_shuffle_partitions(docs), num_chunks // _MAX_CHUNKS_PER_TASK
    )
    search = _SubstringSearch(min_bytes, num_chunks, max_load, index_bytes)

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartitionById(num_partitions, key).groupBy(key)

    def mark_duplicates(batches: Batches) -> Batches:
        return search.mark(batches)

    # The three steps that read the chunks reuse a single shuffle of the text.
    chunk_id = F.pmod(F.xxhash64("doc", "text"), F.lit(num_chunks)).cast("int")
    chunks = repartition_and_group(texts.withColumn("chunk", chunk_id), "chunk")
    reports = chunks.applyInArrow(
        lambda table: search.report(table), from_arrow_schema(_REPORT_SCHEMA)
    )
    assignments = repartition_and_group(reports, "bucket").applyInArrow(
        lambda table: search.reply(table), from_arrow_schema(_REPLY_SCHEMA)
    )
    passages = chunks.cogroup(repartition_and_group(assignments, "chunk")).applyInArrow(
        lambda left, right: search.send(left, right), from_arrow_schema(_PASSAGE_SCHEMA)
    )
    marked = repartition_and_group(passages, "bucket").applyInArrow(
        mark_duplicates, from_arrow_schema(_SPAN_SCHEMA)
    )
    spans = repartition_and_group(marked, "chunk").applyInArrow(
        lambda table: search.settle(table), from_arrow_schema(_SPAN_SCHEMA)
    )
    result = chunks.cogroup(repartition_and_group(spans, "chunk")).applyInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )
    return result.withColumnRenamed("doc", id_col)
