"""Cluster near-duplicate embeddings with a multi-pass sorted neighbourhood search.

Each pass sorts the vectors by a 63-bit random hyperplane hash, which places similar vectors close
together, and compares each vector with its neighbours in a sliding window. Vectors that share a
hash prefix form a run. Runs larger than the window are also compared in full, so pairs in dense
regions aren't missed. All comparisons happen in tiles, each a pair of blocks of the sorted order.

A pair is counted only in the first pass that compares it. Tiles can therefore return link counts
and spanning edges without ever writing out the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import flatten_lists, to_list_array
from shelfcast.llm.components import connected_components, find_component_roots
from shelfcast.llm.execution import materialize_and_count, step
from shelfcast.operators.partitioning import get_shuffle_partitions

_KEY_BITS = 63
_WINDOWS_PER_BLOCK = 8

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortedNeighborhoodSettings:
    """Recall and cost settings for the sorted neighbourhood search.

    The number of passes is chosen so that a pair exactly at the threshold is found with probability
    ``recall``; more similar pairs have higher recall. ``passes_at_once`` limits how many copies of
    the vectors are shuffled at a time. Counting links in a run of k distinct vectors takes k * k
    dot products. With ``whole_runs`` disabled the cost is linear, but vectors in dense regions are
    linked only within their windows.
    """

    window: int = 256
    recall: float = 0.999
    whole_runs: bool = True
    passes_at_once: int = 3
    seed: int = 0

    def run_bits(self, n_vectors: int) -> int:
        """Return the key prefix length that gives runs of about one window for uniform vectors."""
        return math.ceil(math.log2(max(1, n_vectors / self.window)))

    def count(self, n_vectors: int, threshold: float) -> int:
        """Return the number of passes needed to reach the target recall."""
        p_match = (1 - math.acos(threshold) / math.pi) ** self.run_bits(n_vectors)
        return (
            1
            if p_match == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-p_match))
        )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vector matrix for each dimension, rescaled to avoid overflow."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _sort_keys(n_passes: int, seed: int) -> Column:
    """Compute each vector's random hyperplane sort key for every pass."""

    @F.arrow_udf("array<long>")
    def sort_keys(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), n_passes), np.int64)
        for rows, matrix in _group_by_dimension(vectors):
            for pass_id in range(n_passes):
                rng = np.random.default_rng([seed, pass_id])
                sign_bits = (
                    matrix @ rng.standard_normal((matrix.shape[1], _KEY_BITS)) > 0
                )
                keys[rows, pass_id] = sign_bits @ (1 << np.arange(_KEY_BITS))
        return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * n_passes)

    return sort_keys("vector")


def _rank_vectors(
    vectors: DataFrame,
    n_vectors: int,
    n_passes: int,
    search: SortedNeighborhoodSettings,
) -> DataFrame:
    """Compute each vector's rank in every pass, along with the first and last rank of its run."""
    pass_keys = F.posexplode(_sort_keys(n_passes, search.seed)).alias("pass", "key")
    keys = step(vectors.select("slot", pass_keys), "sort-keys")
    order = ("pass", "key", "slot")
    ordered = keys.repartitionByRange(
        get_shuffle_partitions(keys), *order
    ).sortWithinPartitions(*order)
    numbered = step(
        ordered.withColumn("number", F.monotonically_increasing_id()), "sorted-keys"
    )

    partition_id = F.shiftright("number", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    position = F.lit(list(offsets))[partition_id] + F.col("number") % (1 << _ROW_BITS)
    run = (
        F.shiftright("key", _KEY_BITS - search.run_bits(n_vectors))
        if search.whole_runs
        else position
    )
    rank = position - F.col("pass").cast("long") * n_vectors
    ranked = numbered.select("slot", "pass", rank.alias("rank"), run.alias("run"))

    run_bounds = F.min("rank").alias("low"), F.max("rank").alias("high")
    runs = step(ranked.groupBy("pass", "run").agg(*run_bounds), "key-runs")
    pass_ranks = F.sort_array(F.collect_list(F.struct("pass", "rank", "low", "high")))
    return (
        ranked.join(runs, ["pass", "run"])
        .groupBy("slot")
        .agg(pass_ranks.alias("places"))
    )


def _assign_tiles(
    ranked: DataFrame, pass_ids: tuple[int, ...], n_vectors: int, window: int
) -> DataFrame:
    """Replicate each vector to every tile in which it has a neighbour, for the given passes."""
    block_size = window * _WINDOWS_PER_BLOCK
    first = f"greatest(0, least(low, rank - {window})) DIV {block_size}"
    last = f"least({n_vectors - 1}, greatest(high, rank + {window})) DIV {block_size}"
    per_pass = ranked.select(
        "*", F.inline(F.slice("places", pass_ids[0] + 1, len(pass_ids)))
    )
    return per_pass.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS other"
    ).selectExpr(
        "pass",
        f"least(other, rank DIV {block_size}) AS left_block",
        f"greatest(other, rank DIV {block_size}) AS right_block",
        "slot",
        "node",
        "copies",
        "vector",
        "slice(places.rank, 1, pass + 1) AS ranks",
        "slice(places.low, 1, pass + 1) AS runs",
    )


def _compare_tile(tile: pa.Table, threshold: float, window: int) -> pa.Table:
    """Return the new link count and tile-local component root of each vector with new links."""
    ranks = flatten_lists(tile["ranks"]).reshape(len(tile), -1).T
    runs = flatten_lists(tile["runs"]).reshape(len(tile), -1).T
    block_ids = ranks[-1] // (window * _WINDOWS_PER_BLOCK)
    copies = tile["copies"].to_numpy()
    all_rows = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    roots = all_rows

    def is_candidate_pair(pass_id: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        in_window = np.abs(ranks[pass_id, src] - ranks[pass_id, dst]) <= window
        return in_window | (runs[pass_id, src] == runs[pass_id, dst])

    for rows, matrix in _group_by_dimension(tile["vector"].combine_chunks()):
        norms = np.linalg.norm(matrix, axis=1)
        left = np.flatnonzero(block_ids[rows] == tile["left_block"][0].as_py())
        right = np.flatnonzero(block_ids[rows] == tile["right_block"][0].as_py())
        for chunk in np.array_split(left, _WINDOWS_PER_BLOCK):
            similarities = (
                matrix[chunk] @ matrix[right].T / np.outer(norms[chunk], norms[right])
            )
            src, dst = np.nonzero(similarities >= threshold)
            src, dst = rows[chunk[src]], rows[right[dst]]
            is_new = (ranks[-1, src] < ranks[-1, dst]) & is_candidate_pair(-1, src, dst)
            for pass_id in range(len(ranks) - 1):
                src, dst = src[is_new], dst[is_new]
                is_new = ~is_candidate_pair(pass_id, src, dst)
            src, dst = src[is_new], dst[is_new]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = find_component_roots(
                len(tile), np.append(all_rows, src), np.append(roots, dst)
            )
    columns = {
        "slot": tile["slot"],
        "node": tile["node"],
        "root": tile["node"].take(roots),
    }
    return pa.table(columns | {"links": link_counts}).filter(link_counts > 0)


def _find_similarity_links(
    vectors: DataFrame,
    n_vectors: int,
    threshold: float,
    search: SortedNeighborhoodSettings,
) -> DataFrame:
    """Run all passes over ``n_vectors`` distinct vectors and union the per-tile results."""
    n_passes = search.count(n_vectors, threshold)
    ranked = step(
        vectors.join(_rank_vectors(vectors, n_vectors, n_passes, search), "slot"),
        "placed-vectors",
    )
    results = []
    for pass_ids in batched(range(n_passes), search.passes_at_once):
        tiles = _assign_tiles(ranked, pass_ids, n_vectors, search.window)
        tile_links = tiles.groupBy("pass", "left_block", "right_block").applyInArrow(
            lambda tile: _compare_tile(tile, threshold, search.window),
            "slot long, node long, root long, links long",
        )
        results.append(step(tile_links, "vector-links"))
    return reduce(DataFrame.union, results)


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    search: SortedNeighborhoodSettings = SortedNeighborhoodSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``id_col`` (an integer), ``n_links`` (the number of other rows
    linked directly), ``component_id`` (the smallest id in the cluster) and ``kept``. Other columns
    are ignored. Similarity is computed in double precision.

    Identical vectors, including duplicate rows, link to each other and are deduplicated before the
    search. Vectors that are null, empty or all zero, or contain a null or non-finite element, have
    no links. Rows with a null id also have no links and are kept with a null ``component_id``.
    Vectors of different dimensions never link.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    df = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_valid = F.expr(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
        " AND exists(vector, x -> x != 0)"
    ).eqNullSafe(True)
    distinct = df.where(is_valid).groupBy("vector")
    distinct = distinct.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    vectors, n_vectors = materialize_and_count(
        distinct.withColumn("slot", F.monotonically_increasing_id()), "distinct-vectors"
    )

    links = _find_similarity_links(vectors, n_vectors, threshold, search)
    link_counts = links.groupBy("slot").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root").distinct())
    assignments = vectors.join(link_counts, "slot", "left").join(
        components, "node", "left"
    )
    valid_rows = df.where(is_valid).join(assignments, "vector")
    valid_rows = valid_rows.selectExpr(
        "id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    invalid_rows = df.where(~is_valid).selectExpr(
        "id", "0L AS n_links", "id AS component"
    )
    return valid_rows.union(invalid_rows).select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("component").alias("component_id"),
        F.expr("id <=> component AS kept"),
    )
