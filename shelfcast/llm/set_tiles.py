"""Exact Jaccard matching within groups of shingle sets, for buckets unresolved by star comparisons.

Members outside a group's largest component are compared with all others, in tiles of bounded size.
Each tile is one matrix product and emits only component merges, so pairs are never written out.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import flatten_lists
from shelfcast.llm.components import EDGE_SCHEMA, find_component_roots
from shelfcast.llm.execution import step
from shelfcast.session import cached

# A tile is two blocks of about this many shingles. A minimum weight per set bounds the row count.
BLOCK_SHINGLES = 1 << 17
_MIN_WEIGHT = 256

_COLUMN_BATCH_SIZE = 4096


def meets_jaccard_threshold(overlap, sizes, threshold: Fraction):
    """Check Jaccard similarity >= ``threshold``, given the intersection size and summed sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )


def _count_pairwise_intersections(
    sizes: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes for the sets concatenated in ``shingles``."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]], _COLUMN_BATCH_SIZE
    )
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _merge_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = _count_pairwise_intersections(sizes, flatten_lists(tile["shingles"]))
    src, dst = np.nonzero(
        meets_jaccard_threshold(overlaps, np.add.outer(sizes, sizes), threshold)
    )
    components, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = components[
        find_component_roots(len(components), component_idx[src], component_idx[dst])
    ]
    return pa.table({"node": components, "component": roots}).filter(roots < components)


def find_links_within_groups(
    groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges connecting all components that have a pair of similar documents in a group.

    ``groups`` has (hub, doc, component) with multiple components per hub; ``shingle_sets`` has
    (doc, shingles).
    """
    weights = shingle_sets.selectExpr(
        "doc", f"greatest(size(shingles), {_MIN_WEIGHT}) AS weight"
    )
    by_component = groups.join(weights, "doc").groupBy("hub", "component")
    block_counts = by_component.agg(F.sum("weight").alias("weight")).groupBy("hub")
    block_counts = block_counts.agg(
        F.expr("max(struct(weight, component)).component AS largest"),
        F.expr(f"ceil(max(weight) / {BLOCK_SHINGLES}) AS inside"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES}) AS outside"),
    )
    # Blocks of the largest component are numbered last and are not compared with each other.
    block_expr = "if(component = largest, outside + pmod(hash(doc), inside), pmod(hash(doc), outside))"
    assignments = groups.join(block_counts, "hub").selectExpr(
        *groups.columns,
        f"{block_expr} AS own",
        "if(component = largest, outside, outside + inside) AS partners",
    )
    tiles = assignments.join(shingle_sets, "doc").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS other"
    )
    tiles = tiles.where("own != other").selectExpr(
        "hub",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "component",
        "shingles",
    )
    by_tile = tiles.groupBy("hub", "low", "high")
    with cached(block_counts):
        return step(
            by_tile.applyInArrow(
                lambda tile: _merge_tile_components(tile, threshold), EDGE_SCHEMA
            ),
            "merges",
        )
