"""Per-tree bootstrap samples of the training rows, aggregated by binned feature values.

Each tree uses a Poisson bootstrap. Numeric features are split only at bin boundaries, and splits
and leaves depend only on the count and sum of the sampled sales on each side. The rows can
therefore be read once, and the trees fitted on a table with one row per bin combination.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate number of rows sampled to compute the bins. MLlib uses 10,000 for its own binning.
_BINNING_SAMPLE_SIZE = 20_000

_CELLS_PER_TASK = 400_000

Batches = Iterator[pa.RecordBatch]


def aggregate_bootstrap_samples(
    cells: DataFrame,
    features: Sequence[str],
    *,
    size: int,
    row_count: int,
    trees: int,
    bins: int,
    seed: int,
) -> DataFrame:
    """Compute each tree's ``draws_<n>`` and ``total_<n>``, grouped by binned ``features``.

    ``cells`` holds ``size`` distinct rows of features and ``sales``, each with its ``row_count``.
    Sampling covers all rows and depends only on the cells and ``seed``, not on the cluster.
    """
    key_cols = [*features, "sales", "row_count"]
    sample, weights = _sample_features(cells.select(*key_cols), features, row_count)
    binned_cols = {}
    for i, name in enumerate(features):
        if name != "family_idx":
            centres = _compute_bin_centres(sample[:, i], weights, bins)
            sample[:, i] = np.searchsorted(
                (centres[1:] + centres[:-1]) / 2, sample[:, i]
            )
            binned_cols[name] = F.expr(_nearest_centre_sql(name, centres.tolist()))

    # Salt with a hash of sales to split skewed bin combinations that are too large for one task.
    num_partitions = math.ceil(size / _CELLS_PER_TASK)
    max_key_weight = np.bincount(
        np.unique(sample, axis=0, return_inverse=True)[1], weights
    ).max()
    salt = F.pmod(
        F.xxhash64("sales"),
        F.lit(math.ceil(num_partitions * max_key_weight / weights.sum())),
    )
    partitioned_df = (
        cells.select(*key_cols)
        .withColumns(binned_cols)
        .repartition(num_partitions, *features, salt)
        .sortWithinPartitions(*key_cols)
    )
    sum_cols = [
        f"{stat}_{tree_idx}" for tree_idx in range(trees) for stat in ("draws", "total")
    ]
    schema = partitioned_df.select(
        *features, *[F.lit(0.0).alias(name) for name in sum_cols]
    ).schema
    partial_sums = partitioned_df.mapInArrow(
        _make_bootstrap_sampler(list(features), trees, seed), schema
    )
    return partial_sums.groupBy(*features).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def get_tree_sample_stats(tree_idx: int) -> tuple[Column, Column]:
    """Return a tree's sample count and mean sales (null if unsampled) for each bin combination."""
    return F.col(f"draws_{tree_idx}"), F.try_divide(
        f"total_{tree_idx}", f"draws_{tree_idx}"
    )


def _sample_features(
    cells: DataFrame, features: Sequence[str], row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded, hash-based sample of cells as feature values and sampled row counts."""
    stride = math.ceil(row_count / _BINNING_SAMPLE_SIZE)
    sample_count = F.expr(f"(pmod(xxhash64(*), {stride}) + row_count) DIV {stride}")
    sample_df = cells.select(*features, sample_count.alias("picks")).where("picks > 0")
    sample = np.array(sample_df.collect(), float)
    return sample[:, :-1], sample[:, -1]


def _compute_bin_centres(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Select up to ``bins`` values at evenly spaced quantiles. A frequent value gets one bin."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) <= bins:
        return distinct
    bin_idx = np.arange(bins)
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    quantile_idx = np.searchsorted(
        cum_weights, (bin_idx + 0.5) / bins * cum_weights[-1]
    )
    return distinct[
        np.minimum(np.maximum.accumulate(quantile_idx - bin_idx), len(distinct) - bins)
        + bin_idx
    ]


def _nearest_centre_sql(name: str, centres: Sequence[float]) -> str:
    """Build SQL for the nearest bin centre. Trees split at midpoints, so scoring needs no binning."""
    mid = len(centres) // 2
    if not mid:
        return f"{centres[0]}D"
    lower = _nearest_centre_sql(name, centres[:mid])
    upper = _nearest_centre_sql(name, centres[mid:])
    return f"if(`{name}` <= {(centres[mid - 1] + centres[mid]) / 2}D, {lower}, {upper})"


def _make_bootstrap_sampler(
    features: list[str], trees: int, seed: int
) -> Callable[[Batches], Batches]:
    """Build an Arrow mapper from sorted cells to per-tree bootstrap sums for each feature group."""

    def sample_batches(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        rngs = [
            np.random.default_rng([seed % 2**64, tree_idx, partition_id])
            for tree_idx in range(trees)
        ]
        for batch in batches:
            values = np.column_stack([batch[name].to_numpy() for name in features])
            group_starts = np.flatnonzero(
                np.append(True, (values[1:] != values[:-1]).any(axis=1))
            )
            sums = {name: batch[name].take(group_starts) for name in features}
            sales = batch["sales"].to_numpy()
            row_counts = batch["row_count"].to_numpy()
            for tree_idx, rng in enumerate(rngs):
                draws = rng.poisson(row_counts).astype(float)
                sums[f"draws_{tree_idx}"] = np.add.reduceat(draws, group_starts)
                sums[f"total_{tree_idx}"] = np.add.reduceat(draws * sales, group_starts)
            yield pa.record_batch(sums)

    return sample_batches
