"""Fully grown random forests, one per series, trained on a small batch of series at a time.

MLlib fits one model per job and limits depth to 30, which rules it out for per-series models. This
implementation runs inside a task instead. All trees grow together, level by level, and only along
branches that contain a query point; the other branches cannot affect a prediction.

The module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

from itertools import pairwise

import numpy as np

_FIXED_POINT_SCALE = 2.0**50


def fit_predict_forests(
    bounds: np.ndarray,
    features: np.ndarray,
    row_counts: np.ndarray,
    means: np.ndarray,
    asked: np.ndarray,
    trees: int,
    seed: int,
) -> np.ndarray:
    """Fit one forest per series and return a prediction for each cell index in ``asked``.

    A cell has a row of small non-negative integer ``features`` and aggregates ``row_counts``
    training rows (possibly zero) with mean sales ``means``. Each pair of consecutive ``bounds``
    gives the start and end offsets of one series' cells.
    """
    series_counts = [
        _draw_bootstrap_counts(row_counts[a:b], trees, seed)
        for a, b in pairwise(bounds)
    ]
    bootstrap_counts = np.concatenate(series_counts)
    root_offset = np.repeat(np.arange(len(series_counts)) * trees, np.diff(bounds))

    # Track the current node of each sampled cell and each query in every tree, starting at the root.
    cell, tree = np.nonzero(bootstrap_counts)
    node = root_offset[cell] + tree
    weight = bootstrap_counts[cell, tree]
    query = np.arange(asked.size * trees)
    query_node = root_offset[asked[query // trees]] + query % trees
    predictions = np.empty(query.size)

    while query.size:
        sales = means[cell]
        node_mean = np.bincount(node, weight * sales) / np.bincount(node, weight)
        predictions[query] = node_mean[query_node]
        feature, threshold = _find_best_splits(
            node, features[cell], weight, sales - node_mean[node]
        )

        # A pure node (all cells have equal sales) is a leaf, so its predictions are final.
        reference_sales = np.empty(node_mean.size)
        reference_sales[node] = sales
        is_active = (np.bincount(node, sales != reference_sales[node]) > 0)[query_node]
        query = query[is_active]
        parent = query_node[is_active]
        goes_right = (
            features[asked[query // trees], feature[parent]] > threshold[parent]
        )
        query_child = 2 * parent + goes_right
        cell_child = 2 * node + (features[cell, feature[node]] > threshold[node])

        has_query = np.bincount(query_child, minlength=2 * node_mean.size) > 0
        new_node_ids = np.cumsum(has_query) - 1
        active_idx = np.flatnonzero(has_query[cell_child])
        node = new_node_ids[cell_child[active_idx]]
        cell = cell[active_idx]
        weight = weight[active_idx]
        query_node = new_node_ids[query_child]

    tree_predictions = predictions.reshape(-1, trees)
    return tree_predictions.mean(axis=1).clip(
        tree_predictions.min(axis=1), tree_predictions.max(axis=1)
    )


def _draw_bootstrap_counts(row_counts: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Return bootstrap counts per cell and tree; each tree samples as many rows as the series has."""
    nonempty_idx = np.flatnonzero(row_counts)
    total_rows = row_counts.sum()
    counts = np.zeros((row_counts.size, trees), dtype=np.int64)
    rng = np.random.default_rng(seed)
    counts[nonempty_idx] = rng.multinomial(
        total_rows, row_counts[nonempty_idx] / total_rows, trees
    ).T
    return counts


class _SplitCandidates:
    """All candidate splits for all nodes.

    Each node's samples are sorted by each feature, giving one segment (``_lane``) per node and
    feature. A candidate split lies between two adjacent samples in a segment whose values differ.
    """

    def __init__(self, node: np.ndarray, feature_values: np.ndarray):
        num_features = feature_values.shape[1]
        value_bits = int(feature_values.max()).bit_length()
        sample_bits = node.size.bit_length()

        # Pack segment, value and sample index into one integer so a single sort orders by all three.
        sort_keys = (
            node[:, None] * num_features + np.arange(num_features)
        ) << value_bits | feature_values
        packed = np.sort(
            (sort_keys << sample_bits | np.arange(node.size)[:, None]).ravel()
        )
        ordered_keys = packed >> sample_bits
        self._sample = packed & (2**sample_bits - 1)
        self._lane = ordered_keys >> value_bits
        self._value = ordered_keys & (2**value_bits - 1)

        is_segment_start = np.diff(self._lane, prepend=-1) > 0
        self._after = np.flatnonzero(
            ~is_segment_start[1:] & (ordered_keys[1:] != ordered_keys[:-1])
        )
        self._lane_start = np.flatnonzero(is_segment_start)[self._lane[self._after]]
        self._width = num_features
        self.node = node[self._sample[self._after]]

    def sum_on_left(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-sample ``values`` on the left side of each candidate split."""
        prefix_sums = np.concatenate(([0], np.cumsum(values[self._sample])))
        return prefix_sums[self._after + 1] - prefix_sums[self._lane_start]

    def features_and_thresholds(
        self, split_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and midpoint threshold of each split in ``split_idx``."""
        left = self._after[split_idx]
        return (
            self._lane[left] % self._width,
            (self._value[left] + self._value[left + 1]) / 2,
        )


def _find_best_splits(
    node: np.ndarray,
    feature_values: np.ndarray,
    weight: np.ndarray,
    residual: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that minimise each node's squared error (the first on ties)."""
    candidates = _SplitCandidates(node, feature_values)
    node_weight = np.bincount(node, weight)
    left_weight = candidates.sum_on_left(weight)
    right_weight = node_weight[candidates.node] - left_weight

    # Sum residuals in fixed point so rounding error does not carry over from one node to the next.
    weighted_residual = weight * residual
    scale = np.maximum(
        np.bincount(node, np.abs(weighted_residual)), np.finfo(float).tiny
    )
    left_residual = candidates.sum_on_left(
        (weighted_residual / scale[node] * _FIXED_POINT_SCALE).astype(np.int64)
    )
    # The score is monotonic in the error reduction. In float32, equally good splits tie exactly.
    score = (np.abs(left_residual) / np.sqrt(left_weight * right_weight)).astype(
        np.float32
    )

    best_score = np.zeros(node_weight.size, dtype=np.float32)
    np.maximum.at(best_score, candidates.node, score)
    tied = np.flatnonzero(score == best_score[candidates.node])
    best = tied[np.diff(candidates.node[tied], prepend=-1) > 0]

    feature = np.zeros(node_weight.size, dtype=np.intp)
    threshold = np.zeros(node_weight.size)
    feature[candidates.node[best]], threshold[candidates.node[best]] = (
        candidates.features_and_thresholds(best)
    )
    return feature, threshold
