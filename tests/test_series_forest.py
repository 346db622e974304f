"""Test the vectorised forest against a recursive reference fitted on the same bootstrap samples."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.models.series_forest import fit_predict_forests

TREES, SEED = 5, 42

points = st.tuples(st.integers(1, 366), st.integers(1, 7), st.integers(0, 1))
cells = st.dictionaries(
    points, st.tuples(st.integers(1, 4), st.integers(-5, 30)), min_size=1
)
series = st.tuples(cells, st.lists(points, min_size=1, max_size=5))


def predict_reference_tree(sample, query_point):
    """Predict sales at ``query_point`` by recursively splitting ``sample``.

    ``sample`` holds (features, weight, sales) tuples. Fractions avoid rounding errors, so equally
    good splits tie exactly.
    """

    def weighted_mean(subset):
        return Fraction(
            sum(w * sales for _, w, sales in subset), sum(w for _, w, _ in subset)
        )

    def squared_error(subset):
        mean = weighted_mean(subset)
        return sum(w * (sales - mean) ** 2 for _, w, sales in subset)

    def split_sample(feature, threshold):
        return [
            [c for c in sample if (c[0][feature] > threshold) == side]
            for side in (0, 1)
        ]

    if len({sales for *_, sales in sample}) == 1:
        return float(weighted_mean(sample))
    candidate_splits = [
        (feature, (low + high) / 2)
        for feature in range(3)
        for low, high in pairwise(sorted({cell[0][feature] for cell in sample}))
    ]
    feature, threshold = min(
        candidate_splits,
        key=lambda split: sum(map(squared_error, split_sample(*split))),
    )
    return predict_reference_tree(
        split_sample(feature, threshold)[query_point[feature] > threshold], query_point
    )


def predict_reference_forest(training_cells, query_points):
    counts = np.array([count for count, _ in training_cells.values()])
    bootstrap_weights = np.random.default_rng(SEED).multinomial(
        counts.sum(), counts / counts.sum(), TREES
    )
    samples = [
        [
            (point, int(w), sales)
            for (point, (_, sales)), w in zip(training_cells.items(), weights)
            if w
        ]
        for weights in bootstrap_weights
    ]
    return [
        np.mean([predict_reference_tree(sample, point) for sample in samples])
        for point in query_points
    ]


def predict_vectorised_forest(all_series):
    rows, offsets = [], [0]
    for training_cells, query_points in all_series:
        rows += [(point, *stats) for point, stats in training_cells.items()]
        rows += [(point, 0, np.nan) for point in query_points]
        offsets.append(len(rows))
    features, counts, means = map(np.array, zip(*rows))
    query_indices = np.flatnonzero(counts == 0)
    return list(
        fit_predict_forests(
            np.array(offsets), features, counts, means, query_indices, TREES, SEED
        )
    )


@settings(deadline=None, max_examples=60, derandomize=True)
@given(st.lists(series, min_size=1, max_size=3))
def test_predictions_match_recursive_reference(all_series):
    expected = [
        prediction
        for series_data in all_series
        for prediction in predict_reference_forest(*series_data)
    ]
    assert predict_vectorised_forest(all_series) == pytest.approx(expected)


@settings(deadline=None, max_examples=30, derandomize=True)
@given(series)
def test_extreme_sales_do_not_affect_other_series_in_batch(series_data):
    extreme_series = {(n, n % 7 + 1, 0): (10**10, 1e200 / n) for n in range(1, 30)}, [
        (9, 1, 0)
    ]
    predictions = predict_vectorised_forest([extreme_series, series_data])
    assert predictions[1:] == predict_vectorised_forest([series_data])
    assert 1e200 / 30 < predictions[0] < 1e200
