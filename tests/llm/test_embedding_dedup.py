"""Test embedding clusters against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from shelfcast.llm.embedding_dedup import (
    SortedNeighborhoodSettings,
    cluster_similar_vectors,
)
from shelfcast.llm.queries import embedding_classes
from tests.helpers import INF, NAN, assert_rows, make_df, collect_rows
from tests.llm.corpus import (
    find_connected_components,
    read_table_rows,
    with_clashing_columns,
)


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (id_, int(n) - 1, roots[id_], roots[id_] == id_)
        for id_, n in zip(ids, adjacency.sum(1))
    ]


def make_rows_with_duplicates(pair_noise: float) -> list[tuple]:
    """Generate random vectors plus near-duplicate pairs, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((900, 32))
    near_duplicates = base_vectors[:300] + pair_noise * rng.standard_normal((300, 32))
    dense_cluster = base_vectors[400] + 0.02 * rng.standard_normal((400, 32))
    vectors = np.vstack(
        [base_vectors, 3 * near_duplicates, dense_cluster, [base_vectors[0]] * 500]
    )
    return list(enumerate(rng.permutation(vectors).tolist()))


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_rows(embedding_classes(spark, sample_dir), brute_force_dedup(rows))


def test_counts_each_edge_once_when_cluster_exceeds_window(spark):
    rows = make_rows_with_duplicates(0.1)
    settings = SortedNeighborhoodSettings(window=8, passes_at_once=8)
    assert_rows(
        cluster_similar_vectors(embeddings(spark, rows), search=settings),
        brute_force_dedup(rows),
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rows = make_rows_with_duplicates(0.32)
    settings = SortedNeighborhoodSettings(window=8, whole_runs=False, passes_at_once=20)
    actual = sorted(
        collect_rows(cluster_similar_vectors(embeddings(spark, rows), search=settings))
    )
    expected = brute_force_dedup(rows)
    assert all(
        row[1] <= ref_row[1] for row, ref_row in zip(actual, expected, strict=True)
    )
    recalled = [
        row[2] == ref_row[2]
        for row, ref_row in zip(actual, expected)
        if ref_row[1] == 1
    ]
    assert len(recalled) > 200 and np.mean(recalled) >= 0.99


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    singletons = [(id_, 0, id_, True) for id_, _ in rows]
    rows += [
        (3, [1e-300, 0.0]),
        (2, [1e300, 1e299]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(5, [0.0, 1.0]), (5, [0.0, 1.0]), (6, [-1.0, 0.0])]
    assert_rows(
        cluster_similar_vectors(embeddings(spark, rows)),
        [
            *[
                (3, 1, 2, False),
                (2, 1, 2, True),
                (4, 0, 4, True),
                (None, 0, None, True),
            ],
            *[(5, 1, 5, True), (5, 1, 5, True), (6, 0, 6, True), *singletons],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_vectors(embeddings(spark, [])).count() == 0


@pytest.mark.parametrize(("vectors", "passes"), [(100, 1), (50_000, 13), (10**9, 69)])
def test_pass_count_grows_with_vector_count(vectors, passes):
    assert SortedNeighborhoodSettings().count(vectors, 0.95) == passes
