"""Test connected components against an in-memory reference implementation."""

import random
from itertools import pairwise

from shelfcast.llm.components import connected_components
from shelfcast.session import default_settings
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import find_connected_components


def test_long_paths_and_high_degree_nodes_converge_across_partitions(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-100, 300), 400)))
    edges += [(1500, neighbor) for neighbor in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    edges_df = make_df(
        spark, "a long, b long", [*edges, (7, None), edges[0]]
    ).repartition(8)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(edges_df)
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert_rows(actual, [(node, root) for node, root in roots.items() if node != root])


def test_empty_input_returns_no_rows(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).count() == 0
