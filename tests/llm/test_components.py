"""Tests for connected components on path, star and random graphs."""

import random
from itertools import pairwise

from reviewlens.llm.components import with_roots
from tests.llm import brute_force
from tests.support import assert_same_rows, create_df


def test_root_is_smallest_node_in_component(spark):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(-20, 20), 40)))
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *random_edges, (50, 50)]
    nodes = range(-20, 300)
    edges_df = create_df(spark, [*edges, (51, None)], "node long, other long")
    actual = with_roots(create_df(spark, zip(nodes), "node long"), edges_df)
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for node, component in brute_force.find_connected_components(
                nodes, edges
            ).items()
        ],
    )
