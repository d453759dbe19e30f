"""Tests for graph operators with alternative bindings, long chains and persisted graphs."""

from random import Random

import pytest
from stocktrace.operators.graph.components import find_connected_components
from tests.support import to_multiset, create_df, rows, settings


def test_connected_components_of_long_chains_and_stars(spark):
    rng = Random(11)
    vertices = rng.sample(range(10_000), 1_500)
    chain = vertices[:600]
    sorted_chain = sorted(vertices[600:1_000])
    star = vertices[1_000:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *((star[0], leaf) for leaf in star),
    ]
    result_df = find_connected_components(
        create_df(spark, "a int, b int", edges + edges[:50])
    )
    assert to_multiset(result_df) == to_multiset(
        (vertex, min(component))
        for component in (chain, sorted_chain, star)
        for vertex in sorted(component)[1:]
    )
