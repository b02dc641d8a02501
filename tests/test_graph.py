"""Connected components against union-find, on chains, random graphs and empty input."""

from __future__ import annotations

import random

from mizan.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_long_chain_settles(spark):
    order = list(range(500))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {(r.vertex, r.component) for r in got} == {(i, 0) for i in range(500)}
    assert len(got) == 500


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges = [(a, b) for a, b in edges if a != b]
    got = connected_components(spark.createDataFrame(edges + edges[:20], "src long, dst long")).collect()
    assert {r.vertex: r.component for r in got} == _union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "src long, dst long")).count() == 0
