"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from tributary.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def found(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(df).collect()
    assert len({r.vertex for r in rows}) == len(rows)
    return {r.vertex: r.component for r in rows}


def test_random_graphs_chains_and_stars(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]
    edges += [(5000, 2000 + i) for i in range(200)] + [(7, 7), (9000, 9000), (None, 3), (4, None)]
    assert found(spark, edges) == union_find(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}
