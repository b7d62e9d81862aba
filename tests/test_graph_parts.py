"""Connected parts and graph profile against brute force on small graphs."""

import random
from itertools import combinations

import pytest

from tributary.operators import graph_parts


def _reachable(start, nexts):
    seen, todo = {start}, [start]
    while todo:
        for v in nexts.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def _graphs():
    rng = random.Random(4)
    path = list(range(60))
    rng.shuffle(path)
    return {
        "random": [(rng.randrange(40), rng.randrange(40)) for _ in range(60)],
        "long path and cycle": [*zip(path, path[1:]), (path[50], path[20])],
        "repeated edges and loops": [(5, 5), (1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (-4, 3)],
        "none": [],
    }


@pytest.mark.parametrize("name", list(_graphs()))
def test_parts_and_profile(spark, name):
    edges = _graphs()[name]
    out, both = {}, {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        both.setdefault(a, set()).add(b)
        both.setdefault(b, set()).add(a)
    ahead = {v: _reachable(v, out) for v in both}
    parts = {(v, min(_reachable(v, both)), min(u for u in ahead[v] if v in ahead[u])) for v in both}
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {tuple(r) for r in graph_parts.graph_components(df).collect()} == parts

    near = {v: both[v] - {v} for v in both}
    closed = {v: sum(b in near[a] for a, b in combinations(near[v], 2)) for v in both}
    shares = [closed[v] / (len(near[v]) * (len(near[v]) - 1) / 2) if len(near[v]) > 1 else 0 for v in both]
    links = {(a, b) for a, b in edges if a != b}
    sizes = [[sum(p[k] == i for p in parts) for i in {p[k] for p in parts}] for k in (1, 2)]
    (row,) = graph_parts.graph_profile(df).collect()
    assert row.clustering == pytest.approx(sum(shares) / max(1, len(shares)))
    assert tuple(row)[:4] == (len(both), len(links), sum((b, a) in links for a, b in links) // 2, sum(closed.values()) // 3)
    assert tuple(row)[5:] == tuple(x for s in sizes for x in (len(s), max(s, default=0)))


def test_largest_part_is_complete_after_one_turn(spark, monkeypatch):
    """Its arcs are the bulk of a graph, so no later turn should read them again."""
    turns, reach = [], graph_parts._reach
    monkeypatch.setattr(graph_parts, "_reach", lambda *given: turns.append(given) or reach(*given))
    ring = [(i, (i + step) % 10) for i in range(10) for step in (1, 3)]
    edges = spark.createDataFrame([*ring, *((i, i % 10) for i in range(10, 200))], "src long, dst long")
    assert {tuple(r) for r in graph_parts.strong_components(edges).where("id < 10").collect()} == {(i, 0) for i in range(10)}
    assert len(turns) == 1


def test_arcs_on_no_cycle_take_no_part_in_the_search(spark, monkeypatch):
    """Chains into and out of a ring are dropped before any vertex learns what it reaches."""
    searched, reach = [], graph_parts._reach
    monkeypatch.setattr(graph_parts, "_reach", lambda arcs, lowest: searched.append(arcs.count()) or reach(arcs, lowest))
    ring = [(i, (i + 1) % 5) for i in range(5)]
    loose = [(a, b) for i in range(10, 50) for a, b in ((i, i % 5), (i % 5, i + 100))]
    edges = spark.createDataFrame([*ring, *loose], "src long, dst long")
    assert {tuple(r) for r in graph_parts.strong_components(edges).collect()} == {(i, 0) for i in range(5)}
    assert searched == [len(ring)]
