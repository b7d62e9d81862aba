"""Edges kept in place: same scores, and no exchange above the stored edges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tributary.operators import graph, kept_edges


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def popular_graph(spark):
    rng = random.Random(6)
    return spark.createDataFrame({(rng.randrange(200), rng.choice([0, 1, rng.randrange(200)])) for _ in range(900)}, "src long, dst long")


@pytest.mark.parametrize("together", [20, 10_000])
@pytest.mark.parametrize("end", ["src", "dst"])
def test_scores_reach_all_edges_without_moving_them(spark, no_broadcasts, end, together):
    edges = popular_graph(spark)
    kept = kept_edges.keep_edges(edges, end, together)
    scores = graph.graph_vertices(edges).select("id", (F.col("id") * 2.0).alias("score"))
    scored = kept.with_scores(scores)
    assert sorted(map(tuple, scored.select("src", "dst", "score").collect())) == sorted(
        (r.src, r.dst, r[end] * 2.0) for r in edges.collect())
    plan = scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    join, *below = plan[plan.index("ShuffledHashJoin"):].split("\n")
    exchanges, scans = [line for line in below if "Exchange" in line], [line for line in below if "Bucketed: true" in line]
    assert len(scans) == 1
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above = [line for line in below[:below.index(scans[0])] if depth(line) < depth(scans[0]) and depth(line) > depth(join)]
    assert exchanges and not any("Exchange" in line for line in above)
    if together == 20 and end == "dst":
        assert kept.popular.where("id = 0").count() > 5
    kept.forget()


def test_ranks_do_not_depend_on_how_edges_are_spread(spark, monkeypatch):
    edges = popular_graph(spark)
    rounded = lambda df: sorted(tuple(round(v, 9) for v in row) for row in df.collect())
    whole = rounded(graph.pagerank(edges, iterations=4)), rounded(graph.hits(edges, iterations=3))
    monkeypatch.setattr(kept_edges.keep_edges, "__defaults__", (10,))
    monkeypatch.setattr(graph, "fits_broadcast", lambda scores: False)
    assert (rounded(graph.pagerank(edges, iterations=4)), rounded(graph.hits(edges, iterations=3))) == whole
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("edges_by")]
