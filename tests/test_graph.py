"""Graph operators: a small hand-checked graph, properties, and reference SQL."""

from __future__ import annotations

import math

import pytest

from compare import assert_same_rows
from data_folders import data_dir
from tributary.operators import graph as g
from tributary.operators import graph_sql as S
from tributary.plans import graph_jobs as GJ
from tributary.sources import edges as edge_io

# A duplicate edge (1->2), a self-loop (4->4), a sink (3) and a vertex with no in-edge (18).
SMALL = [(0, 1), (0, 2), (1, 2), (1, 2), (2, 0), (2, 3), (4, 4), (4, 2), (18, 0), (18, 1)]

PAGERANK = {0: 1.212822, 1: 0.965874, 2: 1.830166, 3: 1.075472, 4: 0.572291, 18: 0.343375}
PERSONALIZED = {0: 0.204084, 1: 0.191711, 2: 0.235011, 3: 0.094011, 4: 0.0, 18: 0.275183}
AUTHORITY = {0: 0.054086, 1: 0.228450, 2: 0.955888, 3: 0.010037, 4: 0.176246, 18: 0.0}
HUB = {0: 0.467304, 1: 0.754329, 2: 0.025301, 3: 0.0, 4: 0.446706, 18: 0.111480}
AUTH_ONE_ROUND_RANGE = {0: 0.288675, 1: 0.0, 2: 0.866025, 3: 0.288675, 4: 0.288675, 18: 0.0}
AUTH_ONE_ROUND_ALL = {0: 0.392232, 1: 0.392232, 2: 0.784465, 3: 0.196116, 4: 0.196116, 18: 0.0}


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "src long, dst long")


def _as_map(df, col):
    return {r.id: round(r[col], 6) for r in df.collect()}


def test_pagerank_small(small):
    pr = _as_map(g.pagerank(small), "pagerank")
    assert pr == PAGERANK
    assert math.isclose(sum(pr.values()), 6, rel_tol=1e-5)


def test_personalized_small(small):
    pr = _as_map(g.personalized_pagerank(small, source=18), "pagerank")
    assert pr == PERSONALIZED
    assert math.isclose(sum(pr.values()), 1, rel_tol=1e-5)


def test_personalized_rejects_unknown_source(small):
    with pytest.raises(ValueError):
        g.personalized_pagerank(small, source=12345)


def test_hits_small(small):
    out = g.hits(small).collect()
    assert {r.id: round(r.authority, 6) for r in out} == AUTHORITY
    assert {r.id: round(r.hub, 6) for r in out} == HUB
    assert math.isclose(sum(r.authority ** 2 for r in out), 1, rel_tol=1e-9)


def test_hits_seeds_differ(small):
    assert _as_map(g.hits(small, iterations=1, init="range"), "authority") == AUTH_ONE_ROUND_RANGE
    assert _as_map(g.hits(small, iterations=1, init="all"), "authority") == AUTH_ONE_ROUND_ALL
    seeded = sorted(r.id for r in g.hits_seed(small).collect())
    assert seeded == [1, 2, 3, 4]  # 1 <= id <= max(src) - 1 = 17


def test_hits_trace_ranks(small):
    trace = g.hits_trace(small, iterations=3, k=2).collect()
    assert len(trace) == 3 * 2 * 2
    first = [r for r in trace if r.iteration == 3 and r.role == "authority"]
    assert [r.rank for r in sorted(first, key=lambda r: r.rank)] == [1, 2]


def test_vertex_index_and_adjacency(small, spark, tmp_path):
    idx = sorted(tuple(r) for r in g.vertex_index(small, partitions=3).collect())
    assert idx == [(1, 0, "0"), (2, 1, "1"), (3, 2, "2"), (4, 3, None), (5, 4, "4"), (6, 18, "18")]
    adj = {r.src: (list(r.dsts), r.line) for r in g.adjacency_list(small).collect()}
    assert adj[1] == ([2, 2], "1: 2 2") and adj[4] == ([2, 4], "4: 2 4")
    g.write_adjacency_text(small, str(tmp_path / "adj"))
    back = g.adjacency_edges(spark.read.text(str(tmp_path / "adj")))
    assert sorted(map(tuple, back.collect())) == sorted(SMALL)


def test_adjacency_edges_spacing(spark):
    # Made-up adjacency lines with extra spaces and an empty target list.
    lines = spark.createDataFrame([("7:  1   2 ",), ("8:",), ("9: 3",)], "value string")
    assert sorted(map(tuple, g.adjacency_edges(lines).collect())) == [(7, 1), (7, 2), (9, 3)]


def test_l2_normalize_zero_norm(spark):
    zero = spark.createDataFrame([(1, 0.0), (2, 0.0)], "id long, score double")
    assert [r.score for r in g.l2_normalize(zero).collect()] == [None, None]


def test_read_edge_list_sets_aside_junk(spark, tmp_path):
    path = tmp_path / "edges.txt"
    # Made-up edge-list text: comments, blank lines, tabs and junk.
    path.write_text("# header\n# more\n\n1 2\n 3\t4 \nbad line\n5 6 7\n\n8 8\r\n")
    read = edge_io.read_edge_list(spark, str(path))
    assert sorted(map(tuple, read.edges.collect())) == [(1, 2), (3, 4), (8, 8)]
    assert read.rejected.count() == 2


@pytest.mark.parametrize("job,sql", [
    (GJ.graph_vertices, S.GRAPH_VERTICES_SQL), (GJ.in_degrees, S.IN_DEGREES_SQL),
    (GJ.adjacency_list, S.ADJACENCY_LIST_SQL), (GJ.adjacency_edges, S.ADJACENCY_EDGES_SQL),
    (GJ.vertex_index, S.VERTEX_INDEX_SQL), (GJ.hits_seed, S.HITS_SEED_SQL),
    (GJ.authority_step, S.AUTHORITY_STEP_SQL), (GJ.hub_step, S.HUB_STEP_SQL),
    (GJ.l2_normalize, S.L2_NORMALIZE_SQL), (GJ.pagerank, S.PAGERANK_SQL),
    (GJ.personalized_pagerank, S.PERSONALIZED_PAGERANK_SQL), (GJ.top_vertices, S.TOP_VERTICES_SQL),
    (GJ.hits, S.HITS_SQL), (GJ.hits_trace, S.HITS_TRACE_SQL), (GJ.hits_report, S.HITS_TRACE_SQL),
    (GJ.link_rank_report, S.LINK_RANK_REPORT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_graph_job_matches_sql(spark, duck_odd, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), sql, duck_odd)
