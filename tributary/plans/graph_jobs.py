"""End-to-end jobs over the trust graph: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import graph as g
from tributary.operators import graph_parts
from tributary.session import work_path
from tributary.tables import read_table


def trust_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trust edge, repeats and self-loops included."""
    return read_table(spark, tables_dir, "trust_edges").select("src", "dst")


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.graph_vertices(trust_edges(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.in_degrees(trust_edges(spark, tables_dir))


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency rows, with the lines also written as text."""
    edges = trust_edges(spark, tables_dir)
    g.write_adjacency_text(edges, work_path(spark, "adjacency"))
    return g.adjacency_list(edges)


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges parsed back from the adjacency text written for the graph."""
    out = work_path(spark, "adjacency")
    g.write_adjacency_text(trust_edges(spark, tables_dir), out)
    return g.adjacency_edges(spark.read.option("lineSep", "\n").text(out))


def vertex_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.vertex_index(trust_edges(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.pagerank(trust_edges(spark, tables_dir))


def personalized_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.personalized_pagerank(trust_edges(spark, tables_dir), source=18)


def top_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.top_vertices(g.pagerank(trust_edges(spark, tables_dir)), "pagerank", 5)


def hits_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.hits_seed(trust_edges(spark, tables_dir))


def authority_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = trust_edges(spark, tables_dir)
    return g.authority_step(edges, g.hits_seed(edges))


def hub_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = trust_edges(spark, tables_dir)
    return g.hub_step(edges, g.authority_step(edges, g.hits_seed(edges)))


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = trust_edges(spark, tables_dir)
    return g.l2_normalize(g.authority_step(edges, g.hits_seed(edges)))


def hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.hits(trust_edges(spark, tables_dir), iterations=10, init="range")


def hits_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.hits_trace(trust_edges(spark, tables_dir), iterations=10, init="range", k=20)


def link_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five vertices by in-degree, PageRank and PageRank personalized at 18."""
    edges = trust_edges(spark, tables_dir)
    return (g.ranked_top(g.in_degrees(edges), "in_degree", "in_degree")
            .unionByName(g.ranked_top(g.pagerank(edges), "pagerank", "pagerank"))
            .unionByName(g.ranked_top(g.personalized_pagerank(edges, 18), "personalized", "pagerank")))


def hits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HITS trace computed from the graph's adjacency text, written and read back."""
    out = work_path(spark, "adjacency")
    g.write_adjacency_text(trust_edges(spark, tables_dir), out)
    edges = g.adjacency_edges(spark.read.option("lineSep", "\n").text(out))
    return g.hits_trace(edges, iterations=10, init="range", k=20)


def trust_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weakly and the strongly connected part of every vertex."""
    return graph_parts.graph_components(trust_edges(spark, tables_dir))


def trust_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mutual trust, triangles, clustering and parts of the trust graph, in one row."""
    return graph_parts.graph_profile(trust_edges(spark, tables_dir))
