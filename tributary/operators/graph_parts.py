"""Weakly and strongly connected parts of a directed graph, and a profile of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.components import connected_components
from tributary.operators.graph import graph_vertices
from tributary.operators.joins import checked_broadcast
from tributary.operators.kept_edges import keep_edges
from tributary.session import materialize


def _rank(vertex: str, lowest: int) -> Column:
    """A number for each id; no two ids share one, and ``lowest`` has the smallest of all."""
    return F.col(vertex).bitwiseXOR(F.lit(lowest ^ -2**63))


def _inner_arcs(arcs: DataFrame) -> DataFrame:
    """The arcs without most of those that lie on no cycle.

    A vertex that no arc enters, or none leaves, is on no cycle and goes with its
    arcs, after which others may have lost their last arc in or out. Passes go on
    while each removes at least a third of the arcs, so all of them together
    handle at most three times the arcs of the first.
    """
    before, left = None, arcs.count()
    while left and (before is None or 3 * left <= 2 * before):
        entered = arcs.select(F.col("dst").alias("id")).distinct()
        inner = checked_broadcast(materialize(arcs.select(F.col("src").alias("id")).distinct().join(entered, "id", "left_semi"), "inner-vertices"))
        for end in ("src", "dst"):
            arcs = arcs.join(inner.withColumnRenamed("id", end), end, "left_semi")
        arcs = materialize(arcs.select("src", "dst"), "inner-arcs")
        before, left = left, arcs.count()
    return arcs


def _hub(arcs: DataFrame, turn: int) -> int:
    """A vertex with many arcs both in and out, which most likely lies in the largest component."""
    ends = arcs.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("out")))).alias("end"))
    degrees = ends.groupBy("end.id").agg(F.sum("end.out").alias("outgoing"), F.count("*").alias("all"))
    both = F.least("outgoing", F.col("all") - F.col("outgoing"))
    return degrees.agg(F.max_by("id", F.struct(both, F.xxhash64("id", F.lit(turn))))).first()[0]


def _reach(arcs: DataFrame, lowest: int) -> DataFrame:
    """``id, above, below``: the lowest rank among the vertices that reach ``id`` and among those it reaches.

    Besides its neighbours' values, each vertex takes over those of the two
    vertices it knows so far. The distance covered thus grows by a factor in
    each round, and long paths need few rounds. The arcs stay where they are, and
    only values that the last round changed are passed on.
    """
    state = materialize(graph_vertices(arcs).select("id", _rank("id", lowest).alias("rank")).select(
        "id", "rank", F.col("rank").alias("above"), F.col("rank").alias("below"), F.lit(True).alias("new_above"), F.lit(True).alias("new_below")), "reach")
    kept = {"above": keep_edges(arcs, "src"), "below": keep_edges(arcs, "dst")}
    while not state.where("new_above or new_below").isEmpty():
        news = []
        for side, edges, end in (("above", kept["above"], "dst"), ("below", kept["below"], "src")):
            changed = state.where(f"new_{side}").select("id", "rank", side)
            few = checked_broadcast(changed.select(F.col("id").alias("from"), F.col("rank").alias("from_rank"), F.col(side).alias("value")))
            heard = (edges.with_scores(changed.select("id", side)).select(F.col(end).alias("id"), side)
                     .union(state.join(few, F.col(side) == F.col("from_rank")).select("id", "value"))
                     .union(state.join(few, F.col("rank") == F.col("value")).select("from", side)))
            news.append(heard.groupBy("id").agg(F.min(side).alias(f"{side}_heard")))
        heard = checked_broadcast(materialize(news[0].join(news[1], "id", "full"), "heard"))
        lower = {side: F.coalesce(F.col(f"{side}_heard") < F.col(side), F.lit(False)) for side in kept}
        state = materialize(state.join(heard, "id", "left").select(
            "id", "rank", *[F.least(side, f"{side}_heard").alias(side) for side in kept], *[lower[side].alias(f"new_{side}") for side in kept]), "reach")
    for edges in kept.values():
        edges.forget()
    return state.select("id", "above", "below")


def strong_components(edges: DataFrame) -> DataFrame:
    """``id, strong_id`` for the vertices that share a cycle with another one.

    ``strong_id`` is the smallest id of the vertices that reach each other.
    Arcs at vertices that no cycle can pass are dropped first. In each turn every
    vertex learns the lowest-ranked vertex that reaches it and the lowest-ranked one that it reaches. Where both are the same vertex,
    a component is complete. It needs no more arcs. Arcs whose ends learned different
    vertices connect different components and are dropped too, which leaves ever smaller
    parts: the expected number of turns grows with the logarithm of the graph.
    A well connected vertex has the lowest rank, so that the largest component
    is mostly complete after the first turn.
    """
    arcs = materialize(_inner_arcs(edges.where("src <> dst").select("src", "dst")).distinct(), "arcs")
    parts, turn = [], 0
    while not arcs.isEmpty():
        state = _reach(arcs, _hub(arcs, turn))
        done = state.where("above = below")
        smallest = done.groupBy("above").agg(F.min("id").alias("strong_id"))
        parts.append(done.join(smallest, "above").select("id", "strong_id"))
        open_ = state.where("above <> below")
        a, b = (open_.select(F.col("id").alias(end), "above", "below") for end in ("src", "dst"))
        arcs = materialize(arcs.join(a, "src").join(b, ["dst", "above", "below"]).select("src", "dst"), "arcs")
        turn += 1
    empty = edges.select(F.col("src").alias("id"), F.col("src").alias("strong_id")).limit(0)
    return reduce(DataFrame.unionByName, parts, empty)


def graph_components(edges: DataFrame) -> DataFrame:
    """``id, weak_id, strong_id`` for every vertex.

    ``weak_id`` is the smallest id that can be reached when edges are followed
    both ways, ``strong_id`` the smallest one that is reached along the edges
    and reaches back. Edges with a null end are ignored.
    """
    edges = edges.where("src is not null and dst is not null").select("src", "dst")
    joined = checked_broadcast(materialize(strong_components(edges), "strong-parts"))
    strong = graph_vertices(edges).join(joined, "id", "left").select("id", F.coalesce("strong_id", "id").alias("strong_id"))
    # Weak parts are made of whole strong ones, so only the edges between those matter.
    between = edges
    for end in ("src", "dst"):
        part = joined.select(F.col("id").alias(end), F.col("strong_id").alias("part"))
        between = between.join(part, end, "left").withColumn(end, F.coalesce("part", end)).select("src", "dst")
    between = between.where("src <> dst")
    weak = connected_components(between).select(F.col("vertex").alias("strong_id"), F.col("component").alias("weak_id"))
    return strong.join(weak, "strong_id", "left").select("id", F.coalesce("weak_id", "strong_id").alias("weak_id"), "strong_id")


def _corners(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``id, triangles``: in how many triangles each vertex takes part.

    Every pair points to its vertex of higher degree. A list of the vertices
    pointed to then has at most the square root of twice the number of pairs,
    also for a vertex that all others know. Each vertex of a list is sent only
    those after it, as it points to no others, and each triangle is found once.
    """
    # A vertex with one neighbour is in no triangle.
    a, b = (degrees.where("degree > 1").select(F.col("id").alias(end), F.struct("degree", "id").alias(f"at_{end}")) for end in "ab")
    pointed = pairs.select("a", "b").join(a, "a").join(b, "b").select(F.least("at_a", "at_b").alias("low"), F.greatest("at_a", "at_b").alias("high"))
    lists = materialize(pointed.groupBy(F.col("low.id").alias("u")).agg(F.array_sort(F.collect_list("high"))["id"].alias("list")), "pointed-lists")
    sent = (lists.select("u", "list", F.posexplode("list").alias("at", "v")).where("at + 1 < size(list)")
            .select("u", "v", F.expr("slice(list, at + 2, size(list))").alias("later")))
    common = (sent.join(lists.select(F.col("u").alias("v"), F.col("list").alias("other")).hint("shuffle_hash"), "v")
              .select("u", "v", F.array_intersect("later", "other").alias("third")).where("size(third) > 0"))
    found = F.expr("concat(array(struct(u as id, size(third) as n), struct(v as id, size(third) as n)), transform(third, w -> struct(w as id, 1 as n)))")
    return common.select(F.inline(found)).groupBy("id").agg(F.sum("n").alias("triangles"))


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row: size, mutual links, triangles, clustering and the connected parts of a graph.

    An empty graph gives 0 in every column.
    """
    edges = edges.where("src is not null and dst is not null").select("src", "dst")
    parts = materialize(graph_components(edges), "components")
    directions = F.max(F.expr("int(src < dst)")) + F.max(F.expr("int(src > dst)"))
    pairs = materialize(edges.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                        .agg(directions.alias("directions")), "neighbours")
    degrees = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree")), "degrees")
    share = F.when(F.col("degree") > 1, 2 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))
    clustered = parts.select("id").join(degrees, "id", "left").join(_corners(pairs, degrees), "id", "left")
    figures = [
        pairs.agg(F.sum("directions").alias("links"), F.count_if(F.col("directions") == 2).alias("mutual_pairs")),
        clustered.agg(F.count("*").alias("vertices"), (F.sum("triangles") / 3).cast("long").alias("triangles"),
                      F.avg(F.coalesce(share, F.lit(0.0))).alias("clustering")),
        *[parts.groupBy(f"{kind}_id").agg(F.count("*").alias("n")).agg(F.count("*").alias(f"{kind}_parts"), F.max("n").alias(f"largest_{kind}"))
          for kind in ("weak", "strong")],
    ]
    names = ["vertices", "links", "mutual_pairs", "triangles", "clustering", "weak_parts", "largest_weak", "strong_parts", "largest_strong"]
    # One row for each group of figures, so the last aggregation merges four rows.
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), figures)
    return rows.agg(*[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in names])
