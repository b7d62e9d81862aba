"""Link analysis on a directed edge table ``src, dst`` (BIGINT ids).

Repeated edges and self-loops count each time they occur. Iterative
algorithms fold the edges to one row per distinct (src, dst) with its
multiplicity and store them in buckets by the vertex that the scores come
from, so rounds shuffle only scores and per-vertex sums. Those vectors are
checkpointed to the shared folder every few rounds (every round for HITS,
whose norms read each vector twice), which cuts the plan and bounds what a
lost executor recomputes.
Per-vertex sums use partial aggregation, so a vertex that receives a large
share of all edges is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.joins import fits_broadcast
from tributary.operators.kept_edges import keep_edges
from tributary.session import checkpoint_root, materialize


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every id that appears as a source or a target: ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per vertex with at least one: ``id, in_degree``."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per vertex with at least one: ``id, out_degree``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency_list(edges: DataFrame) -> DataFrame:
    """One row per source: ``src, dsts, line``.

    ``dsts`` holds every target in ascending order, repeats kept; ``line``
    is ``'src: d1 d2 ...'``.
    """
    grouped = edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))
    line = F.concat(F.col("src").cast("string"), F.lit(": "),
                    F.array_join(F.transform("dsts", lambda d: d.cast("string")), " "))
    return grouped.select("src", "dsts", line.alias("line"))


def write_adjacency_text(edges: DataFrame, path: str) -> None:
    """Write the adjacency lines as text files, replacing earlier output."""
    adjacency_list(edges).select("line").write.mode("overwrite").text(path)


def adjacency_edges(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Parse ``'src: d1 d2 ...'`` lines into one row per listed target.

    Extra spaces are ignored and a line without targets gives no row. Dead
    links (targets that are never sources) are kept.
    """
    text = F.col(line_col)
    src = F.trim(F.substring_index(text, ":", 1))
    targets = F.split(F.trim(F.expr(f"substr({line_col}, instr({line_col}, ':') + 1)")), r"\s+")
    parsed = lines.filter(F.instr(text, ":") > 0).select(
        src.cast("long").alias("src"), F.explode(targets).alias("dst_text"))
    return parsed.filter(F.col("dst_text") != "").select(
        "src", F.col("dst_text").cast("long").alias("dst"))


def vertex_index(edges: DataFrame, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Dense numbering of the vertices in id order: ``idx, id, title``.

    ``title`` is the id as text when the vertex has an out-edge, else NULL.
    The ids are range-partitioned and stored once; each partition's row count
    then gives the offset of its first index, so no single task sees all ids.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = (graph_vertices(edges).repartitionByRange(n, "id").sortWithinPartitions("id")
              .withColumn("part", F.spark_partition_id())
              .withColumn("row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))  # the ids must not be recomputed differently
    sizes = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("row_id").alias("first"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast stay small.
    offsets = sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    idx = F.lit(start) + F.col("before") + F.col("row_id") - F.col("first")
    numbered = ranged.join(F.broadcast(offsets), "part").select(idx.cast("long").alias("idx"), "id")
    sources = edges.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    return numbered.join(sources, "id", "left").select(
        "idx", "id", F.when(F.col("has_out"), F.col("id").cast("string")).alias("title"))


def _weighted_edges(edges: DataFrame) -> DataFrame:
    """``src, dst, w``: each distinct edge with weight multiplicity / outdeg(src)."""
    folded = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    deg = out_degrees(edges).withColumnRenamed("id", "src")
    return folded.join(deg, "src").select(
        "src", "dst", (F.col("m") / F.col("out_degree")).alias("w"))


def _pagerank_loop(edges: DataFrame, teleport: DataFrame, reset: float, iterations: int,
                   checkpoint_every: int) -> DataFrame:
    """Fixed-iteration PageRank; ``teleport`` is ``id, t`` for every vertex."""
    checkpoint_root(edges.sparkSession)
    kept = keep_edges(materialize(_weighted_edges(edges), "weighted-edges"), "src")
    base = teleport.checkpoint(eager=True)
    few = fits_broadcast(base)
    ranks = base.select("id", F.col("t").alias("r"))
    zero = base.select("id", "t", F.lit(0.0).alias("c"))
    for i in range(1, iterations + 1):
        contrib = kept.with_scores(ranks, few).select(
            F.col("dst").alias("id"), F.lit(None).cast("double").alias("t"), (F.col("r") * F.col("w")).alias("c"))
        summed = zero.unionByName(contrib).groupBy("id").agg(
            F.max("t").alias("t"), F.sum("c").alias("s"))
        ranks = summed.select("id", (F.lit(reset) * F.col("t") + F.lit(1.0 - reset) * F.col("s"))
                              .alias("r"))
        if i % checkpoint_every == 0 or i == iterations:
            ranks = ranks.checkpoint(eager=True)
    kept.forget()
    return ranks


def _rescaled(ranks: DataFrame, target_total: Callable[[DataFrame], object]) -> DataFrame:
    total = ranks.agg(F.sum("r")).scalar()
    factor = target_total(ranks) / total
    return ranks.select("id", F.when(total > 0, F.col("r") * factor).otherwise(F.col("r"))
                        .alias("pagerank"))


def pagerank(edges: DataFrame, reset: float = 0.2, iterations: int = 20,
             checkpoint_every: int = 5) -> DataFrame:
    """Static PageRank: ``id, pagerank``, rescaled to sum to the vertex count.

    Each round ``r(v) = reset + (1 - reset) * sum r(u) / outdeg(u)`` over
    edges ``u -> v``; rank reaching a vertex without out-edges is not passed
    on. Vertices with no in-edge are kept by adding a zero contribution for
    every vertex to the same aggregation, so a round is one join and one
    aggregation.
    """
    teleport = graph_vertices(edges).withColumn("t", F.lit(1.0))
    ranks = _pagerank_loop(edges, teleport, reset, iterations, checkpoint_every)
    return _rescaled(ranks, lambda r: r.agg(F.count(F.lit(1)).cast("double")).scalar())


def personalized_pagerank(edges: DataFrame, source: int = 18, reset: float = 0.2,
                          iterations: int = 20, checkpoint_every: int = 5) -> DataFrame:
    """PageRank that restarts at ``source`` only; ranks sum to 1.

    A source that is not a vertex of the graph raises ``ValueError``.
    """
    vertices = graph_vertices(edges)
    if vertices.filter(F.col("id") == source).limit(1).count() == 0:
        raise ValueError(f"source vertex {source} is not in the graph")
    teleport = vertices.withColumn("t", F.when(F.col("id") == source, 1.0).otherwise(0.0))
    ranks = _pagerank_loop(edges, teleport, reset, iterations, checkpoint_every)
    return _rescaled(ranks, lambda r: F.lit(1.0))


def top_vertices(scores: DataFrame, column: str = "pagerank", k: int = 5) -> DataFrame:
    """The ``k`` vertices with the highest ``column``, ties by id ascending."""
    return scores.orderBy(F.col(column).desc(), F.col("id").asc()).limit(k).select("id", column)


def hits_seed(edges: DataFrame, init: str = "range") -> DataFrame:
    """Starting hub scores of 1.0: ``id, score``.

    ``init='range'`` scores only vertices with ``1 <= id <= max(src) - 1``;
    ``init='all'`` scores every vertex.
    """
    vertices = graph_vertices(edges)
    if init == "all":
        return vertices.select("id", F.lit(1.0).alias("score"))
    if init != "range":
        raise ValueError(f"unknown init {init!r}")
    max_src = edges.agg(F.max("src")).scalar()
    return vertices.filter((F.col("id") >= 1) & (F.col("id") <= max_src - 1)).select(
        "id", F.lit(1.0).alias("score"))


def _fold(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def authority_step(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """``id, score``: per target, the sum of its in-neighbours' hub scores."""
    return _summed(_fold(edges).join(hubs, F.col("src") == hubs.id), "dst")


def hub_step(edges: DataFrame, auths: DataFrame) -> DataFrame:
    """``id, score``: per source, the sum of its out-neighbours' authority scores."""
    return _summed(_fold(edges).join(auths, F.col("dst") == auths.id), "src")


def _summed(scored: DataFrame, end: str) -> DataFrame:
    return scored.groupBy(F.col(end).alias("id")).agg(F.sum(F.col("m") * F.col("score")).alias("score"))


def l2_normalize(scores: DataFrame) -> DataFrame:
    """Scores divided by their Euclidean norm; NULL when the norm is 0.

    The norm is a scalar subquery, so no row is collected or cross-joined.
    """
    return _normalized(scores)


def _normalized(raw: DataFrame) -> DataFrame:
    norm = raw.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).scalar()
    return raw.select("id", F.when(norm > 0, F.col("score") / norm).alias("score"))


def _hits_rounds(edges: DataFrame, iterations: int, init: str, on_round=None):
    """Runs the rounds. Each raw vector is checkpointed once (which also cuts
    the plan), and its norm and normalized scores are read from that copy."""
    checkpoint_root(edges.sparkSession)
    folded = materialize(_fold(edges), "folded-edges")
    by_src, by_dst = keep_edges(folded, "src"), keep_edges(folded, "dst")
    few = fits_broadcast(graph_vertices(folded))
    hubs = hits_seed(edges, init)
    auths = None
    for i in range(1, iterations + 1):
        auths = _normalized(_summed(by_src.with_scores(hubs, few), "dst").checkpoint(eager=True))
        hubs = _normalized(_summed(by_dst.with_scores(auths, few), "src").checkpoint(eager=True))
        if on_round is not None:
            on_round(i, auths, hubs)
    by_src.forget()
    by_dst.forget()
    return auths, hubs


def hits(edges: DataFrame, iterations: int = 10, init: str = "range") -> DataFrame:
    """Hub and authority scores after ``iterations`` rounds: ``id, authority, hub``.

    A round takes authorities from the current hubs, then hubs from the new
    authorities, and normalizes both. Vertices without a score get 0.
    """
    auths, hubs = _hits_rounds(edges, iterations, init)
    out = graph_vertices(edges)
    if auths is None:
        return out.select("id", F.lit(0.0).alias("authority"), F.lit(0.0).alias("hub"))
    return (out.join(auths.withColumnRenamed("score", "authority"), "id", "left")
            .join(hubs.withColumnRenamed("score", "hub"), "id", "left")
            .select("id", F.coalesce("authority", F.lit(0.0)).alias("authority"),
                    F.coalesce("hub", F.lit(0.0)).alias("hub")))


def _ranked(scores: DataFrame, iteration: int, role: str, k: int) -> DataFrame:
    top = scores.filter(F.col("score").isNotNull()).orderBy(
        F.col("score").desc(), F.col("id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    order = Window.orderBy(F.col("score").desc(), F.col("id").asc())
    return top.select(F.lit(iteration).alias("iteration"), F.lit(role).alias("role"),
                      F.row_number().over(order).alias("rank"), "id", "score")


def hits_trace(edges: DataFrame, iterations: int = 10, init: str = "range", k: int = 20) -> DataFrame:
    """Top ``k`` authorities and hubs after every round:
    ``iteration, role, rank, id, score``.

    Each round's top ``k`` rows are taken while that round's vectors are
    cached; the report holds at most ``2 * k * iterations`` rows.
    """
    rows: list = []

    def keep(i, auths, hubs):
        rows.extend(_ranked(auths, i, "authority", k).collect())
        rows.extend(_ranked(hubs, i, "hub", k).collect())

    _hits_rounds(edges, iterations, init, keep)
    schema = "iteration int, role string, rank int, id bigint, score double"
    return edges.sparkSession.createDataFrame([tuple(r) for r in rows], schema)


def ranked_top(scores: DataFrame, measure: str, column: str, k: int = 5) -> DataFrame:
    """``measure, rank, id, score`` for the ``k`` best vertices by ``column``."""
    top = top_vertices(scores, column, k)
    order = Window.orderBy(F.col(column).desc(), F.col("id").asc())
    return top.select(F.lit(measure).alias("measure"), F.row_number().over(order).alias("rank"),
                      "id", F.col(column).cast("double").alias("score"))
