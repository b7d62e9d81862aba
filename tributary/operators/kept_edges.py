"""Edges that stay where they are while scores travel to them, round after round."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.joins import checked_broadcast
from tributary.session import materialize, work_path

# Edges of one vertex that are kept together; those of a more popular one are spread over several tasks.
TOGETHER = 1_000_000


@dataclass
class KeptEdges:
    """A bucketed table of edges, dealt out by the vertex at one end.

    ``popular`` has a row ``id, part`` for every task that shares a popular vertex's edges.
    """
    table: str
    rows: DataFrame
    end: str
    popular: DataFrame | None

    def with_scores(self, scores: DataFrame, few: bool = False) -> DataFrame:
        """Every edge with the columns of ``scores`` (``id`` and others) for its vertex at the dealt-out end.

        Only the scores are shuffled. Each task keeps those of its own vertices in
        a hash table and reads its edges as they are stored, unsorted. Where the
        caller knows the scores to be ``few``, Spark chooses the join.
        """
        same = self.rows[self.end] == scores["id"]
        if self.popular is not None:
            scores = scores.join(self.popular, "id", "left").withColumn("part", F.coalesce("part", F.lit(0)))
            same = (self.rows[self.end] == scores["id"]) & (self.rows["part"] == scores["part"])
        return self.rows.join(scores if few else scores.hint("shuffle_hash"), same).drop("id", "part")

    def forget(self) -> None:
        """Removes the table's name; results that were read from it must be stored by then."""
        self.rows.sparkSession.sql(f"DROP TABLE {self.table}")


def keep_edges(edges: DataFrame, end: str, together: int = TOGETHER) -> KeptEdges:
    """Stores ``edges`` (``src``, ``dst`` and others) in buckets by their ``end``, ``src`` or ``dst``."""
    spark = edges.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    other = "dst" if end == "src" else "src"
    crowds = (edges.groupBy(end).count().where(F.col("count") > together)
              .select(end, F.ceil(F.col("count") / together).cast("int").alias("parts")))
    keys, popular = [end], None
    if not crowds.isEmpty():
        crowds = materialize(crowds, "popular-vertices")
        part = F.coalesce(F.pmod(F.hash(other), "parts"), F.lit(0))
        edges = edges.join(checked_broadcast(crowds), end, "left").withColumn("part", part).drop("parts")
        popular = checked_broadcast(crowds.select(F.col(end).alias("id"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part")))
        keys = [end, "part"]
    path = work_path(spark, f"edges-by-{end}")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    edges.repartition(n, *keys).write.option("path", path).bucketBy(n, *keys).saveAsTable(table)
    return KeptEdges(table, spark.table(table), end, popular)
