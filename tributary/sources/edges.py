"""Edge lists stored as text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A data line: two decimal integers separated by spaces or tabs.
_EDGE_LINE = r"^[ \t]*(-?[0-9]+)[ \t]+(-?[0-9]+)[ \t]*$"


@dataclass
class EdgeListRead:
    """The parsed edges and the lines that were set aside."""
    edges: DataFrame
    rejected: DataFrame


def read_edge_list(spark: SparkSession, path: str) -> EdgeListRead:
    """Whitespace-separated ``src dst`` lines; '#' comments and blank lines skipped.

    Lines that are neither are returned in ``rejected`` (with the reason),
    not in ``edges``; ids that do not fit in 64 bits are rejected too.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", r"\r\z", "").alias("line"))
    body = F.trim(F.col("line"), F.lit(" \t"))
    content = lines.filter((body != "") & ~body.startswith("#"))
    parsed = content.select(
        "line",
        F.regexp_extract("line", _EDGE_LINE, 1).try_cast("long").alias("src"),
        F.regexp_extract("line", _EDGE_LINE, 2).try_cast("long").alias("dst"))
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return EdgeListRead(
        edges=parsed.filter(ok).select("src", "dst"),
        rejected=parsed.filter(~ok).select("line", F.lit("not two integers").alias("reason")))


def write_edge_list(edges: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write ``src<TAB>dst`` lines, replacing earlier output.

    ``header`` lines are written first as '#' comments, in their own file.
    """
    spark = edges.sparkSession
    body = edges.select(F.concat_ws("\t", F.col("src").cast("string"),
                                    F.col("dst").cast("string")).alias("value"))
    if header:
        comments = spark.createDataFrame([(f"# {h}",) for h in header], "value string")
        body = comments.coalesce(1).unionByName(body)
    body.write.mode("overwrite").text(path)
