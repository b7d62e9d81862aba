"""Access to the stored input tables of a data folder.

A data folder holds one Parquet table per input: ``crawl_log`` (raw crawler
log lines), ``watchlist`` (important repositories), ``posts`` (social posts), ``surge_posts`` (posts during a surge),
``relay_records`` (a topic of user ids as delivered) and ``trust_edges``
(a directed graph). Reads go through Spark's Parquet source so filters and
column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("crawl_log", "watchlist", "posts", "surge_posts", "relay_records", "trust_edges")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder, as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One stored table of the folder as a stream, be it a single file or a folder of files.

    Files need not be stored in the order in which their rows arrived, so all of
    them come in one batch unless ``files_per_batch`` is given.
    """
    path = table_path(tables_dir, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("basePath", tables_dir)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only where the path is a pattern.
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")
