"""Inputs shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.logparse import parse_logs
from tributary.tables import read_table


def parsed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table parsed on the fly from the raw ``crawl_log`` lines."""
    return parse_logs(read_table(spark, tables_dir, "crawl_log"))


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist rows as stored."""
    return read_table(spark, tables_dir, "watchlist")
