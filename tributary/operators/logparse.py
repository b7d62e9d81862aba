"""Normalization of raw crawler log lines into the seven-column log table.

A raw line looks like
``LEVEL, 2026-02-09T10:52:17+00:00, crawler-<client> -- <stage>.rb: <message>``.
The steps below are narrow transformations (no shuffle, no UDF); composed in
``parse_logs`` they form a single scan-filter-project stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import logfields as lf

HEADER_FIELDS = ("logging_level", "timestamp", "downloader_id", "retrieval_stage")


def split_log_fields(lines: DataFrame, prefix: str = lf.DEFAULT_PREFIX,
                     value_col: str = "value") -> DataFrame:
    """Clean each line and split it into four header fields and a message.

    Other input columns (such as ``log_file`` and ``line_no``) are kept.
    ``n_parts`` counts the parts (1-5); absent parts are NULL.
    """
    keep = [c for c in lines.columns if c != value_col]
    # The split array comes out of a one-element generator: later filters on
    # the parts cannot be pushed below it, so each line is cleaned and split
    # once instead of once per predicate and once more for the projection.
    split = lf.split_parts(lf.clean_line(F.col(value_col), prefix))
    parts = lines.select(*keep, F.explode(F.array(split)).alias("_parts"))
    fields = [F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(HEADER_FIELDS)]
    return parts.select(*keep, F.size("_parts").cast("int").alias("n_parts"), *fields,
                        F.get(F.col("_parts"), 4).alias("message"))


def drop_malformed(fields: DataFrame, expected_parts: int = 5) -> DataFrame:
    """Keep lines with all five parts whose level is not the bare marker 'E'."""
    return (fields.filter((F.col("n_parts") == expected_parts) & (F.col("logging_level") != "E"))
            .drop("n_parts"))


def with_request_status(fields: DataFrame) -> DataFrame:
    """Add ``request_status``: the message's first word on API client lines."""
    return fields.withColumn("request_status",
                             lf.request_status(F.col("retrieval_stage"), F.col("message")))


def with_api_url(fields: DataFrame) -> DataFrame:
    """Add ``url``: the requested API URL of successful and failed requests."""
    return fields.withColumn("url", lf.api_url(F.col("request_status"), F.col("message")))


def with_access_key(fields: DataFrame) -> DataFrame:
    """Add ``access_key``: the key named in a failed request."""
    return fields.withColumn("access_key", lf.access_key(F.col("request_status"), F.col("message")))


def with_mentioned_repo(fields: DataFrame, api_base: str = lf.DEFAULT_API_BASE) -> DataFrame:
    """Add ``url``: the repository a non-API message names as owner/name."""
    return fields.withColumn("url", lf.mentioned_repo_url(F.col("retrieval_stage"),
                                                          F.col("message"), api_base))


def _normalized(fields: DataFrame, keep: list[str], api_base: str) -> DataFrame:
    """The seven log columns of split lines, after the columns to ``keep``."""
    stage, message = F.col("retrieval_stage"), F.col("message")
    with_status = fields.select(*keep, *HEADER_FIELDS, "message", lf.request_status(stage, message).alias("request_status"))
    status = F.col("request_status")
    url = F.when(stage == "api_client", lf.api_url(status, message)).otherwise(
        lf.mentioned_repo_url(stage, message, api_base))
    return with_status.select(*keep, *HEADER_FIELDS, "request_status", url.alias("url"),
                              lf.access_key(status, message).alias("access_key"))


def parse_logs(lines: DataFrame, prefix: str = lf.DEFAULT_PREFIX,
               api_base: str = lf.DEFAULT_API_BASE, value_col: str = "value") -> DataFrame:
    """The seven-column log table: one row per well-formed line, repeats kept.

    Missing ``request_status``, ``url`` and ``access_key`` are SQL NULL.
    """
    return _normalized(drop_malformed(split_log_fields(lines.select(value_col), prefix, value_col)), [], api_base)


def parse_or_reject(lines: DataFrame, prefix: str = lf.DEFAULT_PREFIX, api_base: str = lf.DEFAULT_API_BASE) -> DataFrame:
    """Every raw line once: parsed, or with the reason why it is no row of the log table.

    ``lines`` has ``log_file, line_no, value``. Rejected lines have their text in
    ``value`` and a ``reason``; those of the log table have neither, and the rows of
    ``parse_logs`` in its seven columns.
    """
    fields = split_log_fields(lines.select("log_file", "line_no", "value", F.col("value").alias("raw")), prefix)
    judged = fields.withColumn("reason", reject_reason())
    value = F.when(F.col("reason").isNotNull(), F.col("raw"))
    return _normalized(judged.withColumn("value", value), ["log_file", "line_no", "value", "reason"], api_base)


def audit_row_widths(fields: DataFrame, expected: int = 5) -> DataFrame:
    """How many lines split into each number of parts, flagging unexpected widths."""
    return (fields.groupBy(F.col("n_parts").cast("int").alias("width"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("valid", F.col("width") == expected))


def reject_reason(expected_parts: int = 5) -> Column:
    """Why ``drop_malformed`` removes a split line; NULL for the lines that it keeps."""
    return (F.when(F.col("n_parts") != expected_parts, F.concat(F.lit("parts="), F.col("n_parts").cast("string")))
            .when(F.col("logging_level") == "E", F.lit("level=E")))
