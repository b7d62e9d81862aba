"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Columns of the normalized log table, in stored order.
LOG_COLUMNS = ("logging_level", "timestamp", "downloader_id", "retrieval_stage",
               "request_status", "url", "access_key")

# Columns of the repository watchlist, in stored order.
WATCHLIST_COLUMNS = ("id", "url", "owner_id", "name", "language", "created_at",
                     "forked_from", "deleted", "updated_at")

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])
WATCHLIST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in WATCHLIST_COLUMNS])

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("user_id", T.LongType(), True),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("width_min", T.IntegerType(), True),
    T.StructField("trial", T.IntegerType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("cnt", T.LongType(), True),
    T.StructField("n", T.LongType(), True),
])

EDGE_SCHEMA = T.StructType([
    T.StructField("src", T.LongType(), True),
    T.StructField("dst", T.LongType(), True),
])
