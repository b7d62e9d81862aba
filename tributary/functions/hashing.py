"""Repeatable pseudo-random numbers computed from event ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_hash(seed: int, key: Column) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer (BIGINT).

    The same value is easy to compute in Python, DuckDB or any SQL engine, so
    samples and evictions can be checked outside Spark.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def md5_prefix_hash_py(seed: int, key: int) -> int:
    """Python twin of :func:`md5_prefix_hash`."""
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
