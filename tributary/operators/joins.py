"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

# Largest row count we ship to every executor as a broadcast side. A few
# hundred thousand short rows stay well under the default broadcast limits.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the side turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven small; otherwise ``df`` unchanged,
    leaving Spark to plan a shuffle join (with adaptive skew handling)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def without_keys(df: DataFrame, keys: DataFrame, key: str, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` without the rows whose ``key`` is among those of ``keys``; rows with a null key stay.

    The keys are stored once and broadcast when they are few enough, so the
    rows of ``df`` only move when a large part of them is removed.
    """
    stored = materialize(keys.select(key).distinct(), "removed-keys")
    return df.join(checked_broadcast(stored, max_rows), key, "left_anti").select(*df.columns)
