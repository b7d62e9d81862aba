"""Per-window user tables and frequency moments of the post stream.

``bounded_user_counts`` keeps, per window, an ordered table of at most
``capacity`` users; when the table is full every arrival evicts the user at
position ``h mod capacity``, with ``h`` a hash of the event id. The fold is
order-dependent, so each window that fills is folded in ``(ts, event_id)`` order by one
task, streaming through its sorted rows while holding only the bounded table.
Windows are spread over tasks by hash partitioning.

``surprise_number`` is the per-window figure ``n * sum(2*cnt - 1) / k`` over
the retained users. It is not the second moment; ``ams_second_moment`` is the
Alon-Matias-Szegedy estimate of it, with the exact value beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.hashing import md5_prefix_hash
from tributary.schemas import SNAPSHOT_SCHEMA
from tributary.session import materialize

DEFAULT_CAPACITY = 10_000
DEFAULT_SEED = 42
DEFAULT_SAMPLES = 10_000

HASHES = 1 << 32       # values of the hash that picks a sample
SPARE_SAMPLES = 1.1    # share of the wanted sample, and number beyond it, that the first hash limit lets through
MIN_SPARE = 50


class BoundedTable:
    """An insertion-ordered ``user -> count`` table with at most ``capacity`` users.

    Below capacity, a present user's count rises by one and a new user is
    appended with 1. At capacity, first the user at 0-based position ``slot``
    is removed; then a still-present arriving user is set to 1 in place, or
    a new one is appended with 1.
    """

    __slots__ = ("capacity", "users", "counts", "n")

    def __init__(self, capacity: int, users=(), counts=(), n: int = 0):
        self.capacity = capacity
        self.users = list(users)
        self.counts = dict(zip(self.users, counts))
        self.n = n

    def add(self, user: int, slot: int) -> None:
        self.n += 1
        counts = self.counts
        if len(self.users) < self.capacity:
            if user in counts:
                counts[user] += 1
            else:
                self.users.append(user)
                counts[user] = 1
            return
        evicted = self.users.pop(slot)
        del counts[evicted]
        if user in counts:
            counts[user] = 1
        else:
            self.users.append(user)
            counts[user] = 1

    def rows(self) -> list[tuple[int, int]]:
        return [(u, self.counts[u]) for u in self.users]


def eviction_slots(windowed: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Adds ``slot = h mod capacity`` with ``h = md5_prefix_hash(seed, event_id)``."""
    return windowed.withColumn("slot", F.pmod(md5_prefix_hash(seed, F.col("event_id")),
                                              F.lit(capacity)).cast("long"))


def _fold_sorted(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by window, then (ts, event_id); emit each finished window."""
    key, table = None, None

    def emit():
        rows = table.rows()
        return pd.DataFrame({
            "width_min": pd.Series([key[0]] * len(rows), dtype="int32"),
            "trial": pd.Series([key[1]] * len(rows), dtype="int32"),
            "user_id": pd.Series([u for u, _ in rows], dtype="int64"),
            "cnt": pd.Series([c for _, c in rows], dtype="int64"),
            "n": pd.Series([table.n] * len(rows), dtype="int64"),
        })

    for pdf in batches:
        out = []
        widths, trials = pdf["width_min"].to_numpy(), pdf["trial"].to_numpy()
        users, slots = pdf["user_id"].to_numpy(), pdf["slot"].to_numpy()
        for i in range(len(pdf)):
            k = (int(widths[i]), int(trials[i]))
            if k != key:
                if table is not None:
                    out.append(emit())
                key, table = k, BoundedTable(capacity)
            table.add(int(users[i]), int(slots[i]))
        if out:
            yield pd.concat(out, ignore_index=True)
    if table is not None:
        yield emit()


def bounded_user_counts(windowed: DataFrame, capacity: int = DEFAULT_CAPACITY,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Users left in each window's bounded table: ``width_min, trial, user_id, cnt, n``.

    ``n`` is the window's event count. A window with fewer users than
    ``capacity`` never evicts, so its table is the plain count per user. Only
    the rows of the other windows meet in one partition each, sorted by
    ``(ts, event_id)``; the Python fold then streams through them holding only
    the table, so memory stays bounded by ``capacity``.
    """
    win = ["width_min", "trial"]
    counts = windowed.groupBy(*win, "user_id").agg(F.count("*").alias("cnt"))
    sizes = materialize(counts.groupBy(*win).agg(F.count("*").alias("users"), F.sum("cnt").alias("n")), "window-sizes")
    roomy = (counts.join(F.broadcast(sizes.where(F.col("users") < capacity)), win)
             .select(*SNAPSHOT_SCHEMA.fieldNames()))
    full = sizes.where(F.col("users") >= capacity).select(*win)
    if full.isEmpty():
        return roomy
    return roomy.unionByName(_folded(windowed.join(F.broadcast(full), win, "left_semi"), capacity, seed))


def _folded(windowed: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Every window's table by adding its events in order."""
    slotted = eviction_slots(windowed, capacity, seed).select(
        "width_min", "trial", "ts", "event_id", "user_id", "slot")
    ordered = (slotted.repartition("width_min", "trial")
               .sortWithinPartitions("width_min", "trial", "ts", "event_id"))
    return ordered.mapInPandas(lambda it: _fold_sorted(it, capacity), SNAPSHOT_SCHEMA)


def surprise_number(counts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """``width_min, trial, surprise`` with ``surprise = n * sum(2*cnt - 1) / k``.

    ``k`` is the number of retained users. ``n`` is taken from ``totals``
    when given, else from the rows' ``n`` column, else the sum of ``cnt``.
    """
    per = counts.groupBy("width_min", "trial").agg(
        F.count(F.lit(1)).alias("k"), F.sum(2 * F.col("cnt") - 1).alias("s"),
        (F.max("n") if "n" in counts.columns and totals is None else F.sum("cnt")).alias("n"))
    if totals is not None:
        per = per.drop("n").join(totals.select("width_min", "trial", "n"), ["width_min", "trial"])
    return per.select("width_min", "trial",
                      (F.col("n").cast("double") * F.col("s") / F.col("k")).alias("surprise"))


def surprise_by_trial(surprise: DataFrame, widths=(10, 20, 30, 40)) -> DataFrame:
    """One row per trial: ``trial, w10, w20, ...``, NULL for an empty window."""
    pivoted = surprise.groupBy("trial").pivot("width_min", list(widths)).agg(F.first("surprise"))
    return pivoted.select("trial", *[F.col(str(w)).cast("double").alias(f"w{w}") for w in widths])


def ams_second_moment(windowed: DataFrame, samples: int = DEFAULT_SAMPLES,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """AMS estimate of each window's second moment: ``width_min, trial, estimate, exact``.

    Positions are sampled by the smallest ``(h, event_id)``; for each sampled
    event, ``c`` counts the same user's events from it onwards in
    ``(ts, event_id)`` order, and ``estimate = n * mean(2c - 1)``. With every
    position sampled the estimate equals ``exact = sum(cnt^2)``.

    Event ids must be unique within a window.

    No window is sorted as a whole: only events below a hash that somewhat more
    than ``samples`` of its events lie under compete for the sample. Events
    from a sampled one onwards are the same user's in later seconds, which are
    only counted, and those in its own second, which are put in order.
    """
    win = ["width_min", "trial"]
    events = materialize(windowed.select(*win, "event_id", "user_id", "ts", F.expr("unix_micros(ts) div 1000000").alias("second"),
                                         md5_prefix_hash(seed, F.col("event_id")).alias("h")), "window-events")
    of_user, later = [*win, "user_id"], Window.partitionBy(*win, "user_id").orderBy(F.desc("second"))
    seconds = events.groupBy(*of_user, "second").agg(F.count(F.lit(1)).alias("cnt"))
    exact = (events.groupBy(*of_user).agg(F.count(F.lit(1)).alias("cnt"))
             .groupBy(*win).agg(F.sum("cnt").alias("n"), F.sum(F.col("cnt") * F.col("cnt")).alias("exact")))
    sampled = _sampled(events, exact.select(*win, "n"), samples)
    beside = events.join(sampled.select(*of_user, "second").distinct(), [*of_user, "second"], "left_semi")
    latest_first = Window.partitionBy(*of_user, "second").orderBy(F.desc("ts"), F.desc("event_id"))
    in_second = beside.select(*win, "event_id", F.row_number().over(latest_first).alias("from_here"))
    after = seconds.withColumn("after", F.sum("cnt").over(later) - F.col("cnt")).drop("cnt")
    c = F.col("from_here") + F.col("after")
    est = (sampled.join(in_second, [*win, "event_id"]).join(after, [*of_user, "second"])
           .groupBy(*win).agg(F.avg(2 * c - 1).alias("mean_term")))
    return exact.join(est, win).select(
        *win, (F.col("n") * F.col("mean_term")).alias("estimate"), F.col("exact").cast("long"))


def _sampled(events: DataFrame, sizes: DataFrame, samples: int) -> DataFrame:
    """The ``samples`` events of each window with the smallest ``(h, event_id)``.

    A hash limit lets through somewhat more events than are needed. A window
    where too few lie below it is tried again with a higher limit, until all of its events pass.
    """
    win = ["width_min", "trial"]
    order = Window.partitionBy(*win).orderBy("h", "event_id")
    left, found, spare = sizes, None, SPARE_SAMPLES
    while True:
        limit = F.lit(float(HASHES)) * (samples * spare + MIN_SPARE) / F.col("n")
        below = events.join(F.broadcast(left.withColumn("limit", limit)), win).where("h < limit")
        picked = materialize(below.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= samples), "sampled-events")
        found = picked if found is None else found.union(picked)
        missed = (left.join(picked.groupBy(*win).agg(F.count("*").alias("picked")), win, "left")
                  .where(F.coalesce("picked", F.lit(0)) < F.least("n", F.lit(samples))).select(*win, "n"))
        if missed.isEmpty():
            return found
        left, spare = materialize(missed, "undersampled-windows"), spare * 4
        found = found.join(F.broadcast(left), win, "left_anti")
