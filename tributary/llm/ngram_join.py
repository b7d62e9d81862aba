"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The documents-by-shingles incidence matrix is multiplied by its transpose only
where a product can reach the similarity threshold:

* Two sets whose Jaccard similarity is at least ``t`` must share one of the
  first ``n - ceil(t * n) + 1`` shingles of each, under any common order. Only
  those entries of the matrix are multiplied. Shingles that many documents hold
  are ordered last, so they rarely take part.
* Documents with equal sets are one row of the matrix.
* A shingle's column is first multiplied with one of its documents only, which
  gives one pair for each entry. Overlaps found this way join documents into
  groups. Columns that still hold several groups are multiplied again with a
  document of their largest group, as long as that links many.
* Pairs that are still in different groups after that are multiplied in full.
  Their overlap inside the prefixes is counted, and a pair is discarded when
  that count plus all entries outside the prefixes stays below the overlap that
  the two sizes require.
* Every remaining pair is decided on the whole sets.

So a group of thousands of near copies costs a few pairs for each document and
no link between different groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import raw_texts, send_small_batches, slices
from tributary.llm.wordhash import chunks, hash_words, sequence_hash, windows
from tributary.operators.components import connected_components
from tributary.operators.joins import checked_broadcast
from tributary.session import Scratch, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# The order of shingles only decides how much work is done, never the result:
# this many of the most common ones are ordered last.
COMMON_SHINGLES = 100_000
COMMON_SHARE = 0.001
COUNTED_TOGETHER = 1_000

# Prefixes are stored and moved as the upper 48 bits of each hash. Where two
# shingles then look equal, a pair more is compared on its whole sets.
PREFIX_SHIFT = np.uint64(16)

# Rows of a table of ids that may be sent to every executor (16 bytes each).
MAX_BROADCAST_IDS = 1_000_000

# How often columns with several groups are multiplied with one more document
# before they are multiplied in full.
PIVOT_TURNS = 8
CARRIED_SHINGLES = 48    # longest list of unsettled shingles that a document's rows carry whole
CARRIED_OF_LONG = 4      # smallest entries carried of a longer list
WORTHWHILE = 0.1         # least share of a turn's pairs that must link for another turn


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS,
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    split at ASCII white space after folding A-Z. ``n_shingles`` counts the
    distinct runs of ``width`` words; a shorter text counts as one run. Two
    documents link when ``100 * shared >= min_percent * union``;
    ``component_id`` is the smallest ``doc_id`` reachable by links.

    Texts that are null or hold no word have 0 shingles and link with nothing.
    Rows without ``doc_id`` are returned with a null ``component_id``. Rows that
    repeat a ``doc_id`` share its group. An empty table gives an empty result.
    """
    send_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = _common_shingles(texts, width)
    scratch = Scratch(docs.sparkSession)
    signatures = scratch.store(
        texts.mapInArrow(_signer(width, min_percent, common),
                         "doc_id long, n_shingles long, set_key binary, prefix array<long>"),
        "shingle-signatures")
    usable = signatures.where("doc_id is not null and n_shingles > 0")

    classes = (usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("last"))
               .where("last > rep").select("set_key", "rep"))
    copies = materialize(usable.select("doc_id", "set_key").join(classes, "set_key")
                         .where("doc_id > rep").select("doc_id", "set_key", "rep").distinct(), "equal-sets")
    entries = (usable.join(checked_broadcast(copies.select("doc_id", "set_key"), MAX_BROADCAST_IDS),
                           ["doc_id", "set_key"], "left_anti")
               .select("doc_id", F.col("n_shingles").alias("n"), F.explode("prefix").alias("shingle")))

    columns = materialize(
        entries.groupBy("shingle").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                                       F.count("*").alias("docs"))
        .where("last_doc > first_doc"), "shared-shingles")
    crowded = columns.where("docs > 2").select("shingle")
    members = materialize(entries.join(checked_broadcast(crowded, MAX_BROADCAST_IDS), "shingle")
                          .select("shingle", "doc_id"), "crowded-shingles")
    sizes = materialize(signatures.select("doc_id", "n_shingles"), "set-sizes")
    scratch.delete("shingle-signatures")
    sharing = columns.select(F.col("first_doc").alias("doc_id")).union(columns.select("last_doc")).union(members.select("doc_id"))
    sharing = materialize(sharing.distinct(), "sharing-documents")
    sets = materialize(texts.join(checked_broadcast(sharing, MAX_BROADCAST_IDS), "doc_id", "left_semi")
                       .mapInArrow(_set_reader(width), "doc_id long, n long, parity array<long>, shingles array<int>"), "shingle-sets")

    first = members.join(columns.select("shingle", "first_doc"), "shingle").select("first_doc", "doc_id")
    pairs = columns.where("docs = 2").select("first_doc", "last_doc").union(first.where("first_doc < doc_id"))
    edges = copies.select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    links = _linked(pairs.toDF("a", "b"), sets, min_percent)
    groups = connected_components(edges.union(links), "a", "b")
    for turn in range(PIVOT_TURNS):
        pairs = materialize(_pivot_pairs(_unsettled(members, groups), turn).distinct(), "pivot-pairs")
        links = _linked(pairs, sets, min_percent)
        found = links.count()
        if found:
            groups = _merged(groups, links)
        if found <= WORTHWHILE * pairs.count():
            break
    links = _linked(_remaining_pairs(_unsettled(members, groups), sets, min_percent), sets, min_percent)
    if not links.isEmpty():
        groups = _merged(groups, links)
    return (sizes
            .join(groups.select(F.col("vertex").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after adding links between them."""
    return connected_components(groups.toDF("a", "b").union(links), "a", "b")


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(shingle, doc_id, component)`` for the shingles whose documents are in several groups."""
    grouped = (members.join(groups, members.doc_id == groups.vertex, "left")
               .select("shingle", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    return materialize(grouped.join(mixed, "shingle"), "unsettled-shingles")


def _pivot_pairs(unsettled: DataFrame, turn: int) -> DataFrame:
    """Pairs each shingle's documents with one of its largest group, another one in each turn."""
    order = F.xxhash64("doc_id", F.lit(turn))
    parts = (unsettled.groupBy("shingle", "component")
             .agg(F.count("*").alias("docs"), F.min(F.struct(order.alias("order"), "doc_id")).alias("pivot")))
    pivots = (parts.groupBy("shingle").agg(F.max(F.struct("docs", "component", "pivot.doc_id")).alias("top"))
              .select("shingle", F.col("top.component").alias("settled"), F.col("top.doc_id").alias("pivot")))
    return (unsettled.join(pivots, "shingle").where("component <> settled")
            .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")))


def _remaining_pairs(unsettled: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Every pair of different groups whose overlap can still reach the threshold.

    Pairs that also share a settled shingle have been decided before. All other
    pairs share only unsettled ones, so each document carries its own list of
    them: a pair is formed once, at the smallest it shares, and its overlap
    inside the prefixes is known there. Of very long lists only the smallest
    entries are carried; those pairs skip the overlap bound.
    """
    held = (unsettled.groupBy("doc_id").agg(F.sort_array(F.collect_set("shingle")).alias("held"))
            .withColumn("complete", F.size("held") <= CARRIED_SHINGLES)
            .withColumn("held", F.when(F.col("complete"), F.col("held")).otherwise(F.slice("held", 1, CARRIED_OF_LONG))))
    sized = sets.groupBy("doc_id").agg(F.max("n").alias("n")).withColumn("outside", F.expr(f"(n * {min_percent} + 99) div 100"))
    left = unsettled.join(held, "doc_id").join(sized, "doc_id").alias("x")
    both = "array_intersect(x.held, y.held)"
    return (left.join(left.alias("y"), F.expr(f"""
                x.shingle = y.shingle and x.doc_id < y.doc_id and x.component <> y.component
                and 100 * least(x.n, y.n) >= {min_percent} * greatest(x.n, y.n)
                and coalesce(array_min({both}), x.shingle) = x.shingle
                and (not (x.complete and y.complete) or {100 + min_percent} * (size({both}) + greatest(x.outside, y.outside))
                     >= {min_percent} * (x.n + y.n))"""))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))


def _folded(parity: str, other: str) -> Column:
    """Parity bits with half as many buckets where the other set, of similar size, has fewer."""
    half = F.size(other)
    first, second = F.slice(parity, F.lit(1), half), F.slice(parity, half + 1, half)
    return F.when(F.size(parity) > half, F.zip_with(first, second, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(parity))


def _linked(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The distinct pairs whose whole shingle sets reach the threshold.

    Two sets differ in at least as many shingles as their parity bits differ, so
    most pairs are discarded before any set moves.

    Within one pair, shingles are compared by 32 bits of their hashes, which
    halves what is moved; for two texts of 500 words, the chance that this
    changes the overlap by one is about one in a million.
    """
    small_a, small_b = (sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("parity").alias(f"parity_{c}"))
                        for c in "ab")
    differing = F.aggregate(F.zip_with(_folded("parity_a", "parity_b"), _folded("parity_b", "parity_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda x, y: x + y)
    fitting = (pairs.distinct().join(small_a, "a").join(small_b, "b")
               .where(f"100 * least(n_a, n_b) >= {min_percent} * greatest(n_a, n_b)")
               .where((100 + min_percent) * differing <= (100 - min_percent) * (F.col("n_a") + F.col("n_b")))
               .select("a", "b", "n_a", "n_b"))
    fitting = materialize(fitting, "near-pairs")
    set_a, set_b = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
                    .join(checked_broadcast(fitting.select(c).distinct(), MAX_BROADCAST_IDS), c, "left_semi") for c in "ab")
    overlaps = (fitting.join(set_a, "a").join(set_b, "b")
                .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("set_a", "set_b")).alias("shared")))
    return materialize(overlaps.where(f"100 * shared >= {min_percent} * (n_a + n_b - shared)").select("a", "b"), "near-links")


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in chunks(texts):
        words = hash_words(part)
        runs = windows(words.hashes, width)
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - begin >= width:
                yield np.unique(runs[begin:end - width + 1])
            elif end > begin:
                yield np.array([sequence_hash(words.hashes[begin:end])])
            else:
                yield np.empty(0, np.uint64)


def _lists(sets: list[np.ndarray], kind: type = np.int64) -> pa.ListArray:
    """Shingles as lists of ``kind``; int32 keeps the low half of each hash."""
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind)))


def _common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """The most common shingles of the corpus, by counts that skip the rare ones of each batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, COUNTED_TOGETHER):
            sets = list(shingle_sets(raw_texts(batch), width))
            if not sets:
                continue
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(3, COMMON_SHARE * len(sets))
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                             ["shingle", "docs"])

    top = (texts.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle")
           .agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "shingle").limit(COMMON_SHINGLES))
    return np.sort(np.array([r.shingle for r in top.select("shingle").collect()], np.int64).view(np.uint64))


def _signer(width: int, min_percent: int, common: np.ndarray):
    """Rows of id, set size, digest of the set and the set's prefix."""
    seen = np.zeros(1 << 20, bool)
    slot = np.uint64((1 << 20) - 1)

    def prefix(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        size = n + 1 + (-min_percent * n) // 100
        last = seen[shingles & slot]
        maybe = shingles[last]
        last[last] = common[np.minimum(np.searchsorted(common, maybe), len(common) - 1)] == maybe
        return np.concatenate((shingles[~last][:size], shingles[last]))[:size]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen[common & slot] = True
        for batch in slices(batches):
            sizes, keys, prefixes = [], [], []
            for shingles in shingle_sets(raw_texts(batch), width):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                prefixes.append(prefix(shingles) >> PREFIX_SHIFT if len(shingles) else shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(prefixes)],
                ["doc_id", "n_shingles", "set_key", "prefix"])

    return sign


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each bucket of shingles whether it holds an odd number; as many buckets as shingles, rounded up."""
    buckets = max(64, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (buckets - 1), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _set_reader(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(raw_texts(batch), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _lists([_parity(s) for s in sets]),
                 _lists(sets, np.int32)], ["doc_id", "n", "parity", "shingles"])

    return read
