"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of lengths, one number for each possible length, decides how
sequences are filled:

1. Patterns of a few lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram.
3. Repeats are rounded down, and the documents left over are packed by best fit,
   longest first.

Spark then numbers the documents of each length and hands number ``k`` the
``k``-th place that the plan holds for that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.batches import send_small_batches, slices, texts
from tributary.llm.tokenizer import encoder
from tributary.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0

SPLITS = 12              # ways tried to split the room that a length leaves
SWEEPS = 40              # rounds of the least-squares fit
ROWS_NUMBERED_TOGETHER = 100_000

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row for each piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids and one end id of 0; a null or empty text is the
    end id alone. Documents longer than ``capacity`` are cut into pieces of
    exactly that size and a last, shorter one; all others stay whole.
    ``ids_crc32`` is over the piece's ids as little-endian unsigned 32-bit
    numbers. In each sequence the pieces lie side by side from offset 0. Repeated
    rows are packed as often as they occur.
    """
    send_small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = materialize(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                         .mapInArrow(_cut(tokenizer_file, capacity), f"doc_id {id_type}, {PIECE_COLUMNS}"), "token-pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():       # at most one row for each possible length
        histogram[row["length"]] = row["count"]
    places = _places(plan_sequences(histogram))
    return _numbered(pieces, int(histogram.sum())).mapInArrow(
        _placer(places), f"doc_id {id_type}, {PIECE_COLUMNS}, sequence_id long, offset long")


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in one sequence, number of such sequences)`` that use up the histogram.

    ``histogram[n]`` counts the documents of length ``n``; its last index is
    the capacity. If best fit alone needs fewer sequences, that plan is returned.
    """
    fitted = _fit_patterns(histogram)
    left = histogram.copy()
    for pattern, repeats in fitted:
        for length in pattern:
            left[length] -= repeats
    plans = [fitted + _best_fit(left), _best_fit(histogram)]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _patterns(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Combinations of one to four present lengths that fill a sequence exactly."""
    capacity = len(histogram) - 1
    present = histogram > 0
    found = {(capacity,)} if present[capacity] else set()
    for longest in np.flatnonzero(present[:capacity])[::-1].tolist():
        room = capacity - longest
        if room <= longest and present[room]:
            found.add((longest, room))
        for second in _spread(np.flatnonzero(present[:min(longest, room - 1) + 1])):
            rest = room - second
            if rest <= second and present[rest]:
                found.add((longest, second, rest))
            for third in _spread(np.flatnonzero(present[:min(second, rest - 1) + 1]))[-2:]:
                if rest - third <= third and present[rest - third]:
                    found.add((longest, second, third, rest - third))
    return sorted(found, reverse=True)


def _spread(lengths: np.ndarray) -> list[int]:
    """Up to ``SPLITS`` of the lengths, evenly spaced."""
    return lengths[np.unique(np.linspace(0, len(lengths) - 1, SPLITS).astype(int))].tolist() if len(lengths) else []


def _fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole repeats of patterns near the non-negative least-squares fit of the histogram."""
    parts = [(pattern, [(n, pattern.count(n)) for n in set(pattern)]) for pattern in _patterns(histogram)]
    weights = [0.0] * len(parts)
    residual = histogram.astype(float).tolist()
    for _ in range(SWEEPS):
        moved = 0.0
        for i, (_, part) in enumerate(parts):
            step = sum(k * residual[n] for n, k in part) / sum(k * k for _, k in part)
            step = max(step, -weights[i])
            if step:
                weights[i] += step
                moved += abs(step)
                for n, k in part:
                    residual[n] -= k * step
        if moved < 0.5:
            break
    left, plan = histogram.tolist(), []
    for weight, (pattern, part) in sorted(zip(weights, parts, strict=True), key=lambda x: -x[0]):
        repeats = min([int(weight), *(left[n] // k for n, k in part)])
        if repeats > 0:
            plan.append((pattern, repeats))
            for n, k in part:
                left[n] -= k * repeats
    return plan


def _best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing; equal sequences are handled together."""
    capacity = len(histogram) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms = 0                                                     # bit r is set while a sequence has room r
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            fitting = rooms >> length
            room = length + (fitting & -fitting).bit_length() - 1 if fitting else capacity
            if fitting:
                pattern, count = by_room[room].pop()
            else:
                pattern, count = (), -(-left // (capacity // length))
            each = min(room // length, -(-left // count))
            used = min(count, left // each)
            if used < count:
                by_room[room].append((pattern, count - used)) if pattern else None
            by_room[room - each * length].append((pattern + (length,) * each, used))
            rooms |= 1 << room - each * length
            if not by_room[room]:
                rooms &= ~(1 << room)
            left -= each * used
    return [(pattern, count) for sequences in by_room.values() for pattern, count in sequences]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of ``length, first number, first sequence, offset``, sorted: runs of places for each length."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Adds ``number``: 0, 1, ... among the pieces of each length.

    Pieces of one length are numbered in many buckets at once; the buckets'
    sizes then give where each starts.
    """
    buckets = 1 + total // ROWS_NUMBERED_TOGETHER
    dealt = pieces.withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {buckets})"))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("rank", F.row_number().over(within)).join(starts, ["length", "bucket"])
            .select(*pieces.columns, (F.col("base") + F.col("rank") - 1).alias("number")))


def _placer(places: np.ndarray):
    shift = np.int64(1 << 44)                                     # more documents than any length can have

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] * shift + places[:, 1]
        for batch in batches:
            number = batch.column("number").to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            run = places[np.searchsorted(keys, length * shift + number, "right") - 1]
            columns = batch.columns[:-1] + [pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1] + ["sequence_id", "offset"])

    return place


def _cut(tokenizer_file: str, capacity: int):
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in slices(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(texts(batch)):
                ids = memoryview(encode.packed_ids(text) + end)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((i, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, c].copy()) for c in (2, 3, 4))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut
