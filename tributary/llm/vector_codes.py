"""Compresses vectors to short codes by product quantisation.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook. All arithmetic is on integers, so codes
and codebooks are the same for any partitioning of the rows.

The nearest entry is found by way of a grid. The grid cell that a part falls in
is a box; an entry is dominated there when another one is nearer at every point
of the box, including the corner where the difference of the two distances is
smallest. The entries that are left are remembered for the cell, and only those are
evaluated exactly for each part in it. Copies and close neighbours share cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import slices
from tributary.operators.joins import checked_broadcast
from tributary.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
MAX_COMPONENT = 1 << 14    # larger components count as this; keeps all sums exact

CELL = 32                  # side of a grid cell, in scaled units
CELLS_KEPT = 50_000        # remembered cells of one part position in one task
ROWS = 2_000


def compress(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for each usable row.

    ``vectors`` needs ``vec_id``, ``label`` and the vector ``column``; other
    columns are ignored. Components become ``floor(1024 * x)``. Codebooks start as
    the parts of the ``entries`` rows with the smallest ids and are refined
    ``rounds`` times: each entry becomes the mean, rounded down, of the parts
    nearest to it; an entry without parts stays. Equal distances go to the lower
    entry.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between the scaled vector and its code's entries, and ``label_error``
    adds that up over the rows with the same label; null labels are one group.

    Rows whose vector is null, empty, or has a null or non-finite component are
    dropped, and so are vectors of another length than the first usable row's, by id.
    Where the length can't be cut into equal parts, zeros fill the last ones.
    Of rows that repeat an id, only one starts an entry; rows without an id
    come last in that order. Components beyond 16,384 count as 16,384. An empty
    table gives an empty result.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"),
                            F.col(column).cast("array<double>").alias("vector")).where(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").first()
    if first is None:
        return _coded(usable, [np.zeros((1, 1), np.int64)], "")
    usable = usable.where(F.size("vector") == len(first.vector))
    ids = usable.select(F.col("vec_id").alias("seed")).distinct().orderBy(F.asc_nulls_last("seed")).limit(entries)
    seeds = (usable.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("seed"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
             .orderBy(F.asc_nulls_last("vec_id")).select("vector").collect())
    books = _cut(np.array([r.vector for r in seeds]), parts)
    for _ in range(rounds):
        books = _refined(usable, books)
    return _coded(usable, books, codebooks_digest(books))


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """The scaled parts of a matrix of vectors."""
    scaled = np.floor(np.clip(vectors, -MAX_COMPONENT, MAX_COMPONENT) * SCALE).astype(np.int64)
    scaled = np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts)))
    return np.split(scaled, parts, axis=1)


class NearestEntries:
    """Finds the nearest entry of one codebook through remembered grid cells."""

    def __init__(self, book: np.ndarray) -> None:
        self.book = book
        self.double = 2.0 * book                    # cell centres are half integers, so all is kept doubled
        self.norms = (self.double ** 2).sum(axis=1)
        self.apart = np.abs(self.double[:, None] - self.double[None]).sum(axis=2)
        self.slots: dict[bytes, int] = {}
        self.left = np.zeros((0, len(book)), bool)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry whether the entry can be the nearest one somewhere in the cell.

        Over a box, the difference of the squared distances to two entries is linear.
        Its smallest value is that at the centre less half the side times the
        distance of the entries along the axes.
        """
        centres = 2.0 * cells * CELL + (CELL - 1)
        distances = self.norms - 2.0 * centres @ self.double.T
        nearest = distances.argmin(axis=1)
        lead = distances - distances[np.arange(len(cells)), nearest][:, None]
        return lead <= 2.0 * (CELL - 1) * self.apart[nearest]

    def _candidates(self, parts: np.ndarray) -> np.ndarray:
        cells = np.ascontiguousarray(parts // CELL)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        if len(self.slots) + len(keys) > CELLS_KEPT:
            self.slots, self.left = {}, self.left[:0]
        new = {}
        for row, key in enumerate(keys):
            if key not in self.slots:
                self.slots[key] = len(self.slots)
                new[key] = row
        if new:
            used = len(self.slots) - len(new)
            if len(self.slots) > len(self.left):
                grown = np.zeros((min(CELLS_KEPT, 2 * len(self.slots)), len(self.book)), bool)
                grown[:used] = self.left[:used]
                self.left = grown
            self.left[used:len(self.slots)] = self._not_dominated(cells[list(new.values())])
        return self.left[[self.slots[key] for key in keys]]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry for each row."""
        rows, entries = np.nonzero(self._candidates(parts))
        distances = ((parts[rows] - self.book[entries]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        best = np.minimum.reduceat(distances * len(self.book) + entries, starts)
        return best % len(self.book), best // len(self.book)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _refined(usable: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks after one round; every task adds up its own rows before anything is shuffled."""
    width = books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        sums = np.zeros((len(books), len(books[0]), width + 1), np.int64)
        for batch in slices(batches, ROWS):
            for finder, parts, total in zip(finders, _cut(_vectors(batch), len(books)), sums, strict=True):
                np.add.at(total, finder.find(parts)[0], np.pad(parts, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, width])
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * (width + 1)),
                                          pa.array(sums[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), values], ["part", "entry", "total"])

    totals = (usable.select("vector").mapInArrow(add, "part long, entry long, total array<long>")
              .groupBy("part", "entry").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(width + 1)]).alias("total")))
    books = [book.copy() for book in books]
    for row in totals.collect():
        books[row.part][row.entry] = [x // row.total[-1] for x in row.total[:-1]]
    return books


def _coded(usable: DataFrame, books: list[np.ndarray], digest: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        for batch in slices(batches, ROWS):
            if batch.num_rows == 0:
                continue
            found = [finder.find(parts) for finder, parts in zip(finders, _cut(_vectors(batch), len(books)), strict=True)]
            codes = np.stack([entries for entries, _ in found], axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(["".join(f"{x:02x}" for x in code) for code in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])

    label = usable.schema["label"].dataType.simpleString()
    coded = materialize(usable.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return (coded.join(checked_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
