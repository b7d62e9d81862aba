"""Vector codes against evaluating every entry for every part in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from tributary.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def nearest(part, book):
    return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))


def expected(rows, entries):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 4
    cut = lambda v: [v[p * size:(p + 1) * size] for p in range(4)]
    seeds = sorted(kept)[:entries]
    books = [[cut(v)[p] for _, v, _ in seeds] for p in range(4)]
    for _ in range(4):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for _, v, _ in kept:
                held[nearest(cut(v)[p], book)[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h, strict=True)] if h else e for e, h in zip(book, held, strict=True)]
    coded = []
    for i, v, label in kept:
        best = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        coded.append((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, code, error, sum(e for _, _, e, other in coded if other == label), digest) for i, code, error, label in coded)


def rows_with(rng, n, size):
    centres = [[rng.gauss(0, 0.2) for _ in range(size)] for _ in range(5)]
    value = lambda x: round((x + rng.gauss(0, 0.05)) * 64) / 64    # exact in single precision; gives ties
    return [(i, [value(x) for x in centres[i % 5]], rng.choice([None, 1, 2])) for i in range(n)]


def found(spark, rows, entries=256):
    table = spark.createDataFrame([(*r, "c", "v") for r in rows], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in compress(table, entries=entries).collect())


def test_copies_ties_and_unusable_vectors(spark):
    rng = random.Random(3)
    rows = rows_with(rng, 400, 16)
    rows += [(1000 + i, rows[7][1], 1) for i in range(150)]
    odd = [(2000, None, 1), (2001, [None] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [float("inf")] + [0.0] * 15, 2)]
    assert found(spark, rows + odd, entries=40) == expected(rows + odd, 40)


def test_fewer_rows_than_entries(spark):
    rows = rows_with(random.Random(4), 30, 8)
    assert found(spark, rows) == expected(rows, 256)


def test_other_lengths_large_components_and_missing_ids(spark):
    rows = [(1, [1.0] * 5, 1), (2, [3e38, -3e38, 0.0, 0.0, 0.0], 1), (3, [1.0, 2.0], 1), (None, [1.0] * 5, None), (1, [1.0] * 5, 1)]
    got = compress(spark.createDataFrame([(*r, "c", "v") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def test_no_usable_vector(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None, 3)]) == []
