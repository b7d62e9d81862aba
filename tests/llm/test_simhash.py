"""Fingerprint groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tributary.llm import simhash


def expected_fingerprints(spark, texts):
    """Fingerprints counted bit by bit from Spark's own hash of every shingle."""
    runs = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs.append([" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else [])
    distinct = sorted({r for doc in runs for r in doc})
    hashed = spark.createDataFrame([(r,) for r in distinct], "r string").select("r", F.xxhash64("r").alias("h")).collect()
    by_run = {row.r: row.h % (1 << 64) for row in hashed}
    return [sum(1 << b for b in range(64) if 2 * sum(by_run[r] >> b & 1 for r in doc) > len(doc)) for doc in runs]


def components(prints):
    """``[(id, fingerprint)]`` to the smallest id reachable for each row."""
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (_, x) in enumerate(prints):
        for m in range(n):
            if (x ^ prints[m][1]).bit_count() <= 2:
                parent[root(n)] = root(m)
    low = {}
    for n, (i, _) in enumerate(prints):
        low[root(n)] = min(low.get(root(n), i), i)
    return [low[root(n)] for n in range(len(prints))]


def test_copies_near_copies_and_odd_texts(spark):
    rng = random.Random(5)
    word = lambda: f"v{rng.randrange(2000)}"
    base = [word() for _ in range(300)]
    rows = [(i, " ".join(base[:k] + [word()] + base[k + 1:])) for i, k in enumerate(rng.choices(range(300), k=80), 10)]
    rows += [(200 + i, " ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(80)]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "One two"), (304, "one\x0btwo"), (305, "Ünï ÉÉ ñ Ñ"), (306, "a b c"), (307, "a  B C"),
             (5, "A b c"), (308, " ".join(word() for _ in range(20000))), (309, "x" * 3_000_000)]
    rows += rows[:2]
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in rows] + [(None, "a b c", "f", 1)],
                                 "doc_id long, text string, fingerprint string, rep long")
    got = simhash.fingerprint_groups(docs).collect()
    prints = expected_fingerprints(spark, [t for _, t in rows])
    groups = components([(i, p) for (i, _), p in zip(rows, prints, strict=True)])
    want = sorted((i, f"{p:016x}", g) for (i, _), p, g in zip(rows, prints, groups, strict=True))
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == want
    assert [r.component_id for r in got if r.doc_id is None] == [None]


@pytest.mark.parametrize("paired", [2, 64])
def test_crowded_blocks_lose_no_link(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(9)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(8)) for s in seeds for _ in range(40)}
    prints = list(enumerate(sorted(prints), 100))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in prints], "fingerprint long, rep long")
    links = [(r.a, r.b) for r in simhash.near_fingerprints(table).collect()]
    by_id = dict(prints)
    assert len(links) < 40 * len(prints)
    parent = {i: i for i in by_id}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert [root(i) for i, _ in prints] == components(prints)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    rng = random.Random(2)
    text = " ".join("w" * rng.randrange(1, 9) + str(rng.randrange(50)) for _ in range(700)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "TEXT_PART", 64)
    assert simhash.fingerprint(text) == whole


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.fingerprint_groups(docs).collect() == []
