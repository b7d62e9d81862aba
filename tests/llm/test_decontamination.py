"""Planted benchmark items are found, copied or reworded, and clean documents are left alone."""

from __future__ import annotations

import random

import numpy as np

from tributary.llm.decontamination import (common_subsequence, contaminated_documents, without_contaminated,
                                           word_places)


def plain_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 6, rng.integers(1, 80)), rng.integers(0, 6, rng.integers(0, 90))
        assert common_subsequence(word_places(a), len(a), b.tolist()) == plain_common_subsequence(a.tolist(), b.tolist())


def test_planted_items(spark):
    rng = random.Random(6)
    common = ["the", "of", "and", "to", "in"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else f"word{rng.randrange(2000)}" for _ in range(n))
    items = [(i, f"{prose(25)}. {prose(12)}.", "x") for i in range(40)]
    docs, planted = [], set()
    for i in range(300):
        text = prose(rng.randrange(400))
        if i % 3 == 0:
            item = rng.randrange(40)
            words = items[item][1].split()
            if i % 2:                                              # reworded: one word in eight replaced
                words = [w if k % 8 or k > 24 else "other" for k, w in enumerate(words)]
            text = f"{text} {' '.join(words).upper()}\n{prose(rng.randrange(200))}"
            planted.add((i, item))
        docs.append((i, text, 0.5))
    docs += [(900, None, 0.5), (901, "", 0.5), (None, items[0][1], 0.5), docs[0], (902, prose(30000) + " " + items[3][1], 0.5)]
    planted.add((902, 3))
    documents = spark.createDataFrame(docs, "doc_id long, text string, cosine double")
    benchmark = spark.createDataFrame(items + [(50, None, "x"), (51, " . ", "x"), (None, "lost", "x"), items[2]],
                                      "item_id long, text string, doc_id string")
    rows = contaminated_documents(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == planted and len(rows) == len(planted)
    kept = without_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == len(docs) - len(planted) - 1            # document 0 stands there twice


def test_full_block_of_short_items(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    items = [(i, prose(rng.randrange(10, 25))) for i in range(512)]
    docs = [(i, f"{prose(rng.randrange(80))} {text} {prose(rng.randrange(80))}") for i, text in items]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_short_item_among_words_of_other_items(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"word{rng.randrange(500)}" for _ in range(n))
    items = [(i, prose(12 if i < 20 else 60)) for i in range(60)]
    docs = [(i, f"{prose(100)} {text} {prose(100)}") for i, text in items[:20]]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert contaminated_documents(docs, items.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), items).count() == 0
