"""Learned toxicity on made-up documents: held-out labels, disguised spellings, exceptions, odd rows."""

from __future__ import annotations

import random
import zlib

from tributary.llm.toxicity import Scorer, ToxicityModel, score_documents, train

# Made up for the test: "grunkle" stands for a toxic word.
MODEL = ToxicityModel({"grunkle": 5.0, "grunklet": 0.0}, (-4.0, 2.0, 2.0), ("grunkle day",))


def test_folding_longest_entry_and_exceptions():
    scorer = Scorer(MODEL)
    clean = scorer.score("")
    assert scorer.score("you GRUNKLES") > 0.5 and scorer.score("grunklе") > 0.5 and scorer.score("GRUNKL3") > 0.5
    assert scorer.score("a grunklet") == scorer.score("happy grunkle day") == scorer.score("xgrunkle") == clean < 0.5


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(9)
    prose = lambda: [f"word{rng.randrange(900)}" for _ in range(rng.randrange(20, 200))]
    labels = [(i, int(i % 4 == 0)) for i in range(1200)]
    docs = [(i, " ".join(prose() + ["Grunkle"] * toxic + prose()), "x") for i, toxic in labels]
    docs += [(5000, None, "x"), (5001, "", "x"), (None, "grunkle", "x"), docs[0]]
    documents = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels, (7000, None), (None, 1)], "doc_id long, toxic int")
    rows = score_documents(documents, train(documents, known)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    held = {r.doc_id: r.predicted for r in rows if r.held_out}
    assert set(held) == {i for i, *_ in docs if i is not None and zlib.crc32(str(i).encode()) % 5 == 0}
    truth = dict(labels)
    assert sum(p == truth.get(i, 0) for i, p in held.items()) >= 0.98 * len(held)
