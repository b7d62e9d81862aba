"""Stages of the corpus pipeline, and the whole of it, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, drop_low_quality, drop_near_duplicates, drop_toxic, pack_sequences

SCHEMA = "source string, doc_id long, text string"


def stories(count, seed):
    """Clean prose: sentences of varying length, no two alike."""
    rng = random.Random(seed)
    words = "the river of a town and its people were in old houses that had seen many long winters with little snow to fall".split()
    sentence = lambda: " ".join([*rng.choices(words, k=rng.randrange(6, 12)), f"name{rng.randrange(10**6)}"]).capitalize() + "."
    return [" ".join(sentence() for _ in range(12)) for _ in range(count)]


def tables(spark, folder):
    """Made-up documents with their expected fate; "grunkle" stands for a toxic word."""
    clean = dict(enumerate(stories(200, 1)))
    toxic = {1000 + i: f"{text} You grunkle, grunkle GRUNKLE." for i, text in enumerate(stories(60, 2))}
    item = "Which lighthouse keeper counted forty seven silver herons before the bell of the northern harbour rang twice at dawn"
    leak = {2000: f"{stories(1, 3)[0]} {item}. {stories(1, 4)[0]}"}
    copies = {3000 + i: clean[i] + " End." for i in range(5)}
    poor = {4000: "too short", 4001: "again and again " * 60, 4002: "", 4003: None}
    docs = spark.createDataFrame([("s", i, t) for part in (clean, toxic, leak, copies, poor) for i, t in part.items()], SCHEMA)
    labels = spark.createDataFrame([(i, None, int(i in toxic)) for i in [*clean, *toxic]], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return docs, set(clean), {"toxic": set(toxic), "leak": set(leak), "copies": set(copies), "poor": set(poor)}


def ids(df):
    return {r.doc_id for r in df.select("doc_id").distinct().collect()}


def test_each_stage_removes_its_own_documents(spark, tmp_path):
    docs, clean, bad = tables(spark, tmp_path)
    everything = clean.union(*bad.values())
    for stage, gone in ((drop_toxic, "toxic"), (drop_low_quality, "poor"), (drop_near_duplicates, "copies"), (drop_benchmark_leaks, "leak")):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        # Documents without words are equal, but no near duplicates of anything.
        assert ids(kept) == everything - bad[gone], gone
    assert ids(pack_sequences(spark, docs, str(tmp_path))) == everything
    assert ids(corpus_pipeline.run(spark, str(tmp_path))) == clean


def test_tables_without_rows(spark, tmp_path):
    for name, schema in {"documents": SCHEMA, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_repeated_rows_are_kept_once(spark):
    story, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("story", "other"))
    rows = [("a", 1, story), ("a", 1, story), ("a", 2, story), ("a", 3, other), ("a", 4, "short"), ("a", 4, "short"), ("a", None, other)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["source", "doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[3:5], rows[6]], key=str)
