"""Filters a document table down to training sequences, stage by stage.

Every stage is written to Parquet and read again before the next one, so a lost
executor costs no earlier stage, and each can be inspected by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import decontamination, ngram_join, packing, quality_rules, toxicity
from tributary.llm.tokenizer import tokenizer_path
from tributary.operators.joins import checked_broadcast, without_keys
from tributary.session import materialize, work_path
from tributary.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the toxicity model does not predict as toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    rejected = toxicity.score_documents(docs, model).where("predicted = 1")
    return without_keys(docs, rejected, "doc_id")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that pass the current quality policy."""
    failing = quality_rules.rule_ledger(docs).where(quality_rules.fails_policy())
    return without_keys(docs, failing, "doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one of the rows that repeat its id and text."""
    copies = ngram_join.near_duplicate_groups(docs).where("component_id < doc_id")
    kept = without_keys(docs, copies, "doc_id")
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    rows = kept.join(checked_broadcast(repeated), "doc_id", "left_semi").select(*docs.columns)
    return without_keys(kept, repeated, "doc_id").union(rows.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that contain no benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
