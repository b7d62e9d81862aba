"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and
applies one operator, with production settings, to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import (decontamination, license_scan, ngram_join, packing, page_text, quality_rules, simhash, token_counts,
                           toxicity, url_tree, vector_codes)
from tributary.llm.tokenizer import tokenizer_path
from tributary.session import stored_path
from tributary.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of close fingerprints."""
    return simhash.fingerprint_groups(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as a four-byte code, with the error that this makes."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def quality_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and the current policy's decision."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.fails_policy("base").alias("base_failed"),
                         (~quality_rules.fails_policy()).alias("kept"), "n_lines", "failures")


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count; texts that an earlier run has counted are not encoded again."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     tokenizer_path("byte_bpe_50k.json"), stored_path(spark, "token-counts", tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_tree.judge_urls(read_table(spark, tables_dir, "pages"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license phrases and matched notices."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contaminated_documents(read_table(spark, tables_dir, "documents"),
                                                  read_table(spark, tables_dir, "benchmark"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages"))
