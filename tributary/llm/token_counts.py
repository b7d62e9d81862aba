"""Token counts that are computed once for each distinct text and tokenizer.

Counts live in a table keyed by a digest of the text and a digest of the
tokenizer file. A run joins its documents to that table, encodes one copy of
each text it does not hold, and appends the new counts for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.batches import slices, texts
from tributary.llm.tokenizer import encoder
from tributary.operators.joins import checked_broadcast
from tributary.session import materialize

TOKEN_LIMIT = 1024
MAX_BROADCAST_TEXTS = 300_000
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    texts count as empty: 0 bytes and 0 tokens. The text is digested as it
    stands, since its white space and case change the count. ``cache_path`` is
    a folder that all executors can reach; it is created when missing, and
    counts of other tokenizers in it are left alone. Rows that repeat a text,
    or a whole row, get the same count.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keys = materialize(rows.select("doc_id", digest, F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    known = stored_counts(spark, cache_path, version)
    missing = keys.join(known, "digest", "left_anti").select("digest", "doc_id")
    chosen = missing.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    skipped = (missing.join(chosen.where("last > doc_id").withColumnRenamed("doc_id", "first"), "digest")
               .where("doc_id > first").select("doc_id", "digest")
               .union(keys.join(known, "digest", "left_semi").select("doc_id", "digest")))
    skipped = materialize(skipped.where("doc_id is not null").distinct(), "counted-texts")
    (rows.select("doc_id", "text", digest)
     .join(checked_broadcast(skipped, MAX_BROADCAST_TEXTS), ["doc_id", "digest"], "left_anti")
     .select("text", "digest").mapInArrow(_count(tokenizer_file), "digest binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_path))

    counted = keys.join(stored_counts(spark, cache_path, version), "digest")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def stored_counts(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """``(digest, n_tokens)`` that the cache holds for one tokenizer version.

    Copies of one text that two runs counted at the same time become one row.
    """
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in slices(batches):
            counts = pa.array([encode.count(text) for text in texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    return count
