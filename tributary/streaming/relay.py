"""Consumer of the user-id topic.

Records are decoded as strict UTF-8 and trimmed; a record whose value is
missing, not UTF-8 or empty is set aside with its position. Records
delivered again with the same ``(partition, offset)`` count once. The
streaming consumer commits through its checkpoint, so a restart resumes
after the last processed offset. What it has consumed is kept as ranges of
offsets, which grow with the gaps in a topic and hardly with its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space trimmed from decoded values (Unicode white space and the
# ASCII separator controls).
_EDGE_SPACE = r"\A[\x1c-\x1f\p{IsWhite_Space}]+|[\x1c-\x1f\p{IsWhite_Space}]+\z"

EVENT_COLUMNS = ("partition", "offset", "ts", "user_id")

# Offsets already consumed, from ``first`` to ``last``, cut at every millionth.
SEEN_SCHEMA = "partition int, block long, first long, last long"
BLOCK = "offset div 1000000"


@dataclass
class Decoded:
    """Decoded events and the records set aside."""
    events: DataFrame
    rejected: DataFrame


def _decode(records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    user = F.regexp_replace(text, _EDGE_SPACE, "")
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~F.is_valid_utf8(text), F.lit("invalid utf-8"))
              .when(user == "", F.lit("empty")))
    return records.select("partition", "offset", F.col("timestamp").alias("ts"),
                          F.when(reason.isNull(), user).alias("user_id"), reason.alias("reason"))


def decoded_records(records: DataFrame) -> Decoded:
    """Batch decode of topic records, one row per distinct ``(partition, offset)``."""
    rows = _decode(records.dropDuplicates(["partition", "offset"]))
    return Decoded(rows.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS),
                   rows.filter(F.col("reason").isNotNull()).select("partition", "offset", "ts", "reason"))


def unseen_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each ``(partition, offset)`` of ``records`` that lies in none of the ``seen`` ranges."""
    new = records.dropDuplicates(["partition", "offset"]).withColumn("block", F.expr(BLOCK))
    known = seen.select(F.col("partition").alias("p"), F.col("block").alias("b"), "first", "last")
    return new.join(known, F.expr("partition = p and block = b and offset between first and last"), "left_anti").drop("block")


def merged_ranges(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ``seen`` ranges after more, distinct and unseen, records: ``partition, block, first, last``.

    Ranges end at every millionth offset, so that no task merges a whole partition.
    """
    ranges = seen.select("partition", "block", "first", "last").union(
        records.select("partition", F.expr(BLOCK).alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last")))
    # Ranges that follow each other without a gap have the same distance from the number of offsets before them.
    before = F.sum(F.expr("last - first + 1")).over(Window.partitionBy("partition", "block").orderBy("first"))
    return (ranges.withColumn("run", F.col("last") - before).groupBy("partition", "block", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def read_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered topic records stored as Parquet files in ``folder``, read as a stream."""
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from the ranges that the one before it left
        # and overwrites its own folders, so each record lands once.
        spark = batch.sparkSession
        seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{out_dir}/seen/batch={batch_id - 1}")
        new = _decode(unseen_records(batch, seen)).persist()
        (new.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/events/batch={batch_id}"))
        (new.filter(F.col("reason").isNotNull()).select("partition", "offset", "ts", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/rejected/batch={batch_id}"))
        merged_ranges(seen, new).write.mode("overwrite").parquet(f"{out_dir}/seen/batch={batch_id}")
        new.unpersist()
    return write


def run_consumer(spark: SparkSession, records_folder: str, out_dir: str,
                 stream: DataFrame | None = None) -> None:
    """Consume what is available, write events and rejects under ``out_dir``, stop.

    ``stream`` may be a Kafka stream from ``read_topic_stream``; by default
    the delivered records in ``records_folder`` are replayed.
    """
    records = stream if stream is not None else read_records_stream(spark, records_folder)
    spark.createDataFrame([], SEEN_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/seen/batch=-1")
    query = (records.writeStream
             .foreachBatch(_write_batch(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


EVENTS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("user_id", T.StringType()),
])


def read_consumed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events written by the consumer, across all batches."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{out_dir}/events").select(*EVENT_COLUMNS)
