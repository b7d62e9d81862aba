"""Hashtag use per ten minutes from a stream of posts, corrected as late posts arrive.

Each batch stores the tags of its posts by hour, in folders of its own. It then
counts anew the hours that its posts fall into and replaces their stored trends,
so a late post corrects the window it was written in, and a post that is delivered
again is found among those of its hour. A batch that runs again after a stop
replaces its own earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_MICROS = 600_000_000
HOUR_MICROS = 3_600_000_000

USES_SCHEMA = "window_start timestamp, tag string, user_id long, post_id long, hour long, batch long"
TRENDS_SCHEMA = "window_start timestamp, tag string, posts long, authors long, hour long"


def tag_uses(posts: DataFrame) -> DataFrame:
    """``window_start, tag, user_id, post_id``: one row for each post and distinct tag in its text."""
    words = F.split(F.lower("text"), r"[ \t\n\r]+")
    tags = F.array_distinct(F.filter(words, lambda w: w.startswith("#") & (F.length(w) > 1)))
    at = F.unix_micros("created_at")
    return posts.select(F.timestamp_micros(at - F.pmod(at, F.lit(WINDOW_MICROS))).alias("window_start"),
                        F.explode(tags).alias("tag"), "user_id", "post_id")


def _replace(rows: DataFrame, path: str, *folders: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def _store_batch(out_dir: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        uses = (tag_uses(batch)
                .withColumn("hour", F.floor(F.unix_micros("window_start") / HOUR_MICROS)).withColumn("batch", F.lit(batch_id)))
        _replace(uses, f"{out_dir}/uses", "hour", "batch")
        stored = spark.read.schema(USES_SCHEMA).parquet(f"{out_dir}/uses")
        hours = [r.hour for r in stored.where(F.col("batch") == batch_id).select("hour").distinct().collect()]
        by_author = (stored.where(F.col("hour").isin(hours)).dropDuplicates(["hour", "window_start", "tag", "post_id"])
                     .groupBy("hour", "window_start", "tag", "user_id").agg(F.count("*").alias("posts")))
        trends = by_author.groupBy("hour", "window_start", "tag").agg(F.sum("posts").alias("posts"), F.count("*").alias("authors"))
        _replace(trends, f"{out_dir}/trends", "hour")
    return store


def run_tag_trends(posts: DataFrame, out_dir: str) -> None:
    """Consumes the posts that a stream offers now, then stops; the next call resumes there.

    A post counts once, whenever it is delivered again. The stream itself keeps no
    state, however long it runs.
    """
    query = (posts.select("post_id", "created_at", "user_id", "text")
             .writeStream.foreachBatch(_store_batch(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_tag_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_start, tag, posts, authors`` as last corrected."""
    return spark.read.schema(TRENDS_SCHEMA).parquet(f"{out_dir}/trends").drop("hour")
