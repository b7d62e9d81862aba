"""Counts per window and running totals from a live stream of events.

One watermarked aggregation counts events per user in short panes. A pane's
counts are kept until the watermark passes its end; then they are saved once and
forgotten, so the state stays small however wide the windows are. Windows of
every width and the progress marks are made of whole panes and are
read from the saved counts, up to the time that the stream has closed.

The watermark only moves when events arrive. A stream that has ended or fallen
silent is moved on by ``advance_clock``, which leaves a time of its own beside it.
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import windows as w
from tributary.streaming.windows_stream import DEFAULT_WATERMARK

DEFAULT_MARK_MIN = 2
PANE_MIN = gcd(DEFAULT_MARK_MIN, *w.DEFAULT_WIDTHS)

EVENTS_SCHEMA = "event_id long, ts timestamp, user_id long"
PANES_SCHEMA = "starts_at timestamp, user_id long, cnt long, batch long"

# A time after all events: a stream told of it closes everything.
END_OF_STREAM = datetime(9999, 1, 1, tzinfo=timezone.utc)


def _times(spark: SparkSession, times: list[datetime]) -> DataFrame:
    return spark.createDataFrame([(w.origin_micros(t),) for t in times], "at long").select(F.timestamp_micros("at").alias("ts"))


def advance_clock(spark: SparkSession, out_dir: str, now: datetime) -> None:
    """Tells the stream that saves under ``out_dir`` that no event before ``now`` is still to come."""
    _times(spark, [now]).coalesce(1).write.mode("append").parquet(f"{out_dir}/clock")


def pane_counts_stream(events: DataFrame, clock: DataFrame, origin: datetime = w.DEFAULT_ORIGIN, pane_min: int = PANE_MIN,
                       watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """``starts_at, user_id, cnt`` of every closed pane, in append mode.

    Repeated event ids count once; events before ``origin``, and those that come
    later than the watermark allows, don't count. The times in ``clock`` (``ts``)
    only move the watermark; their panes have a count of 0.
    """
    start = w.origin_micros(origin)
    offset = f"{start % (pane_min * w.MICROS_PER_MINUTE)} microseconds"
    told = clock.select("ts", F.lit(True).alias("clock"))
    once = (events.select("event_id", "ts", "user_id").unionByName(told, allowMissingColumns=True)
            .withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id", "clock"]))
    return (once.where(F.unix_micros("ts") >= start)
            .groupBy(F.window("ts", f"{pane_min} minutes", startTime=offset), "user_id")
            .agg(F.count_if(F.col("clock").isNull()).alias("cnt")).select(F.col("window.start").alias("starts_at"), "user_id", "cnt"))


def _save_batch(out_dir: str):
    def save(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{out_dir}/panes/batch={batch_id}")
    return save


def run_live_windows(events: DataFrame, out_dir: str, **settings) -> None:
    """Counts the events that the stream offers now and saves every pane that closes, then stops.

    The next call, also after a failure, resumes there and repeats no pane.
    """
    spark = events.sparkSession
    for folder in ("clock", "closed"):
        _times(spark, []).write.mode("append").parquet(f"{out_dir}/{folder}")
    spark.createDataFrame([], PANES_SCHEMA).drop("batch").write.mode("overwrite").parquet(f"{out_dir}/panes/batch=-1")
    clock = spark.readStream.schema("ts timestamp").parquet(f"{out_dir}/clock")
    query = (pane_counts_stream(events, clock, **settings).writeStream.foreachBatch(_save_batch(out_dir))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.lastProgress and "watermark" in query.lastProgress.eventTime:
        closed = datetime.fromisoformat(query.lastProgress.eventTime["watermark"])
        _times(spark, [closed]).coalesce(1).write.mode("append").parquet(f"{out_dir}/closed")


class SavedPanes:
    """Reads windows and progress from the panes that a stream has saved under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, origin: datetime = w.DEFAULT_ORIGIN) -> None:
        self.panes = spark.read.schema(PANES_SCHEMA).parquet(f"{out_dir}/panes").where("cnt > 0")
        self.closed = spark.read.schema("ts timestamp").parquet(f"{out_dir}/closed").agg(F.max("ts").alias("closed_until"))
        self.origin = w.origin_micros(origin)

    def _in_windows(self, widths) -> DataFrame:
        """The panes of each width's closed windows, with the window's number and end."""
        length = f"width_min * {w.MICROS_PER_MINUTE}L"
        return (self.panes.withColumn("width_min", F.explode(F.array(*[F.lit(int(width)) for width in widths])))
                .withColumn("trial", F.expr(f"int((unix_micros(starts_at) - {self.origin}) div ({length}) + 1)"))
                .withColumn("ends_at", F.expr(f"timestamp_micros({self.origin} + trial * {length})"))
                .join(F.broadcast(self.closed), F.expr("ends_at <= closed_until")))

    def user_counts(self, widths=w.DEFAULT_WIDTHS) -> DataFrame:
        """Events per user of every closed window: ``width_min, trial, ends_at, user_id, cnt``."""
        return self._in_windows(widths).groupBy("width_min", "trial", "ends_at", "user_id").agg(F.sum("cnt").alias("cnt"))

    def windows(self, widths=w.DEFAULT_WIDTHS) -> DataFrame:
        """Every closed window with its events, authors, busiest author's events and the total so far.

        ``width_min, trial, ends_at, n, users, top_cnt, total``; ``total`` counts all
        events from the origin to the window's end.
        """
        so_far = F.sum("n").over(Window.partitionBy("width_min").orderBy("trial"))
        return (self.user_counts(widths).groupBy("width_min", "trial", "ends_at")
                .agg(F.sum("cnt").alias("n"), F.count("*").alias("users"), F.max("cnt").alias("top_cnt")).withColumn("total", so_far))

    def progress(self, every_min: int = DEFAULT_MARK_MIN) -> DataFrame:
        """Total events at every mark up to the last closed one that an event precedes: ``elapsed_min, total``."""
        counts = self._in_windows([every_min]).groupBy("trial").agg(F.sum("cnt").alias("cnt"))
        marks = counts.agg(F.max("trial").alias("last")).select(F.explode(F.expr("sequence(1, last)")).alias("trial"))
        # One row for each mark, so the single window holds few rows.
        so_far = F.sum(F.coalesce("cnt", F.lit(0))).over(Window.orderBy("trial"))
        return marks.join(counts, "trial", "left").select((F.col("trial") * every_min).alias("elapsed_min"), so_far.alias("total"))
