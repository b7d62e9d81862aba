"""Streaming form of the per-window bounded user tables.

Every batch of posts stores its matching events once, in a folder of its own, and
notes the span of time that they cover. When the stream's clock passes the end of
a window, the window's events are read from the batches that overlap it and
counted by the batch operator, so all executors share the work of a window and no
event is ever written again. What remains open is a short list of batches, not the
events themselves. A batch that runs again after a failure replaces its own files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import moments as m
from tributary.operators import windows as w
from tributary.schemas import EVENT_SCHEMA, SNAPSHOT_SCHEMA

# Events may arrive this much later than the latest one seen.
LATE_MIN = 10
DEFAULT_WATERMARK = f"{LATE_MIN} minutes"

# Files that one batch takes, so that a backlog is worked off in pieces.
FILES_PER_BATCH = 100

# Stored batches that windows still need, with their earliest and latest event in microseconds.
SPANS_SCHEMA = "batch long, first long, last long"


def read_posts_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Posts Parquet files in ``folder`` as a stream."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).options(**options).parquet(folder)


@dataclass(frozen=True)
class WindowSnapshots:
    """Saves the bounded table of every window that closes under ``path/width_min=W/``.

    ``work_dir`` keeps the stored events and the progress of the stream. A window
    closes once an event ``late_min`` minutes past its end has been seen; events that
    come after that are left out of it. Repeated deliveries of an event count once.
    """

    path: str
    work_dir: str
    origin: datetime = w.DEFAULT_ORIGIN
    widths: tuple[int, ...] = w.DEFAULT_WIDTHS
    trials: int | None = w.DEFAULT_TRIALS
    capacity: int = m.DEFAULT_CAPACITY
    seed: int = m.DEFAULT_SEED
    late_min: int = LATE_MIN

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts saving; a later start continues where this one stops."""
        self._save(events.sparkSession.createDataFrame([], SNAPSHOT_SCHEMA), -1)
        writer = events.writeStream.foreachBatch(self.take_batch).option("checkpointLocation", f"{self.work_dir}/progress")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores a batch of events and saves the windows that it closes."""
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(self._events(batch_id))
        at = F.unix_micros("ts")
        span = (spark.read.schema(EVENT_SCHEMA).parquet(self._events(batch_id))
                .agg(F.lit(batch_id).alias("batch"), F.min(at).alias("first"), F.max(at).alias("last")).first())
        earlier = spark.read.schema(SPANS_SCHEMA).parquet(f"{self.work_dir}/spans/{batch_id - 1}").collect() if batch_id else []
        spans = earlier if span["last"] is None else [*earlier, span]
        closed_before, closed = self._closed_until(earlier), self._closed_until(spans)
        if closed > closed_before:
            self._save(self._closed_tables(spark, spans, closed_before, closed), batch_id)
        needed = [tuple(s) for s in spans if s["last"] >= closed - self._longest]
        spark.createDataFrame(needed, SPANS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.work_dir}/spans/{batch_id}")

    @property
    def _longest(self) -> int:
        return max(self.widths) * w.MICROS_PER_MINUTE

    def _events(self, batch_id: int) -> str:
        return f"{self.work_dir}/events/{batch_id}"

    def _closed_until(self, spans) -> int:
        """The time, in microseconds, up to which no more events are waited for."""
        latest = max((s["last"] for s in spans), default=0)
        return max(latest - self.late_min * w.MICROS_PER_MINUTE, w.origin_micros(self.origin))

    def _closed_tables(self, spark: SparkSession, spans, after: int, until: int) -> DataFrame:
        """The bounded tables of the windows that end later than ``after`` and not later than ``until``."""
        paths = [self._events(s["batch"]) for s in spans if s["last"] >= after - self._longest and s["first"] < until]
        if not paths:
            return spark.createDataFrame([], SNAPSHOT_SCHEMA)
        inside = F.col("ts").between(F.timestamp_micros(F.lit(after - self._longest)), F.timestamp_micros(F.lit(until)))
        events = spark.read.schema(EVENT_SCHEMA).parquet(*paths).where(inside).dropDuplicates(["event_id"])
        ends = F.expr(f"{w.origin_micros(self.origin)} + trial * width_min * {w.MICROS_PER_MINUTE}L")
        windowed = w.assign_windows(events, self.origin, self.widths, self.trials).where((ends > after) & (ends <= until))
        return m.bounded_user_counts(windowed, self.capacity, self.seed)

    def _save(self, tables: DataFrame, batch_id: int) -> None:
        # Only this batch's own folders are replaced, so running it again repeats no window.
        (tables.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("width_min", "batch").parquet(self.path))


def read_window_snapshots(spark: SparkSession, path: str, widths=w.DEFAULT_WIDTHS,
                          trials: int | None = w.DEFAULT_TRIALS) -> DataFrame:
    """Saved rows for ``widths`` (and trials up to ``trials``), unchanged.

    ``width_min`` is the folder split, so other widths' folders are skipped.
    """
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).filter(
        F.col("width_min").isin([int(x) for x in widths]))
    if trials is not None:
        df = df.filter(F.col("trial") <= trials)
    return df.select(*SNAPSHOT_SCHEMA.fieldNames())


def run_post_window_stream(spark: SparkSession, posts_folder: str, snapshot_dir: str, work_dir: str,
                           max_files_per_trigger: int | None = FILES_PER_BATCH, **settings) -> None:
    """Process every available posts file and save the windows that close, then stop.

    ``settings`` are those of ``WindowSnapshots``. Calling it again after new
    files arrive, or after a crash, continues from ``work_dir``.
    """
    posts = read_posts_stream(spark, posts_folder, max_files_per_trigger)
    snapshots = WindowSnapshots(snapshot_dir, work_dir, **settings)
    snapshots.start(w.as_events(w.matching_posts(posts))).awaitTermination()
