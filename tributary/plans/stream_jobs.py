"""End-to-end jobs over the post stream and the user-id topic: ``(spark, tables_dir)``.

Batch jobs read the stored ``posts`` table; the streaming jobs replay the
same table as a file stream, save closed windows (or decoded records) with a
checkpoint, and return what was saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import moments as m
from tributary.operators import windows as w
from tributary.session import work_path
from tributary.sources import topic
from tributary.streaming import live_windows, relay, tag_trends
from tributary.streaming import windows_stream as ws
from tributary.tables import read_table, stream_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.filter_posts(read_table(spark, tables_dir, "posts"))


def _windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.assign_windows(_events(spark, tables_dir))


def filter_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir)


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windowed(spark, tables_dir)


def window_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.window_user_counts(_windowed(spark, tables_dir))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.window_totals(_windowed(spark, tables_dir))


def bounded_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.bounded_user_counts(_windowed(spark, tables_dir))


def bounded_user_counts_in_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded tables of the posts of a surge, which overfill them."""
    surge = w.filter_posts(read_table(spark, tables_dir, "surge_posts"))
    return m.bounded_user_counts(w.assign_windows(surge))


def surprise_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.surprise_number(m.bounded_user_counts(_windowed(spark, tables_dir)))


def surprise_by_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.surprise_by_trial(m.surprise_number(m.bounded_user_counts(_windowed(spark, tables_dir))))


def ams_second_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.ams_second_moment(_windowed(spark, tables_dir))


def stream_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.stream_progress(_events(spark, tables_dir))


def _saved_windows(spark: SparkSession, tables_dir: str) -> str:
    """Streams the posts table to its end; the folder in which its closed windows are saved."""
    snapshots = work_path(spark, "window_snapshots")
    events = w.as_events(w.matching_posts(stream_table(spark, tables_dir, "posts")))
    ws.WindowSnapshots(snapshots, work_path(spark, "window_stream_checkpoint")).start(events).awaitTermination()
    return snapshots


def post_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the posts table, save every closed window, return the saved rows."""
    snapshots = _saved_windows(spark, tables_dir)
    return ws.read_window_snapshots(spark, snapshots)


def write_window_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_window_stream(spark, tables_dir)


def read_window_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_window_stream(spark, tables_dir)


def surprise_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surprise numbers per trial and width from the saved window snapshots."""
    snapshots = _saved_windows(spark, tables_dir)
    saved = ws.read_window_snapshots(spark, snapshots, trials=w.DEFAULT_TRIALS)
    return m.surprise_by_trial(m.surprise_number(saved))


def publish_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic records that publishing the matching events' user ids writes."""
    return topic.user_id_records(_events(spark, tables_dir))


def consume_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded user events of the delivered topic, in batch."""
    return relay.decoded_records(read_table(spark, tables_dir, "relay_records")).events


def user_id_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the matching posts' user ids, then consume the delivered topic.

    The records for the topic are stored under ``published``; with a broker,
    ``topic.write_topic`` sends the same rows. Returns the consumed events.
    """
    out = work_path(spark, "relay")
    publish_user_ids(spark, tables_dir).write.parquet(f"{out}/published")
    relay.run_consumer(spark, tables_dir, out, stream_table(spark, tables_dir, "relay_records"))
    return relay.read_consumed(spark, out)


def hashtag_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the posts table and return hashtag use per ten minutes, late posts included."""
    out = work_path(spark, "tag_trends")
    tag_trends.run_tag_trends(stream_table(spark, tables_dir, "posts", ws.FILES_PER_BATCH), out)
    return tag_trends.read_tag_trends(spark, out)


def _watched_posts(spark: SparkSession, tables_dir: str) -> live_windows.SavedPanes:
    """Streams the posts table to its end and gives access to what was counted."""
    out = work_path(spark, "live_windows")
    events = w.as_events(w.matching_posts(stream_table(spark, tables_dir, "posts")))
    live_windows.run_live_windows(events, out)
    live_windows.advance_clock(spark, out, live_windows.END_OF_STREAM)
    live_windows.run_live_windows(events, out)
    return live_windows.SavedPanes(spark, out)


def live_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window of the post stream with its posts, authors, busiest author and the total so far."""
    return _watched_posts(spark, tables_dir).windows()


def live_post_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching posts that the stream has brought so far, every two minutes of its time."""
    return _watched_posts(spark, tables_dir).progress()
