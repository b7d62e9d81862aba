"""Window counts of a stream that is stopped and restarted, against the batch counts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from data_folders import data_dir
from tributary.operators import stream_sql
from tributary.operators import windows as w
from tributary.plans import stream_jobs
from tributary.streaming import live_windows as live
from tributary.streaming.windows_stream import read_posts_stream
from tributary.tables import read_table

T0 = datetime(2026, 2, 9, 8, 0, 0)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restarted_stream_gives_the_batch_rows(spark, tmp_path, scale):
    posts = read_table(spark, data_dir(scale), "posts")
    folder, out = str(tmp_path / "posts"), str(tmp_path / "out")
    cuts = posts.select(F.percentile_approx("received_at", [0.3, 0.7]).alias("at")).first()["at"]
    for low, high in zip([datetime(1970, 1, 1), *cuts], [*cuts, datetime(2100, 1, 1)], strict=True):
        posts.where((F.col("received_at") > low) & (F.col("received_at") <= high)).coalesce(1).write.mode("append").parquet(folder)
        live.run_live_windows(w.as_events(w.matching_posts(read_posts_stream(spark, folder))), out)
    live.advance_clock(spark, out, live.END_OF_STREAM)
    live.run_live_windows(w.as_events(w.matching_posts(read_posts_stream(spark, folder))), out)

    events = w.filter_posts(posts)
    windowed = w.assign_windows(events, trials=None)
    saved = live.SavedPanes(spark, out)
    assert rows(saved.user_counts(), "width_min", "trial", "user_id", "cnt") == rows(w.window_user_counts(windowed), "*")
    closed = saved.windows()
    assert rows(closed, "width_min", "trial", "n") == rows(w.window_totals(windowed), "*")
    assert rows(saved.progress(), "*") == rows(w.stream_progress(events), "*")
    stamps = [r.ts for r in events.where(F.col("ts") >= T0).collect()]
    assert all(r.total == sum(t < r.ends_at for t in stamps) and r.ends_at == T0 + timedelta(minutes=r.width_min * r.trial)
               for r in closed.collect())


def test_windows_close_behind_the_watermark(spark, tmp_path):
    folder, out = str(tmp_path / "events"), str(tmp_path / "out")
    minutes = [(1, -1, 5), (2, 0, 5), (2, 0, 5), (3, 9, 6), (4, 12, 5), (5, 31, 6)]
    (spark.createDataFrame([(i, T0 + timedelta(minutes=m), u) for i, m, u in minutes], live.EVENTS_SCHEMA).coalesce(1).write.parquet(folder))
    for _ in range(2):
        live.run_live_windows(spark.readStream.schema(live.EVENTS_SCHEMA).parquet(folder), out, pane_min=5)
    saved = live.SavedPanes(spark, out)
    assert rows(saved.windows([10]), "trial", "n", "users", "top_cnt", "total") == [(1, 2, 2, 1, 2), (2, 1, 1, 1, 3)]
    assert rows(saved.progress(5), "*") == [(5, 1), (10, 2), (15, 3)]


def test_report_over_the_stored_posts(spark, duck_small):
    folder = data_dir("sf0.01")
    assert_same_rows(stream_jobs.live_window_report(spark, folder), stream_sql.LIVE_WINDOW_REPORT_SQL, duck_small)
    assert_same_rows(stream_jobs.live_post_progress(spark, folder), stream_sql.STREAM_PROGRESS_SQL, duck_small)


def test_stream_without_posts(spark, tmp_path):
    folder, out = str(tmp_path / "events"), str(tmp_path / "out")
    spark.createDataFrame([], live.EVENTS_SCHEMA).write.parquet(folder)
    live.run_live_windows(spark.readStream.schema(live.EVENTS_SCHEMA).parquet(folder), out)
    saved = live.SavedPanes(spark, out)
    assert saved.windows().collect() == [] and saved.progress().collect() == []
