"""Post-stream windows, bounded tables, moments and the user-id relay."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from data_folders import data_dir
from tributary.functions.hashing import md5_prefix_hash, md5_prefix_hash_py
from tributary.operators import moments as m
from tributary.operators import stream_sql as S
from tributary.operators import windows as w
from tributary.plans import stream_jobs as SJ
from tributary.streaming import relay, tag_trends
from tributary.streaming import windows_stream as ws
from tributary.streaming.tag_trends_sql import TAG_TRENDS_SQL

T0 = datetime(2026, 2, 9, 8, 0, 0)


def _events(spark, rows):
    """rows: (event_id, seconds after the origin, user_id)."""
    return spark.createDataFrame(
        [(e, T0 + timedelta(seconds=s), u) for e, s, u in rows], "event_id long, ts timestamp, user_id long")


def test_eviction_example():
    table = m.BoundedTable(2)
    for u in "aab":
        table.add(u, 0)
    assert table.rows() == [("a", 2), ("b", 1)]
    first, second = m.BoundedTable(2, ["a", "b"], [2, 1], 3), m.BoundedTable(2, ["a", "b"], [2, 1], 3)
    first.add("a", 0)
    second.add("a", 1)
    assert first.rows() == [("b", 1), ("a", 1)]
    assert second.rows() == [("a", 1)]


def test_surprise_number_example(spark):
    # The stream a b c b d a c d a b d c a a b: second moment 59, surprise 97.5.
    stream = "a b c b d a c d a b d c a a b".split()
    ids = {u: i for i, u in enumerate("abcd")}
    events = _events(spark, [(i, i, ids[u]) for i, u in enumerate(stream)])
    windowed = w.assign_windows(events, trials=None, widths=(60,))
    surprise = m.surprise_number(m.bounded_user_counts(windowed)).collect()
    assert [round(r.surprise, 6) for r in surprise] == [97.5]
    ams = m.ams_second_moment(windowed, samples=100).collect()
    assert (ams[0].estimate, ams[0].exact) == (59.0, 59)


def test_hash_matches_python(spark):
    df = spark.range(5).select(md5_prefix_hash(42, F.col("id")).alias("h"))
    assert [r.h for r in df.collect()] == [md5_prefix_hash_py(42, i) for i in range(5)]


def test_window_boundaries(spark):
    # Before the origin, on a boundary, inside, and past the trial cap.
    events = _events(spark, [(1, -1, 7), (2, 600, 7), (3, 599, 8), (4, 10 * 600, 9)])
    rows = {(r.event_id, r.width_min): r.trial for r in w.assign_windows(events, trials=3).collect()}
    assert (1, 10) not in rows
    assert rows[(2, 10)] == 2 and rows[(3, 10)] == 1 and rows[(2, 20)] == 1
    assert (4, 10) not in rows and rows[(4, 40)] == 3


def test_filter_posts_rules(spark):
    base = T0 + timedelta(minutes=1)
    # Made-up posts: case variants, near misses, missing language and a repeat.
    rows = [
        (1, "en", "news #COVID19 today"), (2, "en", "#covid19x only"), (3, "en", "see #covid19, now"),
        (4, None, "#Covid19"), (5, "es", "#Covid19"), (6, "en", "A  #coronavirus"),
        (7, "en", "on #Covid-19"), (7, "en", "on #Covid-19"), (8, "en", "#Covid19\tx"),
    ]
    posts = spark.createDataFrame(
        [(pid, base, base, 100 + pid, "h", lang, text, None) for pid, lang, text in rows],
        "post_id long, created_at timestamp, received_at timestamp, user_id long, user_handle string,"
        " lang string, text string, hashtags array<string>")
    kept = sorted(r.event_id for r in w.filter_posts(posts).collect())
    assert kept == [1, 6, 7, 8]


def _plain_fold(pdf: pd.DataFrame, capacity: int, seed: int) -> set:
    out = set()
    for (width, trial), grp in pdf.groupby(["width_min", "trial"]):
        order, counts, n = [], {}, 0
        for ev, user in grp.sort_values(["ts", "event_id"])[["event_id", "user_id"]].itertuples(index=False):
            n += 1
            if len(order) < capacity:
                if user in counts:
                    counts[user] += 1
                else:
                    order.append(user)
                    counts[user] = 1
                continue
            slot = int(hashlib.md5(f"{seed}:{ev}".encode()).hexdigest()[:8], 16) % capacity
            gone = order.pop(slot)
            del counts[gone]
            if user not in counts:
                order.append(user)
            counts[user] = 1
        out |= {(int(width), int(trial), int(u), counts[u], n) for u in order}
    return out


@pytest.mark.parametrize("capacity", [3, 8, 10_000])
def test_bounded_counts_match_plain_fold(spark, capacity):
    windowed = w.assign_windows(SJ.filter_posts(spark, data_dir("sf0.01")), trials=None)
    got = {tuple(r) for r in m.bounded_user_counts(windowed, capacity=capacity).collect()}
    assert got == _plain_fold(windowed.toPandas(), capacity, 42)
    assert max(sum(1 for g in got if g[:2] == k[:2]) for k in got) <= capacity


def test_bounded_equals_plain_counts_without_evictions(spark):
    windowed = SJ.assign_windows(spark, data_dir("sf0.01"))
    bounded = m.bounded_user_counts(windowed).select("width_min", "trial", "user_id", "cnt")
    assert sorted(map(tuple, bounded.collect())) == sorted(map(tuple, w.window_user_counts(windowed).collect()))


def test_ams_brute_force(spark):
    windowed = w.assign_windows(SJ.filter_posts(spark, data_dir("sf0.01")), trials=None)
    got = {(r.width_min, r.trial): (round(r.estimate, 6), r.exact)
           for r in m.ams_second_moment(windowed, samples=8).collect()}
    pdf = windowed.toPandas()
    for (width, trial), grp in pdf.groupby(["width_min", "trial"]):
        grp = grp.sort_values(["ts", "event_id"]).reset_index(drop=True)
        h = [md5_prefix_hash_py(42, e) for e in grp["event_id"]]
        picks = sorted(range(len(grp)), key=lambda i: (h[i], grp["event_id"][i]))[:8]
        users = list(grp["user_id"])
        terms = [2 * sum(1 for j in range(i, len(users)) if users[j] == users[i]) - 1 for i in picks]
        exact = int((grp["user_id"].value_counts() ** 2).sum())
        assert got[(width, trial)] == (round(len(grp) * sum(terms) / len(terms), 6), exact)


def test_stream_progress_small(spark):
    events = _events(spark, [(1, -30, 1), (2, 0, 1), (3, 119, 2), (4, 120, 2), (5, 361, 3)])
    rows = [tuple(r) for r in w.stream_progress(events).orderBy("elapsed_min").collect()]
    assert rows == [(2, 2), (4, 3), (6, 3), (8, 4)]


def _write_posts_files(src, folder, parts):
    """The posts table in arrival order, cut into ``parts`` Parquet files."""
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part{i:02d}.parquet")


def _deliver(staging, live, part):
    """Copies one file; a stream takes files by their modification time, so each gets its own second."""
    import os
    import shutil
    path = shutil.copy(f"{staging}/part{part:02d}.parquet", live)
    os.utime(path, (1_770_000_000 + part, 1_770_000_000 + part))


def test_window_stream_restart_matches_batch(spark, tmp_path):
    src = f"{data_dir('sf0.01')}/posts.parquet"
    staging, live = str(tmp_path / "staging"), str(tmp_path / "live")
    _write_posts_files(src, staging, 4)
    (tmp_path / "live").mkdir()
    snapshots, checkpoint = str(tmp_path / "snap"), str(tmp_path / "ckpt")
    for i in range(2):
        _deliver(staging, live, i)
    ws.run_post_window_stream(spark, live, snapshots, checkpoint, max_files_per_trigger=1)
    first = ws.read_window_snapshots(spark, snapshots).count()
    for i in range(2, 4):
        _deliver(staging, live, i)
    ws.run_post_window_stream(spark, live, snapshots, checkpoint, max_files_per_trigger=1)
    saved = ws.read_window_snapshots(spark, snapshots)
    batch = m.bounded_user_counts(w.assign_windows(w.filter_posts(spark.read.parquet(src))))
    assert 0 < first < saved.count()
    keys = saved.groupBy("width_min", "trial", "user_id").count()
    assert keys.filter("count > 1").count() == 0
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, batch.collect()))


def test_replayed_batches_late_events_and_full_windows(spark, tmp_path):
    """Every batch runs twice, as after a failure; a table of two users overflows."""
    snapshots = ws.WindowSnapshots(str(tmp_path / "snap"), str(tmp_path / "work"), widths=(10, 20), capacity=2)
    minute = lambda rows: _events(spark, [(e, 60 * at, u) for e, at, u in rows])
    first = [(1, 1, 5), (2, 2, 6), (2, 2, 6), (3, 3, 7), (4, 12, 5)]
    # Event 5 comes within the allowed ten minutes; event 7 after both of its windows have closed.
    for batch_id, rows in enumerate([first, [(5, 9, 5), (1, 1, 5), (6, 31, 8)], [], [(7, 5, 9), (8, 60, 9)]]):
        for _ in range(2):
            snapshots.take_batch(minute(rows), batch_id)
    saved = ws.read_window_snapshots(spark, snapshots.path, widths=(10, 20))
    in_time = minute([(1, 1, 5), (2, 2, 6), (3, 3, 7), (4, 12, 5), (5, 9, 5), (6, 31, 8)])
    batch = m.bounded_user_counts(w.assign_windows(in_time, widths=(10, 20)), capacity=2)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, batch.collect()))


def test_relay_decoding(spark, tmp_path):
    ts = T0
    # Made-up topic records: clean, padded, line feed, empty, NULL, invalid UTF-8, repeated.
    rows = [(0, 1, b"123"), (0, 2, b" 45 "), (0, 3, b"67\n"), (1, 1, b""), (1, 2, None),
            (1, 3, b"\xff\xfe"), (1, 4, b"89"), (1, 4, b"89")]
    df = spark.createDataFrame([("user-ids", p, o, ts, None, v) for p, o, v in rows],
                               "topic string, partition int, offset long, timestamp timestamp,"
                               " key binary, value binary")
    decoded = relay.decoded_records(df)
    assert sorted((r.partition, r.offset, r.user_id) for r in decoded.events.collect()) == [
        (0, 1, "123"), (0, 2, "45"), (0, 3, "67"), (1, 4, "89")]
    assert sorted((r.offset, r.reason) for r in decoded.rejected.collect()) == [
        (1, "empty"), (2, "null value"), (3, "invalid utf-8")]
    df.coalesce(1).write.parquet(str(tmp_path / "topic"))
    out = str(tmp_path / "consumed")
    relay.run_consumer(spark, str(tmp_path / "topic"), out)
    relay.run_consumer(spark, str(tmp_path / "topic"), out)
    assert relay.read_consumed(spark, out).count() == 4


@pytest.mark.parametrize("job,sql", [
    (SJ.filter_posts, S.FILTER_POSTS_SQL), (SJ.assign_windows, S.ASSIGN_WINDOWS_SQL),
    (SJ.window_user_counts, S.WINDOW_USER_COUNTS_SQL), (SJ.window_totals, S.WINDOW_TOTALS_SQL),
    (SJ.stream_progress, S.STREAM_PROGRESS_SQL), (SJ.publish_user_ids, S.PUBLISH_USER_IDS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_job_matches_sql(spark, duck_odd, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), sql, duck_odd)


def test_surprise_report_from_snapshots(spark):
    report = SJ.surprise_report(spark, data_dir("sf0.001"))
    expected = SJ.surprise_by_trial(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, expected.collect()))


@pytest.fixture(scope="module")
def stored_both_ways(spark, tmp_path_factory):
    """Two data folders with the same made-up posts and topic: tables of one file, and tables of several, latest rows first."""
    one, several = (str(tmp_path_factory.mktemp(name)) for name in ("one", "several"))
    at = [T0 + timedelta(minutes=7 * i) for i in range(20)]
    posts = spark.createDataFrame([(i, t, t, 100 + i % 3, "h", "en", f"#Covid19 #day{i % 2}", None) for i, t in enumerate(at)],
                                  "post_id long, created_at timestamp, received_at timestamp, user_id long, user_handle string,"
                                  "lang string, text string, hashtags array<string>")
    topic = spark.createDataFrame([("user-ids", i % 2, i // 2, t, None, b"7") for i, t in enumerate(at)],
                                  "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    for name, table, arrival in (("posts", posts, "received_at"), ("relay_records", topic, "timestamp")):
        table.repartitionByRange(3, F.desc(arrival)).write.parquet(f"{several}/{name}.parquet")
        pq.write_table(pq.read_table(f"{several}/{name}.parquet"), f"{one}/{name}.parquet", coerce_timestamps="us")
    return one, several


@pytest.mark.parametrize("job", [
    SJ.hashtag_trend_stream,
    SJ.live_post_progress,
    SJ.live_window_report,
    SJ.post_window_stream,
    SJ.read_window_snapshots,
    SJ.surprise_report,
    SJ.user_id_relay,
    SJ.write_window_snapshots,
])
def test_stream_of_a_table_in_several_files(spark, stored_both_ways, job):
    one, several = (sorted(map(tuple, job(spark, folder).collect()), key=repr) for folder in stored_both_ways)
    assert several == one and one


def test_consumer_keeps_records_of_a_lagging_partition(spark, tmp_path):
    """A partition an hour behind arrives in a second run, with one record of the first run again."""
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    stamp = lambda text: datetime.fromisoformat(f"2026-02-09T{text}+00:00")
    ahead = [("user-ids", 0, i, stamp(f"12:{10 * i:02d}:00"), None, b"7") for i in range(4)]
    behind = [("user-ids", 1, i, stamp(f"11:0{i}:00"), None, b"8") for i in range(2)]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for rows in (ahead, [*behind, ahead[1]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(topic)
        relay.run_consumer(spark, topic, out)
    found = sorted((r.partition, r.offset) for r in relay.read_consumed(spark, out).collect())
    assert found == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]


def test_consumed_offsets_are_kept_as_ranges(spark):
    offsets = lambda rows: spark.createDataFrame(rows, "partition int, offset long")
    seen = spark.createDataFrame([], relay.SEEN_SCHEMA)
    batches = [[(0, 3), (0, 4), (1, 999_999), (1, 1_000_000)], [(0, 4), (0, 5), (0, 5), (0, 9)], [(0, 6), (0, 7), (0, 8), (0, 0), (1, 1_000_001)]]
    fresh = []
    for rows in batches:
        new = relay.unseen_records(offsets(rows), seen)
        fresh.append(sorted(map(tuple, new.collect())))
        seen = relay.merged_ranges(seen, new)
    assert fresh == [batches[0], [(0, 5), (0, 9)], sorted(batches[2])]
    assert sorted(map(tuple, seen.collect())) == [
        (0, 0, 0, 0), (0, 0, 3, 9), (1, 0, 999_999, 999_999), (1, 1, 1_000_000, 1_000_001)]


def test_tag_trends_are_corrected_after_a_restart(spark, duck_odd, tmp_path):
    """The posts arrive in three files; the stream stops after each."""
    posts = spark.read.parquet(f"{data_dir('odd')}/posts.parquet").repartition(3)
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    for part in posts.randomSplit([1.0, 1.0, 1.0], seed=1):
        part.coalesce(1).write.mode("append").parquet(live)
        tag_trends.run_tag_trends(ws.read_posts_stream(spark, live), out)
    assert_same_rows(tag_trends.read_tag_trends(spark, out), TAG_TRENDS_SQL, duck_odd)


def test_sample_below_a_hash_limit_that_is_first_too_low(spark, monkeypatch):
    windowed = w.assign_windows(SJ.filter_posts(spark, data_dir("sf0.001")), trials=None)
    want = sorted(map(tuple, m.ams_second_moment(windowed, samples=5).collect()))
    monkeypatch.setattr(m, "MIN_SPARE", 0)
    monkeypatch.setattr(m, "SPARE_SAMPLES", 0.01)
    assert sorted(map(tuple, m.ams_second_moment(windowed, samples=5).collect())) == want


def test_moments_of_no_events(spark):
    assert m.ams_second_moment(w.assign_windows(_events(spark, []))).collect() == []
