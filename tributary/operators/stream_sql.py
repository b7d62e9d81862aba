"""Reference SQL (DuckDB dialect) for the post-stream jobs, over the view ``posts``.

Timestamps are returned as UTC wall-clock values without a zone.
"""

# Matching posts as events: English, with a tracked hashtag token.
FILTER_POSTS_SQL = r"""
SELECT DISTINCT post_id AS event_id, timezone('UTC', received_at) AS ts, user_id
FROM posts
WHERE lang IN ('en')
  AND list_has_any(string_split_regex(lower(text), '\s+'), ['#covid19', '#coronavirus', '#covid-19'])
"""

# Start of the first window, in microseconds since the epoch (2026-02-09 08:00 UTC).
_ORIGIN_US = 1770624000000000

ASSIGN_WINDOWS_SQL = f"""
SELECT * FROM (
  SELECT e.event_id, e.ts, e.user_id, CAST(w.width_min AS INTEGER) AS width_min,
         CAST((epoch_us(e.ts) - {_ORIGIN_US}) // (CAST(w.width_min AS BIGINT) * 60000000) + 1 AS INTEGER) AS trial
  FROM ({FILTER_POSTS_SQL}) e, (VALUES (10), (20), (30), (40)) w(width_min)
  WHERE epoch_us(e.ts) >= {_ORIGIN_US}
) x WHERE trial <= 15
"""

WINDOW_USER_COUNTS_SQL = f"""
SELECT width_min, trial, user_id, COUNT(*) AS cnt FROM ({ASSIGN_WINDOWS_SQL}) a
GROUP BY width_min, trial, user_id"""

WINDOW_TOTALS_SQL = f"""
SELECT width_min, trial, COUNT(*) AS n FROM ({ASSIGN_WINDOWS_SQL}) a GROUP BY width_min, trial"""

STREAM_PROGRESS_SQL = f"""
WITH e AS ({FILTER_POSTS_SQL}),
marks AS (
  SELECT unnest(generate_series(1, greatest(1,
         (SELECT (max(epoch_us(ts)) - {_ORIGIN_US}) // 120000000 + 1 FROM e)))) AS b
),
counts AS (
  SELECT (epoch_us(ts) - {_ORIGIN_US}) // 120000000 + 1 AS b, COUNT(*) AS cnt
  FROM e WHERE epoch_us(ts) >= {_ORIGIN_US} GROUP BY 1
)
SELECT CAST(m.b * 2 AS INTEGER) AS elapsed_min,
       CAST(SUM(coalesce(c.cnt, 0)) OVER (ORDER BY m.b) AS BIGINT) AS total
FROM marks m LEFT JOIN counts c ON m.b = c.b
"""

# Windows without a cap on their number; the running total restarts from the origin for each width.
LIVE_WINDOW_REPORT_SQL = f"""
WITH users AS (
  SELECT CAST(w.width_min AS INTEGER) AS width_min,
         CAST((epoch_us(e.ts) - {_ORIGIN_US}) // (CAST(w.width_min AS BIGINT) * 60000000) + 1 AS INTEGER) AS trial,
         e.user_id, COUNT(*) AS cnt
  FROM ({FILTER_POSTS_SQL}) e, (VALUES (10), (20), (30), (40)) w(width_min)
  WHERE epoch_us(e.ts) >= {_ORIGIN_US} GROUP BY 1, 2, 3
)
SELECT width_min, trial, make_timestamp({_ORIGIN_US} + CAST(trial AS BIGINT) * width_min * 60000000) AS ends_at,
       CAST(SUM(cnt) AS BIGINT) AS n, COUNT(*) AS users, MAX(cnt) AS top_cnt,
       CAST(SUM(SUM(cnt)) OVER (PARTITION BY width_min ORDER BY trial) AS BIGINT) AS total
FROM users GROUP BY width_min, trial
"""

PUBLISH_USER_IDS_SQL = f"""
SELECT 'user-ids' AS topic, CAST(NULL AS BLOB) AS key, encode(CAST(user_id AS VARCHAR)) AS value
FROM ({FILTER_POSTS_SQL}) e"""
