"""DuckDB reference SQL for hashtag trends; the tests compare the stream with it."""

TAG_TRENDS_SQL = r"""
WITH uses AS (
  SELECT DISTINCT post_id, time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start, user_id,
         unnest(regexp_split_to_array(lower(text), '[ \t\n\r]+')) AS tag
  FROM posts)
SELECT window_start, tag, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM uses WHERE tag LIKE '#_%' GROUP BY window_start, tag
"""
