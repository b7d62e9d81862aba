"""DuckDB reference SQL for the API health questions; the tests compare the jobs with it."""

from tributary.operators import log_sql

_MOMENT = """CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
THEN try_cast("timestamp" AS TIMESTAMPTZ) END"""

HOURLY_FAILURE_RATE_SQL = f"""
SELECT downloader_id, substr("timestamp", 12, 2) AS hour, count(*) AS requests,
       count(*) FILTER (request_status = 'Failed') AS failed,
       count(*) FILTER (request_status = 'Failed') / count(*) AS failure_rate
FROM ({log_sql.PARSE_LOGS_SQL})
WHERE retrieval_stage = 'api_client' AND request_status IN ('Successful', 'Failed')
GROUP BY ALL
"""

API_HEALTH_TIMELINE_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (log_file, line_no) {_MOMENT} AS moment, request_status, message
  FROM ({log_sql.WITH_REQUEST_STATUS_SQL}) WHERE retrieval_stage = 'api_client'),
timed AS (
  SELECT time_bucket(INTERVAL 1 HOUR, moment) AS hour_start, request_status,
         CASE WHEN request_status = 'Successful' AND contains(message, 'Total: ') THEN try_cast(regexp_extract(
           substr(message, instr(message, 'Total: ') + 7), '^([0-9]{{1,9}}) ms', 1) AS BIGINT) END AS ms,
         try_cast(regexp_extract(message, '^Request limit reached, sleeping for ([0-9]{{1,9}}) secs', 1) AS BIGINT) AS slept
  FROM lines WHERE moment IS NOT NULL)
SELECT hour_start, count(*) FILTER (request_status IN ('Successful', 'Failed')) AS requests,
       count(*) FILTER (request_status = 'Failed') AS failed, quantile_disc(ms, 0.5) AS median_ms,
       quantile_disc(ms, 0.95) AS p95_ms, coalesce(sum(slept), 0)::BIGINT AS slept_secs
FROM timed GROUP BY hour_start
"""

CLIENT_FAILURE_SPELLS_SQL = f"""
WITH requests AS (
  SELECT DISTINCT ON (log_file, line_no) log_file, line_no, downloader_id, {_MOMENT} AS moment, request_status, access_key
  FROM ({log_sql.WITH_ACCESS_KEY_SQL})
  WHERE retrieval_stage = 'api_client' AND request_status IN ('Successful', 'Failed')),
marked AS (
  SELECT *, row_number() OVER client - row_number() OVER (PARTITION BY downloader_id, request_status ORDER BY moment, log_file, line_no) AS run,
         min(CASE WHEN request_status = 'Successful' THEN moment END) OVER (
           PARTITION BY downloader_id ORDER BY moment, log_file, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_success
  FROM requests WHERE moment IS NOT NULL WINDOW client AS (PARTITION BY downloader_id ORDER BY moment, log_file, line_no))
SELECT arg_min(log_file, (moment, log_file, line_no)) AS log_file, arg_min(line_no, (moment, log_file, line_no)) AS line_no, downloader_id,
       min(moment) AS started_at, max(moment) AS last_failed_at, min(next_success) AS recovered_at, count(*) AS failed,
       count(DISTINCT access_key) AS access_keys
FROM marked WHERE request_status = 'Failed' GROUP BY downloader_id, run
"""

REPEATED_FETCHES_SQL = f"""
WITH requests AS (
  SELECT DISTINCT ON (log_file, line_no) url, downloader_id,
         split_part(substr(message, instr(message, 'URL: ') + 5), ',', 1) AS page
  FROM ({log_sql.WITH_API_URL_SQL}) WHERE request_status = 'Successful' AND url IS NOT NULL)
SELECT url, count(*) AS requests, count(DISTINCT page) AS pages, count(*) - count(DISTINCT page) AS repeated,
       count(DISTINCT downloader_id) AS clients
FROM requests GROUP BY url
"""
