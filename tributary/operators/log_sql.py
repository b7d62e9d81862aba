"""Reference SQL (DuckDB dialect) for the log parser and the log questions.

An independent statement of what each log job returns, written over the
views ``crawl_log`` and ``watchlist``. Tests run these in DuckDB and compare
them with the Spark jobs; the Spark jobs never use them.
"""

# Each raw line cleaned and split into at most five parts.
SPLIT_LOG_FIELDS_SQL = r"""
WITH cleaned AS (
  SELECT log_file, line_no,
         replace(replace(replace(
           regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
           'crawler-', ''), ' -- ', ', '), '.rb:', ',') AS v
  FROM crawl_log
), parts AS (
  SELECT log_file, line_no, string_split(v, ', ') AS p FROM cleaned
)
SELECT log_file, line_no, CAST(least(len(p), 5) AS INTEGER) AS n_parts,
       p[1] AS logging_level, p[2] AS timestamp, p[3] AS downloader_id,
       p[4] AS retrieval_stage,
       CASE WHEN len(p) >= 5 THEN array_to_string(p[5:], ', ') END AS message
FROM parts
"""

DROP_MALFORMED_SQL = f"""
SELECT log_file, line_no, logging_level, timestamp, downloader_id, retrieval_stage, message
FROM ({SPLIT_LOG_FIELDS_SQL}) f
WHERE n_parts = 5 AND logging_level <> 'E'
"""

WITH_REQUEST_STATUS_SQL = rf"""
SELECT *, CASE WHEN retrieval_stage = 'api_client'
               THEN nullif(regexp_extract(message, '^\s*(\S+)', 1), '') END AS request_status
FROM ({DROP_MALFORMED_SQL}) d
"""

_API_URL_EXPR = r"""
CASE WHEN request_status IN ('Successful', 'Failed') AND strpos(message, 'URL: ') > 0 THEN
  split_part(regexp_replace(
    array_to_string(string_split(substr(message, strpos(message, 'URL: ') + 5), '/')[1:6], '/'),
    '\?[^/]*$', ''), ',', 1)
END"""

_ACCESS_KEY_EXPR = """
CASE WHEN request_status = 'Failed' AND strpos(message, 'Access: ') > 0 THEN
  split_part(substr(message, strpos(message, 'Access: ') + 8), ',', 1)
END"""

_MENTIONED_REPO_EXPR = r"""
CASE WHEN retrieval_stage <> 'api_client'
      AND length(message) - length(replace(message, '/', '')) BETWEEN 1 AND 2
      AND NOT contains(message, 'User with email')
      AND regexp_extract(split_part(message, '/', 1), '(\S+)\s*$', 1) <> ''
      AND split_part(regexp_extract(split_part(message, '/', 2), '^\s*(\S+)', 1), '->', 1) <> ''
THEN 'https://api.codeforge.test/repos/'
     || regexp_extract(split_part(message, '/', 1), '(\S+)\s*$', 1) || '/'
     || split_part(regexp_extract(split_part(message, '/', 2), '^\s*(\S+)', 1), '->', 1)
END"""

WITH_API_URL_SQL = f"""
SELECT *, {_API_URL_EXPR} AS url FROM ({WITH_REQUEST_STATUS_SQL}) s
"""

WITH_ACCESS_KEY_SQL = f"""
SELECT *, {_ACCESS_KEY_EXPR} AS access_key FROM ({WITH_REQUEST_STATUS_SQL}) s
"""

WITH_MENTIONED_REPO_SQL = f"""
SELECT *, {_MENTIONED_REPO_EXPR} AS url FROM ({DROP_MALFORMED_SQL}) d
"""

# The seven-column log table.
PARSE_LOGS_SQL = f"""
SELECT logging_level, timestamp, downloader_id, retrieval_stage, request_status,
       CASE WHEN retrieval_stage = 'api_client' THEN {_API_URL_EXPR}
            ELSE {_MENTIONED_REPO_EXPR} END AS url,
       {_ACCESS_KEY_EXPR} AS access_key
FROM ({WITH_REQUEST_STATUS_SQL}) s
"""

AUDIT_ROW_WIDTHS_SQL = f"""
SELECT n_parts AS width, COUNT(*) AS n_rows, n_parts = 5 AS valid
FROM ({SPLIT_LOG_FIELDS_SQL}) f GROUP BY n_parts
"""

_LOGS = f"WITH logs AS ({PARSE_LOGS_SQL})"

COUNT_RECORDS_SQL = f"{_LOGS} SELECT COUNT(*) AS n FROM logs"

COUNT_LEVEL_SQL = f"{_LOGS} SELECT COUNT(*) AS n FROM logs WHERE logging_level = 'WARN'"

COUNT_API_REPOS_SQL = f"""{_LOGS}
SELECT COUNT(DISTINCT url) AS n FROM logs WHERE retrieval_stage = 'api_client'"""

TOP_CLIENTS_SQL = f"""{_LOGS}
SELECT downloader_id, COUNT(*) AS n FROM logs
WHERE retrieval_stage = 'api_client' AND url IS NOT NULL
GROUP BY downloader_id ORDER BY n DESC, downloader_id LIMIT 10"""

TOP_FAILING_CLIENTS_SQL = f"""{_LOGS}
SELECT downloader_id, COUNT(*) AS n FROM logs
WHERE retrieval_stage = 'api_client' AND request_status = 'Failed'
GROUP BY downloader_id ORDER BY n DESC, downloader_id LIMIT 10"""

BUSIEST_HOUR_SQL = f"""{_LOGS}
SELECT substr(timestamp, 12, 2) AS hour, COUNT(*) AS n FROM logs
GROUP BY hour ORDER BY n DESC, hour LIMIT 1"""

BUSIEST_REPO_SQL = f"""{_LOGS}
SELECT url, COUNT(*) AS n FROM logs WHERE url IS NOT NULL
GROUP BY url ORDER BY n DESC, url LIMIT 1"""

TOP_FAILING_KEYS_SQL = f"""{_LOGS}
SELECT access_key, COUNT(*) AS n FROM logs WHERE access_key IS NOT NULL
GROUP BY access_key ORDER BY n DESC, access_key LIMIT 5"""

COUNT_CLIENT_REPOS_SQL = f"""{_LOGS}
SELECT COUNT(DISTINCT url) AS n FROM logs WHERE downloader_id = '22'"""

CLIENT_REPO_COUNTS_SQL = f"""{_LOGS}
SELECT downloader_id, COUNT(DISTINCT url) AS n FROM logs WHERE url IS NOT NULL
GROUP BY downloader_id"""

COUNT_WATCHLIST_SQL = "SELECT COUNT(*) AS n FROM watchlist"

COUNT_WATCHLIST_RECORDS_SQL = f"""{_LOGS}
SELECT COUNT(*) AS n FROM logs l JOIN watchlist r ON l.url = r.url"""

TOP_FAILING_WATCHLIST_SQL = f"""{_LOGS}
SELECT l.url AS url, COUNT(*) AS n FROM logs l JOIN watchlist r ON l.url = r.url
WHERE l.request_status = 'Failed'
GROUP BY l.url ORDER BY n DESC, url LIMIT 5"""

SELECT_RECORDS_SQL = f"{_LOGS} SELECT * FROM logs"

DISTINCT_REPOS_SQL = f"{_LOGS} SELECT DISTINCT url FROM logs WHERE url IS NOT NULL"

WATCHLIST_RECORDS_SQL = f"""{_LOGS}
SELECT l.request_status, l.url FROM logs l JOIN watchlist r ON l.url = r.url"""

PREVIEW_SQL = "SELECT * FROM watchlist ORDER BY id LIMIT 10"

CLIENT_LOOKUP_LAYOUT_SQL = f"""{_LOGS}
SELECT layout, (SELECT COUNT(DISTINCT url) FROM logs WHERE downloader_id = '22') AS n
FROM (VALUES ('plain'), ('by_client')) t(layout)"""


def _count_part(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS question, 1 AS rank, CAST(NULL AS VARCHAR) AS item, n FROM ({sql}) x"


def _top_part(name: str, sql: str, key: str) -> str:
    return (f"SELECT '{name}' AS question, CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INTEGER)"
            f" AS rank, CAST({key} AS VARCHAR) AS item, n FROM ({sql}) x")


# The twelve questions in one table.
LOG_QUESTION_REPORT_SQL = "\nUNION ALL\n".join([
    _count_part("count_records", COUNT_RECORDS_SQL),
    _count_part("count_level", COUNT_LEVEL_SQL),
    _count_part("count_api_repos", COUNT_API_REPOS_SQL),
    _top_part("top_clients", TOP_CLIENTS_SQL, "downloader_id"),
    _top_part("top_failing_clients", TOP_FAILING_CLIENTS_SQL, "downloader_id"),
    _top_part("busiest_hour", BUSIEST_HOUR_SQL, "hour"),
    _top_part("busiest_repo", BUSIEST_REPO_SQL, "url"),
    _top_part("top_failing_keys", TOP_FAILING_KEYS_SQL, "access_key"),
    _count_part("count_client_repos", COUNT_CLIENT_REPOS_SQL),
    _count_part("count_watchlist", COUNT_WATCHLIST_SQL),
    _count_part("count_watchlist_records", COUNT_WATCHLIST_RECORDS_SQL),
    _top_part("top_failing_watchlist", TOP_FAILING_WATCHLIST_SQL, "url"),
])

CLIENT_FAILURE_RATES_SQL = f"""{_LOGS}
SELECT downloader_id, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE request_status = 'Failed') AS failed,
       COUNT(*) FILTER (WHERE request_status = 'Failed') / COUNT(*) AS failed_share
FROM logs WHERE retrieval_stage = 'api_client' GROUP BY downloader_id"""

WATCHLIST_COVERAGE_SQL = f"""{_LOGS}
SELECT r.id, r.url, CAST(COUNT(l.url) AS BIGINT) AS log_rows,
       CAST(COUNT(DISTINCT l.downloader_id) AS BIGINT) AS clients
FROM watchlist r LEFT JOIN logs l ON l.url = r.url
GROUP BY r.id, r.url"""
