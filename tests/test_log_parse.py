"""Parser cases, and the log jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from compare import assert_same_rows
from data_folders import data_dir
from tributary.operators import log_sql as S
from tributary.operators import logparse as lp
from tributary.plans import log_jobs as J
from tributary.schemas import RAW_LINE_SCHEMA
from tributary.tables import read_table

API = "https://api.codeforge.test"
HEAD = "INFO, 2026-02-09T10:00:00+00:00, crawler-22 -- {stage}.rb: {msg}"

# (stage, message, request_status, url, access_key); the messages are made up for the test.
CASES = [
    ("api_client", f"Successful request. URL: {API}/repos/o/r/commits?page=2, Remaining: 9",
     "Successful", f"{API}/repos/o/r", None),
    ("api_client", f"Successful request. URL: {API}/repos/o/r?page=2, Remaining: 9",
     "Successful", f"{API}/repos/o/r", None),
    ("api_client", f"Failed request. URL: {API}/repos/o/r, Status code: 404, Access: key1, IP: 0.0.0.0",
     "Failed", f"{API}/repos/o/r", "key1"),
    ("api_client", f"Successful request. URL: {API}/users/u?x=1, Remaining: 9",
     "Successful", f"{API}/users/u", None),
    ("api_client", f"Successful request. URL: {API}/users/u?x=1, Rate: 1/2",
     "Successful", f"{API}/users/u?x=1", None),
    ("api_client", "Unauthorised request", "Unauthorised", None, None),
    ("retriever", "Commit o/r->abc exists", None, f"{API}/repos/o/r", None),
    ("retriever", "Commit o/crawler-x -> abc exists", None, f"{API}/repos/o/x", None),
    ("retriever", "Read a/b/c", None, f"{API}/repos/a/b", None),
    ("retriever", "Read a/b/c/d", None, None, None),
    ("mirror", "User with email a/b@example.com exists", None, None, None),
    ("api_client", f"Failed request. URL: {API}/repos/o/r, Access: key1", "Failed", f"{API}/repos/o/r", "key1"),
    ("api_client", "Failed request, retrying", "Failed", None, None),
    ("retriever", "See http://host", None, None, None),
    ("retriever", "Moved /x", None, f"{API}/repos/Moved/x", None),
]


def test_parser_cases(spark):
    lines = spark.createDataFrame([Row(value=HEAD.format(stage=s, msg=m)) for s, m, *_ in CASES])
    got = [tuple(r) for r in lp.parse_logs(lines).collect()]
    assert len(got) == len(CASES)
    for row, (stage, _, status, url, key) in zip(got, CASES):
        assert row[:4] == ("INFO", "2026-02-09T10:00:00+00:00", "22", stage)
        assert row[4:] == (status, url, key), row


def test_split_and_drop(spark):
    # Made-up raw lines: padded, truncated, bare E level, empty.
    raw = ["  WARN, t, crawler-1 -- mirror.rb: a, b, c \r", "truncated line",
           "E, t, crawler-2 -- mirror.rb: x", "", "ERROR, t, 3, stage, msg"]
    lines = spark.createDataFrame([Row(log_file="f", line_no=i + 1, value=v) for i, v in enumerate(raw)])
    fields = lp.split_log_fields(lines).orderBy("line_no").collect()
    assert [r.n_parts for r in fields] == [5, 1, 5, 1, 5]
    assert fields[0].message == "a, b, c" and fields[0].downloader_id == "1"
    assert fields[3].logging_level == ""
    kept = lp.drop_malformed(lp.split_log_fields(lines)).collect()
    assert sorted(r.line_no for r in kept) == [1, 5]
    judged = lp.parse_or_reject(lines).collect()
    assert {r.line_no: (r.reason, r.value) for r in judged} == {
        1: (None, None), 2: ("parts=1", raw[1]), 3: ("level=E", raw[2]), 4: ("parts=1", ""), 5: (None, None)}


def test_log_load_of_no_lines(spark, tmp_path):
    load = J.store_log_table(spark, spark.createDataFrame([], RAW_LINE_SCHEMA), str(tmp_path / "logs"))
    assert (load.lines_read, load.lines_kept, load.logs.collect(), load.rejected.collect()) == (0, 0, [], [])


def test_jobs_replace_what_they_stored_before(spark):
    first = J.load_crawl_log(spark, data_dir("sf0.001"))
    assert J.load_crawl_log(spark, data_dir("sf0.001")).logs.inputFiles() != first.logs.inputFiles()
    folder = first.logs.inputFiles()[0].rsplit("/outcome=", 1)[0]
    assert spark.read.parquet(folder).count() == first.lines_read


JOBS = [
    (J.split_log_fields, S.SPLIT_LOG_FIELDS_SQL),
    (J.drop_malformed, S.DROP_MALFORMED_SQL),
    (J.with_request_status, S.WITH_REQUEST_STATUS_SQL),
    (J.with_api_url, S.WITH_API_URL_SQL),
    (J.with_access_key, S.WITH_ACCESS_KEY_SQL),
    (J.with_mentioned_repo, S.WITH_MENTIONED_REPO_SQL),
    (J.parse_logs, S.PARSE_LOGS_SQL),
    (J.audit_row_widths, S.AUDIT_ROW_WIDTHS_SQL),
    (J.count_records, S.COUNT_RECORDS_SQL),
    (J.count_level, S.COUNT_LEVEL_SQL),
    (J.count_api_repos, S.COUNT_API_REPOS_SQL),
    (J.top_clients, S.TOP_CLIENTS_SQL),
    (J.top_failing_clients, S.TOP_FAILING_CLIENTS_SQL),
    (J.busiest_hour, S.BUSIEST_HOUR_SQL),
    (J.busiest_repo, S.BUSIEST_REPO_SQL),
    (J.top_failing_keys, S.TOP_FAILING_KEYS_SQL),
    (J.count_client_repos, S.COUNT_CLIENT_REPOS_SQL),
    (J.client_repo_counts, S.CLIENT_REPO_COUNTS_SQL),
    (J.count_watchlist, S.COUNT_WATCHLIST_SQL),
    (J.count_watchlist_records, S.COUNT_WATCHLIST_RECORDS_SQL),
    (J.top_failing_watchlist, S.TOP_FAILING_WATCHLIST_SQL),
    (J.watchlist_failure_report, S.TOP_FAILING_WATCHLIST_SQL),
    (J.select_records, S.SELECT_RECORDS_SQL),
    (J.distinct_repos, S.DISTINCT_REPOS_SQL),
    (J.watchlist_records, S.WATCHLIST_RECORDS_SQL),
    (J.preview, S.PREVIEW_SQL),
    (J.run_sql, S.TOP_FAILING_WATCHLIST_SQL),
    (J.log_question_report, S.LOG_QUESTION_REPORT_SQL),
    (J.crawl_log_etl, S.PARSE_LOGS_SQL),
    (J.write_by_client, S.PARSE_LOGS_SQL),
    (J.read_table_csv, S.PARSE_LOGS_SQL),
    (J.read_json_table, S.PARSE_LOGS_SQL),
    (J.client_lookup_layout, S.CLIENT_LOOKUP_LAYOUT_SQL),
    (J.client_failure_rates, S.CLIENT_FAILURE_RATES_SQL),
    (J.watchlist_coverage, S.WATCHLIST_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_log_job_matches_sql(spark, duck_small, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, duck_small)


@pytest.mark.parametrize("job,sql", [
    (J.parse_logs, S.PARSE_LOGS_SQL), (J.log_question_report, S.LOG_QUESTION_REPORT_SQL),
    (J.client_repo_counts, S.CLIENT_REPO_COUNTS_SQL), (J.read_table_csv, S.PARSE_LOGS_SQL),
    (J.read_json_table, S.PARSE_LOGS_SQL), (J.write_by_client, S.PARSE_LOGS_SQL),
    (J.watchlist_coverage, S.WATCHLIST_COVERAGE_SQL), (J.client_failure_rates, S.CLIENT_FAILURE_RATES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_log_job_on_odd_rows(spark, duck_odd, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), sql, duck_odd)


def test_approx_count_within_bound(spark, duck_small):
    est = J.approx_api_repo_count(spark, data_dir("sf0.01")).collect()[0].n_estimate
    exact = duck_small.execute(S.COUNT_API_REPOS_SQL).fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact + 1


def test_report_of_one_pass_answers_each_question(spark):
    """Rows with nulls, ties and a URL that is watched twice; then no rows at all."""
    q = J.q
    logs = [("WARN", "2026-02-09T10:00:00", "22", "api_client", "Failed", "u1", "k1"), ("INFO", None, None, "api_client", "Failed", None, None),
            ("WARN", "2026-02-09T11:00:00", "3", "mirror", None, "u1", None), ("INFO", "2026-02-09T11:00:00", "22", None, None, "u2", None),
            (None, "2026-02-09T10:00:00", "3", "api_client", "Successful", "u2", None), ("INFO", None, None, "api_client", "Failed", "u3", "k0")]
    repos = spark.createDataFrame([("u1",), ("u1",), ("u3",), (None,)], "url string")
    singles = {name: getattr(q, name) for name in (
        "count_records", "count_level", "count_api_repos", "top_clients", "top_failing_clients", "busiest_hour", "busiest_repo",
        "top_failing_keys", "count_client_repos")}
    watched = {name: getattr(q, name) for name in ("count_watchlist_records", "top_failing_watchlist")}
    for rows in (logs, []):
        table = spark.createDataFrame(rows, J.LOG_SCHEMA)
        answers = {name: ask(table) for name, ask in singles.items()} | {name: ask(table, repos) for name, ask in watched.items()}
        want = {(name, i + 1, *([None] if len(row) == 1 else []), *row) for name, df in (
            answers | {"count_watchlist": q.count_watchlist(repos)}).items() for i, row in enumerate(map(tuple, df.collect()))}
        assert set(map(tuple, q.log_question_report(table, repos).collect())) == want
