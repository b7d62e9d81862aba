"""API health questions against their reference SQL and on hand-written lines."""

import pytest
from compare import assert_same_rows
from data_folders import data_dir

from tributary.operators import api_health, api_health_sql as S, logparse as lp
from tributary.plans import log_jobs as J

JOBS = [(J.hourly_failure_rate, S.HOURLY_FAILURE_RATE_SQL), (J.api_health_timeline, S.API_HEALTH_TIMELINE_SQL),
        (J.client_failure_spells, S.CLIENT_FAILURE_SPELLS_SQL), (J.repeated_fetches, S.REPEATED_FETCHES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, duck_small, duck_odd, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, duck_small)
    assert_same_rows(job(spark, data_dir("odd")), sql, duck_odd)


def _lines(spark, messages):
    """Made-up log lines of client 7, one for each (time, message)."""
    rows = [("a.log", i, f"INFO, {at}, crawler-7 -- api_client.rb: {text}") for i, (at, text) in enumerate(messages)]
    return lp.with_request_status(lp.drop_malformed(lp.split_log_fields(
        spark.createDataFrame([*rows, rows[0]], "log_file string, line_no long, value string"))))


def test_spells_across_slices_and_bad_times(spark):
    day = "2026-02-09T10:"
    lines = _lines(spark, [
        (day + "00:01+00:00", "Failed request. Access: k1, x"), (day + "59:00+00:00", "Failed request. Access: k2, x"),
        ("2026-02-09T12:00:00+01:00", "Successful request."), ("2026-02-30T11:00:00+00:00", "Failed request."),
        (day + "59:30Z", "Successful request."), ("2026-02-09T11:00:01+00:00", "Failed request.")])
    spells = api_health.client_failure_spells(lp.with_access_key(lines)).orderBy("line_no").collect()
    assert [(s.line_no, s.failed, s.access_keys, s.recovered_at is None) for s in spells] == [(0, 2, 2, False), (5, 1, 0, True)]


def test_timeline_percentiles(spark):
    took = [f"Successful request. URL: u, Total: {ms} ms" for ms in (10, 20, 30, 40)]
    lines = _lines(spark, [("2026-02-09T10:30:00+05:30", m) for m in
                           [*took, "Successful Total: x Total: 5 ms", "Request limit reached, sleeping for 9 secs"]])
    (row,) = api_health.api_health_timeline(lines).collect()
    assert tuple(row)[1:] == (5, 0, 20, 40, 9) and row.hour_start.minute == 0
