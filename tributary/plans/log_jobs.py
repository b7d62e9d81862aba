"""End-to-end log jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

The question jobs parse the raw lines on the fly (one scan, no shuffle before
their own aggregation). The report jobs answer all questions from one pass, and
the ETL jobs store the parsed table under the shared work folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.operators import api_health
from tributary.operators import log_questions as q
from tributary.operators import logparse as lp
from tributary.plans.common import parsed_logs, watchlist
from tributary.schemas import LOG_COLUMNS, LOG_SCHEMA, WATCHLIST_SCHEMA
from tributary.session import stored_path, work_path
from tributary.sources import jdbc as jdbc_io
from tributary.sources import logs as io
from tributary.sources import repos as repo_io
from tributary.sources.csv_records import read_records
from tributary.tables import read_table

logger = logging.getLogger(__name__)

# A stored raw line: the log columns where it was kept, its text and the reason where not.
STORED_LINES = "log_file string, line_no long, value string, reason string, " + ", ".join(f"{c} string" for c in LOG_COLUMNS) + ", outcome string"

# The flagship question as SQL over the registered views ``logs`` and
# ``repos``; it runs unchanged on every stored form of the tables.
TOP_FAILING_WATCHLIST_VIEW_SQL = """
SELECT l.url AS url, COUNT(*) AS n
FROM logs l JOIN repos r ON l.url = r.url
WHERE l.request_status = 'Failed'
GROUP BY l.url
ORDER BY n DESC, url ASC
LIMIT 5
"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_log")


# -- parsing steps ---------------------------------------------------------

def split_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.split_log_fields(_raw(spark, tables_dir))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.drop_malformed(lp.split_log_fields(_raw(spark, tables_dir)))


def with_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.with_request_status(drop_malformed(spark, tables_dir))


def with_api_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.with_api_url(with_request_status(spark, tables_dir))


def with_access_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.with_access_key(with_request_status(spark, tables_dir))


def with_mentioned_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.with_mentioned_repo(drop_malformed(spark, tables_dir))


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_logs(spark, tables_dir)


def audit_row_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lp.audit_row_widths(lp.split_log_fields(_raw(spark, tables_dir)))


# -- questions -------------------------------------------------------------

def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.count_records(parsed_logs(spark, tables_dir))


def count_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.count_level(parsed_logs(spark, tables_dir))


def count_api_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.count_api_repos(parsed_logs(spark, tables_dir))


def approx_api_repo_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.approx_api_repo_count(parsed_logs(spark, tables_dir))


def client_repo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.client_repo_counts(parsed_logs(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.top_clients(parsed_logs(spark, tables_dir))


def top_failing_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.top_failing_clients(parsed_logs(spark, tables_dir))


def busiest_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.busiest_hour(parsed_logs(spark, tables_dir))


def busiest_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.busiest_repo(parsed_logs(spark, tables_dir))


def top_failing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.top_failing_keys(parsed_logs(spark, tables_dir))


def count_client_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.count_client_repos(parsed_logs(spark, tables_dir))


def count_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.count_watchlist(watchlist(spark, tables_dir))


def count_watchlist_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.count_watchlist_records(parsed_logs(spark, tables_dir), watchlist(spark, tables_dir))


def top_failing_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.top_failing_watchlist(parsed_logs(spark, tables_dir), watchlist(spark, tables_dir))


def watchlist_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: raw lines and the watchlist to the five most-failed watched URLs."""
    return q.top_failing_watchlist(parsed_logs(spark, tables_dir), watchlist(spark, tables_dir), k=5)


def select_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.select_records(parsed_logs(spark, tables_dir))


def distinct_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.distinct_repos(parsed_logs(spark, tables_dir))


def watchlist_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.watchlist_records(parsed_logs(spark, tables_dir), watchlist(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` watchlist rows by id (as text), all nine columns."""
    return watchlist(spark, tables_dir).orderBy(F.col("id").asc()).limit(n)


def register_views(spark: SparkSession, logs: DataFrame, repos: DataFrame) -> None:
    """Register the log table as ``logs`` and the watchlist as ``repos``."""
    logs.createOrReplaceTempView("logs")
    repos.createOrReplaceTempView("repos")


def run_sql(spark: SparkSession, tables_dir: str,
            text: str = TOP_FAILING_WATCHLIST_VIEW_SQL) -> DataFrame:
    """Run SQL text against the registered log table and watchlist."""
    register_views(spark, parsed_logs(spark, tables_dir), watchlist(spark, tables_dir))
    return spark.sql(text)


# -- stored tables ---------------------------------------------------------

@dataclass
class LogLoad:
    """What a load of raw lines stored, and how many lines it read, kept and rejected."""
    logs: DataFrame
    rejected: DataFrame
    lines_read: int
    lines_kept: int
    lines_rejected: int


def store_log_table(spark: SparkSession, lines: DataFrame, out_dir: str, csv_dir: str | None = None) -> LogLoad:
    """Parse raw lines into the log table and store it, replacing what ``out_dir`` holds.

    ``lines`` has ``log_file, line_no, value``. Each line is read and parsed once:
    the same write puts rows into ``outcome=kept`` and lines that are none into
    ``outcome=rejected``, with their reason, and counts both on its way. With
    ``csv_dir`` the table is also written there as headerless CSV.
    """
    counts = Observation()
    kept = F.col("reason").isNull()
    (lp.parse_or_reject(lines).observe(counts, F.count("*").alias("read"), F.count_if(kept).alias("kept"))
     .withColumn("outcome", F.when(kept, "kept").otherwise("rejected"))
     .write.mode("overwrite").partitionBy("outcome").parquet(out_dir))
    stored = spark.read.schema(STORED_LINES).parquet(out_dir)
    logs = stored.where("outcome = 'kept'").select(*LOG_COLUMNS)
    if csv_dir is not None:
        io.write_logs_csv(logs, csv_dir)
    read, n_kept = counts.get["read"], counts.get["kept"]
    return LogLoad(logs, stored.where("outcome = 'rejected'").select("log_file", "line_no", "value", "reason"),
                   read, n_kept, read - n_kept)


def load_crawl_log(spark: SparkSession, tables_dir: str) -> LogLoad:
    """Store the log table of every raw line in the folder, in place of an earlier run's."""
    load = store_log_table(spark, _raw(spark, tables_dir), stored_path(spark, "crawl_log", tables_dir))
    logger.info("crawl log: %d lines read, %d kept, %d rejected", load.lines_read, load.lines_kept, load.lines_rejected)
    return load


def crawl_log_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log table from every raw line and return it as read back."""
    return load_crawl_log(spark, tables_dir).logs


def log_question_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve standard questions in one table, from one pass over the raw lines."""
    return q.log_question_report(parsed_logs(spark, tables_dir), watchlist(spark, tables_dir))


def client_lookup_layout(spark: SparkSession, tables_dir: str, client: str = "22") -> DataFrame:
    """One client's distinct URLs from the plain and the by-client layouts.

    The by-client read names the client in a partition filter, so only that
    client's folder is listed and scanned.
    """
    out = work_path(spark, "client_layout")
    logs = parsed_logs(spark, tables_dir)
    logs.write.mode("overwrite").parquet(f"{out}/plain")
    io.write_by_client(spark.read.schema(LOG_SCHEMA).parquet(f"{out}/plain"), f"{out}/by_client")
    plain = q.count_client_repos(spark.read.schema(LOG_SCHEMA).parquet(f"{out}/plain"), client)
    by_client = q.count_client_repos(io.read_by_client(spark, f"{out}/by_client", client), client)
    return (plain.select(F.lit("plain").alias("layout"), "n")
            .unionByName(by_client.select(F.lit("by_client").alias("layout"), "n")))


def write_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log table by client and return all rows read back."""
    out = work_path(spark, "by_client")
    io.write_by_client(parsed_logs(spark, tables_dir), out)
    return io.read_by_client(spark, out)


def write_logs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log table as headerless CSV and return the written lines."""
    out = stored_path(spark, "logs_csv", tables_dir)
    io.write_logs_csv(parsed_logs(spark, tables_dir), out)
    return read_records(spark, out).withColumnRenamed("value", "line")


def read_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the log table through headerless CSV."""
    out = work_path(spark, "logs_csv")
    io.write_logs_csv(parsed_logs(spark, tables_dir), out)
    return io.read_table_csv(spark, out, LOG_SCHEMA)


def csv_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the log table as JSON Lines with sorted keys; return the lines."""
    out = work_path(spark, "logs_json")
    io.csv_to_json(parsed_logs(spark, tables_dir), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "json")


def read_json_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the log table through JSON Lines."""
    out = work_path(spark, "logs_json")
    io.csv_to_json(parsed_logs(spark, tables_dir), out)
    return io.read_json_table(spark, out, LOG_SCHEMA)



REPORT_COLUMNS = ("question", "rank", "item", "n")


def _stored_forms(spark: SparkSession, logs: DataFrame, repos: DataFrame, out: str,
                  jdbc: dict | None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Write both tables in every storage form and read each form back."""
    forms: dict[str, tuple[DataFrame, DataFrame]] = {}
    io.write_logs_csv(logs, f"{out}/csv/logs")
    repo_io.write_repos_csv(repos, f"{out}/csv/repos", header=False)
    forms["csv"] = (io.read_table_csv(spark, f"{out}/csv/logs", LOG_SCHEMA),
                    io.read_table_csv(spark, f"{out}/csv/repos", WATCHLIST_SCHEMA))
    io.csv_to_json(logs, f"{out}/json/logs")
    io.csv_to_json(repos, f"{out}/json/repos")
    forms["json"] = (io.read_json_table(spark, f"{out}/json/logs", LOG_SCHEMA, null_text=io.NULL_TEXT),
                     io.read_json_table(spark, f"{out}/json/repos", WATCHLIST_SCHEMA,
                                        null_text=io.NULL_TEXT))
    if jdbc is not None:
        url, props = jdbc["url"], jdbc.get("properties", {})
        jdbc_io.write_db_table(logs, url, jdbc.get("logs_table", "crawl_logs"), props)
        jdbc_io.write_db_table(repos, url, jdbc.get("repos_table", "watchlist"), props)
        forms["database"] = (
            jdbc_io.read_db_table(spark, url, jdbc.get("logs_table", "crawl_logs"), props),
            jdbc_io.read_db_table(spark, url, jdbc.get("repos_table", "watchlist"), props))
    io.write_by_client(logs, f"{out}/parquet/logs")
    repos.write.mode("overwrite").parquet(f"{out}/parquet/repos")
    forms["parquet"] = (io.read_by_client(spark, f"{out}/parquet/logs"),
                        spark.read.schema(WATCHLIST_SCHEMA).parquet(f"{out}/parquet/repos"))
    return forms


def multi_source_log_report(spark: SparkSession, tables_dir: str,
                            jdbc: dict | None = None) -> DataFrame:
    """The standard report computed on every stored form of the tables.

    The log table is parsed and stored once, then written and read
    back as CSV with NULL, JSON Lines, Parquet by client and, when ``jdbc``
    gives a connection (``url``, ``properties``), a database table. Each
    form's report must equal the report on the original tables, or the job
    raises. Returns ``source, question, rank, item, n`` as stored.
    """
    out = work_path(spark, "multi_source")
    parsed_logs(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/logs")
    logs = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/logs")
    repos = watchlist(spark, tables_dir).select(*WATCHLIST_SCHEMA.fieldNames())
    q.log_question_report(logs, repos).write.mode("overwrite").parquet(f"{out}/baseline")
    baseline = spark.read.parquet(f"{out}/baseline")
    for source, (src_logs, src_repos) in _stored_forms(spark, logs, repos, out, jdbc).items():
        (q.log_question_report(src_logs, src_repos).select(F.lit(source).alias("source"), "*")
         .write.mode("append").parquet(f"{out}/report"))
    report = spark.read.parquet(f"{out}/report")
    # Both sides hold at most a few dozen rows per source.
    expected = {tuple(r) for r in baseline.select(*REPORT_COLUMNS).collect()}
    for source in [r.source for r in report.select("source").distinct().collect()]:
        got = report.filter(F.col("source") == source).select(*REPORT_COLUMNS).collect()
        if sorted(map(tuple, got), key=repr) != sorted(expected, key=repr) or len(got) != len(expected):
            raise RuntimeError(f"stored form {source!r} disagrees with the original tables")
    return report.select("source", *REPORT_COLUMNS)


def client_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests, failures and failed share per client."""
    return q.client_failure_rates(parsed_logs(spark, tables_dir))


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows and distinct clients per watched repository, unseen ones included."""
    return q.watchlist_coverage(parsed_logs(spark, tables_dir), watchlist(spark, tables_dir))


# -- how the API treated the crawlers --------------------------------------

def hourly_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed API requests per client and hour of day."""
    return api_health.hourly_failure_rate(parsed_logs(spark, tables_dir))


def api_health_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures, response times and rate-limit waits per UTC hour."""
    return api_health.api_health_timeline(with_request_status(spark, tables_dir))


def client_failure_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of failed requests of a client, and when it recovered."""
    return api_health.client_failure_spells(with_access_key(spark, tables_dir))


def repeated_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct pages per fetched repository or user."""
    return api_health.repeated_fetches(with_api_url(spark, tables_dir))
