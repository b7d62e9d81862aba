"""How the remote API treated the crawlers: failures by hour, response times,
spells of failures and repeated requests.

``requests`` and ``lines`` are parsed log lines that still carry ``log_file``,
``line_no`` and ``message``. A line delivered twice has the same file and line
number and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.logfields import text_after
from tributary.session import materialize

MOMENT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
DIGITS = "([0-9]{1,9})"
LINE_KEY = ["log_file", "line_no"]

# A client's requests are numbered inside slices of this many seconds first, so
# that no task orders all requests of a busy client.
SLICE_SECONDS = 60


def moment(text: Column) -> Column:
    """The moment that ``2026-02-09T10:52:17+01:00`` names; NULL for any other form or an impossible date."""
    return F.when(text.rlike(MOMENT), text.try_cast("timestamp"))


def _answered(status: str = "request_status") -> Column:
    return F.col(status).isin("Successful", "Failed")


def hourly_failure_rate(logs: DataFrame) -> DataFrame:
    """``downloader_id, hour, requests, failed, failure_rate`` per client and hour of day.

    The hour is read from the timestamp as written. Lines that report neither
    success nor failure are no requests.
    """
    requests = logs.where((F.col("retrieval_stage") == "api_client") & _answered())
    return (requests.groupBy("downloader_id", F.substring("timestamp", 12, 2).alias("hour"))
            .agg(F.count("*").alias("requests"), F.count_if(F.col("request_status") == "Failed").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("requests")))


def api_health_timeline(lines: DataFrame) -> DataFrame:
    """``hour_start, requests, failed, median_ms, p95_ms, slept_secs`` per UTC hour.

    Lines are first counted per hour and response time. Percentiles then come
    from running counts over an hour's distinct response times, so they are
    exact and no task holds an hour's lines.
    """
    at = F.unix_seconds(moment(F.col("timestamp")))
    took = F.regexp_extract(text_after(F.col("message"), "Total: "), rf"\A{DIGITS} ms", 1).try_cast("long")
    slept = F.regexp_extract("message", rf"\ARequest limit reached, sleeping for {DIGITS} secs", 1).try_cast("long")
    api = (lines.where(F.col("retrieval_stage") == "api_client")
           .select(*LINE_KEY, (at - F.pmod(at, F.lit(3600))).alias("hour"), "request_status",
                   F.when(F.col("request_status") == "Successful", took).alias("ms"), slept.alias("slept"))
           .where("hour is not null").dropDuplicates(LINE_KEY))
    counts = api.groupBy("hour", "ms").agg(
        F.count_if(_answered()).alias("requests"), F.count_if(F.col("request_status") == "Failed").alias("failed"),
        F.count("ms").alias("timed"), F.sum("slept").alias("slept"))
    hour = Window.partitionBy("hour")
    so_far = hour.orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("upto", F.sum("timed").over(so_far)).withColumn("all", F.sum("timed").over(hour))

    def percentile(p: int) -> Column:
        return F.min(F.when(100 * F.col("upto") >= p * F.col("all"), F.col("ms")))

    return (placed.groupBy("hour")
            .agg(F.sum("requests").alias("requests"), F.sum("failed").alias("failed"), percentile(50).alias("median_ms"),
                 percentile(95).alias("p95_ms"), F.coalesce(F.sum("slept"), F.lit(0)).alias("slept_secs"))
            .select(F.timestamp_seconds("hour").alias("hour_start"), "requests", "failed", "median_ms", "p95_ms", "slept_secs"))


def client_failure_spells(requests: DataFrame) -> DataFrame:
    """Unbroken runs of failed requests of each client, with the recovery that ended them.

    ``log_file, line_no, downloader_id, started_at, last_failed_at,
    recovered_at, failed, access_keys``. Every request gets the number of the
    client's successes before it. Requests that share this number are one run
    of failures and the success that follows it, so a run is one group of an
    ordinary aggregation. The numbers are counted inside short slices of time
    and shifted by the successes of earlier slices.
    """
    answered = (requests.where((F.col("retrieval_stage") == "api_client") & _answered())
                .select(*LINE_KEY, "downloader_id", moment(F.col("timestamp")).alias("at"), "access_key",
                        (F.col("request_status") == "Failed").alias("bad"))
                .where("at is not null").dropDuplicates(LINE_KEY)
                .withColumn("slice", F.floor(F.unix_seconds("at") / SLICE_SECONDS)))
    answered = materialize(answered, "answered-requests")
    earlier = (Window.unboundedPreceding, -1)
    in_slice = Window.partitionBy("downloader_id", "slice").orderBy("at", *LINE_KEY).rowsBetween(*earlier)
    of_client = Window.partitionBy("downloader_id").orderBy("slice").rowsBetween(*earlier)
    shifts = (answered.groupBy("downloader_id", "slice").agg(F.count_if(~F.col("bad")).alias("good"))
              .select("downloader_id", "slice", F.coalesce(F.sum("good").over(of_client), F.lit(0)).alias("shift")))
    numbered = (answered.withColumn("inside", F.coalesce(F.count_if(~F.col("bad")).over(in_slice), F.lit(0)))
                .join(shifts, ["downloader_id", "slice"]).withColumn("run", F.col("shift") + F.col("inside")))
    failed_at = F.when(F.col("bad"), F.col("at"))
    return (numbered.groupBy("downloader_id", "run")
            .agg(F.min(F.when(F.col("bad"), F.struct("at", *LINE_KEY))).alias("first"), F.max(failed_at).alias("last_failed_at"),
                 F.min(F.when(~F.col("bad"), F.col("at"))).alias("recovered_at"), F.count_if("bad").alias("failed"),
                 F.count_distinct("access_key").alias("access_keys"))
            .where("failed > 0")
            .select("first.log_file", "first.line_no", "downloader_id", F.col("first.at").alias("started_at"),
                    "last_failed_at", "recovered_at", "failed", "access_keys"))


def repeated_fetches(requests: DataFrame) -> DataFrame:
    """``url, requests, pages, repeated, clients`` of successful requests per repository or user.

    A page is the whole requested address. Requests are first counted per URL,
    page and client, which reduces a URL that is fetched all the time before
    its distinct pages and clients are counted.
    """
    page = F.substring_index(text_after(F.col("message"), "URL: "), ",", 1)
    fetched = (requests.where((F.col("request_status") == "Successful") & F.col("url").isNotNull())
               .select(*LINE_KEY, "url", page.alias("page"), "downloader_id").dropDuplicates(LINE_KEY))
    per_page = fetched.groupBy("url", "page", "downloader_id").agg(F.count("*").alias("n"))
    return (per_page.groupBy("url")
            .agg(F.sum("n").alias("requests"), F.count_distinct("page").alias("pages"), F.count_distinct("downloader_id").alias("clients"))
            .select("url", "requests", "pages", (F.col("requests") - F.col("pages")).alias("repeated"), "clients"))
