"""The standard questions about crawler activity, over the log table.

``logs`` has the seven text columns of the log table; ``repos`` is the
watchlist. Counts use partial (map-side) aggregation, so a client or URL that
holds a large share of all rows is reduced before the shuffle. Top-k answers
order by count descending, then by key ascending, and become a single
``TakeOrderedAndProject`` step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.joins import MAX_BROADCAST_ROWS, checked_broadcast, fits_broadcast
from tributary.schemas import LOG_COLUMNS
from tributary.session import materialize

# Relative standard deviation for the distinct-URL estimate (HyperLogLog++).
APPROX_RSD = 0.01


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _top(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k keys with most rows: ``key, n`` by n descending, key ascending."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(key).asc()).limit(k))


def count_records(logs: DataFrame) -> DataFrame:
    """Number of log rows, repeats included."""
    return _count(logs)


def count_level(logs: DataFrame, level: str = "WARN") -> DataFrame:
    """Number of rows at one logging level (exact, case-sensitive)."""
    return _count(logs.filter(F.col("logging_level") == level))


def _api_urls(logs: DataFrame) -> DataFrame:
    return logs.filter((F.col("retrieval_stage") == "api_client") & F.col("url").isNotNull())


def count_api_repos(logs: DataFrame) -> DataFrame:
    """Exact number of distinct URLs requested by the API client stage."""
    return _api_urls(logs).agg(F.count_distinct("url").alias("n"))


def approx_api_repo_count(logs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of ``count_api_repos``.

    Each task keeps a fixed-size sketch, so the cost stays one pass with no
    shuffle of URLs however many distinct URLs there are.
    """
    return _api_urls(logs).agg(F.approx_count_distinct("url", rsd).cast("bigint").alias("n_estimate"))


def top_clients(logs: DataFrame, k: int = 10) -> DataFrame:
    """Clients with the most API client rows that carry a URL."""
    return _top(_api_urls(logs), "downloader_id", k)


def top_failing_clients(logs: DataFrame, k: int = 10) -> DataFrame:
    """Clients with the most failed API requests, with or without a URL."""
    failed = logs.filter((F.col("retrieval_stage") == "api_client")
                         & (F.col("request_status") == "Failed"))
    return _top(failed, "downloader_id", k)


def busiest_hour(logs: DataFrame, k: int = 1) -> DataFrame:
    """Hours of day (characters 12-13 of the timestamp text) with most rows."""
    hours = logs.select(F.substring("timestamp", 12, 2).alias("hour"))
    return _top(hours, "hour", k)


def busiest_repo(logs: DataFrame, k: int = 1) -> DataFrame:
    """URLs that appear in the most log rows, any stage."""
    return _top(logs.filter(F.col("url").isNotNull()), "url", k)


def top_failing_keys(logs: DataFrame, k: int = 5) -> DataFrame:
    """Access keys named most often (only failed requests carry one)."""
    return _top(logs.filter(F.col("access_key").isNotNull()), "access_key", k)


def count_client_repos(logs: DataFrame, client: str = "22") -> DataFrame:
    """Distinct URLs touched by one client (compared as text) across all stages."""
    rows = logs.filter((F.col("downloader_id") == client) & F.col("url").isNotNull())
    return rows.agg(F.count_distinct("url").alias("n"))


def client_repo_counts(logs: DataFrame) -> DataFrame:
    """Distinct URLs per client, for every client with at least one URL.

    Distinct (client, url) pairs are found first with a partial aggregation,
    then counted per client.
    """
    pairs = logs.filter(F.col("url").isNotNull()).select("downloader_id", "url").distinct()
    return pairs.groupBy("downloader_id").agg(F.count(F.lit(1)).alias("n"))


def count_watchlist(repos: DataFrame) -> DataFrame:
    """Number of watchlist rows, repeated URLs included."""
    return _count(repos)


def _watched_copies(repos: DataFrame) -> DataFrame:
    """``url, copies``: how many watchlist rows list each URL."""
    return repos.filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"))


def _pairs_per_url(log_rows: DataFrame, repos: DataFrame,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``url, n``: matching (log row, watchlist row) pairs per URL.

    With a watchlist of checked size, it is broadcast and joined before the
    aggregation, so only watched URLs reach the shuffle. Otherwise both sides
    are first reduced to one row per URL and then joined.
    """
    copies = _watched_copies(repos)
    urls = log_rows.filter(F.col("url").isNotNull()).select("url")
    if fits_broadcast(copies, max_broadcast_rows):
        return (urls.join(F.broadcast(copies), "url")
                .groupBy("url").agg(F.sum("copies").cast("bigint").alias("n")))
    per_url = urls.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return per_url.join(copies, "url").select(
        "url", (F.col("hits") * F.col("copies")).cast("bigint").alias("n"))


def count_watchlist_records(logs: DataFrame, repos: DataFrame) -> DataFrame:
    """Pairs of log rows and watchlist rows with the same URL.

    A URL listed twice counts each of its log rows twice.
    """
    return _pairs_per_url(logs, repos).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def top_failing_watchlist(logs: DataFrame, repos: DataFrame, k: int = 5) -> DataFrame:
    """Watched repositories with the most failed requests (pairs counted)."""
    failed = logs.filter(F.col("request_status") == "Failed")
    return (_pairs_per_url(failed, repos)
            .orderBy(F.col("n").desc(), F.col("url").asc()).limit(k))


def select_records(logs: DataFrame, level: str | None = None) -> DataFrame:
    """All log rows, or those at one level; repeats kept."""
    rows = logs if level is None else logs.filter(F.col("logging_level") == level)
    return rows.select(*LOG_COLUMNS)


def distinct_repos(logs: DataFrame, stage: str | None = None,
                   client: str | None = None) -> DataFrame:
    """Distinct non-NULL URLs, optionally of one stage and one client."""
    cond = F.col("url").isNotNull()
    if stage is not None:
        cond = cond & (F.col("retrieval_stage") == stage)
    if client is not None:
        cond = cond & (F.col("downloader_id") == client)
    return logs.filter(cond).select("url").distinct()


def watchlist_records(logs: DataFrame, repos: DataFrame, failed_only: bool = False,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Log rows joined to watchlist rows by URL: ``request_status, url``.

    Every pair is a row. The watchlist side is broadcast only after its size
    is checked; a large one goes through a shuffle join, where adaptive
    execution splits skewed URLs.
    """
    rows = logs.filter(F.col("url").isNotNull())
    if failed_only:
        rows = rows.filter(F.col("request_status") == "Failed")
    watched = repos.filter(F.col("url").isNotNull()).select("url")
    if fits_broadcast(watched, max_broadcast_rows):
        watched = F.broadcast(watched)
    return rows.select("request_status", "url").join(watched, "url").select("request_status", "url")


def _as_count(question: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(question).alias("question"), F.lit(1).alias("rank"),
                     F.lit(None).cast("string").alias("item"), F.col("n").cast("bigint"))


def _as_top(question: str, df: DataFrame, key: str) -> DataFrame:
    # df is a top-k result of at most k rows, so numbering it is cheap.
    order = Window.orderBy(F.col("n").desc(), F.col(key).asc())
    return df.select(F.lit(question).alias("question"), F.row_number().over(order).alias("rank"),
                     F.col(key).cast("string").alias("item"), F.col("n").cast("bigint"))


def activity_tallies(logs: DataFrame, level: str = "WARN", client: str = "22") -> DataFrame:
    """Counts that answer all standard questions about ``logs``, found in one pass.

    ``kind, item`` and seven counts, with a row for every URL, client, hour of day
    and access key, and one for all rows (``kind`` is ``all``). Each task adds
    up its rows before the shuffle, so a busy client or URL sends one row from each.
    """
    api = F.col("retrieval_stage") == "api_client"
    failed = F.col("request_status") == "Failed"
    items = {"all": F.lit(None).cast("string"), "url": F.col("url"), "client": F.col("downloader_id"),
             "hour": F.substring("timestamp", 12, 2), "key": F.col("access_key")}
    rows = logs.select(
        (F.col("logging_level") == level).alias("at_level"), (api & F.col("url").isNotNull()).alias("api_url"),
        (api & failed).alias("api_failed"), failed.alias("failed"), (F.col("downloader_id") == client).alias("of_client"),
        F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), item.alias("item")) for kind, item in items.items()])))
    counted = ("at_level", "api_url", "api_failed", "failed", "of_client")
    return (rows.where(F.col("item").isNotNull() | F.col("kind").isin("all", "client", "hour")).groupBy("kind", "item")
            .agg(F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(c) for c in counted]))


def log_question_report(logs: DataFrame, repos: DataFrame) -> DataFrame:
    """The twelve standard questions as one table: ``question, rank, item, n``.

    Count questions give one row with rank 1 and no item; top-k questions one
    row per returned key. ``logs`` is read once; the questions are answered from
    its stored tallies.
    """
    tallies = materialize(activity_tallies(logs), "log-tallies")
    copies = _watched_copies(repos)
    urls = tallies.where("kind = 'url'")
    watched = materialize(urls.join(checked_broadcast(copies), F.col("item") == F.col("url")).select(
        "url", (F.col("n") * F.col("copies")).alias("pairs"), (F.col("failed") * F.col("copies")).alias("failed_pairs")), "watched-urls")

    def total(of: DataFrame, count: str) -> DataFrame:
        return of.agg(F.coalesce(F.sum(count), F.lit(0)).alias("n"))

    def top(of: DataFrame, count: str, key: str, k: int) -> DataFrame:
        return (of.where(F.col(count) > 0).select(F.col(key).alias("item"), F.col(count).alias("n"))
                .orderBy(F.col("n").desc(), F.col("item").asc()).limit(k))

    everything, clients = tallies.where("kind = 'all'"), tallies.where("kind = 'client'")
    counts = {
        "count_records": total(everything, "n"),
        "count_level": total(everything, "at_level"),
        "count_api_repos": _count(urls.where("api_url > 0")),
        "count_client_repos": _count(urls.where("of_client > 0")),
        "count_watchlist": count_watchlist(repos),
        "count_watchlist_records": total(watched, "pairs"),
    }
    tops = {
        "top_clients": top(clients, "api_url", "item", 10),
        "top_failing_clients": top(clients, "api_failed", "item", 10),
        "busiest_hour": top(tallies.where("kind = 'hour'"), "n", "item", 1),
        "busiest_repo": top(urls, "n", "item", 1),
        "top_failing_keys": top(tallies.where("kind = 'key'"), "n", "item", 5),
        "top_failing_watchlist": top(watched, "failed_pairs", "url", 5),
    }
    parts = [_as_count(name, df) for name, df in counts.items()] + [_as_top(name, df, "item") for name, df in tops.items()]
    return reduce(DataFrame.unionByName, parts)


def client_failure_rates(logs: DataFrame) -> DataFrame:
    """Per client: API requests, failed ones and the failed share.

    ``downloader_id, requests, failed, failed_share`` for every client with at
    least one API client row; one pass with partial aggregation.
    """
    api = logs.filter(F.col("retrieval_stage") == "api_client")
    per = api.groupBy("downloader_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("request_status") == "Failed", 1)).alias("failed"))
    return per.withColumn("failed_share", F.col("failed") / F.col("requests"))


def watchlist_coverage(logs: DataFrame, repos: DataFrame,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per watchlist row: how many log rows and distinct clients touched its URL.

    ``id, url, log_rows, clients``; watched repositories never seen get 0.
    Log rows are first reduced to distinct (url, client) pairs with counts,
    restricted to watched URLs through a checked broadcast when it fits.
    """
    urls = repos.filter(F.col("url").isNotNull()).select("url").distinct()
    rows = logs.filter(F.col("url").isNotNull()).select("url", "downloader_id")
    if fits_broadcast(urls, max_broadcast_rows):
        rows = rows.join(F.broadcast(urls), "url", "left_semi")
    pairs = rows.groupBy("url", "downloader_id").agg(F.count(F.lit(1)).alias("hits"))
    per_url = pairs.groupBy("url").agg(F.sum("hits").alias("log_rows"),
                                       F.count(F.lit(1)).alias("clients"))
    return (repos.select("id", "url").join(per_url, "url", "left")
            .select("id", "url", F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
                    F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients")))
