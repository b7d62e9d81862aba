"""URL filtering by fixed rules and, where none fits, by path templates learned for each host.

Pages that a rule decides serve as labels. Every host gets a tree of path
templates: numbers, ids and other variable segments become wildcards, and
sibling branches whose share of blocked pages cannot be told from their
parent's are pooled. Each branch's share is smoothed towards that of the branch
above it, so a template is only rejected on clear evidence.

Everything is a column expression or an aggregation; the tree is built from
counts for each template, never from the pages themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

DEPTH = 3                 # path segments that tell templates apart
VARIABLE_CHILDREN = 8     # a segment is variable from this many values on ...
PAGES_PER_VALUE = 2.0     # ... if they have fewer pages each than this
SMOOTHING = 5.0           # pages that the branch above counts for
POOLED_DEVIATIONS = 2.0   # branches closer to their parent than this are pooled
REJECT_SHARE = 0.8        # smoothed share of blocked pages that rejects a template


@dataclass(frozen=True)
class UrlRule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, blocked_share)``, one row for each row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Of the
    rules that fit a URL the longest decides; ``rule`` names it. Other URLs are
    blocked when the smoothed share of blocked pages of their template,
    ``blocked_share``, reaches ``REJECT_SHARE``. A null URL, or one without
    ``://``, has an empty host and path, and repeated rows are judged alike.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parsed.withColumns({"rule": _first_fitting(rules, "name"), "ruled": _first_fitting(rules, "verdict"),
                                **{f"s{i}": _segment(i) for i in range(1, DEPTH + 1)}})
    keys = ["host", *(f"s{i}" for i in range(1, DEPTH + 1))]
    counts = materialize(ruled.groupBy(*keys).agg(F.count("*").alias("pages"), F.count("ruled").alias("labelled"),
                                      F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked")), "url-templates")
    shares = _blocked_shares(counts, keys)
    judged = ruled.join(shares, keys, "left")
    learned = F.when(F.col("blocked_share") >= REJECT_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "blocked_share")


def _first_fitting(rules: tuple[UrlRule, ...], field: str) -> Column:
    """The field of the longest rule that fits host and path, or null."""
    def fits(rule: UrlRule) -> Column:
        host = F.col("host")
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)

    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(*[F.when(fits(rule), getattr(rule, field)) for rule in ordered], F.lit(None).cast("string"))


def _segment(i: int) -> Column:
    """The ``i``-th path segment; numbers and long ids become wildcards, a missing one is empty."""
    segment = F.coalesce(F.get(F.split("path", "/"), F.lit(i)), F.lit(""))
    return (F.when(segment.rlike(r"^[0-9]+([.][a-z]+)?$"), "{number}")
            .when(segment.rlike(r"^(?=.*[0-9])[0-9a-fA-F-]{12,}$"), "{id}").otherwise(segment))


def _blocked_shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The smoothed share of blocked pages for every template of every host."""
    tree = counts
    for depth in range(1, len(keys)):
        tree = materialize(_with_wildcards(tree, keys, depth), "url-templates")
    total = counts.agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")).first()
    start = ((total.blocked or 0) + 1) / ((total.labelled or 0) + 2)
    hosts = counts.groupBy("host").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    share = hosts.select("host", ((F.col("k") + SMOOTHING * start) / (F.col("n") + SMOOTHING)).alias("share"))
    for depth in range(1, len(keys)):
        share = materialize(_branch_shares(tree, share, depth), "url-template-shares")
    nodes = [f"w{i}" for i in range(1, len(keys))]
    return tree.join(share, ["host", *nodes]).select(*keys, F.col("share").alias("blocked_share"))


def _with_wildcards(tree: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """Adds the template's segment at ``depth``: ``*`` where its values are too many and too rare."""
    above = ["host", *(f"w{i}" for i in range(1, depth))]
    segment = keys[depth]
    values = tree.groupBy(*above, segment).agg(F.sum("pages").alias("pages"))
    variable = (values.groupBy(*above).agg(F.count("*").alias("values"), F.sum("pages").alias("pages"))
                .select(*above, ((F.col("values") >= VARIABLE_CHILDREN)
                                 & (F.col("pages") < PAGES_PER_VALUE * F.col("values"))).alias("variable")))
    return tree.join(variable, above).withColumn(f"w{depth}", F.when(F.col("variable"), "*").otherwise(F.col(segment))).drop("variable")


def _branch_shares(tree: DataFrame, share: DataFrame, depth: int) -> DataFrame:
    """Smoothed shares one level deeper; branches like their parent share one pool."""
    above = ["host", *(f"w{i}" for i in range(1, depth))]
    branches = (tree.groupBy(*above, f"w{depth}").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
                .join(share.withColumnRenamed("share", "up"), above))
    deviation = F.sqrt(F.col("up") * (1 - F.col("up")) / F.greatest("n", F.lit(1)))
    alike = F.abs(F.col("k") / F.greatest("n", F.lit(1)) - F.col("up")) <= POOLED_DEVIATIONS * deviation
    pool = F.when((F.col("n") == 0) | alike, F.lit("")).otherwise(F.col(f"w{depth}"))
    pools = branches.withColumn("pool", pool)
    pooled = pools.groupBy(*above, "pool").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    return (pools.join(pooled, [*above, "pool"])
            .select(*above, f"w{depth}", ((F.col("all_k") + SMOOTHING * F.col("up")) / (F.col("all_n") + SMOOTHING)).alias("share")))
