"""URL rules against a plain reading, and learned templates on hand-made hosts."""

from __future__ import annotations

import re

from tributary.llm.url_tree import RULES, UrlRule, judge_urls


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def fitting_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name), default=None)


URLS = [None, "", "no scheme", "http://", "HTTP://Example.ORG/es/1", "https://a.example.org/en/12?x", "https://a.example.org/en/2",
        "http://example.org", "http://notexample.org/es/9", "x://y://org/es/", "http://b.com/de/5#t", "http://b.com/fr/", "http://b.com/en/7",
        "http://com/de/", "http://É.com/de/x", "http://host?q=/de/", "http://a.net//x\n/y", "http://org/", "://org/z", "http://u@b.com:80/de/"]


def test_rules_hosts_and_paths(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(5, URLS[5], None), (None, URLS[6], None)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(judged) == len(rows)
    for row in judged:
        url = URLS[row.page_id if row.page_id is not None else 6]
        assert (row.host, row.path) == split_url(url), url
        rule = fitting_rule(*split_url(url))
        assert row.rule == (rule.name if rule else None), url
        assert row.verdict == (rule.verdict if rule else "allow"), url


def test_templates_are_rejected_on_clear_evidence(spark):
    rules = (UrlRule("block", "shop.test", "/x/ad"), UrlRule("allow", "shop.test", "/news/a"), UrlRule("allow", "fine.test", "/x/a"))
    urls = [f"http://shop.test/x/ad{i}" for i in range(60)] + [f"http://shop.test/news/a{i}" for i in range(60)]
    urls += [f"http://fine.test/x/a{i}" for i in range(60)]
    asked = ["http://shop.test/x/other", "http://shop.test/news/other", "http://fine.test/x/other", "http://new.test/x/other"]
    rows = list(enumerate(asked + urls))
    judged = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [judged[i] for i in range(4)] == ["block", "allow", "allow", "allow"]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
