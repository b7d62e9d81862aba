"""Main text of made-up pages: markup, menus, and text that all pages of a host share."""

from __future__ import annotations

import time

import pytest

from tributary.llm import page_text
from tributary.llm.page_text import extract_text


@pytest.mark.parametrize("story", ["Story", "A longer story than the motto,"])
def test_content_without_template_and_asides(spark, story):
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><nav>menu {0}</nav><div class='ad box'>buy {0}</div>"
            "<div><p>Shared motto of this site</p><p>STORY&nbsp;{0} &amp; <b>bold</b>ness<br>next\n line {0}<p>end {0}</div>"
            "<script>var a='</p>{0}'</script><section id='comments'>me {0}</section><footer>bye").replace("STORY", story)
    rows = [(i, f"http://h.test/{i}", page.format(i), "x") for i in range(12)]
    rows += [(100, None, None, "x"), (101, "http://h.test/", "", "x"), (102, "http://one.test/", page.format(7), "x"),
             (103, "http://one.test/", "plain < text", "x"), rows[0]]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert all(r.n_chars == len(r.text) for r in found)
    assert all(texts[i] == f"{story} {i} & boldness next line {i} end {i}" for i in range(12))
    assert texts[100] == texts[101] == "" and texts[103] == "plain < text"
    assert texts[102] == f"Shared motto of this site {story} 7 & boldness next line 7 end 7"


def test_copied_article_is_no_template(spark):
    page = "<div><p>Shared motto of this site</p><p>{}</p></div>"
    stories = ["One article on most pages"] * 100 + [f"story {i}" for i in range(10)]
    rows = [(i, f"http://h.test/{i}", page.format(story)) for i, story in enumerate(stories)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(stories))


def test_text_of_nearly_all_pages_among_rare_ones(spark):
    page = "<div><p>{}</p><p>story {}</p></div>"
    rows = [(i, f"http://h{i % 6}.test/{i}", page.format(f"rare {i}" if i % 13 == 0 else "Shared motto", i)) for i in range(2400)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"rare {i} story {i}" if i % 13 == 0 else f"story {i}" for i in range(2400)}


def test_templates_merged_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(page_text, "FOLDED_TOGETHER", 10)
    monkeypatch.setattr(page_text, "MERGED_TOGETHER", 3)
    rows = [(i, f"http://h{i % 4 // 3}.test/{i}", f"<div><p>Shared motto</p><p>story {i}</p></div>") for i in range(160)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"story {i}" for i in range(160)}


@pytest.mark.parametrize("page,text", [
    ("<p it's>Hello</p>", "Hello"), ('<p title="a > b" x=\'>\'>Hello', "Hello"), ("Hello <b class='x", "Hello"), ("Hello <a href=x\">you</a>", "Hello you"),
    ("<div class='share-price'>9.50</div><div class='comment-free story'>Told</div><div class='site-footer'>bye</div>", "9.50 Told"),
    ("1 < 2 <!-- no --> and <!doctype x> 3 > 2", "1 < 2 and 3 > 2"),
])
def test_tags_are_read_as_html_defines_them(page, text):
    assert " ".join(block.text for block in page_text.page_blocks(page)) == text


def test_very_deep_wide_and_unbalanced_pages(spark):
    """Each takes seconds at most, and loses no text."""
    deep = "".join(f"<div>d{i} </span>" for i in range(20_000))
    pages = {1: deep, 2: "".join(f"<p>w{i}" for i in range(100_000)), 3: "".join(f"<i it's x=\"{i}>q{i} " for i in range(100_000)),
             4: "<a " * 100_000 + 'x=">"'}
    wide = lambda n: "<p>motto</p>" + "".join(f"<{'ph'[i * n % 7 % 2]}1>{n} {i}</{'ph'[i * n % 7 % 2]}1>" for i in range(3_000))
    rows = [(i, f"http://odd{i}.test/", page) for i, page in pages.items()]
    rows += [(100 + n, "http://deep.test/", f"{'<div>' * 3_000}page {n}") for n in range(10)] + [(200 + n, "http://wide.test/", wide(n)) for n in range(10)]
    begin = time.monotonic()
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert time.monotonic() - begin < 120
    assert texts[1].split() == [f"d{i}" for i in range(20_000)] and texts[2].split() == [f"w{i}" for i in range(100_000)]
    assert texts[4] == "" and all(texts[100 + n] == f"page {n}" for n in range(10))
    assert all(texts[200 + n] == " ".join(f"{n} {i}" for i in range(3_000)) for n in range(10))


@pytest.mark.parametrize("n", [10, 1_000])
def test_places_meet_whatever_the_size_of_the_pages(n):
    """A table stands between n paragraphs on both sides, once after and once before another element."""
    text = lambda key: ["#", 1, {str(key): 1}]
    around = lambda page, *middle: ["", 1, [*(["p", 1, [text(page * n + i)]] for i in range(n)), *middle, *(["p", 1, [text(i)]] for i in range(n))]]
    table = ["table", 1, [text(-1)]]
    merged = page_text.merge_trees(around(1, ["ul", 1, []], table), around(2, table, ["ol", 1, []]))
    assert [node for node in merged[2] if node[0] == "table"] == [["table", 2, [["#", 2, {"-1": 2}]]]]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
