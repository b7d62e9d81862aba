"""The rule ledger against a plain reading of each rule."""

from __future__ import annotations

import collections
import re

from tributary.llm import quality_rules as q

SPACE_FREE = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = SPACE_FREE.findall(text)
    runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) for j in range(8) if runs[tuple(words[i:i + 8])] > 1}
    lines = [line for line in text.split("\n") if SPACE_FREE.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


# Made up for the test: repeated phrases, symbols and odd white space.
PHRASE = "one two three four five six seven eight nine "
TEXTS = ["", None, "  \n\t ", "word", "çà et là même\x85mot", PHRASE * 3, "x " + PHRASE + "y " + PHRASE + "z",
         "a a a a a a a a", "a a a a a a a a a", "same line\nsame line\n \n \nsame line ", "| a | b | <c> $$ %%",
         "Case case " * 30, "\x00 nul\x1cbyte", "long" * 20000, (PHRASE + "end\n") * 4000]


def test_measurements_and_bits(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "word", "extra"), (None, "word", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    ledger = q.rule_ledger(docs).collect()
    assert len(ledger) == len(rows)
    for row in ledger:
        if row.doc_id is not None:
            assert tuple(row[m] for m in q.MEASURES) == measured(TEXTS[row.doc_id]), row.doc_id
            assert bool(row.failures & 1) == (row.n_words < 20)
            assert bool(row.failures & 2) == (100 * row.n_repeat_words > 30 * row.n_words)


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 5), (4, 4), (5, 4), (6, 8)], "doc_id long, failures long")
    assert {r.doc_id for r in ledger.where(~q.fails_policy("base")).collect()} == {1, 4, 5, 6}
    rows = {r.rule: (r.failed, r.failed_alone) for r in q.ablation(ledger, "v1").collect()}
    assert rows == {"few_words": (2, 1), "repeated_passages": (0, 0), "many_symbols": (3, 2)}


def test_empty_table(spark):
    assert q.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
