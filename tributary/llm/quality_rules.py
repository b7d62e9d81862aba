"""Quality rules as a ledger: measure each document once, store which rules it
fails as bits, and decide afterwards under any policy.

A policy is a named set of rules. Trying another one, or asking what a single
rule removes, reads only the small ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import raw_texts, slices
from tributary.llm.wordhash import SPACES, chunks, hash_words, windows

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails``, over the measurements, is true."""

    name: str
    fails: str


# A rule keeps its position for ever: stored failure bits refer to it. Add new ones at the end.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
)

POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols"),
    "v2": ("few_words", "repeated_passages", "many_symbols", "duplicate_lines", "odd_word_length"),
}
CURRENT_POLICY = "v2"


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of characters other than ASCII white space. ``word_chars`` counts their
    code points, ``n_lines`` the lines that hold a word, ``n_dup_lines`` those
    equal to an earlier line, and ``n_repeat_words`` the words inside any run of
    eight words that occurs at least twice in the text. Bit ``i`` of
    ``failures`` is set when rule ``i`` fails. A null or empty text has all
    measurements 0; repeated rows are measured alike.
    """
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    measured = texts.mapInArrow(_measure, f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def policy_mask(policy: str | tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The failure bits that a policy rejects."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    positions = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << positions[name] for name in names)


def fails_policy(policy: str | tuple[str, ...] = CURRENT_POLICY) -> Column:
    """True where the ledger's ``failures`` hold any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str | tuple[str, ...] = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy, the documents it fails and those that it alone rejects.

    Returns ``(rule, failed, failed_alone)``: dropping the rule from the policy
    would bring back ``failed_alone`` documents. The ledger is first reduced to
    one row for each combination of bits.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("docs"))
    chosen = [(r.name, 1 << i) for i, r in enumerate(RULES) if mask >> i & 1]
    counts = combinations.agg(*[
        F.coalesce(F.sum(F.when(test, F.col("docs"))), F.lit(0)).alias(f"{name}_{kind}")
        for name, bit in chosen
        for kind, test in (("any", F.col("bits").bitwiseAND(F.lit(bit)) != 0), ("alone", F.col("bits") == bit))])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"{name}_any").alias("failed"),
                              F.col(f"{name}_alone").alias("failed_alone")) for name, _ in chosen])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def _duplicate_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(runs: np.ndarray) -> int:
    """Words covered by runs that occur more than once in one text."""
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(runs, again))
    steps = np.zeros(len(runs) + REPEAT_WINDOW, np.int64)
    steps[at] += 1
    steps[at + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(SYMBOLS)] = 1
_WORD_POINT = np.ones(256, np.int64)       # bytes that begin a code point of a word
_WORD_POINT[0x80:0xC0] = 0
_WORD_POINT[list(SPACES)] = 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        columns: list[list[int]] = [[] for _ in MEASURES]
        for _, part in chunks(raw_texts(batch)):
            words = hash_words(part, lower=False)
            runs = windows(words.hashes, REPEAT_WINDOW)
            first = words.first.tolist()
            lines = [_duplicate_lines(text) for text in part]
            for column, values in zip(columns, (
                np.diff(words.first).tolist(),
                np.add.reduceat(_WORD_POINT[words.data], words.text_at[:-1]).tolist(),
                np.add.reduceat(_SYMBOL[words.data], words.text_at[:-1]).tolist(),
                [n for n, _ in lines],
                [n for _, n in lines],
                [_repeated_words(runs[a:b - REPEAT_WINDOW + 1]) if b - a > REPEAT_WINDOW else 0
                 for a, b in zip(first[:-1], first[1:], strict=True)],
            ), strict=True):
                column.extend(values)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                         ["doc_id", *MEASURES])
