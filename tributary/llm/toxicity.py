"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs standing for letters become plain letters, everything else
becomes a space. Lexicon entries are beginnings of words; one Aho-Corasick
automaton finds all of them in a single pass. Where several entries begin at the
same word the longest one counts, so a longer harmless word that begins like a
toxic one is an entry of weight 0. Matches inside exception phrases are ignored.
The summed weights, as they are and for each hundred words, go through a logistic
curve fitted on the same labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import send_small_batches, slices, texts
from tributary.session import materialize

# Labelled documents that the lexicon and the curve are fitted on, at most: the
# ones with the smallest hash of their id.
MAX_LABELLED = 20_000
FOLDS = 5                     # documents with crc32(doc_id) % FOLDS = 0 are held out

SHORTEST, LONGEST = 4, 9      # characters of a beginning
LEAST_DOCS = 4
# Least share of the toxic documents that an entry must be in. Entries of the
# second pass must be in documents that the first pass's entries all miss, so
# that other words of copied documents don't become entries.
PASSES = (0.05, 0.01)
LEAST_WEIGHT = 2.5            # log of how much likelier an entry is in toxic documents
SAME_WORD = 0.97              # share of an entry's documents that its longer form must keep to replace it
MAX_ENTRIES = 20_000
COUNTED_TOGETHER = 1_000

# Harmless phrases that hold a word which is toxic elsewhere.
EXCEPTION_PHRASES = ("trash can", "trash cans", "trash bin", "trash bag", "clown fish", "class clown", "circus clown",
                     "idiot proof", "idiot light", "pond scum", "sore loser", "worthless cheque")

# Letters of other scripts that look like Latin ones, and signs used in place of letters.
LOOK_ALIKES = dict(zip("авеёзікмнорстухԁһјѕґαβεικνορτυχγ", "abeeeikmhopctyxdhjsrabeiknoptuxy", strict=True))
STAND_INS = dict(zip("013457@$!", "oieastasi", strict=True))


class _Folding(dict):
    """Code point to folded letter or space, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        folded = self[code] = LOOK_ALIKES.get(char) or STAND_INS.get(char) or (char if char.isalpha() else " ")
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text as folded words with a space before and after each."""
    return f" {text.lower().translate(_FOLDING)} "


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]                 # beginning of a word: weight
    curve: tuple[float, float, float]         # constant, summed weight, weight for each hundred words
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES


class Scorer:
    """Scores folded texts with one automaton for entries and exceptions."""

    def __init__(self, model: ToxicityModel) -> None:
        self.curve = model.curve
        self.automaton = ahocorasick.Automaton()
        for entry, weight in model.weights.items():
            self.automaton.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in model.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def total(self, folded: str) -> float:
        """Summed weight of the longest entry at each word outside exception phrases."""
        found: dict[int, float] = {}
        excepted: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            if weight is None:
                excepted.append((end - length + 1, end))
            else:
                found[end - length + 1] = weight      # ends come in order, so the longest is last
        return sum(w for at, w in found.items() if not any(a <= at < b for a, b in excepted))

    def features(self, text: str) -> tuple[float, float]:
        folded = fold(text)
        total = self.total(folded)
        return math.log1p(total), math.log1p(100 * total / max(20, len(folded.split()))) if total else 0.0

    def score(self, text: str) -> float:
        constant, summed, dense = self.curve
        a, b = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, constant + summed * a + dense * b))))


def held_out(doc_id: str = "doc_id"):
    """True for documents whose labels are never learned from; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns lexicon and curve from the labels that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label). With no
    toxic label the lexicon is empty and every score is low.
    """
    send_small_batches(docs.sparkSession)
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = materialize(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                         .join(F.broadcast(known), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
                         .repartition(16), "labelled-texts")
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weights: dict[str, float] = {}
    for share in PASSES:
        counts = materialize(sample.mapInArrow(_count_beginnings(weights), "entry string, toxic long, other long")
                             .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                             .where("toxic + other >= 3"), "word-beginnings")
        weights = weights | _lexicon(counts, totals.get(1, 0), totals.get(0, 0), share)
    model = ToxicityModel(weights, (-5.0, 0.0, 0.0))
    rows = sample.mapInArrow(_features(model), "toxic int, summed double, dense double").groupBy(
        "toxic", F.round("summed", 2).alias("summed"), F.round("dense", 2).alias("dense")).count().collect()
    return ToxicityModel(weights, _fit_curve(np.array([tuple(r) for r in rows], float).reshape(-1, 4)))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``score``
    lies between 0 and 1; ``predicted`` is 1 from 0.5 on. Null and empty texts
    get the score of a text without matches; equal texts get equal scores.
    """
    rows = docs.select("doc_id", held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(_score(model), f"doc_id {id_type}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _lexicon(counts: DataFrame, toxic_docs: int, other_docs: int, share: float) -> dict[str, float]:
    """Beginnings that mark toxic documents, and harmless longer words among them."""
    weight = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("other") + 0.5) / (other_docs + 1))
    weighed = counts.withColumn("weight", weight)
    least = max(LEAST_DOCS, share * toxic_docs)
    strong = (weighed.where((F.col("toxic") >= least) & (F.col("weight") >= LEAST_WEIGHT))
              .orderBy(F.desc("toxic"), "entry").limit(MAX_ENTRIES).collect())
    docs = {r.entry: (r.toxic, r.weight) for r in strong}
    longer = {entry[:-1]: entry for entry in sorted(docs, key=lambda e: (docs[e][0], e)) if not entry.endswith(" ")}
    weights: dict[str, float] = {}
    for entry in sorted(docs, key=lambda e: (len(e), e)):
        while entry in longer and docs[longer[entry]][0] >= SAME_WORD * docs[entry][0]:
            entry = longer[entry]
        shorter = max((weights.get(entry[:n], 0.0) for n in range(SHORTEST, len(entry))), default=0.0)
        if docs[entry][1] > shorter + 0.5:
            weights[entry] = docs[entry][1]
    if weights:
        begins = F.lit(False)
        for n in {len(entry) for entry in weights}:
            same = [entry for entry in weights if len(entry) == n]
            begins = begins | ((F.length("entry") > n) & F.substring("entry", 1, n).isin(same))
        harmless = weighed.where(begins & (F.col("weight") < 0.5)).orderBy(F.desc("other"), "entry").limit(MAX_ENTRIES)
        weights.update({r.entry: 0.0 for r in harmless.collect()})
    return weights


def _beginnings(word: str) -> Iterator[str]:
    """Beginnings of a word, and the whole word with the space after it."""
    for n in range(SHORTEST, min(LONGEST, len(word)) + 1):
        yield word[:n]
    yield f"{word} "


def _count_beginnings(known: dict[str, float]):
    """Documents that hold each beginning; toxic ones only where the known entries miss them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(ToxicityModel(known, (0.0, 0.0, 0.0)))
        for batch in slices(batches, COUNTED_TOGETHER):
            seen = (Counter(), Counter())
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist(), strict=True):
                folded = fold(text)
                if not (toxic and scorer.total(folded)):
                    seen[toxic].update({b for word in set(folded.split()) for b in _beginnings(word)})
            entries = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), pa.array([seen[1][e] for e in entries], pa.int64()),
                 pa.array([seen[0][e] for e in entries], pa.int64())], ["entry", "toxic", "other"])

    return count


def _features(model: ToxicityModel):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            pairs = [scorer.features(text) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array([p[i] for p in pairs], pa.float64()) for i in (0, 1))],
                                             ["toxic", "summed", "dense"])

    return read


def _fit_curve(rows: np.ndarray) -> tuple[float, float, float]:
    """Ridge logistic regression by Newton's method over ``toxic, summed, dense, count`` rows."""
    if not len(rows):
        return -5.0, 0.0, 0.0
    y, n = rows[:, 0], rows[:, 3]
    x = np.column_stack((np.ones(len(rows)), rows[:, 1:3]))
    beta, ridge = np.zeros(3), np.diag([0.01, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + ridge, x.T @ (n * (y - p)) - ridge @ beta)
        beta += np.clip(step, -3, 3)
        if abs(step).max() < 1e-6:
            break
    return tuple(beta.tolist())


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            scores = pa.array([scorer.score(text) for text in texts(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), scores],
                                             ["doc_id", "held_out", "score"])

    return score
