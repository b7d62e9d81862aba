"""Benchmark items inside training documents, also when they are reworded.

Benchmark items are TF-IDF vectors over their own words, weighted by how many
documents of the corpus hold each word. A randomised singular value
decomposition, whose products are summed over Spark partitions, gives a latent
space in which every passage of every document is compared with every item. Passages
that hold enough of an item's own weight, whatever else stands in them, are then
decided on the words themselves: by the longest common subsequence with the item,
and by whether the item's answer, its last sentence, stands in the passage too.

Items are the queries of this search. They are taken in blocks of about a fixed size,
and each block is compared with all documents. A block has its own latent space with
a dimension for every item, so that none is blurred by the others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import raw_texts, send_small_batches, slices
from tributary.llm.vocabulary import LETTERS_AND_DIGITS, document_frequency, known_words
from tributary.llm.wordhash import chunks, hash_words
from tributary.operators.joins import without_keys

BLOCK_ITEMS = 256         # items searched together, on average
POWER_STEPS = 2           # products with the whole matrix that sharpen the decomposition
COMMON_SHARE = 0.1        # words held by more documents than this have no vector ...
RAREST_WORDS = 8          # ... unless they are among an item's rarest
STEP_WORDS = 32           # a passage is two steps long and begins at every step

MIN_MASS = 0.4            # passages that hold less than this of the item's weight are not looked at
SURE_SHARE = 0.75         # share of the item's words, in order, that decides alone ...
ANSWER_SHARE = 0.6        # ... or that is enough when the answer is there as well
ANSWER_FOUND = 0.8        # share of the answer's words, in order, that counts as found

MATCHES = "doc_id long, item_id long, cosine double, shared double, answer boolean"


@dataclass(frozen=True)
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, shared, answer)``: each document with each item that it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. ``shared`` is the share of the item's words found
    in order in one passage, ``answer`` whether its last sentence is among them.
    Documents that are absent from the result are clean. Null and empty texts
    match nothing, rows without an id are not reported, and repeated rows are
    reported once.
    """
    send_small_batches(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.lower(F.col("text").cast("string")).alias("text"))
    items = (benchmark.where("item_id is not null and text is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text")))
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found.append(texts.mapInArrow(_search(*_latent_index(own, texts)), MATCHES))
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("shared", "answer", "cosine")).alias("best"))
            .select("doc_id", "item_id", "best.cosine", "best.shared", "best.answer"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without an id are kept."""
    return without_keys(docs, contaminated_documents(docs, benchmark), "doc_id")


def _words(text: str) -> np.ndarray:
    return hash_words([text.encode()], between=LETTERS_AND_DIGITS).hashes


def _latent_index(items: DataFrame, texts: DataFrame) -> tuple[list[Item], np.ndarray, np.ndarray, np.ndarray]:
    """The items, their sorted vocabulary, the weighted latent vectors of both."""
    known = []
    for row in items.collect():                          # about BLOCK_ITEMS rows
        sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", row.text) if len(_words(s))]
        if sentences:
            known.append(Item(row.item_id, _words(row.text), _words(sentences[-1])))
    known.sort(key=lambda item: item.item_id)
    vocabulary = np.unique(np.concatenate([i.words for i in known])) if known else np.empty(0, np.uint64)
    if not known:
        return known, vocabulary, np.empty((0, 1), np.float32), np.empty((0, 1), np.float32)
    frequency = document_frequency(texts, vocabulary, LETTERS_AND_DIGITS)
    telling = frequency <= COMMON_SHARE * frequency.max()
    for item in known:
        own = np.searchsorted(vocabulary, np.unique(item.words))
        telling[own[np.argsort(frequency[own], kind="stable")[:RAREST_WORDS]]] = True
    idf = np.log((frequency.max() + 2) / (frequency + 1)).astype(np.float32)[telling]
    vocabulary = vocabulary[telling]
    basis = _latent_basis(items, vocabulary, idf, len(known))
    vectors = np.stack([_tfidf(item.words, vocabulary, idf) for item in known]) @ basis
    return known, vocabulary, basis * idf[:, None], vectors


def _tfidf(words: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.bincount(known_words(words, vocabulary)[1], minlength=len(vocabulary)).astype(np.float32) * idf


def _latent_basis(items: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the items' TF-IDF matrix, by randomised power steps."""
    rank = min(rank, len(vocabulary))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(vocabulary), rank)))[0].astype(np.float32)
    for _ in range(POWER_STEPS + 1):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in slices(batches, 64):
                rows = np.stack([_tfidf(_words(t), vocabulary, idf) for t in batch.column("text").to_pylist()])
                total += rows.T @ (rows @ basis)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["product"])

        parts = items.select("text").coalesce(8).mapInArrow(multiply, "product binary").collect()
        total = sum(np.frombuffer(r.product, np.float32).reshape(basis.shape) for r in parts)
        basis = np.linalg.qr(total)[0].astype(np.float32)
    return basis


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word the positions it stands at, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], length: int, text: list[int]) -> int:
    """Length of the longest common subsequence; one big-integer step for each shared word."""
    full = row = (1 << length) - 1
    for word in text:
        hit = places.get(word)
        if hit:
            step = row & hit
            row = (row + step | row - step) & full
    return length - row.bit_count()


def _search(items: list[Item], vocabulary: np.ndarray, word_vectors: np.ndarray, item_vectors: np.ndarray):
    def passages(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Document, start, latent vector and its length for every passage that shares a word with an item."""
        at, word = known_words(hashes, vocabulary)
        doc = np.searchsorted(first, at, "right") - 1
        steps = -(-np.diff(first) // STEP_WORDS)
        begin = np.concatenate(([0], np.cumsum(steps + 1)))          # an empty step keeps documents apart
        step = begin[doc] + (at - first[doc]) // STEP_WORDS
        sums = np.zeros((begin[-1] + 1, word_vectors.shape[1]), np.float32)
        if len(at):
            cuts = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1])))
            sums[step[cuts]] = np.add.reduceat(word_vectors[word], cuts)
        both = sums[:-1] + sums[1:]
        length = np.linalg.norm(both, axis=1)
        used = np.flatnonzero(length > 0)
        doc = np.searchsorted(begin, used, "right") - 1
        return doc, (used - begin[doc]) * STEP_WORDS, both[used], length[used]

    def matches(part: list[bytes]) -> Iterator[tuple[int, int, float, float, bool]]:
        found = hash_words(part, between=LETTERS_AND_DIGITS)
        doc, start, vectors, length = passages(found.first, found.hashes)
        along = vectors @ units.T
        for passage, number in np.argwhere(along >= least).tolist():
            item = items[number]
            begin = found.first[doc[passage]] + max(0, start[passage] - len(item.words))
            end = min(found.first[doc[passage] + 1], found.first[doc[passage]] + start[passage] + 2 * STEP_WORDS + len(item.words))
            region = found.hashes[begin:end].tolist()
            shared = common_subsequence(places[number], len(item.words), region) / len(item.words)
            if shared >= ANSWER_SHARE:
                answer = common_subsequence(word_places(item.answer), len(item.answer), region) >= ANSWER_FOUND * len(item.answer)
                if answer or shared >= SURE_SHARE:
                    yield int(doc[passage]), item.item_id, float(along[passage, number] / length[passage]), shared, answer

    places = [word_places(item.words) for item in items]
    weight = np.maximum(np.linalg.norm(item_vectors, axis=1), 1e-9)
    units = item_vectors / weight[:, None]
    least = weight * MIN_MASS * np.array([min(1, 2 * STEP_WORDS / len(item.words)) for item in items], np.float32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(begin + doc, *rest) for begin, part in chunks(raw_texts(batch)) for doc, *rest in matches(part)] if items else []
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True))],
                ["doc_id", "item_id", "cosine", "shared", "answer"])

    return search
