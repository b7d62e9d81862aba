"""Words of a small fixed vocabulary inside large texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import raw_texts, slices
from tributary.llm.wordhash import chunks, hash_words

# Separators of words made of letters and digits: all other ASCII bytes.
LETTERS_AND_DIGITS = np.ones(256, bool)
LETTERS_AND_DIGITS[0x80:] = False
for _first, _last in (b"09", b"AZ", b"az"):
    LETTERS_AND_DIGITS[_first:_last + 1] = False


def known_words(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words of a sorted vocabulary, and the index of each in it."""
    if not len(vocabulary):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.zeros(1 << 16, bool)
    low[vocabulary & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
    word = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    same = vocabulary[word] == hashes[at]
    return at[same], word[same]


def document_frequency(texts: DataFrame, vocabulary: np.ndarray, between: np.ndarray) -> np.ndarray:
    """For each word of the vocabulary, the number of rows of ``texts`` whose ``text`` holds it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches):
            for _, part in chunks(raw_texts(batch)):
                found = hash_words(part, between=between)
                at, word = known_words(found.hashes, vocabulary)
                held = np.unique(np.searchsorted(found.first, at, "right") * len(vocabulary) + word)
                docs += np.bincount(held % max(1, len(vocabulary)), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(docs)), pa.int32()), pa.array(docs)], ["word", "docs"])

    rows = texts.select("text").mapInArrow(count, "word int, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in rows.collect():                           # one row for each word of the vocabulary
        frequency[row.word] = row.docs
    return frequency
