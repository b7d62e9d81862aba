"""Packing keeps every token, wastes little room and cuts only what is too long."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tributary.llm.packing import pack_documents, plan_sequences
from tributary.llm.tokenizer import tokenizer_path


def used_lengths(plan, capacity):
    used = np.zeros(capacity + 1, np.int64)
    for pattern, repeats in plan:
        assert repeats > 0 and 0 < sum(pattern) <= capacity
        for length in pattern:
            used[length] += repeats
    return used


def test_plan_uses_the_histogram_up():
    rng = np.random.default_rng(2)
    for docs in (0, 1, 7, 300, 5000):
        histogram = np.bincount(np.clip(rng.lognormal(4, 1, docs).astype(int), 1, 256), minlength=257)
        plan = plan_sequences(histogram)
        assert (used_lengths(plan, 256) == histogram).all()
        ideal = -(-int((histogram * np.arange(257)).sum()) // 256)
        assert sum(repeats for _, repeats in plan) <= ideal * 1.01 + 1


def test_many_equal_lengths():
    histogram = np.zeros(101, np.int64)
    histogram[[30, 60, 100]] = 1001, 10, 5
    plan = plan_sequences(histogram)
    assert (used_lengths(plan, 100) == histogram).all()
    assert sum(repeats for _, repeats in plan) == 5 + 10 + (1001 - 10 + 2) // 3


def test_sequences_hold_every_token(spark):
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(4)
    library = Tokenizer.from_file(path)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "of", "zzyx"]) for _ in range(rng.randrange(90))), 1) for i in range(300)]
    rows += [(400, None, 1), (401, "", 1), (402, "very long " * 900, 1), (None, "no id", 1), (403, "a" * 3000, 1), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    packed = pack_documents(docs, path, capacity=128).collect()

    expected = collections.Counter()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start:start + 128]
            expected[i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in packed) == expected

    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= -(-sum(r.length for r in packed) // 128) * 1.02 + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_path("word_bpe_49k.json")).count() == 0
