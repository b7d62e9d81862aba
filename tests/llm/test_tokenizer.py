"""Piecewise encoding and cached counts against the tokenizer library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tributary.llm import tokenizer
from tributary.llm.token_counts import count_tokens, stored_counts
from tributary.llm.tokenizer import TextEncoder, tokenizer_path

# Made up for the test: odd white space, contractions, marks, special strings and other scripts.
TEXTS = ["", " ", "  two  spaces \n\n next", "It's WE'LL they'd x's 'sx ''s", "tab\t\tand\r\nline ", "½²³ 12345 ª º",
         "Straße ŒUVRE İstanbul Ÿ ſ", "naive café vs café", "<|endoftext|> in <|startoftext|> text", "日本語のテキスト 😀",
         "a b\u0085c\x1cd\x00e", "...!!! ??? --- ***", "x" * 3000, "end with spaces   ", "ΑΣ ΣΑΣ", "  sep"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    path = tokenizer_path(name)
    library, own = Tokenizer.from_file(path), TextEncoder(path)
    rng = random.Random(3)
    plain = "aZé'sß  \n\t.,12½ÀŸ-<|"
    texts = TEXTS + ["".join(rng.choice(plain) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.count(text) == len(ids), text
        assert own.packed_ids(text) == b"".join(i.to_bytes(4, "little") for i in ids), text
    assert own.split is not None


def test_counts_are_cached_by_text_and_tokenizer(spark, tmp_path):
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "counts")
    library = Tokenizer.from_file(path)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(100, TEXTS[3], "x"), (101, None, None), (102, "word " * 2000, "x")]
    rows.append(rows[4])
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    expected = sorted((i, len((t or "").encode()), n, n > 1024) for i, t, _ in rows
                      for n in [len(library.encode(t or "", add_special_tokens=False).ids)])
    assert sorted(map(tuple, count_tokens(docs, path, cache).collect())) == expected
    written = spark.read.parquet(cache).count()
    assert sorted(map(tuple, count_tokens(docs, path, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == written
    assert stored_counts(spark, cache, "another version").count() == 0


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "c")).count() == 0


def test_recurring_pieces_are_encoded_once(monkeypatch):
    """A word of every text is not encoded again each time that older pieces make room."""
    monkeypatch.setattr(tokenizer, "MAX_PIECES", 3)
    own, asked = TextEncoder(tokenizer_path("word_bpe_49k.json")), []
    encode = own.packed.encode
    monkeypatch.setattr(own.packed, "encode", lambda piece: asked.append(piece) or encode(piece))
    for word in ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine"):
        own.packed_ids(f"again {word}")
    assert len(asked) == len(set(asked))
    assert len(own.packed) + len(own.packed.older) < 10
