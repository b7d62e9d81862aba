"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each set when most of the text's shingles have it
set in their hash. Fingerprints are cut into five blocks. Two that differ in at
most two bits agree on three of the blocks, so every choice of three blocks is
a join key, and pairs that share a key are verified by their Hamming distance.

Many near copies of one text share their keys. A key with more fingerprints
than ``PAIRED`` is not paired up: two fingerprints are within two bits of each
other exactly when flipping at most one bit of each can give the same value, so
each crowded fingerprint lists these 65 values and those that meet are linked.
The work stays in proportion to the number of fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import raw_texts, send_small_batches, slices
from tributary.operators.components import connected_components
from tributary.operators.joins import checked_broadcast
from tributary.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42           # the seed of Spark's own xxhash64
MAX_BITS = 2             # fingerprints link up to this distance
BLOCK_BITS = (13, 13, 13, 13, 12)
PAIRED = 64              # most fingerprints of one key that are compared pair by pair
MAX_BROADCAST_IDS = 1_000_000

TEXT_PART = 1 << 20      # long texts are hashed in parts of about this many bytes
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)


def fingerprint_groups(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    split at ASCII white space after folding A-Z; runs of ``width`` words, joined
    by a space, count as often as they occur, and a shorter text is one run.
    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` reachable over fingerprints at most two bits apart.

    Texts that are null or hold no word have fingerprint zero and link like any
    other. Rows without ``doc_id`` link nothing and have a null ``component_id``.
    Rows that repeat a ``doc_id`` with other texts are grouped by their own text.
    An empty table gives an empty result.
    """
    send_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_signer(width), "doc_id long, fingerprint long"), "fingerprints")
    classes = materialize(signed.where("doc_id is not null").groupBy("fingerprint")
                          .agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("last")), "equal-fingerprints")
    groups = connected_components(near_fingerprints(classes.select("fingerprint", "rep")), "a", "b")
    moved = materialize(classes.join(checked_broadcast(groups, MAX_BROADCAST_IDS), classes.rep == groups.vertex, "left")
                        .select("fingerprint", F.least("rep", "component").alias("component"), "last")
                        .where("component < last").drop("last"), "fingerprint-groups")
    return (signed.join(checked_broadcast(moved, MAX_BROADCAST_IDS), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def near_fingerprints(classes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most two bits apart.

    ``classes`` has distinct values of ``fingerprint`` and an id ``rep`` for each.
    Fingerprints further apart are never linked directly. Of a crowd of close
    ones, each is linked to the smallest id around it instead of to all others.
    """
    blocks = classes.select("fingerprint", "rep", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask)) for i, mask in enumerate(block_masks())])).alias("block"))
    one = F.struct("fingerprint", "rep")
    shared = materialize(blocks.groupBy("block").agg(F.count("*").alias("held"), F.min(one).alias("x"), F.max(one).alias("y"))
                         .where("held > 1"), "shared-blocks")
    members = materialize(blocks.join(checked_broadcast(shared.where("held > 2").select("block", "held"), MAX_BROADCAST_IDS), "block"),
                          "crowded-blocks")
    few = members.where(F.col("held") <= PAIRED).select("block", one.alias("x"))
    pairs = (shared.where("held = 2").select("x", "y")
             .union(few.join(few.select("block", F.col("x").alias("y")), "block").where("x.fingerprint < y.fingerprint").select("x", "y")))
    near = pairs.where(F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= MAX_BITS)
    return near.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).union(
        _meeting(members.where(F.col("held") > PAIRED).select("fingerprint", "rep").distinct())).distinct()


def _meeting(crowd: DataFrame) -> DataFrame:
    """Links fingerprints that become equal when at most one bit of each is flipped."""
    flips = F.array(*[F.lit(_signed(bit)) for bit in (0, *(1 << i for i in range(64)))])
    around = crowd.select("rep", F.explode(F.transform(flips, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("middle"))
    lowest = around.groupBy("middle").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    return around.join(lowest, "middle").where("low < rep").select(F.col("low").alias("a"), F.col("rep").alias("b"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks() -> list[int]:
    """The bits of every choice of blocks on which two close fingerprints can agree, as signed 64-bit values."""
    blocks, below = [], 0
    for bits in BLOCK_BITS:
        blocks.append(((1 << bits) - 1) << below)
        below += bits
    return [_signed(sum(chosen)) for chosen in combinations(blocks, len(blocks) - MAX_BITS)]


def _word_parts(text: bytes, width: int) -> Iterator[list[bytes]]:
    """The words of a text in parts of bounded size; each part repeats the ``width - 1`` words before it."""
    before, begin = [], 0
    while begin < len(text):
        cut = _SPACE.search(text, begin + TEXT_PART)
        end = cut.start() if cut else len(text)
        words = before + text[begin:end].lower().split()
        yield words
        before, begin = words[max(0, len(words) - width + 1):], end


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text."""
    ones, runs, words = np.zeros(64, np.int64), 0, []
    for words in _word_parts(text, width):
        hashes = b"".join(map(_digest, map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))))
        runs += len(hashes) // 8
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    if runs == 0:
        return int.from_bytes(_digest(b" ".join(words)), "big") if words else 0
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big")


def _signer(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(text or b"", width) for text in raw_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return sign
