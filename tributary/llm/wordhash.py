"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are joined into one byte buffer and
every word is hashed from differences of one running sum, so the cost is a few
array operations for each byte and none for each word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Joined texts are handled in pieces of about this many bytes, which bounds the
# arrays; a single longer text makes a piece of its own.
CHUNK_BYTES = 1 << 18

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] = _VALUE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES * 2)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of consecutive texts; text ``i`` holds words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray      # the joined bytes
    text_at: np.ndarray   # where each text starts in them, and the end
    starts: np.ndarray    # byte range of each word
    ends: np.ndarray


def hash_words(texts: list[bytes], lower: bool = True, between: np.ndarray = _IS_SPACE) -> Words:
    """Hashes the words of ``texts``; ``lower`` folds A-Z to a-z first.

    ``between`` tells for each of the 256 byte values whether it separates words;
    the line feed must.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    text_at = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)
    inside = np.concatenate(([False], ~between[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _VALUE)[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, text_at), data, text_at, starts, ends)


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """``(index of the first text, texts)`` in pieces of bounded size; null is empty."""
    begin, size, part = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if part and size + len(text) > CHUNK_BYTES:
            yield begin, part
            begin, size, part = i, 0, []
        part.append(text)
        size += len(text) + 1
    if part:
        yield begin, part


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for j in range(1, width):
        total = total * _STEP + hashes[j:j + n]
    return mix(total)


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """Hash of one whole sequence of words; differs from that of longer windows."""
    return windows(np.concatenate((hashes, np.array([len(hashes)], np.uint64))), len(hashes) + 1)[0]
