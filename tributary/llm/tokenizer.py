"""Token ids of whole texts by a stored tokenizer, with each distinct piece encoded once.

A byte-pair tokenizer first splits a text into pieces and then encodes each
piece by itself. Where the tokenizer file states that split, texts in common
Latin characters are split here and only pieces not seen before go through the
library; its answer is kept for the next texts. All other texts go through the
library whole. Both ways give the library's ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Pieces that one Python worker gathers before it lets go of older ones. It holds at most about twice as many: some tens of megabytes.
MAX_PIECES = 250_000

# The split of byte-level tokenizers that name none of their own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Latin letters and signs that have one lower-case form and no decomposed spelling.
_PLAIN = [c for c in map(chr, range(0xA1, 0x180)) if len(c.lower()) == 1]
_NOT_PLAIN = re.compile(f"[^\\t\\n\\r -~{re.escape(''.join(_PLAIN))}]")


def _for_plain_text(pattern: str) -> str:
    """A tokenizer's split with its letter and number classes spelled out for plain text."""
    kinds = {kind: "".join(c for c in _PLAIN if unicodedata.category(c)[0] == kind) for kind in "LN"}
    classes = {r"\p{L}": "A-Za-z" + kinds["L"], r"\p{N}": "0-9" + kinds["N"]}
    for name, members in classes.items():
        pattern = pattern.replace(f"[{name}]", name)
        pattern = re.sub(r"\[\^[^\]]*\]", lambda m, n=name, k=members: m[0].replace(n, k), pattern)
        pattern = pattern.replace(name, f"[{members}]")
    return pattern


class _Pieces(dict):
    """The library's answer for each piece met of late; pieces that keep occurring are never asked for again."""

    def __init__(self, encode: Callable[[str], object]) -> None:
        super().__init__()
        self.encode = encode
        self.older: dict[str, object] = {}

    def __missing__(self, piece: str) -> object:
        value = self.older.get(piece)
        if value is None:
            value = self.encode(piece)
        self[piece] = value
        return value

    def let_go(self) -> None:
        """Forgets the pieces that have not occurred since the last call."""
        self.older = dict(self)
        self.clear()


class TextEncoder:
    """Encodes whole texts without begin, end or padding tokens and without truncation."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in settings["added_tokens"]]
        self.lower, pattern = _known_split(settings)
        self.split = re.compile(_for_plain_text(pattern)).findall if pattern else None
        self.lengths = _Pieces(lambda piece: len(self._ids(piece)))
        self.packed = _Pieces(lambda piece: _pack(self._ids(piece)))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str, cache: _Pieces) -> list[str] | None:
        """The text's pieces, or None where only the library can split it."""
        if self.split is None or _NOT_PLAIN.search(text) or any(t in text for t in self.added):
            return None
        if len(cache) > MAX_PIECES:
            cache.let_go()
        return self.split(text.lower() if self.lower else text)

    def count(self, text: str) -> int:
        pieces = self._pieces(text, self.lengths)
        return len(self._ids(text)) if pieces is None else sum(map(self.lengths.__getitem__, pieces))

    def packed_ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        pieces = self._pieces(text, self.packed)
        return _pack(self._ids(text)) if pieces is None else b"".join(map(self.packed.__getitem__, pieces))


def _pack(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def _known_split(settings: dict) -> tuple[bool, str | None]:
    """Whether texts are lower-cased first, and the split pattern; None if it isn't one known here."""
    before, split = settings.get("normalizer"), settings.get("pre_tokenizer") or {}
    if before is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        return False, BYTE_LEVEL_SPLIT
    steps = split.get("pretokenizers", [])
    folds = [n["type"] for n in (before or {}).get("normalizers", [])]
    if (folds == ["NFC", "Replace", "Lowercase"] and before["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
            and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"]
            and steps[0]["behavior"] == "Removed" and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]):
        return True, steps[0]["pattern"]["Regex"]
    return False, None


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its pieces last as long as the worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
