"""License notices in documents: named phrases, and text blocks that contain a known notice.

A block (lines without a blank one between them) matches a notice when it holds
at least ``MIN_CONTAINMENT`` of the notice's distinct words. The join is exact.
Words of all notices are ordered by how many documents hold them, rarest first;
a matching block must hold one of a notice's first ``n - needed + 1`` words, so
only blocks with such a word are looked at (prefix filter). They are then left
out when they have too few words (length filter) or when the words up to the
first shared one leave too few (position filter), before the overlap is counted.
The notices are a short fixed list, so every task holds them; documents never
move. Of notices that differ in a word or two, such as those of the GPL and the
LGPL, a block has the one whose telling words it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import raw_texts, slices
from tributary.llm.vocabulary import LETTERS_AND_DIGITS, document_frequency, known_words
from tributary.llm.wordhash import chunks, hash_words

MIN_CONTAINMENT = 0.8

# Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The wording of common license notices.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *((label, f"This work is licensed under a Creative Commons Attribution-{terms} 4.0 International License") for label, terms in (
        ("cc-by-sa", "ShareAlike"), ("cc-by-nd", "NoDerivatives"), ("cc-by-nc", "NonCommercial"),
        ("cc-by-nc-sa", "NonCommercial-ShareAlike"), ("cc-by-nc-nd", "NonCommercial-NoDerivatives"))),
)

# Licenses whose notices say the same but for the words that tell them apart.
FAMILIES = (
    {"gpl": "", "lgpl": "lesser", "agpl": "affero"},
    {"cc-by": "", "cc-by-sa": "sharealike", "cc-by-nd": "noderivatives", "cc-by-nc": "noncommercial",
     "cc-by-nc-sa": "noncommercial sharealike", "cc-by-nc-nd": "noncommercial noderivatives"},
)

_BLANK_LINE = re.compile(rb"\n[ \t\r\f\v]*\n")


def _hashes(text: str) -> np.ndarray:
    return hash_words([text.encode()], between=LETTERS_AND_DIGITS).hashes


@dataclass(frozen=True)
class Notice:
    label: str
    words: np.ndarray      # distinct word hashes, rarest first
    needed: int            # of them, for a match
    telling: np.ndarray    # words that the block must hold, whatever else it shares
    family: int | None     # of one family, a block has the notice with the most telling words

    @property
    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.needed + 1]


def scan_licenses(docs: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """License phrases and notices of every document, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the number of
    phrase places and the smallest and largest word position of one (null if
    none); ``base_labels`` and ``labels``, comma-joined, empty if none; ``score``,
    1 with a phrase and else the best containment of a matched notice; and
    ``notices``: block number, label and containment of each match. Null texts
    count as empty; repeated rows are scanned alike.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    notices = ordered_notices(texts, min_containment)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan(notices), f"""doc_id {id_type}, n_words long, n_base long, first_word long, last_word long,
        base_labels string, labels string, score double,
        notices array<struct<block: int, label: string, containment: double>>""")


def ordered_notices(texts: DataFrame, min_containment: float) -> list[Notice]:
    """The notices with their words ordered by document frequency over the whole corpus."""
    sets = [(label, np.unique(_hashes(text))) for label, text in NOTICES]
    vocabulary = np.unique(np.concatenate([words for _, words in sets]))

    frequency = document_frequency(texts, vocabulary, LETTERS_AND_DIGITS)
    ordered = []
    for label, words in sets:
        rarity = frequency[np.searchsorted(vocabulary, words)]
        family = next((number for number, labels in enumerate(FAMILIES) if label in labels), None)
        telling = _hashes("" if family is None else FAMILIES[family][label])
        ordered.append(Notice(label, words[np.lexsort((words, rarity))], int(np.ceil(min_containment * len(words) - 1e-9)), telling, family))
    return ordered


def _matches(text: bytes, hashes: np.ndarray, starts: np.ndarray, notices: list[Notice]) -> list[tuple[int, str, float]]:
    """Blocks of one text that contain a notice."""
    cuts = np.searchsorted(starts, [m.start() for m in _BLANK_LINE.finditer(text)]).tolist()
    found = []
    for number, (begin, end) in enumerate(zip([0, *cuts], [*cuts, len(hashes)], strict=True)):
        block = np.unique(hashes[begin:end])
        of_family: dict[int, tuple[int, str, float]] = {}
        for notice in notices:
            if len(block) < notice.needed or not np.isin(notice.telling, block).all():
                continue
            shared = block[np.minimum(np.searchsorted(block, notice.words), len(block) - 1)] == notice.words
            first = int(shared.argmax())
            if shared[first] and len(shared) - first >= notice.needed and (overlap := int(shared.sum())) >= notice.needed:
                match = (number, notice.label, overlap / len(shared))
                if notice.family is None:
                    found.append(match)
                elif notice.family not in of_family or len(notice.telling) > telling_words(of_family[notice.family][1]):
                    of_family[notice.family] = match
        found += of_family.values()
    return found


def telling_words(label: str) -> int:
    """How many words tell a license's notice from the others of its family."""
    return max(len(labels.get(label, "").split()) for labels in FAMILIES)


def _scan(notices: list[Notice]):
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]
    rare = np.unique(np.concatenate([notice.prefix for notice in notices]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [row for _, part in chunks(raw_texts(batch)) for row in _rows(part)]
            columns = list(zip(*rows, strict=True)) or [()] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
                [("block", pa.int32()), ("label", pa.string()), ("containment", pa.float64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"])

    def _rows(part: list[bytes]) -> Iterator[tuple]:
        found = hash_words(part, between=LETTERS_AND_DIGITS)
        places: dict[int, list[tuple[int, str]]] = {}
        for phrase, label in phrases:
            last = max(0, len(found.hashes) - len(phrase) + 1)
            same = np.logical_and.reduce([found.hashes[i:last + i] == word for i, word in enumerate(phrase)])
            for at in np.flatnonzero(same).tolist():
                doc = int(np.searchsorted(found.first, at, "right")) - 1
                if at + len(phrase) <= found.first[doc + 1]:
                    places.setdefault(doc, []).append((at - int(found.first[doc]), label))
        candidates = set((np.searchsorted(found.first, known_words(found.hashes, rare)[0], "right") - 1).tolist())
        for doc, text in enumerate(part):
            begin, end = found.first[doc], found.first[doc + 1]
            matches = (_matches(text, found.hashes[begin:end], found.starts[begin:end] - found.text_at[doc], notices)
                       if doc in candidates else [])
            base = places.get(doc, [])
            named = {label for _, label in base}
            yield (int(end - begin), len(base), min((at for at, _ in base), default=None), max((at for at, _ in base), default=None),
                   ",".join(sorted(named)), ",".join(sorted(named | {m[1] for m in matches})),
                   1.0 if base else max((m[2] for m in matches), default=0.0),
                   [{"block": b, "label": name, "containment": c} for b, name, c in matches])

    return scan
