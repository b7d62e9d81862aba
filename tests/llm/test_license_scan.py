"""License phrases and notices against a plain reading of every block."""

from __future__ import annotations

import random
import re

from tributary.llm.license_scan import FAMILIES, NOTICES, PHRASES, scan_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def expected(text):
    words = words_of(text or "")
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    matches = set()
    for number, block in enumerate(re.split(r"\n(?=[ \t\r\f\v]*\n)", text or "")):
        held, here = set(words_of(block)), []
        for label, notice in NOTICES:
            wanted = set(words_of(notice))
            if len(wanted & held) >= 0.8 * len(wanted) - 1e-9:
                here.append((label, round(len(wanted & held) / len(wanted), 6)))
        for family in FAMILIES:
            told = {label: set(words.split()) for label, words in family.items() if set(words.split()) <= held}
            most = max((len(told[label]) for label, _ in here if label in told), default=0)
            here = [m for m in here if m[0] not in family or m[0] in told and len(told[m[0]]) == most]
        matches.update(here)
    labels = {label for _, label in places}
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | {m[0] for m in matches})), 1.0 if places else max((m[1] for m in matches), default=0.0))


def test_scan_against_every_block(spark):
    rng = random.Random(8)
    texts = [None, "", "mit-license MIT  License", "mitlicense", "mit\nlicense, General public license\n", "été MIT License ÉTÉ", "mit", "license"]
    for _, notice in NOTICES:
        words = notice.split()
        for kept in (1.0, 0.85, 0.7):
            part = [w for w in words if rng.random() < kept]
            texts.append("Some prose before.\n\n" + " ".join(part) + "\n \t\nthe end of it")
            texts.append("\n".join(part))
    texts.append(("filler words " * 9000) + NOTICES[0][1])
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x"), (None, texts[2], None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(found) == len(rows)
    for row in found:
        got = tuple(row)[1:7] + (round(row.score, 6),)
        assert got == expected(texts[row.doc_id if row.doc_id is not None else 2]), row


def test_bsd_license_file(spark):
    opening = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
               "following conditions are met:")
    source = ("1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the "
              "following disclaimer.")
    texts = [f"Copyright (c) 2020, Someone\n\n{opening}\n\n{source}\n\nTHIS SOFTWARE IS PROVIDED", f"{opening}\n{source}", opening, source]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in found] == ["bsd"] * 4


# The notices as their publishers word them.
GNU = """This {thing} is free software: you can redistribute it and/or modify
it under the terms of the GNU {name}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
CREATIVE_COMMONS = "This work is licensed under the Creative Commons Attribution{terms} 4.0 International License."


def test_similar_licenses_are_told_apart(spark):
    full = {"gpl": GNU.format(thing="program", name=""), "lgpl": GNU.format(thing="library", name="Lesser "),
            "agpl": GNU.format(thing="program", name="Affero "), "cc-by": CREATIVE_COMMONS.format(terms=""),
            "cc-by-sa": CREATIVE_COMMONS.format(terms="-ShareAlike"), "cc-by-nc": CREATIVE_COMMONS.format(terms="-NonCommercial"),
            "cc-by-nc-nd": CREATIVE_COMMONS.format(terms="-NonCommercial-NoDerivatives")}
    found = scan_licenses(spark.createDataFrame(list(full.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in found} == {label: [label] for label in full}
    # The GNU notices also hold the phrase "General Public License", which names the family.
    assert {r.doc_id: r.labels for r in found} == {label: f"{label},gpl" if label == "agpl" else f"gpl,{label}" if label == "lgpl" else label
                                                   for label in full}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
