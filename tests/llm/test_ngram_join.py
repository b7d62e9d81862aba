"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

from tributary.llm.ngram_join import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = [(i, shingles(text)) for i, text in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def found_groups(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, component string, n long")
    return sorted(tuple(r) for r in near_duplicate_groups(docs).collect() if r.doc_id is not None)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_copies_near_copies_and_shared_passages(spark):
    rng = random.Random(11)
    word = lambda: f"v{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    base = [word() for _ in range(120)]
    rows = [(i, edited(rng, base, rng.randrange(9))) for i in range(1, 120)]
    rows += [(200 + i, " ".join(passage + [word() for _ in range(rng.randrange(90))])) for i in range(60)]
    rows += [(300 + i, "Exact  COPY of one text\there") for i in range(40)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "one two"), (404, "One two"), (405, "ONE two"), (406, "a b c d e"),
             (407, "a b c d e f"), (408, "a b c d"), (409, " ".join(word() for _ in range(30000)))]
    rows += [rows[0], rows[3], (None, "Exact copy of one text here")]
    rng.shuffle(rows)
    assert found_groups(spark, rows) == expected_groups(rows)


def test_empty_table(spark):
    assert found_groups(spark, []) == []
