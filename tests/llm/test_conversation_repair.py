"""Conversation repair against a search over all edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tributary.llm import conversation_repair
from tributary.llm.conversation_repair import repair_conversations

SOUND = re.compile("(s?(ua)+)?")
OPEN = re.compile("s?(ua)*u?")


def cheapest(rows):
    """``(cost, audit, lines)`` of the best repair; rows are ``(role, text, must_go, truncated)``.

    Visits edit sequences in order of cost and then of the alphabet until one is sound.
    """
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, lines
        ways = [(2, "I", 0, f"{role}:", role) for role in ("user", "assistant")]
        if at < len(rows):
            role, text, must_go, truncated = rows[at]
            ways.append((3, "D", 1, None, ""))
            if not must_go:
                ways.append((truncated, "K", 1, f"{role}:{text}", role or "-"))
                ways += [(2 + truncated, "R", 1, f"{other}:{text}", other) for other in ("user", "assistant")]
        for more, letter, step, line, role in ways:
            if OPEN.fullmatch(roles + role[:1]) and cost + more <= 3 * len(rows):
                heapq.heappush(heap, (cost + more, audit + letter, at + step, roles + role[:1], lines + ((line,) if line is not None else ())))


def expected(turns):
    out = []
    turns = [(conv, turn, " " if role is None else role, " " if text is None else text) for conv, turn, role, text in turns]
    for conv in sorted({t[0] for t in turns}, key=lambda c: (c is not None, c)):
        rows = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, *t[2:]))
        seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, text in rows:
            shown = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {t[1] for t in rows if t[1] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
        cost, audit, lines = cheapest(judged)
        out.append((conv, gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return out


def found(spark, turns):
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, audit string, again long")
    return sorted((tuple(r) for r in repair_conversations(table).collect()), key=lambda r: (r[0] is not None, r[0]))


def random_turns(seed, conversations=150):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "Cut off", "", " \n", None, "Él dijo.", "End. \t", "v\x85"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "usher"]
    return [(conv if conv else None, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")
            for conv in range(conversations) for _ in range(rng.randrange(1, 7))]


def test_cheapest_edits(spark):
    turns = random_turns(1)
    assert found(spark, turns) == expected(turns)


def test_pointers_of_giant_conversations_are_handed_on(spark, monkeypatch):
    turns = random_turns(2, 40) + [(99, n, ["user", "assistant"][n % 2], f"Turn {n}.") for n in range(3000)]
    whole = found(spark, turns)
    monkeypatch.setattr(conversation_repair, "POINTERS", 8)
    assert found(spark, turns) == whole
    assert whole[-1][6:8] == (0, "K" * 3000)


def test_empty_table(spark):
    assert found(spark, []) == []
