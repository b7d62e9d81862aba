"""Repairs the turn structure of conversations with the fewest edits.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Rows are dealt out by
conversation and sorted by turn; a dynamic program runs down them, across batch
borders, and knows for each of four states (nothing kept yet, after a system,
user or assistant turn) the cheapest way to reach it. The state carries the
hash of the repaired text, so no text is held or read twice. What grows with a
conversation are back-pointers, four bytes for a row. Those of a giant
conversation leave the task as rows of their own, a block at a time, and are
traced back in a second step.

A single hash over a conversation's text has to be computed in its order, so
all rows of one conversation pass through one task. They do so in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.batches import send_small_batches
from tributary.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1        # for a truncated row that is not deleted

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}    # the state after the turn that is due
DUE = {USER: "user", ASSISTANT: "assistant"}
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}  # edits after the last row
SOUND_PAIRS = {"su", "ua", "au"}

POINTERS = 1 << 22        # bytes of back-pointers that a task holds before it hands them on
NO_WAY = 255
EDITS = (DELETE, KEEP, INSERT + KEEP, REROLE, INSERT + REROLE)

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
SENT = f"{RESULT}, block long, last_state long, pointers binary"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults, its cheapest repair and a hash of the repaired text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null role or text counts as one space. Rows go by turn, those
    without one first; rows of the same turn by role and text.

    Of each row only the first fault counts: ``blank`` (no text but white space),
    ``duplicate`` (an earlier row has the same role and text), ``truncated`` (the
    text does not end with ``.``, ``!`` or ``?``). ``gaps`` is the number of missing
    turns between the first and last, ``illegal`` that of neighbours whose
    roles' initials can't follow each other.

    Edits are Keep, Rerole to user or assistant, Delete, and Insert of an empty
    user or assistant turn. Blank and duplicate rows must go. ``audit`` has the
    initials of the cheapest edits (``cost``) in order, the first in the alphabet among
    equals. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Rows without ``conv_id`` form one conversation. An empty table gives an
    empty result.
    """
    send_small_batches(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text")).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (rows.withColumn("again", F.row_number().over(seen) > 1)
               .sortWithinPartitions(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text", "again"))
    # Conversation ids and turns travel as text, since pandas has no integer null.
    sent = materialize(ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "again")
                       .mapInPandas(_repair, SENT), "conversation-repairs")
    whole = sent.where("block is null and last_state is null")
    result = whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    spilled = sent.where("block is not null or last_state is not null")
    if spilled.isEmpty():
        return result
    traced = (spilled.repartition("conv_id").sortWithinPartitions(F.asc_nulls_first("conv_id"), F.desc_nulls_first("block"))
              .mapInPandas(_trace_blocks, RESULT))
    return result.union(traced)


def _moves() -> dict[tuple[str, bool, bool], list[tuple[int, int, int, int]]]:
    """Ways past a row by its role's initial, whether it must go and whether it is truncated.

    Each is ``(state before, state after, cost, number of the edits)``. More than one
    insertion before a row, or one before a deleted row, is never the cheapest
    and first in the alphabet.
    """
    moves = {}
    for initial in ("s", "u", "a", ""):
        for must_go in (False, True):
            for truncated in (False, True):
                ways = [(state, state, COSTS[DELETE], EDITS.index(DELETE)) for state in NEXT]
                if not must_go:
                    for state in NEXT:
                        for inserted, at in ((0, state), (1, NEXT[state])):
                            cost = inserted * COSTS[INSERT] + truncated * TRUNCATED_COST
                            ways.append((state, NEXT[at], cost + COSTS[REROLE], EDITS.index(INSERT * inserted + REROLE)))
                            if initial == DUE[NEXT[at]][0]:
                                ways.append((state, NEXT[at], cost, EDITS.index(INSERT * inserted + KEEP)))
                            elif initial == "s" and at == START:
                                ways.append((state, SYSTEM, cost, EDITS.index(KEEP)))
                moves[initial, must_go, truncated] = ways
    return moves


_MOVES = _moves()


class _Conversation:
    """The counts and the dynamic program's state of the conversation being read."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id = conv_id
        self.turns: list[int] = []      # first and latest turn
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = self.blocks = 0
        self.before: str | None = None
        # State to cost, rank of its edits in the alphabet, and hash of the repaired text.
        self.ways = {START: (0, 0, hashlib.sha256())}
        self.pointers = bytearray()

    def add(self, turn: str | None, role: str, text: str, again: bool) -> None:
        if turn is not None:
            number = int(turn)
            if not self.turns or number != self.turns[1]:
                self.distinct += 1
                self.turns = [self.turns[0] if self.turns else number, number]
        initial = role[:1]
        if self.before is not None and self.before + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.before = initial
        shown = text.rstrip(" \t\n\v\f\r")
        blank, truncated = not shown, shown[-1:] not in (".", "!", "?")
        self.blank += blank
        self.duplicate += again and not blank
        truncated = truncated and not (blank or again)
        self.truncated += truncated
        self._step(_MOVES[initial if initial in ("s", "u", "a") else "", blank or again, truncated], role, text)

    def _step(self, moves: list[tuple[int, int, int, int]], role: str, text: str) -> None:
        best = {}
        for state, after, cost, edits in moves:
            if state in self.ways:
                total, rank, _ = self.ways[state]
                way = (total + cost, rank, EDITS[edits], state, edits)
                if after not in best or way < best[after]:
                    best[after] = way
        order = {way[1:3]: rank for rank, way in enumerate(sorted(best.values(), key=lambda way: way[1:3]))}
        ways, pointers = {}, [NO_WAY] * 4
        for after, (cost, rank, letters, state, edits) in best.items():
            ways[after] = (cost, order[rank, letters], self._hashed(state, letters, role, text))
            pointers[after] = state << 4 | edits
        self.ways = ways
        self.pointers += bytes(pointers)

    def _hashed(self, state: int, letters: str, role: str, text: str | None):
        """The hash of the repaired text after more edits."""
        digest = self.ways[state][2]
        if letters == DELETE or not letters:
            return digest
        digest = digest.copy()
        for letter in letters:
            due = DUE[NEXT[state]]
            line = {INSERT: f"{due}:", REROLE: f"{due}:{text}", KEEP: f"{role}:{text}"}[letter]
            digest.update((line if state == START else "\n" + line).encode())
            state = NEXT[state]
        return digest

    def row(self) -> tuple:
        """The finished conversation; without its audit if pointers have been handed on."""
        cost, _, letters, state = min((cost + len(ENDINGS[s]) * COSTS[INSERT], rank, ENDINGS[s], s)
                                      for s, (cost, rank, _) in self.ways.items())
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        digest = self._hashed(state, letters, "", None).hexdigest()
        counts = (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost)
        if self.blocks:
            return *counts, letters, digest, None, state, bytes(self.pointers)
        return *counts, trace(self.pointers, state)[0] + letters, digest, None, None, None

    def handed_on(self) -> tuple:
        """The pointers so far, as a row of their own."""
        block = (self.conv_id, *[None] * 8, self.blocks, None, bytes(self.pointers))
        self.blocks += 1
        self.pointers.clear()
        return block


def trace(pointers: bytes, state: int) -> tuple[str, int]:
    """The edits that lead to ``state`` at the end of a run of rows, and the state before it."""
    edits = []
    for row in range(len(pointers) - 4, -1, -4):
        pointer = pointers[row + state]
        edits.append(EDITS[pointer & 15])
        state = pointer >> 4
    return "".join(reversed(edits)), state


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows as a frame whose numbers may be null."""
    columns = [column.split() for column in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=[name for name, _ in columns], dtype=object)
    return frame.astype({name: "Int64" for name, kind in columns if kind == "long"})


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for frame in frames:
        done = []
        for conv_id, turn, role, text, again in zip(*(frame[c].tolist() for c in frame), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.add(turn, role, text, again)
            if len(current.pointers) >= POINTERS:
                done.append(current.handed_on())
        yield _frame(_numbered(done), SENT)
    if current is not None:
        yield _frame(_numbered([current.row()]), SENT)


def _numbered(rows: list[tuple]) -> list[tuple]:
    return [(None if row[0] is None else int(row[0]), *row[1:]) for row in rows]


def _trace_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Traces a giant conversation back from its last row; its blocks arrive last first."""
    head, parts, state = None, [], START
    for frame in frames:
        for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
            block, last_state, pointers = row[-3:]
            if block is None:
                head, parts, state = row[:9], [row[7]], last_state
            edits, state = trace(pointers, state)
            parts.append(edits)
            if block == 0:
                yield _frame([(*head[:7], "".join(reversed(parts)), head[8])], RESULT)
