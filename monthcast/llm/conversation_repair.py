"""Repair of conversation structure with the cheapest edits, and an audit of them.

A sound conversation is an optional system turn and then user and assistant in
turns, ending with the assistant. Each given turn is kept (``K``), gets the other
role (``R``) or is deleted (``D``), and empty turns may be inserted (``I``). The
audit is the edits' letters in order; of equally cheap repairs the one whose audit
comes first in ASCII order is taken, so results never depend on chance.

The cheapest edits come from a dynamic program over the turns, with one cell for
each state that a sound conversation can be in. Cells share their edits: an edit is
a node linked to the one before it, with links to its 2nd, 4th, 8th, ... ancestor
and a rolling hash of all letters so far. Ties are decided by searching the longest
common prefix over these links; where hashes agree, the letters are checked.

A conversation is read in order by one task, as its digest needs too, but it is never
held there: cells that can't win any more are dropped, what the others have in common
is settled, and settled turns leave in parts of bounded size. Copies are found
beforehand in a shuffle by text, which spreads the turns of a long conversation.

Defined results for unusual rows: null roles and texts count as empty; turns without
a number come first, and turns with one number are ordered by role and text; a null
id is a conversation of its own; an empty table stays empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.words import text_of

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads from each state, by its role's initial; elsewhere it can't be kept.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Where an inserted turn, or one with a new role, leads: only one role fits.
TURNED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
SETTLE = 1_000
_PRIME = (1 << 61) - 1


class Edits:
    """A sequence of edits, linked to the shorter ones that it continues."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        if before is None:
            self.length, self.hash, self.ancestors = 0, 0, ()
            return
        self.length = before.length + 1
        self.hash = (before.hash * 1_000_003 + ord(letter)) % _PRIME
        ancestors = [before]
        while len(ancestors) <= len(ancestors[-1].ancestors):
            ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])
        self.ancestors = tuple(ancestors)

    def letters(self) -> str:
        found, at = [], self
        while at.length:
            found.append(at.letter)
            at = at.ancestors[0]
        return "".join(reversed(found))

    def first(self, length: int) -> Edits:
        """Its beginning of that length."""
        at = self
        while at.length > length:
            at = at.ancestors[(at.length - length).bit_length() - 1]
        return at

    def __lt__(self, other: Edits) -> bool:
        length = min(self.length, other.length)
        one, two = self.first(length), other.first(length)
        if one.hash == two.hash:
            if one is two or one.letters() == two.letters():
                return self.length < other.length
            return self.letters() < other.letters()
        # Go up while the beginnings differ, so that only the last letters do.
        for k in range(len(one.ancestors) - 1, -1, -1):
            if k < len(one.ancestors) and one.ancestors[k].hash != two.ancestors[k].hash:
                one, two = one.ancestors[k], two.ancestors[k]
        before, other_before = one.ancestors[0], two.ancestors[0]
        if before is not other_before and before.letters() != other_before.letters():
            return self.letters() < other.letters()
        return one.letter < two.letter


class Conversation:
    """One conversation's turns in order, its faults, and the repair so far."""

    def __init__(self):
        self.cells: list[tuple[int, Edits] | None] = [(0, Edits()), None, None, None]
        self._insert()
        self.turns: list[tuple[str, str]] = []
        self.settle_at = SETTLE
        self.state, self.digest, self.written = START, hashlib.sha256(), 0
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.last_initial: str | None = None
        self.first_turn = self.last_turn = None
        self.numbers = 0

    def _offer(self, cells: list, state: int, cost: int, before: Edits, letter: str) -> None:
        best = cells[state]
        if best is None or cost < best[0]:
            cells[state] = cost, Edits(before, letter)
        elif cost == best[0] and (edits := Edits(before, letter)) < best[1]:
            cells[state] = cost, edits

    def _insert(self) -> None:
        for state in range(4):
            if self.cells[state]:
                cost, edits = self.cells[state]
                self._offer(self.cells, TURNED[state], cost + INSERT, edits, "I")

    def add(self, number: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        self.counts["illegal"] += self.last_initial is not None and self.last_initial + initial not in LEGAL
        self.last_initial = initial
        if fault:
            self.counts[fault] += 1
        if number is not None and number != self.last_turn:
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn = number
            self.numbers += 1
        self.turns.append((role, text))
        cells: list[tuple[int, Edits] | None] = [None] * 4
        extra = TRUNCATED if fault == "truncated" else 0
        for state, cell in enumerate(self.cells):
            if cell:
                cost, edits = cell
                self._offer(cells, state, cost + DELETE, edits, "D")
                if fault not in ("blank", "duplicate"):
                    if (kept := KEPT.get((state, initial))) is not None:
                        self._offer(cells, kept, cost + extra, edits, "K")
                    self._offer(cells, TURNED[state], cost + REROLE + extra, edits, "R")
        self.cells = cells
        self._insert()
        # After an assistant all may follow that may follow the start, but a system turn, which can be deleted.
        sound = cells[ASSISTANT][0]
        if cells[START] and cells[START][0] > sound + DELETE:
            cells[START] = None
        if cells[SYSTEM] and cells[SYSTEM][0] > sound:
            cells[SYSTEM] = None

    def settled(self) -> tuple[str, list[dict]] | None:
        """Once there are many turns: the edits that all cells have in common, and the turns that they give."""
        if len(self.turns) < self.settle_at:
            return None
        live = {state: cell[1].letters() for state, cell in enumerate(self.cells) if cell}
        common = commonprefix(list(live.values()))
        for state, letters in live.items():
            edits = Edits()
            for letter in letters[len(common) :]:
                edits = Edits(edits, letter)
            self.cells[state] = self.cells[state][0], edits
        turns = self._write(common)
        self.settle_at = max(SETTLE, 2 * len(self.turns))
        return common, turns

    def finished(self) -> tuple[int, str, list[dict]]:
        """Cost of the whole repair, its last edits and turns."""
        cost, edits = min(cell for cell in (self.cells[START], self.cells[ASSISTANT]) if cell)
        letters = edits.letters()
        return cost, letters, self._write(letters)

    def _write(self, letters: str) -> list[dict]:
        found, at = [], 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self.turns[at]
            at += letter != "I"
            if letter == "D":
                continue
            self.state = KEPT[self.state, role[:1]] if letter == "K" else TURNED[self.state]
            if letter != "K":
                role = ROLES[self.state]
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written += 1
            found.append({"role": role, "text": text})
        del self.turns[:at]
        return found

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.numbers if self.numbers else 0


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PART = (
    "id long, part int, audit string, turns array<struct<role: string, text: string>>, "
    + ", ".join(f"{c} long" for c in _COUNTS)
    + ", repaired_sha256 string"
)
_ARROW = pa.schema(
    [("id", pa.int64()), ("part", pa.int32()), ("audit", pa.string())]
    + [("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    + [(c, pa.int64()) for c in _COUNTS]
    + [("repaired_sha256", pa.string())]
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation to parts of repaired ones; the last part of each also has its counts."""
    current, part, key = None, 0, None
    rows: list[dict] = []

    def end() -> None:
        cost, audit, turns = current.finished()
        counts = current.counts | {"gaps": current.gaps, "cost": cost}
        rows.append({"id": key, "part": part, "audit": audit, "turns": turns, **counts, "repaired_sha256": current.digest.hexdigest()})

    for batch in batches:
        for conversation, number, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conversation != key:
                if current:
                    end()
                current, part, key = Conversation(), 0, conversation
            current.add(number, role, text, fault)
            if found := current.settled():
                rows.append({"id": key, "part": part, "audit": found[0], "turns": found[1]})
                part += 1
        yield pa.RecordBatch.from_pylist(rows, _ARROW)
        rows.clear()
    if current:
        end()
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


def repaired_parts(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations in parts (id, part, audit, turns); see ``summaries`` for one row each.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text came before), or
    ``truncated`` (it does not end with a full stop, exclamation or question mark).
    """
    rows = turns.select(
        F.col(f"`{conversation}`").cast("long").alias("id"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        text_of(F.col(f"`{role}`")).alias("role"),
        text_of(F.col(f"`{text}`")).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*+\z")), "truncated")
    )
    return (
        rows.withColumn("copy", copy)
        .repartition("id")
        .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "copy")
        .select("id", "turn", "role", "text", fault.alias("fault"))
        .mapInArrow(_repair, _PART)
    )


def summaries(parts: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, cost, whole audit, and digest of the repaired ``role:text`` lines."""
    pieces = F.array_sort(F.collect_list(F.struct("part", "audit")))
    return parts.groupBy("id").agg(
        *(F.max(c).alias(c) for c in _COUNTS),
        F.array_join(F.transform(pieces, lambda p: p["audit"]), "").alias("audit"),
        F.max("repaired_sha256").alias("repaired_sha256"),
    )
