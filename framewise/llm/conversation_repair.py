"""Repair the structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant turns in pairs. Every turn is kept, given to
the other role or deleted, and missing turns are inserted. The edits of a run of turns form a lattice: a node is the number
of turns dealt with and what the last turn written was. The cheapest way through it is found from both ends at once; the
two heaps go on until no crossing of equal cost can be missed, and of equally cheap repairs the one whose edits come first in
ASCII order is taken.

Turns stream through a task in order. A long conversation is searched in stretches, and edits that all open ways share are
settled at once, so a task holds a bounded number of turns however long the conversation is.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\u000b\f\r"
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn written was
NAMES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
_AFTER = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_RENAME, _DELETE, _INSERT, _CUT_OFF = 1, 2, 5, 5
_STRETCH = 64  # turns searched at once
_ROWS = 4096  # rows in a batch of results


def _steps(turns: str, done: int, last: int) -> Iterator[tuple[int, str, int, int]]:
    """The edits that leave a node: cost, initial, and the node that each leads to."""
    for role in "ua":
        if (last, role) in _AFTER:
            yield _INSERT, "I", done, _AFTER[last, role]
    if done < len(turns) // 2:
        role, fault = turns[2 * done: 2 * done + 2]
        yield _DELETE, "D", done + 1, last
        if fault not in "bd":
            more = _CUT_OFF if fault == "t" else 0
            if (last, role) in _AFTER:
                yield more, "K", done + 1, _AFTER[last, role]
            for other in "ua":
                if other != role and (last, other) in _AFTER:
                    yield _RENAME + more, "R", done + 1, _AFTER[last, other]


@functools.lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of ``turns`` that lead from state ``start`` to ``end``; None if none do.

    ``turns`` has two letters for every turn: the initial of its role, and ``b`` for blank, ``d`` for duplicate, ``t`` for
    cut off or ``-``. Blank and duplicate turns must go.
    """
    size = len(turns) // 2
    ahead = {(i, s): list(_steps(turns, i, s)) for i in range(size + 1) for s in range(4)}
    behind: dict[tuple[int, int], list] = {node: [] for node in ahead}
    for node, steps in ahead.items():
        for cost, letter, i, s in steps:
            behind[i, s].append((cost, letter, *node))
    # Keeping a turn is free. Of nodes of equal cost those nearer the search's origin are settled first, so that a node's
    # edits are final once it is settled.
    searches = [({(0, start): (0, "")}, {}, [(0, 0, start)], ahead, 1), ({(size, end): (0, "")}, {}, [(0, -size, end)], behind, -1)]
    best: tuple[int, str] | None = (0, "") if size == 0 and start == end else None
    while True:
        near = [heap[0][0] if heap else math.inf for _, _, heap, _, _ in searches]
        if best and sum(near) > best[0] or min(near) == math.inf:
            return best
        side = int(near[1] < near[0])
        reached, settled, heap, links, sign = searches[side]
        other = searches[1 - side][1]
        cost, i, s = heapq.heappop(heap)
        node = (sign * i, s)
        if node in settled:
            continue
        edits = settled[node] = reached[node]
        for step, letter, j, t in links[node]:
            joined = letter + edits[1] if side else edits[1] + letter
            new = (cost + step, joined)
            if (j, t) in other:
                rest = other[j, t]
                whole = (new[0] + rest[0], rest[1] + joined if side else joined + rest[1])
                best = min(best, whole) if best else whole
            if (j, t) not in settled and new < reached.get((j, t), (1 << 60, "")):
                reached[j, t] = new
                heapq.heappush(heap, (new[0], sign * j, t))


class _Open:
    """The open ways through one conversation, and its turns that no settled edit has dealt with yet."""

    def __init__(self) -> None:
        self.ways = {EMPTY: (0, "")}
        self.turns: list[tuple] = []  # turn, role, text, fault
        self.searched = 0
        self.last = EMPTY

    def add(self, turn: tuple) -> Iterator[tuple]:
        self.turns.append(turn)
        if len(self.turns) - self.searched == _STRETCH:
            self._search((EMPTY, SYSTEM, USER, ASSISTANT))
            same = os.path.commonprefix([edits for _, edits in self.ways.values()])
            self.ways = {s: (cost, edits[len(same):]) for s, (cost, edits) in self.ways.items()}
            yield from self._settle(same)

    def close(self) -> Iterator[tuple]:
        self._search((EMPTY, ASSISTANT))
        yield from self._settle(min(self.ways.values())[1])

    def _search(self, ends: tuple[int, ...]) -> None:
        turns = "".join((role[:1] or " ") + fault for _, role, _, fault in self.turns[self.searched:])
        found: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in self.ways.items():
            for end in ends:
                if more := cheapest_edits(turns, start, end):
                    way = (cost + more[0], edits + more[1])
                    found[end] = min(found.get(end, way), way)
        # Two insertions lead from any state to any other, or save deleting what only the other could keep.
        most = min(found.values())[0] + 2 * _INSERT
        self.ways, self.searched = {end: way for end, way in found.items() if way[0] <= most}, len(self.turns)

    def _settle(self, edits: str) -> Iterator[tuple]:
        used = 0
        for edit in edits:
            turn, role, text, fault = (None, None, "", None) if edit == "I" else self.turns[used]
            used += edit != "I"
            new = None
            if edit != "D":
                letter = role[:1] if edit == "K" else "a" if self.last == USER else "u"
                self.last = _AFTER[self.last, letter]
                new = role if edit == "K" else NAMES[letter]
            yield edit, None if fault == "-" else fault, turn, role, new, text
        del self.turns[:used]
        self.searched -= used


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One tuple for every edit of every conversation, in order: the conversation, the edit's place and what ``_settle`` gives."""
    for conv_id, turns in itertools.groupby((t for b in batches for t in zip(*(c.to_pylist() for c in b.columns))), key=lambda t: t[0]):
        conversation = _Open()
        edits = itertools.chain((e for t in turns for e in conversation.add(t[1:])), (e for _ in (0,) for e in conversation.close()))
        for place, edit in enumerate(edits):
            yield conv_id, place, *edit


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, _ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their fault, whole conversations in one partition and in order."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.repartition("conv_id").withColumns({"a": F.xxhash64("text"), "b": F.xxhash64(F.lit(1), "text"), "inner": F.rtrim("text", F.lit(SPACE))})
    earlier = Window.partitionBy("conv_id", "role", "a", "b").orderBy("turn")
    rows = rows.withColumn("again", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("inner") == "", "b").when(F.col("again"), "d").when(~F.right("inner", F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("again")]
    return rows.sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """``conv_id, place, edit, fault, turn, role, new_role, text``: one row per edit of every conversation.

    ``turns`` has ``conv_id, turn, role, text``. ``edit`` is K (keep, free), R (change the role to user or assistant, 1), D
    (delete, 2) or I (insert an empty turn, 5); a turn that is cut off costs 5 more if it stays. ``place`` counts the edits of a
    conversation from 0. The repaired conversation is the ``new_role`` and ``text`` of its rows but for D, by ``place``.
    ``fault`` is b (no character but white space), d (role and text of an earlier turn), t (last character not ``.!?``) or
    null. Turns are taken by ``turn``, null first, then role and text. Null roles and texts count as one space, null ``conv_id``
    as one conversation; an empty table gives no rows.
    """
    schema = T.StructType([turns.schema["conv_id"]]).add("place", "long").add("edit", "string").add("fault", "string").add("turn", "long")
    schema = schema.add("role", "string").add("new_role", "string").add("text", "string")
    arrow = to_arrow_schema(schema)
    return _in_order(turns).mapInArrow(lambda batches: _batches(_edit_rows(batches), arrow), schema)


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``: its faults, the cost and initials of its edits, and a hash of the result.

    ``gaps`` counts the whole numbers between the least and the largest turn that no turn has; ``illegal`` the neighbouring
    turns whose roles may not follow each other; ``repaired_sha256`` is of ``role:text`` of the repaired turns, one per line.
    ``edits`` must be as ``repair`` returns it, as its rows are taken in the order in which they come.
    """
    schema = T.StructType([edits.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        own = None
        for batch in batches:
            for conv_id, place, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if own:
                        yield own.row()
                    own = _Summary(conv_id)
                own.add(*edit)
        if own:
            yield own.row()

    return edits.mapInArrow(lambda batches: _batches(rows(batches), arrow), schema)


class _Summary:
    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.audit, self.faults, self.cost = conv_id, [], dict.fromkeys("bdt", 0), 0
        self.first = self.turn = self.role = None
        self.turns = self.illegal = 0
        self.hash, self.written = hashlib.sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, role: str | None, new_role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": _RENAME, "D": _DELETE, "I": _INSERT}[edit] + (_CUT_OFF if fault == "t" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            self.illegal += self.role is not None and self.role[:1] + role[:1] not in SOUND_PAIRS
            self.role = role
        if edit != "D":
            self.hash.update(f"{chr(10) * self.written}{new_role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()
