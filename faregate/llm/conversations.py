"""Repair of the turns of conversations by the cheapest edits.

A repaired conversation has an optional system turn, then pairs of a user and an assistant
turn, or no turns at all. Roles count by their first letter: s, u or a. The edits are

    K  keep a turn as it is, at no cost
    R  give a turn the role of user or assistant, at a cost of 2
    D  delete a turn, at a cost of 3; a must for blank turns and for duplicates
    I  insert an empty user or assistant turn, at a cost of 2

and a truncated turn that stays adds 1. Of equally cheap repairs, the one whose edits come
first in the alphabet is taken.

All turns of a conversation reach one task in one shuffle, and pass through it twice as a
sorted stream. From the last turn to the first, a search carries the cheapest cost of what
follows, for each of the four positions a conversation can be in, from one Arrow batch to
the next; it leaves the best edit of every position on the turn, two bits each. From the
first turn to the last, these edits are then applied. Between the two Spark sorts the turns,
and spills them where a conversation is too long for memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
EDITS = "DIKR"
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
LEGAL_PAIRS = {"su", "ua", "au"}
# Positions of a conversation: nothing yet, after the system turn, after a user turn, after
# an assistant turn. For each, the position that every role leads to.
STEPS: list[dict[str, int]] = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
NEVER = 1 << 20


def _inserted(position: int) -> tuple[str, int]:
    """The role that can be added at a position, and where that leads."""
    role = "a" if position == 2 else "u"
    return role, STEPS[position][role]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs from each position when turns may be inserted first; two are never of use."""
    once = [min(c, COST["I"] + costs[_inserted(p)[1]]) for p, c in enumerate(costs)]
    return tuple(min(c, COST["I"] + once[_inserted(p)[1]]) for p, c in enumerate(costs))


AT_END = _with_inserts([0 if p in COMPLETE else NEVER for p in range(4)])


@cache
def search_step(after: tuple[int, ...], role: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """One turn of the search: the costs before it, less their minimum, and its best edits.

    ``after`` has the costs of what follows the turn. The results depend on few different
    values, so each is worked out once.
    """
    stays = fault not in ("blank", "duplicate")
    choices: list[dict[str, int]] = []
    for position in range(4):
        found = {"D": COST["D"] + after[position]}
        if stays:
            extra = int(fault == "truncated")
            if role in STEPS[position]:
                found["K"] = COST["K"] + extra + after[STEPS[position][role]]
            found["R"] = COST["R"] + extra + after[_inserted(position)[1]]
        choices.append(found)
    costs = _with_inserts([min(found.values()) for found in choices])
    edits = 0
    for position, found in enumerate(choices):
        found["I"] = COST["I"] + costs[_inserted(position)[1]]
        best = min(e for e in EDITS if found.get(e) == costs[position])
        edits |= EDITS.index(best) << 2 * position
    least = min(costs)
    return tuple(c - least for c in costs), edits


def _initial(role: str | None) -> str:
    return (role or "")[:1]


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the best ``edits`` to turns that come from the last to the first of a conversation."""
    current, costs = object(), AT_END
    for batch in batches:
        edits = []
        for conv, role, fault in _columns(batch, "conv_id", "role", "fault"):
            if conv != current:
                current, costs = conv, AT_END
            costs, best = search_step(costs, _initial(role), fault)
            edits.append(best)
        yield batch.append_column("edits", pa.array(edits, pa.int32()))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits turns that come from the first to the last of a conversation."""
    current, position, place, rows, id_type = object(), 0, 0, [], pa.null()

    def edited(turn: int | None, fault: str | None, edit: str, role: str | None, new_role: str | None, text: str | None) -> None:
        nonlocal place
        rows.append((current, place, turn, fault, edit, role, new_role, text))
        place += 1

    def insert() -> None:
        nonlocal position
        role, position = _inserted(position)
        edited(None, None, "I", None, NAMES[role], "")

    def taken() -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.int64(), *[pa.string()] * 5]
        columns = zip(*rows) if rows else [()] * len(types)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], EDITED)
        rows.clear()
        return batch

    for batch in batches:
        id_type = batch.column(0).type
        for conv, turn, role, text, fault, edits in _columns(batch, "conv_id", "turn", "role", "text", "fault", "edits"):
            if conv != current:
                while position not in COMPLETE:
                    insert()
                current, position, place = conv, 0, 0
            while (edit := EDITS[edits >> 2 * position & 3]) == "I":
                insert()
            new_role = None
            if edit == "K":
                new_role, position = role, STEPS[position][_initial(role)]
            elif edit == "R":
                initial, position = _inserted(position)
                new_role = NAMES[initial]
            edited(turn, fault, edit, role, new_role, text)
        yield taken()
    while position not in COMPLETE:
        insert()
    if rows:
        yield taken()


EDITED = ["conv_id", "position", "turn", "fault", "edit", "role", "new_role", "text"]


class _Report:
    """What one conversation's edited turns add up to; holds one byte per edit and no texts."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.cost = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before: str | None = None
        self.audit = bytearray()
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn: int | None, fault: str | None, edit: str, role: str | None, new_role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COST[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            initial = _initial(role)
            self.illegal += self.before is not None and self.before + initial not in LEGAL_PAIRS
            self.before = initial
        if edit != "D":
            self.digest.update(self.joint + f"{new_role or ''}:{text or ''}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, report, rows, id_type = None, None, [], pa.null()

    def taken() -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        columns = zip(*rows) if rows else [()] * len(types)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], REPORTED)
        rows.clear()
        return batch

    for batch in _apply(batches):
        id_type = batch.column(0).type
        for conv, *turn in _columns(batch, "conv_id", "turn", "fault", "edit", "role", "new_role", "text"):
            if report is None or conv != current:
                if report:
                    rows.append((current, *report.row()))
                current, report = conv, _Report()
            report.add(*turn)
        yield taken()
    if report:
        rows.append((current, *report.row()))
        yield taken()


REPORTED = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _searched(turns: DataFrame) -> DataFrame:
    """Every turn with its ``fault`` and best ``edits``, conversations as sorted streams."""
    rows = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").repartition("conv_id")
    # The turns of a conversation are in one task already, so this window moves no rows.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    order = ["turn", "role", "text", "copy"]
    backward = (
        rows.withColumn("copy", copy)
        .select("conv_id", *order, fault.alias("fault"))
        .sortWithinPartitions("conv_id", *(F.desc(c) for c in order))
    )
    schema = f"conv_id {_id_type(turns)}, turn long, role string, text string, copy int, fault string, edits int"
    return backward.mapInArrow(_search, schema).sortWithinPartitions("conv_id", *order)


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edited turns of all conversations in ``turns`` (conv_id, turn, role, text).

    One row per turn and per inserted turn: ``conv_id``, ``position`` (its place from 0 among
    them), ``turn``, ``fault`` (blank, duplicate, truncated or null), ``edit``, ``role``,
    ``new_role`` (null if deleted) and ``text``.

    Turns are taken by number, null first, then by role and text. A blank text is null or has
    no character but white space. A duplicate has role and text of an earlier turn, so of
    repeated rows one stays. A truncated text does not end with ``.``, ``!`` or ``?``. The
    first of these faults counts. A null conv_id is a conversation of its own. Texts may be
    of any length; other columns of ``turns`` are left out.
    """
    schema = f"conv_id {_id_type(turns)}, position long, turn long, fault string, edit string, role string, new_role string, text string"
    return _searched(turns).mapInArrow(_apply, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns``: its faults and the repair of ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` turns whose
    role cannot follow the one before. ``audit`` has the edits in order, ``cost`` their sum, and
    ``repaired_sha256`` the digest of the repaired turns, each as ``role:text``, joined by line ends.
    """
    counts = ", ".join(f"{name} long" for name in REPORTED[1:7])
    return _searched(turns).mapInArrow(_reports, f"conv_id {_id_type(turns)}, {counts}, audit string, repaired_sha256 string")
