"""Cheapest repair of conversations whose turns were lost, repeated, emptied or mixed up.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant turns.
Turns may be kept, given another role, deleted or inserted, each at a cost; of equally cheap repairs the one
whose edits come first in the alphabet is taken.

What the rest of a conversation costs is a vector: one figure for each kind of turn that may stand before it.
Less their minimum, only a few dozen such vectors occur, however long the conversation.  So tables give, for
every vector and every possible block of BLOCK turns before it, the vector at the start of the block.  A
conversation is first read from its end, block by block.  It is then repaired from its start: each block is
expanded backward from the vector at its end, which tells every turn's edit with all ties in view.

A conversation is one sequence, and so is its digest: its turns go through one task, which keeps a byte or two
for each of them.  Longer texts wait in a temporary file that goes with the task.

Defined results for odd rows:
- a null role or text counts as one space;
- turns are in order of their number, nulls first; turns of one number in order of role and text;
- roles are told by their first letter (s, u, a); a turn of any other role cannot be kept as it is;
- a null conv_id is a conversation of its own; without rows the result is empty.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost, and what a turn that breaks off costs unless it is deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Turns looked up together.
BLOCK = 4
#: White space at the end of a text that does not count.
SPACE = " \t\n\x0b\x0c\r"
#: Bytes of a conversation's texts kept in memory.
SPOOL_BYTES = 4_000_000

#: What stands last so far: nothing, or a system, user or assistant turn; then the one a new turn leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Faults of a turn, of which the first counts.
FAULTS = ("", "blank", "duplicate", "truncated")
#: Kinds of turns: 0 must go; then twice the role (0 for one that cannot be kept), plus 1, plus 1 if truncated.
KINDS = 9


def _kept(role: int, last: int) -> bool:
    """Whether a turn of this role may follow."""
    return role == FOLLOWING[last] or (role == SYSTEM and last == NOTHING)


class Tables(NamedTuple):
    """Vectors are numbered from 0, the end of a conversation.  Each step has the vector before a turn, and the edits
    and the role that stands last after the turn, by the role before it."""

    steps: list[list[tuple[int, tuple[tuple[str, int], ...]]]]
    blocks: list[list[int]]


def _before(vector: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """The vector before a turn, and by the role that stands last the first of the cheapest edits."""
    role, cut = divmod(max(kind - 1, 0), 2)
    choices = []
    for last in range(4):
        ways = [(DELETE + vector[last], "D", last)]
        if kind:
            ways.append((REROLE + cut * TRUNCATED + vector[FOLLOWING[last]], "R", FOLLOWING[last]))
            if _kept(role, last):
                ways.append((KEEP + cut * TRUNCATED + vector[role], "K", role))
        choices.append(min(ways))
    for _ in range(3):
        # An insertion leaves the turn to be dealt with from the role inserted.
        choices = [min(own, (INSERT + choices[FOLLOWING[last]][0], "I" + choices[FOLLOWING[last]][1], choices[FOLLOWING[last]][2]))
                   for last, own in enumerate(choices)]
    least = min(cost for cost, _, _ in choices)
    return tuple(cost - least for cost, _, _ in choices), tuple((edits, last) for _, edits, last in choices)


@cache
def tables() -> Tables:
    """Every vector that can occur, with its steps and its blocks."""
    vectors = [(0, 2 * INSERT, INSERT, 0)]
    numbers, steps = {vectors[0]: 0}, []
    for vector in vectors:
        row = []
        for kind in range(KINDS):
            earlier, edits = _before(vector, kind)
            if earlier not in numbers:
                numbers[earlier] = len(vectors)
                vectors.append(earlier)
            row.append((numbers[earlier], edits))
        steps.append(row)
    one = np.array([[number for number, _ in row] for row in steps])
    blocks = one
    for _ in range(BLOCK - 1):
        blocks = one[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(steps, blocks.tolist())


def edits(kinds: bytes) -> Iterator[tuple[str, int]]:
    """For each turn, given by its kind, the initials of its edits (insertions before it first) and the role that
    stands last after it; at the end, the insertions that complete the conversation."""
    steps, blocks = tables()
    head = len(kinds) % BLOCK
    ends = array("H", [0])
    for start in range(len(kinds) - BLOCK, head - 1, -BLOCK):
        a, b, c, d = kinds[start:start + BLOCK]
        ends.append(blocks[ends[-1]][((a * KINDS + b) * KINDS + c) * KINDS + d])
    last, start = NOTHING, 0
    while start < len(kinds):
        stop = start + BLOCK if start >= head and (start - head) % BLOCK == 0 else head
        vector = ends[(len(kinds) - stop) // BLOCK]
        inside = []
        for kind in reversed(kinds[start:stop]):
            vector, choices = steps[vector][kind]
            inside.append(choices)
        for choices in reversed(inside):
            made, last = choices[last]
            yield made, last
        start = stop
    yield {SYSTEM: "II", USER: "I"}.get(last, ""), ASSISTANT


class Turn(NamedTuple):
    """An edit (initial of keep, rerole, delete or insert) and the turn it leaves; role and text are null if deleted."""

    edit: str
    role: str | None
    text: str | None
    cost: int


def repair(turns: Iterator[tuple[str, str, int]]) -> Iterator[Turn]:
    """Repair one conversation of (role, text, fault) in order; fault is a place in FAULTS."""
    kinds = bytearray()
    with SpooledTemporaryFile(SPOOL_BYTES) as spool:
        for role, text, fault in turns:
            kinds.append(0 if fault in (1, 2) else 1 + 2 * INITIALS.get(role[:1], 0) + (fault == 3))
            pickle.dump((role, text), spool)
        spool.seek(0)
        last = NOTHING
        for place, (made, after) in enumerate(edits(bytes(kinds))):
            for _ in range(made.count("I")):
                last = FOLLOWING[last]
                yield Turn("I", ROLE_NAMES[last], "", INSERT)
            if place == len(kinds):
                break
            role, text = pickle.load(spool)
            cut = TRUNCATED * (kinds[place] > 0 and kinds[place] % 2 == 0)
            if made[-1] == "D":
                yield Turn("D", None, None, DELETE)
            elif made[-1] == "R":
                yield Turn("R", ROLE_NAMES[after], text, REROLE + cut)
            else:
                yield Turn("K", role, text, KEEP + cut)
            last = after


def with_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): every conversation in one partition and in order, faults as places in FAULTS."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    # The rows of a text are already together with those of their conversation: no further shuffle.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.rtrim("text", F.lit(SPACE))
    fault = F.when(end == "", 1).when(F.row_number().over(same) > 1, 2).when(~F.right(end, F.lit(1)).isin(*".!?"), 3)
    return turns.withColumn("fault", F.coalesce(fault, F.lit(0))) \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows) of each conversation, however many batches it spans."""
    rows = (row for batch in batches for start in range(0, len(batch), 1000)
            for row in zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns)))
    return groupby(rows, key=lambda row: row[0])


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits of every conversation (conv_id, turn, role, text): conv_id, place, edit, role and text.

    Places run from 0; deleted turns keep a place, with null role and text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        pack = lambda: pa.RecordBatch.from_pylist(held, pa.schema([
            ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))
        for conv_id, rows in _conversations(batches):
            for place, turn in enumerate(repair((role, text, fault) for _, _, role, text, fault in rows)):
                held.append({"conv_id": conv_id, "place": place, "edit": turn.edit, "role": turn.role, "text": turn.text})
                size += len(turn.text or "")
                if len(held) >= 1000 or size >= SPOOL_BYTES:
                    yield pack()
                    held, size = [], 0
        yield pack()

    return with_faults(conversations).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


class Report(NamedTuple):
    """What was wrong with a conversation and what its repair took."""

    conv_id: int | None
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired_sha256: str


REPORT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, " \
                "audit string, repaired_sha256 string"


def _report(conv_id: int | None, rows: Iterator[tuple]) -> Report:
    faults, illegal, distinct, first, previous, initial = [0] * 4, 0, 0, None, None, None

    def watched() -> Iterator[tuple[str, str, int]]:
        nonlocal illegal, distinct, first, previous, initial
        for _, turn, role, text, fault in rows:
            faults[fault] += 1
            illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
            initial = role[:1]
            if turn is not None and turn != previous:
                first = turn if first is None else first
                distinct, previous = distinct + 1, turn
            yield role, text, fault

    digest, audit, cost, separator = hashlib.sha256(), bytearray(), 0, ""
    for turn in repair(watched()):
        audit += turn.edit.encode()
        cost += turn.cost
        if turn.role is not None:
            digest.update(f"{separator}{turn.role}:{turn.text}".encode())
            separator = "\n"
    gaps = previous - first + 1 - distinct if distinct else 0
    return Report(conv_id, gaps, *faults[1:], illegal, cost, audit.decode(), digest.hexdigest())


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Per conversation (conv_id, turn, role, text): its gaps and faults, and the cost, edits and digest of its repair.

    gaps counts missing turn numbers; illegal counts neighbours that may not follow each other; audit has the
    initials of all edits; the digest is that of the repaired lines role:text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f, pa.string() if f in ("audit", "repaired_sha256") else pa.int64()) for f in Report._fields])
        held = []
        for conv_id, rows in _conversations(batches):
            held.append(_report(conv_id, rows)._asdict())
            if len(held) >= 1000:
                yield pa.RecordBatch.from_pylist(held, kinds)
                held = []
        yield pa.RecordBatch.from_pylist(held, kinds)

    return with_faults(conversations).mapInArrow(run, REPORT_SCHEMA)
