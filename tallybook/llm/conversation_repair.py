"""Repair conversations so that their turns follow each other as a chat template expects.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn, or nothing at all.  Turns that are blank or repeat an earlier one have to go; others may stay,
change their role or go, and empty turns may be put in.  The cheapest edits are a shortest path in a
lattice of turns and of what may come next.  Two searches, from its start and from its end, meet in
the middle; of all cheapest paths the one whose audit, one letter an edit, sorts first is taken.

Each conversation passes through its task in order, twice: first one letter for each turn, from which
the edits are found, then the turns themselves.  So memory grows by about 100 bytes for each turn of the longest
conversation, not with its texts, while Spark sorts them and spills what doesn't fit.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "KRDI"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What has come so far: nothing, the system turn, a user's turn, or a complete pair.
START, SYSTEM, USER, PAIR = range(4)
# The role that may follow, by state, with the state it leads to; a system turn only comes first.
NEXT = (("user", USER), ("user", USER), ("assistant", PAIR), ("user", USER))
ENDS = (START, PAIR)

WORD = r"[^\x20\x09-\x0D]"
FEW_ROWS = 1_000


def _moves(initial: str, fault: int) -> list[list[tuple[str, int, int]]]:
    """Edits that use up a turn: for each state, the edit's letter, its cost and the next state."""
    out = []
    for state, (role, after) in enumerate(NEXT):
        edits = [(DELETE, DELETE_COST, state)]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            edits.append((REROLE, REROLE_COST + extra, after))
            if initial == role[0]:
                edits.append((KEEP, extra, after))
            elif initial == "s" and state == START:
                edits.append((KEEP, extra, SYSTEM))
        out.append(edits)
    return out


# A turn counts by the initial of its role (others alike) and its fault: one small number.
_INITIALS = "sua-"
_MOVES = [_moves(initial, fault) for initial in _INITIALS for fault in range(4)]
_BACK = [[[(e, c, a) for a in range(4) for e, c, b in moves[a] if b == state] for state in range(4)] for moves in _MOVES]
_INSERT_BACK = [[a for a in range(4) if NEXT[a][1] == state] for state in range(4)]


def _code(role: str, fault: int) -> int:
    return _INITIALS.find(role[:1] if role[:1] in ("s", "u", "a") else "-") * 4 + fault


@lru_cache(maxsize=4096)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given as codes; of equal ones the least audit."""
    size = len(turns)
    nodes = 4 * (size + 1)
    unknown = 1 << 60

    def onward(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        if at < size:
            for edit, cost, after in _MOVES[turns[at]][state]:
                yield edit, cost, node - state + 4 + after
        yield INSERT, INSERT_COST, node - state + NEXT[state][1]

    def backward(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        if at:
            for edit, cost, before in _BACK[turns[at - 1]][state]:
                yield edit, cost, node - state - 4 + before
        for before in _INSERT_BACK[state]:
            yield INSERT, INSERT_COST, node - state + before

    # Heap entries are cost * nodes + node.  A side's costs are those of the best path found so far.
    from_start, to_end = (array("q", [unknown]) * nodes for _ in range(2))
    sides = [([START], from_start, to_end, onward), ([4 * size + s for s in ENDS], to_end, from_start, backward)]
    best = unknown
    for heap, cost, other, _ in sides:
        for node in heap:
            cost[node] = 0
            best = min(best, other[node])
    # Every crossing of equal cost is found by the time that both heaps together cost more than the best.
    while sides[0][0] and sides[1][0] and sides[0][0][0] // nodes + sides[1][0][0] // nodes <= best:
        heap, cost, other, steps = min(sides, key=lambda side: side[0][0] // nodes)
        so_far, node = divmod(heappop(heap), nodes)
        if so_far > cost[node]:
            continue
        for _, more, reached in steps(node):
            if so_far + more < cost[reached]:
                cost[reached] = so_far + more
                best = min(best, so_far + more + other[reached])
                heappush(heap, (so_far + more) * nodes + reached)
    # Nodes before a crossing, on a cheapest path.
    before = bytearray(nodes)
    open_nodes = [node for node in range(nodes) if from_start[node] + to_end[node] == best]
    while open_nodes:
        node = open_nodes.pop()
        if not before[node]:
            before[node] = 1
            open_nodes += [a for _, more, a in backward(node) if from_start[a] + more == from_start[node]]
    audit, node, left = [], START, best
    while node // 4 < size or left:
        spent = best - left
        edit, more, node = min(
            step for step in onward(node)
            if to_end[step[2]] == left - step[1] or before[step[2]] and from_start[step[2]] == spent + step[1]
        )
        audit.append(edit)
        left -= more
    return best, "".join(audit)


def find_faults(turns: DataFrame) -> DataFrame:
    """Place and first fault of every turn: ``conv_id, turn, role, text, place, fault``.

    Turns are in order of ``turn``, nulls first, and those of one number in order of role and text.
    A null role or text counts as one space.
    """
    given = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select("conv_id", "turn", *given).withColumn("place", F.row_number().over(ordered))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.regexp_extract("text", rf"({WORD})[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(~F.col("text").rlike(WORD), BLANK).when(earlier, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    return placed.withColumn("fault", fault.cast("int"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of the repaired conversations and every deleted one, with the edit made.

    Returns ``conv_id, step, edit, turn, role, text``: steps count from 1, edits are K(eep), R(erole), D(elete) and
    I(nsert), and deleted turns keep their place but aren't part of the result.  Inserted turns have no number.
    Rows with a null ``conv_id`` are one conversation; an empty table gives no rows.
    """
    schema = T.StructType([turns.schema["conv_id"]])
    schema = schema.add("step", "long").add("edit", "string").add(turns.schema["turn"]).add("role", "string").add("text", "string")

    def rows(conv_id: Any, codes: bytes, given: Iterator[dict]) -> Iterator[tuple]:
        for step, (edit, row, role, text) in enumerate(_edited(codes, given), 1):
            yield conv_id, step, edit, row and row["turn"], role, text

    return _by_conversation(turns, rows, schema)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its gaps and faults, and cost, audit and digest of its repair.

    ``gaps`` are numbers missing between the first and the last turn, ``illegal`` neighbours whose roles
    can't follow each other, and ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([turns.schema["conv_id"]])
    for name in counts:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def report(conv_id: Any, codes: bytes, given: Iterator[dict]) -> Iterator[tuple]:
        faults = [sum(codes.count(4 * k + fault) for k in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        initials = codes.translate(bytes(ord(_INITIALS[c // 4]) if c < 16 else 0 for c in range(256))).decode()
        legal = sum(a + b in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(codes)
        digest, first, numbers = hashlib.sha256(), True, _Numbers()
        for edit, row, role, text in _edited(codes, given):
            if row:
                numbers.add(row["turn"])
            if edit != DELETE:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield conv_id, numbers.gaps, *faults, max(0, len(codes) - 1 - legal), cost, audit, digest.hexdigest()

    return _by_conversation(turns, report, schema)


class _Numbers:
    """Turn numbers in ascending order, nulls first."""

    def __init__(self) -> None:
        self.last, self.gaps = None, 0

    def add(self, number: int | None) -> None:
        if number is not None:
            if self.last is not None and number > self.last:
                self.gaps += number - self.last - 1
            self.last = number


def _edited(codes: bytes, rows: Iterator[dict]) -> Iterator[tuple[str, dict | None, str, str]]:
    """Each edit of the repair with its turn, if it has one, and the turn's new role and text."""
    state = START
    for edit in cheapest_edits(codes)[1]:
        row = None if edit == INSERT else next(rows)
        role, after = NEXT[state]
        if edit == KEEP and row["role"][:1] == "s":
            after = SYSTEM
        if edit != DELETE:
            state = after
        yield edit, row, role if edit in (REROLE, INSERT) else row["role"], row["text"] if row else ""


def _by_conversation(turns: DataFrame, job: Callable[[Any, bytes, Iterator[dict]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Apply ``job`` to each conversation's id, its turns as codes, and its turns in order."""
    found = find_faults(turns)
    names = ["conv_id", "turn", "role", "text", "fault"]

    def copy(second: bool) -> Column:
        text = F.col("text") if second else F.lit(None).cast("string")
        return F.struct(F.lit(second).alias("second"), "place", "conv_id", "turn", "role", text.alias("text"), "fault")

    both = found.select(F.explode(F.array(copy(False), copy(True))).alias("row")).select("row.*")
    # The rows are still divided by conversation, so only the sort within each task is left.
    ordered = both.sortWithinPartitions("conv_id", "second", "place").select("second", *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in _slices(batch) for row in part.to_pylist())
        ready: list[tuple] = []
        size = 0
        for conv_id, conversation in groupby(rows, key=lambda row: row["conv_id"]):
            phases = groupby(conversation, key=lambda row: row["second"])
            codes = bytes(_code(row["role"], row["fault"]) for row in next(phases)[1])
            for out in job(conv_id, codes, next(phases)[1]):
                ready.append(out)
                size += len(out[-1])
                if len(ready) >= FEW_ROWS or size > 4 << 20:
                    yield _batch(ready)
                    ready, size = [], 0
        if ready:
            yield _batch(ready)

    def _batch(ready: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], schema.names)

    types = [_ARROW[field.dataType.typeName()] for field in schema]
    return ordered.mapInArrow(run, schema)


_ARROW = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string()}


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, FEW_ROWS) for at in range(0, batch.num_rows, FEW_ROWS))
