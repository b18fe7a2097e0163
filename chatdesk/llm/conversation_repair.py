"""Mend the turns of conversations with the fewest edits.

A good conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns can be kept, given the other
role, deleted or inserted.  What the rest of a conversation costs depends only on
the role of the turn before it, so a vector with one cost for each of those is
all that is known at a place.  The vectors are worked out from the end, kept only
at every square root of the length, and worked out again block by block while the
walk forward picks the edits: of all cheapest ones, the first in ASCII order.

Turns are sorted over all tasks, so a conversation of any length is dealt over as
many as it needs.  Where one crosses from task to task, the costs of its pieces
are chained first; there is at most one such crossing between two tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chatdesk.sources.storage import checkpoint_root

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
# What came before: nothing, a system turn, a user turn or an assistant turn.
STATES = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
NEVER = 1 << 30
# A turn's code: first letter of its role, and 4 if it has to go, 8 if it is cut off.
INITIALS = "sua"
LEGAL = {(0, 1), (1, 2), (2, 1)}
MUST_GO, IS_CUT = 4, 8
PRINTED = r"[^\x20\x09-\x0D]"

Vector = tuple[int, int, int, int]


def _uses(code: int, state: int, rest: Vector) -> dict[str, tuple[int, int]]:
    """Cost from here to the end, and next state, if the turn is deleted, kept or given a role."""
    found = {DELETE: (COSTS[DELETE] + rest[state], state)}
    if not code & MUST_GO:
        extra, role = CUT_OFF * bool(code & IS_CUT), NEXT_STATE[state]
        found[REROLE] = (COSTS[REROLE] + extra + rest[role], role)
        if code & 3 == role - 1:
            found[KEEP] = (extra + rest[role], role)
        elif code & 3 == state == 0:
            found[KEEP] = (extra + rest[1], 1)
    return found


@cache
def _costs(code: int, rest: Vector) -> Vector:
    """Cost to the end from each state before a turn, given those after it."""
    alone = [min(cost for cost, _ in _uses(code, s, rest).values()) for s in STATES]
    once = [COSTS[INSERT] + alone[NEXT_STATE[s]] for s in STATES]
    twice = [COSTS[INSERT] + once[NEXT_STATE[s]] for s in STATES]
    return tuple(min(NEVER, *options) for options in zip(alone, once, twice))


@cache
def _before(code: int, rest: Vector) -> Vector:
    """The same with the least cost taken off, which leaves few different vectors."""
    costs = _costs(code, rest)
    return tuple(c if c >= NEVER // 2 else c - min(costs) for c in costs)


@cache
def _edits(code: int, state: int, rest: Vector) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The ASCII-least cheapest edits up to and with a turn, with the roles they give, and the next state."""
    costs, done = _costs(code, rest), []
    while True:
        uses = _uses(code, state, rest)
        insert = COSTS[INSERT] + costs[NEXT_STATE[state]]
        for letter in sorted([*uses, INSERT]):
            if (insert if letter == INSERT else uses[letter][0]) == costs[state]:
                break
        done.append((letter, NEXT_ROLE[state] if letter in (INSERT, REROLE) else None))
        if letter != INSERT:
            return tuple(done), uses[letter][1]
        state = NEXT_STATE[state]


def cheapest_edits(codes: bytes, state: int = 0, rest: Vector = AT_END) -> tuple[list[tuple[tuple[str, str | None], ...]], int]:
    """The edits of every turn, each with those inserted before it, and the state after the last."""
    size = isqrt(len(codes)) + 1
    after: dict[int, Vector] = {}
    for first in reversed(range(0, len(codes), size)):
        after[first] = rest
        for code in reversed(codes[first : first + size]):
            rest = _before(code, rest)
    found = []
    for first, rest in reversed(after.items()):
        block, vectors = codes[first : first + size], [rest]
        for code in reversed(block[1:]):
            vectors.append(_before(code, vectors[-1]))
        for code, rest in zip(block, reversed(vectors)):
            edits, state = _edits(code, state, rest)
            found.append(edits)
    return found, state


def closing_edits(state: int) -> list[tuple[str, str]]:
    """The turns that must still be inserted at the end."""
    found = []
    while AT_END[state]:
        found.append((INSERT, NEXT_ROLE[state]))
        state = NEXT_STATE[state]
    return found


def _piece_costs(codes: bytes) -> list[int]:
    """For each state before a piece and each after it, the least cost between them."""
    columns = []
    for last in STATES:
        rest, spent = tuple(0 if s == last else NEVER for s in STATES), 0
        for code in reversed(codes):
            spent += min(_costs(code, rest))
            rest = _before(code, rest)
        columns.append([min(NEVER, spent + r) for r in rest])
    return [columns[last][s] for s in STATES for last in STATES]


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns in order over all partitions, with their first fault and code."""
    text = F.col("text")
    same = Window.partitionBy("conv_id", "digest").orderBy("turn")
    first_fault = (
        F.when(~text.rlike(PRINTED), "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    fault, initial = F.col("fault"), F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    code = (
        F.when((initial == 0) | (F.col("role") == ""), 3).otherwise(initial - 1)
        + F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", IS_CUT).otherwise(0)
    )
    keys = ["conv_id", "turn", "role", "digest", "again"]
    return (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
        .withColumn("fault", first_fault).withColumn("code", code.cast("int"))
        .withColumn("again", F.coalesce(fault == "duplicate", F.lit(False)))
        .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("digest", "again").checkpoint()
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[object, int, int]]]]:
    """Sorted rows in tables that hold all rows of their conversations, and each one's id, first and last + 1 row.

    No more is held than the longest conversation has in the partition.
    """
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> list[tuple[object, int, int]]:
        sizes = [(key, sum(1 for _ in run)) for key, run in groupby(table["conv_id"].to_pylist())]
        stops = np.cumsum([size for _, size in sizes]).tolist()
        return [(key, stop - size, stop) for (key, size), stop in zip(sizes, stops)]

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            if held[0]["conv_id"][0] != batch["conv_id"][batch.num_rows - 1]:
                table = pa.Table.from_batches(held)
                *runs, (_, last, _) = cut(table)
                yield table.slice(0, last), runs
                held = table.slice(last).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def _codes(table: pa.Table) -> bytes:
    return table["code"].to_numpy().astype(np.uint8).tobytes()


class Crossing(NamedTuple):
    """What a piece of a conversation must know of the others."""

    state: int = 0
    rest: Vector = AT_END
    closes: bool = True
    letter: int | None = None


def _crossings(rows: DataFrame) -> dict[tuple[int, object], Crossing]:
    """The pieces of conversations that lie in several partitions, by partition and conversation.

    Only the first and the last conversation of a partition can do so, which
    bounds what is gathered here.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    narrow = rows.select("conv_id", "code")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last = TaskContext.get().partitionId(), None, None
        for table, runs in _runs(batches):
            codes = _codes(table)
            first = first or (runs[0][0], codes[: runs[0][2]])
            last = (runs[-1][0], codes[runs[-1][1] :])
        for key, own in [first, last][: 0 if first is None else 1 + (first[0] != last[0])]:
            piece = {"part": part, "conv_id": key, "costs": _piece_costs(own), "letter": own[-1] & 3}
            yield pa.RecordBatch.from_pylist([piece], pa.schema([("part", pa.int64()), ("conv_id", id_type), ("costs", pa.list_(pa.int64())), ("letter", pa.int64())]))

    id_type = to_arrow_type(rows.schema["conv_id"].dataType)
    found = narrow.mapInArrow(edges, f"part long, conv_id {kind}, costs array<long>, letter long").collect()
    pieces: dict[object, list] = {}
    for piece in sorted(found, key=lambda p: p.part):
        pieces.setdefault(piece.conv_id, []).append(piece)
    chains = [chain for chain in pieces.values() if len(chain) > 1]
    after: dict[tuple[int, object], Vector] = {}
    for chain in chains:
        rest = AT_END
        for p in reversed(chain):
            after[p.part, p.conv_id] = rest
            costs = [min(p.costs[4 * s + t] + rest[t] for t in STATES) for s in STATES]
            rest = tuple(c - min(costs) for c in costs)
    if not chains:
        return {}

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for table, runs in _runs(batches):
            for key, first, stop in runs:
                if rest := after.get((part, key)):
                    states = [cheapest_edits(_codes(table)[first:stop], s, rest)[1] for s in STATES]
                    yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": key, "states": states}], pa.schema([("part", pa.int64()), ("conv_id", id_type), ("states", pa.list_(pa.int64()))]))

    leads = {(r.part, r.conv_id): r.states for r in narrow.mapInArrow(ends, f"part long, conv_id {kind}, states array<long>").collect()}
    known = {}
    for chain in chains:
        state, letter = 0, None
        for p in chain:
            known[p.part, p.conv_id] = Crossing(state, after[p.part, p.conv_id], p is chain[-1], letter)
            state, letter = leads[p.part, p.conv_id][state], p.letter
    return known


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit: conv_id, part and place (its order), turn, fault, illegal, edit, cost, role, text.

    `turns` has conv_id, turn, role and text.  Turns are taken by number, those
    without one first, and by role and digest of the text where numbers are equal.
    The first of these faults is named: blank (nothing printed), duplicate (role
    and text seen earlier in the conversation), truncated (the last printed
    character is none of `.!?`).  The first two must be deleted, and a truncated
    turn costs 1 if it stays.  `illegal` marks turns whose role can't follow the
    one before.  Deleted turns keep their text; inserted ones have an empty text
    and no number.  Null roles and texts count as empty, and a role is known by its
    first letter.  Rows without a conversation are left out.
    """
    checkpoint_root(turns.sparkSession)
    rows = _ordered(turns)
    known = _crossings(rows)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for table, runs in _runs(batches):
            codes = _codes(table)
            done = []  # owner, source row, edit, new role, cost, illegal
            for key, first, stop in runs:
                state, rest, closes, letter = known.get((part, key), Crossing())
                found, state = cheapest_edits(codes[first:stop], state, rest)
                for at, own in enumerate(found, first):
                    code = codes[at]
                    done += [(first, None, edit, role, COSTS[edit], False) for edit, role in own[:-1]]
                    edit, role = own[-1]
                    cost = COSTS[edit] + CUT_OFF * (edit != DELETE and code & IS_CUT > 0)
                    done.append((first, at, edit, role, cost, letter is not None and (letter, code & 3) not in LEGAL))
                    letter = code & 3
                done += [(first, None, edit, role, COSTS[edit], False) for edit, role in closing_edits(state) if closes]
            owner, source, edit, role, cost, illegal = map(pa.array, zip(*done), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()))
            old = table.select(["turn", "fault", "role", "text"]).take(source)
            yield from pa.table({
                "conv_id": table["conv_id"].take(owner), "part": np.full(len(done), part), "place": place + np.arange(len(done)),
                "turn": old["turn"], "fault": old["fault"], "illegal": illegal, "edit": edit, "cost": cost,
                "role": pc.coalesce(role, old["role"].combine_chunks()), "text": pc.fill_null(old["text"], ""),
            }).to_batches(10_000)
            place += len(done)

    kind = {name: rows.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return rows.mapInArrow(mend, (
        f"conv_id {kind['conv_id']}, part long, place long, turn {kind['turn']}, fault string, illegal boolean,"
        " edit string, cost long, role string, text string"
    ))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, faults, cost, the edits in order, and a digest of the result.

    Takes what `repair_conversations` returns.  `gaps` counts the numbers missing
    between the first and the last turn.  The digest is the SHA-256 of the lines
    `role:text` of all turns that remain; it is computed as the rows pass by.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    fault = F.col("fault")
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(fault == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"), F.sum("cost").alias("cost"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, edits, text, begun = None, [], hashlib.sha256(), False
        done = lambda: pa.RecordBatch.from_arrays([last, pa.array(["".join(edits)]), pa.array([text.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("conv_id", "edit", "role", "text")]
            for at, (key, edit, role, own) in enumerate(zip(*columns)):
                if last is None or key != last[0].as_py():
                    if last is not None:
                        yield done()
                    last, edits, text, begun = batch["conv_id"].slice(at, 1), [], hashlib.sha256(), False
                edits.append(edit)
                if edit != DELETE:
                    text.update(f"{chr(10) * begun}{role}:{own}".encode("utf-8", "surrogatepass"))
                    begun = True
        if last is not None:
            yield done()

    kind = repaired.schema["conv_id"].dataType.simpleString()
    digests = (
        repaired.select("conv_id", "part", "place", "edit", "role", F.when(F.col("edit") != DELETE, F.col("text")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
        .drop("part", "place").mapInArrow(digest, f"conv_id {kind}, audit string, repaired_sha256 string")
    )
    return counts.join(digests, "conv_id")
