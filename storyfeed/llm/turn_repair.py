"""Conversations brought back to strict turns with as few edits as possible.

A chat model learns from an optional system turn followed by user and
assistant turns in pairs.  The cheapest edits that give this form come from
dynamic programming over the turns: what each place costs from there to the
end.  These cost vectors are kept only at every square root of n turns, on the
way back; on the way forward each block's vectors are worked out again and the
edits are read off.  So a conversation takes one byte per turn in its task.

Texts are not needed for that.  They pass by afterwards, sorted, behind the
edits of their conversation, and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.session import ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_SPACES = " \t\n\x0b\x0c\r"

# Initials of the roles that a repaired conversation may have; any other is OTHER.
INITIALS = "sua"
OTHER = len(INITIALS)

# Places in a repaired conversation: at its start, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The place after a kept turn, by the place before it and its role's initial.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The place after a turn that is inserted or given a new role: the place before decides which.
MADE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What is left to insert at the end, from each place.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, int, int, int]


def _turn_costs(code: int, after: Costs, place: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, next place, cost to the end)`` of what can be done with a turn at a place, in ASCII order."""
    initial, fault = f"{INITIALS} "[code >> 2], code & 3
    yield DELETE, place, DELETE_COST + after[place]
    if fault in (SOUND, TRUNCATED):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        kept = KEPT[place].get(initial)
        if kept is not None:
            yield KEEP, kept, more + after[kept]
        yield REROLE, MADE[place], more + REROLE_COST + after[MADE[place]]


def costs_before(code: int, after: Costs) -> Costs:
    """The least cost to the end from each place before a turn, given those after it."""
    best = [min(cost for _, _, cost in _turn_costs(code, after, place)) for place in range(4)]
    for _ in range(3):  # insertions before the turn follow each other at most that often
        best = [min(best[place], INSERT_COST + best[MADE[place]]) for place in range(4)]
    return tuple(best)


def turn_code(initial: str, fault: int) -> int:
    """What repairing needs to know of a turn, in one byte."""
    return 4 * (INITIALS.index(initial) if initial and initial in INITIALS else OTHER) + fault


def cheapest_edits(codes: bytes | bytearray) -> tuple[int, str]:
    """The least cost of repairing a conversation of these :func:`turn_code`, and the ASCII-least edits that have it."""
    width = isqrt(len(codes)) + 1
    costs, checkpoints = AT_END, {}
    for k in range(len(codes) - 1, -1, -1):
        if (k + 1) % width == 0 or k + 1 == len(codes):
            checkpoints[k // width] = costs  # what follows the block's last turn
        costs = costs_before(codes[k], costs)
    total, place, edits = costs[START], START, []
    for block in range(-(-len(codes) // width)):
        own = codes[block * width : (block + 1) * width]
        ahead = [checkpoints[block]]
        for code in reversed(own):
            ahead.append(costs_before(code, ahead[-1]))
        for code in own:
            now, after = ahead.pop(), ahead[-1]
            while True:
                tight = {edit: to for edit, to, cost in _turn_costs(code, after, place) if cost == now[place]}
                inserted = now[place] == INSERT_COST + now[MADE[place]]
                if inserted and DELETE not in tight:
                    place = MADE[place]
                    edits.append(INSERT)
                    continue
                edit = min(tight)
                place = tight[edit]
                edits.append(edit)
                break
    while AT_END[place]:
        place = MADE[place]
        edits.append(INSERT)
    return total, "".join(edits)


def apply_edits(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` turns that the edits leave of ``turns``."""
    place = START
    for edit in edits:
        role, text = next(turns) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit == KEEP:
            place = KEPT[place][role[:1]]
        else:
            place = MADE[place]
            role = ROLES[place]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(first, 256).columns))


def _conversations(schema: pa.Schema, judge: Callable[[object, Iterator[tuple]], tuple]) -> Callable:
    """A task that gives one row per run of equal first columns: what ``judge`` makes of the run, which it reads once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for conversation, own in groupby(_rows(batches), key=lambda row: row[0]):
            done.append(judge(conversation, own))
            if len(done) == 1024:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
                done = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)

    return run


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_FOUND = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string())])
_REPAIRED = _FOUND.append(pa.field("repaired_sha256", pa.string()))


def _examine(conversation: int | None, rows: Iterator[tuple]) -> tuple:
    """Counts and edits of one conversation's ``(conv_id, turn, initial, fault)`` rows; a row without an initial is no turn."""
    codes, faults, illegal, before = bytearray(), [0] * 4, 0, None
    low = high = None
    distinct = 0
    for _, turn, initial, fault in rows:
        if initial is None:
            continue
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        faults[fault] += 1
        codes.append(turn_code(initial, fault))
    gaps = 0 if low is None else high - low + 1 - distinct
    total, edits = cheapest_edits(codes)
    return (conversation, gaps, *faults[1:], illegal, total, edits)


def _digest(conversation: int | None, rows: Iterator[tuple]) -> tuple:
    """The counts and edits that lead a conversation's rows, with the SHA-256 of its repaired turns."""
    found = next(rows)[3]
    digest, joint = hashlib.sha256(), b""
    for role, text in apply_edits(found["audit"], ((role, text) for _, role, text, _ in rows)):
        digest.update(joint + f"{role}:{text}".encode())
        joint = b"\n"
    return (conversation, *(found[c] for c in _COUNTS), found["audit"], digest.hexdigest())


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults, and the edits that mend it.

    Turns are taken by ``turn``, those without one first; ties by role and
    text.  ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` (the last character isn't ``.``, ``!`` or ``?``) count turns
    by their first fault, ``illegal`` the neighbours whose roles don't follow
    each other, and ``gaps`` the missing numbers.  ``audit`` has a letter per
    edit: Delete, Insert, Keep or Rerole.  ``repaired_sha256`` covers what
    the edits leave, as lines of ``role:text``.

    A null role or text counts as one space.  Rows without a ``conv_id`` form
    a conversation of their own.  Conversations that only ``conversations``
    lists, a table with a ``conv_id``, have zeros and no edits.  Other columns
    are ignored.  Each conversation passes through one task as a stream.
    """
    ship_package(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    listed = rows if conversations is None else rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)

    body = F.rtrim("text", F.lit(_SPACES))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = F.when(body == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    told = listed.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
    told = told.sortWithinPartitions("conv_id", "turn", "role", "text")
    told = told.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).fillna(SOUND, "fault")
    found = told.mapInArrow(_conversations(_FOUND, _examine), _ddl(_FOUND))

    nothing = F.lit(None)
    led = found.select("conv_id", F.struct(*_COUNTS, "audit").alias("found"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), nothing.cast("string").alias("text"))
    behind = led.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    behind = behind.sortWithinPartitions("conv_id", F.col("found").isNull(), "turn", "role", "text").select("conv_id", "role", "text", "found")
    return behind.mapInArrow(_conversations(_REPAIRED, _digest), _ddl(_REPAIRED))


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)
