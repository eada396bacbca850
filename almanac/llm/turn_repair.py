"""Repair of conversations whose turns were lost, cut, repeated or given to the wrong role.

A sound conversation is an optional system turn, then user and assistant turns by turns, ending
with the assistant. Each turn may be kept, given another role or deleted, and empty turns may be
inserted, each at a cost. The cheapest edits are found by divide and conquer: cost vectors over
four states (nothing yet, after a system, user or assistant turn) run forward over the
first half of the turns and backward over the second. They meet in the middle, where the state with the
least sum is where a cheapest repair crosses; both halves are then solved alike. So no table of all turns and
states is kept. Each cost carries the rank of its edits' initials among the four
states, so of equally cheap repairs the one whose initials come first in ASCII order is found.

A conversation's turns enter this as one letter each; their texts stay in the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

_BEGIN, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_NEXT = {_BEGIN: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: A turn's letter is its role's initial (``o`` for others), in upper case if it is truncated. ``x`` must go.
_GONE, _END = "x", "$"

Step = tuple[int, int, int, str]


def _steps(letter: str) -> Iterator[Step]:
    """(state before, state after, cost, initials) of all ways to take a turn, with the turns inserted before it."""
    for before in _STATES:
        state, inserted = before, ""
        for _ in range(3):  # two inserted turns lead round to where they began
            cost = COSTS[INSERT] * len(inserted)
            if letter == _END:
                if state in (_BEGIN, _ASSISTANT):
                    yield before, _BEGIN, cost, inserted
            else:
                yield before, state, cost + COSTS[DELETE], inserted + DELETE
                if letter != _GONE:
                    more = cost + TRUNCATED_COST * letter.isupper()
                    after = _AFTER.get(letter.lower())
                    if after == _NEXT[state] or (after == _SYSTEM and state == _BEGIN):
                        yield before, after, more + COSTS[KEEP], inserted + KEEP
                    yield before, _NEXT[state], more + COSTS[REROLE], inserted + REROLE
            state, inserted = _NEXT[state], inserted + INSERT


_STEPS = {letter: list(_steps(letter)) for letter in "suaoSUAOx$"}

#: Per state (cost, rank of the initials among the states'), where it can be reached.
Vector = dict[int, tuple[int, int]]


def _ranked(best: dict[int, tuple]) -> Vector:
    order = {key: rank for rank, key in enumerate(sorted({found[1:] for found in best.values()}))}
    return {state: (found[0], order[found[1:]]) for state, found in best.items()}


def _forward(letters: str, start: int) -> Vector:
    costs: Vector = {start: (0, 0)}
    for letter in letters:
        best: dict[int, tuple] = {}
        for before, after, cost, initials in _STEPS[letter]:
            if before in costs:
                found = (costs[before][0] + cost, costs[before][1], initials)
                best[after] = min(best.get(after, found), found)
        costs = _ranked(best)
    return costs


def _backward(letters: str, end: int) -> Vector:
    costs: Vector = {end: (0, 0)}
    for letter in reversed(letters):
        best: dict[int, tuple] = {}
        for before, after, cost, initials in _STEPS[letter]:
            if after in costs:
                found = (costs[after][0] + cost, initials, costs[after][1])
                best[before] = min(best.get(before, found), found)
        costs = _ranked(best)
    return costs


def _solve(letters: str, start: int, end: int) -> tuple[int, str]:
    if len(letters) == 1:
        return min((cost, initials) for before, after, cost, initials in _STEPS[letters] if (before, after) == (start, end))
    half = len(letters) // 2
    first, second = _forward(letters[:half], start), _backward(letters[half:], end)
    crossing = min(
        first.keys() & second.keys(), key=lambda s: (first[s][0] + second[s][0], first[s][1], second[s][1])
    )
    left, right = _solve(letters[:half], start, crossing), _solve(letters[half:], crossing, end)
    return left[0] + right[0], left[1] + right[1]


@lru_cache(maxsize=10_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns given by their letters."""
    return _solve(letters + _END, _BEGIN, _BEGIN)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(letters) for letters in batch.column("letters").to_pylist()]
        added = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cost", "audit"])


def _numbered(conversations: DataFrame) -> DataFrame:
    """Turns with their number in the conversation and their first fault."""
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("initial", F.substring("role", 1, 1))
    rows = rows.select("*", F.row_number().over(in_order).alias("n"), F.lag("initial").over(in_order).alias("_before"))
    return rows.withColumn("fault", fault)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``conversations`` has conv_id, turn, role and text; other columns are not read. Turns go by
    number, null first, ties by role and text; null roles and texts are empty. Rows with a null conv_id form
    one conversation. Columns: ``gaps`` (turn numbers that are missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault: no text, role and text as in an
    earlier turn, no full stop at the end), ``illegal`` (neighbours whose roles do not follow each
    other), ``cost`` and ``audit`` (initials of the edits: Keep, Rerole, Delete, Insert). An empty table gives an
    empty result.
    """
    rows = _numbered(conversations)
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    follows = F.concat("_before", "initial").isin("su", "ua", "au")
    audits = rows.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if((F.col("n") > 1) & ~follows).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", letter.alias("l")))), lambda x: x.l), "").alias("letters"),
    )
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in audits.schema) + ", cost long, audit string"
    return audits.mapInArrow(_edits, kind).drop("letters")


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, n, role, text) of the repaired conversations, numbered from 1. ``audits`` is what
    :func:`audit_conversations` found. A conversation of which nothing is left has no rows."""
    edits = F.filter(F.split("audit", ""), lambda e: e != "")
    steps = audits.select("conv_id", F.posexplode(edits).alias("place", "edit"))
    until = Window.partitionBy("conv_id").orderBy("place")
    steps = steps.select(
        "conv_id",
        "edit",
        F.count_if(F.col("edit") != DELETE).over(until).alias("position"),
        F.count_if(F.col("edit") != INSERT).over(until).alias("n"),
    ).where(F.col("edit") != DELETE)
    own = F.when(steps.edit != INSERT, steps.n)  # an inserted turn has no row of its own
    rows = _numbered(conversations).select(F.col("conv_id").alias("_conv"), F.col("n").alias("_n"), "role", "text", "initial")
    turns = steps.join(rows, steps.conv_id.eqNullSafe(rows._conv) & (own == rows._n), "left")
    # After a system turn, which can only come first, users have the even places.
    first = F.first(F.when(F.col("edit") == KEEP, F.col("initial"))).over(Window.partitionBy("conv_id").orderBy("position"))
    turns = turns.withColumn("_user", F.when(first == "s", 0).otherwise(1))
    role = F.when(F.col("position") % 2 == F.col("_user"), "user").otherwise("assistant")
    return turns.select(
        "conv_id",
        F.col("position").alias("n"),
        F.when(F.col("edit") == KEEP, F.col("role")).otherwise(role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """:func:`audit_conversations` with ``repaired_sha256``, the digest of the repaired turns (role, colon
    and text each, joined by line ends), for every conv_id in ``expected``. One without rows has zeros and
    empty texts."""
    audits = audit_conversations(conversations)
    line = F.struct("n", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = repaired_turns(conversations, audits).groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    lines = lines.select(F.col("conv_id").alias("_repaired"), F.array_join("lines.line", "\n").alias("repaired"))
    ids = expected.select(F.col("conv_id").alias("_id")).distinct()
    found = ids.join(audits, ids._id.eqNullSafe(audits.conv_id), "left")
    found = found.join(lines, found._id.eqNullSafe(lines._repaired), "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        F.col("_id").alias("conv_id"),
        *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
    )
