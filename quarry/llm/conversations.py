"""Repair the structure of chat conversations with the fewest and mildest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  The cheapest edits come from a
dynamic program over the state reached (start, after system, after user, after
assistant).  What matters of a row is one symbol, its role and fault; equal
neighbours form a run.  The least cost of going through a row from any state to
any other is a min-plus matrix, so a run is passed with the powers of one
matrix, each made once.  The single edits follow from the costs afterwards, by
halving each power down to single rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that must come next, unless a system turn opens the conversation.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: From each state, the cost of the turns to be added at the end.
END_COSTS = (0, 2 * INSERT, INSERT, 0)
NEVER = float("inf")
LONGEST_POWER = 12
OUTPUT_ROWS, OUTPUT_CHARACTERS = 1_000, 4_000_000

SPACES = " \t\n\v\f\r"
Costs = tuple[float, float, float, float]


def damage(conversations: DataFrame) -> DataFrame:
    """The rows with the faults of careless exports, chosen by the CRC-32 of ``conv_id:turn``, and ``copies`` of each (0: lost).

    A null role or text counts as one space, as does a null in ``conv_id:turn``.
    """
    shown = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn")]
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        (F.crc32(F.concat_ws(":", *shown).cast("binary")) % 20).alias("_fault"))
    text = F.when(F.col("_fault") == 1, "").when(F.col("_fault") == 2, F.regexp_replace("text", "[.!?]", "")).otherwise(F.col("text"))
    copies = F.when(F.col("_fault") == 0, 0).when(F.col("_fault") == 3, 2).otherwise(1)
    return rows.select("conv_id", "turn", F.when(F.col("_fault") == 4, "user").otherwise(F.col("role")).alias("role"), text.alias("text"), copies.alias("copies"))


def _may_keep(state: int, symbol: str) -> int | None:
    """The state after a row that stays as it is, or None where its role is out of place."""
    to = INITIALS.get(symbol.lower())
    return to if to == NEXT[state] or (state == START and to == SYSTEM) else None


def _step(symbol: str) -> list[list[float]]:
    """step[p][q]: least cost from state p through one row to state q, turns added before the row included.

    A symbol is the initial of the role, ``o`` for another role, in upper case
    for a row that breaks off; ``x`` marks a row that must go.
    """
    extra, step = UNFINISHED * symbol.isupper(), []
    for start in range(4):
        costs, state = [NEVER] * 4, start
        for added in range(4):
            costs[state] = min(costs[state], added * INSERT + DELETE)
            if symbol != "x":
                keep, rerole = _may_keep(state, symbol), NEXT[state]
                costs[rerole] = min(costs[rerole], added * INSERT + REROLE + extra)
                if keep is not None:
                    costs[keep] = min(costs[keep], added * INSERT + extra)
            state = NEXT[state]
        step.append(costs)
    return step


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> list[list[float]]:
    """Least costs through 2**exponent rows with this symbol."""
    if exponent == 0:
        return _step(symbol)
    half = _power(symbol, exponent - 1)
    return [[min(half[p][r] + half[r][q] for r in range(4)) for q in range(4)] for p in range(4)]


@lru_cache(maxsize=100_000)
def _before(symbol: str, exponent: int, after: Costs) -> tuple[float, Costs]:
    """The costs to the end from before 2**exponent rows, given those after them, as the least and what each state costs more."""
    costs = [min(through + rest for through, rest in zip(row, after)) for row in _power(symbol, exponent)]
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=20_000)
def _edits(symbol: str, exponent: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits through 2**exponent rows from ``state``, the first by the alphabet of the cheapest, and the state that they lead to."""
    if exponent:
        half = exponent - 1
        first, state = _edits(symbol, half, state, _before(symbol, half, after)[1])
        second, state = _edits(symbol, half, state, after)
        return first + second, state
    least, more = _before(symbol, 0, after)
    edits = ""
    while True:
        left = least + more[state]
        if DELETE + after[state] == left:
            return edits + "D", state
        if INSERT + least + more[NEXT[state]] == left:
            edits, state = edits + "I", NEXT[state]
            continue
        keep = _may_keep(state, symbol)
        if keep is not None and UNFINISHED * symbol.isupper() + after[keep] == left:
            return edits + "K", keep
        return edits + "R", NEXT[state]


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) that make rows sound, given as runs of (symbol, length)."""
    pieces = []
    for symbol, length in runs:
        pieces += [(symbol, LONGEST_POWER)] * (length >> LONGEST_POWER)
        pieces += [(symbol, e) for e in reversed(range(LONGEST_POWER)) if length >> e & 1]
    cost, after, ahead = 0, END_COSTS, []
    for piece in reversed(pieces):
        ahead.append(after)
        least, after = _before(*piece, after)
        cost += least
    cost, state, edits = cost + after[START], START, []
    for piece in pieces:
        made, state = _edits(*piece, state, ahead.pop())
        edits.append(made)
    return int(cost), "".join(edits) + "I" * (END_COSTS[state] // INSERT)


def _streamed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(batch[c].array for c in batch)))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """For each conversation the number of faults and the cheapest edits: gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``rows`` has conv_id, turn, role, text and ``copies`` (how often the row
    stands there; a conversation with no copies at all has zeros and no edits).
    Rows are taken by turn, nulls first, those of one turn by role and then by
    the digest of the text.  A task reads a conversation as a stream of its
    distinct rows without their texts, and holds a few bytes for each.
    """
    text = F.rtrim("text", F.lit(SPACES))
    fault = F.when(text == "", "blank").when(~text.rlike(r"[.!?]\z"), "truncated").otherwise("")
    marked = rows.select("conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), fault.alias("fault"), "copies")
    counted = marked.groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.sum("copies").alias("copies"))
    first = counted.where("copies > 0").groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    seen = ~F.col("turn").eqNullSafe(F.col("first.turn"))
    ordered = counted.join(first, same, "left").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string").alias("shown"), F.substring("role", 1, 1).alias("initial"), "fault", seen.alias("seen"),
        "copies", "turn", "role", "digest").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, out = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"], []
        for conv_id, group in groupby(_streamed(batches), key=lambda row: row[0]):
            faults, illegal, before = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
            lowest = highest = None
            turns, runs = 0, []
            for _, turn, initial, fault, seen, copies in group:
                if not copies:
                    continue
                if turn is not None and turn != highest:
                    lowest, highest, turns = lowest or turn, turn, turns + 1
                known = initial if initial in INITIALS else "o"
                again = copies if seen else copies - 1
                parts = [("x", copies)] if fault == "blank" else [("x", again)] if seen else [(known.upper() if fault else known, 1), ("x", again)]
                if fault == "blank":
                    faults["blank"] += copies
                else:
                    faults["duplicate"] += again
                    faults["truncated"] += bool(fault) and not seen
                illegal += copies - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
                before = initial
                for symbol, length in parts:
                    if runs and runs[-1][0] == symbol:
                        runs[-1] = symbol, runs[-1][1] + length
                    elif length:
                        runs.append((symbol, length))
            gaps = int(highest) - int(lowest) + 1 - turns if turns else 0
            out.append((conv_id, gaps, *faults.values(), illegal, *cheapest_edits(runs)))
            if len(out) >= OUTPUT_ROWS:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    schema = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = ordered.drop("turn", "role", "digest").mapInPandas(plan, schema)
    return plans.withColumn("conv_id", F.col("conv_id").cast("long"))


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, edit, role and text of every turn that they have now.

    ``rows`` and ``plans`` are as in :func:`plan_repairs`.  The turns of a
    conversation lie together and in order.  An added turn has an empty text.
    """
    plan = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(1).alias("copies"))
    told = rows.where("copies > 0").select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "copies").unionByName(plan)
    order = ["conv_id", "kind", "turn", "role", "_digest"]
    ordered = told.withColumn("_digest", F.sha2("text", 256)).repartition("conv_id").sortWithinPartitions(*order)
    ordered = ordered.select(F.col("conv_id").cast("string"), "kind", "role", "text", "copies")

    def edited(group: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, _, _, audit, _ = next(group)
        state, at = START, 0
        for _, _, role, text, copies in group:
            for _ in range(copies):
                while audit[at] == "I":
                    state, at = NEXT[state], at + 1
                    yield conv_id, "I", ROLES[state], ""
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = INITIALS[role[0]]
                elif edit == "R":
                    state = NEXT[state]
                if edit != "D":
                    yield conv_id, edit, role if edit == "K" else ROLES[state], text
        for _ in audit[at:]:
            state = NEXT[state]
            yield conv_id, "I", ROLES[state], ""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, out, size = ["conv_id", "edit", "role", "text"], [], 0
        for _, group in groupby(_streamed(batches), key=lambda row: row[0]):
            for row in edited(group):
                out.append(row)
                size += len(row[3])
                if len(out) >= OUTPUT_ROWS or size >= OUTPUT_CHARACTERS:
                    yield pd.DataFrame(out, columns=names)
                    out, size = [], 0
        if out:
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(apply, "conv_id string, edit string, role string, text string").withColumn("conv_id", F.col("conv_id").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as ``digest``; ``turns`` has each conversation together and in order."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conv_id, group in groupby(_streamed(batches), key=lambda row: row[0]):
            whole, between = sha256(), ""
            for _, role, text in group:
                whole.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
                between = "\n"
            out.append((conv_id, whole.hexdigest()))
            if len(out) >= OUTPUT_ROWS:
                yield pd.DataFrame(out, columns=["conv_id", "digest"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "digest"])

    found = turns.select(F.col("conv_id").cast("string"), "role", "text").mapInPandas(digests, "conv_id string, digest string")
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))
