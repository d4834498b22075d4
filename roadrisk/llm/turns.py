"""Repair of damaged conversations by the cheapest edits that give them a legal order of roles.

A conversation is legal if it is empty, or an optional system turn followed by
pairs of a user and an assistant turn. The cheapest edits are found by
iterative-deepening A*: a depth-first search under a rising cost bound, which
remembers for every state it failed from how much that state costs at least.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
#: Where a role's initial leads from each state; a state is the initial before it, or nothing at the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
MARK = re.compile(r"[^\x20\x09-\x0D]")
LAST_MARK = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of every (role, text) turn: blank, duplicate of an earlier one, truncated or sound."""
    seen, out = set(), []
    for turn in turns:
        last = LAST_MARK.search(turn[1]) if MARK.search(turn[1]) else None
        out.append(BLANK if last is None else DUPLICATE if turn in seen else SOUND if last[0] in ".!?" else TRUNCATED)
        seen.add(turn)
    return "".join(out)


def _edits(initial: str, fault: str, state: str) -> Iterator[tuple[str, int, int, str]]:
    """The edits possible before or on a turn in ASCII order: letter, cost, turns used up, next state."""
    wanted = FOLLOWING[state][-1]
    if fault:
        yield DELETE, COSTS[DELETE], 1, state
    yield INSERT, COSTS[INSERT], 0, wanted
    if fault in (TRUNCATED, SOUND):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial and initial in FOLLOWING[state]:
            yield KEEP, COSTS[KEEP] + extra, 1, initial
        yield REROLE, COSTS[REROLE] + extra, 1, wanted


@lru_cache(maxsize=2**16)
def cheapest_edits(initials: tuple[str, ...], marks: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair, the ASCII-least one of several; ``marks`` are the turns' faults."""
    n = len(initials)
    # What the turns from each one on cost at least, whatever the order of roles.
    rest = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (0 if marks[i] == SOUND and initials[i] in ROLES.keys() | {"s"}
                                 else 1 if marks[i] == SOUND else COSTS[DELETE])
    failed: dict[tuple[int, str], int] = {}

    def options(i: int, state: str) -> list[tuple[str, int, int, str]]:
        return list(_edits(initials[i], marks[i], state) if i < n else _edits("", "", state))

    bound = rest[0]
    while True:
        # Frames of the search: turn, state, budget left, edits, the edit being tried, the least cost seen.
        frames, edits = [[0, "", bound, options(0, ""), 0, None]], []
        while frames:
            i, state, budget, moves, tried, least = frame = frames[-1]
            if i == n and state in COMPLETE:
                return bound, "".join(edits)
            if tried == len(moves):
                failed[i, state] = least
                frames.pop()
                if edits:
                    edits.pop()
                continue
            letter, cost, used, after = moves[tried]
            need = cost + failed.get((i + used, after), rest[i + used])
            if need > budget:
                frame[4], frame[5] = tried + 1, need if least is None else min(least, need)
            else:
                edits.append(letter)
                frames.append([i + used, after, budget - cost, options(i + used, after), 0, None])
        bound = failed[0, ""]


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits; inserted and relabelled turns take the role that the order asks for."""
    out, state, left = [], "", iter(turns)
    for edit in edits:
        role, text = next(left) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        state = role[:1] if edit == KEEP else FOLLOWING[state][-1]
        out.append((role if edit == KEEP else ROLES[state], text))
    return out


def _repair(places: list[int | None], turns: list[tuple[str, str]]) -> dict:
    initials, marks = tuple(role[:1] for role, _ in turns), faults(turns)
    cost, edits = cheapest_edits(initials, marks)
    known = {p for p in places if p is not None}
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            "blank": marks.count(BLANK), "duplicate": marks.count(DUPLICATE), "truncated": marks.count(TRUNCATED),
            "illegal": sum(pair not in legal for pair in zip(initials, initials[1:])),
            "cost": cost, "audit": edits,
            "repaired": [{"role": r, "text": t} for r, t in apply_edits(turns, edits)]}


def _repair_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": conversation, **_repair([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])}
                for conversation, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the repaired turns.

    Turns are ordered by ``turn`` (nulls first), then role and text. A turn is
    blank, a duplicate (role and text seen earlier) or truncated (it does not
    end in ``.``, ``!`` or ``?``); the first that holds counts. ``gaps`` is the
    number of turn numbers missing between the first and the last, ``illegal``
    the number of neighbouring turns in a wrong order. Blank and duplicate turns
    are deleted (cost 2). Other turns may be kept, get another role (1) or be
    deleted; a truncated one that stays costs 5, and so does an inserted empty
    turn. ``audit`` spells the edits: D, I, K and R. A null role or text counts
    as empty, and an empty role cannot be kept. A conversation is one row, so
    its turns must fit in memory; an empty table gives an empty result.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    rows = conversations.select(F.col("conv_id").cast("long"), turn.alias("_turn"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return grouped.mapInArrow(lambda batches: _repair_batches(batches, schema), f"conv_id long, {REPAIRED}")


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of ``repair_conversations`` with the SHA-256 of the repaired turns, ``role:text`` line by line."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
