"""Cheapest repair of a conversation's turn order, by depth-first branch and bound.

A sound conversation is empty or has an optional system turn, then user and
assistant turns by turns, the assistant last.  Every turn is kept, given the other
role or deleted, and empty turns may be inserted.  The search walks through the
turns with an explicit stack.  A bound on what the remaining turns cost at least
picks the branch to follow; branches that can't beat the best repair found so
far, or that reach a place at no less than an earlier branch, are cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import text_batches

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# What may follow the beginning (empty), a system, a user and an assistant turn, and where a conversation may end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none (empty)."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


@cache
def edits(last: str, initial: str, fault: str) -> tuple[tuple[str, int, str], ...]:
    """What can be done with a turn after a turn of role ``last``: (edit, cost, role that is last then)."""
    options = [(DELETE, COST[DELETE], last)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if initial and initial in NEXT[last]:
            options.append((KEEP, COST[KEEP] + extra, initial))
        options += [(REROLE, COST[REROLE] + extra, role) for role in NEXT[last] if role in ROLES]
    return tuple(options)


@cache
def insertions(last: str) -> tuple[tuple[str, int, str], ...]:
    return tuple((INSERT, COST[INSERT], role) for role in NEXT[last] if role in ROLES)


def suffix_bounds(turns: list[tuple[str, str]]) -> list[dict[str, float]]:
    """For each place and last role, what the turns from there on cost at least."""
    bounds = []
    after = None
    for turn in [None, *reversed(turns)]:
        if turn is None:
            least = {last: 0.0 if last in ENDS else math.inf for last in NEXT}
        else:
            least = {last: min(cost + after[role] for _, cost, role in edits(last, *turn)) for last in NEXT}
        # Up to two insertions lead from any role to any other that can be reached.
        for _ in range(2):
            least = {last: min([least[last], *(cost + least[role] for _, cost, role in insertions(last))]) for last in NEXT}
        bounds.append(least)
        after = least
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of repairing turns (initial of the role, fault), and the edits' initials.

    Of equally cheap repairs, the one whose initials come first in ASCII order.
    """
    bounds = suffix_bounds(turns)
    reached: list[dict[str, float]] = [{} for _ in bounds]
    best, audit = math.inf, ""
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        place, last, cost, depth, edit = stack.pop()
        # Branches with equal bounds come in ASCII order, so a later one must be cheaper.
        if cost + bounds[place][last] >= best or cost >= reached[place].get(last, math.inf):
            continue
        reached[place][last] = cost
        del path[max(depth - 1, 0):]
        path.append(edit)
        if place == len(turns) and last in ENDS:
            best, audit = cost, "".join(path)
            continue
        here = [(cost + price + bounds[place][role], edit, place, role, cost + price) for edit, price, role in insertions(last)]
        if place < len(turns):
            here += [(cost + price + bounds[place + 1][role], edit, place + 1, role, cost + price)
                     for edit, price, role in edits(last, *turns[place])]
        # The most promising branch goes on top of the stack.
        stack += [(place, role, price, depth + 1, edit) for _, edit, place, role, price in sorted(here, reverse=True)]
    return int(best), audit


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits in ``audit``."""
    repaired, left, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            last = next(r for r in NEXT[last] if r in ROLES)
            role = ROLES[last]
        last = role[0]
        repaired.append((role, text))
    return repaired


def repair(turns: DataFrame) -> DataFrame:
    """Repairs conversations given as rows (conv_id, turn, role, text).

    Returns one row per conversation: conv_id; gaps (turn numbers missing
    between the lowest and the highest); blank, duplicate and truncated (turns
    whose first fault it is: no text, role and text said before, text that
    doesn't end with ``.``, ``!`` or ``?``); illegal (neighbours whose roles
    can't follow each other); cost and audit (initials of the edits: Keep,
    Rerole, Delete, Insert); and repaired, an array of role and text.

    Turns are taken in order of their number, null first, then of role and
    text.  A null role or text counts as empty.  A role counts by its first
    letter; an empty one fits nowhere.  Blank and repeated turns are always
    deleted.  Repeated rows are repeated turns, and other columns are ignored.
    A conversation, with its texts, must fit in one row.
    """
    text_batches(turns.sparkSession)
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.select("conv_id", said.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired array<struct<role:string,text:string>>")
    def judge(conversations: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in conversations:
            rows = []
            for conversation in batch:
                said = [(turn["role"], turn["text"]) for turn in conversation]
                found = faults(said)
                initials = [role[:1] for role, _ in said]
                cost, audit = cheapest_edits(list(zip(initials, found)))
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                rows.append((*(found.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                             [{"role": role, "text": text} for role, text in apply_edits(said, audit)]))
            yield pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    numbers = F.filter(F.array_distinct("said.turn"), lambda turn: turn.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    return whole.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), judge("said").alias("found")).select(
        "conv_id", "gaps", "found.*")
