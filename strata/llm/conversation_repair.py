"""Repair conversations whose turns are missing, repeated, blank or given to the wrong speaker.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn. The cheapest edits that make one are found in two steps.
First, the least cost from each state (rows read, last speaker) to the end.
Edits that lie on a cheapest way form a graph, and many ways may tie. Second,
these edits are ranked by their first 1, 2, 4, ... letters: an edit's next rank
comes from its own and that of the edit its pointer reaches, and the pointers
then double. The best edit at the start leads through the doubled pointers
along the way whose letters come first. All conversations of a batch are ranked
together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import per_batch

RELABEL, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

WHITE = " \t\n\v\f\r"

# What was written last: nothing, a system turn, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The only speaker who may come next, besides a system turn at the start.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

REPAIR = (
    "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
    "turns:array<struct<role:string,text:string>>>"
)


@dataclass
class Checked:
    """The rows of a conversation, each with its first fault, and the least cost from each (row, state) to the end."""

    rows: list[tuple[str, str]]
    faults: list[str]
    costs: list[list[float]]


def find_faults(rows: list[tuple[str, str]]) -> list[str]:
    """Each row's first fault: blank, duplicate (of an earlier row), truncated (no final stop) or none."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        if not end:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if end in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def kept_state(role: str, state: int) -> int | None:
    """The state after a row kept as it is, or None where its role can't follow."""
    if role[:1] == "s":
        return SYSTEM if state == NOTHING else None
    return NEXT[state] if role[:1] == NAMES[NEXT[state]][0] else None


def check(rows: list[tuple[str, str]]) -> Checked:
    """Find the faults of a conversation and, from its end back, the least costs."""
    faults = find_faults(rows)
    costs = [_with_inserts([0, math.inf, math.inf, 0])]
    for (role, _), fault in zip(reversed(rows), reversed(faults)):
        after, own = costs[-1], []
        for state in range(4):
            least = DELETE + after[state]
            if fault not in ("blank", "duplicate"):
                extra = CUT_SHORT * (fault == "truncated")
                least = min(least, extra + RELABEL + after[NEXT[state]])
                if (kept := kept_state(role, state)) is not None:
                    least = min(least, extra + after[kept])
            own.append(least)
        costs.append(_with_inserts(own))
    return Checked(rows, faults, costs[::-1])


def _with_inserts(own: list[float]) -> list[float]:
    """The least costs where turns may also be inserted before going on; two in a row at most can pay."""
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return [min(own[NOTHING], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant]


def cheapest_edits(found: Checked) -> list[tuple[int, int, int]]:
    """The edits on cheapest ways as (state before, letter, state after); a state is numbered 4 * row + speaker."""
    edits = []
    for at, costs in enumerate(found.costs):
        for state, cost in enumerate(costs):
            if cost == math.inf:
                continue
            if cost == INSERT + costs[NEXT[state]]:
                edits.append((4 * at + state, ord("I"), 4 * at + NEXT[state]))
            if at == len(found.rows):
                continue
            after, fault = found.costs[at + 1], found.faults[at]
            if cost == DELETE + after[state]:
                edits.append((4 * at + state, ord("D"), 4 * at + 4 + state))
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_SHORT * (fault == "truncated")
            if cost == extra + RELABEL + after[NEXT[state]]:
                edits.append((4 * at + state, ord("R"), 4 * at + 4 + NEXT[state]))
            kept = kept_state(found.rows[at][0], state)
            if kept is not None and cost == extra + after[kept]:
                edits.append((4 * at + state, ord("K"), 4 * at + 4 + kept))
    return edits


def least_ways(graphs: list[list[tuple[int, int, int]]]) -> list[str]:
    """For graphs of edits without cycles, the letters of the way from state 0 that come first in ASCII order.

    No two edits from one state have the same letter.
    """
    first_state = np.cumsum([0, *(max((max(a, b) for a, _, b in graph), default=0) + 1 for graph in graphs)])
    sizes = [len(graph) for graph in graphs]
    edits = np.array([edit for graph in graphs for edit in graph], "i8").reshape(-1, 3)
    shift = np.repeat(first_state[:-1], sizes)
    source, letter, target = edits[:, 0] + shift, edits[:, 1], edits[:, 2] + shift
    order = np.lexsort((letter, source))
    source, letter, target = source[order], letter[order], target[order]
    # The end is one more edit, which ranks before all others and leads to itself.
    end = len(edits)
    rank = np.append(letter, 0)
    best = np.full(first_state[-1] + 1, end)
    best[source[::-1]] = np.arange(end)[::-1]  # of a state's edits, the one with the least rank
    jumps = [np.append(best[target], end)]
    while (jumps[-1] != end).any():
        pairs = rank * (rank.max() + 1) + rank[jumps[-1]]
        rank = np.unique(pairs, return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    ways = []
    letters = np.append(letter, 0).astype("u1")
    bounds = np.searchsorted(source, first_state)
    for start, low, high in zip(first_state, bounds, bounds[1:]):
        own = low + np.flatnonzero(source[low:high] == start)
        way = own[[rank[own].argmin()]] if len(own) else own
        steps = next((k for k, jump in enumerate(jumps) if (jump[way] == end).all()), 0)
        for jump in reversed(jumps[:steps]):
            way = np.stack([way, jump[way]], axis=1).ravel()
        ways.append(letters[way[way != end]].tobytes().decode())
    return ways


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits: K keeps, R gives to the next speaker, D deletes, I inserts an empty turn."""
    state, turns, left = NOTHING, [], iter(rows)
    for letter in audit:
        role, text = next(left) if letter != "I" else ("", "")
        if letter == "D":
            continue
        state = kept_state(role, state) if letter == "K" else NEXT[state]
        turns.append((role if letter == "K" else NAMES[state], text))
    return turns


def repair_batch(conversations: list[list[dict]]) -> list[tuple]:
    """The repair of each conversation, given as its rows in order."""
    checked = [check([(row["role"], row["text"]) for row in rows]) for rows in conversations]
    repairs = []
    for found, audit in zip(checked, least_ways([cheapest_edits(found) for found in checked])):
        starts = [role[:1] for role, _ in found.rows]
        repairs.append(
            (
                *(found.faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
                sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])),
                int(found.costs[0][NOTHING]),
                audit,
                apply_edits(found.rows, audit),
            )
        )
    return repairs


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation (conv_id, turn, role, text): its faults, the edits and the repaired turns.

    Returns conv_id; gaps, the turn numbers missing between the smallest and
    the largest; blank, duplicate and truncated rows, each counted by its first
    fault; illegal, the neighbours whose roles can't follow each other; cost;
    audit, a letter for each edit in order (K keep, R give to another speaker, D
    delete, I insert an empty turn); and turns, an array of role and text. Of
    equally cheap edits those whose letters come first in ASCII order are made.
    Rows stand by turn, those without one first, and equal turns by role and
    text. A null role or text is empty, and rows without conv_id are one
    conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    turns = F.array_distinct(F.filter("rows.turn", lambda turn: turn.isNotNull()))
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)
    spoken = F.transform("rows", lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text")))
    repair = per_batch(lambda: repair_batch, REPAIR)(spoken)
    return rows.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), repair.alias("repair")).select(
        "conv_id", "gaps", "repair.*"
    )
