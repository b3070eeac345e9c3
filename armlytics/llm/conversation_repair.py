"""Repair of chat conversations by the cheapest edits, found by iterative-deepening A*.

A sound conversation is empty, or has pairs of a user and an assistant turn, after
a system turn or none. Turns can be deleted, kept or given another role, and empty
turns inserted. The search tries the edits in alphabetical order under a growing
limit of cost, so the first repair found is the cheapest, and the first of those in
the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: Role initials that may follow each other; "" stands for the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The role that a new or changed turn takes after each initial.
EXPECTED = {"": "user", "s": "user", "u": "assistant", "a": "user"}
SPACE = " \t\n\v\f\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
#: Conversations in one Arrow batch of results.
BATCH = 1000


class Turn(NamedTuple):
    """One turn with its first fault: blank, duplicate, truncated or none."""

    role: str
    text: str
    fault: str


def find_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """The turns with the first fault of each.

    A turn is blank without visible text, a duplicate if role and text stood
    before, and truncated if it doesn't end a sentence.
    """
    seen, found = set(), []
    for role, text in turns:
        visible = text.rstrip(SPACE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def _edits(turns: list[Turn], place: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """``(edit, cost, next place, last initial)`` for what can be done at ``place``, in alphabetical order."""
    expected = EXPECTED[last][0]
    if place < len(turns):
        yield "D", DELETE_COST, place + 1, last
    yield "I", INSERT_COST, place, expected
    if place < len(turns) and turns[place].fault in ("", "truncated"):
        cost = TRUNCATED_COST * (turns[place].fault == "truncated")
        initial = turns[place].role[:1]
        if initial and initial in FOLLOWERS[last]:
            yield "K", cost, place + 1, initial
        yield "R", cost + REROLE_COST, place + 1, expected


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and the initials of its edits (Delete, Insert, Keep, Rerole).

    What failed with some budget also fails with a smaller one, so each place and
    role is searched again only with more left to spend than before.
    """
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE_COST if turn.fault else 0))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}
    limit = least[0]
    while True:
        edits, stack = [], [(0, "", limit, _edits(turns, 0, ""))]
        while stack:
            place, last, left, options = stack[-1]
            if place == len(turns) and last in ("", "a"):
                return limit, "".join(edits)
            for edit, cost, after, initial in options:
                if cost + least[after] <= left and failed.get((after, initial), -1) < left - cost:
                    edits.append(edit)
                    stack.append((after, initial, left - cost, _edits(turns, after, initial)))
                    break
            else:
                failed[place, last] = left
                stack.pop()
                del edits[-1:]
        limit += 1


def apply_edits(turns: list[Turn], edits: str) -> list[tuple[str, str]]:
    """The repaired turns as ``(role, text)``."""
    repaired, rest, last = [], iter(turns), ""
    for edit in edits:
        turn = None if edit == "I" else next(rest)
        if edit != "D":
            role = turn.role if edit == "K" else EXPECTED[last]
            repaired.append((role, turn.text if turn else ""))
            last = role[0]
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns(conv_id, turn, role, text)``.

    Returns one row for each: ``(conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit, turns)`` with the missing turn numbers between the
    first and the last, the turns by first fault, the neighbours whose roles
    don't follow each other, the cost and initials of the edits, and the repaired
    ``(role, text)`` in order.

    Turns are taken by number, NULL first, then by role and text. A NULL role or
    text counts as one space, and rows with NULL ``conv_id`` make up one
    conversation. An empty table gives no rows. One task holds a conversation at
    a time, since each edit depends on those before it.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema({
            "conv_id": first.schema.field("conv_id").type, **dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string(),
            "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        })
        rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            own = list(own)
            numbers = {number for _, number, _, _ in own if number is not None}
            faulty = find_faults([(" " if role is None else role, " " if text is None else text) for _, _, role, text in own])
            cost, audit = cheapest_edits(faulty)
            found.append({
                "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{fault: sum(turn.fault == fault for turn in faulty) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in pairwise(faulty)),
                "cost": cost, "audit": audit, "turns": [{"role": role, "text": text} for role, text in apply_edits(faulty, audit)],
            })
            if len(found) == BATCH:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, turns array<struct<role: string, text: string>>"
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair, columns)
