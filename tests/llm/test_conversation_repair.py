"""Repairs against an exhaustive search over all edits, on made-up conversations."""

import random
import re
from itertools import product

import pytest

from armlytics.llm.conversation_repair import Turn, apply_edits, cheapest_edits, find_faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """Least cost and edits over every mix of edits, with at most one insert before each turn and at the end."""
    best = None
    for choice in product(*([("D", "K", "Ru", "Ra")] * len(turns)), *([("", "u", "a")] * (len(turns) + 1))):
        cost, edits, roles = 0, "", ""
        for i, insert in enumerate(choice[len(turns):]):
            if insert:
                cost, edits, roles = cost + 5, edits + "I", roles + insert
            if i < len(turns):
                edit, turn = choice[i], turns[i]
                if edit != "D" and turn.fault in ("blank", "duplicate"):
                    cost = 10**6
                cost += 2 if edit == "D" else (edit != "K") + 5 * (turn.fault == "truncated")
                edits += edit[0]
                roles += "" if edit == "D" else turn.role[:1] if edit == "K" else edit[1]
        if SOUND.fullmatch(roles) and (best is None or (cost, edits) < best):
            best = cost, edits
    return best


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits(seed):
    draw = random.Random(seed)
    turns = [Turn(draw.choice(("user", "assistant", "system", "tool", " ")), "made up", draw.choice(("", "", "", "blank", "duplicate", "truncated"))) for _ in range(seed % 5)]
    cost, audit = cheapest_edits(turns)
    assert (cost, audit) == plain_repair(turns)
    assert SOUND.fullmatch("".join(role[0] for role, _ in apply_edits(turns, audit)))


def test_faults():
    turns = [("user", "Made up?"), ("user", "Made up?"), ("assistant", "Made up?"), ("user", " \n"), ("user", "cut off"), ("user", "Done. \t"), ("user", " ")]
    assert [t.fault for t in find_faults(turns)] == ["", "duplicate", "", "blank", "truncated", "", "truncated"]


def test_long_conversation():
    # Made up: every third turn has the wrong role.
    turns = [Turn("tool" if i % 3 == 0 else "ua"[i % 2], "made up.", "") for i in range(1200)]
    cost, audit = cheapest_edits(turns)
    assert cost == 400 and audit == "RKK" * 400


def test_odd_rows(spark):
    # Made up: out of order, NULLs, repeated rows, a gap, and columns whose names clash with the results.
    rows = [
        (1, 3, "assistant", "Fine.", 0), (1, 0, "user", "Hello.", 0), (1, 0, "user", "Hello.", 0), (2, None, None, None, 0),
        (2, None, "user", "First?", 0), (2, 5, "assistant", "Cut", 0), (3, None, None, "Who?", 0), (None, 1, "user", "Me.", 0), (4, 1, "user", "é" * 200_000 + ".", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert len(got) == 5
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (2, 1, 1, 2, "KDK")
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello."), ("assistant", "Fine.")]
    assert (got[2].gaps, got[2].blank, got[2].truncated, got[2].cost, got[2].audit) == (0, 1, 1, 6, "DDD")
    assert (got[3].gaps, got[3].audit, got[3].turns) == (0, "D", []) and got[None].audit == got[4].audit == "D"
    assert repair_conversations(turns.limit(0)).count() == 0
