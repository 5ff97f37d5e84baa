"""Conversation repair against trying all repairs.  All turns are made up for the tests."""

import random
import re

from shelfwise.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, cost=0, roles="", audit="", inserted=0):
    """Every repair (cost, audit) with at most two insertions in a row."""
    if not turns and SOUND.fullmatch(roles):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from all_repairs(turns, cost + 3, roles + role, audit + "I", inserted + 1)
    if turns:
        (role, fault), *rest = turns
        yield from all_repairs(rest, cost + 4, roles, audit + "D")
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            yield from all_repairs(rest, cost + extra, roles + (role or "?"), audit + "K")
            for other in "ua":
                yield from all_repairs(rest, cost + 3 + extra, roles + other, audit + "R")


def test_cheapest_of_all_repairs():
    rng = random.Random(1)
    for turns in range(5):
        for _ in range(25):
            said = [(rng.choice(["s", "u", "a", "u", "a", "t", ""]), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(turns)]
            assert turn_repair.cheapest_edits(said) == min(all_repairs(said))


def test_long_conversations_take_linear_time():
    cost, audit = turn_repair.cheapest_edits([("u", "")] * 50_000)
    assert (cost, len(audit)) == (75_000, 50_000)


def test_odd_conversations(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 9, "assistant", "Well"), (2, None, "system", "Be kind."),
        (3, 1, None, None), (3, 2, "", " \n"), (4, None, "assistant", "A" * 300_000 + "?"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn int, role string, text string, said string, cost int")
    got = {r.conv_id: r for r in turn_repair.repair(frame).collect()}
    assert len(got) == 5
    assert tuple(got[1])[1:7] == (0, 0, 0, 0, 0, 0) and got[1].audit == "KK"
    assert tuple(got[2])[1:7] == (3, 0, 1, 1, 1, 7) and got[2].audit == "KKDK"
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Well")]
    assert tuple(got[3])[1:7] == (0, 2, 0, 0, 1, 8) and got[3].repaired == []
    assert (got[4].gaps, got[4].cost, got[4].audit, got[4].repaired[0]["text"]) == (0, 3, "IK", "")
    assert got[None].audit == "KK"
    assert turn_repair.repair(frame.limit(0)).count() == 0
