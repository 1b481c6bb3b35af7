"""Repaired conversations against an exhaustive search, and on odd rows."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from eventlake.llm.conversation_repair import CUT_OFF, MUST_GO, Conversation, cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, id string"


def searched(turns: bytes) -> tuple[int, str]:
    """The cheapest edits, by trying all of them; up to two turns are inserted in one place."""

    @lru_cache(None)
    def rest(i: int, roles: str, inserted: int) -> tuple[int, str]:
        found = []
        if i == len(turns) and roles in ("", "a"):
            found.append((0, ""))
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[roles]
        ways = [("I", follow, 3, i, inserted + 1)] if inserted < 2 else []
        if i < len(turns):
            ways.append(("D", roles, 4, i + 1, 0))
            if turns[i] != MUST_GO:
                role, extra = "-sua"[turns[i] % 4], CUT_OFF * (turns[i] >= 4)
                ways.append(("R", follow, 3 + extra, i + 1, 0))
                if role == follow or role == "s" and roles == "":
                    ways.append(("K", role, extra, i + 1, 0))
        for letter, after, cost, j, n in ways:
            more = rest(j, after, n)
            found.append((cost + more[0], letter + more[1]))
        return min(found, default=(10**6, ""))

    return rest(0, "", 0)


def test_edits_equal_exhaustive_search():
    chance = random.Random(5)
    for _ in range(3000):
        turns = bytes(chance.choice([0, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8]) for _ in range(chance.randrange(9)))
        assert cheapest_edits(turns) == searched(turns)[1], list(turns)


def test_long_conversation_in_bounded_time():
    chance = random.Random(1)
    turns = bytes(chance.choice([2, 3, 3, 6, 8]) for _ in range(50_000))
    edits = cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns)


# Chat turns made up for the test.
ROWS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi there!", "x"), (1, 2, "assistant", "Hello.", "x"),
    (2, 0, "user", "One.", "x"), (2, 0, "user", "One.", "x"), (2, 4, "assistant", "cut", "x"),
    (3, None, None, None, None), (3, None, "tool", "Result.", "x"),
    (4, 1, "assistant", "Late.", "x"), (4, 3, "user", "", "x"),
    (None, 1, "user", "No id.", None),
]


def test_report_of_odd_rows(spark):
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(ROWS, SCHEMA).repartition(5)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi there!\nassistant:Hello.")),
        2: (3, 0, 1, 1, 1, 7, "KDK", sha("user:One.\nassistant:cut")),
        3: (0, 1, 0, 0, 1, 8, "DD", sha("")),
        4: (1, 1, 0, 0, 0, 7, "IKD", sha("user:\nassistant:Late.")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:No id.\nassistant:")),
    }


def test_repaired_turns_and_empty_table(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in repaired_turns(rows.where("conv_id in (2, 4)")).collect())
    assert got == [(2, 0, "user", "One."), (2, 1, "assistant", "cut"), (4, 0, "user", ""), (4, 1, "assistant", "Late.")]
    assert repair_report(rows.limit(0)).collect() == []


@pytest.mark.parametrize("held", [1, 10**6])
def test_long_texts_wait_on_disk(held):
    talk = Conversation(held)
    for i in range(6):
        talk.add(i, ("user", "assistant")[i % 2], f"{i} " + "long text " * 5000 + ".")
    *_, cost, edits, checksum = talk.report()
    lines = (f"{('user', 'assistant')[i % 2]}:{i} " + "long text " * 5000 + "." for i in range(6))
    assert (cost, edits, checksum) == (0, "KKKKKK", hashlib.sha256("\n".join(lines).encode()).hexdigest())
