"""Repair of conversations whose turns were lost, emptied, cut off or repeated.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, deleted, given to
the other speaker or inserted so that the least costly sequence of edits gives
such a conversation; of equally cheap sequences the first in ASCII order is taken.

What has been said so far matters only through one of four states: nothing yet,
or the last speaker.  Hirschberg's divide and conquer finds the edits: costs of
reaching each state from the front and of finishing from it at the back meet in
the middle of the conversation, the best crossing is fixed, and both halves are
solved alike.  Only two vectors of four costs are held at a time, besides one
byte for each turn.
"""

from __future__ import annotations

import hashlib
import marshal
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns that must be inserted after the last one, by state.
ENDINGS = ("", "II", "I", "")
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SPACE = " \t\n\x0b\x0c\r"
LEGAL = frozenset(("su", "ua", "au"))
#: Text of one conversation held in memory; what is beyond it waits on the task's own disk.
HELD_BYTES = 64 * 1024 * 1024
NEVER = 10**9
#: A turn as a byte: its speaker (0 for any other), plus 4 if it is cut off, or else this.
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = 8


@cache
def moves(turn: int) -> tuple[tuple[int, int, int, str], ...]:
    """``(from, to, cost, edits)``: every way past a turn, with at most one turn inserted before it."""
    found = []
    for state in range(4):
        for at, cost, edits in ((state, 0, ""), (NEXT[state], INSERT, "I")):
            found.append((state, at, cost + DELETE, edits + "D"))
            if turn != MUST_GO:
                speaker, cost = turn % 4, cost + CUT_OFF * (turn >= 4)
                if speaker == NEXT[at] or speaker == SYSTEM and at == START:
                    found.append((state, speaker, cost, edits + "K"))
                found.append((state, NEXT[at], cost + REROLE, edits + "R"))
    return tuple(found)


@cache
def forward(reached: tuple[tuple[int, int], ...], turn: int) -> tuple[tuple[int, int], ...]:
    """``(cost, rank)`` of reaching each state after one more turn.

    Costs are relative to the lowest.  Ranks put the states' edits in ASCII
    order.  All of them end with the same turn, so none is the start of another
    and the order is settled by what came before, or else by the last edits.
    """
    best = {}
    for before, after, cost, edits in moves(turn):
        if reached[before][0] < NEVER:
            way = (reached[before][0] + cost, reached[before][1], edits)
            best[after] = min(best.get(after, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda state: best[state][1:])
    return tuple((best[s][0] - least, order.index(s)) if s in best else (NEVER, 0) for s in range(4))


@cache
def backward(goal: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """The relative cost of finishing from each state with one more turn ahead."""
    costs = [NEVER] * 4
    for before, after, cost, _ in moves(turn):
        costs[before] = min(costs[before], goal[after] + cost)
    least = min(costs)
    return tuple(c - least if c < NEVER else NEVER for c in costs)


def _solve(turns: memoryview, state: int, goal: tuple[int, ...], edits: list[str]) -> int:
    """Append the edits of ``turns`` to ``edits``; returns the state they end in."""
    if len(turns) == 1:
        _, chosen, after = min((cost + goal[q], way, q) for p, q, cost, way in moves(turns[0]) if p == state)
        edits.append(chosen)
        return after
    middle = len(turns) // 2
    reached = tuple((0, 0) if s == state else (NEVER, 0) for s in range(4))
    for turn in turns[:middle]:
        reached = forward(reached, turn)
    ahead = goal
    for turn in reversed(turns[middle:]):
        ahead = backward(ahead, turn)
    crossing = min(range(4), key=lambda s: (reached[s][0] + ahead[s], reached[s][1]))
    _solve(turns[:middle], state, tuple(0 if s == crossing else NEVER for s in range(4)), edits)
    return _solve(turns[middle:], crossing, goal, edits)


def cheapest_edits(turns: bytes) -> str:
    """One letter an edit: Keep, Rerole, Delete or Insert."""
    if not turns:
        return ""
    edits: list[str] = []
    last = _solve(memoryview(turns), START, tuple(INSERT * len(e) for e in ENDINGS), edits)
    return "".join(edits) + ENDINGS[last]


class Conversation:
    """The turns of one conversation, added in order."""

    def __init__(self, held_bytes: int = HELD_BYTES):
        self.turns, self.seen, self.text = bytearray(), set(), SpooledTemporaryFile(held_bytes)
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None:
            self.first = number if self.first is None else self.first
            self.numbers += number != self.last
            self.last = number
        initial, said = role[:1], text.rstrip(SPACE)
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(errors="surrogatepass"), digest_size=16).digest()
        turn = SPEAKERS.get(initial, 0)
        if not said:
            self.blank, turn = self.blank + 1, MUST_GO
        elif key in self.seen:
            self.duplicate, turn = self.duplicate + 1, MUST_GO
        elif said[-1] not in ".!?":
            self.truncated, turn = self.truncated + 1, turn + 4
        self.seen.add(key)
        self.turns.append(turn)
        marshal.dump((role, text), self.text)

    def repaired(self, edits: str) -> Iterator[tuple[str, str]]:
        """``(role, text)`` of the repaired conversation; inserted turns have no text."""
        self.text.seek(0)
        state = START
        for edit in edits:
            role, text = ("", "") if edit == "I" else marshal.load(self.text)
            if edit != "D":
                state = SPEAKERS[role[0]] if edit == "K" else NEXT[state]
                yield (role if edit == "K" else ROLES[state]), text

    def cost(self, edits: str) -> int:
        kept_cut_off = sum(turn >= 4 and edit != "D" for turn, edit in zip(self.turns, edits.replace("I", "")))
        return DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I") + CUT_OFF * kept_cut_off

    def report(self) -> tuple:
        edits, checksum = cheapest_edits(bytes(self.turns)), hashlib.sha256()
        for i, (role, text) in enumerate(self.repaired(edits)):
            checksum.update(("\n" * (i > 0) + f"{role}:{text}").encode(errors="surrogatepass"))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost(edits), edits, checksum.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "position long, role string, text string"
BATCH_ROWS = 4096


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    rows = turns.selectExpr(
        f"`{id_col}` as id", f"bigint(`{turn_col}`) as turn", f"coalesce(`{role_col}`, ' ') as role", f"coalesce(`{text_col}`, ' ') as text"
    )
    return rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation]]:
    """The conversations of a sorted partition, one at a time."""
    now, started = Conversation(), False
    at = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if started and row[0] != at:
                yield at, now
                now = Conversation()
            at, started = row[0], True
            now.add(*row[1:])
    if started:
        yield at, now


def _apply(rows: DataFrame, id_col: str, columns: str, results: Callable[[Conversation], Iterable[tuple]]) -> DataFrame:
    """``results(conversation)`` gives the rows of a conversation, without its id."""
    schema = StructType([StructField(id_col, rows.schema["id"].dataType), *StructType.fromDDL(columns)])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((at, *row) for at, conversation in _conversations(batches) for row in results(conversation))
        while rows := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    return rows.mapInArrow(run, schema)


def repair_report(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the edits that repair it and a checksum of the result.

    ``gaps`` counts turn numbers missing between the first and the last one.  Each
    turn counts once, as ``blank`` (no text), ``duplicate`` (said before by the same
    role) or ``truncated`` (without a closing mark); ``illegal`` counts neighbours
    whose roles may not follow each other.  ``audit`` has one letter for each edit
    and ``cost`` their sum.  ``repaired_sha256`` is over the lines ``role:text``.

    Null roles and texts are one space; null turn numbers come first.  Equal
    numbers are ordered by role, then text.  Other columns are ignored.

    A checksum and an audit are one value for each conversation, so one task reads
    it from start to end.  It holds a few bytes for each turn; longer texts wait on
    the task's disk until the edits are known.
    """
    return _apply(_in_order(turns, id_col, turn_col, role_col, text_col), id_col, REPORT, lambda c: [c.report()])


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``position`` (from 0), ``role`` and ``text`` of every turn, by the rules of ``repair_report``."""

    def numbered(conversation: Conversation) -> Iterator[tuple]:
        repaired = conversation.repaired(cheapest_edits(bytes(conversation.turns)))
        return ((i, role, text) for i, (role, text) in enumerate(repaired))

    return _apply(_in_order(turns, id_col, turn_col, role_col, text_col), id_col, TURNS, numbered)
