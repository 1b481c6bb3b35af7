"""Token counts by a piece vocabulary, without keeping the tokens.

The vocabulary becomes a finite-state transducer that reads characters and says
with each one by how much the number of tokens changes.  It rests on one fact:
merging splits a text into pieces of which every two neighbours, merged on their
own, come out as the same two.  The last piece of a text that has grown by a
character is therefore the only one that fits the piece before it.

A state holds what later pieces can depend on: the characters that may still
belong to a longer piece and, for each place among them where such a piece could
start, the piece that ends there and how many tokens fewer there are up to it.
Words share most states, so states are made when first entered and then kept.

A chunk of text is a map from the state before it to the state and the tokens
after it.  From the first two neighbours that no piece contains, the map is the
same for all states; before them the characters themselves stand for it.  Such
maps combine in any grouping, so neighbouring chunks are combined in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.byte_pairs import share_file
from eventlake.llm.merges import Remembered, merge_symbols

SPACE = "▁"
CHUNK = 65_536
#: States kept at most; beyond them the transducer starts afresh, which bounds its memory.
MOST_STATES = 300_000


class Start(NamedTuple):
    """A place where a later piece may start: how far back, after which piece, and the tokens since."""

    back: int
    after: str | None
    tokens: int


class State(dict):
    """Steps by character: ``(next state, change in tokens)``."""

    __slots__ = ("machine", "open_text", "starts")

    def __init__(self, machine: PieceCounter, open_text: str, starts: tuple[Start, ...]):
        super().__init__()
        self.machine, self.open_text, self.starts = machine, open_text, starts

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self.machine.step(self, char)
        self[char] = step
        return step


class ChunkMap(NamedTuple):
    """``head`` is read from the state before the chunk; the rest gives ``tokens`` and ``end`` whatever that state is."""

    head: str
    tokens: int = 0
    end: State | None = None


class PieceCounter:
    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
        self.pieces = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        self.ranks = {(p[:i], p[i:]): (rank, p) for p, rank in self.pieces.items() for i in range(1, len(p))}
        self.beginnings = {p[:i] for p in self.pieces for i in range(1, len(p))}
        self.neighbours = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.fits = Remembered(lambda pair: merge_symbols("".join(pair), self.ranks) == [p for p in pair if p])
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.first = self.state("", (Start(0, "", 0),))

    def state(self, open_text: str, starts: tuple[Start, ...]) -> State:
        key = (open_text, starts)
        if key not in self.states:
            self.states[key] = State(self, open_text, starts)
        return self.states[key]

    def step(self, state: State, char: str) -> tuple[State, int]:
        """Read one more character: find the piece that now comes last, and the places that stay open."""
        text, starts = state.open_text + char, state.starts
        if text[-2:] not in self.neighbours:  # no piece contains both, so what came before no longer matters
            text, starts = char, (Start(0, "", 0),)
        for back, after, tokens in starts:
            last = text[len(text) - 1 - back :]
            if (back == 0 or last in self.pieces) and self.fits[after, last]:
                break
        # A character outside the vocabulary gives a token for each of its bytes.
        change = (1 if last in self.pieces else len(last.encode())) - tokens
        still = [Start(b + 1, a, t + change) for b, a, t in starts if text[len(text) - 1 - b :] in self.beginnings]
        open_text = text[len(text) - max((s.back for s in still), default=1) :]
        return self.state(open_text, (*still, Start(0, last, 0))), change

    def read(self, state: State, text: str) -> tuple[State, int]:
        """The state after ``text`` and the tokens it adds."""
        total = 0
        for char in text:
            state, change = state[char]
            total += change
        return state, total

    def chunk_map(self, chunk: str) -> ChunkMap:
        cut = next((i for i in range(1, len(chunk)) if chunk[i - 1 : i + 1] not in self.neighbours), None)
        if cut is None:
            return ChunkMap(chunk)
        end, tokens = self.read(self.first, chunk[cut:])
        return ChunkMap(chunk[:cut], tokens, end)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.end is None:
            return ChunkMap(a.head + b.head, b.tokens, b.end)
        end, tokens = self.read(a.end, b.head)
        return ChunkMap(a.head, a.tokens + tokens + b.tokens, end if b.end is None else b.end)

    def count(self, text: str) -> int:
        """Tokens of a text, which starts with a space of its own unless it is empty."""
        if not text:
            return 0
        if len(self.states) > MOST_STATES:
            self.forget()
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:  # neighbours in pairs, as a parallel scan does
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.read(self.first, maps[0].head)[1] + maps[0].tokens


@lru_cache(maxsize=2)
def _loaded(name: str) -> PieceCounter:
    return PieceCounter(SparkFiles.get(name))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens of each text, 0 for null and empty ones.

    An existing column of that name is replaced.
    """
    name = share_file(docs, model_file)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _loaded(name)
        for batch in texts:
            yield pd.Series([counter.count(t or "") for t in batch], dtype="int64")

    return docs.withColumn(out, tokens(text_col))
