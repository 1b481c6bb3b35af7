"""Phrases whose words stand together far more often than by chance.

Counts are kept as sorted streams, as language model estimators for very large
corpora do.  In *prefix order* a phrase follows directly on its own beginnings,
in *suffix order* on its own endings, so one pass over each stream knows how
often every first and last part of a phrase occurs.  A merge join of both streams
brings the parts of each cut together.

A phrase is at most as frequent as its parts.  So pairs are only counted where
both words are frequent, triples where both pairs are, and longer windows where
all triples are.  These tests use bit tables of a fixed size: they let all
frequent parts through and some others too; what those let in is counted
exactly and then left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import checked_broadcast, materialize

MOST_WORDS = 5
#: Size of a bit table: 8 MB.
BITS = 2**26
#: Characters of text counted at a time.
CHUNK = 8 * 1024 * 1024
END = b"."
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", END * 9 + b" ")
COUNTS = "lang string, phrase string, n long"


def tokens(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers, and the words they stand for; END follows on every piece and text."""
    marked = "\n".join([*texts, ""]).encode().lower().translate(_MARKS).replace(END, b" . ")
    found = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").flatten().dictionary_encode()
    numbers, words = found.indices.to_numpy(), found.dictionary
    return numbers[numbers != _number(words, b"")], words


def _number(words: pa.Array, word: bytes) -> int:
    return pc.index(words, pa.scalar(word, words.type)).as_py()


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    start = crc32(lang.encode() + b"\t")
    return np.array([crc32(word, start) for word in words], np.uint64)


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The places in a bit table of all windows of ``size`` words, given the hash of each word."""
    last = max(len(hashes) - size + 1, 0)
    mixed = np.zeros(last, np.uint64)
    for k in range(size):
        mixed = (mixed + hashes[k : k + last] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed >> np.uint64(38)


def _test(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _windows(lang: str, texts: list[str], least: int, most: int, bits: np.ndarray | None) -> pa.RecordBatch:
    numbers, words = tokens(texts)
    inside = numbers != _number(words, END)
    length = inside.astype(np.int8)
    if bits is not None:
        frequent = _test(bits, _places(_hashes(lang, words.to_pylist())[numbers], least - 1))
        for k in range(least - 1):
            frequent &= inside[k : k + len(frequent)]
        run, length = frequent, length * (least - 1)
        for more in range(1, most - least + 2):
            run = run[:-1] & frequent[more:]
            length[: len(run)] += run
    starts = np.flatnonzero(length >= least)
    none, last = len(words), len(numbers) - 1
    columns = [np.where(length[starts] > k, numbers[np.minimum(starts + k, last)], none) for k in range(most)]
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    places = np.flatnonzero(new)
    counts = np.diff(np.append(places, len(order)))
    parts = [words.take(pa.array(column[places], mask=column[places] == none)) for column in columns]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type), null_handling="skip")
    if most == 1:
        phrases, counts = pa.concat_arrays([phrases, pa.array([b""], words.type)]), np.append(counts, counts.sum())
    columns = [pa.array([lang] * len(counts), pa.string()), phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def count_windows(docs: DataFrame, least: int, most: int, frequent: Broadcast | None = None) -> DataFrame:
    """``(lang, phrase, n)``: the longest window of ``least`` to ``most`` words from each word on.

    ``frequent`` is the bit table of the windows with one word less than ``least``; all
    of those within a window must be in it.  Without it words are counted; the phrase
    "" then has their total.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                chunk = np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64)) // CHUNK
                for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1):
                    yield _windows(lang, texts.take(pa.array(part)).to_pylist(), least, most, frequent and frequent.value)

    return docs.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bit_table(phrases: DataFrame) -> Broadcast:
    """A table of all phrases, which have equally many words: 64 places in each number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _places(_hashes(lang, phrase.encode().split(b" ")), phrase.count(" ") + 1)[0]
                for lang, phrase in zip(*(column.to_pylist() for column in batch.columns))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.int64))], names=["place"])

    rows = phrases.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.expr("place div 64").alias("at"))
    found = rows.agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toPandas()  # at most BITS / 64 numbers
    table = np.zeros(BITS // 64, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["bits"]
    return phrases.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all words and phrases that occur ``least`` times, and ``(lang, total)`` of all words."""
    counted = materialize(count_windows(docs, 1, 1).where(f"n >= {least} or phrase = ''"), "words")
    words = counted.where("phrase <> ''")
    pairs = materialize(count_windows(docs, 2, 2, bit_table(words)).where(f"n >= {least}"), "pairs")
    triples = materialize(count_windows(docs, 3, 3, bit_table(pairs)).where(f"n >= {least}"), "triples")
    windows = count_windows(docs, 4, MOST_WORDS, bit_table(triples))
    beginnings = "transform(sequence(4, size(split(phrase, ' '))), k -> substring_index(phrase, ' ', k))"
    longer = windows.selectExpr("lang", f"explode({beginnings}) as phrase", "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    phrases = words.union(pairs).union(triples).union(longer.where(f"n >= {least}"))
    return phrases, counted.where("phrase = ''").selectExpr("lang", "n as total")


def _with_parts(counts: DataFrame, words: str, name: str) -> DataFrame:
    """Add ``name``: how often the first 1, 2, ... of ``words`` occur, read off the stream sorted by ``words``.

    Every beginning of a frequent phrase is frequent itself, and stands before it
    with nothing but phrases of the same beginning between them.
    """
    so_far = Window.partitionBy("lang", F.expr(f"{words}[0]")).orderBy(words).rowsBetween(Window.unboundedPreceding, 0)
    last = [F.last(F.expr(f"if(size({words}) = {k}, n, null)"), True).over(so_far) for k in range(1, MOST_WORDS)]
    return counts.withColumn(name, F.array(*last))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase has two to five words of one piece of text and occurs ``a`` times, at
    least ``least``.  It is cut where its parts, which occur ``l`` and ``r`` times,
    explain it best; ``score`` is 1000 times as often as it occurs over how often it
    would by chance among all ``n`` words, rounded down.  A phrase that always
    occurs within a longer one is left out.  Higher scores come first, then more frequent
    phrases, then those first in byte order.

    Pieces end at ``. , ; : ! ?`` and line breaks, words at spaces and tabs; A to Z count as
    lower case.  Null and empty texts have no words, a null language is ``und``.
    """
    texts = docs.where(f"`{text_col}` is not null").selectExpr(f"coalesce(`{lang_col}`, 'und') as lang", f"`{text_col}` as text")
    counts, totals = phrase_counts(texts, least)
    counts = materialize(counts, "phrases").withColumn("words", F.split("phrase", " "))
    by_start = _with_parts(counts, "words", "starts").select("lang", "phrase", "n", "starts")
    by_end = _with_parts(counts.withColumn("back", F.reverse("words")), "back", "ends").select("lang", "phrase", "ends")
    both = by_start.join(by_end.hint("merge"), ["lang", "phrase"]).withColumn("k", F.size(F.split("phrase", " "))).where("k > 1")
    both = materialize(both, "parts")

    # A phrase within a longer one that is as frequent also lies within one that has just one word more.
    inner = "explode(filter(array(if(n = starts[k - 2], substring_index(phrase, ' ', k - 1), null), if(n = ends[k - 2], substring_index(phrase, ' ', 1 - k), null)), p -> p is not null)) as phrase"
    apart = both.join(both.selectExpr("lang", inner).distinct().hint("merge"), ["lang", "phrase"], "left_anti")
    exact = "cast({0} as decimal(19)) * cast({1} as decimal(19))"
    cut = f"struct({exact.format('1000 * n', 'total')} div ({exact.format('starts[i - 1]', 'ends[k - i - 1]')}) as score, i, starts[i - 1] as l, ends[k - i - 1] as r)"
    scored = apart.join(checked_broadcast(totals), "lang").withColumn("cut", F.expr(f"array_min(transform(sequence(1, k - 1), i -> {cut}))"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = scored.selectExpr("lang", "phrase", "n as a", "cut.l as l", "cut.r as r", "total as n", "cut.score as score")
    # The first of each part hold the first of all; a language may have very many phrases.
    parts = Window.partitionBy("lang", F.expr("crc32(phrase) % 64")).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(parts)).where(f"rank <= {top}")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(f"rank <= {top}").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
