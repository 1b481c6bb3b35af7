"""Byte-level BPE: texts to token ids and back.

Reads the vocabulary, merges and special tokens of a ``tokenizer.json`` file.
Texts are cut into words by the usual byte-level pattern, each word's bytes are
merged by rank, and decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.merges import Remembered, merge_symbols

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, as letter to byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the letters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {}
        for rank, (a, b) in enumerate(pairs):
            a, b = raw(a), raw(b)
            self.ranks[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.of_byte = [vocab[bytes([b])] for b in range(256)]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {s: array("I", [i]).tobytes() for s, i in special.items()}
        self.split = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.strings = {i: s for s, i in vocab.items()} | {i: s.encode() for s, i in special.items()}
        self.words = Remembered(self._word)

    def _word(self, word: str) -> bytes:
        ids = merge_symbols([self.of_byte[b] for b in word.encode()], self.ranks)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> array:
        """Ids of a text; the strings of special tokens in it become those tokens."""
        words, parts, start = self.words, [], 0
        for found in self.split.finditer(text) if self.split else ():
            parts += [words[w] for w in WORDS.findall(text, start, found.start())]
            parts.append(self.special[found[0]])
            start = found.end()
        parts += [words[w] for w in WORDS.findall(text[start:] if start else text)]
        return array("I", b"".join(parts))

    def decode(self, ids: array) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(name: str) -> BytePairs:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return BytePairs(f.read())


def share_file(df: DataFrame, path: str) -> str:
    """Send a tokenizer file to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) to every row; null texts count as empty and have no ids.

    An existing column ``ids`` is replaced.
    """
    name = share_file(docs, tokenizer_file)

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = _loaded(name)
        for batch in texts:
            yield pd.Series([pairs.encode(t or "") for t in batch])

    return docs.withColumn("ids", ids(text_col))


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: encode each text, decode it and fingerprint both.

    Ids are hashed as little-endian unsigned 32-bit integers.  One row for each
    input row; null texts count as empty.
    """
    name = share_file(docs, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = _loaded(name)
        for batch in texts:
            rows = []
            for text in batch:
                ids = pairs.encode(text or "")
                decoded = pairs.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), prints(text_col).alias("p")).select(id_col, "p.*")
