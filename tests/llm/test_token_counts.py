"""The token transducer against the vocabulary's own library, on strings and on a table."""

import os
import random

import pytest
import sentencepiece

from eventlake.llm import token_counts
from eventlake.llm.token_counts import PieceCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def random_texts(counter: PieceCounter) -> list[str]:
    draw = random.Random(7)
    pieces = [p.replace("▁", " ") for p in counter.pieces]
    letters = " abenst\n日本語é\U0001f600"
    return ["".join(draw.choices(source, k=draw.randint(1, 50))) for source in (pieces, letters) for _ in range(1000)]


def test_random_texts(library, monkeypatch):
    counter = PieceCounter(MODEL)
    texts = random_texts(counter)
    want = [len(ids) for ids in library.encode(texts)]
    assert [counter.count(t) for t in texts] == want
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)  # starts afresh all the time
    monkeypatch.setattr(token_counts, "CHUNK", 5)
    assert [counter.count(t) for t in texts] == want


def test_table_with_odd_rows(spark, library):
    texts = [None, "", " ", "two words", "two words", "a" * 200_000, "long text, " * 30_000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, MODEL)
    assert got.columns == docs.columns
    assert sorted((r.text or "", r.n_tokens) for r in got.collect()) == sorted((t or "", len(library.encode(t or ""))) for t in texts)
    assert count_tokens(docs.limit(0), MODEL).collect() == []
