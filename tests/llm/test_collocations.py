"""Phrases against a plain count of every window, and on odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from eventlake.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def counted(rows, least, top):
    langs = {}
    for _, text, lang, *_ in rows:
        count = langs.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in range(1, 6):
                count.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in langs.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        candidates = {p: c for p, c in count.items() if len(p) > 1 and c >= least}
        inner = {q[i : i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if candidates[q] >= count[q[i : i + k]]}
        rows = []
        for p, a in candidates.items():
            if p not in inner:
                score, _, l, r = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def test_phrases_equal_plain_count(spark):
    chance = random.Random(2)
    words = ["New", "york", "new", "city", "état", "É", "a", "b", "a\x1cb", " x", "the"]
    rows = []
    for i in range(400):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b"]) for _ in range(chance.randrange(60)))
        rows.append((i, text, chance.choice(["en", "en", "fr", None]), "x", 1))
    rows += [(1000 + i, "Terms of use apply here today", "en", "x", 1) for i in range(30)]
    rows += [(2000, None, "en", None, None), (2001, "", "de", None, None), (2002, " .. ", "en", None, None), (None, "one two " * 20_000, "fr", None, None)]
    got = sorted(tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), 20, 40).collect())
    assert got == counted(rows, 20, 40)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", None, None)], SCHEMA)
    assert collocations(rows).collect() == []
    assert collocations(rows.limit(0)).collect() == []
