"""Similarity joins, containment and components against brute force on small made-up texts."""

import random
import re

from corpus_pipeline import drop_leaks, keep_good, keep_one_copy
from eventlake.llm.containment_search import contained_items
from eventlake.llm.jaccard_join import jaccard_components
from eventlake.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_components(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def made_up_texts(seed=5):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(draw.choices(words, k=60))  # a passage that many texts repeat
    texts = []
    for size in (5, 6, 9, 12, 20, 45, 90, 300):
        for _ in range(4):
            base = draw.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(len(copy))] = draw.choice(words)
                texts.append(" ".join(copy) + draw.choice(["", " tail", " Two More"]))
    texts += [shared + " " + " ".join(draw.choices(words, k=30)) for _ in range(40)]
    original = draw.choices(words, k=80)
    for _ in range(60):  # one large group of near copies, some of them too far from the first
        copy = list(original)
        for _ in range(draw.choice([1, 1, 2, 3, 4])):
            copy[draw.randrange(80)] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += ["one two", "One  TWO\n", "one", "É é", "é É", "", " \n ", None]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_brute_force(spark):
    rows = made_up_texts()
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_components(rows)
    assert len(got) == len(rows)


def test_odd_rows_of_the_join(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (None, "a b c d e f", "z"), (3, "A b c d e F", "z")], "doc_id long, text string, component_id string"
    )
    got = sorted(map(tuple, jaccard_components(docs).collect()), key=str)
    assert got == [(1, 2, 1), (1, 2, 1), (3, 2, 1), (None, 2, None)]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    n = 5000
    order = list(range(n))
    random.Random(1).shuffle(order)
    pairs = [(order[i], order[i + 1]) for i in range(n - 1)] + [(n + 1, n + 2), (n + 5, n + 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert {got[i] for i in range(n)} == {0}
    assert (got[n + 2], got[n + 5]) == (n + 1, n + 5)


def test_items_inside_long_texts(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(5, 60)))) for i in range(30)] + [(90, "only three words"), (91, None), (92, "")]
    docs = []
    for i, (_, item) in enumerate(items[:30]):
        filler = draw.choices(words, k=draw.choice([10, 500, 4000]))
        part = item.split()
        if i % 3 == 1:
            part[0] = "changed"  # one shingle less
        if i % 3 == 2:
            part[len(part) // 2] = "changed"  # up to five less
        docs.append((i, " ".join(filler[:7] + part + filler[7:])))
    docs += [(100, "Only  three words"), (101, "only three words more"), (102, None), (None, items[0][1]), (0, docs[0][1])]
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = {
        (d, i): len(shingles(a) & shingles(b))
        for d, a in docs
        for i, b in items
        if d is not None and shingles(b) and 100 * len(shingles(a) & shingles(b)) >= 80 * len(shingles(b))
    }
    assert {(r.doc_id, r.item_id): r.shared for r in got.collect()} == want
    assert got.count() == len(want) > 15


def test_stages_on_repeated_and_missing_ids(spark, tmp_path):
    draw = random.Random(4)
    text = lambda: "The " + " ".join("".join(draw.choices("aeinrst", k=5)) for _ in range(40)) + " and that was it."
    good, other, copied, leaked = text(), text(), text(), text()
    junk = "same words here again now " * 8
    schema = "doc_id long, text string, lang string"
    rows = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    docs = [(i, text(), "en") for i in range(10, 60)] + [(1, good, "en"), (1, junk, "en"), (None, junk, "en"), (None, other, "en")]
    assert rows(keep_good(spark, spark.createDataFrame(docs, schema), "")) == sorted(((i, t) for i, t, _ in docs if t != junk), key=str)

    docs = [(1, good, "en"), (1, good, "de"), (1, other, "en"), (None, copied, "en"), (7, copied, "en"), (5, copied, "en"), (5, copied, "en"), (None, None, "en")]
    got = keep_one_copy(spark, spark.createDataFrame(docs, schema), "")
    assert rows(got) == sorted([(1, good), (1, other), (5, copied), (None, None)], key=str) and got.columns == ["doc_id", "text", "lang"]

    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, good, "en"), (1, leaked, "en"), (None, leaked, "en"), (None, other, "en")]
    assert rows(drop_leaks(spark, spark.createDataFrame(docs, schema), str(tmp_path))) == sorted([(1, good), (None, other)], key=str)
