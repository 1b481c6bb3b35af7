"""Spans of personal data against plain regular expressions, and on inputs that are split or repeated otherwise when read again."""

from __future__ import annotations

import random
import re

from eventlake.llm.private_data import KINDS, mask_private, private_spans


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda v, d: all(int(p) < 256 for p in v.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
}


def plain_spans(text):
    found = []
    for kind, (form, valid) in FORMS.items():
        for m in re.finditer(form, text or ""):
            if valid(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


def test_fixed_forms_equal_plain_search(spark):
    # All addresses and numbers are made up for the test.
    chance = random.Random(4)
    parts = ["a@b.c", "x.y@mail.example", "@", ".", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 555 010 0199", "+15550100199", "é𝒳", " ", " ", "word", "7", "-", "+", "(", "00"]
    rows = [(i, "".join(chance.choice(parts) for _ in range(chance.randrange(14)))) for i in range(1500)]
    rows += [(2000, None), (2001, ""), (2002, "1 " * 50_000 + "a@b.c"), (2003, "a." * 50_000), (2004, "x@y.z," * 5_000), (None, "me@mail.example")]
    got = private_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in got} == {i: plain_spans(text) for i, text in rows}


def test_spans_stay_with_their_texts_when_the_input_is_split_otherwise(spark, tmp_path):
    # All addresses are made up for the test.
    rows = [(i, "pad " * (i % 13) + f"write to user{i}@mail.example") for i in range(3000)]
    spark.createDataFrame(rows + rows[:500], "doc_id long, text string").repartition(6).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for texts in (docs, docs.dropDuplicates(["doc_id"])):
        spans, masked = private_spans(texts), mask_private(texts)
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        try:
            assert all([tuple(s) for s in r.base] == plain_spans(r.text) for r in spans.join(docs.distinct(), "doc_id").collect())
            left = masked.where("text like '%@%'").count()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert left == 0 and masked.count() == texts.count()


def test_contexts_and_numbers_of_any_length(spark):
    # All addresses and numbers are made up for the test.
    far, groups = "x" * 300, " ".join(["0123"] * 14)
    rows = [(i, f"{far} user{i}@mail.example") for i in range(20)]
    rows += [(30, f"{far}" + " " * 500 + "555 010 0199"), (31, f"{far}: {groups}"), (32, "other 555 010 0199")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.learned] for r in private_spans(docs).join(docs, "doc_id").collect()}
    assert (got[30], got[31], got[32]) == (["555 010 0199"], [groups], [])


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "me@mail.example", "a", 2), (None, None, None, None)], "doc_id long, text string, row string, start int")
    assert sorted(map(str, mask_private(docs).collect())) == sorted(["Row(doc_id=1, text='[EMAIL]', row='a', start=2)", "Row(doc_id=None, text=None, row=None, start=None)"])
    assert mask_private(docs.limit(0)).collect() == [] == private_spans(docs.limit(0)).collect()
