"""Tone of sources, first reporters, sequels of events, themes of events and emotions against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from eventlake.operators.conflicts import event_sequels
from eventlake.operators.mentions import first_reporters, tone_slant

DAY = dt.date(2023, 3, 1)


def near(got, want):
    """Equal keys, and values equal up to rounding; null equals null only."""
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(a is b is None or abs(a - b) < 1e-9 for a, b in zip(got[key], values, strict=True)), key


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def test_slant_against_other_sources(spark):
    chance = random.Random(1)
    rows = [
        (chance.randrange(1, 30) if i % 4 else 0, chance.choice([*"abcdef", None]), chance.choice(["u", "v", None]), chance.choice([-3.5, 0.0, 1.25, 8.0, None, float("nan"), float("inf")]))
        for i in range(300)
    ] + [(99, "alone", "u", 1.0)]
    tones = defaultdict(lambda: defaultdict(set))
    for event, source, document, tone in rows:
        if source and tone is not None and abs(tone) < float("inf"):
            tones[event][source].add((document, tone))
    differences = defaultdict(list)
    for sources in tones.values():
        by_source = {s: mean(t for _, t in documents) for s, documents in sources.items()}
        for s, tone in by_source.items():
            if len(by_source) > 1:
                differences[s].append(tone - mean(t for o, t in by_source.items() if o != s))
    want = {s: (len(d), mean(d)) for s, d in differences.items()}
    schema = "GLOBALEVENTID long, MentionSourceName string, MentionIdentifier string, MentionDocTone double"
    for given in (rows, rows * 2, [(*r[:3], None if r[3] is None else r[3] + 4) for r in rows]):
        near({r.source: (r.events, r.slant) for r in tone_slant(spark.createDataFrame(given, schema)).collect()}, want)
    assert tone_slant(spark.createDataFrame([], schema)).collect() == []


def test_first_reporters_share_a_tie(spark):
    at = [dt.datetime(2023, 3, 1, hour) for hour in range(3)]
    rows = [(1, "a", at[0]), (1, "b", at[0]), (1, "b", at[1]), (1, "c", at[1]), (2, "c", at[2]), (2, "a", None), (2, None, at[0])]
    got = first_reporters(spark.createDataFrame(rows * 2, "GLOBALEVENTID long, MentionSourceName string, MentionTimeDate timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 1, 0.5), ("b", 1, 1, 1.0), ("c", 2, 1, 0.5)]


def plain_sequels(rows):
    days = defaultdict(set)
    for a, b, day, code in rows:
        if a and b and a != b and day and code:
            days[min(a, b), max(a, b), day].add(code)
    latest = max(day for *_, day in days)
    known = {k: set().union(*(days.get((*k[:2], k[2] + dt.timedelta(n)), set()) for n in range(1, 8))) for k in days if k[2] <= latest - dt.timedelta(7)}
    codes, found = {c for v in days.values() for c in v}, {}
    for first in codes:
        at = [k for k in known if first in days[k]]
        for after in codes:
            followed = sum(after in known[k] for k in at)
            if followed:
                expected = sum(mean(after in later for j, later in known.items() if j[:2] == k[:2]) for k in at)
                found[first, after] = (len(at), followed, expected, followed / expected)
    return found


def test_sequels_equal_plain_search(spark):
    chance = random.Random(2)
    countries = ["USA", "FRA", "deu", None]
    rows = [
        (chance.choice(countries), chance.choice(countries), DAY + dt.timedelta(chance.randrange(90)), chance.choice(["01", "04", "19", "20", None]))
        for _ in range(250)
    ]
    schema = "Actor1CountryCode string, Actor2CountryCode string, SQLDATE date, EventRootCode string"
    for given in (rows, [(b, a, *rest) for a, b, *rest in rows] * 2):
        got = event_sequels(spark.createDataFrame(given, schema)).collect()
        near({(r.first_code, r.next_code): tuple(r)[2:] for r in got}, plain_sequels(rows))
    assert event_sequels(spark.createDataFrame([], schema)).collect() == []
