"""Jobs over the knowledge graph against SQL and dense algebra, and its operators on odd rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from eventlake.jobs import knowledge
from eventlake.operators.conflicts import conflict_episodes, one_a_day
from eventlake.operators.effects import label_effects
from tests.helpers import assert_same_rows, duck

PACKED = "GKGRECORDID string, ingest_date date, Themes string, Persons string, Organizations string, Locations string, V2Tone string"
DAY = dt.date(2023, 3, 1)


@pytest.mark.parametrize("name", ["gkg_entity_table", "country_theme_profile", "country_emotions_monthly"])
def test_job_matches_statement(spark, small_dir, name):
    assert_same_rows(getattr(knowledge, name)(spark, small_dir), duck(small_dir, getattr(knowledge, name.upper() + "_SQL")))


def dense_effects(rows):
    labels = sorted({t for themes, _ in rows for t in themes})
    x = np.array([[t in themes for t in labels] for themes, _ in rows], float).reshape(len(rows), len(labels))
    y = np.array([tone for _, tone in rows])
    centred = x - x.mean(0)
    return dict(zip(labels, np.linalg.solve(centred.T @ centred + np.eye(len(labels)), centred.T @ (y - y.mean()))))


def test_effects_of_labels_that_go_together(spark):
    chance = random.Random(8)
    rows = [(sorted({"all", *chance.choices("abcdefgh", k=3)} | ({"twin", "a"} if i % 5 == 0 else set())), chance.gauss(i % 7, 2)) for i in range(600)] + [([], 3.0)]
    for part in (rows, rows[-1:], rows[:1]):
        got = {r.label: r.effect for r in label_effects(spark.createDataFrame(part, "themes array<string>, tone double")).collect()}
        want = dense_effects(part)
        assert got.keys() == want.keys() and all(abs(got[t] - want[t]) < 0.001 for t in want)
    assert label_effects(spark.createDataFrame([], "themes array<string>, tone double")).collect() == []


def plain_episodes(rows):
    days = {}
    for quad, a, b, day, gid in rows:
        if quad == 4 and a and b and a != b and day:
            days.setdefault((min(a, b), max(a, b)), {}).setdefault(day, set()).add(gid)
    found = []
    for pair, by_day in days.items():
        episodes = []
        for day in sorted(by_day):
            if episodes and (day - episodes[-1][-1]).days <= 7:
                episodes[-1].append(day)
            else:
                episodes.append([day])
        for e in episodes:
            peak = max(e, key=lambda d: (len(by_day[d]), -d.toordinal()))
            found.append((*pair, e[0], e[-1], len(e), len(set().union(*(by_day[d] for d in e))), peak, len(by_day[peak])))
    return sorted(found)


def test_episodes_equal_plain_search(spark):
    chance = random.Random(3)
    codes = ["USA", "FRA", "deu", "NA", None]
    rows = [
        (chance.choice([4, 4, 3, None]), chance.choice(codes), chance.choice(codes), chance.choice([None, *[DAY + dt.timedelta(chance.randrange(120))] * 9]), chance.randrange(150))
        for _ in range(700)
    ]
    rows += [(4, "X", "Y", DAY + dt.timedelta(d), d) for d in (0, 7, 15)] + [(4, "Y", "X", DAY, 0)] * 3
    frame = spark.createDataFrame(rows, "QuadClass long, Actor1CountryCode string, Actor2CountryCode string, SQLDATE date, GLOBALEVENTID long")
    assert sorted(map(tuple, conflict_episodes(frame).collect())) == plain_episodes(rows)


def test_reports_of_one_happening_are_merged(spark):
    t = dt.datetime(2023, 3, 1, 12)
    rows = [(DAY, "A", "B", "01", 7, 5, t), (DAY, "A", "B", "01", 7, 9, None), (DAY, "A", "B", "01", 3, None, None), (DAY, "B", "A", "01", 3, 1, t), (DAY, None, "A", "01", 4, 1, t)]
    schema = "SQLDATE date, Actor1Code string, Actor2Code string, EventCode string, GLOBALEVENTID long, NumMentions long, DATEADDED timestamp_ntz"
    for repeated in (rows, rows * 3):
        got = sorted(map(tuple, one_a_day(spark.createDataFrame(repeated, schema)).collect()))
        assert got == [(DAY, "A", "B", "01", 3, 2, 9, t), (DAY, "B", "A", "01", 3, 1, 1, t)]
