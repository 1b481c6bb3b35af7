"""Linked vectors against a comparison of all pairs, and on odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlake.llm.components import components
from eventlake.llm.lattice_hashing import STEPS, nearest_point, similar_vectors, table_keys, tables_needed

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def test_nearest_point_is_a_lattice_point_no_neighbour_beats():
    points = np.random.default_rng(3).normal(size=(500, 8)) * 2
    found = nearest_point(points)
    assert (found.sum(1) % 2 == 0).all() and (found * 2 % 1 == 0).all()
    assert len(STEPS) == 240
    beaten = ((points[:, None] - found[:, None] - STEPS[None]) ** 2).sum(2).min(1) < ((points - found) ** 2).sum(1) - 1e-9
    assert not beaten.any()


@pytest.mark.parametrize("groups", [1, 2])
def test_tables_find_pairs_at_the_threshold(groups):
    chance = np.random.default_rng(11)
    a, b = chance.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    found = np.zeros(3000, bool)
    for table in range(tables_needed(64, groups, 0.93, 0.99)):
        x, y = table_keys(a, table, groups), table_keys(b, table, groups)
        found |= (x == y[:, :1]).any(1) | (y == x[:, :1]).any(1)
    assert found.mean() > 0.97


def expected(rows, cosine):
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = {i: set() for i in range(len(usable))}
    for i, (_, v, label, _) in enumerate(usable):
        for j, (_, w, other, _) in enumerate(usable[:i]):
            if label == other and len(v) == len(w):
                v64, w64 = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if v64 @ w64 / np.linalg.norm(v64) / np.linalg.norm(w64) >= cosine:
                    links[i].add(j), links[j].add(i)
    result = {r[0]: (0, r[0], True) for r in rows}
    for i, row in enumerate(usable):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        least = min(usable[j][0] for j in reached)
        result[row[0]] = (len(links[i]), least, least == row[0])
    return result


def test_links_equal_comparison_of_all_pairs(spark):
    chance = np.random.default_rng(7)
    rows, centre = [], None
    for i in range(900):
        if i % 6 == 0:
            centre = chance.normal(size=24)
        spread = [0, 0.05, 0.3, 0.36, 0.42, 0.6][i % 6]
        rows.append((i, [float(x) for x in np.float32(centre + spread * chance.normal(size=24))], i // 6 % 3, None))
    rows += [(1000 + i, rows[0][1], 0, None) for i in range(50)]  # one very common vector
    got = {r[0]: tuple(r)[1:] for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected(rows, 0.93)
    links = sum(n for n, _, _ in want.values())
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.98 * links


def test_odd_vectors_and_empty_table(spark):
    nan, inf = math.nan, math.inf
    rows = [
        (1, [1.0, 2.0], 1, "x"), (2, [2.0, 4.0], 1, "x"), (3, [1.0, 2.0], 2, "x"), (4, [1.0, 2.0], None, "x"), (5, None, 1, "x"), (6, [], 1, "x"),
        (7, [0.0, 0.0], 1, "x"), (8, [1.0, None], 1, "x"), (9, [nan, 2.0], 1, "x"), (10, [inf, 2.0], 1, "x"), (11, [1.0, 2.0, 0.0], 1, "x"),
        (12, [1e-30, 2e-30], 1, "x"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in similar_vectors(frame).collect()}
    assert got == {i: (2, 1, i == 1) if i in (1, 2, 12) else (0, i, True) for i in range(1, 13)}
    repeated = similar_vectors(frame.where("vec_id = 1").union(frame.where("vec_id = 1"))).collect()
    assert [tuple(r) for r in repeated] == [(1, 1, 1, True)] * 2
    assert similar_vectors(frame.limit(0)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    links = chain + [(5, i) for i in range(10, 40)] + [(7, 7), (8, None), (50, 51), (51, 50)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 401)} | {i: 5 for i in [5, *range(10, 40)]} | {7: 7, 50: 50, 51: 50}
    assert got == want
