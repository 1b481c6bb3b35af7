"""Jobs without a SQL restatement: brute-force graph checks and held-out model accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from eventlake.operators.graph import connected_components, pagerank, story_components

EDGES = [("AAA", "BBB", 3), ("BBB", "AAA", 1), ("BBB", "CCC", 2), ("CCC", "AAA", 5), ("DDD", "AAA", 1),
         ("EEE", "FFF", 4)]


def brute_pagerank(edges, d=0.85, steps=3000):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        r = d * (m @ spread) + (1 - d * r[out > 0].sum()) / n
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string, w bigint")
    got = {r["code"]: (r["rank"], r["out_weight"], r["in_weight"]) for r in pagerank(df).collect()}
    want = brute_pagerank(EDGES)
    assert set(got) == set(want)
    for code, rank in want.items():
        assert abs(got[code][0] - rank) < 1e-9
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    assert got["AAA"][1:] == (3, 7) and got["FFF"][1:] == (0, 4)


@pytest.mark.parametrize("edges", [
    [("A", "B", 1), ("B", "A", 1), ("C", "A", 2)],  # values swap sides for ever
    [("A", "B", 1), ("B", "C", 1), ("C", "D", 7)],  # ends in a node without out-edges
    [(f"N{i}", f"N{i * j % 41}", i + j) for i in range(41) for j in (3, 5, 12) if i != i * j % 41],
])
def test_pagerank_of_swapping_ending_and_larger_graphs(spark, edges):
    got = {r["code"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, w bigint")).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want) and all(abs(got[c] - want[c]) < 1e-9 for c in want)


def test_pagerank_without_edges_is_empty(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, w bigint")).collect() == []


def test_components_match_union_find(spark):
    pairs = [("a", "b"), ("b", "c"), ("x", "y"), ("z", "y"), ("m", "m2")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "x", "m": "m", "m2": "m"}


def test_story_components_link_through_documents(spark):
    # Made-up mentions: documents d1..d4 citing events 1..6.
    rows = [(1, "d1"), (2, "d1"), (2, "d2"), (3, "d2"), (4, "d3"), (5, "d3"), (6, None), (6, "d4"), (6, "d4")]
    df = spark.createDataFrame(rows, "GLOBALEVENTID bigint, MentionIdentifier string")
    got = {r["GLOBALEVENTID"]: (r["story"], r["events"], r["documents"]) for r in story_components(df).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 2, 1), 5: (4, 2, 1), 6: (6, 1, 1)}
