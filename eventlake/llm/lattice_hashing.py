"""Near copies among vectors, by hashing to cells of the E8 lattice.

A table of the index turns a vector by a random rotation and decodes eight of
its coordinates to the nearest point of the E8 lattice; vectors in one cell are
likely close.  A close pair may still fall on two sides of a cell's border, so
each vector also looks into the neighbouring cells nearest to it, and several
tables with rotations of their own are searched.  How many is worked out from
random pairs that are just similar enough, so that ``recall`` of them are found;
closer pairs are found more often.

The more vectors there are, the more groups of eight coordinates name a cell,
so that the vectors met by chance stay few.  Pairs met are compared by 64 random
signs first and then exactly, by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product
from math import acos, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import components
from eventlake.session import materialize

#: Edge of a cell: a unit vector of 64 dimensions is stretched to length 5.
STRETCH = 0.625
#: Neighbouring cells looked into, for each group of eight coordinates.
PROBES = 4
#: Vectors that may share a cell by chance, and the share of all that one group of coordinates leaves.
BY_CHANCE, LEFT = 100, 1 / 300
SIGNS = 64


def _neighbours() -> np.ndarray:
    """The 240 shortest steps from one point of the lattice to others."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    halves = np.array([h for h in product((0.5, -0.5), repeat=8) if sum(h) % 2 == 0])
    return np.concatenate([whole, halves])


STEPS = _neighbours()


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(points)
    error = points - near
    worst = np.abs(error).argmax(-1)[..., None]
    other = np.where(np.take_along_axis(error, worst, -1) >= 0, 1, -1)
    odd = near.sum(-1, keepdims=True) % 2
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + odd * other, -1)
    return near


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8: whole coordinates with an even sum, or those moved by a half."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(-1) <= ((points - half) ** 2).sum(-1)
    return np.where(closer[..., None], whole, half)


def table_keys(unit: np.ndarray, table: int, groups: int) -> np.ndarray:
    """``(vectors, 1 + probes)``: the key of each vector's own cell, then those of the nearest neighbouring ones."""
    rows, size = unit.shape
    chance = np.random.default_rng([table, groups, size])
    width = max(size, 8 * groups)
    turned = np.linalg.qr(chance.normal(size=(width, width)))[0][:size, : 8 * groups]
    points = (unit @ turned * (STRETCH * sqrt(width))).reshape(rows, groups, 8)
    cells = nearest_point(points)
    # Keys add up over coordinates, so a step to a neighbour adds the same to any key.
    weights = chance.integers(-(2**62), 2**62, size=(groups, 8))
    own = (np.rint(cells * 2).astype(np.int64) * weights).sum((1, 2)) + chance.integers(-(2**62), 2**62)
    steps = (np.rint(STEPS * 2).astype(np.int64)[None] * weights[:, None]).sum(2).ravel()
    gain = ((points - cells) @ STEPS.T).reshape(rows, -1)
    best = np.argpartition(-gain, PROBES * groups, axis=1)[:, : PROBES * groups]
    return np.concatenate([own[:, None], own[:, None] + steps[best]], axis=1)


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Does either vector look into the other's own cell?"""
    return (a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)


@cache
def tables_needed(size: int, groups: int, cosine: float, recall: float, pairs: int = 2000) -> int:
    """Tables that find ``recall`` of the pairs that are just similar enough."""
    if size == 1:
        return 1
    chance = np.random.default_rng(size)
    a, b = chance.normal(size=(2, pairs, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    b = cosine * a + sqrt(1 - cosine**2) * b
    found = np.mean([_meet(table_keys(a, t, groups), table_keys(b, t, groups)).mean() for t in range(4)])
    return ceil(log(1 - recall) / log(1 - min(found, 1 - 1e-9)))


def _index(vectors: DataFrame, groups: int, cosine: float, recall: float) -> DataFrame:
    """``(label, key, id, signs, own)`` for every cell that a vector lies in or looks into."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, ids, lists = batch.columns
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                values = lists.take(rows).flatten().to_numpy().astype(float).reshape(len(rows), size)
                unit = values / np.abs(values).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                planes = np.random.default_rng(size).normal(size=(size, SIGNS))
                signs = np.packbits(unit @ planes > 0, axis=1).view(np.int64).ravel()
                for table in range(tables_needed(int(size), groups, cosine, recall)):
                    found = table_keys(unit, table, groups)
                    each = pa.array(np.repeat(np.arange(len(rows)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            label.take(rows).take(each), pa.array(found.ravel()), ids.take(rows).take(each),
                            pa.array(signs).take(each), pa.array(np.tile(np.arange(found.shape[1]) == 0, len(rows))),
                        ],
                        names=["label", "key", "id", "signs", "own"],
                    )

    kinds = dict(vectors.dtypes)
    schema = f"label {kinds['label']}, key long, id {kinds['id']}, signs long, own boolean"
    return vectors.select("label", "id", "vector").mapInArrow(keys, schema)


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.93, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row for each vector.

    Vectors with one label and a cosine of at least ``cosine`` are linked; their
    cosine is computed in double precision, so no other pair is.  ``n_links`` counts
    the vectors linked directly, equal ones included, ``component_id`` is the smallest
    id that links reach, and ``kept`` marks the vector with that id.

    Vectors without a label or an id link with nothing, nor do those that are null,
    empty or zero or that hold a null, an infinite number or none (NaN).  Vectors of
    different lengths are not compared.  Rows that share an id share its links.
    Equal vectors are compared once, however many there are.
    """
    rows = vectors.selectExpr(f"`{id_col}` as id", f"`{label_col}` as label", f"`{vector_col}` as vector")
    usable = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    marked = rows.selectExpr("id", "label", "vector", f"if(id is not null and label is not null and {usable}, xxhash64(label, vector), null) as h1", "xxhash64('second', vector) as h2")
    same = ["h1", "h2"]
    folded = marked.where("h1 is not null").groupBy(*same).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    folded = materialize(folded, "vectors")
    largest = folded.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    groups = max(1, ceil(log(largest / BY_CHANCE) / log(1 / LEFT)))

    index = materialize(_index(folded.withColumnRenamed("first", "id"), groups, cosine, recall), "cells")
    apart = acos(cosine) / pi
    most = ceil(SIGNS * apart + 5 * sqrt(SIGNS * apart * (1 - apart)))
    met = index.where("own").alias("x").join(
        index.alias("y"),
        F.expr(f"x.label = y.label and x.key = y.key and if(y.own, x.id < y.id, x.id <> y.id) and bit_count(x.signs ^ y.signs) <= {most}"),
    )
    pairs = met.selectExpr("least(x.id, y.id) as a", "greatest(x.id, y.id) as b").distinct()
    dot = "aggregate(zip_with({0}, {1}, (x, y) -> double(x) * double(y)), 0D, (s, x) -> s + x)"
    sides = folded.selectExpr("first", "label", "vector", f"sqrt({dot.format('vector', 'vector')}) as length")
    a, b = (sides.selectExpr(f"first as {s}", f"label as label_{s}", f"vector as vector_{s}", f"length as length_{s}") for s in "ab")
    compared = pairs.join(a, "a").join(b, "b").where(
        f"label_a = label_b and size(vector_a) = size(vector_b) and {dot.format('vector_a', 'vector_b')} / length_a / length_b >= {cosine}"
    )
    links = materialize(compared.select("a", "b").distinct(), "links")

    copies = folded.groupBy("first").agg(F.sum("copies").alias("copies"))
    both = links.union(links.select("b", "a"))
    linked = both.join(copies.selectExpr("first as b", "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    reached = components(links).selectExpr("node as a", "component")
    ends = folded.select(*same, "first", "copies").join(linked.withColumnRenamed("a", "first"), "first", "left").join(
        reached.withColumnRenamed("a", "first"), "first", "left"
    )
    ends = ends.selectExpr(*same, "copies - 1 + coalesce(others, 0) as n_links", "coalesce(component, first) as component")
    return marked.select("id", *same).join(ends, same, "left").selectExpr(
        f"id as `{id_col}`", "coalesce(n_links, 0L) as n_links", "coalesce(component, id) as component_id", "coalesce(component, id) <=> id as kept"
    )
