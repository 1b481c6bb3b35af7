"""The effect of each of many labels on a value, with all other labels held equal.

This is least squares over rows that hold a list of labels each, with a constant
and a penalty on the squared effects.  The equations are solved by conjugate
gradients: each step needs only what the rows give for one trial solution, which
is summed where the rows lie.  The table of labels by labels is never formed.  What
the driver holds is a few numbers for each label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize

#: Labels are a vocabulary, such as news themes.  Their effects must fit into memory.
MOST_LABELS = 10_000_000


def conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray, error: float) -> np.ndarray:
    """Solve for ``target``, until the length of what is left is below ``error`` or as small as rounding allows.

    With a penalty of 1 every effect is then within ``error`` of its exact value.
    """
    solution, left = np.zeros_like(target), target.copy()
    scaled = left / diagonal
    step, size = scaled.copy(), left @ scaled
    enough = max(error, 1e-13 * np.linalg.norm(target))
    for _ in range(10 * len(target) + 10):
        if np.linalg.norm(left) <= enough:
            break
        moved = product(step)
        length = size / (step @ moved)
        solution += length * step
        left -= length * moved
        scaled = left / diagonal
        size, before = left @ scaled, size
        step = scaled + size / before * step
    return solution


def _numbered(rows: DataFrame, labels: np.ndarray) -> DataFrame:
    """``numbers``: the place of each row's labels in the sorted ``labels``."""
    known = rows.sparkSession.sparkContext.broadcast(labels)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            places = np.searchsorted(known.value, lists.flatten().to_numpy()).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lists.value_lengths())), pa.int32()), pa.array(places))
            yield pa.RecordBatch.from_arrays([found], names=["numbers"])

    return materialize(rows.mapInArrow(number, "numbers array<int>"), "label-numbers")


def label_effects(rows: DataFrame, labels: str = "themes", value: str = "tone", error: float = 0.0005) -> DataFrame:
    """``(label, rows, mean, effect)`` for every label that a row holds.

    ``labels`` is an array of distinct texts, ``value`` a number without nulls.  The
    effects and a constant minimise the sum of squared differences between each row's
    value and the constant plus its effects, plus the sum of squared effects.  Each is
    within ``error`` of the exact value.  Rows without labels take part.
    """
    spark = rows.sparkSession
    stored = materialize(rows.selectExpr(f"transform(`{labels}`, x -> xxhash64(x)) as keys", f"`{labels}` as labels", f"double(`{value}`) as value"), "labelled")
    by_label = stored.selectExpr("explode(arrays_zip(keys, labels)) as l", "value").groupBy("l.keys", "l.labels")
    totals = materialize(by_label.agg(F.count("*").alias("n"), F.sum("value").alias("total")).withColumnsRenamed({"keys": "key", "labels": "label"}), "labels")
    known = totals.count()
    if known > MOST_LABELS:
        raise ValueError(f"{known} different labels, at most {MOST_LABELS} are supported")
    found = totals.select("key", "n", "total").toPandas().sort_values("key")
    keys, n, total = (found[c].to_numpy() for c in ("key", "n", "total"))
    count, mean = stored.agg(F.count("*"), F.avg("value")).first()
    numbered = _numbered(stored.where("size(keys) > 0").select("keys"), keys)

    def together(trial: np.ndarray) -> np.ndarray:
        """For each label the sum, over the rows with it, of all their labels' trial effects."""
        shared = spark.sparkContext.broadcast(trial)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(shared.value))
            for batch in batches:
                lists = batch.column(0)
                numbers, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                of_row = np.add.reduceat(shared.value[numbers], np.append(0, np.cumsum(sizes)[:-1]))
                sums += np.bincount(numbers, np.repeat(of_row, sizes), len(sums))
            touched = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(touched), pa.array(sums[touched])], names=["number", "value"])

        parts = numbered.mapInArrow(add, "number long, value double").groupBy("number").agg(F.sum("value").alias("value")).toPandas()
        shared.unpersist()
        sums = np.zeros(len(trial))
        sums[parts["number"].to_numpy(np.int64)] = parts["value"]
        return sums

    # The constant is the mean of what the effects leave, which takes it out of the equations.
    effects = conjugate_gradients(
        lambda trial: together(trial) - n * (n @ trial / count) + trial, total - n * mean, n - n * n / count + 1, error
    ) if len(keys) else np.zeros(0)
    solved = spark.createDataFrame(pa.table({"key": pa.array(keys, pa.int64()), "effect": pa.array(effects, pa.float64())}))
    return totals.join(solved, "key").selectExpr("label", "n as rows", "total / n as mean", "effect")
