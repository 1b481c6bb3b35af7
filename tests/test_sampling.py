"""The stratified sample: per-stratum size bounds, rows taken unchanged, seeded repeatability."""

from __future__ import annotations

import math
from collections import Counter

from eventlake.jobs import reports
from eventlake.schemas import SUMMARY_COLUMNS
from eventlake.jobs import context
from eventlake.operators.reports import stratified_sample


def test_sample_bounds_and_repeatability(spark, mid_dir):
    summary = context.summary(spark, mid_dir).select(*[c for c, _ in SUMMARY_COLUMNS])
    full = Counter(tuple(r) for r in summary.collect())
    first = [tuple(r) for r in reports.events_stratified_sample(spark, mid_dir).collect()]
    again = [tuple(r) for r in reports.events_stratified_sample(spark, mid_dir).collect()]
    assert sorted(first, key=repr) == sorted(again, key=repr)
    picked = Counter(first)
    assert all(picked[row] <= full[row] for row in picked)
    label = [c for c, _ in SUMMARY_COLUMNS].index("Actor1_Country")
    sizes = Counter(row[label] for row in full.elements())
    kept = Counter(row[label] for row in first)
    for stratum, n in sizes.items():
        f = 0.01 * n
        assert max(1, f - 3 * math.sqrt(f) - 1) <= kept[stratum] <= f + 3 * math.sqrt(f) + 1


def test_bounds_hold_for_every_seed(spark):
    # Made-up strata, one of them with a single row that repeats very often.
    rows = spark.range(3000).selectExpr("if(id < 1500, 'big', if(id < 2900, 'same', string(id % 20))) as s", "if(id between 1500 and 2899, 0, id) as v")
    rows = rows.union(rows.where("s = 'big'").selectExpr("cast(null as string)", "v")).cache()
    samples = []
    for seed in range(3):
        kept = stratified_sample(rows, 0.01, seed, "s").collect()
        assert Counter(r["s"] for r in kept) == {"big": 15, "same": 14, None: 15} | {str(i): 1 for i in range(20)}
        samples.append(sorted(r["v"] for r in kept if r["s"] == "big"))
    assert samples[0] != samples[1]
