"""Approximate reports against exact computations on the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventlake.jobs import context, reports


def test_tone_quantiles_within_one_percent_rank(spark, mid_dir):
    summary = context.summary(spark, mid_dir).where((F.col("Actor1_Country") != "") & F.col("AvgTone").isNotNull())
    values = defaultdict(list)
    for r in summary.select("Actor1_Country", "AvgTone").collect():
        values[r[0]].append(float(r[1]))
    for r in reports.approx_tone_quantiles(spark, mid_dir).collect():
        tones = sorted(values[r["Actor1_Country"]])
        n = len(tones)
        assert r["n"] == n
        for p, q in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            assert q in tones
            ranks = [i + 1 for i, t in enumerate(tones) if t == q]
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_sources_bounds(spark, mid_dir):
    mentions = context.mentions(spark, mid_dir)
    total = mentions.count()
    exact = Counter(r[0] for r in mentions.where(F.col("MentionSourceName").isNotNull()).select("MentionSourceName").collect())
    got = {r[0]: r[1] for r in reports.approx_top_sources(spark, mid_dir).collect()}
    for name, c in exact.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.009 * total:
            assert name not in got
    for name, est in got.items():
        assert exact[name] - 0.001 * total <= est <= exact[name] + 0.001 * total
