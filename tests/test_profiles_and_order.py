"""Values of profiles and estimated counts, and the order in which rows are stored."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventlake.jobs import context, reports
from eventlake.operators.quality import actor_names, null_profile
from eventlake.plans.lake import feed_path
from eventlake.schemas import EVENTS, MENTIONS


def test_nulls_of_every_column(spark):
    table = spark.createDataFrame([(1, None, None), (2, "", None), (None, "x", None)], "a long, b string, c double")
    assert {tuple(r) for r in null_profile(table).collect()} == {("a", 1, 3), ("b", 1, 3), ("c", 3, 3)}


def test_spellings_of_a_name_are_merged(spark):
    names = ["United  Nations", " UNITED NATIONS", "united nations", "united nations", "Ｕnited Nations", "Straße", "STRASSE", " ", "", None]
    got = actor_names(spark.createDataFrame([(n,) for n in names], "Actor1Name string"))
    assert {tuple(r) for r in got.collect()} == {("UNITED NATIONS", 5, 4), ("STRASSE", 2, 2)}


def test_estimated_counts_are_close(spark, small_dir):
    events, mentions = context.events(spark, small_dir), context.mentions(spark, small_dir)
    country = defaultdict(set)
    for event, code in events.select("GLOBALEVENTID", "Actor1CountryCode").where("Actor1CountryCode is not null").collect():
        country[event].add(code)
    rows, by_day, sources = Counter(), defaultdict(set), defaultdict(set)
    for event, time, source in mentions.select("GLOBALEVENTID", "MentionTimeDate", "MentionSourceName").collect():
        rows[time.date()] += 1
        by_day[time.date()].add(event)
        for code in country[event] if source else ():
            sources[time.year * 100 + time.month, code].add(source)
    daily = reports.approx_distinct_events_per_day(spark, small_dir).collect()
    assert {r.day: r.mentions for r in daily} == rows
    assert all(abs(r.events_est - len(by_day[r.day])) <= 0.05 * len(by_day[r.day]) for r in daily)
    monthly = {(int(r.month), r.Actor1CountryCode): r.sources_est for r in reports.approx_distinct_sources_per_country(spark, small_dir).collect()}
    assert monthly.keys() == sources.keys()
    assert all(abs(monthly[k] - len(found)) <= 0.05 * len(found) for k, found in sources.items())


def test_lake_files_keep_the_storage_order(spark, small_dir):
    root = context.backfilled(spark, small_dir).warehouse.root
    for feed in (EVENTS, MENTIONS):
        stored = spark.read.parquet(feed_path(root, feed)).select("_metadata.file_path", "_metadata.row_index", *feed.order_by)
        files = defaultdict(list)
        for path, _, *key in stored.orderBy("file_path", "row_index").where(F.col(feed.order_by[0]).isNotNull()).collect():
            files[path].append(key)
        assert files and all(keys == sorted(keys) for keys in files.values())
