"""Feed loading on small hand-built lines: validation, day skipping, reloads, labels."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlake.operators.lookups import load_code_lists
from eventlake.operators.models import events_summary
from eventlake.operators.quality import duplicate_ids
from eventlake.plans.backfill import FurtherFeed, load_single_feed
from eventlake.plans.lake import load_feed, read_lake
from eventlake.plans.warehouse import Warehouse
from eventlake.schemas import EVENTS, FeedSpec

DAY1 = "http://feed.example.org/20230310120000.export.CSV.zip"
DAY1B = "http://feed.example.org/20230310121500.export.CSV.zip"
DAY2 = "http://feed.example.org/20230311120000.export.CSV.zip"


def event(gid, source, **fields):
    row = {c: "" for c in EVENTS.names}
    row.update(GLOBALEVENTID=str(gid), SQLDATE="20230309", MonthYear="202303", Year="2023", FractionDate="2023.18",
               IsRootEvent="1", QuadClass="1", NumMentions="3", NumSources="1", NumArticles="3",
               GoldsteinScale="1.5", AvgTone="-2.25", ActionGeo_Lat="10.5", ActionGeo_Long="20.25",
               Actor1CountryCode="AAA", EventCode="010", DATEADDED="20230310120000", SOURCEURL="http://n/1")
    row.update({k: v for k, v in fields.items()})
    return tuple(row[c] for c in EVENTS.names) + (source,)


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENTS.raw_schema())


def archives(spark, urls):
    def day(url):
        stamp = url.rsplit("/", 1)[1][:8]
        return dt.date(int(stamp[:4]), int(stamp[4:6]), int(stamp[6:8]))

    return spark.createDataFrame([(u, day(u)) for u in urls], "FileUrl string, ingest_date date")


def test_bad_line_skips_day_and_keeps_other_days(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = [
        event(1, DAY1), event(1, DAY1B),            # the same id in two archives: both kept
        event(2, DAY1, NumMentions=""),              # empty count: loaded as null
        event(3, DAY1, Actor1Name='"THE ""NORTH"" FRONT"'),
        event(4, DAY2), event(5, DAY2, SQLDATE="20230230"),  # invalid date: day 2 skipped
    ]
    load = load_feed(spark, frame(spark, rows), archives(spark, [DAY1, DAY1B, DAY2]), EVENTS, root)
    lake = read_lake(spark, root, EVENTS)
    got = sorted((r["GLOBALEVENTID"], r["NumMentions"], r["Actor1Name"]) for r in lake.collect())
    assert got == [(1, 3, None), (1, 3, None), (2, None, None), (3, 3, 'THE "NORTH" FRONT')]
    assert [(r["feed"], r["ingest_date"], r["bad_lines"]) for r in load.rejects.collect()] == [
        ("export", dt.date(2023, 3, 11), 1)
    ]


def test_reload_replaces_only_its_day_and_skipped_day_keeps_old_rows(spark, tmp_path):
    root = str(tmp_path / "lake")
    first = [event(1, DAY1), event(4, DAY2)]
    load_feed(spark, frame(spark, first), archives(spark, [DAY1, DAY2]), EVENTS, root)
    # Day 1 again with one more line; day 2 again with a negative id (bad).
    second = [event(1, DAY1), event(9, DAY1), event(-7, DAY2)]
    load_feed(spark, frame(spark, second), archives(spark, [DAY1, DAY2]), EVENTS, root)
    got = sorted((r["ingest_date"], r["GLOBALEVENTID"]) for r in read_lake(spark, root, EVENTS).collect())
    assert got == [(dt.date(2023, 3, 10), 1), (dt.date(2023, 3, 10), 9), (dt.date(2023, 3, 11), 4)]
    # Loading the same input again changes nothing.
    load_feed(spark, frame(spark, second), archives(spark, [DAY1, DAY2]), EVENTS, root)
    again = sorted((r["ingest_date"], r["GLOBALEVENTID"]) for r in read_lake(spark, root, EVENTS).collect())
    assert again == got


def test_reloaded_day_without_lines_is_empty_and_other_days_stay(spark, tmp_path):
    root = str(tmp_path / "lake")
    load_feed(spark, frame(spark, [event(1, DAY1), event(4, DAY2)]), archives(spark, [DAY1, DAY2]), EVENTS, root)
    other = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/events/ingest_date=2023-03-11/*")}
    load_feed(spark, frame(spark, []), archives(spark, [DAY1]), EVENTS, root)
    assert [r["GLOBALEVENTID"] for r in read_lake(spark, root, EVENTS).collect()] == [4]
    assert other and other == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/events/ingest_date=2023-03-11/*")}


def test_stored_days_are_in_order(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = [event((i * 37) % 101, DAY1, SQLDATE=f"202303{1 + i % 9:02d}") for i in range(101)]
    load_feed(spark, frame(spark, rows).repartition(3), archives(spark, [DAY1]), EVENTS, root)
    for file in glob.glob(f"{root}/events/*/*.parquet"):
        stored = pq.read_table(file, columns=list(EVENTS.order_by)).to_pylist()
        assert stored == sorted(stored, key=lambda r: tuple((r[c] is not None, r[c]) for c in EVENTS.order_by))


def test_short_line_and_overflow_are_bad(spark, tmp_path):
    root = str(tmp_path / "lake")
    short = list(event(1, DAY1))
    for i in range(40, 61):
        short[i] = None
    rows = [tuple(short), event(2, DAY2, NumSources="4294967296")]
    load = load_feed(spark, frame(spark, rows), archives(spark, [DAY1, DAY2]), EVENTS, root)
    assert sorted(r["ingest_date"] for r in load.rejects.collect()) == [dt.date(2023, 3, 10), dt.date(2023, 3, 11)]


def test_summary_labels_and_filters(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = [
        event(1, DAY1, EventCode="010", Actor2CountryCode="", Actor1Type1Code="T1"),
        event(2, DAY1, EventCode="10", Actor1CountryCode="ZZZ"),
        event(3, DAY1, ActionGeo_Lat="0", ActionGeo_Long="0"),
        event(4, DAY1, ActionGeo_Long=""),
        event(5, DAY1, Actor1CountryCode=""),
        event(6, DAY1, EventCode="020"),
    ]
    load_feed(spark, frame(spark, rows), archives(spark, [DAY1]), EVENTS, root)
    code_lists = spark.createDataFrame(
        [("cameo_country", 1, "CODE", "LABEL"), ("cameo_country", 2, "AAA", "Aland"),
         ("cameo_eventcodes", 1, "CODE", "DESC"), ("cameo_eventcodes", 2, "010", "Comment"),
         ("cameo_eventcodes", 3, "020", "Appeal"), ("cameo_eventcodes", 4, "020", "Appeal twice"),
         ("cameo_type", 1, "CODE", "LABEL"), ("cameo_type", 2, "T1", "Type one")],
        "list_name string, line_no int, code string, label string",
    )
    summary = events_summary(read_lake(spark, root, EVENTS), load_code_lists(code_lists))
    got = sorted(
        (r["Id"], r["Actor1_Country"], r["Actor2_Country"], r["EventDescription"], r["EventType"])
        for r in summary.collect()
    )
    assert got == [
        (1, "Aland", "", "Comment", "Type one"),
        (2, "", "", "", ""),
        (3, "Aland", "", "Comment", ""),
        (6, "Aland", "", "Appeal", ""),
        (6, "Aland", "", "Appeal twice", ""),
    ]
    assert summary.where(F.col("Id") == 3).select("ActionGeo_Lat").first()[0] == 0.0


def test_header_rule_of_code_lists(spark):
    code_lists = spark.createDataFrame(
        [("cameo_fipscountry", 1, "IN", "Inland"), ("cameo_fipscountry", 2, "NA", "Nowhere"),
         ("cameo_country", 1, "CODE", "LABEL"), ("cameo_country", 2, "NAM", "Namland "),
         ("cameo_country", 3, "NA", "Gone")],
        "list_name string, line_no int, code string, label string",
    )
    got = sorted((r["list_name"], r["code"], r["label"]) for r in load_code_lists(code_lists).collect())
    assert got == [("cameo_country", "NAM", "Namland "), ("cameo_fipscountry", "IN", "Inland")]


def test_further_feed_goes_through_its_reader_and_transform(spark, tmp_path):
    # A made-up feed of ratings; its second day has a score that is no number.
    spec = FeedSpec("ratings", "ratings", [("item", "string"), ("score", "double")], order_by=("item",))
    urls = [f"http://feed.example.org/202303{day}000000.ratings.zip" for day in ("10", "11")]

    class Listed:
        def masterlist(self):
            return spark.createDataFrame([("5", "x", u) for u in [*urls, DAY1]], "Size string, Id string, FileUrl string")

    def read(archives):
        lines = spark.createDataFrame([(0, "a", "1.5"), (0, "b", "2"), (1, "c", "high"), (1, "d", "1")], "n int, item string, score string")
        listed = {r["FileUrl"] for r in archives.collect()}
        assert listed == set(urls)
        return lines.selectExpr("item", "score", f"if(n = 0, '{urls[0]}', '{urls[1]}') as source_file")

    root = str(tmp_path / "lake")
    load_single_feed(spark, Listed(), FurtherFeed(spec, read, lambda rows: rows.withColumn("double_score", F.expr("2 * score"))), root)
    stored = spark.read.parquet(f"{root}/ratings")
    assert sorted((r["item"], r["double_score"], str(r["ingest_date"])) for r in stored.collect()) == [("a", 3.0, "2023-03-10"), ("b", 4.0, "2023-03-10")]
    warehouse = Warehouse(spark, root, f"ratings_{uuid.uuid4().hex[:8]}")
    warehouse.register_rejects()
    skipped = warehouse.table("load_rejects").select("feed", "ingest_date", "bad_lines").collect()
    assert [tuple(r) for r in skipped] == [("ratings", dt.date(2023, 3, 11), 1)]


def test_duplicate_ids_count_rows_archives_versions_and_copies(spark):
    rows = [(1, "f", "d"), (1, "f", "d"), (1, "g", None), (2, "f", "d"), (3, "f", "d"), (3, "f", "e")]
    events = spark.createDataFrame(rows, "GLOBALEVENTID bigint, source_file string, DATEADDED string")
    assert sorted(map(tuple, duplicate_ids(events, events.columns).collect())) == [(1, 3, 2, 1, 1), (3, 2, 1, 2, 0)]
