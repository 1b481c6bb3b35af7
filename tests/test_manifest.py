"""File-list typing, window, feed split and reports on small hand-built lists."""

from __future__ import annotations

import datetime as dt

from eventlake.operators.manifest import anomalies, daily_batches, date_window, feed_report, feed_split, load_manifest

LINES = [
    ("2048", "a1", "http://feed.example.org/20230301001500.export.CSV.zip"),
    ("4096", "b2", "http://feed.example.org/20230301001500.mentions.CSV.zip"),
    ("abc", "c3", "http://feed.example.org/20230301001500.gkg.csv.zip"),
    ("#", None, None),
    ("100", "d4", "http://feed.example.org/20230701001500.export.CSV.zip"),
    ("12.5", "e5", "http://feed.example.org/20230228234500.export.CSV.zip"),
    ("1e3", "f6", "http://feed.example.org/20230315120000.export.gkg.zip"),
    ("7", "g7", "http://feed.example.org/20230316120000.EXPORT.CSV.zip"),
    ("2048", "a1", "http://feed.example.org/20230301001500.export.CSV.zip"),
]


def raw(spark):
    return spark.createDataFrame(LINES, "Size string, Id string, FileUrl string")


def test_load_keeps_every_line(spark):
    m = load_manifest(raw(spark)).collect()
    assert len(m) == len(LINES)
    single = [r for r in m if r["Id"] is None][0]
    assert single["Size"] == 0.0 and single["DateTime"] is None and single["Date"] is None


def test_window_day_first_bound_and_ignored_time(spark):
    m = load_manifest(raw(spark))
    w = date_window(m, "1/3/2023", dt.datetime(2023, 7, 1, 12, 0)).collect()
    urls = {r["FileUrl"] for r in w}
    assert "http://feed.example.org/20230701001500.export.CSV.zip" not in urls
    assert "http://feed.example.org/20230228234500.export.CSV.zip" not in urls
    assert "http://feed.example.org/20230301001500.export.CSV.zip" in urls


def test_feed_split_is_independent_and_case_sensitive(spark):
    m = date_window(load_manifest(raw(spark)), "1/3/2023", dt.date(2023, 7, 1))
    split = {(r["FileUrl"], r["feed"]) for r in feed_split(m).collect()}
    both = "http://feed.example.org/20230315120000.export.gkg.zip"
    assert (both, "export") in split and (both, "gkg") in split
    assert not any(u.endswith("EXPORT.CSV.zip") for u, _ in split)


def test_report_counts_repeats_and_empty_feed(spark):
    m = date_window(load_manifest(raw(spark)), "1/3/2023", dt.date(2023, 7, 1))
    report = {r["feed"]: (r["files"], r["size_mib"]) for r in feed_report(m).collect()}
    assert report["export"] == (3, (2048 * 2 + 1000) / 1048576)
    assert report["mentions"] == (1, 4096 / 1048576)
    assert report["gkg"] == (2, 1000 / 1048576)
    empty = feed_report(m.where("false")).collect()
    assert sorted((r["feed"], r["files"], r["size_mib"]) for r in empty) == [
        ("export", 0, 0.0), ("gkg", 0, 0.0), ("mentions", 0, 0.0)
    ]


def test_daily_batches_sorted_with_repeats(spark):
    m = date_window(load_manifest(raw(spark)), "1/3/2023", dt.date(2023, 7, 1))
    rows = {(r["feed"], r["Date"]): (r["urls"], r["files"]) for r in daily_batches(m).collect()}
    urls, files = rows[("export", dt.date(2023, 3, 1))]
    assert files == 2 and urls == sorted(urls)


def test_anomaly_reasons(spark):
    got = {(r["FileUrl"], r["reason"]): r["occurrences"] for r in anomalies(raw(spark)).collect()}
    assert got[(None, "no_stamp")] == 1 and got[(None, "no_feed")] == 1
    assert got[("http://feed.example.org/20230301001500.gkg.csv.zip", "bad_size")] == 1
    assert got[("http://feed.example.org/20230316120000.EXPORT.CSV.zip", "no_feed")] == 1
    assert got[("http://feed.example.org/20230301001500.export.CSV.zip", "repeated")] == 2
