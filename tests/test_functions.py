"""Column functions on small hand-built values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions.columns import (
    as_date,
    clean_field,
    coerce_size,
    parse_date8,
    parse_timestamp14,
    url_stamp,
    year_month,
)


def test_size_coercion(spark):
    df = spark.createDataFrame([("abc",), ("12.5",), ("1e3",), ("-",), (None,), ("NA",), ("2048",)], "s string")
    got = [r[0] for r in df.select(coerce_size("s")).collect()]
    assert got == [0.0, 12.5, 1000.0, 0.0, 0.0, 0.0, 2048.0]


def test_null_tokens_and_quotes(spark):
    values = ["NA", "NAM", "NAN", "", '"a""b"', '""', "null", "n/a", "x"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_field("s")).collect()]
    assert got == [None, "NAM", "NAN", None, 'a"b', None, None, None, "x"]


def test_stamps_and_dates(spark):
    df = spark.createDataFrame(
        [("http://x/20240101001500.export.CSV.zip", "20230230", "20230301121500"),
         ("http://x/no-stamp.gkg.zip", "20230301", "2023030112150"),
         (None, "2023031", "20230301126000")],
        "u string, d string, t string",
    )
    rows = df.select(
        parse_timestamp14(url_stamp("u")).alias("stamp"), parse_date8("d").alias("d"), parse_timestamp14("t").alias("t")
    ).collect()
    assert rows[0]["stamp"] == dt.datetime(2024, 1, 1, 0, 15)
    assert rows[0]["d"] is None
    assert rows[0]["t"] == dt.datetime(2023, 3, 1, 12, 15)
    assert rows[1]["stamp"] is None and rows[1]["d"] == dt.date(2023, 3, 1) and rows[1]["t"] is None
    assert rows[2]["stamp"] is None and rows[2]["d"] is None and rows[2]["t"] is None


def test_year_month_and_bounds(spark):
    df = spark.createDataFrame([(dt.date(2022, 12, 31),), (dt.date(2023, 3, 1),)], "d date")
    assert [r[0] for r in df.select(year_month("d")).collect()] == [202212, 202303]
    assert as_date("1/3/2023") == dt.date(2023, 3, 1)
    assert as_date(dt.datetime(2023, 7, 1, 12, 0)) == dt.date(2023, 7, 1)
    assert F is not None


def test_numbers_with_type_suffixes_are_not_numbers(spark):
    from eventlake.functions.columns import coerce_size

    sizes = spark.createDataFrame([("12d",), ("1f",), ("1e3",), ("12.5",), ("-",), (None,)], "s string")
    assert [r[0] for r in sizes.select(coerce_size("s")).collect()] == [0.0, 0.0, 1000.0, 12.5, 0.0, 0.0]
