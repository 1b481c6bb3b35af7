"""What keeps the cost of a feed line low."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.functions.columns import url_day_sql
from eventlake.operators.feeds import archive_date, parse_records, select_archive_records
from eventlake.schemas import MENTIONS
from eventlake.session import wide_row_codegen
from eventlake.sources.archives import archive_lines

DAYS = {
    "http://x/20240101001500.export.CSV.zip": dt.date(2024, 1, 1),
    "http://x/20230228235959.b/20240101000000": dt.date(2023, 2, 28),
    "2023022823595999999": dt.date(2023, 2, 28),
    "20230230000000": None,
    "20230228240000": None,
    "20230228235960": None,
    "2023022823595": None,
    None: None,
}


@pytest.mark.parametrize("rule", [archive_date, lambda url: F.expr(url_day_sql(url))], ids=["column", "text"])
def test_a_url_is_searched_once_for_its_publish_day(spark, rule):
    urls = spark.createDataFrame([(url,) for url in DAYS], "url string").select("url", rule("url").alias("day"))
    assert dict(urls.collect()) == DAYS
    assert urls._jdf.queryExecution().analyzed().toString().count("{14}") == 1


def test_loads_never_run_fused_code_that_is_too_long_to_compile(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    with wide_row_codegen(spark):
        assert int(spark.conf.get(key)) <= 8000
    assert spark.conf.get(key) == before


def test_long_lists_of_archives_are_opened_in_groups(spark, tmp_path):
    urls = [f"http://x/{20240101000000 + i}.export.CSV.zip" for i in range(300)]
    lines = archive_lines(spark, urls, str(tmp_path))
    assert 1 < lines.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    # None of them exists: each has one line without text.
    assert sorted(r.source_file for r in lines.where("line is null").collect()) == urls


def test_lines_take_the_publish_day_of_their_archive(spark):
    urls = [f"http://x/{stamp}.mentions.CSV.zip" for stamp in ("20240101001500", "20240102001500", "20240103001500")]
    lines = spark.createDataFrame([("1",) * len(MENTIONS.names) + (url,) for url in urls * 2], MENTIONS.raw_schema())
    # A listed archive may be listed twice; its lines still come once each.
    listed = spark.createDataFrame([(url,) for url in urls[:2] * 2], "FileUrl string")
    parsed = parse_records(select_archive_records(lines, listed, MENTIONS), MENTIONS)
    got = sorted((r.source_file, r.ingest_date) for r in parsed.select("source_file", "ingest_date").collect())
    assert got == sorted([(urls[0], dt.date(2024, 1, 1)), (urls[1], dt.date(2024, 1, 2))] * 2)
    # The pattern of a stamp is searched for in the list of archives, below the join, never in the lines.
    above = parsed._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[0]
    assert "{14}, 0)" not in above
