"""File-list operators: typing, date window, feed split and the load's reports.

The file list is small next to the feeds (one line per 15-minute archive), but
every operator here is still a distributed DataFrame plan; nothing is looped
over on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import (
    DEFAULT_NULL_TOKENS,
    as_date,
    bytes_to_mib,
    coerce_size,
    null_tokens,
    parse_timestamp14,
    url_stamp,
)
from eventlake.schemas import FEEDS

FEED_TOKENS = [(spec.token, spec.token) for spec in FEEDS.values()]
DEFAULT_MIN_DATE = dt.date(2023, 3, 1)
DEFAULT_MAX_DATE = dt.date(2023, 7, 1)


def load_manifest(raw: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Typed file list: ``Size`` double, ``Id``, ``FileUrl``, ``DateTime``, ``Date``.

    Null tokens become null in every field; a size that is missing or not a
    number becomes 0; the publish time is the first 14-digit run of the URL.
    No line is dropped.
    """
    url = null_tokens(F.col("FileUrl"), tokens)
    stamp = parse_timestamp14(url_stamp(url))
    return raw.select(
        coerce_size(F.col("Size"), tokens).alias("Size"),
        null_tokens(F.col("Id"), tokens).alias("Id"),
        url.alias("FileUrl"),
        stamp.alias("DateTime"),
        F.to_date(stamp).alias("Date"),
    )


def date_window(manifest: DataFrame, min_date=DEFAULT_MIN_DATE, max_date=DEFAULT_MAX_DATE) -> DataFrame:
    """Keep ``min_date <= Date < max_date``; the upper bound is optional.

    Bounds accept dates, datetimes (time of day ignored) or day-first text such
    as ``1/3/2023``.  Lines without a publish date drop out.
    """
    lo, hi = as_date(min_date), as_date(max_date)
    cond = F.col("Date").isNotNull()
    if lo is not None:
        cond = cond & (F.col("Date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("Date") < F.lit(hi))
    return manifest.where(cond)


def feed_split(manifest: DataFrame, feeds=FEED_TOKENS) -> DataFrame:
    """One row per line and matching feed; a URL may match several feeds or none.

    The tests are independent, case-sensitive substring matches, so this is an
    explode of the matches rather than a single ``CASE`` chain.
    """
    matches = F.array_compact(
        F.array(*[F.when(F.col("FileUrl").contains(token), F.lit(name)) for name, token in feeds])
    )
    return manifest.select("*", F.explode(matches).alias("feed"))


def feed_report(manifest_windowed: DataFrame, feeds=FEED_TOKENS) -> DataFrame:
    """Files and total size in MiB per feed; always one row per feed."""
    spark = manifest_windowed.sparkSession
    names = spark.createDataFrame([(name,) for name, _ in feeds], "feed string")
    per_feed = (
        feed_split(manifest_windowed, feeds)
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("Size").alias("size"))
    )
    return names.join(per_feed, "feed", "left").select(
        "feed",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(bytes_to_mib(F.col("size")), F.lit(0.0)).cast("double").alias("size_mib"),
    )


def daily_batches(manifest_windowed: DataFrame, feeds=FEED_TOKENS) -> DataFrame:
    """Each feed's URLs grouped by publish day, sorted, repeats kept."""
    return (
        feed_split(manifest_windowed, feeds)
        .groupBy("feed", "Date")
        .agg(F.sort_array(F.collect_list("FileUrl")).alias("urls"))
        .select("feed", "Date", "urls", F.size("urls").cast("bigint").alias("files"))
    )


def feed_archives(manifest_windowed: DataFrame, token: str) -> DataFrame:
    """Distinct archives of one feed with their publish day."""
    return (
        manifest_windowed.where(F.col("FileUrl").contains(token))
        .select("FileUrl", F.col("Date").alias("ingest_date"))
        .distinct()
    )


def anomalies(raw: DataFrame, feeds=FEED_TOKENS, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """File-list lines that cannot be used as listed, with every reason that applies.

    A line is identified by its three raw fields (nulls compare equal).
    Reasons: ``no_stamp``, ``bad_size``, ``no_feed`` and ``repeated``.
    """
    lines = raw.groupBy("Size", "Id", "FileUrl").agg(F.count(F.lit(1)).alias("occurrences"))
    url = null_tokens(F.col("FileUrl"), tokens)
    size = null_tokens(F.col("Size"), tokens)
    any_feed = None
    for _, token in feeds:
        test = url.contains(token)
        any_feed = test if any_feed is None else (any_feed | test)
    reasons = F.array_compact(
        F.array(
            F.when(parse_timestamp14(url_stamp(url)).isNull(), F.lit("no_stamp")),
            F.when(size.isNotNull() & size.try_cast("double").isNull(), F.lit("bad_size")),
            F.when(url.isNull() | ~F.coalesce(any_feed, F.lit(False)), F.lit("no_feed")),
            F.when(F.col("occurrences") > 1, F.lit("repeated")),
        )
    )
    return lines.select("Size", "Id", "FileUrl", F.explode(reasons).alias("reason"), "occurrences")
