"""The Parquet lake: day-partitioned feed loads, lookup snapshots and lake scans.

Layout under one root (any Hadoop URI)::

    <root>/events/ingest_date=YYYY-MM-DD/*.parquet
    <root>/mentions/ingest_date=YYYY-MM-DD/*.parquet
    <root>/gkg/ingest_date=YYYY-MM-DD/*.parquet
    <root>/cameo/<list_name>/*.parquet
    <root>/rejects/*.parquet

A load replaces exactly the publish days it writes (dynamic partition
overwrite); every other day keeps its files.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.columns import DEFAULT_NULL_TOKENS
from eventlake.operators.feeds import archive_date, day_counts, drop_days, parse_records, select_archive_records
from eventlake.schemas import FeedSpec
from eventlake.session import materialize, wide_row_codegen

log = logging.getLogger("eventlake")

REJECTS_DDL = "feed string, ingest_date date, bad_lines bigint, run_id string, recorded_at timestamp_ntz"


def feed_path(root: str, spec: FeedSpec) -> str:
    return f"{root}/{spec.name}"


def write_day_partitions(rows: DataFrame, path: str, order_by: tuple[str, ...], partition: str = "ingest_date") -> None:
    """Replace the written days of a day-partitioned Parquet folder.

    ``rebalance`` lets adaptive execution split a heavy day over several tasks
    (one day may hold a large share of all rows) and merge light ones, and each
    file is sorted by the storage order so Parquet statistics skip well.
    """
    (
        rows.hint("rebalance", partition)
        .sortWithinPartitions(partition, *order_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(partition)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partition: str, values: Iterable) -> None:
    """Leave the given partitions of a Parquet folder without rows; those never stored need nothing.

    A dynamic overwrite replaces only partitions that it has rows for.
    """
    none = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition]))
    for value in values:
        place = f"{path}/{partition}={value}"
        if path_exists(spark, place):
            none.write.mode("overwrite").parquet(place)


def read_lake(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """All lake rows of a feed; an empty frame when nothing was loaded yet."""
    try:
        return spark.read.schema(spec.lake_ddl()).parquet(feed_path(root, spec))
    except AnalysisException:
        return spark.createDataFrame([], spec.lake_ddl())


@dataclass
class FeedLoad:
    """What one feed load did: the days it skipped, with their bad lines."""

    feed: str
    label: str
    rejects: DataFrame

    @property
    def skipped_days(self) -> list[dt.date]:
        return [r["ingest_date"] for r in self.rejects.collect()]


def load_feed(
    spark: SparkSession,
    records: DataFrame,
    archives: DataFrame,
    spec: FeedSpec,
    root: str,
    tokens=DEFAULT_NULL_TOKENS,
    on_error: str = "skip_day",
    archive_rows: int | None = None,
    transform=None,
) -> FeedLoad:
    """Parse, validate and write the listed archives of one feed, by publish day.

    ``on_error``: ``skip_day`` (a day with any bad line is not written and
    keeps its old partition), ``skip_row`` (bad lines are dropped) or ``fail``.
    Lines are converted once and kept in the work folder.  Bad days are found there
    with a small aggregate of two columns; its result has at most one row per
    publish day in the load, so it is collected and applied as a literal filter.  A listed day without any lines is
    empty afterwards, whatever it held before.  ``archive_rows`` may pass a known
    upper bound of the archive count (the file report's count) to the
    broadcast check.  ``transform`` is an optional table-level function applied
    to the validated rows before they are written (it must keep
    ``ingest_date``).
    """
    with wide_row_codegen(spark):
        parsed = materialize(parse_records(select_archive_records(records, archives, spec, archive_rows), spec, tokens), f"{spec.name}-typed")
    lines = day_counts(parsed).collect()
    bad = [r for r in lines if r["bad_lines"]]
    bad_days = sorted(r["ingest_date"] for r in bad)
    if bad_days and on_error == "fail":
        raise ValueError(f"{spec.name}: bad lines on {bad_days}")
    rejects = spark.createDataFrame(
        [(spec.token, r["ingest_date"], r["bad_lines"]) for r in bad] if on_error == "skip_day" else [],
        "feed string, ingest_date date, bad_lines bigint",
    )
    if on_error == "skip_row":
        good = parsed.where(~F.col("_bad")).drop("_bad")
    else:
        # Every line of a day that survives the day filter is good.
        good = drop_days(parsed, bad_days).drop("_bad")
    if transform is not None:
        good = transform(good)
    with wide_row_codegen(spark):
        write_day_partitions(good, feed_path(root, spec), spec.order_by)
    listed = {r[0] for r in archives.select(archive_date("FileUrl")).distinct().collect()}
    empty_partitions(spark, feed_path(root, spec), good.schema, "ingest_date", listed - {None} - {r["ingest_date"] for r in lines})
    for day in bad_days:
        log.warning("%s: skipped publish day %s because of bad lines", spec.name, day)
    return FeedLoad(feed=spec.name, label=spec.token, rejects=rejects)


def record_rejects(spark: SparkSession, root: str, rejects: DataFrame, run_id: str) -> None:
    """Append this run's skipped days to the rejects log."""
    stamped = rejects.select(
        "feed", "ingest_date", "bad_lines",
        F.lit(run_id).alias("run_id"),
        F.localtimestamp().alias("recorded_at"),
    )
    stamped.coalesce(1).write.mode("append").option("compression", "zstd").parquet(f"{root}/rejects")


def write_snapshot(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Replace a small table's snapshot with one sorted file."""
    df.coalesce(1).sortWithinPartitions(*order_by).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(path)
