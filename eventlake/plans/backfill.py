"""The whole backfill: file list to lake, catalog tables and both summaries.

Steps, in order: type the file list and apply the date window, log the feed
report before any archive is read, load the code lists, load the events and
mentions archives into the lake by publish day (recording skipped days),
register the source tables, rebuild ``events_summary`` and publish
``mentions_summary``.  Running it twice gives the same tables, with or without
``clean_start``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.columns import DEFAULT_NULL_TOKENS
from eventlake.operators.lookups import load_code_lists
from eventlake.operators.manifest import (
    DEFAULT_MAX_DATE,
    date_window,
    feed_archives,
    feed_report,
    load_manifest,
)
from eventlake.operators.models import events_summary
from eventlake.plans.lake import FeedLoad, load_feed, record_rejects
from eventlake.plans.warehouse import Warehouse
from eventlake.schemas import EVENTS, MENTIONS, FeedSpec
from eventlake.session import ensure_utc, union_all, wide_row_codegen
from eventlake.sources.archives import PublishedFeed
from eventlake.sources.raw import RawTables

log = logging.getLogger("eventlake")


@dataclass(frozen=True)
class FurtherFeed:
    """A feed beyond the built-in ones.

    ``read`` gets the listed archives (``FileUrl``) and returns their lines: the
    spec's columns as text and ``source_file``, the archive's ``FileUrl``.
    ``transform`` may change the validated rows before they are written; it
    keeps ``ingest_date``.
    """

    spec: FeedSpec
    read: Callable[[DataFrame], DataFrame]
    transform: Callable[[DataFrame], DataFrame] | None = None


@dataclass
class BackfillConfig:
    """Parameters of a backfill run.

    ``min_date`` is day-first text (``1/3/2023`` is 1 March) or a date;
    ``max_datetime`` is exclusive and its time of day is ignored.
    """

    min_date: str | dt.date = "1/3/2023"
    max_datetime: dt.datetime | dt.date | None = dt.datetime.combine(DEFAULT_MAX_DATE, dt.time())
    clean_start: bool = True
    on_error: str = "skip_day"
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS
    feeds: tuple[FeedSpec, ...] = (EVENTS, MENTIONS)
    extra_feeds: tuple[FurtherFeed, ...] = ()


@dataclass
class BackfillResult:
    warehouse: Warehouse
    report: list[tuple[str, int, float]]
    rejects: DataFrame
    lookup_counts: dict[str, int]
    run_id: str

    def events_summary(self) -> DataFrame:
        return self.warehouse.table("events_summary")


def windowed_manifest(raw: RawTables, config: BackfillConfig) -> DataFrame:
    manifest = load_manifest(raw.masterlist(), config.null_tokens)
    return date_window(manifest, config.min_date, config.max_datetime)


def log_report(report: DataFrame) -> list[tuple[str, int, float]]:
    """Log files and size per feed; returns the report's rows, one for each feed."""
    rows = [(r["feed"], r["files"], r["size_mib"]) for r in report.collect()]
    for feed, files, size in rows:
        log.info("feed %s: %d files, %.3f MiB", feed, files, size)
    return rows


def _as_feed(raw: RawTables | PublishedFeed, feed: FeedSpec | FurtherFeed) -> FurtherFeed:
    return feed if isinstance(feed, FurtherFeed) else FurtherFeed(feed, lambda archives: raw.records(feed.name, archives))


def run_backfill(
    spark: SparkSession,
    raw: RawTables | PublishedFeed,
    lake_root: str,
    database: str,
    config: BackfillConfig | None = None,
) -> BackfillResult:
    """Run the backfill into ``lake_root`` and database ``database``."""
    config = config or BackfillConfig()
    ensure_utc(spark)
    run_id = uuid.uuid4().hex
    windowed = windowed_manifest(raw, config).cache()

    report = log_report(feed_report(windowed))

    warehouse = Warehouse(spark, lake_root, database)
    warehouse.create_database()
    if config.clean_start:
        warehouse.drop_source_tables()
    counts = warehouse.load_lookups(load_code_lists(raw.code_lists(), config.null_tokens))

    files = {feed: n for feed, n, _ in report}

    def load(feed: FurtherFeed) -> FeedLoad:
        archives = feed_archives(windowed, feed.spec.token)
        return load_feed(
            spark,
            feed.read(archives),
            archives,
            feed.spec,
            lake_root,
            config.null_tokens,
            config.on_error,
            archive_rows=files.get(feed.spec.token),
            transform=feed.transform,
        )

    # The feeds are independent: their Spark jobs run side by side.
    feeds = [_as_feed(raw, feed) for feed in (*config.feeds, *config.extra_feeds)]
    with wide_row_codegen(spark), ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        loads = list(pool.map(load, feeds))
    record_rejects(spark, lake_root, union_all([ld.rejects for ld in loads]), run_id)
    warehouse.register_rejects()
    rejects = warehouse.table("load_rejects").where(F.col("run_id") == run_id).select("feed", "ingest_date", "bad_lines")
    windowed.unpersist()

    for spec in (EVENTS, MENTIONS):
        warehouse.register_feed(spec)
    summary = events_summary(warehouse.table("events"), warehouse.lookups(), counts)
    warehouse.materialize("events_summary", summary, ["RecordDate"])
    warehouse.publish_mentions_summary()
    return BackfillResult(warehouse, report, rejects, counts, run_id)


def load_single_feed(
    spark: SparkSession,
    raw: RawTables | PublishedFeed,
    feed: FeedSpec | FurtherFeed,
    lake_root: str,
    config: BackfillConfig | None = None,
) -> FeedLoad:
    """Load the windowed archives of one feed into the lake and record the days it skips."""
    config = config or BackfillConfig()
    feed = _as_feed(raw, feed)
    archives = feed_archives(windowed_manifest(raw, config), feed.spec.token)
    loaded = load_feed(
        spark, feed.read(archives), archives, feed.spec, lake_root,
        config.null_tokens, config.on_error, transform=feed.transform,
    )
    record_rejects(spark, lake_root, loaded.rejects, uuid.uuid4().hex)
    return loaded
