"""Load jobs: file list, code lists, feed lakes, catalog tables and the backfill.

Every function takes a Spark session and the folder of raw feed tables and
returns a DataFrame; the ones that load write a new lake under the shared work
folder first and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.jobs import context
from eventlake.operators.feeds import parse_records, select_archive_records
from eventlake.operators.lookups import load_code_lists
from eventlake.operators.manifest import (
    anomalies,
    daily_batches,
    date_window,
    feed_archives,
    feed_report,
    load_manifest,
)
from eventlake.plans.backfill import BackfillConfig, FurtherFeed, load_single_feed, log_report, run_backfill, windowed_manifest
from eventlake.plans.current import merge_days
from eventlake.plans.lake import load_feed, read_lake
from eventlake.plans.warehouse import Warehouse
from eventlake.schemas import (
    EVENT_REPORT_COLUMNS,
    FeedSpec,
    EVENTS,
    GKG,
    GKG_REPORT_COLUMNS,
    MENTION_REPORT_COLUMNS,
    MENTIONS,
    SUMMARY_COLUMNS,
)
from eventlake.jobs.restated_sql import (
    EVENTS_LAKE_CTE,
    EVENTS_SUMMARY_SQL,
    GKG_LAKE_CTE,
    LOOKUPS_SQL,
    MANIFEST_SQL,
    MENTIONS_LAKE_CTE,
    over_both,
)
from eventlake.session import ensure_utc, fresh_dir
from eventlake.sources.raw import RawTables


def manifest_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master file list, typed: size, id, URL, publish time and day."""
    ensure_utc(spark)
    return load_manifest(RawTables(spark, source_dir).masterlist())


def manifest_feed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and MiB per feed inside the default date window."""
    report = feed_report(date_window(manifest_load(spark, source_dir)))
    log_report(report)
    return report


def manifest_daily_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed's windowed URLs grouped by publish day."""
    return daily_batches(date_window(manifest_load(spark, source_dir)))


def manifest_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """File-list lines that the load cannot use as listed, with reasons."""
    return anomalies(RawTables(spark, source_dir).masterlist())


def lookup_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight code lists into a new warehouse; returns the stored rows."""
    ensure_utc(spark)
    warehouse = Warehouse(spark, fresh_dir(spark, "lookups"), context.new_database_name())
    warehouse.load_lookups(load_code_lists(RawTables(spark, source_dir).code_lists()))
    return warehouse.lookups()


def _load_one_feed(spark: SparkSession, source_dir: str, spec, columns: list[str]) -> DataFrame:
    ensure_utc(spark)
    root = fresh_dir(spark, spec.name)
    load_single_feed(spark, RawTables(spark, source_dir), spec, root)
    warehouse = Warehouse(spark, root, context.new_database_name())
    warehouse.register_rejects()
    if spec is GKG:
        return read_lake(spark, root, spec).select(*columns)
    warehouse.register_feed(spec)
    return warehouse.table(spec.name).select(*columns)


def events_lake_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse, validate and load the windowed events archives by publish day."""
    return _load_one_feed(spark, source_dir, EVENTS, EVENT_REPORT_COLUMNS)


def mentions_lake_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse, validate and load the windowed mentions archives by publish day."""
    return _load_one_feed(spark, source_dir, MENTIONS, MENTION_REPORT_COLUMNS)


def gkg_lake_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the windowed knowledge-graph archives, packed fields kept as text."""
    return _load_one_feed(spark, source_dir, GKG, GKG_REPORT_COLUMNS)


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish days the events and mentions loads skipped, with bad-line counts."""
    return context.backfilled(spark, source_dir).rejects


def events_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship labelled summary of located events."""
    return context.summary(spark, source_dir)


def mentions_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four-column mentions view."""
    return context.backfilled(spark, source_dir).warehouse.table("mentions_summary")


def backfill_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A complete backfill into a new lake; returns the summary it stored."""
    result = context.fresh_backfill(spark, source_dir)
    return result.warehouse.table("events_summary").select(*[c for c, _ in SUMMARY_COLUMNS])


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill twice, the second time with clean start; rows per source table."""
    first = context.fresh_backfill(spark, source_dir)
    warehouse = first.warehouse
    run_backfill(spark, RawTables(spark, source_dir), warehouse.root, warehouse.database, BackfillConfig(clean_start=True))
    counts = [
        warehouse.table(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in warehouse.source_tables()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reload_day(spark: SparkSession, raw: RawTables, root: str, day: dt.date, spec=EVENTS):
    """Load again the archives stamped on ``day``; only that partition is rewritten."""
    windowed = windowed_manifest(raw, BackfillConfig())
    archives = feed_archives(windowed, spec.token).where(F.col("ingest_date") == F.lit(day))
    return load_feed(spark, raw.records(spec.name), archives, spec, root)


def lake_day_reload(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2023, 3, 10)) -> DataFrame:
    """Build the events lake, reload one publish day, return all lake rows."""
    ensure_utc(spark)
    raw = RawTables(spark, source_dir)
    root = fresh_dir(spark, "reload")
    load_feed(spark, raw.records("events"), feed_archives(windowed_manifest(raw, BackfillConfig()), "export"), EVENTS, root)
    reload_day(spark, raw, root, day)
    return read_lake(spark, root, EVENTS).select(*EVENT_REPORT_COLUMNS)


def events_month_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy loaded events into a table partitioned by event month."""
    warehouse = context.backfilled(spark, source_dir).warehouse
    warehouse.load_month_table(EVENTS, warehouse.table("events"), "events_by_month")
    cols = [c for c in EVENT_REPORT_COLUMNS if c not in ("source_file", "ingest_date")]
    return warehouse.table("events_by_month").select(*cols, "event_month")


def mentions_month_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy loaded mentions into a table partitioned by the month of the event time."""
    warehouse = context.backfilled(spark, source_dir).warehouse
    warehouse.load_month_table(MENTIONS, warehouse.table("mentions"), "mentions_by_month")
    cols = [c for c, _ in MENTIONS.columns]
    return warehouse.table("mentions_by_month").select(*cols, "event_month")


def archive_audit(parsed: DataFrame, archives: DataFrame) -> DataFrame:
    """Per archive: lines, bad lines and lines that reached the lake.

    Aggregates to one row per archive first; the day-level skip rule is then
    a window over that small per-archive table, never over the lines.
    """
    per_file = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_bad").cast("int")).alias("bad_lines"),
    )
    joined = archives.join(per_file, archives["FileUrl"] == per_file["source_file"], "left").select(
        "FileUrl",
        "ingest_date",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
    )
    day_bad = F.sum("bad_lines").over(Window.partitionBy("ingest_date"))
    return joined.select(
        "FileUrl", "ingest_date", "lines", "bad_lines",
        F.when(day_bad > 0, F.lit(0)).otherwise(F.col("lines") - F.col("bad_lines")).cast("bigint").alias("loaded"),
    )


def file_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines read, bad and loaded for every windowed events archive."""
    ensure_utc(spark)
    raw = RawTables(spark, source_dir)
    archives = feed_archives(windowed_manifest(raw, BackfillConfig()), EVENTS.token)
    parsed = parse_records(select_archive_records(raw.records("events"), archives, EVENTS), EVENTS)
    return archive_audit(parsed, archives)


def events_dedup_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current events: one row per id, the latest published version, merged in by publish day."""
    warehouse = context.backfilled(spark, source_dir).warehouse
    merge_days(warehouse, [r[0] for r in warehouse.table("events").select("ingest_date").distinct().collect()])
    return warehouse.table("events_current").select(*EVENT_REPORT_COLUMNS)


# -- restated statements (DuckDB, over the raw tables) -- -------------------------------

MANIFEST_LOAD_SQL = MANIFEST_SQL

MANIFEST_FEED_REPORT_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
w AS (SELECT * FROM m WHERE Date >= DATE '2023-03-01' AND Date < DATE '2023-07-01'),
f(feed) AS (VALUES ('export'), ('mentions'), ('gkg'))
SELECT f.feed, count(w.FileUrl)::BIGINT AS files, COALESCE(sum(w.Size), 0) / 1048576.0 AS size_mib
FROM f LEFT JOIN w ON strpos(w.FileUrl, f.feed) > 0
GROUP BY f.feed
"""

MANIFEST_DAILY_BATCHES_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
w AS (SELECT * FROM m WHERE Date >= DATE '2023-03-01' AND Date < DATE '2023-07-01'),
f(feed) AS (VALUES ('export'), ('mentions'), ('gkg'))
SELECT f.feed, w.Date, list_sort(list(w.FileUrl)) AS urls, count(*)::BIGINT AS files
FROM f JOIN w ON strpos(w.FileUrl, f.feed) > 0
GROUP BY f.feed, w.Date
"""

LOOKUP_TABLES_LOAD_SQL = LOOKUPS_SQL

EVENTS_LAKE_LOAD_SQL = EVENTS_LAKE_CTE + " SELECT " + ", ".join(f'"{c}"' for c in EVENT_REPORT_COLUMNS) + " FROM lake"
MENTIONS_LAKE_LOAD_SQL = MENTIONS_LAKE_CTE + " SELECT " + ", ".join(f'"{c}"' for c in MENTION_REPORT_COLUMNS) + " FROM lake"
GKG_LAKE_LOAD_SQL = GKG_LAKE_CTE + " SELECT " + ", ".join(f'"{c}"' for c in GKG_REPORT_COLUMNS) + " FROM lake"

LOAD_REJECTS_SQL = over_both(
    "SELECT 'export' AS feed, ingest_date, bad_lines FROM ev_bad_days "
    "UNION ALL SELECT 'mentions', ingest_date, bad_lines FROM mn_bad_days"
)

EVENTS_SUMMARY_RESTATED_SQL = EVENTS_SUMMARY_SQL
BACKFILL_RUN_SQL = EVENTS_SUMMARY_SQL

MENTIONS_SUMMARY_SQL = MENTIONS_LAKE_CTE + (
    " SELECT GLOBALEVENTID AS Id, EventTimeDate AS RecordDate, MentionType, Confidence FROM lake"
)

FILE_LOAD_AUDIT_SQL = EVENTS_LAKE_CTE + """
, per_file AS (SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE _bad) AS bad_lines FROM parsed GROUP BY source_file),
arch AS (SELECT DISTINCT FileUrl, Date AS ingest_date FROM manifest
         WHERE Date >= DATE '2023-03-01' AND Date < DATE '2023-07-01' AND strpos(FileUrl, 'export') > 0)
SELECT a.FileUrl, a.ingest_date, COALESCE(p.lines, 0)::BIGINT AS lines, COALESCE(p.bad_lines, 0)::BIGINT AS bad_lines,
  CASE WHEN a.ingest_date IN (SELECT ingest_date FROM bad_days) THEN 0 ELSE COALESCE(p.lines, 0) - COALESCE(p.bad_lines, 0) END::BIGINT AS loaded
FROM arch a LEFT JOIN per_file p ON p.source_file = a.FileUrl
"""

EVENTS_MONTH_TABLE_LOAD_SQL = EVENTS_LAKE_CTE + " SELECT " + ", ".join(
    f'"{c}"' for c in EVENT_REPORT_COLUMNS if c not in ("source_file", "ingest_date")
) + ", (year(SQLDATE) * 100 + month(SQLDATE))::INTEGER AS event_month FROM lake"

MENTIONS_MONTH_TABLE_LOAD_SQL = MENTIONS_LAKE_CTE + " SELECT " + ", ".join(
    f'"{c}"' for c, _ in MENTIONS.columns
) + ", (year(EventTimeDate) * 100 + month(EventTimeDate))::INTEGER AS event_month FROM lake"

EVENTS_DEDUP_BY_ID_SQL = EVENTS_LAKE_CTE + " SELECT " + ", ".join(f'"{c}"' for c in EVENT_REPORT_COLUMNS) + """
FROM lake QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC NULLS LAST, source_file DESC NULLS LAST) = 1
"""


# -- a further feed through the generic loader ------------------------------------------

# The file list itself as a feed: one line per listed archive, its day the
# archive's publish day.  A table-level transform adds the numeric size and
# the feeds each archive belongs to.
ARCHIVE_INDEX = FeedSpec(
    name="archive_index",
    token="",
    columns=[("Size", "string"), ("Id", "string"), ("FileUrl", "string")],
    order_by=("FileUrl",),
)


def index_transform(rows: DataFrame) -> DataFrame:
    from eventlake.functions.columns import coerce_size
    from eventlake.operators.manifest import feed_split

    return feed_split(rows.withColumn("Size", coerce_size("Size"))).withColumnRenamed("feed", "feed_name")


def custom_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a further feed by day with the generic loader: here, an index of the listed archives.

    The reader yields the feed's raw lines (the file list, each line standing
    for its own archive); the loader validates them, applies the table-level
    transform and writes them by publish day like any other feed.
    """
    ensure_utc(spark)
    raw = RawTables(spark, source_dir)
    root = fresh_dir(spark, "index")

    def read(archives: DataFrame) -> DataFrame:
        return raw.masterlist().select("Size", "Id", "FileUrl", F.col("FileUrl").alias("source_file"))

    load_single_feed(spark, raw, FurtherFeed(ARCHIVE_INDEX, read, index_transform), root)
    ddl = "Size double, Id string, FileUrl string, source_file string, feed_name string, ingest_date date"
    return spark.read.schema(ddl).parquet(f"{root}/{ARCHIVE_INDEX.name}")
