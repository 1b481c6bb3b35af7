"""Analytic jobs over the stored tables of a backfill.

Each job reads the tables that the backfill of the given raw folder stored
(running that backfill first if this application has not yet done so) and
returns its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.jobs import context
from eventlake.operators import conflicts
from eventlake.operators import mentions as m
from eventlake.operators import quality as q
from eventlake.operators import reports as r
from eventlake.operators.lookups import duplicate_codes
from eventlake.operators.manifest import FEED_TOKENS
from eventlake.schemas import EVENTS, SUMMARY_COLUMNS
from eventlake.functions.columns import coerce_size, parse_timestamp14, url_stamp
from eventlake.jobs.restated_sql import (
    GKG_LAKE_CTE,
    LOOKUPS_SQL,
    SUMMARY_SELECT,
    lake_load_sql,
    over_both,
    over_events,
    over_mentions,
    over_summary,
)
from eventlake.schemas import MENTIONS

# -- over the events summary --------------------------------------------------------


def dashboard_country_month(spark: SparkSession, source_dir: str, month: str = "2023-04") -> DataFrame:
    """Events, mentions, mean tone and Goldstein per actor-1 label for one month."""
    return r.dashboard_country_month(context.summary(spark, source_dir), month)


def dashboard_country_compare(spark: SparkSession, source_dir: str, month: str = "2023-04", countries=None) -> DataFrame:
    """Daily measures of a few labels side by side over one month."""
    return r.dashboard_country_compare(context.summary(spark, source_dir), month, countries)


def country_daily_tone(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.country_daily_tone(context.summary(spark, source_dir))


def country_pair_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.country_pair_interactions(context.summary(spark, source_dir))


def top_countries_by_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.top_countries_by_mentions(context.summary(spark, source_dir))


def tone_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.tone_rolling_7day(context.summary(spark, source_dir))


def tone_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.tone_anomaly_days(context.summary(spark, source_dir))


def country_type_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.country_type_rollup(context.summary(spark, source_dir))


def country_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.country_month_over_month(context.summary(spark, source_dir))


def country_top_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.country_top_event_types(context.summary(spark, source_dir))


def geo_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.geo_grid_density(context.summary(spark, source_dir))


def bilateral_event_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.bilateral_event_share(context.summary(spark, source_dir))


def actor_type_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.actor_type_activity(context.summary(spark, source_dir))


def approx_tone_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.approx_tone_quantiles(context.summary(spark, source_dir))


def events_stratified_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded one-percent sample of the summary, stratified by actor-1 label."""
    summary = context.summary(spark, source_dir).select(*[c for c, _ in SUMMARY_COLUMNS])
    return r.stratified_sample(summary, fraction, seed)


# -- over loaded events -------------------------------------------------------------


def quadclass_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.quadclass_share(context.events(spark, source_dir))


def event_root_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.root_profile(context.events(spark, source_dir))


def actor_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.actor_names(context.events(spark, source_dir))


def lookup_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    done = context.backfilled(spark, source_dir)
    return q.lookup_coverage(done.warehouse.table("events"), done.warehouse.lookups(), done.lookup_counts)


def lookup_duplicate_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_codes(context.lookups(spark, source_dir))


def event_code_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.event_code_consistency(context.events(spark, source_dir))


def goldstein_lookup_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.goldstein_mismatch(context.events(spark, source_dir), context.lookups(spark, source_dir))


def duplicate_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    events = context.events(spark, source_dir)
    return q.duplicate_ids(events, events.columns)


def backdated_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.backdated(context.events(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    events = context.events(spark, source_dir)
    ordered = [c for c, _ in EVENTS.columns] + ["source_file", "ingest_date"]
    return q.null_profile(events.select(*ordered))


# -- over loaded mentions -----------------------------------------------------------


def top_events_by_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.top_events(context.mentions(spark, source_dir))


def mention_source_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.source_ranking(context.mentions(spark, source_dir))


def mention_event_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.enrich_with_summary(context.mentions(spark, source_dir), context.summary(spark, source_dir))


def orphan_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.orphans(context.mentions(spark, source_dir), context.events(spark, source_dir))


def first_reporting_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.first_reporters(context.mentions(spark, source_dir))


def event_mention_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.timeline(context.mentions(spark, source_dir))


def mention_counts_per_event(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.counts_per_event(context.events(spark, source_dir), context.mentions(spark, source_dir))


def mention_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.lag_profile(context.mentions(spark, source_dir))


def mention_tone_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.tone_by_country(context.events(spark, source_dir), context.mentions(spark, source_dir))


def mention_confidence_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.confidence_by_source(context.mentions(spark, source_dir))


def mention_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.type_daily(context.mentions(spark, source_dir))


def source_event_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.source_coverage(context.mentions(spark, source_dir))


def approx_top_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.heavy_sources(context.mentions(spark, source_dir))


def approx_distinct_events_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.distinct_events_per_day(context.mentions(spark, source_dir))


def approx_distinct_sources_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.distinct_sources_per_country(context.events(spark, source_dir), context.mentions(spark, source_dir))


# -- knowledge graph and update lists -----------------------------------------------


def conflict_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of material conflict between two countries."""
    return conflicts.conflict_episodes(context.events(spark, source_dir))


def events_one_a_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One event for each day, pair of actors and event code."""
    return conflicts.one_a_day(context.events(spark, source_dir))


def event_sequels(spark: SparkSession, source_dir: str) -> DataFrame:
    """What tends to follow each kind of event between the same two countries within a week."""
    return conflicts.event_sequels(context.events(spark, source_dir))


def source_tone_slant(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more positive or negative each source writes than others about the same events."""
    return m.tone_slant(context.mentions(spark, source_dir))


def gkg_source_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily documents per knowledge-graph source, with translated and themed counts."""
    gkg = context.gkg(spark, source_dir).where(F.col("DATE").isNotNull())
    return gkg.groupBy(F.to_date("DATE").alias("day"), "SourceCommonName").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("GKGRECORDID").contains("-T"), F.lit(1))).alias("translated"),
        F.count("Themes").alias("themed"),
    )


def late_files(update_lists: DataFrame, minutes: int = 60) -> DataFrame:
    """Archives first listed more than ``minutes`` after their publish stamp."""
    stamped = update_lists.select(
        "FileUrl", "list_time", parse_timestamp14(url_stamp("FileUrl")).alias("stamp")
    ).where(F.col("stamp").isNotNull())
    per_file = stamped.groupBy("FileUrl", "stamp").agg(
        F.min("list_time").cast("timestamp_ntz").alias("first_listed"), F.count(F.lit(1)).alias("listings")
    )
    delay = F.expr("timestampdiff(MINUTE, stamp, first_listed)").cast("bigint")
    return per_file.select("FileUrl", "stamp", "first_listed", delay.alias("delay_minutes"), "listings").where(
        F.col("delay_minutes") > minutes
    )


def late_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from eventlake.sources.raw import RawTables

    return late_files(RawTables(spark, source_dir).update_lists())


def feed_of(url) -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(url).contains(t), F.lit(n)) for n, t in FEED_TOKENS]))


def size_of(c) -> F.Column:
    return coerce_size(c)


# -- restated statements (DuckDB, over the raw tables) -- -------------------------------

_MONTH = "(year(RecordDate) * 100 + month(RecordDate))::INTEGER"

DASHBOARD_COUNTRY_MONTH_SQL = over_summary("""
SELECT Actor1_Country, count(*)::BIGINT AS events, sum(NumMentions)::BIGINT AS mentions,
  avg(AvgTone) AS avg_tone, avg(GoldsteinScale) AS avg_goldstein
FROM summary WHERE RecordDate >= DATE '2023-04-01' AND RecordDate < DATE '2023-05-01'
GROUP BY Actor1_Country
""")

DASHBOARD_COUNTRY_COMPARE_SQL = over_summary("""
, top AS (
  SELECT Actor1_Country FROM summary WHERE Actor1_Country <> ''
  GROUP BY 1 ORDER BY count(*) DESC, Actor1_Country LIMIT 3
),
days AS (SELECT CAST(d AS DATE) AS RecordDate FROM range(DATE '2023-04-01', DATE '2023-05-01', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT RecordDate, Actor1_Country, count(*) AS events, sum(NumMentions) AS mentions, avg(AvgTone) AS avg_tone
  FROM summary GROUP BY ALL
)
SELECT d.RecordDate, t.Actor1_Country, COALESCE(x.events, 0)::BIGINT AS events,
  COALESCE(x.mentions, 0)::BIGINT AS mentions, x.avg_tone
FROM days d CROSS JOIN top t
LEFT JOIN daily x ON x.RecordDate = d.RecordDate AND x.Actor1_Country = t.Actor1_Country
""")

COUNTRY_DAILY_TONE_SQL = over_summary("""
SELECT RecordDate, Actor1_Country, count(*)::BIGINT AS events, sum(NumMentions)::BIGINT AS mentions,
  avg(AvgTone) AS avg_tone, avg(GoldsteinScale) AS avg_goldstein
FROM summary GROUP BY ALL
""")

COUNTRY_PAIR_INTERACTIONS_SQL = over_summary(f"""
SELECT {_MONTH} AS month, Actor1_Country, Actor2_Country, count(*)::BIGINT AS events,
  avg(GoldsteinScale) AS avg_goldstein, avg(AvgTone) AS avg_tone
FROM summary WHERE Actor1_Country <> '' AND Actor2_Country <> '' GROUP BY ALL
""")

TOP_COUNTRIES_BY_MENTIONS_SQL = over_summary(f"""
, m AS (
  SELECT {_MONTH} AS month, Actor1_Country, COALESCE(sum(NumMentions), 0)::BIGINT AS mentions
  FROM summary WHERE Actor1_Country <> '' GROUP BY ALL
)
SELECT month, rank::INTEGER AS rank, Actor1_Country, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY mentions DESC, Actor1_Country) AS rank FROM m
) WHERE rank <= 10
""")

_GAPLESS = """
, d AS (
  SELECT Actor1_Country, RecordDate AS day, count(*) AS events, sum(AvgTone) AS tone_sum, count(AvgTone) AS tone_n
  FROM summary WHERE Actor1_Country <> '' GROUP BY ALL
),
r AS (SELECT Actor1_Country, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
cal AS (
  SELECT Actor1_Country, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM r
),
g AS (
  SELECT c.Actor1_Country, c.day, COALESCE(d.events, 0) AS events, COALESCE(d.tone_sum, 0) AS tone_sum,
    COALESCE(d.tone_n, 0) AS tone_n
  FROM cal c LEFT JOIN d USING (Actor1_Country, day)
)
"""

TONE_ROLLING_7DAY_SQL = over_summary(_GAPLESS + """
SELECT Actor1_Country, day, events::BIGINT AS events,
  sum(events) OVER w::BIGINT AS events_7d,
  CASE WHEN sum(tone_n) OVER w > 0 THEN sum(tone_sum) OVER w / sum(tone_n) OVER w END AS tone_7d
FROM g WINDOW w AS (PARTITION BY Actor1_Country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

TONE_ANOMALY_DAYS_SQL = over_summary(_GAPLESS + """
, s AS (
  SELECT Actor1_Country, day, events, min(day) OVER (PARTITION BY Actor1_Country) AS first_day,
    avg(events) OVER w AS m, stddev_pop(events) OVER w AS sd
  FROM g WINDOW w AS (PARTITION BY Actor1_Country ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT Actor1_Country, day, events::BIGINT AS events, m AS baseline_mean, sd AS baseline_std, (events - m) / sd AS z
FROM s WHERE events > 0 AND day - first_day >= 28 AND sd > 1e-12 AND (events - m) / sd >= 3
""")

COUNTRY_TYPE_ROLLUP_SQL = over_summary("""
SELECT (2 - (GROUPING(Actor1_Country) + GROUPING(EventType)))::INTEGER AS level, Actor1_Country, EventType,
  count(*)::BIGINT AS events, avg(AvgTone) AS avg_tone
FROM summary GROUP BY ROLLUP (Actor1_Country, EventType)
""")

COUNTRY_MONTH_OVER_MONTH_SQL = over_summary(f"""
, m AS (
  SELECT Actor1_Country, {_MONTH} AS month, count(*) AS events, avg(AvgTone) AS avg_tone
  FROM summary WHERE Actor1_Country <> '' GROUP BY ALL
)
SELECT a.Actor1_Country, a.month, a.events::BIGINT AS events, a.avg_tone, COALESCE(b.events, 0)::BIGINT AS prev_events,
  CASE WHEN COALESCE(b.events, 0) > 0 THEN (a.events - b.events) / b.events END AS change
FROM m a LEFT JOIN m b ON a.Actor1_Country = b.Actor1_Country
  AND b.month = CASE WHEN a.month % 100 = 1 THEN a.month - 89 ELSE a.month - 1 END
""")

COUNTRY_TOP_EVENT_TYPES_SQL = over_summary("""
, c AS (SELECT Actor1_Country, EventDescription, count(*) AS events FROM summary WHERE Actor1_Country <> '' GROUP BY ALL)
SELECT Actor1_Country, rank::INTEGER AS rank, EventDescription, events::BIGINT AS events FROM (
  SELECT *, row_number() OVER (PARTITION BY Actor1_Country ORDER BY events DESC, EventDescription) AS rank FROM c
) WHERE rank <= 3
""")

GEO_GRID_DENSITY_SQL = over_summary(f"""
SELECT {_MONTH} AS month, floor(ActionGeo_Lat)::INTEGER AS lat_cell, floor(ActionGeo_Long)::INTEGER AS lon_cell,
  count(*)::BIGINT AS events, avg(AvgTone) AS avg_tone
FROM summary GROUP BY ALL
""")

BILATERAL_EVENT_SHARE_SQL = over_summary("""
SELECT Actor1_Country, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE Actor2_Country <> '' AND Actor2_Country <> Actor1_Country)::BIGINT AS bilateral,
  count(*) FILTER (WHERE Actor2_Country <> '' AND Actor2_Country <> Actor1_Country) / count(*) AS share
FROM summary WHERE Actor1_Country <> '' GROUP BY 1
""")

ACTOR_TYPE_ACTIVITY_SQL = over_summary(f"""
SELECT {_MONTH} AS month, EventType, count(*)::BIGINT AS events, avg(GoldsteinScale) AS avg_goldstein,
  sum(NumMentions)::BIGINT AS mentions
FROM summary GROUP BY ALL
""")

QUADCLASS_MONTHLY_SHARE_SQL = over_events("""
, c AS (
  SELECT (year(SQLDATE) * 100 + month(SQLDATE))::INTEGER AS month, Actor1CountryCode, QuadClass, count(*) AS events
  FROM lake WHERE Actor1CountryCode IS NOT NULL GROUP BY ALL
)
SELECT month, Actor1CountryCode, QuadClass, events::BIGINT AS events,
  events / sum(events) OVER (PARTITION BY month, Actor1CountryCode) AS share
FROM c
""")

EVENT_ROOT_PROFILE_SQL = over_events("""
SELECT (year(SQLDATE) * 100 + month(SQLDATE))::INTEGER AS month, EventRootCode, count(*)::BIGINT AS events,
  avg(GoldsteinScale) AS avg_goldstein, avg(AvgTone) AS avg_tone, sum(NumArticles)::BIGINT AS articles
FROM lake GROUP BY ALL
""")

LOOKUP_DUPLICATE_CODES_SQL = f"""
SELECT list_name, code, count(*)::BIGINT AS lines, list_sort(list(DISTINCT label)) AS labels
FROM ({LOOKUPS_SQL}) l GROUP BY ALL HAVING count(*) > 1
"""

LOOKUP_COVERAGE_REPORT_SQL = over_events(f"""
, lk AS ({LOOKUPS_SQL}),
u AS (
  SELECT 'actor1_country' AS lookup_join, Actor1CountryCode AS code, 'cameo_country' AS list_name FROM lake
  UNION ALL SELECT 'actor2_country', Actor2CountryCode, 'cameo_country' FROM lake
  UNION ALL SELECT 'event_code', EventCode, 'cameo_eventcodes' FROM lake
  UNION ALL SELECT 'actor1_type', Actor1Type1Code, 'cameo_type' FROM lake
)
SELECT lookup_join, code, count(*)::BIGINT AS events FROM u
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.list_name = u.list_name AND lk.code = u.code)
GROUP BY ALL
""")

EVENT_CODE_CONSISTENCY_SQL = over_events("""
SELECT GLOBALEVENTID, source_file, EventCode, EventBaseCode, EventRootCode FROM lake
WHERE EventCode IS NOT NULL AND NOT (COALESCE(EventBaseCode = substr(EventCode, 1, 3), false)
  AND COALESCE(EventRootCode = substr(EventCode, 1, 2), false))
""")

GOLDSTEIN_LOOKUP_MISMATCH_SQL = over_events(f"""
, g AS (SELECT code, TRY_CAST(label AS DOUBLE) AS listed FROM ({LOOKUPS_SQL}) l
        WHERE list_name = 'cameo_goldsteinscale' AND TRY_CAST(label AS DOUBLE) IS NOT NULL)
SELECT e.GLOBALEVENTID, e.EventCode, e.GoldsteinScale, g.listed FROM lake e JOIN g ON e.EventCode = g.code
WHERE e.GoldsteinScale IS NULL OR abs(e.GoldsteinScale - g.listed) > 0.05
""")

BACKDATED_EVENTS_SQL = over_events("""
, b AS (
  SELECT ingest_date, CAST(DATEADDED AS DATE) - SQLDATE AS lag FROM lake
)
SELECT ingest_date, CASE WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
  WHEN lag <= 7 THEN '2-7' WHEN lag <= 31 THEN '8-31' ELSE '32+' END AS bucket, count(*)::BIGINT AS events
FROM b WHERE lag IS NOT NULL GROUP BY ALL
""")

TOP_EVENTS_BY_MENTIONS_SQL = over_mentions("""
, c AS (SELECT CAST(MentionTimeDate AS DATE) AS day, GLOBALEVENTID, count(*) AS mentions FROM lake GROUP BY ALL)
SELECT day, rank::INTEGER AS rank, GLOBALEVENTID, mentions::BIGINT AS mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, GLOBALEVENTID) AS rank FROM c
) WHERE rank <= 5
""")

MENTION_SOURCE_RANKING_SQL = over_mentions("""
, c AS (SELECT CAST(MentionTimeDate AS DATE) AS day, MentionSourceName, count(*) AS mentions FROM lake
        WHERE MentionSourceName IS NOT NULL GROUP BY ALL)
SELECT day, rank::INTEGER AS rank, MentionSourceName, mentions::BIGINT AS mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, MentionSourceName) AS rank FROM c
) WHERE rank <= 20
""")

MENTION_LAG_PROFILE_SQL = over_mentions("""
, l AS (SELECT CAST(MentionTimeDate AS DATE) AS day, date_diff('minute', EventTimeDate, MentionTimeDate) AS lag FROM lake)
SELECT day, count(*)::BIGINT AS mentions, min(lag)::BIGINT AS min_lag,
  quantile_disc(lag, 0.5)::BIGINT AS p50_lag, quantile_disc(lag, 0.9)::BIGINT AS p90_lag, max(lag)::BIGINT AS max_lag
FROM l GROUP BY day
""")

MENTION_CONFIDENCE_BY_SOURCE_SQL = over_mentions("""
SELECT MentionSourceName, count(*)::BIGINT AS mentions, avg(Confidence) AS avg_confidence,
  CASE WHEN count(InRawText) > 0 THEN count(*) FILTER (WHERE InRawText = 1) / count(InRawText) END AS raw_share
FROM lake WHERE MentionSourceName IS NOT NULL GROUP BY 1
""")

MENTION_TYPE_DAILY_SQL = over_mentions("""
SELECT CAST(MentionTimeDate AS DATE) AS day, MentionType, count(*)::BIGINT AS mentions,
  count(DISTINCT GLOBALEVENTID)::BIGINT AS events
FROM lake GROUP BY ALL
""")

SOURCE_EVENT_COVERAGE_SQL = over_mentions("""
SELECT MentionSourceName, count(*)::BIGINT AS mentions, count(DISTINCT GLOBALEVENTID)::BIGINT AS events,
  count(DISTINCT MentionIdentifier)::BIGINT AS documents, min(MentionTimeDate) AS first_seen, max(MentionTimeDate) AS last_seen
FROM lake WHERE MentionSourceName IS NOT NULL GROUP BY 1
""")

EVENT_MENTION_TIMELINE_SQL = over_mentions("""
, d AS (SELECT GLOBALEVENTID, CAST(MentionTimeDate AS DATE) AS day, count(*) AS mentions,
          count(DISTINCT MentionSourceName) AS sources FROM lake GROUP BY ALL)
SELECT GLOBALEVENTID, day, (day - min(day) OVER (PARTITION BY GLOBALEVENTID))::INTEGER AS day_index,
  mentions::BIGINT AS mentions, sources::BIGINT AS sources FROM d
""")

FIRST_REPORTING_SOURCES_SQL = over_mentions("""
, n AS (SELECT * FROM lake WHERE MentionSourceName IS NOT NULL),
f AS (SELECT GLOBALEVENTID, min(MentionTimeDate) AS t FROM n GROUP BY 1),
fr AS (SELECT DISTINCT n.MentionSourceName, n.GLOBALEVENTID FROM n JOIN f ON n.GLOBALEVENTID = f.GLOBALEVENTID
       AND n.MentionTimeDate = f.t),
ev AS (SELECT MentionSourceName, count(DISTINCT GLOBALEVENTID) AS events FROM n GROUP BY 1),
fc AS (SELECT MentionSourceName, count(*) AS first_reports FROM fr GROUP BY 1)
SELECT ev.MentionSourceName, ev.events::BIGINT AS events, COALESCE(fc.first_reports, 0)::BIGINT AS first_reports,
  COALESCE(fc.first_reports, 0) / ev.events AS share
FROM ev LEFT JOIN fc USING (MentionSourceName)
""")

MENTION_COUNTS_PER_EVENT_SQL = over_both("""
, m AS (SELECT GLOBALEVENTID, count(*) AS c FROM mn_lake GROUP BY 1)
SELECT e.GLOBALEVENTID, count(*)::BIGINT AS event_rows, COALESCE(max(m.c), 0)::BIGINT AS mention_rows,
  max(e.NumMentions)::BIGINT AS reported
FROM ev_lake e LEFT JOIN m USING (GLOBALEVENTID) GROUP BY 1
""")

ORPHAN_MENTIONS_SQL = over_both("""
, o AS (SELECT * FROM mn_lake m WHERE NOT EXISTS (SELECT 1 FROM ev_lake e WHERE e.GLOBALEVENTID = m.GLOBALEVENTID)),
t AS (SELECT ingest_date, count(*) AS mentions FROM mn_lake GROUP BY 1)
SELECT o.ingest_date, t.mentions::BIGINT AS mentions, count(*)::BIGINT AS orphans,
  count(DISTINCT o.GLOBALEVENTID)::BIGINT AS orphan_events
FROM o JOIN t USING (ingest_date) GROUP BY o.ingest_date, t.mentions
""")

MENTION_TONE_BY_COUNTRY_SQL = over_both("""
, c AS (SELECT GLOBALEVENTID, min(Actor1CountryCode) AS code FROM ev_lake WHERE Actor1CountryCode IS NOT NULL GROUP BY 1)
SELECT c.code AS Actor1CountryCode, count(*)::BIGINT AS mentions, count(DISTINCT m.GLOBALEVENTID)::BIGINT AS events,
  avg(m.MentionDocTone) AS avg_doc_tone
FROM mn_lake m JOIN c USING (GLOBALEVENTID) GROUP BY 1
""")

MENTION_EVENT_ENRICHMENT_SQL = (
    "WITH "
    + lake_load_sql(EVENTS, "export_records")
    + ", "
    + lake_load_sql(MENTIONS, "mention_records", prefix="mn_")
    + f", lookups AS ({LOOKUPS_SQL}), summary AS ({SUMMARY_SELECT})"
    + """
SELECT s.Id, m.MentionTimeDate, m.MentionSourceName, m.MentionDocTone, s.Actor1_Country, s.Actor2_Country,
  s.EventDescription, s.RecordDate
FROM mn_lake m JOIN summary s ON m.GLOBALEVENTID = s.Id
"""
)

GKG_SOURCE_DAILY_SQL = GKG_LAKE_CTE + """
SELECT CAST("DATE" AS DATE) AS day, SourceCommonName, count(*)::BIGINT AS documents,
  count(*) FILTER (WHERE strpos(GKGRECORDID, '-T') > 0)::BIGINT AS translated, count(Themes)::BIGINT AS themed
FROM lake WHERE "DATE" IS NOT NULL GROUP BY ALL
"""

LATE_FILE_REPORT_SQL = """
WITH s AS (
  SELECT FileUrl, list_time,
    try_strptime(NULLIF(regexp_extract(FileUrl, '\\d{14}', 0), ''), '%Y%m%d%H%M%S') AS stamp
  FROM update_lists
)
SELECT FileUrl, stamp, min(list_time) AS first_listed, date_diff('minute', stamp, min(list_time))::BIGINT AS delay_minutes,
  count(*)::BIGINT AS listings
FROM s WHERE stamp IS NOT NULL GROUP BY FileUrl, stamp HAVING date_diff('minute', stamp, min(list_time)) > 60
"""

DUPLICATE_EVENT_IDS_SQL = over_events("""
, d AS (SELECT DISTINCT * FROM lake)
SELECT GLOBALEVENTID, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files,
  count(DISTINCT DATEADDED)::BIGINT AS versions,
  (count(*) - (SELECT count(*) FROM d WHERE d.GLOBALEVENTID = lake.GLOBALEVENTID))::BIGINT AS exact_copies
FROM lake GROUP BY GLOBALEVENTID HAVING count(*) > 1
""")

CONFLICT_EPISODES_SQL = over_events("""
SELECT country_a, country_b, min(day) AS start_day, max(day) AS end_day, count(DISTINCT day) AS conflict_days,
  count(DISTINCT id) AS events, arg_max(day, (of_day, -epoch(day))) AS peak_day, max(of_day) AS peak_events
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY country_a, country_b ORDER BY day RANGE UNBOUNDED PRECEDING) AS episode FROM (
    SELECT *, CASE WHEN day - max(day) OVER (PARTITION BY country_a, country_b ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) <= 7
      THEN 0 ELSE 1 END AS begins, count(DISTINCT id) OVER (PARTITION BY country_a, country_b, day) AS of_day
    FROM (SELECT least(Actor1CountryCode, Actor2CountryCode) AS country_a, greatest(Actor1CountryCode, Actor2CountryCode) AS country_b,
            SQLDATE AS day, GLOBALEVENTID AS id
          FROM lake WHERE QuadClass = 4 AND Actor1CountryCode <> Actor2CountryCode)))
GROUP BY country_a, country_b, episode
""")

EVENTS_ONE_A_DAY_SQL = over_events("""
SELECT SQLDATE, Actor1Code, Actor2Code, EventCode, min(id) AS event_id, count(*) AS reports, sum(n)::BIGINT AS mentions, min(added) AS first_added
FROM (SELECT SQLDATE, Actor1Code, Actor2Code, EventCode, GLOBALEVENTID AS id, COALESCE(max(NumMentions), 0) AS n, min(DATEADDED) AS added
      FROM lake WHERE Actor1Code IS NOT NULL AND Actor2Code IS NOT NULL AND EventCode IS NOT NULL GROUP BY ALL)
GROUP BY SQLDATE, Actor1Code, Actor2Code, EventCode
""")

EVENT_SEQUELS_SQL = over_events("""
, rows AS (SELECT DISTINCT least(Actor1CountryCode, Actor2CountryCode) || '/' || greatest(Actor1CountryCode, Actor2CountryCode) AS pair,
    SQLDATE AS day, EventRootCode AS code
  FROM lake WHERE EventRootCode IS NOT NULL AND Actor1CountryCode <> Actor2CountryCode),
known AS (SELECT * FROM rows WHERE day <= (SELECT max(day) FROM rows) - 7),
sequels AS (SELECT DISTINCT k.pair, k.day, r.code AS next_code FROM (SELECT DISTINCT pair, day FROM known) k
  JOIN rows r ON r.pair = k.pair AND r.day > k.day AND r.day <= k.day + 7),
shares AS (SELECT pair, next_code, count(*) / any_value(n) AS share
  FROM sequels JOIN (SELECT pair, count(DISTINCT day) AS n FROM known GROUP BY pair) USING (pair) GROUP BY pair, next_code),
expected AS (SELECT code, next_code, sum(share) AS expected FROM known JOIN shares USING (pair) GROUP BY code, next_code),
followed AS (SELECT code, next_code, count(*) AS followed FROM known JOIN sequels USING (pair, day) GROUP BY code, next_code)
SELECT code AS first_code, next_code, (SELECT count(*) FROM known k WHERE k.code = f.code) AS occurrences, followed, expected, followed / expected AS lift
FROM followed f JOIN expected USING (code, next_code)
""")

SOURCE_TONE_SLANT_SQL = over_mentions("""
, tones AS (SELECT event, source, avg(tone) AS tone FROM (
    SELECT DISTINCT GLOBALEVENTID AS event, MentionSourceName AS source, MentionIdentifier, MentionDocTone AS tone
    FROM lake WHERE MentionSourceName IS NOT NULL AND isfinite(MentionDocTone)) GROUP BY event, source)
SELECT t.source, count(*) AS events, avg(t.tone - others) AS slant
FROM tones t JOIN (SELECT t.event, t.source, avg(o.tone) AS others FROM tones t JOIN tones o ON o.event = t.event AND o.source <> t.source
  GROUP BY t.event, t.source) USING (event, source)
GROUP BY t.source
""")
