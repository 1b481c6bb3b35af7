"""Reports over loaded mentions, alone or with the events they cite.

One event may carry a tenth of all mentions.  Every report here therefore
aggregates mentions per event id first (partial aggregation makes the hot id
one row per task) and joins the small per-id result, or relies on adaptive
skew-join splitting where a row-level join is the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import year_month
from eventlake.session import materialize


def _day() -> F.Column:
    return F.to_date("MentionTimeDate")


def _named(mentions: DataFrame) -> DataFrame:
    return mentions.where(F.col("MentionSourceName").isNotNull())


def top_events(mentions: DataFrame, n: int = 5) -> DataFrame:
    counts = mentions.groupBy(_day().alias("day"), "GLOBALEVENTID").agg(F.count(F.lit(1)).alias("mentions"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("mentions").desc(), F.col("GLOBALEVENTID")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "day", F.col("rank").cast("int"), "GLOBALEVENTID", "mentions"
    )


def source_ranking(mentions: DataFrame, n: int = 20) -> DataFrame:
    counts = _named(mentions).groupBy(_day().alias("day"), "MentionSourceName").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("mentions").desc(), F.col("MentionSourceName"))
    )
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "day", F.col("rank").cast("int"), "MentionSourceName", "mentions"
    )


def enrich_with_summary(mentions: DataFrame, summary: DataFrame) -> DataFrame:
    """Each mention paired with each summary row of its event (inner join).

    Both sides are large; the join is a shuffle join whose skewed partitions
    (the very widely mentioned event) adaptive execution splits.
    """
    m = mentions.select("GLOBALEVENTID", "MentionTimeDate", "MentionSourceName", "MentionDocTone")
    s = summary.select("Id", "Actor1_Country", "Actor2_Country", "EventDescription", "RecordDate")
    return m.join(s, m["GLOBALEVENTID"] == s["Id"], "inner").select(
        "Id", "MentionTimeDate", "MentionSourceName", "MentionDocTone",
        "Actor1_Country", "Actor2_Country", "EventDescription", "RecordDate",
    )


def orphans(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Per mention publish day: mentions whose event id no event line has."""
    per_id = mentions.groupBy("ingest_date", "GLOBALEVENTID").agg(F.count(F.lit(1)).alias("_n"))
    known = events.select("GLOBALEVENTID").distinct()
    missing = per_id.join(known, "GLOBALEVENTID", "left_anti").groupBy("ingest_date").agg(
        F.sum("_n").cast("bigint").alias("orphans"), F.count(F.lit(1)).alias("orphan_events")
    )
    totals = mentions.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("mentions"))
    return missing.join(totals, "ingest_date").select("ingest_date", "mentions", "orphans", "orphan_events")


def first_reporters(mentions: DataFrame) -> DataFrame:
    """How often each source is among the first to mention an event (ties all count)."""
    by_source = _named(mentions).groupBy("GLOBALEVENTID", "MentionSourceName").agg(F.min("MentionTimeDate").alias("since"))
    by_source = materialize(by_source, "first-mentions")
    first = by_source.groupBy("GLOBALEVENTID").agg(F.min("since").alias("first"))
    return (
        by_source.join(first, "GLOBALEVENTID")
        .groupBy("MentionSourceName")
        .agg(F.count("*").alias("events"), F.expr("count_if(since = first)").alias("first_reports"))
        .selectExpr("*", "first_reports / events as share")
    )


def tone_slant(mentions: DataFrame) -> DataFrame:
    """How much more positive each source writes than the others do about the same events.

    A document counts once for each event.  On an event, a source's mean tone is
    compared with the mean over the other sources, all of equal weight; ``slant``
    is the mean difference over the source's events.  Events that only one source
    mentions say nothing and are left out, as are tones that are not finite.

    A widely mentioned event is first reduced to one row for each source.
    """
    documents = (
        _named(mentions)
        .where("abs(MentionDocTone) < double('infinity')")
        .select("GLOBALEVENTID", "MentionSourceName", "MentionIdentifier", "MentionDocTone")
        .distinct()
    )
    tones = documents.groupBy("GLOBALEVENTID", "MentionSourceName").agg(F.avg("MentionDocTone").alias("tone"))
    tones = materialize(tones, "source-tones")
    of_all = tones.groupBy("GLOBALEVENTID").agg(F.count("*").alias("sources"), F.sum("tone").alias("total")).where("sources > 1")
    return (
        tones.join(of_all, "GLOBALEVENTID")
        .groupBy(F.col("MentionSourceName").alias("source"))
        .agg(F.count("*").alias("events"), F.expr("avg(tone - (total - tone) / (sources - 1))").alias("slant"))
    )


def timeline(mentions: DataFrame) -> DataFrame:
    """Per event and day: mentions, distinct sources and days since first mention."""
    daily = mentions.groupBy("GLOBALEVENTID", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("MentionSourceName").alias("sources")
    )
    first = F.min("day").over(Window.partitionBy("GLOBALEVENTID"))
    return daily.select(
        "GLOBALEVENTID", "day", F.datediff("day", first).cast("int").alias("day_index"), "mentions", "sources"
    )


def counts_per_event(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mention rows found per loaded event id against its reported count."""
    ev = events.groupBy("GLOBALEVENTID").agg(
        F.count(F.lit(1)).alias("event_rows"), F.max("NumMentions").alias("reported")
    )
    mc = mentions.groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("_m"))
    return ev.join(mc, "GLOBALEVENTID", "left").select(
        "GLOBALEVENTID", "event_rows", F.coalesce("_m", F.lit(0)).cast("bigint").alias("mention_rows"), "reported"
    )


def lag_profile(mentions: DataFrame) -> DataFrame:
    """Per day: count, min, nearest-rank median and 90th percentile, max lag in minutes.

    ``percentile_disc`` is exact and keeps value counts per group, bounded by
    the distinct lags of a day rather than by its rows.
    """
    lag = F.expr("timestampdiff(MINUTE, EventTimeDate, MentionTimeDate)").cast("bigint")
    return (
        mentions.select(_day().alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.min("lag").alias("min_lag"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("p50_lag"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("p90_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def event_countries(events: DataFrame) -> DataFrame:
    """Each event id's country: the smallest non-null actor-1 code of its lines."""
    return (
        events.where(F.col("Actor1CountryCode").isNotNull())
        .groupBy("GLOBALEVENTID")
        .agg(F.min("Actor1CountryCode").alias("Actor1CountryCode"))
    )


def tone_by_country(events: DataFrame, mentions: DataFrame) -> DataFrame:
    per_id = mentions.groupBy("GLOBALEVENTID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("MentionDocTone").alias("_tone"), F.count("MentionDocTone").alias("_tn")
    )
    joined = per_id.join(event_countries(events), "GLOBALEVENTID")
    return joined.groupBy("Actor1CountryCode").agg(
        F.sum("_n").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("events"),
        (F.sum("_tone") / F.sum("_tn")).alias("avg_doc_tone"),
    )


def confidence_by_source(mentions: DataFrame) -> DataFrame:
    return _named(mentions).groupBy("MentionSourceName").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("Confidence").alias("avg_confidence"),
        F.try_divide(F.count(F.when(F.col("InRawText") == 1, F.lit(1))), F.count("InRawText")).alias("raw_share"),
    )


def type_daily(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(_day().alias("day"), "MentionType").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("GLOBALEVENTID").alias("events")
    )


def source_coverage(mentions: DataFrame) -> DataFrame:
    return _named(mentions).groupBy("MentionSourceName").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("GLOBALEVENTID").alias("events"),
        F.countDistinct("MentionIdentifier").alias("documents"),
        F.min("MentionTimeDate").alias("first_seen"),
        F.max("MentionTimeDate").alias("last_seen"),
    )


def heavy_sources(mentions: DataFrame, support: float = 0.01) -> DataFrame:
    """Sources carrying at least ``support`` of all mentions, with their counts.

    Counts per source are exact (a partial aggregation); the total is one
    number computed first, so the threshold is a literal filter.
    """
    total = mentions.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    counts = _named(mentions).groupBy("MentionSourceName").agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(support * total)).select(
        "MentionSourceName", F.col("_c").cast("double").alias("mentions_est")
    )


def distinct_events_per_day(mentions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Mentions per day (exact) and distinct events per day (HyperLogLog++)."""
    return mentions.groupBy(_day().alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("GLOBALEVENTID", rsd).cast("double").alias("events_est"),
    )


def distinct_sources_per_country(events: DataFrame, mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sources per month and event country (HyperLogLog++)."""
    countries = event_countries(events)
    per = mentions.select(
        "GLOBALEVENTID", year_month("MentionTimeDate").alias("month"), "MentionSourceName"
    )
    # Distinct (event, month, source) first: the hot event collapses to its
    # distinct sources before the join with one row per event.
    per = per.distinct()
    joined = per.join(countries, "GLOBALEVENTID")
    return joined.groupBy("month", "Actor1CountryCode").agg(
        F.approx_count_distinct("MentionSourceName", rsd).cast("double").alias("sources_est")
    )
