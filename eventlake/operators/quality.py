"""Data-quality and profile reports over the loaded events and code lists."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlake.functions.columns import year_month
from eventlake.operators.models import LABEL_JOINS
from eventlake.session import checked_broadcast, materialize, union_all

# Join name for each of the flagship's four label joins, in join order.
JOIN_NAMES = ["actor1_country", "actor2_country", "event_code", "actor1_type"]


def lookup_coverage(events: DataFrame, lookups: DataFrame, counts: dict[str, int] | None = None) -> DataFrame:
    """Codes used by events that their lookup does not know, per label join.

    Counts are pre-aggregated per code before the anti join, so a hot code is
    one row, and the (bounded) code list is broadcast behind a count check;
    ``counts`` may carry the lists' row counts already known from their load.
    """
    parts = []
    for name, (key, list_name, _) in zip(JOIN_NAMES, LABEL_JOINS):
        used = events.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("code")).agg(
            F.count(F.lit(1)).alias("events")
        )
        known = lookups.where(F.col("list_name") == list_name).select("code").distinct()
        rows = None if counts is None else counts.get(list_name)
        missing = used.join(checked_broadcast(known, rows=rows), "code", "left_anti")
        parts.append(missing.select(F.lit(name).alias("lookup_join"), "code", "events"))
    return union_all(parts)


def event_code_consistency(events: DataFrame) -> DataFrame:
    """Rows whose base or root code is not the prefix of the event code."""
    code = F.col("EventCode")
    base_ok = F.coalesce(F.col("EventBaseCode") == F.substring(code, 1, 3), F.lit(False))
    root_ok = F.coalesce(F.col("EventRootCode") == F.substring(code, 1, 2), F.lit(False))
    return events.where(code.isNotNull() & ~(base_ok & root_ok)).select(
        "GLOBALEVENTID", "source_file", "EventCode", "EventBaseCode", "EventRootCode"
    )


def goldstein_mismatch(events: DataFrame, lookups: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Event rows whose Goldstein score differs from the listed score of their code."""
    listed = (
        lookups.where(F.col("list_name") == "cameo_goldsteinscale")
        .select(F.col("code").alias("_code"), F.col("label").try_cast("double").alias("listed"))
        .where(F.col("listed").isNotNull())
    )
    joined = events.select("GLOBALEVENTID", "EventCode", "GoldsteinScale").join(
        checked_broadcast(listed), F.col("EventCode") == F.col("_code"), "inner"
    )
    return joined.where(
        F.col("GoldsteinScale").isNull() | (F.abs(F.col("GoldsteinScale") - F.col("listed")) > tolerance)
    ).select("GLOBALEVENTID", "EventCode", "GoldsteinScale", "listed")


def duplicate_ids(events: DataFrame, lake_columns: list[str]) -> DataFrame:
    """Event ids on more than one line: rows, archives, versions and exact copies.

    Ids that occur again are found from the id column alone.  Only their lines
    are compared as whole rows, by collapsing identical ones before the count
    per id; no id's rows are gathered into a list.
    """
    again = events.groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("GLOBALEVENTID")
    lines = events.join(checked_broadcast(materialize(again, "repeated-ids")), "GLOBALEVENTID", "left_semi")
    distinct_rows = lines.groupBy(*lake_columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("GLOBALEVENTID").agg(
        F.sum("copies").alias("rows"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct("DATEADDED").alias("versions"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_copies"),
    )


def backdated(events: DataFrame) -> DataFrame:
    """Per publish day, event-date lag buckets (days from SQLDATE to DATEADDED's date)."""
    lag = F.datediff(F.to_date("DATEADDED"), F.col("SQLDATE"))
    bucket = (
        F.when(lag < 0, "future")
        .when(lag == 0, "0")
        .when(lag == 1, "1")
        .when(lag <= 7, "2-7")
        .when(lag <= 31, "8-31")
        .when(lag >= 32, "32+")
    )
    return (
        events.select("ingest_date", bucket.alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("ingest_date", "bucket")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Null count of every column in one pass, unpivoted to one row per column."""
    counts = table.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n{i}") for i, c in enumerate(table.columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(table.columns)]
    )
    return counts.select(F.explode(pairs).alias("p"), "_total").select(
        "p.column_name", "p.nulls", F.col("_total").alias("total")
    )


def quadclass_share(events: DataFrame) -> DataFrame:
    counts = (
        events.where(F.col("Actor1CountryCode").isNotNull())
        .withColumn("month", year_month("SQLDATE"))
        .groupBy("month", "Actor1CountryCode", "QuadClass")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    totals = counts.groupBy("month", "Actor1CountryCode").agg(F.sum("events").alias("_all"))
    return counts.join(totals, ["month", "Actor1CountryCode"]).select(
        "month", "Actor1CountryCode", "QuadClass", "events", (F.col("events") / F.col("_all")).alias("share")
    )


def root_profile(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("month", year_month("SQLDATE"))
        .groupBy("month", "EventRootCode")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("GoldsteinScale").alias("avg_goldstein"),
            F.avg("AvgTone").alias("avg_tone"),
            F.sum("NumArticles").alias("articles"),
        )
    )


def name_normalizer():
    """NFKC, upper case, outer white space removed, inner runs made one space.

    Spark has no Unicode compatibility normalisation, so this small step runs
    as an Arrow-batched pandas function; everything around it stays in Spark.
    """

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        out = names.str.normalize("NFKC").str.upper().str.strip().str.replace(r"\s+", " ", regex=True)
        return out.where(out.str.len() > 0, None)

    return normalize


def actor_names(events: DataFrame) -> DataFrame:
    """Event counts per normalised actor-1 name, with the raw spellings merged.

    Raw names are first counted per spelling (partial aggregation), so the
    Python normalisation runs once per distinct spelling, not per event.
    """
    spellings = (
        events.where(F.col("Actor1Name").isNotNull())
        .groupBy("Actor1Name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("name", name_normalizer()("Actor1Name"))
        .where(F.col("name").isNotNull())
    )
    return spellings.groupBy("name").agg(
        F.sum("_n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("spellings")
    )
