"""The two published models: the labelled events summary and the mentions view.

``events_summary`` keeps located events that name an actor-1 country and
labels them through four left joins against code lists.  Joins use exact,
case-sensitive whole codes; a null or unknown code gives the empty label, and
a code listed n times yields n rows (ordinary join fan-out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.lookups import lookup_frame
from eventlake.session import checked_broadcast

# (fact column, code list, output column) of the four label joins.
LABEL_JOINS = [
    ("Actor1CountryCode", "cameo_country", "Actor1_Country"),
    ("Actor2CountryCode", "cameo_country", "Actor2_Country"),
    ("EventCode", "cameo_eventcodes", "EventDescription"),
    ("Actor1Type1Code", "cameo_type", "EventType"),
]

SUMMARY_FACT_COLUMNS = [
    ("GLOBALEVENTID", "Id"),
    ("SQLDATE", "RecordDate"),
    ("IsRootEvent", "IsRootEvent"),
    ("EventCode", "EventCode"),
    ("EventBaseCode", "EventBaseCode"),
    ("GoldsteinScale", "GoldsteinScale"),
    ("NumMentions", "NumMentions"),
    ("NumSources", "NumSources"),
    ("NumArticles", "NumArticles"),
    ("AvgTone", "AvgTone"),
    ("ActionGeo_Lat", "ActionGeo_Lat"),
    ("ActionGeo_Long", "ActionGeo_Long"),
]
LABEL_COLUMNS = [out for _, _, out in LABEL_JOINS]


def located(events: DataFrame) -> DataFrame:
    """Events with action coordinates and an actor-1 country code (0 is a value)."""
    return events.where(
        F.col("ActionGeo_Lat").isNotNull()
        & F.col("ActionGeo_Long").isNotNull()
        & F.col("Actor1CountryCode").isNotNull()
    )


def label_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    out: str,
    lookup_rows: int | None = None,
    unmatched: str | None = "",
) -> DataFrame:
    """Left-join a ``(code, label)`` lookup on ``key`` and add ``out``.

    The lookup is broadcast when its row count is within bounds, so the fact
    side is never shuffled; skewed fact keys therefore cost nothing extra.
    """
    code, label = f"_{out}_code", f"_{out}_label"
    side = lookup.toDF(code, label)
    joined = facts.join(checked_broadcast(side, rows=lookup_rows), F.col(key) == F.col(code), "left")
    value = F.col(label) if unmatched is None else F.coalesce(F.col(label), F.lit(unmatched))
    return joined.withColumn(out, value).drop(code, label)


def lookup_row_counts(lookups: DataFrame) -> dict[str, int]:
    """Row count per list, one small aggregate over the code lists."""
    return {r["list_name"]: r["n"] for r in lookups.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def events_summary(
    events: DataFrame,
    lookups: DataFrame,
    counts: dict[str, int] | None = None,
    keep: tuple[str, ...] = (),
    unmatched: str | None = "",
) -> DataFrame:
    """The flagship model: 12 fact columns and 4 labels per kept event line.

    ``keep`` carries extra lake columns through (the incremental summary keeps
    ``ingest_date`` as its partition column).
    """
    counts = lookup_row_counts(lookups) if counts is None else counts
    needed = [c for c, _ in SUMMARY_FACT_COLUMNS]
    needed += [key for key, _, _ in LABEL_JOINS if key not in needed]
    facts = located(events).select(*needed, *keep)
    for key, list_name, out in LABEL_JOINS:
        facts = label_join(facts, lookup_frame(lookups, list_name), key, out, counts.get(list_name, 0), unmatched)
    return facts.select(*[F.col(c).alias(a) for c, a in SUMMARY_FACT_COLUMNS], *LABEL_COLUMNS, *keep)


def mentions_summary(mentions: DataFrame) -> DataFrame:
    """Every mention line as event id, event time, mention type and confidence."""
    return mentions.select(
        F.col("GLOBALEVENTID").alias("Id"),
        F.col("EventTimeDate").alias("RecordDate"),
        "MentionType",
        "Confidence",
    )


MENTIONS_SUMMARY_SQL = (
    "SELECT GLOBALEVENTID AS Id, EventTimeDate AS RecordDate, MentionType, Confidence FROM {mentions}"
)
