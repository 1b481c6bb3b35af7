"""Parsing and validation of feed lines.

Input is one row per archive line with every field as raw text (the layout of
the staging tables and of :func:`eventlake.sources.archives.read_archives`).
Output keeps the typed columns, ``source_file``, ``ingest_date`` (the publish
day from the archive stamp) and a ``_bad`` flag that marks unusable lines.

A line is bad when a present field does not convert to its type, a required
column is null, an unsigned integer is negative, a 32-bit counter overflows,
or the line stops before its last field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import (
    DEFAULT_NULL_TOKENS,
    convert_sql,
    null_tokens_sql,
    sql_ident,
    unquote_sql,
    url_day,
    url_day_sql,
)
from eventlake.schemas import UINT32_MAX, FeedSpec

FIELD_COUNT = "_field_count"


def archive_date(source_file) -> Column:
    """The publish day of an archive, from the stamp in its URL."""
    return url_day(source_file)


def parse_records(records: DataFrame, spec: FeedSpec, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Type and validate raw feed lines.

    Returns the spec's typed columns, ``source_file``, ``ingest_date`` and
    ``_bad``.  Three projections keep every conversion computed once: cleaned
    text, then typed values with presence flags, then the rule checks over the
    typed attributes.  Callers should aggregate ``_bad`` (as
    :func:`day_counts` does) rather than filter on it, so the optimiser
    has no reason to inline the conversions into a filter condition.  The
    projections are written as SQL expression text, one JVM call each.  Lines that
    bring the publish day of their archive as ``ingest_date`` keep it.
    """
    names = spec.names
    q = sql_ident
    checked = [c for c, t in spec.columns if t != "string"]
    width = (
        f"{q(FIELD_COUNT)} <> {len(names)} AS _wrong_width"
        if FIELD_COUNT in records.columns
        else "false AS _wrong_width"
    )
    day = ["ingest_date"] if "ingest_date" in records.columns else []
    unquoted = records.selectExpr(
        *[f"{unquote_sql(q(c))} AS {q(c)}" for c in names],
        f"{q(names[-1])} IS NULL AS _short",
        width,
        "source_file",
        *day,
    )
    cleaned = unquoted.selectExpr(
        *[f"{null_tokens_sql(q(c), tokens)} AS {q(c)}" for c in names], "_short", "_wrong_width", "source_file", *day
    )
    typed = cleaned.selectExpr(
        *[f"{convert_sql(q(c), t)} AS {q(c)}" for c, t in spec.columns],
        *[f"{q(c)} IS NOT NULL AS {q('_present_' + c)}" for c in checked],
        "_short",
        "_wrong_width",
        "source_file",
        *day,
    )
    conds = [f"({q('_present_' + c)} AND {q(c)} IS NULL)" for c in checked]
    conds += [f"{q(c)} IS NULL" for c in spec.required]
    conds += [f"coalesce({q(c)} < 0, false)" for c in spec.unsigned]
    conds += [f"coalesce({q(c)} > {UINT32_MAX}, false)" for c in spec.uint32]
    conds += ["_short", "coalesce(_wrong_width, false)"]
    return typed.selectExpr(
        *[q(c) for c in names],
        "source_file",
        *(day or [f"{url_day_sql('source_file')} AS ingest_date"]),
        f"({' OR '.join(conds)}) AS _bad",
    )


def select_archive_records(
    records: DataFrame, archives: DataFrame, spec: FeedSpec, archive_rows: int | None = None
) -> DataFrame:
    """Lines of the listed archives only, with the publish day of their archive as ``ingest_date``.

    The day is read from each archive's URL once, not from that of every line.
    ``archives`` holds one row per ``FileUrl``; it is derived from the file
    list, whose size is bounded by the number of 15-minute slots, and is
    broadcast behind a count check.
    """
    from eventlake.session import checked_broadcast

    wanted = archives.select(F.col("FileUrl").alias("_url")).distinct().withColumn("ingest_date", archive_date("_url"))
    candidates = records.where(F.col("source_file").contains(spec.token))
    return candidates.join(
        checked_broadcast(wanted, rows=archive_rows), candidates["source_file"] == F.col("_url")
    ).drop("_url")


def day_counts(parsed: DataFrame) -> DataFrame:
    """``(ingest_date, bad_lines)`` of every publish day that has lines."""
    return parsed.groupBy("ingest_date").agg(F.count_if("_bad").alias("bad_lines"))


def drop_days(parsed: DataFrame, days: list[dt.date]) -> DataFrame:
    """Keep lines of the other days (a literal filter, so it prunes partitions)."""
    if not days:
        return parsed
    return parsed.where(~F.col("ingest_date").isin(*days))
