"""Column expressions used by every loader.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a field-level reader treats as "missing": the default missing-value
# tokens of the pandas CSV reader, matched exactly and case-sensitively.
DEFAULT_NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MIB = 1024 * 1024
STAMP_PATTERN = r"\d{14}"
# The parts of a stamp, and the same as the text of a timestamp.
STAMP_PARTS, STAMP_TEXT = "(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


# A decimal number; a plain cast would also take type suffixes such as "12d".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """Null when the text is one of ``tokens`` (exact match), else the text."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def unquote(c) -> Column:
    """Strip one pair of wrapping double quotes and undouble inner quotes.

    ``"a""b"`` becomes ``a"b``; text not wrapped in quotes is unchanged.
    """
    c = _col(c)
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def clean_field(c, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """A raw feed field as the CSV reader would deliver it: unquoted, tokens nulled."""
    return null_tokens(unquote(c), tokens)


def url_stamp(c) -> Column:
    """The first 14 consecutive digits of a URL, or null."""
    return F.regexp_substr(_col(c), F.lit(STAMP_PATTERN))


def url_day(c) -> Column:
    """The publish day of an archive URL: the date of its stamp, or null when that is missing or invalid."""
    return F.to_date(F.regexp_replace(url_stamp(c), STAMP_PARTS, STAMP_TEXT).try_cast("timestamp_ntz"))


def parse_timestamp14(c) -> Column:
    """``yyyyMMddHHmmss`` text to ``timestamp_ntz``; null when malformed or invalid.

    Built from its parts, so the result does not depend on the session time zone.
    """
    c = _col(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
        F.substring(c, 13, 2).cast("decimal(8,6)"),
    )
    return F.when(c.rlike(r"^[0-9]{14}$") & (F.substring(c, 13, 2).cast("int") < 60), ts)


def parse_date8(c) -> Column:
    """``yyyyMMdd`` text to a date; null when malformed or not a calendar day."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def whole_number(c) -> Column:
    """Text of a whole number to bigint; null when not a whole number or out of range."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def to_number(c, spark_type: str) -> Column:
    """Text to a floating-point number; null when not a number."""
    return F.when(_col(c).rlike(NUMBER), _col(c).try_cast(spark_type))


def coerce_size(c, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """A size field as a double: missing or non-numeric text gives 0."""
    text = null_tokens(c, tokens)
    return F.coalesce(F.when(text.rlike(NUMBER), text.try_cast("double")), F.lit(0.0))


def bytes_to_mib(c) -> Column:
    return _col(c) / F.lit(MIB)


def year_month(c) -> Column:
    """A date or timestamp to the integer ``YYYYMM``."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def parse_day_first(text: str) -> dt.date:
    """``d/m/yyyy`` (day first, no zero padding needed) to a date."""
    day, month, year = (int(p) for p in text.strip().split("/"))
    return dt.date(year, month, day)


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime (time of day dropped) or day-first / ISO text."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if "/" in text:
        return parse_day_first(text)
    return dt.date.fromisoformat(text[:10])


def convert(c, spark_type: str) -> Column:
    """Cleaned text to the lake type of a feed column."""
    if spark_type == "string":
        return _col(c)
    if spark_type == "bigint":
        return whole_number(c)
    if spark_type in ("float", "double"):
        return to_number(c, spark_type)
    if spark_type == "date":
        return parse_date8(c)
    if spark_type == "timestamp_ntz":
        return parse_timestamp14(c)
    raise ValueError(f"unsupported feed type {spark_type}")


# -- the same rules as Spark SQL expression text ---------------------------------------
# Wide projections (61 feed fields) are built from text with ``selectExpr``: one
# call into the JVM per projection instead of hundreds of Column-builder calls.


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unquote_sql(x: str) -> str:
    return (
        f"CASE WHEN startswith({x}, '\"') AND endswith({x}, '\"') AND length({x}) >= 2 "
        f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


def null_tokens_sql(x: str, tokens=DEFAULT_NULL_TOKENS) -> str:
    listed = ", ".join(sql_literal(t) for t in tokens)
    return f"CASE WHEN {x} IN ({listed}) THEN NULL ELSE {x} END"


def timestamp14_sql(x: str) -> str:
    parts = ", ".join(f"CAST(substr({x}, {p}, 2) AS INT)" for p in (5, 7, 9, 11))
    return (
        f"CASE WHEN {x} RLIKE '^[0-9]{{14}}$' AND CAST(substr({x}, 13, 2) AS INT) < 60 "
        f"THEN try_make_timestamp_ntz(CAST(substr({x}, 1, 4) AS INT), {parts}, "
        f"CAST(substr({x}, 13, 2) AS DECIMAL(8,6))) END"
    )


def convert_sql(x: str, spark_type: str) -> str:
    """Cleaned text to a feed column's lake type, as SQL text."""
    if spark_type == "string":
        return x
    if spark_type == "bigint":
        return f"CASE WHEN {x} RLIKE '^[+-]?[0-9]+$' THEN try_cast({x} AS BIGINT) END"
    if spark_type in ("float", "double"):
        return f"CASE WHEN {x} RLIKE r'{NUMBER}' THEN try_cast({x} AS {spark_type.upper()}) END"
    if spark_type == "date":
        return f"CASE WHEN {x} RLIKE '^[0-9]{{8}}$' THEN try_to_date({x}, 'yyyyMMdd') END"
    if spark_type == "timestamp_ntz":
        return timestamp14_sql(x)
    raise ValueError(f"unsupported feed type {spark_type}")


def url_day_sql(x: str) -> str:
    """The publish day of an archive URL (the date of its first 14-digit run), which is searched once for each row."""
    stamp = f"regexp_replace(regexp_substr({x}, '[0-9]{{14}}'), '{STAMP_PARTS}', '{STAMP_TEXT}')"
    return f"to_date(try_cast({stamp} AS TIMESTAMP_NTZ))"
