"""Independent SQL statements of what the load jobs compute, for DuckDB.

They read the raw tables registered as views under their own names
(``masterlist``, ``export_records``, ``mention_records``, ``gkg_records``,
``code_lists``, ``update_lists``) and restate the loaders' rules in plain SQL,
so tests can compare the Spark jobs with a second implementation.  The
statements are assembled from the same feed specifications as the loaders.
"""

from __future__ import annotations

from eventlake.functions.columns import DEFAULT_NULL_TOKENS
from eventlake.schemas import EVENTS, GKG, MENTIONS, UINT32_MAX, FeedSpec

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in DEFAULT_NULL_TOKENS)


def _q(c: str) -> str:
    return f'"{c}"'


def _unquote(c: str) -> str:
    x = _q(c)
    return (
        f"CASE WHEN starts_with({x}, '\"') AND ends_with({x}, '\"') AND length({x}) >= 2 "
        f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


def _convert(c: str, t: str) -> str:
    x = _q(c)
    if t == "string":
        return x
    if t == "bigint":
        return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    if t in ("float", "double"):
        return f"TRY_CAST({x} AS {'FLOAT' if t == 'float' else 'DOUBLE'})"
    if t == "date":
        return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"
    if t == "timestamp_ntz":
        return f"CASE WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN try_strptime({x}, '%Y%m%d%H%M%S') END"
    raise ValueError(t)


MANIFEST_SQL = f"""
SELECT
  COALESCE(TRY_CAST(CASE WHEN Size IN ({_TOKENS}) THEN NULL ELSE Size END AS DOUBLE), 0.0) AS Size,
  CASE WHEN Id IN ({_TOKENS}) THEN NULL ELSE Id END AS Id,
  u AS FileUrl,
  CASE WHEN regexp_full_match(s, '[0-9]{{14}}') THEN try_strptime(s, '%Y%m%d%H%M%S') END AS DateTime,
  CAST(CASE WHEN regexp_full_match(s, '[0-9]{{14}}') THEN try_strptime(s, '%Y%m%d%H%M%S') END AS DATE) AS Date
FROM (
  SELECT *, NULLIF(regexp_extract(u, '\\d{{14}}', 0), '') AS s
  FROM (SELECT *, CASE WHEN FileUrl IN ({_TOKENS}) THEN NULL ELSE FileUrl END AS u FROM masterlist) m0
) m1
"""


def lake_load_sql(
    spec: FeedSpec,
    records: str,
    lo: str = "2023-03-01",
    hi: str = "2023-07-01",
    prefix: str = "",
    from_update_lists: bool = False,
) -> str:
    """CTEs ending in ``<prefix>lake``: the rows a windowed, day-validated load keeps.

    ``<prefix>bad_days`` holds the skipped days with their bad-line counts.
    """
    p = prefix
    names = spec.names
    checked = [c for c, t in spec.columns if t != "string"]
    unq = ",\n  ".join(f"{_unquote(c)} AS {_q(c)}" for c in names)
    tok = ",\n  ".join(f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL ELSE {_q(c)} END AS {_q(c)}" for c in names)
    typ = ",\n  ".join(f"{_convert(c, t)} AS {_q(c)}" for c, t in spec.columns)
    pres = ",\n  ".join(f"{_q(c)} IS NOT NULL AS {_q('_p_' + c)}" for c in checked)
    conds = [f"({_q('_p_' + c)} AND {_q(c)} IS NULL)" for c in checked]
    conds += [f"{_q(c)} IS NULL" for c in spec.required]
    conds += [f"COALESCE({_q(c)} < 0, false)" for c in spec.unsigned]
    conds += [f"COALESCE({_q(c)} > {UINT32_MAX}, false)" for c in spec.uint32]
    conds += ["_short"]
    bad = " OR ".join(conds)
    cols = ", ".join(_q(c) for c in names)
    if from_update_lists:
        archives = (
            f"SELECT DISTINCT FileUrl FROM update_lists WHERE strpos(FileUrl, '{spec.token}') > 0 "
            "AND try_strptime(NULLIF(regexp_extract(FileUrl, '\\d{14}', 0), ''), '%Y%m%d%H%M%S') IS NOT NULL"
        )
    else:
        archives = (
            f"SELECT DISTINCT FileUrl FROM {p}manifest "
            f"WHERE Date >= DATE '{lo}' AND Date < DATE '{hi}' AND strpos(FileUrl, '{spec.token}') > 0"
        )
    return f"""
{p}manifest AS ({MANIFEST_SQL}),
{p}archives AS ({archives}),
{p}raw AS (SELECT * FROM {records} WHERE source_file IN (SELECT FileUrl FROM {p}archives)),
{p}unq AS (SELECT {unq},
  {_q(names[-1])} IS NULL AS _short, source_file FROM {p}raw),
{p}tok AS (SELECT {tok},
  _short, source_file FROM {p}unq),
{p}typ AS (SELECT {typ},
  {pres},
  _short, source_file FROM {p}tok),
{p}parsed AS (
  SELECT *, ({bad}) AS _bad,
    CAST(try_strptime(regexp_extract(source_file, '\\d{{14}}', 0), '%Y%m%d%H%M%S') AS DATE) AS ingest_date
  FROM {p}typ
),
{p}bad_days AS (
  SELECT ingest_date, count(*) FILTER (WHERE _bad) AS bad_lines FROM {p}parsed
  GROUP BY ingest_date HAVING bool_or(_bad)
),
{p}lake AS (
  SELECT {cols}, source_file, ingest_date FROM {p}parsed
  WHERE ingest_date NOT IN (SELECT ingest_date FROM {p}bad_days)
)
"""


EVENTS_LAKE_CTE = "WITH " + lake_load_sql(EVENTS, "export_records")
MENTIONS_LAKE_CTE = "WITH " + lake_load_sql(MENTIONS, "mention_records")
GKG_LAKE_CTE = "WITH " + lake_load_sql(GKG, "gkg_records")

LOOKUPS_SQL = f"""
SELECT list_name, code, label FROM (
  SELECT list_name,
    CASE WHEN code IN ({_TOKENS}) THEN NULL ELSE code END AS code,
    CASE WHEN label IN ({_TOKENS}) THEN NULL ELSE label END AS label
  FROM code_lists
  WHERE line_no > 1 OR list_name = 'cameo_fipscountry'
) c WHERE code IS NOT NULL AND label IS NOT NULL
"""

SUMMARY_SELECT = """
SELECT e.GLOBALEVENTID AS Id, e.SQLDATE AS RecordDate, e.IsRootEvent, e.EventCode, e.EventBaseCode,
  e.GoldsteinScale, e.NumMentions, e.NumSources, e.NumArticles, e.AvgTone, e.ActionGeo_Lat, e.ActionGeo_Long,
  COALESCE(c1.label, '') AS Actor1_Country, COALESCE(c2.label, '') AS Actor2_Country,
  COALESCE(ec.label, '') AS EventDescription, COALESCE(ty.label, '') AS EventType
FROM lake e
LEFT JOIN (SELECT code, label FROM lookups WHERE list_name = 'cameo_country') c1 ON e.Actor1CountryCode = c1.code
LEFT JOIN (SELECT code, label FROM lookups WHERE list_name = 'cameo_country') c2 ON e.Actor2CountryCode = c2.code
LEFT JOIN (SELECT code, label FROM lookups WHERE list_name = 'cameo_eventcodes') ec ON e.EventCode = ec.code
LEFT JOIN (SELECT code, label FROM lookups WHERE list_name = 'cameo_type') ty ON e.Actor1Type1Code = ty.code
WHERE e.ActionGeo_Lat IS NOT NULL AND e.ActionGeo_Long IS NOT NULL AND e.Actor1CountryCode IS NOT NULL
"""

# The flagship summary, restated over the raw tables.
EVENTS_SUMMARY_SQL = EVENTS_LAKE_CTE + f", lookups AS ({LOOKUPS_SQL}), summary AS ({SUMMARY_SELECT}) SELECT * FROM summary"


def over_summary(body: str) -> str:
    """A statement over the restated summary (``summary``) and lake (``lake``)."""
    return EVENTS_LAKE_CTE + f", lookups AS ({LOOKUPS_SQL}), summary AS ({SUMMARY_SELECT}) {body}"


def over_events(body: str) -> str:
    return EVENTS_LAKE_CTE + f" {body}"


def over_mentions(body: str) -> str:
    return MENTIONS_LAKE_CTE + f" {body}"


def over_both(body: str) -> str:
    """A statement over events (``ev_lake``) and mentions (``mn_lake``)."""
    return (
        "WITH "
        + lake_load_sql(EVENTS, "export_records", prefix="ev_")
        + ", "
        + lake_load_sql(MENTIONS, "mention_records", prefix="mn_")
        + f" {body}"
    )
