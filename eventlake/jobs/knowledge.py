"""Jobs over the loaded knowledge graph: what documents are about, and how they sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs import context
from eventlake.jobs.restated_sql import GKG_LAKE_CTE, LOOKUPS_SQL
from eventlake.operators import knowledge
from eventlake.operators.effects import label_effects
from eventlake.operators.lookups import load_code_lists
from eventlake.sources.raw import RawTables


def gkg_entity_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All themes, persons, organizations and places of documents, stored as the table ``gkg_entities``.

    The table is ordered by kind and name, so a search reads few files.
    """
    warehouse = context.gkg_warehouse(spark, source_dir)
    warehouse.materialize("gkg_entities", knowledge.entities(context.gkg(spark, source_dir)), ["kind", "name", "GKGRECORDID"])
    return warehouse.table("gkg_entities")


def country_theme_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each country is in the news for."""
    countries = load_code_lists(RawTables(spark, source_dir).code_lists()).where("list_name = 'cameo_fipscountry'")
    return knowledge.country_themes(context.gkg(spark, source_dir), countries)


def theme_tone_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each theme raises or lowers a document's tone, its other themes held equal."""
    effects = label_effects(knowledge.with_tone(context.gkg(spark, source_dir)))
    return effects.selectExpr("label as theme", "rows as documents", "mean as mean_tone", "effect")


def country_emotions_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly the news about each country expresses each emotion, month by month."""
    return knowledge.country_emotions(context.gkg(spark, source_dir))


# -- restated statements (DuckDB, over the raw tables) ---------------------------------

_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def _items(field: str) -> str:
    return f"(SELECT GKGRECORDID, ingest_date, unnest(string_split({field}, ';')) AS item FROM lake)"


def _number(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, {_DECIMAL}) THEN CAST({field} AS DOUBLE) END"


GKG_ENTITY_TABLE_SQL = GKG_LAKE_CTE + " UNION ALL ".join(
    f"SELECT GKGRECORDID, ingest_date, '{kind}' AS kind, item AS name, NULL AS country_code, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon"
    f" FROM {_items(field)} WHERE item <> ''"
    for kind, field in (("theme", "Themes"), ("person", "Persons"), ("organization", "Organizations"))
) + f"""
UNION ALL SELECT GKGRECORDID, ingest_date, 'location', nullif(f[2], ''), nullif(f[3], ''), {_number('f[5]')}, {_number('f[6]')}
FROM (SELECT *, string_split(item, '#') AS f FROM {_items('Locations')} WHERE item <> '')
"""

COUNTRY_THEME_PROFILE_SQL = GKG_LAKE_CTE + f"""
, t AS (SELECT DISTINCT GKGRECORDID AS id, item AS theme FROM {_items('Themes')} WHERE item <> ''),
c AS (SELECT DISTINCT GKGRECORDID AS id, string_split(item, '#')[3] AS code FROM {_items('Locations')} WHERE string_split(item, '#')[3] <> ''),
names AS (SELECT code, min(label) AS label FROM ({LOOKUPS_SQL}) WHERE list_name = 'cameo_fipscountry' GROUP BY code),
tn AS (SELECT theme, count(*) AS n FROM t GROUP BY theme),
cn AS (SELECT code, count(*) AS n FROM c GROUP BY code),
pairs AS (SELECT code, theme, count(*) AS n FROM c JOIN t USING (id) GROUP BY code, theme)
SELECT code AS country_code, theme, COALESCE(label, '') AS country, pairs.n AS documents,
  pairs.n::DOUBLE * (SELECT count(*) FROM lake) / (cn.n::DOUBLE * tn.n) AS lift
FROM pairs JOIN tn USING (theme) JOIN cn USING (code) LEFT JOIN names USING (code)
"""

COUNTRY_EMOTIONS_MONTHLY_SQL = GKG_LAKE_CTE + f"""
, scores AS (SELECT GKGRECORDID AS id, split_part(item, ':', 1) AS key, sum(CAST(split_part(item, ':', 2) AS BIGINT)) AS n
  FROM (SELECT GKGRECORDID, unnest(string_split(GCAM, ',')) AS item FROM lake) WHERE regexp_full_match(item, '[^:]+:[0-9]+') GROUP BY ALL),
c AS (SELECT DISTINCT GKGRECORDID AS id, date_trunc('month', ingest_date) AS month, string_split(item, '#')[3] AS code
  FROM {_items('Locations')} WHERE string_split(item, '#')[3] <> ''),
told AS (SELECT c.*, n AS words FROM c JOIN scores USING (id) WHERE key = 'wc' AND n > 0),
words AS (SELECT code, month, sum(words) AS words FROM told GROUP BY code, month),
rates AS (SELECT code, month, key, count(*) AS documents, sum(n)::BIGINT AS hits, 1000.0::DOUBLE * sum(n) / any_value(w.words) AS per_1000
  FROM told JOIN scores USING (id) JOIN words w USING (code, month) WHERE key LIKE 'c%' AND n > 0 GROUP BY code, month, key)
SELECT r.code AS country_code, CAST(strftime(r.month, '%Y%m') AS INT) AS month, r.key AS dimension, r.documents, r.hits, r.per_1000,
  CASE WHEN w.code IS NOT NULL THEN COALESCE(b.per_1000, 0) END AS previous
FROM rates r LEFT JOIN words w ON w.code = r.code AND w.month = r.month - INTERVAL 1 MONTH
LEFT JOIN rates b ON b.code = r.code AND b.key = r.key AND b.month = r.month - INTERVAL 1 MONTH
"""
