"""Allow and block rules for URLs, carried over to their aliases.

A rule is a host and the start of a path.  It fits the host and its subdomains,
and the longest fitting rule decides.  Pages that no rule fits take the decision
of their aliases: addresses that redirect to each other or name each other as
canonical.  Aliases are the connected components of these links.  In a component
an explicit allow outweighs any number of blocks.
"""

from __future__ import annotations

import html
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import components
from eventlake.session import checked_broadcast, materialize

_AFTER = "(?s)^.*?://"
HOST = f"translate(regexp_extract(coalesce({{0}}, ''), r'{_AFTER}([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
PATH = f"regexp_extract(coalesce({{0}}, ''), r'{_AFTER}[^/?#]*([^?#]*)', 1)"
#: Query parameters that only tell where a visitor came from.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"
_QUOTE = r"[\x22\x27]"
_LINK = rf"(?is)<link\b[^>]*\brel\s*=\s*{_QUOTE}?canonical\b[^>]*>"
_REFRESH = rf"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*{_QUOTE}?refresh\b[^>]*>"
_TARGET = rf"(?is)\b(?:href|url)\s*=\s*{_QUOTE}?([^\x22\x27\s>]+)"


def address(url: str) -> str:
    """SQL for the address a URL stands for: scheme and host in lower case, without fragment and tracking parameters."""
    bare = f"regexp_replace({url}, '(?s)#.*$', '')"
    kept = f"regexp_replace(regexp_replace({bare}, '(?<=[?&])(?:{TRACKING})=[^&]*(?:&|$)', ''), '[?&]$', '')"
    site = f"regexp_extract({kept}, '^[^:/?#]+://[^/?#]*', 0)"
    return f"concat(lower({site}), if(length({kept}) = length({site}), '/', ''), substr({kept}, length({site}) + 1))"


def absolute(page: str, link: str) -> str | None:
    """Where a link leads that is written in a page's html; null if it is no URL, such as one with a broken host."""
    try:
        return urljoin(page, html.unescape(link).strip())
    except ValueError:
        return None


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(a, b)``: page addresses and the canonical or redirect targets their html names, made absolute."""
    named = pages.where(f"`{html_col}` rlike '(?i)canonical|refresh'").selectExpr(
        f"`{url_col}` as a",
        "explode(array("
        f"regexp_extract(regexp_extract(`{html_col}`, r'{_LINK}', 0), r'{_TARGET}', 1),"
        f"regexp_extract(regexp_extract(`{html_col}`, r'{_REFRESH}', 0), r'{_TARGET}', 1))) as t",
    ).where("t <> '' and a like '%://%'")

    @F.pandas_udf("string")
    def targets(bases: pd.Series, links: pd.Series) -> pd.Series:
        return pd.Series([absolute(base, link) for base, link in zip(bases, links)], dtype="object")

    return named.select("a", targets("a", "t").alias("b")).where("b like '%://%'")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``ruled`` to distinct ``url`` rows; the last two are null where no rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Hosts are looked up once
    each, under every name they are a subdomain of.
    """
    placed = urls.selectExpr("url", f"{HOST.format('url')} as host", f"{PATH.format('url')} as path")
    names = placed.select("host").distinct().selectExpr(
        "host", "explode(transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 1000), '.'))) as name"
    )
    by_host = names.join(checked_broadcast(rules.selectExpr("host as name", "path as start", "verdict")), "name")
    by_host = by_host.groupBy("host").agg(F.collect_list(F.expr("struct(length(name) + length(start) as n, concat(name, start) as rule, start, verdict)")).alias("rules"))
    best = "array_max(filter(rules, r -> startswith(path, r.start)))"
    return placed.join(checked_broadcast(by_host), "host", "left").selectExpr("url", "host", "path", f"{best} as best").selectExpr(
        "url", "host", "path", "best.rule as rule", "best.verdict as ruled"
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``: one row for each page.

    ``redirects`` may add links ``(a, b)`` from a crawl log.  ``rule`` is null
    where none fits; the verdict is then that of the aliases, or allow if no rule
    fits any of them.  Null URLs and those without "://" have an empty host and
    path, no aliases, and are allowed.  Repeated rows are judged alike.
    """
    named = alias_links(pages, url_col, html_col)
    if redirects is not None:
        named = named.union(redirects.select("a", "b"))
    named = named.select(F.expr(address("a")).alias("a"), F.expr(address("b")).alias("b"))
    of_pages = pages.selectExpr(f"`{id_col}` as id", f"`{url_col}` as url")
    own = of_pages.where("url like '%://%'").select(F.col("url").alias("a"), F.expr(address("url")).alias("b")).distinct()
    groups = materialize(components(own.union(named)), "aliases")
    ruled = fitting_rules(groups.select(F.col("node").alias("url")), rules)
    decided = groups.join(ruled.where("ruled is not null").selectExpr("url as node", "ruled"), "node").groupBy("component").agg(
        F.min("ruled").alias("inherited")  # "allow" sorts before "block"
    )
    inherited = groups.join(decided, "component").selectExpr("node as url", "inherited")
    return (
        fitting_rules(of_pages.select("url").distinct(), rules)
        .join(inherited, "url", "left")
        .withColumnRenamed("url", "of")
        .join(of_pages, F.expr("url <=> of"), "right")
        .selectExpr(f"id as `{id_col}`", "host", "path", "rule", "coalesce(ruled, inherited, 'allow') as verdict")
    )
