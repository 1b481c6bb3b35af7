"""Graph analytics as iterative DataFrame plans.

Edges are aggregated from events first (one row per node pair), then each
step joins the current node values with that edge table and aggregates.
Several steps are chained lazily into one round; each round is written to the
shared work folder, so long iterations neither grow the plan nor lose progress
when an executor is lost, and its convergence measure is a single number.  No step gathers the graph into one
task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.session import materialize


def interaction_edges(events: DataFrame) -> DataFrame:
    """Weighted directed edges actor-1 country -> actor-2 country (different codes)."""
    return (
        events.where(
            F.col("Actor1CountryCode").isNotNull()
            & F.col("Actor2CountryCode").isNotNull()
            & (F.col("Actor1CountryCode") != F.col("Actor2CountryCode"))
        )
        .groupBy(F.col("Actor1CountryCode").alias("src"), F.col("Actor2CountryCode").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


#: Steps planned together before their result is written and measured.
STEPS_PER_ROUND = 8


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """``(code, rank, out_weight, in_weight)``: PageRank over weighted edges ``(src, dst, w)``.

    Ranks sum to 1; the rank of nodes without out-edges is spread over all nodes.
    That share is the same for every node, so ranks are proportional to the sum
    of the series ``1 + A1 + AA1 + ...``, where ``A`` passes damped values along
    the edges.  A step adds one term and needs no total over the graph.  Terms
    soon shrink at a steady rate, which gives the rest of the series; how far it
    can still be off follows from the last two terms.  Runs until all ranks
    together are off by less than ``tol``.
    """
    edges = materialize(edges.select("src", "dst", "w"), "edges")
    weights = (
        edges.selectExpr("stack(2, src, w, 0L, dst, 0L, w) as (code, out_weight, in_weight)")
        .groupBy("code")
        .agg(F.sum("out_weight").alias("out_weight"), F.sum("in_weight").alias("in_weight"))
    )
    weights = materialize(weights, "weights")
    passed = edges.join(weights, F.col("src") == F.col("code")).selectExpr("src", "dst", f"{damping}D * w / out_weight as share", "0D as own")
    # Each node also hands its sum so far to itself.
    moves = materialize(passed.union(weights.selectExpr("code", "code", "0D", "1D")), "moves")

    terms = weights.selectExpr("code", "1D as total", "1D as term", "0D as before")
    while True:
        for _ in range(STEPS_PER_ROUND):
            terms = (
                terms.join(moves, F.col("code") == F.col("src"))
                .groupBy(F.col("dst").alias("code"))
                .agg(
                    F.sum(F.expr("own * total + share * term")).alias("total"),
                    F.sum(F.expr("share * term")).alias("term"),
                    F.sum(F.expr("own * term")).alias("before"),
                )
            )
        terms = materialize(terms, "terms")
        total, last, before = terms.agg(F.sum("total"), F.sum("term"), F.sum("before")).first()
        rate = last / before if before else 0.0
        rest = rate / (1 - rate)
        unsteady = terms.agg(F.sum(F.abs(F.col("term") - rate * F.col("before")))).first()[0] or 0.0
        whole = (total or 0.0) + rest * (last or 0.0)
        if unsteady / (1 - rate) * damping / (1 - damping) <= tol * whole:
            break
    return terms.join(weights, "code").selectExpr("code", f"(total + {rest!r}D * term) / {whole!r}D as rank", "out_weight", "in_weight")


def country_components(events: DataFrame) -> DataFrame:
    edges = interaction_edges(events).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("code"), "component", "size")


def story_components(mentions: DataFrame) -> DataFrame:
    """Events linked through shared documents, grouped into connected stories.

    Each event is linked to the first event of every document that mentions it,
    which connects the same events as linking all pairs would.  The first event
    is a grouped minimum, so a document or event with very many mentions is never
    gathered in one task.
    """
    pairs = materialize(
        mentions.where(F.col("MentionIdentifier").isNotNull() & F.col("GLOBALEVENTID").isNotNull())
        .select(F.col("GLOBALEVENTID").alias("event"), F.col("MentionIdentifier").alias("doc"))
        .distinct(),
        "event-documents",
    )
    first = pairs.groupBy("doc").agg(F.min("event").alias("b"))
    links = pairs.join(first, "doc").select(F.col("event").alias("a"), "b").distinct()
    labels = materialize(connected_components(links).select(F.col("node").alias("event"), F.col("component").alias("label")), "stories")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("events"))
    docs = first.join(labels, first["b"] == labels["event"]).groupBy("label").agg(F.count(F.lit(1)).alias("documents"))
    return labels.join(sizes, "label").join(docs, "label").select(
        F.col("event").alias("GLOBALEVENTID"), F.col("label").alias("story"), "events", "documents"
    )
