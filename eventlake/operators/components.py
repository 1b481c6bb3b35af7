"""Connected components of an undirected graph held as an edge table.

Alternates two local moves on the edge list until it no longer changes.  The
first links every node's larger neighbours to the smallest node it knows, the
second does the same for its smaller neighbours.  Both keep components apart
and together, and turn each component into a star around its smallest node.
Chains shrink by a constant factor a pass, so passes grow with the logarithm of
the longest path.  Every move is a grouped minimum (combined before the
shuffle) and one join, so a node with very many neighbours is never gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Expects edges whose first node is the larger one."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    ``component`` is the smallest node that can be reached.  Edges with a null
    end are ignored; a node linked only to itself is its own component.  Runs
    until the edge list stays the same, however many passes that takes.
    """
    known = pairs.select("a", "b").where("a is not null and b is not null")
    known = materialize(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    edges, before = known.where("a <> b"), None
    while (now := _fingerprint(edges)) != before:
        edges, before = materialize(_link_smaller(_link_larger(edges)), "edges"), now
    nodes = known.select(F.col("a").alias("node")).union(known.select(F.col("b").alias("node"))).distinct()
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
