"""Connected components of a graph held as a table of links, by contraction.

In each round every node moves to the neighbour (or stays) with the lowest
random priority, and links are redrawn between the places that are left.  That
keeps connected nodes connected and about halves the nodes of a round, chains
included.  Where nodes went is kept by round, and followed from the last round
back to the first.  Minima are combined before the shuffle, so a node with very
many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``.

    ``component`` is the smallest node that can be reached, the node itself
    included.  Links with a null end are ignored.
    """
    known = materialize(links.select("a", "b").where("a is not null and b is not null").distinct(), "links")
    now, rounds = known.where("a <> b"), []
    while not now.isEmpty():
        draw = f"struct(xxhash64({{0}}, {len(rounds)}) as priority, {{0}} as node)"
        both = now.select("a", "b").union(now.select("b", "a"))
        moves = both.groupBy("a").agg(F.min(F.expr(draw.format("b"))).alias("best"))
        moves = materialize(moves.selectExpr("a as node", f"least(best, {draw.format('a')}).node as place"), "moves")
        moved = now.join(moves.selectExpr("node as a", "place as x"), "a").join(moves.selectExpr("node as b", "place as y"), "b")
        now = materialize(moved.where("x <> y").selectExpr("least(x, y) as a", "greatest(x, y) as b").distinct(), "links")
        rounds.append(moves)
    nodes = known.selectExpr("explode(array(a, b)) as node").distinct()
    if not rounds:
        return nodes.selectExpr("node", "node as component")
    ends = rounds.pop()
    while rounds:
        later = ends.selectExpr("node as place", "place as end")
        ends = rounds.pop().join(later, "place", "left").selectExpr("node", "coalesce(end, place) as place")
    ends = materialize(ends, "places")
    named = ends.join(ends.groupBy("place").agg(F.min("node").alias("component")), "place")
    return nodes.join(named.select("node", "component"), "node", "left").selectExpr("node", "coalesce(component, node) as component")
