"""Exact Jaccard self-join of documents on word shingles, size-aware.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``threshold`` percent.  Equal sets are folded into one first.  Shingles
are ordered from rare to frequent; two sets that link must share their first
common shingles within a short leading part of both (about a fifth of a set at
80 percent), so only leading parts are compared.

Sets are then split by size.  A *light* (small) set enumerates all subsets of
two leading shingles and meets other light sets under each subset.  A *heavy*
(large) set has too many subsets; it scans the inverted lists of its leading
shingles instead, which hold light and heavy sets.  The boundary is the size at
which enumerating and scanning together cost least, summed over the whole input.

Lists and subsets can be very long where thousands of near copies meet.  Their
members are not paired with one another: each is compared with the member that
has the fewest shingles of its own, and only members that this leaves in
another component are compared with the rest, within the sizes that can still
reach the threshold.  No link between components is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shingles import shingle_sets
from eventlake.operators.components import connected_components
from eventlake.session import checked_broadcast, materialize

SUBSET_SIZE = 2
#: Sets up to this number have their sizes broadcast: 24 bytes each.
MAX_SIZES = 1_000_000
#: Size bands of the last comparison: two percent wide.
BANDS = 50


def _fits(threshold: int) -> str:
    """Can ``x`` and ``y`` still link, given where their first common shingle stands in each?"""
    most = "least(x.n - x.pos, y.n - y.pos)"
    return f"{100 + threshold} * {most} >= {threshold} * (x.n + y.n) and 100 * least(x.n, y.n) >= {threshold} * greatest(x.n, y.n)"


def _leading(sets: DataFrame, threshold: int) -> DataFrame:
    """The leading shingles ``(id, n, token, pos)`` that other sets have too.

    The order is: shingles in the lowest part of the hash range by the number
    of sets they are in, then all others by hash.  Frequencies are counted for
    that part only; it is a little wider than a leading part, so most sets find
    there enough shingles of their own to be ruled out at once.
    """
    part = (100 - threshold) / 100 * 1.25
    low = -(2**63) + int(part * 2**64)
    lead = f"(n * {100 - threshold} div 100 + {SUBSET_SIZE})"
    sized = sets.selectExpr("id", "n", f"size(filter(shingles, t -> t < {low})) as n_low", "shingles")
    rows = sized.selectExpr("id", f"explode_outer(slice(shingles, 1, int(greatest(n_low, {lead})))) as token")
    shared = rows.groupBy("token").agg(F.count("*").alias("others")).where("others > 1")
    met = rows.join(shared, "token").join(checked_broadcast(sized.select("id", "n", "n_low"), MAX_SIZES), "id")
    by_set = Window.partitionBy("id", "n")
    placed = met.withColumns(
        {
            "met_low": F.sum(F.expr(f"int(token < {low})")).over(by_set),
            "rank": F.row_number().over(by_set.orderBy(F.expr(f"token >= {low}"), "others", "token")),
        }
    )
    # The others by hash follow all of the lowest part, which is all that needs to be known of their place.
    placed = placed.withColumn("pos", F.expr(f"if(token < {low}, n_low - met_low + rank - 1, n_low)"))
    return placed.where(f"pos < {lead}").select("id", "n", "token", "pos")


def _ranked(sets: DataFrame, threshold: int) -> DataFrame:
    """``(key, id, part, n, pos)``: leading shingles of a few sets, ordered by frequency over their whole contents."""
    rows = sets.selectExpr("id", "part", "size(shingles) as n", "explode_outer(shingles) as key")
    shared = rows.join(rows.groupBy("key").agg(F.count("*").alias("k")).where("k > 1"), "key")
    of_set = Window.partitionBy("id", "n")
    place = F.col("n") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("k", "key")) - 1
    return shared.withColumn("pos", place).where(f"100 * (n - pos) >= {threshold} * n").select("key", "id", "part", "n", "pos")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``(id, own)``: how many shingles of each set are in no other of these sets."""
    rows = sets.selectExpr("id", "explode_outer(shingles) as token")
    alone = rows.groupBy("token").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    return alone.groupBy("id").agg(F.count("*").alias("own"))


def size_boundary(leading: DataFrame) -> int:
    """The size up to which enumerating subsets is the cheaper way.

    The cost of a set is the number of places where it meets others: its subsets
    or its inverted lists.  In each it is compared once, with the centre.  Both
    are added up by size class (powers of two, so at most 64 rows).
    """
    per_set = leading.groupBy("id", "n").agg(F.count("*").alias("k"))
    costs = (
        per_set.groupBy(F.expr("int(log2(n))").alias("c"))
        .agg(F.sum(F.expr("double(k * (k - 1) / 2)")).alias("enumerate"), F.sum(F.expr("double(k)")).alias("scan"))
        .orderBy("c")
        .collect()
    )
    best, boundary, total = sum(r["scan"] for r in costs), 0, sum(r["scan"] for r in costs)
    for r in costs:
        total += r["enumerate"] - r["scan"]
        if total < best:
            best, boundary = total, 2 ** (r["c"] + 1) - 1
    return boundary


def _meetings(leading: DataFrame, threshold: int) -> DataFrame:
    """``(key, id, n, pos)``: the subsets and inverted lists under which sets meet."""
    edge = size_boundary(leading)
    light = leading.where(F.col("n") <= edge)
    x, y = light.alias("x"), light.alias("y")
    subsets = x.join(y, F.expr("x.id = y.id and x.n = y.n and x.token < y.token")).selectExpr(
        "xxhash64(x.token, y.token) as key", "x.id", "x.n", "least(x.pos, y.pos) as pos"
    )
    lists = leading.where(f"100 * n >= {threshold} * {edge} and 100 * (n - pos) >= {threshold} * n")
    lists = lists.selectExpr("token as key", "id", "n", "pos")
    heavy = lists.groupBy("key").agg(F.max("n").alias("largest")).where(F.col("largest") > edge).select("key")
    return subsets.union(lists.join(heavy, "key", "left_semi").select("key", "id", "n", "pos"))


def _links(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    a = sets.selectExpr("id as a", "shingles as s")
    b = sets.selectExpr("id as b", "shingles as t")
    common = pairs.join(a, "a").join(b, "b").selectExpr("a", "b", "size(s) + size(t) as total", "size(array_intersect(s, t)) as c")
    return common.where(f"100 * c >= {threshold} * (total - c)").select("a", "b").distinct()


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row for each input row.

    ``component_id`` is the smallest id that links reach, the row's own id
    included.  A text with fewer than five words is one shingle; null and blank
    texts have none and link with nothing.  Equal texts always link, also under
    one id.  Rows with a null id link with nothing and have no component.
    ``threshold`` is a percentage over 50.
    """
    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    part = (100 - threshold) / 100 * 1.25
    cut = -(2**63) + int(part * 2**64)
    hashed = shingle_sets(texts).selectExpr("id", "size(shingles) as n", "shingles").selectExpr(
        "id", "n", "xxhash64(shingles) as h1", "xxhash64('second', shingles) as h2",
        f"slice(shingles, 1, cast(greatest(size(filter(shingles, t -> t < {cut})), n * {100 - threshold} div 100 + {SUBSET_SIZE}) as int)) as shingles",
    )
    rows = materialize(hashed, "shingles")
    same_set = ["n", "h1", "h2"]
    folded = rows.where("n > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("first"), F.first("shingles").alias("shingles"))
    firsts = materialize(folded, "sets")

    leading = materialize(_leading(firsts.withColumnRenamed("first", "id"), threshold), "leading")
    met = checked_broadcast(leading.select("id").distinct())
    sets = materialize(shingle_sets(texts.join(met, "id", "left_semi")), "full-sets")
    # What a set has for itself limits what it can share; most that only repeat a common passage end here.
    own = checked_broadcast(materialize(_own_shingles(sets), "own"))
    leading = leading.join(own, "id", "left").where(f"100 * (n - coalesce(own, 0)) >= {threshold} * n")
    leading = leading.join(leading.groupBy("token").agg(F.count("*").alias("k")).where("k > 1"), "token", "left_semi")
    # All that comes before two sets' first common shingle is not common either.
    before = F.row_number().over(Window.partitionBy("id", "n").orderBy("pos", "token"))
    leading = leading.withColumn("before", before).selectExpr("id", "n", "token", "greatest(pos, coalesce(own, 0) + before - 1) as pos")
    leading = materialize(leading, "leading")
    meetings = materialize(_meetings(leading, threshold), "meetings")
    centre = meetings.groupBy("key").agg(F.min(F.struct(F.expr("pos / n").alias("own"), "id", "n", "pos")).alias("c"), F.count("*").alias("size"))
    centre = centre.where("size > 1").selectExpr("key", "c.id", "c.n", "c.pos")
    order = ["least(x.id, y.id) as a", "greatest(x.id, y.id) as b"]
    near = meetings.alias("x").join(centre.alias("y"), F.expr(f"x.key = y.key and x.id <> y.id and {_fits(threshold)}"))
    near = materialize(near.selectExpr(*order).distinct(), "pairs")

    links = materialize(_links(near, sets, threshold), "links")
    reached = connected_components(links)

    # Members that the comparison with their centre left in another component.
    known = meetings.join(reached.withColumnRenamed("node", "id"), "id", "left").selectExpr("*", "coalesce(component, id) as part")
    several = known.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q")
    open_sets = checked_broadcast(materialize(known.join(several, "key", "left_semi").select("id", "part").distinct(), "open"))
    known = materialize(_ranked(sets.join(open_sets, "id").distinct(), threshold), "open-leading")
    home = known.groupBy("key").agg(F.mode("part", True).alias("home"))
    band = f"int({BANDS} * ln({{0}}))"
    apart = known.join(home, "key").where("part <> home").selectExpr(
        "key", "id", "n", "pos", "part",
        f"explode(sequence({band.format(f'n * {threshold / 100}')} - 1, {band.format(f'n * {100 / threshold}')} + 1)) as band",
    )
    # A set can only link with one whose size its own shingles leave room for.
    apart = apart.where(f"{threshold} * exp(band / {BANDS}) <= {100 + threshold} * (n - pos) - {threshold} * n")
    others = known.selectExpr("key", "id", "n", "pos", "part", f"{band.format('n')} as band")
    rest = apart.alias("x").join(
        others.alias("y"), F.expr(f"x.key = y.key and x.band = y.band and x.part <> y.part and {_fits(threshold)}")
    )
    rest = rest.selectExpr(*order).distinct().join(near, ["a", "b"], "left_anti")
    links = links.union(materialize(_links(rest, sets, threshold), "links"))

    # Copies of a set share its component; ids that occur with several texts join theirs.
    copies = rows.where("n > 0 and id is not null").join(firsts.select(*same_set, "first"), same_set)
    parts = connected_components(links)
    extra = copies.select("id", "first").distinct()
    repeated = extra.groupBy("id").agg(F.count("*").alias("texts"), F.min("first").alias("a")).where("texts > 1")
    if not repeated.isEmpty():
        joined = extra.join(repeated, "id").selectExpr("a", "first as b").union(repeated.selectExpr("a", "id as b"))
        parts = connected_components(links.union(joined))
    of_set = firsts.join(parts.withColumnRenamed("node", "first"), "first", "left").selectExpr(*same_set, "coalesce(component, first) as component")
    return rows.join(of_set, same_set, "left").selectExpr(
        f"id as `{id_col}`", "bigint(n) as n_shingles", "if(id is null, null, coalesce(component, id)) as component_id"
    )
