"""Short test items inside long documents, by size-partitioned MinHash sketches.

An item counts as leaked when a document contains at least ``threshold``
percent of its distinct five-word shingles.  Similarity of the whole sets says
little here, since a long document always has many more shingles than an item.
So each item is represented by the shingles with its smallest hash values.  How
many depends on its size: a document that contains enough of the item lacks at
most ``size * (100 - threshold) / 100`` of its shingles, so with one more in the
sketch it must hold at least one of them.  Items are partitioned by size, and
the largest size in a partition sets the sketch length of all its items.
Documents of any length look up their shingles in these sketches, and each hit
is verified by counting the shingles both texts share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shingles import shingle_sets
from eventlake.session import checked_broadcast, materialize

#: Items are put into one partition up to this growth in size.
PARTITION_GROWTH = 1.25


def item_sketches(items: DataFrame, threshold: int) -> DataFrame:
    """``(item, token)``: the smallest hashes of each item, as many as its size partition needs."""
    sized = items.selectExpr("item", "shingles", f"int(ln(size(shingles)) / ln({PARTITION_GROWTH})) as part")
    largest = sized.groupBy("part").agg(F.max(F.size("shingles")).alias("largest"))
    return sized.join(largest, "part").selectExpr(
        "item", f"explode_outer(slice(shingles, 1, int(largest * {100 - threshold} div 100 + 1))) as token"
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, shared, item_shingles, containment)``: a row for each leaked item and document.

    ``containment`` is the share of the item's shingles found in the document.
    A text with fewer than five words is one shingle, so such an item is only
    found in a document with the same words and no more.  Null and blank texts
    on either side and null ids match nothing; repeated rows count once.
    """
    tests = items.selectExpr(f"`{item_col}` as item", f"`{item_text_col}` as text").where("item is not null")
    tests = materialize(shingle_sets(tests.distinct()).where("size(shingles) > 0"), "items")
    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").where("id is not null")

    sketches = checked_broadcast(materialize(item_sketches(tests, threshold), "sketches"))
    looked_up = shingle_sets(texts).selectExpr("id", "explode_outer(shingles) as token")
    hits = materialize(looked_up.join(sketches, "token").select("id", "item").distinct(), "hits")

    found = shingle_sets(texts.join(checked_broadcast(hits.select("id").distinct()), "id", "left_semi").distinct())
    both = found.withColumnRenamed("shingles", "of_doc").join(hits, "id").join(checked_broadcast(tests), "item")
    counted = both.selectExpr("id", "item", "size(array_intersect(shingles, of_doc)) as shared", "size(shingles) as n")
    best = counted.groupBy("id", "item", "n").agg(F.max("shared").alias("shared")).where(f"100 * shared >= {threshold} * n")
    return best.selectExpr(
        f"id as `{id_col}`", f"item as `{item_col}`", "bigint(shared) as shared", "bigint(n) as item_shingles", "shared / n as containment"
    )
