"""From raw documents to token ids, one stage after another.

Each stage works on all documents that the one before kept.  It is written to the
shared work folder before the next one starts, so a lost executor never repeats
an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.byte_pairs import encode_texts
from eventlake.llm.containment_search import contained_items
from eventlake.llm.jaccard_join import jaccard_components
from eventlake.llm.private_data import mask_private
from eventlake.llm.quality_votes import judge_quality
from eventlake.session import checked_broadcast, materialize


#: Names a document by id and text, as an id may be missing or stand for several texts.
KEY = "xxhash64(doc_id, text)"


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their keys as ``doc_id``."""
    return docs.selectExpr(f"{KEY} as doc_id", "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the listed keys; the list is broadcast if it is small, so texts stay where they are."""
    removed = checked_broadcast(materialize(keys.selectExpr("doc_id as __removed").distinct(), "removed"))
    return docs.join(removed, F.expr(f"{KEY} = __removed"), "left_anti")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """One row of each document that occurs several times with the same id and text."""
    repeated = materialize(_keyed(docs).groupBy("doc_id").count().where("count > 1").selectExpr("doc_id as __key"), "repeated")
    if repeated.isEmpty():
        return docs
    once = docs.withColumn("__key", F.expr(KEY)).join(checked_broadcast(repeated), "__key", "left_semi").dropDuplicates(["__key"])
    return _without(docs, repeated.selectExpr("__key as doc_id")).unionByName(once.select(*(f"`{c}`" for c in docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, judge_quality(_keyed(docs)).where("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, repeated rows included: the one with the smallest id."""
    linked = jaccard_components(_keyed(docs)).where("component_id <> doc_id").select("doc_id", "component_id").distinct()
    linked = materialize(linked, "linked")
    members = linked.union(linked.selectExpr("component_id", "component_id").distinct()).selectExpr("doc_id as key", "component_id")
    named = docs.selectExpr(f"{KEY} as key", "doc_id").join(checked_broadcast(members), "key")
    first = named.groupBy("component_id").agg(F.expr("min(struct(doc_id is null, doc_id, key)).key as first"))
    others = members.join(checked_broadcast(materialize(first, "first-copies")), "component_id").where("key <> first")
    return _without_repeats(_without(docs, others.selectExpr("key as doc_id")))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, contained_items(_keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by marks such as ``[EMAIL]`` and bring ``n_chars`` up to date."""
    masked = mask_private(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
