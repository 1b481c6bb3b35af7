"""Jobs over a folder of documents, pages, labels and benchmark items.

Each takes a Spark session and the folder, applies one operator with its
production settings to the whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm.byte_network import fit_quality, score_quality
from eventlake.llm.byte_pairs import round_trip
from eventlake.llm.collocations import collocations
from eventlake.llm.containment_search import contained_items
from eventlake.llm.jaccard_join import jaccard_components
from eventlake.llm.lattice_hashing import similar_vectors
from eventlake.llm.private_data import KINDS, as_text, private_spans
from eventlake.llm.quality_votes import judge_quality
from eventlake.llm.text_density import extract_text
from eventlake.llm.token_counts import count_tokens
from eventlake.llm.url_aliases import judge_urls
from eventlake.llm.warc import archive_pages

#: Blocked and allowed parts of the web: host, start of the path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
CONTEXT_TOKENS = 4096
#: Rows whose id hashes to this remainder are kept from training, to measure the scores on.
HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id`` and how much of the item is there."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return jaccard_components(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures behind it."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(_table(spark, folder, "documents")).select("doc_id", *measures, "base_failed", "kept", "p_good")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = private_spans(_table(spark, folder, "documents"))
    counts = [f"bigint(size(filter(base, s -> s.kind = {i}))) as n_{kind}" for i, kind in enumerate(KINDS)]
    return found.selectExpr(
        "doc_id", *counts, f"sha2({as_text('base')}, 256) as base_sha256", f"{as_text('array_sort(concat(base, learned))')} as spans"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_text(_table(spark, folder, "pages")).selectExpr("page_id", "url", "text", "bigint(length(text)) as n_chars")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address or its aliases."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context."""
    counted = count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) as n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} as over_limit"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document's tokens and of the text they decode to."""
    return round_trip(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from part of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = fit_quality(docs, _table(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    return score_quality(docs, network).selectExpr("doc_id", f"{HELD_OUT} as held_out", "score", "int(score >= 0.5) as predicted")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold, as read back from them."""
    return archive_pages(_table(spark, folder, "pages"), payloads=False).drop("url", "payload")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each vector belongs to, within its label."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(_table(spark, folder, "documents"))
