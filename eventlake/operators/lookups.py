"""Code lists: header handling, null tokens and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.columns import DEFAULT_NULL_TOKENS, null_tokens
from eventlake.schemas import LOOKUPS

HEADERLESS = [name for name, spec in LOOKUPS.items() if not spec.has_header]


def load_code_lists(code_lists: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """``(list_name, code, label)`` rows of the eight lists.

    Line 1 of every list is a header and is dropped, except in lists published
    without one.  Null tokens turn code or label into null, and such lines are
    dropped because both columns are required.  Text is otherwise kept as is.
    """
    keep = (F.col("line_no") > 1) | F.col("list_name").isin(*HEADERLESS)
    return (
        code_lists.where(keep & F.col("list_name").isin(*LOOKUPS))
        .select(
            "list_name",
            null_tokens(F.col("code"), tokens).alias("code"),
            null_tokens(F.col("label"), tokens).alias("label"),
        )
        .where(F.col("code").isNotNull() & F.col("label").isNotNull())
    )


def lookup_frame(lookups: DataFrame, list_name: str) -> DataFrame:
    """One list with its published column names."""
    spec = LOOKUPS[list_name]
    return lookups.where(F.col("list_name") == list_name).select(
        F.col("code").alias(spec.code_column), F.col("label").alias(spec.label_column)
    )


def duplicate_codes(lookups: DataFrame) -> DataFrame:
    """Codes listed on more than one line of a list, with their distinct labels."""
    return (
        lookups.groupBy("list_name", "code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_set("label")).alias("labels"))
        .where(F.col("lines") > 1)
    )
