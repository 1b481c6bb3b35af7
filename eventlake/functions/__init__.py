"""Column functions: null tokens, quoting, stamps, dates, sizes and month keys."""

from eventlake.functions.columns import (
    DEFAULT_NULL_TOKENS,
    MIB,
    as_date,
    bytes_to_mib,
    clean_field,
    coerce_size,
    convert,
    null_tokens,
    parse_date8,
    parse_day_first,
    parse_timestamp14,
    unquote,
    url_stamp,
    whole_number,
    year_month,
)

__all__ = [
    "DEFAULT_NULL_TOKENS",
    "MIB",
    "as_date",
    "bytes_to_mib",
    "clean_field",
    "coerce_size",
    "convert",
    "null_tokens",
    "parse_date8",
    "parse_day_first",
    "parse_timestamp14",
    "unquote",
    "url_stamp",
    "whole_number",
    "year_month",
]
