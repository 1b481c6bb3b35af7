"""Words and word shingles of texts, as SQL expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Shingles are held as 64-bit hashes of five
consecutive words; comparing hashes instead of words errs about once in 10^19
comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

WORDS_PER_SHINGLE = 5
_SPACE = r"' \t\n\u000B\u000C\r'"
_LOWER = "translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_REST = 1_000_000_000  # longer than any array


def words(text: str) -> str:
    """Array of the words of a text column; null and blank texts have none."""
    trimmed = f"btrim({text}, {_SPACE})"
    return f"if({trimmed} <> '', split({trimmed}, '[ \\\\t-\\\\r]+'), cast(array() as array<string>))"


def lowered(text: str) -> str:
    """``text`` with A to Z in lower case; other letters stay."""
    return _LOWER.format(text)


def hash_windows(df: DataFrame, word_hashes: str, out: str) -> DataFrame:
    """Add ``out``: the hash of every five-word window, in text order, repeats included.

    Neighbouring hashes are combined pairwise, which costs three array passes
    whatever the length.  With fewer than five words the whole sequence is one
    window; without words there is none.
    """
    w, p, q = f"`{word_hashes}`", "__pairs", "__fours"
    kept = [f"`{c}`" for c in df.columns if c != out]
    return (
        df.selectExpr(*kept, f"zip_with({w}, slice({w}, 2, {_REST}), (a, b) -> xxhash64(a, b)) as {p}")
        .selectExpr(*kept, f"zip_with({p}, slice({p}, 3, {_REST}), (a, b) -> xxhash64(a, b)) as {q}")
        .selectExpr(
            *kept,
            f"if(size({w}) = 0, cast(array() as array<bigint>), if(size({w}) < {WORDS_PER_SHINGLE}, array(xxhash64({w}, size({w}))),"
            f" slice(zip_with({q}, slice({w}, 5, {_REST}), (a, b) -> xxhash64(a, b)), 1, greatest(size({w}) - 4, 1)))) as `{out}`",
        )
    )


def shingle_sets(df: DataFrame, text: str = "text", out: str = "shingles") -> DataFrame:
    """Replace ``text`` by ``out``: the sorted set of its lower-cased five-word shingles."""
    kept = [f"`{c}`" for c in df.columns if c != text]
    hashed = df.selectExpr(*kept, f"transform({words(lowered(f'`{text}`'))}, w -> xxhash64(w)) as __words")
    windows = hash_windows(hashed, "__words", "__windows")
    return windows.selectExpr(*kept, f"sort_array(array_distinct(__windows)) as `{out}`")
