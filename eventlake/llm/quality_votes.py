"""Quality rules combined by weak supervision instead of "all must pass".

Each rule looks at one measure of a text and votes good (1), bad (-1) or
abstains (0).  No labels are needed: expectation-maximisation estimates from the
votes alone how often each rule calls a good and a bad text bad, and how common
bad texts are.  A text's posterior probability of being good then weighs its
votes by what they proved to be worth.

The votes of all documents are counted by pattern first.  Seven rules have at
most 3^7 patterns, whatever the number of documents, and the estimation runs on
these counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shingles import hash_windows, words
from eventlake.session import materialize

_SPACE = r"' \t\n\u000B\u000C\r'"
SYMBOLS = "#*$%&|<>"
MARKS = r"""!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~"""


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else not at all."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("repeats", "n_repeat_words > 0.2 * n_words", "n_repeat_words <= 0.1 * n_words"),
    Rule("lines", "n_dup_lines > 0.5 * n_lines and n_lines > 5", "n_dup_lines <= 0.1 * n_lines"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals <= 0.2 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 12 * n_words"),
    Rule("variety", "n_distinct_words < 0.1 * least(n_words, 500)", "n_distinct_words >= 0.25 * least(n_words, 500)"),
    Rule("marks", "n_marks > 0.4 * n_words", "n_marks <= 0.3 * n_words"),
)
#: What is believed before any text is seen, with the weight of as many texts again: a rule seldom calls a good text
#: bad, and notices a quarter of the bad ones. It keeps kinds of junk that only one rule sees from passing as good.
PRIOR_GOOD, PRIOR_BAD, PRIOR_WEIGHT = 0.002, 0.25, 1.0


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, character, symbol, line and repetition counts of every text; null counts as empty."""
    texts = docs.selectExpr(f"`{id_col}` as id", f"coalesce(`{text_col}`, '') as text")
    split = texts.selectExpr("id", "text", f"{words('text')} as w", "filter(split(text, '\\n'), l -> l rlike '[^ \\\\t-\\\\r]') as lines")
    counted = split.selectExpr(
        "id",
        "bigint(size(w)) as n_words",
        f"bigint(length(translate(text, {_SPACE}, ''))) as word_chars",
        f"bigint(if(text rlike '[{SYMBOLS}]', length(text) - length(translate(text, '{SYMBOLS}', '')), 0)) as n_symbols",
        "bigint(length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) as n_capitals",
        f"bigint(length(text) - length(translate(text, '{MARKS}', ''))) as n_marks",
        "bigint(size(lines)) as n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) as n_dup_lines",
        "transform(w, x -> xxhash64(x)) as h",
    )
    measures = [c for c in counted.columns if c != "h"]
    # Windows that occur again, as sorted positions; most texts have none.
    windows = hash_windows(counted, "h", "g").selectExpr(
        *measures, "bigint(size(array_distinct(h))) as n_distinct_words",
        "if(n_words < 5 or size(array_distinct(g)) = size(g), null, array_sort(transform(g, (x, i) -> struct(x, i)))) as s",
    )
    measures.append("n_distinct_words")
    again = windows.selectExpr(
        *measures,
        "array_sort(array_distinct(flatten(filter(zip_with(s, slice(s, 2, 1000000000),"
        " (a, b) -> if(a.x = b.x, array(a.i, b.i), null)), p -> p is not null)))) as p",
    )
    covered = "aggregate(zip_with(p, slice(p, 2, 1000000000), (a, b) -> least(5, coalesce(b - a, 5))), 0L, (n, k) -> n + k)"
    return again.selectExpr(*measures, f"coalesce({covered}, 0L) as n_repeat_words")


def votes(measures: DataFrame) -> DataFrame:
    """Add one column ``vote_<rule>`` for each rule."""
    return measures.selectExpr(
        "*", *(f"case when {r.bad} then -1 when {r.good} then 1 else 0 end as vote_{r.name}" for r in RULES)
    )


def _log_odds(share: str, rates: str, cast: str) -> str:
    """SQL for the log odds of "good" given the votes ``cast``.  ``rates``: P(bad vote) of each rule for good and bad texts."""
    weigh = "case v when -1 then ln(r.good / r.bad) when 1 then ln((1 - r.good) / (1 - r.bad)) else 0D end"
    return f"ln((1 - {share}) / {share}) + aggregate(zip_with({cast}, {rates}, (v, r) -> {weigh}), 0D, (s, x) -> s + x)"


def estimate_rules(voted: DataFrame, steps: int = 60) -> tuple[float, list[tuple[float, float]]]:
    """The share of bad texts, and for each rule how often it calls good and bad texts bad.

    Starts from "good unless a rule objects".  Each step first estimates these
    rates from the current posteriors of the vote patterns, then the posteriors
    from the rates.  All steps run in one expression over the pattern counts.
    """
    cast = f"array({', '.join(f'vote_{r.name}' for r in RULES)})"
    patterns = voted.groupBy(F.expr(cast).alias("v")).agg(F.count("*").cast("double").alias("n"))
    gathered = patterns.agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("all"), F.sum("n").alias("total"))

    weight = f"({PRIOR_WEIGHT}D * total + 1)"

    def called_bad(q: str, prior: float) -> str:
        objections = f"aggregate(x, 0D, (s, p) -> s + if(p.v[j] = -1, p.n * {q}, 0D))"
        voters = f"aggregate(x, 0D, (s, p) -> s + if(p.v[j] <> 0, p.n * {q}, 0D))"
        return f"({objections} + {prior}D * {weight}) / ({voters} + {weight})"

    # A rule that calls good texts bad more often than bad ones tells nothing.
    rate = f"named_struct('good', {called_bad('p.q', PRIOR_GOOD)}, 'bad', {called_bad('(1 - p.q)', PRIOR_BAD)})"
    useful = "r -> named_struct('good', r.good, 'bad', greatest(r.good, r.bad))"
    model = (
        "transform(array(zip_with(all, {q}, (p, q) -> named_struct('v', p.v, 'n', p.n, 'q', q))), x -> named_struct("
        "'share', greatest(0.0001D, least(0.9999D, aggregate(x, 0D, (s, p) -> s + p.n * (1 - p.q)) / total)),"
        f"'rates', transform(transform(sequence(0, {len(RULES) - 1}), j -> {rate}), {useful})))"
    )
    posterior = f"1 / (1 + exp(-({_log_odds('m.share', 'm.rates', 'p.v')})))"
    fitted = gathered.selectExpr(
        "*", f"aggregate(sequence(1, {steps}), transform(all, p -> double(array_min(p.v) >= 0)),"
        f" (q, i) -> flatten(transform({model.format(q='q')}, m -> transform(all, p -> {posterior})))) as q"
    ).selectExpr(f"{model.format(q='q')}[0] as m", "total").where("total > 0")
    found = fitted.first()
    if found is None:
        return 0.5, [(PRIOR_GOOD, PRIOR_BAD)] * len(RULES)
    return found["m"]["share"], [(r["good"], r["bad"]) for r in found["m"]["rates"]]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: its measures, votes, ``base_failed``, ``p_good`` and ``kept``.

    ``base_failed`` marks texts with fewer than ten words or with over a fifth
    of the words in repeated five-word windows; they are never kept.  Others are
    kept if ``p_good`` reaches ``threshold``.  Null and blank texts have no words
    and fail.  Repeated rows and null ids are judged like any other row.
    """
    voted = materialize(votes(text_measures(docs, id_col, text_col)), "votes")
    share, rates = estimate_rules(voted)
    of_rules = ", ".join(f"named_struct('good', {g!r}D, 'bad', {b!r}D)" for g, b in rates)
    cast = ", ".join(f"vote_{r.name}" for r in RULES)
    judged = voted.selectExpr(
        f"id as `{id_col}`", "* except (id)",
        "n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed",
        f"1 / (1 + exp(-({_log_odds(f'{share!r}D', f'array({of_rules})', f'array({cast})')}))) as p_good",
    )
    return judged.withColumn("kept", F.expr(f"not base_failed and p_good >= {threshold}"))
