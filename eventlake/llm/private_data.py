"""Personal data in texts, from fixed forms and from contexts learned around them.

Four forms are found by pattern: e-mail addresses, IP addresses, payment cards
(with their check digit) and international phone numbers.  They seed a search
for identifiers written in other ways: words with digits or ``@``, numbers in
groups such as ``(555) 010 0199``, and addresses spelled out.  Each of these in a
text is an *instance*; the word before it, alone and together with the shape of what
follows, is a *pattern*.  Patterns that mostly stand before known identifiers
gain confidence, and lend it to the other instances they stand before; a few
rounds over the graph of patterns and instances settle both.  Instances after a
pattern of high confidence are reported too, under the kind of its seeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import checked_broadcast, materialize

KINDS = ("email", "ip", "card", "phone")
# Runs are matched whole and only from their start, so that a long run costs one pass.
_NAME = "[A-Za-z0-9._%+-]"
_BLANK = r"[ \t-\r]"
_WORD = r"""[^ \t-\r@,;:!?()\[\]{}<>"\x27]++"""
_AT, _DOT = (rf"{_BLANK}*+[(\[{{<]{_BLANK}*+{word}{_BLANK}*+[)\]}}>]{_BLANK}*+" for word in ("at", "dot"))
#: Addresses such as "jane at mail dot example", "jane[at]mail.example" and "jane @ mail.example".
_SPELLED = (
    rf"(?i:{_WORD}(?:{_AT}|@|{_BLANK}++@{_BLANK}++(?=[^ \t-\r]*[a-z]\.[a-z]|{_WORD}{_BLANK}++dot{_BLANK})"
    rf"|{_BLANK}++at{_BLANK}++(?={_WORD}(?:{_BLANK}++dot{_BLANK}|{_DOT}))){_WORD}(?:(?:{_BLANK}++dot{_BLANK}++|{_DOT}){_WORD})*+)"
)
#: One of several groups of digits; a longer run of digits is a number of its own.
_GROUP = r"(?![^ \t-\r]*[0-9]{7})[(]?[0-9][0-9()./-]*+(?![^ \t-\r.,;:!?\]}>\x22\x27])"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
FORMS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "word": rf"(?<![^ \t-\r])(?:[\[{{(<\x22\x27]*+{_SPELLED}|[\[{{<\x22\x27]*+[+]?{_GROUP}(?:[ \t]++(?:[-/][ \t]++)?+(?=[(]?[0-9]{{2}}){_GROUP})++"
    r"|[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+)",
}
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_CHECKSUM = (
    "aggregate(sequence(1, length(digits)), 0, (s, i) -> s + "
    "int(if(i % 2 = 1, substr(digits, -i, 1), substr('0246813579', int(substr(digits, -i, 1)) + 1, 1)))) % 10 = 0"
)
VALID = (
    f"case kind when 0 then true when 1 then value rlike r'^{_BYTE}(?:\\.{_BYTE}){{3}}$' "
    f"when 2 then length(digits) between 14 and 19 and if(length(digits) between 14 and 19, {_CHECKSUM}, false) "
    "when 3 then length(digits) between 10 and 15 else false end"
)
MARKS = """.,;:!?()[]{}<>"'"""
_BLANKS = r" \t\n\u000B\f\r"


def _last_word(text: str) -> str:
    """SQL for the last word of a text, without marks around it."""
    marks = MARKS.replace("'", "\\'")
    ending = f"rtrim('{_BLANKS}{marks}', {text})"
    return f"ltrim('{marks}', substring_index(translate({ending}, '{_BLANKS}', '      '), ' ', -1))"


def _occurrences(texts: DataFrame) -> DataFrame:
    """``(row, kind, start, end, value, digits, before)`` of all matches of the forms, valid or not.

    ``before`` is the word before a match, which may be an earlier match of its form.
    """
    found = []
    for number, form in enumerate(FORMS.values()):
        found.append(
            f"filter(zip_with(split(text, r'{form}', -1), regexp_extract_all(text, r'{form}', 0), (gap, value) -> "
            f"if(value is null, null, named_struct('kind', {number}, 'gap', length(gap), 'value', value, 'word', {_last_word('gap')}))), m -> m is not null)"
        )
    matches = texts.where("text rlike '(?i)[0-9@]|dot'").selectExpr("row", f"array({', '.join(found)}) as kinds")
    # Equal rows have equal matches; one of them is enough.
    matches = materialize(matches, "matches").dropDuplicates(["row"])
    rows = matches.selectExpr("row", "explode(kinds) as found").selectExpr("row", "posexplode(found) as (i, m)")
    in_order = Window.partitionBy("row", "m.kind").orderBy("i")
    placed = rows.withColumns(
        {"end": F.sum(F.expr("m.gap + length(m.value)")).over(in_order), "earlier": F.lag("m.value").over(in_order)}
    ).selectExpr(
        "row", "m.kind", "m.value as word", "int(end) as word_end", f"if(m.word <> '', m.word, coalesce({_last_word('earlier')}, '')) as before"
    )
    marks = MARKS.replace("'", "\\'")
    # A bracket around the first digits only, as in "(555) 010-0199", is part of the number.
    trimmed = placed.selectExpr("*", f"rtrim('{marks}', word) as cut").selectExpr(
        "row", "kind", "before",
        f"if(kind < 4, word, if(cut rlike r'^[(][0-9]+[)].*[0-9]', cut, ltrim('{marks}', cut))) as value",
        "if(kind < 4, word_end, word_end - length(word) + length(cut)) as end",
    )
    return trimmed.selectExpr("row", "kind", "end - length(value) as start", "end", "value", f"{_DIGITS} as digits", "lower(before) as before")


def score_patterns(edges: DataFrame, rounds: int = 3) -> DataFrame:
    """``(pattern, confidence, seeds, kind)`` from ``(pattern, before, instance, kind)``; ``kind`` is null for unknown instances.

    A pattern's confidence is the mean score of its instances, with one unknown
    instance added.  An unknown instance scores the mean, over all words it was
    seen after, of the best confidence there: a plain number that follows many
    words lends little.  Seeds keep score 1.
    """
    base = edges.groupBy("pattern").agg(
        F.count("*").alias("n"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("kind")
    )
    unknown = edges.where("kind is null").select("pattern", "before", "instance")
    score = None
    for _ in range(rounds):
        lent = base.select("pattern", F.lit(0.0).alias("lent")) if score is None else (
            unknown.join(score, "instance").groupBy("pattern").agg(F.sum("score").alias("lent"))
        )
        patterns = base.join(lent, "pattern", "left").selectExpr(
            "pattern", "(seeds + coalesce(lent, 0)) / (n + 1) as confidence", "seeds", "kind"
        )
        patterns = materialize(patterns, "patterns")
        best = unknown.join(patterns, "pattern").groupBy("instance", "before").agg(F.expr("max(if(seeds > 0, confidence, 0))").alias("best"))
        score = best.groupBy("instance").agg(F.avg("best").alias("score"))
    return patterns


def private_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", confidence: float = 0.8, least_seeds: int = 5
) -> DataFrame:
    """One row per document: ``base`` and ``learned``, arrays of ``(start, kind, end)`` sorted by start, then kind.

    Positions count code points from 0, ends are exclusive, ``kind`` is an index
    into ``KINDS``.  Matches of one form do not overlap; learned spans overlap
    none.  Null and empty texts have no spans.  Repeated rows and null ids are
    treated like any other row.
    """
    # Rows are named by what they hold: numbers given to them would change if the input were split otherwise when it is read again.
    name = "struct(xxhash64(id, text) as h1, xxhash64('second', id, text) as h2)"
    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").withColumn("row", F.expr(name))
    all_found = _occurrences(texts).selectExpr("*", f"{VALID} as valid").where("valid or kind = 4 and value rlike '[^@]'")
    found = materialize(all_found, "spans")

    # Two growing frames: one that shrinks towards the end of a text would be gone through anew for every match.
    so_far = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, -1)
    clear = found.withColumns(
        {
            "busy": F.max(F.expr("if(valid, end, null)")).over(so_far.orderBy("start", "kind")),
            "next": F.min(F.expr("if(valid, start, null)")).over(so_far.orderBy(F.desc("start"), F.desc("kind"))),
        }
    ).where("valid or coalesce(busy, 0) <= start and coalesce(next, end) >= end")
    shape = "regexp_replace(regexp_replace(value, '[0-9]', '9'), '[A-Za-z]+', 'a')"
    contexts = clear.where("before <> ''").selectExpr(
        "row", "start", "end", "value as instance", "if(valid, kind, null) as kind", f"before", f"explode(array(before, concat(before, ' ', {shape}))) as pattern"
    )
    contexts = materialize(contexts, "contexts")
    patterns = score_patterns(contexts.select("pattern", "before", "instance", "kind").distinct())
    sure = checked_broadcast(patterns.where(f"confidence >= {confidence} and seeds >= {least_seeds}").selectExpr("pattern", "confidence", "kind as as_kind"))
    learned = contexts.where("kind is null").join(sure, "pattern").groupBy("row", "start", "end").agg(F.max(F.struct("confidence", "as_kind")).alias("best"))

    spans = found.where("valid").selectExpr("row", "start", "kind", "end", "true as base").union(
        learned.selectExpr("row", "start", "best.as_kind as kind", "end", "false as base")
    )
    listed = "array_sort(collect_list(if({0}, struct(start, kind, end), null)))"
    by_row = spans.groupBy("row").agg(F.expr(listed.format("base")).alias("base"), F.expr(listed.format("not base")).alias("learned"))
    none = "cast(array() as array<struct<start: int, kind: int, end: int>>)"
    return texts.select("row", "id").join(by_row, "row", "left").selectExpr(
        f"id as `{id_col}`", f"coalesce(base, {none}) as base", f"coalesce(learned, {none}) as learned"
    )


def as_text(spans: str) -> str:
    """SQL for an array of spans as ``kind:start:end`` joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform({spans}, s -> concat(array({names})[s.kind], ':', s.start, ':', s.end)), ',')"


def mask_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans leave one mark for each.  Other columns and texts without
    spans stay as they are.  Rows are matched by id and text, so repeated ids are
    safe.
    """
    keyed = docs.selectExpr(f"struct(`{id_col}` as id, xxhash64(`{text_col}`) as h) as k", f"`{text_col}` as text")
    spans = private_spans(keyed, "k", "text").selectExpr("k", "array_sort(concat(base, learned)) as s").where("size(s) > 0")
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    # Where the text before each span starts: the furthest end of the spans before it.
    opened = spans.distinct().selectExpr("k.id as __id", "k.h as __h", "s as __s").selectExpr(
        "*", "aggregate(__s, array(0), (a, x) -> concat(a, array(greatest(element_at(a, -1), x.end)))) as __e"
    )
    pieces = (
        f"concat(array_join(zip_with(__s, slice(__e, 1, size(__s)), (s, e) -> concat(substring(`{text_col}`, e + 1, greatest(s.start - e, 0)),"
        f" array({names})[s.kind])), ''), substring(`{text_col}`, element_at(__e, -1) + 1))"
    )
    joined = docs.join(checked_broadcast(opened), F.expr(f"`{id_col}` <=> __id and xxhash64(`{text_col}`) = __h"), "left")
    return joined.withColumn(text_col, F.expr(f"if(__s is null, `{text_col}`, {pieces})")).select(*(f"`{c}`" for c in docs.columns))
