"""The article of a page among comments, notices and menus; densities against a plain computation; broken pages."""

from __future__ import annotations

import random
import time
from math import e, log

import pytest

from eventlake.llm.text_density import extract_text, main_text, parse, weigh

PART = "Some words of the article, which go on for a while."
LONG = "A reader has a lot to say about this and says it at length, again and again. " * 3
ARTICLE = f"<p>{PART}</p>" * 3
TEXT = "\n".join([PART] * 3)


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE}</article><ol class='commentlist'>" + f"<li><p>{LONG}</p></li>" * 9 + "</ol>",
        f"<article>{ARTICLE}</article><section><div>" + f"<div><p>{LONG}</p></div>" * 9 + "</div></section>",
        f"<div>{ARTICLE}</div><div class='gdpr-consent'>" + f"<p>{LONG}</p>" * 5 + "</div>",
        f"<article>{ARTICLE}<div>" + "".join(f"<a href='/{i}'>More about subject {i}</a> " for i in range(6)) + "</div></article>",
        "<table><tr><td>" + "".join(f"<a href='/{i}'>Subject {i}</a><br>" for i in range(6)) + f"</td><td>{ARTICLE}</td></tr></table>",
        f"<body class='cookie-notice-shown'><div id='consent-page'><article>{ARTICLE}</article></div></body>",
    ],
)
def test_article_only(page):
    assert main_text(page) == TEXT


def test_links_within_the_text_stay():
    assert main_text(f"<article><p>{PART} See <a href=a>this</a>, <a href=b>that</a> and <a href=c>more</a>.</p>{ARTICLE}</article>").startswith(f"{PART} See this, that and more.\n")


def test_densities_equal_plain_computation():
    chance = random.Random(3)

    def make(depth):
        tag = chance.choice(["div", "p", "a", "b", "section", "td"]) if depth else "body"
        inner = [make(depth + 1) if depth < 5 and chance.random() < 0.6 else "x" * chance.randrange(60) for _ in range(chance.randrange(1, 5))]
        return tag, inner

    def write(node):
        return node if isinstance(node, str) else f"<{node[0]}>{''.join(map(write, node[1]))}</{node[0]}>"

    def counts(x, elements, pieces):
        below = [y for y in elements if y is not x and x in parents(y)]
        own = lambda nodes: sum(len(t.strip()) for _, el, t in pieces if el in nodes)
        links = {y for y in [x, *below] if any(z.tag == "a" for z in [y, *parents(y)] if z in [x, *below])}
        return own({x, *below}), len(below), own(links), len([y for y in below if y in links]) + (x.tag == "a")

    def parents(x):
        while x := x.parent:
            yield x

    for _ in range(40):
        elements, pieces, _ = parse(write(make(0)))
        weigh(elements, pieces)
        kept = [x for x in elements if not x.left_out]
        chars, _, link_chars, _ = counts(kept[0], kept, pieces)
        share = link_chars / max(chars, 1)
        for x in kept:
            c, t, lc, lt = counts(x, kept, pieces)
            want = 0.0
            if c:
                base = log(c / max(c - lc, 1) * lc + share * c + e)
                want = c / max(t, 1) * max(log(c / max(lc, 1) * max(t, 1) / max(lt, 1) + 1), 0.0) / base
            assert abs(x.density - want) < 1e-9
            assert abs(x.sum - sum(y.density for y in kept if y.parent is x)) < 1e-9


def test_broken_pages_take_time_in_proportion():
    start = time.time()
    for part in ('<p "', "<p ", "<!--", "<script>", "<a '\">", '<a ">" ', "</p>", "<li>", "<div>"):
        main_text(part * (300_000 // len(part)) + "text")
    assert time.time() - start < 20


def test_odd_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (None, "plain &amp; simple", None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted([(1, None, ""), (2, "", ""), (None, "plain &amp; simple", "plain & simple")], key=str)
    assert extract_text(pages.limit(0)).collect() == []
