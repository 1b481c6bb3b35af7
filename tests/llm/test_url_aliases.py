"""Aliases of pages however their links are written, and verdicts against a plain search."""

from __future__ import annotations

import random

from eventlake.llm.url_aliases import judge_urls

PAGES, RULES = "page_id long, url string, html string, host string", "host string, path string, verdict string"


def test_links_meet_their_pages_however_they_are_written(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.example/x?p=1&q=2", "", None), (2, "http://b.example/1", canonical.format("http://a.example/x?p=1&amp;q=2"), None),
        (3, "http://b.example/2", canonical.format("HTTP://A.Example/x?p=1&#38;q=2"), None), (4, "http://a.example/d/e/f", canonical.format("../../x?p=1&amp;q=2#top"), None),
        (5, "http://a.example/g", "<meta http-equiv='refresh' content='0; url=/x?p=1&amp;q=2'>", None), (6, "http://c.example", canonical.format("http://[broken/"), None),
        (7, "http://b.example/X?P=1", canonical.format("http://a.example/X?p=1&amp;q=2"), None),
    ]
    rules = spark.createDataFrame([("a.example", "/x", "block")], RULES)
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, PAGES), rules).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow"}


def test_verdicts_equal_plain_search(spark):
    chance = random.Random(12)
    hosts = ["a.net", "www.a.net", "b.org", "x.b.org", "c.com"]
    urls = [f"http://{chance.choice(hosts)}/{chance.choice('de')}/{i}" for i in range(120)]
    rules = [("net", "/", "block"), ("a.net", "/d/", "allow"), ("b.org", "/e/", "block")]
    links = [(chance.choice(urls), chance.choice(urls)) for _ in range(70)]

    def ruled(url):
        host, path = url[7:].split("/", 1)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and ("/" + path).startswith(p)]
        return max(fits)[1:] if fits else (None, None)

    group = {u: {u} for u in urls}
    for a, b in links:
        joined = group[a] | group[b]
        for u in joined:
            group[u] = joined
    want = []
    for i, url in enumerate(urls):
        inherited = {ruled(u)[1] for u in group[url]} - {None}
        want.append((i, ruled(url)[0], ruled(url)[1] or min(inherited, default="allow")))
    pages = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], PAGES)
    got = judge_urls(pages, spark.createDataFrame(rules, RULES), spark.createDataFrame(links, "a string, b string"))
    assert sorted((r.page_id, r.rule, r.verdict) for r in got.collect()) == want
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, RULES)).collect() == []
