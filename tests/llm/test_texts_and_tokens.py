"""Extraction, tokens, archives, personal data and quality on small made-up rows."""

import os

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from eventlake.llm.byte_network import train
from eventlake.llm.byte_pairs import BytePairs
from eventlake.llm.private_data import KINDS, mask_private, private_spans
from eventlake.llm.quality_votes import judge_quality
from eventlake.llm.text_density import main_text
from eventlake.llm.token_counts import PieceCounter
from eventlake.llm.url_aliases import judge_urls
from eventlake.llm.warc import archive_pages, payload_digest

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", " ", "  a  b\n\tc　 é ﬁ ① ", "<|endoftext|>x <|endoftext|>", "it's 123 ½", "a" * 3000, "日本語", "\x00\r\n", "x" + " " * 40 + "y", "<s> </s>"]


def test_tokens_equal_the_libraries():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), BytePairs(open(path, encoding="utf-8").read())
    for text in TEXTS:
        ids = own.encode(text)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=model), PieceCounter(model)
    assert [own.count(t) for t in TEXTS] == [len(library.encode(t)) for t in TEXTS]


def test_chunk_maps_compose(monkeypatch):
    own = PieceCounter(os.path.join(FOLDER, "piece_bpe_32k.model"))
    whole = [own.count(t) for t in TEXTS]
    for size in (1, 2, 3, 7):
        monkeypatch.setattr("eventlake.llm.token_counts.CHUNK", size)
        assert [own.count(t) for t in TEXTS] == whole


def test_article_without_its_surroundings():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='ad'>Buy now</div><article><h1>Head &amp; shoulders</h1><p>First <b>bold</b>\n text that is long enough.<p>Second one.</p></article>"
        "<div id=comments><p>Nice article, thank you very much for it!</p></div><footer>&copy; us</footer></body></html>"
    )
    assert main_text(page) == "Head & shoulders\nFirst bold text that is long enough.\nSecond one."
    assert [main_text(p) for p in (None, "", "<p></p>", "just text")] == ["", "", "", "just text"]


def test_layout_wrappers_keep_the_article():
    text = "A paragraph of the article that is long enough to count."
    article = f"<article><p>{text}</p><p>{text}</p></article>"
    rest = "<div class=sidebar><p>Other news</p></div><div id=comments><p>" + "Nice! " * 99 + "</p></div>"
    for start, end in [
        ('<div class="content has-sidebar">', "</div>"),
        ('<div class="page with-header"><div class="layout sidebar">', "</div></div>"),
        ('<div aria-hidden="false" data-id="menu">', "</div>"),
        ("<form id=page>", "</form>"),
    ]:
        for body in (article, f"<p>{text}</p><p>{text}</p>"):
            assert main_text(f"{start}{body}{end}{rest}") == f"{text}\n{text}", (start, body)
    assert main_text(f"<div hidden><p>{text}</p></div><p>Shown</p>") == "Shown"
    assert main_text(f"<main><div class='main sidebar-left'><p>{text}</p></div>{rest}</main>") == text


def test_article_without_an_article_element():
    lead, part = "Lead words. " * 75, "Some words. " * 33
    blocks = "".join(f"<p>{part}</p>" for _ in range(8))
    links = "<div>" + "".join(f"<a href=/{i}>Link {i}</a>" for i in range(9)) + "</div>"
    want = ["Title", lead.strip()] + [part.strip()] * 8
    for first in (lead, lead.replace("Lead", "<b>Lead</b>", 1)):
        page = f"<body>{links}<h1>Title</h1><p>{first}</p><div>{blocks}</div><p>Legal</p></body>"
        assert main_text(page).split("\n") == want
    assert main_text(f"<div><h1>Title</h1></div><div>{blocks}</div>{links}").split("\n") == ["Title"] + want[2:]


def test_verdicts_follow_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.example/x", link.format("http://bad.example/y")),
        (2, "http://c.example/x", link.format("http://bad.example/z")),
        (3, "http://good.example/1", link.format("http://c.example/x")),
        (4, "http://sub.BAD.example/q?x#y", ""),
        (5, None, None),
        (6, "no scheme", ""),
    ]
    rules = [("bad.example", "/", "block"), ("good.example", "/", "allow")]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in got.collect()} == {
        1: ("a.example", None, "block"),
        2: ("c.example", None, "allow"),
        3: ("good.example", "good.example/", "allow"),
        4: ("sub.bad.example", "bad.example/", "block"),
        5: ("", None, "allow"),
        6: ("", None, "allow"),
    }


def test_archives_round_trip(spark):
    rows = [(i, f"http://x.example/{i}", f"<p>page number {i % 7} " + "é" * (i % 7)) for i in range(40)] + [(50, None, None), (51, "u", "")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data, last = (html or "").encode(), max(j for j, _, h in rows if (h or "") == (html or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), payload_digest(data))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert i != last or bytes(got[i].payload) == data


def test_archives_with_repeated_and_missing_ids(spark):
    big = 2**60 + 1
    rows = [(5, "u", "one"), (5, "u", "two"), (big, "v", "two"), (None, "w", "two"), (None, "x", "three"), (None, "y", "three")]
    got = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(((r.page_id, r.url, r.refers_to, r.payload and bytes(r.payload)) for r in got), key=str) == sorted(
        [(5, "u", None, b"one"), (5, "u", big, None), (big, "v", None, b"two"), (None, "w", big, None), (None, "x", None, b"three"), (None, "y", None, b"three")],
        key=str,
    )


def test_learned_contexts_find_other_identifiers(spark):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"word reach me at user{i}@mail.example or later") for i in range(20)] + [(30, "word reach me at 5550100123 or later"), (31, "in 5550100 cases"), (32, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in private_spans(docs).collect()}
    assert all([KINDS[s.kind] for s in got[i].base] == ["email"] for i in range(20))
    assert [(s.start, s.end) for s in got[30].learned] == [(17, 27)] and not got[31].learned and not got[32].base
    masked = {r.doc_id: r.text for r in mask_private(docs).collect()}
    assert masked[3] == "word reach me at [EMAIL] or later" and masked[31] == "in 5550100 cases" and masked[32] is None


def test_identifiers_of_any_form_after_known_contexts(spark):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"word reach me at user{i}@mail.example or later") for i in range(20)]
    forms = ["(555) 010-0199", "555 010 0199", "jane@intranet", "jane at mail dot example", "jane[at]mail[dot]example", "010-0199", "Ab-12"]
    rows += [(100 + i, f"1 word, reach me at {form}, or later") for i, form in enumerate(forms)]
    rows += [(200, "reach 10.0.0.1 at 555 010 0199"), (201, "chapter 5 and 12 in 2019, look at that dot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.learned] for r in private_spans(docs).join(docs, "doc_id").collect()}
    assert [got[100 + i] for i in range(len(forms))] == [[form] for form in forms]
    assert got[200] == ["555 010 0199"] and not got[201]


def test_word_before_may_be_a_match_itself(spark):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"on line2 user{i}@mail.example") for i in range(20)] + [(30, "on line2 5550100123"), (31, "on line3 5550100123")]
    got = {r.doc_id: r.learned for r in private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in got[30]] == [(9, 19)] and not got[31]


def test_rules_reject_junk_only(spark):
    prose = "The quick fox number {0} met another animal near river {0}, and both of them went home before it rained."
    rows = [(i, prose.format(i)) for i in range(60)] + [(100, "### ||| $$$ a%% b&& " * 9), (101, "same words here again now " * 8), (102, None)]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] for i in range(60)) and not (got[100] or got[101] or got[102])


def test_network_scores_unseen_texts():
    draw = np.random.default_rng(0)
    words = "river stone cloud paper light house green early".split()
    make = lambda good: " ".join(draw.choice(words, 30)) if good else " ".join([str(draw.choice(words))] * 30)
    labels = [i % 2 for i in range(120)]
    net = train([make(y) for y in labels], labels)
    assert np.mean([(net.probability(make(i % 2)) >= 0.5) == i % 2 for i in range(60)]) > 0.9
    assert 0 <= net.probability(None) == net.probability("") <= 1
