"""Main text of a web page by composite text density.

Every element gets a density: its characters for each tag in it, lowered the
more of them are link text.  An element whose parts are dense one by one (an
article's paragraphs) has a high sum of child densities; the element with the
highest sum is the core of the article.  The lowest density on its path up to
the body is the page's own threshold: neighbours of that path that reach it, and
have dense parts too or are plain blocks of text, belong to the article as well,
and so does its heading.  If the core lies in an ``article`` or ``main`` element,
that whole element is taken.

Where a page has an ``article`` or ``main`` element with text of its own, the core is
sought in the largest one only: comments and notices are often denser.

Elements that say they are something else (menus, sidebars, adverts, notices,
forms, comments and so on) are left out before densities are computed.  Layout
wrappers often carry such names too, so whatever lies around the page's largest
article, or holds most of the text, stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW = "script|style|noscript|template|iframe|textarea|svg|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)(?:((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)|([^>]*))>|<[!?/][^>]*>",
    re.I | re.S,
)
#: The same for pages whose quotes are broken: any ">" ends a tag.
UNQUOTED = re.compile(TOKEN.pattern.replace(r"""(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+""", "[^>]*"), re.I | re.S)
#: Tags with broken quotes after which a page's quotes are ignored; each costs a look at the rest of the page.
MOST_BROKEN = 20
UNFINISHED = re.compile("<[a-z!?/]", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
LEFT_OUT = frozenset("head nav footer aside form button select dialog menu object figure-credit".split())
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs"
    " footer header masthead comment comments disqus replies cookie cookies consent notice notices popup modal newsletter subscribe share"
    " sharing social related recommended widget pagination".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Comments and notices about data may well hold most of a page's text.
NO_ARTICLE = re.compile(r"comment|disqus|replies|cookie|consent|gdpr")
#: Class names such as "has-sidebar" speak of a neighbour or a part.
OF_OTHERS = re.compile(r"\b(?:(?:has|with|no|without)[_-]\S+|comments?[_-](?:open|closed|on|off|enabled|disabled)\b)")
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
#: Elements that a new one of the same group ends, if nothing of the stop list lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ENDED = frozenset(["p", *ENDS, *(tag for tags in ENDS.values() for tag in tags)])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
STOPS = frozenset("article aside body div dl main ol section table ul".split())


class Element:
    __slots__ = ("tag", "parent", "mark", "left_out", "chars", "tags", "link_chars", "link_tags", "density", "sum", "ends")

    def __init__(self, tag: str, parent: Element | None, mark: int):
        self.tag, self.parent, self.mark, self.left_out = tag, parent, mark, False
        #: Elements around this one that a tag such as <li> or <p> may end, with their depth.
        self.ends = {} if parent is None or tag in STOPS else parent.ends
        if tag in ENDED:
            self.ends = self.ends | {tag: (len(self.ends) and max(depth for depth, _ in self.ends.values()) + 1, self)}
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


#: Marks of elements that say they are something else: by a name that wrappers carry too, by one that few do, or for certain.
NAMED, OTHER, CERTAIN = 1, 2, 3
#: A block with this many links, which hold this share of its text, is a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8
#: The largest article is the page's if it has at least this share of the text outside links.
ARTICLE_SHARE = 0.05


def _mark(tag: str, attributes: str, parent: Element) -> int:
    if tag in LEFT_OUT:
        return NAMED if tag in ("head", "form") else CERTAIN  # a form may span the page, and a head may lack its end
    if tag == "header":
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return 0 if parent else CERTAIN
    mark = 0
    if attributes.strip() and tag not in ("html", "body", "main", "article"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "hidden":
                return CERTAIN
            if name in ("class", "id", "role"):
                value = OF_OTHERS.sub("", value)
                if name != "role" and NO_ARTICLE.search(value):
                    mark = OTHER
                elif set(re.split(r"[\s_-]+", value)) & (ROLES if name == "role" else NAMES):
                    mark = max(mark, NAMED)
    return mark


def _leave_out(elements: list[Element], pieces: list[tuple[int, Element, str]]) -> Element:
    """Leave out marked elements and menus; returns the element that the article lies in.

    Marks do not count on what lies around the page's largest article, nor, where only
    names tell, on what holds most of the text.
    """
    sizes, links, linked = dict.fromkeys(elements, 0), dict.fromkeys(elements, 0), dict.fromkeys(elements, 0)
    for _, element, text in pieces:
        sizes[element] += len(text.strip())
    whole = sum(sizes.values())
    for x in reversed(elements):
        if x.mark == OTHER:
            x.mark = NAMED if sizes[x] > 0.9 * whole else CERTAIN
        if x.tag == "a":
            links[x], linked[x], sizes[x] = links[x] + 1, linked[x] + sizes[x], 0
        elif x.parent and x.tag not in INLINE and not x.mark and links[x] >= MENU_LINKS and linked[x] >= MENU_SHARE * (linked[x] + sizes[x]):
            x.mark = NAMED
        if x.parent and x.mark != CERTAIN:
            for counts in (sizes, links, linked):
                counts[x.parent] += counts[x]
    body, certain = elements[0], {None: False}
    for x in elements:
        certain[x] = certain[x.parent] or x.mark == CERTAIN
    articles = [x for x in elements if x.tag in ("article", "main") and not certain[x] and sizes[x] and sizes[x] >= ARTICLE_SHARE * sizes[body]]
    scope = max(articles, key=sizes.get, default=body)
    around = scope
    while around := around.parent:
        around.mark = 0
    inside = {None: False}
    for x in elements:
        inside[x] = x is scope or inside[x.parent]
        if x.mark == NAMED and inside[x] and 2 * sizes[x] > sizes[scope]:
            x.mark = 0
        x.left_out = x.mark > 0 or x.parent is not None and x.parent.left_out
    return scope


def _tokens(page: str) -> Iterator[re.Match]:
    """The page's tags and comments.  Broken quotes cost at most a few looks at the whole page."""
    at, broken, pattern = 0, 0, TOKEN
    while token := pattern.search(page, at):
        yield token
        at, broken = token.end(), broken + (token[5] is not None)
        if broken == MOST_BROKEN:
            pattern = UNQUOTED


def parse(page: str) -> tuple[list[Element], list[tuple[int, Element, str]], Element]:
    """The elements in page order, the pieces of text as ``(block, element, text)``, and the element that the article lies in.

    Takes time in proportion to the page, however broken it is.
    """
    # What starts after the last ">" never ends.
    if unfinished := UNFINISHED.search(page, page.rfind(">") + 1):
        page = page[: unfinished.start()]
    root = now = Element("body", None, 0)
    elements, pieces, block, start, opened = [root], [], 0, 0, Counter()

    def close(last: Element) -> None:
        nonlocal now
        while now is not last.parent:
            opened[now.tag] -= 1
            now = now.parent

    def close_near(*tags: str) -> None:
        if found := [now.ends[tag] for tag in tags if tag in now.ends]:
            close(max(found, key=lambda end: end[0])[1])

    for token in _tokens(page):
        if token.start() > start:
            pieces.append((block, now, html.unescape(page[start : token.start()])))
        start = token.end()
        if not (tag := token[3]):
            continue
        tag = tag.lower()
        block += tag not in INLINE
        if token[2]:
            if opened[tag]:
                last = now
                while last.tag != tag:
                    last = last.parent
                close(last)
        elif tag == "br":
            pieces.append((block, now, " "))
        elif tag not in VOID and tag not in ("html", "body"):
            if tag not in INLINE:
                close_near("p")
            if tag in ENDS:
                close_near(*ENDS[tag])
            now = Element(tag, now, _mark(tag, token[4] or token[5] or "", now))
            opened[tag] += 1
            elements.append(now)
    if start < len(page):
        pieces.append((block, now, html.unescape(page[start:])))
    scope = _leave_out(elements, pieces)
    return elements, [piece for piece in pieces if not piece[1].left_out], scope


def weigh(elements: list[Element], pieces: list[tuple[int, Element, str]]) -> None:
    """Fill in counts, densities and sums of child densities, from the innermost elements outwards."""
    for _, element, text in pieces:
        element.chars += len(text.strip())
    body = elements[0]
    kept = [x for x in elements if not x.left_out]
    for x in reversed(kept):
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent:
            x.parent.chars += x.chars
            x.parent.tags += x.tags + 1
            x.parent.link_chars += x.link_chars
            x.parent.link_tags += x.link_tags
    in_links = body.link_chars / max(body.chars, 1)
    for x in reversed(kept):
        if x.chars:
            tags, links, link_tags = max(x.tags, 1), max(x.link_chars, 1), max(x.link_tags, 1)
            base = log(x.chars / max(x.chars - x.link_chars, 1) * x.link_chars + in_links * x.chars + e)
            x.density = x.chars / tags * max(log(x.chars / links * tags / link_tags + 1), 0.0) / base
        if x.parent:
            x.parent.sum += x.density


def _headings(kept: list[Element], path: list[Element]) -> list[Element]:
    """The article's heading and what is under it, if they stand before the core: beside the path to it, or else the last one."""
    core = path[0]
    inside = {core}
    for x in kept[kept.index(core) + 1 :]:
        if x.parent in inside:
            inside.add(x)
    if any(x.tag == "h1" for x in inside):
        return []
    before = [x for x in kept[: kept.index(core)] if x.tag in HEADINGS and x.chars]
    by_parent: dict[Element | None, list[Element]] = {}
    for x in before:
        by_parent.setdefault(x.parent, []).append(x)
    for parent in path[1:]:
        if beside := by_parent.get(parent):
            top = min(x.tag for x in beside)
            return beside[max(i for i, x in enumerate(beside) if x.tag == top) :]
    return before[-1:]


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; an empty string if the page has no text."""
    elements, pieces, scope = parse(page or "")
    weigh(elements, pieces)
    kept = [x for x in elements if not x.left_out]
    within = {None: False}
    for x in kept:
        within[x] = x is scope or within[x.parent]
    core = max((x for x in kept if within[x]), key=lambda x: x.sum)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    chosen = {next((x for x in path if x.tag in ("article", "main")), core)}
    if core in chosen and scope is elements[0]:
        with_blocks, beside = {x.parent for x in kept if x.tag not in INLINE}, set(path[1:])
        dense = lambda x: min(x.density, x.sum if x in with_blocks else x.density) >= threshold > 0
        chosen |= {x for x in kept if x.parent in beside and dense(x)}
    if core in chosen:
        chosen.update(_headings(kept, path))
    inside = {None: False}
    for x in elements:  # parents come first
        inside[x] = x in chosen or inside[x.parent]
    blocks: dict[int, list[str]] = {}
    for block, element, text in pieces:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of every page.  Null and empty pages give ""; a column of that name is replaced."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype="object")

    return pages.withColumn(out, texts(html_col))
