"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root to its element.  Article text has
paths with much text and punctuation for each piece; menus and notices have paths with little.
The ratios of all paths of a page, less their share of link text, are smoothed in page order,
multiplied and cut at a threshold, which finds the pieces that belong to the article.  Headings
before them and short pieces around them belong to it too, unless they are a menu: several links
and hardly anything else.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_map import map_column

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?。，、！？]")

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = {"p"}  # elements that the next block ends
CLOSED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"article", "main"}
BOXES = {"html", "body", "div", "section", "article", "main", "td", "header"}  # hold pieces that belong together
PARTS = {"td", "section"}  # boxes that may also be parts of the text around them
GROUPS = BOXES | {"ul", "ol", "dl", "p", "table"}  # may be menus
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that never hold article text; then words in class, id or role of those that hold none
# unless the page's text is in them, as in a wrapper named for the sidebar beside it.
NOT_CONTENT = set("head nav footer aside button select dialog menu".split())
NOT_CONTENT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget "
    "complementary search".split())
OTHER_ARTICLES = {"comment", "comments", "disqus", "related"}  # their article elements are not the page's
LEAST_ARTICLE = 0.25  # of the page's text, for an article element to tell where that text is
SPREAD = (1, 2, 1)  # weights of a piece's neighbours and itself when smoothing
MOST_LINKED = 0.5  # of a group's text, or it is a menu
LEAST_SHARE = 0.1  # of the page's highest fused ratio
LEAST_SHARE_ALONE = 0.02  # the same for a path's own ratios, which its neighbours have not raised


class Piece:
    """Text between two block boundaries, with the open elements around it."""

    __slots__ = ("text", "path", "within", "links", "linked")

    def __init__(self, text: str, path: tuple[str, ...], within: tuple[int, ...], linked: dict[int, int]):
        self.text, self.path, self.within = text, path, within
        self.links, self.linked = len(linked), min(sum(linked.values()), len(text))  # links, and characters in them


def excluded(tag: str, open_tags: list[str]) -> bool:
    """Whether an element always holds something other than article text."""
    return tag in NOT_CONTENT or tag == "header" and not CONTAINERS & set(open_tags)


def doubtful_names(tag: str, attributes: str) -> set[str]:
    """What speaks against an element: words of its class, id or role, or that it is a form."""
    found = {"form"} if tag == "form" else set()
    if tag in {"html", "body"} or "=" not in attributes:
        return found
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return found | NOT_CONTENT_NAMES & set(re.split(r"[\s_-]+", names))


def without_doubtful(found: list[Piece], tags: dict[int, str], doubtful: dict[int, set[str]]) -> list[Piece]:
    """Pieces outside doubtful elements, except those that hold the page's article or most of its text."""
    if not doubtful:
        return found
    held: dict[int, int] = defaultdict(int)
    articles: dict[int, int] = defaultdict(int)
    for p in found:
        others = any(doubtful.get(e, set()) & OTHER_ARTICLES for e in p.within)
        for e in p.within:
            held[e] += len(p.text)
            if tags[e] in CONTAINERS and not others:
                articles[e] += len(p.text)
    total = sum(len(p.text) for p in found)
    article = max(articles, key=lambda e: (articles[e], e), default=None)
    if article is not None and articles[article] >= LEAST_ARTICLE * total:
        around = set(next(p.within for p in found if article in p.within))
        around = {e for e in around if e <= article}
    else:
        around = {e for e in held if 2 * held[e] > total}
    out = doubtful.keys() - around
    return [p for p in found if out.isdisjoint(p.within)]


def pieces(page: str) -> tuple[list[Piece], dict[int, str]]:
    """Pieces of text outside excluded elements, and the tag of every element by number."""
    found: list[Piece] = []
    tags: dict[int, str] = {}
    doubtful: dict[int, set[str]] = {}
    stack: list[tuple[str, int, bool]] = []  # tag, number, excluded
    parts: list[str] = []
    links: set[int] = set()
    linked: dict[int, int] = defaultdict(int)  # characters of the piece in each link

    def end_piece() -> None:
        if parts and not (stack and stack[-1][2]):
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Piece(text, tuple(t for t, _, _ in stack if t not in INLINE),
                                   tuple(n for t, n, _ in stack if t not in INLINE or n in doubtful), linked))
        parts.clear()
        linked.clear()

    def add_text(text: str) -> None:
        parts.append(text)
        if links and text and not text.isspace():
            link = next((n for _, n, _ in reversed(stack) if n in links), None)
            if link is not None:
                linked[link] += len(" ".join(text.split()))

    at = 0
    for token in TOKEN.finditer(page):
        add_text(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
                continue
            end_piece()
        if token["close"]:
            position = max((i for i, (t, _, _) in enumerate(stack) if t == tag), default=None)
            if position is None or tag in INLINE and any(t not in INLINE for t, _, _ in stack[position:]):
                continue  # nothing to close, or misnested: the blocks inside stay open
            if stack[position][2] or stack[position][1] in doubtful:
                end_piece()
            del stack[position:]
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            ends = CLOSED_BY_SAME.get(tag, set()) | CLOSED_BY_BLOCK
            for position in range(len(stack) - 1, -1, -1):
                if stack[position][0] in ends:
                    del stack[position:]
                    break
                if stack[position][0] not in INLINE:
                    break
        out = bool(stack and stack[-1][2]) or excluded(tag, [t for t, _, _ in stack])
        names = set() if out else doubtful_names(tag, token["attributes"])
        if names:
            end_piece()
            doubtful[len(tags)] = names
        if tag == "a" and "href" in token["attributes"].lower():
            links.add(len(tags))
        tags[len(tags)] = tag
        stack.append((tag, len(tags) - 1, out))
    add_text(page[at:])
    end_piece()
    return without_doubtful(found, tags, doubtful), tags


def smooth(values: list[float]) -> list[float]:
    """Weighted mean of every value and its neighbours."""
    padded = [values[0], *values, values[-1]]
    return [sum(w * v for w, v in zip(SPREAD, padded[i:i + 3])) / sum(SPREAD) for i in range(len(values))]


def menus(found: list[Piece], tags: dict[int, str]) -> set[int]:
    """Groups with more than one link and hardly any text beside links."""
    links, linked, length = Counter(), Counter(), Counter()
    for p in found:
        for e in p.within:
            if tags[e] in GROUPS:
                links[e] += p.links
                linked[e] += p.linked
                length[e] += len(p.text)
    return {e for e, n in links.items() if n > 1 and linked[e] > MOST_LINKED * length[e]}


def main_text(page: str) -> str:
    """The article's text: its pieces in page order, joined by single spaces."""
    found, tags = pieces(page)
    if not found:
        return ""
    length: dict[tuple, int] = defaultdict(int)
    marks: dict[tuple, int] = defaultdict(int)
    linked: dict[tuple, int] = defaultdict(int)
    count = Counter(p.path for p in found)
    for p in found:
        length[p.path] += len(p.text)
        marks[p.path] += len(PUNCTUATION.findall(p.text))
        linked[p.path] += p.linked
    text_ratio = [(length[p.path] - linked[p.path]) / count[p.path] for p in found]
    mark_ratio = [(1 + marks[p.path]) / count[p.path] for p in found]
    alone = [a * b for a, b in zip(text_ratio, mark_ratio)]
    fused = [a * b for a, b in zip(smooth(text_ratio), smooth(mark_ratio))]
    chosen = [a >= LEAST_SHARE * max(fused) and b >= LEAST_SHARE_ALONE * max(alone) for a, b in zip(fused, alone)]
    articles = {e for p, c in zip(found, chosen) if c for e in p.within if tags[e] in CONTAINERS}
    # Around an article element, main is no evidence for what lies beside it.
    articles = {e for e in articles if tags[e] == "article"} or articles
    boxes = [[e for e in reversed(p.within) if tags[e] in BOXES] for p in found]
    full = {b[0] for b, c in zip(boxes, chosen) if c and b}
    with_text = {e for p, c in zip(found, chosen) if c and p.linked <= MOST_LINKED * len(p.text) for e in p.within}
    linked_groups = menus(found, tags) - with_text
    in_article = [not articles.isdisjoint(p.within) for p in found]
    text = [c and (a or linked_groups.isdisjoint(p.within)) for p, c, a in zip(found, chosen, in_article)]
    chosen = text if any(text) else chosen
    first, last = chosen.index(True), len(chosen) - 1 - chosen[::-1].index(True)
    kept: list[str] = []
    after = False  # whether the piece after this one is kept
    for i in range(len(found) - 1, -1, -1):
        p, path_of_boxes = found[i], boxes[i]
        # Its own box, or the one around the table or section that it stands in.
        around = next((e for e in path_of_boxes if tags[e] not in PARTS), None)
        belongs = in_article[i] or not full.isdisjoint({around, *path_of_boxes[:1]})
        # Boxes of links are menus anywhere; lists and paragraphs of links only before or after the article.
        menu = any(e in linked_groups and (tags[e] in BOXES or not (in_article[i] or first < i < last)) for e in p.within)
        after = chosen[i] or belongs and not menu or after and not HEADINGS.isdisjoint(p.path)
        if after:
            kept.append(p.text)
    return " ".join(reversed(kept))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code points) of every page.

    A page without article text, or with NULL html, gives an empty text.
    """
    texts = map_column(pages, [id_col, url_col], html_col, "string", "text string",
                       lambda: lambda rows: ([main_text(r or "") for r in rows],))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
