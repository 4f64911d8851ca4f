"""Main text of web pages by tag-path ratios.

Every text block of a page has a path of tags from the root.  The length of
text outside links and the punctuation are summed per path, turned into ratios
per block, smoothed along the page and fused into one score; what tags and
class names say about a path's role (menu, advert, article) weighs it.  Blocks
of paths above a threshold are surely content.

They tell which element holds the main text.  All of that element is kept,
quotes, code, captions and short paragraphs included, but for what has evidence
against it: boilerplate by tag or name, lists of links, and loose labels before
or after the text.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>",
    re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、！？]")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("head script style noscript template title textarea select button svg iframe object".split())
RAW = frozenset("script style textarea title".split())
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
# Words in class, id or role that hint at boilerplate, as a form does.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer masthead menu nav "
    "navbar navigation newsletter notice popup promo related replies reply respond responses share sharing sidebar social "
    "sponsor sponsored subscribe widget".split())
# Those that also count on a single paragraph or item; there, the others may just be about its content.
BLOCK_NAMES = frozenset("ad ads advert advertisement comment cookie cookies newsletter promo sponsor sponsored subscribe".split())
MAIN = frozenset("article main".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements made to hold text of their own.
TEXTUAL = HEADINGS | frozenset("p blockquote pre figcaption li dt dd td th caption summary address".split())
GROUPS = frozenset("ul ol dl div section table".split())

# Blocks on each side that smooth a ratio, and the share of the mean score of the page's text that content reaches.
REACH, THRESHOLD = 1, 0.2
# What an article's mark and a mark of boilerplate make of a score.
ARTICLE_WEIGHT, BOILERPLATE_WEIGHT = 2.0, 0.03
# Share of the sure content that the holder of the main text has, with and without an article's mark.
MARKED_SHARE, SHARE = 0.5, 0.95


@dataclass(slots=True)
class Element:
    tag: str
    path: int  # the same number for the same tags from the root
    parent: Element | None
    hidden: bool = False
    hinted: bool = False  # by a name or as a form
    size: int = 0  # characters of text inside
    linked: int = 0  # and how many of them are links
    content: float = 0.0  # weighed characters of sure content inside
    inside: bool = False  # in the holder of the main text, with nothing against it
    main: bool = False
    weight: float = 1.0


@dataclass(slots=True)
class Block:
    home: Element
    text: str
    own: int  # characters outside links


def _is_hinted(tag: str, attributes: str) -> bool:
    """Whether a form or a name says that an element is boilerplate."""
    if tag == "form" or not attributes:
        return tag == "form"
    named = re.split(r"[^a-z0-9]+", " ".join(v for m in NAMES.findall(attributes) for v in m).lower())
    return not (BLOCK_NAMES if tag in TEXTUAL else BOILERPLATE_NAMES).isdisjoint(named)


def _weigh(elements: list[Element]) -> None:
    """Set the weights of a page's elements, given in page order with the root first.

    Names and forms say nothing about an element with most of the page's text.
    """
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.linked += e.linked
    for e in elements[1:]:
        e.main, e.weight = e.parent.main, e.parent.weight
        if e.tag in BOILERPLATE or (e.tag == "header" and not e.main) or (e.hinted and 2 * e.size <= elements[0].size):
            e.weight *= BOILERPLATE_WEIGHT
        elif e.tag in MAIN and not e.main:
            e.main, e.weight = True, e.weight * ARTICLE_WEIGHT


def blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Every visible text block, and all elements, in page order; blocks end where a non-inline tag stands.

    Takes time in proportion to the page, also where tags are never closed.
    """
    root = Element("", 0, None)
    stack, elements, found, parts, at = [root], [root], [], [], 0
    open_tags, paths = defaultdict(int), {}
    linked, in_link, last = 0, False, page.rfind(">")  # behind the last > there is no tag

    def close() -> None:
        nonlocal linked, in_link
        home = stack[-1]
        text = "" if home.hidden else " ".join(entities.unescape("".join(parts)).split())
        if text:
            found.append(Block(home, text, max(0, len(text) - linked)))
            home.size += len(text)
            home.linked += min(linked, len(text))
        parts.clear()
        linked, in_link = 0, False

    def leave() -> None:
        open_tags[stack.pop().tag] -= 1

    while True:
        token = TOKEN.search(page, at, last + 1) if at <= last else None
        piece = page[at : token.start() if token else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) if in_link else 0
        if not token:
            close()
            _weigh(elements)
            return found, elements
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token["end"]
            continue
        close()
        if token["end"]:
            if open_tags[tag]:
                while stack[-1].tag != tag:
                    leave()
                leave()
            continue
        if stack[-1].tag == "p" or (stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
            leave()  # a paragraph ends where the next block starts, a list item at the next one
        if tag in VOID:
            continue
        above = stack[-1]
        path = paths.setdefault((above.path, tag), len(paths) + 1)
        stack.append(Element(tag, path, above, above.hidden or tag in HIDDEN, _is_hinted(tag, token["attributes"])))
        elements.append(stack[-1])
        open_tags[tag] += 1
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)


def _scores(shown: list[Block]) -> list[float]:
    """Per block the score of its path: its ratio and the smoothed one, fused and weighed."""
    keys = [(b.home.path, b.home.weight) for b in shown]
    length, marks, count, smooth = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(float)
    for key, b in zip(keys, shown):
        length[key] += b.own
        marks[key] += len(PUNCTUATION.findall(b.text))
        count[key] += 1
    ratio = {k: (length[k] / n) * (1 + marks[k] / n) for k, n in count.items()}
    for i, key in enumerate(keys):
        near = keys[max(0, i - REACH) : i + REACH + 1]
        smooth[key] += sum(ratio[k] for k in near) / len(near) / count[key]
    return [(ratio[k] * smooth[k]) ** 0.5 * k[1] for k in keys]


def _holder(elements: list[Element]) -> Element:
    """The lowest element with the main text, by the sure content inside."""
    for e in reversed(elements[1:]):
        e.parent.content += e.content
    total = elements[0].content
    marked = [e for e in elements if e.tag in MAIN and e.content >= MARKED_SHARE * total]
    # Elements with most of the content lie within each other, so the last one is the lowest.
    found = (marked or [e for e in elements if e.content >= SHARE * total])[-1]
    while found.parent and found.tag in TEXTUAL:
        found = found.parent
    return found


def _mark_inside(elements: list[Element], holder: Element) -> None:
    for e in elements:
        links = e.tag in GROUPS and not e.content and 2 * e.linked > e.size
        against = e.tag in BOILERPLATE or (e.tag == "header" and not e.main) or (e.hinted and 2 * e.size <= holder.size) or links
        e.inside = e is holder or (e.parent is not None and e.parent.inside and not against)


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by blank lines."""
    shown, elements = blocks(page or "")
    scores = _scores(shown)
    sizes = [b.own * b.home.weight for b in shown]  # long footers shall not set the mean
    least = THRESHOLD * sum(n * s for n, s in zip(sizes, scores)) / (sum(sizes) or 1)
    sure = [i for i, s in enumerate(scores) if s >= least and s > 0 and shown[i].home.tag not in HEADINGS]
    if not sure:
        return ""
    for i in sure:
        shown[i].home.content += sizes[i]
    _mark_inside(elements, _holder(elements))
    sure = [i for i in sure if shown[i].home.inside]
    first, last = (sure[0], sure[-1]) if sure else (0, -1)
    kept = [b.home.inside and (b.home.tag in TEXTUAL or first <= i <= last or bool(PUNCTUATION.search(b.text)))
            for i, b in enumerate(shown)]
    # A heading needs text, or another heading, below it.
    text_below = heading_next = False
    for i in range(len(shown) - 1, -1, -1):
        if shown[i].home.tag in HEADINGS:
            kept[i] = heading_next = kept[i] and (text_below or heading_next)
            text_below = False
        else:
            text_below, heading_next = text_below or kept[i], False
    return "\n\n".join(b.text for b, keep in zip(shown, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """Per page row: ``page_id``, ``url``, ``text`` and ``n_chars``.

    NULL, empty and text-free pages have an empty text; text outside any tag
    is a block of its own; copies get equal rows; other columns are ignored.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page) for page in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        batches, f"page_id {kind}, url string, text string, n_chars long")
