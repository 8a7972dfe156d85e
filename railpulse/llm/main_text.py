"""Main text of web pages by tag-path ratios.

Every piece of text on a page has a tag path from the root to its leaf. Over a
page, the paths of the article hold long text with much punctuation in few
pieces, and those of menus and notices hold short text without. For each path
the characters and punctuation marks per piece are added up, smoothed over the
neighbouring paths in page order, and fused into one score, together with what
the page says about the path: text in an article element counts for more, text
in an element that is named like an advert or a comment section for less. Paths
are then compared with a threshold taken from the page itself. Those above it
are the article. What stands among them (titles, short lists) belongs to it too,
unless it is marked as another part of the page.

Names are only evidence: an article in an element called "widget" has so much
more text than the rest of its page that it is found all the same. Menus,
footers and controls that have HTML elements of their own are never read.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
_RAW = ("script", "style", "noscript", "template", "textarea", "title", "svg", "math", "iframe", "object", "canvas")
#: Elements that hold no article text.
_ASIDE = frozenset("nav footer aside button select option dialog menu label head".split())
#: Elements that seldom hold any.
_DOUBTFUL = frozenset("header form fieldset".split())
#: Words of class, id and role names that mark parts of a page that are no article text.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent"
    " commentlist cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " overlay pagination popup promo promoted promotion recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in one name, as in "comment-list". Others, as in "has-sidebar", give it another meaning.
_PART_NAMES = frozenset(
    "area article bar block blog bottom box buttons container entry form icons inline inner item items left link links list"
    " main message page panel post primary reader right secondary section site text thread top user wrap wrapper".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that only style the text around them.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time"
    " tt u var wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold a part of an article, never a whole one.
_PARTS = frozenset("p ul ol li dl dt dd blockquote pre figure table tbody tr".split()) | _HEADINGS | _INLINE
#: Elements that can stand inside a paragraph; any other one ends it.
_IN_PARAGRAPH = _INLINE | frozenset("audio button label map meter output picture progress ruby rt rp select option video".split())
#: Elements that an opening tag ends, as browsers do, if only styles, paragraphs and divisions are open inside them.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
_LOOSE = _INLINE | {"p", "div", "address"}
#: Table parts: an opening tag ends all that is open inside the nearest of these.
_TABLE = ("table", "tbody", "thead", "tfoot")
_ROWS = {"tr": _TABLE, "td": ("tr", *_TABLE), "th": ("tr", *_TABLE), "tbody": ("table",), "thead": ("table",), "tfoot": ("table",)}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(_RAW) + r")\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: What a path's score is multiplied by if it lies in a marked element, and by its zone (none, main, article).
_MARKED_WEIGHT = 0.04
_ZONE_WEIGHTS = (1.0, 3.0, 10.0)
#: Share of the highest score that a path of the article has at least.
_THRESHOLD = 0.3


class _Block(NamedTuple):
    element: int
    run: int  # the same for blocks that only an inline element separates
    text: str
    linked: int


class _Elements:
    """The elements of a page, numbered as they open; 0 is the page itself."""

    def __init__(self) -> None:
        self.parents = [0]
        self.paths: list[tuple[str, ...]] = [()]
        #: The nearest element around or at each one that its name marks as no article text, or 0.
        self.marks = [0]
        #: 2 inside an article element, 1 inside a main one.
        self.zones = [0]

    def add(self, parent: int, name: str, marked: bool) -> int:
        number = len(self.parents)
        self.parents.append(parent)
        self.paths.append((*self.paths[parent], name))
        self.marks.append(number if marked else self.marks[parent])
        self.zones.append(max(self.zones[parent], {"article": 2, "main": 1}.get(name, 0)))
        return number


@lru_cache(1 << 12)
def _names_aside(name: str) -> bool:
    words = _WORD.findall(name)
    return not _ASIDE_NAMES.isdisjoint(words) and all(w in _ASIDE_NAMES or w in _PART_NAMES for w in words)


def _is_marked(name: str, attributes: str, zone: int) -> bool:
    """Whether an element's tag or names say that it holds no article text."""
    if name in ("html", "body", "main") or name == "article" and zone < 2:
        return False
    if name in _DOUBTFUL and not (name == "header" and zone):
        return True
    return bool(attributes) and any(
        _names_aside(one) for found in _NAMES.findall(attributes) for one in "".join(found).lower().split()
    )


def _still_open(path: list[str], name: str) -> int:
    """How many of the open elements an opening tag leaves open."""
    if name in _ROWS:
        return next((i for i in range(len(path), 0, -1) if path[i - 1] in _ROWS[name]), len(path))
    kept = len(path)
    if name not in _IN_PARAGRAPH and "-" not in name:
        inner = kept
        while inner and path[inner - 1] in _IN_PARAGRAPH:
            inner -= 1
        if inner and path[inner - 1] == "p":
            kept = inner - 1
    if name in _ENDS:
        inner = kept
        while inner and path[inner - 1] in _LOOSE:
            inner -= 1
        if inner and path[inner - 1] in _ENDS[name]:
            kept = inner - 1
    return kept


def _parsed(page: str) -> tuple[_Elements, list[_Block]]:
    """The elements and text blocks of a page, without those in elements that never hold an article."""
    elements, blocks = _Elements(), []
    path: list[str] = []
    opened = [0]  # numbers of the page and the elements in path
    aside = 0  # depth at which an element without article text opened, or 0
    text: list[str] = []
    linked, in_link, at, run = 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append(_Block(opened[-1], run, joined, linked))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if not aside and token.start() > at:
            piece = page[at : token.start()]
            text.append(piece)
            linked += len(piece) * in_link
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closing, attributes = bool(token["close"]), token["attributes"]
        zone = elements.zones[opened[-1]]
        if name in _INLINE:
            # Only marked inline elements, and those inside them, count as elements of their own.
            nested = bool(path) and path[-1] in _INLINE
            if not nested and (closing or not _is_marked(name, attributes, zone)):
                in_link = not closing if name == "a" else in_link
                continue
        if name == "br":
            text.append(" ")
            continue
        if not aside:
            close()
        run += name not in _INLINE
        if name in _VOID:
            continue
        kept = len(path)
        if closing:
            inner = kept
            while inner and path[inner - 1] != name and (name not in _INLINE or path[inner - 1] in _INLINE):
                inner -= 1
            if inner and path[inner - 1] == name:
                kept = inner - 1
        else:
            kept = _still_open(path, name)
        del path[kept:], opened[kept + 1 :]
        if aside > kept:
            aside = 0
        if not closing and not attributes.endswith("/"):
            marked = not aside and _is_marked(name, attributes, elements.zones[opened[-1]])
            path.append(name)
            opened.append(elements.add(opened[-1], name, marked))
            if not aside and name in _ASIDE:
                aside = len(path)
        in_link = name == "a" and not closing
    if not aside:
        text.append(page[at:])
        close()
    return elements, blocks


def _path_scores(elements: _Elements, blocks: list[_Block]) -> list[float]:
    """The fused score of each block's tag path. Paths inside and outside marked elements are told apart."""
    keys = [(elements.paths[b.element], bool(elements.marks[b.element])) for b in blocks]
    paths: dict[tuple, list[float]] = {}
    for key, block in zip(keys, blocks, strict=True):
        sums = paths.setdefault(key, [0, 0, 0, 0])
        sums[0] += max(len(block.text) - block.linked, 0)
        sums[1] += len(_PUNCTUATION.findall(block.text))
        sums[2] += 1
        sums[3] = _ZONE_WEIGHTS[elements.zones[block.element]] * (_MARKED_WEIGHT if key[1] else 1)
    ratios = [(characters / n, marks / n) for characters, marks, n, _ in paths.values()]
    scores = {}
    for i, (key, (*_, evidence)) in enumerate(paths.items()):
        before, own, after = ratios[max(i - 1, 0)], ratios[i], ratios[min(i + 1, len(ratios) - 1)]
        characters, marks = (0.25 * before[j] + 0.5 * own[j] + 0.25 * after[j] for j in (0, 1))
        scores[key] = evidence * (characters * (1 + marks) * own[0]) ** 0.5
    return [scores[key] for key in keys]


def _article(elements: _Elements, blocks: list[_Block], found: list[int]) -> set[int]:
    """The numbers of all blocks of the article that the blocks ``found`` belong to.

    That is all text of the outermost article or main elements around them. If
    there are none, it is that of the smallest element around all of ``found``,
    with the heading before it. The body holds menus as well, so there the
    article ends at the nearest blocks before and after that are only links.
    """
    parents, paths, zones = elements.parents, elements.paths, elements.zones

    def around(element: int) -> list[int]:
        """The element and all those around it, the page first."""
        line = [element]
        while line[-1]:
            line.append(parents[line[-1]])
        return line[::-1]

    def outermost(element: int) -> int:
        return next((e for e in around(element) if zones[e]), 0) if zones[element] else 0

    articles = {outermost(blocks[i].element) for i in found} - {0}
    if articles:
        return {i for i, block in enumerate(blocks) if outermost(block.element) in articles} | set(found)

    common = around(parents[blocks[found[0]].element])
    for i in found[1:]:
        other = around(parents[blocks[i].element])
        common = [a for a, b in zip(common, other, strict=False) if a == b]
    while paths[common[-1]] and paths[common[-1]][-1] in _PARTS:
        common.pop()
    top = common[-1]
    only_links = lambda i: blocks[i].linked >= len(blocks[i].text)
    if paths[top] and paths[top][-1] not in ("html", "body"):
        inside = [i for i, block in enumerate(blocks) if top in around(block.element)]
        first, last = inside[0], inside[-1]
    else:
        first, last = found[0], found[-1]
        while last + 1 < len(blocks) and not only_links(last + 1):
            last += 1
        while first and not only_links(first - 1):
            first -= 1
    heading = first
    is_heading = lambda i: not _HEADINGS.isdisjoint(paths[blocks[i].element])
    while heading and not is_heading(heading) and (is_heading(heading - 1) or not only_links(heading - 1)):
        heading -= 1
    return set(range(heading if is_heading(heading) else first, last + 1))


def _joined(blocks: list[_Block]) -> str:
    """Blocks with blank lines between them, or a space where only an inline element stood."""
    parts = []
    for i, block in enumerate(blocks):
        parts += [" " if i and blocks[i - 1].run == block.run else "\n\n", block.text]
    return "".join(parts[1:])


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by blank lines; empty if there are none."""
    elements, blocks = _parsed(page or "")
    if not blocks:
        return ""
    scores = _path_scores(elements, blocks)
    least = _THRESHOLD * max(scores)
    chosen = {i for i, score in enumerate(scores) if score >= least}
    # What stands among the chosen blocks is part of the article, unless it is in a marked element without any of them.
    marks = {0} | {elements.marks[blocks[i].element] for i in chosen}
    near = [i for i, block in enumerate(blocks) if elements.marks[block.element] in marks]
    blocks, found = [blocks[i] for i in near], [n for n, i in enumerate(near) if i in chosen]
    kept = _article(elements, blocks, found)
    return _joined([block for i, block in enumerate(blocks) if i in kept])


def main_texts(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each in place of its HTML.

    A null or empty page has an empty text. A column that already has the new name is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, name)]

    @F.pandas_udf("string")
    def extract(found):
        return found.map(main_text)

    return pages.select(*kept, extract(F.coalesce(html_col, F.lit(""))).alias(name))
