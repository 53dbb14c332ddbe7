"""Main text of web pages by two passes of block rules."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import text_slices

#: Frequent words of English, German, French and Spanish prose.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it its of on or that the they this to was were will with you "
    "aber als auch auf aus bei das dem den der des die ein eine es für ich im ist mit nicht sich sie und von war zu "
    "au aux avec ce dans du elle en est et il je la le les mais ne ou par pas pour que qui se sur un une "
    "como con del el ella los las lo más no para pero por se sin son su sus una y".split()
)

#: Elements that never hold main text.
_DROPPED = frozenset("nav header footer aside form menu dialog button select option label fieldset iframe object".split())

#: Characters of scripts written without spaces between words, and common small words of theirs.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED_STOPS = re.compile("[的了是在不和有我这のにはをがとでも]|ที่|และ|เป็น|ของ|ใน|ได้")

#: Characters that count as a word in such scripts.
_UNSPACED_WORD = 1.5

#: Elements whose content is not text at all.
_OPAQUE = "script|style|noscript|template|textarea|annotation|title"

#: Elements that mark the main text.
_MAIN = frozenset(("article", "main"))

#: Elements that stay inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark meta link q ruby rp rt s samp "
    "small span strike strong sub sup svg time tt u var wbr br "
    "math merror mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)

#: Elements without an end tag, or whose end tag may be left out.
_LEAF = frozenset("p li dt dd tr td th thead tbody tfoot hr br img input meta link col area base embed source track wbr".split())

#: Class names, ids and roles that mark menus, adverts, notices and comments.
#: Only the whole name counts: "sidebar" and "social-links", but not "has-sidebar".
_HINT_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|comments?|replies|respond|disqus|cookies?|consent|"
    r"notice|alert|popup|modal|newsletter|subscribe|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|related|"
    r"share|sharing|social|toolbar|pagination|pager|complementary|contentinfo|search)"
)
_HINT = re.compile(
    rf"(?:(?:site|main|top|bottom)[_-])?{_HINT_WORD}(?:[_-]{_HINT_WORD})*"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|form|items?|links?|list|posts|section|slot|unit|widget|wrap|wrapper))?"
)
_CALLOUT = re.compile(r"""\bclass\s*=\s*["']?(?:notice|alert)\b""", re.I)
_HINTED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<opaque>{_OPAQUE})\b(?>[^<>\"']+|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=opaque)\s*>|\Z)"
    r"|<svg\b(?>[^<>\"']+|\"[^\"]*\"|'[^']*')*+(?<!/)>.*?(?:</svg\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9]*)(?P<attributes>(?>[^<>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^<>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)


@dataclass
class Block:
    text: str
    link_share: float
    region: int  # blocks of one region share the innermost article or main element, 0 outside any
    paragraph: bool = False


def page_blocks(source: str) -> list[Block]:
    """Text blocks outside menus, headers, footers, forms and the like, in page order.

    An element that only its class, id or role marks as such is kept if an
    article or main element is in it, and these are never judged by their names.
    Articles inside an article are its comments and the like, and keep nothing.
    """
    blocks: list[Block] = []
    hints: list[int] = []  # for each block, the innermost element marked by its names, 0 outside any
    holding: set[int] = set()  # marked elements with an article or main element in them
    parts: list[str] = []
    linked = 0
    in_link = False
    outside = ("", False, 0, 0)
    open_elements: list[tuple[str, bool, int, int]] = []  # name, dropped, region, hint
    dropped, region, regions, hint, marked = False, 0, 0, 0, 0
    paragraph = False

    def close_block() -> None:
        nonlocal linked, in_link
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(1.0, linked / len(text)), region, paragraph))
            hints.append(hint)
        parts.clear()
        linked, in_link = 0, False

    for token in _TOKEN.finditer(source):
        text = token["text"]
        if text is not None:
            if not dropped:
                parts.append(text)
                linked += len(text.strip()) * in_link
            continue
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not token["end"]
            if name != "span" or not (token["end"] or _hinted(token["attributes"])) and not _is_open(open_elements, "span"):
                continue
        else:
            close_block()
            paragraph = name == "p" and not token["end"]
        if token["end"]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    _, dropped, region, hint = open_elements[-1] if open_elements else outside
                    break
            continue
        if name in _LEAF and open_elements and open_elements[-1][0] == name:  # its end tag was left out
            open_elements.pop()
            _, dropped, region, hint = open_elements[-1] if open_elements else outside
        if name == "p" and region and _CALLOUT.search(token["attributes"]):
            continue  # a remark within the article
        if name not in _LEAF or _hinted(token["attributes"]) and name in ("li", "p", "td"):
            if name == "span":  # part of a line, which holds no article
                dropped = dropped or _hinted(token["attributes"])
            elif name in _DROPPED:
                dropped = True
            elif name in _MAIN:
                regions += 1
                region = regions
                if name == "main" or not _is_open(open_elements, "article"):
                    holding.update(e[3] for e in open_elements)
            elif name not in ("html", "body") and _hinted(token["attributes"]):
                marked += 1
                hint = marked
            open_elements.append((name, dropped, region, hint))
    close_block()
    return [b for b, h in zip(blocks, hints) if not h or h in holding]


def _is_open(elements: list[tuple[str, bool, int]], name: str) -> bool:
    return any(e[0] == name for e in elements)


def _hinted(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    return any(_HINT.fullmatch(name) for a, b, c in _HINTED.findall(attributes) for name in (a or b or c).lower().split())


def _size_and_stops(text: str) -> tuple[float, float]:
    """Number of words, and the share of small common ones among them, in any script."""
    unspaced = len(_UNSPACED.findall(text)) / _UNSPACED_WORD
    if not unspaced:
        words = text.lower().split()
        return len(words), sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    words = _UNSPACED.sub(" ", text).lower().split()
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) + len(_UNSPACED_STOPS.findall(text))
    return len(words) + unspaced, stops / (len(words) + unspaced)


def main_text(source: str, link_limit: float = 0.5, long_words: int = 12, stop_share: float = 0.12) -> str:
    """The main text of a page, its blocks joined by one line break.

    First pass: a block made mostly of links is boilerplate, unless it is a
    paragraph of an article; a long one, or one of some length with enough
    stop words, is text.  Second pass: the
    short blocks left over take the label of the nearest decided block of
    their region, text before boilerplate at equal distance, and are text
    where their region has no decided block.  If a page marks an article or a
    main element, blocks outside of it are boilerplate.
    """
    blocks = page_blocks(source)
    if any(b.region for b in blocks):
        blocks = [b for b in blocks if b.region]
    decided: list[bool | None] = []
    for block in blocks:
        size, stops = _size_and_stops(block.text)
        if block.link_share > link_limit:
            decided.append(None if block.region and block.paragraph else False)
        elif size >= 3 * long_words or size >= long_words and stops >= stop_share:
            decided.append(True)
        else:
            decided.append(None)
    before, after = _nearest(blocks, decided), _nearest(blocks[::-1], decided[::-1])[::-1]
    kept = []
    for block, label, (near, a), (far, b) in zip(blocks, decided, before, after):
        if label is None:
            label = a if near < far else b if far < near else a is not False or b is not False
        if label is not False:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(blocks: list[Block], decided: list[bool | None]) -> list[tuple[float, bool | None]]:
    """Distance to and label of the last decided block of the same region, for each block."""
    out: list[tuple[float, bool | None]] = []
    last: dict[int, tuple[int, bool]] = {}
    for i, (block, label) in enumerate(zip(blocks, decided)):
        at = last.get(block.region)
        out.append((i - at[0], at[1]) if at else (float("inf"), None))
        if label is not None:
            last[block.region] = (i, label)
    return out


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` of every page; a null or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches, "html"):
            texts = pa.array([main_text(s) for s in sources], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    source = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    return source.mapInArrow(extract, "page_id long, url string, text string")
