"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block elements.  Parts that the markup itself names as menus,
adverts, notices, forms, comments and the like are left out, unless they hold the article.  The
first pass then judges each block by its text: much link text makes it bad, enough stop words for
its length make it good, and the rest stay open.  On a page in a language whose stop words aren't known, long
blocks of sentences are good.  In the second pass open blocks, mostly short ones, take the label of their nearest decided neighbours.
If the page marks an article and it holds most of what is kept, everything outside is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about all an and are as at be been but by can for from had has have he her his i if in into is it its more "
    "no not of on or our she so that the their them there they this to up was we were what when which who will with you "
    "aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat "
    "ich im in ist mit nach nicht noch nur oder sich sie sind so um und uns von vor war werden wie wir zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il je la le les leur mais ne nous on ou par pas plus pour "
    "qui que sa se ses son sont sur un une vous "
    "al como con de del el ella en entre es esta este fue ha hay la las lo los más me muy no o para pero por que se "
    "sin sobre son su sus también un una y ya".split()
)
MOST_LINK_TEXT = 0.5
FEWEST_STOP_WORDS = 0.2
SHORT_BLOCK = 70  # characters
# Below this share of stop words in its unlinked text, a page is in some other language.
FEWEST_ON_PAGE = 0.1

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
LEFT_OUT = frozenset("aside button datalist dialog footer form input label menu nav optgroup option select".split())
# Elements that a following one of these closes if their end tag is missing.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Words in class, id or role that name such parts.
PART_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner banners breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "notification paywall popup promo promoted promotion related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)

# A head needs no rule: what it may hold is left out by itself, and any other text in it belongs to the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|object)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\u2026\u0964\u061f\u06d4\u3002\uff01\uff1f]")
# Signs that stand for a syllable or a word, and so for about three letters.
_WIDE = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3]")
_PARTS = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")
# First words of names that tell what a page has around an element, such as "no-sidebar".
STATES = frozenset("has no not with without".split())


class Piece(NamedTuple):
    """Text between two tags."""

    block: int
    text: str
    linked: bool
    article: tuple[int, ...] | None  # named parts around the start of its article
    parts: tuple[int, ...]  # named parts around it


@dataclass
class Block:
    text: str
    link_chars: int
    pieces: list[Piece]
    good: bool | None = None


def _hidden(attributes: dict[str, str]) -> bool:
    hidden = attributes.get("hidden", "until-found").lower() != "until-found"
    return hidden or attributes.get("aria-hidden", "").lower() == "true" or bool(_NOT_SHOWN.search(attributes.get("style", "")))


def _names_a_part(attributes: dict[str, str]) -> bool:
    for name in " ".join(attributes.get(x, "") for x in ("class", "id", "role")).split():
        words = [w.lower() for w in _PARTS.split(name) if w]
        if words and words[0] not in STATES and any(w in PART_NAMES for w in words):
            return True
    return False


def _pieces(html: str) -> list[Piece]:
    """Text of a page in order, without elements that are hidden or never part of an article."""
    out: list[Piece] = []
    stack: list[tuple[str, bool, tuple[int, ...] | None, tuple[int, ...]]] = []  # element, left out, article, named parts
    left_out, article, parts = False, None, ()
    links = at = block = named = 0

    def pop(k: int) -> None:
        nonlocal left_out, article, parts, links
        links -= sum(x[0] == "a" for x in stack[k:])
        del stack[k:]
        left_out, article, parts = stack[-1][1:] if stack else (False, None, ())

    for m in _TOKEN.finditer(html):
        if m.start() > at and not left_out:
            out.append(Piece(block, html[at : m.start()], links > 0, article, parts))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            block += 1
        elif name == "br":
            out.append(Piece(block, " ", False, article, ()))
        if m[2]:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if k is not None:
                pop(k)
        elif name not in VOID:
            closed = {"p"} if name in BLOCKS else set()
            closed |= {x for x, by in CLOSED_BY.items() if name in by}
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in closed:
                    pop(k)
                    break
                if stack[k][0] in BLOCKS:
                    break
            left_out = left_out or name in LEFT_OUT or name == "header" and article is None
            names_a_part = False
            if m[4] and not left_out and (name not in ("html", "head", "body", "article", "main") or "comment" in m[4]):
                attributes = {a.lower(): x or y or z for a, x, y, z in _ATTRIBUTE.findall(m[4])}
                left_out, names_a_part = _hidden(attributes), _names_a_part(attributes)
            if names_a_part:
                named += 1
                parts = (*parts, named)
            elif article is None and name in ("article", "main"):
                article = parts
            links += name == "a"
            stack.append((name, left_out, article, parts))
    if not left_out:
        out.append(Piece(block, html[at:], False, article, parts))
    return out


def _joined(pieces: list[Piece], without: set[int]) -> list[Block]:
    """Blocks with text, judged by it, when these named parts are left out."""
    out = []
    for _, group in groupby(pieces, key=attrgetter("block")):
        own = [p for p in group if without.isdisjoint(p.parts)]
        text = " ".join(unescape("".join(p.text for p in own)).split())
        if text:
            out.append(Block(text, sum(len(p.text) for p in own if p.linked), own))
    _judge(out)
    return out


def _parts_beside_the_article(pieces: list[Piece]) -> set[int]:
    """Named parts, except those that hold most of the page's text or a marked article larger than the text outside all parts.

    Most of the text means most of what the first pass finds good and most of what both passes keep:
    an advert can be longer than a short article, or the only good block beside an odd one.  A marked
    article outside all parts counts twice.
    """
    named = {k for p in pieces for k in p.parts}
    if not named:
        return named
    kept = _kept(_joined(pieces, set()))
    inside, good, marked = Counter(), Counter(), Counter()
    every = every_good = free = 0
    for b in kept:
        for p in b.pieces:
            n, n_good = len(p.text), len(p.text) * bool(b.good)
            every += n * (2 if p.article is not None and not p.parts else 1)
            every_good, free = every_good + n_good, free + n * (not p.parts)
            for k in p.parts:
                inside[k] += n
                good[k] += n_good
            for k in p.article or ():
                marked[k] += n
    return {k for k in named if (inside[k] * 2 <= every or good[k] * 2 <= every_good) and marked[k] <= free}


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, without the parts that the markup names as something else."""
    pieces = _pieces(html)
    return _joined(pieces, _parts_beside_the_article(pieces))


def _judge(found: list[Block]) -> None:
    """First pass: mark blocks as good or bad by their own text, or leave them open."""
    unlinked, all_words, all_stops = [], 0, 0
    for block in found:
        if block.link_chars > MOST_LINK_TEXT * len(block.text):
            block.good = False
            continue
        words = _LETTERS.findall(block.text.lower())
        stops = sum(w in STOP_WORDS for w in words)
        all_words, all_stops = all_words + len(words), all_stops + stops
        unlinked.append((block, stops >= FEWEST_STOP_WORDS * len(words)))
    known = all_stops >= FEWEST_ON_PAGE * all_words
    for block, telling in unlinked:
        size = len(block.text) + 2 * len(_WIDE.findall(block.text))
        if size >= SHORT_BLOCK and (telling if known else _SENTENCE_END.search(block.text)):
            block.good = True


def _kept(found: list[Block]) -> list[Block]:
    """Second pass: an open block is bad only if the nearest decided blocks on both sides are."""
    before: list[bool] = []
    last = True
    for b in found:
        before.append(last)
        last = last if b.good is None else b.good
    last, kept = True, []
    for b, previous in zip(reversed(found), reversed(before), strict=True):
        if b.good or b.good is None and (previous or last):
            kept.append(b)
        last = last if b.good is None else b.good
    return kept[::-1]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, each with single spaces, joined by blank lines."""
    found = blocks(html or "")
    kept = _kept(found)
    marked = [b for b in found if b.pieces[-1].article is not None]
    if marked and 2 * sum(len(b.text) for b in kept if b.pieces[-1].article is not None) >= sum(len(b.text) for b in kept):
        kept = _kept(marked)
    return "\n\n".join(b.text for b in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per row of ``pages``.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored.  A page
    without html or without an article has an empty text; unclosed and wrongly nested elements
    are read as far as they go.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    texts = rows.mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
