"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into blocks of text, each with the path of elements above it. A
bidirectional LSTM reads hashed words of path and text in page order and decides
for each block whether it belongs to the article. It is trained on pages made up
from many kinds of layout.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedpulse.llm.recurrent import SequenceLabeller
from feedpulse.llm.store import trained

PATH_BUCKETS, WORD_BUCKETS = 128, 32

_MARK = re.compile(r"<!--|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"'<]++|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>?")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
UNREAD = frozenset("script style template noscript iframe object svg title textarea select canvas audio video".split())
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark meter q s samp small "
    "span strike strong sub sup time tt u var wbr "
    # Formulas are part of the line they stand in.
    "math semantics annotation annotation-xml mi mn mo ms mspace mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover "
    "mmultiscripts mprescripts mtable mtr mtd mstyle merror mpadded mphantom".split()
)
#: Elements without content or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    """A block's text, the hashed words of all elements above it and of the two nearest, and its share of linked characters."""

    text: str
    above: int
    near: int
    linked: float


class _Element(NamedTuple):
    """An open element: its tag, the bits of its own hashed words, and those of it and all elements above it."""

    tag: str
    own: int
    above: int


@functools.lru_cache(100_000)
def _bucket(word: str, buckets: int) -> int:
    return crc32(word.encode()) % buckets


@functools.lru_cache(20_000)
def _element_bits(tag: str, attributes: str) -> int:
    """A bit for the tag and for each word of the class, id and role."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    bits = 1 << _bucket(tag, PATH_BUCKETS)
    for word in _WORD.findall(names.lower()):
        bits |= 1 << _bucket(f".{word}", PATH_BUCKETS)
    return bits


def blocks(page: str) -> list[Block]:
    """Non-empty blocks of text in page order.

    A block ends where an element that is not inline starts or ends. Character
    references are decoded and white space becomes single spaces. Missing end
    tags are tolerated: a new block-level element ends an open paragraph. Time
    and memory grow with the page only, however deeply its elements are nested.
    """
    found: list[Block] = []
    path: list[_Element] = []
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    link, linked, at = False, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            near = path[-1].own | (path[-2].own if len(path) > 1 else 0) if path else 0
            found.append(Block(text, path[-1].above if path else 0, near, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while (mark := _MARK.search(page, at)) is not None:
        if mark.start() > at:
            text = html.unescape(page[at : mark.start()])
            parts.append(text)
            linked += len(text) * link
        at = mark.end()
        if mark[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if tag == "svg" and mark[0].endswith("/>"):
            continue
        if tag in UNREAD and not mark[1]:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            link = (not mark[1]) if tag == "a" else link
            if tag == "br":
                parts.append(" ")
        else:
            flush()
            link = False
            if mark[1]:
                # An end tag without a start tag closes nothing.
                while still_open[tag]:
                    closed = path.pop().tag
                    still_open[closed] -= 1
                    if closed == tag:
                        break
            else:
                last = path[-1].tag if path else ""
                if last == "p" or last == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    still_open[path.pop().tag] -= 1
                if tag not in EMPTY:
                    own = _element_bits(tag, mark[3])
                    path.append(_Element(tag, own, own | (path[-1].above if path else 0)))
                    still_open[tag] += 1
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    flush()
    return found


@functools.lru_cache(20_000)
def _path_vector(above: int, near: int) -> np.ndarray:
    """Element words above a block; those of the nearest elements are heavier."""
    bits = lambda words: np.unpackbits(np.frombuffer(words.to_bytes(PATH_BUCKETS // 8, "little"), np.uint8), bitorder="little")
    return np.maximum(np.float32(0.8) * bits(above), bits(near)).astype(np.float32)


def features(found: Sequence[Block]) -> np.ndarray:
    """A vector per block: hashed path, hashed words, length, links, place in the page."""
    out = np.zeros((len(found), PATH_BUCKETS + WORD_BUCKETS + 4), np.float32)
    for k, block in enumerate(found):
        out[k, :PATH_BUCKETS] = _path_vector(block.above, block.near)
        words = [_bucket(word, WORD_BUCKETS) for word in block.text.lower().split()]
        out[k, PATH_BUCKETS:-4] = np.bincount(words, minlength=WORD_BUCKETS) / len(words)
        out[k, -4:] = min(len(words), 400) ** 0.5 / 10, block.linked, k / len(found), block.text[-1] in ".!?"
    return out


#: Class and id words that sites give the parts of a page.
ARTICLE_WORDS = ("article", "content", "post", "entry", "story", "text", "body", "main", "blog")
PART_WORDS = {
    "menu": ("nav", "menu", "navbar", "navigation", "breadcrumb", "links", "tabs"),
    "header": ("header", "masthead", "top", "banner", "branding", "logo"),
    "footer": ("footer", "bottom", "copyright", "legal", "colophon"),
    "sidebar": ("sidebar", "aside", "widget", "related", "recent", "popular", "trending"),
    "notice": ("notice", "cookie", "consent", "alert", "popup", "newsletter", "modal", "gdpr"),
    "advert": ("ad", "ads", "advert", "sponsored", "promo", "sponsor", "advertisement"),
    "form": ("form", "search", "subscribe", "login", "signup", "contact"),
    "comments": ("comments", "comment", "replies", "discussion", "respond", "reviews", "disqus"),
    "share": ("share", "social", "sharing", "follow", "tags", "meta"),
}
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


def made_up_page(rng: random.Random) -> str:
    """A page of random words in a random layout; text of the article ends in the word ``=``."""
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwéü", k=rng.randint(1, 11)))
    says = lambda least, most: " ".join(word() for _ in range(rng.randint(least, most))) + rng.choice([".", ".", "", "!"])
    named = lambda words: rng.choice([f'class="{rng.choice(words)}"', f'id="{rng.choice(words)}"', f'class="{word()} {rng.choice(words)}-{word()}"'])

    def within(tag: str, attributes: str, inside: str) -> str:
        return f"<{tag}{' ' * bool(attributes)}{attributes}>{inside}</{tag}>"

    def part(kind: str) -> str:
        tag, attributes = ("div", named(PART_WORDS[kind]))
        if kind in _TAGS and rng.random() < 0.6:
            tag, attributes = _TAGS[kind], rng.choice(["", attributes])
        elif rng.random() < 0.15:
            tag = "section"
        links = "".join(f'<li><a href="/{word()}">{says(1, 3)}</a></li>' for _ in range(rng.randint(2, 8)))
        texts = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<p><b>{}</b></p>"]).format(says(2, 60)) for _ in range(rng.randint(1, 5)))
        inside = {
            "menu": within("ul", "", links), "sidebar": rng.choice([f"<h3>{says(1, 4)}</h3><ul>{links}</ul>", texts]),
            "form": f"<label>{says(1, 3)}</label><input><button>{says(1, 2)}</button>{rng.choice(['', texts])}", "comments": f"<h3>{says(1, 3)}</h3>{texts}",
            "header": rng.choice([says(1, 5), f"<h2>{says(1, 4)}</h2>", f"<ul>{links}</ul>", texts]), "share": rng.choice([f"<ul>{links}</ul>", says(1, 6)]),
            "footer": rng.choice([f"&copy; {says(1, 12)}", f"<p>&copy; {says(1, 12)}</p>", f"<ul>{links}</ul>", texts]),
        }.get(kind, rng.choice([says(2, 40), texts]))
        return within(tag, attributes, inside)

    own = lambda least, most: says(least, most) + " ="
    body = rng.choice(["", f"<h1>{own(1, 14)}</h1>"])
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        body += rng.choices(
            [f"<p>{own(1, 120)}</p>", f"<p><b>{own(1, 12)}<br>", f"<h2>{own(1, 8)}</h2>", f"<ul><li>{own(1, 15)}</li><li>{own(1, 15)}</li></ul>",
             f"<blockquote>{own(3, 40)}</blockquote>", f"<div>{own(2, 60)}</div>", f"<table><tr><td>{own(1, 4)}</td><td>{own(1, 4)}</td></tr></table>",
             part(rng.choice(["advert", "share", "sidebar", "form"]))],
            [20, 3, 2, 1, 1, 1, 1, 1],
        )[0]
    if rng.random() < 0.3:
        body = within("div", named(ARTICLE_WORDS), body)
    tag = rng.choice(["article", "article", "main", "div", "section"])
    article = within(tag, rng.choice(["", named(ARTICLE_WORDS)]) if tag in ("article", "main") else named(ARTICLE_WORDS), body)
    before = [part(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.4]
    after = [part(k) for k in ("share", "comments", "advert", "sidebar", "form", "notice", "footer") if rng.random() < 0.4]
    rng.shuffle(before)
    page = "".join([*before, article, *after])
    return f"<html><body>{within('div', rng.choice(['', 'id=page', 'class=wrapper']), page) if rng.random() < 0.3 else page}</body></html>"


def labelled_blocks(pages: int, seed: int) -> list[tuple[list[Block], np.ndarray]]:
    """Blocks of made-up pages, and which of them belong to the article."""
    rng, out = random.Random(seed), []
    for _ in range(pages):
        found = blocks(made_up_page(rng))
        gold = np.array([b.text.endswith(" =") for b in found], np.float32)
        out.append(([b._replace(text=b.text.removesuffix(" =")) for b in found], gold))
    return [pair for pair in out if pair[0]]


def default_labeller(pages: int = 1200, seed: int = 5) -> SequenceLabeller:
    """A labeller trained on ``pages`` made-up pages."""
    table = labelled_blocks(pages, seed)
    labeller = SequenceLabeller(PATH_BUCKETS + WORD_BUCKETS + 4)
    labeller.fit([features(found) for found, _ in table], [gold for _, gold in table])
    return labeller


def article_texts(pages: Sequence[str], labeller: SequenceLabeller) -> list[str]:
    """The blocks of each page that belong to its article, one per line."""
    cut = [blocks(page) for page in pages]
    chances = labeller.predict([features(found) for found in cut])
    return ["\n".join(b.text for b, chance in zip(found, own) if chance > 0.5) for found, own in zip(cut, chances)]


def extract_text(pages: DataFrame, page: str = "html", into: str = "text", labeller: SequenceLabeller | None = None) -> DataFrame:
    """``pages`` with the main text of each page in the column ``into``.

    A null or empty page, or one without an article, gives an empty text. A
    column already named ``into`` is replaced; all others stay as they are.
    """
    labeller = labeller or trained(pages.sparkSession, default_labeller)

    @F.pandas_udf(StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, len(batch), 200):
                texts += article_texts(batch.iloc[at : at + 200].tolist(), labeller)
            yield pd.Series(texts, dtype=object)

    return pages.withColumn(into, extract(F.coalesce(F.col(page), F.lit(""))))
