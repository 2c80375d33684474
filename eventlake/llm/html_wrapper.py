"""Main text of web pages through wrappers inferred per host.

A wrapper is a union-free regular expression over a host's pages: the sequence
of places that hold text, each fixed or a slot, optional or repeated.  It starts
as one page; every other page is aligned with it, and mismatches turn a place
into an optional or repeated group, or fixed text into a slot.  Wrappers align
with each other in the same way, so tasks infer them for their own pages and the
parts are merged per host.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import free_name, staged
from eventlake.llm.url_filter import url_host

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LETTERS = re.compile(r"[a-z]+")

# Elements that begin and end a block of text.
BLOCKS = frozenset("html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
                   "tfoot tr td th caption blockquote pre figure figcaption address hr nav header footer aside form "
                   "fieldset details summary dialog menu".split())
# Elements that never hold an article's text.
ASIDE = frozenset("head nav footer aside form fieldset dialog menu button select label".split())
# Elements whose ids are anchors, often made from a heading's words, and say nothing about the place.
_ANCHORED = frozenset("section h1 h2 h3 h4 h5 h6 p dt dd pre blockquote caption figcaption summary".split())
# Words in class, id or role that mark such places.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login search nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager sidebar aside footer copyright comment comments disqus "
    "replies respond share sharing social related recommended widget toolbar complementary contentinfo".split())
HEADER_WORDS = frozenset("header masthead topbar".split())
_VOID = frozenset(["hr"])
_CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                   "th": {"td", "th", "tr"}}
_OUTER = frozenset("html body article main".split())
# Fixed text is the template's once so many different pages repeat it.
TEMPLATE_PAGES = 3
# Elements that hold an article's own words: many articles have a heading "Summary", and none is a template's for that.
_WORDING = frozenset("h1 h2 h3 h4 h5 h6 p dt dd th td pre blockquote caption figcaption summary".split())
# Deeper places are named by their outermost and innermost steps and what marks an article or aside between them.
DEEPEST = 64


def _step(tag: str, attributes: str, inside: bool) -> str:
    """An element's part of a place: its tag, with ``!`` if it stands beside the article."""
    words: set[str] = set()
    if attributes and tag not in _OUTER:
        for name, *values in _NAMES.findall(attributes):
            if name.lower() != "id" or tag not in _ANCHORED:
                words.update(_LETTERS.findall("".join(values).lower()))
    header = not inside and (tag == "header" or words & HEADER_WORDS)
    return f"{tag}!" if tag in ASIDE or words & ASIDE_WORDS or header else tag


def _place(steps: list[str]) -> str:
    if len(steps) > DEEPEST:
        half = DEEPEST // 2
        between = {s for s in set(steps[half:-half]) if s.endswith("!") or s in ("article", "main")}
        steps = [*steps[:half], *sorted(between), *steps[-half:]]
    return "/" + "/".join(steps)


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """The page's blocks of text in order, each with its place, such as ``/html/body/article/p``."""
    open_: list[str] = []
    text: list[str] = []

    def ended() -> Iterator[tuple[str, str]]:
        body = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if body:
            yield _place(open_), body

    for match in _TOKEN.finditer(page or ""):
        raw, closing, tag, attributes, words = match.groups()
        if words is not None:
            text.append(words)
        elif tag is not None:
            tag = tag.lower()
            if tag == "br":
                text.append(" ")
            if tag not in BLOCKS:
                continue
            yield from ended()
            if closing:
                names = [s.rstrip("!") for s in open_]
                if tag in names:
                    del open_[len(names) - 1 - names[::-1].index(tag):]
                continue
            while open_ and tag in _CLOSED_BY_NEXT.get(open_[-1].rstrip("!"), ()):
                open_.pop()
            if tag in ("article", "main"):  # an element left open before the article does not hold it
                while open_ and open_[-1].endswith("!") and not any("article" in s or "main" in s for s in open_):
                    open_.pop()
            if tag not in _VOID:
                open_.append(_step(tag, attributes, "article" in open_ or "main" in open_))
    yield from ended()


@dataclass
class Place:
    """One part of a wrapper; ``text`` is the hash of fixed text, or null for a slot.

    ``seen`` has the hashes of up to ``TEMPLATE_PAGES`` different pages that hold the fixed text.
    """

    path: str
    text: int | None
    optional: bool = False
    repeated: bool = False
    seen: tuple[int, ...] = ()

    def is_template(self) -> bool:
        """Whether different pages repeat the text; text of one page or of its copies is content."""
        return self.text is not None and len(self.seen) >= TEMPLATE_PAGES


@dataclass
class Wrapper:
    places: list[Place]

    @classmethod
    def of(cls, found: Iterable[tuple[str, str]]) -> Wrapper:
        """A single page; blocks that share a place are a repeated group."""
        places: dict[str, Place] = {}
        found = list(found)
        page = (_hash("\n".join(body for _, body in _main(found))),)
        for path, body in found:
            digest = _hash(body)
            known = places.get(path)
            if known is None:
                places[path] = Place(path, digest, seen=page)
            else:
                known.repeated, known.text = True, (known.text * 31 + digest) % (1 << 62)
        return cls(list(places.values()))

    def align(self, other: Wrapper) -> Wrapper:
        """The wrapper that fits the pages of both."""
        mine, theirs = [p.path for p in self.places], [p.path for p in other.places]
        if mine == theirs:
            merged = [_fitted(a, b) for a, b in zip(self.places, other.places)]
        else:
            merged, at = [], {p.path: p for p in other.places}
            known = set(mine)
            for _, low, high, start, stop in SequenceMatcher(None, mine, theirs, autojunk=False).get_opcodes():
                for place in self.places[low:high]:
                    twin = at.get(place.path)
                    merged.append(_fitted(place, twin) if twin else replace(place, optional=True))
                merged += [replace(p, optional=True) for p in other.places[start:stop] if p.path not in known]
        return Wrapper(merged)

    def expression(self) -> str:
        """The wrapper in the notation of regular expressions."""
        return " ".join(f"({p.path} {'#text' if p.text is None else 'fixed'}){'+' if p.repeated else ''}"
                        f"{'?' if p.optional else ''}" for p in self.places)

    def article_places(self) -> list[str]:
        """Places inside an article or main element and not in an aside that hold more than the template's text.

        Repeated headings and paragraphs are still the articles' own.
        """
        return [p.path for p in self.places if _in_article(p.path) and "!" not in p.path
                and (p.path.rpartition("/")[2] in _WORDING or not p.is_template())]

    def open_places(self) -> list[str]:
        """For pages without such an element: places outside asides that hold more than the template's text."""
        return [p.path for p in self.places if "!" not in p.path and not _in_article(p.path) and not p.is_template()]

    def dump(self) -> str:
        return json.dumps([*map(astuple, self.places)])

    @classmethod
    def load(cls, text: str) -> Wrapper:
        return cls([Place(*p[:-1], tuple(p[-1])) for p in json.loads(text)])


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _fitted(a: Place, b: Place) -> Place:
    optional, repeated = a.optional or b.optional, a.repeated or b.repeated
    if a.text is None or a.text != b.text:
        return Place(a.path, None, optional, repeated)
    return Place(a.path, a.text, optional, repeated, tuple(sorted({*a.seen, *b.seen})[:TEMPLATE_PAGES]))


def _main(found: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks inside an article or main element, or without one all blocks outside asides."""
    beside = [(path, body) for path, body in found if "!" not in path]
    return [(path, body) for path, body in beside if _in_article(path)] or beside


def _in_article(path: str) -> bool:
    return "/article" in path or "/main" in path


def infer_wrappers(pages: DataFrame, host: str, page: str = "html") -> DataFrame:
    """One row per host: ``host``, its ``wrapper``, and the places whose text belongs to articles.

    Every page takes part.  Tasks send one wrapper per host, and a host's parts
    are merged in two steps, so a host with most of the pages stays cheap.
    """

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for name, body in zip(batch["host"], batch["page"]):
                wrapper = Wrapper.of(blocks(body))
                found[name] = found[name].align(wrapper) if name in found else wrapper
        yield pd.DataFrame([(name, w.dump()) for name, w in found.items()], columns=["host", "wrapper"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        first, *rest = map(Wrapper.load, sorted(parts["wrapper"]))
        for wrapper in rest:
            first = first.align(wrapper)
        return pd.DataFrame([(parts["host"].iloc[0], first.dump(), first.article_places(), first.open_places())],
                            columns=["host", "wrapper", "article_places", "open_places"])

    kind = "host string, wrapper string, article_places array<string>, open_places array<string>"
    parts = pages.select(F.col(host).alias("host"), F.col(page).alias("page")).mapInPandas(
        infer, "host string, wrapper string")
    some = parts.groupBy("host", (F.spark_partition_id() % 256).alias("part")).applyInPandas(merge, kind)
    return some.groupBy("host").applyInPandas(merge, kind)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page with one line per block, replacing a column of that name.

    Null and empty pages, and pages without such text, get an empty text.  A null
    URL counts as an empty host, whose pages share a wrapper.
    """
    host = free_name(pages, "_host")
    hosted = pages.withColumn(host, url_host(F.col(url)))
    wrappers = staged(infer_wrappers(hosted, host, page), "wrappers").select(
        F.col("host").alias(host), F.struct("article_places", "open_places").alias(f"{host}_places"))

    @F.pandas_udf("string")
    def extracted(bodies: pd.Series, articles: pd.Series, others: pd.Series) -> pd.Series:
        texts = []
        for body, article, other in zip(bodies, articles, others):
            kept = {*article, *other}
            texts.append("\n".join(text for path, text in _main(list(blocks(body))) if path in kept))
        return pd.Series(texts, dtype=object)

    joined = hosted.join(wrappers, host, "left")
    places = F.col(f"{host}_places")
    return joined.withColumn("text", extracted(page, places["article_places"], places["open_places"])).drop(
        host, f"{host}_places")
