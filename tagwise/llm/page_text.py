"""Main text of web pages.

Most pages mark their article. Its text is taken as it stands, with its own
header, without the parts that mark themselves as something else, such as
menus, forms or comments, and without regard to whether other pages repeat it.

Pages without such marks are compared with all others of their host. Runs of
words that many of them share are taken to be the site's frame and removed.
Near copies of a page count as one page here, so that an article is not taken
for a frame because it appears twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.common import WordHasher, bounded, free_name, stored, window_hashes
from tagwise.llm.near_dedup import near_duplicate_groups

#: Elements whose content is not the text of a page.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer head header iframe input label legend map menu nav noscript object script select style svg template textarea title video".split()
)
#: Classes, ids and roles that mark such content on other elements; only whole names count.
ASIDE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus discussion footer gdpr menu modal nav navbar navigation newsletter notice pager pagination
    popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe widget
    comment-form comment-list comment-respond comments-area cookie-banner cookie-notice main-navigation nav-links post-navigation related-posts
    share-buttons site-footer site-navigation social-links""".split()
)
#: Of these, the ones that often hold articles other than the page's own.
_OTHERS = frozenset("aside comment comment-list comments comments-area discussion disqus footer nav related related-posts replies reply sidebar".split())
_HEADER_NAMES, _ARTICLE_NAMES = frozenset(("header", "masthead", "site-header")), frozenset("article entry post story".split())
#: Inside an article, headings and labels are its own, and so is a section called discussion; a form is not.
_ARTICLE_ASIDE = (ASIDE - {"head", "header", "label", "legend", "map"}) | {"form"}
_ARTICLE_ASIDE_NAMES = ASIDE_NAMES - {"banner", "discussion", "response"}
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|([^<]++|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MAIN = re.compile(r"\brole\s*=\s*[\"']?main\b|\bitemprop\s*=\s*[\"']?articleBody\b", re.I)

#: Words that pages of one host must share in a row for a stretch to count as the site's frame.
SHARED = 8
#: Pages that must share them, near copies counted once; on a smaller host, all of its pages.
MANY = 5


def _names(attributes: str) -> set[str]:
    return {w for found in _NAMES.findall(attributes) for w in "".join(found).lower().split()} if "=" in attributes else set()


def _read(html: str, wrappers: set[int]) -> tuple[list[str], list[str], set[int], set[int]]:
    """Text blocks in and outside of articles, and the numbers of asides around an article: likely wrappers, and others.

    Elements are numbered by their start tags; those in ``wrappers`` are no asides.
    """
    opened: list[tuple[str, tuple, bool]] = []  # tag, asides around its content, in an article
    article, rest, here, inside, number = [], [], [], False, 0
    likely, others = set(), set()

    def end_block() -> None:
        if text := " ".join("".join(here).split()):
            (article if inside else rest).append(text)
        here.clear()

    for part in _PART.finditer(html):
        tag, text = part[3], part[5]
        if text is not None:
            if not opened or not opened[-1][1]:
                here.append(unescape(text))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            end_block() if tag != "br" else here.append(" ")
        if part[2]:
            if any(t == tag for t, _, _ in opened):
                while opened.pop()[0] != tag:
                    pass
        elif tag not in _EMPTY:
            number += 1
            if tag in ("p", "li") and opened and opened[-1][0] == tag:
                opened.pop()
            asides, main = opened[-1][1:] if opened else ((), False)
            if tag not in ("html", "body") and number not in wrappers:
                names = _names(part[4])
                if main:
                    aside = tag in _ARTICLE_ASIDE or names & _ARTICLE_ASIDE_NAMES
                else:
                    aside = tag in ASIDE or names & ASIDE_NAMES or names & _HEADER_NAMES and not names & _ARTICLE_NAMES
                if aside:
                    asides = (*asides, (number, tag in _OTHERS or bool(names & _OTHERS)))
            if tag in ("article", "main") or _MAIN.search(part[4]):
                if asides and not main:
                    (others if any(o for _, o in asides) else likely).update(n for n, _ in asides)
                main = main or not asides
            opened.append((tag, asides, main))
        inside = bool(opened) and opened[-1][2]
    end_block()
    return article, rest, likely, others


def blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the text blocks of the article or else of the whole page.

    If every article of the page is in an aside, or is one by its names, that
    aside is taken to be the page's wrapper. Comments and the like count as
    wrappers only if the page has no other text.
    """
    article, rest, likely, others = _read(html, set())
    if not article and (wrappers := likely or (set() if rest else others)):
        article, rest, _, _ = _read(html, wrappers)
    return bool(article), article or rest


def _word_runs(texts: DataFrame) -> DataFrame:
    """Rows (p, h, g, r) for rows (p, h, g, text): the hash of each different run of ``SHARED`` words of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in bounded(whole, "text", 512):
                runs = [np.unique(window_hashes(hasher.words(t.encode())[2], SHARED)) for t in batch.column("text").to_pylist()]
                n = [len(r) for r in runs]
                columns = [np.repeat(batch.column(c).to_numpy(), n) for c in ("p", "h", "g")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, np.concatenate(runs).view(np.int64))], ["p", "h", "g", "r"])

    return texts.select("p", "h", "g", "text").mapInArrow(run, "p long, h long, g long, r long")


def _without_runs(texts: DataFrame) -> DataFrame:
    """Rows (p, text) for rows (p, text, runs), without the words that lie in one of the runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            out = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = text.encode()
                starts, ends, words = hasher.words(data)
                found = np.flatnonzero(np.isin(window_hashes(words, SHARED).view(np.int64), np.array(runs, np.int64)))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found, 1)
                np.add.at(change, found + SHARED, -1)
                own = np.cumsum(change)[:-1] == 0
                out.append(b" ".join(data[i:j] for i, j in zip(starts[own], ends[own])).decode())
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(out, pa.string())], ["p", "text"])

    return texts.select("p", "text", "runs").mapInArrow(run, "p long, text string")


def _without_frames(pages: DataFrame) -> DataFrame:
    """Rows (p, text) for rows (p, h, text), texts ``p`` of hosts ``h``: those that hold a part of their site's frame, without it."""
    pages = stored(pages.dropDuplicates(["p"]), "page-unmarked")
    groups = near_duplicate_groups(pages.select("p", "text"), "p").select("p", F.coalesce("group_id", "p").alias("g"))
    texts = stored(pages.join(groups, "p"), "page-groups")
    runs = stored(_word_runs(texts), "page-runs")
    hosts = texts.select("h", "g").distinct().groupBy("h").agg(F.count("*").alias("pages"))
    holders = runs.select("h", "r", "g").distinct().groupBy("h", "r").agg(F.count("*").alias("n")).filter("n > 1")
    frames = holders.join(hosts, "h").filter(F.col("n") >= F.least(F.lit(MANY), "pages")).select("h", "r")
    found = runs.join(frames, ["h", "r"]).groupBy("p").agg(F.collect_list("r").alias("runs"))
    return stored(_without_runs(texts.join(found, "p")), "page-own-text")


def main_text(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """Replace the html of each page by its main text, in a new column ``text``.

    Character references are decoded, white space becomes single spaces, and
    blocks follow each other in page order. Null or empty html gives an empty
    text. Every row gives one row; repeated pages too. Pages without a url
    count as one host.
    """
    text, marked, p, own = free_name(pages, "text", "marked", "p", "own")
    keep = [c for c in pages.columns if c != html_column]
    schema = pages.select(*keep, F.lit("").alias(text), F.lit(True).alias(marked)).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(whole, html_column, 512):
                found = [blocks(x or "") for x in batch.column(html_column).to_pylist()]
                new = [pa.array([" ".join(b) for _, b in found], pa.string()), pa.array([m or not b for m, b in found], pa.bool_())]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], names=schema.names)

    parsed = stored(pages.mapInArrow(parse, schema), "page-text")
    unmarked = parsed.filter(~F.col(marked)).drop(marked)
    if unmarked.isEmpty():
        return parsed.drop(marked)
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    unmarked = unmarked.withColumn(p, F.xxhash64(host, text))
    found = _without_frames(unmarked.select(F.col(p).alias("p"), F.xxhash64(host).alias("h"), F.col(text).alias("text")))
    found = found.select(F.col("p").alias(p), F.col("text").alias(own))
    compared = unmarked.join(found, p, "left").select(*keep, F.coalesce(own, text).alias(text))
    return parsed.filter(marked).drop(marked).union(compared)
