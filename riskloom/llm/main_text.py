"""Main text of web pages by the maximum-scoring subsequence.

A page is read as a row of tags and runs of text. Every word scores one, every tag
a learned amount that is usually negative, and one linear scan finds the
contiguous region with the highest total. Menus, adverts and footers are dense in
tags and fall outside; the article, long text with few tags, stays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.stored import in_arrow, read_text_table

LABELLED_PAGES = 2000
# Elements whose whole content is never part of an article.
APART = "title script style nav aside form footer noscript template svg button select textarea iframe"
# Elements that may stand in the middle of a word or sentence.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strong sub sup time tt u var wbr".split())
# Elements that hold blocks of any purpose, told by their class or id.
CONTAINERS = frozenset("div section ul ol dl table".split())
_NAMED = re.compile(r"""\s(?:class|id)\s*=\s*["']?\s*(?P<name>[\w-]+)""", re.I)
_COMMENTS = re.compile(r"\w+\.(?:(?:user|reader)[-_]?)?comments?(?:[-_]?(?:list|section|area|thread))?")
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<apart>{APART.replace(' ', '|')})(?=[\s/>])(?:[^>]*>.*?</(?P=apart)\s*>|.*\Z)"
    r"|<(?P<tag>/?[a-z][a-z0-9:-]*)(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.I | re.S)


def _kind(markup: str, tag: str) -> str:
    """A container's tag with its first class or id, as ``div.advert``; other tags as they are."""
    named = _NAMED.search(markup) if tag in CONTAINERS else None
    return f"{tag}.{named['name'].lower()}" if named else tag


def page_pieces(html: str) -> list[tuple[str, str]]:
    """The page as ``(tag, text that follows it)``; elements set apart count as one tag.

    Containers are told apart by class, end tags included, as a page's adverts and parts of
    its article may use the same tag. Blocks of reader comments are set apart.
    """
    pieces, tag, at = [], "", 0
    opened: dict[str, list[str]] = defaultdict(list)
    comments, depth = "", 0  # the tag of a block of comments, and how many of it are open
    for found in _PIECES.finditer(html):
        name = (found["apart"] or found["tag"] or "").lower()
        text = html[at:found.start()]
        at = found.end()
        if comments:
            depth += (name == comments) - (name == f"/{comments}")
            if depth == 0:
                comments = ""
            continue
        if name in CONTAINERS:
            name = _kind(found[0], name)
            opened[name.partition(".")[0]].append(name)
        elif name[1:] in CONTAINERS and opened[name[1:]]:
            name = f"/{opened[name[1:]].pop()}"
        if name or text:
            pieces.append((tag, text))
            tag = name
        kind = name.partition(".")[0]
        if _COMMENTS.fullmatch(name) and re.compile(f"</{kind}", re.I).search(html, at):
            opened[kind].pop()
            comments, depth = kind, 1
    return [*pieces, (tag, "" if comments else html[at:])]


def best_region(pieces: list[tuple[str, str]], weights: dict[str, float]) -> tuple[int, int]:
    """Bounds of the pieces with the highest total of words and tag weights."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, text) in enumerate(pieces):
        total += weights.get(tag, -1.0)
        if total <= 0:
            total, start = 0.0, i
        total += len(text.split())
        if total > best:
            best, region = total, (start, i + 1)
    return region


def region_text(pieces: list[tuple[str, str]]) -> str:
    """The text of pieces, with one space for white space and between blocks."""
    parts = [("" if tag.lstrip("/") in INLINE else " ") + text for tag, text in pieces]
    return " ".join(unescape("".join(parts)).split())


def _article(pieces: list[tuple[str, str]]) -> tuple[int, int] | None:
    """The region that the page's author marked as its only article."""
    tags = [tag for tag, _ in pieces]
    if tags.count("article") != 1 or tags.count("/article") != 1:
        return None
    return tags.index("article"), tags.index("/article")


def learn_tag_weights(pages: list[str], rounds: int = 10) -> dict[str, float]:
    """Fit tag weights so that the best region of each labelled page is its article.

    Whenever the scan picks another region, the tags it took wrongly lose weight and
    those it missed gain. Text outside the article counts threefold meanwhile, so the
    weights keep a margin against longer adverts and menus than the pages hold.
    """
    labelled = [(p, a) for p in map(page_pieces, pages) if (a := _article(p))]
    weights: dict[str, float] = defaultdict(lambda: -1.0)
    for _ in range(rounds):
        wrong = 0
        for pieces, (first, last) in labelled:
            harder = [(tag, text if first <= i < last else f"{text} " * 3)
                      for i, (tag, text) in enumerate(pieces)]
            a, b = best_region(harder, weights)
            if (a, b) != (first, last) and region_text(pieces[a:b]) != region_text(pieces[first:last]):
                wrong += 1
                for tag, _ in pieces[first:last]:
                    weights[tag] += 1
                for tag, _ in pieces[a:b]:
                    weights[tag] -= 1
        if not wrong:
            break
    return dict(weights)


def _extract(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(2):
                pieces = page_pieces(html.as_py() or "")
                a, b = best_region(pieces, weights)
                texts.append(region_text(pieces[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Tag
    weights are learned from at most ``labelled_pages`` pages whose author marked one
    article; pages need no such mark to be read. Character references are decoded,
    white space becomes one space, blocks are joined by one space. Null or wordless
    pages give an empty text; repeated rows are read each.
    """
    sample = pages.where("html ILIKE '%<article%'").select("html").limit(labelled_pages)
    weights = learn_tag_weights([row["html"] for row in sample.collect()])
    return in_arrow(pages.select("page_id", "url", "html"), _extract(weights),
                    "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page and its length in characters."""
    texts = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
