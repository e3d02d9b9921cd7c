"""The main text of web pages: the best-scoring contiguous part.

A page is read as a sequence of words and tags. Words score by the elements that
enclose them, tags score below zero, and one scan finds the contiguous part with
the largest sum. The weights are learned from pages that mark their article;
they then also serve pages that don't. Inside the part, text of elements with a
negative weight is left out. Within a marked article, or else a main element, such
text and tags cost nothing, so that the article stays whole around them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements without readable text, tags and other declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*)>"""
    r"|<[!?][^>]*>|<[/a-z][^<>]*\Z", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
#: Elements inside a line of text; all others separate blocks.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that may enclose others and decide what their text is.
ENCLOSING = frozenset("html head title body main article section div nav header footer aside form dialog "
                      "menu ul ol table figure details".split())
#: Elements, and words in class names, that stand for something other than the article.
OTHER = frozenset("head title nav footer aside form dialog menu ad ads advert advertisement banner "
                  "breadcrumb breadcrumbs comment comments cookie cookies consent newsletter notice "
                  "notices popup promo related share sharing sidebar social sponsored subscribe".split())
DEFAULT, REJECTED, TAG = 1.0, -1.0, -0.1


def parts(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """``(text, tag, enclosing)``: each run of text, then the tag after it.

    ``enclosing`` names the elements around the text with their class names,
    such as ``div.ad``. Unclosed elements end with the one around them.
    """
    stack: list[tuple[str, str]] = []
    at = 0
    for found in _MARKUP.finditer(page):
        yield page[at:found.start()], (found[3] or "").lower(), tuple(key for _, key in stack)
        at = found.end()
        name = (found[3] or "").lower()
        if name not in ENCLOSING:
            continue
        if found[2]:
            opened = [i for i, (n, _) in enumerate(stack) if n == name]
            del stack[opened[-1] if opened else len(stack):]
        elif not found[4].endswith("/"):
            classes = " ".join(_NAMES.findall(found[4])).lower().split()
            stack.append((name, ".".join([name, *classes])))
    yield page[at:], "", tuple(key for _, key in stack)


def default_weight(key: str, within_article: bool = False) -> float:
    """The weight of an element that the labelled pages don't have."""
    name, *classes = key.split(".")
    if name in ("html", "body", "main"):  # their classes describe the page, such as no-sidebar
        return DEFAULT
    words = {w for c in classes for w in re.split(r"[-_]", c)}
    if name in OTHER or words & OTHER or name == "header" and not within_article:
        return REJECTED
    return DEFAULT


def learn_weights(pages: DataFrame, sample: int = 2_000) -> dict[str, float]:
    """Weights of enclosing elements from pages that mark their article.

    The weight is the log odds that a word in the element belongs to the article,
    between -1 and 1. Elements that enclose an article on any page, such as body,
    hold the rest of the page as well and get no weight. Words outside the article
    count for the outermost element that sets them apart from it. At most
    ``sample`` pages are read, those with the lowest hashes; elements seen in
    fewer than five of them get no weight.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside, seen, around = Counter(), Counter(), Counter(), Counter()
        for page in (p for batch in batches for p in batch.column(0).to_pylist()):
            runs, keys, wrappers = [], set(), set()
            for text, _, enclosing in parts(page):
                at = next((i for i, key in enumerate(enclosing) if key.split(".")[0] == "article"), None)
                wrappers.update(enclosing[:at] if at is not None else ())
                if words := len(text.split()):
                    runs.append((words, at, enclosing))
            for words, at, enclosing in runs:
                if at is None:
                    telling = [key for key in enclosing if key not in wrappers][:1]
                else:
                    telling = set(enclosing[at:])
                for key in telling:
                    (outside if at is None else inside)[key] += words
                    keys.add(key)
            seen.update(keys | wrappers)
            around.update(wrappers)
        names = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64())
                                             for c in (inside, outside, seen, around))],
            ["key", "inside", "outside", "pages", "around"])

    labelled = (pages.where(F.lower("html").contains("<article"))
                .select("html", F.xxhash64("html").alias("h")))
    last = labelled.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    labelled = labelled.where(F.col("h") <= F.lit(last)).select("html").distinct()
    rows = (labelled.mapInArrow(count, "key string, inside long, outside long, pages long, around long")
            .groupBy("key").agg(F.sum("inside"), F.sum("outside"), F.sum("pages").alias("n"),
                                F.sum("around").alias("around"))
            .where("n >= 5 AND around = 0").drop("around").collect())
    return {key: max(REJECTED, min(DEFAULT, math.log((i + 0.5) / (o + 0.5)))) for key, i, o, _ in rows}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best part, blocks joined by one space; empty if there is none."""
    runs = list(parts(page or ""))
    marks = {key.split(".")[0] for _, _, enclosing in runs for key in enclosing}
    mark = "article" if "article" in marks else "main"
    pieces, scores = [], []
    known: dict[tuple[str, ...], tuple[float, bool]] = {}
    for text, tag, enclosing in runs:
        if enclosing not in known:
            names = [key.split(".")[0] for key in enclosing]
            # Inside a marked article, only names tell what doesn't belong to it.
            article = "article" in names
            each = [min(DEFAULT if article else weights.get(key, DEFAULT), default_weight(key, article))
                    for key in enclosing]
            inside = mark in names and min(each[:names.index(mark) + 1]) > 0
            known[enclosing] = min([DEFAULT, *each]), inside
        weight, inside = known[enclosing]
        pieces.append((text if weight > 0 else "") + ("" if tag in INLINE else " "))
        # Nothing inside the marked element costs, so a long advert doesn't part the article.
        words = len(text.split()) * weight
        scores.append((max(words, 0.0), 0.0) if inside else (words, TAG))
    best = total = 0.0
    first = 0
    span = (0, 0)
    for i, (words, tag) in enumerate(scores):
        if total <= 0:
            total, first = 0.0, i
        total += words
        if total > best:
            best, span = total, (first, i + 1)
        total += tag
    return " ".join(html.unescape("".join(pieces[slice(*span)])).split())


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``(page_id, url, text)`` for every page; ``html`` may be NULL or cut off anywhere."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), weights) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
