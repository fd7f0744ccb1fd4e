"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is a sequence of words and tags. Words score by the part of the page that
holds them and tags score against, both by weights learned from labelled pages:
those that mark their article with an ``<article>`` element. One linear scan
finds the contiguous stretch with the highest sum. Menus, forms, scripts and
the like inside that stretch are left out, and those that merely interrupt an
article don't count against it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.annotate import annotate
from bazaar.llm.store import map_batches
from bazaar.session import table_path

# About so many labelled pages are used for training at most.
TRAINING_PAGES = 5_000

# As in browsers, a quote in a tag matters only right after "=", and a tag that is
# never closed takes the rest of the page. No part is read twice, however broken the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|template|iframe|svg)\b(?P<rest>[^>]*)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.IGNORECASE)

# Elements that hold parts of a page.
_PARTS = set(
    "html head body title main article section header footer nav aside div form ul ol dl table menu dialog figure"
    " button select fieldset details".split()
)
# Elements that end a block of text where they begin and end.
_BLOCKS = _PARTS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption option summary".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Parts that are never main text, by element and by their class, id or role.
_ASIDE = set("head title nav aside footer form button select menu dialog fieldset".split())
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer login menu modal nav navbar navigation newsletter notice notices popup promo related respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words after such a name that only say what holds it, as in "comments-area".
_HOLDERS = set("area articles bar block box buttons container form inner links list posts section slot unit wrap wrapper".split())
# Words before such a name that tell how the page is laid out, as in "no-sidebar" or "elementor-widget".
_LAYOUT = set("elementor has have hide no non not one two with without".split())
# Elements that hold the main text whatever their names say.
_MAIN = set("html body main article".split())


class PageModel(NamedTuple):
    """Scores of a word by the part that holds it, and of a tag by its name.

    Both are kept apart for what is aside and what isn't, so that a list in a menu
    says nothing about other lists.
    """

    word: dict[tuple[str, bool], float]
    tag: dict[tuple[str, bool], float]


class Part(NamedTuple):
    tag: str
    name: str
    aside: bool
    in_article: bool
    # Number of the part itself or, for one that is aside, of the part it interrupts.
    host: int


_PAGE = Part("", "", False, False, 0)


def _names_aside(name: str) -> bool:
    """Whether a class, id or role names an aside, not just a layout or state that has to do with one."""
    words = re.findall("[a-z]+", name)
    if not words:
        return False
    held = words[0] in _ASIDE_NAMES and _HOLDERS.issuperset(words[1:])
    return held or (words[-1] in _ASIDE_NAMES and _LAYOUT.isdisjoint(words))


def _enter(parent: Part, tag: str, attributes: str, number: int) -> Part:
    whole = {name for m in _NAMES.findall(attributes) for name in m.lower().strip("\"'").split()}
    names = {w for name in whole for w in re.split(r"[^a-z0-9]+", name) if w}
    # The heading of an article is part of it, that of a page isn't. Nothing around <main> makes it an aside.
    aside = tag != "main" and (
        parent.aside
        or tag in _ASIDE
        or (tag not in _MAIN and any(map(_names_aside, whole)))
        or (tag == "header" and not parent.in_article)
    )
    return Part(tag, ".".join([tag, *sorted(names)]), aside, parent.in_article or tag == "article", parent.host if aside else number)


def page_tokens(page: str):
    """The page's texts and tags in order, each as (text or None, tag, part)."""
    parts, opened = [_PAGE], Counter()
    for m in _TOKEN.finditer(page):
        if (text := m["text"]) is not None:
            yield text, "", parts[-1]
        elif tag := (m["tag"] or "").lower():
            if tag in _PARTS and m["close"]:
                yield None, tag, parts[-1]
                while opened[tag]:
                    closed = parts.pop().tag
                    opened[closed] -= 1
                    if closed == tag:
                        break
            else:
                if tag in _PARTS and not m["attributes"].endswith("/"):
                    parts.append(_enter(parts[-1], tag, m["attributes"], m.end()))
                    opened[tag] += 1
                yield None, tag, parts[-1]


def _count_parts(batches):
    for batch in batches:
        counts: Counter = Counter()
        for page in batch.column("html").to_pylist():
            for text, tag, part in page_tokens(page):
                inside = part.in_article and not part.aside
                if text is None:
                    counts["tag", tag, part.aside, inside] += 1
                elif words := len(text.split()):
                    counts["word", part.name, part.aside, inside] += words
        kinds, names, aside, inside = zip(*counts) if counts else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(kinds, pa.string()),
                pa.array(names, pa.string()),
                pa.array(aside, pa.bool_()),
                pa.array(inside, pa.bool_()),
                pa.array(list(counts.values()), pa.int64()),
            ],
            names=["kind", "name", "aside", "inside", "n"],
        )


def train(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> PageModel:
    """Learn scores from the pages that have exactly one ``<article>`` element.

    About ``max_pages`` of them are used, chosen by a hash of the page. Without
    any, every part's words count the same.
    """
    labelled = pages.select("html").where(F.regexp_count("html", F.lit(r"(?i)<article\b")) == 1)
    share = min(1.0, max_pages / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    counted = map_batches(sample, _count_parts, "kind string, name string, aside boolean, inside boolean, n long")
    counts: dict[tuple, list[int]] = {}
    # Names of parts in a bounded sample of pages.
    for r in counted.groupBy("kind", "name", "aside", "inside").agg(F.sum("n").alias("n")).collect():
        counts.setdefault((r.kind, (r.name, r.aside)), [0, 0])[r.inside] += r.n
    odds = {key: math.log((inside + 0.5) / (outside + 0.5)) for key, (outside, inside) in counts.items()}
    # Words count one at most; a tag never counts for the text around it.
    return PageModel(
        {key: max(-5.0, min(1.0, x)) for (kind, key), x in odds.items() if kind == "word"},
        {key: max(-1.0, min(-0.01, x)) for (kind, key), x in odds.items() if kind == "tag"},
    )


def main_text(page: str | None, model: PageModel) -> str:
    """The main text of one page, its blocks joined by line ends."""
    tokens = list(page_tokens(page or ""))
    # Per part, how many more words are its own than stand in boxes that interrupt it.
    surplus: Counter = Counter()
    for text, _, part in tokens:
        if text is not None:
            surplus[part.host] += len(text.split()) * (-1 if part.aside else 1)
    best, run, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, (text, tag, part) in enumerate(tokens):
        if part.aside and (part.in_article or surplus[part.host] > 0):
            continue
        if part.in_article:
            # The page itself says that this is its article.
            run += len((text or "").split())
        elif text is None:
            run += model.tag.get((tag, part.aside), -0.1)
        else:
            weight = model.word.get((part.name, part.aside), 1.0)
            run += len(text.split()) * (min(weight, -1.0) if part.aside else weight)
        if run <= 0:
            run, begin = 0.0, i + 1
        elif run > best:
            best, region = run, (begin, i + 1)
    blocks = [[]]
    for text, tag, part in tokens[slice(*region)]:
        if tag in _BLOCKS:
            blocks.append([])
        elif tag == "br":
            blocks[-1].append(" ")
        elif text is not None and not part.aside:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, model: PageModel, carry: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``; empty for NULL and for pages without one."""

    def compute(values: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(v.as_py(), model) for v in values], pa.string())]

    return annotate(pages, "html", compute, "text string", carry)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    found = extract(pages, train(pages), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
