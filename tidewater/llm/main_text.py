"""The main text of web pages.

A page's markup says what most of it is: scripts, menus, headers, footers,
sidebars, notices, adverts, forms and reader comments go, and all text of an
article stays.  Text that is in neither is left open, and the host judges it:
the open texts of all its pages, also of those with an article, make one stream
of tokens, whose sorted suffixes show every run of ``RUN`` tokens that occurs on
several pages.  Those are boilerplate.  What remains of a page's open text
belongs to its main text, unless the article is longer and so stands alone.

A host's suffixes are sorted in parts.  Equal runs have the same least hash over
their short grams, which deals them to the same part however many pages the host
has; a fragment that many pages share is sorted once.

A null or empty page has an empty text.  Repeated rows are copies of one page,
not several, so they do not turn each other into boilerplate.  A null url
counts as a host of its own.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.suffix_dedup import sort_suffixes
from tidewater.session import materialize

RUN = 8
GRAM = 4
PART_BYTES = 1 << 22  # open text whose suffixes are sorted at once

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+)|[^>=]++)*+)(?:>|\Z)|<[a-zA-Z/][^<>]*\Z|[^<]+|<""", re.S)
LABEL = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object"}
# Elements that hold what surrounds a text.
AROUND = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", *SILENT}
# Whole names that pages give to such parts.
NAMED = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
         "popup", "promo", "promoted", "related", "search", "share", "sharing", "sidebar", "social", "sponsored",
         "subscribe", "widget", "contentinfo", "complementary"}
# Such parts may also have a longer name that begins with one of these.
NAMED_FROM = ("ad-", "ads-", "advert-", "comment-", "comments-", "cookie-", "newsletter-", "sidebar-", "sponsored-")
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _is_around(tag: str, attributes: str, in_main: bool) -> tuple[bool, bool]:
    """Does an element hold what surrounds a text, by its tag or by its names?"""
    names = " ".join("".join(found) for found in LABEL.findall(attributes)).lower().replace("_", "-").split()
    return (tag in AROUND or (tag == "header" and not in_main),
            tag not in {"body", "html"} and any(name in NAMED or name.startswith(NAMED_FROM) for name in names))


def blocks(page: str) -> tuple[list[str], list[bool]]:
    """The text blocks of a page that its markup does not rule out, and which of
    them are an article's.  Names rule out no element that turns out to hold the
    page's article."""
    found_blocks: list[tuple[str, bool]] = []
    current: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, around the text by tag, by name, in the main part
    by_tag = by_name = in_main = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(current)).split())
        if text:
            found_blocks.append((text, in_main))
        current.clear()

    position = 0
    while found := TOKEN.match(page, position):
        position = found.end()
        slash, tag, attributes = found.groups()
        if tag is None:
            if not (by_tag or by_name) and (found[0] == "<" or not found[0].startswith("<")):
                current.append(found[0])
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close_block()
        if slash:
            if any(entry[0] == tag for entry in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in EMPTY and not attributes.endswith("/"):
            tagged, named = _is_around(tag, attributes, in_main)
            if tag in MAIN and not any(main for _, main in found_blocks):
                by_name = False  # the elements around the article only look like a sidebar
            stack.append((tag, by_tag or tagged, by_name or (named and tag not in MAIN), in_main or tag in MAIN))
            if tag in SILENT:  # what looks like markup in here is not
                end = re.compile(rf"</{re.escape(tag)}", re.I).search(page, position)
                position = end.start() if end else len(page)
        _, by_tag, by_name, in_main = stack[-1] if stack else ("", False, False, False)
    close_block()
    return [text for text, _ in found_blocks], [is_main for _, is_main in found_blocks]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The article's and the open text of each page, and the tokens of its blocks
    in page order, those of open ones below zero."""
    for batch in batches:
        found = [blocks(page or "") for page in batch.column(2).to_pylist()]
        article, open_ = ([" ".join(text for text, is_main in zip(*page) if is_main == wanted) for page in found]
                          for wanted in (True, False))
        sizes = [[(text.count(" ") + 1) * (1 if is_main else -1) for text, is_main in zip(*page)] if rest else None
                 for page, rest in zip(found, open_)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(article, pa.string()), pa.array(open_, pa.string()),
             pa.array(sizes, pa.list_(pa.int32()))], ["page_id", "url", "article", "open", "sizes"])


def fragments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut each open text where the least gram of its runs changes: key and first
    token of every fragment, its least gram, a hash of it, and its end in the
    tokens of all texts, which come last.  Tokens are hashed with their host, so
    those of different hosts differ."""
    width = RUN - GRAM + 1  # grams in a run
    keys, hosts = batch["key"].to_numpy(), batch["host"].to_numpy().view(np.uint64)
    for row, end, data, offsets in W.chunks(batch["open"]):
        tokens, first = W.word_hashes(data, offsets, W.LETTERS)
        tokens = W.mix(tokens ^ np.repeat(hosts[row:end], np.diff(first)))
        grams, at, begin = W.shingle_hashes(tokens, first, GRAM)
        if len(grams) < width:
            continue
        least = W.slide(grams, width, np.minimum)
        page = np.repeat(np.arange(end - row), np.diff(begin))[:len(least)]
        run = np.arange(len(least))
        last = begin[page + 1] - width  # the page's last run
        chosen = np.flatnonzero((run <= last) & ((run == begin[page]) | np.append(True, least[1:] != least[:-1])))
        size = np.minimum(np.append(chosen[1:], len(least)), last[chosen] + 1) - chosen + RUN - 1
        page, start = page[chosen], at[chosen]
        tokens = tokens.astype(np.uint32)
        yield (keys[row + page], start, start - first[page], least[chosen],
               W.span_hashes(tokens.view(np.uint8), 4 * start, 4 * (start + size)).view(np.int64), start + size, tokens)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each page has which fragment."""
    for batch in batches:
        for key, _, place, _, fragment, _, _ in fragments(batch):
            yield pa.RecordBatch.from_pydict({"key": key, "start": place.astype(np.int32), "fragment": fragment})


def _deal(parts: int):
    """Deal the fragments over ``parts`` by their least gram, equal ones of
    neighbouring pages only once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, _, least, fragment, end, tokens in fragments(batch):
                if not len(key):
                    continue
                order = np.lexsort((key, fragment))
                new = np.flatnonzero(np.append(True, np.diff(fragment[order]) != 0))
                one, whole = order[new], tokens.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "part": (least[one] % np.uint64(parts)).astype(np.int32), "fragment": fragment[one],
                    "first_page": key[one], "last_page": key[order[np.append(new[1:], len(order)) - 1]],
                    "tokens": pa.array([whole[4 * a:4 * b] for a, b in zip(start[one], end[one])], pa.binary())})
    return run


def _repeated(part: pa.Table) -> pa.Table:
    """``(fragment, at)``: where in a fragment a run starts that several pages
    have, from the sorted suffixes of all fragments of the part."""
    part = part.group_by("fragment").aggregate([("tokens", "min"), ("first_page", "min"), ("last_page", "max")])
    texts = part["tokens_min"].to_pylist()
    sizes = np.array([len(tokens) // 4 for tokens in texts])
    ends = np.cumsum(sizes + 1) - 1
    stream = np.zeros(ends[-1] + 1 + RUN, np.int64)  # a zero behind each fragment
    inside = np.ones(ends[-1] + 1, bool)
    inside[ends] = False
    tokens = np.frombuffer(b"".join(texts), np.uint32)
    stream[:len(inside)][inside] = np.unique(tokens, return_inverse=True)[1] + 1
    suffixes = sort_suffixes(stream[:len(inside)], RUN)
    owner = np.searchsorted(ends, suffixes)
    whole = suffixes + RUN <= ends[owner]
    suffixes, owner = suffixes[whole], owner[whole]
    differs = np.zeros(len(suffixes), bool)
    differs[0] = True
    for k in range(RUN):
        differs[1:] |= stream[suffixes[1:] + k] != stream[suffixes[:-1] + k]
    starts = np.flatnonzero(differs)
    several = (np.minimum.reduceat(part["first_page_min"].to_numpy()[owner], starts)
               < np.maximum.reduceat(part["last_page_max"].to_numpy()[owner], starts))[np.cumsum(differs) - 1]
    suffixes, owner = suffixes[several], owner[several]
    return pa.table({"fragment": part["fragment"].to_numpy()[owner],
                     "at": (suffixes - (ends - sizes)[owner]).astype(np.int32)})


def repeated_runs(pages: DataFrame) -> DataFrame:
    """``(fragment, at)``: every run of ``RUN`` tokens that occurs in the open text
    of several pages of a host, as a place in each fragment that holds it."""
    size = pages.agg(F.sum(F.octet_length("open"))).first()[0] or 0
    return (pages.select("key", "host", "open").mapInArrow(
        _deal(1 + size // PART_BYTES), "part int, fragment long, first_page long, last_page long, tokens binary")
        .groupBy("part").applyInArrow(_repeated, "fragment long, at int"))


def joined(article: str, open_: str, sizes: list[int], repeated: np.ndarray) -> str:
    """The main text of a page without the runs of its open text that start at
    ``repeated``."""
    tokens = open_.split(" ")
    kept = np.ones(len(tokens), bool)
    for start in repeated:
        kept[start:start + RUN] = False
    if len(article) > len(" ".join(itertools.compress(tokens, kept))):
        return article
    own, text = article.split(" "), []
    taken = judged = 0
    for size in sizes:
        if size > 0:
            text += own[taken:taken + size]
            taken += size
        else:
            text += itertools.compress(tokens[judged:judged - size], kept[judged:judged - size])
            judged -= size
    return " ".join(text)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [joined(article, open_, sizes, np.array(repeated or [], int)) for article, open_, sizes, repeated in zip(
            *(batch[name].to_pylist() for name in ("article", "open", "sizes", "repeated")))]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every page."""
    read = materialize(pages.select("page_id", "url", "html").mapInArrow(
        _read, "page_id long, url string, article string, open string, sizes array<int>"), "page-blocks")
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.col("url"), F.lit(""))
    open_pages = (read.filter("open != ''").withColumn("host", F.xxhash64(host))
                  .withColumn("key", F.xxhash64("host", "article", "open")))
    # An article that is longer than all open text of its page stands alone in any case.
    alone = F.length("article") > F.length("open")
    judged = open_pages.filter(~alone)
    repeated = (judged.select("key", "host", "open").dropDuplicates(["key"]).mapInArrow(_places, "key long, start int, fragment long")
                .join(repeated_runs(open_pages), "fragment")
                .groupBy("key").agg(F.collect_set(F.col("start") + F.col("at")).alias("repeated")))
    return (read.filter(alone | (F.col("open") == "")).select("page_id", "url", F.col("article").alias("text"))
            .unionByName(judged.join(repeated, "key", "left").select("page_id", "url", "article", "open", "sizes", "repeated")
                         .mapInArrow(_join, "page_id long, url string, text string")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
