"""Main text of web pages, told from boilerplate with a suffix array per host.

Elements whose tag or class says what they are need no evidence: menus, adverts,
forms and the like go, and the text of articles is main text. But much of a page
has no such mark, and sites also paste their notices into articles. So pages of
one host are read together: their word streams are concatenated and their
suffixes sorted, and equal passages lie next to each other. A passage that stands
outside the articles of several pages is boilerplate. The words it covers are
removed everywhere, inside articles too, and the unique runs stay. Passages that
only articles share are text. Menus and footers are no evidence, as they quote
headlines and first lines.

The pages of a large host are dealt out to several groups. The passages around
their articles are first counted over the whole host, and those found often
enough join each group's streams.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.decontaminate import suffix_order
from admart.llm.grouped import whole_groups
from admart.llm.host_reputation import host_of
from admart.llm.storage import Scratch

#: Pages and bytes of a host that are read together; larger hosts are dealt out by page, after their passages are counted.
GROUP_PAGES = 500
GROUP_BYTES = 16 << 20

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("head nav footer aside form button select menu dialog iframe object header".split())
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
UNWANTED = re.compile(r"(?:^|[^a-z])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|sidebar|cookies?|consent|notice|comments?|disqus|"
                      r"share|social|related|newsletter|subscribe|popup|modal|menu|nav\w*|breadcrumbs?|footer)(?:[^a-z]|$)", re.I)


class Block(NamedTuple):
    """A run of text, and whether it lies in an article."""
    text: str
    article: bool


def blocks_of(page: str) -> list[Block]:
    """The visible blocks of a page in order, without elements that are never main text.

    Character references are decoded and white space within a block is one space.
    """
    found: list[Block] = []
    parts: list[str] = []
    dropped: list[str] = []  # open elements of a dropped one
    articles = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, articles > 0))
        parts.clear()

    at = 0
    for m in TOKEN.finditer(page):
        if not dropped:
            parts.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            if name in dropped:
                del dropped[len(dropped) - 1 - dropped[::-1].index(name):]
            elif not dropped and name not in INLINE:
                close()
                articles -= articles > 0 and name in ("article", "main")
            continue
        unwanted = any(UNWANTED.search(r[1]) for r in ROLE.finditer(m[4])) if m[4] else False
        if name in ("article", "main") and not unwanted:
            if not dropped:
                close()
            dropped.clear()  # what was left open before an article doesn't hold it
            articles += 1
        elif dropped:
            if name == dropped[0]:
                dropped.append(name)
        elif name not in VOID and name != "body" and name != "html" and (
                unwanted or name in FURNITURE and not (name == "header" and articles)):
            close()
            dropped.append(name)
        elif name not in INLINE:
            close()
    if not dropped:
        parts.append(page[at:])
    close()
    return found


class Stream(NamedTuple):
    """The visible words of a page, and which of them stand outside its articles."""
    words: list[str]
    outside: np.ndarray


def stream_of(blocks: list[Block]) -> Stream:
    words = [b.text.split(" ") for b in blocks]
    return Stream([w for own in words for w in own], np.repeat(np.array([not b.article for b in blocks], bool), [len(own) for own in words]))


def windows_outside(stream: Stream, length: int) -> np.ndarray:
    """The words at which a passage begins that lies outside articles as a whole."""
    inside = np.concatenate([[0], np.cumsum(~stream.outside)])
    return np.flatnonzero(inside[length:] == inside[:-length]) if len(stream.words) >= length else np.empty(0, np.int64)


def repeated_words(streams: list[Stream], length: int, pages: int, known: list[str] = ()) -> list[np.ndarray]:
    """Per stream, which words lie in a boilerplate passage.

    That is one of ``length`` words that stands outside the articles of at least
    ``pages`` streams, or one of those ``known`` to do so over the whole host.
    """
    codes: dict[str, int] = {}
    words = [s.words for s in streams] + [passage.split(" ") for passage in known]
    text = np.array([c for own in words for c in (*(codes.setdefault(w, len(codes) + 1) for w in own), 0)], np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(own) + 1 for own in words])])
    covered = np.zeros(len(text) + 1, np.int64)
    evidence = np.zeros(len(text), bool)
    for lo, stream in zip(bounds.tolist(), streams):
        evidence[lo + windows_outside(stream, length)] = True
    evidence[bounds[len(streams):-1]] = True
    if evidence.any():
        order = suffix_order(text, len(codes))
        padded = np.concatenate([text, np.zeros(length, np.int64)])
        whole, same = np.ones(len(order), bool), np.ones(len(order), bool)
        same[0] = False
        for k in range(length):
            word = padded[order + k]
            whole &= word > 0
            same[1:] &= word[1:] == word[:-1]
        run = np.cumsum(~same)
        owner = np.searchsorted(bounds, order, "right") - 1
        counts = whole & evidence[order]
        pairs = np.unique(run[counts] * len(words) + owner[counts])
        weight = np.where(pairs % len(words) < len(streams), 1, pages)
        often = np.bincount(pairs // len(words), weights=weight, minlength=run[-1] + 1) >= pages
        hit = order[whole & often[run]]
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + length, -1)
    inside = np.cumsum(covered) > 0
    return [inside[a:b - 1] for a, b in zip(bounds[:len(streams)], bounds[1:len(streams) + 1], strict=True)]


def main_texts(pages: list[str], length: int, least_pages: int, known: list[str] = ()) -> list[tuple[str, int]]:
    """(main text, boilerplate words) of pages of one host, with the passages ``known`` to be boilerplate there."""
    blocks = [blocks_of(p) for p in pages]
    out = []
    for page, repeated in zip(blocks, repeated_words([stream_of(page) for page in blocks], length, least_pages, known), strict=True):
        marked = any(b.article for b in page)
        at, kept = 0, []
        for block in page:
            words = block.text.split(" ")
            if block.article == marked:
                covered = repeated[at:at + len(words)]
                kept.append(" ".join(w for w, r in zip(words, covered, strict=True) if not r) if covered.any() else block.text)
            at += len(words)
        out.append((" ".join(filter(None, kept)), int(np.count_nonzero(repeated))))
    return out


def host_passages(pages: DataFrame, length: int, least_pages: int) -> DataFrame:
    """(host, passage): the passages that stand outside the articles of ``least_pages`` pages of a host.

    ``pages`` has host and the compressed html. Only what surrounds the articles is counted.
    """

    def run(batches):
        for batch in batches:
            counts: Counter = Counter()
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                stream = stream_of(blocks_of(zlib.decompress(page.as_buffer()).decode()))
                counts.update({(host, " ".join(stream.words[k:k + length])) for k in windows_outside(stream, length).tolist()})
            yield pa.record_batch({"host": pa.array([h for h, _ in counts], pa.int64()), "passage": pa.array([p for _, p in counts], pa.string()),
                                   "pages": pa.array(counts.values(), pa.int64())})

    return pages.select("host", "html").mapInArrow(run, "host long, passage string, pages long") \
        .groupBy("host", "passage").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= least_pages).select("host", "passage")


def extract_main_text(pages: DataFrame, length: int = 6, least_pages: int = 3) -> DataFrame:
    """(page_id, url, text, repeated_words) for every row of ``pages`` (page_id long, url, html).

    The text is that of the articles, or all visible text of a page without one, less
    passages of ``length`` words or more that stand outside the articles of
    ``least_pages`` pages of the host. Null pages are empty; pages without a
    host are read together. ``repeated_words`` counts the words of such passages
    anywhere in the visible text.
    """
    def packed(batches):
        for batch in batches:
            bodies = [zlib.compress((page or "").encode(), 3) for page in batch.column("html").to_pylist()]
            yield batch.drop_columns(["html"]).append_column("html", pa.array(bodies, pa.binary()))

    # Pages travel compressed. The size is taken before, from the table itself.
    host = F.xxhash64(host_of(F.col("url")))
    rows = pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(packed, "page_id long, url string, host long, html binary")
    parts = F.greatest(F.ceil(F.count("*") / GROUP_PAGES), F.ceil(F.sum(F.length("html")) / GROUP_BYTES), F.lit(1))
    # Stored, this table has a known size: while it is small, the join sends it to the pages and not the pages around.
    large = Scratch(pages.sparkSession, "main-text").keep(
        pages.groupBy(host.alias("host")).agg(parts.alias("parts")).where("parts > 1"))
    parted = rows.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)).cast("long")))
    rows = parted.select(F.xxhash64("host", "part").alias("grp"), "page_id", "url", "html", F.lit(None).cast("string").alias("passage"))
    if not large.isEmpty():
        known = host_passages(parted.where("parts > 1"), length, least_pages).join(large, "host") \
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))
        rows = rows.unionByName(known.select(F.xxhash64("host", "part").alias("grp"), "passage"), allowMissingColumns=True)

    def run(batches):
        for table, bounds in whole_groups(batches, "grp"):
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                group = table.slice(lo, hi - lo)
                passage = group.column("passage")
                some = group.filter(passage.is_null())
                if not some.num_rows:
                    continue
                found = main_texts([zlib.decompress(x).decode() for x in some.column("html").to_pylist()], length, least_pages,
                                   passage.drop_null().to_pylist())
                yield from pa.table({"page_id": some.column("page_id"), "url": some.column("url"), "text": pa.array([t for t, _ in found], pa.string()),
                                     "repeated_words": pa.array([n for _, n in found], pa.int64())}).to_batches()

    return rows.repartition("grp").sortWithinPartitions("grp").mapInArrow(run, "page_id long, url string, text string, repeated_words long")
