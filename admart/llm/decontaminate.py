"""Benchmark decontamination: find test-set passages in training documents with an FM-index per shard.

Each shard of the training texts (a few megabytes) becomes one sequence of
word symbols. Its Burrows-Wheeler transform, kept as a wavelet matrix, answers
how often any word occurs before any row. That is all a backward search needs
to narrow the rows down to the suffixes that begin with a test phrase, for all
phrases at once. Occurrences are located by stepping backwards through the
text to the next sampled suffix position, and merged into removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import ROW, Scratch, numbered
from admart.llm.words import ALNUM, Texts, split_words, text_blocks

#: Every so many positions, the index keeps a suffix's position.
SAMPLED = 8
#: Test texts are searched in blocks of so many bytes, which bounds what executors receive at once.
PHRASE_BYTES = 16 << 20


class Phrases(NamedTuple):
    """Distinct test phrases as symbols, and the items that hold them.

    ``vocabulary`` has the sorted hashes of the test words; symbol k + 1 is its
    k-th word. Rows of ``symbols`` are phrases, filled up with 0 at the end.
    """
    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owner_bounds: np.ndarray
    items: list


def phrases_of(items: list, texts: list[str | None], window: int) -> Phrases:
    """All ``window``-word phrases of the items; an item of fewer words is one phrase."""
    column = pa.array([t or "" for t in texts], pa.large_string())
    rows, owners, vocabulary = [], [], set()
    for block in text_blocks(column):
        words = split_words(block, ALNUM)
        for k, (lo, hi) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            own = words.hashes[lo:hi].tolist()
            vocabulary.update(own)
            for at in range(max(1, len(own) - window + 1) if own else 0):
                rows.append(tuple(own[at:at + window]))
                owners.append(block.first + k)
    found: dict[tuple, set] = {}
    for row, owner in zip(rows, owners, strict=True):
        found.setdefault(row, set()).add(owner)
    vocabulary = np.array(sorted(vocabulary), np.uint64)
    symbols = np.zeros((len(found), window), np.int64)
    for k, row in enumerate(found):
        symbols[k, :len(row)] = np.searchsorted(vocabulary, np.array(row, np.uint64)) + 1
    lists = [sorted(x) for x in found.values()]
    return Phrases(vocabulary, symbols, np.array([len(r) for r in found], np.int64),
                   np.array([o for x in lists for o in x], np.int64), np.cumsum([0, *map(len, lists)]), items)


def suffix_order(text: np.ndarray, symbols: int) -> np.ndarray:
    """The sorted order of all suffixes of ``text``, which ends with 0.

    Zeros separate passages: each counts as smaller than any word and than any
    later zero, so no comparison runs past one.
    """
    bits = max(1, int(symbols).bit_length())
    width = max(1, 62 // bits)
    n = len(text)
    keys = np.zeros(n, np.int64)
    alive = np.ones(n, bool)
    padded = np.concatenate([text, np.zeros(width, text.dtype)])
    for k in range(width):
        keys = (keys << bits) | np.where(alive, padded[k:n + k], 0)
        alive &= padded[k:n + k] > 0
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    rank = np.empty(n, np.int64)
    heads = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    group = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    # Equal so far and no separator seen: not yet in order. With a separator, the earlier position comes first.
    rank[order] = np.where(alive[order], group, np.arange(n))
    tied = np.concatenate([heads[1:], [True]]) & heads
    open_rows = np.flatnonzero(alive[order] & ~tied)
    reach = width
    while len(open_rows):
        at = order[open_rows]
        first, second = rank[at], rank[at + reach]
        local = np.lexsort((at, second, first))
        at, first, second = at[local], first[local], second[local]
        order[open_rows] = at
        heads = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        rank[at] = np.maximum.accumulate(np.where(heads, open_rows, 0))
        tied = np.concatenate([heads[1:], [True]]) & heads
        open_rows = open_rows[~tied]
        reach *= 2
    return order


class FMIndex:
    """Counts and locates word phrases in a text of symbols that ends with 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text, symbols)
        bwt = text[order - 1]  # the row of position 0 gets the closing 0
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.last = bwt
        keep = (order % SAMPLED == 0) | (bwt == 0)  # also where a passage begins, so that no step crosses a separator
        self.kept = np.where(keep, order, -1)
        self.levels = []
        for bit in reversed(range(max(1, int(symbols).bit_length()))):
            ones = (bwt >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), len(bwt) - int(ones.sum())))
            bwt = np.concatenate([bwt[ones == 0], bwt[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def rows_of(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first row, end row) of the phrases that occur."""
        which = np.arange(len(phrases))
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for step in range(phrases.shape[1]):
            going = lengths[which] > step
            symbol = phrases[which, np.maximum(lengths[which] - 1 - step, 0)]
            lo = np.where(going, self.smaller[symbol] + self.rank(symbol, lo), lo)
            hi = np.where(going, self.smaller[symbol] + self.rank(symbol, hi), hi)
            some = lo < hi
            which, lo, hi = which[some], lo[some], hi[some]
        return which, lo, hi

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows begin."""
        found = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            known = self.kept[rows] >= 0
            found[open_[known]] = self.kept[rows[known]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.rank(symbol, rows)
            steps += 1
        return found


def _symbols(texts: Texts, phrases: Phrases):
    """The block's words, its text of symbols, and the word number of every symbol.

    A run of words that no test item has, and the end of a document, become one separator.
    """
    words = split_words(texts, ALNUM)
    vocabulary = phrases.vocabulary
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == words.hashes)
    document = np.searchsorted(words.bounds, known, "right")
    gap = np.ones(len(known), bool)
    gap[1:] = (known[1:] != known[:-1] + 1) | (document[1:] != document[:-1])
    place = np.arange(len(known)) + np.cumsum(gap)
    text = np.zeros(len(known) + int(gap.sum()) + 1, np.int64)
    text[place] = at[known] + 1
    source = np.zeros(len(text), np.int64)
    source[place] = known
    return words, text, source


def search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """(doc_id, n_words, items, spans) for every document, against one block of test phrases."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def spans_of(covered: np.ndarray) -> list[dict]:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
        return [{"first_word": a, "end_word": b} for a, b in edges.reshape(-1, 2).tolist()]

    def run(batches: Iterator[pa.RecordBatch]):
        known = shared.value
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                items, spans = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
                words, text, source = _symbols(texts, known) if len(known.vocabulary) else (split_words(texts, ALNUM), [], [])
                if len(text) > 1:
                    index = FMIndex(text, len(known.vocabulary))
                    which, lo, hi = index.rows_of(known.symbols, known.lengths)
                    times = hi - lo
                    rows = np.repeat(lo - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
                    phrase = np.repeat(which, times)
                    first = source[index.positions(rows)]
                    change = np.zeros(len(words.hashes) + 1, np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + known.lengths[phrase], -1)
                    covered = np.cumsum(change[:-1]) > 0
                    owner = np.searchsorted(words.bounds, first, "right") - 1
                    for k, p in np.unique(np.stack([owner, phrase], axis=1), axis=0).tolist():
                        items[k] += known.owners[known.owner_bounds[p]:known.owner_bounds[p + 1]].tolist()
                    for k in np.unique(owner).tolist():
                        items[k] = sorted({known.items[i] for i in items[k]})
                        spans[k] = spans_of(covered[words.bounds[k]:words.bounds[k + 1]])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "n_words": pa.array(np.diff(words.bounds).astype(np.int64)),
                    "items": pa.array(items, pa.list_(pa.int64())),
                    "spans": pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, items array<long>, spans array<struct<first_word: long, end_word: long>>")


def _merge(left, span):
    """Add a span, in order of its first word, to a list of separate spans."""
    last = F.element_at(left, -1)
    joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
    return F.when((F.size(left) > 0) & (F.get(left, F.size(left) - 1)["end_word"] >= span["first_word"]),
                  F.concat(F.slice(left, 1, F.greatest(F.size(left) - 1, F.lit(0))), F.array(joined))) \
        .otherwise(F.concat(left, F.array(span)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans) for every row of ``docs`` (doc_id long, text).

    ``benchmark`` has ``item_id`` (long) and ``text``. A phrase is ``window``
    consecutive words of an item, or all words of a shorter one. ``spans`` are
    the merged word ranges that occurrences of phrases cover, ``n_hit`` their
    words, and ``items`` the ids of the items found. Null texts have no words;
    items without an id are left out. A larger benchmark is searched block by
    block, with one pass over the documents for each.
    """
    results, items, texts, size = [], [], [], 0
    scratch = rows = None
    for row in benchmark.where("item_id is not null").select("item_id", "text").toLocalIterator():
        if items and size + len(row.text or "") > phrase_bytes:
            if rows is None:
                # Blocks' results are merged by row: a doc_id may be repeated or null.
                scratch = Scratch(docs.sparkSession, "decontaminate")
                rows = numbered(docs.select("doc_id", "text"), scratch)
                docs = rows.select(F.col(ROW).alias("doc_id"), "text")
            results.append(scratch.keep(search(docs, phrases_of(items, texts, window))))
            items, texts, size = [], [], 0
        items.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
    found = search(docs, phrases_of(items, texts, window))
    if results:
        found = scratch.keep(found)
        for more in results:
            found = found.union(more)
        first = F.sort_array(F.flatten(F.collect_list("spans")))
        empty = F.slice(first, 1, 0)
        found = found.groupBy(F.col("doc_id").alias(ROW), "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.aggregate(first, empty, _merge).alias("spans"))
        found = found.join(rows.select(ROW, "doc_id"), ROW)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "spans")
