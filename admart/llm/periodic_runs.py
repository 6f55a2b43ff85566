"""Stretches of text that repeat themselves: the same few words over and over, at least four times.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, as long as it can be, with the smallest such period. Runs are found by
seeds on diagonals, where the diagonal of lag q holds the pairs of words i and
i + q of one document:

* A run of period q that repeats four times agrees with itself over 3q words of
  diagonal q. So any k words with k <= 3q occur at its start and again q later,
  and with k >= q they occur nowhere between. Periods from k/2 up to k
  therefore need an index of k-grams only, for k = 4, 8, 16 and so on (k = 4
  also covers the smaller ones).
* In the index, each k-gram and its next occurrence in the document are a seed,
  if their lag is among these periods. Only words whose k-gram occurs again are
  candidates for the next, twice as long one, so common texts drop out early.
* A seed is extended both ways, word by word, unless the table of its lag says
  that an earlier extension has covered it.

Words are compared by 64-bit hashes, in numpy, for some megabytes of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from admart.llm.words import SPACED, Texts, Words, mix, split_words, text_blocks

#: Repeats that make a run, and words that it has at least.
REPEATS = 4
LEAST_WORDS = 6
_SHORTEST_GRAM = 4
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _doubled(names: np.ndarray, width: int) -> np.ndarray:
    """Names of grams of twice the width, from those that begin at every word."""
    return mix(names[:-width] * _PAIR + mix(names[width:]))


def _seeds(hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of seeds, by place, for each width of grams; ``doc`` numbers the document of every word."""
    width = 1
    names = hashes
    places = np.arange(len(hashes))
    while len(places):
        while width < _SHORTEST_GRAM:
            names, width = _doubled(names, width), 2 * width
        places = places[places < len(names)]
        places = places[doc[places] == doc[places + width - 1]]
        order = places[np.lexsort((places, names[places], doc[places]))]
        again = (names[order[1:]] == names[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
        at, lag = order[:-1][again], (order[1:] - order[:-1])[again]
        fits = (lag < width) & ((lag >= width // 2) | (width == _SHORTEST_GRAM))
        sort = np.argsort(at[fits])
        yield at[fits][sort], lag[fits][sort]
        repeated = np.zeros(len(order), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        places = np.sort(order[repeated])
        if len(names) <= width:
            return
        names, width = _doubled(names, width), 2 * width


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the start of both."""
    n, size, done = min(len(left), len(right)), 64, 0
    while done < n:
        end = min(done + size, n)
        differ = left[done:end] != right[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, size = end, 2 * size
    return n


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs, as rows of (text, start, length, period), sorted; ``bounds`` tells which words each text has."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs = []
    for places, lags in _seeds(hashes, doc):
        # Neighbouring seeds of one lag lie on one stretch, of which the first is enough.
        first = np.ones(len(places), bool)
        first[1:] = (places[1:] != places[:-1] + 1) | (lags[1:] != lags[:-1])
        covered: dict[int, int] = {}
        for place, lag in zip(places[first].tolist(), lags[first].tolist()):
            if place < covered.get(lag, 0):
                continue
            lo, hi = int(bounds[doc[place]]), int(bounds[doc[place] + 1])
            start = place - _agreeing(hashes[lo:place][::-1], hashes[lo:place + lag][::-1])
            end = place + lag + _agreeing(hashes[place:hi - lag], hashes[place + lag:hi])
            covered[lag] = end - lag
            if end - start >= max(LEAST_WORDS, REPEATS * lag):
                runs.append((doc[place], start - lo, end - start, lag))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _join(texts: Texts, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every text joined by single spaces, as bytes, and the texts' bounds in them."""
    starts, ends = words.starts[keep], words.ends[keep]
    number = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    last = np.zeros(len(starts) + 1, bool)
    last[number[1:][np.diff(number) > 0] - 1] = True
    last = last[:-1]
    # Every word takes along the white space behind it, but for a text's last.
    length = ends - starts + ~last
    done = np.concatenate([[0], np.cumsum(length)])
    joined = texts.data[np.repeat(starts - done[:-1], length) + np.arange(done[-1])]
    joined[done[1:][~last] - 1] = 0x20
    return joined, done[number]


def _run_texts(texts: Texts) -> tuple[pa.Array, pa.Array, np.ndarray]:
    words = split_words(texts, SPACED, lower=False)
    runs = find_runs(words.hashes, words.bounds)
    keep = np.ones(len(words.hashes), bool)
    for text, start, length, period in runs.tolist():
        first = words.bounds[text] + start
        keep[first + period:first + length] = False
    joined, bounds = _join(texts, words, keep)
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
    columns = [pa.array(runs[:, i]) for i in (1, 2, 3)]
    of_text = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(of_text), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return listed, collapsed.cast(pa.string()), np.diff(words.bounds)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every document.

    ``runs`` lists (start, length, period) in words, by start, then period.
    ``collapsed`` is the text with each run cut down to its first period, and
    single spaces between words. A null or empty text has no words, no runs and
    an empty collapsed text.
    """

    def run(batches):
        for batch in batches:
            row = 0
            for texts in text_blocks(batch.column("text")):
                runs, collapsed, n_words = _run_texts(texts)
                ids = batch.column("doc_id").slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words), runs, collapsed],
                                                 ["doc_id", "n_words", "runs", "collapsed"])
                row += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
