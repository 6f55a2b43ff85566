"""Benchmark leaks against a plain search for every phrase."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from admart.llm.decontaminate import FMIndex, find_leaks, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def brute_force(docs, items, window):
    phrases = []
    for item, text in items:
        words = words_of(text)
        phrases += [(item, words[k:k + window]) for k in range(max(1, len(words) - window + 1)) if words]
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if words[k:k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def test_suffixes_and_positions():
    rng = np.random.default_rng(3)
    for symbols in (1, 2, 40, 2**20):
        text = rng.integers(0, symbols + 1, 300)
        text[100:140] = text[200:240] = 1
        text = np.append(text, 0)
        passage = lambda k: (text[k:k + int(np.argmin(text[k:] > 0))].tolist(), k)
        assert sorted(range(len(text)), key=lambda k: [*[(x, 0) for x in passage(k)[0]], (0, k)]) == \
            suffix_order(text, symbols).tolist()
        index = FMIndex(text, symbols)
        order = suffix_order(text, symbols)
        assert index.positions(np.arange(len(text))).tolist() == order.tolist()


@pytest.mark.parametrize("phrase_bytes", [16 << 20, 60])
def test_leaks_equal_brute_force(spark, phrase_bytes):
    rng = random.Random(2)
    line = lambda n, v=9: " ".join(f"w{rng.randrange(v)}" for _ in range(n))
    items = [(k, line(n)) for k, n in enumerate([3, 4, 9, 15, 6, 1])] + [(7, None), (8, ""), (9, "Ünique-Wörds 42"), (9, line(7))]
    docs = [(k, line(rng.randrange(200))) for k in range(40)]
    docs += [(90, None), (91, ""), (92, "x ÜNIQUE, wörds! 42 y Ünique wörds 42"), (93, items[3][1].upper() + " end"),
             (94, "w1 " * 30_000)]
    out = find_leaks(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int").repartition(3),
                     spark.createDataFrame(items, "item_id long, text string"), 5, phrase_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in out} == brute_force(docs, items, 5)
    assert all(r.n_hit == sum(s.end_word - s.first_word for s in r.spans) for r in out)


@pytest.mark.parametrize("phrase_bytes", [16 << 20, 5])
def test_repeated_and_missing_ids(spark, phrase_bytes):
    docs = [(1, "a b c"), (1, "a b c"), (1, "x y z"), (None, "a b c"), (None, "x y z"), (None, "x y z")]
    items = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "q r")], "item_id long, text string")
    out = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items, 2, phrase_bytes).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, sorted(r["items"])) for r in out) == \
        [(0, 3, 0, []), (0, 3, 0, []), (0, 3, 3, [1, 2]), (1, 3, 0, []), (1, 3, 3, [1, 2]), (1, 3, 3, [1, 2])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r)[:3] for r in find_leaks(docs, items.limit(0)).collect()] == [(1, 2, 0)]
    assert find_leaks(docs.limit(0), items).collect() == []
