"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from admart.llm.near_duplicates import near_duplicates


def brute_force(rows, width, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc_id] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("node_docs", [2000, 8])
def test_groups_equal_brute_force(spark, node_docs):
    rng = random.Random(5)
    texts = [None, "", " \t ", "one", "ONE", "one two three", "One  two\nthree", "Ünë zwei drei vier fünf sechs"]
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    texts += [edited(rng, base, rng.randrange(12)) for _ in range(70)]
    texts += [" ".join(base)] * 5
    passage = " ".join(f"p{k}" for k in range(40))
    texts += [passage + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(30)) for _ in range(25)]
    texts.append(" ".join(f"long{k % 7919}" for k in range(60_000)))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component string, grp int")
    out = near_duplicates(df.repartition(3), percent=85, node_docs=node_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == brute_force(rows, 5, 85)
    assert len(out) == len(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)]
    out = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in out) == \
        [(0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]
