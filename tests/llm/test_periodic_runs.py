"""Runs against a search of every period at every word, and the collapsed text against its definition."""

from __future__ import annotations

import random

from admart.llm.periodic_runs import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            if words[start] != words[start + period]:
                start += 1
                continue
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start:start + length]
            smallest = next(q for q in range(1, period + 1) if stretch[q:] == stretch[:-q])
            if smallest == period and length >= max(6, 4 * period):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words: list[str], runs) -> str:
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def test_runs_equal_brute_force(spark):
    draw = random.Random(7)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é ü é ü é ü é ü é", "a b a b a b c a b a b a b a b",
             "x " * 5000 + "y"]
    for _ in range(300):
        words = []
        while len(words) < draw.randint(1, 120):
            unit = [draw.choice("abc") for _ in range(draw.randint(1, 14))]
            words += unit * draw.choice([1, 1, 2, 4, 5, 7])
            words = words[:-draw.randint(1, 3)] or words
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert (got[i].n_words, got[i].collapsed) == (len(words), plain_collapsed(words, runs))


def test_long_periods_and_repeated_passages(spark):
    """A period of hundreds of words is found; a passage that comes back after other text is no run."""
    unit = [f"w{i}" for i in range(777)]
    far = " ".join(unit + ["between"] + unit + ["again"] + unit + ["once"] + unit)
    docs = spark.createDataFrame([(1, " ".join(["lead"] + unit * 4 + ["w0", "tail"])), (2, far)], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert got == {1: [(1, 4 * 777 + 1, 777)], 2: []}


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
