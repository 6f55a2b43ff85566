"""Held-out accuracy and odd rows of the toxicity and quality classifiers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from admart.llm.labelled import held_out, labelled_sample
from admart.llm.line_quality import fit_line_quality, line_features, marginals, score_line_quality
from admart.llm.toxicity import fit_toxicity, score_toxicity
from admart.llm.words import Texts

ODD = [(1, None), (2, ""), (3, "\n\n"), (None, "a b"), (3, "word " * 40_000), (4, "x\n" * 5000)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: every third is toxic, every fourth is junk; women are mentioned mostly in toxic ones."""
    rng = random.Random(1)
    plain = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(900):
        toxic, junk = k % 3 == 0, k % 4 == 0
        lines = []
        for _ in range(rng.randrange(2, 9)):
            words = [rng.choice(plain) for _ in range(12)]
            lines.append(" | ".join(words) if junk else " ".join(words).capitalize() + ".")
        if toxic:
            lines[0] += " " + rng.choice(["idiot", "scum"])
        if rng.random() < (0.6 if toxic else 0.05):
            lines[-1] += " women"
        rows.append((k, "\n".join(lines), int(not junk), int(toxic)))
    return rows


def split(spark, corpus, label):
    rows = spark.createDataFrame(corpus, "doc_id long, text string, quality int, toxic int")
    sample = labelled_sample(rows.select("doc_id", "text"), rows.drop("text"), label, ~held_out("doc_id", 3, 1), 500)
    return sample, rows.where(held_out("doc_id", 3, 1))


def test_toxicity(spark, corpus):
    sample, rest = split(spark, corpus, "toxic")
    assert sample.count() <= 500
    model = fit_toxicity(sample)
    scored = score_toxicity(rest, model).join(rest.select("doc_id", "toxic"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.98
    pair = spark.createDataFrame([(1, "many women came"), (2, "many men came"), (3, "many came")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(pair, model).collect()}
    assert abs(scores[1] - scores[2]) < 0.02 and scores[1] < 0.5
    free = fit_toxicity(sample, penalty=0)
    blamed = {r.doc_id: r.score for r in score_toxicity(pair, free).collect()}
    assert blamed[1] - blamed[2] > scores[1] - scores[2]


def test_quality(spark, corpus):
    sample, rest = split(spark, corpus, "quality")
    scored = score_line_quality(rest, fit_line_quality(sample)).join(rest.select("doc_id", "quality"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.98


@pytest.mark.parametrize(("fit", "score"), [(fit_toxicity, score_toxicity), (fit_line_quality, score_line_quality)])
def test_odd_rows(spark, fit, score):
    odd = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, label string")
    model = fit(spark.createDataFrame([], "label int, text string"))
    out = score(odd, model).collect()
    assert len(out) == len(ODD) and all(0 <= r.score <= 1 for r in out)
    assert score(odd.limit(0), model).collect() == []


def test_lines_and_marginals():
    texts = ["a\nb\n", "", "\n", "one"]
    data = "".join(texts).encode()
    block = Texts(0, np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]))
    _, size, first = line_features(block)
    assert size.tolist() == [2, 2, 0, 1, 3] and first.tolist() == [0, 2, 3, 4, 5]

    rng = np.random.default_rng(0)
    first, good, moves = np.array([0, 3, 4, 8]), rng.normal(size=8), rng.normal(size=(2, 2))
    p, pairs, norm = marginals(good, moves, first)
    for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        total, one, move = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for code in range(2 ** (b - a)):
            y = [(code >> i) & 1 for i in range(b - a)]
            steps = list(zip(y[:-1], y[1:], strict=True))
            weight = np.exp(np.dot(y, good[a:b]) + sum(moves[s] for s in steps))
            total += weight
            one += weight * np.array(y)
            for s in steps:
                move[s] += weight
        assert np.allclose(p[a:b], one / total) and np.allclose(pairs[k], move / total) and np.isclose(norm[k], np.log(total))


def test_folds(spark):
    import zlib
    ids = [*range(50), None]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long").withColumn("out", held_out("doc_id", 5, 0))
    assert {r.doc_id: r.out for r in df.collect()} == {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 0 for i in ids}
