"""Language-model scores: exact counts, proper probabilities, and better ones than plain word counts."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np

from admart.llm.context_mixing import SLICE, _numbers, _packed, huffman, mixing_scores
from admart.llm.storage import Scratch
from admart.llm.word_counts import count_words, score_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"]


def made_up(rng, n):
    """Texts in which each word fixes the next one most of the time."""
    follow = {w: random.Random(w).randrange(40) for w in range(40)}
    out = []
    for _ in range(n):
        w, words = rng.randrange(40), []
        for _ in range(rng.randrange(5, 120)):
            w = follow[w] if rng.random() < 0.8 else rng.randrange(40)
            words.append(f"Word{w}")
        out.append(" ".join(words))
    return out


def test_scores(spark):
    rng = random.Random(8)
    learnt, new = made_up(rng, 250), made_up(rng, 40) + [None, "", "Unseen wörds: zzz", "zq" * 9000, "a " * 40_000]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in mixing_scores(frame(new).repartition(3), frame(learnt).repartition(3)).collect()}
    c = collections.Counter(w for t in learnt for w in words_of(t))
    total = sum(c.values())
    for k, text in enumerate(new):
        words = words_of(text)
        assert (out[k].n_tokens, out[k].n_known, out[k].train_tokens) == (len(words), sum(c[w] > 0 for w in words), total)
        assert math.isclose(out[k].base_score, sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in words), rel_tol=1e-9)
        assert out[k].score < 0 and math.isfinite(out[k].score)
        bits = -out[k].score * math.log2(10) / (len((text or "").encode()) + 1)  # without the spelling of new words
        assert out[k].bits_per_byte > bits + 0.1 if out[k].n_known < len(words) else math.isclose(out[k].bits_per_byte, bits)
    assert sum(out[k].score for k in range(40)) > 0.75 * sum(out[k].base_score for k in range(40))


def test_next_word_probabilities_stay_below_one(spark):
    learnt = ["a b a b c", "a b", "c"] * 5
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    texts = ["", "a", "b", "c", "a b", "a a", "b a", "a b c", "zz", "a zz"]
    assert sum(10 ** r.score for r in mixing_scores(frame(texts), frame(learnt)).collect()) < 1


def test_rare_words_are_joined(spark):
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scratch = Scratch(spark, "test")
    counts = scratch.keep(count_words(frame(["a a a b b c", "a c d"])))
    full, few = ([tuple(r) for r in score_texts(frame(["a b c d e e", "a"]), counts, scratch, common=n).sort("doc_id").collect()]
                 for n in (100, 1))
    assert np.allclose(np.array(full, float)[:, :5], np.array(few, float)[:, :5])


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert mixing_scores(none, some).collect() == []
    (row,) = mixing_scores(some, none).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and math.isfinite(row.score)


def test_paths_are_prefix_free():
    code = huffman(np.arange(9, dtype=np.uint64), np.array([50, 1, 1, 3, 9, 9, 2, 0, 7]), 5)
    paths = ["".join(map(str, code.bits[a:b])) for a, b in zip(code.bounds[:-1], code.bounds[1:], strict=True)]
    assert not any(p != q and q.startswith(p) for p in paths for q in paths) and sum(2.0 ** -len(p) for p in paths) == 1


def test_learnt_and_new_texts_score_alike(spark):
    """A text's own passages are in the tables, but do not dominate what they say."""
    rng = random.Random(5)
    learnt, new = made_up(rng, 1500), made_up(rng, 300)
    frame = lambda texts: spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    out = {r.doc_id: r.score / r.n_tokens for r in mixing_scores(frame(learnt[:300] + new), frame(learnt)).collect()}
    mean = lambda ids: sum(out[k] for k in ids) / len(ids)
    assert abs(mean(range(300)) - mean(range(300, 600))) < 0.05


def test_repeated_rows_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b c zz"), (1, "a b c zz"), (None, "a b c zz")], "doc_id long, text string")
    rows = mixing_scores(docs, spark.createDataFrame([(1, "a b c a b")], docs.schema)).collect()
    assert len(rows) == 3 and len({r.score for r in rows}) == 1


def test_packed_counts_come_back():
    for most in (0, 255, 256, 70_000, 1 << 33):
        counts = np.zeros(SLICE)
        counts[3] = most
        assert (_numbers(_packed(counts)) == counts).all()
