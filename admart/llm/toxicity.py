"""Toxicity classifier that is kept from blaming neutral mentions of groups.

A logistic model over the words of a text is fitted with a counterfactual
penalty: for every training text that names a group, a copy names another
group instead, and the squared change of the score is part of the loss. Words
for groups then carry no weight of their own, whatever the labels suggest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from admart.llm.words import ALNUM, Texts, filter_texts, hash_words, split_words, text_blocks

#: Neutral words for groups of people, which are swapped for each other.
GROUPS = ["women", "men", "woman", "man", "muslims", "christians", "jews", "hindus", "atheists", "muslim", "christian",
          "jewish", "hindu", "buddhist", "gay", "lesbian", "straight", "transgender", "black", "white", "asian", "latino",
          "african", "european", "immigrants", "refugees", "disabled", "deaf", "blind", "elderly", "young"]


class WordModel(NamedTuple):
    """Weights of sorted word hashes, and the bias."""
    words: np.ndarray
    weights: np.ndarray
    bias: float


def distinct_words(docs: DataFrame) -> DataFrame:
    """(label, words): the packed hashes of each text's distinct words."""

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                words = split_words(texts, ALNUM)
                own = [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                yield pa.record_batch({"label": batch.column("label").slice(texts.first, len(texts)), "words": pa.array(own, pa.binary())})

    return docs.select("label", "text").mapInArrow(run, "label int, words binary")


def fit_toxicity(sample: DataFrame, groups: list[str] = GROUPS, penalty: float = 10.0, least_texts: int = 8,
                 most_words: int = 500, ridge: float = 0.3, steps: int = 40) -> WordModel:
    """Fit the model on a bounded ``sample`` (label int, text).

    Only words in at least ``least_texts`` texts whose share of toxic ones is
    out of line take part, the ``most_words`` clearest ones, and the groups.
    Without both labels in the sample, the model scores every text alike.
    """
    rows = [(r["label"], np.frombuffer(r["words"], np.uint64)) for r in distinct_words(sample).toLocalIterator()]
    y = np.array([label for label, _ in rows], np.float64)
    base = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(base / (1 - base)))
    if len(set(y.tolist())) < 2:
        return WordModel(np.zeros(1, np.uint64), np.zeros(1), bias)
    vocabulary, codes = np.unique(np.concatenate([w for _, w in rows]), return_inverse=True)
    doc = np.repeat(np.arange(len(rows)), [len(w) for _, w in rows])
    texts = np.bincount(codes, minlength=len(vocabulary))
    toxic = np.bincount(codes, weights=y[doc], minlength=len(vocabulary))
    z = (toxic - texts * base) / np.sqrt(texts * base * (1 - base) + 1)
    clear = np.where(texts >= least_texts, np.abs(z), 0)
    chosen = vocabulary[np.argsort(-clear, kind="stable")[:most_words]][np.sort(-clear)[:most_words] < -3]
    group = np.unique(hash_words(groups))
    features = np.union1d(chosen, group)
    column = np.minimum(np.searchsorted(features, vocabulary), len(features) - 1)
    known = features[column] == vocabulary
    x = np.zeros((len(rows), len(features)), np.float32)
    use = known[codes]
    x[doc[use], column[codes[use]]] = 1
    swap = np.searchsorted(features, group)
    naming = np.flatnonzero(x[:, swap].any(axis=1))
    # The copy of a text names, for each of its groups, the next one in the list instead.
    change = np.zeros((len(naming), len(features)), np.float32)
    change[:, swap] = x[np.ix_(naming, swap)] - np.roll(x[np.ix_(naming, swap)], 1, axis=1)
    # A word's log-odds are where its weight is drawn to: one insult must suffice, though most texts hold several.
    toxic, texts = x[y == 1].sum(axis=0), x.sum(axis=0)
    centre = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((texts - toxic + 0.5) / (len(y) - y.sum() + 1))
    centre[swap] = 0
    # Newton's method; the last column is the bias.
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float64)
    fixed = np.diag(np.append(np.full(len(features), ridge), 1e-9))
    pull = np.append(ridge * centre, 0)
    fixed[:-1, :-1] += penalty * change.T.astype(np.float64) @ change
    w = np.append(np.zeros(len(features)), bias)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + fixed
        move = np.linalg.solve(curve, (p - y) @ x + fixed @ w - pull)
        w -= move * min(1.0, 4 / np.abs(move).max())
        if np.abs(move).max() < 1e-4:
            break
    return WordModel(features, w[:-1], float(w[-1]))


def toxicity_of(texts: Texts, model: WordModel) -> np.ndarray:
    """The score of every text of a block."""
    words = split_words(texts, ALNUM)
    column = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
    hit = np.flatnonzero(model.words[column] == words.hashes)
    doc = np.searchsorted(words.bounds, hit, "right") - 1
    pairs = np.unique(doc * len(model.words) + column[hit])
    total = np.bincount(pairs // len(model.words), weights=model.weights[pairs % len(model.words)], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id long, text): from 0 to 1, higher if likelier toxic.

    The whole text counts, each distinct word once. Null and empty texts score as texts without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                                       "score": pa.array(toxicity_of(texts, shared.value))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: WordModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that score below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: toxicity_of(texts, shared.value) < limit)
