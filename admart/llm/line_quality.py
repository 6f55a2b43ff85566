"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. Its features describe the line and its
neighbours: which kinds of characters it has, how long its words are, how much
repeats. The chain also learns how labels follow each other, so a doubtful
line is judged by its surroundings. The marginal probabilities of the
forward-backward algorithm, weighted by line length, add up to the quality of
the document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from admart.llm.words import ALNUM, SPACED, Texts, filter_texts, split_words, text_blocks

_CODES = np.arange(256)
_KINDS = np.stack([
    (_CODES >= 0x30) & (_CODES <= 0x39), (_CODES >= 0x41) & (_CODES <= 0x5A), (_CODES == 0x20) | (_CODES == 0x09),
    np.isin(_CODES, list(b".,")), np.isin(_CODES, list(b"!?")), np.isin(_CODES, list(b"#$%&*+=@^~_")),
    np.isin(_CODES, list(b"|<>[]{}\\/")), np.isin(_CODES, list(b":;\"'()-")), _CODES >= 0x80]).astype(np.float32)
#: Features of one line; with those of the lines before and after it and a constant, three times as many and one.
OWN = len(_KINDS) + 7


class LineModel(NamedTuple):
    """Centre and scale of the features, their weights for a good line, and the scores of label changes."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of all lines, line lengths in bytes, first line of each text and the end).

    A line ends at a line feed or with its text. An empty text is one empty line.
    """
    breaks = np.flatnonzero(texts.data == 10) + 1
    own = np.searchsorted(texts.bounds, breaks - 1, "right") - 1
    breaks = breaks[breaks < texts.bounds[own + 1]]  # a closing line feed begins no line
    starts = np.concatenate([texts.bounds[:-1], breaks])
    order = np.lexsort((starts, np.concatenate([np.arange(len(texts)), np.searchsorted(texts.bounds, breaks, "right") - 1])))
    starts = starts[order]
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.bounds, breaks, "right") - 1])[order]
    ends = np.append(starts[1:], texts.bounds[-1])
    size = ends - starts
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    n = np.maximum(size, 1).astype(np.float32)

    rows = []
    full = np.flatnonzero(size)
    for kind in _KINDS:
        share = np.zeros(len(starts), np.float32)
        if len(full):
            share[full] = np.add.reduceat(kind[texts.data], starts[full], dtype=np.float32)
        rows.append(share / n)
    words = split_words(texts, SPACED)
    at = np.searchsorted(words.starts, np.append(starts, texts.bounds[-1]))
    count = np.diff(at).astype(np.float32)
    line = np.repeat(np.arange(len(starts)), np.diff(at))
    length = np.bincount(line, weights=words.ends - words.starts, minlength=len(starts))
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    plain = split_words(texts, ALNUM)
    parts = np.diff(np.searchsorted(plain.starts, np.append(starts, texts.bounds[-1])))
    order = np.lexsort((words.hashes, line))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line[order][new], minlength=len(starts))
    some = np.maximum(count, 1)
    rows += [np.log1p(size), np.log1p(count), length / some, np.bincount(line, weights=same, minlength=len(starts)) / some,
             distinct / some, parts / some, count == 0]
    features = np.stack(rows, axis=1).astype(np.float32)

    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(starts), 1), np.float32)], axis=1), size, first


def marginals(good: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once, line by line.

    ``good`` is the score of label 1 over label 0 for every line, ``moves[a, b]``
    that of label b after a. Returns the probability of label 1 per line, the
    expected number of each move per text, and the logarithm of the norm.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, live = first[:-1][order], -np.sort(-count)
    going = [int(np.searchsorted(-live, -t, "left")) for t in range(int(live[0]) + 1)] if len(live) else []
    local = np.exp(np.stack([np.zeros_like(good), good], axis=1) - np.maximum(good, 0)[:, None])
    step = np.exp(moves)
    forward, norm = np.empty_like(local), np.empty(len(good))
    for t in range(len(going) - 1):
        rows = start[:going[t]] + t if t == 0 else start[:_longer(live, t)] + t
        a = local[rows] if t == 0 else (forward[rows - 1] @ step) * local[rows]
        norm[rows] = a.sum(axis=1)
        forward[rows] = a / norm[rows][:, None]
    backward = np.ones_like(local)
    pairs = np.zeros((len(count), 2, 2))
    for t in range(len(going) - 2, 0, -1):
        k = _longer(live, t)
        rows = start[:k] + t
        ahead = local[rows] * backward[rows] / norm[rows][:, None]
        pairs[order[:k]] += forward[rows - 1][:, :, None] * step * ahead[:, None, :]
        backward[rows - 1] = ahead @ step.T
    log_norm = np.add.reduceat(np.log(norm) + np.maximum(good, 0), first[:-1]) if len(count) else np.empty(0)
    return forward[:, 1] * backward[:, 1], pairs, log_norm


def _longer(live: np.ndarray, t: int) -> int:
    """How many texts, sorted by falling number of lines, have more than ``t`` lines."""
    return int(np.searchsorted(-live, -t, "left"))


def sampled_lines(docs: DataFrame) -> DataFrame:
    """(label, lines): the packed line features of each labelled text."""

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                features, _, first = line_features(texts)
                yield pa.record_batch({"label": batch.column("label").slice(texts.first, len(texts)), "lines": pa.array(
                    [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())})

    return docs.select("label", "text").mapInArrow(run, "label int, lines binary")


def fit_line_quality(sample: DataFrame, steps: int = 150) -> LineModel:
    """Fit the chain on a bounded ``sample`` (label int, text), where a text's lines all have its label.

    Without both labels in the sample, the model scores every text alike.
    """
    width = 3 * OWN + 1
    rows = [(r["label"], np.frombuffer(r["lines"], np.float32).reshape(-1, width)) for r in sampled_lines(sample).toLocalIterator()]
    w, moves = np.zeros(width), np.zeros((2, 2))
    if len({label for label, _ in rows}) < 2:
        w[-1] = 1.0 if rows and rows[0][0] else 0.0
        return LineModel(np.zeros(width), np.ones(width), w, moves)
    x = np.concatenate([lines for _, lines in rows])
    count = np.array([len(lines) for _, lines in rows])
    first = np.concatenate([[0], np.cumsum(count)])
    label = np.array([label for label, _ in rows])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    x = (x - centre) / scale
    # A text counts as much as any other, however many lines it has.
    weight = 1 / count
    y = np.repeat(label, count)
    seen = np.zeros((len(rows), 2, 2))
    seen[np.arange(len(rows)), label, label] = count - 1
    speed = np.zeros(width + 4)
    for _ in range(steps):
        p, pairs, _ = marginals(x @ w, moves, first)
        slope = np.append(((p - y) * np.repeat(weight, count)) @ x, ((pairs - seen) * weight[:, None, None]).sum(axis=0))
        slope = slope / len(rows) + 1e-4 * np.append(w, moves)
        speed += slope ** 2
        move = 0.3 * slope / (np.sqrt(speed) + 1e-8)
        w, moves = w - move[:width], moves - move[width:].reshape(2, 2)
    return LineModel(centre, scale, w, moves)


def quality_of(texts: Texts, model: LineModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(score, lines, bad lines) of every text of a block."""
    features, size, first = line_features(texts)
    p, _, _ = marginals(((features - model.centre) / model.scale) @ model.weights, model.moves, first)
    weight = size + 1.0
    total = lambda v: np.add.reduceat(v, first[:-1])
    return np.clip(total(weight * p) / total(weight), 0, 1), np.diff(first).astype(np.int64), total((p < 0.5).astype(np.int64))


def score_line_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score, n_lines, bad_lines) for every row of ``docs`` (doc_id long, text).

    ``score``, from 0 to 1, is the mean probability of a good line, weighted by
    length; ``bad_lines`` counts lines more likely bad. A null text counts as empty, which is one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                score, lines, bad = quality_of(texts, shared.value)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(texts.first, len(texts)), "score": pa.array(score),
                                       "n_lines": pa.array(lines), "bad_lines": pa.array(bad)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, n_lines long, bad_lines long")


def drop_poor(docs: DataFrame, model: LineModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that score at least ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: quality_of(texts, shared.value)[0] >= limit)
