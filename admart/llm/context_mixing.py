"""Language-model scores by online logistic context mixing.

A text is coded as binary decisions. Each word is a path through a Huffman
tree of the corpus' commonest words. Other words take the path of an escape;
which known word it is then follows from its own count, and a word that the
corpus lacks is spelled out. Several predictors guess each decision, each from
counts gathered over the whole corpus in a table hashed by a different context:
the decision alone, also the word before it, also the two words before it.
Their log-odds are added up with weights that a gate picks by how much the
contexts have seen. While a text is scored, its weights are refined: each
stretch of words is predicted first and learnt from afterwards.

The hashed tables grow with the corpus up to a size that the caller allows;
beyond it, rare contexts share slots, and the gates trust them less.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import Scratch
from admart.llm.word_counts import END, Tokens, common_words, count_words, score_texts, tokens_of
from admart.llm.words import LOWER, Texts, mix, text_blocks

CODED = 16383
#: The first predictor's table has a slot for every inner node of the tree.
NODE_BITS = 14
#: Tokens of the corpus for each slot of a hashed table.
TOKENS_PER_SLOT = 2
BLOCK = 1 << 20
#: Tokens predicted before their text's weights are refined.
STRETCH = 64
RATE = 0.002
CLIP = 8.0
LEVELS = 2 * int(CLIP) + 1
GATES = 16
#: Numbers that are shuffled and added up as one row.
SLICE = 2048

# Spelled bytes: each letter, the commonest lead bytes and the upper half of the continuation bytes are symbols of
# their own; symbol 0 begins and ends a word, and the last one stands for all other bytes, which are equally likely.
_SYMBOL = np.full(256, 63)
_SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[[0xC2, 0xC3, 0xD0, 0xD1]] = [27, 28, 29, 30]
_SYMBOL[0xA0:0xC0] = np.arange(31, 63)
_OTHERS = float(np.log10(np.count_nonzero(_SYMBOL == 63)))


class Code(NamedTuple):
    """Sorted word hashes and, for each word and last the escape, the range of its decisions: inner node and outcome.

    ``slots`` are the sizes of the predictors' tables, as powers of two.
    """
    words: np.ndarray
    bounds: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    slots: tuple[int, ...]


def huffman(words: np.ndarray, counts: np.ndarray, others: int, slot_bits: int = 16) -> Code:
    """Binary paths for the words and for an escape that stands for ``others`` tokens."""
    n = len(words) + 1
    heap = [(int(c) + 1, k) for k, c in enumerate([*counts.tolist(), others])]
    heapq.heapify(heap)
    above, outcome = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.uint8)
    for node in range(n, 2 * n - 1):
        (a, x), (b, y) = heapq.heappop(heap), heapq.heappop(heap)
        above[[x, y]] = node
        outcome[y] = 1
        heapq.heappush(heap, (a + b, node))
    paths = []
    for leaf in range(n):
        path, at = [], leaf
        while at != 2 * n - 2:
            path.append((above[at] - n, outcome[at]))
            at = above[at]
        paths.append(path[::-1])
    flat = np.array([step for path in paths for step in path], np.int64).reshape(-1, 2)
    return Code(words, np.cumsum([0, *map(len, paths)]), flat[:, 0].astype(np.uint32), flat[:, 1].astype(np.uint8),
                (NODE_BITS, slot_bits, slot_bits))


class Decisions(NamedTuple):
    """Every binary decision of a block: its token, outcome and slot in each table."""
    token: np.ndarray
    bit: np.ndarray
    slots: list[np.ndarray]


def decisions(texts: Texts, tokens: Tokens, code: Code) -> tuple[Decisions, np.ndarray]:
    """The block's decisions, and which tokens are spelled."""
    at = np.minimum(np.searchsorted(code.words, tokens.hashes), max(len(code.words) - 1, 0))
    coded = code.words[at] == tokens.hashes if len(code.words) else np.zeros(len(at), bool)
    symbol = np.where(coded, at, len(code.words))
    # As context, a spelled word counts by its last two bytes, which tell its language and kind.
    data = texts.data if len(texts.data) else np.zeros(1, np.uint8)
    tail = data[np.maximum(tokens.ends - 1, 0)].astype(np.uint64) << np.uint64(8) | data[np.maximum(tokens.ends - 2, 0)]
    own = np.where(coded, tokens.hashes, tail)
    first = tokens.bounds[:-1]
    before = np.concatenate([[END], own[:-1]])
    before[first] = END
    earlier = np.concatenate([[END], before[:-1]])
    earlier[first] = END
    contexts = [mix(before), mix(before + np.uint64(3) * mix(earlier))]

    length = np.diff(code.bounds)[symbol]
    token = np.repeat(np.arange(len(symbol), dtype=np.int32), length)
    step = np.arange(len(token)) + np.repeat(code.bounds[symbol] - np.cumsum(length) + length, length)
    node = code.nodes[step]
    slots = [node]
    spread = node * np.uint32(0x9E3779B1)
    for context, bits in zip(contexts, code.slots[1:], strict=True):
        slots.append(((context >> np.uint64(32)).astype(np.uint32)[token] ^ spread) * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits))
    return Decisions(token, code.bits[step], slots), ~coded


def spelling(texts: Texts, tokens: Tokens, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, place in the 64 x 64 x 64 table, whether it is one of the other bytes) for every byte and word end."""
    which = np.flatnonzero(spelled)
    size = tokens.ends[which] - tokens.starts[which] + 1
    token = np.repeat(which, size)
    offset = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
    at = tokens.starts[token] + offset
    data = np.append(_SYMBOL[LOWER[texts.data]], 0)
    now = np.where(at < tokens.ends[token], data[np.minimum(at, len(data) - 1)], 0)
    one = np.where(offset > 0, np.concatenate([[0], now[:-1]]), 0)
    two = np.where(offset > 1, np.concatenate([[0], one[:-1]]), 0)
    return token, (two * 64 + one) * 64 + now, now == 63


def _packed(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    most = counts.max()
    return counts.astype(np.uint8 if most < 1 << 8 else np.uint16 if most < 1 << 16 else np.uint32 if most < 1 << 32 else np.uint64).tobytes()


def _numbers(data) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // SLICE}")


def _add_slices(parts: DataFrame) -> DataFrame:
    """(slice, data): the sums of packed arrays with the same slice number, added up as they stream by."""

    def run(batches):
        key, total = None, None
        row = lambda: pa.record_batch({"slice": pa.array([key], pa.int64()), "data": pa.array([_packed(total)], pa.binary())})
        for batch in batches:
            for own, data in zip(batch.column("slice").to_pylist(), batch.column("data"), strict=True):
                if own != key:
                    if key is not None:
                        yield row()
                    key, total = own, np.zeros(SLICE)
                total += _numbers(data.as_buffer())
        if key is not None:
            yield row()

    return parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(run, "slice long, data binary")


def gather(docs: DataFrame, per_block, size: int) -> np.ndarray:
    """Sum over all texts what ``per_block(texts, tokens, totals)`` adds to an array of fixed ``size``."""

    def run(batches):
        totals = np.zeros(-(-size // SLICE) * SLICE, np.float32)
        for batch in batches:
            for texts in text_blocks(batch.column("text"), BLOCK):
                per_block(texts, tokens_of(texts), totals)
        rows = totals.reshape(-1, SLICE)
        full = np.flatnonzero(rows.any(axis=1))
        for lo in range(0, len(full), 500):
            yield pa.record_batch({"slice": pa.array(full[lo:lo + 500]), "data": pa.array([_packed(rows[k]) for k in full[lo:lo + 500]], pa.binary())})

    total = np.zeros((-(-size // SLICE), SLICE), np.float32)
    for row in _add_slices(docs.select("text").mapInArrow(run, "slice long, data binary")).toLocalIterator():
        total[row["slice"]] = _numbers(row["data"])
    return total.reshape(-1)[:size]


def _codes(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    """A byte for each pair of counts: the log-odds in 64 steps, and in four how much they rest on."""
    no, yes = np.maximum(no, 0), np.maximum(yes, 0)
    odds = np.clip(np.log((yes + 0.4) / (no + 0.4)), -CLIP, CLIP)
    seen = no + yes
    trust = (seen > 0.5).astype(np.uint8) + (seen > 3.5) + (seen > 30.5)
    return np.rint((odds + CLIP) * (63 / (2 * CLIP))).astype(np.uint8) * np.uint8(4) + trust


#: The log-odds and the trust of each byte.
ODDS = ((np.arange(256) // 4) * (2 * CLIP / 63) - CLIP).astype(np.float32)
TRUST = np.arange(256) % 4


class MixingModel:
    """Tables of coded log-odds, spelling, and the weights for each gate."""

    def __init__(self, code: Code, counts: np.ndarray, new_words: float):
        self.code = code
        #: The share of escapes that stand for a word which no text has shown before.
        self.new_words = new_words
        tables = np.split(counts, np.cumsum([2 << bits for bits in code.slots]))
        letters = tables[-1].reshape(64 * 64, 64) + 0.02
        self.letters = np.log10(letters / letters.sum(axis=1, keepdims=True)).reshape(-1)
        pairs = [t.reshape(-1, 2) for t in tables[:-1]]
        self.tables = [_codes(t[:, 0], t[:, 1]) for t in pairs]
        #: The same as if a decision's own outcome, 0 or 1, had not been counted.
        self.without = [np.stack([_codes(t[:, 0] - 1, t[:, 1]), _codes(t[:, 0], t[:, 1] - 1)], axis=1).reshape(-1) for t in pairs]
        self.weights = np.tile(np.array([0.4, 0.4, 0.2, 0.0]), (GATES, 1))

    def add_cells(self, texts: Texts, tokens: Tokens, totals: np.ndarray) -> None:
        """Count the outcomes by gate and rounded log-odds."""
        made, _ = decisions(texts, tokens, self.code)
        a, b, c = (table[2 * slots + made.bit] for table, slots in zip(self.without, made.slots, strict=True))
        level = np.minimum(np.arange(256) // 4 * LEVELS // 64, LEVELS - 1)
        last = (level + TRUST * LEVELS ** 3) * 2
        middle = (level * LEVELS + TRUST * 4 * LEVELS ** 3) * 2
        cell = (level * LEVELS ** 2 * 2)[a] + middle[b] + last[c] + made.bit
        totals[:GATES * LEVELS ** 3 * 2] += np.bincount(cell, minlength=GATES * LEVELS ** 3 * 2)

    def fit(self, cells: np.ndarray) -> None:
        """The weights of every gate by Newton's method on the counted cells."""
        middle = (np.arange(LEVELS) + 0.5) * (2 * CLIP / LEVELS) - CLIP
        level = np.arange(LEVELS ** 3)
        x = np.stack([middle[level // LEVELS ** 2], middle[level // LEVELS % LEVELS], middle[level % LEVELS], np.ones(len(level))], axis=1)
        for gate, table in enumerate(cells.reshape(GATES, -1, 2).astype(np.float64)):
            n = table.sum(axis=1)
            start = self.weights[gate].copy()
            w = start.copy()
            for _ in range(30):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -20, 20)))
                curve = (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.eye(4)
                move = np.linalg.solve(curve, (n * p - table[:, 1]) @ x + w - start)
                w -= move * min(1.0, 1 / max(np.abs(move).max(), 1e-9))
            self.weights[gate] = w
        self.without = None  # only needed for fitting

    def score(self, texts: Texts, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each text's decisions, and which tokens are escapes."""
        made, escaped = decisions(texts, tokens, self.code)
        seen = [table[slots] for table, slots in zip(self.tables, made.slots, strict=True)]
        gate = TRUST[seen[1]] * 4 + TRUST[seen[2]]
        parts = [(self.weights[:, k, None] * ODDS + (k == 0) * self.weights[:, 3, None]).astype(np.float32).reshape(-1) for k in range(3)]
        sign = made.bit.astype(np.float32) * 2 - 1
        base = sum(part[gate * 256 + s] for part, s in zip(parts, seen, strict=True)) * sign
        inputs = [ODDS[s] * sign for s in seen]
        text = tokens.text[made.token]
        stretch = ((np.arange(len(tokens.text)) - tokens.bounds[tokens.text]) // STRETCH).astype(np.int16 if len(tokens.text) < 1 << 20 else np.int64)
        order = np.argsort(stretch[made.token], kind="stable")
        edges = np.concatenate([[0], np.cumsum(np.bincount(stretch[made.token]))])
        own = np.zeros((3, len(texts)), np.float32)
        total = np.zeros(len(texts))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            rows = order[lo:hi]
            where, given = text[rows], [x[rows] for x in inputs]
            mixed = base[rows] + sum(o[where] * x for o, x in zip(own, given, strict=True))
            right = 1 / (1 + np.exp(-np.clip(mixed, -15, 15)))
            total += np.bincount(where, weights=np.log10(right), minlength=len(texts))
            for k in range(3):
                own[k] += RATE * np.bincount(where, weights=(1 - right) * given[k], minlength=len(texts))
        return total, escaped

    def spell(self, texts: Texts, tokens: Tokens, which: np.ndarray) -> np.ndarray:
        """The log10 probability of the bytes of the chosen tokens; 0 for all others."""
        token, place, other = spelling(texts, tokens, which)
        return np.bincount(token, weights=self.letters[place] - _OTHERS * other, minlength=len(tokens.text))


def _add_counts(code: Code):
    """Adds a block's outcomes to the tables of all predictors, which lie one after another, and its spelled bytes."""

    def add(texts: Texts, tokens: Tokens, totals: np.ndarray) -> None:
        made, spelled = decisions(texts, tokens, code)
        offset = 0
        for bits, slots in zip(code.slots, made.slots, strict=True):
            totals[offset:offset + (2 << bits)] += np.bincount(2 * slots.astype(np.int64) + made.bit, minlength=2 << bits)
            offset += 2 << bits
        totals[offset:offset + 64 ** 3] += np.bincount(spelling(texts, tokens, spelled)[1], minlength=64 ** 3)

    return add


def mixing_scores(docs: DataFrame, learn_from: DataFrame, most_slot_bits: int = 21) -> DataFrame:
    """Score every row of ``docs`` (doc_id long, text) with a model of all texts in ``learn_from``.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in
    ``learn_from``), train_tokens, base_score (of a plain word-count model),
    score and bits_per_byte. ``score`` is the log10 probability of the text's
    tokens, where, as in the plain model, all words that ``learn_from`` lacks
    are one and the same token. ``bits_per_byte`` also spells those words, which
    gives the length of the whole text in code, over its bytes and one for its
    end. Null texts count as empty. Three passes over ``learn_from`` gather word
    counts, the predictors' counts and what the weights are fitted on, all of
    them sums over all texts. Only the predictors' tables go to the driver; the
    hashed ones have 2 ** ``most_slot_bits`` slots at most.
    """
    scratch = Scratch(docs.sparkSession, "context-mixing")
    counts = scratch.keep(count_words(learn_from))
    words, c = common_words(counts, CODED)
    total, once = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") == 1)).first()
    others = total - int(c.sum())
    slot_bits = min(max(int(total / TOKENS_PER_SLOT).bit_length(), 12), most_slot_bits)
    code = huffman(words, c, others, slot_bits)
    model = MixingModel(code, gather(learn_from, _add_counts(code), sum(2 << bits for bits in code.slots) + 64 ** 3),
                        new_words=(once + 1) / (others + 2) if others else 1.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    model.fit(gather(learn_from, lambda *block: shared.value.add_cells(*block), GATES * LEVELS ** 3 * 2))
    return score_texts(docs, counts, scratch, model, others)
