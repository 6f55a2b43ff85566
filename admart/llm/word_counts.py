"""Exact word counts of a corpus, and their use in scoring texts.

Counting and looking up are joins by word. The commonest words would pile up
in single tasks there, so a bounded table of them goes to every executor, and
only the rest of each text is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import Scratch
from admart.llm.words import SPACED, Texts, split_words, text_blocks

#: The token that ends every text; no word has this hash but by a chance of one in 2^64.
END = np.uint64(0x5EED)
#: Words counted in a task before it hands them on, and words that every executor holds.
HELD = 1 << 20
COMMON = 1 << 20
TEXT_BLOCK = 1 << 20


class Tokens(NamedTuple):
    """The words of a block with an end after each text: hashes, text numbers, and bytes (none for an end)."""
    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    words = split_words(texts, SPACED)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    place = np.arange(len(text)) + text
    n = len(text) + len(texts)
    hashes, starts, ends = np.full(n, END), np.zeros(n, np.int64), np.zeros(n, np.int64)
    hashes[place], starts[place], ends[place] = words.hashes, words.starts, words.ends
    bounds = words.bounds + np.arange(len(texts) + 1)
    return Tokens(hashes, np.repeat(np.arange(len(texts)), np.diff(bounds)), starts, ends, bounds)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c): how often every token, named by its hash, occurs in ``docs`` (text)."""

    def run(batches):
        held, size = [], 0

        def added():
            words, code = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            return words, np.bincount(code, weights=np.concatenate([c for _, c in held])).astype(np.int64)

        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                held.append(np.unique(tokens_of(texts).hashes, return_counts=True))
                size += len(held[-1][0])
                if size > HELD:
                    held = [added()]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield pa.record_batch({"word": pa.array(held[0][0].view(np.int64)), "c": pa.array(held[0][1])})
                        held, size = [], 0
        if held:
            words, counts = added()
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "c": pa.array(counts)})

    return docs.select("text").mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def common_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the commonest words, ``most`` at most; equally common ones are in or out together."""
    taken, least = 0, None
    for row in counts.groupBy("c").agg(F.count("*").alias("words")).orderBy(F.desc("c")).limit(most).toLocalIterator():
        if taken + row.words > most:
            break
        taken, least = taken + row.words, row.c
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rows = counts.where(F.col("c") >= least).toArrow()
    words, c = rows.column("word").to_numpy().view(np.uint64), rows.column("c").to_numpy()
    order = np.argsort(words)
    return words[order], c[order]


def score_texts(docs: DataFrame, counts: DataFrame, scratch: Scratch, model=None, others: int = 0, common: int = COMMON) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every row of ``docs`` (doc_id long, text).

    ``counts`` is a stored table from ``count_words``. ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) over a text's tokens, with c the token's count,
    N that of all tokens and V that of distinct ones.

    The last two columns come from ``model``, if given. Its method
    ``score(texts, tokens)`` returns a log10 probability for each text and
    which tokens are escapes, of which that probability only says that there is
    one. Of the ``others``, the escapes in the corpus, words in ``counts`` take
    their share by count; ``model.new_words`` is the share of all further
    words, which are one token in ``score``. ``model.spell`` tells how likely
    their bytes are, which ``bits_per_byte`` adds.
    """
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    shared = docs.sparkSession.sparkContext.broadcast((common_words(counts, common), model))
    new_share = model.new_words if model else 1.0
    known_share = (1 - new_share) / max(others, 1)

    def run(batches):
        (words, c), scorer = shared.value
        logs = np.log10(c + 1.0)
        next_row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_blocks(batch.column("text"), TEXT_BLOCK):
                tokens, n = tokens_of(texts), len(texts)
                at = np.minimum(np.searchsorted(words, tokens.hashes), max(len(words) - 1, 0))
                hit = words[at] == tokens.hashes if len(words) else np.zeros(len(at), bool)
                own = next_row + np.arange(n)
                next_row += n
                # One row for each text, and one for each of its rare words.
                rare_text, rare_word, first, times = _distinct(tokens.text[~hit], tokens.hashes[~hit])
                known = np.bincount(tokens.text[hit], minlength=n)
                base = np.bincount(tokens.text[hit], weights=logs[at[hit]], minlength=n)
                score, spelled = np.zeros(n), np.zeros(len(times))
                if scorer:
                    score, escaped = scorer.score(texts, tokens)
                    now = np.flatnonzero(escaped & hit)
                    score = score + np.bincount(tokens.text[now], weights=np.log10(c[at[now]] * known_share), minlength=n)
                    spelled = scorer.spell(texts, tokens, ~hit)[~hit][first]
                rare = np.arange(n + len(times)) >= n
                fill = lambda values, kind: np.concatenate([values, np.zeros(len(times), kind)])
                yield pa.record_batch({
                    "row": pa.array(np.concatenate([own, own[rare_text]])),
                    "doc_id": pa.concat_arrays([batch.column("doc_id").slice(texts.first, n), pa.nulls(len(times), pa.int64())]),
                    "word": pa.array(np.concatenate([np.zeros(n, np.int64), rare_word.view(np.int64)]), mask=~rare),
                    "times": pa.array(np.concatenate([np.diff(tokens.bounds), times])), "known": pa.array(fill(known, np.int64)),
                    "base": pa.array(fill(base, float)), "score": pa.array(fill(score, float)),
                    "bytes": pa.array(fill(np.diff(texts.bounds), np.int64)), "spelled": pa.array(np.concatenate([np.zeros(n), spelled]))})

    parts = scratch.keep(docs.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, word long, times long, known long, base double, score double, bytes long, spelled double"))
    or_none = lambda c: F.coalesce(F.col(c), F.lit(0))
    rare = parts.where("word is not null").join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times"))).alias("rare_known"),
        F.sum(F.col("times") * F.log10(or_none("c") + 1)).alias("rare_base"),
        F.sum(F.col("times") * F.log10(F.when(F.col("c") > 0, F.col("c") * known_share).otherwise(new_share))).alias("rare_score"),
        F.sum(F.when(F.col("c").isNull(), F.col("times") * F.col("spelled"))).alias("new_spelled"))
    score = F.col("score") + or_none("rare_score")
    bits = -(score + or_none("new_spelled")) * float(np.log2(10)) / (F.col("bytes") + 1)
    if_scored = lambda value: value if model else F.lit(None).cast("double")
    return parts.where("word is null").join(rare, "row", "left").select(
        "doc_id", F.col("times").alias("n_tokens"), (F.col("known") + or_none("rare_known")).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("base") + or_none("rare_base") - F.col("times") * float(np.log10(total["n"] + total["v"] + 1))).alias("base_score"),
        if_scored(score).alias("score"), if_scored(bits).alias("bits_per_byte"))


def _distinct(text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of text and word, where each occurs first, and how often."""
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
    first = np.flatnonzero(new)
    return text[first], words[first], order[first], np.diff(np.append(first, len(text)))
