"""Mix sources of documents to target weights, by repeating and dropping whole documents.

Tokens are added up by source. Each source's share of all tokens follows its
weight, but no source is repeated more often than a limit allows; what it can't
use goes to the others. A source's target over its size is its repetition rate:
every document is taken floor(rate) times, and once more with a probability
equal to the rest, drawn from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import PLACE, Scratch, ranked

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float) -> DataFrame:
    """``sizes`` (source, source_size, weight) with each source's ``target``.

    All targets together are as large as all sources together. Each is in
    proportion to its weight, but at most ``most`` times the source's size; the
    excess is shared out again, by weight, until no target is above its limit.
    """
    limit = F.col("source_size") * F.lit(float(most))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    per_weight, known = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(per_weight)
        n, used, others = sizes.agg(F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                    F.sum(F.when(~full, F.col("weight")))).first()
        if n == known or not others:
            return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)))
        known, per_weight = n, (total - used) / others


def take_counts(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document: how often the mix takes it.

    The sources, sorted by code point with null last, have the weights in turn.
    A null or empty text has size 0 and is taken as its source's rate says.
    Rows that repeat an id and a text share one draw.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    counted = scratch.keep(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), draw.alias("draw")))
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col(PLACE) % len(weights) + 1).cast("int"))
    sizes = scratch.keep(ranked(sizes, ["unnamed", "source"], scratch).select("source", "source_size", turn.alias("weight")))
    targets = source_targets(sizes, most).withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = (F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")).alias("copies")
    return counted.join(targets, F.col("source").eqNullSafe(F.col("name"))) \
        .select("doc_id", "source", "size", "source_size", "target", copies)
