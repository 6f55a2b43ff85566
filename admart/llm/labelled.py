"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of up to ``rows`` labelled documents on which ``learn``, a condition on doc_id, holds.

    Half of them at most have each label, where there are enough. Which ones is
    decided by a hash of the id alone, so the sample is the same in every run.
    """
    usable = labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    half = lambda value: usable.where(F.col("label") == value).orderBy(order).limit(rows // 2)
    return docs.select("doc_id", "text").join(half(0).union(half(1)), "doc_id")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, falls into the given fold; false for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
