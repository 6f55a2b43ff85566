"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each takes the Spark session, the
documents that the stage before it kept, and the folder with the other tables
(``labels``, ``benchmark``). All but the last return documents with unchanged
columns. ``run`` applies them, with a Parquet table between any two, so a
failed stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.decontaminate import find_leaks
from admart.llm.labelled import labelled_sample
from admart.llm.line_quality import drop_poor, fit_line_quality
from admart.llm.near_duplicates import near_duplicates
from admart.llm.packing import pack
from admart.llm.storage import ROW, Scratch, numbered, read_table
from admart.llm.toxicity import drop_toxic, fit_toxicity

#: Labelled documents that each classifier is fitted on, at most.
TOXICITY_SAMPLE = 6000
QUALITY_SAMPLE = 3000


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; null and empty texts are not."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", F.lit(True), TOXICITY_SAMPLE)
    return drop_toxic(docs, fit_toxicity(sample))


def remove_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly bad; null and empty texts are judged like a text without any line."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", F.lit(True), QUALITY_SAMPLE)
    return drop_poor(docs, fit_line_quality(sample))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group whose five-word shingles are alike to 0.8 or more.

    Rows count as documents of their own, also if they repeat a doc_id or have none. Texts without words are like no other.
    """
    scratch = Scratch(spark, "near-duplicate-stage")
    rows = numbered(docs.select(F.struct(*docs.columns).alias("doc")), scratch)
    alike = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "doc.text"), width=5, percent=80)
    members = scratch.keep(alike.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc.doc_id"), ROW))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW]
    groups = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(groups, "component_id").where(F.col(ROW) != F.col("first")).select(ROW)
    return rows.join(others, ROW, "left_anti").select("doc.*")


def remove_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, each row by its own text; null texts hold none."""
    rows = numbered(docs.select(F.struct(*docs.columns).alias("doc")), Scratch(spark, "leak-stage"))
    leaks = find_leaks(rows.select(F.col(ROW).alias("doc_id"), "doc.text"), read_table(spark, folder, "benchmark"), window=10)
    return rows.join(leaks.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of length 1024: a row for each piece of a document in one; a null or empty text is only an end."""
    return pack(docs, length=1024)


STAGES = [("toxicity", remove_toxic), ("quality", remove_poor), ("near duplicates", remove_near_duplicates),
          ("benchmark leaks", remove_leaks), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder and return the last one's rows."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
