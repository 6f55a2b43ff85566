"""The corpus operators applied to the whole tables of a corpus folder, each with its production parameters.

Every function takes the Spark session and the folder that holds the tables
(``documents``, ``labels``, ``pages``, ``benchmark``, ``embeddings``) and
returns identifiers and digests, which are small next to the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.context_mixing import mixing_scores
from admart.llm.decontaminate import find_leaks
from admart.llm.host_reputation import Rule, host_of, judge_urls, path_of
from admart.llm.labelled import held_out, labelled_sample
from admart.llm.licenses import scan_licenses
from admart.llm.line_quality import fit_line_quality, score_line_quality
from admart.llm.main_text import extract_main_text
from admart.llm.mixing import take_counts
from admart.llm.near_duplicates import near_duplicates
from admart.llm.neighbours import nearest_neighbours
from admart.llm.packing import pack
from admart.llm.storage import read_table
from admart.llm.toxicity import fit_toxicity, score_toxicity

#: Labelled documents that a classifier is fitted on, at most.
TOXICITY_SAMPLE = 6000
QUALITY_SAMPLE = 3000

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by fixed rules, then by its host's reputation.

    A page's address ends with the number of the document it shows. The page is bad if that document is labelled
    as toxic or of low quality or, where it has no such label, if a classifier fitted on the labels calls it toxic.
    """
    pages, docs = read_table(spark, folder, "pages"), read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", F.lit(True), TOXICITY_SAMPLE))
    labelled = (F.col("quality") == 0) | (F.col("toxic") == 1)
    judged = score_toxicity(docs, model).join(labels, "doc_id", "left").groupBy("doc_id") \
        .agg(F.max(F.coalesce(labelled, F.col("score") >= 0.5)).alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+|/)?$", 1)
    shown = pages.select(host_of(F.col("url")).alias("host"), F.when(number != "", number).cast("long").alias("doc_id"))
    return judge_urls(pages, shown.join(judged, "doc_id").select("host", "bad"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens; each piece with a checksum of its ids."""
    return pack(read_table(spark, folder, "documents"), length=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85 on five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=5, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of benchmark items, and a digest of the items."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _judged(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of one third of the ids are never learnt from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_line_quality(labelled_sample(docs, labels, "quality", ~held_out("doc_id", 3, 1), QUALITY_SAMPLE))
    return _judged(score_line_quality(docs, model), 3, 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one fifth of the ids are never learnt from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", ~held_out("doc_id", 5, 0), TOXICITY_SAMPLE))
    return _judged(score_toxicity(docs, model), 5, 0)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, with labels joined by commas."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", "base_labels").alias("base_labels"),
                        F.concat_ws(",", "labels").alias("labels"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_words")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is to a model of all documents but one seventh of the ids."""
    docs = read_table(spark, folder, "documents")
    found = mixing_scores(docs, docs.where(~held_out("doc_id", 7, 2)))
    return found.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn, repeated three times at most."""
    taken = take_counts(read_table(spark, folder, "documents"), weights=[5, 2, 1], most=3)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
