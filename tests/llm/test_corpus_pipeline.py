"""The corpus pipeline keeps clean documents and removes the others, stage by stage."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, remove_leaks, remove_near_duplicates, run


def corpus(spark, folder):
    """A made-up corpus: clean texts, toxic ones, junk, near copies and leaked test items."""
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(12)).capitalize() + "."
    clean = lambda: "\n".join(line() for _ in range(8))
    leak = clean()
    docs = [(k, clean()) for k in range(200)]
    docs += [(k, clean() + " What an idiot.") for k in range(200, 260)]
    docs += [(k, clean().replace(" ", " | ")) for k in range(260, 320)]
    docs += [(k, docs[k - 320][1] + " end") for k in range(320, 330)]
    docs += [(k, clean() + "\n" + leak[:300]) for k in range(330, 335)]
    labels = [(k, int(not 260 <= k < 320), int(200 <= k < 260)) for k in range(320)]
    spark.createDataFrame([(*d, "en", "src", len(d[1])) for d in docs], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages(spark, scratch):
    corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
    everything = set(range(335))
    toxic, junk, copies, leaks = set(range(200, 260)), set(range(260, 320)), set(range(320, 330)), set(range(330, 335))
    assert left == [everything - toxic, everything - toxic - junk, everything - toxic - junk - copies, set(range(200))]
    assert {r.doc_id for r in run(spark, scratch).collect()} == set(range(200)) and leaks


def test_copies_with_repeated_or_missing_ids(spark, scratch):
    """A table that was loaded twice keeps one row of each text, and so do rows without an id."""
    rows = [(1, "a b c d e f"), (2, "g h i j k l"), (None, "m n o p q r"), (None, "s t u v w x")] * 2 + [(1, "another text with this id")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    out = remove_near_duplicates(spark, docs, scratch)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == sorted({(d or 0, t) for d, t in rows})


def test_leaks_go_by_row(spark, scratch):
    """Of two rows with one id, only the one that leaks goes; so does a leaking row without an id. Columns keep their values."""
    passage = " ".join(f"item{k}" for k in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, passage, 7), (1, "clean text", 8), (None, f"so {passage} it is", 9), (None, "clean as well", 10), (2, None, 11), (3, "", 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long")
    for stage, gone in ((remove_leaks, {7, 9}), (remove_near_duplicates, set())):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        assert sorted(map(str, out.collect())) == sorted(str(r) for r in docs.collect() if r._row not in gone)


def test_stages_pass_empty_tables_and_texts(spark, scratch):
    corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    odd = spark.createDataFrame([(1, None, None, None, None), (None, "", "en", "s", 0)], docs.schema)
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), scratch).collect() == []
        assert stage(spark, odd, scratch).count() <= 2
