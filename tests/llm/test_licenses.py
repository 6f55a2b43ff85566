"""License mentions and garbled notices."""

from __future__ import annotations

from admart.llm.licenses import scan_licenses


def scan(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    return {r.doc_id: r for r in scan_licenses(docs).collect()}


def test_phrases(spark):
    out = scan(spark, ["The MIT License, the mit-license; GENERAL public license", "mit", "license mit", None, "",
                       "apache", "license x", "Ümit license mit Apache\nLicense"])
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for _, r in sorted(out.items())] == [
        (9, 3, 1, 6, ["gpl", "mit"]), (1, 0, None, None, []), (2, 0, None, None, []), (0, 0, None, None, []),
        (0, 0, None, None, []), (1, 0, None, None, []), (2, 0, None, None, []), (5, 1, 3, 3, ["apache"])]
    assert out[0].score == 1 and out[1].score == 0


def test_notices_with_edits(spark):
    garbled = "Text. Licensed undr the Apache Licence, Version 2.0. More"
    out = scan(spark, [garbled, "x" * 50_000 + " Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0",
                       "We licensed a song under protest.", "Licensed under the", " Apache License, Version 2.0"])
    assert out[0].labels == ["apache"] and out[0].base_labels == [] and 0.9 < out[0].score < 1
    (span,) = out[0].notices
    assert garbled[span.start:span.end].lower() == "licensed undr the apache licence, version 2.0" and span.edits == 2
    assert out[1].labels == ["cc-by-nc"] and out[2].labels == ["cc-by-sa"]
    assert out[3].labels == [] and out[3].score == 0 and out[4].labels == []
    assert scan(spark, []) == {}


def test_names_of_licenses_take_no_edits(spark):
    texts = ["licensed under cc by-nd 4.0", "released under the mpl license.", "Released under the\n    MIT license", "licensed  under\tcc\r\nby-sa 4.0",
             "released undr the mit licence", "licensed under the gnu lesser general public license", "licensed under cc by 4.0", "  ", "released under the mitt license"]
    out = scan(spark, texts * 2)
    labels = [[], [], ["mit"], ["cc-by-sa"], ["mit"], ["lgpl"], ["cc-by"], [], []]
    assert [[n.label for n in out[k].notices] for k in range(2 * len(texts))] == labels * 2
    (span,) = out[2].notices
    assert texts[2][span.start:span.end] == texts[2] and span.edits == 0
