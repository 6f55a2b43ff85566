"""License mentions and notices in document texts.

Two searches run side by side. Exact phrases such as "mit license" are found
by comparing word hashes. Short notices, which scans and copies garble, are
found with a bounded number of edits: a notice cut into one more seed than the
edits allowed has at least one seed left intact (pigeonhole), so plain searches
for the seeds locate all candidates, and fuzzy matching verifies them. The words
that name the license must stand there as they are, since few letters tell one
license from another. A run of white space counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from admart.llm.words import ALNUM, LOWER, SPACED, hash_words, split_words, text_blocks

#: Phrases whose mention names a license, and the license's label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices as they stand in published texts, lower-cased, and their labels. Brackets hold what names the license.
NOTICES = {
    "released under the [mit] license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the [apache] license, version 2.0": "apache",
    "licensed under the [gnu general] public license": "gpl",
    "licensed under the gnu [lesser general] public license": "lgpl",
    "redistribution and use in source and binary forms, with or without modification": "bsd",
    "subject to the terms of the [mozilla] public license": "mpl",
    "licensed under cc [by] 4.0": "cc-by",
    "licensed under cc [by-sa] 4.0": "cc-by-sa",
    "licensed under cc [by-nc] 4.0": "cc-by-nc",
    "creative commons [attribution] 4.0 international license": "cc-by",
    "creative commons [attribution-sharealike] 4.0 international license": "cc-by-sa",
    "creative commons [attribution-noncommercial] 4.0 international license": "cc-by-nc",
}
#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12


def _seeds(notice: bytes, edits: int) -> list[tuple[int, bytes]]:
    cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _single_spaces(data: bytes, bounds: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts with one space for each run of white space, their bounds, and the place that each byte left came from."""
    codes = np.frombuffer(data, np.uint8)
    space = ~SPACED[codes]
    follows = np.concatenate([[False], space[:-1]])
    follows[bounds[:-1][bounds[:-1] < len(codes)]] = False
    kept = np.flatnonzero(~(space & follows))
    return np.where(space[kept], 0x20, codes[kept]).astype(np.uint8).tobytes(), np.searchsorted(kept, bounds), kept


def find_notices(data: bytes, notices: dict[str, str], bounds: np.ndarray) -> list[tuple[int, int, str, int, int]]:
    """(start, end, label, edits, notice length) of the notices in lower-cased texts that lie one after another.

    Where several notices match overlapping text, the one with the fewest edits for its length counts.
    """
    import regex

    found = set()
    data, bounds, origin = _single_spaces(data, bounds)
    for notice, label in notices.items():
        plain = notice.replace("[", "").replace("]", "").encode()
        name = notice.partition("[")[2].partition("]")[0].encode()
        named = regex.compile(rb"(?<![a-z0-9-])" + regex.escape(name) + rb"(?![a-z0-9-])" if name else b"")
        edits = len(plain) // CHARS_PER_EDIT
        pattern = regex.compile(b"(?b)(?:" + regex.escape(plain) + b"){e<=" + str(edits).encode() + b"}")
        starts = set()
        for offset, seed in _seeds(plain, edits):
            at = data.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = data.find(seed, at + 1)
        done = -1
        for start in sorted(starts):
            if start < done:
                continue
            text = int(np.searchsorted(bounds, min(max(start, 0) + len(plain) // 2, len(data) - 1), "right")) - 1
            lo, hi = max(start - edits, int(bounds[text])), min(start + len(plain) + edits, int(bounds[text + 1]))
            m = pattern.search(data, lo, hi)
            if m and named.search(data, m.start(), m.end()):
                found.add((int(origin[m.start()]), int(origin[m.end() - 1]) + 1, label, sum(m.fuzzy_counts), len(plain)))
                done = m.end() - edits
    chosen: list[tuple[int, int, str, int, int]] = []
    for match in sorted(found, key=lambda x: (x[3] / x[4], -x[4], x)):
        if all(match[1] <= c[0] or match[0] >= c[1] for c in chosen):
            chosen.append(match)
    return sorted(chosen)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License findings for every row of ``docs`` (doc_id long, text).

    Returns doc_id, n_words, n_base (places at which a phrase's words stand one
    after another), first_word and last_word (their smallest and largest start,
    null without a place), base_labels, labels (those and the notices', both
    sorted), notices (label, byte range in the UTF-8 text and edits of each
    notice found), and score: 1 with a phrase, else the best notice's share of
    unedited characters, else 0. A null text counts as empty.
    """
    hashes = [(hash_words(phrase.split()), label) for phrase, label in phrases.items()]
    struct = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                words, n = split_words(texts, ALNUM), len(texts)
                places, base, labels = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)]
                for phrase, label in hashes:
                    last = len(words.hashes) - len(phrase) + 1
                    hit = np.ones(max(last, 0), bool)
                    for k, h in enumerate(phrase):
                        hit &= words.hashes[k:k + len(hit)] == h
                    at = np.flatnonzero(hit)
                    own = np.searchsorted(words.bounds, at, "right") - 1
                    for text, place in zip(own.tolist(), at.tolist(), strict=True):
                        if place + len(phrase) <= words.bounds[text + 1]:
                            places[text].append(place - int(words.bounds[text]))
                            base[text].add(label)
                spans, score = [[] for _ in range(n)], [1.0 if p else 0.0 for p in places]
                for start, end, label, edits, size in find_notices(LOWER[texts.data].tobytes(), notices, texts.bounds):
                    text = int(np.searchsorted(texts.bounds, start, "right")) - 1
                    offset = int(texts.bounds[text])
                    spans[text].append({"label": label, "start": start - offset, "end": end - offset, "edits": edits})
                    labels[text].add(label)
                    score[text] = max(score[text], 1 - edits / size)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(texts.first, n),
                    "n_words": pa.array(np.diff(words.bounds).astype(np.int64)),
                    "n_base": pa.array([len(p) for p in places], pa.int64()),
                    "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                    "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                    "base_labels": pa.array([sorted(b) for b in base], pa.list_(pa.string())),
                    "labels": pa.array([sorted(a | b) for a, b in zip(labels, base, strict=True)], pa.list_(pa.string())),
                    "notices": pa.array(spans, pa.list_(struct)), "score": pa.array(score, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
             "labels array<string>, notices array<struct<label: string, start: long, end: long, edits: int>>, score double")
