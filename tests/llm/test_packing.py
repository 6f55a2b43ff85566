"""Packed sequences against the plain tokenizer."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from admart.llm.packing import TextEncoder, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", " ", "  ", "a", " a b", "a  b", "a \n b\n\nc ", "it's 12,5 %", "Ünï çödé  x   y", "\t tab", "x" * 3000,
         "one two three. " * 900, None, "ends with space ", "emoji 🙂 🙂🙂", "<|endoftext|> a <|endoftext|>"]


def ids_of(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_tokenizers_library():
    encoder, rng = TextEncoder(PATH), random.Random(3)
    parts = ["a", "the", "ing", "'s", "'S", "'re", "1", "٣", "é", "日", "\n", "\r\n", "\t", " ", "  ", "\u3000", "\x85", "!", "?<|", "<|endoftext|>", "🙂", "\x00"]
    texts = [t for t in TEXTS if t is not None] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += [" " * 1_000_000 + "a", " " * 100_000 + "a", "!" * 100_000, *(f"a{chr(c)}1{chr(c)} {chr(c)}{chr(c)}\n{chr(c)}" for c in range(0xD800))]
    wanted = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(encoder.encode(t), encoder.dtype).tolist() == w.ids for t, w in zip(texts, wanted, strict=True))


@pytest.mark.parametrize("length", [7, 1024])
def test_round_trip(spark, length):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n int").repartition(4)
    pieces = sorted(pack(docs, length).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in pieces:  # no gap within or between sequences
        assert r.sequence_id * length + r.offset == at and r.length == len(r.ids) // 4 and r.offset + r.length <= length
        at += r.length
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in pieces if r.doc_id == k), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*ids_of(text), 0] and {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
