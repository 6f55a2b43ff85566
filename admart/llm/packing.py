"""Pack documents into fixed-length token sequences by concatenating and cutting.

All token ids form one long stream: each document's ids and an end id, in the
order of the stored partitions. A first pass tokenizes the texts and adds up
ids within each partition. The sums over partitions, a number for each, then
give every partition its global offset. A second pass cuts the stream at the
multiples of the sequence length. A document that crosses a boundary leaves
one record on each side, so only the very last sequence needs padding.
"""

from __future__ import annotations

import json
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import Scratch

TOKENIZER = "byte_bpe_50k.json"
#: Where a byte-level BPE tokenizer begins new pieces.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _bytes_by_character() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: its own if that is printable."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """The ids that a byte-level BPE file of the tokenizers library stands for.

    They are computed by tiktoken, in a quarter of the time. It merges the pair
    with the lowest id first, so the file's merges must be numbered in order.
    Texts that it refuses, such as those with a million spaces in a row, are
    left to the tokenizers library itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        with open(path, encoding="utf-8") as file:
            merges = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in json.load(file)["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError(f"{path}: merges are not numbered in order")
        byte = _bytes_by_character()
        special = {token.content: id_ for id_, token in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(byte[c] for c in token): id_ for token, id_ in vocabulary.items() if token not in special}
        self.dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._tokenizer = tokenizer
        self._encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        try:
            ids = self._encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str | None) -> TextEncoder:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenize(docs: DataFrame, end_id: int, tokenizer: str | None) -> DataFrame:
    """(doc_id, ids, n, part, before): packed ids with the end id, and the ids before them in the task's partition."""

    def run(batches):
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                some = batch.slice(lo, 200)
                ids = [encoder.encode(text or "") + end for text in some.column("text").to_pylist()]
                n = np.array([len(x) for x in ids], np.int64) // len(end)
                sums = np.cumsum(n)
                yield pa.record_batch({"doc_id": some.column("doc_id"), "ids": pa.array(ids, pa.binary()), "n": pa.array(n),
                                       "part": pa.array(np.full(len(n), part, np.int64)), "before": pa.array(before + sums - n)})
                before += int(sums[-1])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, n long, part long, before long")


def pack(docs: DataFrame, length: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``docs`` has ``doc_id`` (long) and ``text``. ``tokenizer`` is the path of a
    byte-level BPE file for the tokenizers library that every executor can open;
    without it, the file ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``ids`` are little-endian unsigned 32-bit numbers. A null or
    empty text is only an end id; every row is packed, however often it repeats.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    tokens = scratch.keep(tokenize(docs, end_id, tokenizer))
    totals = sorted((r["part"], r["n"]) for r in tokens.groupBy("part").agg(F.sum("n").alias("n")).collect())
    offsets = dict(zip([p for p, _ in totals], accumulate([n for _, n in totals], initial=0), strict=False))
    shared = docs.sparkSession.sparkContext.broadcast(offsets)

    def cut(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                n = some.column("n").to_numpy()
                begin = some.column("before").to_numpy() + np.array([shared.value[p] for p in some.column("part").to_pylist()])
                first, last = begin // length, (begin + n - 1) // length
                pieces = last - first + 1
                row = np.repeat(np.arange(len(n)), pieces)
                sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.maximum(sequence * length, begin[row])
                end = np.minimum((sequence + 1) * length, (begin + n)[row])
                packed = [np.frombuffer(x, f"<u{len(x) // k}").astype("<u4") for x, k in zip(some.column("ids").to_pylist(), n, strict=True)]
                a, b = (start - begin[row]).tolist(), (end - begin[row]).tolist()
                yield pa.record_batch({
                    "doc_id": some.column("doc_id").take(pa.array(row)), "start": pa.array(start - begin[row]),
                    "length": pa.array(end - start), "doc_tokens": pa.array(n[row]), "sequence_id": pa.array(sequence),
                    "offset": pa.array(start - sequence * length),
                    "ids": pa.array([packed[r][i:j].tobytes() for r, i, j in zip(row.tolist(), a, b, strict=True)], pa.binary())})

    return tokens.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
