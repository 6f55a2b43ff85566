"""Vectorised splitting of UTF-8 text columns into hashed words.

Executors receive text columns as Arrow arrays. The functions here look at the
arrays' bytes directly, a few megabytes at a time, so that splitting and
hashing words costs a handful of numpy passes instead of a Python step per
word. Both word classes below are decided by single ASCII bytes; the bytes of
longer UTF-8 characters always belong to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20

_CODES = np.arange(256)
LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)
#: Words are runs of anything but ASCII white space.
SPACED = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x41) & (_CODES <= 0x5A)) \
    | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Texts(NamedTuple):
    """A block of consecutive texts: their numbers in the column, bytes and bounds in those bytes."""
    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """The words of a block: hashes, byte ranges, and per text the range of its words."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole texts of about ``block_bytes``; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block_bytes, "right")) - 1)
        yield Texts(lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
        lo = hi


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def split_words(texts: Texts, kind: np.ndarray, lower: bool = True) -> Words:
    """The words of every text, lower-cased (A-Z only) if asked for, as 64-bit hashes with their places."""
    data = LOWER[texts.data] if lower else texts.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(n + 1, bool)
    edge[texts.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``split_words`` gives."""
    if not words:
        return np.empty(0, np.uint64)
    block = [w.encode() for w in words]
    bounds = np.concatenate([[0], np.cumsum([len(b) for b in block])])
    return split_words(Texts(0, np.frombuffer(b"".join(block), np.uint8), bounds), np.ones(256, bool)).hashes


def filter_texts(docs: DataFrame, keep: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for whose ``text`` the function returns true, with all their columns."""

    def run(batches):
        for batch in batches:
            masks = [keep(texts) for texts in text_blocks(batch.column("text"))]
            if masks:
                yield batch.filter(pa.array(np.concatenate(masks)))

    return docs.mapInArrow(run, docs.schema)
