"""Whole groups of rows inside Arrow-based tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding only whole groups, with the row numbers at which groups begin and the last one ends.

    The rows must come sorted by ``key``, an integer column without nulls, with
    each group in one partition. A group may span any number of batches.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield _bounds(pa.Table.from_batches(held), key)
            held = []
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield _bounds(pa.Table.from_batches([*held, batch.slice(0, last)]), key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _bounds(pa.Table.from_batches(held), key)


def _bounds(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
