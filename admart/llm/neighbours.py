"""Approximate nearest neighbours from forests of sorted hash strings.

Every tree gives a vector a long string of bits, one for each side of a random
hyperplane, and keeps the strings of a shard in a sorted array. A query goes
down to the longest prefix that it shares with any string. Then all trees go
up together, a bit at a time, so that their ranges of equal prefixes widen
until they hold enough different candidates. Those are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.storage import Scratch

TREES = 24
BITS = 32
#: Queries sent to the executors at once, which bounds what each of them holds.
QUERY_BLOCK = 20_000


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def usable_vectors(ids: pa.Array, column: pa.Array) -> list[Vectors]:
    """The vectors that take part, by number of components: not null, not zero, and with finite components only."""
    found: dict[int, tuple[list, list]] = {}
    for vec_id, values in zip(ids.to_pylist(), column, strict=True):
        if vec_id is None or not values.is_valid or not len(values.values) or values.values.null_count:
            continue
        own = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(own).all() and own.any():
            found.setdefault(len(own), ([], []))[0].append(vec_id)
            found[len(own)][1].append(own)
    return [Vectors(np.array(i, np.int64), np.stack(v)) for i, v in found.values()]


class PrefixForest:
    """Sorted hash strings of a shard's distinct vectors, one array for each tree."""

    def __init__(self, values: np.ndarray, seed: int = 11):
        self.planes = np.random.Generator(np.random.PCG64(seed)).normal(size=(TREES, BITS, values.shape[1]))
        self.middle = values.mean(axis=0)
        codes = self.codes(values)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """A string of bits for each vector and tree, as a number whose highest bit comes first."""
        powers = np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        centred = values - self.middle
        return np.stack([((centred @ plane.T) > 0) @ powers for plane in self.planes], axis=1)

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the numbers of at least ``enough`` vectors, or of all."""
        size = len(self.order)
        codes = self.codes(queries)
        ranges = np.empty((BITS + 1, TREES, 2, len(queries)), np.int64)
        for drop in range(BITS + 1):
            low = codes >> drop << drop
            for t in range(TREES):
                ranges[drop, t, 0] = np.searchsorted(self.sorted[:, t], low[:, t])
                ranges[drop, t, 1] = np.searchsorted(self.sorted[:, t], low[:, t] + (1 << drop))
        total = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        for q in range(len(queries)):
            drop = int(np.argmax(total[:, q] >= min(enough, size)))
            while True:
                found = np.zeros(size, bool)
                for t in range(TREES):
                    found[self.order[ranges[drop, t, 0, q]:ranges[drop, t, 1, q], t]] = True
                if drop == BITS or np.count_nonzero(found) >= enough:
                    break
                drop += 1
            yield np.flatnonzero(found)


def _search_shard(shard: Vectors, queries: Vectors, k: int, share: float, least: int):
    """(query number, id, distance) of each query's nearest candidates in one shard."""
    order = np.argsort(shard.ids, kind="stable")
    ids, values = shard.ids[order], shard.values[order]
    # Copies of a vector are one candidate. Of each, only the k + 1 smallest ids can be among the nearest.
    _, first, copy = np.unique(np.ascontiguousarray(values).view(f"V{values.shape[1] * 8}")[:, 0], return_index=True, return_inverse=True)
    by_copy = np.argsort(copy, kind="stable")
    bounds = np.searchsorted(copy[by_copy], np.arange(len(first) + 1))
    distinct = values[first]
    rows, found, distances = [], [], []
    for q, near in enumerate(PrefixForest(distinct).candidates(queries.values, max(least, int(share * len(distinct))))):
        distance = np.sqrt(((distinct[near] - queries.values[q]) ** 2).sum(axis=1))
        if len(near) > k + 1:
            close = distance <= np.partition(distance, k)[k]
            near, distance = near[close], distance[close]
        for v, d in zip(near.tolist(), distance.tolist(), strict=True):
            for i in by_copy[bounds[v]:min(bounds[v] + k + 1, bounds[v + 1])].tolist():
                if ids[i] != queries.ids[q]:
                    rows.append(q)
                    found.append(ids[i])
                    distances.append(d)
    return np.array(rows, np.int64), np.array(found, np.int64), np.array(distances)


def _search_block(vectors: DataFrame, queries: list[Vectors], k: int, share: float, least: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        best = {}
        for batch in batches:
            for shard in usable_vectors(batch.column("vec_id"), batch.column("embedding")):
                for n, wanted in enumerate(shared.value):
                    if wanted.values.shape[1] != shard.values.shape[1]:
                        continue
                    found = _search_shard(shard, wanted, k, share, least)
                    row, vec_id, distance = (np.concatenate(x) for x in zip(found, best.get(n, found), strict=True)) \
                        if n in best else found
                    order = np.lexsort((vec_id, distance, row))
                    row, vec_id, distance = row[order], vec_id[order], distance[order]
                    top = np.arange(len(row)) - np.searchsorted(row, row) < k
                    best[n] = row[top], vec_id[top], distance[top]
        for n, (row, vec_id, distance) in best.items():
            yield pa.record_batch({"query_id": pa.array(shared.value[n].ids[row]), "vec_id": pa.array(vec_id), "score": pa.array(distance)})

    return vectors.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.6, least: int = 400) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest vectors found, by Euclidean distance.

    Both tables have ``vec_id`` (long, unique) and ``embedding`` (array of
    numbers). A query is no neighbour of itself; ties go to the smaller id. Null
    and zero vectors, and those with null or non-finite components, take no
    part; vectors of different length are never compared. Each shard, an Arrow
    batch of rows, is searched for ``share`` of its distinct vectors, at least
    ``least``: more find more of the true neighbours. Where the nearest vector is
    hardly nearer than any other, as among random ones, that share must be high.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    results, ids, values = [], [], []

    def search():
        block = usable_vectors(pa.array(ids, pa.int64()), pa.array(values, pa.list_(pa.float64())))
        results.append(scratch.keep(_search_block(vectors, block, k, share, least)))

    for row in queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).toLocalIterator():
        ids.append(row.vec_id)
        values.append(row.embedding)
        if len(ids) == QUERY_BLOCK:
            search()
            ids, values = [], []
    search()
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
