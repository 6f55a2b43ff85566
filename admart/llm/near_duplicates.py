"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. Two documents are linked
when the Jaccard similarity of their sets reaches the threshold, and the
connected components of those links are the groups of near duplicates.

Candidates come from a forest of branching trees. Every set is first reduced
to a sketch of minwise values. At the root of a tree a document goes to the
child that one minwise value names; similar sets go to the same child with a
probability equal to their similarity. Small nodes are compared exhaustively.
Large nodes branch again, by several further minwise values. Independent trees
repeat this until the chance to miss a link is below one in a million.

A node or group can also be large because all of it is nearly the same. So its
documents are first compared with one of them. Those alike to it are linked
already and need not meet each other; only the others still meet all of them.

The sketches only decide which documents meet. Links are confirmed on the full
sets, which are computed just for documents that have a candidate at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.components import connected_components
from admart.llm.grouped import whole_groups
from admart.llm.storage import Scratch
from admart.llm.words import SPACED, Texts, mix, split_words, text_blocks

#: Minwise values of a sketch. At a similarity of 0.8, fewer than half of them agree once in ten million pairs.
SKETCH = 64
TREES = 10
BRANCHES = 3
DEPTH = 4
#: A node or group with more documents, or more shingles in total, is branched or dealt out in blocks.
NODE_DOCS = 2000
NODE_SHINGLES = 1_500_000

_RNG = np.random.Generator(np.random.PCG64(7))
_MINWISE = _RNG.integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles; a shorter text is one shingle, one without words none."""
    words = split_words(texts, SPACED)
    n = len(words.hashes)
    hashes = np.zeros(max(n - width + 1, 0), np.uint64)
    for k in range(width):
        hashes += words.hashes[k:n - width + 1 + k] * _PLACES[k] if len(hashes) else 0
    hashes = mix(hashes)
    for lo, hi in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if hi - lo >= width:
            yield np.unique(hashes[lo:hi - width + 1])
        elif hi > lo:
            short = np.sum(words.hashes[lo:hi] * _PLACES[:hi - lo], dtype=np.uint64, keepdims=True)
            yield mix(short + np.uint64(hi - lo))
        else:
            yield np.empty(0, np.uint64)


def _sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minwise values for every non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * m, starts) >> np.uint64(32) for m in _MINWISE], axis=1).astype("<u4")


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(rows).view(np.uint8)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (data.shape[1] if len(rows) else 0)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, s1, s2, sketch): the size, a 128-bit signature and the sketch of every document's set."""

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                sets = list(shingle_sets(texts, width))
                n = np.array([len(s) for s in sets], np.int64)
                full = [s for s in sets if len(s)]
                sketch = np.zeros((len(sets), SKETCH), "<u4")
                if full:
                    sketch[n > 0] = _sketch(full)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "n_shingles": pa.array(n),
                    "s1": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "s2": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "sketch": _fixed_binary(sketch)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, s1 long, s2 long, sketch binary")


def in_blocks(members: DataFrame, node_docs: int, node_shingles: int | None = None) -> DataFrame:
    """Deal groups out to cells in which every two members meet, unless both are ``linked`` to their group's first one.

    ``members`` has ``grp``, ``doc_id``, ``n_shingles``, ``linked`` and more. Both
    the linked and the other members are cut into parts by a hash of the id. Each
    part of the others meets itself and every other part in a cell of its own, so
    a group of one part is one cell, and one in which all are linked has none.
    """
    def parts(linked: bool):
        own = F.when(F.col("linked") == linked, F.col("n_shingles"))
        by_size = F.ceil(F.sum(own.cast("double")) / node_shingles) if node_shingles else F.lit(0)
        return F.greatest(F.ceil(F.count(own) / node_docs), by_size, F.lit(0)).cast("long")

    sizes = members.groupBy("grp").agg(parts(False).alias("others"), parts(True).alias("alike")).where("others > 0")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(F.col(n), F.lit(1)))
    part = F.when(F.col("linked"), F.col("others") + place("alike")).otherwise(place("others"))
    meets = F.when(F.col("linked"), F.col("others")).otherwise(F.col("others") + F.col("alike"))
    return (members.join(sizes, "grp").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
            .withColumn("cell", F.xxhash64("grp", F.least("part", "other"), F.greatest("part", "other")))
            .drop("part", "other", "others", "alike", "grp", "linked"))


def least_agreeing(percent: int) -> int:
    """Equal minwise values that two sets at the threshold have but for a negligible chance."""
    return SKETCH * percent // 100 - 4 * int(np.ceil((SKETCH * percent * (100 - percent)) ** 0.5 / 100)) - 4


def compare_with_first(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (grp, doc_id, n_shingles, sketch) with their group's ``first_id`` and whether their sketches are alike, ``linked``."""
    first = members.groupBy("grp").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
    equal = F.filter(F.sequence(F.lit(0), F.lit(SKETCH - 1)), lambda k: F.substring(F.col("sketch"), k * 4 + 1, F.lit(4))
                     == F.substring(F.col("first.sketch"), k * 4 + 1, F.lit(4)))
    sizes = (F.col("n_shingles"), F.col("first.n_shingles"))
    alike = (F.size(equal) >= least_agreeing(percent)) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
    return members.join(first, "grp").select(*members.columns, F.col("first.doc_id").alias("first_id"), alike.alias("linked"))


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as the symmetric matrix ``near``, without cycles."""
    free = np.ones(len(near), bool)
    found = []
    for root in range(len(near)):
        if not free[root]:
            continue
        free[root] = False
        stack = [root]
        while stack:
            at = stack.pop()
            new = np.flatnonzero(near[at] & free)
            free[new] = False
            found += [(at, int(k)) for k in new]
            stack += new.tolist()
    return found


def _link_batch(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = (np.array(pairs, np.int64).reshape(-1, 2)).T
    return pa.record_batch({"a": pa.array(ids[a]), "b": pa.array(ids[b])})


def sketch_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links that join all members of a cell whose sketches look similar enough to be worth an exact comparison."""
    least = least_agreeing(percent)

    def run(batches):
        for table, bounds in whole_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            n = table.column("n_shingles").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<u4").reshape(-1, SKETCH)
            pairs = []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                if hi - lo == 2:
                    if np.count_nonzero(sketch[lo] == sketch[lo + 1]) >= least:
                        pairs.append((lo, lo + 1))
                    continue
                part, size = sketch[lo:hi], n[lo:hi]
                same = np.zeros((hi - lo, hi - lo), np.uint8)
                for column in part.T:
                    same += column[:, None] == column
                near = (same >= least) & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))
                pairs += [(lo + a, lo + b) for a, b in _forest(near)]
            if pairs:
                yield _link_batch(ids, pairs)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections, from products of 0/1 matrices over slices of the shared shingles."""
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = counts[codes] > 1
    rows, codes = rows[keep], shared[codes[keep]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for lo in range(0, int(codes[-1]) + 1 if len(codes) else 0, step):
        a, b = np.searchsorted(codes, [lo, lo + step])
        dense = np.zeros((len(sets), step), np.float32)
        dense[rows[a:b], codes[a:b] - lo] = 1
        total += dense @ dense.T
    return total.astype(np.int64)


def exact_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links that join exactly the members of a cell that pairs at or above the threshold connect."""

    def run(batches):
        for table, bounds in whole_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            column = table.column("shingles").combine_chunks()
            pairs = []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                sets = [np.frombuffer(column[k].as_buffer(), np.uint64) for k in range(lo, hi)]
                size = np.array([len(s) for s in sets])
                if len(sets) == 1:
                    continue
                if len(sets) == 2:
                    both = len(np.intersect1d(*sets, assume_unique=True))
                    if 100 * both >= percent * (size.sum() - both):
                        pairs.append((lo, lo + 1))
                    continue
                both = overlaps(sets)
                near = 100 * both >= percent * (size[:, None] + size - both)
                pairs += [(lo + a, lo + b) for a, b in _forest(near)]
            if pairs:
                yield _link_batch(ids, pairs)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): every document's whole set as packed 64-bit hashes."""

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "shingles": pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())})

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def exact_with_first(candidates: DataFrame, groups: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(grp, doc_id, first_id, linked): which members of ``groups`` (grp, doc_id) reach the threshold with their group's first one."""
    first = groups.groupBy("grp").agg(F.min("doc_id").alias("first_id"))
    whole = scratch.keep(candidates.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    firsts = first.join(whole.select(F.col("doc_id").alias("first_id"), F.col("shingles").alias("first")), "first_id")

    def run(batches):
        for batch in batches:
            linked = []
            for own, other in zip(batch.column("shingles"), batch.column("first"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, other))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["grp", "doc_id", "first_id"]).append_column("linked", pa.array(linked, pa.bool_()))

    return scratch.keep(candidates.join(groups.select("grp", "doc_id"), "doc_id").join(firsts, "grp")
                        .select("grp", "doc_id", "first_id", "shingles", "first")
                        .mapInArrow(run, "grp long, doc_id long, first_id long, linked boolean"))


def tree_leaves(sets: DataFrame, scratch: Scratch, percent: int, node_docs: int) -> tuple[DataFrame, DataFrame]:
    """The nodes at which the trees stop branching, and links (a, b) found on the way.

    Nodes have two documents or more: grp, doc_id, n_shingles, sketch, and
    whether it is ``linked`` to the first one. A large node branches only if many
    of its documents are not.
    """
    value = lambda k: F.substring("sketch", k * 4 + 1, 4)
    nodes = sets.select("doc_id", F.explode(F.array(*[F.xxhash64(F.lit(t), value(F.lit(t))) for t in range(TREES)]))
                        .alias("grp"))
    leaves, links = [], []
    for depth in range(DEPTH):
        sizes = nodes.groupBy("grp").agg(F.count("*").alias("docs")).where("docs > 1")
        nodes = scratch.keep(nodes.join(sizes, "grp"))
        leaves.append(nodes.where(F.col("docs") <= node_docs).select("grp", "doc_id", F.lit(False).alias("linked")))
        large = nodes.where(F.col("docs") > node_docs)
        if large.isEmpty():
            break
        compared = scratch.keep(compare_with_first(large.select("grp", "doc_id").join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id"), percent))
        links.append(compared.where("linked and doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
        many = compared.groupBy("grp").agg(F.count_if(~F.col("linked")).alias("others")).where(F.col("others") > node_docs)
        if depth == DEPTH - 1:
            many = many.limit(0)
        leaves.append(compared.join(many, "grp", "left_anti").select("grp", "doc_id", "linked"))
        # The node's own key picks the minwise values by which it branches, so all its documents use the same ones.
        pick = lambda b: F.pmod(F.xxhash64("grp", F.lit(b)), F.lit(SKETCH)).cast("int")
        nodes = compared.join(many, "grp", "left_semi").select(
            "doc_id", F.explode(F.array(*[F.xxhash64("grp", F.lit(b), value(pick(b))) for b in range(BRANCHES)])).alias("grp"))
    found = reduce(DataFrame.union, leaves)
    return (scratch.keep(found.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")),
            reduce(DataFrame.union, links) if links else sets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, node_docs: int = NODE_DOCS,
                    node_shingles: int = NODE_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id long, text, ...).

    Documents are linked when ``100 * intersection >= percent * union`` of their
    sets of ``width``-word shingles. ``component_id`` is the smallest doc_id of
    the group, which is the one ``kept``. A null or wordless text has an empty
    set and is linked with nothing. Rows that repeat a doc_id are returned as
    often as they come; a null doc_id is in a group of its own.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.keep(describe_sets(docs, width))
    # Equal sets need one member only; the others join its group at the end.
    equal = scratch.keep(rows.where("n_shingles > 0 and doc_id is not null").groupBy("s1", "s2", "n_shingles")
                         .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    copies = equal.where("copies > 1").select("s1", "s2", "n_shingles", F.col("doc_id").alias("first_id"))
    sets = scratch.keep(rows.join(equal.select("doc_id", "s1", "s2"), ["doc_id", "s1", "s2"], "left_semi")
                        .dropDuplicates(["doc_id", "s1", "s2"]))

    leaves, found = tree_leaves(sets, scratch, percent, node_docs)
    likely = connected_components(found.union(sketch_links(in_blocks(leaves, node_docs), percent)), scratch)

    grouped = scratch.keep(likely.select(F.col("id").alias("doc_id"), F.col("component").alias("grp"))
                           .join(sets.select("doc_id", "n_shingles"), "doc_id"))
    large = grouped.groupBy("grp").agg(F.count("*").alias("docs"), F.sum(F.col("n_shingles").cast("double")).alias("shingles")) \
        .where((F.col("docs") > node_docs) | (F.col("shingles") > node_shingles)).select("grp")
    chosen = grouped.select("doc_id").distinct()
    candidates = full_sets(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi"), width)
    compared = exact_with_first(candidates, grouped.join(large, "grp", "left_semi"), percent, scratch)
    members = grouped.join(compared.select("doc_id", "linked").distinct(), "doc_id", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    cells = candidates.join(in_blocks(members, node_docs, node_shingles).drop("n_shingles"), "doc_id")
    links = scratch.keep(exact_links(cells, percent).union(
        compared.where("linked and doc_id <> first_id").select("doc_id", "first_id")))

    same = rows.join(copies, ["s1", "s2", "n_shingles"], "left").select("doc_id", "n_shingles", "first_id")
    groups = connected_components(links, scratch).select(F.col("id").alias("first_id"), "component")
    component = F.coalesce("component", "first_id", "doc_id")
    return (same.withColumn("first_id", F.coalesce("first_id", "doc_id")).join(groups, "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
