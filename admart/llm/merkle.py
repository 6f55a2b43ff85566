"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that ties it to the root.

Rows become leaves, which are appended to a binary tree in order. A new leaf is
an open subtree of its own; two open subtrees of equal height merge into one.
At that moment every leaf below them learns the sibling that it needs to
compute the merged root, so witnesses grow with the tree and nothing is hashed
again. At the end a node without a partner is hashed alone, level by level,
until one node is left.

Spark cuts the leaves of a tree into aligned blocks of ``2 ** height`` and
grows each block's subtree in a task. The blocks' roots are the next leaves to
append, in blocks of their own, and their witnesses extend those of the rows
below. So no task holds more than one block, however many rows a tree has.

A witness is text: for each level ``L`` or ``R``, the side that the sibling is
on, and its digest, or ``-`` for a node without one.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from admart.llm.storage import PLACE, ROW, Scratch, numbered, ranked

DIGEST = 64


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values as lower-case hex; each is ``-`` if null, else its length in bytes, ``:`` and its text."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def append_leaves(leaves: list[str], height: int = 0) -> tuple[str, list[str]]:
    """The root over the leaves, in order, and each leaf's witness; the tree is made at least ``height`` levels high."""
    steps: list[list[str]] = [[] for _ in leaves]
    # Complete subtrees that wait for a partner, highest first: height, first leaf, root.
    waiting: list[tuple[int, int, str]] = []

    def add(level: int, first: int, root: str, end: int) -> None:
        while waiting and waiting[-1][0] == level:
            _, left, left_root = waiting.pop()
            for witness in steps[left:first]:
                witness.append("R" + root)
            for witness in steps[first:end]:
                witness.append("L" + left_root)
            level, first, root = level + 1, left, _hash(left_root + root)
        waiting.append((level, first, root))

    for i, leaf in enumerate(leaves):
        add(0, i, leaf, i + 1)
    while len(waiting) > 1 or waiting[0][0] < height:
        level, first, root = waiting.pop()
        for witness in steps[first:]:
            witness.append("-")
        add(level + 1, first, _hash(root), len(leaves))
    return waiting[0][2], ["".join(witness) for witness in steps]


def fold(leaf: str, witness: str) -> str:
    """The root that a leaf and its witness lead to."""
    node, at = leaf, 0
    while at < len(witness):
        side, sibling = witness[at], witness[at + 1:at + 1 + DIGEST]
        if side == "-":
            node, at = _hash(node), at + 1
        else:
            node, at = _hash(sibling + node if side == "L" else node + sibling), at + 1 + DIGEST
    return node


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, witness: pd.Series) -> pd.Series:
    """``fold`` over columns."""
    return pd.Series([fold(*pair) for pair in zip(leaf, witness)], dtype=object)


def siblings(witness: Column) -> Column:
    """The digests of a witness, joined, from the leaf upwards."""
    return F.translate(witness, "LR-", "")


def _grow_block(block: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("position")
    whole_tree = block.column("size")[0].as_py() <= 1 << height
    root, witnesses = append_leaves(block.column("digest").to_pylist(), 0 if whole_tree else height)
    # The block's first row carries its root.
    return block.append_column("witness", pa.array(witnesses, pa.string())) \
        .append_column("root", pa.array([root] + [None] * (len(witnesses) - 1), pa.string()))


def _grow(nodes: DataFrame, height: int, scratch: Scratch) -> list[DataFrame]:
    """Blocks of the nodes (tree, position, size, digest), of the blocks' roots, and so on up to one block a tree."""
    levels = []
    while True:
        block = F.shiftright("position", height).alias("block")
        grown = nodes.select("*", block).groupBy("tree", "block")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        levels.append(scratch.keep(grown.applyInArrow(lambda rows: _grow_block(rows, height), f"{fields}, block long, witness string, root string")))
        nodes = levels[-1].where("root IS NOT NULL").select(
            "tree", F.col("block").alias("position"), F.shiftright(F.col("size") + ((1 << height) - 1), height).alias("size"),
            F.col("root").alias("digest"))
        if nodes.where("size > 1").isEmpty():
            return levels


def _extend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with witnesses up to where ``above`` (tree, block, above, and more) ends."""
    more = [c for c in above.columns if c not in ("tree", "block", "above")]
    for level in reversed(levels[1:]):
        above = level.join(above, ["tree", "block"]).select(
            "tree", F.col("position").alias("block"), F.concat("witness", "above").alias("above"), *more)
    return levels[0].drop("root").join(above, ["tree", "block"]) \
        .withColumn("witness", F.concat("witness", "above")).drop("above", "block")


def manifest(leaves: DataFrame, digest: str, tree: str, order: str, height: int = 12) -> DataFrame:
    """The rows with ``witness``, ``subroot`` (of their tree) and ``root`` (of all trees), which replace such columns.

    ``digest`` names the column of leaf digests, without nulls. Rows with equal
    values of ``tree``, null included, form one tree, sorted by ``order`` with
    null first; ties go by digest. The trees' roots, sorted by ``tree`` with
    null first, are the leaves of the last tree. A table without rows gives none.
    One task grows a subtree of ``height`` levels.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    given = leaves.select(F.struct(*leaves.columns).alias("given"), F.col(digest).alias("digest"),
                          F.col(tree).alias("name"), F.col(order).alias("by"))
    rows = ranked(numbered(given, scratch), ["name", "by", "digest", ROW], scratch)
    sizes = rows.groupBy("name").agg(F.min(PLACE).alias("first"), F.count("*").alias("size"))
    trees = scratch.keep(ranked(sizes, ["first"], scratch).withColumnRenamed(PLACE, "tree"))
    nodes = rows.withColumnRenamed("name", "own").join(trees, F.col("own").eqNullSafe(F.col("name"))).select(
        "given", "tree", (F.col(PLACE) - F.col("first")).alias("position"), "size", "digest")
    levels = _grow(nodes, height, scratch)
    subroots = levels[-1].where("root IS NOT NULL").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(trees.count()).cast("long").alias("size"),
        F.col("root").alias("digest"))
    top = _grow(subroots, height, scratch)
    root = top[-1].where("root IS NOT NULL").select("tree", "block", F.lit("").alias("above"), F.col("root").alias("top"))
    above = _extend(top, root).select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("block"),
                                      F.col("witness").alias("above"), F.col("digest").alias("subroot"), "top")
    kept = [F.col(f"given.`{c}`") for c in leaves.columns if c not in ("witness", "subroot", "root")]
    return _extend(levels, above).select(*kept, "witness", "subroot", F.col("top").alias("root"))
