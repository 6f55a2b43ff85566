"""Trees, witnesses and manifests against a level-by-level tree in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from admart.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_siblings(nodes: list[str], i: int) -> str:
    found = ""
    while len(nodes) > 1:
        found += "".join(nodes[i ^ 1:(i ^ 1) + 1])
        nodes, i = [digest("".join(nodes[j:j + 2])) for j in range(0, len(nodes), 2)], i // 2
    return found


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 33])
def test_every_witness_leads_to_the_root(n):
    leaves = [digest(str(i)) for i in range(n)]
    root, witnesses = merkle.append_leaves(leaves)
    assert root == plain_root(leaves)
    assert [merkle.fold(leaf, w) for leaf, w in zip(leaves, witnesses)] == [root] * n
    assert merkle.fold(digest("another"), witnesses[0]) != root
    assert [w.translate(str.maketrans("", "", "LR-")) for w in witnesses] == [plain_siblings(leaves, i) for i in range(n)]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_over_blocks_of_any_size(spark, height):
    """Blocks of two or four leaves need several levels; NULL keys, repeated rows and clashing columns are included."""
    rows = [(i, "en" if i % 3 else None, f"text {i}") for i in range(23)] + [(5, "en", "text 5"), (None, "de", ""), (None, None, None)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string")
    leaves = docs.select("id", "lang", merkle.row_digest([F.col("id"), F.col("text")]).alias("leaf"), F.lit(1).alias("root"), F.lit(2).alias("tree"))
    got = merkle.manifest(leaves, "leaf", "lang", "id", height).withColumn("folded", merkle.folded("leaf", "witness")).collect()

    def field(value):
        text = None if value is None else str(value)
        return "-" if text is None else f"{len(text.encode())}:{text}"
    trees: dict = {}
    for i, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(lang, []).append(digest(field(i) + field(text)))
    roots = {lang: plain_root(trees[lang]) for lang in sorted(trees, key=lambda x: (x is not None, x or ""))}
    assert len(got) == len(rows)
    assert all(r.subroot == roots[r.lang] and r.root == r.folded == plain_root(list(roots.values())) for r in got)
    assert sorted(r.leaf for r in got) == sorted(x for t in trees.values() for x in t)
    assert {r.tree for r in got} == {2}


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.manifest(leaves, "leaf", "lang", "id").collect() == []
