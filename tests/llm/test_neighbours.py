"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from admart.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(ids, x, q, k):
    d = np.sqrt(((x - x[list(ids).index(q)]) ** 2).sum(axis=1))
    return [(int(i), float(v)) for v, i in sorted(zip(d, ids, strict=True)) if i != q][:k]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 64)).astype(np.float32)
    x[500:1500] = x[500]  # a vector with very many copies
    ids = rng.permutation(3000)
    df = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, x, strict=True)], SCHEMA).repartition(3)
    out = nearest_neighbours(df, df.where("vec_id % 100 = 0")).collect()
    hits = total = 0
    for q in range(0, 3000, 100):
        own = sorted((r for r in out if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        truth = brute_force(ids, x.astype(np.float64), q, 10)
        hits += len({r.vec_id for r in own} & {i for i, _ in truth})
        total += 10
        assert all(abs(dict(truth).get(r.vec_id, r.score) - r.score) < 1e-12 for r in own)
    assert hits / total >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [0.0, 1.0]),
            (7, []), (8, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    out = nearest_neighbours(df, df).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in out) == [(0, 1, 1), (0, 2, 6), (1, 1, 0), (1, 2, 6), (6, 1, 0), (6, 2, 1)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
