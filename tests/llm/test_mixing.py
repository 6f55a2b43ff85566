"""Targets against sharing out by hand, and the words taken against the targets."""

from __future__ import annotations

import pytest

from admart.llm.mixing import take_counts


def plain_targets(sizes: dict, weights: list[float], most: float) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), float(sum(sizes.values()))
    while open_sources:
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_sources -= above
    return target


def test_targets_and_copies(spark):
    rows = [(s * 100_000 + i, f"s{s}", "word " * (1 + i % 7)) for s, n in enumerate([4000, 300, 20, 900, 2000, 1500, 10]) for i in range(n)]
    rows += [(None, None, "a b\tc"), (None, None, None), (7, "é", ""), (7, "é", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS size", "'x' AS weight")
    got = take_counts(docs, weights=[5, 2, 1], most=3).collect()
    sizes: dict = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain_targets(sizes, [5, 2, 1], 3)
    assert len(got) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source in ("s0", "s1", "s3", "s4", "s5"):
        assert taken[source] == pytest.approx(targets[source], rel=0.1)
    again = take_counts(docs.repartition(5), weights=[5, 2, 1], most=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert take_counts(none, weights=[1]).collect() == []
    blank = spark.createDataFrame([(1, "a", None), (2, "b", "")], none.schema)
    assert [(r.size, r.target) for r in take_counts(blank, weights=[1]).collect()] == [(0, 0.0)] * 2
