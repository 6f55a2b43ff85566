"""Newest-version-wins deduplication.

For each key the row with the newest ``_ingestion_timestamp`` wins; rows of
one load share that stamp, so ties go to the greatest row comparing the
remaining columns in order, descending, NULLs last. NULL keys form one group.

The winner is found with ``max(struct(ts, col1, col2, ...))`` per key. Struct
ordering compares fields left to right with NULL lowest, which is exactly the
rule above. Unlike a window, the aggregate is computed partially before the
shuffle: each task keeps one row per key, so a repeated or hot key (including
the NULL key) never ships all its copies to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "_ingestion_timestamp"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], *,
                   count_as: str | None = None) -> DataFrame:
    """Keep the winning row per key; ``order`` lists the ranking columns, newest first.

    Columns not named in ``order`` ride along after them. With ``count_as``, the
    number of input rows of each key is added under that name.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = order + rest
    aggs: list[Column] = [F.max(F.struct(*[F.col(c) for c in ranked])).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_winner.{c}").alias(c) for c in ranked]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def dedup_latest(df: DataFrame, key: str, ts: str = TS, *, count_as: str | None = None) -> DataFrame:
    """Newest row per ``key``; ties broken on the remaining columns in table order."""
    order = [ts] + [c for c in df.columns if c not in (key, ts)]
    return latest_per_key(df, [key], order, count_as=count_as)
