"""Incremental loads: high-water marks, keyed upserts, column merges and replays.

Parquet tables cannot be updated in place, so each operator computes the next
state of the rows it touches as a DataFrame; ``admart.sources.lake`` then
rewrites only the partitions holding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.dedup import TS, latest_per_key


def high_water_mark(target: DataFrame | None, column: str = "last_updated_at"):
    """Largest stamp in the target; None when the target is absent or empty.

    A single scalar reaches the driver, so the source filter that uses it is
    a literal that Spark pushes down to the scan.
    """
    if target is None:
        return None
    return target.agg(F.max(column).alias("m")).first()["m"]


def rows_after_mark(source: DataFrame, mark, column: str = "silver_loaded_at") -> DataFrame:
    """Source rows stamped strictly after the mark; all rows when there is no mark."""
    if mark is None:
        return source
    return source.filter(F.col(column) > F.lit(mark))


def upsert(target: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """New rows replace target rows with the same key; other target rows stay.

    Columns that only the new rows carry are added, NULL on untouched rows.
    """
    keys = new_rows.select(key).distinct()
    kept = target.join(keys, target[key].eqNullSafe(keys[key]), "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True)


def rewrite_partitions(target: DataFrame, new_rows: DataFrame, key: str, part: str,
                       replaced_keys: DataFrame | None = None,
                       parts: list | None = None) -> tuple[DataFrame, list]:
    """Next state of every partition an upsert changes, and the list of those partitions.

    ``replaced_keys`` (default: the keys of ``new_rows``) lose their old rows;
    keys among them without a new row are thereby deleted. A partition is
    touched when it receives a new row or holds an old row of a replaced key
    (a key whose date or status moved leaves its old partition). Callers that
    already know the touched partitions pass ``parts`` and skip the lookup.
    The partition list is bounded by the partition column's calendar, so it is
    collected and used as a literal filter that prunes the scan.
    """
    keys = (replaced_keys if replaced_keys is not None else new_rows.select(key)).select(key).distinct()
    if parts is None:
        old_parts = target.join(keys, target[key].eqNullSafe(keys[key]), "left_semi").select(part)
        parts = [r[0] for r in old_parts.unionByName(new_rows.select(part)).distinct().collect()]
    in_parts = target.filter(F.col(part).isin(parts))
    kept = in_parts.join(keys, in_parts[key].eqNullSafe(keys[key]), "left_anti")
    return kept.unionByName(new_rows, allowMissingColumns=True), parts


def reject_repeated_keys(source: DataFrame, key: str) -> None:
    """Raise when a merge source holds a key more than once."""
    repeated = source.groupBy(key).count().filter("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"merge source repeats {key} = {repeated[0][key]!r}")


def merge_upsert(target: DataFrame, source: DataFrame, key: str, stamp_col: str | None = None,
                 at=None) -> DataFrame:
    """Matched keys take every source value (NULLs included), new keys are inserted, nothing is deleted.

    Keys match NULL-safely. With ``stamp_col``, touched rows get the stamp ``at``.
    """
    reject_repeated_keys(source, key)
    src = source
    if stamp_col:
        src = src.withColumn(stamp_col, F.lit(str(at)).cast("timestamp"))
    return upsert(target, src.select(*target.columns), key)


def merge_columns(target: DataFrame, source: DataFrame, key: str, columns: list[str], stamp_col: str,
                  at) -> DataFrame:
    """Update only ``columns`` of matched rows (a NULL overwrites); insert new keys with NULL elsewhere."""
    stamp = F.lit(str(at)).cast("timestamp")
    s = source.select(F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in columns],
                      F.lit(True).alias("_in_source"))
    j = target.join(s, target[key] == s["_s_key"], "full_outer")
    matched = F.col("_in_source").isNotNull()
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(F.col(key), F.col("_s_key")).alias(key))
        elif c in columns:
            out.append(F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            out.append(F.when(matched, stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def replay_versions(typed: DataFrame, key: str, business: list[str], valid: Column) -> DataFrame:
    """For a replay of every load in order, the last state each key held while valid.

    Rebuilding silver after each load t and loading it into an incremental
    table stamped t leaves, for every key, the values of the newest valid kept
    row, stamped with the last load before the key's next (invalid) version,
    or with the last load overall when the key is still valid. This computes
    that closed form in one pass: per key, one version per load stamp carrying
    it, ordered by stamp.
    """
    loads = typed.select(TS).distinct()
    last_load = loads.agg(F.max(TS).alias("m")).first()["m"]
    versions = latest_per_key(typed.filter(F.col(key).isNotNull()).select(key, TS, *[c for c in business if c != key]),
                              [key, TS], [c for c in business if c != key])
    order = Window.partitionBy(key).orderBy(TS)
    # The latest valid version of each key, and when the following version arrived.
    last = F.max(F.when(valid, F.col(TS))).over(Window.partitionBy(key))
    last_valid = (versions.withColumns({"_next": F.lead(TS).over(order), "_last": last})
                  .filter(F.col(TS) == F.col("_last")).drop("_last"))
    # The last load strictly before the next version.
    prior = loads.withColumn("_prev_load", F.lag(TS).over(Window.orderBy(TS)))
    with_prev = last_valid.join(prior.select(F.col(TS).alias("_next"), "_prev_load"), "_next", "left")
    stamped = with_prev.withColumn("_held_until", F.when(F.col("_next").isNull(), F.lit(last_load))
                                   .otherwise(F.col("_prev_load")))
    return stamped.select(*business, "_held_until")
