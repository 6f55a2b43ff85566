"""Table history and upkeep as ordinary Spark jobs.

Bronze is append-only and every row carries its load stamp, so earlier states
of silver are queries over bronze, and upkeep jobs (pruning superseded rows,
compacting small files, clustering for file skipping) rewrite tables into new
locations without any transaction log.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import casting as C
from admart.operators.dedup import TS


def stamp_of_batch(bronze: DataFrame, batch_id: str | None):
    """The load stamp of a batch id (one scalar); None for no batch, an error for an unknown one."""
    if batch_id is None:
        return None
    stamp = bronze.filter(F.col("_batch_id") == batch_id).agg(F.max(TS).alias("t")).first()["t"]
    if stamp is None:
        raise ValueError(f"no load has the batch id {batch_id!r}")
    return stamp


def newest_batch(bronze: DataFrame) -> str | None:
    """The batch id of the last load (one scalar)."""
    last = bronze.agg(F.max(F.struct(TS, "_batch_id")).alias("last")).first()["last"]
    return last and last["_batch_id"]


def loaded_until(bronze: DataFrame, until) -> DataFrame:
    """Bronze rows landed at or before ``until`` (a time): later loads, reruns and corrections drop out."""
    t = until if isinstance(until, Column) else F.lit(str(until)).cast("timestamp")
    return bronze.filter(F.col(TS) <= t)


def load_history(bronze: DataFrame) -> DataFrame:
    """One row per load: version number, stamp, source file, load date and row count.

    Rows are counted per batch with a partial aggregate; only the per-load
    result, bounded by the load calendar, is numbered in stamp order.
    """
    loads = bronze.groupBy("_batch_id").agg(
        F.min(TS).alias("loaded_at"), F.min("_source_file").alias("source_file"),
        F.min("ingest_date").alias("ingest_date"), F.count(F.lit(1)).alias("row_count"))
    version = F.row_number().over(Window.orderBy("loaded_at", "_batch_id")) - 1
    return loads.select(version.cast("bigint").alias("version"), F.col("_batch_id").alias("batch_id"),
                        "loaded_at", "source_file", "ingest_date", "row_count")


def retention_prune(bronze: DataFrame, key_text: str, cutoff) -> DataFrame:
    """Drop row versions superseded at or before ``cutoff``.

    Per typed key (NULL keys as one group) the newest stamp at or before the
    cutoff is found with a partial aggregate and joined back; rows older than
    it go, everything from it onward stays, so any state at or after the
    cutoff can still be rebuilt.
    """
    t = F.lit(str(cutoff)).cast("timestamp")
    typed = bronze.withColumn("_k", C.to_int(key_text))
    newest = (typed.filter(F.col(TS) <= t).groupBy("_k").agg(F.max(TS).alias("_kept_from")))
    joined = typed.join(newest, typed["_k"].eqNullSafe(newest["_k"]), "left").drop(newest["_k"])
    keep = F.col("_kept_from").isNull() | (F.col(TS) >= F.col("_kept_from"))
    return joined.filter(keep).select(*bronze.columns)


def zorder_key(columns: list[Column], bits: int = 16) -> Column:
    """Interleave the low ``bits`` bits of each (non-negative integer) column into one sort key."""
    key = F.lit(0).cast("long")
    n = len(columns)
    for b in range(bits):
        for i, c in enumerate(columns):
            bit = F.shiftright(c.cast("long"), b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * n + i))
    return key


def zorder_cluster(df: DataFrame, columns: list[str], files: int) -> DataFrame:
    """Rows ordered along a Z-curve over ``columns`` and cut into ``files`` contiguous ranges.

    Each column (integers, or dates as day numbers) is cut at its approximate
    quantiles into ranges of about equally many rows, so a few extreme values
    cannot squeeze the others into one range. There are as many combinations of
    ranges as files, so a file seldom spans several. The cuts of all columns
    come from one aggregate.
    """
    bits = max(1, round(math.log2(files) / len(columns)))

    def numeric(c: str) -> Column:
        col = F.col(c)
        return F.unix_date(col) if dict(df.dtypes)[c] == "date" else col.cast("long")

    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(numeric(c), shares).alias(f"c{i}") for i, c in enumerate(columns)]).first()

    # A bucket is the number of cuts up to the value; a value that fills several ranges has the last of them.
    def bucket(values: list | None, value: Column) -> Column:
        points = F.array(*[F.lit(v).cast("long") for v in sorted(set(values or []))]).cast("array<bigint>")
        return F.coalesce(F.size(F.filter(points, lambda cut: cut <= value)), F.lit(0))

    scaled = [bucket(cuts[f"c{i}"], numeric(c)) for i, c in enumerate(columns)]
    keyed = df.withColumn("_z", zorder_key(scaled, bits))
    return keyed.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")


def file_range_profile(df_with_file: DataFrame, column: str, value) -> DataFrame:
    """Per data file: row count, min and max of ``column`` and whether ``value`` could be inside."""
    prof = df_with_file.groupBy("_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(column).alias("min_value"), F.max(column).alias("max_value"))
    v = F.lit(value)
    return prof.select(
        F.regexp_extract("_file", r"([^/]+)$", 1).alias("file_name"), "row_count", "min_value", "max_value",
        F.coalesce((F.col("min_value") <= v) & (v <= F.col("max_value")), F.lit(False)).alias("may_contain"))


def compaction_layout(df: DataFrame, rows_per_file: int, part: str) -> DataFrame:
    """Rows arranged so each ``part`` value is written as about rows / rows_per_file files.

    Every partition value gets ceil(rows / rows_per_file) hash buckets and the
    shuffle is on (value, bucket): a task holds about one file's worth of rows,
    so a large day is spread over many tasks while its file count stays
    bounded. The per-value counts are one row per partition value, a table
    bounded by the partition calendar, and are broadcast.
    """
    counts = (df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
              .select(part, F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_file)), F.lit(1)).alias("_files")))
    total = counts.agg(F.sum("_files").alias("t")).first()["t"] or 1
    keyed = df.join(F.broadcast(counts), part)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
    return (keyed.withColumn("_bucket", bucket).repartition(int(total), part, "_bucket")
            .drop("_files", "_bucket").select(*df.columns))
