"""Type-2 history: versions with validity ranges, point-in-time lookups and change logs.

Ranges are half-open, [valid_from, valid_to), and valid_to is NULL for the
version in force. Two ways to maintain a history are provided:

* ``scd2_merge`` applies one snapshot of a source to an existing history, as a
  scheduled snapshot job does: newer rows close the open version and open a
  new one, keys missing from the source are closed (hard deletes) and reopen
  when they return.
* ``history_from_loads`` rebuilds, in one pass over the landed loads, the
  history that snapshots taken after every load would have recorded: one
  version per key and distinct load stamp, closed by the key's next version.

``version_ranges`` and ``at_dates`` answer questions about many past dates in
one pass: a version is landed once and counts for every date in its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.dedup import TS, latest_per_key
from admart.operators.incremental import reject_repeated_keys


def history_from_loads(typed: DataFrame, key: str, business: list[str], standardize=None) -> DataFrame:
    """Versions of each non-NULL key, one per distinct load stamp carrying it.

    ``typed`` holds typed business columns and ``_ingestion_timestamp``. Within
    a load the kept row is the greatest by the business columns, as in silver.
    """
    rows = typed.filter(F.col(key).isNotNull()).select(key, TS, *[c for c in business if c != key])
    versions = latest_per_key(rows, [key, TS], [c for c in business if c != key])
    if standardize is not None:
        versions = standardize(versions)
    following = F.lead(TS).over(Window.partitionBy(key).orderBy(TS))
    return versions.select(*business, F.col(TS).alias("updated_at"), F.col(TS).alias("valid_from"),
                           following.alias("valid_to"))


def version_ranges(typed: DataFrame, key: str, business: list[str], period: Column | None = None) -> DataFrame:
    """The newest version of each non-NULL key in each period, with the period that the next one replaces it in.

    ``period`` is computed from a row's load stamp, and is the stamp itself
    unless given. The columns ``valid_from`` and ``valid_to`` hold periods;
    ``valid_to`` is NULL for a key's last version. Rows are shuffled once, by key.
    """
    rest = [c for c in business if c != key]
    began = (F.col(TS) if period is None else period).alias("valid_from")
    rows = typed.filter(F.col(key).isNotNull()).select(key, began, TS, *rest).repartition(key)
    newest = latest_per_key(rows, [key, "valid_from"], [TS, *rest])
    replaced = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return newest.select(*business, "valid_from", replaced.alias("valid_to"))


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The periods in which a key has any version: its overlapping or touching ranges as one."""
    edges = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")))
    steps = (ranges.select(*keys, F.explode(edges).alias("edge")).select(*keys, "edge.*").filter(F.col("at").isNotNull())
             .groupBy(*keys, "at").agg(F.sum("step").alias("step")))
    order = Window.partitionBy(*keys).orderBy("at")
    live = steps.withColumn("live", F.sum("step").over(order) > 0)
    turns = live.withColumn("was", F.lag("live", 1, False).over(order)).filter(F.col("live") != F.col("was"))
    return (turns.withColumn("valid_to", F.lead("at").over(order)).filter("live")
            .select(*keys, F.col("at").alias("valid_from"), "valid_to"))


def at_dates(ranges: DataFrame, dates: list, name: str) -> DataFrame:
    """A row for each of the dates in a row's range; ``dates`` is bounded by the calendar."""
    listed = F.array(*[F.lit(d).cast("date") for d in dates]).cast("array<date>")
    inside = F.filter(listed, lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    return ranges.withColumn(name, F.explode(inside)).drop("valid_from", "valid_to")


def scd2_merge(history: DataFrame | None, source: DataFrame, key: str, at, updated_at: str = "updated_at",
               invalidate_hard_deletes: bool = True) -> DataFrame:
    """The history after one snapshot of ``source`` (one row per key) taken at time ``at``.

    * a key new to the history opens a version at its ``updated_at``;
    * a newer ``updated_at`` closes the open version at that time and opens the next;
    * an equal or older one changes nothing;
    * with ``invalidate_hard_deletes``, an open key missing from the source is
      closed at ``at``; when it returns it opens no earlier than that close.

    A source that repeats a key is rejected.
    """
    at_col = at if isinstance(at, Column) else F.lit(str(at)).cast("timestamp")
    business = [c for c in source.columns if c != updated_at]
    src = source.select(*business, F.col(updated_at).alias("updated_at"))
    reject_repeated_keys(source, key)
    if history is None:
        return src.select(*business, "updated_at", F.col("updated_at").alias("valid_from"),
                          F.lit(None).cast("timestamp").alias("valid_to"))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    last_close = closed.groupBy(key).agg(F.max("valid_to").alias("_last_close"))

    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in open_rows.columns])
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns])
    j = o.join(s, o[f"o_{key}"] == s[f"s_{key}"], "full_outer")
    in_open, in_src = F.col(f"o_{key}").isNotNull(), F.col(f"s_{key}").isNotNull()
    newer = in_open & in_src & (F.col("s_updated_at") > F.col("o_updated_at"))
    deleted = in_open & ~in_src & F.lit(invalidate_hard_deletes)

    def version(prefix: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in business],
                        F.col(f"{prefix}updated_at").alias("updated_at"),
                        valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    no_end = F.lit(None).cast("timestamp")
    # A change dated before the open version began, as after a return, takes effect when that version began.
    changed = F.greatest("s_updated_at", "o_valid_from")
    keep_open = version("o_", F.col("o_valid_from"), no_end)
    close_open = version("o_", F.col("o_valid_from"), F.when(newer, changed).otherwise(at_col))
    open_new = version("s_", F.col("s_updated_at"), no_end)
    rows = (F.when(newer, F.array(close_open, version("s_", changed, no_end)))
            .when(deleted, F.array(close_open))
            .when(in_open, F.array(keep_open))
            .otherwise(F.array(open_new)))
    merged = j.select(F.explode(rows).alias("v")).select("v.*")
    # A returning key never opens before its last close.
    merged = (merged.join(last_close, key, "left")
              .withColumn("valid_from", F.when(F.col("_last_close").isNotNull() & F.col("valid_to").isNull()
                                               & (F.col("valid_from") < F.col("_last_close")),
                                               F.col("_last_close")).otherwise(F.col("valid_from")))
              .drop("_last_close"))
    return closed.unionByName(merged.select(*closed.columns))


def as_of(history: DataFrame, ts) -> DataFrame:
    """Versions in force at ``ts``: valid_from <= ts < valid_to (or open)."""
    t = ts if isinstance(ts, Column) else F.lit(str(ts)).cast("timestamp")
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def attach_version_at(facts: DataFrame, history: DataFrame, key: str, ts: Column,
                      columns: list[str]) -> DataFrame:
    """Left-join each fact to the version of its key in force just before ``ts``.

    The version matches when valid_from < ts <= valid_to (or open). The join is
    an equi-join on the key with the range as a residual condition; a hot key
    meets only its own few versions, and adaptive execution splits its side.
    """
    h = history.select(F.col(key).alias("_h_key"), *[F.col(c).alias(f"_h_{c}") for c in columns],
                       F.col("valid_from").alias("_h_from"), F.col("valid_to").alias("_h_to"))
    f = facts.withColumn("_at", ts)
    cond = ((f[key] == h["_h_key"]) & (h["_h_from"] < f["_at"])
            & (h["_h_to"].isNull() | (h["_h_to"] >= f["_at"])))
    return f.join(h, cond, "left")


def time_in_status(history: DataFrame, key: str, column: str, until) -> DataFrame:
    """Per key and value of ``column``: how often the key entered it, and for how many days it had it.

    An unbroken run of versions with one value, NULL included, is one spell.
    The version in force counts up to ``until``.
    """
    before = F.lag(F.struct(column)).over(Window.partitionBy(key).orderBy("valid_from"))
    enters = before.isNull() | ~before[column].eqNullSafe(F.col(column))
    micros = F.unix_micros(F.coalesce("valid_to", F.lit(str(until)).cast("timestamp"))) - F.unix_micros("valid_from")
    return (history.select(key, column, enters.cast("long").alias("enters"), micros.alias("micros")).groupBy(key, column)
            .agg(F.sum("enters").alias("spells"), (F.sum("micros") / F.lit(86_400_000_000.0)).alias("days_in_status")))


def attribute_changes(history: DataFrame, key: str, columns: list[str], formats: dict | None = None) -> DataFrame:
    """One row per (key, change time, column) where consecutive versions differ.

    NULL to value and value to NULL are changes; NULL to NULL is not.
    Values are reported as strings.
    """
    formats = formats or {}
    w = Window.partitionBy(key).orderBy("valid_from")
    text = {c: formats.get(c, lambda x: x.cast("string")) for c in columns}
    prev = history.select(key, "valid_from",
                          *[F.lag(c).over(w).alias(f"_old_{c}") for c in columns],
                          *[F.col(c).alias(f"_new_{c}") for c in columns],
                          F.row_number().over(w).alias("_n"))
    changes = F.array(*[
        F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")),
               F.struct(F.lit(c).alias("column_name"), text[c](F.col(f"_old_{c}")).alias("old_value"),
                        text[c](F.col(f"_new_{c}")).alias("new_value")))
        for c in columns])
    return (prev.filter(F.col("_n") > 1)
            .select(key, F.col("valid_from").alias("changed_at"), F.explode(F.array_compact(changes)).alias("c"))
            .select(key, "changed_at", "c.column_name", "c.old_value", "c.new_value"))
