import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from admart.operators import cleaning, marts
from admart.operators import incremental as I
from admart.operators.dedup import TS
from admart.plans.incremental import load_fact_incremental, reclean_touched, refresh_gold
from admart.sources.lake import Lake, list_names
from tests.helpers import bronze, stamp

# Made-up performance loads for the test: an id corrected to invalid and back, one
# invalid for good, one late, repeated rows inside a load and a rerun of a load.
LOADS = [
    ("1", "7", "2024-01-01", "100", "10", "1", "5.00", "6.00", 0),
    ("1", "7", "2024-01-01", "100", "200", "1", "5.00", "6.00", 1),
    ("1", "7", "2024-01-01", "100", "20", "1", "5.00", "9.00", 3),
    ("2", "8", "2024-01-02", "50", "5", "1", "1.00", "0", 0),
    ("2", "8", "2024-01-02", "50", "5", "1", "-1.00", "0", 2),
    ("3", "8", "2023-11-02", "50", "5", "1", "1.00", "2", 2),
    ("3", "8", "2023-11-02", "50", "5", "1", "1.00", "2", 2),
    ("4", "9", "2024-01-04", "10", "1", "0", "1.00", "1", 1),
    ("4", "9", "2024-01-04", "10", "1", "0", "1.00", "1", 4),
]


def _replayed_by_brute_force(spark, b):
    fact = None
    for load in sorted({r[-1] for r in LOADS}):
        silver = cleaning.clean_performance(b.filter(F.col(TS) <= F.lit(stamp(load))), stamp(load))
        new = marts.fact_performance(marts.performance_metrics(silver), stamp(load))
        mark = I.high_water_mark(fact)
        new = new.filter(F.col("last_updated_at") > F.lit(mark)) if mark else new
        fact = new if fact is None else I.upsert(fact, new, "performance_id")
        fact = spark.createDataFrame(fact.collect(), fact.schema)
    return fact


def test_replay_closed_form_matches_iterating_every_load(spark):
    b = bronze(spark, "performance", LOADS)
    held = I.replay_versions(cleaning.type_performance(b), "performance_id", cleaning.PERFORMANCE_COLUMNS,
                             cleaning.performance_is_valid())
    closed = marts.fact_performance(marts.performance_metrics(held.withColumnRenamed("_held_until",
                                                                                     "_silver_processed_at")),
                                    F.col("silver_loaded_at"))
    brute = _replayed_by_brute_force(spark, b)
    assert sorted(tuple(r) for r in closed.collect()) == sorted(tuple(r) for r in brute.select(*closed.columns).collect())
    stamps = {r["performance_id"]: r["last_updated_at"] for r in closed.collect()}
    assert stamps == {1: stamp(4), 2: stamp(1), 3: stamp(4), 4: stamp(4)}


def test_high_water_mark_skips_equal_stamps_and_loads_all_without_a_mark(spark):
    src = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2))], "k int, silver_loaded_at timestamp")
    target = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "k int, last_updated_at timestamp")
    assert [r.k for r in I.rows_after_mark(src, I.high_water_mark(target)).collect()] == [2]
    empty = spark.createDataFrame([], "k int, last_updated_at timestamp")
    assert I.rows_after_mark(src, I.high_water_mark(empty)).count() == 2
    assert I.rows_after_mark(src, I.high_water_mark(None)).count() == 2


def test_upsert_adds_new_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B", "x"), (3, "C", "y")], "k int, v string, extra string")
    once = I.upsert(target, new, "k")
    twice = I.upsert(once, new, "k")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", None), (2, "B", "x"), (3, "C", "y")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_merge_columns_lets_null_overwrite(spark):
    target = spark.createDataFrame([(1, "a", "Active", 5, None)], "k int, name string, status string, other int, ts timestamp")
    source = spark.createDataFrame([(1, None, "Paused"), (2, "n", None)], "k int, name string, status string")
    got = sorted(tuple(r) for r in I.merge_columns(target, source, "k", ["name", "status"], "ts",
                                                     "2025-01-01 00:00:00").collect())
    t = dt.datetime(2025, 1, 1)
    assert got == [(1, None, "Paused", 5, t), (2, "n", None, None, t)]


def test_merge_upsert_rejects_repeated_source_keys(spark):
    import pytest
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string")
    with pytest.raises(ValueError):
        I.merge_upsert(target, source, "k")


def test_rewrite_partitions_moves_keys_between_partitions(spark):
    target = spark.createDataFrame([(1, "x", "p1"), (2, "y", "p2")], "k int, v string, part string")
    new = spark.createDataFrame([(2, "Y", "p1")], "k int, v string, part string")
    rows, parts = I.rewrite_partitions(target, new, "k", "part")
    assert sorted(parts) == ["p1", "p2"]
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "x", "p1"), (2, "Y", "p1")]


def test_fact_load_onto_an_empty_fact_and_with_a_new_column(spark, scratch):
    from admart.operators import marts
    from admart.plans.incremental import load_fact_incremental
    from admart.sources.lake import Lake
    lake = Lake(spark, scratch)
    loaded = lambda load, key: marts.performance_metrics(cleaning.clean_performance(
        bronze(spark, "performance", [(key, "1", "2024-01-01", "10", "5", "1", "2.00", "4.00", load)]), f"2024-02-0{load} 00:00:00"))
    load_fact_incremental(lake, "fact", loaded(1, "1").limit(0), "2024-02-01 06:00:00")
    load_fact_incremental(lake, "fact", loaded(1, "1"), "2024-02-01 06:00:00")
    fact = load_fact_incremental(lake, "fact", loaded(2, "2").withColumn("channel", F.lit("web")), "2024-02-02 06:00:00")
    assert sorted((r.performance_id, r.channel) for r in fact.collect()) == [(1, None), (2, "web")]


def test_a_fact_gains_a_column_and_keeps_its_rows(spark, scratch):
    """Id 2 turned invalid and 3 was never loaded again: both keep their old row, without the new column."""
    b = bronze(spark, "performance", [*LOADS, ("5", "9", "2024-01-05", "10", "1", "0", "1.00", "1", 0)])
    lake, name = Lake(spark, scratch), "fact"
    load_fact_incremental(lake, name, marts.performance_metrics(cleaning.clean_performance(b.filter(F.col(TS) < F.lit(stamp(2))), stamp(2))), stamp(2))
    metrics = marts.performance_metrics(reclean_touched(b, stamp(2), stamp(9)), ("source_file",))
    table = load_fact_incremental(lake, name, metrics, stamp(9))
    got = {r.performance_id: (r.source_file, str(r.revenue_usd)) for r in table.collect()}
    assert got == {1: ("performance_export_20240105.csv", "9.00"), 2: (None, "0.00"), 3: ("performance_export_20240104.csv", "2.00"),
                   4: ("performance_export_20240106.csv", "1.00"), 5: (None, "1.00")}
    again = load_fact_incremental(lake, name, metrics, stamp(10))
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))


def test_full_refresh_drops_what_incremental_loading_left(spark, scratch):
    b, lake = bronze(spark, "performance", LOADS), Lake(spark, scratch)
    empty = lambda feed, clean: clean(bronze(spark, feed, []), stamp(9))
    silver = lambda until: cleaning.clean_performance(b.filter(F.col(TS) <= F.lit(stamp(until))), stamp(until))
    load_fact_incremental(lake, "core/fact_performance", marts.performance_metrics(silver(0)), stamp(0))
    load_fact_incremental(lake, "core/fact_performance", marts.performance_metrics(silver(4)), stamp(4))
    refresh = lambda: sorted((r.campaign_id, r.rows_before, r.rows_after, str(r.cost_before_usd), str(r.cost_after_usd)) for r in refresh_gold(
        lake, silver(4), empty("campaigns", cleaning.clean_campaigns), empty("advertisers", cleaning.clean_advertisers), "2024-01-09", stamp(9)).collect())
    assert refresh() == [(7, 1, 1, "5.00", "5.00"), (8, 2, 1, "2.00", "1.00"), (9, 1, 1, "1.00", "1.00")]
    assert refresh() == [(7, 1, 1, "5.00", "5.00"), (8, 1, 1, "1.00", "1.00"), (9, 1, 1, "1.00", "1.00")]
    assert lake.exists("core/dim_campaigns") and lake.exists("analytics/campaign_performance_summary")


def test_a_fact_load_stores_its_rows_only_in_the_fact(spark, scratch):
    lake = Lake(spark, scratch)
    silver = spark.createDataFrame([(1, 7, dt.date(2024, 1, 1), 10, 5, 1, Decimal("2.00"), Decimal("4.00"))],
                                   "performance_id int, campaign_id int, date date, impressions bigint, clicks bigint, "
                                   "conversions bigint, cost decimal(10,2), revenue decimal(10,2)")
    for at in ("2024-02-01 06:00:00", "2024-02-02 06:00:00"):
        metrics = marts.performance_metrics(silver.withColumn("_silver_processed_at", F.lit(at).cast("timestamp")))
        fact = load_fact_incremental(lake, "fact", metrics, at)
    assert [str(r["built_at"]) for r in fact.collect()] == ["2024-02-02 06:00:00"]
    assert list_names(spark, scratch) == ["fact"]
