"""Streaming silver and totals equal batch silver, also across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from admart.operators import cleaning
from admart.sources.lake import Lake
from admart.sources.schemas import bronze_ddl
from admart.streaming import ingest, silver
from tests.helpers import bronze, stamp
from tests.test_incremental import LOADS


def _land_loads(b, folder: str, loads) -> None:
    for load in loads:
        b.filter(F.col("_batch_id") == b.filter(F.col("_ingestion_timestamp") == F.lit(
            __import__("tests.helpers", fromlist=["stamp"]).stamp(load))).select("_batch_id").first()[0]) \
            .coalesce(1).write.parquet(f"{folder}/load={load}")


def test_stream_silver_and_totals_match_batch_across_a_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(silver, "REWRITE_EVERY", 2)
    b = bronze(spark, "performance", LOADS)
    loads = sorted({r[-1] for r in LOADS})
    _land_loads(b, f"{scratch}/in", loads[:2])
    lake_root, ckpt = f"{scratch}/lake", f"{scratch}/ckpt"
    silver.start_silver(spark, f"{scratch}/in", lake_root, ckpt, with_totals=True, max_files_per_trigger=1).awaitTermination()
    _land_loads(b, f"{scratch}/in", loads[2:])
    silver.start_silver(spark, f"{scratch}/in", lake_root, ckpt, with_totals=True, max_files_per_trigger=1).awaitTermination()
    lake = Lake(spark, lake_root)
    expected = cleaning.clean_performance(b, "2025-01-01 00:00:00")
    got = silver.read_silver(lake).drop("_silver_processed_at")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.drop("_silver_processed_at").collect()))
    versions = lake.read(silver.VERSIONS)
    assert versions.filter("epoch < 4").count() == versions.filter("epoch < 4").select("performance_id").distinct().count()
    totals = sorted(map(tuple, silver.read_totals(lake).collect()))
    assert totals == sorted(map(tuple, silver.daily_totals(expected).select(*silver.read_totals(lake).columns).collect()))


def test_stream_ingest_lands_every_row_once(spark, scratch):
    # Made-up export files for the test, one per load, with raw whitespace kept.
    b = bronze(spark, "performance", LOADS)
    raw = b.select("performance_id", "campaign_id", "date", "impressions", "clicks", "conversions", "cost", "revenue",
                   "_batch_id")
    raw.write.partitionBy("_batch_id").option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/landing")
    for _ in range(2):
        ingest.start_ingest(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt").awaitTermination()
    landed = spark.read.parquet(f"{scratch}/bronze")
    assert landed.count() == len(LOADS)
    assert landed.filter(F.col("_batch_id").isNull() | F.col("ingest_date").isNull()).count() == 0


def test_a_replayed_batch_changes_nothing(spark, scratch):
    lake, rows = Lake(spark, scratch), silver.typed_loads(bronze(spark, "performance", LOADS))
    for epoch in (0, 1, 1):
        silver.apply_loads(lake, rows, epoch, with_totals=True)
    once = Lake(spark, f"{scratch}-once")
    silver.apply_loads(once, rows, 0, with_totals=True)
    for read in (lambda of: silver.read_silver(of).drop("_silver_processed_at"), silver.read_totals):
        assert sorted(map(tuple, read(lake).collect())) == sorted(map(tuple, read(once).collect()))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_a_micro_batch_is_stored_in_one_folder_however_far_its_ids_lie_apart(spark, scratch):
    lake = Lake(spark, scratch)
    far = [(str(k * 40_000_000), "7", "2024-01-01", "100", "10", "1", "5.00", "6.00", 0) for k in range(1, 9)]
    for epoch in range(2):
        silver.apply_loads(lake, silver.typed_loads(bronze(spark, "performance", far)), epoch, with_totals=False)
    assert len(lake._current(silver.VERSIONS)["folders"]) == 2 and silver.read_silver(lake).count() == 8


def test_totals_follow_rows_that_move_or_go_across_merged_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr(silver, "REWRITE_EVERY", 2)
    lake, b = Lake(spark, scratch), bronze(spark, "performance", LOADS)
    # Some loads come twice, as after a stop, before and after runs are merged.
    for epoch, load in [(0, 0), (1, 1), (2, 2), (2, 2), (3, 3), (3, 3), (4, 4), (4, 4)]:
        batch = b.filter(F.col("_ingestion_timestamp") == F.lit(stamp(load)))
        silver.apply_loads(lake, silver.typed_loads(batch), epoch, with_totals=True)
        seen = cleaning.clean_performance(b.filter(F.col("_ingestion_timestamp") <= F.lit(stamp(load))), "2025-01-01 00:00:00")
        totals = silver.read_totals(lake)
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, silver.daily_totals(seen).select(*totals.columns).collect()))


def test_stored_versions_are_not_sorted_to_find_those_of_new_rows(spark):
    rows = silver.typed_loads(spark.createDataFrame([], bronze_ddl("performance")))
    plan = silver.total_changes(rows, rows)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
