"""Load history, pruning, file profiles and whole jobs on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from admart.operators import cleaning, landing, upkeep
from admart.operators.dedup import TS
from admart.plans import incremental, medallion, silver
from admart.plans import upkeep as jobs
from admart.sources.lake import Lake
from admart.sources.schemas import FEED_COLUMNS, WAREHOUSE_RULES
from admart.sources.warehouse import FolderWarehouse
from tests.helpers import bronze, stamp

ROWS = [("1", "7", "2024-01-05", "9", "1", "1", "5.00", "1.00", 4), ("1", "7", "2024-01-05", "9", "1", "1", "6.00", "1.00", 6),
        ("1.0", "7", "2024-01-05", "9", "1", "1", "7.00", "1.00", 9), ("2", "7", "2024-01-05", "9", "1", "1", "1.00", "1.00", 4),
        (None, "7", "2024-01-05", "9", "1", "1", "1.00", "1.00", 4), (None, "7", "2024-01-05", "9", "1", "1", "1.00", "1.00", 6)]


@pytest.fixture
def tables(spark, scratch):
    """A folder of landed tables, as the jobs read them."""
    adv = [("3", "Ad", "retail", "us", None, 4)]
    camp = [("7", "3", "A", "Search", "Active", None, "2024-01-01", "2024-02-01", "1", "9", 4), ("7", "3", "A", "Search", "Paused", None, "2024-01-01", "2024-02-01", "1", "9", 5)]
    for feed, table, rows in (("performance", "performance_loads", ROWS), ("campaigns", "campaign_loads", camp), ("advertisers", "advertiser_loads", adv)):
        bronze(spark, feed, rows).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def test_loads_are_numbered_in_order(spark):
    rows = [tuple(r)[:3] + (r.row_count,) for r in upkeep.load_history(bronze(spark, "performance", ROWS)).orderBy("version").collect()]
    assert rows == [(v, f"{stamp(n):%Y%m%d_%H%M%S}", stamp(n), count) for v, (n, count) in enumerate([(4, 3), (6, 2), (9, 1)])]


def test_pruning_keeps_every_later_state(spark):
    rows = bronze(spark, "performance", ROWS)
    kept = upkeep.retention_prune(rows, "performance_id", stamp(7))
    assert sorted((r.performance_id or "", r[TS]) for r in kept.collect()) == [("", stamp(6)), ("1", stamp(6)), ("1.0", stamp(9)), ("2", stamp(4))]
    state = lambda table, n: sorted(map(tuple, cleaning.clean_performance(upkeep.loaded_until(table, stamp(n)), stamp(n)).collect()))
    assert all(state(kept, n) == state(rows, n) != [] for n in (7, 8, 9))


def test_files_that_could_hold_a_value(spark):
    rows = spark.createDataFrame([("x/a", 1), ("x/a", 9), ("x/b", 8), ("x/c", None)], "_file string, campaign_id int")
    assert sorted(map(tuple, upkeep.file_range_profile(rows, "campaign_id", 7).collect())) == [("a", 2, 1, 9, True), ("b", 1, 8, 8, False), ("c", 1, None, None, False)]


def test_a_converted_table_has_the_same_rows_and_a_folder_for_each_date(spark, tables):
    converted = jobs.convert_parquet_to_lake(spark, tables)
    source = spark.read.parquet(f"{tables}/performance_loads.parquet")
    assert converted.exceptAll(source).isEmpty() and source.exceptAll(converted).isEmpty()
    assert len(converted.inputFiles()) == 3


def test_restore_backfill_and_evolution(spark, tables, monkeypatch):
    costs = lambda df: sorted((r.performance_id, int(r.cost)) for r in df.collect())
    monkeypatch.setattr(incremental, "STATE_AS_OF", str(stamp(6)))
    assert costs(incremental.silver_restore_as_of(spark, tables)) == [(1, 6), (2, 1)]
    monkeypatch.setattr(incremental, "BACKFILL_FIRST_DAY", str(stamp(9).date()))
    monkeypatch.setattr(incremental, "BACKFILL_LAST_DAY", str(stamp(9).date()))
    filled = incremental.performance_ingest_date_backfill(spark, tables)
    assert costs(filled) == [(1, 7), (2, 1)]
    assert {r.performance_id: str(r._silver_processed_at) for r in filled.collect()} == {1: incremental.AT, 2: incremental.BACKFILL_T0}
    bronze(spark, "campaign_updates", [("8.0", "New", "Draft", " NA", 9)]).write.parquet(f"{tables}/campaign_updates.parquet")
    wider = incremental.campaign_schema_evolution_append(spark, tables)
    assert sorted((r.campaign_id, r.status, r.advertiser_id, r.region) for r in wider.collect()) == [(7, "Paused", 3, None), (8, "Draft", None, " NA")]


def test_rows_and_delays_between_layers(spark, tables):
    assert tuple(silver.layer_reconciliation(spark, tables).first()) == (6, 2, 4)
    (row,) = silver.processing_latency(spark, tables).collect()
    assert (row.campaign_id, row.ingested_at) == (7, stamp(5))
    assert row.latency_seconds == (dt.datetime.fromisoformat(silver.AT) - stamp(5)).total_seconds()


def test_landing_appends_stamped_rows_to_lake_and_warehouse(spark, scratch):
    raw = spark.createDataFrame([("1", " a", None, "", "m")], ", ".join(f"{c} string" for c in FEED_COLUMNS["advertisers"]))
    lake, warehouse = Lake(spark, f"{scratch}/lake"), FolderWarehouse(spark, f"{scratch}/warehouse")
    for at in ("2024-05-01 23:59:59", "2024-05-02 00:00:00"):
        assert medallion.land(lake, warehouse, raw, "advertisers", at, landing.export_file_name("advertisers", at)) == 1
    landed = sorted((r._batch_id, r._source_file, str(r.ingest_date), r.advertiser_name, r.country) for r in lake.read("bronze/advertisers").collect())
    assert landed == [("20240501_235959", "advertiser_export_20240501.csv", "2024-05-01", " a", ""), ("20240502_000000", "advertiser_export_20240502.csv", "2024-05-02", " a", "")]
    assert warehouse.read("bronze_advertisers").count() == 2


def test_the_warehouse_copy_is_replaced_only_by_sound_rows(spark, scratch):
    warehouse = FolderWarehouse(spark, scratch)
    good = cleaning.clean_advertisers(bronze(spark, "advertisers", [("1", "a", "x", "us", None, 1), ("2", "b", "x", "us", None, 1)]), silver.AT)
    assert silver.reload_warehouse(warehouse, "advertisers", good)["rows_loaded"] == 2
    assert silver.reload_warehouse(warehouse, "advertisers", good.limit(1))["rows_loaded"] == 1
    report = silver.reload_warehouse(warehouse, "advertisers", good.withColumn(WAREHOUSE_RULES["advertisers"]["not_null"][0], F.lit(None).cast("string")))
    assert (report["violations"], report["reloaded"], warehouse.read("silver_advertisers").count()) == (2, False, 1)


def test_a_failing_stage_stops_the_run(spark, scratch, tables, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("no gold today")
    monkeypatch.setattr(medallion, "build_gold", broken)
    with pytest.raises(RuntimeError, match="no gold today"):
        medallion.run_pipeline(spark, f"{scratch}/run", medallion.feed_rows(spark, tables), silver.AT, "2025-01-15")
    lake = Lake(spark, f"{scratch}/run/lake")
    assert lake.exists("silver/performance") and not lake.exists("analytics/campaign_performance_summary")
