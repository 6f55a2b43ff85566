import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from admart.plans.upkeep import compact_table
from admart.sources.lake import Lake, partition_key


def test_a_stopped_write_changes_nothing(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch)
    old = spark.createDataFrame([(1, "On Hold"), (2, "b")], "a int, part string")
    lake.publish(old, "t", ["part"])
    monkeypatch.setattr(Lake, "_switch", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lake.replace_partitions(spark.createDataFrame([(3, "b")], old.schema), "t", ["part"], ["On Hold", "b"])
    assert sorted(tuple(r) for r in lake.read("t").collect()) == [(1, "On Hold"), (2, "b")]


def test_any_partition_value_can_be_emptied(spark, scratch):
    lake = Lake(spark, scratch)
    values = ["On Hold", "50% off/now", "a=b:c", "ü {x} [1]*", None]
    lake.publish(spark.createDataFrame([(k, v) for k, v in enumerate(values)], "a int, part string"), "t", ["part"])
    moved = spark.createDataFrame([(k, "z") for k in range(5)], "a int, part string")
    lake.replace_partitions(moved, "t", ["part"], [*values, "z"])
    assert sorted(tuple(r) for r in lake.read("t").collect()) == [(k, "z") for k in range(5)]


def test_empty_tables_and_new_columns(spark, scratch):
    lake = Lake(spark, scratch)
    none = spark.createDataFrame([], "a int, part string")
    assert lake.publish(none, "t", ["part"]).collect() == [] and lake.read("t").columns == ["a", "part"]
    lake.replace_partitions(spark.createDataFrame([(1, "p")], none.schema), "t", ["part"])
    wide = lake.replace_partitions(spark.createDataFrame([(2, 7, "q")], "a int, b int, part string"), "t", ["part"])
    assert sorted((r.a, r.b, r.part) for r in wide.collect()) == [(1, None, "p"), (2, 7, "q")]


def test_replace_partitions_empties_partitions_that_lose_all_rows(spark, scratch):
    lake = Lake(spark, scratch)
    lake.publish(spark.createDataFrame([(1, "p1"), (2, "p2")], "a int, part string"), "t", ["part"])
    lake.replace_partitions(spark.createDataFrame([(1, "p1"), (2, "p1")], "a int, part string"), "t", ["part"],
                            touched=["p1", "p2"])
    assert sorted(tuple(r) for r in lake.read("t").collect()) == [(1, "p1"), (2, "p1")]


def test_partition_keys_survive_empty_and_null_values(spark, scratch):
    lake = Lake(spark, scratch)
    df = spark.createDataFrame([("",), (None,), ("Active",)], "status string")
    table = lake.publish(df.withColumn("p", partition_key("status")), "t", ["p"])
    assert sorted(table.select("status").collect(), key=lambda r: str(r[0])) == \
        sorted(df.collect(), key=lambda r: str(r[0]))


def test_published_partitions_prune_the_scan(spark, scratch):
    lake = Lake(spark, scratch)
    lake.publish(spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "a int, m string"), "t", ["m"])
    plan = lake.read("t").filter(F.col("m") == "2024-02").select("a")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(m" in plan and "ReadSchema: struct<a:int>" in plan


def test_compaction_switches_readers_who_know_only_the_name(spark, scratch):
    lake = Lake(spark, scratch)
    for k in range(4):
        lake.append(spark.range(k * 10, k * 10 + 10).selectExpr("id", "id % 2 AS day").repartition(3), "t", ["day"])
    opened = lake.read("t")
    files = lambda: lake.read("t").select(F.input_file_name(), "day").distinct().groupBy("day").count().agg(F.max("count")).first()[0]
    assert files() > 4
    compact_table(lake, "t", rows_per_file=20, part="day")
    assert files() <= 2 and lake.read("t").count() == opened.count() == 40
    # Later rows go to the compacted table.
    lake.append(spark.createDataFrame([(99, 1, "x")], "id long, day long, more string"), "t", ["day"])
    assert lake.read("t").filter("id = 99").first()["more"] == "x" and lake.read("t").count() == 41


def test_only_columns_whose_values_repeat_get_dictionaries(spark, scratch):
    rows = spark.range(0, 2000, 1, 1).select(F.col("id").cast("string").alias("performance_id"), F.lit("a").alias("_batch_id"))
    lake = Lake(spark, scratch)
    lake.append(rows, "appended")
    for table in (lake.publish(rows, "published"), lake.read("appended")):
        (file,) = table.inputFiles()
        group = parquet.read_metadata(file.removeprefix("file://")).row_group(0)
        assert [group.column(i).has_dictionary_page for i in range(2)] == [False, True]
