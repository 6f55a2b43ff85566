"""The physical plans stay in the JVM and aggregate before they shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from admart.plans.common import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_run_no_python(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    for df in (inputs.silver_performance, inputs.metrics, inputs.summary, inputs.enriched):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan


def test_dedup_and_summary_aggregate_partially_before_the_shuffle(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    plan = _plan(inputs.summary)
    assert "partial_max(struct(" in plan
    assert "partial_sum(impressions" in plan
    assert plan.count("Exchange hashpartitioning(campaign_id") >= 1


def test_bronze_scans_read_only_needed_columns(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    plan = _plan(inputs.bronze("advertisers").select("advertiser_id").distinct())
    assert "ReadSchema: struct<advertiser_id:string>" in plan


def test_clustering_lets_an_ordinary_campaign_skip_most_files(spark):
    from admart.operators.upkeep import zorder_cluster
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 10 == 0, 7).when(F.col("id") % 101 == 0, 900_000 + F.col("id") % 50).otherwise(F.col("id") * 7919 % 400).alias("campaign_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") * 31 % 365).cast("int")).alias("date"))
    files = (zorder_cluster(rows, ["campaign_id", "date"], 64).groupBy(F.spark_partition_id())
             .agg(F.min("campaign_id").alias("a"), F.max("campaign_id").alias("b")).collect())
    for campaign in (3, 120, 399):
        assert sum(f.a <= campaign <= f.b for f in files) < len(files) / 4
