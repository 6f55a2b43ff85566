"""Bronze to silver jobs.

The ``publish_*`` functions are the production steps: they clean a bronze
table, publish the silver table in the lake (a new committed version, so a
stopped run never leaves a half-written table), log the stage counts that the
write itself collected, and reload the warehouse copy when it passes the
table contract. The functions named like the silver tables run those steps
over a folder of landed tables and return the published rows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.operators import cleaning, quality
from admart.plans.common import (ADVERTISER_TYPED, AT, CAMPAIGN_TYPED, LATEST_ADVERTISERS_SQL, LATEST_CAMPAIGNS_SQL, LATEST_PERFORMANCE_SQL,
                                 PERFORMANCE_TYPED, PERFORMANCE_VALID_SQL, SILVER_ADVERTISERS_SQL, SILVER_CAMPAIGNS_SQL,
                                 SILVER_PERFORMANCE_SQL, TABLES, Inputs, read_bronze, sql_int, with_silver)
from admart.session import run_folder
from admart.sources.lake import Lake, month_key, partition_key
from admart.sources.schemas import WAREHOUSE_RULES
from admart.sources.warehouse import FolderWarehouse

log = logging.getLogger("admart")

SILVER_COLUMNS = {
    "advertisers": cleaning.ADVERTISER_COLUMNS + ["_silver_processed_at"],
    "campaigns": cleaning.CAMPAIGN_COLUMNS + ["_silver_processed_at"],
    "performance": cleaning.PERFORMANCE_COLUMNS + ["_silver_processed_at"],
}


def _observed(latest: DataFrame, name: str, valid) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return latest.observe(obs, F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_in"),
                          F.count(F.lit(1)).alias("rows_after_dedup"),
                          F.count_if(valid).alias("rows_valid")), obs


def reload_warehouse(warehouse, table: str, silver: DataFrame) -> dict:
    """Empty and refill a warehouse table unless rows break its contract.

    Returns the table's reload report: violations, whether it was reloaded
    and how many rows it now holds from this load.
    """
    rows = silver.select(*SILVER_COLUMNS[table])
    violations = quality.contract_violations(rows, WAREHOUSE_RULES[table]).first()["violations"]
    report = {"table_name": table, "violations": int(violations), "reloaded": violations == 0,
              "rows_loaded": 0}
    if violations == 0:
        warehouse.reload(rows, f"silver_{table}")
        report["rows_loaded"] = warehouse.read(f"silver_{table}").count()
    else:
        log.warning("warehouse reload of %s refused: %d rows break the table contract", table, violations)
    return report


def publish_performance(lake: Lake, bronze: DataFrame, at, warehouse=None) -> DataFrame:
    """Clean performance, publish it partitioned by metric month, log the stage counts."""
    latest = cleaning.latest_performance(bronze, count_as="_rows")
    latest, obs = _observed(latest, "silver_performance", cleaning.performance_is_valid())
    silver = (latest.filter(cleaning.performance_is_valid())
              .select(*cleaning.PERFORMANCE_COLUMNS, cleaning.stamp(at).alias("_silver_processed_at")))
    table = lake.publish(silver.withColumn("metric_month", month_key("date")).hint("rebalance", "metric_month"),
                         "silver/performance", ["metric_month"]).drop("metric_month")
    log.info("silver performance stage counts: %s", obs.get)
    if warehouse is not None:
        reload_warehouse(warehouse, "performance", table)
    return table


def publish_campaigns(lake: Lake, bronze: DataFrame, at, warehouse=None) -> DataFrame:
    """Clean campaigns, publish them partitioned by status, log the stage counts."""
    latest = cleaning.standardize_campaigns(cleaning.latest_campaigns(bronze, count_as="_rows"))
    latest, obs = _observed(latest, "silver_campaigns", F.lit(True))
    silver = latest.select(*cleaning.CAMPAIGN_COLUMNS, cleaning.stamp(at).alias("_silver_processed_at"))
    table = lake.publish(silver.withColumn("status_part", partition_key("status")),
                         "silver/campaigns", ["status_part"]).drop("status_part")
    log.info("silver campaign stage counts: %s", obs.get)
    if warehouse is not None:
        reload_warehouse(warehouse, "campaigns", table)
    return table


def publish_advertisers(lake: Lake, bronze: DataFrame, at, warehouse=None) -> DataFrame:
    """Clean advertisers; the lake copy keeps the bronze lineage, partitioned by industry."""
    latest = cleaning.standardize_advertisers(cleaning.latest_advertisers(bronze, count_as="_rows", lineage=True))
    latest, obs = _observed(latest, "silver_advertisers", F.lit(True))
    silver = latest.select(*cleaning.ADVERTISER_COLUMNS, cleaning.stamp(at).alias("_silver_processed_at"),
                           *cleaning.LINEAGE)
    table = lake.publish(silver.withColumn("industry_part", partition_key("industry")),
                         "silver/advertisers", ["industry_part"]).drop("industry_part")
    log.info("silver advertiser stage counts: %s", obs.get)
    if warehouse is not None:
        reload_warehouse(warehouse, "advertisers", table)
    return table


def _lake_and_warehouse(spark: SparkSession, name: str) -> tuple[Lake, FolderWarehouse]:
    root = run_folder(spark, name)
    return Lake(spark, f"{root}/lake"), FolderWarehouse(spark, f"{root}/warehouse")


# -- jobs over a folder of landed tables -------------------------------------------------

def silver_clean_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, deduplicated, validated performance: one current valid row per id."""
    lake, wh = _lake_and_warehouse(spark, "silver_clean_performance")
    return publish_performance(lake, read_bronze(spark, sf_dir, "performance"), AT, wh)


def silver_clean_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, deduplicated, trimmed campaigns: one row per campaign id, nothing filtered."""
    lake, wh = _lake_and_warehouse(spark, "silver_clean_campaigns")
    return publish_campaigns(lake, read_bronze(spark, sf_dir, "campaigns"), AT, wh)


def silver_clean_advertisers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, deduplicated, standardised advertisers: one row per advertiser id."""
    lake, wh = _lake_and_warehouse(spark, "silver_clean_advertisers")
    table = publish_advertisers(lake, read_bronze(spark, sf_dir, "advertisers"), AT, wh)
    return table.select(*SILVER_COLUMNS["advertisers"])


def performance_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated performance rows that fail validation, with reasons, kept in a quarantine table."""
    lake = Lake(spark, run_folder(spark, "performance_rejects") + "/lake")
    rejects = cleaning.performance_rejects(read_bronze(spark, sf_dir, "performance"))
    return lake.publish(rejects, "silver/performance_rejects")


def cleaning_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows in, after dedup and after validation for each feed, from one pass per feed."""
    adv = cleaning.latest_advertisers(read_bronze(spark, sf_dir, "advertisers"), count_as="_rows")
    camp = cleaning.latest_campaigns(read_bronze(spark, sf_dir, "campaigns"), count_as="_rows")
    perf = cleaning.latest_performance(read_bronze(spark, sf_dir, "performance"), count_as="_rows")
    return (cleaning.stage_counts("advertisers", adv, None)
            .unionByName(cleaning.stage_counts("campaigns", camp, None))
            .unionByName(cleaning.stage_counts("performance", perf, cleaning.performance_is_valid())))


def silver_warehouse_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each silver table against its warehouse contract and reload the ones that pass."""
    inputs = Inputs(spark, sf_dir, materialize=True)
    wh = FolderWarehouse(spark, run_folder(spark, "silver_warehouse_reload") + "/warehouse")
    reports = [reload_warehouse(wh, "advertisers", inputs.silver_advertisers),
               reload_warehouse(wh, "campaigns", inputs.silver_campaigns),
               reload_warehouse(wh, "performance", inputs.silver_performance)]
    return spark.createDataFrame(
        [(r["table_name"], r["violations"], r["reloaded"], r["rows_loaded"]) for r in reports],
        "table_name string, violations bigint, reloaded boolean, rows_loaded bigint")


def feed_typing_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per typed column of every feed, the filled values that typing turns into NULL."""
    typed = {"performance": cleaning.PERFORMANCE_TYPES, "campaigns": cleaning.CAMPAIGN_TYPES,
             "advertisers": cleaning.ADVERTISER_TYPES, "campaign_updates": {"campaign_id": cleaning.CAMPAIGN_TYPES["campaign_id"]}}
    losses = [cleaning.typing_losses(read_bronze(spark, sf_dir, feed), TABLES[feed], types) for feed, types in typed.items()]
    return reduce(DataFrame.unionByName, losses)


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze and silver performance row counts side by side, in one aggregate job."""
    inputs = Inputs(spark, sf_dir)
    marks = (inputs.bronze("performance").select(F.lit(1).alias("b"), F.lit(0).alias("s"))
             .unionByName(inputs.silver_performance.select(F.lit(0).alias("b"), F.lit(1).alias("s"))))
    counts = marks.agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bronze_rows"),
                       F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("silver_rows"))
    return counts.select("bronze_rows", "silver_rows",
                         (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows"))


PROCESSING_LATENCY_N = 20


def processing_latency(spark: SparkSession, sf_dir: str, n: int = PROCESSING_LATENCY_N) -> DataFrame:
    """Delay between landing and processing for the n smallest campaign ids (a top-n report)."""
    latest = cleaning.clean_campaigns(read_bronze(spark, sf_dir, "campaigns"), AT, keep_lineage=True)
    at = cleaning.stamp(AT)
    return (latest.filter(F.col("campaign_id").isNotNull())
            .select("campaign_id", F.col("_ingestion_timestamp").alias("ingested_at"), at.alias("processed_at"),
                    (F.unix_seconds(at) - F.unix_seconds(F.col("_ingestion_timestamp"))).alias("latency_seconds"))
            .orderBy("campaign_id").limit(n))


def legacy_silver_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The retired silver variant's four per-row KPIs: round the fraction first, zero guard only."""
    silver = Inputs(spark, sf_dir).silver_performance
    return silver.select(
        "performance_id",
        K.legacy_ratio("clicks", "impressions", 4, scale_after=100).alias("ctr"),
        K.legacy_ratio("conversions", "clicks", 4, scale_after=100).alias("cvr"),
        K.legacy_ratio("cost", "clicks", 2).alias("cpc"),
        K.legacy_ratio("cost", "conversions", 2).alias("cpa"))


# -- the same rules in DuckDB SQL --------------------------------------------------------

SILVER_CLEAN_PERFORMANCE_SQL = SILVER_PERFORMANCE_SQL
SILVER_CLEAN_CAMPAIGNS_SQL = SILVER_CAMPAIGNS_SQL
SILVER_CLEAN_ADVERTISERS_SQL = SILVER_ADVERTISERS_SQL

PERFORMANCE_REJECTS_SQL = (
    "SELECT performance_id, campaign_id, date, impressions, clicks, conversions, cost, revenue, "
    "list_filter([CASE WHEN performance_id IS NULL THEN 'null_performance_id' END, "
    "CASE WHEN campaign_id IS NULL THEN 'null_campaign_id' END, "
    "CASE WHEN date IS NULL THEN 'null_date' END, "
    "CASE WHEN impressions IS NULL OR clicks IS NULL OR conversions IS NULL OR cost IS NULL OR revenue IS NULL "
    "THEN 'null_measure' END, "
    "CASE WHEN coalesce(impressions < 0, false) OR coalesce(clicks < 0, false) OR coalesce(conversions < 0, false) "
    "OR coalesce(cost < 0, false) OR coalesce(revenue < 0, false) THEN 'negative_measure' END, "
    "CASE WHEN coalesce(clicks > impressions, false) THEN 'clicks_gt_impressions' END, "
    "CASE WHEN coalesce(conversions > clicks, false) THEN 'conversions_gt_clicks' END], lambda x: x IS NOT NULL) "
    f"AS reasons FROM ({LATEST_PERFORMANCE_SQL}) WHERE NOT coalesce({PERFORMANCE_VALID_SQL}, false)")

CLEANING_STAGE_COUNTS_SQL = (
    "SELECT table_name, rows_in, rows_after_dedup, rows_in - rows_after_dedup AS duplicates_removed, "
    "rows_valid, rows_after_dedup - rows_valid AS rows_invalid FROM ("
    "SELECT 'advertisers' AS table_name, (SELECT count(*) FROM advertiser_loads) AS rows_in, "
    f"(SELECT count(*) FROM ({LATEST_ADVERTISERS_SQL})) AS rows_after_dedup, "
    f"(SELECT count(*) FROM ({LATEST_ADVERTISERS_SQL})) AS rows_valid "
    "UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaign_loads), "
    f"(SELECT count(*) FROM ({LATEST_CAMPAIGNS_SQL})), (SELECT count(*) FROM ({LATEST_CAMPAIGNS_SQL})) "
    "UNION ALL SELECT 'performance', (SELECT count(*) FROM performance_loads), "
    f"(SELECT count(*) FROM ({LATEST_PERFORMANCE_SQL})), (SELECT count(*) FROM ({SILVER_PERFORMANCE_SQL})))")

LAYER_RECONCILIATION_SQL = (
    "SELECT b AS bronze_rows, s AS silver_rows, b - s AS dropped_rows FROM "
    f"(SELECT (SELECT count(*) FROM performance_loads) AS b, (SELECT count(*) FROM ({SILVER_PERFORMANCE_SQL})) AS s)")

PROCESSING_LATENCY_SQL = (
    f"SELECT campaign_id, _ingestion_timestamp::TIMESTAMP AS ingested_at, TIMESTAMP '{AT}' AS processed_at, "
    f"CAST(epoch(TIMESTAMP '{AT}') - epoch(_ingestion_timestamp::TIMESTAMP) AS BIGINT) AS latency_seconds "
    f"FROM ({LATEST_CAMPAIGNS_SQL}) WHERE campaign_id IS NOT NULL ORDER BY campaign_id "
    f"LIMIT {PROCESSING_LATENCY_N}")


def _legacy_sql(n: str, d: str, places: int, scale_after: int = 1) -> str:
    num = f"(CAST(round(({n}) * 100) AS HUGEINT) * {10 ** places} * (CASE WHEN {d} < 0 THEN -1 ELSE 1 END))"
    den = f"CAST(round(abs({d}) * 100) AS HUGEINT)"
    value = (f"CAST((CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * ((2 * abs({num}) + {den}) // (2 * {den})) "
             f"AS DOUBLE) / {float(10 ** places) / scale_after}")
    return f"CASE WHEN {d} IS NULL THEN NULL WHEN {d} = 0 THEN 0 ELSE {value} END"


LEGACY_SILVER_KPIS_SQL = with_silver(
    f"SELECT performance_id, {_legacy_sql('clicks', 'impressions', 4, 100)} AS ctr, "
    f"{_legacy_sql('conversions', 'clicks', 4, 100)} AS cvr, {_legacy_sql('cost', 'clicks', 2)} AS cpc, "
    f"{_legacy_sql('cost', 'conversions', 2)} AS cpa FROM silver_performance")



WAREHOUSE_SLICES = 8


def warehouse_partitioned_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the warehouse copy of silver performance, then read it back in parallel key slices.

    With a JDBC warehouse the slices become ranged queries on the key, one
    per task; with the folder warehouse they are contiguous key ranges.
    """
    wh = FolderWarehouse(spark, run_folder(spark, "warehouse_partitioned_read") + "/warehouse")
    report = reload_warehouse(wh, "performance", Inputs(spark, sf_dir).silver_performance)
    if not report["reloaded"]:
        raise RuntimeError("silver performance breaks the warehouse contract; nothing to read back")
    return wh.partitioned_read("silver_performance", "performance_id", WAREHOUSE_SLICES)


WAREHOUSE_PARTITIONED_READ_SQL = SILVER_PERFORMANCE_SQL


def _losses_sql(feed: str, typed: list[str]) -> str:
    """Each typed column's lost values; ``typed`` holds SQL like ``expression AS column``."""
    columns = [t.rsplit(" AS ", 1) for t in typed if " AS " in t]
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_values, "
        f"count({name}) FILTER (({expr}) IS NULL) AS lost_values, min(_ingestion_timestamp) FILTER ({name} IS NOT NULL AND ({expr}) IS NULL)"
        f"::TIMESTAMP AS first_lost_at, max(_ingestion_timestamp) FILTER ({name} IS NOT NULL AND ({expr}) IS NULL)::TIMESTAMP AS last_lost_at, "
        f"(SELECT {name} FROM {feed} WHERE {name} IS NOT NULL AND ({expr}) IS NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) "
        f"AS commonest_lost_value FROM {feed}" for expr, name in columns)


FEED_TYPING_LOSSES_SQL = " UNION ALL ".join([
    _losses_sql("performance_loads", PERFORMANCE_TYPED), _losses_sql("campaign_loads", CAMPAIGN_TYPED),
    _losses_sql("advertiser_loads", ADVERTISER_TYPED), _losses_sql("campaign_updates", [f"{sql_int('campaign_id')} AS campaign_id"])])
