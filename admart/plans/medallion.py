"""The daily job: land the feeds, clean to silver, mirror to the warehouse, build gold, run the tests.

Every stage writes through the lake, so a stopped run can simply be started
again: bronze appends are made harmless by silver's dedup, and silver, the
dimensions and the summary are published as new committed versions, so no
reader ever sees a half-written table. The fact is loaded incrementally
against its high-water mark, so a rerun never duplicates a key.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from admart.operators import cleaning, landing, marts
from admart.plans.common import AS_OF, AT, BUILT_AT, TABLES, Inputs, read_bronze
from admart.plans.incremental import load_fact_incremental
from admart.plans.quality import run_suite, suite_models
from admart.plans.silver import publish_advertisers, publish_campaigns, publish_performance, reload_warehouse
from admart.session import run_folder
from admart.sources.lake import Lake, materialize
from admart.sources.schemas import FEED_COLUMNS, bronze_ddl
from admart.sources.warehouse import FolderWarehouse

log = logging.getLogger("admart")

STAGES = ["bronze_ingest_advertisers", "bronze_ingest_campaigns", "bronze_ingest_performance",
          "silver_clean_advertisers", "silver_clean_campaigns", "silver_clean_performance",
          "silver_warehouse_reload", "gold_build", "quality_suite"]
FEEDS = ["advertisers", "campaigns", "performance"]


@dataclass
class RunResult:
    stages_done: list[str] = field(default_factory=list)
    seconds: dict[str, float] = field(default_factory=dict)
    suite: DataFrame | None = None
    summary: DataFrame | None = None
    failed_stage: str | None = None

    @property
    def tests_failed(self) -> bool:
        return self.suite is not None and self.suite.filter(F.col("status") == "fail").limit(1).count() > 0


def land(lake: Lake, warehouse, raw: DataFrame, feed: str, at, source_file: str) -> int:
    """Append one raw feed to bronze (partitioned by load date) and to the warehouse; return rows read."""
    obs = Observation(f"land_{feed}")
    stamped = landing.lineage_stamp(raw.observe(obs, F.count(F.lit(1)).alias("rows")), at, source_file)
    lake.append(stamped, f"bronze/{feed}", ["ingest_date"])
    rows = obs.get["rows"]
    if warehouse is not None:
        # The rows just landed, not all of this batch id: two loads may share a stamp.
        warehouse.append(landing.lineage_stamp(raw, at, source_file), f"bronze_{feed}")
    log.info("landed %d %s rows from %s", rows, feed, source_file)
    return rows


def build_gold(spark: SparkSession, lake: Lake, silver_advertisers: DataFrame, silver_campaigns: DataFrame,
               silver_performance: DataFrame, as_of, built_at) -> dict[str, DataFrame]:
    """Build every gold model in dependency order; a failing model stops the build.

    Staging and intermediate models are published as views; the dimensions
    and the summary are replaced, the fact is loaded incrementally.
    """
    materialize(lake, marts.stg_advertisers(silver_advertisers), "staging", "stg_advertisers", "view")
    materialize(lake, marts.stg_campaigns(silver_campaigns), "staging", "stg_campaigns", "view")
    materialize(lake, marts.stg_performance(silver_performance), "staging", "stg_performance", "view")
    enriched = materialize(lake, marts.campaigns_enriched(silver_campaigns, silver_advertisers, as_of),
                           "intermediate", "int_campaigns_enriched", "view")
    metrics = materialize(lake, marts.performance_metrics(silver_performance), "intermediate",
                          "int_performance_metrics", "view")
    dim_a = materialize(lake, marts.dim_advertisers(silver_advertisers, built_at), "core", "dim_advertisers")
    dim_c = materialize(lake, marts.dim_campaigns(enriched, built_at), "core", "dim_campaigns")
    fact = load_fact_incremental(lake, "core/fact_performance", metrics, built_at)
    summary = materialize(lake, marts.campaign_performance_summary(fact, dim_c, dim_a), "analytics",
                          "campaign_performance_summary")
    return {"int_campaigns_enriched": enriched, "int_performance_metrics": metrics, "dim_advertisers": dim_a,
            "dim_campaigns": dim_c, "fact_performance": fact, "campaign_performance_summary": summary}


def ordered_summary(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.col("total_revenue_usd").desc_nulls_last(), "campaign_id")


def run_pipeline(spark: SparkSession, root: str, feeds: dict[str, DataFrame], at, as_of,
                 stop_after: str | None = None) -> RunResult:
    """Run the stages in order until the end or ``stop_after``; the first failing stage stops the run."""
    lake = Lake(spark, f"{root}/lake")
    warehouse = FolderWarehouse(spark, f"{root}/warehouse")
    result = RunResult()
    silver: dict[str, DataFrame] = {}
    gold: dict[str, DataFrame] = {}

    def stage(name: str, work) -> bool:
        started = time.perf_counter()
        try:
            work()
        except Exception:
            log.exception("stage %s failed; later stages do not run", name)
            result.failed_stage = name
            raise
        result.stages_done.append(name)
        result.seconds[name] = round(time.perf_counter() - started, 3)
        return stop_after == name

    publishers = {"advertisers": publish_advertisers, "campaigns": publish_campaigns,
                  "performance": publish_performance}
    for feed in FEEDS:
        if stage(f"bronze_ingest_{feed}",
                 lambda f=feed: land(lake, warehouse, feeds[f], f, at, landing.export_file_name(f, at))):
            return result
    for feed in FEEDS:
        def clean(f=feed):
            bronze = lake.read(f"bronze/{f}", schema=bronze_ddl(f))
            table = publishers[f](lake, bronze, at)
            silver[f] = table.select(*[c for c in table.columns if c not in cleaning.LINEAGE])
        if stage(f"silver_clean_{feed}", clean):
            return result
    if stage("silver_warehouse_reload",
             lambda: [reload_warehouse(warehouse, f, silver[f]) for f in FEEDS]):
        return result

    def gold_stage():
        gold.update(build_gold(spark, lake, silver["advertisers"], silver["campaigns"], silver["performance"],
                               as_of, at))
        result.summary = ordered_summary(gold["campaign_performance_summary"])
    if stage("gold_build", gold_stage):
        return result

    def tests():
        models = suite_models(silver["advertisers"], silver["campaigns"], silver["performance"], gold)
        result.suite = run_suite(models, as_of)
    stage("quality_suite", tests)
    return result


def feed_rows(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The business columns of the landed tables, standing for the day's three feed files."""
    return {f: read_bronze(spark, sf_dir, f).select(*FEED_COLUMNS[f]) for f in FEEDS}


# -- jobs over a folder of landed tables -------------------------------------------------

def _land_only(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    root = run_folder(spark, f"bronze_ingest_{feed}")
    lake = Lake(spark, f"{root}/lake")
    land(lake, FolderWarehouse(spark, f"{root}/warehouse"), feed_rows(spark, sf_dir)[feed], feed, AT,
         landing.export_file_name(feed, AT))
    return lake.read(f"bronze/{feed}", schema=bronze_ddl(feed)).select(*FEED_COLUMNS[feed], *cleaning.LINEAGE)


def bronze_ingest_advertisers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the advertiser feed unchanged, stamped with lineage."""
    return _land_only(spark, sf_dir, "advertisers")


def bronze_ingest_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the campaign feed unchanged, stamped with lineage."""
    return _land_only(spark, sf_dir, "campaigns")


def bronze_ingest_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the performance feed unchanged, stamped with lineage."""
    return _land_only(spark, sf_dir, "performance")


def gold_build(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Build every gold model from the silver tables and return the campaign summary."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake(spark, run_folder(spark, "gold_build") + "/lake")
    gold = build_gold(spark, lake, inputs.silver_advertisers, inputs.silver_campaigns, inputs.silver_performance,
                      as_of, BUILT_AT)
    return ordered_summary(gold["campaign_performance_summary"])


def medallion_full_run(spark: SparkSession, sf_dir: str, at: str = AT, as_of: str = AS_OF) -> DataFrame:
    """The whole daily job over the day's feeds; returns one row per data test."""
    result = run_pipeline(spark, run_folder(spark, "medallion_full_run"), feed_rows(spark, sf_dir), at, as_of)
    return result.suite


RESTART_AT = "2025-01-16 09:30:00"


def restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A run stopped after silver, restarted from the start later; returns the campaign summary."""
    root = run_folder(spark, "restart_after_stop")
    feeds = feed_rows(spark, sf_dir)
    run_pipeline(spark, root, feeds, AT, AS_OF, stop_after="silver_clean_performance")
    return run_pipeline(spark, root, feeds, RESTART_AT, AS_OF).summary


# -- the same jobs in DuckDB SQL ---------------------------------------------------------

def _landed(table: str) -> str:
    return f"(SELECT * REPLACE (TIMESTAMPTZ '{AT}+00' AS _ingestion_timestamp) FROM {table})"


def _single_load(sql: str) -> str:
    """Rewrite SQL over the landed tables to see one fresh landing of their business columns."""
    for table in ("advertiser_loads", "campaign_loads", "performance_loads"):
        sql = sql.replace(f"FROM {table})", f"FROM {_landed(table)})")
    return sql


def _ingest_sql(feed: str) -> str:
    cols = ", ".join(FEED_COLUMNS[feed])
    day = AT[:10]
    return (f"SELECT {cols}, TIMESTAMP '{AT}' AS _ingestion_timestamp, "
            f"'{landing.export_file_name(feed, AT)}' AS _source_file, "
            f"strftime(TIMESTAMP '{AT}', '%Y%m%d_%H%M%S') AS _batch_id, DATE '{day}' AS ingest_date "
            f"FROM {TABLES[feed]}")


BRONZE_INGEST_ADVERTISERS_SQL = _ingest_sql("advertisers")
BRONZE_INGEST_CAMPAIGNS_SQL = _ingest_sql("campaigns")
BRONZE_INGEST_PERFORMANCE_SQL = _ingest_sql("performance")


def _gold_sqls():
    from admart.plans.gold import CAMPAIGN_PERFORMANCE_SUMMARY_SQL
    from admart.plans.quality import QUALITY_SUITE_SQL
    return CAMPAIGN_PERFORMANCE_SUMMARY_SQL, QUALITY_SUITE_SQL


GOLD_BUILD_SQL, _SUITE = _gold_sqls()
MEDALLION_FULL_RUN_SQL = _single_load(_SUITE)
RESTART_AFTER_STOP_SQL = _single_load(GOLD_BUILD_SQL)
