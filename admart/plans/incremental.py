"""Incremental jobs: merges into silver, backfills, time travel, and incremental fact loads.

Each job writes its tables in a fresh lake folder under the shared root and
returns the table as readers see it afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.functions import casting as C
from admart.operators import cleaning, marts, upkeep
from admart.operators import incremental as I
from admart.operators.dedup import TS, dedup_latest, latest_per_key
from admart.plans.common import (AS_OF, AT, BUILT_AT, PERFORMANCE_TYPED, PERFORMANCE_VALID_SQL, SILVER_CAMPAIGNS_SQL,
                                 SILVER_PERFORMANCE_SQL, Inputs, read_bronze, sql_int)
from admart.plans.gold import METRICS_BODY
from admart.session import run_folder
from admart.sources.lake import Lake, month_key, partition_key

MERGE_CUTOFF = "2024-07-01 00:00:00"
TARGET_AT = "2024-07-01 06:00:00"
BACKFILL_FIRST_DAY = "2024-12-20"
BACKFILL_LAST_DAY = "2025-01-15"
BACKFILL_T0 = "2024-12-19 06:00:00"
STATE_AS_OF = "2024-09-30 23:59:59"
RETENTION_CUTOFF = "2025-01-09 06:00:00"
NEW_COLUMN_FROM = "2024-12-01 00:00:00"


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, run_folder(spark, name) + "/lake")


def _by_month(silver: DataFrame) -> DataFrame:
    """Silver rows with their month partition, gathered so that each month is written as few files."""
    return silver.withColumn("metric_month", month_key("date")).hint("rebalance", "metric_month")


def _campaigns_stamped_by(bronze: DataFrame, cutoff: str, after: bool, at: str) -> DataFrame:
    t = F.lit(cutoff).cast("timestamp")
    rows = bronze.filter(F.col(TS) > t) if after else bronze.filter(F.col(TS) <= t)
    return cleaning.clean_campaigns(rows, at)


def campaign_merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert campaign loads after mid-year into silver built from the loads before it.

    Only the status partitions that hold a touched key are rewritten.
    """
    bronze = read_bronze(spark, sf_dir, "campaigns")
    lake = _lake(spark, "campaign_merge_upsert")
    name = "silver/campaigns"
    target = _campaigns_stamped_by(bronze, MERGE_CUTOFF, False, TARGET_AT)
    lake.publish(target.withColumn("status_part", partition_key("status")), name, ["status_part"])
    source = _campaigns_stamped_by(bronze, MERGE_CUTOFF, True, AT)
    I.reject_repeated_keys(source, "campaign_id")
    current = lake.read(name)
    rows, parts = I.rewrite_partitions(current, source.withColumn("status_part", partition_key("status")),
                                       "campaign_id", "status_part")
    return lake.replace_partitions(rows.select(*current.columns), name, ["status_part"], parts).drop("status_part")


def campaign_update_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The late update feed: typed id, newest row per id, name and status trimmed, NULL ids dropped."""
    updates = read_bronze(spark, sf_dir, "campaign_updates").select(
        C.to_int("campaign_id").alias("campaign_id"), "campaign_name", "status", "region", TS)
    latest = latest_per_key(updates.filter(F.col("campaign_id").isNotNull()), ["campaign_id"],
                            [TS, "campaign_name", "status", "region"])
    return latest.select("campaign_id", C.strip_spaces("campaign_name").alias("campaign_name"),
                         C.strip_spaces("status").alias("status"))


def campaign_merge_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the update feed into silver campaigns, changing only name and status."""
    target = cleaning.clean_campaigns(read_bronze(spark, sf_dir, "campaigns"), AT)
    return I.merge_columns(target, campaign_update_feed(spark, sf_dir), "campaign_id",
                           ["campaign_name", "status"], "_silver_processed_at", AT)


def campaign_schema_evolution_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the update feed, with its extra region column, to silver campaigns and read with the wider schema."""
    lake = _lake(spark, "campaign_schema_evolution_append")
    name = "silver/campaigns"
    silver = cleaning.clean_campaigns(read_bronze(spark, sf_dir, "campaigns"), AT)
    lake.append(silver, name)
    updates = read_bronze(spark, sf_dir, "campaign_updates").select(
        C.to_int("campaign_id").alias("campaign_id"), "campaign_name", "status", "region",
        cleaning.stamp(AT).alias("_silver_processed_at"))
    lake.append(updates, name)
    return lake.read(name, merge_schema=True).select(*silver.columns, "region")


def _calendar(first: str, last: str) -> list[str]:
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [str(a + dt.timedelta(days=i)) for i in range((b - a).days + 1)]


def backfill_performance(lake: Lake, name: str, bronze: DataFrame, dates: list[str], at) -> DataFrame:
    """Reprocess the chosen load dates: replace exactly the keys those loads touched.

    Only bronze partitions in ``dates`` are read to find the keys; their full
    version history up to those dates is cleaned again, and only the silver
    month partitions holding them are rewritten.
    """
    first = min(dates)
    chosen = F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates])
    touched = (cleaning.type_performance(bronze.filter(chosen)).select("performance_id")
               .filter(F.col("performance_id").isNotNull()).distinct())
    history = cleaning.type_performance(bronze.filter(chosen | (F.col("ingest_date") < F.lit(first).cast("date"))))
    versions = history.join(touched, "performance_id", "left_semi")
    latest = dedup_latest(versions.select("performance_id", TS, *cleaning.PERFORMANCE_COLUMNS[1:]),
                          "performance_id")
    rebuilt = (latest.filter(cleaning.performance_is_valid())
               .select(*cleaning.PERFORMANCE_COLUMNS, cleaning.stamp(at).alias("_silver_processed_at"))
               .withColumn("metric_month", month_key("date")))
    current = lake.read(name)
    rows, parts = I.rewrite_partitions(current, rebuilt, "performance_id", "metric_month", replaced_keys=touched)
    rows = rows.select(*current.columns).hint("rebalance", "metric_month")
    return lake.replace_partitions(rows, name, ["metric_month"], parts).drop("metric_month")


def performance_ingest_date_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver built before the last weeks of loads, then those load dates backfilled."""
    bronze = read_bronze(spark, sf_dir, "performance")
    lake = _lake(spark, "performance_ingest_date_backfill")
    name = "silver/performance"
    before = cleaning.clean_performance(
        bronze.filter(F.col("ingest_date") < F.lit(BACKFILL_FIRST_DAY).cast("date")), BACKFILL_T0)
    lake.publish(_by_month(before), name, ["metric_month"])
    return backfill_performance(lake, name, bronze, _calendar(BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY), AT)


def performance_state_as_of(spark: SparkSession, sf_dir: str, until: str = STATE_AS_OF, batch_id: str | None = None) -> DataFrame:
    """Silver performance as it stood at a time, or after the load ``batch_id``, rebuilt from stamped bronze."""
    bronze = read_bronze(spark, sf_dir, "performance")
    state = upkeep.loaded_until(bronze, F.lit(upkeep.stamp_of_batch(bronze, batch_id)) if batch_id else until)
    return cleaning.clean_performance(state, AT)


def silver_restore_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish current silver, then put the end-of-September state back in its place."""
    bronze = read_bronze(spark, sf_dir, "performance")
    lake = _lake(spark, "silver_restore_as_of")
    name = "silver/performance"
    lake.publish(_by_month(cleaning.clean_performance(bronze, BUILT_AT)), name, ["metric_month"])
    restored = cleaning.clean_performance(upkeep.loaded_until(bronze, STATE_AS_OF), AT)
    return lake.publish(_by_month(restored), name, ["metric_month"]).drop("metric_month")


def bronze_retention_prune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze performance without versions superseded a week before the run, written to a new location."""
    bronze = read_bronze(spark, sf_dir, "performance")
    lake = _lake(spark, "bronze_retention_prune")
    kept = upkeep.retention_prune(bronze, "performance_id", RETENTION_CUTOFF)
    return lake.publish(kept.hint("rebalance", "ingest_date"), "bronze/performance", ["ingest_date"]).select(*bronze.columns)


def bronze_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return upkeep.load_history(read_bronze(spark, sf_dir, "performance"))


def load_fact_incremental(lake: Lake, name: str, metrics: DataFrame, built_at) -> DataFrame:
    """Load metrics rows newer than the fact's high-water mark, rewriting only touched month partitions.

    Finding the months that the new rows touch and replacing their keys reads
    them several times, so the metrics should be those of a stored silver table:
    it is a third as wide as the fact, and the KPIs follow from it row by row.
    Columns that only the new rows have are NULL on the rows already there.
    """
    target = lake.read(name) if lake.exists(name) else None
    mark = I.high_water_mark(target)
    new = marts.fact_performance(I.rows_after_mark(metrics, mark), built_at) \
        .withColumn("perf_month", month_key("performance_date"))
    if target is None:
        return lake.publish(new, name, ["perf_month"]).drop("perf_month")
    rows, parts = I.rewrite_partitions(target, new, "performance_id", "perf_month")
    return lake.replace_partitions(rows, name, ["perf_month"], parts).drop("perf_month")


def fact_performance_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact built at mid-year from the loads before it, then loaded incrementally from today's silver."""
    bronze = read_bronze(spark, sf_dir, "performance")
    lake = _lake(spark, "fact_performance_incremental")
    name = "core/fact_performance"
    early = cleaning.clean_performance(bronze.filter(F.col(TS) <= F.lit(MERGE_CUTOFF).cast("timestamp")), TARGET_AT)
    load_fact_incremental(lake, name, marts.performance_metrics(early), TARGET_AT)
    today = lake.publish(cleaning.clean_performance(bronze, AT), "silver/performance")
    return load_fact_incremental(lake, name, marts.performance_metrics(today), BUILT_AT)


def reclean_touched(bronze: DataFrame, since, at) -> DataFrame:
    """Silver rows, with their source file, of the keys that a load from ``since`` on has touched."""
    touched = (cleaning.type_performance(bronze.filter(F.col(TS) >= F.lit(str(since)).cast("timestamp")))
               .select("performance_id").filter("performance_id IS NOT NULL").distinct())
    versions = cleaning.type_performance(bronze).join(touched, "performance_id", "left_semi")
    latest = dedup_latest(versions.select("performance_id", TS, *cleaning.PERFORMANCE_COLUMNS[1:], F.col("_source_file").alias("source_file")),
                          "performance_id")
    return latest.filter(cleaning.performance_is_valid()).select(
        *cleaning.PERFORMANCE_COLUMNS, cleaning.stamp(at).alias("_silver_processed_at"), "source_file")


def fact_load_new_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A fact built before December, then loaded from metrics that have gained the source file as a column."""
    bronze = read_bronze(spark, sf_dir, "performance")
    lake = _lake(spark, "fact_load_new_column")
    name = "core/fact_performance"
    early = cleaning.clean_performance(bronze.filter(F.col(TS) < F.lit(NEW_COLUMN_FROM).cast("timestamp")), NEW_COLUMN_FROM)
    load_fact_incremental(lake, name, marts.performance_metrics(early), NEW_COLUMN_FROM)
    recleaned = lake.publish(reclean_touched(bronze, NEW_COLUMN_FROM, AT), "silver/performance")
    return load_fact_incremental(lake, name, marts.performance_metrics(recleaned, ("source_file",)), BUILT_AT)


def fact_totals(fact: DataFrame, when: str) -> DataFrame:
    """Rows, cost and revenue of each campaign in a fact, in columns that end with ``when``."""
    return fact.groupBy("campaign_id").agg(
        F.count("*").alias(f"rows_{when}"), F.sum("cost_usd").alias(f"cost_{when}_usd"), F.sum("revenue_usd").alias(f"revenue_{when}_usd"))


def refresh_gold(lake: Lake, silver_performance: DataFrame, silver_campaigns: DataFrame, silver_advertisers: DataFrame,
                 as_of, built_at) -> DataFrame:
    """Replace the stored fact by one built from all of silver, and all models on it.

    Returns what that changed: each campaign's rows, cost and revenue before and after.
    """
    before = lake.read("core/fact_performance")
    fact = marts.fact_performance(marts.performance_metrics(silver_performance), built_at)
    fact = lake.publish(fact.withColumn("perf_month", month_key("performance_date")).hint("rebalance", "perf_month"),
                        "core/fact_performance", ["perf_month"])
    enriched = marts.campaigns_enriched(silver_campaigns, silver_advertisers, as_of)
    campaigns = lake.publish(marts.dim_campaigns(enriched, built_at), "core/dim_campaigns")
    advertisers = lake.publish(marts.dim_advertisers(silver_advertisers, built_at), "core/dim_advertisers")
    lake.publish(marts.campaign_performance_summary(fact, campaigns, advertisers), "analytics/campaign_performance_summary")
    both = fact_totals(before, "before").join(fact_totals(fact, "after"), "campaign_id", "full_outer")
    number = lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return both.select("campaign_id", number("rows_before", "long"), number("rows_after", "long"),
                       *[number(f"{m}_{when}_usd", "decimal(20,2)") for m in ("cost", "revenue") for when in ("before", "after")])


def gold_full_refresh(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """What a full refresh changes in a fact that a daily schedule has loaded incrementally."""
    lake = _lake(spark, "gold_full_refresh")
    old = fact_incremental_replay(spark, sf_dir).withColumn("perf_month", month_key("performance_date"))
    lake.publish(old.hint("rebalance", "perf_month"), "core/fact_performance", ["perf_month"])
    inputs = Inputs(spark, sf_dir, as_of=as_of)
    return refresh_gold(lake, inputs.silver_performance, inputs.silver_campaigns, inputs.silver_advertisers, as_of, BUILT_AT)


def fact_incremental_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact a daily schedule would have built by replaying every load in order."""
    typed = cleaning.type_performance(read_bronze(spark, sf_dir, "performance"))
    held = I.replay_versions(typed, "performance_id", cleaning.PERFORMANCE_COLUMNS, cleaning.performance_is_valid())
    silver = held.withColumnRenamed("_held_until", "_silver_processed_at")
    return marts.fact_performance(marts.performance_metrics(silver), F.col("silver_loaded_at"))


# -- the same jobs in DuckDB SQL ---------------------------------------------------------

def _silver_campaigns_where(cond: str, at: str) -> str:
    return (SILVER_CAMPAIGNS_SQL.replace("FROM campaign_loads", f"FROM campaign_loads WHERE {cond}")
            .replace(f"TIMESTAMP '{AT}'", f"TIMESTAMP '{at}'"))


CAMPAIGN_MERGE_UPSERT_SQL = (
    f"WITH t AS ({_silver_campaigns_where(f'_ingestion_timestamp <= TIMESTAMPTZ {chr(39)}{MERGE_CUTOFF}+00{chr(39)}', TARGET_AT)}), "
    f"s AS ({_silver_campaigns_where(f'_ingestion_timestamp > TIMESTAMPTZ {chr(39)}{MERGE_CUTOFF}+00{chr(39)}', AT)}) "
    "SELECT * FROM s UNION ALL SELECT * FROM t WHERE NOT EXISTS "
    "(SELECT 1 FROM s WHERE s.campaign_id IS NOT DISTINCT FROM t.campaign_id)")

_UPDATES_SQL = (
    "SELECT campaign_id, trim(campaign_name) AS campaign_name, trim(status) AS status FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY _ingestion_timestamp DESC, "
    "campaign_name DESC NULLS LAST, status DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM ("
    f"SELECT {sql_int('campaign_id')} AS campaign_id, campaign_name, status, region, _ingestion_timestamp "
    "FROM campaign_updates)) WHERE rn = 1 AND campaign_id IS NOT NULL")

CAMPAIGN_MERGE_COLUMNS_SQL = (
    f"WITH t AS ({SILVER_CAMPAIGNS_SQL}), u AS ({_UPDATES_SQL}) "
    "SELECT coalesce(t.campaign_id, u.campaign_id) AS campaign_id, t.advertiser_id, "
    "CASE WHEN u.campaign_id IS NOT NULL THEN u.campaign_name ELSE t.campaign_name END AS campaign_name, "
    "t.campaign_type, CASE WHEN u.campaign_id IS NOT NULL THEN u.status ELSE t.status END AS status, "
    "t.objective, t.start_date, t.end_date, t.budget_daily, t.budget_total, "
    f"CASE WHEN u.campaign_id IS NOT NULL THEN TIMESTAMP '{AT}' ELSE t._silver_processed_at END "
    "AS _silver_processed_at FROM t FULL OUTER JOIN u ON t.campaign_id = u.campaign_id")

CAMPAIGN_SCHEMA_EVOLUTION_APPEND_SQL = (
    f"SELECT *, CAST(NULL AS VARCHAR) AS region FROM ({SILVER_CAMPAIGNS_SQL}) UNION ALL "
    f"SELECT {sql_int('campaign_id')}, NULL, campaign_name, NULL, status, NULL, NULL, NULL, NULL, NULL, "
    f"TIMESTAMP '{AT}', region FROM campaign_updates")

_PERF_COLS = "performance_id, campaign_id, date, impressions, clicks, conversions, cost, revenue"


def _silver_perf_where(cond: str, at: str) -> str:
    return (SILVER_PERFORMANCE_SQL.replace("FROM performance_loads", f"FROM performance_loads WHERE {cond}")
            .replace(f"TIMESTAMP '{AT}'", f"TIMESTAMP '{at}'"))


PERFORMANCE_INGEST_DATE_BACKFILL_SQL = (
    f"WITH before AS ({_silver_perf_where(f'ingest_date < DATE {chr(39)}{BACKFILL_FIRST_DAY}{chr(39)}', BACKFILL_T0)}), "
    f"touched AS (SELECT DISTINCT {sql_int('performance_id')} AS performance_id FROM performance_loads "
    f"WHERE ingest_date BETWEEN DATE '{BACKFILL_FIRST_DAY}' AND DATE '{BACKFILL_LAST_DAY}'), "
    f"rebuilt AS ({_silver_perf_where(f'ingest_date <= DATE {chr(39)}{BACKFILL_LAST_DAY}{chr(39)}', AT)}) "
    "SELECT * FROM before WHERE performance_id NOT IN (SELECT performance_id FROM touched WHERE performance_id IS NOT NULL) "
    "UNION ALL SELECT * FROM rebuilt WHERE performance_id IN (SELECT performance_id FROM touched)")

PERFORMANCE_STATE_AS_OF_SQL = _silver_perf_where(f"_ingestion_timestamp <= TIMESTAMPTZ '{STATE_AS_OF}+00'", AT)
SILVER_RESTORE_AS_OF_SQL = PERFORMANCE_STATE_AS_OF_SQL

BRONZE_RETENTION_PRUNE_SQL = (
    f"WITH b AS (SELECT *, {sql_int('performance_id')} AS k FROM performance_loads), "
    f"m AS (SELECT k, max(_ingestion_timestamp) AS kept_from FROM b "
    f"WHERE _ingestion_timestamp <= TIMESTAMPTZ '{RETENTION_CUTOFF}+00' GROUP BY k) "
    "SELECT b.* EXCLUDE (k) REPLACE (b._ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp) "
    "FROM b LEFT JOIN m ON b.k IS NOT DISTINCT FROM m.k "
    "WHERE m.kept_from IS NULL OR b._ingestion_timestamp >= m.kept_from")

BRONZE_LOAD_HISTORY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY loaded_at, batch_id) - 1 AS BIGINT) AS version, batch_id, loaded_at, "
    "source_file, ingest_date, row_count FROM (SELECT _batch_id AS batch_id, min(_ingestion_timestamp)::TIMESTAMP AS loaded_at, "
    "min(_source_file) AS source_file, min(ingest_date) AS ingest_date, count(*) AS row_count FROM performance_loads "
    "GROUP BY _batch_id)")

_FACT_SELECT = ("SELECT * EXCLUDE (silver_loaded_at), silver_loaded_at AS last_updated_at, {built} AS built_at "
                "FROM ({metrics})")


def _metrics_over(silver_sql: str) -> str:
    return f"WITH silver_performance AS ({silver_sql}) {METRICS_BODY}"


FACT_PERFORMANCE_INCREMENTAL_SQL = (
    f"WITH old AS ({_FACT_SELECT.format(built=f'TIMESTAMP {chr(39)}{TARGET_AT}{chr(39)}', metrics=_metrics_over(_silver_perf_where(f'_ingestion_timestamp <= TIMESTAMPTZ {chr(39)}{MERGE_CUTOFF}+00{chr(39)}', TARGET_AT)))}), "
    f"new AS ({_FACT_SELECT.format(built=f'TIMESTAMP {chr(39)}{BUILT_AT}{chr(39)}', metrics=_metrics_over(SILVER_PERFORMANCE_SQL))}) "
    "SELECT * FROM new UNION ALL SELECT * FROM old WHERE performance_id NOT IN (SELECT performance_id FROM new)")

FACT_INCREMENTAL_REPLAY_SQL = (
    f"WITH typed AS (SELECT {', '.join(PERFORMANCE_TYPED)}, _ingestion_timestamp FROM performance_loads), "
    "loads AS (SELECT _ingestion_timestamp AS t, lag(_ingestion_timestamp) OVER (ORDER BY _ingestion_timestamp) "
    "AS prev FROM (SELECT DISTINCT _ingestion_timestamp FROM typed)), "
    "v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY performance_id, _ingestion_timestamp "
    "ORDER BY campaign_id DESC NULLS LAST, date DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST, "
    "conversions DESC NULLS LAST, cost DESC NULLS LAST, revenue DESC NULLS LAST) AS rn FROM typed "
    "WHERE performance_id IS NOT NULL) WHERE rn = 1), "
    f"f AS (SELECT *, coalesce({PERFORMANCE_VALID_SQL}, false) AS ok, lead(_ingestion_timestamp) OVER "
    "(PARTITION BY performance_id ORDER BY _ingestion_timestamp) AS nxt FROM v), "
    "lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY performance_id ORDER BY _ingestion_timestamp DESC) "
    "AS r FROM f WHERE ok) WHERE r = 1), "
    f"silver_performance AS (SELECT {_PERF_COLS}, CAST(CASE WHEN nxt IS NULL THEN (SELECT max(t) FROM loads) "
    "ELSE (SELECT prev FROM loads WHERE t = nxt) END AS TIMESTAMP) AS _silver_processed_at FROM lv) "
    f"SELECT * EXCLUDE (silver_loaded_at), silver_loaded_at AS last_updated_at, silver_loaded_at AS built_at FROM "
    f"({METRICS_BODY})")

GOLD_FULL_REFRESH_SQL = (
    f"WITH old AS ({FACT_INCREMENTAL_REPLAY_SQL}), new AS ({SILVER_PERFORMANCE_SQL}), "
    "b AS (SELECT campaign_id, count(*) AS n, sum(cost_usd) AS c, sum(revenue_usd) AS r FROM old GROUP BY campaign_id), "
    "a AS (SELECT campaign_id, count(*) AS n, sum(cost) AS c, sum(revenue) AS r FROM new GROUP BY campaign_id) "
    "SELECT coalesce(b.campaign_id, a.campaign_id) AS campaign_id, coalesce(b.n, 0), coalesce(a.n, 0), coalesce(b.c, 0), coalesce(a.c, 0), "
    "coalesce(b.r, 0), coalesce(a.r, 0) FROM b FULL OUTER JOIN a ON a.campaign_id = b.campaign_id")

_WITH_FILE_SQL = SILVER_PERFORMANCE_SQL.replace("revenue DESC NULLS LAST", "revenue DESC NULLS LAST, _source_file DESC")
FACT_LOAD_NEW_COLUMN_SQL = (
    f"WITH old AS ({_FACT_SELECT.format(built=f'TIMESTAMP {chr(39)}{NEW_COLUMN_FROM}{chr(39)}', metrics=_metrics_over(_silver_perf_where(f'_ingestion_timestamp < TIMESTAMPTZ {chr(39)}{NEW_COLUMN_FROM}+00{chr(39)}', NEW_COLUMN_FROM)))}), "
    f"touched AS (SELECT DISTINCT {sql_int('performance_id')} AS k FROM performance_loads WHERE _ingestion_timestamp >= TIMESTAMPTZ '{NEW_COLUMN_FROM}+00'), "
    f"new AS ({_FACT_SELECT.format(built=f'TIMESTAMP {chr(39)}{BUILT_AT}{chr(39)}', metrics=_metrics_over(SILVER_PERFORMANCE_SQL))}), "
    f"files AS ({_WITH_FILE_SQL.replace('AS _silver_processed_at', 'AS _silver_processed_at, _source_file', 1)}), "
    "loaded AS (SELECT new.*, files._source_file AS source_file FROM new JOIN touched ON performance_id = k JOIN files USING (performance_id)) "
    "SELECT * FROM loaded UNION ALL SELECT *, NULL FROM old WHERE performance_id NOT IN (SELECT performance_id FROM loaded)")
