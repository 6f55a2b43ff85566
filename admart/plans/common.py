"""Inputs, run parameters and shared SQL fragments for the jobs in ``admart.plans``.

Every job takes a SparkSession and the folder holding the landed tables
(``advertiser_loads``, ``campaign_loads``, ``performance_loads`` and
``campaign_updates``, one Parquet dataset each). Silver and gold frames are
derived lazily from those tables, so each job's plan starts at the bronze
scan and Catalyst prunes and pushes down through the whole chain.

The SQL constants here are the same rules written for DuckDB. Tests run them
over the same tables and compare results with the Spark jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import cleaning, marts
from admart.session import run_folder
from admart.sources.lake import Lake
from admart.sources.schemas import bronze_ddl

# Run parameters used when a job is started without explicit ones: the run
# happens the morning after the last daily load.
AT = "2025-01-16 06:00:00"
AS_OF = "2025-01-15"
BUILT_AT = "2025-01-16 07:00:00"

TABLES = {
    "advertisers": "advertiser_loads",
    "campaigns": "campaign_loads",
    "performance": "performance_loads",
    "campaign_updates": "campaign_updates",
}


def read_bronze(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    """A landed feed with its declared all-string schema plus lineage columns."""
    return spark.read.schema(bronze_ddl(feed)).parquet(f"{sf_dir.rstrip('/')}/{TABLES[feed]}.parquet")


class Inputs:
    """Lazily derived layers over one folder of landed tables.

    With ``materialize``, the three silver tables (the deduplicating shuffles)
    are computed once, written as tables in a fresh folder under the shared
    root and read back, so jobs that read many models derived from them scan
    silver instead of deduplicating bronze again for every branch. Spark does
    not reuse those shuffles by itself: column pruning gives every branch a
    different plan.
    """

    def __init__(self, spark: SparkSession, sf_dir: str, at: str = AT, as_of: str = AS_OF,
                 built_at: str = BUILT_AT, materialize: bool = False):
        self.spark, self.sf_dir = spark, sf_dir
        self.at, self.as_of, self.built_at = at, as_of, built_at
        self._lake = Lake(spark, run_folder(spark, "models")) if materialize else None

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a stored table if this run materializes, so that several reads compute it once."""
        return self._lake.publish(df, name) if self._lake is not None else df

    def bronze(self, feed: str) -> DataFrame:
        return read_bronze(self.spark, self.sf_dir, feed)

    @cached_property
    def silver_advertisers(self) -> DataFrame:
        return self.keep(cleaning.clean_advertisers(self.bronze("advertisers"), self.at), "silver_advertisers")

    @cached_property
    def silver_campaigns(self) -> DataFrame:
        return self.keep(cleaning.clean_campaigns(self.bronze("campaigns"), self.at), "silver_campaigns")

    @cached_property
    def silver_performance(self) -> DataFrame:
        return self.keep(cleaning.clean_performance(self.bronze("performance"), self.at), "silver_performance")

    @cached_property
    def metrics(self) -> DataFrame:
        return marts.performance_metrics(self.silver_performance)

    @cached_property
    def enriched(self) -> DataFrame:
        return marts.campaigns_enriched(self.silver_campaigns, self.silver_advertisers, self.as_of)

    @cached_property
    def dim_advertisers(self) -> DataFrame:
        return marts.dim_advertisers(self.silver_advertisers, self.built_at)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return marts.dim_campaigns(self.enriched, self.built_at)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_performance(self.metrics, self.built_at)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.campaign_performance_summary(self.fact, self.dim_campaigns, self.dim_advertisers)


def ts_literal(value) -> "F.Column":
    """A point in time, given in the session's time zone, as text or a datetime or date without a zone."""
    return F.lit(str(value)).cast("timestamp")


# -- DuckDB fragments --------------------------------------------------------------------

def sql_int(c: str, t: str = "INTEGER") -> str:
    return f"TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS {t})"


def sql_money(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(10,2)) END")


def sql_strict_date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END"


def sql_lenient_date(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([T ].*)?$', 1) AS DATE)"


def sql_ratio(n: str, d: str, places: int = 2, factor: int = 1, default: str = "0") -> str:
    """Exact half-away-from-zero ratio in HUGEINT arithmetic; ``default`` unless d > 0."""
    num = f"(CAST(round(({n}) * 100) AS HUGEINT) * {factor * 10 ** places})"
    den = f"CAST(round(({d}) * 100) AS HUGEINT)"
    return (f"CASE WHEN ({d}) > 0 THEN CAST((CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) + {den}) // (2 * {den})) AS DOUBLE) / {float(10 ** places)} "
            f"ELSE {default} END")


def dedup_sql(source: str, key: str, typed: list[str], order: list[str], lineage: bool) -> str:
    order_sql = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    extra = ", _source_file, _batch_id, ingest_date" if lineage else ""
    cols = ", ".join(typed)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY _ingestion_timestamp DESC, {order_sql}) AS rn FROM "
            f"(SELECT {cols}, _ingestion_timestamp{extra} FROM {source})) WHERE rn = 1")


PERFORMANCE_TYPED = [
    f"{sql_int('performance_id')} AS performance_id",
    f"{sql_int('campaign_id')} AS campaign_id",
    f"{sql_strict_date('date')} AS date",
    f"{sql_int('impressions', 'BIGINT')} AS impressions",
    f"{sql_int('clicks', 'BIGINT')} AS clicks",
    f"{sql_int('conversions', 'BIGINT')} AS conversions",
    f"{sql_money('cost')} AS cost",
    f"{sql_money('revenue')} AS revenue",
]
PERFORMANCE_ORDER = ["campaign_id", "date", "impressions", "clicks", "conversions", "cost", "revenue"]

CAMPAIGN_TYPED = [
    f"{sql_int('campaign_id')} AS campaign_id",
    f"{sql_int('advertiser_id')} AS advertiser_id",
    "campaign_name", "campaign_type", "status", "objective",
    f"{sql_lenient_date('start_date')} AS start_date",
    f"{sql_lenient_date('end_date')} AS end_date",
    f"{sql_money('budget_daily')} AS budget_daily",
    f"{sql_money('budget_total')} AS budget_total",
]
CAMPAIGN_ORDER = ["advertiser_id", "campaign_name", "campaign_type", "status", "objective",
                  "start_date", "end_date", "budget_daily", "budget_total"]

ADVERTISER_TYPED = [f"{sql_int('advertiser_id')} AS advertiser_id",
                    "advertiser_name", "industry", "country", "account_manager"]
ADVERTISER_ORDER = ["advertiser_name", "industry", "country", "account_manager"]

# Typed and deduplicated, not yet validated (keeps _ingestion_timestamp and lineage).
LATEST_PERFORMANCE_SQL = dedup_sql("performance_loads", "performance_id", PERFORMANCE_TYPED,
                                    PERFORMANCE_ORDER, True)
LATEST_CAMPAIGNS_SQL = dedup_sql("campaign_loads", "campaign_id", CAMPAIGN_TYPED, CAMPAIGN_ORDER, True)
LATEST_ADVERTISERS_SQL = dedup_sql("advertiser_loads", "advertiser_id", ADVERTISER_TYPED,
                                    ADVERTISER_ORDER, True)

PERFORMANCE_VALID_SQL = (
    "performance_id IS NOT NULL AND campaign_id IS NOT NULL AND date IS NOT NULL "
    "AND impressions IS NOT NULL AND clicks IS NOT NULL AND conversions IS NOT NULL "
    "AND cost IS NOT NULL AND revenue IS NOT NULL AND impressions >= 0 AND clicks >= 0 "
    "AND conversions >= 0 AND cost >= 0 AND revenue >= 0 AND clicks <= impressions "
    "AND conversions <= clicks")

SILVER_PERFORMANCE_SQL = (
    f"SELECT performance_id, campaign_id, date, impressions, clicks, conversions, cost, revenue, "
    f"TIMESTAMP '{AT}' AS _silver_processed_at FROM ({LATEST_PERFORMANCE_SQL}) "
    f"WHERE {PERFORMANCE_VALID_SQL}")

SILVER_CAMPAIGNS_SQL = (
    f"SELECT campaign_id, advertiser_id, trim(campaign_name) AS campaign_name, "
    f"trim(campaign_type) AS campaign_type, trim(status) AS status, trim(objective) AS objective, "
    f"start_date, end_date, budget_daily, budget_total, TIMESTAMP '{AT}' AS _silver_processed_at "
    f"FROM ({LATEST_CAMPAIGNS_SQL})")

SILVER_ADVERTISERS_SQL = (
    f"SELECT advertiser_id, trim(advertiser_name) AS advertiser_name, upper(trim(industry)) AS industry, "
    f"upper(trim(country)) AS country, account_manager, TIMESTAMP '{AT}' AS _silver_processed_at "
    f"FROM ({LATEST_ADVERTISERS_SQL})")


def with_silver(body: str) -> str:
    """Prefix ``body`` with the three silver tables as common table expressions."""
    return (f"WITH silver_performance AS ({SILVER_PERFORMANCE_SQL}), "
            f"silver_campaigns AS ({SILVER_CAMPAIGNS_SQL}), "
            f"silver_advertisers AS ({SILVER_ADVERTISERS_SQL}) {body}")
