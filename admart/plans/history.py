"""History jobs: type-2 snapshots, point-in-time views and change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import cleaning
from admart.operators import history as H
from admart.operators.dedup import TS
from admart.plans.common import (ADVERTISER_ORDER, ADVERTISER_TYPED, AT, CAMPAIGN_ORDER, CAMPAIGN_TYPED,
                                 read_bronze, ts_literal, with_silver)
from admart.session import run_folder
from admart.sources.lake import Lake

CAMPAIGNS_AS_OF_TS = "2024-07-01 00:00:00"
LIFECYCLE_UNTIL = "2025-02-01 00:00:00"
# A campaign that no load has carried for this long has left the source.
SOURCE_DAYS = 45


def campaign_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 campaign versions as snapshots after every load would record them (lazy)."""
    typed = cleaning.type_campaigns(read_bronze(spark, sf_dir, "campaigns"))
    return H.history_from_loads(typed, "campaign_id", cleaning.CAMPAIGN_COLUMNS, cleaning.standardize_campaigns)


def advertiser_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    typed = cleaning.type_advertisers(read_bronze(spark, sf_dir, "advertisers"))
    return H.history_from_loads(typed, "advertiser_id", cleaning.ADVERTISER_COLUMNS,
                                cleaning.standardize_advertisers)


def take_snapshot(lake: Lake, name: str, source: DataFrame, key: str, at) -> DataFrame:
    """Bring a stored history up to date with ``source`` (one row per key, with ``updated_at``) at time ``at``.

    The first snapshot creates the table. Later ones open and close versions,
    also of keys that vanished or returned; readers see the old table until then.
    """
    history = lake.read(name) if lake.exists(name) else None
    return lake.publish(H.scd2_merge(history, source, key, at), name)


def _snapshot_after_last_load(lake: Lake, name: str, loads: DataFrame, key: str, columns: list[str], type_rows,
                              standardize, clean) -> DataFrame:
    """Store the history of all earlier loads, then take the snapshot that follows the last one."""
    last = loads.agg(F.max(TS)).first()[0]
    earlier = type_rows(loads.filter(F.col(TS) < F.lit(last).cast("timestamp")))
    lake.publish(H.history_from_loads(earlier, key, columns, standardize), name)
    silver = clean(loads, AT, keep_lineage=True).filter(F.col(key).isNotNull())
    return take_snapshot(lake, name, silver.select(*columns, F.col(TS).alias("updated_at")), key, AT)


def snapshot_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the stored campaign history up to date with the last load."""
    lake = Lake(spark, run_folder(spark, "snapshot_campaigns") + "/lake")
    return _snapshot_after_last_load(lake, "snapshots/campaigns", read_bronze(spark, sf_dir, "campaigns"), "campaign_id",
                                     cleaning.CAMPAIGN_COLUMNS, cleaning.type_campaigns,
                                     cleaning.standardize_campaigns, cleaning.clean_campaigns)


def snapshot_advertisers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the stored advertiser history up to date with the last load."""
    lake = Lake(spark, run_folder(spark, "snapshot_advertisers") + "/lake")
    return _snapshot_after_last_load(lake, "snapshots/advertisers", read_bronze(spark, sf_dir, "advertisers"),
                                     "advertiser_id", cleaning.ADVERTISER_COLUMNS, cleaning.type_advertisers,
                                     cleaning.standardize_advertisers, cleaning.clean_advertisers)


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Midnights on the first of every month, from the first one at or after ``first`` to that of ``last``."""
    def following(t: dt.datetime) -> dt.datetime:
        start = t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        return start if start == t else (start + dt.timedelta(days=32)).replace(day=1)
    runs = [following(first)]
    while runs[-1] < last:
        runs.append(following(runs[-1] + dt.timedelta(days=1)))
    return runs


def run_snapshots(lake: Lake, name: str, bronze: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Bring the stored campaign history up to date at each run time, from the campaigns loaded in the weeks before it."""
    table = None
    for at in runs:
        recent = bronze.filter((F.col(TS) > ts_literal(at - dt.timedelta(days=SOURCE_DAYS))) & (F.col(TS) <= ts_literal(at)))
        silver = cleaning.clean_campaigns(recent, at, keep_lineage=True).filter("campaign_id IS NOT NULL")
        table = take_snapshot(lake, name, silver.select(*cleaning.CAMPAIGN_COLUMNS, F.col(TS).alias("updated_at")), "campaign_id", at)
    return table


def campaign_snapshot_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The campaign history after a snapshot at the start of every month, with campaigns that vanish and return."""
    bronze = read_bronze(spark, sf_dir, "campaigns")
    first, last = bronze.agg(F.min(TS).cast("string"), F.max(TS).cast("string")).first()
    lake = Lake(spark, run_folder(spark, "campaign_snapshot_runs") + "/lake")
    # Without any load, one run stores an empty history.
    runs = month_starts(*map(dt.datetime.fromisoformat, (first, last))) if first else [dt.datetime(1970, 1, 1)]
    return run_snapshots(lake, "snapshots/campaigns", bronze, runs).select(
        *cleaning.CAMPAIGN_COLUMNS, "updated_at", "valid_from", "valid_to")


def campaign_lifecycle_report(spark: SparkSession, sf_dir: str, until: str = LIFECYCLE_UNTIL) -> DataFrame:
    """How long each campaign was in each status, how often it entered it, and what it delivered meanwhile."""
    spent = performance_with_campaign_as_of(spark, sf_dir).filter(F.col("version_from").isNotNull()) \
        .groupBy(F.col("campaign_id").alias("spender"), F.col("status").alias("then")).agg(F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    times = H.time_in_status(campaign_history(spark, sf_dir), "campaign_id", "status", until)
    joined = times.join(spent, (F.col("campaign_id") == F.col("spender")) & F.col("status").eqNullSafe(F.col("then")), "left")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)").alias(f"{c}_usd")
    return joined.select("campaign_id", "status", "spells", "days_in_status", amount("cost"), amount("revenue"))


def campaigns_as_of(spark: SparkSession, sf_dir: str, ts: str = CAMPAIGNS_AS_OF_TS) -> DataFrame:
    """Campaign versions in force at a time."""
    current = H.as_of(campaign_history(spark, sf_dir), ts)
    return current.select(*cleaning.CAMPAIGN_COLUMNS, "valid_from", "valid_to")


def performance_with_campaign_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each silver performance row with the campaign status and budgets in force at the end of its day."""
    silver = cleaning.clean_performance(read_bronze(spark, sf_dir, "performance"), AT)
    day_end = F.date_add(F.col("date"), 1).cast("timestamp")
    joined = H.attach_version_at(silver, campaign_history(spark, sf_dir), "campaign_id", day_end,
                                 ["status", "budget_daily", "budget_total"])
    return joined.select("performance_id", "campaign_id", "date", "cost", "revenue",
                         F.col("_h_status").alias("status"), F.col("_h_budget_daily").alias("budget_daily"),
                         F.col("_h_budget_total").alias("budget_total"), F.col("_h_from").alias("version_from"))


def campaign_attribute_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each campaign's status or budgets changed, with old and new values."""
    return H.attribute_changes(campaign_history(spark, sf_dir), "campaign_id",
                               ["status", "budget_daily", "budget_total"])


# -- the same histories in DuckDB SQL ----------------------------------------------------

def _history_sql(source: str, key: str, typed: list[str], order: list[str], final_cols: str) -> str:
    order_sql = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"SELECT {final_cols}, _ingestion_timestamp::TIMESTAMP AS updated_at, "
            f"_ingestion_timestamp::TIMESTAMP AS valid_from, lead(_ingestion_timestamp::TIMESTAMP) OVER "
            f"(PARTITION BY {key} ORDER BY _ingestion_timestamp) AS valid_to FROM ("
            f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, _ingestion_timestamp ORDER BY {order_sql}) "
            f"AS rn FROM (SELECT {', '.join(typed)}, _ingestion_timestamp FROM {source})) "
            f"WHERE rn = 1 AND {key} IS NOT NULL)")


CAMPAIGN_HISTORY_SQL = _history_sql(
    "campaign_loads", "campaign_id", CAMPAIGN_TYPED, CAMPAIGN_ORDER,
    "campaign_id, advertiser_id, trim(campaign_name) AS campaign_name, trim(campaign_type) AS campaign_type, "
    "trim(status) AS status, trim(objective) AS objective, start_date, end_date, budget_daily, budget_total")
ADVERTISER_HISTORY_SQL = _history_sql(
    "advertiser_loads", "advertiser_id", ADVERTISER_TYPED, ADVERTISER_ORDER,
    "advertiser_id, trim(advertiser_name) AS advertiser_name, upper(trim(industry)) AS industry, "
    "upper(trim(country)) AS country, account_manager")

SNAPSHOT_CAMPAIGNS_SQL = CAMPAIGN_HISTORY_SQL
SNAPSHOT_ADVERTISERS_SQL = ADVERTISER_HISTORY_SQL
CAMPAIGNS_AS_OF_SQL = (
    "SELECT campaign_id, advertiser_id, campaign_name, campaign_type, status, objective, start_date, end_date, "
    f"budget_daily, budget_total, valid_from, valid_to FROM ({CAMPAIGN_HISTORY_SQL}) "
    f"WHERE valid_from <= TIMESTAMP '{CAMPAIGNS_AS_OF_TS}' "
    f"AND (valid_to IS NULL OR valid_to > TIMESTAMP '{CAMPAIGNS_AS_OF_TS}')")
PERFORMANCE_WITH_CAMPAIGN_AS_OF_SQL = with_silver(
    f", h AS ({CAMPAIGN_HISTORY_SQL}) SELECT p.performance_id, p.campaign_id, p.date, p.cost, p.revenue, h.status, "
    "h.budget_daily, h.budget_total, h.valid_from AS version_from FROM silver_performance p LEFT JOIN h "
    "ON p.campaign_id = h.campaign_id AND h.valid_from < CAST(p.date + 1 AS TIMESTAMP) "
    "AND (h.valid_to IS NULL OR h.valid_to >= CAST(p.date + 1 AS TIMESTAMP))")
CAMPAIGN_LIFECYCLE_REPORT_SQL = (
    f"WITH h AS ({CAMPAIGN_HISTORY_SQL}), p AS ({PERFORMANCE_WITH_CAMPAIGN_AS_OF_SQL}), "
    "s AS (SELECT *, row_number() OVER w > 1 AND status IS NOT DISTINCT FROM lag(status) OVER w AS stays FROM h "
    "WINDOW w AS (PARTITION BY campaign_id ORDER BY valid_from)) "
    "SELECT campaign_id, status, count(*) FILTER (NOT stays) AS spells, "
    f"sum(epoch(coalesce(valid_to, TIMESTAMP '{LIFECYCLE_UNTIL}') - valid_from)) / 86400 AS days_in_status, "
    "coalesce((SELECT sum(cost) FROM p WHERE p.version_from IS NOT NULL AND p.campaign_id = s.campaign_id AND p.status IS NOT DISTINCT "
    "FROM s.status), 0) AS cost_usd, coalesce((SELECT sum(revenue) FROM p WHERE p.version_from IS NOT NULL AND p.campaign_id = "
    "s.campaign_id AND p.status IS NOT DISTINCT FROM s.status), 0) AS revenue_usd FROM s GROUP BY campaign_id, status")

CAMPAIGN_ATTRIBUTE_CHANGES_SQL = (
    "SELECT campaign_id, valid_from AS changed_at, column_name, old_value, new_value FROM ("
    "SELECT campaign_id, valid_from, 'status' AS column_name, lag(status) OVER w AS old_value, status AS new_value, "
    "row_number() OVER w AS n FROM h WINDOW w AS (PARTITION BY campaign_id ORDER BY valid_from) "
    "UNION ALL SELECT campaign_id, valid_from, 'budget_daily', CAST(lag(budget_daily) OVER w AS VARCHAR), "
    "CAST(budget_daily AS VARCHAR), row_number() OVER w FROM h WINDOW w AS (PARTITION BY campaign_id ORDER BY valid_from) "
    "UNION ALL SELECT campaign_id, valid_from, 'budget_total', CAST(lag(budget_total) OVER w AS VARCHAR), "
    "CAST(budget_total AS VARCHAR), row_number() OVER w FROM h WINDOW w AS (PARTITION BY campaign_id ORDER BY valid_from)"
    ") WHERE n > 1 AND old_value IS DISTINCT FROM new_value")
CAMPAIGN_ATTRIBUTE_CHANGES_SQL = f"WITH h AS ({CAMPAIGN_HISTORY_SQL}) {CAMPAIGN_ATTRIBUTE_CHANGES_SQL}"
