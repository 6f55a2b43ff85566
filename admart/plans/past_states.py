"""Jobs over many past states of the tables, each answered in one pass over the landed loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.operators import cleaning, marts, upkeep
from admart.operators import history as H
from admart.operators.dedup import TS
from admart.plans.common import (PERFORMANCE_ORDER, PERFORMANCE_TYPED, PERFORMANCE_VALID_SQL, read_bronze, sql_ratio,
                                 ts_literal)
from admart.session import run_folder
from admart.sources.lake import Lake
from admart.sources.schemas import SUMMARY_COLUMNS

CHANGES_BEFORE = "2024-07-01 00:00:00"
COMPLETENESS_AGES = [1, 7, 30, 90]


# -- month ends --------------------------------------------------------------------------

def load_month_ends(bronze: DataFrame) -> list[dt.date]:
    """The last day of every month that has a load; one row a month reaches the driver."""
    return sorted(r[0] for r in bronze.select(F.last_day(F.to_date(TS))).distinct().collect())


def month_end_totals(versions: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Totals and activity per month end and campaign, from valid performance versions with their ranges of month ends.

    Versions are added up by range before they meet the month ends. A day counts
    as active from when any of its rows is there until none is.
    """
    sums = versions.groupBy("campaign_id", "valid_from", "valid_to").agg(*[F.sum(m).alias(m) for m in cleaning.MEASURES])
    days = H.merge_ranges(versions, ["campaign_id", "date"]).groupBy("campaign_id", "valid_from", "valid_to").agg(
        F.count("*").alias("days"), F.min("date").alias("first"), F.max("date").alias("last"))
    totals = H.at_dates(sums, ends, "month_end").groupBy("month_end", "campaign_id").agg(
        *[F.sum(m).alias(f"total_{m}") for m in cleaning.MEASURES[:3]],
        *[F.sum(m).cast("decimal(20,2)").alias(f"total_{m}_usd") for m in cleaning.MEASURES[3:]])
    activity = H.at_dates(days, ends, "month_end").groupBy("month_end", "campaign_id").agg(
        F.sum("days").alias("days_active"), F.min("first").alias("first_activity_date"), F.max("last").alias("last_activity_date"))
    return totals.join(activity, ["month_end", "campaign_id"])


def backfill_month_ends(lake: Lake, name: str, feeds: dict[str, DataFrame], ends: list[dt.date]) -> DataFrame:
    """Write the campaign summary as of each of these month ends, from only the loads that had landed by then.

    The table is partitioned by month end. Those of ``ends`` are replaced, also
    by nothing where no campaign is left; all others stay as they are.
    """
    if not ends:
        raise ValueError("no month ends to write")
    by = ("month_end",)
    landed = F.last_day(F.to_date(TS))
    past = {feed: rows.filter(F.col(TS) < ts_literal(max(ends) + dt.timedelta(days=1))) for feed, rows in feeds.items()}

    def states(typed: DataFrame, key: str, columns: list[str], standardize) -> DataFrame:
        versions = standardize(H.version_ranges(typed, key, columns, landed))
        return H.at_dates(versions, ends, "month_end").withColumn("_silver_processed_at", F.lit(None).cast("timestamp"))

    performance = H.version_ranges(cleaning.type_performance(past["performance"]), "performance_id", cleaning.PERFORMANCE_COLUMNS,
                                   landed).filter(cleaning.performance_is_valid()).drop("performance_id")
    totals = month_end_totals(lake.publish(performance, f"{name}_versions"), ends)
    campaigns = states(cleaning.type_campaigns(past["campaigns"]), "campaign_id", cleaning.CAMPAIGN_COLUMNS, cleaning.standardize_campaigns)
    advertisers = states(cleaning.type_advertisers(past["advertisers"]), "advertiser_id", cleaning.ADVERTISER_COLUMNS,
                         cleaning.standardize_advertisers)
    enriched = marts.campaigns_enriched(campaigns, advertisers, F.col("month_end"), by)
    summary = marts.summarize(marts.with_weighted_kpis(totals, by), enriched, marts.stg_advertisers(advertisers, by), by)
    return lake.replace_partitions(summary.hint("rebalance", "month_end"), name, ["month_end"], ends)


def month_end_summary_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The campaign summary as it stood at the end of every month with a performance load."""
    feeds = {feed: read_bronze(spark, sf_dir, feed) for feed in ("advertisers", "campaigns", "performance")}
    lake = Lake(spark, run_folder(spark, "month_end_summary_backfill") + "/lake")
    table = backfill_month_ends(lake, "analytics/month_end_summary", feeds, load_month_ends(feeds["performance"]))
    return table.select("month_end", *SUMMARY_COLUMNS)


# -- changes between two loads -----------------------------------------------------------

def state_changes(typed: DataFrame, key: str, business: list[str], valid: F.Column, before, after) -> DataFrame:
    """Keys whose valid newest version differs between two load stamps, with the old and the new values.

    Both states come from one aggregate by key: the newest version up to either
    stamp. A stamp of None stands for the time before the first load.
    """
    before, after = (F.lit(stamp).cast("timestamp") for stamp in (before, after))
    values = [c for c in business if c != key]
    row = F.struct(TS, *values, valid.alias("valid"))
    newest = lambda until: F.max(F.when(F.col(TS) <= until, row))
    states = typed.filter(F.col(key).isNotNull() & (F.col(TS) <= F.greatest(before, after))) \
        .groupBy(key).agg(newest(before).alias("old"), newest(after).alias("new"))
    side = lambda name: F.when(F.col(f"{name}.valid"), F.struct(*[F.col(f"{name}.{c}").alias(c) for c in values])).alias(name)
    differing = states.select(key, side("old"), side("new")).filter(~F.col("old").eqNullSafe(F.col("new")))
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return differing.select(key, kind.alias("change_type"), *[F.col(f"old.{c}").alias(f"old_{c}") for c in values],
                            *[F.col(f"new.{c}").alias(f"new_{c}") for c in values])


def performance_version_changes(spark: SparkSession, sf_dir: str, from_batch: str | None = None,
                                to_batch: str | None = None) -> DataFrame:
    """Rows added to, removed from and revised in silver performance between two loads.

    Unless given, the batches are the newest one before mid-2024 and the newest of all.
    """
    bronze = read_bronze(spark, sf_dir, "performance")
    from_batch = from_batch or upkeep.newest_batch(bronze.filter(F.col(TS) < ts_literal(CHANGES_BEFORE)))
    to_batch = to_batch or upkeep.newest_batch(bronze)
    return state_changes(cleaning.type_performance(bronze), "performance_id", cleaning.PERFORMANCE_COLUMNS,
                         cleaning.performance_is_valid(), upkeep.stamp_of_batch(bronze, from_batch),
                         upkeep.stamp_of_batch(bronze, to_batch))


# -- how complete a day was --------------------------------------------------------------

def completeness_curve(versions: DataFrame, ages: list[int]) -> DataFrame:
    """Rows, cost and revenue of each metric date as known ``ages`` days later, and in the end.

    ``versions`` holds valid performance versions with the stamps between which
    they were the newest. Each is counted at every age in one aggregate by date.
    """
    def totals(when: F.Column, name: str) -> list:
        return [F.count_if(when).alias(f"rows_{name}"),
                *[F.coalesce(F.sum(F.when(when, F.col(m))), F.lit(0)).cast("decimal(20,2)").alias(f"{m}_{name}_usd")
                  for m in ("cost", "revenue")]]

    def known(age: int) -> F.Column:
        until = F.date_add("date", age + 1).cast("timestamp")
        return (F.col("valid_from") < until) & (F.col("valid_to").isNull() | (F.col("valid_to") >= until))

    points = F.array(*[F.struct(F.lit(age).alias("days_after"), *[F.col(f"{c}_{age}{unit}").alias(f"{c}_then{unit}")
                                                                  for c, unit in (("rows", ""), ("cost", "_usd"), ("revenue", "_usd"))])
                       for age in ages])
    by_date = versions.groupBy("date").agg(*[c for age in ages for c in totals(known(age), str(age))],
                                           *totals(F.col("valid_to").isNull(), "final")).filter("rows_final > 0")
    return by_date.select(F.col("date").alias("metric_date"), F.explode(points).alias("p"), "rows_final", "cost_final_usd",
                          "revenue_final_usd").select(
        "metric_date", "p.*", "rows_final", "cost_final_usd", "revenue_final_usd",
        K.safe_divide("p.revenue_then_usd", "revenue_final_usd", 2, 100).alias("revenue_known_percent"))


def metric_completeness_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every metric date's final figures was known 1, 7, 30 and 90 days later."""
    typed = cleaning.type_performance(read_bronze(spark, sf_dir, "performance"))
    versions = H.version_ranges(typed, "performance_id", cleaning.PERFORMANCE_COLUMNS).filter(cleaning.performance_is_valid())
    return completeness_curve(versions, COMPLETENESS_AGES)


# -- the same jobs in DuckDB SQL ---------------------------------------------------------

def _state_sql(until: str) -> str:
    """Valid newest rows among those stamped up to ``until``."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in PERFORMANCE_ORDER)
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY performance_id ORDER BY _ingestion_timestamp DESC, "
            f"{order}) AS rn FROM (SELECT {', '.join(PERFORMANCE_TYPED)}, _ingestion_timestamp FROM performance_loads "
            f"WHERE _ingestion_timestamp <= ({until}))) WHERE rn = 1 AND {PERFORMANCE_VALID_SQL}")


PERFORMANCE_VERSION_CHANGES_SQL = (
    "WITH o AS (" + _state_sql(f"SELECT max(_ingestion_timestamp) FROM performance_loads WHERE _ingestion_timestamp < "
                               f"TIMESTAMPTZ '{CHANGES_BEFORE}+00'") + "), n AS ("
    + _state_sql("SELECT max(_ingestion_timestamp) FROM performance_loads") + ") "
    "SELECT coalesce(o.performance_id, n.performance_id) AS performance_id, CASE WHEN o.performance_id IS NULL THEN 'insert' "
    "WHEN n.performance_id IS NULL THEN 'delete' ELSE 'update' END AS change_type, "
    + ", ".join(f"{side}.{c} AS {name}_{c}" for side, name in (("o", "old"), ("n", "new")) for c in PERFORMANCE_ORDER)
    + " FROM o FULL OUTER JOIN n ON o.performance_id = n.performance_id WHERE "
    + " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in PERFORMANCE_ORDER))

METRIC_COMPLETENESS_CURVE_SQL = (
    f"WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY performance_id, _ingestion_timestamp ORDER BY "
    f"{', '.join(f'{c} DESC NULLS LAST' for c in PERFORMANCE_ORDER)}) AS rn FROM (SELECT {', '.join(PERFORMANCE_TYPED)}, "
    "_ingestion_timestamp FROM performance_loads) WHERE performance_id IS NOT NULL) WHERE rn = 1), "
    "r AS (SELECT *, lead(_ingestion_timestamp) OVER (PARTITION BY performance_id ORDER BY _ingestion_timestamp) AS until FROM v), "
    f"ok AS (SELECT * FROM r WHERE {PERFORMANCE_VALID_SQL}), "
    f"ages AS (SELECT unnest({COMPLETENESS_AGES}) AS days_after), "
    "final AS (SELECT date, count(*) AS n, sum(cost) AS cost, sum(revenue) AS revenue FROM ok WHERE until IS NULL GROUP BY date), "
    "known AS (SELECT date, days_after, count(*) AS n, sum(cost) AS cost, sum(revenue) AS revenue FROM ok, ages "
    "WHERE _ingestion_timestamp < CAST(date + (days_after + 1)::INT AS TIMESTAMPTZ) "
    "AND (until IS NULL OR until >= CAST(date + (days_after + 1)::INT AS TIMESTAMPTZ)) GROUP BY date, days_after), "
    "t AS (SELECT f.date AS metric_date, a.days_after, coalesce(k.n, 0) AS rows_then, coalesce(k.cost, 0) AS cost_then_usd, "
    "coalesce(k.revenue, 0) AS revenue_then_usd, f.n AS rows_final, f.cost AS cost_final_usd, f.revenue AS revenue_final_usd "
    "FROM final f CROSS JOIN ages a LEFT JOIN known k ON k.date = f.date AND k.days_after = a.days_after) "
    f"SELECT *, {sql_ratio('revenue_then_usd', 'revenue_final_usd', 2, 100)} AS revenue_known_percent FROM t")
