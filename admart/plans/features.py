"""What was known about campaigns at a time, and what followed: model features and effects of budget changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.operators import cleaning
from admart.operators import history as H
from admart.operators.dedup import TS
from admart.plans.common import (AT, CAMPAIGN_ORDER, CAMPAIGN_TYPED, PERFORMANCE_ORDER, PERFORMANCE_TYPED, PERFORMANCE_VALID_SQL,
                                 read_bronze, sql_ratio, ts_literal, with_silver)
from admart.plans.history import CAMPAIGN_ATTRIBUTE_CHANGES_SQL, campaign_history

EFFECT_DAYS = 14


# -- weekly features ---------------------------------------------------------------------

def feature_mondays(bronze: DataFrame) -> list[dt.date]:
    """Mondays that begin after the first load and at least a week before the last one."""
    first, last = bronze.agg(F.min(TS).cast("string"), F.max(TS).cast("string")).first()
    if first is None:
        return []
    first, last = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    monday = first.date() + dt.timedelta(days=7 - first.weekday())
    weeks = ((last - dt.timedelta(days=7)).date() - monday).days // 7 + 1
    return [monday + dt.timedelta(days=7 * n) for n in range(max(weeks, 0))]


def weekly_deliveries(typed: DataFrame, mondays: list[dt.date]) -> DataFrame:
    """Per Monday and campaign, the delivery of 7 and 28 days before it as known then, and of the 7 days from it as known now.

    Row versions are added up by campaign, day and the Mondays at which they
    were the newest. Each of these sums counts at four Mondays and in one coming week.
    """
    known_from = F.next_day(F.to_date(TS), "Mon")
    versions = H.version_ranges(typed, "performance_id", cleaning.PERFORMANCE_COLUMNS, known_from).filter(cleaning.performance_is_valid())
    sums = versions.groupBy("campaign_id", "date", "valid_from", "valid_to").agg(*[F.sum(m).alias(m) for m in cleaning.MEASURES])
    listed = F.array(*[F.lit(d) for d in mondays]).cast("array<date>")
    known = F.filter(listed, lambda d: (d > F.col("date")) & (d <= F.date_add("date", 28)) & (d >= F.col("valid_from"))
                     & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    point = lambda d, span: F.struct(d.alias("feature_date"), span.alias("span"))
    past = F.transform(known, lambda d: point(d, F.when(d <= F.date_add("date", 7), F.lit(7)).otherwise(F.lit(28))))
    coming = F.array_compact(F.array(F.when(F.col("valid_to").isNull(), point(F.trunc("date", "week"), F.lit(0)))))
    points = sums.withColumn("point", F.explode(F.concat(past, coming)))
    total = lambda m, spans: F.sum(F.when(F.col("point.span").isin(spans), F.col(m)))
    return points.groupBy("point.feature_date", "campaign_id").agg(
        *[total(m, [7]).alias(f"{m}_7d") for m in cleaning.MEASURES], *[total(m, [7, 28]).alias(f"{m}_28d") for m in cleaning.MEASURES],
        *[total(m, [0]).alias(f"next_7d_{m}") for m in ("conversions", "cost", "revenue")])


def weekly_features(campaigns: DataFrame, performance: DataFrame, mondays: list[dt.date]) -> DataFrame:
    """One row per Monday and campaign known by then; both inputs are bronze feeds."""
    typed = cleaning.type_campaigns(campaigns)
    versions = H.version_ranges(typed, "campaign_id", cleaning.CAMPAIGN_COLUMNS, F.next_day(F.to_date(TS), "Mon"))
    known = H.at_dates(cleaning.standardize_campaigns(versions), mondays, "feature_date")
    joined = known.join(weekly_deliveries(cleaning.type_performance(performance), mondays), ["feature_date", "campaign_id"], "left")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)" if "cost" in c or "revenue" in c else "bigint").alias(c)
    return joined.select(
        "feature_date", "campaign_id", "campaign_type", "objective", "status", "budget_daily", "budget_total",
        F.date_diff("feature_date", "start_date").alias("days_since_start"), F.date_diff("end_date", "feature_date").alias("days_to_end"),
        *[amount(f"{m}_{span}") for span in ("7d", "28d") for m in cleaning.MEASURES],
        *[amount(f"next_7d_{m}") for m in ("conversions", "cost", "revenue")])


def campaign_weekly_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features of every campaign at every Monday, free of anything that was loaded later, with the week that followed."""
    performance = read_bronze(spark, sf_dir, "performance")
    return weekly_features(read_bronze(spark, sf_dir, "campaigns"), performance, feature_mondays(performance))


# -- budget changes ----------------------------------------------------------------------

def change_effects(changes: DataFrame, performance: DataFrame, loaded_until: str | None, days: int = EFFECT_DAYS) -> DataFrame:
    """Cost, revenue and return on spend in the days before and after each change; the day of the change counts in neither.

    ``performance`` is added up by campaign and day first, so a change meets at
    most two rows for each of the days.
    """
    daily = performance.groupBy(F.col("campaign_id").alias("spender"), "date").agg(F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    day = F.to_date("changed_at")
    near = (F.col("campaign_id") == F.col("spender")) & F.col("date").between(F.date_sub(day, days), F.date_add(day, days))
    total = lambda when, c: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("decimal(20,2)")
    sides = {"before": F.col("date") < day, "after": F.col("date") > day}
    sums = changes.join(daily, near, "left").groupBy(changes.columns).agg(
        *[total(when, c).alias(f"{c}_{side}_usd") for c in ("cost", "revenue") for side, when in sides.items()])
    profit = lambda side: F.col(f"revenue_{side}_usd") - F.col(f"cost_{side}_usd")
    complete = F.coalesce(F.lit(loaded_until).cast("timestamp") >= F.date_add(day, days + 1).cast("timestamp"), F.lit(False))
    return sums.select("*", *[K.safe_divide(profit(side), f"cost_{side}_usd", 2, 100).alias(f"roi_{side}_percent") for side in sides],
                       complete.alias("is_complete"))


def budget_change_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each campaign spent and earned in the two weeks before and after every change of its daily budget."""
    bronze = read_bronze(spark, sf_dir, "performance")
    changes = H.attribute_changes(campaign_history(spark, sf_dir), "campaign_id", ["budget_daily"])
    budget = lambda c: F.col(f"{c}_value").cast("decimal(10,2)").alias(f"{c}_budget_usd")
    return change_effects(changes.select("campaign_id", "changed_at", budget("old"), budget("new")), cleaning.clean_performance(bronze, AT),
                          bronze.agg(F.max(TS).cast("string")).first()[0])


# -- the same jobs in DuckDB SQL ---------------------------------------------------------

def _known_sql(feed: str, key: str, typed: list[str], order: list[str]) -> str:
    """For each Monday, the newest row of each key among those stamped before it."""
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY monday, {key} ORDER BY _ingestion_timestamp DESC, "
            f"{', '.join(f'{c} DESC NULLS LAST' for c in order)}) AS rn FROM mondays JOIN (SELECT {', '.join(typed)}, _ingestion_timestamp "
            f"FROM {feed}) ON _ingestion_timestamp < CAST(monday AS TIMESTAMPTZ)) WHERE rn = 1 AND {key} IS NOT NULL")


_SPANS = {"7d": "p.date >= monday - 7", "28d": "true"}
CAMPAIGN_WEEKLY_FEATURES_SQL = with_silver(
    ", span AS (SELECT min(_ingestion_timestamp) AS a, max(_ingestion_timestamp) AS b FROM performance_loads), "
    "mondays AS (SELECT d::DATE AS monday FROM span, unnest(generate_series(a::DATE::TIMESTAMP, b::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS t(d) "
    "WHERE isodow(d) = 1 AND CAST(d AS TIMESTAMPTZ) > a AND CAST(d + INTERVAL 7 DAY AS TIMESTAMPTZ) <= b), "
    f"c AS ({_known_sql('campaign_loads', 'campaign_id', CAMPAIGN_TYPED, CAMPAIGN_ORDER)}), "
    f"p AS ({_known_sql('performance_loads', 'performance_id', PERFORMANCE_TYPED, PERFORMANCE_ORDER)}), "
    "f AS (SELECT monday, campaign_id, "
    + ", ".join(f"sum({m}) FILTER ({when}) AS {m}_{span}" for span, when in _SPANS.items() for m in cleaning.MEASURES)
    + f" FROM p WHERE {PERFORMANCE_VALID_SQL} AND date BETWEEN monday - 28 AND monday - 1 GROUP BY monday, campaign_id), "
    "n AS (SELECT monday, campaign_id, sum(conversions) AS conversions, sum(cost) AS cost, sum(revenue) AS revenue FROM mondays "
    "JOIN silver_performance ON date BETWEEN monday AND monday + 6 GROUP BY monday, campaign_id) "
    "SELECT c.monday, c.campaign_id, trim(campaign_type), trim(objective), trim(status), budget_daily, budget_total, c.monday - start_date, "
    "end_date - c.monday, " + ", ".join(f"coalesce(f.{m}_{span}, 0)" for span in _SPANS for m in cleaning.MEASURES)
    + ", coalesce(n.conversions, 0), coalesce(n.cost, 0), coalesce(n.revenue, 0) FROM c "
    "LEFT JOIN f ON f.monday = c.monday AND f.campaign_id = c.campaign_id LEFT JOIN n ON n.monday = c.monday AND n.campaign_id = c.campaign_id")

BUDGET_CHANGE_EFFECTS_SQL = with_silver(
    f", ch AS (SELECT * FROM ({CAMPAIGN_ATTRIBUTE_CHANGES_SQL}) WHERE column_name = 'budget_daily'), "
    "s AS (SELECT ch.campaign_id, changed_at, CAST(old_value AS DECIMAL(10,2)) AS o, CAST(new_value AS DECIMAL(10,2)) AS n, "
    + ", ".join(f"coalesce(sum({c}) FILTER (date {op} changed_at::DATE), 0) AS {c}_{side}" for c in ("cost", "revenue")
                for side, op in (("before", "<"), ("after", ">")))
    + f" FROM ch LEFT JOIN silver_performance p ON p.campaign_id = ch.campaign_id AND abs(p.date - changed_at::DATE) <= {EFFECT_DAYS} "
    "GROUP BY ALL) SELECT *, "
    + ", ".join(sql_ratio(f"revenue_{side} - cost_{side}", f"cost_{side}", 2, 100) for side in ("before", "after"))
    + f", (SELECT max(_ingestion_timestamp)::TIMESTAMP FROM performance_loads) >= changed_at::DATE + {EFFECT_DAYS + 1} FROM s")
