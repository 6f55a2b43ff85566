"""Silver to gold: staging views, the star schema and the campaign summary.

Staging renames silver columns to analytics names. The intermediate models add
per-row KPIs (performance) and advertiser attributes plus lifecycle columns
(campaigns). The marts are two type-1 dimensions, the performance fact and the
flagship campaign summary.

The summary aggregates before it joins: performance rows are first summed per
(campaign, day) and then per campaign. Both steps aggregate partially before
their shuffle, so the hot campaign contributes one row per task, and the
distinct-day count needs no separate distinct aggregate. Only the per-campaign
result, one row per campaign, meets the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.functions import lifecycle as L
from admart.operators.cleaning import stamp
from admart.sources.schemas import ENRICHED_COLUMNS, METRICS_COLUMNS, SUMMARY_COLUMNS

# -- staging -----------------------------------------------------------------------------


def stg_advertisers(silver: DataFrame, by: tuple = ()) -> DataFrame:
    return silver.select(
        *by, "advertiser_id", "advertiser_name", "industry",
        F.col("country").alias("country_code"), "account_manager",
        F.col("_silver_processed_at").alias("silver_loaded_at"))


def stg_campaigns(silver: DataFrame, by: tuple = ()) -> DataFrame:
    return silver.select(
        *by, "campaign_id", "advertiser_id", "campaign_name", "campaign_type",
        F.col("status").alias("campaign_status"),
        F.col("objective").alias("campaign_objective"),
        F.col("start_date").alias("campaign_start_date"),
        F.col("end_date").alias("campaign_end_date"),
        F.col("budget_daily").alias("daily_budget_usd"),
        F.col("budget_total").alias("total_budget_usd"),
        F.col("_silver_processed_at").alias("silver_loaded_at"))


def stg_performance(silver: DataFrame, more: tuple = ()) -> DataFrame:
    return silver.select(
        *more,
        "performance_id", "campaign_id",
        F.col("date").alias("performance_date"),
        "impressions", "clicks", "conversions",
        F.col("cost").alias("cost_usd"),
        F.col("revenue").alias("revenue_usd"),
        F.col("_silver_processed_at").alias("silver_loaded_at"))


# -- intermediate ------------------------------------------------------------------------

def performance_metrics(silver_performance: DataFrame, more: tuple = ()) -> DataFrame:
    """Per silver row: the ten KPIs, validity flags and the return tier, then the columns ``more``. No shuffle."""
    stg = stg_performance(silver_performance, more)
    measures = ("impressions", "clicks", "conversions", "cost_usd", "revenue_usd")
    return stg.select(
        "performance_id", "campaign_id", "performance_date",
        "impressions", "clicks", "conversions", "cost_usd", "revenue_usd",
        *[c.alias(n) for n, c in K.campaign_kpis(*measures).items()],
        *[c.alias(n) for n, c in K.row_flags(*measures).items()],
        K.row_tier("cost_usd", "revenue_usd").alias("performance_tier"),
        "silver_loaded_at", *more,
    )


def campaigns_enriched(silver_campaigns: DataFrame, silver_advertisers: DataFrame, as_of, by: tuple = ()) -> DataFrame:
    """Campaigns with their advertiser's attributes and lifecycle columns as of a date.

    Inner join: campaigns with a NULL or unknown advertiser drop out. Both
    sides are one row per key, so the join cannot multiply rows. ``by`` names
    columns, such as a date, for each of whose values both sides hold a table.
    """
    c = stg_campaigns(silver_campaigns, by)
    a = stg_advertisers(silver_advertisers, by).drop("silver_loaded_at")
    joined = c.join(a, [*by, "advertiser_id"], "inner")
    duration = L.campaign_duration("campaign_start_date", "campaign_end_date")
    return joined.select(
        *by, *[col for col in ENRICHED_COLUMNS[:12]],
        duration.alias("campaign_duration_days"),
        "daily_budget_usd", "total_budget_usd",
        L.campaign_state("campaign_status", "campaign_start_date", "campaign_end_date", as_of)
         .alias("campaign_current_state"),
        L.is_currently_active("campaign_start_date", "campaign_end_date", as_of).alias("is_currently_active"),
        L.has_ended("campaign_end_date", as_of).alias("has_ended"),
        L.expected_daily_spend("total_budget_usd", "daily_budget_usd", duration).alias("expected_daily_spend"),
        "silver_loaded_at",
    )


# -- marts -------------------------------------------------------------------------------

def dim_advertisers(silver_advertisers: DataFrame, built_at) -> DataFrame:
    """Type-1 advertiser dimension, including advertisers without campaigns."""
    return stg_advertisers(silver_advertisers).select(
        "advertiser_id", "advertiser_name", "industry", "country_code", "account_manager",
        F.col("silver_loaded_at").alias("last_updated_at"),
        stamp(built_at).alias("built_at"))


def dim_campaigns(enriched: DataFrame, built_at) -> DataFrame:
    """Type-1 campaign dimension: the enriched campaigns with build stamps."""
    return enriched.select(*ENRICHED_COLUMNS,
                           F.col("silver_loaded_at").alias("last_updated_at"),
                           stamp(built_at).alias("built_at"))


def fact_performance(metrics: DataFrame, built_at) -> DataFrame:
    """The performance fact: one row per metrics row, with build stamps.

    Columns that the metrics have gained come last.
    """
    gained = [c for c in metrics.columns if c not in METRICS_COLUMNS and c != "silver_loaded_at"]
    return metrics.select(*METRICS_COLUMNS,
                          F.col("silver_loaded_at").alias("last_updated_at"),
                          stamp(built_at).alias("built_at"), *gained)


def campaign_day_totals(fact: DataFrame, date_col: str = "performance_date") -> DataFrame:
    """Sums of the five measures and the row count per (campaign, day)."""
    return fact.groupBy("campaign_id", date_col).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("cost_usd").cast("decimal(20,2)").alias("cost_usd"),
        F.sum("revenue_usd").cast("decimal(20,2)").alias("revenue_usd"),
        F.count(F.lit(1)).alias("rows"))


def campaign_totals(fact: DataFrame) -> DataFrame:
    """All-time totals, weighted KPIs and activity span per campaign id."""
    return totals_of_days(campaign_day_totals(fact))


def totals_of_days(daily: DataFrame) -> DataFrame:
    """The same totals from sums per campaign and day."""
    totals = daily.groupBy("campaign_id").agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.sum("cost_usd").cast("decimal(20,2)").alias("total_cost_usd"),
        F.sum("revenue_usd").cast("decimal(20,2)").alias("total_revenue_usd"),
        F.count("performance_date").alias("days_active"),
        F.min("performance_date").alias("first_activity_date"),
        F.max("performance_date").alias("last_activity_date"))
    return with_weighted_kpis(totals)


def with_weighted_kpis(totals: DataFrame, by: tuple = ()) -> DataFrame:
    """Campaign totals and activity with profit and the KPIs that follow from the totals."""
    measures = ("total_impressions", "total_clicks", "total_conversions", "total_cost_usd", "total_revenue_usd")
    profit = (F.col("total_revenue_usd") - F.col("total_cost_usd")).cast("decimal(21,2)")
    return totals.select(
        *by, "campaign_id", *measures,
        profit.alias("total_profit_usd"),
        *[c.alias(n) for n, c in K.weighted_kpis(*measures).items()],
        K.safe_divide(profit, "total_cost_usd", 2, 100).alias("total_roi_percent"),
        "days_active", "first_activity_date", "last_activity_date")


def campaign_performance_summary(fact: DataFrame, dim_campaigns_df: DataFrame,
                                 dim_advertisers_df: DataFrame) -> DataFrame:
    """Flagship mart: one row per campaign with facts and a known advertiser.

    Attributes come from the dimensions; campaigns without facts and facts
    without campaigns drop out. Ordered by total revenue, largest first.
    """
    summary = summarize(campaign_totals(fact), dim_campaigns_df, dim_advertisers_df)
    return summary.orderBy(F.col("total_revenue_usd").desc_nulls_last(), F.col("campaign_id"))


def summarize(totals: DataFrame, campaigns: DataFrame, advertisers: DataFrame, by: tuple = ()) -> DataFrame:
    """Campaign totals with the attributes, tier and budget use of the summary, for each value of the columns ``by``."""
    c = campaigns.select(*by, *ENRICHED_COLUMNS[:5], "advertiser_id", *ENRICHED_COLUMNS[10:16])
    a = advertisers.select(*by, "advertiser_id", "advertiser_name", "industry", "country_code", "account_manager")
    joined = totals.join(c, [*by, "campaign_id"], "inner").join(a, [*by, "advertiser_id"], "inner")
    return joined.select(
        *by, *[col for col in SUMMARY_COLUMNS[:30]],
        K.roi_tier("total_roi_percent").alias("performance_tier"),
        K.safe_divide("total_cost_usd", "total_revenue_usd", 2, 100, default=None)
         .alias("cost_revenue_ratio_percent"),
        K.safe_divide("total_cost_usd", "total_budget_usd", 2, 100).alias("budget_utilization_percent"),
    )
