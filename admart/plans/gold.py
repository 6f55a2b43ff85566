"""Silver to gold jobs: KPIs, the star schema and the campaign summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.plans.common import AS_OF, BUILT_AT, Inputs, sql_ratio, with_silver
from admart.session import run_folder
from admart.sources.lake import Lake, month_key


def performance_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per silver performance row: ten KPIs, validity flags and the return tier."""
    return Inputs(spark, sf_dir).metrics


def campaigns_enriched(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Campaigns with advertiser attributes and lifecycle columns as of the run date."""
    return Inputs(spark, sf_dir, as_of=as_of).enriched


def _published(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return Lake(spark, run_folder(spark, name) + "/lake").publish(df, f"core/{name}", partition_by)


def dim_advertisers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The advertiser dimension, written as a table and read back."""
    return _published(spark, Inputs(spark, sf_dir).dim_advertisers, "dim_advertisers")


def dim_campaigns(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The campaign dimension, written as a table and read back."""
    return _published(spark, Inputs(spark, sf_dir, as_of=as_of).dim_campaigns, "dim_campaigns")


def fact_performance_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First build of the performance fact from the per-row metrics, written by month and read back."""
    fact = Inputs(spark, sf_dir).fact.withColumn("perf_month", month_key("performance_date"))
    return _published(spark, fact.hint("rebalance", "perf_month"), "fact_performance", ["perf_month"]).drop("perf_month")


def campaign_performance_summary(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Flagship mart: per-campaign totals, weighted KPIs, activity, tier and budget use."""
    return Inputs(spark, sf_dir, as_of=as_of).summary


def campaign_day_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (campaign, metric day): summed measures and the ten shared KPIs over the sums."""
    silver = Inputs(spark, sf_dir).silver_performance
    daily = silver.groupBy("campaign_id", "date").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("cost").cast("decimal(20,2)").alias("cost_usd"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue_usd"))
    kpis = K.campaign_kpis("impressions", "clicks", "conversions", "cost_usd", "revenue_usd",
                           cost_ratio_default=None)
    kpis["profit_usd"] = kpis["profit_usd"].cast("decimal(21,2)")
    return daily.select("campaign_id", "date", "impressions", "clicks", "conversions", "cost_usd",
                        "revenue_usd", *[c.alias(n) for n, c in kpis.items()])


# -- the same rules in DuckDB SQL --------------------------------------------------------

_KPI_SQL = {
    "ctr_percent": sql_ratio("clicks", "impressions", 4, 100),
    "cvr_percent": sql_ratio("conversions", "clicks", 4, 100),
    "cpc_usd": sql_ratio("cost", "clicks", 2),
    "cpm_usd": sql_ratio("cost", "impressions", 2, 1000),
    "cpa_usd": sql_ratio("cost", "conversions", 2),
    "profit_usd": "revenue - cost",
    "roi_percent": sql_ratio("revenue - cost", "cost", 2, 100),
    "cost_revenue_ratio_percent": sql_ratio("cost", "revenue", 2, 100),
    "revenue_per_conversion_usd": sql_ratio("revenue", "conversions", 2),
    "revenue_per_click_usd": sql_ratio("revenue", "clicks", 2),
}

METRICS_BODY = (
    "SELECT performance_id, campaign_id, date AS performance_date, impressions, clicks, conversions, "
    "cost AS cost_usd, revenue AS revenue_usd, "
    + ", ".join(f"{expr} AS {name}" for name, expr in _KPI_SQL.items()) + ", "
    "coalesce(clicks > impressions, false) AS has_invalid_clicks, "
    "coalesce(conversions > clicks, false) AS has_invalid_conversions, "
    "coalesce(revenue > cost, false) AS is_profitable, "
    "CASE WHEN NOT coalesce(cost > 0, false) THEN 'Unknown' WHEN revenue >= 2 * cost THEN 'Excellent' "
    "WHEN 2 * revenue >= 3 * cost THEN 'Good' WHEN revenue >= cost THEN 'Fair' ELSE 'Poor' END "
    "AS performance_tier, _silver_processed_at AS silver_loaded_at FROM silver_performance")

ENRICHED_BODY = (
    "SELECT c.campaign_id, c.campaign_name, c.campaign_type, c.status AS campaign_status, "
    "c.objective AS campaign_objective, c.advertiser_id, a.advertiser_name, a.industry, "
    "a.country AS country_code, a.account_manager, c.start_date AS campaign_start_date, "
    "c.end_date AS campaign_end_date, CAST(c.end_date - c.start_date AS INTEGER) AS campaign_duration_days, "
    "c.budget_daily AS daily_budget_usd, c.budget_total AS total_budget_usd, "
    f"CASE WHEN c.status = 'Active' AND DATE '{AS_OF}' BETWEEN c.start_date AND c.end_date THEN 'Running' "
    f"WHEN c.status = 'Active' AND DATE '{AS_OF}' < c.start_date THEN 'Scheduled' "
    f"WHEN c.status = 'Active' AND DATE '{AS_OF}' > c.end_date THEN 'Ended' "
    "WHEN c.status IN ('Paused', 'Completed', 'Draft') THEN c.status ELSE 'Unknown' END "
    "AS campaign_current_state, "
    f"coalesce(DATE '{AS_OF}' BETWEEN c.start_date AND c.end_date, false) AS is_currently_active, "
    f"coalesce(DATE '{AS_OF}' > c.end_date, false) AS has_ended, "
    "CASE WHEN (c.end_date - c.start_date) > 0 THEN CAST(c.budget_total AS DOUBLE) / (c.end_date - c.start_date) "
    "ELSE CAST(c.budget_daily AS DOUBLE) END AS expected_daily_spend, "
    "c._silver_processed_at AS silver_loaded_at "
    "FROM silver_campaigns c JOIN silver_advertisers a ON c.advertiser_id = a.advertiser_id")

GOLD_CTES = (
    f"metrics AS ({METRICS_BODY}), enriched AS ({ENRICHED_BODY}), "
    f"fact AS (SELECT * EXCLUDE (silver_loaded_at), silver_loaded_at AS last_updated_at, "
    f"TIMESTAMP '{BUILT_AT}' AS built_at FROM metrics), "
    f"dim_campaigns AS (SELECT * EXCLUDE (silver_loaded_at), silver_loaded_at AS last_updated_at, "
    f"TIMESTAMP '{BUILT_AT}' AS built_at FROM enriched), "
    f"dim_advertisers AS (SELECT advertiser_id, advertiser_name, industry, country AS country_code, "
    f"account_manager, _silver_processed_at AS last_updated_at, TIMESTAMP '{BUILT_AT}' AS built_at "
    f"FROM silver_advertisers)")

_SUMMARY_AGG = (
    "agg AS (SELECT campaign_id, sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks, "
    "sum(conversions)::BIGINT AS total_conversions, sum(cost_usd) AS total_cost_usd, "
    "sum(revenue_usd) AS total_revenue_usd, sum(revenue_usd) - sum(cost_usd) AS total_profit_usd, "
    "count(DISTINCT performance_date) AS days_active, min(performance_date) AS first_activity_date, "
    "max(performance_date) AS last_activity_date FROM fact GROUP BY campaign_id), "
    "kpi AS (SELECT *, "
    f"{sql_ratio('total_clicks', 'total_impressions', 2, 100)} AS avg_ctr_percent, "
    f"{sql_ratio('total_conversions', 'total_clicks', 2, 100)} AS avg_cvr_percent, "
    f"{sql_ratio('total_cost_usd', 'total_clicks', 2)} AS avg_cpc_usd, "
    f"{sql_ratio('total_cost_usd', 'total_conversions', 2)} AS avg_cpa_usd, "
    f"{sql_ratio('total_profit_usd', 'total_cost_usd', 2, 100)} AS total_roi_percent FROM agg)")

SUMMARY_BODY = (
    "SELECT k.campaign_id, c.campaign_name, c.campaign_type, c.campaign_status, c.campaign_objective, "
    "a.advertiser_id, a.advertiser_name, a.industry, a.country_code, a.account_manager, "
    "c.campaign_start_date, c.campaign_end_date, c.campaign_duration_days, c.daily_budget_usd, "
    "c.total_budget_usd, c.campaign_current_state, k.total_impressions, k.total_clicks, k.total_conversions, "
    "k.total_cost_usd, k.total_revenue_usd, k.total_profit_usd, k.avg_ctr_percent, k.avg_cvr_percent, "
    "k.avg_cpc_usd, k.avg_cpa_usd, k.total_roi_percent, k.days_active, k.first_activity_date, "
    "k.last_activity_date, "
    "CASE WHEN k.total_roi_percent >= 100 THEN 'Excellent' WHEN k.total_roi_percent >= 50 THEN 'Good' "
    "WHEN k.total_roi_percent >= 0 THEN 'Fair' WHEN k.total_roi_percent < 0 THEN 'Poor' ELSE 'Unknown' END "
    "AS performance_tier, "
    f"{sql_ratio('k.total_cost_usd', 'k.total_revenue_usd', 2, 100, 'NULL')} AS cost_revenue_ratio_percent, "
    f"{sql_ratio('k.total_cost_usd', 'c.total_budget_usd', 2, 100)} AS budget_utilization_percent "
    "FROM kpi k JOIN dim_campaigns c ON k.campaign_id = c.campaign_id "
    "JOIN dim_advertisers a ON c.advertiser_id = a.advertiser_id")


def with_gold(body: str) -> str:
    """``body`` over the silver and gold models as common table expressions."""
    return with_silver(f", {GOLD_CTES}, {_SUMMARY_AGG}, summary AS ({SUMMARY_BODY}) {body}")


PERFORMANCE_METRICS_SQL = with_gold("SELECT * FROM metrics")
CAMPAIGNS_ENRICHED_SQL = with_gold("SELECT * FROM enriched")
DIM_ADVERTISERS_SQL = with_gold("SELECT * FROM dim_advertisers")
DIM_CAMPAIGNS_SQL = with_gold("SELECT * FROM dim_campaigns")
FACT_PERFORMANCE_FULL_SQL = with_gold("SELECT * FROM fact")
CAMPAIGN_PERFORMANCE_SUMMARY_SQL = with_gold("SELECT * FROM summary ORDER BY total_revenue_usd DESC")

_DAY_KPI_SQL = {
    "ctr_percent": sql_ratio("clicks", "impressions", 4, 100),
    "cvr_percent": sql_ratio("conversions", "clicks", 4, 100),
    "cpc_usd": sql_ratio("cost_usd", "clicks", 2),
    "cpm_usd": sql_ratio("cost_usd", "impressions", 2, 1000),
    "cpa_usd": sql_ratio("cost_usd", "conversions", 2),
    "profit_usd": "revenue_usd - cost_usd",
    "roi_percent": sql_ratio("revenue_usd - cost_usd", "cost_usd", 2, 100),
    "cost_revenue_ratio_percent": sql_ratio("cost_usd", "revenue_usd", 2, 100, "NULL"),
    "revenue_per_conversion_usd": sql_ratio("revenue_usd", "conversions", 2),
    "revenue_per_click_usd": sql_ratio("revenue_usd", "clicks", 2),
}

CAMPAIGN_DAY_KPIS_SQL = with_silver(
    "SELECT campaign_id, date, impressions, clicks, conversions, cost_usd, revenue_usd, "
    + ", ".join(f"{expr} AS {name}" for name, expr in _DAY_KPI_SQL.items())
    + " FROM (SELECT campaign_id, date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, "
      "sum(conversions)::BIGINT AS conversions, sum(cost) AS cost_usd, sum(revenue) AS revenue_usd "
      "FROM silver_performance GROUP BY campaign_id, date)")
