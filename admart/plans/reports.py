"""Report jobs over the gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admart.operators import reports as R
from admart.plans.common import AS_OF, Inputs, sql_ratio, with_silver
from admart.plans.gold import with_gold

LEADERBOARD_K = 10
BUDGET_LIMITS = ("0.5", "1.5")
PACING_LIMITS = (80, 120)
REVENUE_SINCE_DAY = "2024-06-30"


def segment_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.segment_performance(Inputs(spark, sf_dir, materialize=True).summary)


def budget_pacing(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    inputs = Inputs(spark, sf_dir, as_of=as_of)
    return R.budget_pacing(inputs.dim_campaigns, inputs.fact, as_of)


def daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.daily_trend(Inputs(spark, sf_dir, materialize=True).fact)


def roi_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top and bottom ten campaigns by all-time ROI."""
    inputs = Inputs(spark, sf_dir, materialize=True)
    return R.roi_leaderboard(inputs.keep(inputs.summary, "summary"), LEADERBOARD_K)


def executive_monthly_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals and KPIs by month, industry and campaign type, with every subtotal."""
    inputs = Inputs(spark, sf_dir)
    return R.executive_rollup(inputs.fact, inputs.dim_campaigns)


def advertiser_budget_optimization(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each advertiser's budget shifted between its running campaigns towards the highest return."""
    return R.optimize_budgets(Inputs(spark, sf_dir, as_of=as_of).summary, *BUDGET_LIMITS)


def campaign_type_ab_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether an advertiser's campaign types differ significantly in conversion rate."""
    inputs = Inputs(spark, sf_dir)
    return R.type_ab_tests(inputs.fact, inputs.dim_campaigns)


def campaign_pacing_alerts(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Running campaigns that spend clearly slower or faster than their budget implies."""
    inputs = Inputs(spark, sf_dir, as_of=as_of, materialize=True)
    return R.pacing_alerts(R.budget_pacing(inputs.dim_campaigns, inputs.fact, as_of), inputs.dim_campaigns, *PACING_LIMITS)


def campaign_budget_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.campaign_budget_tiers(Inputs(spark, sf_dir).silver_campaigns)


def campaign_flight_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    return R.campaign_flight_days(inputs.dim_campaigns, inputs.fact)


def revenue_since_date(spark: SparkSession, sf_dir: str, day: str = REVENUE_SINCE_DAY) -> DataFrame:
    return R.revenue_since(Inputs(spark, sf_dir).silver_performance, day)


def revenue_by_campaign_name(spark: SparkSession, sf_dir: str, day: str = REVENUE_SINCE_DAY) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    return R.revenue_by_campaign_name(inputs.fact, inputs.dim_campaigns, day)


def campaign_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.status_counts(Inputs(spark, sf_dir).silver_campaigns)


def approx_active_campaigns_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.approx_active_campaigns_by_day(Inputs(spark, sf_dir).silver_performance)


def approx_cpc_quantiles_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    return R.approx_cpc_quantiles_by_type(inputs.fact, inputs.dim_campaigns)


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the bronze, silver and gold tables, stacked."""
    return R.layer_counts(layer_tables(Inputs(spark, sf_dir, materialize=True)))


def layer_tables(inputs: Inputs) -> list[tuple[str, str, DataFrame]]:
    return [
        ("bronze", "advertisers", inputs.bronze("advertisers")),
        ("bronze", "campaigns", inputs.bronze("campaigns")),
        ("bronze", "performance", inputs.bronze("performance")),
        ("silver", "advertisers", inputs.silver_advertisers),
        ("silver", "campaigns", inputs.silver_campaigns),
        ("silver", "performance", inputs.silver_performance),
        ("gold", "dim_advertisers", inputs.dim_advertisers),
        ("gold", "dim_campaigns", inputs.dim_campaigns),
        ("gold", "fact_performance", inputs.fact),
        ("gold", "campaign_performance_summary", inputs.summary),
    ]


def check_layers_populated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tables of any layer that hold no rows."""
    from admart.operators.quality import check_layers_populated as check
    return check(layer_row_counts(spark, sf_dir))


# -- the same reports in DuckDB SQL ------------------------------------------------------

def _rollup_sql(prefix: str = "avg_", roi: str = "total_roi_percent") -> str:
    return (f"{sql_ratio('total_clicks', 'total_impressions', 2, 100)} AS {prefix}ctr_percent, "
            f"{sql_ratio('total_conversions', 'total_clicks', 2, 100)} AS {prefix}cvr_percent, "
            f"{sql_ratio('total_cost_usd', 'total_clicks', 2)} AS {prefix}cpc_usd, "
            f"{sql_ratio('total_cost_usd', 'total_conversions', 2)} AS {prefix}cpa_usd, "
            f"{sql_ratio('total_revenue_usd - total_cost_usd', 'total_cost_usd', 2, 100)} AS {roi}")


_SUMS = ("count(*) AS campaigns, sum(total_impressions)::BIGINT AS total_impressions, "
         "sum(total_clicks)::BIGINT AS total_clicks, sum(total_conversions)::BIGINT AS total_conversions, "
         "sum(total_cost_usd) AS total_cost_usd, sum(total_revenue_usd) AS total_revenue_usd")

SEGMENT_PERFORMANCE_SQL = with_gold(
    f"SELECT segment_type, segment_value, campaigns, total_impressions, total_clicks, total_conversions, "
    f"total_cost_usd, total_revenue_usd, {_rollup_sql()} FROM ("
    f"SELECT 'advertiser' AS segment_type, CAST(advertiser_id AS VARCHAR) AS segment_value, {_SUMS} "
    f"FROM summary GROUP BY advertiser_id "
    f"UNION ALL SELECT 'industry', industry, {_SUMS} FROM summary GROUP BY industry "
    f"UNION ALL SELECT 'account_manager', account_manager, {_SUMS} FROM summary GROUP BY account_manager)")

BUDGET_PACING_SQL = with_gold(
    "SELECT campaign_id, coalesce(spend, 0) AS spend_to_date_usd, elapsed AS elapsed_days, "
    "expected_daily_spend * elapsed AS expected_spend_to_date_usd, "
    "CASE WHEN campaign_duration_days > 0 AND elapsed > 0 AND total_budget_usd > 0 THEN "
    f"{sql_ratio('coalesce(spend, 0) * campaign_duration_days', 'total_budget_usd * elapsed', 2, 100)} "
    "ELSE 0 END AS pacing_percent FROM ("
    "SELECT c.*, s.spend, CASE WHEN c.campaign_start_date IS NULL OR c.campaign_end_date IS NULL THEN NULL "
    f"ELSE least(greatest(DATE '{AS_OF}' - c.campaign_start_date, 0), greatest(c.campaign_duration_days, 0)) "
    "END AS elapsed FROM dim_campaigns c LEFT JOIN (SELECT campaign_id, sum(cost_usd) AS spend FROM fact "
    f"WHERE performance_date <= DATE '{AS_OF}' GROUP BY campaign_id) s ON c.campaign_id = s.campaign_id)")

EXECUTIVE_MONTHLY_ROLLUP_SQL = with_gold(
    f"SELECT month, industry, campaign_type, all_months, all_industries, all_types, campaigns, total_impressions, total_clicks, "
    f"total_conversions, total_cost_usd, total_revenue_usd, {_rollup_sql()} FROM (SELECT month, industry, campaign_type, "
    "grouping(month) = 1 AS all_months, grouping(industry) = 1 AS all_industries, grouping(campaign_type) = 1 AS all_types, "
    "count(DISTINCT campaign_id) AS campaigns, sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks, "
    "sum(conversions)::BIGINT AS total_conversions, sum(cost_usd) AS total_cost_usd, sum(revenue_usd) AS total_revenue_usd FROM ("
    "SELECT CAST(date_trunc('month', f.performance_date) AS DATE) AS month, c.industry, c.campaign_type, f.* FROM fact f "
    "JOIN dim_campaigns c ON f.campaign_id = c.campaign_id) GROUP BY CUBE (month, industry, campaign_type))")

ADVERTISER_BUDGET_OPTIMIZATION_SQL = with_gold(
    ", running AS (SELECT *, CAST(total_revenue_usd AS DOUBLE) / CAST(total_cost_usd AS DOUBLE) AS return_ratio FROM summary "
    "WHERE campaign_current_state = 'Running' AND total_budget_usd > 0 AND total_cost_usd > 0) "
    "SELECT r.campaign_id, r.advertiser_id, r.total_budget_usd, r.return_ratio, r.total_budget_usd * 0.5 + greatest(0, least("
    "r.total_budget_usd, (SELECT sum(o.total_budget_usd) * 0.5 FROM running o WHERE o.advertiser_id = r.advertiser_id) - "
    "coalesce((SELECT sum(o.total_budget_usd) FROM running o WHERE o.advertiser_id = r.advertiser_id AND (o.return_ratio > "
    "r.return_ratio OR (o.return_ratio = r.return_ratio AND o.campaign_id < r.campaign_id))), 0))) AS recommended_budget_usd "
    "FROM running r")

CAMPAIGN_TYPE_AB_TESTS_SQL = with_gold(
    ", t AS (SELECT c.advertiser_id, c.campaign_type, sum(f.clicks)::BIGINT AS n, sum(f.conversions)::BIGINT AS k FROM fact f "
    "JOIN dim_campaigns c ON f.campaign_id = c.campaign_id WHERE c.campaign_type IS NOT NULL GROUP BY ALL HAVING sum(f.clicks) > 0), "
    "p AS (SELECT a.advertiser_id, a.campaign_type AS type_a, b.campaign_type AS type_b, a.n AS na, a.k AS ka, b.n AS nb, b.k AS kb, "
    "a.k / a.n - b.k / b.n AS d, (a.k + b.k) / (a.n + b.n) AS p FROM t a JOIN t b ON a.advertiser_id = b.advertiser_id "
    "AND a.campaign_type < b.campaign_type), "
    "z AS (SELECT *, CASE WHEN p IN (0, 1) THEN 0 ELSE d / sqrt(p * (1 - p) * (1 / na + 1 / nb)) END AS z FROM p) "
    "SELECT advertiser_id, type_a, type_b, na, ka, nb, kb, d * 100 AS cvr_difference_percent, z, abs(z) > 1.96 FROM z")

CAMPAIGN_PACING_ALERTS_SQL = (
    f"SELECT c.campaign_id, c.campaign_name, c.advertiser_name, c.account_manager, CASE WHEN p.pacing_percent < {PACING_LIMITS[0]} "
    "THEN 'under' ELSE 'over' END AS alert, p.spend_to_date_usd, p.expected_spend_to_date_usd, p.pacing_percent "
    f"FROM ({BUDGET_PACING_SQL}) p JOIN ({with_gold('SELECT * FROM dim_campaigns')}) c ON p.campaign_id = c.campaign_id "
    "WHERE c.campaign_current_state = 'Running' AND p.expected_spend_to_date_usd > 0 "
    f"AND (p.pacing_percent < {PACING_LIMITS[0]} OR p.pacing_percent > {PACING_LIMITS[1]})")

DAILY_TREND_SQL = with_gold(
    "SELECT date_day, total_impressions, total_clicks, total_conversions, total_cost_usd, total_revenue_usd, "
    f"{_rollup_sql('', 'roi_percent')} FROM (SELECT d.date_day, "
    "coalesce(t.i, 0)::BIGINT AS total_impressions, coalesce(t.c, 0)::BIGINT AS total_clicks, "
    "coalesce(t.v, 0)::BIGINT AS total_conversions, coalesce(t.cost, 0) AS total_cost_usd, "
    "coalesce(t.rev, 0) AS total_revenue_usd FROM "
    "(SELECT CAST(unnest(generate_series(min(performance_date), max(performance_date), INTERVAL 1 DAY)) AS DATE) "
    "AS date_day FROM fact) d LEFT JOIN (SELECT performance_date, sum(impressions) AS i, sum(clicks) AS c, "
    "sum(conversions) AS v, sum(cost_usd) AS cost, sum(revenue_usd) AS rev FROM fact GROUP BY performance_date) t "
    "ON d.date_day = t.performance_date)")

ROI_LEADERBOARD_SQL = with_gold(
    "SELECT board, CAST(rank AS INTEGER) AS rank, campaign_id, campaign_name, total_roi_percent FROM ("
    "SELECT 'top' AS board, row_number() OVER (ORDER BY total_roi_percent DESC, campaign_id) AS rank, "
    "campaign_id, campaign_name, total_roi_percent FROM summary "
    "UNION ALL SELECT 'bottom', row_number() OVER (ORDER BY total_roi_percent ASC, campaign_id), "
    f"campaign_id, campaign_name, total_roi_percent FROM summary) WHERE rank <= {LEADERBOARD_K}")

CAMPAIGN_BUDGET_TIERS_SQL = with_silver(
    "SELECT campaign_id, budget_total, CASE WHEN budget_total < 10000 THEN 'Small' WHEN budget_total < 50000 "
    "THEN 'Medium' WHEN budget_total IS NOT NULL THEN 'Large' END AS budget_tier FROM silver_campaigns")

CAMPAIGN_FLIGHT_DAYS_SQL = with_gold(
    "SELECT d.campaign_id, d.date_day, coalesce(t.i, 0)::BIGINT AS impressions, coalesce(t.cost, 0) AS cost_usd, "
    "coalesce(t.n, 0)::BIGINT AS rows FROM (SELECT campaign_id, CAST(unnest(generate_series(campaign_start_date, "
    "campaign_end_date, INTERVAL 1 DAY)) AS DATE) AS date_day FROM dim_campaigns "
    "WHERE campaign_start_date <= campaign_end_date) d LEFT JOIN (SELECT campaign_id, performance_date, "
    "sum(impressions) AS i, sum(cost_usd) AS cost, count(*) AS n FROM fact GROUP BY campaign_id, performance_date) t "
    "ON d.campaign_id = t.campaign_id AND d.date_day = t.performance_date")

REVENUE_SINCE_DATE_SQL = with_silver(
    f"SELECT campaign_id, sum(revenue) AS total_revenue FROM silver_performance "
    f"WHERE date > DATE '{REVENUE_SINCE_DAY}' GROUP BY campaign_id")

REVENUE_BY_CAMPAIGN_NAME_SQL = with_gold(
    f"SELECT c.campaign_name, sum(f.revenue_usd) AS total_revenue FROM fact f JOIN dim_campaigns c "
    f"ON f.campaign_id = c.campaign_id WHERE f.performance_date > DATE '{REVENUE_SINCE_DAY}' GROUP BY c.campaign_name")

CAMPAIGN_STATUS_COUNTS_SQL = with_silver("SELECT status, count(*) AS campaigns FROM silver_campaigns GROUP BY status")

LAYER_ROW_COUNTS_SQL = with_gold(
    "SELECT 'bronze' AS layer, 'advertisers' AS table_name, (SELECT count(*) FROM advertiser_loads) AS row_count "
    "UNION ALL SELECT 'bronze', 'campaigns', (SELECT count(*) FROM campaign_loads) "
    "UNION ALL SELECT 'bronze', 'performance', (SELECT count(*) FROM performance_loads) "
    "UNION ALL SELECT 'silver', 'advertisers', (SELECT count(*) FROM silver_advertisers) "
    "UNION ALL SELECT 'silver', 'campaigns', (SELECT count(*) FROM silver_campaigns) "
    "UNION ALL SELECT 'silver', 'performance', (SELECT count(*) FROM silver_performance) "
    "UNION ALL SELECT 'gold', 'dim_advertisers', (SELECT count(*) FROM dim_advertisers) "
    "UNION ALL SELECT 'gold', 'dim_campaigns', (SELECT count(*) FROM dim_campaigns) "
    "UNION ALL SELECT 'gold', 'fact_performance', (SELECT count(*) FROM fact) "
    "UNION ALL SELECT 'gold', 'campaign_performance_summary', (SELECT count(*) FROM summary)")

CHECK_LAYERS_POPULATED_SQL = f"SELECT layer, table_name FROM ({LAYER_ROW_COUNTS_SQL}) WHERE row_count = 0"
