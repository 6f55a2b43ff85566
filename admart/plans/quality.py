"""Data-quality jobs: each check over its default models, and the whole test suite.

The declared suite is 103 tests: unique / not-null / accepted-values tests on
the silver sources, staging, intermediate and mart models, range tests on the
KPI columns, two row-pair tests and four singular tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import cleaning, marts
from admart.operators import quality as Q
from admart.plans.common import AS_OF, LATEST_PERFORMANCE_SQL, Inputs, read_bronze, sql_ratio, with_silver
from admart.plans.gold import with_gold
from admart.sources.schemas import WAREHOUSE_RULES

RECENCY_DAYS = 7
FRESHNESS_NOW = "2025-01-17 08:00:00"

NOT_NULL_DEFAULTS = {
    "silver_advertisers": ("advertiser_id", ["advertiser_id", "advertiser_name", "industry", "country",
                                             "account_manager"]),
    "silver_campaigns": ("campaign_id", ["campaign_id", "advertiser_id", "campaign_name", "campaign_type",
                                         "status", "objective", "start_date", "end_date"]),
}
ACCEPTED_DEFAULTS = [
    ("silver_campaigns", "status", ["Active", "Paused", "Completed", "Draft"]),
    ("campaigns_enriched", "campaign_current_state",
     ["Running", "Scheduled", "Ended", "Paused", "Completed", "Draft", "Unknown"]),
    ("performance_metrics", "performance_tier", ["Excellent", "Good", "Fair", "Poor", "Unknown"]),
    ("campaign_performance_summary", "performance_tier", ["Excellent", "Good", "Fair", "Poor", "Unknown"]),
]
NON_NEGATIVE_DEFAULTS = [
    ("campaigns_enriched", "campaign_id", ["campaign_duration_days", "expected_daily_spend"]),
    ("performance_metrics", "performance_id", ["impressions", "clicks", "conversions", "cost_usd", "revenue_usd",
                                               "cpc_usd", "cpm_usd", "cpa_usd"]),
]
UNIQUE_DEFAULTS = [
    ("silver_advertisers", "advertiser_id"), ("silver_campaigns", "campaign_id"),
    ("silver_performance", "performance_id"), ("dim_advertisers", "advertiser_id"),
    ("dim_campaigns", "campaign_id"), ("fact_performance", "performance_id"),
    ("campaign_performance_summary", "campaign_id"),
]


def _models(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "silver_advertisers": inputs.silver_advertisers, "silver_campaigns": inputs.silver_campaigns,
        "silver_performance": inputs.silver_performance,
        "campaigns_enriched": inputs.enriched, "performance_metrics": inputs.metrics,
        "dim_advertisers": inputs.dim_advertisers, "dim_campaigns": inputs.dim_campaigns,
        "fact_performance": inputs.fact, "campaign_performance_summary": inputs.summary,
    }


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated key values in the silver tables and the gold models."""
    models = _models(Inputs(spark, sf_dir, materialize=True))
    return _stack([Q.check_unique(models[m], m, c) for m, c in UNIQUE_DEFAULTS])


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULLs in the required columns of silver advertisers and campaigns."""
    models = _models(Inputs(spark, sf_dir))
    return _stack([Q.check_not_null(models[m], m, key, cols) for m, (key, cols) in NOT_NULL_DEFAULTS.items()])


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values outside the allowed lists of status, lifecycle state and tiers."""
    models = _models(Inputs(spark, sf_dir))
    return _stack([Q.check_accepted_values(models[m], m, c, v) for m, c, v in ACCEPTED_DEFAULTS])


def check_non_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Negative durations, spends, measures and cost KPIs."""
    models = _models(Inputs(spark, sf_dir))
    return _stack([Q.check_non_negative(models[m], m, k, cols) for m, k, cols in NON_NEGATIVE_DEFAULTS])


def check_percentage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """CTR and CVR outside 0 to 100."""
    metrics = Inputs(spark, sf_dir).metrics
    return Q.check_percentage(metrics, "performance_metrics", "performance_id", ["ctr_percent", "cvr_percent"])


def _unvalidated(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.latest_performance(read_bronze(spark, sf_dir, "performance"))


def check_clicks_lte_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated (not yet validated) rows with more clicks than impressions."""
    return Q.check_clicks_lte_impressions(_unvalidated(spark, sf_dir))


def check_conversions_lte_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated (not yet validated) rows with more conversions than clicks."""
    return Q.check_conversions_lte_clicks(_unvalidated(spark, sf_dir))


def check_date_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.check_date_order(Inputs(spark, sf_dir).silver_campaigns)


def check_recency(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Flags silver performance when its newest metric date lags the run date by over a week."""
    return Q.check_recency(Inputs(spark, sf_dir).silver_performance, "date", as_of, RECENCY_DAYS)


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    return Q.source_freshness({"advertisers": inputs.silver_advertisers, "campaigns": inputs.silver_campaigns,
                               "performance": inputs.silver_performance}, FRESHNESS_NOW)


def check_budget_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.check_budget_consistency(Inputs(spark, sf_dir).silver_campaigns)


def check_active_campaigns_have_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    return Q.check_active_campaigns_have_performance(inputs.silver_campaigns, inputs.silver_performance)


def check_no_future_dates(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    return Q.check_no_future_dates(Inputs(spark, sf_dir).silver_performance, as_of)


def check_ctr_consistent(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.check_ctr_consistent(Inputs(spark, sf_dir).metrics)


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orphan advertiser ids on campaigns and orphan campaign ids on performance rows."""
    inputs = Inputs(spark, sf_dir)
    return (Q.check_relationships(inputs.silver_campaigns, "silver_campaigns", "advertiser_id",
                                  inputs.silver_advertisers, "advertiser_id")
            .unionByName(Q.check_relationships(inputs.silver_performance, "silver_performance", "campaign_id",
                                               inputs.silver_campaigns, "campaign_id")))


def check_table_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows that the warehouse tables would reject."""
    inputs = Inputs(spark, sf_dir)
    tables = {"advertisers": inputs.silver_advertisers, "campaigns": inputs.silver_campaigns,
              "performance": inputs.silver_performance}
    return _stack([Q.check_table_contract(df, name, WAREHOUSE_RULES[name]) for name, df in tables.items()])


def check_positive_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.check_positive_budgets(Inputs(spark, sf_dir).silver_campaigns)


def check_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.check_grain(Inputs(spark, sf_dir).fact)


# -- the declared suite ------------------------------------------------------------------

def _tests(model: str, spec: list[tuple[str, list]]) -> list[Q.Test]:
    out = []
    for column, checks in spec:
        for check in checks:
            if isinstance(check, tuple):
                out.append(Q.Test(check[0], model, column, tuple(check[1])))
            else:
                out.append(Q.Test(check, model, column))
    return out


STATUSES = ("accepted_values", ["Active", "Paused", "Completed", "Draft"])
STATES = ("accepted_values", ["Running", "Scheduled", "Ended", "Paused", "Completed", "Draft", "Unknown"])
TIERS = ("accepted_values", ["Excellent", "Good", "Fair", "Poor", "Unknown"])
BOOLS = ("accepted_values", [True, False])
U, NN, NNEG, PCT = "unique", "not_null", "is_non_negative", "is_percentage"

SUITE = (
    _tests("silver_advertisers", [("advertiser_id", [U, NN]), ("advertiser_name", [NN]), ("industry", [NN]),
                                  ("account_manager", [NN]), ("country", [NN])])
    + _tests("silver_campaigns", [("campaign_id", [U, NN]), ("advertiser_id", [NN]), ("campaign_name", [NN]),
                                  ("campaign_type", [NN]), ("start_date", [NN]), ("end_date", [NN])])
    + _tests("silver_performance", [("performance_id", [U, NN])]
             + [(c, [NN]) for c in ["campaign_id", "date", "impressions", "clicks", "conversions", "cost",
                                    "revenue"]])
    + _tests("stg_advertisers", [("advertiser_id", [U, NN]), ("advertiser_name", [NN]), ("industry", [NN]),
                                 ("country_code", [NN]), ("silver_loaded_at", [NN])])
    + _tests("stg_campaigns", [("campaign_id", [U, NN]), ("advertiser_id", [NN]), ("campaign_name", [NN]),
                               ("campaign_type", [NN]), ("campaign_status", [NN, STATUSES])]
             + [(c, [NN]) for c in ["campaign_objective", "campaign_start_date", "campaign_end_date",
                                    "daily_budget_usd", "total_budget_usd", "silver_loaded_at"]])
    + _tests("stg_performance", [("performance_id", [U, NN])]
             + [(c, [NN]) for c in ["campaign_id", "performance_date", "impressions", "clicks", "conversions",
                                    "cost_usd", "revenue_usd", "silver_loaded_at"]])
    + _tests("int_campaigns_enriched", [("campaign_id", [U, NN]), ("advertiser_id", [NN]),
                                        ("campaign_name", [NN]), ("advertiser_name", [NN]), ("industry", [NN]),
                                        ("campaign_duration_days", [NNEG]), ("campaign_current_state", [STATES]),
                                        ("is_currently_active", [BOOLS]), ("expected_daily_spend", [NNEG])])
    + [Q.Test("clicks_lte_impressions", "int_performance_metrics", "clicks"),
       Q.Test("conversions_lte_clicks", "int_performance_metrics", "conversions")]
    + _tests("int_performance_metrics", [("performance_id", [U, NN]), ("campaign_id", [NN]),
                                         ("performance_date", [NN])]
             + [(c, [NN, NNEG]) for c in ["impressions", "clicks", "conversions", "cost_usd", "revenue_usd"]]
             + [("ctr_percent", [PCT]), ("cvr_percent", [PCT]), ("cpc_usd", [NNEG]), ("cpm_usd", [NNEG]),
                ("cpa_usd", [NNEG]), ("performance_tier", [TIERS]), ("is_profitable", [BOOLS]),
                ("has_invalid_clicks", [BOOLS]), ("has_invalid_conversions", [BOOLS])])
    + _tests("dim_advertisers", [("advertiser_id", [U, NN]), ("advertiser_name", [NN])])
    + _tests("dim_campaigns", [("campaign_id", [U, NN]), ("advertiser_id", [NN])])
    + _tests("fact_performance", [("performance_id", [U, NN]), ("campaign_id", [NN]), ("performance_date", [NN])])
    + _tests("campaign_performance_summary", [("campaign_id", [U, NN]), ("performance_tier", [TIERS])])
)
SINGULAR_MODELS = {
    "assert_budget_consistency": "stg_campaigns",
    "assert_campaigns_have_performance": "stg_campaigns",
    "assert_no_future_performance_dates": "stg_performance",
    "assert_performance_metrics_consistent": "int_performance_metrics",
}


def suite_models(silver_advertisers: DataFrame | None, silver_campaigns: DataFrame | None,
                 silver_performance: DataFrame | None, gold: dict[str, DataFrame | None]) -> dict:
    """Every model the suite reads, keyed by its name; None marks a model that failed to build."""
    def stg(fn, df):
        return fn(df) if df is not None else None
    return {
        "silver_advertisers": silver_advertisers, "silver_campaigns": silver_campaigns,
        "silver_performance": silver_performance,
        "stg_advertisers": stg(marts.stg_advertisers, silver_advertisers),
        "stg_campaigns": stg(marts.stg_campaigns, silver_campaigns),
        "stg_performance": stg(marts.stg_performance, silver_performance),
        **gold,
    }


def run_suite(models: dict[str, DataFrame | None], as_of) -> DataFrame:
    """Every declared test over ``models``: one row per test with failures and status."""
    stg_c, stg_p, metrics = models.get("stg_campaigns"), models.get("stg_performance"), \
        models.get("int_performance_metrics")
    renamed_c = stg_c.withColumnsRenamed({"daily_budget_usd": "budget_daily", "total_budget_usd": "budget_total",
                                          "campaign_status": "status"}) if stg_c is not None else None
    singular = {
        "assert_budget_consistency": (SINGULAR_MODELS["assert_budget_consistency"],
                                      Q.check_budget_consistency(renamed_c) if renamed_c is not None else None),
        "assert_campaigns_have_performance": (
            SINGULAR_MODELS["assert_campaigns_have_performance"],
            Q.check_active_campaigns_have_performance(renamed_c, stg_p)
            if renamed_c is not None and stg_p is not None else None),
        "assert_no_future_performance_dates": (
            SINGULAR_MODELS["assert_no_future_performance_dates"],
            Q.check_no_future_dates(stg_p, as_of, "performance_date") if stg_p is not None else None),
        "assert_performance_metrics_consistent": (
            SINGULAR_MODELS["assert_performance_metrics_consistent"],
            Q.check_ctr_consistent(metrics) if metrics is not None else None),
    }
    return Q.suite_for(models, SUITE, {}, singular)


def quality_suite(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 103 declared tests over silver and gold for the run date.

    Silver is written once and read back, since the tests read it through many models.
    """
    inputs = Inputs(spark, sf_dir, as_of=as_of, materialize=True)
    gold = {"int_campaigns_enriched": inputs.enriched, "int_performance_metrics": inputs.metrics,
            "dim_advertisers": inputs.dim_advertisers, "dim_campaigns": inputs.dim_campaigns,
            "fact_performance": inputs.fact, "campaign_performance_summary": inputs.summary}
    models = suite_models(inputs.silver_advertisers, inputs.silver_campaigns, inputs.silver_performance, gold)
    return run_suite(models, as_of)


# -- the same checks in DuckDB SQL -------------------------------------------------------

_MODEL_SQL = {
    "silver_advertisers": "silver_advertisers", "silver_campaigns": "silver_campaigns",
    "silver_performance": "silver_performance", "campaigns_enriched": "enriched",
    "performance_metrics": "metrics", "dim_advertisers": "dim_advertisers", "dim_campaigns": "dim_campaigns",
    "fact_performance": "fact", "campaign_performance_summary": "summary",
    "stg_advertisers": "(SELECT advertiser_id, advertiser_name, industry, country AS country_code, account_manager, "
                       "_silver_processed_at AS silver_loaded_at FROM silver_advertisers)",
    "stg_campaigns": "(SELECT campaign_id, advertiser_id, campaign_name, campaign_type, status AS campaign_status, "
                     "objective AS campaign_objective, start_date AS campaign_start_date, end_date AS campaign_end_date, "
                     "budget_daily AS daily_budget_usd, budget_total AS total_budget_usd, "
                     "_silver_processed_at AS silver_loaded_at FROM silver_campaigns)",
    "stg_performance": "(SELECT performance_id, campaign_id, date AS performance_date, impressions, clicks, conversions, "
                       "cost AS cost_usd, revenue AS revenue_usd, _silver_processed_at AS silver_loaded_at "
                       "FROM silver_performance)",
    "int_campaigns_enriched": "enriched", "int_performance_metrics": "metrics",
}


def _u(model: str, col: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
            f"FROM {_MODEL_SQL[model]} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1")


CHECK_UNIQUE_SQL = with_gold(" UNION ALL ".join(_u(m, c) for m, c in UNIQUE_DEFAULTS))
CHECK_NOT_NULL_SQL = with_gold(" UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({key} AS VARCHAR) AS row_key FROM {_MODEL_SQL[m]} "
    f"WHERE {c} IS NULL" for m, (key, cols) in NOT_NULL_DEFAULTS.items() for c in cols))


def _in_list(values) -> str:
    return ", ".join(f"'{str(v).lower()}'" if isinstance(v, bool) else f"'{v}'" for v in values)


CHECK_ACCEPTED_VALUES_SQL = with_gold(" UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {_MODEL_SQL[m]} WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({_in_list(v)}) GROUP BY {c}"
    for m, c, v in ACCEPTED_DEFAULTS))
CHECK_NON_NEGATIVE_SQL = with_gold(" UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key, CAST({c} AS DOUBLE) AS value "
    f"FROM {_MODEL_SQL[m]} WHERE {c} < 0" for m, k, cols in NON_NEGATIVE_DEFAULTS for c in cols))
CHECK_PERCENTAGE_SQL = with_gold(" UNION ALL ".join(
    f"SELECT 'performance_metrics' AS model, '{c}' AS column_name, CAST(performance_id AS BIGINT) AS row_key, "
    f"CAST({c} AS DOUBLE) AS value FROM metrics WHERE {c} < 0 OR {c} > 100" for c in ["ctr_percent", "cvr_percent"]))
CHECK_CLICKS_LTE_IMPRESSIONS_SQL = (
    f"SELECT performance_id, clicks, impressions FROM ({LATEST_PERFORMANCE_SQL}) WHERE clicks > impressions")
CHECK_CONVERSIONS_LTE_CLICKS_SQL = (
    f"SELECT performance_id, conversions, clicks FROM ({LATEST_PERFORMANCE_SQL}) WHERE conversions > clicks")
CHECK_DATE_ORDER_SQL = with_silver(
    "SELECT campaign_id, start_date, end_date FROM silver_campaigns WHERE end_date < start_date")
CHECK_RECENCY_SQL = with_silver(
    f"SELECT most_recent_date, DATE '{AS_OF}' - INTERVAL {RECENCY_DAYS} DAY AS threshold_date FROM "
    f"(SELECT max(date) AS most_recent_date FROM silver_performance) "
    f"WHERE most_recent_date < DATE '{AS_OF}' - INTERVAL {RECENCY_DAYS} DAY")
SOURCE_FRESHNESS_SQL = with_silver(
    "SELECT source, max_loaded_at, age_hours, CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 "
    "THEN 'warn' ELSE 'error' END AS status FROM (SELECT source, max_loaded_at, "
    f"(epoch_us(TIMESTAMP '{FRESHNESS_NOW}') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours FROM ("
    "SELECT 'advertisers' AS source, max(_silver_processed_at) AS max_loaded_at FROM silver_advertisers "
    "UNION ALL SELECT 'campaigns', max(_silver_processed_at) FROM silver_campaigns "
    "UNION ALL SELECT 'performance', max(_silver_processed_at) FROM silver_performance))")
CHECK_BUDGET_CONSISTENCY_SQL = with_silver(
    "SELECT campaign_id, campaign_name, budget_daily AS daily_budget_usd, budget_total AS total_budget_usd "
    "FROM silver_campaigns WHERE budget_daily > budget_total")
CHECK_ACTIVE_CAMPAIGNS_HAVE_PERFORMANCE_SQL = with_silver(
    "SELECT DISTINCT campaign_id FROM silver_campaigns WHERE status = 'Active' AND campaign_id IS NOT NULL "
    "AND campaign_id NOT IN (SELECT campaign_id FROM silver_performance WHERE campaign_id IS NOT NULL)")
CHECK_NO_FUTURE_DATES_SQL = with_silver(
    f"SELECT date AS performance_date, count(*) AS future_records FROM silver_performance "
    f"WHERE date > DATE '{AS_OF}' GROUP BY date")
CHECK_CTR_CONSISTENT_SQL = with_gold(
    "SELECT * FROM (SELECT performance_id, ctr_percent AS stored_ctr, "
    f"{sql_ratio('clicks', 'impressions', 4, 100)} AS calculated_ctr, abs(ctr_percent - calculated_ctr) AS difference "
    "FROM metrics WHERE impressions > 0) WHERE difference > 0.01")
CHECK_RELATIONSHIPS_SQL = with_silver(
    "SELECT 'silver_campaigns' AS child, 'advertiser_id' AS column_name, advertiser_id AS value, count(*) AS child_rows "
    "FROM silver_campaigns WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN "
    "(SELECT advertiser_id FROM silver_advertisers WHERE advertiser_id IS NOT NULL) GROUP BY advertiser_id "
    "UNION ALL SELECT 'silver_performance', 'campaign_id', campaign_id, count(*) FROM silver_performance "
    "WHERE campaign_id IS NOT NULL AND campaign_id NOT IN "
    "(SELECT campaign_id FROM silver_campaigns WHERE campaign_id IS NOT NULL) GROUP BY campaign_id")


def _contract_sql(table: str, source: str) -> str:
    rules = WAREHOUSE_RULES[table]
    key = rules["key"]
    parts = [f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, 'primary_key' AS rule FROM {source} "
             f"WHERE {key} IS NULL OR {key} IN (SELECT {key} FROM {source} GROUP BY {key} HAVING count(*) > 1)"]
    parts += [f"SELECT '{table}', CAST({key} AS VARCHAR), 'not_null:{c}' FROM {source} WHERE {c} IS NULL"
              for c in rules["not_null"]]
    parts += [f"SELECT '{table}', CAST({key} AS VARCHAR), 'length:{c}' FROM {source} WHERE length({c}) > {n}"
              for c, n in rules["lengths"].items()]
    return " UNION ALL ".join(parts)


CHECK_TABLE_CONTRACT_SQL = with_silver(" UNION ALL ".join(
    _contract_sql(t, f"silver_{t}") for t in ["advertisers", "campaigns", "performance"]))
CHECK_POSITIVE_BUDGETS_SQL = with_silver(
    "SELECT campaign_id, budget_daily, budget_total FROM silver_campaigns WHERE budget_daily <= 0 OR budget_total <= 0")
CHECK_GRAIN_SQL = with_gold(
    "SELECT campaign_id, performance_date, count(*) AS rows FROM fact WHERE campaign_id IS NOT NULL "
    "AND performance_date IS NOT NULL GROUP BY campaign_id, performance_date HAVING count(*) > 1")


def _suite_sql(t: Q.Test) -> str:
    src = _MODEL_SQL[t.model]
    col = t.column
    if t.check == "unique":
        failures = f"(SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
    elif t.check == "not_null":
        failures = f"(SELECT count(*) FROM {src} WHERE {col} IS NULL)"
    elif t.check == "is_non_negative":
        failures = f"(SELECT count(*) FROM {src} WHERE {col} < 0)"
    elif t.check == "is_percentage":
        failures = f"(SELECT count(*) FROM {src} WHERE {col} < 0 OR {col} > 100)"
    elif t.check == "accepted_values":
        failures = (f"(SELECT count(DISTINCT CAST({col} AS VARCHAR)) FROM {src} WHERE {col} IS NOT NULL "
                    f"AND CAST({col} AS VARCHAR) NOT IN ({_in_list(t.args)}))")
    elif t.check == "clicks_lte_impressions":
        failures = f"(SELECT count(*) FROM {src} WHERE clicks > impressions)"
    else:
        failures = f"(SELECT count(*) FROM {src} WHERE conversions > clicks)"
    return f"SELECT '{t.check}' AS check_name, '{t.model}' AS model, '{col}' AS column_name, {failures} AS failures"


_SINGULAR_SQL = {
    "assert_budget_consistency": "SELECT * FROM silver_campaigns WHERE budget_daily > budget_total",
    "assert_campaigns_have_performance": (
        "SELECT DISTINCT campaign_id FROM silver_campaigns WHERE status = 'Active' AND campaign_id IS NOT NULL "
        "AND campaign_id NOT IN (SELECT campaign_id FROM silver_performance WHERE campaign_id IS NOT NULL)"),
    "assert_no_future_performance_dates": f"SELECT date FROM silver_performance WHERE date > DATE '{AS_OF}' GROUP BY date",
    "assert_performance_metrics_consistent": (
        f"SELECT * FROM metrics WHERE impressions > 0 AND abs(ctr_percent - "
        f"({sql_ratio('clicks', 'impressions', 4, 100)})) > 0.01"),
}

QUALITY_SUITE_SQL = with_gold(
    "SELECT check_name, model, NULLIF(column_name, 'None') AS column_name, CAST(failures AS BIGINT) AS failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + " UNION ALL ".join([_suite_sql(t) for t in SUITE]
                         + [f"SELECT '{n}', '{SINGULAR_MODELS[n]}', 'None', (SELECT count(*) FROM ({q}))"
                            for n, q in _SINGULAR_SQL.items()]) + ")")
