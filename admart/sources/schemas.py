"""Table layouts of every layer and the warehouse's table rules."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Business columns of each raw feed, in header order. Every field lands as a string.
FEED_COLUMNS = {
    "advertisers": ["advertiser_id", "advertiser_name", "industry", "country", "account_manager"],
    "campaigns": ["campaign_id", "advertiser_id", "campaign_name", "campaign_type", "status",
                  "objective", "start_date", "end_date", "budget_daily", "budget_total"],
    "performance": ["performance_id", "campaign_id", "date", "impressions", "clicks",
                    "conversions", "cost", "revenue"],
    "campaign_updates": ["campaign_id", "campaign_name", "status", "region"],
}

# Lineage columns stamped on every bronze row.
LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_file", "_batch_id", "ingest_date"]
LINEAGE_DDL = "_ingestion_timestamp timestamp, _source_file string, _batch_id string, ingest_date date"


def raw_schema(feed: str) -> StructType:
    """All-string schema of a raw feed file."""
    return StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS[feed]])


def bronze_ddl(feed: str) -> str:
    """DDL of a bronze table: the raw columns plus lineage."""
    return ", ".join(f"{c} string" for c in FEED_COLUMNS[feed]) + ", " + LINEAGE_DDL


SILVER_DDL = {
    "advertisers": "advertiser_id int, advertiser_name string, industry string, country string, "
                   "account_manager string, _silver_processed_at timestamp",
    "campaigns": "campaign_id int, advertiser_id int, campaign_name string, campaign_type string, "
                 "status string, objective string, start_date date, end_date date, "
                 "budget_daily decimal(10,2), budget_total decimal(10,2), _silver_processed_at timestamp",
    "performance": "performance_id int, campaign_id int, date date, impressions bigint, clicks bigint, "
                   "conversions bigint, cost decimal(10,2), revenue decimal(10,2), "
                   "_silver_processed_at timestamp",
}

SILVER_KEYS = {"advertisers": "advertiser_id", "campaigns": "campaign_id", "performance": "performance_id"}

# Warehouse rules for the silver mirror: primary key, NOT NULL columns and
# VARCHAR lengths in characters.
WAREHOUSE_RULES = {
    "advertisers": {
        "key": "advertiser_id",
        "not_null": ["advertiser_name", "industry", "country"],
        "lengths": {"advertiser_name": 255, "industry": 100, "country": 10, "account_manager": 255},
    },
    "campaigns": {
        "key": "campaign_id",
        "not_null": ["advertiser_id", "campaign_name", "campaign_type", "start_date", "end_date"],
        "lengths": {"campaign_name": 255, "campaign_type": 50, "status": 50, "objective": 100},
    },
    "performance": {
        "key": "performance_id",
        "not_null": ["campaign_id", "date", "impressions", "clicks", "conversions", "cost", "revenue"],
        "lengths": {},
    },
}

METRICS_COLUMNS = [
    "performance_id", "campaign_id", "performance_date", "impressions", "clicks", "conversions",
    "cost_usd", "revenue_usd", "ctr_percent", "cvr_percent", "cpc_usd", "cpm_usd", "cpa_usd",
    "profit_usd", "roi_percent", "cost_revenue_ratio_percent", "revenue_per_conversion_usd",
    "revenue_per_click_usd", "has_invalid_clicks", "has_invalid_conversions", "is_profitable",
    "performance_tier",
]

# Ids, measures and KPIs of performance rows under all their names. Their values repeat too seldom for
# Parquet's dictionaries, which cost more time there than any other part of a write.
VARIED_COLUMNS = {*METRICS_COLUMNS[3:18], "performance_id", "cost", "revenue"}

ENRICHED_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_type", "campaign_status", "campaign_objective",
    "advertiser_id", "advertiser_name", "industry", "country_code", "account_manager",
    "campaign_start_date", "campaign_end_date", "campaign_duration_days", "daily_budget_usd",
    "total_budget_usd", "campaign_current_state", "is_currently_active", "has_ended",
    "expected_daily_spend",
]

SUMMARY_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_type", "campaign_status", "campaign_objective",
    "advertiser_id", "advertiser_name", "industry", "country_code", "account_manager",
    "campaign_start_date", "campaign_end_date", "campaign_duration_days", "daily_budget_usd",
    "total_budget_usd", "campaign_current_state", "total_impressions", "total_clicks",
    "total_conversions", "total_cost_usd", "total_revenue_usd", "total_profit_usd",
    "avg_ctr_percent", "avg_cvr_percent", "avg_cpc_usd", "avg_cpa_usd", "total_roi_percent",
    "days_active", "first_activity_date", "last_activity_date", "performance_tier",
    "cost_revenue_ratio_percent", "budget_utilization_percent",
]
