"""Gold models over small made-up silver tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from admart.operators import marts as M
from admart.operators import reports as R
from admart.sources.schemas import SILVER_DDL, SUMMARY_COLUMNS

D, AT, BUILT = dt.date, dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 1, 7)
ADVERTISERS = [(1, "Ann's", "RETAIL", "US", "mia", AT), (2, "Bob's", None, None, None, AT), (None, "Nobody", "AUTO", "DE", None, AT)]
CAMPAIGNS = [
    (10, 1, "Spring", "Search", "Active", "Sales", D(2024, 2, 1), D(2024, 3, 2), Decimal("5"), Decimal("60"), AT),
    (11, 1, "Late", "Video", "Active", None, D(2024, 4, 1), None, None, Decimal("0"), AT),
    (12, 2, "Over", "Search", "Active", None, None, D(2024, 1, 9), Decimal("1"), None, AT),
    (13, 9, "Orphan", "Search", "Active", None, None, None, None, None, AT), (14, None, "Nobody's", "Search", "Paused", None, None, None, None, None, AT),
    (15, 2, "Idle", "Search", "Archived", None, None, None, None, None, AT),
]
PERFORMANCE = [(n, c, D(2024, 2, day), i, k, v, Decimal(cost), Decimal(rev), AT) for n, (c, day, i, k, v, cost, rev) in enumerate([
    (10, 1, 1000, 30, 3, "10.00", "25.00"), (10, 1, 500, 15, 0, "5.00", "0.00"), (10, 4, 0, 0, 0, "0.00", "5.00"),
    (11, 2, 10, 1, 1, "4.00", "90.00"), (12, 3, 10, 2, 0, "8.00", "30.00"), (13, 3, 10, 2, 0, "1.00", "99.00")], 1)]


@pytest.fixture
def silver(spark):
    return {name: spark.createDataFrame(rows, SILVER_DDL[name]) for name, rows in
            {"advertisers": ADVERTISERS, "campaigns": CAMPAIGNS, "performance": PERFORMANCE}.items()}


@pytest.fixture
def gold(silver):
    enriched = M.campaigns_enriched(silver["campaigns"], silver["advertisers"], "2024-03-01")
    fact = M.fact_performance(M.performance_metrics(silver["performance"]), BUILT)
    dims = M.dim_campaigns(enriched, BUILT), M.dim_advertisers(silver["advertisers"], BUILT)
    return {"enriched": enriched, "fact": fact, "campaigns": dims[0], "advertisers": dims[1],
            "summary": M.campaign_performance_summary(fact, *dims)}


def test_staging_renames_columns_and_keeps_rows(silver):
    assert M.stg_advertisers(silver["advertisers"]).columns == ["advertiser_id", "advertiser_name", "industry", "country_code", "account_manager", "silver_loaded_at"]
    campaign = M.stg_campaigns(silver["campaigns"]).filter("campaign_id = 10").first()
    assert (campaign.campaign_status, campaign.campaign_objective, campaign.daily_budget_usd, campaign.total_budget_usd) == ("Active", "Sales", 5, 60)
    row = M.stg_performance(silver["performance"]).filter("performance_id = 1").first()
    assert tuple(row) == (1, 10, D(2024, 2, 1), 1000, 30, 3, Decimal("10.00"), Decimal("25.00"), AT)


def test_campaigns_take_their_advertisers_and_state(gold):
    rows = {r.campaign_id: r for r in gold["enriched"].collect()}
    # Campaigns with an unknown advertiser or none drop out, also if an advertiser has no id.
    assert {c: (r.advertiser_name, r.campaign_current_state, r.campaign_duration_days, r.is_currently_active, r.has_ended, r.expected_daily_spend)
            for c, r in rows.items()} == {
        10: ("Ann's", "Running", 30, True, False, 2.0), 11: ("Ann's", "Scheduled", None, False, False, None),
        12: ("Bob's", "Ended", None, False, True, 1.0), 15: ("Bob's", "Unknown", None, False, False, None)}


def test_dimensions_carry_their_stamps(gold):
    assert {(r.advertiser_id, r.last_updated_at, r.built_at) for r in gold["advertisers"].collect()} == {(a, AT, BUILT) for a in (1, 2, None)}
    assert {(r.campaign_id, r.last_updated_at, r.built_at) for r in gold["campaigns"].collect()} == {(c, AT, BUILT) for c in (10, 11, 12, 15)}


def test_totals_and_activity_of_a_campaign(gold):
    row = M.campaign_totals(gold["fact"]).filter("campaign_id = 10").first().asDict()
    assert row == {"campaign_id": 10, "total_impressions": 1500, "total_clicks": 45, "total_conversions": 3, "total_cost_usd": Decimal("15.00"),
                   "total_revenue_usd": Decimal("30.00"), "total_profit_usd": Decimal("15.00"), "avg_ctr_percent": 3.0, "avg_cvr_percent": 6.67,
                   "avg_cpc_usd": 0.33, "avg_cpa_usd": 5.0, "total_roi_percent": 100.0, "days_active": 2,
                   "first_activity_date": D(2024, 2, 1), "last_activity_date": D(2024, 2, 4)}


def test_summary_is_ordered_by_revenue_and_rates_budgets(gold):
    assert gold["summary"].columns == SUMMARY_COLUMNS
    rows = [(r.campaign_id, r.performance_tier, r.cost_revenue_ratio_percent, r.budget_utilization_percent) for r in gold["summary"].collect()]
    # 10 and 12 earned the same, so the smaller id comes first; budgets of zero or none count as unused.
    assert rows == [(11, "Excellent", 4.44, 0.0), (10, "Excellent", 50.0, 25.0), (12, "Excellent", 26.67, 0.0)]


def test_segments_add_up_to_the_summary(gold):
    rows = {(r.segment_type, r.segment_value): r for r in R.segment_performance(gold["summary"]).collect()}
    assert {key: (r.campaigns, int(r.total_revenue_usd)) for key, r in rows.items()} == {
        ("advertiser", "1"): (2, 120), ("advertiser", "2"): (1, 30), ("industry", "RETAIL"): (2, 120), ("industry", None): (1, 30),
        ("account_manager", "mia"): (2, 120), ("account_manager", None): (1, 30)}


def test_revenue_and_status_reports(silver, gold):
    assert sorted(map(tuple, R.revenue_since(silver["performance"], "2024-02-02").collect())) == [(10, 5), (12, 30), (13, 99)]
    assert sorted(map(tuple, R.revenue_by_campaign_name(gold["fact"], gold["campaigns"], "2024-02-01").collect())) == [("Late", 90), ("Over", 30), ("Spring", 5)]
    assert sorted(map(tuple, R.status_counts(silver["campaigns"]).collect())) == [("Active", 4), ("Archived", 1), ("Paused", 1)]
    counts = R.layer_counts([("silver", "campaigns", silver["campaigns"]), ("gold", "fact", gold["fact"].limit(0))])
    assert sorted(map(tuple, counts.collect())) == [("gold", "fact", 0), ("silver", "campaigns", 6)]
