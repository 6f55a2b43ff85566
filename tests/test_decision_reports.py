"""Reports that decisions rest on: rollup, budgets, type tests and alerts, against results worked out by hand or brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest

from admart.operators import reports as R

FACT = "campaign_id int, performance_date date, impressions long, clicks long, conversions long, cost_usd decimal(10,2), revenue_usd decimal(10,2)"
DIM = "campaign_id int, advertiser_id int, industry string, campaign_type string"


def _fact(spark, rows):
    return spark.createDataFrame([(c, dt.date(2024, m, d), i, k, v, Decimal(cost), Decimal(rev)) for c, m, d, i, k, v, cost, rev in rows], FACT)


def test_rollup_keeps_missing_values_and_subtotals_apart(spark):
    fact = _fact(spark, [(1, 1, 1, 100, 10, 1, "5", "10"), (1, 1, 9, 100, 10, 1, "5", "10"), (1, 2, 1, 100, 0, 0, "0", "0"),
                         (2, 1, 1, 50, 5, 5, "1", "0"), (3, 2, 1, 7, 7, 7, "7", "7"), (9, 1, 1, 1, 1, 1, "1", "1")])
    dims = spark.createDataFrame([(1, 1, "RETAIL", "Search"), (2, 1, None, "Search"), (3, 2, "RETAIL", None)], DIM)
    rows = R.executive_rollup(fact, dims).collect()
    got = {(r.month and r.month.month, r.industry, r.campaign_type, r.all_months, r.all_industries, r.all_types): r for r in rows}
    assert len(got) == len(rows)
    count = lambda *key: (got[key].campaigns, got[key].total_impressions)
    assert count(None, None, None, True, True, True) == (3, 357)
    assert count(None, None, None, True, False, True) == (1, 50)  # campaigns without an industry
    assert count(None, None, "Search", True, True, False) == (2, 350)
    assert count(None, None, None, True, True, False) == (1, 7)  # campaigns without a type
    assert count(1, None, None, False, True, True) == (2, 250)
    assert count(2, "RETAIL", None, False, False, True) == (2, 107)
    total = got[(None, None, None, True, True, True)]
    assert (total.avg_ctr_percent, total.avg_cpc_usd, total.total_roi_percent) == (8.96, 0.56, 50.0)
    for level in itertools.product([True, False], repeat=3):
        at = [r for r in rows if (r.all_months, r.all_industries, r.all_types) == level]
        assert (sum(r.total_impressions for r in at), sum(r.total_cost_usd for r in at)) == (357, Decimal(18))
    assert R.executive_rollup(fact.limit(0), dims).collect() == []


def _fill(order, budgets):
    """The split that gives each campaign in turn as much as it may have."""
    left, split = sum(budgets.values()) / 2, {}
    for c in order:
        extra = min(budgets[c], left)
        split[c], left = budgets[c] / 2 + extra, left - extra
    return split


def test_best_budget_split_equals_brute_force(spark):
    """A linear goal under such limits is best at a corner, and every corner is some order of filling up."""
    draw = random.Random(3)
    rows = [(100 * a + c, a, "Running", Decimal(draw.randint(1, 99999)) / 100, Decimal(draw.randint(1, 999)), Decimal(draw.randint(0, 3) * 100))
            for a, n in enumerate([1, 2, 4, 5]) for c in range(n)]
    rows += [(900, 3, "Paused", Decimal(5), Decimal(5), Decimal(5)), (901, 3, "Running", Decimal(0), Decimal(5), Decimal(5)),
             (902, 3, "Running", None, Decimal(5), Decimal(5)), (903, 3, "Running", Decimal(5), Decimal(0), Decimal(0))]
    summary = spark.createDataFrame(rows, "campaign_id int, advertiser_id int, campaign_current_state string, total_budget_usd decimal(10,2), "
                                          "total_cost_usd decimal(20,2), total_revenue_usd decimal(20,2)")
    got = {r.campaign_id: r for r in R.optimize_budgets(summary, "0.5", "1.5").collect()}
    assert set(got) == {r[0] for r in rows if r[0] < 900}
    for a in range(4):
        own = [r for r in rows if r[1] == a and r[0] < 900]
        budgets, returns = {r[0]: r[3] for r in own}, {r[0]: r[5] / r[4] for r in own}
        gain = lambda split: sum(split[c] * returns[c] for c in budgets)
        best = max(gain(_fill(order, budgets)) for order in itertools.permutations(budgets))
        split = {c: got[c].recommended_budget_usd for c in budgets}
        assert math.isclose(gain(split), best, rel_tol=1e-12) and gain(split) >= gain(budgets)
        assert sum(split.values()) == sum(budgets.values())
        assert all(budgets[c] / 2 <= split[c] <= budgets[c] * 3 / 2 for c in budgets)


def test_equal_returns_favour_the_smaller_id(spark):
    summary = spark.createDataFrame([(c, 1, "Running", Decimal(100), Decimal(3), Decimal(6)) for c in (3, 1, 2)],
                                    "campaign_id int, advertiser_id int, campaign_current_state string, total_budget_usd decimal(10,2), "
                                    "total_cost_usd decimal(20,2), total_revenue_usd decimal(20,2)")
    assert {r.campaign_id: int(r.recommended_budget_usd) for r in R.optimize_budgets(summary, "0.5", "1.5").collect()} == {1: 150, 2: 100, 3: 50}
    with pytest.raises(ValueError):
        R.optimize_budgets(summary, "1.1", "1.5")


def test_conversion_rates_of_types(spark):
    """z = 0.1 / sqrt(0.15 * 0.85 * (1/200 + 1/200)) = 2.8006 for 40 against 20 conversions in 200 clicks each."""
    fact = _fact(spark, [(1, 1, 1, 9, 150, 30, "1", "1"), (2, 1, 1, 9, 50, 10, "1", "1"), (3, 1, 1, 9, 200, 20, "1", "1"), (4, 1, 1, 9, 0, 0, "1", "1"),
                         (5, 1, 1, 9, 10, 0, "1", "1"), (6, 1, 1, 9, 20, 0, "1", "1"), (7, 1, 1, 9, 10, 10, "1", "1"), (8, 1, 1, 9, 20, 20, "1", "1")])
    dims = spark.createDataFrame([(1, 1, None, "Search"), (2, 1, None, "Search"), (3, 1, None, "Video"), (4, 1, None, "Social"), (5, 2, None, "a"),
                                  (6, 2, None, "B"), (7, 3, None, "x"), (8, 3, None, "y")], DIM)
    got = {r.advertiser_id: r for r in R.type_ab_tests(fact, dims).collect()}
    assert (got[1].type_a, got[1].type_b, got[1].conversions_a, got[1].is_significant) == ("Search", "Video", 40, True)
    assert got[1].z_score == pytest.approx(2.80056, abs=1e-5) and got[1].cvr_difference_percent == pytest.approx(10)
    assert [(got[a].type_a, got[a].z_score, got[a].is_significant) for a in (2, 3)] == [("B", 0.0, False), ("x", 0.0, False)]


def test_alerts_beyond_the_thresholds_only(spark):
    pacing = spark.createDataFrame([(1, Decimal(1), 100.0, 79.99), (2, Decimal(1), 100.0, 80.0), (3, Decimal(1), 100.0, 120.01), (4, Decimal(0), 0.0, 0.0),
                                    (5, Decimal(0), None, 0.0), (6, Decimal(1), 100.0, 10.0), (7, Decimal(0), 100.0, 0.0)],
                                   "campaign_id int, spend_to_date_usd decimal(20,2), expected_spend_to_date_usd double, pacing_percent double")
    dims = spark.createDataFrame([(c, "n", "a", None, "Paused" if c == 6 else "Running") for c in range(1, 8)],
                                 "campaign_id int, campaign_name string, advertiser_name string, account_manager string, campaign_current_state string")
    alerts = lambda low, high: sorted((r.campaign_id, r.alert) for r in R.pacing_alerts(pacing, dims, low, high).collect())
    assert alerts(80, 120) == [(1, "under"), (3, "over"), (7, "under")]
    assert set(alerts(50, 130)) <= set(alerts(80, 120))
