"""Weekly features and effects of budget changes, on small made-up loads with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from admart.operators.dedup import TS
from admart.plans import features as P
from tests.helpers import bronze, stamp

D = dt.date
# Load n runs on January 2 + n, 2024, at 02:00; January 8, 15, 22 and 29 are Mondays.
PERFORMANCE = [
    ("1", "7", "2024-01-05", "10", "1", "1", "5.00", "1.00", 4),
    ("1", "7", "2024-01-05", "10", "1", "1", "6.00", "1.00", 13),  # corrected on Monday the 15th, after midnight
    ("2", "7", "2024-01-08", "20", "2", "2", "1.00", "0.00", 7),
    ("3", "7", "2024-01-14", "30", "3", "3", "2.00", "0.00", 27),  # two weeks late
    ("4", "7", "2024-01-15", "1", "1", "1", "9.00", "0.00", 4),  # dated ahead of its load
]
CAMPAIGNS = [("7", "3", "A", "Search", "Draft", "Sales", "2024-01-10", "2024-01-31", "10", "100", 4),
             ("7", "3", "A", "Search", "Active", "Sales", "2024-01-10", "2024-01-31", "20", "100", 8),
             ("8", "3", "B", "Video", None, None, None, None, None, None, 13), (None, "3", "B", "Video", None, None, None, None, None, None, 4)]


def test_features_know_only_what_had_landed(spark):
    performance = bronze(spark, "performance", PERFORMANCE)
    mondays = P.feature_mondays(performance)
    assert mondays == [D(2024, 1, 8), D(2024, 1, 15), D(2024, 1, 22)]
    rows = {(r.feature_date.day, r.campaign_id): r for r in P.weekly_features(bronze(spark, "campaigns", CAMPAIGNS), performance, mondays).collect()}
    assert sorted(rows) == [(8, 7), (15, 7), (22, 7), (22, 8)]
    first, second, third = (rows[day, 7] for day in (8, 15, 22))
    assert (first.status, first.budget_daily, first.days_since_start, first.days_to_end) == ("Draft", Decimal(10), -2, 23)
    assert (second.status, second.budget_daily, second.days_since_start) == ("Active", Decimal(20), 5)
    costs = lambda r: tuple(int(x) for x in (r.cost_7d, r.cost_28d, r.next_7d_cost))
    # The correction counts from the 22nd, and the late row only in the week that it belongs to.
    assert [costs(r) for r in (first, second, third)] == [(5, 5, 3), (1, 6, 9), (9, 16, 0)]
    assert (rows[22, 8].days_since_start, rows[22, 8].impressions_28d, rows[22, 8].next_7d_conversions) == (None, 0, 0)


def test_later_loads_change_only_the_coming_week(spark, data_dir):
    from admart.plans.common import read_bronze
    from pyspark.sql import functions as F
    feeds = [read_bronze(spark, f"{data_dir}/sf0.001", f) for f in ("campaigns", "performance")]
    monday = D(2024, 7, 1)
    now = P.weekly_features(*feeds, [monday]).collect()
    then = P.weekly_features(*[f.filter(F.col(TS) < F.lit(monday).cast("timestamp")) for f in feeds], [monday]).collect()
    known = lambda rows: sorted(tuple(r)[:-3] for r in rows)
    assert known(now) == known(then) != []


def test_no_loads_have_no_mondays(spark):
    performance = bronze(spark, "performance", PERFORMANCE)
    assert P.feature_mondays(performance.limit(0)) == P.feature_mondays(performance.filter(f"{TS} <= '{stamp(7)}'")) == []


def test_two_weeks_around_a_budget_change(spark):
    changed = dt.datetime(2024, 3, 15, 2)
    changes = spark.createDataFrame([(1, changed, Decimal(5), Decimal(9)), (1, changed + dt.timedelta(days=1), Decimal(9), None), (2, changed, None, Decimal(1))],
                                    "campaign_id int, changed_at timestamp, old_budget_usd decimal(10,2), new_budget_usd decimal(10,2)")
    days = [(1, D(2024, 2, 29), 100, 0), (1, D(2024, 3, 1), 1, 3), (1, D(2024, 3, 15), 10, 10), (1, D(2024, 3, 29), 3, 4), (1, D(2024, 3, 30), 50, 0)]
    performance = spark.createDataFrame([(c, d, Decimal(x), Decimal(y)) for c, d, x, y in days], "campaign_id int, date date, cost decimal(10,2), revenue decimal(10,2)")
    rows = sorted(P.change_effects(changes, performance, "2024-03-30 00:00:00").collect(), key=lambda r: (r.campaign_id, r.changed_at))
    got = [(int(r.cost_before_usd), int(r.cost_after_usd), r.roi_before_percent, r.roi_after_percent, r.is_complete) for r in rows]
    assert got == [(1, 3, 200.0, 33.33, True), (10, 53, 0.0, -92.45, False), (0, 0, 0.0, 0.0, True)]
    assert not any(r.is_complete for r in P.change_effects(changes, performance.limit(0), None).collect())
