"""Jobs over many past states, on small made-up loads with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admart.operators import cleaning, upkeep
from admart.operators import history as H
from admart.plans import past_states as P
from admart.plans.common import Inputs, read_bronze
from admart.sources.lake import Lake
from admart.sources.schemas import SUMMARY_COLUMNS
from tests.compare import compare_rows
from tests.helpers import bronze, stamp

D = dt.date
JAN, FEB, MAR = D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)
# Loads 5 to 10 run in January, 40 and 41 in February, 70 in March.
PERFORMANCE = [
    ("1", "7", "2024-01-05", "100", "10", "1", "5.00", "20.00", 10),
    ("1", "7", "2024-01-05", "100", "10", "2", "6.00", "20.00", 40),  # corrected
    ("2", "7", "2024-01-06", "50", "5", "1", "1.00", "2.00", 10),
    ("2", "7", "2024-01-06", "50", "60", "1", "1.00", "2.00", 70),  # now invalid
    ("3", "8", "2024-04-01", "10", "1", "0", "1.00", "0.00", 40),  # dated ahead of its load
    ("4", "7", "2024-01-05", "1", "1", "1", "0.50", "0.00", 40),
    (None, "7", "2024-01-05", "1", "1", "1", "9.00", "9.00", 40),
]
CAMPAIGNS = [
    ("7", "3", "A", "Search", "Active", "Sales", "2024-01-01", "2024-02-15", "10", "100", 5),
    ("7", "3", "A", "Search", "Paused", "Sales", "2024-01-01", "2024-02-15", "10", "100", 70),
    ("8", "4", "B", "Video", "Active", None, "2024-03-01", None, "10", None, 40),
]
ADVERTISERS = [("3", "Ad", "retail", "us", "m1", 5), ("4", "Late", "auto", "de", None, 70)]


def _feeds(spark):
    return {"performance": bronze(spark, "performance", PERFORMANCE), "campaigns": bronze(spark, "campaigns", CAMPAIGNS),
            "advertisers": bronze(spark, "advertisers", ADVERTISERS)}


def test_month_ends_see_only_what_had_landed(spark, scratch):
    feeds, lake = _feeds(spark), Lake(spark, scratch)
    ends = P.load_month_ends(feeds["performance"])
    assert ends == [JAN, FEB, MAR]
    columns = ["month_end", "campaign_id", "campaign_status", "campaign_current_state", "total_cost_usd", "total_conversions",
               "days_active", "first_activity_date", "last_activity_date"]
    rows = lambda table: sorted(tuple(r) for r in table.select(columns).collect())
    jan = (JAN, 7, "Active", "Running", Decimal("6.00"), 2, 2, D(2024, 1, 5), D(2024, 1, 6))
    feb = (FEB, 7, "Active", "Ended", Decimal("7.50"), 4, 2, D(2024, 1, 5), D(2024, 1, 6))
    mar = [(MAR, 7, "Paused", "Paused", Decimal("6.50"), 3, 1, D(2024, 1, 5), D(2024, 1, 5)),
           (MAR, 8, "Active", "Unknown", Decimal("1.00"), 0, 1, D(2024, 4, 1), D(2024, 4, 1))]
    assert rows(P.backfill_month_ends(lake, "summary", feeds, ends)) == [jan, feb, *mar]
    # Redoing one month end leaves the others, also where it ends up without rows.
    assert rows(P.backfill_month_ends(lake, "summary", feeds, [FEB])) == [jan, feb, *mar]
    none = feeds | {"performance": feeds["performance"].limit(0)}
    assert rows(P.backfill_month_ends(lake, "summary", none, [FEB])) == [jan, *mar]
    with pytest.raises(ValueError):
        P.backfill_month_ends(lake, "summary", feeds, [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_month_ends_equal_summaries_of_that_day(spark, data_dir, folder):
    """The last month end is the present summary; an earlier one is the summary over the loads up to it."""
    folder = f"{data_dir}/{folder}"
    history = P.month_end_summary_backfill(spark, folder)
    ends = sorted(r[0] for r in history.select("month_end").distinct().collect())
    for end in (ends[-1], ends[len(ends) // 2]):
        inputs = Inputs(spark, folder, as_of=str(end))
        landed = {f: upkeep.loaded_until(read_bronze(spark, folder, f), f"{end} 23:59:59.999999") for f in ("advertisers", "campaigns", "performance")}
        inputs.bronze = landed.get
        assert compare_rows([tuple(r)[1:] for r in history.filter(F.col("month_end") == F.lit(end)).collect()],
                            [tuple(r) for r in inputs.summary.select(SUMMARY_COLUMNS).collect()]) == []


def test_changes_between_two_loads(spark):
    typed = cleaning.type_performance(bronze(spark, "performance", PERFORMANCE))
    changes = lambda a, b: P.state_changes(typed, "performance_id", cleaning.PERFORMANCE_COLUMNS, cleaning.performance_is_valid(),
                                           a and stamp(a), b and stamp(b))
    kinds = lambda df: sorted((r.performance_id, r.change_type, r.old_cost and str(r.old_cost), r.new_cost and str(r.new_cost)) for r in df.collect())
    assert kinds(changes(10, 70)) == [(1, "update", "5.00", "6.00"), (2, "delete", "1.00", None), (3, "insert", None, "1.00"), (4, "insert", None, "0.50")]
    assert kinds(changes(70, 10)) == [(1, "update", "6.00", "5.00"), (2, "insert", None, "1.00"), (3, "delete", "1.00", None), (4, "delete", "0.50", None)]
    assert kinds(changes(40, 40)) == kinds(changes(None, None)) == []
    assert len(kinds(changes(None, 40))) == 4


def test_changes_lead_from_one_state_to_the_other(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = read_bronze(spark, folder, "performance")
    batches = [r[0] for r in raw.select("_batch_id").distinct().orderBy("_batch_id").collect()]
    first, second = batches[len(batches) // 3], batches[-2]
    state = lambda batch: {r[0]: tuple(r)[1:8] for r in cleaning.clean_performance(upkeep.loaded_until(raw, upkeep.stamp_of_batch(raw, batch)), P.CHANGES_BEFORE).collect()}
    current, wanted = state(first), state(second)
    for r in P.performance_version_changes(spark, folder, first, second).collect():
        assert current.get(r.performance_id, (None,) * 7) == tuple(r)[2:9] != tuple(r)[9:]
        current.pop(r.performance_id, None)
        if r.change_type != "delete":
            current[r.performance_id] = tuple(r)[9:]
    assert current == wanted
    with pytest.raises(ValueError):
        upkeep.stamp_of_batch(raw, "no such batch")


def test_how_complete_a_day_was(spark):
    """The row of January 5 is corrected on February 11 (load 40); another moves from that day to the 9th on load 10."""
    rows = [("1", "7", "2024-01-05", "100", "10", "1", "5.00", "20.00", 4), ("1", "7", "2024-01-05", "100", "10", "1", "6.00", "40.00", 40),
            ("2", "7", "2024-01-05", "100", "10", "1", "1.00", "10.00", 5), ("2", "7", "2024-01-09", "100", "10", "1", "1.00", "10.00", 10)]
    versions = H.version_ranges(cleaning.type_performance(bronze(spark, "performance", rows)), "performance_id", cleaning.PERFORMANCE_COLUMNS)
    got = sorted((r.metric_date.day, r.days_after, r.rows_then, str(r.revenue_then_usd), r.rows_final, str(r.revenue_final_usd), r.revenue_known_percent)
                 for r in P.completeness_curve(versions, [1, 7, 90]).collect())
    assert got == [(5, 1, 1, "20.00", 1, "40.00", 50.0), (5, 7, 1, "20.00", 1, "40.00", 50.0), (5, 90, 1, "40.00", 1, "40.00", 100.0),
                   (9, 1, 0, "0.00", 1, "10.00", 0.0), (9, 7, 1, "10.00", 1, "10.00", 100.0), (9, 90, 1, "10.00", 1, "10.00", 100.0)]


def test_ranges_that_overlap_or_touch_become_one(spark):
    ranges = spark.createDataFrame([("a", 1, 3), ("a", 2, 5), ("a", 5, 6), ("a", 8, None), ("b", 1, 2)], "k string, valid_from int, valid_to int")
    assert sorted(tuple(r) for r in H.merge_ranges(ranges, ["k"]).collect()) == [("a", 1, 6), ("a", 8, None), ("b", 1, 2)]
