"""The stored campaign summary after new loads, on small made-up feeds."""

from __future__ import annotations

from decimal import Decimal

from admart.operators.dedup import TS
from admart.plans import refresh as R
from admart.sources.lake import Lake, data_files
from tests.helpers import bronze, stamp

PERFORMANCE = [
    ("1", "1", "2024-01-05", "100", "10", "1", "5.00", "20.00", 5),
    ("2", "1", "2024-01-06", "100", "10", "1", "1.00", "2.00", 5),
    ("3", "2", "2024-01-05", "100", "10", "1", "3.00", "3.00", 5),
    ("4", "3", "2024-01-05", "100", "10", "1", "4.00", "4.00", 5),
    ("5", "4", "2024-01-05", "100", "10", "1", "5.00", "5.00", 5),
    ("6", "5", "2024-01-05", "100", "10", "1", "6.00", "6.00", 5),
    # The later load moves a row to another campaign, repeats one, withdraws one and brings a new campaign.
    ("2", "2", "2024-01-06", "100", "10", "1", "1.00", "2.00", 40),
    ("4", "3", "2024-01-05", "100", "10", "1", "4.00", "4.00", 40),
    ("5", "4", "2024-01-05", "100", "999", "1", "5.00", "5.00", 40),
    ("7", "6", "2024-01-07", "1", "1", "1", "7.00", "7.00", 40),
]
CAMPAIGNS = [(str(c), a, f"C{c}", "Search", "Active", None, "2024-01-01", None, "10", "100", 4)
             for c, a in enumerate(["10", "10", "20", "30", "40", "20"], 1)]
ADVERTISERS = [(a, f"A{a}", "retail", "us", None, 4) for a in ("10", "20", "30", "40")] + [("40", "Renamed", "retail", "us", None, 40)]


def _refresh(spark, lake, load, at):
    feeds = {"performance": PERFORMANCE, "campaigns": CAMPAIGNS, "advertisers": ADVERTISERS}
    landed = {name: bronze(spark, name, rows).filter(f"{TS} <= '{stamp(load)}'") for name, rows in feeds.items()}
    return R.refresh_summary(lake, landed, "2024-02-01", at)


def _files(table, advertiser):
    return {f for f in table.inputFiles() if f"advertiser_id={advertiser}/" in f}


def test_only_changed_campaigns_are_stamped_and_only_their_partitions_written(spark, scratch):
    lake = Lake(spark, scratch)
    first = _refresh(spark, lake, 5, "2024-02-01 00:00:00")
    assert sorted(r.campaign_id for r in first.collect()) == [1, 2, 3, 4, 5]
    second = _refresh(spark, lake, 40, "2024-03-01 00:00:00")
    got = sorted((r.campaign_id, r.total_cost_usd, r.days_active, r.refreshed_at.month) for r in second.collect())
    # 1 lost a row to 2, 3 was sent again unchanged, 4 was withdrawn, 5 has a renamed advertiser, 6 is new.
    assert got == [(1, Decimal("5.00"), 1, 3), (2, Decimal("4.00"), 2, 3), (3, Decimal("4.00"), 1, 2), (5, Decimal("6.00"), 1, 3), (6, Decimal("7.00"), 1, 3)]
    assert not _files(second, 30)
    assert _files(first, 20).isdisjoint(_files(second, 20))  # campaign 6 shares its partition with 3

    third = _refresh(spark, lake, 40, "2024-04-01 00:00:00")
    assert sorted(third.inputFiles()) == sorted(second.inputFiles())


def test_partitions_without_changes_keep_their_files(spark, scratch):
    lake = Lake(spark, scratch)
    rows = {"campaigns": CAMPAIGNS, "advertisers": ADVERTISERS[:4]}
    still = {name: bronze(spark, name, r) for name, r in rows.items()}
    loads = lambda perf: still | {"performance": bronze(spark, "performance", perf)}
    first = R.refresh_summary(lake, loads(PERFORMANCE[:6]), "2024-02-01", "2024-02-01 00:00:00")
    second = R.refresh_summary(lake, loads(PERFORMANCE[:7]), "2024-02-01", "2024-03-01 00:00:00")
    assert all(_files(first, a) == _files(second, a) != set() for a in (20, 30, 40))
    assert _files(first, 10).isdisjoint(_files(second, 10))


def test_a_refresh_that_stopped_half_way_can_be_repeated(spark, scratch):
    lake = Lake(spark, scratch)
    _refresh(spark, lake, 5, "2024-02-01 00:00:00")
    R.refresh_days(lake, bronze(spark, "performance", PERFORMANCE))  # the sums are new, the summary is still old
    assert {r.campaign_id for r in _refresh(spark, lake, 40, "2024-03-01 00:00:00").collect()} == {1, 2, 3, 5, 6}


def test_feeds_without_rows_give_an_empty_summary_that_can_fill_up(spark, scratch):
    lake = Lake(spark, scratch)
    assert _refresh(spark, lake, 0, "2024-01-02 00:00:00").collect() == []
    assert _refresh(spark, lake, 5, "2024-02-01 00:00:00").count() == 5


def test_a_small_summary_is_written_by_several_tasks(spark, scratch):
    lake = Lake(spark, scratch)
    lake.publish(R._by_advertiser(spark.range(40).selectExpr("id AS advertiser_id", "1 AS n")), "t", ["advertiser_id"])
    files = [f.rsplit("/", 1)[-1] for f in data_files(spark, f"{scratch}/t/_data/{lake._current('t')['folders'][0].split('/')[0]}")]
    assert len(files) == 40 and len({f[:10] for f in files}) > 1
