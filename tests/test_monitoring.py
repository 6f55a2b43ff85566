"""Feed monitoring and source tracing, on small made-up loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from admart.plans import monitoring as M
from tests.helpers import bronze, stamp


def test_missing_repeated_and_unusual_loads_are_flagged(spark):
    """Two rows a day for 20 days; day 15 is missing and day 17 has a feed full of NULLs."""
    sent = [(f"{n}", "x", None if n == 17 else "y", "NA", n) for n in range(20) for _ in range(2) if n != 15]
    feeds = {"campaign_updates": bronze(spark, "campaign_updates", sent), "advertisers": bronze(spark, "advertisers", []),
             "other": bronze(spark, "campaign_updates", [("1", "x", "y", None, 21)])}
    rows = {(r.feed, r.metric, (r.ingest_date - stamp(0).date()).days): r for r in M.monitor_feeds(feeds).collect()}
    own = {key[1:]: r for key, r in rows.items() if key[0] == "campaign_updates"}
    assert sorted(day for metric, day in own if metric == "loads") == list(range(22))
    assert [own["rows", d].value for d in (14, 15, 16, 20)] == [2, 0, 2, 0]
    assert own["rows", 13].expected_value is None and own["rows", 14].expected_value == 2
    assert {day for (metric, day), r in own.items() if metric == "loads" and r.is_anomaly} == {15, 20}
    assert {day for (metric, day), r in own.items() if metric == "null_percent:status" and r.is_anomaly} == {17}
    assert ("null_percent:status", 15) not in own and own["null_percent:status", 17].value == 100
    assert not any(key[0] == "advertisers" for key in rows) and rows["other", "null_percent:region", 21].value == 100


def test_summary_rows_lead_back_to_their_files(spark):
    performance = [("1", "7", "2024-01-05", "9", "1", "1", "5.00", "1.00", 4), ("1", "7", "2024-01-05", "9", "1", "1", "6.00", "1.00", 6),  # superseded
                   ("2", "7", "2024-01-05", "9", "1", "1", "1.00", "2.00", 6), ("3", "7", "2024-01-05", "9", "1", "1", "2.00", "0.00", 5),
                   ("4", "7", "2024-01-05", "1", "9", "1", "2.00", "0.00", 5), ("5", "8", "2024-01-05", "9", "1", "1", "2.00", "0.00", 5)]  # rejected; without advertiser
    campaign = lambda c, advertiser, load: (c, advertiser, "A", "Search", "Active", None, None, None, None, None, load)
    campaigns = [campaign("7", "3", 1), campaign("7", "3", 2), campaign("8", None, 1), campaign("9", "3", 1)]
    traced = M.trace_summary(bronze(spark, "campaigns", campaigns), bronze(spark, "advertisers", [("3", "Ad", None, None, None, 3)]), bronze(spark, "performance", performance))
    day = lambda n: f"{stamp(0).date() + dt.timedelta(days=n):%Y%m%d}"
    zero = Decimal("0.00")
    assert sorted((r.campaign_id, r.feed, r.source_file, r.loaded_at, r.row_count, r.cost_usd, r.revenue_usd) for r in traced.collect()) == [
        (7, "advertisers", f"advertisers_export_{day(3)}.csv", stamp(3), 1, zero, zero),
        (7, "campaigns", f"campaigns_export_{day(2)}.csv", stamp(2), 1, zero, zero),
        (7, "performance", f"performance_export_{day(5)}.csv", stamp(5), 1, Decimal("2.00"), zero),
        (7, "performance", f"performance_export_{day(6)}.csv", stamp(6), 2, Decimal("7.00"), Decimal("3.00"))]
