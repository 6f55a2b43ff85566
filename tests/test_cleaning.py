from decimal import Decimal

from pyspark.sql import functions as F

from admart.operators import cleaning
from tests.helpers import bronze, stamp


# Made-up performance rows for the test: one valid id later corrected to an invalid
# version, a within-load duplicate pair, a NULL id and odd numeric text.
PERF = [
    ("1", "7", "2024-01-01", "100", "10", "1", "5.00", "6.00", 0),
    ("1", "7", "2024-01-01", "100", "200", "1", "5.00", "6.00", 3),
    ("2", "8", "2024-01-02", "50", "5", "1", "1.005", "0", 1),
    ("2", "8", "2024-01-02", "50", "4", "1", "1.00", "0", 1),
    ("2.0", "8", "2024-01-02", "50", "4", "1", "1.00", "0", 1),
    (None, "9", "2024-01-03", "1", "1", "1", "1", "1", 2),
    (" 3 ", "9", "2024-02-30", "1", "1", "1", "1", "1", 2),
    ("4", "9", "2024-01-04", "1e3", "1", "0", "1", "1", 2),
    ("5", "9", "2024-01-05", "10", "2", "1", "-1.00", "1", 2),
    ("6", "10", "2024-01-06", "10", "2", "1", "2.50", "3.50", 2),
]


def test_newest_version_wins_and_an_invalid_correction_removes_the_key(spark):
    silver = cleaning.clean_performance(bronze(spark, "performance", PERF), "2025-01-01 00:00:00")
    rows = {r["performance_id"]: r for r in silver.collect()}
    assert sorted(rows) == [2, 6]
    # Ties inside one load go to the greatest row: clicks 5 beats 4.
    assert rows[2]["clicks"] == 5 and rows[2]["cost"] == Decimal("1.01")


def test_rejects_carry_reasons_and_complete_silver(spark):
    b = bronze(spark, "performance", PERF)
    rejects = {r["performance_id"]: r["reasons"] for r in cleaning.performance_rejects(b).collect()}
    assert rejects[1] == ["clicks_gt_impressions"]
    assert rejects[None] == ["null_performance_id"]
    assert rejects[3] == ["null_date"]
    assert rejects[4] == ["null_measure"]
    assert rejects[5] == ["negative_measure"]
    silver = cleaning.clean_performance(b, "2025-01-01 00:00:00").count()
    deduped = cleaning.latest_performance(b).count()
    assert silver + len(rejects) == deduped


def test_stage_counts_law(spark):
    b = bronze(spark, "performance", PERF)
    counts = cleaning.stage_counts("performance", cleaning.latest_performance(b, count_as="_rows"),
                                   cleaning.performance_is_valid()).first()
    assert counts["rows_in"] == len(PERF)
    assert counts["rows_valid"] + counts["rows_invalid"] + counts["duplicates_removed"] == counts["rows_in"]
    assert counts["rows_after_dedup"] == 7


def test_campaigns_trim_spaces_only_and_keep_everything(spark):
    # Made-up campaign rows for the test.
    rows = [("1", "3", " Spring Sale ", "Search", " Paused ", None, "2024/03/05", "2024-04-01", "100", "1,250,000.00", 0),
            ("1.0", "3", "\tTabbed\t", "Search", "active", "Leads", "2024-3-5", "2024-03-01", "100", "50", 1),
            (None, None, "x", "Video", "Archived", None, None, None, None, None, 0)]
    silver = cleaning.clean_campaigns(bronze(spark, "campaigns", rows), "2025-01-01 00:00:00")
    got = {r["campaign_id"]: r for r in silver.collect()}
    assert set(got) == {1, None}
    assert got[1]["campaign_name"] == "\tTabbed\t" and got[1]["status"] == "active"
    assert str(got[1]["start_date"]) == "2024-03-05"


def test_advertisers_upper_case_industry_and_country(spark):
    # Made-up advertiser rows for the test.
    rows = [("12.0", " Acme  Co ", " retail", "us ", " Jo ", 0), ("12", "Acme", "Retail", "US", None, 0)]
    silver = cleaning.clean_advertisers(bronze(spark, "advertisers", rows), "2025-01-01 00:00:00")
    (row,) = silver.collect()
    assert row["advertiser_id"] == 12
    # Ties break on the greatest name: " Acme  Co " sorts before "Acme", so "Acme" wins.
    assert row["advertiser_name"] == "Acme" and row["industry"] == "RETAIL" and row["country"] == "US"
    assert silver.filter(F.col("account_manager").isNull()).count() == 1


def test_odd_tables_clean_without_errors(spark, data_dir):
    from admart.plans.common import Inputs
    inputs = Inputs(spark, f"{data_dir}/odd")
    assert inputs.summary.count() >= 0
    assert inputs.silver_performance.groupBy("performance_id").count().filter("count > 1").count() == 0


def test_values_that_typing_loses(spark):
    """Commonest means most rows; of equally common ones, the smallest string."""
    rows = [("1", "n", None, None, None, 0), ("x", "n", None, None, None, 2), ("é", "n", None, None, None, 1), ("x", "n", None, None, None, 1),
            ("é", "n", None, None, None, 3), (None, "n", None, None, None, 1), (" ", "n", None, None, None, 4)]
    feed = bronze(spark, "advertisers", rows)
    (got,) = cleaning.typing_losses(feed, "advertiser_loads", cleaning.ADVERTISER_TYPES).collect()
    assert tuple(got) == ("advertiser_loads", "advertiser_id", 7, 1, 5, stamp(1), stamp(4), "x")
    (none,) = cleaning.typing_losses(feed.limit(0), "advertiser_loads", cleaning.ADVERTISER_TYPES).collect()
    assert tuple(none)[2:] == (0, 0, 0, None, None, None)
