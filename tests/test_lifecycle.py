import datetime as dt
from decimal import Decimal

from admart.functions import lifecycle as L
from admart.functions.dates import date_spine


def test_states_and_flags(spark):
    rows = [("Active", "2024-01-01", "2024-06-30"), ("Paused", "2024-06-01", "2024-07-01"),
            ("active", "2024-06-01", "2024-07-01"), ("Active", "2024-07-01", "2024-08-01"),
            ("Active", "2024-01-01", "2024-02-01"), ("Active", None, "2024-02-01"), ("Archived", None, None),
            ("Active", "2024-07-01", None), ("Active", "2024-01-01", None), ("Active", None, "2024-08-01"), (None, None, None)]
    df = spark.createDataFrame(rows, "s string, b string, e string").selectExpr(
        "s", "cast(b as date) b", "cast(e as date) e")
    as_of = dt.date(2024, 6, 30)
    got = df.select(L.campaign_state("s", "b", "e", as_of), L.is_currently_active("b", "e", as_of),
                    L.has_ended("e", as_of)).collect()
    assert [tuple(r) for r in got] == [
        ("Running", True, False), ("Paused", True, False), ("Unknown", True, False),
        ("Scheduled", False, False), ("Ended", False, True), ("Ended", False, True), ("Unknown", False, False),
        ("Scheduled", False, False), ("Unknown", False, False), ("Unknown", False, False), ("Unknown", False, False)]


def test_expected_daily_spend(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("7"), 0), (Decimal("100"), Decimal("7"), 4),
                                (Decimal("100"), Decimal("7"), -3), (None, Decimal("7"), 5)],
                               "t decimal(10,2), d decimal(10,2), n int")
    assert [r[0] for r in df.select(L.expected_daily_spend("t", "d", "n")).collect()] == [7.0, 25.0, 7.0, None]


def test_date_spine(spark):
    assert date_spine(spark, "2024-02-28", "2024-03-01").count() == 3
    assert date_spine(spark, "2024-03-01", "2024-02-28").count() == 0
