from decimal import Decimal

from pyspark.sql import functions as F

from admart.functions import casting as C


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_integers_drop_fractions_and_reject_other_forms(spark):
    df = _one_column(spark, ["12.0", "12.7", " 7 ", "1e3", "3000000000", None, "-4", "+5", "1,000", "\t8"])
    got = [r[0] for r in df.select(C.to_int("s")).collect()]
    assert got == [12, 12, 7, None, None, None, -4, 5, None, None]


def test_bigint_keeps_large_counts(spark):
    df = _one_column(spark, ["3000000000", "1e3", " 42 "])
    assert [r[0] for r in df.select(C.to_bigint("s")).collect()] == [3000000000, None, 42]


def test_money_rounds_half_away_from_zero(spark):
    df = _one_column(spark, ["1.005", "100000000", "1,250,000.00", "-0.005", "12.345", "1e3", " 3 "])
    got = [r[0] for r in df.select(C.to_money("s")).collect()]
    assert got == [Decimal("1.01"), None, None, Decimal("-0.01"), Decimal("12.35"), None, Decimal("3.00")]


def test_strict_and_lenient_dates(spark):
    import datetime as dt
    values = ["2024-02-30", "2024/06/31", "2024-05-01T00:00:00", "2024-3-5", "2024-03-05 junk", "2024", None,
              "2024-02-29"]
    df = _one_column(spark, values)
    strict = [r[0] for r in df.select(C.to_strict_date("s")).collect()]
    lenient = [r[0] for r in df.select(C.to_lenient_date("s")).collect()]
    assert strict == [None, None, None, None, None, None, None, dt.date(2024, 2, 29)]
    assert lenient == [None, None, dt.date(2024, 5, 1), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None,
                       dt.date(2024, 2, 29)]


def test_strip_spaces_keeps_tabs(spark):
    df = _one_column(spark, ["  a b  ", "\tx\t", " "])
    assert [r[0] for r in df.select(C.strip_spaces("s")).collect()] == ["a b", "\tx\t", ""]
    assert df.select(F.upper(C.strip_spaces("s"))).count() == 3


def test_a_closing_line_feed_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2024-01-01\n")], "n string, d string").select(
        C.to_int("n").alias("n"), C.to_strict_date("d").alias("d")).first()
    assert tuple(row) == (None, None)
