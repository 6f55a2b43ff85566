import re
from decimal import Decimal

from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.operators import marts


def test_safe_divide_edges(spark):
    df = spark.createDataFrame([(Decimal("2.01"), Decimal("2")), (Decimal("5"), Decimal("0")),
                                (Decimal("5"), Decimal("-1")), (Decimal("5"), None), (None, Decimal("5"))],
                               "n decimal(10,2), d decimal(10,2)")
    got = [r[0] for r in df.select(K.safe_divide("n", "d", 2)).collect()]
    assert got == [1.01, 0.0, 0.0, 0.0, None]


def test_row_kpis_of_the_worked_example(spark):
    df = spark.createDataFrame([(3000, 100, 8, Decimal("200"), Decimal("300"))],
                               "i bigint, c bigint, v bigint, cost decimal(10,2), rev decimal(10,2)")
    k = K.campaign_kpis("i", "c", "v", "cost", "rev")
    row = df.select(*[c.alias(n) for n, c in k.items()], K.row_tier("cost", "rev").alias("tier")).first()
    assert row["ctr_percent"] == 3.3333 and row["cvr_percent"] == 8.0 and row["cpc_usd"] == 2.0
    assert row["cpm_usd"] == 66.67 and row["cpa_usd"] == 25.0 and row["profit_usd"] == Decimal("100.00")
    assert row["roi_percent"] == 50.0 and row["cost_revenue_ratio_percent"] == 66.67
    assert row["revenue_per_conversion_usd"] == 37.5 and row["revenue_per_click_usd"] == 3.0
    assert row["tier"] == "Good"


def test_row_tier_and_rounded_tier_disagree_where_intended(spark):
    df = spark.createDataFrame([(Decimal("1000.00"), Decimal("1999.96")), (Decimal("0"), Decimal("10")),
                                (Decimal("10"), None)], "cost decimal(10,2), rev decimal(10,2)")
    roi = K.safe_divide(F.col("rev") - F.col("cost"), "cost", 2, 100)
    rows = df.select(K.row_tier("cost", "rev").alias("row"), K.roi_tier(roi).alias("rolled")).collect()
    assert [(r["row"], r["rolled"]) for r in rows] == [("Good", "Excellent"), ("Unknown", "Fair"), ("Poor", "Unknown")]


def test_cost_ratio_default_per_row_and_rollup(spark):
    df = spark.createDataFrame([(Decimal("10"), Decimal("0"))], "cost decimal(10,2), rev decimal(10,2)")
    per_row = K.campaign_kpis("cost", "cost", "cost", "cost", "rev")["cost_revenue_ratio_percent"]
    rolled = K.campaign_kpis("cost", "cost", "cost", "cost", "rev", cost_ratio_default=None)["cost_revenue_ratio_percent"]
    assert df.select(per_row, rolled).first() == (0.0, None)


def test_weighted_ctr_is_a_ratio_of_sums(spark):
    df = spark.createDataFrame([(10, 1), (990, 1)], "i bigint, c bigint")
    total = df.agg(F.sum("i").alias("i"), F.sum("c").alias("c"))
    assert total.select(K.safe_divide("c", "i", 2, 100)).first()[0] == 0.2


def test_exact_rounding_beats_double_rounding(spark):
    # 1/8 = 0.125 exactly; 2/3 repeats; 1234567.891 cents-scale sums stay exact.
    df = spark.createDataFrame([(1, 8), (2, 3), (5, 2000)], "n bigint, d bigint")
    got = [r[0] for r in df.select(K.safe_divide("n", "d", 2)).collect()]
    assert got == [0.13, 0.67, 0.0]


def test_legacy_ratio_rounds_then_scales(spark):
    df = spark.createDataFrame([(1, 3), (5, 0), (5, None), (5, -2)], "n bigint, d bigint")
    got = [r[0] for r in df.select(K.legacy_ratio("n", "d", 4, scale_after=100)).collect()]
    assert got == [33.33, 0.0, None, -250.0]


def test_budget_tiers(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("9999.99"),), (Decimal("10000"),), (Decimal("50000"),),
                                (None,)], "b decimal(10,2)")
    assert [r[0] for r in df.select(K.budget_tier("b")).collect()] == ["Small", "Small", "Medium", "Large", None]


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(12345,), (-150,), (150,), (0,), (None,)], "cents bigint")
    got = [tuple(r) for r in df.select(K.cents_to_dollars("cents"), K.cents_to_dollars("cents", 0)).collect()]
    assert got == [(Decimal("123.45"), 123), (Decimal("-1.50"), -2), (Decimal("1.50"), 2), (0, 0), (None, None)]


def test_generated_code_of_the_row_metrics_is_short_enough_to_be_compiled(spark):
    silver = spark.createDataFrame([(1, 7, "2024-01-01", 100, 10, 1, "5", "6", "2025-01-01")], "performance_id int, campaign_id int, date string, "
                                   "impressions bigint, clicks bigint, conversions bigint, cost string, revenue string, _silver_processed_at string")
    typed = silver.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("cost", "revenue")})
    plan = marts.performance_metrics(typed)._jdf.queryExecution()
    code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    # The JVM only interprets methods of more than 8,000 bytes.
    assert all(int(size) <= 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))


def test_ratios_of_values_too_large_for_the_fast_path_are_exact(spark):
    df = spark.createDataFrame([(10 ** 14, 70_000)], "n bigint, d bigint")
    assert df.select(K.safe_divide("n", "d", 4, 100)).first()[0] == 142857142857.1429
