import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from admart.operators import reports as R


def test_leaderboard_ties_go_to_the_smaller_id(spark):
    summary = spark.createDataFrame([(3, "c", 10.0), (1, "a", 10.0), (2, "b", -5.0)],
                                    "campaign_id int, campaign_name string, total_roi_percent double")
    rows = [(r["board"], r["rank"], r["campaign_id"]) for r in R.roi_leaderboard(summary, 2).collect()]
    assert sorted(rows) == [("bottom", 1, 2), ("bottom", 2, 1), ("top", 1, 1), ("top", 2, 3)]


def test_daily_trend_fills_gaps_with_zeros(spark):
    fact = spark.createDataFrame([(dt.date(2024, 1, 1), 10, 1, 0, Decimal("2"), Decimal("4")),
                                  (dt.date(2024, 1, 3), 10, 1, 0, Decimal("2"), Decimal("1"))],
                                 "performance_date date, impressions bigint, clicks bigint, conversions bigint, "
                                 "cost_usd decimal(10,2), revenue_usd decimal(10,2)")
    rows = R.daily_trend(fact).orderBy("date_day").collect()
    assert [r["date_day"].day for r in rows] == [1, 2, 3]
    assert rows[1]["total_impressions"] == 0 and rows[1]["ctr_percent"] == 0.0
    assert rows[0]["roi_percent"] == 100.0 and rows[2]["roi_percent"] == -50.0


def test_budget_pacing_bounds_elapsed_days(spark):
    dims = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 11), 10, Decimal("1000"), Decimal("50"), 100.0),
        (2, dt.date(2024, 6, 1), dt.date(2024, 6, 1), 0, Decimal("1000"), Decimal("50"), 50.0),
        (3, dt.date(2024, 7, 1), dt.date(2024, 7, 31), 30, Decimal("300"), Decimal("10"), 10.0),
        (4, None, dt.date(2024, 7, 31), None, Decimal("300"), Decimal("10"), 10.0)],
        "campaign_id int, campaign_start_date date, campaign_end_date date, campaign_duration_days int, "
        "total_budget_usd decimal(10,2), daily_budget_usd decimal(10,2), expected_daily_spend double")
    fact = spark.createDataFrame([(1, dt.date(2024, 1, 2), Decimal("250")), (1, dt.date(2024, 9, 1), Decimal("1"))],
                                 "campaign_id int, performance_date date, cost_usd decimal(10,2)")
    rows = {r["campaign_id"]: r for r in R.budget_pacing(dims, fact, "2024-06-30").collect()}
    assert rows[1]["elapsed_days"] == 10 and rows[1]["pacing_percent"] == 25.0
    assert rows[2]["elapsed_days"] == 0 and rows[2]["pacing_percent"] == 0.0
    assert rows[3]["elapsed_days"] == 0 and rows[3]["spend_to_date_usd"] == Decimal("0.00")
    assert rows[4]["elapsed_days"] is None


def test_flight_days_cover_each_day_once(spark):
    dims = spark.createDataFrame([(1, dt.date(2024, 1, 1), dt.date(2024, 1, 3)), (2, dt.date(2024, 1, 5),
                                  dt.date(2024, 1, 4)), (3, None, None)],
                                 "campaign_id int, campaign_start_date date, campaign_end_date date")
    fact = spark.createDataFrame([(1, dt.date(2024, 1, 2), 5, 0, 0, Decimal("1"), Decimal("1")),
                                  (1, dt.date(2024, 1, 2), 5, 0, 0, Decimal("1"), Decimal("1")),
                                  (1, dt.date(2024, 1, 9), 5, 0, 0, Decimal("1"), Decimal("1"))],
                                 "campaign_id int, performance_date date, impressions bigint, clicks bigint, "
                                 "conversions bigint, cost_usd decimal(10,2), revenue_usd decimal(10,2)")
    rows = R.campaign_flight_days(dims, fact).orderBy("date_day").collect()
    assert [(r["date_day"].day, r["impressions"], r["rows"]) for r in rows] == [(1, 0, 0), (2, 10, 2), (3, 0, 0)]


def test_sketch_reports_stay_within_their_error_bounds(spark, data_dir):
    from admart.plans.common import Inputs
    inputs = Inputs(spark, f"{data_dir}/sf0.01")
    approx = {r["date"]: r["active_campaigns"] for r in R.approx_active_campaigns_by_day(inputs.silver_performance).collect()}
    exact = {r["date"]: r["n"] for r in inputs.silver_performance.filter("campaign_id IS NOT NULL").groupBy("date")
             .agg(F.count_distinct("campaign_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n
    q = R.approx_cpc_quantiles_by_type(inputs.fact, inputs.dim_campaigns).collect()
    xs = (inputs.fact.filter("clicks > 0").join(inputs.dim_campaigns.select("campaign_id", "campaign_type"), "campaign_id")
          .select("campaign_type", (F.col("cost_usd").cast("double") / F.col("clicks")).alias("x")).collect())
    for row in q:
        values = sorted(r["x"] for r in xs if r["campaign_type"] == row["campaign_type"])
        n = len(values)
        assert row["rows"] == n
        for p, v in ((0.5, row["p50_cpc_usd"]), (0.9, row["p90_cpc_usd"])):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n
