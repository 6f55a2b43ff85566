import datetime as dt
from decimal import Decimal

from admart.operators import quality as Q
from admart.sources.schemas import WAREHOUSE_RULES


def test_pair_checks_fire_on_unvalidated_rows(spark):
    df = spark.createDataFrame([(1, 10, 20, 5), (2, 10, 5, 6), (3, None, 5, 1), (4, 10, None, None)],
                               "performance_id int, impressions bigint, clicks bigint, conversions bigint")
    assert [r[0] for r in Q.check_clicks_lte_impressions(df).collect()] == [1]
    assert [r[0] for r in Q.check_conversions_lte_clicks(df).collect()] == [2]


def test_ctr_check_fires_only_on_altered_rows(spark):
    df = spark.createDataFrame([(1, 3000, 100, 3.3333), (2, 3000, 100, 4.0), (3, 0, 0, 9.0)],
                               "performance_id int, impressions bigint, clicks bigint, ctr_percent double")
    (row,) = Q.check_ctr_consistent(df).collect()
    assert row["performance_id"] == 2 and row["calculated_ctr"] == 3.3333


def test_nulls_are_not_violations_except_for_not_null(spark):
    df = spark.createDataFrame([(1, None, -1.0), (2, "Active", None), (None, "bad", 5.0)], "k int, s string, x double")
    assert Q.check_accepted_values(df, "m", "s", ["Active"]).count() == 1
    assert Q.check_non_negative(df, "m", "k", ["x"]).count() == 1
    assert Q.check_percentage(df, "m", "k", ["x"]).count() == 1
    nulls = Q.check_not_null(df, "m", "k", ["k", "s", "x"]).collect()
    assert sorted((r["column_name"], r["row_key"]) for r in nulls) == [("k", None), ("s", "1"), ("x", "2")]


def test_recency_passes_on_empty_tables_and_fires_when_stale(spark):
    empty = spark.createDataFrame([], "date date")
    assert Q.check_recency(empty, "date", "2024-06-30", 7).count() == 0
    stale = spark.createDataFrame([(dt.date(2024, 6, 1),)], "date date")
    assert Q.check_recency(stale, "date", "2024-06-30", 7).first()["threshold_date"] == dt.date(2024, 6, 23)


def test_table_contract_counts_every_copy_and_rule(spark):
    df = spark.createDataFrame([(1, "a" * 256, "x", "US", None), (1, "b", None, "US", "m"), (None, "c", "x", "DE", "m")],
                               "advertiser_id int, advertiser_name string, industry string, country string, "
                               "account_manager string")
    rules = sorted((str(r["row_key"]), r["rule"]) for r in
                   Q.check_table_contract(df, "advertisers", WAREHOUSE_RULES["advertisers"]).collect())
    assert rules == sorted([("1", "primary_key"), ("1", "primary_key"), ("1", "length:advertiser_name"),
                            ("1", "not_null:industry"), ("None", "primary_key")])
    assert Q.contract_violations(df, WAREHOUSE_RULES["advertisers"]).first()[0] == 3


def test_relationships_count_child_rows_per_orphan(spark):
    child = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "campaign_id int, advertiser_id int")
    parent = spark.createDataFrame([(8,)], "advertiser_id int")
    (row,) = Q.check_relationships(child, "c", "advertiser_id", parent, "advertiser_id").collect()
    assert (row["value"], row["child_rows"]) == (7, 2)


def test_budget_checks(spark):
    df = spark.createDataFrame([(1, "a", Decimal("10"), Decimal("5")), (2, "b", Decimal("5"), Decimal("5")),
                                (3, "c", None, Decimal("0")), (4, "d", Decimal("1"), None)],
                               "campaign_id int, campaign_name string, budget_daily decimal(10,2), budget_total decimal(10,2)")
    assert [r[0] for r in Q.check_budget_consistency(df).collect()] == [1]
    assert [r[0] for r in Q.check_positive_budgets(df).collect()] == [3]


def test_suite_reports_every_declared_test(spark, data_dir):
    from admart.plans.quality import SUITE, SINGULAR_MODELS, quality_suite
    suite = quality_suite(spark, f"{data_dir}/sf0.001")
    rows = suite.collect()
    assert len(SUITE) + len(SINGULAR_MODELS) == 103 == len(rows)
    assert {r["status"] for r in rows} <= {"pass", "fail"}
    assert all((r["failures"] == 0) == (r["status"] == "pass") for r in rows)


def test_suite_marks_tests_of_unbuilt_models_as_failed(spark):
    df = spark.createDataFrame([(1,)], "campaign_id int")
    models = {"silver_advertisers": None, "silver_campaigns": df, "silver_performance": None,
              "stg_advertisers": None, "stg_campaigns": None, "stg_performance": None,
              "int_campaigns_enriched": None, "int_performance_metrics": None, "dim_advertisers": None,
              "dim_campaigns": None, "fact_performance": None, "campaign_performance_summary": None}
    from admart.plans import quality as PQ
    tests = [t for t in PQ.SUITE if t.model == "silver_advertisers"]
    out = Q.suite_for(models, tests, {}, {}).collect()
    assert {r["status"] for r in out} == {"fail"} and all(r["failures"] is None for r in out)


def test_repeats_are_counted_and_nulls_are_not(spark):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)), (None, dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1)),
                                  (2, None), (2, None)], "campaign_id int, performance_date date")
    assert sorted(map(tuple, Q.check_unique(rows, "m", "campaign_id").collect())) == [("m", "campaign_id", "1", 3), ("m", "campaign_id", "2", 2)]
    assert [tuple(r) for r in Q.check_grain(rows).collect()] == [(1, dt.date(2024, 1, 1), 2)]


def test_dates_in_order_and_not_ahead(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = spark.createDataFrame([(1, day(2), day(1)), (2, day(1), day(1)), (3, None, day(1)), (4, day(1), None), (5, day(3), day(4))], "campaign_id int, start_date date, end_date date")
    assert [r.campaign_id for r in Q.check_date_order(rows).collect()] == [1]
    assert sorted(map(tuple, Q.check_no_future_dates(rows, "2024-01-01", "start_date").collect())) == [(day(2), 1), (day(3), 1)]


def test_age_of_sources(spark):
    at = lambda hours: dt.datetime(2024, 1, 10) - dt.timedelta(hours=hours)
    source = lambda *ages: spark.createDataFrame([(at(h),) for h in ages], "_silver_processed_at timestamp")
    graded = Q.source_freshness({"new": source(24, 90), "old": source(24.5), "stale": source(49), "none": source()}, "2024-01-10 00:00:00")
    assert {r.source: (r.age_hours, r.status) for r in graded.collect()} == {"new": (24, "pass"), "old": (24.5, "warn"), "stale": (49, "error"), "none": (None, "error")}


def test_active_campaigns_without_delivery_and_empty_tables(spark):
    campaigns = spark.createDataFrame([(1, "Active"), (2, "Active"), (2, "Active"), (3, "active"), (None, "Active")], "campaign_id int, status string")
    delivered = spark.createDataFrame([(1,), (None,)], "campaign_id int")
    assert [r[0] for r in Q.check_active_campaigns_have_performance(campaigns, delivered).collect()] == [2]
    counts = spark.createDataFrame([("gold", "a", 0), ("gold", "b", 1)], "layer string, table_name string, row_count long")
    assert [tuple(r) for r in Q.check_layers_populated(counts).collect()] == [("gold", "a")]


def test_contract_violations_need_no_join(spark):
    df = spark.createDataFrame([(1, 5, None), (2, None, "long"), (3, 5, "long"), (3, 5, "a"), (None, 5, "a"), (None, None, "a"), (4, 5, "a")],
                               "k int, n int, s string")
    found = Q.contract_violations(df, {"key": "k", "not_null": ["n"], "lengths": {"s": 3}})
    assert found.first()[0] == 5
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_with_odd_values_are_copied_to_count_them(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", None), ("c", "y"), (None, "x")], "s string, t string")
    tests = [Q.Test("accepted_values", "m", "s", ("a",)), Q.Test("accepted_values", "m", "t", ("x", "y")), Q.Test("not_null", "m", "t")]
    suite = Q.suite_for({"m": df}, tests, {}, {})
    assert {(r["check_name"], r["column_name"]): r["failures"] for r in suite.collect()} == {
        ("accepted_values", "s"): 2, ("accepted_values", "t"): 0, ("not_null", "t"): 1}
    plan = suite._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan.split("Expand", 1)[1]
