"""Reports over the marts: segments, pacing, budgets, tests, trends, leaderboards, tiers and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import kpis as K
from admart.functions.dates import spine_between
from admart.operators.marts import campaign_day_totals

TOTALS = ["total_impressions", "total_clicks", "total_conversions", "total_cost_usd", "total_revenue_usd"]


def _roll_up_kpis(prefix: str = "avg_", roi_name: str = "total_roi_percent") -> list:
    measures = tuple(TOTALS)
    kpis = [c.alias(n) for n, c in K.weighted_kpis(*measures, prefix=prefix).items()]
    profit = F.col("total_revenue_usd") - F.col("total_cost_usd")
    return kpis + [K.safe_divide(profit, "total_cost_usd", 2, 100).alias(roi_name)]


def segment_performance(summary: DataFrame) -> DataFrame:
    """Totals and weighted KPIs per advertiser, industry and account manager.

    Each summary row is tagged with its three segments and aggregated once,
    so the three groupings cost a single shuffle of campaign-level rows.
    """
    tagged = summary.select(
        *TOTALS,
        F.explode(F.array(
            F.struct(F.lit("advertiser").alias("segment_type"),
                     F.col("advertiser_id").cast("string").alias("segment_value")),
            F.struct(F.lit("industry").alias("segment_type"), F.col("industry").alias("segment_value")),
            F.struct(F.lit("account_manager").alias("segment_type"),
                     F.col("account_manager").alias("segment_value")))).alias("seg"))
    grouped = tagged.groupBy(F.col("seg.segment_type").alias("segment_type"),
                             F.col("seg.segment_value").alias("segment_value")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(c).alias(c) for c in TOTALS[:3]],
        *[F.sum(c).cast("decimal(20,2)").alias(c) for c in TOTALS[3:]])
    return grouped.select("segment_type", "segment_value", "campaigns", *TOTALS, *_roll_up_kpis())


def budget_pacing(dim_campaigns: DataFrame, fact: DataFrame, as_of) -> DataFrame:
    """Spend to date against the spend the budget implies for the days elapsed.

    Pacing is spend / (expected daily spend x elapsed days). With a positive
    flight length the expected daily spend is total / duration, so the ratio is
    computed exactly as (spend x duration) / (total x elapsed).
    """
    day = F.lit(str(as_of)).cast("date")
    spend = (fact.filter(F.col("performance_date") <= day).groupBy("campaign_id")
             .agg(F.sum("cost_usd").cast("decimal(20,2)").alias("spend")))
    c = dim_campaigns.select("campaign_id", "campaign_start_date", "campaign_end_date", "campaign_duration_days",
                             "total_budget_usd", "daily_budget_usd", "expected_daily_spend")
    joined = c.join(spend, "campaign_id", "left")
    duration = F.col("campaign_duration_days")
    raw = F.datediff(day, F.col("campaign_start_date"))
    elapsed = F.when(F.col("campaign_start_date").isNull() | F.col("campaign_end_date").isNull(),
                     F.lit(None).cast("int")).otherwise(F.least(F.greatest(raw, F.lit(0)),
                                                                F.greatest(duration, F.lit(0))))
    spent = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(20,2)"))
    expected = F.col("expected_daily_spend") * elapsed.cast("double")
    exact = K.rounded_ratio(spent * duration, F.col("total_budget_usd") * elapsed, 2, 100)
    pacing = F.when((duration > 0) & (elapsed > 0) & (F.col("total_budget_usd") > 0), exact).otherwise(F.lit(0.0))
    return joined.select("campaign_id", spent.alias("spend_to_date_usd"), elapsed.alias("elapsed_days"),
                         expected.alias("expected_spend_to_date_usd"), pacing.alias("pacing_percent"))


def daily_trend(fact: DataFrame) -> DataFrame:
    """Totals and weighted KPIs for every day from the first to the last metric date, gaps included."""
    daily = fact.groupBy("performance_date").agg(
        *[F.sum(c).alias(f"total_{c}") for c in ["impressions", "clicks", "conversions"]],
        F.sum("cost_usd").cast("decimal(20,2)").alias("total_cost_usd"),
        F.sum("revenue_usd").cast("decimal(20,2)").alias("total_revenue_usd"))
    bounds = fact.agg(F.min("performance_date").alias("lo"), F.max("performance_date").alias("hi"))
    # One row per calendar day; the range is bounded by the metric calendar, not by the data volume.
    days = spine_between(bounds, F.col("lo"), F.col("hi")).select("date_day")
    filled = days.join(daily, days["date_day"] == daily["performance_date"], "left").select(
        "date_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in TOTALS[:3]],
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in TOTALS[3:]])
    return filled.select("date_day", *TOTALS, *_roll_up_kpis(prefix="", roi_name="roi_percent"))


def roi_leaderboard(summary: DataFrame, k: int) -> DataFrame:
    """The k campaigns with the highest and the k with the lowest ROI; ties go to the smaller id.

    Each board is a distributed top-k (``orderBy().limit(k)``); only the 2k
    winners are ranked.
    """
    cols = ["campaign_id", "campaign_name", "total_roi_percent"]
    top = (summary.select(*cols).orderBy(F.col("total_roi_percent").desc_nulls_last(), "campaign_id").limit(k)
           .withColumn("board", F.lit("top")))
    bottom = (summary.select(*cols).orderBy(F.col("total_roi_percent").asc_nulls_last(), "campaign_id").limit(k)
              .withColumn("board", F.lit("bottom")))
    both = top.unionByName(bottom)
    order = F.when(F.col("board") == "top", -F.col("total_roi_percent")).otherwise(F.col("total_roi_percent"))
    rank = F.row_number().over(Window.partitionBy("board").orderBy(order, "campaign_id"))
    return both.select("board", rank.cast("int").alias("rank"), *cols)


def campaign_budget_tiers(silver_campaigns: DataFrame) -> DataFrame:
    return silver_campaigns.select("campaign_id", "budget_total",
                                   K.budget_tier("budget_total").alias("budget_tier"))


def campaign_flight_days(dim_campaigns: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per campaign per flight day with that day's delivery, zero when none.

    Facts are summed per (campaign, day) before the join, so the hot campaign
    meets its flight calendar as one row per day.
    """
    days = spine_between(dim_campaigns.select("campaign_id", "campaign_start_date", "campaign_end_date"),
                         F.col("campaign_start_date"), F.col("campaign_end_date")).select("campaign_id", "date_day")
    delivered = campaign_day_totals(fact).select("campaign_id", F.col("performance_date").alias("date_day"),
                                                 "impressions", "cost_usd", "rows")
    joined = days.join(delivered, ["campaign_id", "date_day"], "left")
    return joined.select("campaign_id", "date_day",
                         F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
                         F.coalesce("cost_usd", F.lit(0)).cast("decimal(20,2)").alias("cost_usd"),
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def revenue_since(silver_performance: DataFrame, day) -> DataFrame:
    """Revenue per campaign id over rows dated strictly after ``day``."""
    return (silver_performance.filter(F.col("date") > F.lit(str(day)).cast("date")).groupBy("campaign_id")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue")))


def revenue_by_campaign_name(fact: DataFrame, dim_campaigns: DataFrame, day) -> DataFrame:
    """Revenue per campaign name over facts after ``day``; ids are summed before the name join."""
    per_id = (fact.filter(F.col("performance_date") > F.lit(str(day)).cast("date")).groupBy("campaign_id")
              .agg(F.sum("revenue_usd").alias("revenue")))
    named = per_id.join(dim_campaigns.select("campaign_id", "campaign_name"), "campaign_id", "inner")
    return named.groupBy("campaign_name").agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))


def status_counts(silver_campaigns: DataFrame) -> DataFrame:
    return silver_campaigns.groupBy("status").agg(F.count(F.lit(1)).alias("campaigns"))


def approx_active_campaigns_by_day(silver_performance: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct campaigns per metric day from mergeable HLL sketches.

    The sketch keeps exact coupons while a day has few campaigns and switches
    to an HLL estimate (about 1.6% standard error at lgK=12) beyond that. It
    aggregates partially, so no day's rows meet in one task.
    """
    return (silver_performance.filter(F.col("campaign_id").isNotNull()).groupBy("date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("campaign_id", lg_config_k)).cast("double")
                 .alias("active_campaigns")))


def approx_cpc_quantiles_by_type(fact: DataFrame, dim_campaigns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per click per campaign type."""
    rows = (fact.filter(F.col("clicks") > 0)
            .select("campaign_id", (F.col("cost_usd").cast("double") / F.col("clicks").cast("double")).alias("x"))
            .join(dim_campaigns.select("campaign_id", "campaign_type"), "campaign_id", "inner"))
    q = F.percentile_approx("x", [0.5, 0.9], accuracy)
    return (rows.groupBy("campaign_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("campaign_type", "rows", F.col("q")[0].alias("p50_cpc_usd"), F.col("q")[1].alias("p90_cpc_usd")))


def layer_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Labelled row counts of many tables, stacked (one aggregate per table, one job)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def executive_rollup(fact: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    """Totals and weighted KPIs by month, industry and campaign type, with every subtotal.

    Facts are summed by month and campaign first, so the eight levels are built
    from few rows. A campaign has one industry and one type, so over all months
    it is counted in its first month only, and no level needs distinct counts.
    """
    levels = ["month", "industry", "campaign_type"]
    monthly = fact.groupBy(F.trunc("performance_date", "month").alias("month"), "campaign_id").agg(
        *[F.sum(c.removeprefix("total_")).alias(c) for c in TOTALS])
    first = F.min("month").over(Window.partitionBy("campaign_id"))
    named = monthly.join(dim_campaigns.select("campaign_id", "industry", "campaign_type"), "campaign_id") \
        .withColumn("starts", (F.col("month") == first).cast("int"))
    cube = named.cube(*levels).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in zip(levels, ["all_months", "all_industries", "all_types"])],
        F.when(F.grouping("month") == 1, F.sum("starts")).otherwise(F.count("*")).alias("campaigns"),
        *[F.sum(c).alias(c) for c in TOTALS[:3]], *[F.sum(c).cast("decimal(20,2)").alias(c) for c in TOTALS[3:]])
    # The grand total is there even without any facts, and then counts nothing.
    return cube.filter("campaigns > 0").select(*levels, "all_months", "all_industries", "all_types", "campaigns", *TOTALS,
                                               *_roll_up_kpis())


def optimize_budgets(summary: DataFrame, least: str, most: str) -> DataFrame:
    """Running campaigns with the share of their advertiser's budget that brings the highest revenue.

    A campaign keeps at least ``least`` and at most ``most`` times its budget (as
    decimal text). With returns taken as constant, the best split fills campaigns
    up in order of their return; a running sum over that order tells how much is
    left for each.
    """
    low, high = Decimal(least), Decimal(most)
    if not 0 <= low <= 1 <= high:
        raise ValueError("limits must lie on both sides of the present budget")
    running = summary.filter((F.col("campaign_current_state") == "Running") & (F.col("total_budget_usd") > 0)
                             & (F.col("total_cost_usd") > 0))
    times = lambda factor: (F.col("total_budget_usd") * F.lit(factor).cast("decimal(6,2)")).cast("decimal(20,4)")
    rows = running.select("campaign_id", "advertiser_id", "total_budget_usd",
                          (F.col("total_revenue_usd").cast("double") / F.col("total_cost_usd").cast("double")).alias("return_ratio"),
                          times(low).alias("kept"), times(high - low).alias("room"), times(1 - low).alias("free"))
    advertiser = Window.partitionBy("advertiser_id")
    ahead = advertiser.orderBy(F.desc("return_ratio"), "campaign_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("free").over(advertiser) - F.coalesce(F.sum("room").over(ahead), F.lit(0))
    given = F.greatest(F.least(F.col("room"), left), F.lit(0))
    return rows.select("campaign_id", "advertiser_id", "total_budget_usd", "return_ratio",
                       (F.col("kept") + given).cast("decimal(14,4)").alias("recommended_budget_usd"))


def type_ab_tests(fact: DataFrame, dim_campaigns: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Two-sided tests of whether an advertiser's campaign types differ in conversion rate, one row a pair of types."""
    per_campaign = fact.groupBy("campaign_id").agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
    per_type = (per_campaign.join(dim_campaigns.select("campaign_id", "advertiser_id", "campaign_type"), "campaign_id")
                .filter(F.col("campaign_type").isNotNull()).groupBy("advertiser_id", "campaign_type")
                .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")).filter("clicks > 0"))
    side = lambda s: per_type.select("advertiser_id", F.col("campaign_type").alias(f"type_{s}"),
                                     F.col("clicks").alias(f"clicks_{s}"), F.col("conversions").alias(f"conversions_{s}"))
    pairs = side("a").join(side("b"), "advertiser_id").filter("type_a < type_b")
    clicks_a, clicks_b = F.col("clicks_a").cast("double"), F.col("clicks_b").cast("double")
    both = F.col("conversions_a") + F.col("conversions_b")
    difference = F.col("conversions_a") / clicks_a - F.col("conversions_b") / clicks_b
    share = both / (clicks_a + clicks_b)
    error = F.sqrt(share * (1 - share) * (1 / clicks_a + 1 / clicks_b))
    certain = (both == 0) | (both == F.col("clicks_a") + F.col("clicks_b"))
    return pairs.select("advertiser_id", "type_a", "type_b", "clicks_a", "conversions_a", "clicks_b", "conversions_b",
                        (difference * 100).alias("cvr_difference_percent"),
                        F.when(certain, 0.0).otherwise(difference / error).alias("z_score")) \
        .withColumn("is_significant", F.abs("z_score") > critical_z)


def pacing_alerts(pacing: DataFrame, dim_campaigns: DataFrame, low: float, high: float) -> DataFrame:
    """Running campaigns whose spend is below ``low`` or above ``high`` percent of what their budget implies."""
    alert = F.when(F.col("pacing_percent") < low, "under").when(F.col("pacing_percent") > high, "over")
    running = dim_campaigns.filter(F.col("campaign_current_state") == "Running").select(
        "campaign_id", "campaign_name", "advertiser_name", "account_manager")
    return (pacing.filter(F.col("expected_spend_to_date_usd") > 0).join(running, "campaign_id").withColumn("alert", alert)
            .filter(F.col("alert").isNotNull())
            .select("campaign_id", "campaign_name", "advertiser_name", "account_manager", "alert", "spend_to_date_usd",
                    "expected_spend_to_date_usd", "pacing_percent"))
