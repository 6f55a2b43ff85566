"""The campaign summary as a stored table that new loads bring up to date.

Next to the summary, the lake keeps the sums of every campaign and day. A
refresh reads the rows of performance ids that new loads carry, takes their old
versions off those sums and adds the new ones. The summary then follows from the
sums, which are far fewer than the facts, and from the current campaigns and
advertisers. It is compared with the stored one, and only partitions (one for
each advertiser) that hold a difference are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import cleaning, marts
from admart.operators.dedup import TS
from admart.plans.common import AS_OF, read_bronze, ts_literal
from admart.plans.gold import with_gold
from admart.plans.past_states import state_changes
from admart.session import run_folder
from admart.sources.lake import Lake
from admart.sources.schemas import SUMMARY_COLUMNS

STORED_AT = "2024-12-01 00:00:00"
REFRESHED_AT = "2025-02-01 00:00:00"

DAYS = "analytics/campaign_days"
SUMMARY = "analytics/campaign_summary"
SUMS = {"impressions": "bigint", "clicks": "bigint", "conversions": "bigint", "cost_usd": "decimal(20,2)",
        "revenue_usd": "decimal(20,2)", "rows": "bigint"}


def day_changes(typed: DataFrame, after: str | None, until: str) -> DataFrame:
    """What the loads stamped after ``after``, up to ``until``, add to the sums of each campaign and day.

    A corrected row is taken off where it stood and added where it stands now,
    which may be another day or campaign.
    """
    if after is not None:
        sent = typed.filter(F.col(TS) > ts_literal(after)).select("performance_id").distinct()
        typed = typed.join(sent, "performance_id", "left_semi")
    changes = state_changes(typed, "performance_id", cleaning.PERFORMANCE_COLUMNS, cleaning.performance_is_valid(), after, until)

    def side(name: str, sign: int):
        value = lambda c: F.col(f"{name}_{c.removesuffix('_usd')}") if c != "rows" else F.lit(1)
        return F.struct(F.col(f"{name}_campaign_id").alias("campaign_id"), F.col(f"{name}_date").alias("performance_date"),
                        *[(value(c) * F.lit(sign)).cast(kind).alias(c) for c, kind in SUMS.items()])

    steps = changes.select(F.explode(F.array(side("old", -1), side("new", 1))).alias("step")).select("step.*")
    return _add_up(steps.filter("campaign_id IS NOT NULL"))


def _add_up(steps: DataFrame) -> DataFrame:
    return steps.groupBy("campaign_id", "performance_date").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])


def refresh_days(lake: Lake, performance: DataFrame) -> DataFrame:
    """Bring the stored sums per campaign and day up to the newest load; ``loaded_until`` tells how far they go."""
    newest = performance.agg(F.max(TS).cast("string")).first()[0]
    stored = lake.read(DAYS) if lake.exists(DAYS) else None
    known = stored.agg(F.max("loaded_until").cast("string")).first()[0] if stored is not None else None
    if stored is not None and (newest is None or newest == known):
        return stored
    days = day_changes(cleaning.type_performance(performance), known, newest)
    if known is not None:
        days = _add_up(stored.select(days.columns).unionByName(days))
    return lake.publish(days.filter("rows > 0").withColumn("loaded_until", ts_literal(newest) if newest else F.lit(None).cast("timestamp")), DAYS)


def _by_advertiser(rows: DataFrame) -> DataFrame:
    """Rows gathered by advertiser over all cores: there is little data, but a file to write for each advertiser."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "advertiser_id")


def refresh_summary(lake: Lake, feeds: dict[str, DataFrame], as_of: str, at: str) -> DataFrame:
    """Bring the stored campaign summary up to date with the landed feeds; the first call creates it.

    ``refreshed_at`` becomes ``at`` for new campaigns and those that differ in any
    other column. Campaigns that the summary no longer has are removed. Loads must
    be stamped later than those before them. A refresh that was stopped can be
    repeated, and one without new loads writes nothing.
    """
    campaigns = cleaning.clean_campaigns(feeds["campaigns"], at)
    advertisers = cleaning.clean_advertisers(feeds["advertisers"], at)
    totals = marts.totals_of_days(refresh_days(lake, feeds["performance"]))
    enriched = marts.campaigns_enriched(campaigns, advertisers, as_of)
    current = marts.summarize(totals, enriched, marts.stg_advertisers(advertisers)).select(SUMMARY_COLUMNS)
    stamp = ts_literal(at).alias("refreshed_at")
    if not lake.exists(SUMMARY):
        return lake.publish(_by_advertiser(current.select("*", stamp)), SUMMARY, ["advertiser_id"])

    row = lambda name: F.struct(*SUMMARY_COLUMNS).alias(name)
    pairs = lake.read(SUMMARY).select("campaign_id", row("old"), "refreshed_at").join(current.select("campaign_id", row("new")), "campaign_id", "full")
    compared = lake.publish(pairs.withColumn("changed", ~F.col("old").eqNullSafe(F.col("new"))), f"{SUMMARY}_compared")
    moved = F.explode(F.array("old.advertiser_id", "new.advertiser_id")).alias("advertiser_id")
    partitions = compared.filter("changed").select(moved).filter("advertiser_id IS NOT NULL").distinct()
    # The driver knows a table's partitions by name anyway.
    touched = [r[0] for r in partitions.collect()]
    if not touched:
        return lake.read(SUMMARY)
    rows = compared.select("new.*", F.when(F.col("changed"), stamp).otherwise(F.col("refreshed_at")).alias("refreshed_at")) \
        .join(partitions, "advertiser_id", "left_semi").select(*SUMMARY_COLUMNS, "refreshed_at")
    return lake.replace_partitions(_by_advertiser(rows), SUMMARY, ["advertiser_id"], touched)


def summary_incremental_refresh(spark: SparkSession, sf_dir: str, cutoff: str = STORED_AT, at: str = REFRESHED_AT,
                                as_of: str = AS_OF) -> DataFrame:
    """Store the summary of all loads before ``cutoff``, then bring it up to date with the later ones."""
    feeds = {feed: read_bronze(spark, sf_dir, feed) for feed in ("advertisers", "campaigns", "performance")}
    lake = Lake(spark, run_folder(spark, "summary_incremental_refresh") + "/lake")
    refresh_summary(lake, {name: feed.filter(F.col(TS) < ts_literal(cutoff)) for name, feed in feeds.items()}, as_of, cutoff)
    return refresh_summary(lake, feeds, as_of, at)


# -- the same table in DuckDB SQL --------------------------------------------------------

_SUMMARY_SQL = with_gold("SELECT * FROM summary")


def _landed_before(sql: str, cutoff: str) -> str:
    for feed in ("performance_loads", "campaign_loads", "advertiser_loads"):
        sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE _ingestion_timestamp < TIMESTAMPTZ '{cutoff}+00')")
    return sql


SUMMARY_INCREMENTAL_REFRESH_SQL = (
    f"WITH now AS ({_SUMMARY_SQL}), before AS ({_landed_before(_SUMMARY_SQL, STORED_AT)}) "
    f"SELECT *, TIMESTAMP '{REFRESHED_AT}' AS refreshed_at FROM (SELECT * FROM now EXCEPT SELECT * FROM before) "
    f"UNION ALL SELECT *, TIMESTAMP '{STORED_AT}' FROM (SELECT * FROM now INTERSECT SELECT * FROM before)")
