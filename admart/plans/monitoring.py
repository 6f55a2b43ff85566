"""Watching the feeds, and tracing reports back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admart.functions.dates import date_spine
from admart.operators import cleaning
from admart.operators.dedup import TS
from admart.plans.common import (ADVERTISER_ORDER, ADVERTISER_TYPED, CAMPAIGN_ORDER, CAMPAIGN_TYPED, PERFORMANCE_ORDER, PERFORMANCE_TYPED,
                                 PERFORMANCE_VALID_SQL, TABLES, dedup_sql, read_bronze)
from admart.sources.schemas import FEED_COLUMNS

USUAL_DAYS = 14
DEVIATIONS = 3


# -- feeds day by day --------------------------------------------------------------------

def daily_metrics(bronze: DataFrame, feed: str, first, last) -> DataFrame:
    """Loads and rows of every day from ``first`` to ``last``, and each column's share of NULLs on days with rows.

    Rows are counted by load before they are counted by day, so the number of
    loads needs no distinct count.
    """
    columns = [c for c in bronze.columns if c not in cleaning.LINEAGE]
    loads = bronze.groupBy("ingest_date", "_batch_id").agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    days = loads.groupBy("ingest_date").agg(F.count("*").alias("_loads"), F.sum("rows").alias("_rows"), *[F.sum(c).alias(c) for c in columns])
    metric = lambda name, value: F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    metrics = F.array_compact(F.array(
        metric("loads", number("_loads")), metric("rows", number("_rows")),
        *[F.when(F.col("_rows") > 0, metric(f"null_percent:{c}", F.col(c) * F.lit(100.0) / F.col("_rows"))) for c in columns]))
    return (date_spine(bronze.sparkSession, first, last, "ingest_date").join(days, "ingest_date", "left")
            .select(F.lit(feed).alias("feed"), "ingest_date", F.explode(metrics).alias("m")).select("feed", "ingest_date", "m.*"))


def flag_unusual(metrics: DataFrame, days: int = USUAL_DAYS, deviations: float = DEVIATIONS) -> DataFrame:
    """Compare each value with the mean and spread of the ``days`` values before it; only the past counts."""
    before = Window.partitionBy("feed", "metric").orderBy("ingest_date").rowsBetween(-days, -1)
    full = F.count("*").over(before) == days
    usual = F.when(full, F.avg("value").over(before))
    spread = F.stddev_samp("value").over(before)
    return metrics.select("*", usual.alias("expected_value"), spread.alias("spread")).select(
        "feed", "ingest_date", "metric", "value", "expected_value",
        F.coalesce(F.abs(F.col("value") - F.col("expected_value")) > F.col("spread") * deviations + 0.000001, F.lit(False)).alias("is_anomaly"))


def monitor_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """The daily metrics of all feeds, each from its own first day to the last day of any, with unusual ones flagged."""
    spans = {name: bronze.agg(F.min("ingest_date"), F.max("ingest_date")).first() for name, bronze in feeds.items()}
    last = max((span[1] for span in spans.values() if span[1]), default=None)
    every = None
    for name, bronze in feeds.items():
        metrics = daily_metrics(bronze, name, spans[name][0], last)
        every = metrics if every is None else every.unionByName(metrics)
    return flag_unusual(every)


def feed_anomaly_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing or repeated loads, and unusual row counts or shares of NULLs, for every landed feed and day."""
    return monitor_feeds({table: read_bronze(spark, sf_dir, feed) for feed, table in TABLES.items()})


# -- from the summary back to the files --------------------------------------------------

def trace_summary(campaigns: DataFrame, advertisers: DataFrame, performance: DataFrame) -> DataFrame:
    """The source files and loads behind each campaign of the summary, from the three bronze feeds.

    Facts are counted by campaign and load first. The first of these rows also
    brings the campaign's own source and its advertiser's, so that everything
    happens in one shuffle by campaign.
    """
    source = F.struct(F.col("_source_file").alias("source_file"), F.col(TS).alias("loaded_at")).alias("source")
    without = lambda bronze: bronze.drop("_batch_id", "ingest_date")
    facts = (cleaning.latest_performance(without(performance), lineage=True).filter(cleaning.performance_is_valid())
             .select("campaign_id", "cost", "revenue", source).groupBy("campaign_id", "source")
             .agg(F.count("*").alias("row_count"), F.sum("cost").alias("cost_usd"), F.sum("revenue").alias("revenue_usd")))
    owners = cleaning.latest_advertisers(without(advertisers), lineage=True).select("advertiser_id", source.alias("advertiser_source"))
    named = (cleaning.latest_campaigns(without(campaigns), lineage=True).select("campaign_id", "advertiser_id", source.alias("campaign_source"))
             .join(owners, "advertiser_id").drop("advertiser_id"))
    leads = F.row_number().over(Window.partitionBy("campaign_id").orderBy("source")) == 1

    def row(feed: str, origin: str, *numbers):
        kinds = {"row_count": "bigint", "cost_usd": "decimal(20,2)", "revenue_usd": "decimal(20,2)"}
        return F.struct(F.lit(feed).alias("feed"), F.col(f"{origin}.source_file").alias("source_file"), F.col(f"{origin}.loaded_at").alias("loaded_at"),
                        *[n.cast(kind).alias(c) for n, (c, kind) in zip(numbers, kinds.items())])

    one = (F.lit(1), F.lit(0), F.lit(0))
    rows = F.array_compact(F.array(row("performance", "source", F.col("row_count"), F.col("cost_usd"), F.col("revenue_usd")),
                                   F.when(F.col("leads"), row("campaigns", "campaign_source", *one)),
                                   F.when(F.col("leads"), row("advertisers", "advertiser_source", *one))))
    return facts.withColumn("leads", leads).join(named, "campaign_id").select("campaign_id", F.explode(rows).alias("r")).select("campaign_id", "r.*")


def summary_source_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which files and loads each campaign's row in the summary was made from."""
    return trace_summary(*[read_bronze(spark, sf_dir, feed) for feed in ("campaigns", "advertisers", "performance")])


# -- the same jobs in DuckDB SQL ---------------------------------------------------------

def _metrics_sql(table: str, columns: list[str]) -> str:
    shares = "".join(f" UNION ALL SELECT '{table}', ingest_date, 'null_percent:{c}', 100.0::DOUBLE * (count(*) - count({c})) / count(*) "
                     f"FROM {table} GROUP BY ingest_date" for c in columns)
    return (f"SELECT '{table}' AS feed, d::DATE AS ingest_date, m AS metric, CAST(CASE m WHEN 'loads' THEN count(DISTINCT _batch_id) "
            f"ELSE count(_batch_id) END AS DOUBLE) AS value FROM (SELECT unnest(generate_series((SELECT min(ingest_date) FROM {table})::TIMESTAMP, "
            f"(SELECT b FROM ends)::TIMESTAMP, INTERVAL 1 DAY)) AS d) CROSS JOIN (VALUES ('loads'), ('rows')) AS v(m) "
            f"LEFT JOIN {table} ON ingest_date = d::DATE GROUP BY d, m{shares}")


FEED_ANOMALY_MONITOR_SQL = (
    "WITH ends AS (SELECT max(d) AS b FROM (" + " UNION ALL ".join(f"SELECT max(ingest_date) AS d FROM {table}" for table in TABLES.values()) + ")), "
    "m AS (" + " UNION ALL ".join(_metrics_sql(table, FEED_COLUMNS[feed]) for feed, table in TABLES.items()) + "), "
    "w AS (SELECT *, count(*) OVER b AS n, avg(value) OVER b AS mean, stddev_samp(value) OVER b AS spread FROM m "
    f"WINDOW b AS (PARTITION BY feed, metric ORDER BY ingest_date ROWS BETWEEN {USUAL_DAYS} PRECEDING AND 1 PRECEDING)) "
    f"SELECT feed, ingest_date, metric, value, CASE WHEN n = {USUAL_DAYS} THEN mean END, "
    f"n = {USUAL_DAYS} AND abs(value - mean) > {DEVIATIONS} * spread + 0.000001 FROM w")


def _kept_sql(table: str, key: str, typed: list[str], order: list[str]) -> str:
    return dedup_sql(table, key, typed, [*order, "_source_file"], True)


SUMMARY_SOURCE_LINEAGE_SQL = (
    f"WITH c AS ({_kept_sql('campaign_loads', 'campaign_id', CAMPAIGN_TYPED, CAMPAIGN_ORDER)}), "
    f"a AS ({_kept_sql('advertiser_loads', 'advertiser_id', ADVERTISER_TYPED, ADVERTISER_ORDER)}), "
    f"p AS (SELECT * FROM ({_kept_sql('performance_loads', 'performance_id', PERFORMANCE_TYPED, PERFORMANCE_ORDER)}) WHERE {PERFORMANCE_VALID_SQL}), "
    "s AS (SELECT c.*, a._source_file AS a_file, a._ingestion_timestamp AS a_at FROM c JOIN a USING (advertiser_id) "
    "WHERE campaign_id IN (SELECT campaign_id FROM p)) "
    "SELECT campaign_id, 'campaigns', _source_file, _ingestion_timestamp::TIMESTAMP, 1, 0, 0 FROM s "
    "UNION ALL SELECT campaign_id, 'advertisers', a_file, a_at::TIMESTAMP, 1, 0, 0 FROM s "
    "UNION ALL SELECT campaign_id, 'performance', _source_file, _ingestion_timestamp::TIMESTAMP, count(*), sum(cost), sum(revenue) "
    "FROM p WHERE campaign_id IN (SELECT campaign_id FROM s) GROUP BY ALL")
