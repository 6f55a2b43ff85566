"""Bronze to silver: typing, dedup, validation and standardisation.

Each feed goes through the same chain: cast the raw strings, keep the newest
version of each key, then validate (performance only) or trim (campaigns and
advertisers), and stamp the processing time. Dedup comes before validation,
so a key whose newest version is invalid disappears even if an older version
was valid: a correction always wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.functions import casting as C
from admart.operators.dedup import TS, dedup_latest

MEASURES = ["impressions", "clicks", "conversions", "cost", "revenue"]
LINEAGE = ["_ingestion_timestamp", "_source_file", "_batch_id", "ingest_date"]


def stamp(at: dt.datetime | str | Column) -> Column:
    """A processing timestamp literal (UTC)."""
    if isinstance(at, Column):
        return at
    return F.lit(str(at)).cast("timestamp")


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE if c in df.columns]


# -- typing ----------------------------------------------------------------------------

# How silver types the columns of each feed; all others stay text.
PERFORMANCE_TYPES = {"performance_id": C.to_int, "campaign_id": C.to_int, "date": C.to_strict_date,
                     "impressions": C.to_bigint, "clicks": C.to_bigint, "conversions": C.to_bigint,
                     "cost": C.to_money, "revenue": C.to_money}
CAMPAIGN_TYPES = {"campaign_id": C.to_int, "advertiser_id": C.to_int, "start_date": C.to_lenient_date,
                  "end_date": C.to_lenient_date, "budget_daily": C.to_money, "budget_total": C.to_money}
ADVERTISER_TYPES = {"advertiser_id": C.to_int}

PERFORMANCE_COLUMNS = ["performance_id", "campaign_id", "date"] + MEASURES
CAMPAIGN_COLUMNS = ["campaign_id", "advertiser_id", "campaign_name", "campaign_type", "status",
                    "objective", "start_date", "end_date", "budget_daily", "budget_total"]
ADVERTISER_COLUMNS = ["advertiser_id", "advertiser_name", "industry", "country", "account_manager"]


def _typed(bronze: DataFrame, columns: list[str], types: dict) -> DataFrame:
    return bronze.select(*[types.get(c, F.col)(c).alias(c) for c in columns], *_lineage(bronze))


def type_performance(bronze: DataFrame) -> DataFrame:
    """Typed performance columns followed by the bronze lineage."""
    return _typed(bronze, PERFORMANCE_COLUMNS, PERFORMANCE_TYPES)


def type_campaigns(bronze: DataFrame) -> DataFrame:
    """Typed campaign columns (text untouched) followed by the bronze lineage."""
    return _typed(bronze, CAMPAIGN_COLUMNS, CAMPAIGN_TYPES)


def type_advertisers(bronze: DataFrame) -> DataFrame:
    """Typed advertiser key, text untouched, followed by the bronze lineage."""
    return _typed(bronze, ADVERTISER_COLUMNS, ADVERTISER_TYPES)


def typing_losses(bronze: DataFrame, feed: str, types: dict) -> DataFrame:
    """Per typed column of a feed: NULL values, filled values that typing loses, when, and the commonest of them.

    Values are counted by column before the columns' own totals, so a value that
    is lost in many rows reaches the second step as one. Every column has a row.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("empty"),
                               F.when(cast(c).isNull(), F.col(c)).alias("lost")) for c, cast in types.items()])
    counts = (bronze.select(TS, F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.empty", "cell.lost")
              .agg(F.count("*").alias("n"), F.min(TS).alias("first"), F.max(TS).alias("last")))
    lost = F.col("lost").isNotNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("empty"), F.col("n"))).alias("null_values"),
        F.sum(F.when(lost, F.col("n"))).alias("lost_values"), F.min(F.when(lost, F.col("first"))).alias("first_lost_at"),
        F.max(F.when(lost, F.col("last"))).alias("last_lost_at"),
        F.min(F.when(lost, F.struct(-F.col("n"), F.col("lost").alias("value"))))["value"].alias("commonest_lost_value"))
    names = bronze.sparkSession.createDataFrame([(c,) for c in types], "column_name string")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return names.join(totals, "column_name", "left").select(
        F.lit(feed).alias("feed"), "column_name", number("total_rows"), number("null_values"), number("lost_values"),
        "first_lost_at", "last_lost_at", "commonest_lost_value")


def _dedup(typed: DataFrame, key: str, business: list[str], count_as: str | None = None,
           lineage: bool = False) -> DataFrame:
    """Newest version per typed key; ties on the business columns, then lineage.

    Lineage columns ride through the shuffle only when asked for: fields inside
    the winning struct cannot be pruned by the optimizer afterwards.
    """
    extra = [c for c in _lineage(typed) if c != TS] if lineage else []
    ordered = typed.select(key, TS, *[c for c in business if c != key], *extra)
    return dedup_latest(ordered, key, count_as=count_as)


def latest_performance(bronze: DataFrame, count_as: str | None = None, lineage: bool = False) -> DataFrame:
    """Typed, deduplicated but not yet validated performance rows."""
    return _dedup(type_performance(bronze), "performance_id", PERFORMANCE_COLUMNS, count_as, lineage)


def latest_campaigns(bronze: DataFrame, count_as: str | None = None, lineage: bool = False) -> DataFrame:
    return _dedup(type_campaigns(bronze), "campaign_id", CAMPAIGN_COLUMNS, count_as, lineage)


def latest_advertisers(bronze: DataFrame, count_as: str | None = None, lineage: bool = False) -> DataFrame:
    return _dedup(type_advertisers(bronze), "advertiser_id", ADVERTISER_COLUMNS, count_as, lineage)


# -- validation ------------------------------------------------------------------------

def performance_is_valid() -> Column:
    """Row rule of silver performance; NULL comparisons count as invalid."""
    present = [F.col(c).isNotNull() for c in ["performance_id", "campaign_id", "date"] + MEASURES]
    rule = present[0]
    for p in present[1:]:
        rule = rule & p
    for m in MEASURES:
        rule = rule & (F.col(m) >= 0)
    rule = rule & (F.col("clicks") <= F.col("impressions")) & (F.col("conversions") <= F.col("clicks"))
    return F.coalesce(rule, F.lit(False))


def performance_reject_reasons() -> Column:
    """Why a deduplicated row fails validation, in a fixed order; empty when it passes."""
    def flag(cond: Column, reason: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))

    any_null = F.lit(False)
    any_negative = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(m).isNull()
        any_negative = any_negative | F.coalesce(F.col(m) < 0, F.lit(False))
    return F.array_compact(F.array(
        flag(F.col("performance_id").isNull(), "null_performance_id"),
        flag(F.col("campaign_id").isNull(), "null_campaign_id"),
        flag(F.col("date").isNull(), "null_date"),
        flag(any_null, "null_measure"),
        flag(any_negative, "negative_measure"),
        flag(F.col("clicks") > F.col("impressions"), "clicks_gt_impressions"),
        flag(F.col("conversions") > F.col("clicks"), "conversions_gt_clicks"),
    ))


# -- the three silver tables -----------------------------------------------------------

def clean_performance(bronze: DataFrame, at) -> DataFrame:
    """One current valid row per performance id."""
    latest = latest_performance(bronze)
    return (latest.filter(performance_is_valid())
            .select(*PERFORMANCE_COLUMNS, stamp(at).alias("_silver_processed_at")))


def performance_rejects(bronze: DataFrame) -> DataFrame:
    """Deduplicated rows that validation rejects, each with its reasons."""
    latest = latest_performance(bronze)
    return (latest.filter(~performance_is_valid())
            .select(*PERFORMANCE_COLUMNS, performance_reject_reasons().alias("reasons")))


def standardize_campaigns(latest: DataFrame) -> DataFrame:
    """Trim spaces from the campaign text columns; case is kept."""
    return latest.withColumns({c: C.strip_spaces(c) for c in
                               ["campaign_name", "campaign_type", "status", "objective"]})


def clean_campaigns(bronze: DataFrame, at, keep_lineage: bool = False) -> DataFrame:
    """One current row per campaign id, trimmed; nothing is filtered."""
    latest = standardize_campaigns(latest_campaigns(bronze, lineage=keep_lineage))
    extra = _lineage(latest) if keep_lineage else []
    return latest.select(*CAMPAIGN_COLUMNS, stamp(at).alias("_silver_processed_at"), *extra)


def standardize_advertisers(latest: DataFrame) -> DataFrame:
    """Trim the name; trim and upper-case industry and country; keep the manager as sent."""
    return latest.withColumns({
        "advertiser_name": C.strip_spaces("advertiser_name"),
        "industry": F.upper(C.strip_spaces("industry")),
        "country": F.upper(C.strip_spaces("country")),
    })


def clean_advertisers(bronze: DataFrame, at, keep_lineage: bool = False) -> DataFrame:
    """One current row per advertiser id, standardised; nothing is filtered."""
    latest = standardize_advertisers(latest_advertisers(bronze, lineage=keep_lineage))
    extra = _lineage(latest) if keep_lineage else []
    return latest.select(*ADVERTISER_COLUMNS, stamp(at).alias("_silver_processed_at"), *extra)


# -- stage counts ----------------------------------------------------------------------

def stage_counts(table_name: str, latest_with_counts: DataFrame, valid: Column | None) -> DataFrame:
    """Rows in, after dedup and after validation, from one deduplicated pass.

    ``latest_with_counts`` carries the number of bronze rows behind each kept
    row in ``_rows``, so the whole report needs a single scan of bronze.
    """
    is_valid = valid if valid is not None else F.lit(True)
    return latest_with_counts.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.count_if(is_valid).alias("rows_valid"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows_in",
        "rows_after_dedup",
        (F.col("rows_in") - F.col("rows_after_dedup")).alias("duplicates_removed"),
        "rows_valid",
        (F.col("rows_after_dedup") - F.col("rows_valid")).alias("rows_invalid"),
    )
