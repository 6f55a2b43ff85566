"""Declarative data-quality checks.

Each ``check_*`` function returns the offending rows as a DataFrame: empty
means pass. A comparison with NULL is never a violation; only the not-null
and table-contract checks look for NULLs.

``quality_suite`` runs a whole list of declared tests and reports one failure
count per test. Row-level tests of one model are evaluated together in a
single aggregate pass (``count_if`` per test), and all models' results are
stacked in one plan, so the suite costs one job rather than one per test.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.functions import kpis as K


def _lit_date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(str(d)).cast("date")


# -- generic column checks ---------------------------------------------------------------

def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                    F.col("count").alias("occurrences")))


def check_not_null(df: DataFrame, model: str, key: str, columns: list[str]) -> DataFrame:
    """One row per (column, offending row); the key is printed as a decimal string."""
    cols = list(columns)
    tagged = df.select(F.col(key).cast("string").alias("row_key"),
                       F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]).alias("_nulls"))
    return (tagged.select("row_key", F.explode(F.array_compact("_nulls")).alias("column_name"))
            .select(F.lit(model).alias("model"), "column_name", "row_key"))


def check_accepted_values(df: DataFrame, model: str, column: str, values: list) -> DataFrame:
    """Values outside the allowed list (exact, case-sensitive), with counts. NULL passes."""
    allowed = [str(v).lower() if isinstance(v, bool) else v for v in values]
    value = F.col(column).cast("string")
    return (df.filter(value.isNotNull() & ~value.isin(allowed)).groupBy(value.alias("value")).count()
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value",
                    F.col("count").alias("occurrences")))


def _bounded(df: DataFrame, model: str, key: str, columns: list[str], bad) -> DataFrame:
    tagged = df.select(F.col(key).cast("bigint").alias("row_key"),
                       F.array(*[F.when(F.coalesce(bad(F.col(c)), F.lit(False)),
                                        F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("double").alias("value")))
                                 for c in columns]).alias("_bad"))
    return (tagged.select("row_key", F.explode(F.array_compact("_bad")).alias("b"))
            .select(F.lit(model).alias("model"), F.col("b.column_name"), "row_key", F.col("b.value")))


def check_non_negative(df: DataFrame, model: str, key: str, columns: list[str]) -> DataFrame:
    """One row per offending row and column with a value below zero."""
    return _bounded(df, model, key, columns, lambda c: c < 0)


def check_percentage(df: DataFrame, model: str, key: str, columns: list[str]) -> DataFrame:
    """One row per offending row and column outside 0 to 100 (both ends pass)."""
    return _bounded(df, model, key, columns, lambda c: (c < 0) | (c > 100))


# -- row-pair and table checks -----------------------------------------------------------

def check_clicks_lte_impressions(df: DataFrame, key: str = "performance_id", clicks: str = "clicks",
                                 impressions: str = "impressions") -> DataFrame:
    return df.filter(F.col(clicks) > F.col(impressions)).select(key, clicks, impressions)


def check_conversions_lte_clicks(df: DataFrame, key: str = "performance_id",
                                 conversions: str = "conversions", clicks: str = "clicks") -> DataFrame:
    return df.filter(F.col(conversions) > F.col(clicks)).select(key, conversions, clicks)


def check_date_order(df: DataFrame, key: str = "campaign_id", start: str = "start_date",
                     end: str = "end_date") -> DataFrame:
    """Rows ending before they start; equal dates pass."""
    return df.filter(F.col(end) < F.col(start)).select(key, start, end)


def check_recency(df: DataFrame, column: str, as_of, days: int) -> DataFrame:
    """One row when the newest date is older than ``as_of - days``; an empty table passes."""
    threshold = F.date_sub(_lit_date(as_of), days)
    newest = df.agg(F.max(column).alias("most_recent_date"))
    return (newest.select("most_recent_date", threshold.alias("threshold_date"))
            .filter(F.col("most_recent_date") < F.col("threshold_date")))


def source_freshness(sources: dict[str, DataFrame], now, column: str = "_silver_processed_at",
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest processed row per source, graded pass / warn / error."""
    now_col = now if isinstance(now, Column) else F.lit(str(now)).cast("timestamp")
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(column).alias("max_loaded_at"))
                     .select(F.lit(name).alias("source"), "max_loaded_at"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    age = (F.unix_micros(now_col) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3600.0 * 1e6)
    return stacked.select(
        "source", "max_loaded_at", age.alias("age_hours"),
        F.when(age <= warn_hours, "pass").when(age <= error_hours, "warn").otherwise("error").alias("status"))


def check_budget_consistency(campaigns: DataFrame) -> DataFrame:
    """Campaigns whose daily budget exceeds their total budget."""
    return (campaigns.filter(F.col("budget_daily") > F.col("budget_total"))
            .select("campaign_id", "campaign_name", F.col("budget_daily").alias("daily_budget_usd"),
                    F.col("budget_total").alias("total_budget_usd")))


def check_active_campaigns_have_performance(campaigns: DataFrame, performance: DataFrame) -> DataFrame:
    """Ids of campaigns with status exactly 'Active' and no performance row."""
    active = campaigns.filter((F.col("status") == "Active") & F.col("campaign_id").isNotNull())
    # Distinct ids are reduced per task before the shuffle, so a hot campaign costs one row per task.
    ids = performance.select("campaign_id").filter(F.col("campaign_id").isNotNull()).distinct()
    return active.select("campaign_id").distinct().join(ids, "campaign_id", "left_anti")


def check_no_future_dates(performance: DataFrame, as_of, column: str = "date") -> DataFrame:
    """Each metric date after ``as_of`` with its row count."""
    return (performance.filter(F.col(column) > _lit_date(as_of)).groupBy(column).count()
            .select(F.col(column).alias("performance_date"), F.col("count").alias("future_records")))


def check_ctr_consistent(metrics: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose stored CTR differs from the recomputed one by more than ``tolerance``."""
    calc = K.rounded_ratio("clicks", "impressions", 4, 100)
    return (metrics.filter(F.col("impressions") > 0)
            .select("performance_id", F.col("ctr_percent").alias("stored_ctr"), calc.alias("calculated_ctr"))
            .withColumn("difference", F.abs(F.col("stored_ctr") - F.col("calculated_ctr")))
            .filter(F.col("difference") > tolerance))


def check_relationships(child: DataFrame, child_name: str, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Non-NULL foreign keys with no parent row, with how many child rows carry each.

    The child side is counted per value first, so the anti-join sees one row per
    value even when one value (a hot campaign) holds a large share of the rows.
    """
    counted = (child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
               .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_column).alias("value")).filter(F.col("value").isNotNull())
    return (counted.join(parents, "value", "left_anti")
            .select(F.lit(child_name).alias("child"), F.lit(column).alias("column_name"),
                    F.col("value").cast("int").alias("value"), "child_rows"))


def table_contract_flags(df: DataFrame, rules: dict) -> DataFrame:
    """``row_key`` plus ``_rules``, the list of warehouse rules each row breaks.

    Repeated keys are found by a partially aggregated count per key and joined
    back, so even a NULL or hot key group never has to fit in one task.
    """
    key = rules["key"]
    repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
    marked = df.join(repeated, key, "left")
    key_broken = F.col(key).isNull() | F.coalesce(F.col("_repeated"), F.lit(False))
    flags = [F.when(key_broken, F.lit("primary_key"))]
    flags += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in rules["not_null"]]
    flags += [F.when(F.char_length(F.col(c)) > n, F.lit(f"length:{c}")) for c, n in rules["lengths"].items()]
    return marked.select(F.col(key).cast("string").alias("row_key"),
                         F.array_compact(F.array(*flags)).alias("_rules"))


def check_table_contract(df: DataFrame, table_name: str, rules: dict) -> DataFrame:
    """One row per (row, broken rule): primary key, NOT NULL or text length in characters."""
    return (table_contract_flags(df, rules)
            .select(F.lit(table_name).alias("table_name"), "row_key", F.explode("_rules").alias("rule")))


def contract_violations(df: DataFrame, rules: dict) -> DataFrame:
    """One row: how many rows break at least one warehouse rule.

    Rows are counted per key, so the table is read once and joined with nothing:
    all rows of a NULL or repeated key count, else those that break another rule.
    """
    key = F.col(rules["key"])
    broken = F.lit(False)
    for c in rules["not_null"]:
        broken = broken | F.col(c).isNull()
    for c, n in rules["lengths"].items():
        broken = broken | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    keys = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(broken).alias("_broken"))
    rows = F.when(F.col("_key").isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.col("_broken"))
    return keys.agg(F.coalesce(F.sum(rows), F.lit(0)).alias("violations"))


def check_positive_budgets(campaigns: DataFrame) -> DataFrame:
    """Campaigns with a budget of zero or less; NULL budgets pass."""
    return (campaigns.filter((F.col("budget_daily") <= 0) | (F.col("budget_total") <= 0))
            .select("campaign_id", "budget_daily", "budget_total"))


def check_grain(fact: DataFrame, keys: tuple[str, str] = ("campaign_id", "performance_date")) -> DataFrame:
    """(campaign, day) pairs held by more than one fact row."""
    a, b = keys
    return (fact.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b)
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def check_layers_populated(layer_counts: DataFrame) -> DataFrame:
    """Tables that hold no rows."""
    return layer_counts.filter(F.col("row_count") == 0).select("layer", "table_name")


# -- the suite ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Test:
    check: str
    model: str
    column: str | None = None
    args: tuple = field(default=())


def _per_test(row: DataFrame, model: str, labels: list[tuple[int, Test]]) -> DataFrame:
    """One row per test from a single row that holds the failures of test i as ``t{i}``."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(t.check).alias("check_name"), F.lit(model).alias("model"),
                 F.lit(t.column).cast("string").alias("column_name"),
                 F.col(f"t{i}").cast("bigint").alias("failures")) for i, t in labels]))
    return row.select(stack.alias("r")).select("r.*")


def suite_for(models: dict[str, DataFrame | None], tests: list[Test], keys: dict[str, str],
              singular: dict[str, tuple[str, DataFrame | None]]) -> DataFrame:
    """One row per declared test: failures and pass / fail.

    ``models`` maps model names to frames (None when the model failed to
    build), ``keys`` gives each model's key column, and ``singular`` maps a
    singular test's name to (model, violations frame).
    """
    schema = "check_name string, model string, column_name string, failures bigint"
    spark = next(df for df in models.values() if df is not None).sparkSession
    parts: list[DataFrame] = []
    by_model: dict[str, list[Test]] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)
    for model, model_tests in by_model.items():
        df = models.get(model)
        if df is None:
            rows = [(t.check, model, t.column, None) for t in model_tests]
            parts.append(spark.createDataFrame(rows, schema))
            continue
        aggs, labels, odd = [], [], []
        for i, t in enumerate(model_tests):
            c = F.col(t.column) if t.column else None
            if t.check == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"t{i}"))
            elif t.check == "is_non_negative":
                aggs.append(F.count_if(F.coalesce(c < 0, F.lit(False))).alias(f"t{i}"))
            elif t.check == "is_percentage":
                aggs.append(F.count_if(F.coalesce((c < 0) | (c > 100), F.lit(False))).alias(f"t{i}"))
            elif t.check == "accepted_values":
                allowed = [str(v).lower() if isinstance(v, bool) else v for v in t.args]
                s = c.cast("string")
                odd.append((i, t, F.when(s.isNotNull() & ~s.isin(allowed), s)))
                continue
            elif t.check == "clicks_lte_impressions":
                aggs.append(F.count_if(F.coalesce(F.col("clicks") > F.col("impressions"), F.lit(False)))
                            .alias(f"t{i}"))
            elif t.check == "conversions_lte_clicks":
                aggs.append(F.count_if(F.coalesce(F.col("conversions") > F.col("clicks"), F.lit(False)))
                            .alias(f"t{i}"))
            elif t.check == "unique":
                dup = (df.filter(c.isNotNull()).groupBy(c).count().filter("count > 1")
                       .agg(F.count(F.lit(1)).alias("failures")))
                parts.append(dup.select(F.lit("unique").alias("check_name"), F.lit(model).alias("model"),
                                        F.lit(t.column).alias("column_name"), "failures"))
                continue
            else:
                raise ValueError(f"unknown check {t.check}")
            labels.append((i, t))
        distinct = [F.count_distinct(value).alias(f"t{i}") for i, _, value in odd]
        if len(odd) > 1:
            # Distinct counts over several columns copy every row for each of them: only rows with an odd value go there.
            has_odd = F.coalesce(*[value for _, _, value in odd]).isNotNull()
            parts.append(_per_test(df.filter(has_odd).agg(*distinct), model, [(i, t) for i, t, _ in odd]))
        else:
            aggs += distinct
            labels += [(i, t) for i, t, _ in odd]
        if aggs:
            parts.append(_per_test(df.agg(*aggs), model, labels))
    for name, (model, violations) in singular.items():
        if violations is None:
            parts.append(spark.createDataFrame([(name, model, None, None)], schema))
        else:
            parts.append(violations.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(name).alias("check_name"), F.lit(model).alias("model"),
                                 F.lit(None).cast("string").alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "model", "column_name", F.col("failures").cast("bigint"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))

