"""Every job that also has a DuckDB formulation returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import inspect

import pytest

from admart.plans import (features, gold, history, incremental, medallion, monitoring, past_states, quality, refresh, reports,
                          silver, upkeep)
from tests.compare import compare_query, duck_connection

MODULES = [silver, gold, quality, reports, history, incremental, medallion, upkeep, past_states, features, refresh, monitoring]


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_its_sql(spark, data_dir, job, sql):
    sf_dir = f"{data_dir}/sf0.01"
    assert compare_query(job(spark, sf_dir), duck_connection(sf_dir), sql) == []


ODD_JOBS = {"silver_clean_performance", "silver_clean_campaigns", "silver_clean_advertisers", "performance_metrics",
            "campaign_performance_summary", "quality_suite", "fact_incremental_replay", "snapshot_campaigns",
            "performance_with_campaign_as_of", "check_table_contract", "segment_performance",
            "summary_incremental_refresh", "campaign_weekly_features", "budget_change_effects", "feed_anomaly_monitor",
            "summary_source_lineage"}


@pytest.mark.parametrize("job, sql", [p for p in _pairs() if p.id in ODD_JOBS])
def test_job_matches_its_sql_on_odd_rows(spark, data_dir, job, sql):
    """The tables with NULLs, repeated rows and repeated keys give the same answers as well."""
    sf_dir = f"{data_dir}/odd"
    assert compare_query(job(spark, sf_dir), duck_connection(sf_dir), sql) == []
