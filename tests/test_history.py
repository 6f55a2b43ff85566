import datetime as dt

import pytest
from pyspark.sql import functions as F

from admart.operators import cleaning
from admart.operators import history as H
from admart.plans.history import month_starts, run_snapshots, take_snapshot
from admart.sources.lake import Lake
from tests.helpers import bronze, stamp

# Made-up campaign loads for the test: an update, an unchanged rerun, a status flip
# back and forth, a second campaign appearing late and a NULL key.
CAMPAIGNS = [
    ("1", "3", "A", "Search", "Active", "Sales", "2024-01-01", "2024-12-31", "100", "1000", 0),
    ("1", "3", "A", "Search", "Paused", "Sales", "2024-01-01", "2024-12-31", "100", "1000", 2),
    ("1", "3", "A", "Search", "Paused", "Sales", "2024-01-01", "2024-12-31", "100", "1000", 3),
    ("1", "3", "A", "Search", "Active", "Sales", "2024-01-01", "2024-12-31", "150", None, 5),
    ("2", "3", "B", "Video", "Draft", None, "2024-02-01", "2024-03-01", "10", "100", 4),
    (None, "3", "C", "Video", "Draft", None, None, None, None, None, 1),
]
COLS = cleaning.CAMPAIGN_COLUMNS


def _history(spark):
    typed = cleaning.type_campaigns(bronze(spark, "campaigns", CAMPAIGNS))
    return H.history_from_loads(typed, "campaign_id", COLS, cleaning.standardize_campaigns)


def test_one_version_per_key_and_load(spark):
    rows = _history(spark).orderBy("campaign_id", "valid_from").collect()
    assert [(r["campaign_id"], r["valid_from"], r["valid_to"]) for r in rows] == [
        (1, stamp(0), stamp(2)), (1, stamp(2), stamp(3)), (1, stamp(3), stamp(5)), (1, stamp(5), None),
        (2, stamp(4), None)]


def test_history_equals_a_snapshot_after_every_load(spark):
    """Brute force: run the merge after each load over the rows landed so far."""
    b = bronze(spark, "campaigns", CAMPAIGNS)
    history = None
    for load in sorted({r[-1] for r in CAMPAIGNS}):
        landed = b.filter(F.col("_ingestion_timestamp") <= F.lit(stamp(load)))
        silver = cleaning.clean_campaigns(landed, stamp(load), keep_lineage=True).filter("campaign_id IS NOT NULL")
        source = silver.select(*COLS, F.col("_ingestion_timestamp").alias("updated_at"))
        history = H.scd2_merge(history, source, "campaign_id", stamp(load), invalidate_hard_deletes=True)
        history = spark.createDataFrame(history.collect(), history.schema)
    expected = sorted(tuple(r) for r in _history(spark).collect())
    assert sorted(tuple(r) for r in history.select(*_history(spark).columns).collect()) == expected


def test_hard_delete_and_return_leave_no_overlap(spark):
    schema = "k int, v string, updated_at timestamp"
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    h = H.scd2_merge(None, spark.createDataFrame([(1, "a", t[0])], schema), "k", t[0])
    h = H.scd2_merge(h, spark.createDataFrame([(1, "b", t[1])], schema), "k", t[1])
    h = H.scd2_merge(h, spark.createDataFrame([], schema), "k", t[2])
    h = H.scd2_merge(h, spark.createDataFrame([(1, "b", t[1])], schema), "k", t[3])
    got = sorted((r["valid_from"], r["valid_to"]) for r in h.collect())
    assert got == [(t[0], t[1]), (t[1], t[2]), (t[2], None)]
    h2 = H.scd2_merge(h.filter("valid_to IS NOT NULL"), spark.createDataFrame([(1, "b", t[3])], schema), "k", t[3])
    assert sorted((r["valid_from"], r["valid_to"]) for r in h2.collect())[-1] == (t[3], None)


def test_equal_or_older_stamp_changes_nothing(spark):
    schema = "k int, v string, updated_at timestamp"
    t = dt.datetime(2024, 1, 5)
    h = H.scd2_merge(None, spark.createDataFrame([(1, "a", t)], schema), "k", t)
    again = H.scd2_merge(h, spark.createDataFrame([(1, "z", t), ], schema), "k", t)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in h.collect()]


def test_as_of_is_half_open(spark):
    h = _history(spark)
    at_change = H.as_of(h, stamp(2)).filter("campaign_id = 1").first()
    assert at_change["status"] == "Paused" and at_change["valid_from"] == stamp(2)
    assert H.as_of(h, stamp(0) - dt.timedelta(seconds=1)).count() == 0


def test_attribute_changes(spark):
    changes = H.attribute_changes(_history(spark), "campaign_id", ["status", "budget_daily", "budget_total"])
    got = sorted((r["changed_at"], r["column_name"], r["old_value"], r["new_value"]) for r in changes.collect())
    assert got == [(stamp(2), "status", "Active", "Paused"), (stamp(5), "budget_daily", "100.00", "150.00"),
                   (stamp(5), "budget_total", "1000.00", None), (stamp(5), "status", "Paused", "Active")]


def test_ranges_never_invert_and_repeated_keys_are_rejected(spark):
    t = [stamp(k) for k in range(9)]
    schema = "k int, name string, updated_at timestamp"
    snap = lambda rows: spark.createDataFrame(rows, schema)
    h = H.scd2_merge(None, snap([(1, "a", t[0])]), "k", t[0])
    h = H.scd2_merge(h, snap([]), "k", t[5])  # deleted
    h = H.scd2_merge(h, snap([(1, "a", t[1])]), "k", t[6])  # back, open from the close at t5
    h = H.scd2_merge(h, snap([(1, "b", t[3])]), "k", t[7])  # a late change, dated before that
    rows = sorted((r.valid_from, r.valid_to or t[8], r.name) for r in h.collect())
    assert all(a <= b for a, b, _ in rows) and rows[-1][2] == "b"
    assert [r.name for r in H.as_of(h, t[6]).collect()] == ["b"]
    with pytest.raises(ValueError):
        H.scd2_merge(h, snap([(1, "b", t[3]), (1, "c", t[3])]), "k", t[8])


def test_snapshots_update_a_stored_history(spark, scratch):
    t = [stamp(k) for k in range(5)]
    lake = Lake(spark, scratch)
    snap = lambda rows, at: take_snapshot(lake, "names", spark.createDataFrame(rows, "k int, name string, updated_at timestamp"), "k", at)
    snap([(1, "a", t[0]), (2, "x", t[0])], t[0])
    snap([(1, "b", t[1])], t[2])  # 1 changed, 2 is gone
    snap([(1, "b", t[1]), (2, "x", t[0])], t[3])  # 2 is back
    assert sorted((r.k, r.name, r.valid_from, r.valid_to or t[4]) for r in lake.read("names").collect()) == [
        (1, "a", t[0], t[1]), (1, "b", t[1], t[4]), (2, "x", t[0], t[2]), (2, "x", t[2], t[4])]


def test_monthly_runs_close_vanished_campaigns_and_reopen_them(spark, scratch):
    """Campaign 1 is loaded in January and again in late March; 2 changes twice between two runs and stays."""
    row = lambda c, status, load: (c, "3", "A", "Search", status, "Sales", None, None, "1", "1", load)
    loads = bronze(spark, "campaigns", [row("1", "Active", 8), row("1", "Active", 78), row("2", "Draft", 9), row("2", "Active", 40), row("2", "Paused", 41),
                                        row("2", "Paused", 70), row(None, "Draft", 70)])
    runs = month_starts(stamp(8), stamp(78))
    assert runs == [dt.datetime(2024, m, 1) for m in (2, 3, 4)]
    got = sorted((r.campaign_id, r.status, r.valid_from, r.valid_to or "open") for r in run_snapshots(Lake(spark, scratch), "h", loads, runs).collect())
    assert got == [(1, "Active", stamp(8), runs[1]), (1, "Active", stamp(78), "open"),
                   (2, "Draft", stamp(9), stamp(41)), (2, "Paused", stamp(41), stamp(70)), (2, "Paused", stamp(70), "open")]
    assert month_starts(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) == [dt.datetime(2024, 1, 1)]


def test_days_in_status_add_up(spark):
    """A rerun and a budget change start no new spell; a return to an earlier status does."""
    until = stamp(10)
    got = sorted((r.campaign_id, r.status, r.spells, r.days_in_status) for r in H.time_in_status(_history(spark), "campaign_id", "status", until).collect())
    assert got == [(1, "Active", 2, 7.0), (1, "Paused", 1, 3.0), (2, "Draft", 1, 6.0)]
    blank = spark.createDataFrame([(1, None, stamp(0), stamp(1)), (1, None, stamp(1), stamp(2)), (1, "x", stamp(2), None)],
                                  "k int, s string, valid_from timestamp, valid_to timestamp")
    assert sorted((r.s or "", r.spells) for r in H.time_in_status(blank, "k", "s", until).collect()) == [("", 1), ("x", 1)]
