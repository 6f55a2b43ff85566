"""Campaign flight rules evaluated as of a given date.

The date is always an argument; nothing reads the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def campaign_duration(start: Column | str, end: Column | str) -> Column:
    """Days from start to end; zero or negative for same-day or reversed flights."""
    return F.datediff(_col(end), _col(start))


def campaign_state(status: Column | str, start: Column | str, end: Column | str,
                   as_of: dt.date | str | Column) -> Column:
    """Lifecycle state, case-sensitive.

    'Active' becomes 'Running' inside the flight (both ends included),
    'Scheduled' before it and 'Ended' after it. One flight date may be enough
    to tell: without a start, an 'Active' campaign is 'Ended' after its end;
    without an end, it is 'Scheduled' before its start. 'Paused', 'Completed'
    and 'Draft' pass through; everything else is 'Unknown'.
    """
    s, b, e, d = _col(status), _col(start), _col(end), _date(as_of)
    active = s == "Active"
    return (F.when(active & (b <= d) & (d <= e), F.lit("Running"))
            .when(active & (d < b), F.lit("Scheduled"))
            .when(active & (d > e), F.lit("Ended"))
            .when(s.isin("Paused", "Completed", "Draft"), s)
            .otherwise(F.lit("Unknown")))


def is_currently_active(start: Column | str, end: Column | str, as_of: dt.date | str | Column) -> Column:
    """Inside the flight, whatever the status; false when a date is missing."""
    b, e, d = _col(start), _col(end), _date(as_of)
    return F.coalesce((b <= d) & (d <= e), F.lit(False))


def has_ended(end: Column | str, as_of: dt.date | str | Column) -> Column:
    """After the flight's end; false when the end is missing."""
    return F.coalesce(_date(as_of) > _col(end), F.lit(False))


def expected_daily_spend(total: Column | str, daily: Column | str, duration_days: Column | str) -> Column:
    """Total budget spread over the flight, or the daily budget for same-day or reversed flights."""
    t, dly, days = _col(total), _col(daily), _col(duration_days)
    return F.when(days > 0, t.cast("double") / days.cast("double")).otherwise(dly.cast("double"))
