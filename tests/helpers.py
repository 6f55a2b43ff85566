"""Builders for small bronze tables used by the tests."""

from __future__ import annotations

import datetime as dt

from admart.sources.schemas import bronze_ddl

EPOCH = dt.datetime(2024, 1, 2, 2, 0, 0)


def stamp(load: int) -> dt.datetime:
    """The stamp of the n-th daily load."""
    return EPOCH + dt.timedelta(days=load)


def bronze(spark, feed: str, rows: list[tuple]):
    """Bronze rows: business columns as strings followed by the load number."""
    out = []
    for *business, load in rows:
        ts = stamp(load)
        out.append((*business, ts, f"{feed}_export_{ts:%Y%m%d}.csv", f"{ts:%Y%m%d_%H%M%S}", ts.date()))
    return spark.createDataFrame(out, bronze_ddl(feed))
