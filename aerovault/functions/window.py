"""The trailing report window: rows at or after ``as_of - days``, with no upper bound."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time the dashboard jobs use when none is given: the snapshot time of the source.
DEFAULT_AS_OF = "2026-06-01 00:00:00"


def window_start(as_of: str | dt.datetime, days: int) -> dt.datetime:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of - dt.timedelta(days=days)


def in_window(ts: Column, as_of: str | dt.datetime, days: int) -> Column:
    """True where ``ts`` is at or after the window start.

    The bound is a literal, so Catalyst folds it and pushes the filter to the Parquet scan.
    """
    start = window_start(as_of, days)
    return ts >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in the (UTC) session time zone."""
    return F.to_date(ts)


def sql_window_start(as_of: str | dt.datetime, days: int) -> str:
    """The window start as UTC timestamp text, for reference SQL."""
    return window_start(as_of, days).strftime("%Y-%m-%d %H:%M:%S") + "+00"
