"""Instants and durations in the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two instants, each first cut to the second, as DOUBLE.

    00:00:00.9 to 00:00:01.1 gives 1.0. NULL in either gives NULL.
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)).cast("double")


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO-8601 text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for an instant passed in by the caller."""
    return F.lit(utc_instant(value)).cast("timestamp")


def lookback(now: dt.datetime | str, window: dt.timedelta) -> Column:
    """The instant ``window`` before ``now``, as a TIMESTAMP literal."""
    return instant_lit(utc_instant(now) - window)
