"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)


def utc_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), utc_literal(_EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, the unit of time-based checkpoints."""
    return seconds_between(utc_literal(_EPOCH), timestamp)


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
