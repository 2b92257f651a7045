"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

from sunledger.functions.text import as_column

MICROS_PER_DAY = 86_400_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (as_column(timestamp) - expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000
    ).cast("bigint")


def from_epoch_micros(microseconds: int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of `to_epoch_micros`."""
    return expr(f"{_EPOCH} + INTERVAL {microseconds} MICROSECONDS")


def to_event_time(timestamp: Column | str) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC and convert it to TIMESTAMP, the only type Spark watermarks accept."""
    return timestamp_micros(to_epoch_micros(timestamp))


def duration_to_micros(duration: datetime.timedelta) -> int:
    return duration // datetime.timedelta(microseconds=1)


def to_interval_string(duration: datetime.timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration_to_micros(duration)} microseconds"
