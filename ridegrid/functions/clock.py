"""UTC date and time functions for epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.parameters import WINDOW_SECONDS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Values must be exactly representable as doubles."""
    return F.floor(dividend / divisor)


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    return truncating_div(
        F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)), SECONDS_PER_HOUR
    ).cast("int")


def utc_weekday(epoch_seconds: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(epoch_seconds)) + 1


def is_weekend(epoch_seconds: Column) -> Column:
    return utc_weekday(epoch_seconds) >= 6


def calendar_slot(epoch_seconds: Column, unit: str) -> Column:
    """Extract the ``month``, ``month_day``, ``weekday`` or ``hour`` from an epoch time."""
    match unit:
        case "month":
            return F.month(utc_date(epoch_seconds))
        case "month_day":
            return F.dayofmonth(utc_date(epoch_seconds))
        case "weekday":
            return utc_weekday(epoch_seconds)
        case "hour":
            return utc_hour(epoch_seconds)
    raise ValueError(f"unknown calendar unit {unit!r}")


def window_start(
    timestamp: Column | str, window_seconds: int = WINDOW_SECONDS
) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a timestamp."""
    return F.timestamp_seconds(
        floor_div(F.unix_seconds(timestamp), window_seconds) * window_seconds
    )


def is_clock_behind(
    device_ms: Column, arrival: Column, max_skew_seconds: int
) -> Column:
    """Check whether a device time is more than ``max_skew_seconds`` before the arrival time.

    A faulty device clock can report any 64-bit value, so ``device_ms`` is only used in comparisons
    to avoid arithmetic overflow.
    """
    arrival_ms_rounded_up = floor_div(F.unix_micros(arrival) + 999, 1000)
    return device_ms < arrival_ms_rounded_up - max_skew_seconds * 1000


def is_clock_ahead(device_ms: Column, arrival: Column, max_skew_seconds: int) -> Column:
    """Check whether a device time is more than ``max_skew_seconds`` after the arrival time."""
    return device_ms > F.unix_millis(arrival) + max_skew_seconds * 1000


def is_clock_within(
    device_ms: Column, arrival: Column, max_skew_seconds: int
) -> Column:
    """Check whether a device time is within ``max_skew_seconds`` of the arrival time, inclusive."""
    return ~(
        is_clock_behind(device_ms, arrival, max_skew_seconds)
        | is_clock_ahead(device_ms, arrival, max_skew_seconds)
    )
