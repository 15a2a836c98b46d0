"""Time building blocks.  All of them assume a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How trade lines write their date and time of day.
TRADE_TS_FORMAT = "MM/dd/yy H:mm"

# ISO-8601 instant in UTC, whole seconds.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_trade_ts(date: Column, time: Column, fmt: str = TRADE_TS_FORMAT) -> Column:
    """Trade date and time of day as a timestamp; null when unreadable."""
    return F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit(fmt))


def iso_instant(ts: Column) -> Column:
    return F.date_format(ts, ISO_INSTANT_FORMAT)


def seconds(interval: str | int | float) -> int:
    """Length of '30 seconds', '5 minutes', '1 hour' or a number, in whole seconds."""
    if isinstance(interval, (int, float)):
        return int(interval)
    value, unit = interval.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(value) * scale)


def floor_to(ts: Column, step_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``step_seconds`` since the epoch."""
    step_us = step_seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
