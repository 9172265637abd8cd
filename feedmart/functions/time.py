"""Calendar expressions that read instants in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_instant(text: str) -> Column:
    """Literal instant given as 'YYYY-MM-DD HH:MM[:SS]' in UTC."""
    value = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def day_start_utc(date_col: Column) -> Column:
    """Instant of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(date_col).cast("long") * F.lit(MICROS_PER_DAY))


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in hours."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))
