"""Scalar column helpers: ratios and UTC time buckets.

Time buckets use epoch arithmetic on microseconds, so they are whole UTC hours,
days and minutes whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as an unrounded double; NULL in, or a zero divisor, gives NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def floor_micros(ts: Column | str, step_micros: int) -> Column:
    """Start of the step-sized UTC bucket holding ts, as epoch microseconds."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return us - F.pmod(us, F.lit(step_micros))


def utc_hour(ts: Column | str) -> Column:
    """ts truncated to the whole UTC hour (a timestamp)."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date((floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))
