"""Zone-free time arithmetic on wall-clock timestamps.

Durations are differences of wall-clock times, so that no clock change of the
session's time zone enters, and whole days are floored (toward minus infinity)
in exact integer arithmetic: 23 hours is day 0, 47 hours is day 1 and minus one
hour is day -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def as_ntz(col: Column) -> Column:
    """Dates become their midnight; timestamps keep their wall clock."""
    return col.cast("timestamp_ntz")


def _fraction_us(t: Column) -> Column:
    """Microseconds past the whole second.  Zone offsets are whole seconds, so the session's zone has no part in it."""
    return F.pmod(F.unix_micros(t.cast("timestamp")), F.lit(1_000_000).cast("bigint"))


def epoch_seconds(col: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 wall clock, floored (bigint)."""
    t = as_ntz(col)
    # unix_timestamp reads a zone-free value as it stands, but rounds toward zero.
    early = F.when((t < ntz_literal("1970-01-01")) & (_fraction_us(t) > 0), 1).otherwise(0)
    return F.unix_timestamp(t) - early


def epoch_us(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 wall clock (bigint)."""
    return epoch_seconds(col) * 1_000_000 + _fraction_us(as_ntz(col))


def floor_div(num: Column, den: int) -> Column:
    """Integer division rounded toward minus infinity, exact for bigints."""
    d = F.lit(den).cast("bigint")
    return ((num - F.pmod(num, d)) / d).cast("bigint")


def time_bucket(col: Column, bucket_us: int = DAY_US) -> Column:
    """Number of the ``bucket_us`` wide stretch of time that a timestamp lies in."""
    if bucket_us % 1_000_000:
        return floor_div(epoch_us(col), bucket_us)
    return floor_div(epoch_seconds(col), bucket_us // 1_000_000)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, floored; null if either is null."""
    seconds = epoch_seconds(end) - epoch_seconds(start)
    # Fractions of a second matter only where the whole seconds are a whole number of days apart.
    short = F.when((F.pmod(seconds, F.lit(86_400)) == 0) & (_fraction_us(as_ntz(end)) < _fraction_us(as_ntz(start))), 1)
    return floor_div(seconds, 86_400) - short.otherwise(0)


def weekday_monday0(col: Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(col)


def ntz_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
