"""Exact, zone-independent time arithmetic on wall-clock timestamps.

Timestamps are wall-clock values (``TIMESTAMP_NTZ``). Every duration is taken
from whole epoch seconds, each timestamp cut to its second before the
subtraction, so 00.9 s to 01.1 s counts as one second. Seconds are computed
from the calendar fields, which keeps the arithmetic inside generated code and
independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, built from text so no time zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_literal(value: dt.date) -> Column:
    """A date literal, built from text so no time zone is applied."""
    return F.lit(value.isoformat()).cast("date")


def wall_day(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 on the wall clock, fraction dropped."""
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    return (day * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts)).cast("bigint")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 on the wall clock."""
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    whole = day * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60
    frac = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("bigint")
    return (whole * 1000000 + frac).cast("bigint")


def seconds_to_days(seconds) -> Column:
    """Seconds as fractional days (a double)."""
    return _col(seconds).cast("double") / float(SECONDS_PER_DAY)


def elapsed_days(start, end) -> Column:
    """Days from ``start`` to ``end``, each cut to whole seconds; negative when end is earlier."""
    return seconds_to_days(epoch_seconds(end) - epoch_seconds(start))


def rounded_mean_days(total_seconds, n) -> Column:
    """Mean of durations in days from an exact integer sum of seconds and a count.

    Rounded once to two decimals with halves away from zero. 864 s is 0.01 day,
    so the mean in hundredths of a day is ``|s| / (864 n)`` rounded half up.
    Integer division keeps the result independent of summation order. Null when
    the count is zero or null.
    """
    s = _col(total_seconds).cast("decimal(38,0)")
    n = _col(n).cast("decimal(38,0)")
    num = F.abs(s) * 2 + n * 864
    den = n * 1728
    # exact floor division: subtract the remainder so the quotient is whole
    hundredths = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, signed.cast("double") / 100.0)


def in_days(ts: str, days: Iterable[dt.date]) -> Column:
    """Whether a wall-clock timestamp falls on one of the days.

    Neighbouring days make one range of plain comparisons, which reach the Parquet scan.
    """
    found, ordered = F.lit(False), sorted(set(days))
    starts = [d for before, d in zip([None, *ordered[:-1]], ordered, strict=True) if before != d - dt.timedelta(1)]
    ends = [d for d, after in zip(ordered, [*ordered[1:], None], strict=True) if after != d + dt.timedelta(1)]
    for first, last in zip(starts, ends, strict=True):
        low, high = (wall_clock(dt.datetime.combine(d, dt.time())) for d in (first, last + dt.timedelta(1)))
        found = found | ((F.col(ts) >= low) & (F.col(ts) < high))
    return found
