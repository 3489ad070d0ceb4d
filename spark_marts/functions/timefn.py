"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def delay_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("long")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _col(d)
    return F.date_sub(c, (F.dayofweek(c) + F.lit(5)) % F.lit(7))


def month_start(d: Column | str) -> Column:
    """The first day of a date's calendar month."""
    return F.trunc(_col(d), "month")
