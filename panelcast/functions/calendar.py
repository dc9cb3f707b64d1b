"""Column expressions for weekly dates.

Weeks end on Friday.  All functions return ``Column`` expressions built from
Spark's own functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import HOLIDAY_WEIGHT

FRIDAY = 6  # dayofweek(): 1 = Sunday ... 7 = Saturday


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def is_friday(date) -> Column:
    return F.dayofweek(_c(date)) == FRIDAY


def week_ending(date) -> Column:
    """The Friday on or after ``date``."""
    return F.next_day(F.date_sub(_c(date), 1), "FRI")


def next_friday(date) -> Column:
    """The first Friday strictly after ``date``."""
    return F.next_day(_c(date), "FRI")


def iso_week(date) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_c(date))


def calendar_year(date) -> Column:
    """Calendar year, not the ISO year: 2010-01-01 is in ISO week 53 of 2010."""
    return F.year(_c(date))


def week_sin(date) -> Column:
    return F.sin(F.lit(2 * math.pi) * iso_week(date) / F.lit(52.0))


def week_cos(date) -> Column:
    return F.cos(F.lit(2 * math.pi) * iso_week(date) / F.lit(52.0))


def weeks_since(date, origin: dt.date) -> Column:
    """Whole weeks from ``origin`` to ``date``, rounded down (negative before)."""
    return F.floor(F.datediff(_c(date), lit_date(origin)) / F.lit(7)).cast("int")


def holiday_weight(flag) -> Column:
    """Error weight: 5 for a holiday week, 1 otherwise."""
    return F.when(_c(flag), F.lit(HOLIDAY_WEIGHT)).otherwise(F.lit(1.0))


def n_fridays(lo, hi) -> Column:
    """Number of Fridays in ``[lo, hi]``."""
    first = week_ending(lo)
    return F.when(first <= _c(hi),
                  F.floor(F.datediff(_c(hi), first) / F.lit(7)).cast("int") + 1
                  ).otherwise(F.lit(0))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))
