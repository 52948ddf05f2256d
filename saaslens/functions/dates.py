"""Calendar helpers that never depend on the session time zone.

Timestamps are ``timestamp_ntz``.  Spark's ``date_trunc`` returns a zoned
timestamp, so truncation goes through dates and ``make_timestamp_ntz``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def report_date(as_of: str | None = None) -> str:
    """``as_of``, by default today."""
    return as_of or date.today().isoformat()


def last_observed_day(observed_through: str | None = None) -> str:
    """``observed_through``, by default yesterday, the last whole day."""
    return observed_through or (date.today() - timedelta(days=1)).isoformat()


def month_start(col) -> Column:
    """First day of the calendar month of a date or timestamp_ntz."""
    return F.trunc(F.to_date(_c(col)), "month")


def quarter_start(col) -> Column:
    return F.trunc(F.to_date(_c(col)), "quarter")


def week_start(col) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.to_date(_c(col)), "week")



def hour_start(col) -> Column:
    """timestamp_ntz truncated to the hour."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def midnight(col) -> Column:
    """Midnight starting the given date, as timestamp_ntz."""
    return F.to_date(_c(col)).cast("timestamp_ntz")


def cutoff_after(date_col, days: int) -> Column:
    """Midnight starting ``date + days`` (an inclusive upper bound for events)."""
    return F.date_add(_c(date_col), days).cast("timestamp_ntz")


def month_index(col) -> Column:
    """Months since year 0: year * 12 + month - 1 (integer month arithmetic)."""
    d = F.to_date(_c(col))
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(idx) -> Column:
    """First day of the month with the given ``month_index``."""
    i = _c(idx)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


MICROS_PER_DAY = 86_400_000_000


def _time_of_day_micros(col) -> Column:
    c = _c(col)
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * 1_000_000
    return whole + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if earlier).

    Spark's ``timestamp_diff`` reads timestamp_ntz values through the session
    time zone, which shifts results across daylight-saving gaps; this uses
    only calendar days and time of day, so it is the same in every zone.
    """
    days = F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")
    return days * MICROS_PER_DAY + _time_of_day_micros(end) - _time_of_day_micros(start)


def whole_days_between(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero."""
    us = F.abs(micros_between(start, end))
    magnitude = ((us - us % MICROS_PER_DAY) / MICROS_PER_DAY).cast("bigint")  # exact: a multiple of a day
    return F.when(micros_between(start, end) < 0, -magnitude).otherwise(magnitude)
