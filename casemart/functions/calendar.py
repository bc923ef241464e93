"""Calendar and clock parts of wall-clock timestamps and dates.

All parts are computed with ``year``/``month``/``dayofmonth``/``hour`` and
date arithmetic rather than ``date_format`` on timestamps, because
formatting a timestamp passes it through the session time zone. Names of
months and weekdays are formatted from ``date`` values, which have no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.rules import CALENDAR_END_EXCLUSIVE, CALENDAR_START


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date or wall-clock timestamp."""
    x = _col(c)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def date_key_in_calendar(c: Column | str) -> Column:
    """``date_key`` when the date lies in the calendar dimension, else NULL.

    The calendar is a dense run of days, so this equals a left join to it
    without the join.
    """
    d = F.to_date(_col(c))
    inside = (d >= F.lit(CALENDAR_START)) & (d < F.lit(CALENDAR_END_EXCLUSIVE))
    return F.when(inside, date_key(d))


def hour_key(c: Column | str) -> Column:
    """Hour of a wall-clock timestamp, 0-23."""
    return F.hour(_col(c)).cast("int")


def month_name(c: Column | str) -> Column:
    """Full English month name of a date (``January``)."""
    return F.date_format(F.to_date(_col(c)), "MMMM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name of a date (``Monday``)."""
    return F.date_format(F.to_date(_col(c)), "EEEE")


def day_number(c: Column | str) -> Column:
    """ISO weekday number: 1 for Monday through 7 for Sunday."""
    # dayofweek is 1 for Sunday .. 7 for Saturday.
    return (((F.dayofweek(F.to_date(_col(c))) + 5) % 7) + 1).cast("int")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(F.to_date(_col(c))).isin(1, 7)


def week_ending(c: Column | str) -> Column:
    """The Saturday on or after the date; a Saturday ends its own week."""
    d = F.to_date(_col(c))
    return F.date_add(d, (F.lit(7) - F.dayofweek(d)).cast("int"))


def week_ending_label(c: Column | str) -> Column:
    """``Week ending yyyy-MM-dd`` for the week that contains the date."""
    return F.concat(F.lit("Week ending "), F.date_format(week_ending(c), "yyyy-MM-dd"))


def quarter_label(c: Column | str) -> Column:
    """``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(F.to_date(_col(c))).cast("string"))
