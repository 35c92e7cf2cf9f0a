"""Column expressions for the calendar attributes of a date.

Every function takes a date ``Column`` and returns a ``Column`` built only from
Spark's built-in functions, so the work stays inside whole-stage code
generation and never leaves the JVM.  A NULL date gives NULL.

Dates follow the proleptic Gregorian calendar from 0001-01-01 to 9999-12-31.
Spark raises an error when date arithmetic leaves that range under ANSI mode,
so every shift that could leave it goes through :func:`shift_days`, which gives
NULL instead.

Weeks start on Sunday and weekday numbers run from 1 (Sunday) to 7 (Saturday),
whatever the session's locale.
"""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrValue = Union[Column, str, int, bool, dt.date, dt.datetime, None]

# Day 0 of the spreadsheet day serial used as the calendar key: 2000-01-01 is 36526.
SERIAL_EPOCH = dt.date(1899, 12, 30)
MIN_DATE = dt.date(1, 1, 1)
MAX_DATE = dt.date(9999, 12, 31)
UNIX_EPOCH = dt.date(1970, 1, 1)


def date_lit(value: dt.date) -> Column:
    """A date literal that also works for years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def lit_or_col(value: ColumnOrValue) -> Column:
    """A literal for plain Python values, the value itself for a ``Column``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return date_lit(value)
    return F.lit(value)


def to_day(value: Union[Column, str]) -> Column:
    """The date of a date, timestamp or timestamp-without-zone column (no zone shift)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.to_date(c)


def idiv(numerator: Column, denominator: int) -> Column:
    """Integer division rounding towards minus infinity, as an int column."""
    return F.floor(numerator / F.lit(denominator)).cast("int")


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 as an int (negative before it)."""
    return F.datediff(d, F.lit(UNIX_EPOCH))


def from_day_number(n: Column) -> Column:
    """The date ``n`` days after 1970-01-01, or NULL outside 0001-01-01..9999-12-31."""
    lo = (MIN_DATE - UNIX_EPOCH).days
    hi = (MAX_DATE - UNIX_EPOCH).days
    return F.when((n >= lo) & (n <= hi), F.date_add(F.lit(UNIX_EPOCH), n.cast("int")))


def shift_days(d: Column, days: ColumnOrValue) -> Column:
    """``d`` plus ``days`` days, NULL when the result leaves the supported range."""
    return from_day_number(day_number(d) + lit_or_col(days))


# ---------------------------------------------------------------- keys and parts

def date_key(d: Column) -> Column:
    """Day serial: days from 1899-12-30, negative before it."""
    return F.datediff(d, F.lit(SERIAL_EPOCH))


def date_from_key(key: Column) -> Column:
    """Inverse of :func:`date_key`; NULL for serials outside the supported range."""
    return from_day_number(key.cast("long") + F.lit((SERIAL_EPOCH - UNIX_EPOCH).days))


def date_ts(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def date_number(d: Column) -> Column:
    """``yyyymmdd`` as an integer, e.g. 20240115."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def day_of_week(d: Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(d)


def is_weekday(d: Column) -> Column:
    """True Monday to Friday, false on weekends, NULL for a NULL date."""
    return F.dayofweek(d).between(2, 6)


# ---------------------------------------------------------------- labels

def day_ordinal(d: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th ... 31st."""
    dom = F.dayofmonth(d)
    suffix = (
        F.when(dom.isin(1, 21, 31), F.lit("st"))
        .when(dom.isin(2, 22), F.lit("nd"))
        .when(dom.isin(3, 23), F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.when(d.isNotNull(), F.concat(dom.cast("string"), suffix))


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def day_abbr(d: Column) -> Column:
    return F.date_format(d, "EEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def month_abbr(d: Column) -> Column:
    return F.date_format(d, "MMM")


def month_year_label(d: Column) -> Column:
    """``Jan-2024``."""
    return F.date_format(d, "MMM-yyyy")


def year_label(d: Column, prefix: str = "CY ") -> Column:
    return F.concat(F.lit(prefix), F.year(d).cast("string"))


def quarter_label(d: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def year_quarter_label(d: Column) -> Column:
    """``2024 Q1`` for the quarter containing ``d``."""
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


# ---------------------------------------------------------------- positions and weeks

def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def day_of_quarter(d: Column) -> Column:
    return F.datediff(d, quarter_start(d)) + 1


def nth_weekday_of_month(d: Column) -> Column:
    """Which occurrence of its weekday the day is in its month: days 1-7 give 1."""
    return idiv(F.dayofmonth(d) + 6, 7)


def nth_weekday_of_quarter(d: Column) -> Column:
    return idiv(F.datediff(d, quarter_start(d)), 7) + 1


def nth_weekday_of_year(d: Column) -> Column:
    return idiv(F.dayofyear(d) + 6, 7)


def week_of_year(d: Column) -> Column:
    """Sunday-start week of the year; 1 January is always in week 1 (1-54)."""
    return idiv(F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2, 7) + 1


def week_of_month(d: Column) -> Column:
    """Sunday-start week of the month; the 1st is always in week 1 (1-6)."""
    return idiv(F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2, 7) + 1


def week_of_quarter(d: Column) -> Column:
    """Seven-day block of the quarter the day is in (1-14)."""
    return nth_weekday_of_quarter(d)


# ---------------------------------------------------------------- bounds and lengths

def week_start(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return shift_days(d, 1 - F.dayofweek(d))


def week_end(d: Column) -> Column:
    """The Saturday on or after ``d``; NULL when it would pass 9999-12-31."""
    return shift_days(d, 7 - F.dayofweek(d))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def quarter_end(d: Column) -> Column:
    return F.last_day(F.add_months(quarter_start(d), 2))


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def year_end(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def days_in_month(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def is_leap_year(d: Column) -> Column:
    """Gregorian rule: divisible by 4 and not by 100, or divisible by 400."""
    y = F.year(d)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


# ---------------------------------------------------------------- clock

def clock_date(as_of: ColumnOrValue) -> Column:
    return F.to_date(lit_or_col(as_of))


def is_current_date(d: Column, as_of: ColumnOrValue) -> Column:
    """True on the clock's day, NULL on every other day (never false)."""
    return F.when(d == clock_date(as_of), F.lit(True))


def is_current_year(d: Column, as_of: ColumnOrValue) -> Column:
    """True in the clock's year, NULL otherwise (never false)."""
    return F.when(F.year(d) == F.year(clock_date(as_of)), F.lit(True))


def load_timestamp(as_of: ColumnOrValue) -> Column:
    return lit_or_col(as_of).cast("timestamp_ntz")
