"""Calendar attributes added to any table with a date or timestamp column.

Each operator is ``DataFrame -> DataFrame``: it keeps every input row and column
and appends (or replaces) the calendar columns it computes from one date column.
They are pure projections of built-in expressions, so on a fact table of any
size they add no join, no shuffle and no Python, and they work on streams as
well as batches.  A NULL date gives NULL in every added date-derived column.

Timestamps are dated by their own date, without any zone conversion.
"""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.dates import ColumnOrValue, lit_or_col

DateCol = Union[str, Column]
DEFAULT_AS_OF = None  # None means the session's local clock at query start


def _day(col: DateCol) -> Column:
    return D.to_day(col)


def _clock(as_of: ColumnOrValue) -> Column:
    return F.localtimestamp() if as_of is None else lit_or_col(as_of).cast("timestamp_ntz")


def with_date_keys(df: DataFrame, col: DateCol) -> DataFrame:
    """Day serial key, the date, its midnight timestamp and its ``yyyymmdd`` number."""
    d = _day(col)
    return df.withColumns(
        {
            "date_key": D.date_key(d),
            "cal_date": d,
            "date_ts": D.date_ts(d),
            "date_number": D.date_number(d),
        }
    )


def with_date_parts(df: DataFrame, col: DateCol) -> DataFrame:
    """Year, quarter, month, day of month and day of week (1 = Sunday)."""
    d = _day(col)
    return df.withColumns(
        {
            "cal_year": F.year(d),
            "cal_quarter": F.quarter(d),
            "cal_month": F.month(d),
            "day_of_month": F.dayofmonth(d),
            "day_of_week": D.day_of_week(d),
        }
    )


def with_day_labels(df: DataFrame, col: DateCol) -> DataFrame:
    """Ordinal day (``22nd``) and the English weekday name and abbreviation."""
    d = _day(col)
    return df.withColumns(
        {"day_ordinal": D.day_ordinal(d), "day_name": D.day_name(d), "day_abbr": D.day_abbr(d)}
    )


def with_period_labels(
    df: DataFrame, col: DateCol, as_of: ColumnOrValue = DEFAULT_AS_OF, corrected: ColumnOrValue = False
) -> DataFrame:
    """``CY 2024``, ``January``, ``Jan``, ``Jan-2024``, ``Q1`` and the year-quarter label.

    By default the year-quarter label is that of the clock ``as_of`` on every row,
    which is the standard calendar's default; ``corrected=True`` takes it from
    the row's own date instead.
    """
    d = _day(col)
    from_clock = D.year_quarter_label(F.to_date(_clock(as_of)))
    from_row = D.year_quarter_label(d)
    if isinstance(corrected, bool):
        yq = from_row if corrected else from_clock
    else:
        yq = F.when(F.coalesce(corrected, F.lit(False)), from_row).otherwise(from_clock)
    return df.withColumns(
        {
            "year_label": F.when(d.isNotNull(), D.year_label(d)),
            "month_name": D.month_name(d),
            "month_abbr": D.month_abbr(d),
            "month_year_label": D.month_year_label(d),
            "quarter_label": F.when(d.isNotNull(), D.quarter_label(d)),
            "year_quarter_label": yq,
        }
    )


def with_period_positions(df: DataFrame, col: DateCol) -> DataFrame:
    """Day of quarter and year, and which occurrence of its weekday the day is."""
    d = _day(col)
    return df.withColumns(
        {
            "day_of_quarter": D.day_of_quarter(d),
            "day_of_year": F.dayofyear(d),
            "nth_weekday_of_month": D.nth_weekday_of_month(d),
            "nth_weekday_of_quarter": D.nth_weekday_of_quarter(d),
            "nth_weekday_of_year": D.nth_weekday_of_year(d),
        }
    )


def with_week_numbers(df: DataFrame, col: DateCol) -> DataFrame:
    """Sunday-start week numbers; ``cal_week`` repeats ``week_of_year`` as the dimension does."""
    d = _day(col)
    woy = D.week_of_year(d)
    return df.withColumns(
        {
            "cal_week": woy,
            "week_of_year": woy,
            "week_of_month": D.week_of_month(d),
            "week_of_quarter": D.week_of_quarter(d),
        }
    )


def with_period_bounds(df: DataFrame, col: DateCol) -> DataFrame:
    """First and last day of the Sunday-start week, month, quarter and year."""
    d = _day(col)
    return df.withColumns(
        {
            "week_start": D.week_start(d),
            "week_end": D.week_end(d),
            "month_start": D.month_start(d),
            "month_end": D.month_end(d),
            "quarter_start": D.quarter_start(d),
            "quarter_end": D.quarter_end(d),
            "year_start": D.year_start(d),
            "year_end": D.year_end(d),
        }
    )


def with_period_lengths(df: DataFrame, col: DateCol) -> DataFrame:
    """Days in the month and the Gregorian leap-year flag."""
    d = _day(col)
    return df.withColumns({"days_in_month": D.days_in_month(d), "is_leap_year": D.is_leap_year(d)})


def with_current_flags(df: DataFrame, col: DateCol, as_of: ColumnOrValue = DEFAULT_AS_OF) -> DataFrame:
    """Flags the clock's day and year (true or NULL) and stamps the clock as load time.

    Pass ``as_of`` to make results repeatable; without it the session's local
    clock at query start is used.  An existing ``loaded_at`` column is replaced.
    """
    d = _day(col)
    clock = _clock(as_of)
    return df.withColumns(
        {
            "is_current_date": D.is_current_date(d, clock),
            "is_current_year": D.is_current_year(d, clock),
            "loaded_at": clock,
        }
    )


def with_fiscal_periods(df: DataFrame, col: DateCol) -> DataFrame:
    """Fiscal labels, numbers and bounds; the fiscal year runs January to December."""
    d = _day(col)
    return df.withColumns(
        {
            "fiscal_year_label": F.when(d.isNotNull(), D.year_label(d, "FY ")),
            "fiscal_quarter": F.quarter(d),
            "fiscal_month": F.month(d),
            "fiscal_month_year_label": D.month_year_label(d),
            "fiscal_month_start": D.month_start(d),
            "fiscal_month_end": D.month_end(d),
            "fiscal_quarter_start": D.quarter_start(d),
            "fiscal_quarter_end": D.quarter_end(d),
            "fiscal_year_start": D.year_start(d),
            "fiscal_year_end": D.year_end(d),
        }
    )


def as_timestamp(value: Union[str, dt.datetime]) -> dt.datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]`` into a naive datetime (for clock parameters)."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
