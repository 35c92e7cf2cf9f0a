"""The calendar dimension: 59 columns per day, built, checked, stored and maintained.

``calendar_columns`` computes every column from a ``cal_date`` column with
projections only (plus, for corrected neighbours, a broadcast join to the small
per-year closing-holiday table), so one plan serves a single calendar, many
calendars built side by side (one per request, each with its own clock and
mode given as columns) and a fact table.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalends.functions import dates as D
from kalends.functions.dates import ColumnOrValue, lit_or_col
from kalends.functions.holidays import DEFAULT_RULES, HolidayRule
from kalends.operators import attributes as A
from kalends.operators.business_days import (
    clamp_neighbours,
    closing_days_by_year,
    next_weekday_in_month,
    prev_weekday_in_month,
    with_adjacent_business_days,
)
from kalends.operators.holidays import with_holidays
from kalends.operators.seasons import in_holiday_season
from kalends.sources.spine import DEFAULT_END, DEFAULT_START, as_date, date_spine, day_count

_I, _S, _D, _B, _TS = T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType(), T.TimestampNTZType()

# The calendar table contract: column order, types and nullability ("!" = NOT NULL).
CALENDAR_COLUMNS: tuple[tuple[str, T.DataType, bool], ...] = (
    ("date_key", _I, False), ("cal_date", _D, False), ("is_current_date", _B, True), ("date_ts", _TS, False),
    ("date_number", _I, True), ("cal_year", _I, False), ("year_label", _S, True), ("is_current_year", _B, True),
    ("cal_quarter", _I, False), ("cal_month", _I, False), ("cal_week", _I, False), ("day_of_month", _I, False),
    ("day_ordinal", _S, False), ("day_of_week", _I, False), ("day_name", _S, False), ("day_abbr", _S, False),
    ("day_of_quarter", _I, False), ("day_of_year", _I, False), ("nth_weekday_of_month", _I, False),
    ("nth_weekday_of_quarter", _I, False), ("nth_weekday_of_year", _I, False), ("week_of_month", _I, False),
    ("week_of_quarter", _I, False), ("week_of_year", _I, False), ("week_start", _D, False), ("week_end", _D, False),
    ("month_name", _S, False), ("month_abbr", _S, False), ("days_in_month", _I, False), ("month_start", _D, False),
    ("month_end", _D, False), ("month_year_label", _S, False), ("quarter_label", _S, False),
    ("year_quarter_label", _S, False), ("quarter_start", _D, False), ("quarter_end", _D, False),
    ("is_leap_year", _B, False), ("year_start", _D, False), ("year_end", _D, False), ("is_weekday", _B, True),
    ("is_business_day", _B, True), ("prev_business_day", _D, True), ("next_business_day", _D, True),
    ("is_holiday", _B, True), ("is_company_holiday", _B, True), ("holiday_name", _S, True),
    ("is_holiday_season", _B, True), ("holiday_season_name", _S, True), ("fiscal_year_label", _S, False),
    ("fiscal_quarter", _I, True), ("fiscal_month", _I, True), ("fiscal_month_year_label", _S, True),
    ("fiscal_month_start", _D, True), ("fiscal_month_end", _D, True), ("fiscal_quarter_start", _D, True),
    ("fiscal_quarter_end", _D, True), ("fiscal_year_start", _D, True), ("fiscal_year_end", _D, True),
    ("loaded_at", _TS, True),
)
CALENDAR_COLUMN_NAMES = [c for c, _, _ in CALENDAR_COLUMNS]
CALENDAR_SCHEMA = T.StructType([T.StructField(c, t, n) for c, t, n in CALENDAR_COLUMNS])

# Maximum label widths of the calendar table.
MAX_LENGTHS = {
    "year_label": 7, "day_ordinal": 4, "day_name": 9, "day_abbr": 3, "month_name": 9, "month_abbr": 3,
    "month_year_label": 8, "quarter_label": 2, "year_quarter_label": 8, "holiday_name": 50,
    "holiday_season_name": 50, "fiscal_year_label": 7, "fiscal_month_year_label": 8,
}

# Columns that change with the clock and nothing else.
CLOCK_COLUMNS = ("is_current_date", "is_current_year", "year_quarter_label", "loaded_at")


def calendar_columns(
    days: DataFrame,
    as_of: ColumnOrValue,
    corrected: ColumnOrValue = False,
    start: ColumnOrValue = None,
    end: ColumnOrValue = None,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
    nearest_neighbours: ColumnOrValue = None,
    range_bound_neighbours: bool = True,
    range_bound_seasons: bool = True,
    keys: Sequence[str] = (),
    year_span: Optional[tuple[int, int]] = None,
) -> DataFrame:
    """The 59 calendar columns for the ``cal_date`` rows of ``days``, in table order.

    ``as_of``, ``corrected``, ``start`` and ``end`` may be literals or columns.
    ``corrected`` flags Friday observances and takes the year-quarter label from
    each row.  ``nearest_neighbours`` (default: ``corrected``) picks the nearest
    true business days instead of the weekday neighbours within the month.  With
    ``range_bound_neighbours`` neighbours outside [start, end] are NULL; with
    ``range_bound_seasons`` a season needs 1 January of its year on or after
    ``start``.  ``keys`` are columns of ``days`` kept in front.  ``year_span``
    (first, last) bounds the years of ``days`` when known, which keeps the
    per-year holiday table used for nearest business days small.
    """
    d = F.col("cal_date")
    clock = lit_or_col(as_of).cast("timestamp_ntz")
    nearest = corrected if nearest_neighbours is None else nearest_neighbours
    df = A.with_date_keys(days, "cal_date")
    df = A.with_date_parts(df, d)
    df = A.with_day_labels(df, d)
    df = A.with_period_labels(df, d, clock, corrected)
    df = A.with_period_positions(df, d)
    df = A.with_week_numbers(df, d)
    df = A.with_period_bounds(df, d)
    df = A.with_period_lengths(df, d)
    df = A.with_current_flags(df, d, clock)
    df = A.with_fiscal_periods(df, d)
    df = with_holidays(df, d, rules, corrected)

    if nearest is False:
        df = with_adjacent_business_days(df, d, corrected=False, rules=rules)
    else:
        # Nearest business days depend on the date alone.  With several
        # calendars side by side (``keys``) they are computed once per distinct
        # date and broadcast back by date; for a single range the date columns
        # (one row per day) are the broadcast side instead, which also keeps the
        # two halves in separate code-generation stages.  Both sides are bounded
        # by the days of the calendar.
        first_year, last_year = year_span if year_span else (1, 9999)
        table = closing_days_by_year(days.sparkSession, rules, True, max(1, first_year - 1), min(9999, last_year + 1))
        if keys:
            nearest_days = with_adjacent_business_days(
                days.select("cal_date").distinct(), "cal_date", corrected=True, rules=rules, table=table
            ).withColumnsRenamed({"prev_business_day": "__prev", "next_business_day": "__next", "cal_date": "__day"})
            df = df.join(F.broadcast(nearest_days), d == F.col("__day"), "left").drop("__day")
        else:
            nearest_days = with_adjacent_business_days(
                days.select("cal_date"), "cal_date", corrected=True, rules=rules, table=table
            ).withColumnsRenamed({"prev_business_day": "__prev", "next_business_day": "__next"})
            df = nearest_days.join(F.broadcast(df), "cal_date")
        if isinstance(nearest, bool):
            prev, nxt = F.col("__prev"), F.col("__next")
        else:
            use = F.coalesce(nearest, F.lit(False))
            prev = F.when(use, F.col("__prev")).otherwise(prev_weekday_in_month(d))
            nxt = F.when(use, F.col("__next")).otherwise(next_weekday_in_month(d))
        df = df.withColumns({"prev_business_day": prev, "next_business_day": nxt}).drop("__prev", "__next")
    if range_bound_neighbours:
        df = clamp_neighbours(df, start, end)

    season_start = start if (range_bound_seasons and start is not None) else D.date_lit(D.MIN_DATE)
    df = df.withColumns(
        {
            "is_holiday_season": in_holiday_season(d, season_start, corrected=not range_bound_seasons),
            "holiday_season_name": F.lit(None).cast("string"),
        }
    )
    return df.select(*keys, *[F.col(c).cast(t).alias(c) for c, t, _ in CALENDAR_COLUMNS])


def build_calendar(
    spark: SparkSession,
    start: Union[str, dt.date] = DEFAULT_START,
    end: Union[str, dt.date] = DEFAULT_END,
    as_of: Optional[Union[str, dt.datetime]] = None,
    corrected: bool = False,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
) -> DataFrame:
    """The calendar dimension for ``start``..``end``: one row per day, 59 columns.

    Default mode keeps the standard calendar's established behaviour, including its documented
    quirks (Friday observances lost, the clock's year-quarter label on every row,
    weekday neighbours within the month and range, range-dependent seasons).
    ``corrected=True`` gives the intended values instead.  ``as_of`` pins the
    clock; without it the session's local time is used.
    """
    s, e = as_date(start), as_date(end)
    day_count(s, e)
    clock = F.localtimestamp() if as_of is None else F.lit(A.as_timestamp(as_of))
    return calendar_columns(
        date_spine(spark, s, e),
        clock,
        corrected=corrected,
        start=s,
        end=e,
        rules=rules,
        range_bound_neighbours=not corrected,
        range_bound_seasons=not corrected,
        year_span=(s.year, e.year),
    )


def restamp_clock(calendar: DataFrame, as_of: Union[str, dt.datetime], corrected: bool = False) -> DataFrame:
    """The calendar with only its clock columns recomputed for ``as_of``."""
    clock = F.lit(A.as_timestamp(as_of)).cast("timestamp_ntz")
    d = F.col("cal_date")
    yq = D.year_quarter_label(d) if corrected else D.year_quarter_label(F.to_date(clock))
    return calendar.withColumns(
        {
            "is_current_date": D.is_current_date(d, clock),
            "is_current_year": D.is_current_year(d, clock),
            "year_quarter_label": yq,
            "loaded_at": clock,
        }
    ).select(*CALENDAR_COLUMN_NAMES)


def check_calendar(df: DataFrame) -> DataFrame:
    """Violations of the calendar contract, one row per constraint (zero when clean).

    Constraints: ``columns`` (contract columns missing or of another type),
    ``not_null.<column>`` for required columns, ``max_length.<column>`` for
    labels and ``unique.date_key`` (rows beyond the first per repeated key).
    Computed in one aggregation pass.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    bad_columns = sum(1 for c, t, _ in CALENDAR_COLUMNS if present.get(c) != t)
    total = F.count(F.lit(1))
    aggs: list[tuple[str, Column]] = [("columns", F.lit(bad_columns).cast("long"))]
    for c, _, nullable in CALENDAR_COLUMNS:
        if not nullable:
            aggs.append((f"not_null.{c}", F.count_if(F.col(c).isNull()) if c in present else total))
    for c, width in MAX_LENGTHS.items():
        aggs.append(
            (f"max_length.{c}", F.count_if(F.length(F.col(c).cast("string")) > width) if c in present else F.lit(0))
        )
    if "date_key" in present:
        unique = F.count("date_key") - F.count_distinct("date_key")
    else:
        unique = F.lit(0)
    aggs.append(("unique.date_key", unique))
    row = df.agg(*[F.coalesce(a, F.lit(0)).cast("long").alias(f"c{i}") for i, (_, a) in enumerate(aggs)])
    pairs = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(aggs))
    return row.selectExpr(f"stack({len(aggs)}, {pairs}) as (constraint, violations)")


def calendar_violations(df: DataFrame) -> list[tuple[str, int]]:
    """Constraints with violations, as (constraint, count) pairs; empty when clean."""
    return [(r["constraint"], r["violations"]) for r in check_calendar(df).where("violations > 0").collect()]
