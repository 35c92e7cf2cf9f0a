"""Golden rows for each documented behaviour, calendar properties and plan checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from kalends.operators import attributes as A
from kalends.operators.business_days import with_adjacent_business_days
from kalends.operators.holidays import with_holidays
from kalends.operators.seasons import with_holiday_season
from kalends.plans.calendar import build_calendar
from kalends.sources.tables import read_table

D = dt.date
AS_OF = "2024-01-15 12:00:00"

# cal_date: (date_key, day_abbr, week_of_year, week_of_month, week_of_quarter, is_business_day,
#            prev_business_day, next_business_day, holiday_name, is_holiday_season) in default mode.
GOLDEN = {
    D(2000, 1, 1): (36526, "Sat", 1, 1, 1, False, None, None, None, None),
    D(2000, 2, 29): (36585, "Tue", 10, 5, 9, True, D(2000, 2, 28), None, None, None),
    D(2000, 12, 31): (36891, "Sun", 54, 6, 14, False, None, None, None, True),
    D(2001, 1, 1): (36892, "Mon", 1, 1, 1, False, None, D(2001, 1, 2), "New Year's Day", True),
    D(2020, 12, 25): (44190, "Fri", 52, 4, 13, True, D(2020, 12, 24), D(2020, 12, 28), None, True),
    D(2021, 7, 5): (44382, "Mon", 28, 2, 1, False, D(2021, 7, 2), D(2021, 7, 6), "Independence Day (USA)", None),
    D(2021, 12, 24): (44554, "Fri", 52, 4, 13, False, D(2021, 12, 23), D(2021, 12, 27), "Christmas", True),
    D(2021, 12, 31): (44561, "Fri", 53, 5, 14, False, D(2021, 12, 30), None, "New Year's Day", True),
    D(2023, 1, 2): (44928, "Mon", 1, 1, 1, False, None, D(2023, 1, 3), "New Year's Day", None),
    D(2024, 1, 12): (45303, "Fri", 2, 2, 2, True, D(2024, 1, 11), D(2024, 1, 15), None, None),
    D(2024, 1, 15): (45306, "Mon", 3, 3, 3, False, D(2024, 1, 12), D(2024, 1, 16), "Martin Luther King, Jr. Day", None),
    D(2024, 1, 31): (45322, "Wed", 5, 5, 5, True, D(2024, 1, 30), None, None, None),
    D(2024, 2, 14): (45336, "Wed", 7, 3, 7, True, D(2024, 2, 13), D(2024, 2, 15), "Valentine's Day", None),
    D(2024, 5, 27): (45439, "Mon", 22, 5, 9, False, D(2024, 5, 24), D(2024, 5, 28), "Memorial Day", None),
    D(2024, 9, 1): (45536, "Sun", 36, 1, 9, False, None, None, None, None),
    D(2024, 9, 30): (45565, "Mon", 40, 5, 14, True, D(2024, 9, 27), None, None, None),
    D(2024, 11, 5): (45601, "Tue", 45, 2, 6, True, D(2024, 11, 4), D(2024, 11, 6), "Election Day (USA)", None),
    D(2024, 11, 28): (45624, "Thu", 48, 5, 9, False, D(2024, 11, 27), D(2024, 11, 29), "Thanksgiving", True),
    D(2025, 7, 4): (45842, "Fri", 27, 1, 1, True, D(2025, 7, 3), D(2025, 7, 7), None, None),
    D(2100, 2, 28): (73109, "Sun", 10, 5, 9, False, None, None, None, None),
    D(2100, 12, 31): (73415, "Fri", 53, 5, 14, False, D(2100, 12, 30), None, "New Year's Day", True),
}
COLS = ["date_key", "day_abbr", "week_of_year", "week_of_month", "week_of_quarter", "is_business_day",
        "prev_business_day", "next_business_day", "holiday_name", "is_holiday_season"]


@pytest.fixture(scope="module")
def default_calendar(spark):
    return build_calendar(spark, "2000-01-01", "2100-12-31", AS_OF).cache()


def test_golden_rows(default_calendar):
    rows = default_calendar.where(F.col("cal_date").isin(list(GOLDEN))).select("cal_date", *COLS).collect()
    assert {r.cal_date: tuple(r)[1:] for r in rows} == GOLDEN


def test_corrected_golden_rows(spark):
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", AS_OF, corrected=True)
    picks = [D(2000, 1, 1), D(2020, 12, 25), D(2024, 1, 12), D(2025, 7, 4), D(2024, 7, 15)]
    got = {r.cal_date: r for r in cal.where(F.col("cal_date").isin(picks)).collect()}
    assert got[D(2000, 1, 1)].is_holiday_season is True
    assert got[D(2000, 1, 1)].prev_business_day == D(1999, 12, 30)
    assert got[D(2020, 12, 25)].holiday_name == "Christmas" and got[D(2020, 12, 25)].is_business_day is False
    assert got[D(2025, 7, 4)].holiday_name == "Independence Day (USA)"
    assert got[D(2024, 1, 12)].next_business_day == D(2024, 1, 16)
    assert got[D(2024, 7, 15)].year_quarter_label == "2024 Q3"


def test_calendar_properties(default_calendar):
    bad = default_calendar.where(
        (F.col("date_key") != F.datediff("cal_date", F.lit("1899-12-30").cast("date")))
        | ~F.col("cal_date").between(F.col("week_start"), F.col("week_end"))
        | ~F.col("cal_date").between(F.col("month_start"), F.col("month_end"))
        | ~F.col("cal_date").between(F.col("quarter_start"), F.col("quarter_end"))
        | ~F.col("cal_date").between(F.col("year_start"), F.col("year_end"))
        | (F.col("is_business_day") & ~F.col("is_weekday"))
        | (F.col("is_current_date") == F.lit(False))
        | (F.col("is_holiday") == F.lit(False))
    )
    assert bad.count() == 0
    keys = default_calendar.agg(F.min("date_key"), F.max("date_key"), F.count_distinct("date_key")).first()
    assert keys[1] - keys[0] + 1 == keys[2] == 36890


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_fact_operators_add_no_python_and_no_shuffle(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    ops = [
        A.with_date_keys, A.with_date_parts, A.with_day_labels, A.with_period_labels, A.with_period_positions,
        A.with_week_numbers, A.with_period_bounds, A.with_period_lengths, A.with_current_flags,
        A.with_fiscal_periods, with_holidays, with_holiday_season, with_adjacent_business_days,
    ]
    for op in ops:
        plan = _plan(op(ledger, "posting_date"))
        assert "Exchange" not in plan, op.__name__
        assert "EvalPython" not in plan, op.__name__
        assert "WholeStageCodegen" in plan or "*(" in plan, op.__name__


def test_pushdown_reaches_the_scan(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    out = with_holidays(ledger, "posting_date").where("posting_date >= date'2020-01-01'").select("entry_id", "is_holiday")
    plan = _plan(out)
    assert "PushedFilters: [IsNotNull(posting_date), GreaterThanOrEqual(posting_date" in plan
    assert "ReadSchema: struct<entry_id:bigint,posting_date:date>" in plan
