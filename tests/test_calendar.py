"""The calendar dimension against the day-by-day model, cell by cell."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kalends.functions.holidays import DEFAULT_RULES
from kalends.plans.calendar import CALENDAR_COLUMN_NAMES, CALENDAR_SCHEMA, build_calendar, check_calendar
from tests.calendar_model import calendar_rows

AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)


def _compare(spark, start, end, corrected):
    got = build_calendar(spark, start, end, AS_OF, corrected=corrected).collect()
    want = calendar_rows(start, end, AS_OF, DEFAULT_RULES, corrected)
    assert len(got) == len(want)
    got_by_day = {r["cal_date"]: r.asDict() for r in got}
    mismatches = []
    for w in want:
        g = got_by_day[w["cal_date"]]
        for c in CALENDAR_COLUMN_NAMES:
            if g[c] != w[c]:
                mismatches.append((w["cal_date"], c, g[c], w[c]))
    assert not mismatches[:20], mismatches[:20]


def test_default_calendar_matches_model(spark):
    _compare(spark, dt.date(2000, 1, 1), dt.date(2100, 12, 31), corrected=False)


def test_corrected_calendar_matches_model(spark):
    _compare(spark, dt.date(2000, 1, 1), dt.date(2100, 12, 31), corrected=True)


@pytest.mark.parametrize(
    "start,end,corrected",
    [
        (dt.date(2024, 2, 29), dt.date(2024, 2, 29), False),
        (dt.date(2023, 6, 1), dt.date(2024, 1, 31), False),
        (dt.date(2024, 1, 1), dt.date(2024, 5, 15), False),
        (dt.date(1982, 1, 1), dt.date(1983, 12, 31), True),
        (dt.date(1899, 12, 25), dt.date(1900, 3, 5), False),
    ],
)
def test_other_ranges_match_model(spark, start, end, corrected):
    _compare(spark, start, end, corrected)


def test_default_totals(spark):
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", AS_OF)
    row = cal.agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_weekday").alias("weekdays"),
        F.count_if("is_business_day").alias("business"),
        F.count_if("is_holiday").alias("holidays"),
        F.count_if("is_company_holiday").alias("company"),
        F.count_if("is_holiday_season").alias("season"),
        F.count_if("is_leap_year").alias("leap"),
        F.count("prev_business_day").alias("prev"),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
    ).first()
    assert tuple(row) == (36890, 26350, 25397, 1408, 563, 3838, 9150, 25138, 36526, 73415)
    assert cal.schema == CALENDAR_SCHEMA or [f.dataType for f in cal.schema] == [f.dataType for f in CALENDAR_SCHEMA]
    assert cal.columns == CALENDAR_COLUMN_NAMES


def test_one_day_has_no_neighbours(spark):
    row = build_calendar(spark, "2024-01-16", "2024-01-16", AS_OF).first()
    assert row["prev_business_day"] is None and row["next_business_day"] is None


def test_start_after_end_is_an_error(spark):
    with pytest.raises(ValueError):
        build_calendar(spark, "2024-01-02", "2024-01-01", AS_OF)


def test_memorial_day_is_true_last_monday_even_when_range_ends_in_may(spark):
    cal = build_calendar(spark, "2024-01-01", "2024-05-15", AS_OF)
    assert cal.where("holiday_name = 'Memorial Day'").count() == 0


def test_martin_luther_king_day_only_from_1983(spark):
    cal = build_calendar(spark, "1982-01-01", "1983-12-31", AS_OF)
    days = [r.cal_date for r in cal.where("holiday_name = 'Martin Luther King, Jr. Day'").collect()]
    assert days == [dt.date(1983, 1, 17)]


def test_clean_calendar_has_no_violations(spark):
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", AS_OF)
    rows = check_calendar(cal).collect()
    assert len(rows) == 1 + 36 + 13 + 1
    assert all(r.violations == 0 for r in rows)


def test_damage_gives_one_violation_each(spark):
    cal = build_calendar(spark, "2024-01-01", "2024-12-31", AS_OF)
    d = F.col("cal_date")
    damaged = cal.withColumns(
        {
            "day_name": F.when(d == F.lit("2024-03-04").cast("date"), F.lit(None)).otherwise(F.col("day_name")),
            "holiday_name": F.when(d == F.lit("2024-03-05").cast("date"), F.lit("x" * 51)).otherwise(
                F.col("holiday_name")
            ),
        }
    )
    damaged = damaged.unionByName(damaged.where(d == F.lit("2024-03-06").cast("date")))
    bad = {r.constraint: r.violations for r in check_calendar(damaged).where("violations > 0").collect()}
    assert bad == {"not_null.day_name": 1, "max_length.holiday_name": 1, "unique.date_key": 1}


def test_missing_column_is_reported(spark):
    cal = build_calendar(spark, "2024-01-01", "2024-01-31", AS_OF).drop("day_abbr")
    bad = {r.constraint: r.violations for r in check_calendar(cal).where("violations > 0").collect()}
    assert bad["columns"] == 1
