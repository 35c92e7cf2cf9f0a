"""A plain-Python model of the calendar, day by day, used as the brute-force check in tests.

It walks dates one at a time with ``datetime`` and knows nothing of Spark, so
agreement with the Spark expressions is evidence for both.
"""

from __future__ import annotations

import calendar as pycal
import datetime as dt

ONE = dt.timedelta(days=1)
SERIAL_EPOCH = dt.date(1899, 12, 30)
MONTHS = [pycal.month_name[i] for i in range(1, 13)]
DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def dow(d: dt.date) -> int:
    """1 = Sunday ... 7 = Saturday."""
    return d.isoweekday() % 7 + 1


def _shift(d: dt.date, n: int):
    try:
        return d + dt.timedelta(days=n)
    except OverflowError:
        return None


def matches(d: dt.date, rule, corrected: bool = False) -> bool:
    """Does ``rule`` (a HolidayRule-like object) flag day ``d``?"""
    if rule.first_year is not None and d.year < rule.first_year:
        return False
    if rule.year_step is not None and d.year % rule.year_step != 0:
        return False
    w = dow(d)
    if rule.kind == "fixed":
        return (d.month, d.day) == (rule.month, rule.day)
    if rule.kind == "observed":
        last_same = 6 if corrected else 5
        # Month and day of the neighbouring days; past 9999-12-31 comes 1 January.
        nxt, prv = _shift(d, 1), _shift(d, -1)
        nxt_md = (nxt.month, nxt.day) if nxt else (1, 1)
        prv_md = (prv.month, prv.day) if prv else (12, 31)
        return (
            (2 <= w <= last_same and (d.month, d.day) == (rule.month, rule.day))
            or (w == 6 and nxt_md == (rule.month, rule.day))
            or (w == 2 and prv_md == (rule.month, rule.day))
        )
    if d.month != rule.month or w != rule.weekday:
        return False
    if rule.kind == "nth":
        return (d.day + 6) // 7 == rule.nth
    if rule.kind == "last":
        return d.day + 7 > pycal.monthrange(d.year, d.month)[1]
    if rule.kind == "window":
        return rule.day_from <= d.day <= rule.day_to
    return False


def is_business(d: dt.date, rules, corrected: bool) -> bool:
    return 2 <= dow(d) <= 6 and not any(r.closes_business and matches(d, r, corrected) for r in rules)


def thanksgiving(year: int) -> dt.date:
    d = dt.date(year, 11, 1)
    while dow(d) != 5:
        d += ONE
    return d + dt.timedelta(days=21)


def in_season(d: dt.date, start: dt.date, corrected: bool) -> bool:
    for y in (d.year - 1, d.year):
        if y < 1:
            continue
        if thanksgiving(y) <= d <= dt.date(y + 1, 1, 1) if y < 9999 else thanksgiving(y) <= d:
            if corrected or dt.date(y, 1, 1) >= start:
                return True
    return False


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def quarter_end(d: dt.date) -> dt.date:
    qs = quarter_start(d)
    m = qs.month + 2
    return dt.date(d.year, m, pycal.monthrange(d.year, m)[1])


def ordinal(n: int) -> str:
    suffix = {1: "st", 21: "st", 31: "st", 2: "nd", 22: "nd", 3: "rd", 23: "rd"}.get(n, "th")
    return f"{n}{suffix}"


def calendar_rows(start: dt.date, end: dt.date, as_of: dt.datetime, rules, corrected: bool = False) -> list[dict]:
    """Every column of the calendar for each day from start to end."""
    days = []
    d = start
    while d <= end:
        days.append(d)
        d += ONE
    business = {d: is_business(d, rules, corrected) for d in days}

    def nearest(d: dt.date, step: int):
        x = _shift(d, step)
        while x is not None and not is_business(x, rules, corrected):
            x = _shift(x, step)
        return x

    rows = []
    for d in days:
        w = dow(d)
        weekday = 2 <= w <= 6
        hits = [r for r in rules if matches(d, r, corrected)]
        if corrected:
            prev_bd, next_bd = nearest(d, -1), nearest(d, 1)
        else:
            prev_bd = next_bd = None
            if weekday:
                p = d - dt.timedelta(days=3 if w == 2 else 1)
                n = d + dt.timedelta(days=3 if w == 6 else 1)
                prev_bd = p if p.month == d.month and p >= start else None
                next_bd = n if n.month == d.month and n <= end else None
        doy = d.timetuple().tm_yday
        qs = quarter_start(d)
        doq = (d - qs).days + 1
        jan1 = dt.date(d.year, 1, 1)
        first = d.replace(day=1)
        dim = pycal.monthrange(d.year, d.month)[1]
        clock_day = as_of.date()
        yq_source = d if corrected else clock_day
        leap = pycal.isleap(d.year)
        abbr = MONTHS[d.month - 1][:3]
        rows.append(
            {
                "date_key": (d - SERIAL_EPOCH).days,
                "cal_date": d,
                "is_current_date": True if d == clock_day else None,
                "date_ts": dt.datetime(d.year, d.month, d.day),
                "date_number": d.year * 10000 + d.month * 100 + d.day,
                "cal_year": d.year,
                "year_label": f"CY {d.year}",
                "is_current_year": True if d.year == clock_day.year else None,
                "cal_quarter": (d.month - 1) // 3 + 1,
                "cal_month": d.month,
                "cal_week": (doy + dow(jan1) - 2) // 7 + 1,
                "day_of_month": d.day,
                "day_ordinal": ordinal(d.day),
                "day_of_week": w,
                "day_name": DAYS[w - 1],
                "day_abbr": DAYS[w - 1][:3],
                "day_of_quarter": doq,
                "day_of_year": doy,
                "nth_weekday_of_month": (d.day + 6) // 7,
                "nth_weekday_of_quarter": (doq - 1) // 7 + 1,
                "nth_weekday_of_year": (doy + 6) // 7,
                "week_of_month": (d.day + dow(first) - 2) // 7 + 1,
                "week_of_quarter": (doq - 1) // 7 + 1,
                "week_of_year": (doy + dow(jan1) - 2) // 7 + 1,
                "week_start": _shift(d, 1 - w),
                "week_end": _shift(d, 7 - w),
                "month_name": MONTHS[d.month - 1],
                "month_abbr": abbr,
                "days_in_month": dim,
                "month_start": first,
                "month_end": d.replace(day=dim),
                "month_year_label": f"{abbr}-{d.year:04d}",
                "quarter_label": f"Q{(d.month - 1) // 3 + 1}",
                "year_quarter_label": f"{yq_source.year} Q{(yq_source.month - 1) // 3 + 1}",
                "quarter_start": qs,
                "quarter_end": quarter_end(d),
                "is_leap_year": leap,
                "year_start": jan1,
                "year_end": dt.date(d.year, 12, 31),
                "is_weekday": weekday,
                "is_business_day": business[d],
                "prev_business_day": prev_bd,
                "next_business_day": next_bd,
                "is_holiday": True if hits else None,
                "is_company_holiday": True if any(r.is_company_holiday for r in hits) else None,
                "holiday_name": max(hits, key=lambda r: r.priority).holiday_name if hits else None,
                "is_holiday_season": True if in_season(d, start, corrected) else None,
                "holiday_season_name": None,
                "fiscal_year_label": f"FY {d.year}",
                "fiscal_quarter": (d.month - 1) // 3 + 1,
                "fiscal_month": d.month,
                "fiscal_month_year_label": f"{abbr}-{d.year:04d}",
                "fiscal_month_start": first,
                "fiscal_month_end": d.replace(day=dim),
                "fiscal_quarter_start": qs,
                "fiscal_quarter_end": quarter_end(d),
                "fiscal_year_start": jan1,
                "fiscal_year_end": dt.date(d.year, 12, 31),
                "loaded_at": as_of,
            }
        )
    return rows


def business_days_between(a: dt.date, b: dt.date, rules, corrected: bool = False) -> int:
    """Business days d with a < d <= b, negative when b < a (walks day by day)."""
    sign, lo, hi = (1, a, b) if a <= b else (-1, b, a)
    count, d = 0, lo + ONE if lo < dt.date.max else lo
    while lo < hi and d <= hi:
        count += is_business(d, rules, corrected)
        if d == hi:
            break
        d += ONE
    return sign * count
