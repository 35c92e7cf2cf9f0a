"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from kalends.plans import jobs
from kalends.plans.reference_sql import BY_QUERY

JOBS = {
    "revenue_by_day_type": jobs.revenue_by_day_type,
    "lineitem_revenue_by_quarter_day_type": jobs.lineitem_revenue_by_quarter_day_type,
    "events_by_calendar_day": jobs.events_by_calendar_day,
    "calendar_year_summary": jobs.calendar_year_summary,
    "business_days_per_month": jobs.business_days_per_month,
    "business_day_of_month": jobs.business_day_of_month,
    "holiday_calendar": jobs.holiday_calendar,
    "holiday_days_per_rule": jobs.holiday_days_per_rule,
    "fixed_date_holidays": jobs.fixed_date_holidays,
    "observed_holidays": jobs.observed_holidays,
    "observed_holidays_corrected": jobs.observed_holidays_corrected,
    "nth_weekday_holidays": jobs.nth_weekday_holidays,
    "last_weekday_holidays": jobs.last_weekday_holidays,
    "weekday_window_holidays": jobs.weekday_window_holidays,
    "with_holidays": jobs.with_holidays,
    "with_holidays_corrected": jobs.with_holidays_corrected,
    "off_day_postings": jobs.off_day_postings,
    "ledger_by_fiscal_period": jobs.ledger_by_fiscal_period,
    "holiday_season_totals": jobs.holiday_season_totals,
    "with_holiday_season": jobs.with_holiday_season,
    "with_date_keys": jobs.with_date_keys,
    "with_date_parts": jobs.with_date_parts,
    "with_period_lengths": jobs.with_period_lengths,
    "validate_calendar_requests": jobs.validate_calendar_requests,
    "holiday_rule_versions": jobs.holiday_rule_versions,
    "current_holiday_rules": jobs.current_holiday_rules,
    "closure_days": jobs.closure_days,
    "latest_daily_balances": jobs.latest_daily_balances,
    "stream_dedup_events": jobs.stream_dedup_events,
    "stream_ledger_daily_totals": jobs.stream_ledger_daily_totals,
    "top_devices_off_days": jobs.top_devices_off_days,
    "stream_site_daily_activity": jobs.stream_site_daily_activity,
    "stream_late_events": jobs.stream_late_events,
    "off_day_badge_ins": jobs.off_day_badge_ins,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(round(v, 2))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder_fixture", ["small_tables", "odd_tables"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got_df = JOBS[name](spark, folder)
    cols = got_df.columns
    got = _rows(got_df.collect())
    con = duck(folder)
    rel = con.execute(BY_QUERY[name])
    names = [d[0] for d in rel.description]
    assert names == cols, (names, cols)
    want = _rows(rel.fetchall())
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs[:5], diffs[:5]
