"""Ledger and balance measures against brute force, and approximate queries within their stated error."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from kalends.functions.holidays import DEFAULT_RULES
from kalends.plans import balances as B
from kalends.plans import ledger as L
from kalends.plans.calendar import build_calendar
from kalends.sources.tables import read_table
from tests.calendar_model import is_business, matches

ONE = dt.timedelta(days=1)


def _entries(ledger_rows):
    seen = {}
    for r in ledger_rows:
        seen.setdefault(r.entry_id, r)
    return list(seen.values())


def _bd(d):
    return is_business(d, DEFAULT_RULES, False)


def test_month_end_close_activity_matches_brute_force(spark, odd_tables):
    ledger = read_table(spark, odd_tables, "ledger_entries")
    got = {(r.posting_month, r.days_to_month_end): (r.entries, r.total_amount)
           for r in L.month_end_close_activity(ledger).collect()}
    want = defaultdict(lambda: [0, 0])
    for e in _entries(ledger.collect()):
        d = e.posting_date
        if d is None or not (dt.date(2000, 1, 1) <= d <= dt.date(2100, 12, 31)) or not _bd(d):
            continue
        month_end = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - ONE
        n, x = 0, d + ONE
        while x <= month_end:
            n += _bd(x)
            x += ONE
        if n <= 4:
            want[(d.replace(day=1), n)][0] += 1
            want[(d.replace(day=1), n)][1] += e.amount
    assert got == {k: tuple(v) for k, v in want.items()}


def test_ledger_weekly_totals_business_days(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    for r in L.ledger_weekly_totals(ledger).limit(200).collect():
        assert r.week_start.isoweekday() == 7
        assert r.business_days == sum(_bd(r.week_start + dt.timedelta(days=i)) for i in range(7))


def test_month_end_balances_match_brute_force(spark, odd_tables):
    raw = read_table(spark, odd_tables, "daily_balances")
    daily = B.latest_daily_balances(raw)
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", "2024-01-15 12:00:00")
    got = {(r.account_id, r.month_start): (r.balance_date, r.balance) for r in B.month_end_balances(daily, cal).collect()}
    rows = defaultdict(list)
    for r in daily.collect():
        rows[(r.account_id, r.cal_date.replace(day=1))].append(r)
    want = {}
    for (acct, month), rs in rows.items():
        end = (month + dt.timedelta(days=32)).replace(day=1) - ONE
        while not _bd(end):
            end -= ONE
        before = [r for r in rs if r.cal_date <= end]
        if before:
            best = max(before, key=lambda r: r.cal_date)
            want[(acct, month)] = (best.cal_date, best.balance)
    assert got == want


def test_latest_daily_balances_picks_latest_then_greatest(spark, odd_tables):
    raw = read_table(spark, odd_tables, "daily_balances")
    got = {(r.account_id, r.date_key): r.balance for r in B.latest_daily_balances(raw).collect()}
    best = {}
    for r in raw.collect():
        if r.date_key is None or not 36526 <= r.date_key <= 73415:
            continue
        k = (r.account_id, r.date_key)
        if k not in best or (r.snapshot_at, r.balance) > (best[k].snapshot_at, best[k].balance):
            best[k] = r
    assert got == {k: v.balance for k, v in best.items()}


def test_approx_distinct_accounts_within_five_percent(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    approx = {(r.cal_year, r.day_type): r.approx_accounts for r in L.approx_distinct_accounts_by_day_type(ledger).collect()}
    exact = defaultdict(set)
    for r in ledger.select("account_id", "posting_date").collect():
        d = r.posting_date
        if d is None or not (dt.date(2000, 1, 1) <= d <= dt.date(2100, 12, 31)):
            continue
        hol = any(matches(d, rule) for rule in DEFAULT_RULES)
        kind = "holiday" if hol else ("business" if _bd(d) else "weekend")
        exact[(d.year, kind)].add(r.account_id)
    assert set(approx) == set(exact)
    for k, accounts in exact.items():
        assert abs(approx[k] - len(accounts)) <= 0.05 * len(accounts), k


def test_approx_lag_quantiles_within_one_percent_rank(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    lags = L.settlement_lag_business_days(ledger, with_source=True).where(F.col("lag_business_days").isNotNull())
    by_source = defaultdict(list)
    for r in lags.collect():
        by_source[r.source_system].append(r.lag_business_days)
    for r in L.approx_settlement_lag_quantiles(ledger).collect():
        values = sorted(by_source[r.source_system])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * n
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.source_system, q, v)
