"""Monthly balance and ledger measures against plain Python, day by day."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

from kalends.functions.holidays import DEFAULT_RULES
from kalends.plans import balances as B
from kalends.plans import jobs
from kalends.plans import ledger as L
from kalends.sources.tables import read_table
from tests.calendar_model import is_business

DAY = dt.timedelta(days=1)


def test_average_balances_equal_a_sum_over_days(spark, odd_tables):
    accounts = defaultdict(dict)
    for r in B.latest_daily_balances(read_table(spark, odd_tables, "daily_balances")).collect():
        accounts[r.account_id][r.cal_date] = (r.balance, r.currency)
    sums = defaultdict(lambda: [0, Decimal(0)])
    for account, known in accounts.items():
        day, last = min(known), max(known)
        end = last.replace(day=calendar.monthrange(last.year, last.month)[1])
        while day <= end:
            balance, currency = held = known.get(day) or held
            row = sums[account, day.replace(day=1), currency]
            row[0] += 1
            row[1] += balance
            day += DAY
    found = jobs.average_daily_balances(spark, odd_tables).collect()
    assert {(r.account_id, r.month_start, r.currency): [r.days, r.balance_sum] for r in found} == dict(sums)
    assert all(abs(r.average_balance - float(r.balance_sum) / r.days) < 1e-6 for r in found)


def test_month_to_date_pace_equals_a_scan(spark, odd_tables):
    posted = defaultdict(lambda: defaultdict(Decimal))
    for r in L.ledger_facts(read_table(spark, odd_tables, "ledger_entries")).collect():
        posted[r.currency, r.posting_date.year, r.posting_date.month][r.posting_date] += r.amount
    to_date = {}
    for (currency, year, month), amounts in posted.items():
        days = [dt.date(year, month, d) for d in range(1, calendar.monthrange(year, month)[1] + 1)]
        open_days = [d for d in days if is_business(d, DEFAULT_RULES, False)]
        for n, day in enumerate(open_days, 1):
            until = days[-1] if day == open_days[-1] else day
            to_date[currency, year, month, n] = (day, sum((a for d, a in amounts.items() if d <= until), Decimal(0)))
    expected = {}
    for (currency, year, month, n), (day, amount) in to_date.items():
        before = [to_date[currency, year - 1, month, k][1] for k in range(1, n + 1) if (currency, year - 1, month, k) in to_date]
        expected[currency, day] = (n, amount, before[-1] if before else Decimal(0))
    found = jobs.ledger_month_to_date_pace(spark, odd_tables).collect()
    assert {(r.currency, r.cal_date): (r.business_day_number, r.month_to_date, r.prior_year_to_date) for r in found} == expected
    assert len(found) == len(expected)
