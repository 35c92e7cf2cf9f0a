"""Reconciled balances, shipment backlog, machine runs, forecasts and value dates against plain replays of the rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from kalends.functions.holidays import DEFAULT_RULES
from kalends.plans import balances as B
from kalends.plans import jobs
from kalends.plans import ledger as L
from kalends.plans.forecasts import forecast_daily_entries
from kalends.sources.tables import read_table
from tests.calendar_model import is_business

ONE = dt.timedelta(days=1)


def test_balances_reconcile_with_every_posting_counted_once(spark, odd_tables, scratch):
    uncovered = os.path.join(scratch, "uncovered")
    got = {(r.account_id, r.currency, r.opening_date): r for r in jobs.reconcile_balances(spark, odd_tables, uncovered).collect()}
    facts = L.ledger_facts(read_table(spark, odd_tables, "ledger_entries")).collect()
    days = defaultdict(dict)
    for r in B.latest_daily_balances(read_table(spark, odd_tables, "daily_balances")).collect():
        days[r.account_id, r.currency.strip().upper()][r.cal_date] = r.balance
    postings, want, covered = defaultdict(list), {}, set()
    for r in facts:
        postings[r.account_id, r.currency].append(r)
    for (account, currency), balances in days.items():
        order = sorted(balances)
        for a, b in zip(order, order[1:]):
            between = [r for r in postings[account, currency] if a < r.posting_date <= b]
            covered |= {r.entry_id for r in between}
            want[account, currency, a] = (b, balances[a], balances[b], len(between), sum((r.amount for r in between), Decimal(0)))
    assert want and {k: (r.closing_date, r.opening_balance, r.closing_balance, r.entries, r.posted) for k, r in got.items()} == want
    assert all(r.difference == r.closing_balance - r.opening_balance - r.posted and r.is_reconciled == (r.difference == 0) for r in got.values())
    left = [r.entry_id for r in spark.read.parquet(uncovered).collect()]
    assert sorted(left) == sorted(r.entry_id for r in facts if r.entry_id not in covered)


def test_reconciliation_of_made_up_postings(spark):
    # Made-up account: a posting on the opening day counts before it, one on the closing day within.
    day = lambda n: dt.date(2024, 5, n)
    daily = spark.createDataFrame([(1, day(1), Decimal(10), " usd"), (1, day(4), Decimal(15), "USD"), (1, day(9), Decimal(15), "USD"), (1, day(2), Decimal(7), "EUR")],
                                  "account_id long, cal_date date, balance decimal(18,2), currency string")
    facts = spark.createDataFrame([(k, 1, day(n), Decimal(a), c) for k, (n, a, c) in enumerate(
        [(1, 99, "USD"), (2, 2, "USD"), (4, 3, "USD"), (5, 1, None), (9, 4, "USD"), (10, 5, "USD"), (3, 6, "EUR")])],
        "entry_id long, account_id long, posting_date date, amount decimal(18,2), currency string")
    got = B.reconcile_balances(daily, facts).orderBy("opening_date").collect()
    assert [(r.currency, r.closing_date, r.entries, r.posted, r.is_reconciled) for r in got] == [("USD", day(4), 2, 5, True), ("USD", day(9), 1, 4, False)]
    assert sorted(r.entry_id for r in B.postings_without_balances(daily, facts).collect()) == [0, 3, 5, 6]


def test_backlog_matches_a_count_of_open_shipments(spark, odd_tables):
    got = {(r.calendar_code, r.cal_date): r for r in jobs.shipment_backlog(spark, odd_tables).collect()}
    sla = {r.shipment_id: r for r in jobs.shipment_sla(spark, odd_tables).collect()}
    by_code = defaultdict(list)
    for r in read_table(spark, odd_tables, "shipments").collect():
        if sla[r.shipment_id].status != "invalid":
            code = (r.calendar_code or "").strip().upper().replace("_", "-") or None
            by_code[code].append((r.shipped_on, r.delivered_on or dt.date.max, sla[r.shipment_id].due_date or dt.date.max))
    first, last = dt.date(2015, 1, 1), dt.date(2026, 12, 31)
    assert set(got) == {(code, first + ONE * k) for code in by_code for k in range((last - first).days + 1)}
    for (code, day), r in got.items():
        if day.day in (1, 2, 17):
            open_ones = [due for sent, received, due in by_code[code] if sent <= day < received]
            assert (r.open_shipments, r.overdue_shipments) == (len(open_ones), sum(due <= day for due in open_ones)), (code, day)
    known = {(r.calendar_code, r.cal_date): r.is_business_day for r in jobs.business_calendar_by_code(spark, odd_tables).collect()}
    for key, r in got.items():
        assert r.is_business_day == known.get(key, is_business(key[1], DEFAULT_RULES, False))


def test_machine_runs_match_a_replay_and_late_events_correct_them(spark, tiny_tables, scratch):
    events = read_table(spark, tiny_tables, "activity_stream")
    source, target = os.path.join(scratch, "activity_stream.parquet"), os.path.join(scratch, "runs")
    for part in (0, 1):
        events.where(F.pmod("event_id", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(source)
        runs = jobs.stream_machine_runs(spark, scratch, target=target).collect()
    first = {}
    for r in events.collect():
        if r.event_id not in first or r.received_ts < first[r.event_id].received_ts:
            first[r.event_id] = r
    devices = defaultdict(list)
    for r in first.values():
        if r.event_kind.lower() in ("machine_start", "machine_stop"):
            devices[r.device_id].append((r.event_ts, r.event_id, r.event_kind.lower()))
    want = {}
    for device, points in devices.items():
        points.sort()
        for a, b in zip(points, points[1:]):
            if (a[2], b[2]) == ("machine_start", "machine_stop"):
                off, at = dt.timedelta(0), a[0]
                while at < b[0]:
                    until = min(b[0], dt.datetime.combine(at.date() + ONE, dt.time()))
                    off += dt.timedelta(0) if is_business(at.date(), DEFAULT_RULES, False) else until - at
                    at = until
                micro = dt.timedelta(microseconds=1)
                want[a[1]] = (b[1], device, a[0], b[0], Decimal((b[0] - a[0]) // micro) / 10**6, Decimal(off // micro) / 10**6)
    assert want and {r.start_event_id: tuple(r)[1:] for r in runs} == want and len(runs) == len(want)


def test_forecast_beats_last_year_and_ignores_the_future(spark, small_tables):
    ledger, cutoff = read_table(spark, small_tables, "ledger_entries"), dt.date(2025, 12, 31)
    got = {(r.source_system, r.cal_date): r for r in forecast_daily_entries(ledger, cutoff).collect()}
    entries = L.clean_entries(ledger, ["source_system"]).select("source_system", "posting_date").collect()
    counts = Counter((r.source_system, r.posting_date) for r in entries)
    sources = {r.source_system for r in entries if r.posting_date <= cutoff}
    assert set(got) == {(s, cutoff + ONE * k) for s in sources for k in range(1, 365)}
    assert all(r.actual == counts[k] and r.forecast >= 0 for k, r in got.items())
    naive = sum((counts[s, d - ONE * 364] - r.actual) ** 2 for (s, d), r in got.items())
    assert sum((r.forecast - r.actual) ** 2 for r in got.values()) <= 0.75 * naive
    past = forecast_daily_entries(ledger.where(F.col("posting_date") <= cutoff), cutoff).collect()
    assert all(abs(r.forecast - got[r.source_system, r.cal_date].forecast) < 1e-9 and r.actual == 0 for r in past)


def test_value_dates_follow_the_calendar_of_their_code(spark, odd_tables):
    ledger = read_table(spark, odd_tables, "ledger_entries")
    got = jobs.ledger_value_date_business_day_by_code(spark, odd_tables).collect()
    assert len(got) == ledger.count()
    known = {(r.calendar_code, r.cal_date): (r.is_holiday, r.is_closed, r.is_business_day) for r in jobs.business_calendar_by_code(spark, odd_tables).collect()}
    codes = {code for code, _ in known}
    for r in got:
        flags = (r.is_holiday, r.is_closed, r.is_business_day)
        if r.calendar_code is None or r.value_date is None:
            assert flags == (None, None, None)
        elif (r.calendar_code, r.value_date) in known:
            assert flags == known[r.calendar_code, r.value_date]
        elif r.calendar_code not in codes:
            assert flags[1:] == (False, is_business(r.value_date, DEFAULT_RULES, False))
        else:
            assert None not in flags
