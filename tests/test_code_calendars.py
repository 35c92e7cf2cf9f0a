"""Jobs on each code's own calendar, against scans day by day in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from kalends.functions.holidays import DEFAULT_RULES, HolidayRule
from kalends.operators.code_business_days import with_business_count, with_business_date, with_own_calendar
from kalends.plans import jobs
from kalends.plans import rules as RU
from kalends.plans.requests import calendar_from_requests, roll_calendars_forward
from kalends.plans.site_activity import site_activity_gaps
from kalends.sources.tables import SCHEMAS, read_table
from tests.calendar_model import is_business

DAY = dt.timedelta(days=1)
FIELDS = ("kind", "rule_month", "rule_day", "rule_weekday", "rule_nth", "day_from", "day_to", "first_year", "year_step")


def norm(code):
    return (code or "").strip().upper().replace("_", "-") or None


def as_rule(row, name="own"):
    return HolidayRule(holiday_name=name, closes_business=True, is_company_holiday=False, priority=1, **{f.removeprefix("rule_"): row[f] for f in FIELDS})


class Calendars:
    """Whether a day is a business day of a code, by the given rule rows and closures."""

    def __init__(self, rules, periods):
        self.rules, self.periods = defaultdict(list), defaultdict(list)
        for r in rules:
            self.rules[norm(r.calendar_code)].append(as_rule(r))
        for p in periods:
            if p.closes_business:
                self.periods[norm(p.calendar_code)].append((p.start_date, p.end_date or dt.date(2026, 12, 31)))
        self.is_open = lru_cache(None)(self._is_open)

    def _is_open(self, code, day):
        own = self.rules.get(code, []) if code else []
        closed = any(s <= day <= e for s, e in (self.periods.get(code, []) if code else []))
        return not closed and is_business(day, (*DEFAULT_RULES, *own), False)


def calendars(spark, tables):
    rules = RU.valid_rules(RU.current_holiday_rules(read_table(spark, tables, "holiday_rules"))).where("closes_business").collect()
    return Calendars(rules, read_table(spark, tables, "closure_periods").collect())


@pytest.fixture(scope="module")
def years(spark, small_tables):
    return jobs._business_years(spark, small_tables)


def test_counts_and_dates_equal_a_scan(spark, small_tables, years):
    model = calendars(spark, small_tables)
    first, last = dt.date(2017, 12, 20), dt.date(2028, 1, 10)
    codes = ["corp_us ", "LAB-CENTRAL", "PLANT-NORTH", "unheard-of", None]
    days = [first + k * DAY for k in range((last - first).days + 1)]
    rows = spark.createDataFrame([(c, d) for c in codes for d in days], "code string, day date")
    rows = with_business_count(with_own_calendar(rows, years, "code"), years, "calendar", "day", "n", "is_open")
    rows = with_business_date(rows.withColumn("next", F.col("n") + 1), years, "calendar", "next", "after")
    found = {(r.code, r.day): r for r in rows.collect()}
    assert len(found) == len(codes) * len(days)
    for code in codes:
        base, after = found[code, first].n - model.is_open(norm(code), first), None
        for day in days:
            row, opened = found[code, day], model.is_open(norm(code), day)
            base += opened
            assert (row.n, row.is_open) == (base, opened), (code, day)
        for day in reversed(days):
            if after:
                assert found[code, day].after == after, (code, day)
            after = day if model.is_open(norm(code), day) else after


def test_far_dates(spark, years):
    days = [(c, d) for c in ("CORP-US", "*") for d in (dt.date(1, 1, 1), dt.date(1, 1, 2), dt.date(1753, 1, 1), dt.date(1899, 12, 30), dt.date(9999, 12, 30), dt.date(9999, 12, 31), None)]
    rows = with_business_count(spark.createDataFrame(days, "calendar string, day date"), years, "calendar", "day", "n", "is_open")
    rows = with_business_date(rows, years, "calendar", "n", "at")
    for r in rows.collect():
        if r.day is None:
            assert r.n is None and r.at is None and r.is_open is None
        elif r.is_open:
            assert r.at == r.day
        else:
            assert r.at is None or r.at < r.day
    assert rows.where("day = date'9999-12-31'").first().is_open is False  # New Year's Day of the next year is observed


def test_restatements_equal_a_replay_of_the_log(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        log = RU.distinct_versions(read_table(spark, tables, "holiday_rules"))
        # Each version is validated as a rule of its own.
        numbered = log.select(F.struct("rule_id", "version").alias("rule_id"), *[c for c in RU.RULE_COLUMNS if c != "rule_id"])
        valid = {tuple(r.rule_id): r for r in RU.valid_rules(numbered).collect()}
        versions, periods = log.collect(), read_table(spark, tables, "closure_periods").collect()

        @lru_cache(None)
        def known(at):
            latest = {}
            for v in versions:
                if (at is None or v.changed_at <= at) and v.version >= latest.get(v.rule_id, v).version:
                    latest[v.rule_id] = v
            live = [valid.get((v.rule_id, v.version)) for v in latest.values() if not v.is_deleted]
            return Calendars([r for r in live if r and r.closes_business], [p for p in periods if at is None or p.created_at <= at])

        changes = sorted([v.changed_at for v in versions] + [p.created_at for p in periods])
        expected = set()
        for e in read_table(spark, tables, "ledger_entries").select("entry_id", "calendar_code", "posting_date", "loaded_at").distinct().collect():
            code = norm(e.calendar_code)
            if code and e.posting_date and e.loaded_at:
                at = max((t for t in changes if t <= e.loaded_at), default=dt.datetime(1, 1, 1))
                was, now = known(at).is_open(code, e.posting_date), known(None).is_open(code, e.posting_date)
                if was != now:
                    expected.add((e.entry_id, code, e.posting_date, e.loaded_at, was, now))
        found = [tuple(r) for r in jobs.business_day_restatements(spark, tables).collect()]
        assert expected and set(found) == expected and len(found) == len({r[0] for r in found})


def test_activity_gaps_equal_a_scan(spark, small_tables):
    model, seen = calendars(spark, small_tables), defaultdict(set)
    # Every third day of a site is taken out, so that it has gaps with weekends, holidays and closures inside.
    events = read_table(spark, small_tables, "activity_stream").where("dayofyear(event_ts) % 40 > 12 OR dayofweek(event_ts) IN (1, 7)")
    for r in events.select("site_code", F.to_date("event_ts").alias("day")).distinct().collect():
        if norm(r.site_code):
            seen[norm(r.site_code)].add(r.day)
    expected = set()
    for site, days in seen.items():
        run, day = [], min(days)
        while day <= max(days):
            if model.is_open(site, day):
                if day in days:
                    expected |= {(site, run[0], run[-1], len(run))} if run else set()
                    run = []
                else:
                    run.append(day)
            day += DAY
        expected |= {(site, run[0], run[-1], len(run))} if run else set()
    found = [tuple(r) for r in site_activity_gaps(events, jobs._business_years(spark, small_tables)).collect()]
    assert len(expected) > 50 and set(found) == expected and len(found) == len(expected)


def test_shipments_hit_by_closures_equal_a_nested_loop(spark, tiny_tables, odd_tables):
    for tables in (tiny_tables, odd_tables):
        expected, periods = set(), read_table(spark, tables, "closure_periods").collect()
        for s in read_table(spark, tables, "shipments").distinct().collect():
            for p in periods:
                end = p.end_date or dt.date(2026, 12, 31)
                if norm(s.calendar_code) and norm(s.calendar_code) == norm(p.calendar_code) and p.start_date <= end and (not s.delivered_on or s.delivered_on >= s.shipped_on):
                    a, b = max(s.shipped_on, p.start_date), min(s.delivered_on or end, end)
                    if a <= b:
                        expected.add((s.shipment_id, p.period_id, p.label, bool(p.closes_business), a, b, (b - a).days + 1))
        assert expected and {tuple(r) for r in jobs.shipments_hit_by_closures(spark, tables).collect()} == expected


def test_cash_ladder_equals_a_scan(spark, odd_tables, scratch):
    model, ladder = calendars(spark, odd_tables), defaultdict(lambda: [0, 0, Decimal(0)])
    unsettled = 0
    for e in read_table(spark, odd_tables, "ledger_entries").dropDuplicates(["entry_id"]).collect():
        day = e.value_date
        while day and not model.is_open(norm(e.calendar_code), day):
            day = day + DAY if day < dt.date.max else None
        if day is None:
            unsettled += 1
            continue
        row = ladder[e.currency and e.currency.strip().upper(), day]
        row[0] += 1
        row[1] += day != e.value_date
        row[2] += e.amount
    found = jobs.settlement_cash_ladder(spark, odd_tables, quarantine=f"{scratch}/unsettled").collect()
    assert {(r.currency, r.settlement_date): [r.entries, r.rolled, r.net_amount] for r in found} == dict(ladder)
    for currency in {r.currency for r in found}:
        rows = sorted((r for r in found if r.currency == currency), key=lambda r: r.settlement_date)
        assert rows[-1].position == sum(r.net_amount for r in rows)
    assert spark.read.parquet(f"{scratch}/unsettled").count() == unsettled > 0


def test_rules_as_of_a_time(spark, small_tables):
    log = read_table(spark, small_tables, "holiday_rules")
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(RU.holiday_rules_as_of(log, "2100-01-01")) == rows(RU.current_holiday_rules(log))
    assert rows(RU.holiday_rules_as_of(log, "1900-01-01")) == []
    assert 0 < len(rows(RU.holiday_rules_as_of(log, "2021-01-01 00:00:00"))) < log.select("rule_id").distinct().count()


def test_rolled_calendars_equal_a_fresh_build(spark):
    # Requests made up for the test: default, corrected, already long enough, without an end, backwards.
    day, clock = dt.date, dt.datetime(2024, 1, 15, 12)
    rows = [(1, "A", day(2024, 11, 20), day(2024, 12, 21), False, clock), (2, "A", day(2024, 12, 21), day(2024, 12, 21), True, clock),
            (3, None, day(2024, 12, 1), day(2025, 6, 30), None, clock), (4, "A", day(2024, 1, 1), None, False, clock), (5, "A", day(2024, 1, 2), day(2024, 1, 1), False, clock)]
    requests = spark.createDataFrame([(*r, clock) for r in rows], SCHEMAS["calendar_requests"])
    stored = calendar_from_requests(requests)
    rolled = roll_calendars_forward(stored, requests, "2025-03-03 08:00:00", "2025-02-28")
    wanted = [(r[0], r[1], r[2], max(r[3], day(2025, 2, 28)), r[4], dt.datetime(2025, 3, 3, 8)) for r in rows[:3]]
    fresh = calendar_from_requests(spark.createDataFrame([(*r, clock) for r in wanted], SCHEMAS["calendar_requests"]))
    content = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[:2])
    first = content(rolled)
    assert first == content(fresh)
    assert content(roll_calendars_forward(rolled, requests, "2025-03-03 08:00:00", "2025-02-28")) == first


def test_business_days_numbered_per_code_and_month(spark, small_tables):
    months = defaultdict(list)
    for r in jobs._calendar_by_code(spark, small_tables).where("is_business_day AND year(cal_date) < 2018").collect():
        months[r.calendar_code, r.cal_date.replace(day=1)].append(r.cal_date)
    expected = {(code, day, n + 1, len(days) - n - 1) for (code, _), days in months.items() for n, day in enumerate(sorted(days))}
    found = jobs.business_day_of_month_by_code(spark, small_tables).where("year(cal_date) < 2018").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_service_levels_per_code_and_year(spark, tiny_tables):
    status = {r.shipment_id: r.status for r in jobs.shipment_sla(spark, tiny_tables).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for s in read_table(spark, tiny_tables, "shipments").collect():
        counts[norm(s.calendar_code), s.shipped_on.year][status[s.shipment_id]] += 1
    found = jobs.shipment_sla_by_code_year(spark, tiny_tables).collect()
    assert len(found) == len(counts)
    for r in found:
        own = counts[r.calendar_code, r.ship_year]
        done = own["on_time"] + own["late"]
        assert (r.shipments, r.delivered, r.on_time, r.late, r.in_transit) == (sum(own.values()), done, own["on_time"], own["late"], own["in_transit"])
        assert r.on_time_rate == (own["on_time"] / done if done else None)
