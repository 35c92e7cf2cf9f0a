"""Job behaviour: reruns, restarts, validation reasons and business-day measures against brute force."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kalends.operators.code_business_days import business_years
from kalends.functions.holidays import DEFAULT_RULES, HolidayRule
from kalends.plans import jobs
from kalends.plans import ledger as L
from kalends.plans import rules as RU
from kalends.plans import shipments as SH
from kalends.plans.calendar import CALENDAR_COLUMN_NAMES, build_calendar
from kalends.sources.store import publish_table
from kalends.sources.tables import SCHEMAS, read_stream, read_table
from kalends.streaming import activity as S
from kalends.streaming.sinks import read_merged
from tests.calendar_model import business_days_between, is_business


def test_load_ledger_facts_rerun_keeps_one_row_per_entry(spark, odd_tables, scratch):
    first = jobs.load_ledger_facts(spark, odd_tables, target=scratch)
    n = first.count()
    again = jobs.load_ledger_facts(spark, odd_tables, target=scratch)
    assert again.count() == n
    assert again.select("entry_id").distinct().count() == n
    raw = read_table(spark, odd_tables, "ledger_entries")
    datable = raw.where(F.col("posting_date").between("2000-01-01", "2100-12-31"))
    assert n == datable.select("entry_id").distinct().count()
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert quarantined.count() == raw.count() - datable.count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"missing_date", "out_of_range"}


def test_write_calendar_twice_gives_same_table(spark, small_tables, scratch):
    target = os.path.join(scratch, "calendar")
    out1 = jobs.write_calendar(spark, small_tables, target=target).first()
    out2 = jobs.write_calendar(spark, small_tables, target=target).first()
    assert out1.rows_written == out2.rows_written == 36890
    stored = spark.read.parquet(target)
    assert stored.columns == CALENDAR_COLUMN_NAMES and stored.count() == 36890
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    dates = []
    for f in files:
        dates += [r.cal_date for r in spark.read.parquet(os.path.join(target, f)).select("cal_date").collect()]
    assert dates == sorted(dates) and len(dates) == 36890


def test_write_calendar_to_a_catalog_table(spark, small_tables):
    name = "written_calendar"
    spark.range(3).write.mode("overwrite").saveAsTable(name)
    for _ in range(2):
        assert tuple(jobs.write_calendar(spark, small_tables, target=name).first()) == (name, 36890)
    stored = spark.table(name)
    assert stored.columns == CALENDAR_COLUMN_NAMES and stored.count() == 36890
    spark.sql(f"DROP TABLE {name}")


def test_write_calendar_refuses_a_damaged_calendar(spark, scratch):
    cal = build_calendar(spark, "2024-01-01", "2024-01-31", "2024-01-15 12:00:00")
    damaged = cal.unionByName(cal.limit(1))
    try:
        jobs.write_calendar_table(damaged, os.path.join(scratch, "never"))
        raise AssertionError("expected a violation")
    except ValueError:
        pass
    assert not os.path.exists(os.path.join(scratch, "never"))


def test_refresh_and_extend_stored_calendar(spark, small_tables, scratch):
    cal = jobs.build_calendar(spark, small_tables)
    name = "calendar_under_test"
    publish_table(spark, cal, name, scratch, "cal_date")
    refreshed = jobs.refresh_current_flags(spark, name, "2025-03-03 08:00:00", root=scratch)
    want = build_calendar(spark, "2000-01-01", "2100-12-31", "2025-03-03 08:00:00")
    assert refreshed.exceptAll(want).count() == 0 and want.exceptAll(refreshed).count() == 0
    extended = jobs.extend_calendar(spark, name, "2110-12-31", root=scratch)
    wider = build_calendar(spark, "2000-01-01", "2110-12-31", "2025-03-03 08:00:00")
    assert extended.count() == wider.count()
    assert extended.exceptAll(wider).count() == 0
    assert extended.where("cal_date = date'2101-01-01'").first().is_holiday_season is True


def test_calendar_from_requests_matches_single_builds(spark, small_tables, scratch):
    jobs.calendar_from_requests(spark, small_tables).write.parquet(os.path.join(scratch, "calendars"))
    many = spark.read.parquet(os.path.join(scratch, "calendars"))
    requests = read_table(spark, small_tables, "calendar_requests").collect()
    for r in requests:
        if r.start_date is None or r.end_date is None or r.as_of is None or r.start_date > r.end_date:
            assert many.where(F.col("request_id") == r.request_id).count() == 0
            continue
        one = build_calendar(spark, r.start_date, r.end_date, r.as_of, bool(r.corrected))
        got = many.where(F.col("request_id") == r.request_id).drop("request_id")
        assert got.exceptAll(one).count() == 0 and one.exceptAll(got).count() == 0, r.request_id


def test_validate_holiday_rules_reasons(spark):
    # Rules made up for the test, one per rejection reason.
    rows = [
        (1, 1, " corp_us ", "Fine Day", "Fixed", 2, 29, None, None, None, None, None, None, None, None, 1, False),
        (2, 1, "", "No Code", "fixed", 1, 2, None, None, None, None, None, None, True, False, 1, False),
        (3, 1, "A", "  ", "fixed", 1, 2, None, None, None, None, None, None, True, False, 1, False),
        (4, 1, "A", "x" * 51, "fixed", 1, 2, None, None, None, None, None, None, True, False, 1, False),
        (5, 1, "A", "Moon", "moon", 1, None, None, None, None, None, None, None, True, False, 1, False),
        (6, 1, "A", "Month", "fixed", 13, 1, None, None, None, None, None, None, True, False, 1, False),
        (7, 1, "A", "Day", "observed", 2, 30, None, None, None, None, None, None, True, False, 1, False),
        (8, 1, "A", "Weekday", "last", 5, None, 9, None, None, None, None, None, True, False, 1, False),
        (9, 1, "A", "Nth", "NTH ", 2, None, 6, 6, None, None, None, None, True, False, 1, False),
        (10, 1, "A", "Window", "window", 5, None, 2, None, 20, 14, None, None, True, False, 1, False),
    ]
    log = spark.createDataFrame([(*r, dt.datetime(2020, 1, 1)) for r in rows], SCHEMAS["holiday_rules"])
    out = {r.rule_id: (r.calendar_code_norm, r.reason) for r in RU.validate_holiday_rules(RU.current_holiday_rules(log)).collect()}
    assert out[1] == ("CORP-US", None)
    assert [out[i][1] for i in range(2, 11)] == [
        "missing_code", "missing_name", "name_too_long", "unknown_kind", "bad_month", "bad_day", "bad_weekday",
        "bad_nth", "bad_window",
    ]


def test_current_rules_merge_is_idempotent(spark, small_tables):
    log = read_table(spark, small_tables, "holiday_rules")
    once = RU.current_holiday_rules(log)
    twice = RU.current_holiday_rules(log, once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    deleted = log.groupBy("rule_id").agg(F.max_by("is_deleted", "version").alias("d")).where("d").count()
    assert once.count() == log.select("rule_id").distinct().count() - deleted


def test_closure_days_merge_overlaps_and_skip_backwards(spark):
    rows = [
        (1, "plant_north", "a", dt.date(2020, 1, 1), dt.date(2020, 1, 3), True),
        (2, " PLANT-NORTH", "b", dt.date(2020, 1, 3), dt.date(2020, 1, 4), None),
        (3, "PLANT-NORTH", "c", dt.date(2020, 2, 5), dt.date(2020, 2, 1), True),
        (4, "LAB", "d", dt.date(2026, 12, 30), None, False),
    ]
    periods = spark.createDataFrame(
        [(*r, dt.datetime(2019, 1, 1)) for r in rows], SCHEMAS["closure_periods"]
    )
    got = {(r.calendar_code, r.cal_date): (r.periods, r.closes_business) for r in RU.closure_days(periods).collect()}
    assert got == {
        ("PLANT-NORTH", dt.date(2020, 1, 1)): (1, True),
        ("PLANT-NORTH", dt.date(2020, 1, 2)): (1, True),
        ("PLANT-NORTH", dt.date(2020, 1, 3)): (2, True),
        ("PLANT-NORTH", dt.date(2020, 1, 4)): (1, False),
        ("LAB", dt.date(2026, 12, 30)): (1, False),
        ("LAB", dt.date(2026, 12, 31)): (1, False),
    }


def test_settlement_and_load_lags_match_brute_force(spark, odd_tables):
    ledger = read_table(spark, odd_tables, "ledger_entries")
    lags = {r.entry_id: r for r in L.settlement_lag_business_days(ledger).collect()}
    raw = {r.entry_id: r for r in ledger.collect()}
    assert len(lags) == len(raw)
    for eid, r in list(raw.items())[:600]:
        got = lags[eid]
        if r.posting_date is None or r.value_date is None:
            assert got.lag_business_days is None
        else:
            assert got.lag_business_days == business_days_between(r.posting_date, r.value_date, DEFAULT_RULES)
            assert got.lag_days == (r.value_date - r.posting_date).days
    late = {r.entry_id: r.load_lag_business_days for r in L.late_loaded_entries(ledger).collect()}
    for eid, r in list(raw.items())[:300]:
        if r.posting_date is None:
            assert eid not in late
            continue
        lag = business_days_between(r.posting_date, r.loaded_at.date(), DEFAULT_RULES)
        assert late.get(eid) == (lag if lag > 2 else None)


def test_shipment_sla_matches_brute_force(spark, small_tables):
    shipments = read_table(spark, small_tables, "shipments")
    rules = RU.valid_rules(RU.current_holiday_rules(read_table(spark, small_tables, "holiday_rules")))
    closures = RU.closure_days(read_table(spark, small_tables, "closure_periods"))
    sla = {r.shipment_id: r for r in SH.shipment_sla(shipments, business_years(rules, closures)).collect()}
    own = {}
    for r in rules.collect():
        own.setdefault(r.calendar_code, []).append(
            HolidayRule(r.priority, r.holiday_name, r.kind, r.rule_month, r.rule_day, r.rule_weekday, r.rule_nth,
                        r.day_from, r.day_to, r.first_year, r.year_step, r.closes_business, r.is_company_holiday)
        )
    closed = {}
    for r in closures.where("closes_business").collect():
        closed.setdefault(r.calendar_code, set()).add(r.cal_date)
    known = set(own) | {r.calendar_code for r in closures.select("calendar_code").distinct().collect() if r.calendar_code}

    def business(code, d):
        return is_business(d, list(DEFAULT_RULES) + own.get(code, []), False) and d not in closed.get(code, set())

    for s in shipments.orderBy("shipment_id").limit(300).collect():
        raw = (s.calendar_code or "").strip().upper().replace("_", "-") or None
        code = raw if raw in known else None
        due = None
        if s.promised_business_days is not None:
            d, left = s.shipped_on, s.promised_business_days
            while left > 0:
                d += dt.timedelta(days=1)
                left -= business(code, d)
            due = d
        got = sla[s.shipment_id]
        assert got.due_date == due, s
        if s.delivered_on is not None and s.delivered_on >= s.shipped_on:
            n = sum(business(code, s.shipped_on + dt.timedelta(days=i)) for i in range(1, (s.delivered_on - s.shipped_on).days + 1))
            assert got.transit_business_days == n


def _split_copy(spark, folder, name, target, parts):
    """Writes the table as ``parts`` files in arrival order, so a stream reads it in several batches."""
    df = read_table(spark, folder, name)
    order = "received_ts" if name == "activity_stream" else "loaded_at"
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(target)


def test_stream_restart_loses_and_doubles_nothing(spark, odd_tables, scratch):
    source = os.path.join(scratch, "activity_stream")
    _split_copy(spark, odd_tables, "activity_stream", source, 4)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    stream = spark.readStream.schema(SCHEMAS["activity_stream"]).option("maxFilesPerTrigger", 1).parquet(source)
    # First run: process one micro-batch and stop, as if the job were killed.
    q = S.start_dedup_events(stream, sink, ck, available_now=False, interval="1 second")
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0:
        q.awaitTermination(0.5)
    q.stop()
    S.start_dedup_events(stream, sink, ck).awaitTermination()
    got = read_merged(spark, sink, S.first_deliveries)
    batch = read_table(spark, odd_tables, "activity_stream")
    want = batch.groupBy("event_id").agg(F.count(F.lit(1)).alias("want_n"), F.min("received_ts").alias("want_first"))
    joined = got.join(want, "event_id", "full")
    bad = joined.where(
        F.col("deliveries").isNull() | F.col("want_n").isNull() | (F.col("deliveries") != F.col("want_n"))
        | (F.col("first_received_ts") != F.col("want_first"))
    )
    assert bad.count() == 0
    assert got.count() == want.count()


def test_stream_attach_equals_batch(spark, odd_tables, scratch):
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", "2024-01-15 12:00:00")
    S.start_attach_calendar(read_stream(spark, odd_tables, "activity_stream"), cal, sink, ck, 36890).awaitTermination()
    streamed = spark.read.parquet(sink)
    from kalends.operators.attach import attach_calendar

    batch = attach_calendar(read_table(spark, odd_tables, "activity_stream"), "event_ts", cal, S.CALENDAR_STREAM_COLUMNS)
    cols = batch.columns
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0


def test_month_end_close_by_code_matches_brute_force(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    rules = RU.valid_rules(RU.current_holiday_rules(read_table(spark, small_tables, "holiday_rules")))
    closures = RU.closure_days(read_table(spark, small_tables, "closure_periods"))
    got = {(r.calendar_code, r.posting_month, r.days_to_month_end): (r.entries, r.total_amount)
           for r in L.month_end_close_by_code(ledger, rules, closures).collect()}
    own, closed = {}, {}
    for r in rules.collect():
        own.setdefault(r.calendar_code, []).append(
            HolidayRule(r.priority, r.holiday_name, r.kind, r.rule_month, r.rule_day, r.rule_weekday, r.rule_nth,
                        r.day_from, r.day_to, r.first_year, r.year_step, r.closes_business, r.is_company_holiday)
        )
    for r in closures.where("closes_business").collect():
        closed.setdefault(r.calendar_code, set()).add(r.cal_date)
    known = set(own) | {r.calendar_code for r in closures.select("calendar_code").distinct().collect() if r.calendar_code}
    memo = {}

    def business(code, d):
        if (code, d) not in memo:
            memo[(code, d)] = is_business(d, list(DEFAULT_RULES) + own.get(code, []), False) and d not in closed.get(code, set())
        return memo[(code, d)]

    want = {}
    seen = set()
    for e in ledger.collect():
        if e.entry_id in seen:
            continue
        seen.add(e.entry_id)
        code = (e.calendar_code or "").strip().upper().replace("_", "-") or None
        d = e.posting_date
        if code is None or d is None or not (dt.date(2015, 1, 1) <= d <= dt.date(2026, 12, 31)):
            continue
        key = code if code in known else None
        if not business(key, d):
            continue
        month_end = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        after = sum(business(key, d + dt.timedelta(days=i)) for i in range(1, (month_end - d).days + 1))
        if after <= 4:
            k = (code, d.replace(day=1), after)
            n, total = want.get(k, (0, 0))
            want[k] = (n + 1, total + e.amount)
    assert got == want
