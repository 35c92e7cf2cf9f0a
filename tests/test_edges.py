"""Edge cases of build requests, late events and month-end totals."""

import datetime as dt

from pyspark.sql import functions as F

from kalends.operators.code_business_days import business_years
from kalends.functions.holidays import HolidayRule, holiday_flags, rules_frame
from kalends.operators.business_days import closing_days_by_year
from kalends.operators.holidays import rule_table_holidays
from kalends.plans import requests, shipments
from kalends.streaming.activity import late_events_view


def test_request_with_blank_code_gets_its_calendar(spark):
    day, clock = dt.date(2024, 1, 1), dt.datetime(2024, 1, 15)
    rows = [(1, " ", day, day, None, clock), (2, "A", day, day, None, None), (3, "A", dt.date(2024, 1, 2), day, None, clock)]
    schema = "request_id long, calendar_code string, start_date date, end_date date, corrected boolean, as_of timestamp"
    assert [r.request_id for r in requests.calendar_from_requests(spark.createDataFrame(rows, schema)).select("request_id").collect()] == [1]


def test_event_late_by_part_of_a_second(spark):
    at = dt.datetime(2024, 1, 15, 12)
    rows = [(k, 1, at, at + dt.timedelta(seconds=3600 + extra)) for k, extra in enumerate((0, 0.5, 2))]
    events = spark.createDataFrame(rows, "event_id long, device_id long, event_ts timestamp_ntz, first_received_ts timestamp_ntz")
    assert {r.event_id: r.delay_seconds for r in late_events_view(events).collect()} == {1: 3600, 2: 3602}


def test_long_window_flags_every_matching_day(spark):
    rule = HolidayRule(1, "Stocktaking", "window", 2, weekday=2, day_from=1, day_to=40, closes_business=True)
    days = spark.sql("SELECT explode(sequence(DATE'2023-12-01', DATE'2025-03-31')) AS d")
    literal = [r.d for r in days.filter(holiday_flags(F.col("d"), [rule])["is_holiday"]).orderBy("d").collect()]
    table = rule_table_holidays(rules_frame(spark, [rule]), "2023-12-01", "2025-03-31").orderBy("cal_date").collect()
    assert literal == [r.cal_date for r in table] and len(literal) == 8
    by_year = closing_days_by_year(spark, [rule]).filter("year IN (2024, 2025)").orderBy("year").collect()
    assert literal == [d for r in by_year for d in r.closed]


def test_rules_with_the_same_priority_stay_apart(spark):
    rules = [HolidayRule(1, "Open", "fixed", 5, day=2), HolidayRule(1, "Closed", "fixed", 5, day=3, closes_business=True)]
    flags = holiday_flags(F.col("d"), rules)
    rows = spark.sql("SELECT explode(sequence(DATE'2024-05-02', DATE'2024-05-04')) AS d").select(flags["holiday_name"], flags["closes_business"])
    assert [tuple(r) for r in rows.collect()] == [("Open", False), ("Closed", True), (None, False)]


def test_shipment_is_due_after_a_long_closure(spark):
    day = dt.date(2026, 3, 2)
    schema = "shipment_id long, calendar_code string, carrier string, shipped_on date, delivered_on date, promised_business_days int"
    sent = spark.createDataFrame([(1, "A", "x", day, None, 1)], schema)
    closures = spark.sql("SELECT 'A' AS calendar_code, explode(sequence(DATE'2026-03-01', DATE'2029-06-30')) AS cal_date, 1L AS periods, true AS closes_business")
    rules = rules_frame(spark, []).withColumn("calendar_code", F.lit("A")).withColumn("rule_id", F.lit(1))
    assert [r.due_date for r in shipments.shipment_sla(sent, business_years(rules, closures)).collect()] == [dt.date(2029, 7, 2)]
