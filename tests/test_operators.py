"""Column operators on fact rows: row preservation, NULL and stray dates, brute-force agreement."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from kalends.functions.holidays import DEFAULT_RULES
from kalends.operators import attributes as A
from kalends.operators.attach import attach_calendar
from kalends.operators.business_days import with_adjacent_business_days, with_business_days_between
from kalends.operators.holidays import holiday_days, rule_table_holidays, with_holidays
from kalends.operators.seasons import with_holiday_season
from kalends.plans.calendar import build_calendar
from kalends.functions.holidays import rules_frame
from kalends.sources.spine import date_spine
from kalends.sources.tables import read_table
from tests.calendar_model import business_days_between, dow, is_business, matches

STRAYS = [dt.date(1753, 1, 1), dt.date(1899, 12, 30), dt.date(1999, 12, 31), dt.date(2000, 2, 29),
          dt.date(2101, 3, 1), dt.date(9999, 12, 31), dt.date(1, 1, 1)]

OPERATORS = [
    A.with_date_keys, A.with_date_parts, A.with_day_labels, A.with_period_labels, A.with_period_positions,
    A.with_week_numbers, A.with_period_bounds, A.with_period_lengths, A.with_current_flags, A.with_fiscal_periods,
    with_holidays, with_holiday_season, with_adjacent_business_days,
]


def _dates(spark, days):
    return spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, d date")


def test_operators_keep_rows_and_null_dates_give_nulls(spark, odd_tables):
    ledger = read_table(spark, odd_tables, "ledger_entries")
    n = ledger.count()
    for op in OPERATORS:
        out = op(ledger, "posting_date")
        assert out.count() == n, op.__name__
        added = [c for c in out.columns if c not in ledger.columns or c == "loaded_at"]
        nulls = out.where(F.col("posting_date").isNull())
        for c in added:
            if c in ("loaded_at", "year_quarter_label", "holiday_season_name"):
                continue
            assert nulls.where(F.col(c).isNotNull()).count() == 0, (op.__name__, c)


def test_stray_dates_are_computed(spark):
    df = _dates(spark, STRAYS)
    out = A.with_period_bounds(A.with_date_keys(df, "d"), "d").orderBy("id").collect()
    for row, d in zip(out, STRAYS):
        assert row.date_key == (d - dt.date(1899, 12, 30)).days
        want_end = d + dt.timedelta(days=7 - dow(d)) if d <= dt.date(9999, 12, 25) else None
        assert row.week_end == want_end
        assert row.week_start <= d if row.week_start else d.year == 1


def test_holiday_flags_match_model_on_random_dates(spark):
    rng = random.Random(7)
    days = [dt.date(1, 1, 1) + dt.timedelta(days=rng.randrange(3_652_058)) for _ in range(3000)] + STRAYS
    for corrected in (False, True):
        out = with_holidays(_dates(spark, days), "d", corrected=corrected).orderBy("id").collect()
        for row, d in zip(out, days):
            hits = [r for r in DEFAULT_RULES if matches(d, r, corrected)]
            assert row.is_business_day == is_business(d, DEFAULT_RULES, corrected), d
            assert row.holiday_name == (max(hits, key=lambda r: r.priority).holiday_name if hits else None), d


def test_both_rule_forms_agree(spark):
    spine = date_spine(spark, "1990-01-01", "2110-12-31")
    for corrected in (False, True):
        by_predicate = holiday_days(spine, DEFAULT_RULES, corrected).select("cal_date", "priority")
        rules = rules_frame(spark).withColumnRenamed("priority", "priority")
        by_year = rule_table_holidays(rules, "1990-01-01", "2110-12-31", corrected).select("cal_date", "priority")
        assert by_predicate.exceptAll(by_year).count() == 0
        assert by_year.exceptAll(by_predicate).count() == 0


def test_holiday_day_counts(spark):
    spine = date_spine(spark, "2000-01-01", "2100-12-31")
    counts = {
        kind: holiday_days(spine, [r for r in DEFAULT_RULES if r.kind == kind]).count()
        for kind in ("fixed", "observed", "nth", "last", "window")
    }
    assert counts == {"fixed": 303, "observed": 347, "nth": 606, "last": 101, "window": 51}
    observed = [r for r in DEFAULT_RULES if r.kind == "observed"]
    assert holiday_days(spine, observed, corrected=True).count() == 404


def test_business_days_between_matches_brute_force(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(400):
        a = dt.date(1990, 1, 1) + dt.timedelta(days=rng.randrange(15000))
        b = a + dt.timedelta(days=rng.randrange(-40, 400))
        pairs.append((a, b))
    pairs += [(dt.date(1753, 1, 1), dt.date(1760, 6, 1)), (dt.date(2024, 1, 12), dt.date(2024, 1, 12)),
              (dt.date(2020, 12, 31), dt.date(2021, 1, 4)), (None, dt.date(2024, 1, 1))]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a date, b date")
    for corrected in (False, True):
        rules = DEFAULT_RULES
        out = with_business_days_between(df, "a", "b", "lag", rules, corrected).orderBy("id").collect()
        for row, (a, b) in zip(out, pairs):
            want = None if a is None or b is None else business_days_between(a, b, rules, corrected)
            assert row.lag == want, (a, b, corrected)


def test_corrected_neighbours_match_brute_force(spark):
    rng = random.Random(5)
    days = [dt.date(1800, 1, 1) + dt.timedelta(days=rng.randrange(120000)) for _ in range(1500)]
    days += [dt.date(2020, 12, 24), dt.date(2020, 12, 25), dt.date(2021, 12, 31), dt.date(9999, 12, 31),
             dt.date(1, 1, 1), dt.date(1, 1, 3)]
    out = with_adjacent_business_days(_dates(spark, days), "d", corrected=True).orderBy("id").collect()

    def walk(d, step):
        x = d
        while True:
            try:
                x = x + dt.timedelta(days=step)
            except OverflowError:
                return None
            if is_business(x, DEFAULT_RULES, True):
                return x

    for row, d in zip(out, days):
        assert (row.prev_business_day, row.next_business_day) == (walk(d, -1), walk(d, 1)), d


def test_attach_calendar_keeps_every_row(spark, odd_tables):
    ledger = read_table(spark, odd_tables, "ledger_entries")
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", "2024-01-15 12:00:00")
    out = attach_calendar(ledger, "posting_date", cal, ["date_key", "is_business_day", "holiday_name"])
    assert out.count() == ledger.count()
    outside = out.where(~F.col("posting_date").between("2000-01-01", "2100-12-31") | F.col("posting_date").isNull())
    assert outside.where(F.col("date_key").isNotNull()).count() == 0
    inside = out.where(F.col("posting_date").between("2000-01-01", "2100-12-31"))
    assert inside.where(F.col("date_key").isNull()).count() == 0


def test_attach_calendar_is_a_broadcast_join_without_fact_shuffle(spark, small_tables):
    ledger = read_table(spark, small_tables, "ledger_entries")
    cal = build_calendar(spark, "2000-01-01", "2100-12-31", "2024-01-15 12:00:00")
    out = attach_calendar(ledger, "posting_date", cal, ["is_business_day"], calendar_rows=36890)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
