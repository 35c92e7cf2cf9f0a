"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job has the signature ``job(spark, tables_dir, **parameters)`` and returns a
DataFrame.  Parameters have the defaults of the standing calendar requests; jobs
that write (stores, stream sinks, checkpoints) do so under the session's work
folder (:func:`kalends.sources.store.work_dir`).
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.operators import attributes as A
from kalends.operators import holidays as H
from kalends.operators.attach import attach_calendar
from kalends.operators.business_days import with_adjacent_business_days as adjacent_days
from kalends.operators.code_business_days import business_years, with_code_flags
from kalends.operators.seasons import with_holiday_season as season_flags
from kalends.plans import balances as B
from kalends.plans import calendar as CAL
from kalends.plans import facts as FX
from kalends.plans import ledger as L
from kalends.plans import reports as R
from kalends.plans import rules as RU
from kalends.plans import shipments as SH
from kalends.plans.forecasts import forecast_daily_entries as _forecast_daily_entries
from kalends.plans.requests import calendar_from_requests as _calendar_from_requests
from kalends.plans.requests import request_parameters, request_quarantine
from kalends.plans.requests import roll_calendars_forward as _roll_calendars_forward
from kalends.plans.requests import validate_calendar_requests as _validate_requests
from kalends.plans.restatements import business_day_restatements as _restatements
from kalends.plans.site_activity import site_activity_gaps as _site_activity_gaps
from kalends.sources.spine import date_spine as _date_spine
from kalends.sources.store import publish_table, read_if_exists, replace_folder, run_dir, work_dir
from kalends.sources.tables import read_stream, read_table
from kalends.streaming import activity as S
from kalends.streaming.sinks import read_merged

# The standing requests for the default 2000-2100 calendar, in default and corrected mode.
DEFAULT_REQUEST = 6700015485863
CORRECTED_REQUEST = 6700030971726
# Clock of the standing requests, used by the column jobs on fact tables.
DEFAULT_AS_OF = "2024-01-15 12:00:00"
ORDER_CALENDAR_START = dt.date(1995, 1, 1)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_entries")


def _default_calendar(spark: SparkSession, start=dt.date(2000, 1, 1), as_of=DEFAULT_AS_OF) -> DataFrame:
    """The default-rule calendar to 2100 with a pinned clock.

    Left lazy on purpose: a job that attaches a few of its columns computes only
    those, which costs less than materialising all 59.
    """
    return CAL.build_calendar(spark, start, dt.date(2100, 12, 31), as_of)


def _calendar_rows(start=dt.date(2000, 1, 1), end=dt.date(2100, 12, 31)) -> int:
    return (end - start).days + 1


# ---------------------------------------------------------------- calendar dimension

def date_spine(spark: SparkSession, tables_dir: str, request_id: int = DEFAULT_REQUEST) -> DataFrame:
    p = request_parameters(spark, tables_dir, request_id)
    return _date_spine(spark, p["start_date"], p["end_date"])


def build_calendar(spark: SparkSession, tables_dir: str, request_id: int = DEFAULT_REQUEST) -> DataFrame:
    p = request_parameters(spark, tables_dir, request_id)
    return CAL.build_calendar(spark, p["start_date"], p["end_date"], p["as_of"], bool(p["corrected"]))


def build_calendar_corrected(spark: SparkSession, tables_dir: str, request_id: int = CORRECTED_REQUEST) -> DataFrame:
    return build_calendar(spark, tables_dir, request_id)


def write_calendar_table(calendar: DataFrame, target: str) -> DataFrame:
    """Validates ``calendar`` and replaces ``target`` with it in date order; returns (target, rows_written).

    A ``target`` with a slash is a folder, any other the name of a catalog table, which
    is replaced by publishing a new version.  Nothing is written when any constraint is violated.  The row count is
    observed on the write itself, so it counts the stored rows exactly once.
    """
    violations = CAL.calendar_violations(calendar)
    if violations:
        raise ValueError(f"calendar violates its contract: {violations}")
    obs = Observation("rows_written")
    counted = calendar.orderBy("cal_date").observe(obs, F.count(F.lit(1)).alias("rows"))
    if "/" in target:
        counted.write.mode("overwrite").parquet(target)
    else:
        publish_table(calendar.sparkSession, counted, target, work_dir(calendar.sparkSession))
    rows = int(obs.get["rows"])
    return calendar.sparkSession.createDataFrame([(target, rows)], "target string, rows_written bigint")


def write_calendar(spark: SparkSession, tables_dir: str, target: Optional[str] = None,
                   request_id: int = DEFAULT_REQUEST) -> DataFrame:
    target = target or f"{work_dir(spark)}/kalends/tables/calendar"
    return write_calendar_table(build_calendar(spark, tables_dir, request_id), target)


def refresh_current_flags(spark: SparkSession, table: str, new_as_of: str, root: Optional[str] = None) -> DataFrame:
    """Re-stamps the clock columns of catalog calendar ``table`` and publishes the new version."""
    stored = spark.table(table)
    publish_table(spark, CAL.restamp_clock(stored, new_as_of), table, root or work_dir(spark), "cal_date")
    return spark.table(table)


def extend_calendar(spark: SparkSession, table: str, new_end: str, root: Optional[str] = None) -> DataFrame:
    """Extends catalog calendar ``table`` to ``new_end``, merging by date_key, and publishes it.

    The wider calendar is rebuilt with the stored range start and clock; its rows
    replace stored rows with the same key (values that depend on the range may
    change) and stored rows outside it are kept.
    """
    stored = spark.table(table)
    first = stored.agg(F.min("cal_date").alias("s"), F.max("loaded_at").alias("t")).first()
    wider = CAL.build_calendar(spark, first["s"], new_end, first["t"])
    kept = stored.join(wider.select("date_key"), "date_key", "left_anti")
    merged = wider.unionByName(kept.select(*CAL.CALENDAR_COLUMN_NAMES))
    publish_table(spark, merged, table, root or work_dir(spark), "cal_date")
    return spark.table(table)


def calendar_from_requests(spark: SparkSession, tables_dir: str, quarantine: Optional[str] = None) -> DataFrame:
    """One calendar per valid request; rejected requests are written to ``quarantine`` with their reason."""
    requests = read_table(spark, tables_dir, "calendar_requests")
    request_quarantine(requests).write.mode("overwrite").parquet(
        quarantine or f"{run_dir(spark, 'calendar_requests')}/rejected"
    )
    return _calendar_from_requests(requests)


def roll_calendars_forward(spark: SparkSession, tables_dir: str, table: str, new_as_of: str, new_end: str,
                           root: Optional[str] = None) -> DataFrame:
    """Carries every calendar of catalog ``table`` forward and publishes all of them at once.

    Readers see the former calendars until the new ones are complete.  A rerun with
    the same parameters leaves the same rows.
    """
    rolled = _roll_calendars_forward(spark.table(table), read_table(spark, tables_dir, "calendar_requests"), new_as_of, new_end)
    publish_table(spark, rolled, table, root or work_dir(spark))
    return spark.table(table)


def validate_calendar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validate_requests(read_table(spark, tables_dir, "calendar_requests"))


def calendar_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.calendar_year_summary(build_calendar(spark, tables_dir))


def business_days_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.business_days_per_month(build_calendar(spark, tables_dir))


def business_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.business_day_of_month(build_calendar(spark, tables_dir))


def calendar_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.calendar_mode_differences(build_calendar(spark, tables_dir), build_calendar_corrected(spark, tables_dir))


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.holiday_calendar(build_calendar(spark, tables_dir))


# ---------------------------------------------------------------- default holiday rules on the spine

def fixed_date_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fixed_date_holidays(date_spine(spark, tables_dir))


def observed_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.observed_holidays(date_spine(spark, tables_dir))


def observed_holidays_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.observed_holidays(date_spine(spark, tables_dir), corrected=True)


def nth_weekday_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.nth_weekday_holidays(date_spine(spark, tables_dir))


def last_weekday_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.last_weekday_holidays(date_spine(spark, tables_dir))


def weekday_window_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.weekday_window_holidays(date_spine(spark, tables_dir))


def holiday_days_per_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.holiday_days_per_rule(date_spine(spark, tables_dir))


# ---------------------------------------------------------------- calendar columns on the ledger

def _on_ledger(spark, tables_dir, add, columns):
    out = add(_ledger(spark, tables_dir))
    return out.select("entry_id", "posting_date", *columns)


def with_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_date_keys(df, "posting_date"),
                      ["date_key", "cal_date", "date_ts", "date_number"])


def with_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_date_parts(df, "posting_date"),
                      ["cal_year", "cal_quarter", "cal_month", "day_of_month", "day_of_week"])


def with_day_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_day_labels(df, "posting_date"),
                      ["day_ordinal", "day_name", "day_abbr"])


_LABELS = ["year_label", "month_name", "month_abbr", "month_year_label", "quarter_label", "year_quarter_label"]


def with_period_labels(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clock = A.as_timestamp(as_of)
    return _on_ledger(spark, tables_dir, lambda df: A.with_period_labels(df, "posting_date", clock), _LABELS)


def with_period_labels_corrected(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clock = A.as_timestamp(as_of)
    return _on_ledger(
        spark, tables_dir, lambda df: A.with_period_labels(df, "posting_date", clock, corrected=True), _LABELS
    )


def with_period_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_period_positions(df, "posting_date"),
                      ["day_of_quarter", "day_of_year", "nth_weekday_of_month", "nth_weekday_of_quarter",
                       "nth_weekday_of_year"])


def with_week_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_week_numbers(df, "posting_date"),
                      ["cal_week", "week_of_year", "week_of_month", "week_of_quarter"])


def with_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_period_bounds(df, "posting_date"),
                      ["week_start", "week_end", "month_start", "month_end", "quarter_start", "quarter_end",
                       "year_start", "year_end"])


def with_period_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_period_lengths(df, "posting_date"),
                      ["days_in_month", "is_leap_year"])


def with_current_flags(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    clock = A.as_timestamp(as_of)
    return _on_ledger(spark, tables_dir, lambda df: A.with_current_flags(df, "posting_date", clock),
                      ["is_current_date", "is_current_year", "loaded_at"])


def with_fiscal_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: A.with_fiscal_periods(df, "posting_date"),
                      ["fiscal_year_label", "fiscal_quarter", "fiscal_month", "fiscal_month_year_label",
                       "fiscal_month_start", "fiscal_month_end", "fiscal_quarter_start", "fiscal_quarter_end",
                       "fiscal_year_start", "fiscal_year_end"])


_HOLIDAY_FLAGS = ["is_weekday", "is_business_day", "is_holiday", "is_company_holiday", "holiday_name"]


def with_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: H.with_holidays(df, "posting_date"), _HOLIDAY_FLAGS)


def with_holidays_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: H.with_holidays(df, "posting_date", corrected=True), _HOLIDAY_FLAGS)


def with_adjacent_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: adjacent_days(df, "posting_date"),
                      ["prev_business_day", "next_business_day"])


def adjacent_business_days_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: adjacent_days(df, "posting_date", corrected=True, per_distinct_date=True),
                      ["prev_business_day", "next_business_day"])


def with_holiday_season(spark: SparkSession, tables_dir: str, start: str = "2000-01-01") -> DataFrame:
    start_d = dt.date.fromisoformat(start)
    return _on_ledger(spark, tables_dir, lambda df: season_flags(df, "posting_date", start_d),
                      ["is_holiday_season", "holiday_season_name"])


def holiday_season_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _on_ledger(spark, tables_dir, lambda df: season_flags(df, "posting_date", corrected=True),
                      ["is_holiday_season", "holiday_season_name"])


ATTACH_COLUMNS = ["date_key", "cal_year", "cal_quarter", "cal_month", "day_name", "is_weekday", "is_business_day",
                  "is_holiday", "holiday_name", "is_holiday_season"]


def attach_calendar_to_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = attach_calendar(_ledger(spark, tables_dir), "posting_date", _default_calendar(spark), ATTACH_COLUMNS,
                          calendar_rows=_calendar_rows())
    return out.select("entry_id", "posting_date", *ATTACH_COLUMNS)


# ---------------------------------------------------------------- fact reports

def revenue_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    calendar = _default_calendar(spark, ORDER_CALENDAR_START)
    return FX.revenue_by_day_type(read_table(spark, tables_dir, "orders"), calendar)


def lineitem_revenue_by_quarter_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    calendar = _default_calendar(spark, ORDER_CALENDAR_START)
    return FX.lineitem_revenue_by_quarter_day_type(read_table(spark, tables_dir, "lineitem"), calendar)


def events_by_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.events_by_calendar_day(read_table(spark, tables_dir, "events"), _default_calendar(spark))


def top_devices_off_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.top_devices_off_days(read_table(spark, tables_dir, "activity_stream"), _default_calendar(spark))


# ---------------------------------------------------------------- ledger

def load_ledger_facts(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    base = target or run_dir(spark, "ledger_facts")
    return L.load_ledger_facts(spark, _ledger(spark, tables_dir), f"{base}/facts", f"{base}/quarantine")


def ledger_by_fiscal_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_by_fiscal_period(_ledger(spark, tables_dir))


def off_day_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.off_day_postings(_ledger(spark, tables_dir))


def late_loaded_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_loaded_entries(_ledger(spark, tables_dir))


def settlement_lag_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.settlement_lag_business_days(_ledger(spark, tables_dir))


def month_end_close_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.month_end_close_activity(_ledger(spark, tables_dir))


def ledger_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_weekly_totals(_ledger(spark, tables_dir))


def ledger_month_to_date_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.month_to_date_pace(_ledger(spark, tables_dir))


def holiday_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.holiday_season_totals(_ledger(spark, tables_dir))


def approx_distinct_accounts_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_distinct_accounts_by_day_type(_ledger(spark, tables_dir))


def approx_settlement_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.approx_settlement_lag_quantiles(_ledger(spark, tables_dir))


def forecast_daily_entries(spark: SparkSession, tables_dir: str, cutoff: str = "2025-12-31") -> DataFrame:
    return _forecast_daily_entries(_ledger(spark, tables_dir), dt.date.fromisoformat(cutoff))


# ---------------------------------------------------------------- balances

def latest_daily_balances(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    """Merges the snapshots into the stored daily-balance table (upsert by account and day)."""
    base = target or run_dir(spark, "daily_balances")
    raw = read_table(spark, tables_dir, "daily_balances")
    stored = read_if_exists(spark, f"{base}/balances")
    merged = B.latest_daily_balances(raw, stored)
    replace_folder(merged, f"{base}/balances")
    B.balance_quarantine(raw).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/balances").select(*B.BALANCE_COLUMNS)


def month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = B.latest_daily_balances(read_table(spark, tables_dir, "daily_balances"))
    return B.month_end_balances(daily, _default_calendar(spark))


def average_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.average_daily_balances(B.latest_daily_balances(read_table(spark, tables_dir, "daily_balances")))


def reconcile_balances(spark: SparkSession, tables_dir: str, uncovered: Optional[str] = None) -> DataFrame:
    """Balance changes against postings; postings that no pair of balances covers are written to ``uncovered``."""
    daily = B.latest_daily_balances(read_table(spark, tables_dir, "daily_balances"))
    facts = L.ledger_facts(_ledger(spark, tables_dir))
    B.postings_without_balances(daily, facts).write.mode("overwrite").parquet(uncovered or f"{run_dir(spark, 'reconcile_balances')}/uncovered")
    return B.reconcile_balances(daily, facts)


# ---------------------------------------------------------------- rules, closures, per-code calendars

def _rules_log(spark, tables_dir):
    return read_table(spark, tables_dir, "holiday_rules")


def _valid_rules(spark, tables_dir):
    return RU.valid_rules(RU.current_holiday_rules(_rules_log(spark, tables_dir)))


def _closure_days(spark, tables_dir):
    return RU.closure_days(read_table(spark, tables_dir, "closure_periods"))


def holiday_rule_versions(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    """The version history, rewritten in full at ``target`` on every load of the log."""
    path = target or f"{run_dir(spark, 'holiday_rule_versions')}/versions"
    replace_folder(RU.holiday_rule_versions(_rules_log(spark, tables_dir)), path)
    return spark.read.parquet(path)


def current_holiday_rules(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    """Upserts the current rule set into the stored table at ``target`` (keyed by rule_id)."""
    path = target or f"{run_dir(spark, 'current_holiday_rules')}/rules"
    merged = RU.current_holiday_rules(_rules_log(spark, tables_dir), read_if_exists(spark, path))
    replace_folder(merged, path)
    return spark.read.parquet(path).select(*RU.RULE_COLUMNS)


def holiday_rules_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2021-01-01 00:00:00") -> DataFrame:
    return RU.holiday_rules_as_of(_rules_log(spark, tables_dir), as_of)


def validate_holiday_rules(spark: SparkSession, tables_dir: str, quarantine: Optional[str] = None) -> DataFrame:
    """Validation of the current rules; invalid rules are written to ``quarantine`` with their reason."""
    current = RU.current_holiday_rules(_rules_log(spark, tables_dir))
    checks = RU.validate_holiday_rules(current)
    rejected = current.join(checks.where(~F.col("is_valid")).select("rule_id", "reason"), "rule_id")
    rejected.write.mode("overwrite").parquet(quarantine or f"{run_dir(spark, 'holiday_rules')}/rejected")
    return checks


def custom_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.custom_holidays(_valid_rules(spark, tables_dir))


def closure_days(spark: SparkSession, tables_dir: str, quarantine: Optional[str] = None) -> DataFrame:
    """Closed days per code; backwards periods are written to ``quarantine`` with their reason."""
    periods = read_table(spark, tables_dir, "closure_periods")
    RU.closure_periods_checked(periods).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        quarantine or f"{run_dir(spark, 'closure_periods')}/rejected"
    )
    return RU.closure_days(periods)


def _calendar_by_code(spark, tables_dir):
    return RU.business_calendar_by_code(_valid_rules(spark, tables_dir), _closure_days(spark, tables_dir))


def business_calendar_by_code(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    """Writes the per-code business-day table for reuse by fact jobs and returns it."""
    path = target or f"{run_dir(spark, 'business_calendar_by_code')}/calendar"
    replace_folder(_calendar_by_code(spark, tables_dir), path, sort_by="calendar_code")
    return spark.read.parquet(path)


def business_days_per_code_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.business_days_per_code_year(_calendar_by_code(spark, tables_dir))


def with_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = L.with_closures(_ledger(spark, tables_dir), _closure_days(spark, tables_dir))
    return out.select("entry_id", "posting_date", "calendar_code", "closure_count", "in_closure")


def ledger_business_day_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = L.ledger_business_day_by_code(_ledger(spark, tables_dir), _calendar_by_code(spark, tables_dir))
    return out.select("entry_id", "posting_date", "calendar_code", "is_holiday", "is_closed", "is_business_day")


def ledger_value_date_business_day_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = with_code_flags(_ledger(spark, tables_dir), _valid_rules(spark, tables_dir), _closure_days(spark, tables_dir), "calendar_code", "value_date")
    return out.select("entry_id", "value_date", C.calendar_code("calendar_code").alias("calendar_code"), "is_holiday", "is_closed", "is_business_day")


def month_end_close_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.month_end_close_by_code(
        _ledger(spark, tables_dir), _valid_rules(spark, tables_dir), _closure_days(spark, tables_dir)
    )


def business_day_of_month_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.business_day_of_month_by_code(_calendar_by_code(spark, tables_dir))


def _business_years(spark, tables_dir):
    return business_years(_valid_rules(spark, tables_dir), _closure_days(spark, tables_dir))


def business_day_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _restatements(_ledger(spark, tables_dir), _rules_log(spark, tables_dir), read_table(spark, tables_dir, "closure_periods"))


def settlement_cash_ladder(spark: SparkSession, tables_dir: str, quarantine: Optional[str] = None) -> DataFrame:
    """Cash per currency and settlement day; entries without one are written to ``quarantine``."""
    settled = L.settled_entries(_ledger(spark, tables_dir), _business_years(spark, tables_dir))
    settled.where("settlement_date IS NULL").write.mode("overwrite").parquet(
        quarantine or f"{run_dir(spark, 'settlement_cash_ladder')}/unsettled"
    )
    return L.settlement_cash_ladder(settled)


def site_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _site_activity_gaps(read_table(spark, tables_dir, "activity_stream"), _business_years(spark, tables_dir))


def _shipment_sla(spark, tables_dir, *keep):
    return SH.shipment_sla(read_table(spark, tables_dir, "shipments"), _business_years(spark, tables_dir), keep)


def shipment_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shipment_sla(spark, tables_dir)


def shipment_sla_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.shipment_sla_by_carrier_month(_shipment_sla(spark, tables_dir, "carrier", "shipped_on"))


def shipment_sla_by_code_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.shipment_sla_by_code_year(_shipment_sla(spark, tables_dir, "calendar_code", "shipped_on"))


def shipment_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    years = _business_years(spark, tables_dir)
    sla = SH.shipment_sla(read_table(spark, tables_dir, "shipments"), years, ["calendar_code", "shipped_on", "delivered_on"])
    return SH.shipment_backlog(sla, years)


def shipments_hit_by_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.shipments_hit_by_closures(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "closure_periods"))


# ---------------------------------------------------------------- streams

# A stream job keeps its sink and checkpoint in ``target``.  Started again with the same
# folder, it goes on after the rows that it has read; without one it starts afresh.

def _stream_run(spark, job, target):
    base = target or run_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_attach_calendar(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_attach_calendar", target)
    q = S.start_attach_calendar(read_stream(spark, tables_dir, "activity_stream"), _default_calendar(spark), sink, ck,
                                calendar_rows=_calendar_rows())
    q.awaitTermination()
    return spark.read.parquet(sink).select(
        "event_id", "event_ts", "received_ts", "date_key", "is_business_day", "holiday_name", "is_holiday_season"
    )


def stream_dedup_events(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    return _first_deliveries(spark, tables_dir, "stream_dedup_events", target)


def _first_deliveries(spark, tables_dir, job, target):
    sink, ck = _stream_run(spark, job, target)
    S.start_dedup_events(read_stream(spark, tables_dir, "activity_stream"), sink, ck).awaitTermination()
    return read_merged(spark, sink, S.first_deliveries)


def stream_machine_runs(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    return S.machine_runs_view(_first_deliveries(spark, tables_dir, "stream_machine_runs", target))


def stream_site_daily_activity(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    return S.site_daily_activity_view(_first_deliveries(spark, tables_dir, "stream_site_daily_activity", target))


def stream_late_events(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    return S.late_events_view(_first_deliveries(spark, tables_dir, "stream_late_events", target))


def off_day_badge_ins(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    return S.off_day_badge_ins_view(_first_deliveries(spark, tables_dir, "off_day_badge_ins", target))


def stream_windowed_readings(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_windowed_readings", target)
    S.start_windowed_readings(read_stream(spark, tables_dir, "activity_stream"), sink, ck).awaitTermination()
    return spark.read.parquet(sink)


def stream_ledger_daily_totals(spark: SparkSession, tables_dir: str, target: Optional[str] = None) -> DataFrame:
    sink, ck = _stream_run(spark, "stream_ledger_daily_totals", target)
    S.start_ledger_entries(read_stream(spark, tables_dir, "ledger_entries"), sink, ck).awaitTermination()
    return S.ledger_daily_totals_view(read_merged(spark, sink, S.first_copies))

