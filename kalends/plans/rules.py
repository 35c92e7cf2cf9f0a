"""User-defined holiday rules, site closures and per-calendar business days.

Rules arrive as a change log (one row per version of a rule, re-sends
included); closures as date intervals per calendar code.  From them this module
derives the current rule set, its validation, the days each calendar's own
rules flag, the closed days per calendar and a business-day table per calendar
code that fact jobs join to.

All inputs here are small dimension-like tables.  The per-calendar day tables
are bounded by (calendar codes) x (days in the range) and are generated by
exploding each code's range, never by a cross join.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence, Union

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.functions.holidays import DEFAULT_RULES, KINDS, HolidayRule, holiday_flags
from kalends.operators.holidays import rule_table_holidays
from kalends.sources.spine import as_date, explode_ranges

CODE_RANGE_START = dt.date(2015, 1, 1)
CODE_RANGE_END = dt.date(2026, 12, 31)
# Open-ended closures run to this day.
OPEN_CLOSURE_END = dt.date(2026, 12, 31)
MAX_NAME_LENGTH = 50

RULE_COLUMNS = [
    "rule_id", "version", "calendar_code", "holiday_name", "kind", "rule_month", "rule_day", "rule_weekday",
    "rule_nth", "day_from", "day_to", "first_year", "year_step", "closes_business", "is_company_holiday",
    "priority", "changed_at",
]


# ---------------------------------------------------------------- change log

def distinct_versions(log: DataFrame) -> DataFrame:
    """One row per (rule_id, version); identical re-sends count once."""
    return log.dropDuplicates(["rule_id", "version"])


def holiday_rule_versions(log: DataFrame) -> DataFrame:
    """Version history with validity intervals [valid_from, valid_to).

    ``valid_to`` is the next higher version's ``changed_at`` (NULL for the
    highest); ``is_current`` marks the highest version unless it is deleted.
    """
    versions = distinct_versions(log).select("rule_id", "version", "changed_at", "is_deleted")
    by_rule = Window.partitionBy("rule_id").orderBy("version")
    latest = Window.partitionBy("rule_id")
    return versions.select(
        "rule_id",
        "version",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(by_rule).alias("valid_to"),
        ((F.col("version") == F.max("version").over(latest)) & ~F.coalesce("is_deleted", F.lit(False))).alias(
            "is_current"
        ),
        "is_deleted",
    )


def current_holiday_rules(log: DataFrame, merged: Optional[DataFrame] = None) -> DataFrame:
    """The latest version of each rule, withdrawn rules removed, columns as stored.

    ``merged`` is a previously merged current-rule table; merging it again with
    the log changes nothing, so reruns are idempotent.  The latest row per rule
    is picked with a grouped ``max_by`` (partial aggregation, no sort).
    """
    cols = RULE_COLUMNS + ["is_deleted"]
    rows = log.select(*cols)
    if merged is not None:
        rows = rows.unionByName(merged.select(*RULE_COLUMNS).withColumn("is_deleted", F.lit(False)))
    latest = rows.groupBy("rule_id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("r"))
    return latest.select("r.*").where(~F.coalesce("is_deleted", F.lit(False))).select(*RULE_COLUMNS)


def holiday_rules_as_of(log: DataFrame, as_of: Union[str, dt.datetime]) -> DataFrame:
    """The rule set in force at ``as_of``: only versions changed at or before that time count."""
    return current_holiday_rules(log.where(F.col("changed_at") <= F.lit(str(as_of)).cast("timestamp_ntz")))


def validate_holiday_rules(current: DataFrame) -> DataFrame:
    """Normalised code, kind and name per current rule, and the first reason it is invalid.

    Reasons in order: missing_code, missing_name, name_too_long, unknown_kind,
    bad_month, bad_day, bad_weekday, bad_nth, bad_window.  NULL flags are not
    errors (they mean false).
    """
    code = C.calendar_code("calendar_code")
    kind = C.lower_word("kind")
    name = C.strip("holiday_name")
    m, k, w, n = F.col("rule_month"), F.col("rule_day"), F.col("rule_weekday"), F.col("rule_nth")
    lo, hi = F.col("day_from"), F.col("day_to")
    month_ok = F.coalesce(m.between(1, 12), F.lit(False))
    # Month length in a leap year, so 29 February is allowed.
    month_len = F.dayofmonth(F.last_day(F.make_date(F.lit(2000), F.when(month_ok, m).otherwise(1), F.lit(1))))
    weekday_ok = F.coalesce(w.between(1, 7), F.lit(False))
    reason = (
        F.when(code.isNull(), "missing_code")
        .when(name.isNull() | (name == ""), "missing_name")
        .when(F.length(name) > MAX_NAME_LENGTH, "name_too_long")
        .when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), "unknown_kind")
        .when(~month_ok, "bad_month")
        .when(kind.isin("fixed", "observed") & ~F.coalesce(k.between(F.lit(1), month_len), F.lit(False)), "bad_day")
        .when(kind.isin("nth", "last", "window") & ~weekday_ok, "bad_weekday")
        .when((kind == "nth") & ~F.coalesce(n.between(1, 5), F.lit(False)), "bad_nth")
        .when(
            (kind == "window")
            & ~F.coalesce(lo.between(1, 31) & hi.between(1, 31) & (lo <= hi), F.lit(False)),
            "bad_window",
        )
    )
    return current.select(
        "rule_id",
        code.alias("calendar_code_norm"),
        kind.alias("kind_norm"),
        name.alias("holiday_name_norm"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def valid_rules(current: DataFrame) -> DataFrame:
    """Current rules that pass validation, with normalised code, kind and name and false for NULL flags."""
    checks = validate_holiday_rules(current).where("is_valid")
    return current.join(checks, "rule_id").select(
        "rule_id",
        F.col("calendar_code_norm").alias("calendar_code"),
        F.col("holiday_name_norm").alias("holiday_name"),
        F.col("kind_norm").alias("kind"),
        "rule_month", "rule_day", "rule_weekday", "rule_nth", "day_from", "day_to", "first_year", "year_step",
        F.coalesce("closes_business", F.lit(False)).alias("closes_business"),
        F.coalesce("is_company_holiday", F.lit(False)).alias("is_company_holiday"),
        "priority",
    )


def custom_holidays(
    rules: DataFrame,
    start: Union[str, dt.date] = CODE_RANGE_START,
    end: Union[str, dt.date] = CODE_RANGE_END,
) -> DataFrame:
    """Days each calendar's own valid rules flag in [start, end], default-mode matching.

    ``rules`` is :func:`valid_rules`.  One row per code, day and rule.
    """
    days = rule_table_holidays(rules, start, end)
    return days.select(
        "calendar_code", "cal_date", "rule_id", "holiday_name", "closes_business", "is_company_holiday", "priority"
    )


# ---------------------------------------------------------------- closures

def closure_periods_checked(periods: DataFrame, open_end: dt.date = OPEN_CLOSURE_END) -> DataFrame:
    """Periods with normalised code, open ends closed at ``open_end`` and a rejection reason.

    ``reason`` is 'backwards' for a period whose start is after its end, else NULL.
    """
    end = F.coalesce(F.col("end_date"), D.date_lit(open_end))
    return periods.select(
        "period_id",
        C.calendar_code("calendar_code").alias("calendar_code"),
        "label",
        F.col("start_date"),
        end.alias("end_date"),
        F.coalesce("closes_business", F.lit(False)).alias("closes_business"),
        F.when(F.col("start_date") > end, F.lit("backwards")).alias("reason"),
    )


def closure_days(periods: DataFrame, open_end: dt.date = OPEN_CLOSURE_END) -> DataFrame:
    """One row per calendar code and day covered by a valid closure period.

    ``periods`` counts the covering periods (overlaps merge into one row) and
    ``closes_business`` is true when any covering period closes business.
    Backwards periods are set aside (see :func:`closure_periods_checked`).
    """
    checked = closure_periods_checked(periods, open_end).where(F.col("reason").isNull())
    days = explode_ranges(checked, "start_date", "end_date")
    return days.groupBy("calendar_code", "cal_date").agg(
        F.count(F.lit(1)).alias("periods"), F.bool_or("closes_business").alias("closes_business")
    )


# ---------------------------------------------------------------- per-calendar business days

def calendar_codes(rules: DataFrame, closures: DataFrame) -> DataFrame:
    """Distinct non-NULL codes of valid rules and valid closure days."""
    return (
        rules.select("calendar_code")
        .unionByName(closures.select("calendar_code"))
        .where(F.col("calendar_code").isNotNull())
        .distinct()
    )


def business_days_by_code(
    codes: DataFrame,
    rules: DataFrame,
    closures: DataFrame,
    start: Union[str, dt.date],
    end: Union[str, dt.date],
    default_rules: Sequence[HolidayRule] = DEFAULT_RULES,
) -> DataFrame:
    """One row per code of ``codes`` and day in [start, end].

    Columns: calendar_code, cal_date, is_weekday, is_holiday (a default or own
    rule matches), is_closed (a closure that closes business covers the day),
    is_business_day, all true or false.  ``rules`` is :func:`valid_rules` and
    ``closures`` is :func:`closure_days`; the default rules apply to every code.
    """
    s, e = as_date(start), as_date(end)
    ranges = codes.select("calendar_code", D.date_lit(s).alias("__s"), D.date_lit(e).alias("__e"))
    days = explode_ranges(ranges, "__s", "__e").drop("__s", "__e")
    own = custom_holidays(rules, s, e).groupBy("calendar_code", "cal_date").agg(
        F.bool_or("closes_business").alias("own_closes")
    )
    closed = closures.where("closes_business").select("calendar_code", "cal_date", F.lit(True).alias("closed"))
    d = F.col("cal_date")
    flags = holiday_flags(d, default_rules)
    weekday = D.is_weekday(d)
    # Own-rule days are bounded by rules x years and closed days by codes x days,
    # both small next to the day table, so they are broadcast.
    joined = days.join(F.broadcast(own), ["calendar_code", "cal_date"], "left").join(
        F.broadcast(closed), ["calendar_code", "cal_date"], "left"
    )
    is_closed = F.coalesce("closed", F.lit(False))
    own_hit = F.col("own_closes").isNotNull()
    return joined.select(
        "calendar_code",
        "cal_date",
        weekday.alias("is_weekday"),
        (F.coalesce(flags["is_holiday"], F.lit(False)) | own_hit).alias("is_holiday"),
        is_closed.alias("is_closed"),
        (weekday & ~flags["closes_business"] & ~F.coalesce("own_closes", F.lit(False)) & ~is_closed).alias(
            "is_business_day"
        ),
    )


def business_day_of_month_by_code(calendar: DataFrame) -> DataFrame:
    """Number of each code's business days within their month, from the start (1..) and to the end (..0)."""
    month = Window.partitionBy("calendar_code", F.trunc("cal_date", "month"))
    number = F.row_number().over(month.orderBy("cal_date"))
    return calendar.where("is_business_day").select(
        "calendar_code",
        "cal_date",
        number.cast("int").alias("business_day_number"),
        (F.count(F.lit(1)).over(month) - number).cast("int").alias("business_days_to_month_end"),
    )


def business_calendar_by_code(
    rules: DataFrame,
    closures: DataFrame,
    start: Union[str, dt.date] = CODE_RANGE_START,
    end: Union[str, dt.date] = CODE_RANGE_END,
) -> DataFrame:
    """Business-day table for every code with own rules or closures, [start, end]."""
    return business_days_by_code(calendar_codes(rules, closures), rules, closures, start, end)


def business_days_per_code_year(calendar: DataFrame) -> DataFrame:
    """Days, weekdays, holidays, closed days and business days per code and year."""
    return calendar.groupBy("calendar_code", F.year("cal_date").alias("cal_year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_weekday").alias("weekdays"),
        F.count_if("is_holiday").alias("holidays"),
        F.count_if("is_closed").alias("closed_days"),
        F.count_if("is_business_day").alias("business_days"),
    )
