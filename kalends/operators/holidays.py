"""Holiday days and holiday flags.

``*_holidays(days, ...)`` list the days of a set of rules as rows of
``(cal_date, holiday_name, closes_business, is_company_holiday, priority)``:
one row per matching day and rule.  ``days`` is a date spine or the distinct
dates of a table; matching is a single projection with ``explode`` over the
rules that match each day, so it needs neither a join nor a pass per rule.

:func:`with_holidays` adds the day-level flags to any table as a projection.
:func:`rule_table_holidays` applies a *table* of rules (user-defined, one
calendar code each) by generating each rule's day per year.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.dates import ColumnOrValue
from kalends.functions.holidays import (
    DEFAULT_RULES,
    HOLIDAY_DAY_SCHEMA,
    HolidayRule,
    holiday_flags,
    occurrence_date,
    rule_matches,
    rules_of_kind,
    year_allowed_for,
)

DateCol = Union[str, Column]
HOLIDAY_COLUMNS = [f.name for f in HOLIDAY_DAY_SCHEMA.fields]


def holiday_days(
    days: DataFrame,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
    corrected: ColumnOrValue = False,
    col: DateCol = "cal_date",
) -> DataFrame:
    """One row per day of ``days`` and rule of ``rules`` that flags it."""
    d = D.to_day(col)
    hits = [
        F.when(
            rule_matches(d, r, corrected),
            F.struct(
                F.lit(r.holiday_name).alias("holiday_name"),
                F.lit(bool(r.closes_business)).alias("closes_business"),
                F.lit(bool(r.is_company_holiday)).alias("is_company_holiday"),
                F.lit(int(r.priority)).alias("priority"),
            ),
        )
        for r in rules
    ]
    if not hits:
        return days.sparkSession.createDataFrame([], HOLIDAY_DAY_SCHEMA)
    matched = days.select(d.alias("cal_date"), F.filter(F.array(*hits), lambda h: h.isNotNull()).alias("h"))
    return matched.where(F.size("h") > 0).select("cal_date", F.explode("h").alias("h")).select(
        "cal_date", "h.holiday_name", "h.closes_business", "h.is_company_holiday", "h.priority"
    )


def fixed_date_holidays(days: DataFrame, rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """Days of the fixed-date rules: same month and day every year, never moved."""
    return holiday_days(days, rules_of_kind(["fixed"], rules))


def observed_holidays(
    days: DataFrame, rules: Sequence[HolidayRule] = DEFAULT_RULES, corrected: bool = False
) -> DataFrame:
    """Observed days of the moved-off-the-weekend rules.

    Default mode loses a holiday whose date is a Friday; ``corrected=True``
    flags it on that Friday.
    """
    return holiday_days(days, rules_of_kind(["observed"], rules), corrected)


def nth_weekday_holidays(days: DataFrame, rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """Days of the n-th-weekday-of-month rules, honouring each rule's first year."""
    return holiday_days(days, rules_of_kind(["nth"], rules))


def last_weekday_holidays(days: DataFrame, rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """Days of the last-weekday-of-month rules: the true last one, whatever the range."""
    return holiday_days(days, rules_of_kind(["last"], rules))


def weekday_window_holidays(days: DataFrame, rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """Days of the weekday-within-a-window rules, in years divisible by their step."""
    return holiday_days(days, rules_of_kind(["window"], rules))


def with_holidays(
    df: DataFrame,
    col: DateCol,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
    corrected: ColumnOrValue = False,
) -> DataFrame:
    """Adds weekday, business-day, holiday and company-holiday flags and the holiday name.

    ``is_weekday`` is true Monday-Friday and false otherwise; ``is_business_day``
    is a weekday on which no matching rule closes business; ``is_holiday`` and
    ``is_company_holiday`` are true or NULL; ``holiday_name`` is that of the
    matching rule with the highest priority number.  All five are NULL for a
    NULL date.  Rules apply to any date.
    """
    d = D.to_day(col)
    flags = holiday_flags(d, rules, corrected)
    weekday = D.is_weekday(d)
    return df.withColumns(
        {
            "is_weekday": weekday,
            "is_business_day": weekday & ~flags["closes_business"],
            "is_holiday": flags["is_holiday"],
            "is_company_holiday": flags["is_company_holiday"],
            "holiday_name": flags["holiday_name"],
        }
    )


def with_rule_days(rule_years: DataFrame, year: str, name: str, corrected: ColumnOrValue = False) -> DataFrame:
    """One row per row of ``rule_years`` and day ``name`` that its rule flags for rule-year ``year``."""
    first = occurrence_date(
        F.col(year), F.col("kind"), F.col("rule_month"), F.col("rule_day"), F.col("rule_weekday"),
        F.col("rule_nth"), F.col("day_from"), F.col("day_to"), corrected,
    )
    last = F.least(F.col("day_to"), F.dayofmonth(F.last_day("__first"))).cast("int")
    weekly = F.sequence(F.col("__first"), F.date_add("__first", last - F.dayofmonth("__first")), F.expr("INTERVAL 7 DAYS"))
    days = F.when(F.col("kind") == "window", weekly).otherwise(F.array("__first"))
    return rule_years.withColumn("__first", first).withColumn(name, F.explode(days)).drop("__first")


def rule_table_holidays(
    rules: DataFrame,
    start: Union[str, dt.date],
    end: Union[str, dt.date],
    corrected: ColumnOrValue = False,
) -> DataFrame:
    """Days from ``start`` to ``end`` flagged by a table of rules.

    ``rules`` has the rule columns ``kind`` (normalised), ``rule_month``,
    ``rule_day``, ``rule_weekday``, ``rule_nth``, ``day_from``, ``day_to``,
    ``first_year`` and ``year_step``; every other column is carried to the
    output next to ``cal_date``.  Each rule is exploded over the years of the
    range plus one on either side (observed days can cross a year end), so the
    work is rules x years, never rules x days.
    """
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    carried = [c for c in rules.columns]
    years = F.sequence(F.lit(start_d.year - 1), F.lit(end_d.year + 1))
    per_year = rules.withColumn("__rule_year", F.explode(years))
    return (
        with_rule_days(per_year, "__rule_year", "cal_date", corrected)
        .where(
            F.col("cal_date").between(D.date_lit(start_d), D.date_lit(end_d))
            & year_allowed_for(F.col("cal_date"), F.col("first_year"), F.col("year_step"))
        )
        .select("cal_date", *carried)
    )
