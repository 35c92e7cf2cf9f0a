"""Reports over a calendar dimension: per year, per month, per holiday rule, mode differences.

Inputs are calendars (one row per day), so every shuffle here is bounded by the
days of the calendar, not by any fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions.holidays import DEFAULT_RULES, holiday_flags
from kalends.operators.holidays import holiday_days


def calendar_year_summary(calendar: DataFrame) -> DataFrame:
    """Days, weekdays, business days, holidays, company holidays and season days per year."""
    return calendar.groupBy("cal_year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_weekday").alias("weekdays"),
        F.count_if("is_business_day").alias("business_days"),
        F.count_if("is_holiday").alias("holidays"),
        F.count_if("is_company_holiday").alias("company_holidays"),
        F.count_if("is_holiday_season").alias("season_days"),
        F.bool_or("is_leap_year").alias("is_leap_year"),
    )


def business_days_per_month(calendar: DataFrame) -> DataFrame:
    """Weekdays, business days and the first and last business day of every month."""
    bd_date = F.when(F.col("is_business_day"), F.col("cal_date"))
    return calendar.groupBy("cal_year", "cal_month").agg(
        F.count_if("is_weekday").alias("weekdays"),
        F.count_if("is_business_day").alias("business_days"),
        F.min(bd_date).alias("first_business_day"),
        F.max(bd_date).alias("last_business_day"),
    )


def business_day_of_month(calendar: DataFrame) -> DataFrame:
    """Number of each business day within its month, from the start (1..) and to the end (..0)."""
    days = calendar.where("is_business_day").select("cal_date", "cal_year", "cal_month")
    month = Window.partitionBy("cal_year", "cal_month")
    n = F.row_number().over(month.orderBy("cal_date"))
    return days.select(
        "cal_date",
        n.cast("int").alias("business_day_number"),
        (F.count(F.lit(1)).over(month) - n).cast("int").alias("business_days_to_month_end"),
    )


def holiday_days_per_rule(days: DataFrame, rules=DEFAULT_RULES, corrected: bool = False) -> DataFrame:
    """Days each rule flags among ``days``."""
    return (
        holiday_days(days, rules, corrected)
        .groupBy("priority", "holiday_name")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def holiday_calendar(calendar: DataFrame, rules=DEFAULT_RULES, corrected: bool = False) -> DataFrame:
    """Every holiday of a calendar with its name, flags and weekday, one row per day."""
    flags = holiday_flags(F.col("cal_date"), rules, corrected)
    return calendar.where("is_holiday").select(
        "cal_date",
        "holiday_name",
        F.coalesce("is_company_holiday", F.lit(False)).alias("is_company_holiday"),
        flags["closes_business"].alias("closes_business"),
        "day_name",
    )


def calendar_mode_differences(left: DataFrame, right: DataFrame, key: str = "date_key") -> DataFrame:
    """Per column, the days on which two calendars differ and the first such day.

    Two NULLs are equal, a NULL and a value differ.  Only columns with at least
    one difference are listed.  One join and one aggregation pass.
    """
    cols = [c for c in left.columns if c != key and c in right.columns]
    a = left.select(key, *[F.col(c).alias(f"a_{i}") for i, c in enumerate(cols)], F.col("cal_date").alias("__day"))
    b = right.select(key, *[F.col(c).alias(f"b_{i}") for i, c in enumerate(cols)])
    joined = a.join(b, key, "full")
    aggs = []
    for i, _ in enumerate(cols):
        diff = ~F.col(f"a_{i}").eqNullSafe(F.col(f"b_{i}"))
        aggs += [F.count_if(diff).alias(f"n_{i}"), F.min(F.when(diff, F.col("__day"))).alias(f"f_{i}")]
    row = joined.agg(*aggs)
    pairs = ", ".join(f"'{c}', n_{i}, f_{i}" for i, c in enumerate(cols))
    return row.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, days_different, first_date)").where(
        "days_different > 0"
    )
