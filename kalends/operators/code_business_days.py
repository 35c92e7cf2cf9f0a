"""Business-day arithmetic on the own calendar of each row, for any date.

Every calendar code has default holidays, rules of its own and closures.
:func:`business_years` turns these into one row per code and year, at most 9,999
for each code whatever dates the facts hold.  From such a row follow

* the number of business days up to a date: weekdays counted in closed form, less
  the closed weekdays before the year and in the year up to the date;
* the date of the n-th business day: the n-th weekday of the year, moved past the
  closed weekdays before it.

Both take one join on the code and year, against a table that is broadcast while
it is small, so facts are not shuffled and no table holds a row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.functions.holidays import holiday_flags
from kalends.operators.attach import bounded_broadcast
from kalends.operators.business_days import closing_days_by_year, weekdays_through
from kalends.operators.holidays import rule_table_holidays

# Calendar code of rows whose own code is missing or has no rules or closures: the default rules alone.
DEFAULT_CODE = "*"
# Business days are looked up by their number in blocks of this size, about a year.
BLOCK = 256


def _weekday_of_year(d: Column) -> Column:
    """How many weekdays of its year lie on or before ``d``."""
    first = F.trunc(d, "year")
    return weekdays_through(d) - weekdays_through(first) + D.is_weekday(first).cast("int")


def business_years(rules: DataFrame, closures: DataFrame) -> DataFrame:
    """One row per calendar code and year from 1 to 9999, also for ``DEFAULT_CODE``.

    ``rules`` are valid rules and ``closures`` closed days per code.  ``closed`` has
    the year's closed weekdays in order; ``skips`` tells for each how many open
    weekdays come before it; ``before`` counts the business days of all earlier
    years and ``days`` those of the year.  The table is cached, as jobs join it several times.
    """
    spark = rules.sparkSession
    own = rule_table_holidays(rules.where("closes_business"), D.MIN_DATE, D.MAX_DATE).select("calendar_code", "cal_date")
    own = own.unionByName(closures.where("closes_business").select("calendar_code", "cal_date"))
    own = own.where(D.is_weekday(F.col("cal_date"))).groupBy("calendar_code", F.year("cal_date").alias("year")).agg(F.collect_set("cal_date").alias("own"))
    codes = rules.select("calendar_code").unionByName(closures.select("calendar_code")).where("calendar_code IS NOT NULL").distinct()
    codes = codes.unionByName(spark.createDataFrame([(DEFAULT_CODE,)], "calendar_code string"))
    default = closing_days_by_year(spark).select("year", "closed")
    rows = codes.withColumn("year", F.explode(F.sequence(F.lit(1), F.lit(9999)))).join(F.broadcast(default), "year").join(own, ["calendar_code", "year"], "left")
    first = F.make_date("year", F.lit(1), F.lit(1))
    weekdays = _weekday_of_year(F.make_date("year", F.lit(12), F.lit(31)))
    rows = rows.select("calendar_code", "year", F.when(F.col("own").isNull(), F.col("closed")).otherwise(F.array_sort(F.array_union("closed", "own"))).alias("closed"))
    rows = rows.withColumn("days", weekdays - F.size("closed"))
    earlier = Window.partitionBy("calendar_code").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "calendar_code", "year", "closed",
        F.transform("closed", lambda day, at: (weekdays_through(day) - weekdays_through(first) + D.is_weekday(first).cast("int") - at - 1).cast("int")).alias("skips"),
        F.coalesce(F.sum("days").over(earlier), F.lit(0)).alias("before"), F.col("days").cast("long").alias("days"),
    ).cache()


def with_own_calendar(df: DataFrame, years: DataFrame, code: str, out: str = "calendar") -> DataFrame:
    """Adds ``out``: the normalised ``code`` if ``years`` knows it, else ``DEFAULT_CODE``."""
    known = bounded_broadcast(years.where("year = 1").select(F.col("calendar_code").alias("__known")), years.count())
    return df.join(known, C.calendar_code(code) == F.col("__known"), "left").withColumn(out, F.coalesce("__known", F.lit(DEFAULT_CODE))).drop("__known")


def with_business_count(df: DataFrame, years: DataFrame, calendar: str, date: str, out: str, is_open: str | None = None) -> DataFrame:
    """Adds ``out``: how many business days of the row's ``calendar`` lie on or before ``date``; NULL for a NULL date.

    ``is_open`` names a further column that tells whether the date is one itself.
    """
    side = years.select(*[F.col(c).alias(f"__{c}") for c in ("calendar_code", "year", "closed", "before")])
    d = F.col(date)
    joined = df.join(bounded_broadcast(side, years.count()), (F.col(calendar) == F.col("__calendar_code")) & (F.year(d) == F.col("__year")), "left")
    columns = {out: (F.col("__before") + _weekday_of_year(d) - F.size(F.filter("__closed", lambda day: day <= d))).cast("long")}
    if is_open:
        columns[is_open] = D.is_weekday(d) & ~F.array_contains("__closed", d)
    return joined.withColumns(columns).drop(*side.columns)


def with_business_date(df: DataFrame, years: DataFrame, calendar: str, number: str, out: str) -> DataFrame:
    """Adds ``out``: the date of the business day with that ``number`` on the row's ``calendar``; NULL beyond 9999-12-31."""
    blocks = F.sequence(F.floor((F.col("before") + 1) / BLOCK), F.floor((F.col("before") + F.col("days")) / BLOCK))
    side = years.where("days > 0").select(*[F.col(c).alias(f"__{c}") for c in ("calendar_code", "year", "skips", "before", "days")], F.explode(blocks).alias("__block"))
    n = F.col(number)
    same = (F.col(calendar) == F.col("__calendar_code")) & (F.floor(n / BLOCK) == F.col("__block"))
    # The 262 business days that a year can have lie in three blocks at most.
    joined = df.join(bounded_broadcast(side, 3 * years.count()), same & (n > F.col("__before")) & (n <= F.col("__before") + F.col("__days")), "left")
    # The weekday of the year that is the wanted open one, and its date.
    first = F.make_date("__year", F.lit(1), F.lit(1))
    ahead = n - F.col("__before")
    weekday = ahead + F.size(F.filter("__skips", lambda open_days: open_days < ahead)) - 1
    start = F.pmod(F.dayofweek(first) + 5, F.lit(7))  # 0 = Monday
    monday = F.when(start > 4, D.day_number(first) + 7 - start).otherwise(D.day_number(first) - start)
    place = weekday + F.when(start > 4, 0).otherwise(start)
    return joined.withColumn(out, D.from_day_number((monday + F.floor(place / 5) * 7 + F.pmod(place, F.lit(5))).cast("int"))).drop(*side.columns)


def with_code_flags(df: DataFrame, rules: DataFrame, closures: DataFrame, code: str, date: str) -> DataFrame:
    """Adds ``is_holiday``, ``is_closed`` and ``is_business_day`` of ``date`` on the calendar of ``code``, for any date.

    A code's own holidays and closed days are gathered into one row per code and year, so
    rows of ``df`` never multiply.  All three are NULL where the date or the code is.
    """
    own = rule_table_holidays(rules, D.MIN_DATE, D.MAX_DATE).select("calendar_code", "cal_date", "closes_business", F.lit(False).alias("closure"))
    own = own.unionByName(closures.where("closes_business").select("calendar_code", "cal_date", "closes_business", F.lit(True).alias("closure")))
    days = lambda kept: F.collect_set(F.when(kept, F.col("cal_date")))
    side = own.where("calendar_code IS NOT NULL").groupBy(F.col("calendar_code").alias("__code"), F.year("cal_date").alias("__year")).agg(
        days(~F.col("closure")).alias("__holidays"), days(F.col("closure")).alias("__closures"), days(F.col("closes_business")).alias("__shut"))
    d, own_code = F.col(date), C.calendar_code(code)
    joined = df.join(bounded_broadcast(side), (own_code == F.col("__code")) & (F.year(d) == F.col("__year")), "left")
    flags, known = holiday_flags(d), own_code.isNotNull() & d.isNotNull()
    among = lambda column: F.coalesce(F.array_contains(column, d), F.lit(False))
    return joined.withColumns({
        "is_holiday": F.when(known, F.coalesce(flags["is_holiday"], F.lit(False)) | among("__holidays")),
        "is_closed": F.when(known, among("__closures")),
        "is_business_day": F.when(known, D.is_weekday(d) & ~flags["closes_business"] & ~among("__shut")),
    }).drop(*side.columns)
