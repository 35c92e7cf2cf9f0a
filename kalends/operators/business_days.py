"""Business-day neighbours and business-day arithmetic for any date.

Two definitions of neighbouring business days exist:

* **Default** (the standard calendar's definition): the weekday just before or after
  the day *within the same calendar month*, holidays not skipped, NULL on
  weekends.  This has a closed form, so it is a pure projection.
* **Corrected**: the nearest true business day strictly before or after, for
  every day, skipping weekends and closing holidays across month and year
  edges.

Business-day arithmetic uses a *business-day number*: the count of business
days from a fixed origin to a date.  Counts between two dates, the n-th business
day after a date and nearest business days all follow from it.  The number is

    weekdays_through(d) - closing weekday holidays before year(d)
                        - closing weekday holidays of year(d) on or before d

where the first term is closed-form arithmetic and the other two come from a
per-year table with one row per calendar year (at most 9,999 rows, whatever the
size of the data).  That table is broadcast and joined on the year, so a fact
table is dated without a shuffle and each row costs O(1), even for dates
centuries apart.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.operators.attach import bounded_broadcast
from kalends.functions.holidays import (
    DEFAULT_RULES,
    HolidayRule,
    holiday_flags,
    rules_frame,
    year_allowed_for,
)
from kalends.operators.holidays import with_rule_days

DateCol = Union[str, Column]

# 1899-12-31 is a Sunday; weekday counts are taken from it.
WEEK_ORIGIN = dt.date(1899, 12, 31)


# ---------------------------------------------------------------- weekday arithmetic (closed form)

def weekdays_through(d: Column) -> Column:
    """Number of Monday-Friday days in (origin, d]; negative before the origin.

    ``weekdays_through(b) - weekdays_through(a)`` counts the weekdays in (a, b].
    """
    k = F.datediff(d, F.lit(WEEK_ORIGIN)).cast("long")
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def _monday_index(d: Column) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.pmod(F.dayofweek(d) + 5, F.lit(7))


def weekday_after(d: Column, k: Column) -> Column:
    """The k-th weekday strictly after ``d`` (k >= 1), NULL past 9999-12-31."""
    i = _monday_index(d)
    n = D.day_number(d).cast("long")
    base = F.when(i > 4, n - (i - 4)).otherwise(n)
    j = F.least(i, F.lit(4))
    p = j + k
    return D.from_day_number(base - j + F.floor(p / 5) * 7 + F.pmod(p, F.lit(5)))


def weekday_before(d: Column, k: Column) -> Column:
    """The k-th weekday strictly before ``d`` (k >= 1), NULL before 0001-01-01."""
    i = _monday_index(d)
    n = D.day_number(d).cast("long")
    base = F.when(i > 4, n + (7 - i)).otherwise(n)
    j = F.when(i > 4, F.lit(4)).otherwise(4 - i)
    p = j + k
    return D.from_day_number(base + j - F.floor(p / 5) * 7 - F.pmod(p, F.lit(5)))


# ---------------------------------------------------------------- default-mode neighbours (closed form)

def prev_weekday_in_month(d: Column) -> Column:
    """Weekday just before ``d`` in its month; NULL on weekends and month starts."""
    prev = weekday_before(d, F.lit(1))
    return F.when(D.is_weekday(d) & (F.trunc(prev, "month") == F.trunc(d, "month")), prev)


def next_weekday_in_month(d: Column) -> Column:
    """Weekday just after ``d`` in its month; NULL on weekends and month ends."""
    nxt = weekday_after(d, F.lit(1))
    return F.when(D.is_weekday(d) & (F.trunc(nxt, "month") == F.trunc(d, "month")), nxt)


# ---------------------------------------------------------------- per-year closing-holiday table

_YEAR_TABLES: dict = {}


def closing_days_by_year(
    spark: SparkSession,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
    corrected: bool = False,
    first_year: int = 1,
    last_year: int = 9999,
) -> DataFrame:
    """One row per calendar year with the weekdays closed by ``rules`` (cached per application).

    The table depends only on its arguments, so each Spark application builds
    it once and keeps it cached; it never exceeds 9,999 rows.
    """
    key = (spark.sparkContext.applicationId, tuple(rules), bool(corrected), first_year, last_year)
    if key not in _YEAR_TABLES:
        _YEAR_TABLES[key] = _build_closing_days_by_year(spark, rules, corrected, first_year, last_year).cache()
    return _YEAR_TABLES[key]


def _build_closing_days_by_year(
    spark: SparkSession,
    rules: Sequence[HolidayRule],
    corrected: bool,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """One row per calendar year with the weekdays closed by ``rules``.

    Columns: ``year``; ``closed`` (sorted distinct weekday dates in that year on
    which a closing rule falls); ``closed_near`` (the same for the year before,
    the year and the year after); ``closed_before`` (closed weekdays in all
    earlier years of the table).  Rows never exceed ``last_year - first_year + 1``
    (9,999 for the whole Gregorian range), so the table is always safe to broadcast.
    """
    closing = [r for r in rules if r.closes_business]
    years = spark.range(first_year, last_year + 1, numPartitions=1).select(F.col("id").cast("int").alias("year"))
    empty = F.array().cast("array<date>")
    if closing:
        # Rules as rows, exploded over the years (one on either side, since an
        # observed day can cross a year end): rules x years rows, one expression.
        rule_years = rules_frame(spark, closing).withColumn(
            "rule_year", F.explode(F.sequence(F.lit(first_year - 1), F.lit(last_year + 1)))
        )
        occurrences = with_rule_days(rule_years, "rule_year", "d", corrected).where(
            F.col("d").isNotNull()
            & year_allowed_for(F.col("d"), F.col("first_year"), F.col("year_step"))
            & D.is_weekday(F.col("d"))
        ).select("d")
        # Days whose rule-year lies outside 1-9999 (an observed 1 January of year
        # 10000 falls on 9999-12-31) are found by testing the edge days directly.
        edges = spark.createDataFrame(
            [(dt.date(1, 1, k),) for k in range(1, 4)] + [(dt.date(9999, 12, k),) for k in range(29, 32)], "d date"
        ).where(F.year("d").between(first_year, last_year))
        edge_closed = edges.where(D.is_weekday(F.col("d")) & holiday_flags(F.col("d"), closing, corrected)["closes_business"])
        days = (
            occurrences.unionByName(edge_closed)
            .groupBy(F.year("d").alias("year"))
            .agg(F.array_sort(F.collect_set("d")).alias("closed"))
        )
        by_year = years.join(days, "year", "left").withColumn("closed", F.coalesce("closed", empty))
    else:
        by_year = years.withColumn("closed", empty)
    # The window runs over at most 9,999 year rows, independent of any data size.
    w = Window.orderBy("year")
    before = F.sum(F.size("closed")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return by_year.select(
        "year",
        "closed",
        F.concat(
            F.coalesce(F.lag("closed").over(w), empty), F.col("closed"), F.coalesce(F.lead("closed").over(w), empty)
        ).alias("closed_near"),
        F.coalesce(before, F.lit(0)).cast("long").alias("closed_before"),
    )


def _join_year_table(df: DataFrame, d: Column, table: DataFrame, tag: str) -> DataFrame:
    renamed = table.select(*[F.col(c).alias(f"__{tag}_{c}") for c in table.columns])
    return df.join(F.broadcast(renamed), F.year(d) == F.col(f"__{tag}_year"), "left")


def _drop_tag(df: DataFrame, tag: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(f"__{tag}_")])


def _business_number(d: Column, tag: str) -> Column:
    closed = F.col(f"__{tag}_closed")
    return (
        weekdays_through(d)
        - F.col(f"__{tag}_closed_before")
        - F.size(F.filter(closed, lambda x: x <= d))
    )


def with_business_day_number(df: DataFrame, col: DateCol, out: str, table: DataFrame) -> DataFrame:
    """Adds ``out``: business days from the fixed origin to the date (NULL for NULL)."""
    d = D.to_day(col)
    tag = f"bn_{out}"
    joined = _join_year_table(df, d, table, tag)
    return _drop_tag(joined.withColumn(out, F.when(d.isNotNull(), _business_number(d, tag))), tag)


def with_business_days_between(
    df: DataFrame,
    start_col: DateCol,
    end_col: DateCol,
    out: str,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
    corrected: bool = False,
    table: Optional[DataFrame] = None,
) -> DataFrame:
    """Adds ``out``: business days d with start < d <= end, negative when end < start.

    NULL when either date is NULL.
    """
    if table is None:
        table = closing_days_by_year(df.sparkSession, rules, corrected)
    tmp_a, tmp_b = f"__{out}_from", f"__{out}_to"
    numbered = with_business_day_number(df, start_col, tmp_a, table)
    numbered = with_business_day_number(numbered, end_col, tmp_b, table)
    return numbered.withColumn(out, (F.col(tmp_b) - F.col(tmp_a)).cast("int")).drop(tmp_a, tmp_b)


def _nearest(d: Column, tag: str, after: bool) -> Column:
    near = F.col(f"__{tag}_closed_near")
    # Any 2s + 7 consecutive days hold at least s + 1 weekdays, so when at most s
    # of them are closed the first (or last) open weekday among them is the
    # nearest business day.  The closed days inside the widest such span are
    # picked first (usually none or one), which makes the final span about a week.
    n = D.day_number(d)
    lo_bound = F.lit((D.MIN_DATE - D.UNIX_EPOCH).days)
    hi_bound = F.lit((D.MAX_DATE - D.UNIX_EPOCH).days)
    widest = F.size(near) * 2 + 7
    if after:
        local = F.filter(near, lambda h: (h > d) & (D.day_number(h) <= n + widest))
    else:
        local = F.filter(near, lambda h: (h < d) & (D.day_number(h) >= n - widest))
    span = F.size(local) * 2 + 7
    lo_n = (n + 1) if after else F.greatest(n - span, lo_bound)
    hi_n = F.least(n + span, hi_bound) if after else (n - 1)
    days = F.sequence(D.from_day_number(lo_n), D.from_day_number(hi_n))
    open_days = F.filter(days, lambda x: D.is_weekday(x) & ~F.array_contains(local, x))
    return F.when(lo_n <= hi_n, F.element_at(open_days, 1 if after else -1))


def with_adjacent_business_days(
    df: DataFrame,
    col: DateCol,
    corrected: bool = False,
    rules: Sequence[HolidayRule] = DEFAULT_RULES,
    start: D.ColumnOrValue = None,
    end: D.ColumnOrValue = None,
    table: Optional[DataFrame] = None,
    per_distinct_date: bool = False,
) -> DataFrame:
    """Adds ``prev_business_day`` and ``next_business_day``.

    Default: the weekday before and after within the same month, on weekdays
    only (holidays are not skipped).  ``corrected=True``: the nearest business day
    strictly before and after under ``rules`` (Friday observances kept), for
    every row.  ``start``/``end`` optionally bound the answers to a calendar's
    range, as a calendar built over that range would.  ``per_distinct_date``
    computes the corrected neighbours once per distinct date of ``df`` and joins
    them back (broadcast when the date count allows), which is what a large fact
    table with few distinct dates wants; it needs a batch input.
    """
    d = D.to_day(col)
    if not corrected:
        prev, nxt = prev_weekday_in_month(d), next_weekday_in_month(d)
        out = df.withColumns({"prev_business_day": prev, "next_business_day": nxt})
    else:
        if table is None:
            table = closing_days_by_year(df.sparkSession, rules, True)
        out = _nearest_by_distinct_date(df, d, table) if per_distinct_date else _with_nearest(df, d, table)
    return clamp_neighbours(out, start, end)


def _with_nearest(df: DataFrame, d: Column, table: DataFrame) -> DataFrame:
    tag = "adj"
    joined = _join_year_table(df, d, table, tag)
    return _drop_tag(
        joined.withColumns(
            {
                "prev_business_day": F.when(d.isNotNull(), _nearest(d, tag, after=False)),
                "next_business_day": F.when(d.isNotNull(), _nearest(d, tag, after=True)),
            }
        ),
        tag,
    )


def _nearest_by_distinct_date(df: DataFrame, d: Column, table: DataFrame) -> DataFrame:
    dates = df.select(d.alias("__nb_day")).where(F.col("__nb_day").isNotNull()).distinct()
    near = _with_nearest(dates, F.col("__nb_day"), table).withColumnsRenamed(
        {"prev_business_day": "__nb_prev", "next_business_day": "__nb_next"}
    )
    joined = df.join(bounded_broadcast(near), d == F.col("__nb_day"), "left")
    return joined.withColumnsRenamed({"__nb_prev": "prev_business_day", "__nb_next": "next_business_day"}).drop(
        "__nb_day"
    )


def clamp_neighbours(df: DataFrame, start: D.ColumnOrValue, end: D.ColumnOrValue) -> DataFrame:
    """NULLs neighbours that fall outside [start, end] (either bound optional)."""
    if start is None and end is None:
        return df
    prev, nxt = F.col("prev_business_day"), F.col("next_business_day")
    if start is not None:
        prev = F.when(prev >= F.to_date(D.lit_or_col(start)), prev)
    if end is not None:
        nxt = F.when(nxt <= F.to_date(D.lit_or_col(end)), nxt)
    return df.withColumns({"prev_business_day": prev, "next_business_day": nxt})
