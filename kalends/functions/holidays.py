"""Holiday rules and the column expressions that apply them.

A rule has one of five kinds:

``fixed(month, day)``
    The same month and day every year, never moved.
``observed(month, day)``
    A fixed date moved off the weekend: Saturday to the Friday before, Sunday to
    the Monday after, across year ends too.  Only the observed day is flagged.  In
    default mode a date falling on a Friday is lost (the same-day test covers
    Monday to Thursday only); ``corrected=True`` flags it on that Friday.
``nth(month, weekday, n)``
    The n-th given weekday of the month, i.e. that weekday within days 7n-6..7n.
``last(month, weekday)``
    The last given weekday of the month.
``window(month, weekday, day_from, day_to)``
    The given weekday within days ``day_from``..``day_to`` of the month.

``first_year`` limits a rule to years on or after it and ``year_step`` to years
divisible by it; both look at the year of the flagged day.  Weekday numbers run
from 1 (Sunday) to 7 (Saturday).

Two equivalent forms are offered.  :func:`rule_matches` is a predicate on a date
and is what fact tables use: it is a pure projection, so a table of any size is
flagged without a join or a shuffle.  :func:`occurrence_date` gives the single
day a rule flags in a given year and is what rule *tables* use: exploding a
small rules table over a range of years lists every holiday without scanning
days.  Both accept literal values or columns for every rule parameter.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalends.functions.dates import ColumnOrValue, lit_or_col, shift_days

KINDS = ("fixed", "observed", "nth", "last", "window")


@dataclass(frozen=True)
class HolidayRule:
    priority: int
    holiday_name: str
    kind: str
    month: int
    day: Optional[int] = None
    weekday: Optional[int] = None
    nth: Optional[int] = None
    day_from: Optional[int] = None
    day_to: Optional[int] = None
    first_year: Optional[int] = None
    year_step: Optional[int] = None
    closes_business: bool = False
    is_company_holiday: bool = False


# The fifteen default US holiday rules, in the order they are applied (priority 1-15).
# Names are spelled exactly as the calendar shows them.
DEFAULT_RULES: tuple[HolidayRule, ...] = (
    HolidayRule(1, "New Year's Day", "observed", 1, day=1, closes_business=True, is_company_holiday=True),
    HolidayRule(2, "Martin Luther King, Jr. Day", "nth", 1, weekday=2, nth=3, first_year=1983, closes_business=True),
    HolidayRule(3, "President's Day", "nth", 2, weekday=2, nth=3, closes_business=True),
    HolidayRule(4, "Valentine's Day", "fixed", 2, day=14),
    HolidayRule(5, "Saint Patrick's Day", "fixed", 3, day=17),
    HolidayRule(6, "Mother's Day", "nth", 5, weekday=1, nth=2),
    HolidayRule(7, "Memorial Day", "last", 5, weekday=2, closes_business=True, is_company_holiday=True),
    HolidayRule(8, "Independence Day (USA)", "observed", 7, day=4, closes_business=True, is_company_holiday=True),
    HolidayRule(9, "Labor Day", "nth", 9, weekday=2, nth=1, closes_business=True, is_company_holiday=True),
    HolidayRule(10, "Columbus Day", "nth", 10, weekday=2, nth=2, closes_business=True),
    HolidayRule(11, "Halloween", "fixed", 10, day=31),
    HolidayRule(12, "Veteran's Day", "observed", 11, day=11, closes_business=True),
    HolidayRule(13, "Thanksgiving", "nth", 11, weekday=5, nth=4, closes_business=True, is_company_holiday=True),
    HolidayRule(14, "Election Day (USA)", "window", 11, weekday=3, day_from=2, day_to=8, year_step=2),
    HolidayRule(15, "Christmas", "observed", 12, day=25, closes_business=True, is_company_holiday=True),
)

HOLIDAY_DAY_SCHEMA = T.StructType(
    [
        T.StructField("cal_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("closes_business", T.BooleanType()),
        T.StructField("is_company_holiday", T.BooleanType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rule_month", T.IntegerType()),
        T.StructField("rule_day", T.IntegerType()),
        T.StructField("rule_weekday", T.IntegerType()),
        T.StructField("rule_nth", T.IntegerType()),
        T.StructField("day_from", T.IntegerType()),
        T.StructField("day_to", T.IntegerType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("year_step", T.IntegerType()),
        T.StructField("closes_business", T.BooleanType()),
        T.StructField("is_company_holiday", T.BooleanType()),
    ]
)


def rules_of_kind(kinds: Iterable[str], rules: Sequence[HolidayRule] = DEFAULT_RULES) -> tuple[HolidayRule, ...]:
    wanted = set(kinds)
    return tuple(r for r in rules if r.kind in wanted)


def rules_frame(spark: SparkSession, rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """A small rules table with the column names of the rule change log."""
    rows = [
        (
            r.priority, r.holiday_name, r.kind, r.month, r.day, r.weekday, r.nth, r.day_from, r.day_to,
            r.first_year, r.year_step, r.closes_business, r.is_company_holiday,
        )
        for r in rules
    ]
    return spark.createDataFrame(rows, RULES_SCHEMA)


# ---------------------------------------------------------------- predicates on a date

def _by_kind(kind: ColumnOrValue, branches: dict, default) -> Column:
    """The branch for ``kind``: chosen in Python for a literal kind, by ``CASE`` for a column.

    ``branches`` maps each kind to a function building its expression, so only
    the branches that can be taken are built.

    Choosing in Python keeps the plan of a literal rule to the one expression it
    needs instead of five, which matters when many rules are combined.
    """
    if isinstance(kind, str):
        chosen = branches.get(kind)
        if chosen is not None:
            return chosen()
        return default if default is not None else F.lit(None).cast("date")
    kind_col = lit_or_col(kind)
    out = None
    for name, build in branches.items():
        expr = build()
        out = F.when(kind_col == name, expr) if out is None else out.when(kind_col == name, expr)
    return out.otherwise(default) if default is not None else out


def _year_allowed(year: Column, first_year: ColumnOrValue, year_step: ColumnOrValue) -> Column:
    fy = lit_or_col(first_year)
    step = lit_or_col(year_step)
    return (fy.isNull() | (year >= fy)) & (step.isNull() | (year % step == 0))


def _month_day_is(d: Column, month: Column, day: Column) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def _next_day_is(d: Column, month: Column, day: Column) -> Column:
    """Month and day of the day after ``d`` equal (month, day); no date arithmetic, so 9999-12-31 works."""
    month_end = F.dayofmonth(d) == F.dayofmonth(F.last_day(d))
    next_month = F.when(month_end, F.pmod(F.month(d), F.lit(12)) + 1).otherwise(F.month(d))
    next_dom = F.when(month_end, F.lit(1)).otherwise(F.dayofmonth(d) + 1)
    return (next_month == month) & (next_dom == day)


def _prev_day_is(d: Column, month: Column, day: Column) -> Column:
    """Month and day of the day before ``d`` equal (month, day); works for 0001-01-01 too."""
    first = F.dayofmonth(d) == 1
    prev_month = F.when(first, F.pmod(F.month(d) - 2, F.lit(12)) + 1).otherwise(F.month(d))
    prev_len = F.when(F.month(d) == 1, F.lit(31)).otherwise(F.dayofmonth(F.last_day(F.add_months(F.trunc(d, "month"), -1))))
    prev_dom = F.when(first, prev_len).otherwise(F.dayofmonth(d) - 1)
    return (prev_month == month) & (prev_dom == day)


def kind_matches(
    d: Column,
    kind: ColumnOrValue,
    month: ColumnOrValue,
    day: ColumnOrValue = None,
    weekday: ColumnOrValue = None,
    nth: ColumnOrValue = None,
    day_from: ColumnOrValue = None,
    day_to: ColumnOrValue = None,
    corrected: ColumnOrValue = False,
) -> Column:
    """True when date ``d`` is the day a rule of this kind flags (year filters aside)."""
    m, k, w, n = lit_or_col(month), lit_or_col(day), lit_or_col(weekday), lit_or_col(nth)
    lo, hi = lit_or_col(day_from), lit_or_col(day_to)
    dow = F.dayofweek(d)
    dom = F.dayofmonth(d)

    def fixed() -> Column:
        return _month_day_is(d, m, k)

    def observed() -> Column:
        last_same_day = F.when(lit_or_col(corrected), F.lit(6)).otherwise(F.lit(5))
        return (
            (dow.between(F.lit(2), last_same_day) & fixed())
            | ((dow == 6) & _next_day_is(d, m, k))
            | ((dow == 2) & _prev_day_is(d, m, k))
        )

    def same_weekday() -> Column:
        return (F.month(d) == m) & (dow == w)

    return _by_kind(
        kind,
        {
            "fixed": fixed,
            "observed": observed,
            "nth": lambda: same_weekday() & (F.floor((dom + 6) / 7) == n),
            "last": lambda: same_weekday() & (dom + 7 > F.dayofmonth(F.last_day(d))),
            "window": lambda: same_weekday() & dom.between(lo, hi),
        },
        F.lit(False),
    )


def rule_matches(d: Column, rule: HolidayRule, corrected: ColumnOrValue = False) -> Column:
    """Predicate: date ``d`` is a day flagged by ``rule``.  False for a NULL date."""
    match = kind_matches(
        d, rule.kind, rule.month, rule.day, rule.weekday, rule.nth, rule.day_from, rule.day_to, corrected
    ) & _year_allowed(F.year(d), rule.first_year, rule.year_step)
    return F.coalesce(match, F.lit(False))


def holiday_flags(d: Column, rules: Sequence[HolidayRule] = DEFAULT_RULES, corrected: ColumnOrValue = False) -> dict:
    """Holiday columns for date ``d`` from literal rules, as a projection.

    ``is_holiday`` and ``is_company_holiday`` are true or NULL, never false;
    ``holiday_name`` is the name of the matching rule with the highest priority
    number; ``closes_business`` is whether any matching rule closes business.
    """
    # Ranks of the matching rules, evaluated once per row; every flag is derived
    # from this small array instead of re-testing the rules.  Of rules with the
    # same priority the first ranks highest.
    ranked = sorted(reversed(rules), key=lambda r: r.priority)
    hits = F.array_compact(F.array(*[F.when(rule_matches(d, r, corrected), F.lit(k)) for k, r in enumerate(ranked)]))

    def overlap(attribute: str) -> Column:
        ranks = [F.lit(k) for k, r in enumerate(ranked) if getattr(r, attribute)]
        return F.arrays_overlap(hits, F.array(*ranks)) if ranks else F.lit(False)

    name = F.lit(None).cast("string")
    if ranked:
        name = F.element_at(F.create_map(*[F.lit(x) for k, r in enumerate(ranked) for x in (k, r.holiday_name)]), F.array_max(hits))
    return {
        "is_holiday": F.when(F.size(hits) > 0, F.lit(True)),
        "is_company_holiday": F.when(overlap("is_company_holiday"), F.lit(True)),
        "holiday_name": name,
        "closes_business": F.when(d.isNotNull(), overlap("closes_business")),
    }


def is_business_day(d: Column, rules: Sequence[HolidayRule] = DEFAULT_RULES, corrected: ColumnOrValue = False) -> Column:
    """Weekday with no matching rule that closes business; NULL for a NULL date."""
    closing = [r for r in rules if r.closes_business]
    return F.dayofweek(d).between(2, 6) & ~holiday_flags(d, closing, corrected)["closes_business"]


# ---------------------------------------------------------------- occurrence in a year

def occurrence_date(
    year: Column,
    kind: ColumnOrValue,
    month: ColumnOrValue,
    day: ColumnOrValue = None,
    weekday: ColumnOrValue = None,
    nth: ColumnOrValue = None,
    day_from: ColumnOrValue = None,
    day_to: ColumnOrValue = None,
    corrected: ColumnOrValue = False,
) -> Column:
    """The first day a rule flags for rule-year ``year``, or NULL when it has none.

    Only a window of more than a week can flag further days, each a week later.

    An observed rule can land in the neighbouring year (1 January on a Saturday
    is observed on 31 December before), so callers that want the holidays of a
    calendar year generate the years on either side too and filter by date.
    Year filters are not applied here; see :func:`year_allowed_for`.
    """
    y = year.cast("int")
    m, k, w, n = lit_or_col(month), lit_or_col(day), lit_or_col(weekday), lit_or_col(nth)
    lo, hi = lit_or_col(day_from), lit_or_col(day_to)
    valid_month = m.between(1, 12) & y.between(1, 9999)
    first = F.when(valid_month, F.make_date(y, m, F.lit(1)))
    dim = F.dayofmonth(F.last_day(first))
    first_dow = F.dayofweek(first)

    def nth_day_of_month(dd: Column) -> Column:
        return F.when(dd.between(F.lit(1), dim), F.date_add(first, (dd - 1).cast("int")))

    def fixed() -> Column:
        return nth_day_of_month(k)

    def observed() -> Column:
        day = fixed()
        day_dow = F.dayofweek(day)
        last_same_day = F.when(lit_or_col(corrected), F.lit(6)).otherwise(F.lit(5))
        return (
            F.when(day_dow.between(F.lit(2), last_same_day), day)
            .when(day_dow == 7, shift_days(day, -1))
            .when(day_dow == 1, shift_days(day, 1))
        )

    def nth_valid() -> Column:
        nth_day = nth_day_of_month(F.pmod(w - first_dow, F.lit(7)) + 1 + (n - 1) * 7)
        return F.when(n.between(1, 5) & w.between(1, 7), nth_day)

    def last_weekday() -> Column:
        last = F.last_day(first)
        return F.when(w.between(1, 7), F.date_sub(last, F.pmod(F.dayofweek(last) - w, F.lit(7)).cast("int")))

    def window() -> Column:
        lo_dow = F.pmod(first_dow + lo - 1 - 1, F.lit(7)) + 1
        window_day = lo + F.pmod(w - lo_dow, F.lit(7))
        return F.when(
            w.between(1, 7) & lo.between(F.lit(1), dim) & (window_day <= hi),
            nth_day_of_month(window_day),
        )

    return _by_kind(
        kind, {"fixed": fixed, "observed": observed, "nth": nth_valid, "last": last_weekday, "window": window}, None
    )


def year_allowed_for(d: Column, first_year: ColumnOrValue, year_step: ColumnOrValue) -> Column:
    """Year filter of a rule, applied to the year of the flagged day ``d``."""
    return F.coalesce(_year_allowed(F.year(d), first_year, year_step), F.lit(False))


def rule_dict(rule: HolidayRule) -> dict:
    return asdict(rule)
