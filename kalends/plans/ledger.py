"""General-ledger jobs: loading, dating and business-day measures.

The ledger is the largest input.  Re-sent rows are exact copies of an entry, so
"each entry once" means one shuffle by ``entry_id`` (projected to the columns a
job needs first); every calendar attribute is then a projection or a broadcast
join against a table bounded by the calendar (days or years), never by the
ledger.  Aggregations are partial (map-side) before any shuffle, so the hot
account does not concentrate work in one task.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.functions.holidays import DEFAULT_RULES, HolidayRule, holiday_flags
from kalends.operators.attach import bounded_broadcast
from kalends.operators.business_days import closing_days_by_year, with_business_days_between
from kalends.operators.code_business_days import DEFAULT_CODE, with_business_count, with_business_date, with_own_calendar
from kalends.operators.holidays import with_holidays
from kalends.operators.seasons import in_holiday_season
from kalends.plans import rules as RU
from kalends.sources.spine import DEFAULT_END, DEFAULT_START, date_spine
from kalends.sources.store import read_if_exists

FACT_COLUMNS = [
    "entry_id", "account_id", "posting_date", "date_key", "cal_year", "cal_month", "amount", "currency", "memo",
]


def _in_calendar(d, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END):
    return d.between(D.date_lit(start), D.date_lit(end))


def undatable_reason(d, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END):
    """'missing_date', 'out_of_range' or NULL for a datable posting date."""
    return F.when(d.isNull(), F.lit("missing_date")).when(~_in_calendar(d, start, end), F.lit("out_of_range"))


def quarantine(ledger: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Ledger rows that cannot be dated by the calendar, with their reason."""
    reason = undatable_reason(F.col("posting_date"), start, end)
    return ledger.withColumn("reason", reason).where(F.col("reason").isNotNull())


def distinct_entries(ledger: DataFrame, columns: Optional[Sequence[str]] = None) -> DataFrame:
    """One row per ``entry_id`` (re-sent copies are identical)."""
    rows = ledger if columns is None else ledger.select(*dict.fromkeys(["entry_id", *columns]))
    return rows.dropDuplicates(["entry_id"])


def clean_entries(
    ledger: DataFrame,
    columns: Optional[Sequence[str]] = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Distinct, datable entries with normalised currency and memo and their date keys.

    ``columns`` limits the raw columns carried (fewer bytes in the dedup shuffle).
    """
    wanted = None if columns is None else ["posting_date", *columns]
    entries = distinct_entries(ledger.where(_in_calendar(F.col("posting_date"), start, end)), wanted)
    d = F.col("posting_date")
    extra = {"date_key": D.date_key(d), "cal_year": F.year(d), "cal_month": F.month(d)}
    if "currency" in entries.columns:
        extra["currency"] = F.upper(C.strip("currency"))
    if "memo" in entries.columns:
        memo = C.strip("memo")
        extra["memo"] = F.when(memo != "", memo)
    return entries.withColumns(extra)


def ledger_facts(ledger: DataFrame) -> DataFrame:
    """The clean dated fact rows: one per entry, keyed by ``entry_id``."""
    return clean_entries(ledger, ["account_id", "amount", "currency", "memo"]).select(*FACT_COLUMNS)


def load_ledger_facts(spark: SparkSession, ledger: DataFrame, target: str, quarantine_target: str) -> DataFrame:
    """Loads ledger rows into a dated fact table at ``target``, upserting on ``entry_id``.

    Undatable rows are appended to ``quarantine_target`` with their reason.  Fact
    rows are partitioned by cal_year and cal_month.  Entries already stored are
    skipped (copies are identical, so insert-if-absent is the upsert); a rerun,
    or a load overlapping an earlier one, leaves one row per entry_id.  Appends
    are committed per task by Spark's file commit protocol, so a load that dies
    half-way is completed by running it again.  Returns the stored table.
    """
    facts = ledger_facts(ledger)
    existing = read_if_exists(spark, target)
    if existing is not None:
        # Copies are identical, so an entry's partition is the same in the stored
        # table; joining on the partition columns too lets Spark skip stored
        # partitions that the new rows do not touch.
        keys = ["cal_year", "cal_month", "entry_id"]
        facts = facts.join(existing.select(*keys), keys, "left_anti")
    # Rows of a month are written together, a large month by several tasks.
    facts = facts.hint("rebalance", "cal_year", "cal_month")
    facts.write.mode("append").partitionBy("cal_year", "cal_month").parquet(target)
    bad = quarantine(ledger)
    stored_bad = read_if_exists(spark, quarantine_target)
    if stored_bad is not None:
        bad = bad.join(stored_bad.select("entry_id").distinct(), "entry_id", "left_anti")
    bad.write.mode("append").parquet(quarantine_target)
    return spark.read.parquet(target).select(*FACT_COLUMNS)


def ledger_by_fiscal_period(ledger: DataFrame) -> DataFrame:
    """Entries and exact amount per fiscal year, fiscal quarter, currency and source system."""
    entries = clean_entries(ledger, ["amount", "currency", "source_system"])
    d = F.col("posting_date")
    return entries.groupBy(
        F.concat(F.lit("FY "), F.year(d).cast("string")).alias("fiscal_year_label"),
        F.quarter(d).alias("fiscal_quarter"),
        "currency",
        "source_system",
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount"))


def off_day_postings(ledger: DataFrame, rules: Sequence[HolidayRule] = DEFAULT_RULES) -> DataFrame:
    """Entries posted on a non-business day, with the weekday and the holiday (if any)."""
    entries = clean_entries(ledger, ["account_id", "amount"])
    flagged = with_holidays(entries, "posting_date", rules)
    return flagged.where(~F.col("is_business_day")).select(
        "entry_id", "account_id", "posting_date", D.day_name(F.col("posting_date")).alias("day_name"),
        "holiday_name", "amount",
    )


def settlement_lag_business_days(ledger: DataFrame, with_source: bool = False) -> DataFrame:
    """Business days and calendar days from posting date to value date, per entry.

    ``lag_business_days`` counts business days d with posting < d <= value
    (negative when value comes first); rules apply to any date.
    """
    cols = ["posting_date", "value_date"] + (["source_system"] if with_source else [])
    entries = distinct_entries(ledger, cols)
    table = closing_days_by_year(ledger.sparkSession, DEFAULT_RULES, False)
    lagged = with_business_days_between(entries, "posting_date", "value_date", "lag_business_days", table=table)
    out = lagged.withColumn("lag_days", F.datediff("value_date", "posting_date"))
    return out.select("entry_id", "posting_date", "value_date", "lag_days", "lag_business_days", *cols[2:])


def late_loaded_entries(ledger: DataFrame, max_lag: int = 2) -> DataFrame:
    """Entries loaded more than ``max_lag`` business days after their posting date."""
    entries = distinct_entries(ledger.where(F.col("posting_date").isNotNull()), ["posting_date", "loaded_at"])
    table = closing_days_by_year(ledger.sparkSession, DEFAULT_RULES, False)
    lagged = with_business_days_between(
        entries.withColumn("__loaded_day", F.to_date("loaded_at")),
        "posting_date", "__loaded_day", "load_lag_business_days", table=table,
    )
    return lagged.where(F.col("load_lag_business_days") > max_lag).select(
        "entry_id", "posting_date", "loaded_at", "load_lag_business_days"
    )


def month_end_close_activity(ledger: DataFrame, last_days: int = 5) -> DataFrame:
    """Entries and amount on each of the last ``last_days`` business days of each month.

    Entries are aggregated per posting day before any business-day work, so the
    calendar step sees one row per day, not per entry.
    """
    entries = distinct_entries(ledger.where(_in_calendar(F.col("posting_date"))), ["posting_date", "amount"])
    per_day = entries.groupBy("posting_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount")
    )
    per_day = with_holidays(per_day, "posting_date").where("is_business_day")
    table = closing_days_by_year(ledger.sparkSession, DEFAULT_RULES, False)
    to_end = with_business_days_between(
        per_day.withColumn("__month_end", F.last_day("posting_date")),
        "posting_date", "__month_end", "days_to_month_end", table=table,
    )
    return (
        to_end.where(F.col("days_to_month_end") < last_days)
        .groupBy(F.trunc("posting_date", "month").alias("posting_month"), "days_to_month_end")
        .agg(F.sum("entries").alias("entries"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))
    )


def ledger_weekly_totals(ledger: DataFrame) -> DataFrame:
    """Entries and amount per Sunday-start week and source system, with the week's business days."""
    entries = clean_entries(ledger, ["amount", "source_system"])
    weekly = entries.groupBy(D.week_start(F.col("posting_date")).alias("week_start"), "source_system").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount")
    )
    table = closing_days_by_year(ledger.sparkSession, DEFAULT_RULES, False)
    bounded = weekly.withColumns(
        {"__before": D.shift_days(F.col("week_start"), -1), "__last": D.shift_days(F.col("week_start"), 6)}
    )
    return with_business_days_between(bounded, "__before", "__last", "business_days", table=table).select(
        "week_start", "source_system", "entries", "total_amount", "business_days"
    )


def month_to_date_pace(ledger: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Each currency's month-to-date amount on every business day, next to that of the same business day a year earlier.

    An amount counts from the first business day on or after its posting date, or on
    the month's last one if none follows.  Entries are summed per currency and such
    day first, so all later steps see at most one row per currency and calendar day.
    """
    days = with_holidays(date_spine(ledger.sparkSession, start, end), "cal_date").select(
        "cal_date", F.trunc("cal_date", "month").alias("month"), F.col("is_business_day").cast("int").alias("open"))
    month = Window.partitionBy("month")
    earlier = F.coalesce(F.sum("open").over(month.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("cal_date", "month", "open", F.least(earlier + 1, F.sum("open").over(month)).cast("int").alias("number"))
    daily = clean_entries(ledger, ["amount", "currency"], start, end).groupBy("currency", "posting_date").agg(F.sum("amount").alias("amount"))
    rows = (end - start).days + 1
    placed = daily.join(bounded_broadcast(days, rows), F.col("posting_date") == F.col("cal_date"))
    placed = placed.groupBy("currency", "month", "number").agg(F.sum("amount").alias("amount")).withColumnRenamed("currency", "paid_in")

    grid = placed.select("paid_in", "month").distinct().join(bounded_broadcast(days.where("open = 1").select("month", "cal_date", "number"), rows), "month")
    same = lambda other: F.col("paid_in").eqNullSafe(F.col(other))
    amounts = placed.select(F.col("paid_in").alias("currency"), F.col("month").alias("m"), F.col("number").alias("n"), "amount")
    to_date = Window.partitionBy("paid_in", "month").orderBy("number")
    pace = grid.join(amounts, same("currency") & (F.col("month") == F.col("m")) & (F.col("number") == F.col("n")), "left").select(
        "paid_in", "month", "cal_date", "number", F.coalesce(F.sum("amount").over(to_date), F.lit(0)).cast("decimal(28,2)").alias("month_to_date"),
        F.max("number").over(Window.partitionBy("paid_in", "month")).alias("last"))
    # A year earlier, later business days than the month had compare with its last one.
    before = pace.select(F.col("paid_in").alias("currency"), F.add_months("month", 12).alias("m"), F.col("number").alias("n"), F.col("last").alias("l"), F.col("month_to_date").alias("prior"))
    until = F.when(F.col("n") == F.col("l"), F.lit(31)).otherwise(F.col("n"))
    numbers = before.withColumn("n", F.explode(F.sequence("n", until))).drop("l")
    return pace.join(numbers, same("currency") & (F.col("month") == F.col("m")) & (F.col("number") == F.col("n")), "left").select(
        F.col("paid_in").alias("currency"), "cal_date", F.col("number").alias("business_day_number"), "month_to_date",
        F.coalesce("prior", F.lit(0)).cast("decimal(28,2)").alias("prior_year_to_date"))


def settled_entries(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Distinct entries with ``settlement_date``, the first business day of their own calendar on or after the value date.

    ``years`` is :func:`kalends.operators.code_business_days.business_years`.  The date is
    NULL for entries without a value date, or if no business day follows it.
    """
    entries = distinct_entries(ledger, ["calendar_code", "value_date", "currency", "amount"])
    dated = with_business_count(with_own_calendar(entries, years, "calendar_code"), years, "calendar", "value_date", "__passed", "__open")
    dated = with_business_date(dated.withColumn("__next", F.col("__passed") + 1), years, "calendar", "__next", "__later")
    return dated.withColumn("settlement_date", F.when(F.col("__open"), F.col("value_date")).otherwise(F.col("__later"))).drop("calendar", "__passed", "__open", "__next", "__later")


def settlement_cash_ladder(settled: DataFrame) -> DataFrame:
    """Entries, amount and running position per currency and settlement date, from :func:`settled_entries`."""
    daily = settled.where("settlement_date IS NOT NULL").groupBy(F.upper(C.strip("currency")).alias("currency"), "settlement_date").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("settlement_date") != F.col("value_date")).alias("rolled"), F.sum("amount").cast("decimal(28,2)").alias("net_amount"))
    position = F.sum("net_amount").over(Window.partitionBy("currency").orderBy("settlement_date"))
    return daily.withColumn("position", position.cast("decimal(28,2)"))


def holiday_season_totals(ledger: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Entries, amount and calendar days per posting year inside and outside the holiday season."""
    spark = ledger.sparkSession
    entries = clean_entries(ledger, ["amount"], start, end)
    in_season = F.coalesce(in_holiday_season(F.col("posting_date"), start), F.lit(False))
    totals = entries.groupBy(F.year("posting_date").alias("cal_year"), in_season.alias("in_season")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount")
    )
    days = (
        date_spine(spark, start, end)
        .groupBy(
            F.year("cal_date").alias("cal_year"),
            F.coalesce(in_holiday_season(F.col("cal_date"), start), F.lit(False)).alias("in_season"),
        )
        .agg(F.count(F.lit(1)).alias("days"))
    )
    # At most two rows per calendar year.
    return totals.join(F.broadcast(days), ["cal_year", "in_season"], "left")


def approx_distinct_accounts_by_day_type(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per year and day type (holiday, business, weekend).

    HyperLogLog++ sketches merge map-side, so the estimate costs one small shuffle.
    """
    d = F.col("posting_date")
    flags = holiday_flags(d)
    business = D.is_weekday(d) & ~flags["closes_business"]
    day_type = F.when(flags["is_holiday"], F.lit("holiday")).when(business, F.lit("business")).otherwise(
        F.lit("weekend")
    )
    rows = ledger.where(_in_calendar(d)).select(F.year(d).alias("cal_year"), day_type.alias("day_type"), "account_id")
    return rows.groupBy("cal_year", "day_type").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts")
    )


def approx_settlement_lag_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile business-day settlement lag per source system."""
    lags = settlement_lag_business_days(ledger, with_source=True).where(F.col("lag_business_days").isNotNull())
    q = F.percentile_approx("lag_business_days", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("source_system").agg(q.alias("q")).select(
        "source_system",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def with_closures(ledger: DataFrame, closure_days: DataFrame, closure_rows: Optional[int] = None) -> DataFrame:
    """Adds ``closure_count`` (valid closures of the row's calendar covering the posting date) and ``in_closure``.

    ``closure_days`` is bounded by codes x days, so it is broadcast when small;
    fact rows never multiply (one closure row per code and day).
    """
    side = closure_days.select(
        F.col("calendar_code").alias("__code"), F.col("cal_date").alias("__day"), F.col("periods").alias("__periods")
    )
    code = C.calendar_code("calendar_code")
    joined = ledger.join(
        bounded_broadcast(side, closure_rows), (code == F.col("__code")) & (F.col("posting_date") == F.col("__day")), "left"
    )
    known = code.isNotNull() & F.col("posting_date").isNotNull()
    count = F.when(known, F.coalesce(F.col("__periods"), F.lit(0)).cast("long"))
    return joined.withColumns({"closure_count": count, "in_closure": count > 0}).drop("__code", "__day", "__periods")


def ledger_business_day_by_code(
    ledger: DataFrame,
    calendar_by_code: DataFrame,
    start: dt.date = dt.date(2015, 1, 1),
    end: dt.date = dt.date(2026, 12, 31),
    calendar_rows: Optional[int] = None,
) -> DataFrame:
    """Adds the row's own calendar's ``is_holiday``, ``is_closed`` and ``is_business_day``.

    A code without own rules or closures gets the default rules alone; NULL when
    the code or date is NULL or the date is outside [start, end].
    """
    side = calendar_by_code.select(
        F.col("calendar_code").alias("__code"),
        F.col("cal_date").alias("__day"),
        F.col("is_holiday").alias("__hol"),
        F.col("is_closed").alias("__closed"),
        F.col("is_business_day").alias("__bd"),
    )
    code = C.calendar_code("calendar_code")
    d = F.col("posting_date")
    joined = ledger.join(
        bounded_broadcast(side, calendar_rows), (code == F.col("__code")) & (d == F.col("__day")), "left"
    )
    flags = holiday_flags(d)
    known = code.isNotNull() & d.between(D.date_lit(start), D.date_lit(end))
    matched = F.col("__code").isNotNull()
    default_bd = D.is_weekday(d) & ~flags["closes_business"]
    return joined.withColumns(
        {
            "is_holiday": F.when(known, F.when(matched, F.col("__hol")).otherwise(F.coalesce(flags["is_holiday"], F.lit(False)))),
            "is_closed": F.when(known, F.when(matched, F.col("__closed")).otherwise(F.lit(False))),
            "is_business_day": F.when(known, F.when(matched, F.col("__bd")).otherwise(default_bd)),
        }
    ).drop("__code", "__day", "__hol", "__closed", "__bd")


def month_end_close_by_code(
    ledger: DataFrame,
    rules: DataFrame,
    closures: DataFrame,
    last_days: int = 5,
    start: dt.date = dt.date(2015, 1, 1),
    end: dt.date = dt.date(2026, 12, 31),
) -> DataFrame:
    """Entries and amount on the last ``last_days`` business days of each month, per entity calendar.

    Business days are those of the posting entity's own calendar (default rules,
    its own rules and its closures); a code without own rules or closures uses
    the default rules.  Entries are counted once, for posting dates in
    [start, end].  The per-code day table (codes x days) is numbered from the
    month end with a window per code and month, then broadcast to the entries.
    """
    # The rule and closure tables are small and used several times below.
    rules, closures = rules.cache(), closures.cache()
    known = RU.calendar_codes(rules, closures).cache()
    spark = ledger.sparkSession
    codes = known.unionByName(spark.createDataFrame([(DEFAULT_CODE,)], "calendar_code string"))
    # Cached first (codes x days rows), so the filter below works on a stored
    # column instead of pushing the holiday expression through the plan.
    days = RU.business_days_by_code(codes, rules, closures, start, end).cache().where("is_business_day")
    month = Window.partitionBy("calendar_code", F.trunc("cal_date", "month")).orderBy(F.desc("cal_date"))
    last = days.select(
        F.col("calendar_code").alias("__code"),
        F.col("cal_date").alias("__day"),
        (F.row_number().over(month) - 1).cast("int").alias("days_to_month_end"),
    ).where(F.col("days_to_month_end") < last_days)
    entries = distinct_entries(
        ledger.where(F.col("posting_date").between(D.date_lit(start), D.date_lit(end))),
        ["posting_date", "calendar_code", "amount"],
    ).withColumn("calendar_code", C.calendar_code("calendar_code")).where(F.col("calendar_code").isNotNull())
    keyed = entries.join(
        F.broadcast(known.select(F.col("calendar_code").alias("__known"))),
        F.col("calendar_code") == F.col("__known"),
        "left",
    ).withColumn("__key", F.coalesce("__known", F.lit(DEFAULT_CODE)))
    dated = keyed.join(
        bounded_broadcast(last), (F.col("__key") == F.col("__code")) & (F.col("posting_date") == F.col("__day"))
    )
    return dated.groupBy(
        "calendar_code", F.trunc("posting_date", "month").alias("posting_month"), "days_to_month_end"
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount"))
