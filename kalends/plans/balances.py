"""Daily account balances from a legacy snapshot feed.

The feed keys days by the calendar's day serial.  Snapshots are merged into one
valid balance per account and day (latest snapshot, ties to the greater
balance) with a grouped max over a struct: partial aggregation runs map-side,
so the hot account's many snapshots are reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.functions.holidays import holiday_flags
from kalends.plans.reports import business_days_per_month
from kalends.sources.spine import DEFAULT_END, DEFAULT_START

BALANCE_COLUMNS = ["account_id", "date_key", "cal_date", "is_business_day", "balance", "currency", "snapshot_at"]


def key_range(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> tuple[int, int]:
    return (start - D.SERIAL_EPOCH).days, (end - D.SERIAL_EPOCH).days


def balance_quarantine(balances: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Snapshots whose day key is NULL or not a key of the calendar, with a reason."""
    lo, hi = key_range(start, end)
    k = F.col("date_key")
    reason = F.when(k.isNull(), F.lit("missing_date_key")).when(~k.between(lo, hi), F.lit("unknown_date_key"))
    return balances.withColumn("reason", reason).where(F.col("reason").isNotNull())


def latest_daily_balances(
    balances: DataFrame,
    merged: Optional[DataFrame] = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """The valid end-of-day balance per account and day key.

    ``merged`` is a previously stored result; merging it again changes nothing.
    """
    lo, hi = key_range(start, end)
    rows = balances.where(F.col("date_key").between(lo, hi)).select(
        "account_id", "date_key", "snapshot_at", "balance", "currency"
    )
    if merged is not None:
        rows = rows.unionByName(merged.select("account_id", "date_key", "snapshot_at", "balance", "currency"))
    best = rows.groupBy("account_id", "date_key").agg(
        F.max(F.struct("snapshot_at", "balance", "currency")).alias("b")
    )
    d = D.date_from_key(F.col("date_key"))
    flags = holiday_flags(d)
    return best.select(
        "account_id",
        "date_key",
        d.alias("cal_date"),
        (D.is_weekday(d) & ~flags["closes_business"]).alias("is_business_day"),
        F.col("b.balance").alias("balance"),
        F.col("b.currency").alias("currency"),
        F.col("b.snapshot_at").alias("snapshot_at"),
    )


def month_end_balances(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each account's balance on the last business day of each month it has balances in.

    When the account has no balance that day, the latest one earlier in the month
    is used; a month with none by then is absent.  The month table (one row per
    calendar month) is broadcast.
    """
    months = business_days_per_month(calendar).select(
        F.make_date("cal_year", "cal_month", F.lit(1)).alias("month_start"), "last_business_day"
    )
    rows = daily.withColumn("month_start", F.trunc("cal_date", "month"))
    candidates = rows.join(F.broadcast(months), "month_start").where(F.col("cal_date") <= F.col("last_business_day"))
    best = candidates.groupBy("account_id", "month_start").agg(
        F.max(F.struct("cal_date", "balance", "currency")).alias("b")
    )
    return best.select(
        "account_id",
        "month_start",
        F.col("b.cal_date").alias("balance_date"),
        F.col("b.balance").alias("balance"),
        F.col("b.currency").alias("currency"),
    )


def average_daily_balances(daily: DataFrame) -> DataFrame:
    """Each account's average balance over all days of a month, per currency.

    ``daily`` is :func:`latest_daily_balances`.  A balance holds until the day before
    the account's next one, the last balance until the end of its month.  These spans
    are cut at month ends and weighted by their days, so a balance that holds for
    long makes a row per month, not per day.
    """
    next_day = F.lead("cal_date").over(Window.partitionBy("account_id").orderBy("cal_date"))
    spans = daily.select("account_id", "currency", "balance", "cal_date", F.coalesce(F.date_sub(next_day, 1), F.last_day("cal_date")).alias("until"))
    months = F.sequence(F.trunc("cal_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    parts = spans.withColumn("month_start", F.explode(months))
    days = F.datediff(F.least("until", F.last_day("month_start")), F.greatest("cal_date", "month_start")) + 1
    totals = parts.groupBy("account_id", "month_start", "currency").agg(
        F.sum(days).alias("days"), F.sum(F.col("balance") * days).cast("decimal(28,2)").alias("balance_sum"))
    return totals.withColumn("average_balance", F.col("balance_sum").cast("double") / F.col("days"))


def reconcile_balances(daily: DataFrame, facts: DataFrame) -> DataFrame:
    """How far each change between an account's neighbouring balances is explained by the amounts posted in between.

    ``daily`` is :func:`latest_daily_balances` and ``facts`` the clean ledger rows.
    Postings are summed per account, currency and day first, so an account has at
    most two rows per calendar day however many entries it holds.  Running totals
    over these days then give the sum between any two balances.
    """
    postings = facts.where("account_id IS NOT NULL AND currency IS NOT NULL").groupBy("account_id", "currency", F.col("posting_date").alias("cal_date"))
    postings = postings.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("sum"))
    opened = daily.select("account_id", F.upper(C.strip("currency")).alias("currency"), "cal_date", "balance", F.lit(True).alias("has_balance"))
    account = Window.partitionBy("account_id", "currency")
    # A day's postings come before its balance, which includes them.
    through = account.orderBy("cal_date", F.col("has_balance").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    days = opened.unionByName(postings, allowMissingColumns=True).select("account_id", "currency", "cal_date", "balance", "has_balance", F.sum("n").over(through).alias("n"), F.sum("sum").over(through).alias("sum"))
    following = lambda column: F.lead(column).over(account.orderBy("cal_date"))
    pairs = days.where("has_balance").withColumns({"closing_date": following("cal_date"), "closing_balance": following("balance"), "next_n": following("n"), "next_sum": following("sum")})
    since = lambda after, before: F.coalesce(F.col(after), F.lit(0)) - F.coalesce(F.col(before), F.lit(0))
    pairs = pairs.where("closing_date IS NOT NULL").withColumn("posted", since("next_sum", "sum").cast("decimal(28,2)"))
    pairs = pairs.withColumn("difference", (F.col("closing_balance") - F.col("balance") - F.col("posted")).cast("decimal(28,2)"))
    return pairs.select(
        "account_id", "currency", F.col("cal_date").alias("opening_date"), "closing_date", F.col("balance").alias("opening_balance"), "closing_balance",
        since("next_n", "n").cast("long").alias("entries"), "posted", "difference", (F.col("difference") == 0).alias("is_reconciled"))


def postings_without_balances(daily: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows of ``facts`` that lie between no two balances of their account and currency."""
    spans = daily.groupBy(F.col("account_id").alias("__account"), F.upper(C.strip("currency")).alias("__currency")).agg(F.min("cal_date").alias("__first"), F.max("cal_date").alias("__last"))
    covered = (F.col("posting_date") > F.col("__first")) & (F.col("posting_date") <= F.col("__last"))
    return facts.join(spans, (F.col("account_id") == F.col("__account")) & (F.col("currency") == F.col("__currency")) & covered, "left_anti")
