"""Ledger entries whose posting day has changed its business-day status since they were loaded.

A holiday rule is in force from the time of one of its versions to that of a
later one, and a closure from its creation on.  Each closing day of a code thus
has spans of time in which it was known to close business.  Entries meet these
spans by code and posting date; only days that rules or closures ever touched
take part, in years that the ledger holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.functions.holidays import holiday_flags, year_allowed_for
from kalends.operators.attach import bounded_broadcast
from kalends.operators.holidays import with_rule_days
from kalends.plans import rules as RU
from kalends.sources.spine import explode_ranges


def rule_spans(log: DataFrame) -> DataFrame:
    """Every valid rule version with the time in which it is the rule's latest, ``known_from`` to ``known_to`` (exclusive, or NULL).

    A version counts from its change on, until a higher version is known; one that
    arrives after a higher version never counts.  Deleted versions end a rule.
    """
    higher = Window.partitionBy("rule_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    spans = RU.distinct_versions(log).withColumn("known_to", F.min("changed_at").over(higher))
    spans = spans.where("(known_to IS NULL OR changed_at < known_to) AND NOT coalesce(is_deleted, false)")
    # Versions are validated one by one, as if each were a rule.
    spans = spans.withColumn("rule_id", F.struct("rule_id", "version"))
    times = spans.select("rule_id", F.col("changed_at").alias("known_from"), "known_to")
    return RU.valid_rules(spans.select(*RU.RULE_COLUMNS)).join(times, "rule_id")


def closing_spans(log: DataFrame, periods: DataFrame, years: list[int]) -> DataFrame:
    """``calendar_code``, ``cal_date`` and ``spans``, in which the code's own rules or closures close that weekday.

    Only days of ``years`` that the default rules leave open are listed.
    """
    # An observed day can fall in the year before or after that of its rule.
    around = F.array(*map(F.lit, sorted({y + k for y in years for k in (-1, 0, 1)}))).cast("array<int>")
    rules = rule_spans(log).where("closes_business").withColumn("rule_year", F.explode(around))
    by_rule = with_rule_days(rules, "rule_year", "cal_date").where(year_allowed_for(F.col("cal_date"), F.col("first_year"), F.col("year_step")))
    valid = RU.closure_periods_checked(periods).where("reason IS NULL AND closes_business").select("period_id", "calendar_code", "start_date", "end_date")
    created = periods.select("period_id", F.col("created_at").alias("known_from"), F.lit(None).cast("timestamp_ntz").alias("known_to"))
    by_closure = explode_ranges(valid.join(created, "period_id"), "start_date", "end_date")
    columns = ["calendar_code", "cal_date", "known_from", "known_to"]
    days = by_rule.select(*columns).union(by_closure.select(*columns)).where("calendar_code IS NOT NULL")
    d = F.col("cal_date")
    days = days.where(F.year(d).isin(years) & D.is_weekday(d) & ~holiday_flags(d)["closes_business"])
    return days.groupBy("calendar_code", "cal_date").agg(F.collect_set(F.struct("known_from", "known_to")).alias("spans"))


def business_day_restatements(ledger: DataFrame, log: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct entries whose posting date is a business day of their calendar now but wasn't when loaded, or the reverse.

    ``log`` is the change log of holiday rules and ``periods`` the closure periods.
    Entries without a posting date, load time or calendar code have no such status.
    """
    entries = ledger.select("entry_id", C.calendar_code("calendar_code").alias("calendar_code"), "posting_date", "loaded_at")
    years = entries.select(F.year("posting_date").alias("year")).where("year IS NOT NULL").distinct()
    years = [row.year for row in years.collect()]  # 9,999 at most
    closed = bounded_broadcast(closing_spans(log, periods, years).withColumnRenamed("cal_date", "posting_date"))
    loaded = F.col("loaded_at")
    then = F.exists("spans", lambda s: (s.known_from <= loaded) & (s.known_to.isNull() | (loaded < s.known_to)))
    now = F.exists("spans", lambda s: s.known_to.isNull())
    found = entries.where("loaded_at IS NOT NULL").join(closed, ["calendar_code", "posting_date"])
    found = found.select("entry_id", "calendar_code", "posting_date", "loaded_at", (~then).alias("was_business_day"), (~now).alias("is_business_day"))
    # Copies of an entry are identical; only the few changed ones are shuffled to count them once.
    return found.where("was_business_day <> is_business_day").dropDuplicates(["entry_id"])
