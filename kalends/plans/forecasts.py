"""Forecasts of daily workload from past postings and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import is_business_day
from kalends.plans.ledger import clean_entries

AHEAD_DAYS = 364
HISTORY_DAYS = 3 * 364
# A trend is drawn only through at least so many days; a shorter history gives its mean.
TREND_DAYS = 2 * 364


def forecast_daily_entries(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected and actual number of entries per source system on each of the 364 days after ``cutoff``.

    Each weekday follows its own straight line through the last three years up to ``cutoff``.
    Weekdays that are closing holidays are left out of the lines.  They are expected to see the
    same share of a usual day's entries as such holidays did before.  Entries are counted per
    source system and day first; all later steps see at most four years of days per source.
    """
    last = D.date_lit(cutoff)
    counts = clean_entries(ledger, ["source_system"]).groupBy("source_system", F.col("posting_date").alias("cal_date")).agg(F.count(F.lit(1)).alias("actual"))
    counts = counts.where(F.col("cal_date") <= F.date_add(last, AHEAD_DAYS)).cache()
    sources = counts.where(F.col("cal_date") <= last).groupBy("source_system").agg(F.min("cal_date").alias("first"))
    # A young source counts as idle before its first entry, for a year at most.
    start = F.least(F.greatest("first", F.date_sub(last, HISTORY_DAYS - 1)), F.date_sub(last, AHEAD_DAYS - 1))
    days = sources.select("source_system", start.alias("start"), F.explode(F.sequence(start, F.date_add(last, AHEAD_DAYS))).alias("cal_date"))
    days = days.join(counts, ["source_system", "cal_date"], "left").withColumns({
        "actual": F.coalesce("actual", F.lit(0)), "x": F.datediff("cal_date", last).cast("double"), "past": F.col("cal_date") <= last,
        "shut": D.is_weekday(F.col("cal_date")) & ~is_business_day(F.col("cal_date"))})

    source, weekday = Window.partitionBy("source_system"), Window.partitionBy("source_system", F.dayofweek("cal_date"))
    usual = F.when(F.col("past") & ~F.col("shut"), F.col("actual").cast("double"))
    line = F.regr_intercept(usual, F.col("x")).over(weekday) + F.regr_slope(usual, F.col("x")).over(weekday) * F.col("x")
    long_enough = F.datediff(last, "start") + 1 >= TREND_DAYS
    days = days.withColumn("expected", F.greatest(F.when(long_enough, line).otherwise(F.avg(usual).over(weekday)), F.lit(0.0)))
    before = F.col("past") & F.col("shut")
    share = F.sum(F.when(before, F.col("actual"))).over(source) / F.nullif(F.sum(F.when(before, F.col("expected"))).over(source), F.lit(0.0))
    days = days.withColumn("forecast", F.when(F.col("shut"), F.col("expected") * F.coalesce(share, F.lit(1.0))).otherwise(F.col("expected")))
    return days.where("NOT past").select("source_system", "cal_date", "forecast", "actual")
