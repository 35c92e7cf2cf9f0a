"""Gaps in the data that sites send, counted in business days of each site's own calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.operators.code_business_days import with_business_count, with_business_date, with_own_calendar


def site_activity_gaps(events: DataFrame, years: DataFrame) -> DataFrame:
    """The longest runs of business days on which a site sent no event, between its first and last event.

    ``years`` is :func:`kalends.operators.code_business_days.business_years`.  Events are
    reduced to one row per site and day before the sites' days are put in order.  A
    run then follows from the business-day numbers of two neighbouring days with
    events: nothing is generated for the days in between.
    """
    days = events.select(C.calendar_code("site_code").alias("site_norm"), F.to_date("event_ts").alias("day")).where("site_norm IS NOT NULL AND day IS NOT NULL").distinct()
    days = with_business_count(with_own_calendar(days, years, "site_norm"), years, "calendar", "day", "passed", "is_open")
    # Other days bound no run, but for the site's first and last day.
    site = Window.partitionBy("site_norm")
    days = days.withColumns({"first": F.min("day").over(site), "last": F.max("day").over(site)}).where("is_open OR day = first OR day = last")
    order = site.orderBy("day")
    gaps = days.select("site_norm", "calendar", (F.col("passed") + 1).alias("from"), (F.lead("passed").over(order) - F.lead("is_open").over(order).cast("int")).alias("to"))
    gaps = gaps.where("from <= to")
    gaps = with_business_date(with_business_date(gaps, years, "calendar", "from", "gap_start"), years, "calendar", "to", "gap_end")
    return gaps.select("site_norm", "gap_start", "gap_end", (F.col("to") - F.col("from") + 1).alias("business_days"))
