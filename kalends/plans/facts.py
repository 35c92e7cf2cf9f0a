"""Revenue and activity reports that date fact tables through a calendar.

Facts are first aggregated per day (partial aggregation on the map side), and
only those per-day rows meet the calendar.  A fact table of any size thus
shuffles one small row per day and partition, and the calendar join sees at
most one row per distinct date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.operators.attach import attach_calendar


def revenue_by_day_type(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders and revenue per calendar year, business-day flag and holiday name."""
    per_day = orders.groupBy(F.to_date("o_orderdate").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue")
    )
    dated = attach_calendar(per_day, "order_day", calendar, ["cal_year", "is_business_day", "holiday_name"])
    return dated.groupBy("cal_year", "is_business_day", "holiday_name").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def lineitem_revenue_by_quarter_day_type(lineitem: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, quantity and discounted revenue per year, quarter and business-day flag."""
    per_day = lineitem.groupBy(F.to_date("l_shipdate").alias("ship_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("l_quantity").alias("quantity"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
    )
    dated = attach_calendar(per_day, "ship_day", calendar, ["cal_year", "cal_quarter", "is_business_day"])
    return dated.groupBy("cal_year", "cal_quarter", "is_business_day").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )


def events_by_calendar_day(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events and summed value per day, with the day's name, business-day flag and holiday."""
    per_day = events.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("cal_date")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value")
    )
    dated = attach_calendar(per_day, "cal_date", calendar, ["day_name", "is_business_day", "holiday_name"])
    return dated.select("cal_date", "day_name", "is_business_day", "holiday_name", "events", "total_value")


def top_devices_off_days(activity: DataFrame, calendar: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with most distinct events on non-business days (ties by device_id).

    Events are counted once per event_id; the ranking is a top-k (each partition
    keeps its best ``n`` before the final merge), never a full sort.
    """
    events = activity.select("event_id", "device_id", F.to_date("event_ts").alias("event_date")).dropDuplicates(
        ["event_id"]
    )
    per_day = events.groupBy("device_id", "event_date").agg(F.count(F.lit(1)).alias("events"))
    dated = attach_calendar(per_day, "event_date", calendar, ["is_business_day"])
    counts = dated.where(F.col("is_business_day") == F.lit(False)).groupBy("device_id").agg(
        F.sum("events").alias("off_day_events")
    )
    top = counts.orderBy(F.desc("off_day_events"), F.asc("device_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("off_day_events"), F.asc("device_id"))).cast("int").alias("rank"),
        "device_id",
        "off_day_events",
    )
