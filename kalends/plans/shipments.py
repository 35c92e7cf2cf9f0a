"""Shipment service levels counted in business days of each shipment's own calendar.

Business days are counted and found by number on a table with one row per
calendar code and year (:mod:`kalends.operators.code_business_days`), so the work
and the tables stay the same however far apart the dates of shipments lie, and
shipments are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.operators.attach import bounded_broadcast
from kalends.operators.code_business_days import with_business_count, with_business_date, with_own_calendar
from kalends.plans.rules import CODE_RANGE_END, CODE_RANGE_START, closure_periods_checked


def shipment_sla(shipments: DataFrame, years: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Due date, transit business days and status per shipment, with the columns of ``shipments`` named in ``keep``.

    ``years`` is :func:`kalends.operators.code_business_days.business_years`.  A NULL
    or unknown code uses the default rules alone.  Status: 'in_transit',
    'invalid' (delivered before shipped), 'on_time', 'late' or 'unknown'
    (no promise).
    """
    rows = with_own_calendar(shipments, years, "calendar_code", "__calendar")
    rows = with_business_count(rows, years, "__calendar", "shipped_on", "__shipped")
    rows = with_business_count(rows, years, "__calendar", "delivered_on", "__delivered")
    rows = rows.withColumn("__due", F.col("__shipped") + F.col("promised_business_days"))
    rows = with_business_date(rows, years, "__calendar", "__due", "due_date")
    delivered, due = F.col("delivered_on"), F.when(F.col("promised_business_days").isNotNull(), F.col("due_date"))
    status = (
        F.when(delivered.isNull(), F.lit("in_transit"))
        .when(delivered < F.col("shipped_on"), F.lit("invalid"))
        .when(due.isNull(), F.lit("unknown"))
        .when(delivered <= due, F.lit("on_time"))
        .otherwise(F.lit("late"))
    )
    transit = F.when(delivered >= F.col("shipped_on"), F.col("__delivered") - F.col("__shipped"))
    return rows.select("shipment_id", due.alias("due_date"), transit.cast("int").alias("transit_business_days"), status.alias("status"), *keep)


def _service(sla: DataFrame, *by) -> DataFrame:
    """Shipments, deliveries, on-time and late counts and the on-time rate per group."""
    on_time, late = F.count_if(F.col("status") == "on_time"), F.count_if(F.col("status") == "late")
    counts = sla.groupBy(*by).agg(
        F.count(F.lit(1)).alias("shipments"),
        (on_time + late).alias("delivered"),
        on_time.alias("on_time"),
        late.alias("late"),
        F.count_if(F.col("status") == "in_transit").alias("in_transit"),
    )
    return counts.withColumn("on_time_rate", F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered")).cast("double"))


def shipment_sla_by_carrier_month(sla: DataFrame) -> DataFrame:
    """Service levels per carrier and month; ``sla`` keeps ``carrier`` and ``shipped_on``."""
    return _service(sla, F.lower(C.strip("carrier")).alias("carrier_norm"), F.trunc("shipped_on", "month").alias("ship_month"))


def shipment_sla_by_code_year(sla: DataFrame) -> DataFrame:
    """Service levels per calendar code and year; ``sla`` keeps ``calendar_code`` and ``shipped_on``."""
    return _service(sla, C.calendar_code("calendar_code").alias("calendar_code"), F.year("shipped_on").alias("ship_year"))


# Closures and transits meet in blocks of this many days.
BLOCK_DAYS = 64


def shipments_hit_by_closures(shipments: DataFrame, periods: DataFrame) -> DataFrame:
    """The closures of a shipment's site that fall into its transit, with the days that both share.

    Closures are cut into blocks of days and each transit looks into the blocks that
    it touches, so overlapping spans join by equality of code and block.  A pair that
    meets in several blocks counts in the first one.  Transits without an end look no
    further than the last closure, so they stay as short as the closures' span.
    """
    closures = closure_periods_checked(periods).where("reason IS NULL AND calendar_code IS NOT NULL").cache()
    span = closures.agg(F.min("start_date").alias("first"), F.max("end_date").alias("last")).first()
    block = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / BLOCK_DAYS)
    cut = closures.withColumn("block", F.explode(F.sequence(block(F.col("start_date")), block(F.col("end_date")))))
    cut = bounded_broadcast(cut.select(F.col("calendar_code").alias("site"), "block", "period_id", "label", "closes_business", "start_date", "end_date"))
    bound = lambda day: F.lit(None if day is None else day.isoformat()).cast("date")
    rows = shipments.select("shipment_id", C.calendar_code("calendar_code").alias("code"), F.col("shipped_on").alias("sent"), F.col("delivered_on").alias("received"))
    rows = rows.where("received IS NULL OR received >= sent").withColumns({
        "from": F.greatest("sent", bound(span["first"])), "to": F.least("received", bound(span["last"]))}).where("code IS NOT NULL AND from <= to")
    rows = rows.withColumn("at", F.explode(F.sequence(block(F.col("from")), block(F.col("to")))))
    start, end = F.greatest("from", "start_date"), F.least("to", "end_date")
    pairs = rows.join(cut, (F.col("code") == F.col("site")) & (F.col("at") == F.col("block")) & (F.col("from") <= F.col("end_date")) & (F.col("start_date") <= F.col("to")))
    return pairs.where(F.col("at") == block(start)).select(
        "shipment_id", "period_id", "label", "closes_business", start.alias("overlap_start"), end.alias("overlap_end"), (F.datediff(end, start) + 1).alias("overlap_days"))


def shipment_backlog(sla: DataFrame, years: DataFrame, start: dt.date = CODE_RANGE_START, end: dt.date = CODE_RANGE_END) -> DataFrame:
    """Shipments under way, and those of them overdue, per calendar code and day in [start, end].

    ``sla`` keeps ``calendar_code``, ``shipped_on`` and ``delivered_on``.  Each shipment adds one on
    the day that it sets out or falls due and takes it back on delivery.  These changes are summed
    per code and day before running totals are taken, so no shipment makes a row per day under way.
    """
    valid = sla.where("status <> 'invalid'").withColumn("calendar_code", C.calendar_code("calendar_code"))
    first, delivered = D.date_lit(start), F.col("delivered_on")
    late_from = F.when(F.col("due_date").isNotNull(), F.greatest("shipped_on", "due_date"))
    change = lambda day, sent, due: F.struct(F.greatest(day, first).alias("cal_date"), F.lit(sent).alias("open"), F.lit(due).alias("overdue"))
    both = lambda since, sent, due: F.when(since.isNotNull() & (delivered.isNull() | (delivered > since)), F.array(
        change(since, sent, due), F.when(delivered.isNotNull(), change(delivered, -sent, -due))))
    none = F.array().cast("array<struct<cal_date:date,open:int,overdue:int>>")
    changes = F.concat(F.coalesce(both(F.col("shipped_on"), 1, 0), none), F.coalesce(both(late_from, 0, 1), none))
    moved = valid.select("calendar_code", F.explode(changes).alias("change")).where("change IS NOT NULL").select("calendar_code", "change.*").where(F.col("cal_date") <= D.date_lit(end))
    days = valid.select("calendar_code").distinct().select("calendar_code", F.explode(F.sequence(first, D.date_lit(end))).alias("cal_date"), F.lit(0).alias("open"), F.lit(0).alias("overdue"))
    totals = days.unionByName(moved).groupBy("calendar_code", "cal_date").agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    so_far = Window.partitionBy("calendar_code").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.select("calendar_code", "cal_date", F.sum("open").over(so_far).alias("open_shipments"), F.sum("overdue").over(so_far).alias("overdue_shipments"))
    totals = with_business_count(with_own_calendar(totals, years, "calendar_code", "__calendar"), years, "__calendar", "cal_date", "__passed", "is_business_day")
    return totals.select("calendar_code", "cal_date", "is_business_day", "open_shipments", "overdue_shipments")
