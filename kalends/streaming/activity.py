"""Structured Streaming jobs over the device event stream and the ledger.

Every job reads its source as a file stream, keeps its progress in a checkpoint
folder and writes a sink that survives restarts without lost or doubled output:
appends go to a file sink (exactly once by its commit log), rows merged by key go
to a log of batches (:mod:`kalends.streaming.sinks`).

Repeated deliveries are merged by event in such a log (:func:`start_dedup_events`),
which keeps each event's first delivery and its delivery count; the site, lateness,
badge-in and machine-run reports are views over that per-event table, so late events
correct them.  The sources promise nothing about how late a repeat may come.  What
was seen is therefore remembered in storage, not in the stream's state.  Calendar
attributes are either a stream-static broadcast join with a prebuilt calendar or
pure expressions.

``start_*`` functions start a query and return it; callers decide the trigger
(``available_now=True`` processes what is there and stops).
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Iterator, Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.functions.holidays import holiday_flags, is_business_day
from kalends.operators.attach import attach_calendar
from kalends.operators.business_days import closing_days_by_year, with_business_day_number
from kalends.sources.spine import DEFAULT_END, DEFAULT_START
from kalends.streaming.sinks import merged_log

CALENDAR_STREAM_COLUMNS = ["date_key", "is_business_day", "holiday_name", "is_holiday_season"]

# In every micro-batch each task that keeps state reports to the driver on all state partitions, so what
# the driver receives grows with their number squared.  State bounded by a lateness fits in a few.
STATE_PARTITIONS = 16


def _trigger(writer, available_now: bool, interval: Optional[str]):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in at most ``STATE_PARTITIONS`` partitions.

    A stream takes over the session's settings when it starts, and its checkpoint keeps the number.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def default_business_day(d):
    """Business-day flag of the default 2000-2100 calendar; NULL outside it."""
    flags = holiday_flags(d)
    inside = d.between(D.date_lit(DEFAULT_START), D.date_lit(DEFAULT_END))
    return F.when(inside, D.is_weekday(d) & ~flags["closes_business"])


def default_holiday_name(d):
    inside = d.between(D.date_lit(DEFAULT_START), D.date_lit(DEFAULT_END))
    return F.when(inside, holiday_flags(d)["holiday_name"])


def site_norm(col: str = "site_code"):
    """Site code stripped, upper-cased, ``_`` as ``-``; NULL stays NULL."""
    return F.upper(F.translate(C.strip(col), "_", "-"))


def finite_reading(col: str = "reading"):
    return F.when(~F.isnan(F.col(col)), F.col(col))


# ---------------------------------------------------------------- stateless

def start_attach_calendar(
    events: DataFrame, calendar: DataFrame, sink: str, checkpoint: str,
    calendar_rows: Optional[int] = None, available_now: bool = True, interval: Optional[str] = None,
) -> StreamingQuery:
    """Appends each event with date_key, is_business_day, holiday_name and is_holiday_season of its date."""
    out = attach_calendar(events, "event_ts", calendar, CALENDAR_STREAM_COLUMNS, calendar_rows=calendar_rows)
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(sink)


def start_windowed_readings(
    events: DataFrame, sink: str, checkpoint: str, window: str = "1 hour", lateness: str = "2 hours",
    available_now: bool = True, interval: Optional[str] = None,
) -> StreamingQuery:
    """Mean reading per hour of event time; events behind the watermark are dropped.

    Each window is emitted once, when the watermark passes its end (append mode),
    so the sink is a plain file sink and the state is bounded by the lateness.
    """
    # Event time must be a zoned timestamp for watermarks; local site time is
    # carried through the session zone and turned back into local time at the end.
    timed = events.withColumn("__event_time", F.col("event_ts").cast("timestamp"))
    rows = timed.withWatermark("__event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    agg = rows.groupBy(F.window("__event_time", window).alias("w")).agg(
        F.count(finite_reading()).alias("readings"), F.avg(finite_reading()).alias("avg_reading")
    )
    out = agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "readings",
        "avg_reading",
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    with _few_state_partitions(events.sparkSession):
        return _trigger(writer, available_now, interval).start(sink)


# ---------------------------------------------------------------- merged by key

def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event with the values and time of its first delivery and the number of deliveries."""
    values = ["device_id", "site_code", "event_ts", "event_kind", "reading"]
    merged = rows.groupBy("event_id").agg(
        F.min_by(F.struct(*values), F.col("first_received_ts")).alias("e"),
        F.min("first_received_ts").alias("first_received_ts"), F.sum("deliveries").alias("deliveries"),
    )
    return merged.select("event_id", "e.*", "first_received_ts", "deliveries")


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per ledger entry; re-sent copies are identical."""
    return rows.groupBy("entry_id").agg(F.min(F.struct("posting_date", "amount")).alias("e")).select("entry_id", "e.*")


def _start_merging(rows: DataFrame, merge, sink: str, checkpoint: str, available_now: bool, interval: Optional[str]):
    writer = rows.writeStream.foreachBatch(merged_log(sink, merge)).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_dedup_events(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                       interval: Optional[str] = None) -> StreamingQuery:
    """Keeps :func:`first_deliveries` of the events read so far."""
    rows = events.select("event_id", "device_id", "site_code", "event_ts", "event_kind", "reading",
                         F.col("received_ts").alias("first_received_ts"), F.lit(1).cast("long").alias("deliveries"))
    return _start_merging(rows, first_deliveries, sink, checkpoint, available_now, interval)


def start_ledger_entries(ledger: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                         interval: Optional[str] = None) -> StreamingQuery:
    """Keeps :func:`first_copies` of the ledger rows read so far."""
    return _start_merging(ledger.select("entry_id", "posting_date", "amount"), first_copies, sink, checkpoint, available_now, interval)


# ---------------------------------------------------------------- reading the sinks

def site_daily_activity_view(events: DataFrame) -> DataFrame:
    """Distinct events and mean finite reading per site, event day and kind, with the day's business flag.

    ``events`` is the per-event table of :func:`first_deliveries` (one row per
    event, attributes of its first delivery).
    """
    rows = events.select(
        site_norm().alias("site_norm"),
        F.to_date("event_ts").alias("event_date"),
        F.lower("event_kind").alias("kind_norm"),
        finite_reading().alias("r"),
    )
    agg = rows.groupBy("site_norm", "event_date", "kind_norm").agg(
        F.count(F.lit(1)).alias("events"), F.avg("r").alias("avg_reading")
    )
    return agg.withColumn("is_business_day", default_business_day(F.col("event_date")))


def late_events_view(events: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Events whose first delivery came more than ``min_delay_seconds`` after they happened."""
    delay = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("first_received_ts"))
    return (
        events.withColumn("delay_seconds", delay.cast("long"))
        .where(F.col("first_received_ts") > F.timestamp_add("SECOND", F.lit(min_delay_seconds), F.col("event_ts")))
        .select(
            "event_id", "device_id", "event_ts", "delay_seconds",
            default_business_day(F.to_date("event_ts")).alias("is_business_day"),
        )
    )


def off_day_badge_ins_view(events: DataFrame) -> DataFrame:
    """Badge-ins and distinct devices per site on days that are not business days."""
    d = F.to_date("event_ts")
    rows = events.where((F.lower("event_kind") == "badge_in") & (default_business_day(d) == F.lit(False))).select(
        site_norm().alias("site_norm"), d.alias("event_date"), "device_id"
    )
    per_day = rows.groupBy("site_norm", "event_date").agg(
        F.count(F.lit(1)).alias("badge_ins"), F.count_distinct("device_id").alias("distinct_devices")
    )
    return per_day.select(
        "site_norm", "event_date", default_holiday_name(F.col("event_date")).alias("holiday_name"),
        "badge_ins", "distinct_devices",
    )


def ledger_daily_totals_view(entries: DataFrame) -> DataFrame:
    """Number and exact amount of the entries per posting day; ``entries`` has one row per entry."""
    totals = entries.where("posting_date IS NOT NULL").groupBy("posting_date").agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total_amount"))
    return totals.select(
        "posting_date", default_business_day(F.col("posting_date")).alias("is_business_day"), "entries", "total_amount"
    )


def machine_runs_view(events: DataFrame) -> DataFrame:
    """Runs of machines: each start that is directly followed by a stop, with the time that falls on non-business days.

    Events are put in order per device and day.  The last event of a day meets the
    first of the device's next day with events, so a busy device is spread over
    its days.
    """
    kind = F.lower("event_kind")
    points = events.where(kind.isin("machine_start", "machine_stop")).select(
        "device_id", F.to_date("event_ts").alias("day"), F.struct("event_ts", "event_id", (kind == "machine_start").alias("starts")).alias("a"))
    inside = points.select("device_id", "a", F.lead("a").over(Window.partitionBy("device_id", "day").orderBy("a")).alias("b"))
    days = points.groupBy("device_id", "day").agg(F.min("a").alias("first"), F.max("a").alias("last"))
    across = days.select("device_id", F.col("last").alias("a"), F.lead("first").over(Window.partitionBy("device_id").orderBy("day")).alias("b"))
    runs = inside.unionByName(across).where("a.starts AND NOT b.starts").select(
        F.col("a.event_id").alias("start_event_id"), F.col("b.event_id").alias("stop_event_id"), "device_id",
        F.col("a.event_ts").alias("started_at"), F.col("b.event_ts").alias("stopped_at"))

    # Business time before a moment: whole business days before its day, and the time of day if that is one too.
    table = closing_days_by_year(events.sparkSession)
    micros = lambda since, until: F.timestamp_diff("MICROSECOND", since, until)
    for moment in ("started_at", "stopped_at"):
        day = F.to_date(moment)
        is_open = is_business_day(day)
        runs = with_business_day_number(runs, day, f"__{moment}", table).withColumn(
            f"__{moment}", (F.col(f"__{moment}") - is_open.cast("int")) * 86_400_000_000
            + F.when(is_open, micros(day.cast("timestamp_ntz"), F.col(moment))).otherwise(0))
    seconds = lambda length: (length.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    length = micros(F.col("started_at"), F.col("stopped_at"))
    return runs.select(
        "start_event_id", "stop_event_id", "device_id", "started_at", "stopped_at", seconds(length).alias("run_seconds"),
        seconds(length - (F.col("__stopped_at") - F.col("__started_at"))).alias("off_day_seconds"))
