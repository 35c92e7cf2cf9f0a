"""Stream jobs that stop and start again with the same folder neither lose nor repeat rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from kalends.plans import jobs
from kalends.sources.tables import read_table
from kalends.streaming.activity import STATE_PARTITIONS
from kalends.streaming.sinks import merged_log, read_merged


def test_streams_go_on_where_they_stopped(spark, tiny_tables, scratch):
    events = read_table(spark, tiny_tables, "activity_stream")
    source = os.path.join(scratch, "activity_stream.parquet")
    streams = (jobs.stream_attach_calendar, jobs.stream_dedup_events, jobs.stream_site_daily_activity)
    for part in (0, 1):
        events.where(F.pmod("event_id", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(source)
        found = [stream(spark, scratch, target=os.path.join(scratch, stream.__name__)) for stream in streams]
    attached, once, daily = found
    ids = lambda df: Counter(r.event_id for r in df.select("event_id").collect())
    assert ids(attached) == ids(events)
    assert ids(once) == Counter(set(ids(events)))
    assert daily.agg(F.sum("events")).first()[0] == len(ids(events))


def test_merged_batches_count_once_even_if_replayed(spark, scratch):
    total = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    batch = lambda at: spark.createDataFrame([(at % 2, 1), (7, 1), (7, 1)], "key int, n long")
    write = merged_log(scratch, total, every=2)
    for at in (0, 1, 2, 2, 3, 4, 4, 5):  # batches 2 and 4 are replayed after a stop
        write(batch(at), at)
    assert {r.key: r.n for r in read_merged(spark, scratch, total).collect()} == {0: 3, 1: 3, 7: 12}
    assert [r.through for r in spark.read.parquet(f"{scratch}/marks").orderBy("through").collect()] == [1, 3]


def test_windowed_readings_keep_their_state_in_few_partitions(spark, scratch):
    # Made-up readings: one delivered twice, one without a value, and a last one that closes the earlier hours.
    spark.sql("""
        SELECT event_id, 1L AS device_id, 'LAB' AS site_code, to_timestamp_ntz(at) AS event_ts, 'reading' AS event_kind,
            reading, '' AS payload, to_timestamp_ntz(at) AS received_ts
        FROM VALUES (1L, '2024-05-06 10:05:00', 2D), (1L, '2024-05-06 10:05:00', 2D), (2L, '2024-05-06 10:50:00', 4D),
            (3L, '2024-05-06 11:10:00', NULL), (4L, '2024-05-07 09:00:00', 9D) AS t(event_id, at, reading)
    """).coalesce(1).write.parquet(os.path.join(scratch, "activity_stream.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        found = jobs.stream_windowed_readings(spark, scratch, target=os.path.join(scratch, "run"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = {(r.window_start.hour, r.readings, r.avg_reading) for r in found.collect()}
    assert rows == {(10, 2, 3.0), (11, 0, None)}
    for step in ("0", "1"):
        kept = [name for name in os.listdir(os.path.join(scratch, "run", "checkpoint", "state", step)) if name.isdigit()]
        assert len(kept) == STATE_PARTITIONS
