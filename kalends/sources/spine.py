"""Date spines: one row per day of a range, both ends inclusive."""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2000, 1, 1)
DEFAULT_END = dt.date(2100, 12, 31)
# Days per generated chunk when exploding many ranges at once.
CHUNK_DAYS = 1024

DateLike = Union[str, dt.date, dt.datetime]


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_count(start: DateLike, end: DateLike) -> int:
    """Days in [start, end]; raises ``ValueError`` when start is after end."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return (e - s).days + 1


def date_spine(spark: SparkSession, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """One ``cal_date`` row per day from ``start`` to ``end`` inclusive, in order.

    Built from ``spark.range``, so it is generated in parallel on the executors
    and costs no scan.
    """
    n = day_count(start, end)
    return spark.range(n).select(F.date_add(F.lit(as_date(start)), F.col("id").cast("int")).alias("cal_date"))


def explode_ranges(df: DataFrame, start: Union[str, Column], end: Union[str, Column], out: str = "cal_date") -> DataFrame:
    """One row per input row and day of its [start, end] range (empty when start > end or NULL).

    Ranges are first split into chunks of ``CHUNK_DAYS`` days and spread by a
    shuffle of the small chunk rows, so one long range never lands in one task.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.datediff(e, s)
    chunks = df.withColumn("__span", days).where(F.col("__span") >= 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor(F.col("__span") / CHUNK_DAYS).cast("int")))
    )
    chunks = chunks.repartition("__chunk", *[c for c in df.columns[:1]])
    first = F.col("__chunk") * CHUNK_DAYS
    last = F.least(first + CHUNK_DAYS - 1, F.col("__span"))
    return (
        chunks.withColumn("__offset", F.explode(F.sequence(first, last)))
        .withColumn(out, F.date_add(s, F.col("__offset").cast("int")))
        .drop("__span", "__chunk", "__offset")
    )
