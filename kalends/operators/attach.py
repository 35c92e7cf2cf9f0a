"""Attach calendar columns to a fact table or stream by date.

A calendar has one row per day, so its size is bounded by the days in its range
(at most 3.65 million for the whole Gregorian range) however large the facts
are.  Below ``max_broadcast_rows`` it is broadcast and the join runs map-side:
the fact rows are never shuffled and the plan is a stream-static join when the
facts are a stream.  Above it, the join is left to Spark's sort-merge join with
adaptive skew handling.
"""

from __future__ import annotations

from typing import Iterable, Optional, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.functions import dates as D

DateCol = Union[str, Column]

# About 2,700 years of days; a few tens of MB for a handful of columns.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, rows: Optional[int] = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count (given, or counted) is at most ``limit``.

    When the count is not given the table is cached before counting, so the
    join that follows reuses the counted rows instead of computing them again
    (lost cache blocks are recomputed from lineage).
    """
    if rows is None:
        df = df.cache()
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def attach_calendar(
    df: DataFrame,
    col: DateCol,
    calendar: DataFrame,
    columns: Optional[Iterable[str]] = None,
    prefix: str = "",
    calendar_rows: Optional[int] = None,
) -> DataFrame:
    """Adds ``columns`` of ``calendar`` (all but ``cal_date`` by default) to every row of ``df``.

    The calendar row whose ``cal_date`` equals the date of ``col`` supplies the
    values; rows with a NULL date or a date outside the calendar get NULLs.  Row
    count and input columns are unchanged; ``calendar`` must have one row per
    ``cal_date``.  ``calendar_rows`` skips counting when the size is known.
    """
    wanted = [c for c in (columns if columns is not None else calendar.columns) if c != "cal_date"]
    key = "__attach_cal_date"
    side = calendar.select(F.col("cal_date").alias(key), *[F.col(c).alias(prefix + c) for c in wanted])
    side = bounded_broadcast(side, calendar_rows)
    joined = df.join(side, D.to_day(col) == F.col(key), "left")
    return joined.drop(key)
