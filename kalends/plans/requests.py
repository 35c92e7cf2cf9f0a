"""Calendar build requests: validation and one calendar per valid request.

All requests are built in one plan: each request's range is exploded into days
(in chunks, so a long range is spread over many tasks) and the calendar columns
are computed with the request's clock, mode and range as columns.  No loop over
requests runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.functions import codes as C
from kalends.functions import dates as D
from kalends.plans.calendar import calendar_columns
from kalends.sources.spine import explode_ranges
from kalends.sources.tables import read_table


def validate_calendar_requests(requests: DataFrame) -> DataFrame:
    """Normalised code, validity flag and first rejection reason per request.

    Reasons in order: missing_start, missing_end, start_after_end,
    missing_as_of, missing_code.  A NULL ``corrected`` is not a rejection.
    """
    code = C.calendar_code("calendar_code")
    reason = (
        F.when(F.col("start_date").isNull(), F.lit("missing_start"))
        .when(F.col("end_date").isNull(), F.lit("missing_end"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("start_after_end"))
        .when(F.col("as_of").isNull(), F.lit("missing_as_of"))
        .when(code.isNull(), F.lit("missing_code"))
    )
    return requests.select(
        "request_id", code.alias("calendar_code_norm"), reason.isNull().alias("is_valid"), reason.alias("reason")
    )


def request_quarantine(requests: DataFrame) -> DataFrame:
    """Requests that no calendar is built for, with their reason; a missing code alone doesn't stop a build."""
    checks = validate_calendar_requests(requests).where("reason <> 'missing_code'")
    return requests.join(checks.select("request_id", "reason"), "request_id")


def calendar_from_requests(requests: DataFrame) -> DataFrame:
    """One calendar per valid request, keyed by (request_id, date_key).

    Each request uses its own range, clock and mode (NULL ``corrected`` means
    default).  In default mode neighbouring business days stop at the request's
    range and a holiday season needs 1 January of its year inside the range, as in
    a calendar built for that range alone; corrected calendars have no such bounds.
    The default holiday rules apply to every request.
    """
    usable = requests.where("start_date <= end_date AND as_of IS NOT NULL")  # a calendar needs no code
    valid = usable.select(
        "request_id", "start_date", "end_date", "as_of", F.coalesce("corrected", F.lit(False)).alias("corrected")
    )
    days = explode_ranges(valid, "start_date", "end_date")
    # One small aggregate over the valid requests bounds the years to cover.
    span = valid.agg(F.min("start_date").alias("s"), F.max("end_date").alias("e")).first()
    year_span = (span["s"].year, span["e"].year) if span["s"] is not None else None
    return calendar_columns(
        days,
        F.col("as_of"),
        corrected=F.col("corrected"),
        start=F.when(~F.col("corrected"), F.col("start_date")).otherwise(D.date_lit(D.MIN_DATE)),
        end=F.when(~F.col("corrected"), F.col("end_date")).otherwise(D.date_lit(D.MAX_DATE)),
        nearest_neighbours=F.col("corrected"),
        range_bound_neighbours=True,
        range_bound_seasons=True,
        keys=["request_id"],
        year_span=year_span,
    )


def roll_calendars_forward(stored: DataFrame, requests: DataFrame, as_of: str, end: str) -> DataFrame:
    """The calendars ``stored`` per request and day, carried forward to the clock ``as_of`` and to ``end``.

    ``requests`` says each calendar's range, mode and validity.  A calendar that ends
    later than ``end`` keeps its end.  Rebuilt days replace stored ones with the same
    key; days of calendars whose request is gone are kept as they are.
    """
    rolled = requests.where("end_date IS NOT NULL AND start_date <= end_date AND as_of IS NOT NULL").withColumns({
        "as_of": F.lit(as_of).cast("timestamp_ntz"),
        "end_date": F.greatest("end_date", F.lit(end).cast("date")),
    })
    kept = stored.join(F.broadcast(rolled.select("request_id")), "request_id", "left_anti")
    return calendar_from_requests(rolled).unionByName(kept)


def request_parameters(spark: SparkSession, tables_dir: str, request_id: int) -> dict:
    """The stored parameters of one request (a single-row lookup)."""
    row = read_table(spark, tables_dir, "calendar_requests").where(F.col("request_id") == request_id).first()
    if row is None:
        raise ValueError(f"no calendar request {request_id}")
    return row.asDict()
