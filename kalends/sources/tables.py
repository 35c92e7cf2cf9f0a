"""Input tables with declared schemas.

Reading with a declared schema keeps jobs independent of schema inference and
fails fast when a feed changes shape.  Every reader takes the folder that holds
the tables; a table ``name`` is stored as ``<folder>/<name>.parquet``.
Timestamps carry no zone and are read as ``timestamp_ntz``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS, _BOOL, _DBL = T.TimestampNTZType(), T.BooleanType(), T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "holiday_rules": _schema(
        ("rule_id", _B), ("version", _I), ("calendar_code", _S), ("holiday_name", _S), ("kind", _S),
        ("rule_month", _I), ("rule_day", _I), ("rule_weekday", _I), ("rule_nth", _I), ("day_from", _I),
        ("day_to", _I), ("first_year", _I), ("year_step", _I), ("closes_business", _BOOL),
        ("is_company_holiday", _BOOL), ("priority", _I), ("is_deleted", _BOOL), ("changed_at", _TS),
    ),
    "closure_periods": _schema(
        ("period_id", _B), ("calendar_code", _S), ("label", _S), ("start_date", _D), ("end_date", _D),
        ("closes_business", _BOOL), ("created_at", _TS),
    ),
    "calendar_requests": _schema(
        ("request_id", _B), ("calendar_code", _S), ("start_date", _D), ("end_date", _D), ("corrected", _BOOL),
        ("as_of", _TS), ("requested_at", _TS),
    ),
    "ledger_entries": _schema(
        ("entry_id", _B), ("account_id", _B), ("calendar_code", _S), ("posting_date", _D), ("value_date", _D),
        ("entry_ts", _TS), ("loaded_at", _TS), ("amount", _MONEY), ("currency", _S), ("source_system", _S),
        ("memo", _S),
    ),
    "activity_stream": _schema(
        ("event_id", _B), ("device_id", _B), ("site_code", _S), ("event_ts", _TS), ("event_kind", _S),
        ("reading", _DBL), ("payload", _S), ("received_ts", _TS),
    ),
    "shipments": _schema(
        ("shipment_id", _B), ("account_id", _B), ("calendar_code", _S), ("shipped_on", _D),
        ("promised_business_days", _I), ("delivered_on", _D), ("carrier", _S), ("updated_at", _TS),
    ),
    "daily_balances": _schema(
        ("account_id", _B), ("date_key", _I), ("balance", _MONEY), ("currency", _S), ("snapshot_at", _TS),
    ),
    "orders": _schema(
        ("o_orderkey", _B), ("o_custkey", _B), ("o_orderstatus", _S), ("o_totalprice", _DBL),
        ("o_orderdate", _TS), ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _B), ("l_partkey", _B), ("l_suppkey", _B), ("l_linenumber", _I), ("l_quantity", _DBL),
        ("l_extendedprice", _DBL), ("l_discount", _DBL), ("l_tax", _DBL), ("l_returnflag", _S),
        ("l_linestatus", _S), ("l_shipdate", _TS),
    ),
    "events": _schema(
        ("event_id", _B), ("ts", _TS), ("user_id", _B), ("event_type", _S), ("value", _DBL), ("props", _S),
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Reads table ``name`` as a file stream, in stored order, ``files_per_batch`` files a micro-batch."""
    path = table_path(folder, name)
    if os.path.isfile(path):
        # A stream source lists a folder; a glob naming the single file lets it read that file.
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(path)
