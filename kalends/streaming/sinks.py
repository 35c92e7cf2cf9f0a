"""A sink for streams that keep one row per key, without state in the stream.

Each micro-batch is reduced to one row per key and stored in its own folder
``batches/batch_id=<n>`` with an overwrite, so a batch replayed after a restart
replaces its earlier attempt instead of adding to it.  Rows of a key from several
batches are merged on reading by the function that reduced them, which must not
depend on their order.  Now and then all finished batches are merged into one
table, and a mark tells readers to start from it.  What a stream has to remember
thus lies in storage, and neither its memory nor the number of files that a
reader opens grows with every row ever read.  Merged batches stay in place for
readers that still use them.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.sources.store import read_if_exists

Merge = Callable[[DataFrame], DataFrame]


def _merged_through(spark: SparkSession, path: str) -> Optional[int]:
    marks = read_if_exists(spark, f"{path}/marks")
    return None if marks is None else marks.agg(F.max("through")).first()[0]


def _stored(spark: SparkSession, path: str, through: Optional[int]) -> DataFrame:
    batches = spark.read.parquet(f"{path}/batches")
    if through is None:
        return batches.drop("batch_id")
    return batches.where(F.col("batch_id") > through).drop("batch_id").unionByName(spark.read.parquet(f"{path}/merged/through={through}"))


def merged_log(path: str, merge: Merge, every: int = 32) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch under ``path``, merging all stored ones after ``every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, batch_id - 1
        through = _merged_through(spark, path) if batch_id else None
        # Only batches before this one are merged: they are finished and never replayed.
        if before - (-1 if through is None else through) >= every:
            merge(_stored(spark, path, through)).write.mode("overwrite").parquet(f"{path}/merged/through={before}")
            spark.range(1).select(F.lit(before).alias("through")).write.mode("append").parquet(f"{path}/marks")
        merge(batch).write.mode("overwrite").parquet(f"{path}/batches/batch_id={batch_id}")

    return write


def read_merged(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The current row of every key in the log at ``path``."""
    return merge(_stored(spark, path, _merged_through(spark, path)))
