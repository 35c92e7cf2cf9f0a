"""Where jobs keep their tables and checkpoints, and how stored tables are replaced.

Jobs write under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``).  Only a local session with no such setting gets a
fresh temporary folder, which is what tests use.

Stored tables are replaced in one of two ways:

* :func:`replace_folder` overwrites a folder (the table is briefly absent or
  partial while the write runs, as with a drop-and-create).
* :func:`publish_table` writes a new version folder and then repoints a catalog
  table at it with ``ALTER TABLE ... SET LOCATION``, a single metadata change, so
  readers of the table see the old or the new version and never a partial one.
  Earlier version folders are left in place for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this job's tables and checkpoints."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="kalends-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the work folder."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return os.path.join(work_dir(spark), "kalends", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def read_if_exists(spark: SparkSession, path: str) -> Optional[DataFrame]:
    """The parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def replace_folder(df: DataFrame, path: str, sort_by: Optional[str] = None) -> None:
    """Overwrites ``path`` with ``df``, rows sorted by ``sort_by`` when given.

    When ``df`` reads ``path`` itself, its rows are first checkpointed to the
    work folder so the overwrite never deletes its own input.
    """
    out = df.checkpoint() if _reads_path(df, path) else df
    if sort_by:
        out = out.orderBy(sort_by)
    out.write.mode("overwrite").parquet(path)


def _reads_path(df: DataFrame, path: str) -> bool:
    try:
        files = df.inputFiles()
    except Exception:
        return False
    root = os.path.abspath(path.replace("file:", ""))
    return any(os.path.abspath(f.replace("file:", "")).startswith(root) for f in files)


def publish_table(spark: SparkSession, df: DataFrame, table: str, root: str, sort_by: Optional[str] = None) -> str:
    """Writes ``df`` as a new version under ``root/table`` and points catalog ``table`` at it.

    Returns the new version's folder.
    """
    version = os.path.join(root, table, f"v{dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}")
    out = df.orderBy(sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != df.dtypes:
        # Another schema can't be given to the table by its location alone; its former files stay where they are.
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_until_{os.path.basename(version).replace('-', '_')}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return version
