"""Writing warehouse tables so that readers never see a half-written table.

A table is a folder ``{root}/{name}`` in one of two layouts:

- **versioned** (``replace_table``, ``replace_where``): every write is a complete new folder
  ``v-{millis}-{id}``; Spark's commit protocol marks it with ``_SUCCESS`` only
  when the whole job has committed, and readers take the newest marked
  folder, so a failed write leaves the previous version live.  Nothing is
  deleted; pruning old versions is a retention decision for the operator.
- **appended** (``append_table``): immutable part folders under ``parts``.

All file operations go through the Hadoop FileSystem API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

APPEND_DIR = "parts"
VERSION_PREFIX = "v-"
COMMITTED = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Name of the newest committed version folder, or None."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p)
         if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)),
        reverse=True,
    )
    for n in names:
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{n}/{COMMITTED}")):
            return n
    return None


def _layout(spark: SparkSession, table_dir: str) -> str | None:
    if _exists(spark, f"{table_dir}/{APPEND_DIR}"):
        return APPEND_DIR
    return _latest_version(spark, table_dir)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _layout(spark, _table_dir(root, name)) is not None


def current_path(spark: SparkSession, root: str, name: str) -> str:
    table_dir = _table_dir(root, name)
    layout = _layout(spark, table_dir)
    if layout is None:
        raise FileNotFoundError(f"table {name} has not been written under {root}")
    return f"{table_dir}/{layout}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the live version of a written table."""
    path = current_path(spark, root, name)
    if path.endswith("/" + APPEND_DIR):
        return spark.read.parquet(path + "/*")
    return spark.read.parquet(path)


def _writer(df: DataFrame, partition_by: Sequence[str] | None, sort_by: Sequence[str] | None):
    """Parquet writer; partitioned tables are rebalanced by their partition columns first.

    The rebalance lets adaptive execution size the write tasks: a small
    partition value (a quiet day) goes to one task and one file, a large one
    (a busy month) is split over several tasks instead of landing in one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def replace_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``name``; it is live once committed. Returns the written table."""
    spark = df.sparkSession
    table_dir = _table_dir(root, name)
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex}"
    _writer(df, partition_by, sort_by).mode("errorifexists").save(f"{table_dir}/{version}")
    return _typed(spark, f"{table_dir}/{version}", df)


def _typed(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Read what was written of ``df`` with its own schema, which an empty table has too."""
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_where(
    df: DataFrame,
    root: str,
    name: str,
    replaced: Column,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the rows of ``name`` that meet ``replaced`` by ``df``; returns those rows as written.

    Dates of a window that have no rows any more are cleared too. The table is written as a
    new version, so a write that stops half-way leaves the old rows live.
    """
    spark = df.sparkSession
    whole = df
    if table_exists(spark, root, name):
        before = spark.read.schema(df.schema).parquet(current_path(spark, root, name)).select(*df.columns)
        whole = df.unionByName(before.where(~replaced))
    return replace_table(whole, root, name, partition_by=partition_by).where(replaced)


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append ``df`` to ``name`` as a new immutable part folder."""
    table_dir = _table_dir(root, name)
    df.write.format("parquet").mode("errorifexists").save(
        f"{table_dir}/{APPEND_DIR}/part-{int(time.time() * 1000):013d}-{uuid.uuid4().hex}"
    )


def checkpoint_frame(df: DataFrame, root: str, name: str) -> DataFrame:
    """Materialise ``df`` once as a private table version, cutting its lineage.

    Used where a result is both written and returned, so that the two do
    not recompute (and, for time-stamped rows, disagree).
    """
    return replace_table(df, root.rstrip("/") + "/_runs", name)


def export_json(df: DataFrame, path: str) -> None:
    """Write the rows of ``df`` as JSON lines (one object per row)."""
    df.write.mode("errorifexists").json(path)
