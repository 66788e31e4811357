"""Streaming reads of the source tables.

A table is ``{root}/{name}.parquet``: either a folder that new Parquet files
land in, or a single file.  Both are read as a file stream over their folder
(a single file through a file-name filter), in file order, with the schema
taken from the table as it is now.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.tables import source_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over one source table (oldest files first)."""
    path = source_path(root, name)
    schema = spark.read.parquet(path).schema
    # files of any age count: a late delivery may be dated long before the newest file
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", file_name).parquet(folder)
