"""The nightly retention sweep over tables that are stored by month.

Months whose last instant has expired are emptied without being read, the month at the limit is
filtered and replaced, and later months stay as they are. So a sweep costs as much as one month,
however long the history is. A write that fails leaves the month's old rows in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.functions import constants as C
from vitrine.operators.retention import keep_days, keep_months
from vitrine.streaming.incremental import _exists, _overwrite_partitions

MONTH = "_month"
#: Of each table, the column that its rows age by, and its term in days or months.
TERMS = {
    "search_requests": ("requested_at", "days", 30),
    "served_recs": ("recommend_time", "days", 30),
    "doc_chunks": ("created_at", "months", 6),
    "fact_user_behavior": ("behavior_date", "months", 6),
    "fact_order_detail": ("order_date", "months", 24),
}


def _kept(column: str, unit: str, term: int, as_of) -> Column:
    return (keep_days if unit == "days" else keep_months)(column, term, as_of)


def _read(source: DataFrame, path: str) -> DataFrame:
    return source.sparkSession.read.schema(StructType([*source.schema, StructField(MONTH, StringType())])).parquet(path)


def stored(source: DataFrame, path: str) -> DataFrame:
    """The rows that a table has after its last sweep, with the source's columns."""
    return _read(source, path).select(*source.columns)


def sweep_table(source: DataFrame, path: str, time_col: str, unit: str, term: int, as_of=C.DEFAULT_AS_OF) -> tuple[int, int]:
    """Remove the expired rows of the table at ``path``; returns the numbers of rows kept and expired.

    A table that is not there yet starts with the rows of ``source``. Rows without a time are kept.
    """
    spark = source.sparkSession
    keep = _kept(time_col, unit, term, as_of)
    if not _exists(spark, f"{path}/_SUCCESS"):
        counts = source.agg(F.count_if(keep), F.count_if(~keep)).first()
        (source.where(keep).withColumn(MONTH, F.date_format(time_col, "yyyy-MM")).hint("rebalance", MONTH)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(path))
        return tuple(counts)
    table = _read(source, path)
    begins = F.to_timestamp(F.concat(MONTH, F.lit("-01")))
    # the counts come from file footers; only the month at the limit is read
    months = (table.groupBy(MONTH).count().withColumn("first", begins)
              .withColumn("last", F.col("first") + F.expr("interval 1 month") - F.expr("interval 1 microsecond"))
              .select(MONTH, "count", _kept("first", unit, term, as_of).alias("whole"), _kept("last", unit, term, as_of).alias("some")).collect())
    expired = 0
    for month in months:
        if month.whole:
            continue
        rows = table.where(F.col(MONTH) == month[MONTH])
        remain = rows.where(keep).count() if month.some else 0
        if remain == month["count"]:
            continue
        expired += month["count"] - remain
        if remain:
            _overwrite_partitions(rows.where(keep), path, [MONTH])
        else:
            spark.createDataFrame([], source.schema).write.mode("overwrite").parquet(f"{path}/{MONTH}={month[MONTH]}")
    return sum(month["count"] for month in months) - expired, expired


def retention_sweep(tables: Mapping[str, DataFrame], root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Sweep the given tables, stored below ``root``: ``table_name``, ``kept_rows`` and ``expired_rows`` of each."""
    swept = [(name, *sweep_table(source, f"{root}/{name}", *TERMS[name], as_of)) for name, source in tables.items()]
    return next(iter(tables.values())).sparkSession.createDataFrame(swept, "table_name string, kept_rows bigint, expired_rows bigint")
