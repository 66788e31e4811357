"""Incremental summaries over a Structured Streaming source, exact and restartable.

Each micro-batch (``foreachBatch``):

1. gives every row its summary day and lands it in a ``landed`` table
   partitioned by ``(_day, _batch)``, overwriting only that batch's own
   partitions: a batch rerun after a failure replaces its files instead of
   adding a second copy;
2. re-aggregates the days the batch touched from all landed rows of those
   days (partition pruning reads nothing else), after removing copies by the
   row key, so distinct counts, means and exact percentiles are those of the
   whole history of the day, never combinations of per-batch figures;
3. overwrites exactly those day partitions of the result table.

Late rows simply touch an older day; rows without a day form a day of
their own (the null partition), as they form a group in the batch summary;
nothing is dropped.  Progress lives in
the stream checkpoint, so a restarted query resumes after the last committed
batch.  The landed and result tables live under the shared warehouse folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import scratch_path, warehouse_dir

DAY = "_day"
BATCH = "_batch"


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamic partition overwrite; rows are rebalanced by partition first (adaptive execution keeps
    a small day in one file and splits a large one), so a batch writes few files per day."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def incremental_summary(
    stream: DataFrame,
    *,
    name: str,
    prepare: Callable[[DataFrame], DataFrame],
    day: Column,
    aggregate: Callable[[DataFrame], DataFrame],
    result_day: str,
    dedup_keys: Sequence[str] = (),
    root: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run the stream to the end of its current input and return the result table.

    ``prepare`` turns raw batch rows into the rows to land (it may join
    static tables); ``day`` is their summary day; ``aggregate`` maps landed
    rows to result rows whose ``result_day`` column is that day.
    ``trigger`` defaults to ``availableNow`` (process what is there, stop);
    pass e.g. ``{"processingTime": "1 minute"}`` to keep running, in which
    case the running query is left active and the current table returned.
    """
    spark = stream.sparkSession
    base = (root or warehouse_dir(spark)).rstrip("/") + f"/{name}"
    landed_path, result_path = f"{base}/landed", f"{base}/result"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).withColumn(DAY, day).withColumn(BATCH, F.lit(int(batch_id)))
        rows = rows.persist()
        try:
            days = [r[0] for r in rows.select(DAY).distinct().collect()]
            if not days:
                return
            _overwrite_partitions(rows, landed_path, [DAY, BATCH])
        finally:
            rows.unpersist()
        known = [d for d in days if d is not None]
        on_day = F.col(DAY).isin(known) if known else F.lit(False)
        if len(known) < len(days):
            on_day = on_day | F.col(DAY).isNull()
        touched = spark.read.parquet(landed_path).where(on_day)
        if dedup_keys:
            touched = touched.dropDuplicates(list(dedup_keys))
        summary = aggregate(touched.drop(BATCH))
        _overwrite_partitions(summary.withColumn(DAY, F.col(result_day)), result_path, [DAY])

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", scratch_path(spark, name))
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
        ex = query.exception()
        if ex is not None:
            raise RuntimeError(f"stream {name} failed: {ex}")
    if not _exists(spark, result_path):
        return aggregate(prepare(spark.createDataFrame([], stream.schema)))
    return spark.read.parquet(result_path).drop(DAY)
