"""Apply a change feed (inserts, updates, deletes) arriving on a stream to a keyed table.

The table is stored partitioned into ``buckets`` hash buckets of the key.
Each micro-batch collapses its changes to the highest sequence number per
key, reads only the buckets it touches, lets the higher sequence win
against the stored row (a late, lower-sequenced change is ignored), and
writes only those buckets anew.  Deletes leave a tombstone carrying their
sequence number, so an older change delivered afterwards cannot revive the
row; readers see the table without tombstones.

Every batch writes the buckets it changes to a new folder, and the newest
committed folder that has a bucket holds its live rows. So a write that stops
half-way changes nothing, and running readers keep their files.

Applying a batch twice gives the same table (equal sequence numbers are the
same change), so a batch rerun after a failure is harmless, and the stream
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.versions import latest_by_key
from vitrine.session import scratch_path, warehouse_dir

BUCKET = "_bucket"
DELETED = "_deleted"


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _live_buckets(spark: SparkSession, table_path: str) -> tuple[int, list[str]]:
    """The number of the next version folder, and the folder that holds the live rows of each bucket."""
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = table.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [v.getPath().getName() for v in fs.listStatus(table)] if fs.exists(table) else []
    versions = sorted(v for v in found if v.startswith("v-"))
    live: dict[str, str] = {}
    for version in versions:
        names = [f.getPath().getName() for f in fs.listStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/{version}"))]
        if "_SUCCESS" in names:
            live |= {n: f"{table_path}/{version}/{n}" for n in names if n.startswith(f"{BUCKET}=")}
    return int(versions[-1].split("-")[1]) + 1 if versions else 0, sorted(live.values())


def _write(df: DataFrame, table_path: str, number: int) -> None:
    df.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{table_path}/v-{number:012d}-{uuid.uuid4().hex}")


def apply_change_stream(
    stream: DataFrame,
    snapshot: DataFrame,
    *,
    name: str,
    key: str,
    seq: str,
    op: str,
    time_col: str,
    columns: Sequence[str],
    seq_out: str = "last_change_seq",
    time_out: str = "updated_time",
    buckets: int = 64,
    root: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run the change stream to the end of its current input; return the live table.

    ``snapshot`` holds ``key``, the image ``columns`` and ``time_out``; it
    seeds the table once, with no sequence number.  Change rows hold
    ``key, seq, op, time_col`` and the image ``columns``; ``op`` 'delete'
    removes the key.  The result has ``key, *columns, time_out, seq_out``.
    """
    spark = stream.sparkSession
    base = (root or warehouse_dir(spark)).rstrip("/") + f"/{name}"
    table_path = f"{base}/table"
    image = [key, *columns, time_out, seq_out]

    seed = snapshot.select(key, *columns, time_out, F.lit(None).cast("bigint").alias(seq_out), F.lit(False).alias(DELETED))

    def read(paths: list[str]) -> DataFrame:
        return spark.read.schema(seed.schema).parquet(*paths) if paths else seed.limit(0)

    number, live = _live_buckets(spark, table_path)
    if not live:
        _write(seed.withColumn(BUCKET, _bucket(key, buckets)), table_path, number)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = latest_by_key(batch.dropDuplicates([seq]), [key], [F.col(seq).desc()])
        changes = changes.select(
            key, *[F.when(F.col(op) != "delete", F.col(c)).alias(c) for c in columns],
            F.when(F.col(op) != "delete", F.col(time_col)).alias(time_out),
            F.col(seq).cast("bigint").alias(seq_out), (F.col(op) == "delete").alias(DELETED),
            _bucket(key, buckets).alias(BUCKET),
        ).persist()
        try:
            touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]
            if not touched:
                return
            number, live = _live_buckets(spark, table_path)
            names = {f"{BUCKET}={b}" for b in touched}
            stored = read([p for p in live if p.rsplit("/", 1)[1] in names]).withColumn(BUCKET, _bucket(key, buckets))
            both = stored.withColumn("_order", F.coalesce(F.col(seq_out), F.lit(-1)) * 2).unionByName(
                changes.withColumn("_order", F.col(seq_out) * 2 + 1)
            )
            # Equal sequence numbers are one change: the stored copy (even order) and
            # the redelivered one (odd order) carry the same image, so either may win.
            merged = latest_by_key(both, [key], [F.col("_order").desc()]).drop("_order")
            _write(merged, table_path, number)
        finally:
            changes.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", scratch_path(spark, name))
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
        ex = query.exception()
        if ex is not None:
            raise RuntimeError(f"stream {name} failed: {ex}")
    return read(_live_buckets(spark, table_path)[1]).where(~F.col(DELETED)).select(*image)
