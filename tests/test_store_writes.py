"""Writes that replace a window of dates, the shared chunk store, and late stream files. All rows are made up."""

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions.columns import in_window, round_half_up
from vitrine.session import warehouse_dir
from vitrine.sources import sinks
from vitrine.streaming.sources import read_stream


def test_replaced_window_clears_dates_without_rows(spark, tmp_path):
    day = dt.date(2026, 8, 31)
    window = in_window("dt", day, 30)
    rows = lambda *days: spark.createDataFrame([(1, d) for d in days], "user_id long, dt date")
    old, gone, new = day - dt.timedelta(90), day - dt.timedelta(3), day
    sinks.replace_where(rows(old), str(tmp_path), "t", F.lit(True), partition_by=["dt"])
    sinks.replace_where(rows(gone), str(tmp_path), "t", window, partition_by=["dt"])
    out = sinks.replace_where(rows(new), str(tmp_path), "t", window, partition_by=["dt"])
    assert out.columns == ["user_id", "dt"]
    assert [r.dt for r in out.collect()] == [new]
    assert {r.dt for r in sinks.read_table(spark, str(tmp_path), "t").collect()} == {old, new}
    empty = sinks.replace_where(rows(), str(tmp_path), "t", window, partition_by=["dt"])
    assert empty.count() == 0
    assert {r.dt for r in sinks.read_table(spark, str(tmp_path), "t").collect()} == {old}


def test_failed_write_leaves_old_rows(spark, tmp_path):
    good = spark.createDataFrame([(1, dt.date(2026, 8, 31))], "user_id long, dt date")
    sinks.replace_where(good, str(tmp_path), "t", F.lit(True), partition_by=["dt"])
    broken = good.withColumn("user_id", F.raise_error(F.lit("stopped")).cast("long"))
    try:
        sinks.replace_where(broken, str(tmp_path), "t", F.lit(True), partition_by=["dt"])
    except Exception:
        pass
    assert sinks.read_table(spark, str(tmp_path), "t").count() == 1


def test_stream_reads_a_late_file_with_an_old_date(spark, tmp_path):
    folder = str(tmp_path / "src" / "t.parquet")
    state, seen = str(tmp_path / "state"), str(tmp_path / "seen")

    def consume():
        (read_stream(spark, str(tmp_path / "src"), "t").writeStream.format("parquet").option("checkpointLocation", state)
         .trigger(availableNow=True).start(seen).awaitTermination())
        return spark.read.parquet(seen).count()

    spark.range(7).coalesce(1).write.parquet(folder)
    assert consume() == 7
    before = set(os.listdir(folder))
    spark.range(10).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (time.time() - 40 * 86400,) * 2)
    assert consume() == 17


def test_rounding_happens_once(spark):
    one = spark.range(1).select(round_half_up(F.lit(Decimal("100.00")) / F.lit(20001), 2).alias("x")).first().x
    assert one == Decimal("0.00")


def test_chunk_jobs_share_one_store(spark, root):
    from vitrine import jobs

    imported = jobs.batch_import_documents(spark, root).select("chunk_id").distinct()
    store = lambda: sinks.read_table(spark, warehouse_dir(spark), "doc_chunks")
    before = store().count()
    jobs.wiki_document_sync(spark, root)
    synced = store().count()
    assert synced >= before
    jobs.soft_delete_documents(spark, root)
    assert store().count() == synced
    assert imported.join(store(), "chunk_id", "left_anti").count() == 0
    jobs.retain_doc_chunks_6m(spark, root)
    assert 0 < store().count() <= synced
