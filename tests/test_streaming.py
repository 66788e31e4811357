"""Streams equal their batch summaries whatever the micro-batch split, and resume after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import _sort_key, assert_same, duck, spark_rows
from vitrine import jobs
from vitrine.plans import detail, stores, summaries
from vitrine.streaming import sources, summaries as streams


def _split(spark, root, name, parts, order_col):
    """A folder holding the table's rows in ``parts`` files, in file order (test input)."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-", dir=os.environ.get("TMPDIR", "/tmp"))
    df = spark.read.parquet(f"{root}/{name}.parquet")
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def _stream_of(spark, folder, files_per_batch=1):
    schema = spark.read.parquet(f"{folder}/part-001").schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def _same(a, b, keys):
    cols = sorted(a.columns)
    ra = sorted(spark_rows(a, cols), key=_sort_key)
    rb = sorted(spark_rows(b, cols), key=_sort_key)
    assert len(ra) == len(rb)
    assert ra == rb


def test_gmv_stream_equals_batch_in_many_batches(spark, root):
    folder = _split(spark, root, "order_lines", 5, "created_time")
    scratch = tempfile.mkdtemp(prefix="stream-out-")
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    got = streams.stream_gmv_1d(_stream_of(spark, folder), orders, name="gmv_split", root=scratch)
    want = summaries.gmv_1d(detail.fact_order_detail(spark.read.parquet(f"{root}/order_lines.parquet"), orders))
    _same(got, want, ["dt"])


def test_behavior_stream_resumes_after_stop(spark, root):
    folder = _split(spark, root, "user_actions", 4, "id")
    scratch = tempfile.mkdtemp(prefix="stream-out-")
    schema = spark.read.parquet(f"{folder}/part-001").schema
    first = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part-00[12]")
    streams.stream_product_behavior(first, name="behavior_resume", root=scratch)
    rest = _stream_of(spark, folder, 2)
    got = streams.stream_product_behavior(rest, name="behavior_resume", root=scratch)
    want = summaries.product_behavior_1d(detail.fact_user_behavior(spark.read.parquet(f"{root}/user_actions.parquet")))
    _same(got, want, ["product_id", "dt"])


def test_query_stats_and_doc_growth_streams(spark, root):
    scratch = tempfile.mkdtemp(prefix="stream-out-")
    logs = _stream_of(spark, _split(spark, root, "search_requests", 3, "query_id"))
    _same(streams.stream_query_stats(logs, name="qs", root=scratch),
          summaries.query_stats(spark.read.parquet(f"{root}/search_requests.parquet")), ["query_date", "cache_hit"])
    chunks = _stream_of(spark, _split(spark, root, "doc_chunks", 3, "created_at"))
    _same(streams.stream_doc_growth(chunks, name="dg", root=scratch),
          summaries.doc_growth(spark.read.parquet(f"{root}/doc_chunks.parquet")), ["doc_date", "source_type"])


def test_change_stream_equals_batch_merge_with_late_redelivery(spark, root):
    folder = _split(spark, root, "product_changes", 4, "change_seq")
    # A redelivered copy of early changes arriving after later ones (made-up feed order for the test).
    early = spark.read.parquet(f"{folder}/part-001").limit(20)
    early.coalesce(1).write.parquet(f"{folder}/part-005")
    scratch = tempfile.mkdtemp(prefix="stream-out-")
    products = spark.read.parquet(f"{root}/shop_products.parquet")
    got = streams.stream_product_changes(_stream_of(spark, folder), products, name="changes", root=scratch)
    want = stores.merge_product_changes(products, spark.read.parquet(f"{root}/product_changes.parquet"))
    _same(got, want, ["product_id"])


def test_change_stream_ignores_a_write_that_stopped_half_way(spark, root):
    scratch = tempfile.mkdtemp(prefix="stream-out-")
    products = spark.read.parquet(f"{root}/shop_products.parquet")
    run = lambda folder: streams.stream_product_changes(_stream_of(spark, folder), products, name="changes", root=scratch)
    folder = _split(spark, root, "product_changes", 1, "change_seq")
    run(folder)
    half = f"{scratch}/changes/table/v-000000000099-stopped"
    products.limit(1).write.parquet(f"{half}/_bucket=0")
    want = stores.merge_product_changes(products, spark.read.parquet(f"{root}/product_changes.parquet"))
    _same(run(folder), want, ["product_id"])
    spark.read.parquet(f"{folder}/part-*").limit(20).coalesce(1).write.parquet(f"{folder}/part-005")
    _same(run(folder), want, ["product_id"])


def test_stream_jobs_on_the_source_folder(spark, root):
    con = duck(root)
    assert_same(jobs.stream_gmv_1d(spark, root), con, summaries.GMV_1D_SQL)
    assert_same(jobs.stream_product_behavior(spark, root), con, summaries.PRODUCT_BEHAVIOR_1D_SQL)
    assert_same(jobs.stream_query_stats(spark, root), con, summaries.QUERY_STATS_SQL)
    assert_same(jobs.stream_doc_growth(spark, root), con, summaries.DOC_GROWTH_SQL)
    assert_same(jobs.stream_product_changes(spark, root), con, stores.MERGE_PRODUCT_CHANGES_SQL)
