"""The fact from two streams equals the batch fact in any split, after a stop, and for lines that come long before their order."""

import shutil

from pyspark.sql import functions as F

from helpers import _sort_key, data_root, spark_rows
from vitrine.plans.detail import fact_order_detail
from vitrine.streaming.order_fact import stream_order_fact


def _stream(spark, folder):
    return (spark.readStream.schema(spark.read.parquet(f"{folder}/0").schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _rows(df):
    return sorted(spark_rows(df, sorted(df.columns)), key=_sort_key)


def test_any_split_and_a_stop(spark, tmp_path):
    """Lines come by line id and orders from newest to oldest; half of the orders come only after a stop."""
    root = data_root("sf0.001")
    lines = spark.read.parquet(f"{root}/order_lines.parquet")
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").dropDuplicates(["order_id"])
    lines = lines.union(lines.where("id % 7 = 0"))
    middle = orders.agg(F.percentile_approx("order_time", 0.5)).first()[0]
    for i in range(3):
        lines.where(F.pmod(F.xxhash64("id", F.rand(3)), F.lit(3)) == i).coalesce(1).write.parquet(f"{tmp_path}/lines/{i}")
    orders.where(F.col("order_time") >= middle).coalesce(1).write.parquet(f"{tmp_path}/orders/0")
    orders.where(F.col("order_time") < middle).coalesce(1).write.parquet(f"{tmp_path}/later")
    run = lambda: stream_order_fact(_stream(spark, f"{tmp_path}/lines"), _stream(spark, f"{tmp_path}/orders"), name="order_fact_test", root=f"{tmp_path}/out")

    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/lines")
    assert _rows(run()) == _rows(fact_order_detail(written, spark.read.parquet(f"{tmp_path}/orders/0")))
    shutil.copytree(f"{tmp_path}/later", f"{tmp_path}/orders/1")
    whole = run()
    assert _rows(whole) == _rows(fact_order_detail(written, orders))
    assert whole.count() == whole.select("order_detail_id").distinct().count() > 300
    months = {p.name for p in (tmp_path / "out/order_fact_test/fact").iterdir() if p.is_dir()}
    assert "order_month=2026-03" in months
