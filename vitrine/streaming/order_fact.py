"""The order-line fact from two streams: order headers and order lines.

The batch plan itself runs on the streams. Spark's stream-stream join has no watermark here, so
a line waits for its order, and an order for further lines, without a time limit; both sides and the
ids of the lines already written are kept in the state of the stream's checkpoint. The state is held by
RocksDB, on the executors' disks with changes saved to the checkpoint, as it grows with the history.
Its number of partitions is that of ``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.plans import detail
from vitrine.session import scratch_path, warehouse_dir
from vitrine.streaming.incremental import BATCH, _exists, _overwrite_partitions

MONTH = "order_month"
#: State on disk, one store for both sides of the join in each partition.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def stream_order_fact(lines: DataFrame, orders: DataFrame, as_of=C.DEFAULT_AS_OF, name: str = "stream_order_fact",
                      root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Join both streams to the end of their current input and return the whole fact.

    Each micro-batch writes the lines that are complete by then, in folders by month of ``order_date`` and
    batch, so a batch that is run again replaces its own files. Copies of a line count once, whichever batch brings them.
    With another ``trigger`` than ``availableNow`` the query goes on running and the table as it is now is returned.
    """
    spark = lines.sparkSession
    path = (root or warehouse_dir(spark)).rstrip("/") + f"/{name}/fact"
    fact = detail.fact_order_detail(lines, orders, as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(MONTH, F.date_format("order_date", "yyyy-MM")).withColumn(BATCH, F.lit(int(batch_id)))
        _overwrite_partitions(rows, path, [MONTH, BATCH])

    previous = {key: spark.conf.get(key) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (fact.writeStream.outputMode("append").foreachBatch(write)
                 .option("checkpointLocation", scratch_path(spark, name)).trigger(**(trigger or {"availableNow": True})).start())
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    if not _exists(spark, path):
        return spark.createDataFrame([], fact.schema)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)
