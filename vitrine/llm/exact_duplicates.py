"""Exact duplicate documents through a persistent index of text digests."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.store import written


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text with A-Z lower-cased; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return documents.select("doc_id", F.sha2(lowered, 256).alias("text_sha256"))


class DigestIndex:
    """Digests of all texts seen so far, bucketed and sorted by digest, with the document that stays for each.

    ``path`` is a shared folder. The bucket count is fixed when the index is first made;
    it defaults to the session's shuffle partitions and must be given again when an
    existing index is opened under another setting.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.table = "text_digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet
            CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS
            LOCATION '{path}'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, documents: DataFrame) -> DataFrame:
        """Add the texts that the index lacks and say for each document which one stays.

        Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
        document: ``doc_id``, ``keep_id``, ``group_size`` (equal texts in this table),
        ``kept`` and ``text_sha256``. A text that the index had before stays with the
        document stored then; of new equal texts the largest ``doc_id`` stays. An empty
        table changes nothing and gives no rows. Appending the same table again gives
        the same result and adds nothing.
        """
        digests = written(text_digests(documents), "digests")
        groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        fresh = groups.join(self.read().hint("merge"), "text_sha256", "left_anti").select("text_sha256", "keep_id")
        fresh = written(fresh, "new-digests")
        fresh.repartition(self.buckets, "text_sha256").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        stays = groups.drop("keep_id").join(self.read().hint("merge"), "text_sha256")
        return digests.join(stays, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
