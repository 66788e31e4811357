"""Source snapshots and feeds of the shop, read from a folder of Parquet tables.

Each table is ``{root}/{name}.parquet``.  Reading is lazy: Catalyst prunes the
columns a job uses and pushes its literal filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("shop_users", "shop_products", "shop_orders", "order_lines", "user_actions")
FEED_TABLES = ("product_changes",)
STORE_TABLES = ("product_vectors", "doc_chunks")
IMPORT_TABLES = ("import_files", "wiki_articles")
LOG_TABLES = ("search_requests", "served_recs")

# Logs that single reports read; the quality checks do not watch them.
TRACKER_TABLES = ("checkout_events", "search_callers")

SOURCE_TABLES = SHOP_TABLES + FEED_TABLES + STORE_TABLES + IMPORT_TABLES + LOG_TABLES


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table by name."""
    return spark.read.parquet(source_path(root, name))


class Sources:
    """Lazy accessor for the source tables under one folder: ``src.shop_users``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)
