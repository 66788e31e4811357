"""The daily summaries kept current from streams, equal to their batch versions.

Each function takes the stream of one source table (``vitrine.streaming.
sources.read_stream``) and runs it through ``incremental_summary``: rows are
conformed exactly as the batch jobs conform them, landed by day, and the
touched days are re-aggregated with the batch aggregation itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import utc_date
from vitrine.plans import detail, summaries
from vitrine.streaming.changes import apply_change_stream
from vitrine.streaming.incremental import incremental_summary
from vitrine.plans.stores import CATALOG_COLUMNS


def stream_gmv_1d(lines: DataFrame, orders: DataFrame, as_of=C.DEFAULT_AS_OF, name: str = "stream_gmv_1d",
                  root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily paid GMV, orders and buyers from a stream of order lines joined to the (static) orders."""
    return incremental_summary(
        lines, name=name, root=root, trigger=trigger,
        prepare=lambda batch: detail.fact_order_detail(batch, orders, as_of),
        day=F.col("order_date"),
        dedup_keys=("order_id", "order_detail_id"),
        aggregate=summaries.gmv_1d,
        result_day="dt",
    ).select("dt", "gmv", "order_count", "user_count")


def stream_product_behavior(events: DataFrame, as_of=C.DEFAULT_AS_OF, name: str = "stream_product_behavior",
                            root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Daily view, cart and favourite counts per product from a stream of behaviour events."""
    return incremental_summary(
        events, name=name, root=root, trigger=trigger,
        prepare=lambda batch: batch.select("id", "user_id", "product_id", "behavior_type", "behavior_time", "source"),
        day=utc_date("behavior_time"),
        dedup_keys=("id",),
        aggregate=lambda rows: summaries.product_behavior_1d(detail.fact_user_behavior(rows, as_of)),
        result_day="dt",
    ).select("product_id", "dt", "view_count", "cart_count", "favorite_count")


def stream_query_stats(logs: DataFrame, name: str = "stream_query_stats", root: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Daily document-search latency statistics by cache flag from a stream of the search log."""
    return incremental_summary(
        logs, name=name, root=root, trigger=trigger,
        prepare=lambda batch: batch.select("query_id", "target", "requested_at", "cache_hit", "latency_ms"),
        day=utc_date("requested_at"),
        dedup_keys=("query_id",),
        aggregate=summaries.query_stats,
        result_day="query_date",
    ).select("query_date", "cache_hit", "query_count", "avg_latency", "p50_latency", "p99_latency")


def stream_doc_growth(chunks: DataFrame, name: str = "stream_doc_growth", root: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Daily stored and deleted chunk rows per source from a stream of stored chunk rows.

    Stored rows have no key of their own, so nothing is de-duplicated: a row
    stored twice counts twice, as in the batch summary.
    """
    return incremental_summary(
        chunks, name=name, root=root, trigger=trigger,
        prepare=lambda batch: batch.select("created_at", "source_type", "is_deleted"),
        day=utc_date("created_at"),
        aggregate=summaries.doc_growth,
        result_day="doc_date",
    ).select("doc_date", "source_type", "doc_count", "deleted_count")


def stream_product_changes(changes: DataFrame, products: DataFrame, name: str = "stream_product_changes",
                           root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The catalogue with a stream of inserts, updates and deletes applied (highest change_seq wins)."""
    image = ["product_name", "category_1", "category_2", "brand", "price", "stock", "description"]
    out = apply_change_stream(
        changes, products, name=name, root=root, trigger=trigger,
        key="product_id", seq="change_seq", op="op", time_col="change_time", columns=image,
    )
    return out.select(*CATALOG_COLUMNS)
