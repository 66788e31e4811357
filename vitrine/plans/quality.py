"""Quality monitoring and diagnostics of the source tables and the built warehouse."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import in_window, lit_date, lit_ts, utc_date, utc_now
from vitrine.operators import checks as K
from vitrine.plans.detail import FACT_ORDER_DETAIL_SQL, FACT_USER_BEHAVIOR_SQL
from vitrine.plans.sqlparts import with_views
from vitrine.plans.stores import LATEST_PRODUCT_VECTORS_SQL

# Natural keys of the source tables.
SOURCE_KEYS = {
    "shop_users": ("user_id",),
    "shop_products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_lines": ("id",),
    "user_actions": ("id",),
    "product_changes": ("change_seq",),
    "product_vectors": ("product_id",),
    "doc_chunks": ("doc_id", "chunk_id"),
    "search_requests": ("query_id",),
}

# Time column that shows when each source table last received data.
SOURCE_TIME_COLUMNS = {
    "shop_orders": "order_time",
    "order_lines": "created_time",
    "user_actions": "behavior_time",
    "product_changes": "change_time",
    "doc_chunks": "updated_at",
    "search_requests": "requested_at",
    "served_recs": "recommend_time",
}

# Source table -> detail table loaded from it.
LOAD_PAIRS = (
    ("shop_users", "dim_user"),
    ("shop_products", "dim_product"),
    ("order_lines", "fact_order_detail"),
    ("user_actions", "fact_user_behavior"),
)

# The warehouse's preset checks on its built tables.
SUITE_CHECKS = {
    "fact_order_detail": (
        K.row_count(100), K.null_ratio("user_id", 0.01),
        K.duplicate_ratio(("order_id", "order_detail_id"), 0.001), K.freshness("etl_time", 24),
    ),
    "dim_user": (K.row_count(50), K.null_ratio("username", 0)),
    "dim_product": (K.row_count(50), K.null_ratio("product_name", 0)),
    "trade_user_1d": (K.row_count(10), K.freshness("update_time", 48)),
    "product_sale_1d": (K.row_count(10),),
    "user_portrait": (K.row_count(10),),
    "gmv_dashboard": (K.row_count(1), K.freshness("update_time", 48)),
}


def null_ratio_profile(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, threshold: float = 0.01) -> DataFrame:
    """Null ratio of every column of every table: one scan per table."""
    return K.union_all([
        K.run_checks(df, name, [K.null_ratio(c, threshold) for c in df.columns], as_of)
        for name, df in tables.items()
    ])


def duplicate_ratio_check(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, threshold: float = 0.001,
                          keys: Mapping[str, tuple[str, ...]] = SOURCE_KEYS) -> DataFrame:
    return K.union_all([
        K.run_checks(tables[name], name, [K.duplicate_ratio(cols, threshold)], as_of) for name, cols in keys.items()
    ])


def freshness_check(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, hours: float = 24,
                    columns: Mapping[str, str] = SOURCE_TIME_COLUMNS) -> DataFrame:
    return K.union_all([
        K.run_checks(tables[name], name, [K.freshness(col, hours)], as_of) for name, col in columns.items()
    ])


def row_volume_check(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, min_rows: int = 100) -> DataFrame:
    return K.union_all([K.run_checks(df, name, [K.row_count(min_rows)], as_of) for name, df in tables.items()])


def count_consistency(sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame],
                      as_of=C.DEFAULT_AS_OF, threshold: float = 0.05) -> DataFrame:
    return K.union_all([
        K.count_consistency(sources[s], targets[t], t, as_of, threshold) for s, t in LOAD_PAIRS
    ])


def quality_suite(built: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, run_time: _dt.datetime | None = None,
                  with_freshness: bool = True) -> DataFrame:
    """The fourteen preset checks on seven built tables, stamped with ``create_time``.

    Freshness counts the hours from a table's load to ``run_time``, by default the present.
    """
    now = run_time or utc_now()
    frames = []
    for name, cks in SUITE_CHECKS.items():
        chosen = [c for c in cks if with_freshness or c.kind != "freshness"]
        frames.append(K.run_checks(built[name], name, chosen, as_of, now))
    return K.union_all(frames).withColumn("create_time", lit_ts(now))


def alerts(results: DataFrame) -> DataFrame:
    return results.where(F.col("is_abnormal") == 1)


def anomaly_history(monitor: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Abnormal count and mean value per table and metric over the recent check dates."""
    return (
        monitor.where(in_window("check_date", as_of, days))
        .groupBy("table_name", "metric_name")
        .agg(
            F.count_if(F.col("is_abnormal") == 1).alias("abnormal_count"),
            F.round(F.avg("metric_value").cast("decimal(38,10)"), 4).cast("double").alias("avg_value"),
        )
        .orderBy(F.col("abnormal_count").desc())
    )


def date_coverage(fact: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    agg = fact.agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(in_window("order_date", as_of, days)).alias("rows_last_30d"),
    )
    return agg.select(
        "first_date", "last_date", "total_rows", "rows_last_30d",
        F.datediff("last_date", "first_date").alias("span_days"),
        F.datediff(lit_date(as_of), F.col("last_date")).alias("days_since_last"),
    )


def daily_order_profile(fact: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    d, end = F.col("order_date"), lit_date(as_of)
    bucket = (
        F.when(d == end, C.AGE_TODAY)
        .when(d == F.date_sub(end, 1), C.AGE_YESTERDAY)
        .when(d >= F.date_sub(end, 7), C.AGE_WEEK)
        .when(d >= F.date_sub(end, 30), C.AGE_MONTH)
        .otherwise(C.AGE_OLDER)
    )
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    ).withColumn("age_bucket", bucket)


def status_distribution(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
        .orderBy(F.col("line_count").desc())
    )


def table_counts(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Row count of every table, as a union of one-row aggregates."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, tables in layers.items() for name, df in tables.items()
    ]
    return K.union_all(frames)


def document_quality(docs: DataFrame) -> DataFrame:
    delay_ms = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / 1000.0
    return docs.groupBy(utc_date("created_at").alias("metric_date"), "source_type").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.avg(F.length("content").cast("double")).alias("avg_chunk_size"),
        F.count_if(F.size("embedding") == 0).alias("null_embedding_count"),
        (F.count(F.lit(1)) - F.countDistinct("content")).alias("duplicate_count"),
        F.avg(delay_ms).alias("avg_latency_ms"),
    )


def embedding_audit(vectors: DataFrame, dim: int = C.VECTOR_DIM) -> DataFrame:
    length = F.coalesce(F.size("embedding"), F.lit(0))
    is_zero = (length <= 0) | F.forall("embedding", lambda x: x == 0)
    return vectors.select(
        "product_id", "product_name", length.cast("int").alias("vector_length"),
        is_zero.alias("is_zero"), ((length == dim) & ~is_zero).alias("is_expected"),
    )


_CHECK_DATE = "DATE '2026-08-31'"


def _null_ratio_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, {_CHECK_DATE} AS check_date, 'null_ratio_{c}' AS metric_name, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) END AS metric_value, "
        f"0.01 AS threshold FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


SOURCE_COLUMNS = {
    "shop_users": ["user_id", "username", "gender", "age", "city", "register_time", "last_login_time",
                   "user_level", "is_deleted"],
    "shop_products": ["product_id", "product_name", "category_1", "category_2", "brand", "price", "stock",
                      "description", "created_time", "updated_time", "is_deleted"],
    "shop_orders": ["order_id", "user_id", "order_status", "total_amount", "payment_type", "order_time",
                    "payment_time", "deliver_time"],
    "order_lines": ["id", "order_id", "product_id", "quantity", "price", "created_time"],
    "user_actions": ["id", "user_id", "product_id", "behavior_type", "behavior_time", "source"],
    "product_changes": ["change_seq", "op", "product_id", "product_name", "category_1", "category_2", "brand",
                        "price", "stock", "description", "change_time"],
    "product_vectors": ["product_id", "product_name", "description", "embedding", "category_1", "category_2",
                        "brand", "price", "created_at"],
    "doc_chunks": ["doc_id", "chunk_id", "content", "embedding", "title", "author", "source_type", "tags",
                   "metadata", "created_at", "updated_at", "version", "is_deleted"],
    "import_files": ["path", "body", "modified_time"],
    "wiki_articles": ["id", "title", "content", "author", "tags", "status", "view_count", "created_at",
                      "updated_at"],
    "search_requests": ["query_id", "target", "query", "query_vector", "search_mode", "source_type", "tags",
                        "date_range", "author", "category_1", "category_2", "brand", "price_range", "min_price",
                        "max_price", "product_id", "exclude_same_category", "top_k", "use_cache", "rerank",
                        "requested_at", "latency_ms", "cache_hit"],
    "served_recs": ["user_id", "product_id", "product_name", "recommend_score", "recommend_reason",
                    "recommend_time"],
}

NULL_RATIO_PROFILE_SQL = (
    "SELECT *, CASE WHEN metric_value > threshold THEN 1 ELSE 0 END AS is_abnormal FROM (\n"
    + "\nUNION ALL ".join(_null_ratio_sql(t, cols) for t, cols in SOURCE_COLUMNS.items())
    + "\n)"
)

DUPLICATE_RATIO_CHECK_SQL = (
    "SELECT *, CASE WHEN metric_value > threshold THEN 1 ELSE 0 END AS is_abnormal FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, {_CHECK_DATE} AS check_date, 'duplicate_ratio' AS metric_name, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) - count(DISTINCT ({', '.join(k)}, 0))) / count(*) END "
        f"AS metric_value, 0.001 AS threshold FROM {t}"
        for t, k in SOURCE_KEYS.items()
    )
    + "\n)"
)

FRESHNESS_CHECK_SQL = (
    "SELECT *, CASE WHEN metric_value > threshold THEN 1 ELSE 0 END AS is_abnormal FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, {_CHECK_DATE} AS check_date, 'hours_since_last_update' AS metric_name, "
        f"coalesce((epoch(TIMESTAMP '2026-09-01 00:00:00') - epoch(date_trunc('hour', max(timezone('UTC', {c}))))) / 3600.0, 999) "
        f"AS metric_value, 24.0 AS threshold FROM {t}"
        for t, c in SOURCE_TIME_COLUMNS.items()
    )
    + "\n)"
)

ROW_VOLUME_CHECK_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_CHECK_DATE} AS check_date, 'row_count' AS metric_name, "
    f"CAST(count(*) AS DOUBLE) AS metric_value, 100.0 AS threshold, "
    f"CASE WHEN count(*) < 100 THEN 1 ELSE 0 END AS is_abnormal FROM {t}"
    for t in SOURCE_COLUMNS
)

DOCUMENT_QUALITY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS metric_date, source_type, count(*) AS doc_count,
       avg(length(content)) AS avg_chunk_size, count(*) FILTER (WHERE len(embedding) = 0) AS null_embedding_count,
       count(*) - count(DISTINCT content) AS duplicate_count,
       avg((epoch_us(updated_at) - epoch_us(created_at)) / 1000.0) AS avg_latency_ms
FROM doc_chunks GROUP BY ALL
"""

_FACT_VIEW = {"fact": FACT_ORDER_DETAIL_SQL}

COUNT_CONSISTENCY_SQL = with_views(
    """
SELECT t AS table_name, DATE '2026-08-31' AS check_date, 'consistency_diff_ratio' AS metric_name,
       CASE WHEN s = 0 THEN NULL ELSE abs(s - n) / s END AS metric_value, 0.05 AS threshold,
       CASE WHEN s > 0 AND abs(s - n) / s > 0.05 THEN 1 ELSE 0 END AS is_abnormal
FROM (SELECT 'dim_user' AS t, (SELECT count(*) FROM shop_users)::DOUBLE AS s, (SELECT count(*) FROM shop_users)::DOUBLE AS n
      UNION ALL SELECT 'dim_product', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM shop_products)
      UNION ALL SELECT 'fact_order_detail', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM fact)
      UNION ALL SELECT 'fact_user_behavior', (SELECT count(*) FROM user_actions), (SELECT count(*) FROM behavior))
""",
    fact=FACT_ORDER_DETAIL_SQL, behavior=FACT_USER_BEHAVIOR_SQL,
)

DATE_COVERAGE_SQL = with_views(
    """
SELECT min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS total_rows,
       count(*) FILTER (WHERE order_date BETWEEN DATE '2026-08-31' - 30 AND DATE '2026-08-31') AS rows_last_30d,
       CAST(max(order_date) - min(order_date) AS INT) AS span_days,
       CAST(DATE '2026-08-31' - max(order_date) AS INT) AS days_since_last
FROM fact
""",
    **_FACT_VIEW,
)

DAILY_ORDER_PROFILE_SQL = with_views(
    """
SELECT order_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CASE WHEN order_date = DATE '2026-08-31' THEN '今天' WHEN order_date = DATE '2026-08-30' THEN '昨天'
            WHEN order_date >= DATE '2026-08-24' THEN '最近7天' WHEN order_date >= DATE '2026-08-01' THEN '最近30天'
            ELSE '30天前' END AS age_bucket
FROM fact GROUP BY order_date
""",
    **_FACT_VIEW,
)

STATUS_DISTRIBUTION_SQL = with_views(
    "SELECT order_status, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM fact GROUP BY ALL",
    **_FACT_VIEW,
)

TABLE_COUNTS_SQL = with_views(
    "\nUNION ALL ".join(f"SELECT 'ods' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}"
                        for t in SOURCE_COLUMNS)
    + "\nUNION ALL SELECT 'dwd', 'dim_user', count(*) FROM shop_users"
    + "\nUNION ALL SELECT 'dwd', 'dim_product', count(*) FROM shop_products"
    + "\nUNION ALL SELECT 'dwd', 'fact_order_detail', count(*) FROM fact"
    + "\nUNION ALL SELECT 'dwd', 'fact_user_behavior', count(*) FROM behavior",
    fact=FACT_ORDER_DETAIL_SQL, behavior=FACT_USER_BEHAVIOR_SQL,
)

ODS_TO_DWD_SYNC_SQL = with_views(
    """
SELECT 'dim_user' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'dim_product', count(*) FROM shop_products
UNION ALL SELECT 'fact_order_detail', count(*) FROM fact
UNION ALL SELECT 'fact_user_behavior', count(*) FROM behavior
""",
    fact=FACT_ORDER_DETAIL_SQL, behavior=FACT_USER_BEHAVIOR_SQL,
)

EMBEDDING_AUDIT_SQL = with_views(
    """
SELECT product_id, product_name, CAST(len(embedding) AS INT) AS vector_length,
       (len(embedding) = 0 OR list_bool_and(list_transform(embedding, lambda x: x = 0))) AS is_zero,
       (len(embedding) = 64 AND NOT (len(embedding) = 0 OR list_bool_and(list_transform(embedding, lambda x: x = 0))))
         AS is_expected
FROM v
""",
    v=LATEST_PRODUCT_VECTORS_SQL,
)
