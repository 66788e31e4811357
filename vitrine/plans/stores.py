"""Maintenance of the versioned stores: product vectors, document chunks, the catalogue.

Each operator returns a new DataFrame; the jobs write it as a new table
version, so a failed run leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import lit_ts, run_instant
from vitrine.operators.retention import apply_retention
from vitrine.operators.versions import latest_by_key

DOC_COLUMNS = ("doc_id", "chunk_id", "content", "embedding", "title", "author", "source_type", "tags",
               "metadata", "created_at", "updated_at", "version", "is_deleted")
VECTOR_COLUMNS = ("product_id", "product_name", "description", "embedding", "category_1", "category_2",
                  "brand", "price", "created_at")
CATALOG_COLUMNS = ("product_id", "product_name", "category_1", "category_2", "brand", "price", "stock",
                   "description", "updated_time", "last_change_seq")


def latest_doc_versions(docs: DataFrame) -> DataFrame:
    """Newest version of each (doc_id, chunk_id); deleted chunks keep their flag."""
    return latest_by_key(
        docs, ["doc_id", "chunk_id"],
        [F.col("version").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
         F.col("is_deleted").desc_nulls_last(), F.col("content").asc_nulls_last()],
    ).select(*DOC_COLUMNS)


def latest_product_vectors(vectors: DataFrame, dim: int = C.VECTOR_DIM) -> DataFrame:
    """Newest vector row per product; ties prefer a vector of the expected length."""
    expected = (F.size("embedding") == dim).cast("int")
    return latest_by_key(
        vectors, ["product_id"],
        [F.col("created_at").desc_nulls_last(), expected.desc(), F.col("product_name").asc_nulls_last(),
         F.col("description").asc_nulls_last()],
    ).select(*VECTOR_COLUMNS)


def merge_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to the catalogue snapshot: the highest ``change_seq`` per product wins.

    Redelivered changes share their seq and collapse; a delete removes the
    product; inserts and updates carry the full new image.  Changes are
    reduced to one row per product before they meet the snapshot, so the
    join is one row per product on both sides.
    """
    latest = latest_by_key(changes.dropDuplicates(["change_seq"]), ["product_id"], [F.col("change_seq").desc()])
    snap = products.select(
        "product_id", "product_name", "category_1", "category_2", "brand", "price", "stock", "description",
        "updated_time", F.lit(None).cast("bigint").alias("last_change_seq"),
    )
    changed = latest.select(
        "product_id", "op", "product_name", "category_1", "category_2", "brand", "price", "stock", "description",
        F.col("change_time").alias("updated_time"), F.col("change_seq").alias("last_change_seq"),
    )
    untouched = snap.join(changed.select("product_id"), "product_id", "left_anti")
    live = changed.where(F.col("op") != "delete").drop("op")
    return untouched.unionByName(live).select(*CATALOG_COLUMNS)


def soft_delete(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Flag every chunk of the given documents as deleted; all other columns unchanged.

    ``ids`` is a one-column DataFrame of doc ids; it is deduplicated and
    joined, so it may be as large as the store itself.
    """
    marked = ids.select(F.col(ids.columns[0]).alias("doc_id")).distinct().withColumn("_hit", F.lit(True))
    j = docs.join(marked, "doc_id", "left")
    flag = F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("is_deleted")).cast("int")
    return j.select(*[flag.alias(c) if c == "is_deleted" else F.col(c) for c in docs.columns])


def lookup_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One live chunk per requested doc id: highest version, then smallest chunk id, then newest."""
    wanted = ids.select(F.col(ids.columns[0]).alias("doc_id")).distinct()
    live = docs.where(F.col("is_deleted") == 0).join(wanted, "doc_id", "left_semi")
    return latest_by_key(
        live, ["doc_id"],
        [F.col("version").desc_nulls_last(), F.col("chunk_id").asc_nulls_last(), F.col("updated_at").desc_nulls_last()],
    ).select("doc_id", "chunk_id", "content", "title", "author", "source_type", "tags", "metadata",
             "created_at", "updated_at", "version")


def ids_frame(spark, ids: Iterable[str], name: str = "doc_id", type_: str = "string") -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], f"{name} {type_}")


def retain_search_requests(logs: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return apply_retention(logs, "requested_at", as_of, days=days)


def retain_served_recs(recs: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return apply_retention(recs, "recommend_time", as_of, days=days)


def retain_doc_chunks(docs: DataFrame, as_of=C.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    return apply_retention(docs, "created_at", as_of, months=months)


def retain_behavior_fact(behavior: DataFrame, as_of=C.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Keep events whose date plus ``months`` lies after the run instant (whole recent months)."""
    now = lit_ts(run_instant(as_of))
    return behavior.where(F.add_months("behavior_date", months).cast("timestamp") > now)


LATEST_DOC_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_id
            ORDER BY version DESC NULLS LAST, updated_at DESC NULLS LAST, is_deleted DESC NULLS LAST,
                     content ASC NULLS LAST) AS rn
  FROM doc_chunks) WHERE rn = 1
"""

LATEST_PRODUCT_VECTORS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY created_at DESC NULLS LAST, (len(embedding) = 64)::INT DESC, product_name ASC NULLS LAST,
                     description ASC NULLS LAST) AS rn
  FROM product_vectors) WHERE rn = 1
"""

MERGE_PRODUCT_CHANGES_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY change_seq DESC) AS rn
                          FROM (SELECT DISTINCT ON (change_seq) * FROM product_changes)) WHERE rn = 1)
SELECT product_id, product_name, category_1, category_2, brand, price, stock, description,
       updated_time, CAST(NULL AS BIGINT) AS last_change_seq
FROM shop_products WHERE product_id NOT IN (SELECT product_id FROM c)
UNION ALL
SELECT product_id, product_name, category_1, category_2, brand, price, stock, description,
       change_time AS updated_time, change_seq AS last_change_seq
FROM c WHERE op <> 'delete'
"""

RETAIN_SEARCH_REQUESTS_30D_SQL = """
SELECT query_id, requested_at FROM search_requests
WHERE requested_at IS NULL OR requested_at + INTERVAL 30 DAY > TIMESTAMPTZ '2026-09-01 00:00:00+00'
"""

RETAIN_SERVED_RECS_30D_SQL = """
SELECT user_id, product_id, recommend_time FROM served_recs
WHERE recommend_time IS NULL OR recommend_time + INTERVAL 30 DAY > TIMESTAMPTZ '2026-09-01 00:00:00+00'
"""

RETAIN_DOC_CHUNKS_6M_SQL = """
SELECT doc_id, chunk_id, version, created_at FROM doc_chunks
WHERE created_at IS NULL OR timezone('UTC', created_at) + INTERVAL 6 MONTH > TIMESTAMP '2026-09-01 00:00:00'
"""

SOFT_DELETE_DOCUMENTS_SQL = """
WITH ids AS (SELECT DISTINCT doc_id FROM doc_chunks WHERE length(content) = 0)
SELECT d.doc_id, d.chunk_id, d.version,
       CASE WHEN d.doc_id IN (SELECT doc_id FROM ids) THEN 1 ELSE d.is_deleted END AS is_deleted
FROM doc_chunks d
"""

LOOKUP_DOCUMENTS_SQL = """
SELECT doc_id, chunk_id, content, title, author, source_type, tags, metadata, created_at, updated_at, version
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC NULLS LAST, chunk_id ASC NULLS LAST,
                                   updated_at DESC NULLS LAST) AS rn
      FROM doc_chunks WHERE is_deleted = 0) WHERE rn = 1
"""

RETAIN_BEHAVIOR_FACT_6M_SQL = """
SELECT CAST(timezone('UTC', behavior_time) AS DATE) AS behavior_date, count(*) AS row_count
FROM (SELECT DISTINCT ON (id) * FROM user_actions)
WHERE CAST(timezone('UTC', behavior_time) AS DATE) + INTERVAL 6 MONTH > TIMESTAMP '2026-09-01 00:00:00'
GROUP BY 1
"""
