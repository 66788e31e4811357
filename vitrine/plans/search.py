"""Batch search: every logged request of a kind answered in one distributed job.

Requests are rows of the search log (``query_id``, vector and/or text, filter
columns, ``top_k``); results are ``(query_id, rank, item..., score)``.  All
retrieval goes through ``vitrine.operators.knn.blocked_top_k``, which is
exact: scores in float64, ties broken by the item key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.operators.knn import (
    PhraseScorer, VectorScorer, between_filter, blocked_top_k, eq_filter, ne_filter, overlap_filter,
)
from vitrine.plans.marts import USER_PREFERENCES_SQL
from vitrine.plans.stores import latest_doc_versions, latest_product_vectors
from vitrine.session import warehouse_dir
from vitrine.sources.sinks import checkpoint_frame

DOC_HIT_COLUMNS = ("query_id", "rank", "doc_id", "chunk_id", "title", "score")
PRODUCT_HIT_COLUMNS = ("query_id", "rank", "product_id", "product_name", "score")
RRF_WEIGHTS = C.RRF_WEIGHTS
RRF_C = C.RRF_C


def _epoch_day(col: Column) -> Column:
    return F.datediff(col, F.lit("1970-01-01").cast("date"))


# Documents ----------------------------------------------------------------------

def document_requests(requests: DataFrame, max_k: int = C.MAX_DOCUMENT_K) -> DataFrame:
    """Valid document searches: target documents, 1 <= top_k <= max_k, a non-empty vector."""
    two = F.size("date_range") == 2
    return requests.where(
        (F.col("target") == "documents") & F.col("top_k").between(1, max_k)
        & F.col("query_vector").isNotNull() & (F.size("query_vector") > 0)
    ).select(
        "query_id", "query", "query_vector", "top_k", "source_type", "tags", "date_range", "author", "rerank",
        "latency_ms", "cache_hit", "requested_at",
        F.when(two, _epoch_day(F.try_to_date(F.col("date_range")[0]))).alias("_date_lo"),
        F.when(two, _epoch_day(F.try_to_date(F.col("date_range")[1]))).alias("_date_hi"),
    )


def document_candidates(chunks: DataFrame) -> DataFrame:
    """Live newest chunk versions with their UTC creation day."""
    return latest_doc_versions(chunks).where(F.col("is_deleted") == 0).withColumn(
        "_created_day", _epoch_day(F.to_date("created_at"))
    )


DOCUMENT_FILTERS = (
    eq_filter("source_type", "source_type"),
    overlap_filter("tags", "tags"),
    between_filter("_date_lo", "_date_hi", "_created_day"),
    eq_filter("author", "author"),
)


def search_documents(requests: DataFrame, chunks: DataFrame, k_factor: int = 1,
                     max_k: int = C.MAX_DOCUMENT_K) -> DataFrame:
    """Filtered cosine top-k over live chunks for every valid document request.

    ``k_factor`` widens each request's k (the rerank step takes 2k).
    """
    reqs = document_requests(requests, max_k)
    if k_factor != 1:
        reqs = reqs.withColumn("top_k", F.col("top_k") * k_factor)
    return blocked_top_k(
        reqs, document_candidates(chunks), VectorScorer("query_vector", "embedding"),
        k="top_k", max_k=max_k * k_factor, candidate_keys=("doc_id", "chunk_id"), payload=("title",),
        query_columns=("source_type", "tags", "_date_lo", "_date_hi", "author"),
        candidate_columns=("source_type", "tags", "_created_day", "author"),
        filters=DOCUMENT_FILTERS,
    )


def rerank(hits: DataFrame, k: DataFrame, score: Column | None = None, keys=("doc_id", "chunk_id"),
           query_key: str = "query_id") -> DataFrame:
    """Re-sort candidate hits by ``score`` (default: their own score) and keep each query's k.

    ``k`` maps ``query_key`` to ``top_k``.  Ties by the item keys; rank renumbered from 1.
    """
    scored = hits.withColumn("_rerank", score if score is not None else F.col("score"))
    w = Window.partitionBy(query_key).orderBy(F.col("_rerank").desc(), *[F.col(c).asc() for c in keys])
    out = scored.join(k.select(query_key, F.col("top_k").alias("_k")), query_key)
    out = out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.col("_k"))
    return out.drop("_rerank", "_k")


def rerank_document_hits(requests: DataFrame, chunks: DataFrame, max_k: int = C.MAX_DOCUMENT_K) -> DataFrame:
    """Rerank step for requests that ask for it: 2k candidates, re-sorted, cut to k."""
    asked = requests.where(F.coalesce(F.col("rerank"), F.lit(False)))
    wide = search_documents(asked, chunks, k_factor=2, max_k=max_k)
    k = document_requests(asked, max_k).select("query_id", "top_k")
    return rerank(wide, k).select(*DOC_HIT_COLUMNS)


def search_log_rows(requests: DataFrame, hits: DataFrame, max_chars: int = C.MAX_QUERY_CHARS) -> DataFrame:
    """One query-log row per accepted document request, with its result count and filters as JSON."""
    counts = hits.groupBy("query_id").agg(F.count(F.lit(1)).cast("int").alias("result_count"))
    filters = F.to_json(F.struct("source_type", "tags", "date_range", "author"), {"ignoreNullFields": "false"})
    reqs = requests.where(
        (F.col("target") == "documents") & F.col("top_k").between(1, C.MAX_DOCUMENT_K)
        & F.col("query_vector").isNotNull() & (F.size("query_vector") > 0)
    )
    return reqs.join(counts, "query_id", "left").select(
        F.col("query_id").cast("string").alias("query_id"),
        F.substring("query", 1, max_chars).alias("query_text"),
        "query_vector",
        filters.alias("filters"),
        "top_k",
        F.coalesce("result_count", F.lit(0)).alias("result_count"),
        "latency_ms", "cache_hit",
        F.col("requested_at").alias("timestamp"),
    )


# Products --------------------------------------------------------------------------

def product_requests(requests: DataFrame, target: str = "products", max_k: int = C.MAX_PRODUCT_K) -> DataFrame:
    """Requests of ``target`` with 1 <= top_k <= max_k and the effective price bounds.

    A two-item ``price_range`` sets both bounds; otherwise ``min_price`` and
    ``max_price`` apply when non-null.
    """
    two = F.size("price_range") == 2
    return requests.where((F.col("target") == target) & F.col("top_k").between(1, max_k)).select(
        "query_id", "query", "query_vector", "search_mode", "top_k", "category_1", "category_2", "brand",
        "product_id", "exclude_same_category",
        F.when(two, F.col("price_range")[0]).otherwise(F.col("min_price")).alias("_price_lo"),
        F.when(two, F.col("price_range")[1]).otherwise(F.col("max_price")).alias("_price_hi"),
    )


def product_candidates(vectors: DataFrame) -> DataFrame:
    return latest_product_vectors(vectors).withColumn("_price", F.col("price").cast("double"))


PRODUCT_FILTERS = (
    eq_filter("category_1", "category_1"),
    eq_filter("category_2", "category_2"),
    eq_filter("brand", "brand"),
    between_filter("_price_lo", "_price_hi", "_price"),
)
_PRODUCT_QUERY_COLUMNS = ("category_1", "category_2", "brand", "_price_lo", "_price_hi")
_PRODUCT_CANDIDATE_COLUMNS = ("category_1", "category_2", "brand", "_price")


def _vector_requests(reqs: DataFrame) -> DataFrame:
    return reqs.where(F.col("query_vector").isNotNull() & (F.size("query_vector") > 0))


def _keyword_requests(reqs: DataFrame, max_chars: int = C.MAX_QUERY_CHARS) -> DataFrame:
    return reqs.where(F.col("query").isNotNull() & F.length("query").between(1, max_chars))


def vector_leg(reqs: DataFrame, candidates: DataFrame, max_k: int = C.MAX_PRODUCT_K,
               min_score: float | None = None, boost=None, query_columns=(), candidate_columns=()) -> DataFrame:
    return blocked_top_k(
        _vector_requests(reqs), candidates, VectorScorer("query_vector", "embedding"),
        max_k=max_k, candidate_keys=("product_id",), payload=("product_name",),
        query_columns=_PRODUCT_QUERY_COLUMNS + tuple(query_columns),
        candidate_columns=_PRODUCT_CANDIDATE_COLUMNS + tuple(candidate_columns),
        filters=PRODUCT_FILTERS, min_score=min_score, boost=boost,
    )


def keyword_leg(reqs: DataFrame, candidates: DataFrame, max_k: int = C.MAX_PRODUCT_K) -> DataFrame:
    return blocked_top_k(
        _keyword_requests(reqs), candidates, PhraseScorer("query", ("product_name", "description")),
        max_k=max_k, candidate_keys=("product_id",), payload=("product_name",),
        query_columns=_PRODUCT_QUERY_COLUMNS, candidate_columns=_PRODUCT_CANDIDATE_COLUMNS,
        filters=PRODUCT_FILTERS,
        # A text is scanned once for all phrases of a cell, so cells take more queries and fewer texts.
        max_queries_per_cell=16384, max_candidates_per_cell=32768,
    )


def search_products_vector(requests: DataFrame, vectors: DataFrame, min_score: float | None = None) -> DataFrame:
    """Filtered cosine top-k over the newest product vectors, whatever the request's mode."""
    return vector_leg(product_requests(requests), product_candidates(vectors), min_score=min_score)


def search_threshold(requests: DataFrame, vectors: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Vector product search keeping only hits with score > ``min_score`` before the cut."""
    return search_products_vector(requests, vectors, min_score=min_score)


def search_products_dot(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Unfiltered top-k by raw inner product over vectors of the query's length."""
    reqs = _vector_requests(product_requests(requests))
    return blocked_top_k(
        reqs, latest_product_vectors(vectors), VectorScorer("query_vector", "embedding", metric="dot"),
        max_k=C.MAX_PRODUCT_K, candidate_keys=("product_id",), payload=("product_name",),
    )


def search_products_keyword(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Case-insensitive phrase match on name or description, filtered as the vector leg."""
    return keyword_leg(product_requests(requests), product_candidates(vectors))


def fuse(vector_hits: DataFrame, keyword_hits: DataFrame, k: DataFrame,
         weights: tuple[float, float] = RRF_WEIGHTS, c: int = RRF_C) -> DataFrame:
    """Weighted reciprocal rank fusion: ``w_v/(vector_rank+c) + w_k/(keyword_rank+c)``, top k per query."""
    v = vector_hits.select("query_id", "product_id", F.col("product_name").alias("_vn"),
                           F.col("rank").alias("vector_rank"))
    kw = keyword_hits.select("query_id", "product_id", F.col("product_name").alias("_kn"),
                             F.col("rank").alias("keyword_rank"))
    both = v.join(kw, ["query_id", "product_id"], "full_outer")
    score = (F.coalesce(weights[0] / (F.col("vector_rank") + c), F.lit(0.0))
             + F.coalesce(weights[1] / (F.col("keyword_rank") + c), F.lit(0.0)))
    w = Window.partitionBy("query_id").orderBy(
        F.col("score").desc(), F.col("vector_rank").asc_nulls_last(), F.col("keyword_rank").asc_nulls_last(),
        F.col("product_id").asc(),
    )
    out = both.withColumn("score", score.cast("double")).join(
        k.select("query_id", F.col("top_k").alias("_k")), "query_id"
    )
    out = out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.col("_k"))
    return out.select(
        "query_id", "rank", "product_id", F.coalesce("_vn", "_kn").alias("product_name"), "score",
        F.col("vector_rank").cast("int").alias("vector_rank"), F.col("keyword_rank").cast("int").alias("keyword_rank"),
        F.lit("hybrid").alias("match_reason"),
    )


def hybrid_leg(reqs: DataFrame, candidates: DataFrame) -> DataFrame:
    both = _keyword_requests(_vector_requests(reqs))
    wide = both.withColumn("top_k", F.col("top_k") * 2)
    v = vector_leg(wide, candidates, max_k=2 * C.MAX_PRODUCT_K)
    kw = keyword_leg(wide, candidates, max_k=2 * C.MAX_PRODUCT_K)
    return fuse(v, kw, both.select("query_id", "top_k"))


def search_products_hybrid(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Hybrid product search over requests valid for both legs."""
    return hybrid_leg(product_requests(requests), product_candidates(vectors))


def _merge_legs(vec: DataFrame, kw: DataFrame, modes: DataFrame,
                weights: tuple[float, float] = RRF_WEIGHTS, c: int = RRF_C) -> DataFrame:
    """Final rows of every mode from one pass over both legs' hits.

    A vector request has only vector hits and keeps their score, a keyword
    request only keyword hits, a hybrid request gets the fused score.  One
    ordering serves all three: score, then vector rank, then keyword rank,
    then product id (for a single leg this is that leg's own order).
    """
    v = vec.select("query_id", "product_id", F.col("product_name").alias("_vn"), F.col("rank").alias("_vr"),
                   F.col("score").alias("_vs"))
    k = kw.select("query_id", "product_id", F.col("product_name").alias("_kn"), F.col("rank").alias("_kr"),
                  F.col("score").alias("_ks"))
    both = v.join(k, ["query_id", "product_id"], "full_outer").join(modes, "query_id")
    rrf = (F.coalesce(weights[0] / (F.col("_vr") + c), F.lit(0.0))
           + F.coalesce(weights[1] / (F.col("_kr") + c), F.lit(0.0)))
    score = (F.when(F.col("_mode") == "vector", F.col("_vs"))
             .when(F.col("_mode") == "keyword", F.col("_ks"))
             .otherwise(rrf)).cast("double")
    w = Window.partitionBy("query_id").orderBy(
        F.col("score").desc(), F.col("_vr").asc_nulls_last(), F.col("_kr").asc_nulls_last(), F.col("product_id"))
    out = both.withColumn("score", score).withColumn("rank", F.row_number().over(w).cast("int"))
    return out.where(F.col("rank") <= F.col("top_k")).select(
        "query_id", "rank", "product_id", F.coalesce("_vn", "_kn").alias("product_name"), "score",
        F.col("_mode").alias("match_reason"),
    )


def product_search_batch(requests: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer each product request in its mode (null = vector); returns ``(hits, rejected)``.

    ``rejected`` lists requests that get no answer: ``query_id, reason``.
    """
    mode = F.coalesce(F.col("search_mode"), F.lit("vector"))
    products = requests.where(F.col("target") == "products").withColumn("_mode", mode)
    reqs = product_requests(products.drop("_mode")).withColumn("_mode", mode)
    cands = product_candidates(vectors)
    # One vector join and one keyword join serve all modes: hybrid requests (valid for
    # both legs) ask each leg for twice their k, the others for their own k.
    hybrid = _keyword_requests(_vector_requests(reqs.where(F.col("_mode") == "hybrid")))
    wide = hybrid.withColumn("top_k", F.col("top_k") * 2)
    vec_all = vector_leg(reqs.where(F.col("_mode") == "vector").unionByName(wide), cands,
                         max_k=2 * C.MAX_PRODUCT_K)
    kw_all = keyword_leg(reqs.where(F.col("_mode") == "keyword").unionByName(wide), cands,
                         max_k=2 * C.MAX_PRODUCT_K)
    modes = reqs.select("query_id", "top_k", "_mode")
    hits = _merge_legs(vec_all, kw_all, modes)

    has_vec = F.col("query_vector").isNotNull() & (F.size("query_vector") > 0)
    has_text = F.col("query").isNotNull() & F.length("query").between(1, C.MAX_QUERY_CHARS)
    reason = (
        F.when(~F.col("_mode").isin("vector", "keyword", "hybrid"), F.lit("unknown_mode"))
        .when(F.col("top_k").isNull() | ~F.col("top_k").between(1, C.MAX_PRODUCT_K), F.lit("top_k_out_of_range"))
        .when(F.col("_mode").isin("vector", "hybrid") & ~has_vec, F.lit("missing_query_vector"))
        .when(F.col("_mode").isin("keyword", "hybrid") & ~has_text, F.lit("bad_query_text"))
    )
    rejected = products.select("query_id", "_mode", reason.alias("reason")).where(F.col("reason").isNotNull())
    return hits, rejected.withColumnRenamed("_mode", "search_mode")


def personal_boost(boost: float = 1.5):
    """Multiply scores by ``boost`` when the candidate's category is one the user prefers."""

    def factors(q, c):
        import numpy as np

        if not q["_preferred"]:
            return None
        return np.where(c.one_of("category_1", q["_preferred"]), boost, 1.0)

    return factors


def search_personalized(requests: DataFrame, callers: DataFrame, vectors: DataFrame, preferences: DataFrame,
                        boost: float = 1.5) -> DataFrame:
    """Vector product search where items in the searching user's preferred categories score ``boost`` times.

    ``callers`` is ``query_id, user_id`` and ``preferences`` is ``user_id, prefer_category`` (as
    ``user_preferences`` gives it). Searches of unknown users and of users without preferences get no boost.
    """
    users = callers.groupBy("query_id").agg(F.min("user_id").alias("user_id"))
    prefs = preferences.select("user_id", F.col("prefer_category").alias("_preferred"))
    reqs = product_requests(requests).join(users.join(prefs, "user_id").drop("user_id"), "query_id", "left")
    return vector_leg(reqs, product_candidates(vectors), boost=personal_boost(boost), query_columns=("_preferred",))


# Similar items ----------------------------------------------------------------------

def similar_products(requests: DataFrame, vectors: DataFrame, max_k: int = C.MAX_SIMILAR_K) -> DataFrame:
    """Cosine neighbours of each request's seed product, never the seed itself.

    With ``exclude_same_category`` true, items sharing both category levels
    with the seed are dropped.
    """
    latest = latest_product_vectors(vectors)
    seeds = latest.select(
        "product_id", F.col("embedding").alias("query_vector"),
        F.col("category_1").alias("_seed_c1"), F.col("category_2").alias("_seed_c2"),
    )
    reqs = product_requests(requests, target="similar", max_k=max_k).where(F.col("product_id").isNotNull())
    reqs = reqs.drop("query_vector").join(seeds, "product_id").withColumn(
        "_exclude", F.coalesce("exclude_same_category", F.lit(False))
    ).withColumnRenamed("product_id", "_seed")
    return blocked_top_k(
        reqs, latest, VectorScorer("query_vector", "embedding"),
        max_k=max_k, candidate_keys=("product_id",), payload=("product_name",),
        query_columns=("_seed", "_exclude", "_seed_c1", "_seed_c2"),
        candidate_columns=("category_1", "category_2"),
        filters=(ne_filter("_seed", "product_id"), _same_pair_filter),
    )


def _same_pair_filter(q, c):
    """Drops items whose two category levels both equal the seed's, when the request asks for it."""
    if not q["_exclude"]:
        return None
    return ~(c.equal("category_1", q["_seed_c1"]) & c.equal("category_2", q["_seed_c2"]))


# Statements over the same tables -----------------------------------------------------

_COSINE = """CASE WHEN len(q) = len(e) AND len(q) > 0
          AND list_dot_product(CAST(q AS DOUBLE[]), CAST(q AS DOUBLE[])) > 0
          AND list_dot_product(CAST(e AS DOUBLE[]), CAST(e AS DOUBLE[])) > 0
     THEN list_dot_product(CAST(q AS DOUBLE[]), CAST(e AS DOUBLE[]))
          / (sqrt(list_dot_product(CAST(q AS DOUBLE[]), CAST(q AS DOUBLE[])))
             * sqrt(list_dot_product(CAST(e AS DOUBLE[]), CAST(e AS DOUBLE[])))) END"""

_LATEST_DOCS = """
SELECT * FROM doc_chunks
QUALIFY row_number() OVER (PARTITION BY doc_id, chunk_id
                           ORDER BY version DESC NULLS LAST, updated_at DESC NULLS LAST,
                                    is_deleted DESC NULLS LAST, content ASC NULLS LAST) = 1
"""

_LATEST_VECTORS = """
SELECT * FROM product_vectors
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY created_at DESC NULLS LAST, (len(embedding) = 64)::INT DESC,
                                    product_name ASC NULLS LAST, description ASC NULLS LAST) = 1
"""

SEARCH_DOCUMENTS_SQL = f"""
WITH d AS ({_LATEST_DOCS}),
r AS (SELECT * FROM search_requests
      WHERE target = 'documents' AND top_k BETWEEN 1 AND 100 AND query_vector IS NOT NULL AND len(query_vector) > 0),
p AS (SELECT r.query_id, r.top_k, d.doc_id, d.chunk_id, d.title,
             (SELECT {_COSINE} FROM (SELECT r.query_vector AS q, d.embedding AS e)) AS score
      FROM r JOIN d ON d.is_deleted = 0
       AND (r.source_type IS NULL OR r.source_type = '' OR d.source_type = r.source_type)
       AND (r.tags IS NULL OR len(r.tags) = 0 OR len(list_intersect(r.tags, d.tags)) > 0)
       AND (r.date_range IS NULL OR len(r.date_range) <> 2
            OR CAST(d.created_at AS DATE) BETWEEN CAST(r.date_range[1] AS DATE) AND CAST(r.date_range[2] AS DATE))
       AND (r.author IS NULL OR r.author = '' OR d.author = r.author))
SELECT query_id, rank, doc_id, chunk_id, title, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id, chunk_id) AS INT) AS rank
  FROM p WHERE score IS NOT NULL AND NOT isnan(score)) WHERE rank <= top_k
"""

RERANK_DOCUMENT_HITS_SQL = f"""
SELECT s.* FROM ({SEARCH_DOCUMENTS_SQL}) s JOIN search_requests r USING (query_id) WHERE r.rerank
"""

SEARCH_LOG_ROWS_SQL = f"""
WITH h AS ({SEARCH_DOCUMENTS_SQL})
SELECT CAST(r.query_id AS VARCHAR) AS query_id, substring(r.query, 1, 500) AS query_text, r.query_vector,
       to_json({{'source_type': r.source_type, 'tags': r.tags, 'date_range': r.date_range, 'author': r.author}})::VARCHAR
         AS filters,
       r.top_k, CAST((SELECT count(*) FROM h WHERE h.query_id = r.query_id) AS INT) AS result_count,
       r.latency_ms, r.cache_hit, r.requested_at AS timestamp
FROM search_requests r
WHERE target = 'documents' AND top_k BETWEEN 1 AND 100 AND query_vector IS NOT NULL AND len(query_vector) > 0
"""

_PRODUCT_REQ = """
SELECT *, CASE WHEN len(price_range) = 2 THEN price_range[1] ELSE min_price END AS lo,
          CASE WHEN len(price_range) = 2 THEN price_range[2] ELSE max_price END AS hi
FROM search_requests WHERE target = 'products' AND top_k BETWEEN 1 AND 50
"""

_PRODUCT_FILTER_SQL = """
       (r.category_1 IS NULL OR r.category_1 = '' OR v.category_1 = r.category_1)
   AND (r.category_2 IS NULL OR r.category_2 = '' OR v.category_2 = r.category_2)
   AND (r.brand IS NULL OR r.brand = '' OR v.brand = r.brand)
   AND (r.lo IS NULL OR CAST(v.price AS DOUBLE) >= r.lo)
   AND (r.hi IS NULL OR CAST(v.price AS DOUBLE) <= r.hi)"""


_BOTH_LEGS = "query_vector IS NOT NULL AND len(query_vector) > 0 AND query IS NOT NULL AND length(query) BETWEEN 1 AND 500"


def _vector_sql(k_expr: str = "top_k", min_score: float | None = None, req_where: str = "true") -> str:
    extra = "" if min_score is None else f" AND score > {min_score}"
    return f"""
WITH v AS ({_LATEST_VECTORS}),
r AS (SELECT * FROM ({_PRODUCT_REQ}) WHERE {req_where}),
p AS (SELECT r.query_id, r.top_k, v.product_id, v.product_name,
             (SELECT {_COSINE} FROM (SELECT r.query_vector AS q, v.embedding AS e)) AS score
      FROM r JOIN v ON {_PRODUCT_FILTER_SQL}
      WHERE r.query_vector IS NOT NULL AND len(r.query_vector) > 0)
SELECT query_id, rank, product_id, product_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id) AS INT) AS rank
  FROM p WHERE score IS NOT NULL AND NOT isnan(score){extra}) WHERE rank <= {k_expr}
"""


SEARCH_PRODUCTS_VECTOR_SQL = _vector_sql()
SEARCH_THRESHOLD_SQL = _vector_sql(min_score=0.5)

SEARCH_PERSONALIZED_SQL = f"""
WITH v AS ({_LATEST_VECTORS}),
r AS ({_PRODUCT_REQ}),
u AS (SELECT c.query_id, f.prefer_category FROM (SELECT query_id, min(user_id) AS user_id FROM search_callers GROUP BY query_id) c
      JOIN ({USER_PREFERENCES_SQL}) f USING (user_id)),
p AS (SELECT r.query_id, r.top_k, v.product_id, v.product_name,
             (SELECT {_COSINE} FROM (SELECT r.query_vector AS q, v.embedding AS e))
             * CASE WHEN list_contains(u.prefer_category, v.category_1) THEN 1.5 ELSE 1 END AS score
      FROM r JOIN v ON {_PRODUCT_FILTER_SQL} LEFT JOIN u ON u.query_id = r.query_id
      WHERE r.query_vector IS NOT NULL AND len(r.query_vector) > 0)
SELECT query_id, rank, product_id, product_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id) AS INT) AS rank
  FROM p WHERE score IS NOT NULL AND NOT isnan(score)) WHERE rank <= top_k
"""

SEARCH_PRODUCTS_DOT_SQL = f"""
WITH v AS ({_LATEST_VECTORS}),
r AS ({_PRODUCT_REQ}),
p AS (SELECT r.query_id, r.top_k, v.product_id, v.product_name,
             list_dot_product(CAST(r.query_vector AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) AS score
      FROM r JOIN v ON len(v.embedding) = len(r.query_vector)
      WHERE r.query_vector IS NOT NULL AND len(r.query_vector) > 0)
SELECT query_id, rank, product_id, product_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id) AS INT) AS rank
  FROM p) WHERE rank <= top_k
"""

def _keyword_sql(k_expr: str = "top_k", req_where: str = "true") -> str:
    return f"""
WITH v AS ({_LATEST_VECTORS}),
r AS (SELECT * FROM ({_PRODUCT_REQ}) WHERE {req_where}),
p AS (SELECT r.query_id, r.top_k, v.product_id, v.product_name,
             least(len(list_filter(regexp_split_to_array(r.query, '\\s+'), lambda t: t <> '')) / 10.0, 1.0) AS score
      FROM r JOIN v ON {_PRODUCT_FILTER_SQL}
       AND (contains(lower(v.product_name), lower(r.query)) OR contains(lower(v.description), lower(r.query)))
      WHERE r.query IS NOT NULL AND length(r.query) BETWEEN 1 AND 500)
SELECT query_id, rank, product_id, product_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY product_id) AS INT) AS rank FROM p)
WHERE rank <= {k_expr}
"""


SEARCH_PRODUCTS_KEYWORD_SQL = _keyword_sql()

SEARCH_PRODUCTS_HYBRID_SQL = f"""
WITH vr AS ({_vector_sql("2 * top_k", req_where=_BOTH_LEGS)}),
kr AS ({_keyword_sql("2 * top_k", req_where=_BOTH_LEGS)}),
f AS (SELECT coalesce(vr.query_id, kr.query_id) AS query_id, coalesce(vr.product_id, kr.product_id) AS product_id,
             coalesce(vr.product_name, kr.product_name) AS product_name, vr.rank AS vector_rank, kr.rank AS keyword_rank,
             coalesce(0.7 / (vr.rank + 60), 0) + coalesce(0.3 / (kr.rank + 60), 0) AS score
      FROM vr FULL JOIN kr ON vr.query_id = kr.query_id AND vr.product_id = kr.product_id)
SELECT query_id, rank, product_id, product_name, score, vector_rank, keyword_rank, 'hybrid' AS match_reason FROM (
  SELECT f.*, r.top_k, CAST(row_number() OVER (PARTITION BY f.query_id ORDER BY score DESC, vector_rank ASC NULLS LAST,
                                                  keyword_rank ASC NULLS LAST, f.product_id) AS INT) AS rank
  FROM f JOIN search_requests r USING (query_id)) WHERE rank <= top_k
"""

PRODUCT_SEARCH_BATCH_SQL = f"""
SELECT v.*, 'vector' AS match_reason FROM ({_vector_sql()}) v JOIN search_requests r USING (query_id)
WHERE coalesce(r.search_mode, 'vector') = 'vector'
UNION ALL
SELECT kw.*, 'keyword' AS match_reason FROM ({_keyword_sql()}) kw JOIN search_requests r USING (query_id)
WHERE r.search_mode = 'keyword'
UNION ALL
SELECT h.query_id, h.rank, h.product_id, h.product_name, h.score, h.match_reason
FROM ({SEARCH_PRODUCTS_HYBRID_SQL}) h JOIN search_requests r USING (query_id) WHERE r.search_mode = 'hybrid'
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH v AS ({_LATEST_VECTORS}),
r AS (SELECT * FROM search_requests WHERE target = 'similar' AND top_k BETWEEN 1 AND 20 AND product_id IS NOT NULL),
p AS (SELECT r.query_id, r.top_k, v.product_id, v.product_name,
             (SELECT {_COSINE} FROM (SELECT s.embedding AS q, v.embedding AS e)) AS score
      FROM r JOIN v s ON s.product_id = r.product_id
      JOIN v ON v.product_id <> s.product_id
       AND NOT (coalesce(r.exclude_same_category, false)
                AND v.category_1 = s.category_1 AND v.category_2 = s.category_2))
SELECT query_id, rank, product_id, product_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id) AS INT) AS rank
  FROM p WHERE score IS NOT NULL AND NOT isnan(score)) WHERE rank <= top_k
"""


# Approximate search through an inverted-file index -------------------------------------

def ann_index(vectors: DataFrame, n_lists: int = 32, persist=None):
    """IVF index over the newest product vectors: ``(centroids, assignment)``.

    ``assignment`` is ``product_id, list_id, centroid_score``.
    """
    from vitrine.operators.ivf import build_ivf

    return build_ivf(latest_product_vectors(vectors), "product_id", "embedding", C.VECTOR_DIM, n_lists,
                     persist=persist)


def ann_search(requests: DataFrame, vectors: DataFrame, centroids, assignment: DataFrame,
               n_probe: int = 24, max_members: int = 32768) -> DataFrame:
    """Unfiltered cosine top-k over the members of each query's ``n_probe`` nearest lists, scored exactly.

    The nearest lists fill the top k first; of the others only those are read that can still change it.
    """
    from vitrine.operators.ivf import Cells, open_cells, probe_cells

    cells = Cells(assignment, len(centroids), max_members)
    reqs = _vector_requests(product_requests(requests)).select("query_id", "query_vector", "top_k")
    reqs = probe_cells(reqs, "query_vector", "top_k", centroids, cells, n_probe)
    members = latest_product_vectors(vectors).join(assignment.select("product_id", "list_id"), "product_id")
    members = members.withColumn("_list_cell", cells.cell_of("product_id"))

    def top(asked: DataFrame, visited: str) -> DataFrame:
        return blocked_top_k(
            asked, members, VectorScorer("query_vector", "embedding"), max_k=C.MAX_PRODUCT_K,
            candidate_keys=("product_id",), payload=("product_name",),
            candidate_cell=F.col("_list_cell"), query_cells=F.col(visited))

    near = checkpoint_frame(top(reqs, "_near"), warehouse_dir(requests.sparkSession), f"ann_near_{uuid.uuid4().hex}")
    far = top(open_cells(reqs, near, "query_id", "top_k"), "_open")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "product_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(best))
            .join(reqs.select("query_id", "top_k"), "query_id").where(F.col("rank") <= F.col("top_k")).drop("top_k"))


def zero_result_searches(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Per request day: accepted document searches, those with no hit, and their share."""
    counts = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("_hits"))
    reqs = document_requests(requests).select("query_id", F.to_date("requested_at").alias("query_date"))
    per = reqs.join(counts, "query_id", "left")
    return per.groupBy("query_date").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.count_if(F.col("_hits").isNull()).alias("zero_result_count"),
    ).withColumn("zero_result_rate", F.col("zero_result_count") / F.col("search_count"))


ZERO_RESULT_SEARCHES_SQL = f"""
WITH h AS ({SEARCH_DOCUMENTS_SQL}),
r AS (SELECT query_id, CAST(timezone('UTC', requested_at) AS DATE) AS query_date FROM search_requests
      WHERE target = 'documents' AND top_k BETWEEN 1 AND 100 AND query_vector IS NOT NULL AND len(query_vector) > 0)
SELECT query_date, count(*) AS search_count,
       count(*) FILTER (WHERE query_id NOT IN (SELECT query_id FROM h)) AS zero_result_count,
       count(*) FILTER (WHERE query_id NOT IN (SELECT query_id FROM h)) / count(*) AS zero_result_rate
FROM r GROUP BY query_date
"""


def search_click_quality(requests: DataFrame, callers: DataFrame, hits: DataFrame, behavior: DataFrame,
                         minutes: int = 30) -> DataFrame:
    """Per request day and search mode: the share of searches with a clicked product, and its mean reciprocal rank.

    A product counts as clicked when the searching user clicks it within ``minutes`` after the search.
    """
    known = requests.select("query_id", "requested_at").join(
        callers.where(F.col("user_id").isNotNull()).select("query_id", "user_id"), "query_id")
    shown = hits.select("query_id", "match_reason", "rank", "product_id").join(known, "query_id")
    clicks = behavior.where(F.col("behavior_type") == C.CLICK).select(
        F.col("user_id").alias("_user"), F.col("product_id").alias("_product"), "behavior_time")
    clicked = shown.join(
        clicks, (F.col("user_id") == F.col("_user")) & (F.col("product_id") == F.col("_product"))
        & (F.col("behavior_time") >= F.col("requested_at"))
        & (F.col("behavior_time") < F.col("requested_at") + F.make_interval(mins=F.lit(minutes))), "left_semi",
    ).groupBy("query_id").agg(F.min("rank").alias("_first"))
    searches = shown.groupBy("query_id", "match_reason").agg(F.to_date(F.min("requested_at")).alias("dt"))
    return searches.join(clicked, "query_id", "left").groupBy("dt", "match_reason").agg(
        F.count("*").alias("search_count"), F.count("_first").alias("clicked_count"),
        F.avg(F.coalesce(1 / F.col("_first"), F.lit(0.0))).alias("mean_reciprocal_rank"),
    ).select("dt", "match_reason", "search_count", "clicked_count",
             (F.col("clicked_count") / F.col("search_count")).alias("click_rate"), "mean_reciprocal_rank")


SEARCH_CLICK_QUALITY_SQL = f"""
WITH hits AS ({PRODUCT_SEARCH_BATCH_SQL}),
shown AS (SELECT h.query_id, h.match_reason, h.rank, timezone('UTC', r.requested_at)::DATE AS dt,
                 EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = c.user_id AND a.product_id = h.product_id
                           AND a.behavior_type = 'click' AND a.behavior_time >= r.requested_at
                           AND a.behavior_time < r.requested_at + INTERVAL 30 MINUTE) AS clicked
          FROM hits h JOIN search_requests r USING (query_id) JOIN search_callers c USING (query_id) WHERE c.user_id IS NOT NULL),
searches AS (SELECT query_id, match_reason, dt, min(rank) FILTER (clicked) AS first FROM shown GROUP BY ALL)
SELECT dt, match_reason, count(*) AS search_count, count(first) AS clicked_count, count(first) / count(*) AS click_rate,
       avg(coalesce(1 / first, 0)) AS mean_reciprocal_rank
FROM searches GROUP BY dt, match_reason
"""
