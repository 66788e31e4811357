"""Embedding jobs: passages, queries through a cache, product texts, orders, and vector drift.

Encoding runs in an Arrow-batched pandas UDF (``vitrine.functions.encoders``);
everything around it (text building, cache joins, upserts, pair metrics) is
plain DataFrame work.  Distinct texts are embedded once: a hot query text
costs one encoding however often it is asked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import is_paid, lit_ts, run_instant
from vitrine.functions.encoders import DEFAULT_ENCODER, embed_passages, embed_queries
from vitrine.functions.vectors import cosine_distance, cosine_similarity, dot, euclidean
from vitrine.operators.retention import apply_retention
from vitrine.plans.detail import DIM_PRODUCT_SQL
from vitrine.plans.stores import VECTOR_COLUMNS

CACHE_COLUMNS = ("text_hash", "embedding", "cached_at")
CACHE_TTL_SECONDS = 3600

# Intent labels of an order, with the prototype sentence each is recognised by:
# everyday purchase, gift, and promotion stock-up.
ORDER_INTENTS = (
    ("daily", "日常 生活 用品 家用 必备 实用"),
    ("gift", "礼物 礼盒 送礼 节日 生日 惊喜"),
    ("promotion", "促销 特价 优惠 折扣 囤货 大促"),
)


def passage_vectors(df: DataFrame, text_col: str, encoder=DEFAULT_ENCODER, out_col: str = "embedding") -> DataFrame:
    """Add a passage vector of ``text_col``; each distinct text is encoded once."""
    texts = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    vecs = embed_passages(texts, "_text", encoder, out_col="_vec")
    return df.join(vecs, df[text_col].eqNullSafe(vecs["_text"]), "left").drop("_text").withColumnRenamed(
        "_vec", out_col
    )


def query_vectors(df: DataFrame, text_col: str, encoder=DEFAULT_ENCODER, out_col: str = "query_embedding") -> DataFrame:
    """Add a query vector (retrieval instruction + text); each distinct text is encoded once."""
    texts = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    vecs = embed_queries(texts, "_text", encoder, out_col="_vec")
    return df.join(vecs, df[text_col].eqNullSafe(vecs["_text"]), "left").drop("_text").withColumnRenamed(
        "_vec", out_col
    )


def embed_cached(requests: DataFrame, cache: DataFrame | None, text_col: str = "query", encoder=DEFAULT_ENCODER,
                 now: _dt.datetime | None = None, ttl_seconds: int = CACHE_TTL_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Query vectors through a cache keyed by ``md5(text)``; returns ``(rows, new_cache)``.

    Entries older than ``ttl_seconds`` at ``now`` are expired: they neither
    answer nor survive into ``new_cache``.  Only distinct texts missing from
    the live cache are encoded.  Each row gets ``text_hash``,
    ``query_embedding`` and ``cache_hit`` (1 when the live cache answered).
    """
    now_col = lit_ts(now or run_instant(C.DEFAULT_AS_OF))
    spark = requests.sparkSession
    if cache is None:
        cache = spark.createDataFrame([], "text_hash string, embedding array<float>, cached_at timestamp")
    live = cache.where(F.col("cached_at") > now_col - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")).select(
        *CACHE_COLUMNS
    )
    live = live.withColumn("_rn", F.row_number().over(
        Window.partitionBy("text_hash").orderBy(F.col("cached_at").desc()))).where("_rn = 1").drop("_rn")
    rows = requests.where(F.col(text_col).isNotNull()).withColumn("text_hash", F.md5(F.col(text_col)))
    texts = rows.select("text_hash", F.col(text_col).alias("_text")).dropDuplicates(["text_hash"])
    misses = texts.join(live.select("text_hash"), "text_hash", "left_anti")
    fresh = embed_queries(misses, "_text", encoder, out_col="embedding").select(
        "text_hash", "embedding", now_col.alias("cached_at")
    )
    answers = live.withColumn("cache_hit", F.lit(1)).unionByName(fresh.withColumn("cache_hit", F.lit(0)))
    out = rows.join(answers.select("text_hash", F.col("embedding").alias("query_embedding"), "cache_hit"),
                    "text_hash", "left")
    new_cache = live.unionByName(fresh)
    return out, new_cache


def product_text(products: DataFrame) -> DataFrame:
    """Name, categories, brand and description joined by single spaces ('' for missing, no trimming)."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("product_name", "category_1", "category_2", "brand",
                                                         "description")]
    return products.withColumn("product_text", F.concat_ws(" ", *parts))


def vectorize_products(products: DataFrame, encoder=DEFAULT_ENCODER, load_time=None) -> DataFrame:
    """The whole product vector table rebuilt from the catalogue (``product_text`` kept for checking)."""
    t = lit_ts(load_time or run_instant(C.DEFAULT_AS_OF))
    df = product_text(products)
    df = embed_passages(df, "product_text", encoder)
    return df.select(
        "product_id", "product_text", "product_name", "description", "embedding", "category_1", "category_2",
        "brand", F.col("price").cast("decimal(10,2)").alias("price"), t.alias("created_at"),
    )


def vectorize_selected(products: DataFrame, ids: DataFrame, vectors: DataFrame, encoder=DEFAULT_ENCODER,
                       load_time=None) -> tuple[DataFrame, DataFrame]:
    """Embed the chosen products and upsert them by id; returns ``(report, new_vectors)``.

    ``ids`` has a ``product_id`` column (repeats allowed).  The report is one
    row ``requested, succeeded, failed`` over distinct ids.
    """
    t = lit_ts(load_time or run_instant(C.DEFAULT_AS_OF))
    wanted = ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    found = products.join(wanted, "product_id", "left_semi")
    text = F.concat_ws(" ", F.coalesce("product_name", F.lit("")), F.coalesce("description", F.lit("")))
    fresh = embed_passages(found.withColumn("_text", text), "_text", encoder).select(
        "product_id", "product_name", F.coalesce("description", F.lit("")).alias("description"), "embedding",
        "category_1", "category_2", F.coalesce("brand", F.lit("")).alias("brand"),
        F.col("price").cast("decimal(10,2)").alias("price"), t.alias("created_at"),
    )
    kept = vectors.join(found.select("product_id"), "product_id", "left_anti").select(*VECTOR_COLUMNS)
    new_vectors = kept.unionByName(fresh.select(*VECTOR_COLUMNS))
    report = wanted.join(found.select("product_id", F.lit(1).alias("_found")), "product_id", "left").agg(
        F.count(F.lit(1)).alias("requested"), F.count("_found").alias("succeeded"),
    ).withColumn("failed", F.col("requested") - F.col("succeeded"))
    return report, new_vectors


def vector_pair_scores(chunks: DataFrame) -> DataFrame:
    """Cosine similarity and distance, dot and Euclidean distance between versions v and v+1 of each chunk."""
    a = chunks.select("doc_id", "chunk_id", F.col("version").alias("version_from"), F.col("embedding").alias("_a"))
    b = chunks.select("doc_id", "chunk_id", (F.col("version") - 1).alias("version_from"),
                      F.col("version").alias("version_to"), F.col("embedding").alias("_b"))
    pairs = a.join(b, ["doc_id", "chunk_id", "version_from"])
    return pairs.select(
        "doc_id", "chunk_id", "version_from", "version_to",
        cosine_similarity("_a", "_b").alias("cosine_similarity"),
        cosine_distance("_a", "_b").alias("cosine_distance"),
        dot("_a", "_b").alias("dot"),
        euclidean("_a", "_b").alias("euclidean"),
    )


def semantic_orders(fact: DataFrame, products: DataFrame, encoder=DEFAULT_ENCODER,
                    intents=ORDER_INTENTS) -> DataFrame:
    """Each order's text (its distinct product names, sorted), its passage vector and nearest intent.

    The intent prototypes are a handful of constant sentences, encoded on the
    driver and inlined as literal arrays; the nearest one is picked with JVM
    vector expressions.
    """
    names = fact.select("order_id", "user_id", "order_date", "product_id").join(
        products.select("product_id", "product_name"), "product_id"
    )
    orders = names.groupBy("order_id", "user_id", "order_date").agg(
        F.array_join(F.array_sort(F.collect_set("product_name")), " ").alias("order_text")
    )
    return _with_intent(orders, encoder, intents)


def order_semantics(fact: DataFrame, products: DataFrame, as_of=C.DEFAULT_AS_OF, months: int = 6, load_time=None,
                    encoder=DEFAULT_ENCODER, intents=ORDER_INTENTS) -> DataFrame:
    """Rows of the order-semantics table: text, vector and intent of each order of the last ``months`` months.

    An order whose products are all unknown has an empty text. A text without letters or digits has an
    empty vector and the first intent.
    """
    recent = apply_retention(fact.select("order_id", "user_id", "order_date", "product_id"), "order_date", as_of, months=months)
    orders = recent.join(products.select("product_id", "product_name"), "product_id", "left").groupBy("order_id").agg(
        F.max("user_id").alias("user_id"), F.max("order_date").alias("order_date"),
        F.array_join(F.array_sort(F.collect_set("product_name")), " ").alias("order_text"))
    said = F.col("order_text").rlike(r"[\p{L}\p{N}]")
    return _with_intent(orders, encoder, intents).select(
        "order_id", "user_id", "order_text",
        F.when(said, F.col("order_embedding")).otherwise(F.array().cast("array<float>")).alias("embedding"),
        F.when(said, F.col("intent")).otherwise(F.lit(intents[0][0])).alias("intent_label"),
        "order_date", lit_ts(load_time or run_instant(as_of)).alias("created_at"))


def _with_intent(orders: DataFrame, encoder, intents) -> DataFrame:
    orders = embed_passages(orders, "order_text", encoder, out_col="order_embedding")
    labels = [name for name, _ in intents]
    protos = encoder.encode([text for _, text in intents])
    scores = [
        cosine_similarity("order_embedding", F.array(*[F.lit(float(x)).cast("float") for x in vec]))
        for vec in protos
    ]
    best = F.greatest(*scores)
    intent = None
    for label, sc in zip(labels, scores):
        intent = F.when(sc == best, label) if intent is None else intent.when(sc == best, label)
    return orders.select("order_id", "user_id", "order_date", "order_text", "order_embedding",
                         intent.alias("intent"), best.alias("intent_score"))


def profile_recommend(profiles: DataFrame, users: DataFrame, fact: DataFrame, vectors: DataFrame,
                      popular: DataFrame, encoder=DEFAULT_ENCODER, k: int = 10, load_time=None,
                      persist=None) -> DataFrame:
    """Per live user: products nearest to the embedded profile sentence, purchases left out.

    ``profiles`` is ``user_profile_text``; users without one get the
    ``popular`` list (``rank, product_id, product_name, total_amount``; its
    k rows are inlined into the plan) with the popular reason.  ``persist(df,
    name) -> df`` materialises the embedded profiles once (they are read by
    the block sizing and by the top-k join).  Each buyer needs ``k`` products plus the
    number of products they bought, so removing purchases afterwards still
    leaves an exact top k.  Buyers with the same sentence share one ranking, as long as any of them needs.
    """
    from vitrine.operators.knn import VectorScorer, blocked_top_k

    t = lit_ts(load_time or run_instant(C.DEFAULT_AS_OF))
    bought = fact.where(is_paid()).select("user_id", "product_id").distinct()
    n_bought = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    live = users.where("is_active = 1").select("user_id")
    buyers = query_vectors(profiles.join(live, "user_id", "left_semi"), "profile_text", encoder, "query_vector")
    buyers = buyers.join(n_bought, "user_id", "left").withColumn("top_k", (F.lit(k) + F.coalesce("_n", F.lit(0)))
                                                                   .cast("int"))
    if persist is not None:
        buyers = persist(buyers, "profile_queries")
    max_k = buyers.agg(F.max("top_k")).first()[0] or k
    sentences = buyers.groupBy("profile_text").agg(F.max("top_k").alias("top_k"), F.any_value("query_vector").alias("query_vector"))
    ranked = blocked_top_k(
        sentences, vectors, VectorScorer("query_vector", "embedding"), query_key="profile_text", max_k=int(max_k),
        candidate_keys=("product_id",), payload=("product_name",),
    )
    hits = buyers.select("user_id", "profile_text", "top_k").join(ranked, "profile_text").where(F.col("rank") <= F.col("top_k"))
    hits = hits.drop("profile_text", "top_k", "rank").join(bought, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id"))
    vec_recs = hits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "user_id", "product_id", "product_name", F.col("score").alias("recommend_score"),
        F.lit(C.REASON_PROFILE).alias("recommend_reason"), "rank",
    )
    no_profile = live.join(profiles.select("user_id"), "user_id", "left_anti")
    top = popular.where(F.col("rank") <= k).select("rank", "product_id", "product_name").orderBy("rank").collect()
    items = F.array(*[
        F.struct(F.lit(r["product_id"]).cast("bigint").alias("product_id"),
                 F.lit(r["product_name"]).cast("string").alias("product_name"),
                 F.lit(r["rank"]).cast("int").alias("rank"))
        for r in top
    ]) if top else F.array().cast("array<struct<product_id:bigint,product_name:string,rank:int>>")
    fallback = no_profile.select("user_id", F.inline(items)).select(
        "user_id", "product_id", "product_name", F.lit(0.0).alias("recommend_score"),
        F.lit(C.REASON_POPULAR).alias("recommend_reason"), "rank",
    )
    return vec_recs.unionByName(fallback).withColumn("recommend_time", t)


VECTOR_PAIR_SCORES_SQL = """
WITH p AS (
  SELECT a.doc_id, a.chunk_id, a.version AS version_from, b.version AS version_to,
         CAST(a.embedding AS DOUBLE[]) AS x, CAST(b.embedding AS DOUBLE[]) AS y
  FROM doc_chunks a JOIN doc_chunks b
    ON a.doc_id = b.doc_id AND a.chunk_id = b.chunk_id AND b.version = a.version + 1),
m AS (
  SELECT *, len(x) = len(y) AND len(x) > 0 AS ok FROM p),
s AS (
  SELECT *, CASE WHEN ok THEN list_dot_product(x, y) END AS d,
         CASE WHEN ok THEN sqrt(list_dot_product(x, x)) * sqrt(list_dot_product(y, y)) END AS den,
         CASE WHEN ok THEN sqrt(list_sum(list_transform(list_zip(x, y), lambda t: (t[1] - t[2]) * (t[1] - t[2])))) END AS e
  FROM m)
SELECT doc_id, chunk_id, version_from, version_to,
       CASE WHEN den > 0 THEN d / den END AS cosine_similarity,
       CASE WHEN den > 0 THEN 1 - d / den END AS cosine_distance,
       d AS dot, e AS euclidean
FROM s
"""

VECTORIZE_PRODUCTS_SQL = """
SELECT product_id, concat_ws(' ', coalesce(product_name, ''), coalesce(category_1, ''), coalesce(category_2, ''),
                             coalesce(brand, ''), coalesce(description, '')) AS product_text,
       product_name, description, category_1, category_2, brand, price
FROM ({dim_product})
""".format(dim_product=DIM_PRODUCT_SQL)

VECTORIZE_SELECTED_SQL = """
WITH w AS (SELECT DISTINCT product_id FROM product_changes WHERE product_id IS NOT NULL)
SELECT count(*) AS requested, count(d.product_id) AS succeeded, count(*) - count(d.product_id) AS failed
FROM w LEFT JOIN ({dim_product}) d USING (product_id)
""".format(dim_product=DIM_PRODUCT_SQL)
