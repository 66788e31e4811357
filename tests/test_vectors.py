"""Embedding jobs, vector metrics, order intents and vector recommendations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from vitrine import jobs
from vitrine.functions.vectors import cosine_similarity, dot, euclidean, normalize
from vitrine.plans import vectors


def test_vector_pair_scores_matches_sql(spark, root, con):
    assert_same(jobs.vector_pair_scores(spark, root), con, vectors.VECTOR_PAIR_SCORES_SQL)


def test_vectorize_products_text_matches_sql(spark, root, con):
    df = jobs.vectorize_products(spark, root)
    assert_same(df, con, vectors.VECTORIZE_PRODUCTS_SQL)
    rows = df.select("product_text", "embedding").collect()
    by_text = {}
    for r in rows:
        assert abs(np.linalg.norm(np.asarray(r.embedding, float)) - 1.0) < 1e-5
        by_text.setdefault(r.product_text, []).append(tuple(r.embedding))
    assert all(len(set(v)) == 1 for v in by_text.values())


def test_vectorize_selected_counts_and_upsert(spark, root, con):
    report = jobs.vectorize_selected(spark, root)
    assert_same(report, con, vectors.VECTORIZE_SELECTED_SQL)
    from vitrine.session import warehouse_dir
    from vitrine.sources import sinks

    store = sinks.read_table(spark, warehouse_dir(spark), "product_vectors")
    changed = spark.read.parquet(f"{root}/product_changes.parquet").select("product_id").distinct()
    per_id = store.join(changed, "product_id").join(spark.read.parquet(f"{root}/shop_products.parquet")
                                                    .select("product_id"), "product_id").groupBy("product_id").count()
    assert per_id.where("count <> 1").count() == 0


def test_vector_functions_on_odd_pairs(spark):
    rows = [([1.0, 0.0], [0.0, 1.0]), ([1.0, 2.0], [2.0, 4.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0], [1.0, 2.0]),
            ([], [])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    got = df.select(cosine_similarity("a", "b").alias("c"), dot("a", "b").alias("d"),
                    euclidean("a", "b").alias("e"), normalize("a").alias("n")).collect()
    assert got[0].c == 0.0 and got[0].d == 0.0 and abs(got[0].e - math.sqrt(2)) < 1e-12
    assert abs(got[1].c - 1.0) < 1e-12 and got[1].d == 10.0
    assert got[2].c is None and got[2].d == 0.0 and got[2].n is None
    assert got[3].c is None and got[3].d is None and got[3].e is None
    assert got[4].c is None and got[4].d is None


def test_embed_cached_hits_on_second_run(spark):
    import datetime as dt

    # Made-up search texts for the test.
    reqs = spark.createDataFrame([(1, "耳机"), (2, "耳机"), (3, "背包"), (4, None)], "query_id bigint, query string")
    t0 = dt.datetime(2026, 8, 31, 12, 0, tzinfo=dt.timezone.utc)
    rows, cache = vectors.embed_cached(reqs, None, now=t0)
    cache = spark.createDataFrame(cache.collect(), cache.schema)
    assert {r.query_id: r.cache_hit for r in rows.collect()} == {1: 0, 2: 0, 3: 0}
    more = spark.createDataFrame([(5, "耳机"), (6, "手表")], "query_id bigint, query string")
    rows2, cache2 = vectors.embed_cached(more, cache, now=t0 + dt.timedelta(minutes=30))
    assert {r.query_id: r.cache_hit for r in rows2.collect()} == {5: 1, 6: 0}
    assert cache2.count() == 3
    rows3, cache3 = vectors.embed_cached(more, cache, now=t0 + dt.timedelta(hours=2))
    assert {r.query_id: r.cache_hit for r in rows3.collect()} == {5: 0, 6: 0}
    assert cache3.count() == 2


def test_semantic_orders_one_row_per_order(spark, root, con):
    df = jobs.semantic_orders(spark, root)
    want = con.sql("""SELECT count(DISTINCT l.order_id) FROM order_lines l JOIN shop_orders o USING (order_id)
                      JOIN shop_products p USING (product_id)""").fetchall()[0][0]
    assert df.count() == want == df.select("order_id").distinct().count()
    assert {r.intent for r in df.select("intent").distinct().collect()} <= {"daily", "gift", "promotion"}


def test_profile_recommend_drops_purchases_and_is_exact(spark, root, con):
    recs = jobs.profile_recommend(spark, root)
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0
    bought = con.sql("""SELECT DISTINCT o.user_id, l.product_id FROM order_lines l JOIN shop_orders o USING (order_id)
                        WHERE o.order_status IN ('paid', 'shipped', 'completed')""").fetchall()
    bought = set(bought)
    vec = recs.where(F.col("recommend_reason") != "热门商品推荐").select("user_id", "product_id").collect()
    assert vec and not any((r.user_id, r.product_id) in bought for r in vec)
    # the user dimension counts every user as active, whatever the source's delete flag says
    users = con.sql("SELECT count(*) FROM shop_users").fetchall()[0][0]
    assert recs.select("user_id").distinct().count() == users
