"""Approximate summaries within their error bounds; import and sync jobs; the layered refresh."""

import math

import numpy as np
from pyspark.sql import functions as F

from helpers import assert_same
from vitrine import jobs
from vitrine.plans import marts, summaries
from vitrine.session import warehouse_dir
from vitrine.sources import sinks


def test_query_stats_approx_within_rank_error(spark, root, con):
    got = {(r.query_date, r.cache_hit): r for r in jobs.query_stats_approx(spark, root).collect()}
    assert_same(jobs.query_stats_approx(spark, root), con, summaries.QUERY_STATS_SQL,
                ignore=("p50_latency", "p99_latency"))
    groups = con.sql("""SELECT CAST(timezone('UTC', requested_at) AS DATE) d, cache_hit, list(latency_ms ORDER BY latency_ms)
                        FROM search_requests WHERE target = 'documents' GROUP BY 1, 2""").fetchall()
    for d, hit, lat in groups:
        n = len(lat)
        r = got[(d, hit)]
        for p, v in ((0.5, r.p50_latency), (0.99, r.p99_latency)):
            exact_rank = max(1, math.ceil(p * n))
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(lat) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_gmv_dashboard_approx_user_counts(spark, root, con):
    approx = jobs.gmv_dashboard_approx(spark, root)
    assert_same(approx, con, marts.GMV_DASHBOARD_SQL, ignore=("user_count",))
    exact = {r.dt: r.user_count for r in jobs.gmv_dashboard(spark, root).collect()}
    for r in approx.collect():
        e = exact[r.dt]
        if e <= 100:
            assert r.user_count == e
        else:
            assert abs(r.user_count - e) <= 0.05 * e


def test_warehouse_refresh_writes_every_layer(spark, root, con):
    out = {(r.layer, r.table_name): r.row_count for r in jobs.warehouse_refresh(spark, root).collect()}
    assert {t for _, t in out} >= {"dim_user", "dim_product", "fact_order_detail", "fact_user_behavior",
                                    "trade_user_1d", "product_sale_1d", "gmv_dashboard", "user_portrait",
                                    "product_recommend", "data_quality_monitor"}
    assert out[("dwd", "fact_order_detail")] == con.sql(
        "SELECT count(DISTINCT l.id) FROM order_lines l JOIN shop_orders o USING (order_id)").fetchall()[0][0]
    assert out[("quality", "data_quality_monitor")] == 14


def test_ann_index_build_writes_its_tables(spark, root):
    assignment = jobs.ann_index_build(spark, root)
    cents = sinks.read_table(spark, warehouse_dir(spark), "ann_centroids")
    ids = {r.list_id for r in cents.collect()}
    assert {r.list_id for r in assignment.select("list_id").distinct().collect()} == ids


def test_embed_passages_unit_vectors_per_content(spark, root):
    rows = jobs.embed_passages(spark, root).collect()
    by_text = {}
    for r in rows:
        if r.content_embedding is not None:
            assert abs(np.linalg.norm(np.asarray(r.content_embedding, float)) - 1) < 1e-5
        by_text.setdefault(r.content, set()).add(None if r.content_embedding is None else tuple(r.content_embedding))
    assert all(len(v) == 1 for v in by_text.values())
