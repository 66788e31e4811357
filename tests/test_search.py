"""Batch search jobs against brute-force DuckDB statements, and the top-k operator on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from vitrine import jobs
from vitrine.plans import search

CASES = [
    (jobs.search_documents, search.SEARCH_DOCUMENTS_SQL),
    (jobs.rerank_document_hits, search.RERANK_DOCUMENT_HITS_SQL),
    (jobs.search_products_vector, search.SEARCH_PRODUCTS_VECTOR_SQL),
    (jobs.search_personalized, search.SEARCH_PERSONALIZED_SQL),
    (jobs.search_threshold, search.SEARCH_THRESHOLD_SQL),
    (jobs.search_products_dot, search.SEARCH_PRODUCTS_DOT_SQL),
    (jobs.search_products_keyword, search.SEARCH_PRODUCTS_KEYWORD_SQL),
    (jobs.similar_products, search.SIMILAR_PRODUCTS_SQL),
    (jobs.search_products_hybrid, search.SEARCH_PRODUCTS_HYBRID_SQL),
    (jobs.product_search_batch, search.PRODUCT_SEARCH_BATCH_SQL),
    (jobs.zero_result_searches, search.ZERO_RESULT_SEARCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_search_matches_sql(spark, root, con, job, sql):
    assert_same(job(spark, root), con, sql)


def _brute(queries, cands, metric):
    import numpy as np

    out = []
    for qid, qv, k, cat in queries:
        scored = []
        for pid, cv, ccat in cands:
            if len(cv) != len(qv) or len(cv) == 0:
                continue
            if cat and ccat != cat:
                continue
            q, c = np.asarray(qv, float), np.asarray(cv, float)
            if metric == "cosine":
                if not q.any() or not c.any():
                    continue
                s = float(q @ c / (np.linalg.norm(q) * np.linalg.norm(c)))
            else:
                s = float(q @ c)
            scored.append((-s, pid))
        scored.sort()
        out += [(qid, r + 1, pid, -ns) for r, (ns, pid) in enumerate(scored[:k])]
    return out


def test_hybrid_fusion_orders_by_score_then_ranks(spark):
    v = spark.createDataFrame([(1, 1, 7, "a"), (1, 2, 8, "b")], "query_id bigint, rank int, product_id bigint, product_name string")
    k = spark.createDataFrame([(1, 2, 9, "c"), (1, 1, 8, "b")], "query_id bigint, rank int, product_id bigint, product_name string")
    tops = spark.createDataFrame([(1, 2)], "query_id bigint, top_k int")
    rows = search.fuse(v, k, tops).orderBy("rank").collect()
    assert [r.product_id for r in rows] == [8, 7]
    assert rows[0].vector_rank == 2 and rows[0].keyword_rank == 1
    assert abs(rows[0].score - (0.7 / 62 + 0.3 / 61)) < 1e-12


def test_search_log_rows(spark, root, con):
    df = jobs.search_log_rows(spark, root)
    assert_same(df, con, search.SEARCH_LOG_ROWS_SQL, ignore=("filters",))
    import json

    got = {r.query_id: json.loads(r.filters) for r in df.select("query_id", "filters").collect()}
    want = {r[0]: json.loads(r[1]) for r in con.sql(search.SEARCH_LOG_ROWS_SQL).select("query_id", "filters").fetchall()}
    assert got == want
