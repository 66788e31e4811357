"""Ad hoc SQL export: every result row comes back as one JSON object with the statement's values."""

import json

from vitrine import jobs
from vitrine.plans import export


def test_export_rows_parse_back_to_the_query_result(spark, root, con):
    lines = jobs.export_query_json(spark, root).orderBy("row_index").collect()
    got = [json.loads(r.json) for r in lines]
    want = con.sql("""
        SELECT p.category_1, count(DISTINCT l.order_id) AS order_count, count(DISTINCT o.user_id) AS buyer_count,
               sum(CAST(l.quantity * l.price AS DECIMAL(18,2))) AS gmv
        FROM (SELECT DISTINCT ON (id) * FROM order_lines) l JOIN shop_orders o USING (order_id)
        JOIN shop_products p USING (product_id)
        WHERE o.order_status IN ('paid', 'shipped', 'completed')
        GROUP BY coalesce(p.category_1, ''), p.category_1 ORDER BY gmv DESC, p.category_1""").fetchall()
    assert len(got) == len(want)
    for g, (cat, orders, buyers, gmv) in zip(got, want):
        assert (g["category_1"], g["order_count"], g["buyer_count"]) == (cat or "", orders, buyers)
        assert abs(float(g["gmv"]) - float(gmv)) < 1e-6


def test_export_keeps_nulls_and_odd_names(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, `b c` string")
    rows = export.query_json(spark, "SELECT a, `b c` FROM t ORDER BY a", {"t": df}).orderBy("row_index").collect()
    assert [json.loads(r.json) for r in rows] == [{"a": 1}, {"a": 2, "b c": "x"}]


def test_sql_vector_functions(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0], [1.0, 2.0])],
                               "a array<float>, b array<float>")
    rows = export.query_json(spark, """SELECT vec_dot(a, b) AS d, vec_cosine_similarity(a, b) AS c,
                                       vec_cosine_distance(a, b) AS cd, vec_euclidean(a, b) AS e FROM v""",
                             {"v": df}).orderBy("row_index").collect()
    got = [json.loads(r.json) for r in rows]
    assert got[0]["d"] == 1.0 and abs(got[0]["c"] - 2 ** -0.5) < 1e-12 and abs(got[0]["cd"] - (1 - 2 ** -0.5)) < 1e-12
    assert got[0]["e"] == 1.0
    assert got[1] == {"d": 0.0, "e": 2 ** 0.5}
    assert got[2] == {}
