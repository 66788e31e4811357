"""Ad hoc SQL over the warehouse layers, answered as JSON lines.

The dashboard sends a SQL text; the warehouse layers are registered as
temporary views under their table names, Spark SQL plans the statement, and
each result row comes back as one JSON object (``to_json`` of the row),
computed on the executors.  The vector metrics are available to the
statement as SQL functions (``vec_cosine_similarity`` and the like).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.vectors import register_sql_functions

# The dashboard's category report: paid orders and GMV per top-level category.
CATEGORY_REPORT_SQL = """
SELECT p.category_1, count(DISTINCT f.order_id) AS order_count, count(DISTINCT f.user_id) AS buyer_count,
       sum(f.amount) AS gmv
FROM fact_order_detail f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.order_status IN ('paid', 'shipped', 'completed')
GROUP BY p.category_1
ORDER BY gmv DESC, p.category_1
"""


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_json(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql`` over ``tables`` (registered under their names); one ``json`` line per result row.

    ``row_index`` keeps the statement's own order when it has one.
    """
    register_views(spark, tables)
    register_sql_functions(spark)
    result = spark.sql(sql)
    cols = result.columns
    return result.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("json")).withColumn(
        "row_index", F.monotonically_increasing_id()
    )
