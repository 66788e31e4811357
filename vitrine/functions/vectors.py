"""Vector arithmetic as Spark SQL higher-order functions (JVM-side, no Python).

Vectors are ``array<float>`` columns; every result is computed in double.
Pairs of unequal length or with an empty side give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _same_length(a: Column, b: Column) -> Column:
    return (F.size(a) == F.size(b)) & (F.size(a) > 0)


def _sum_of(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(a, b) -> Column:
    a, b = _col(a), _col(b)
    prod = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(_same_length(a, b), _sum_of(prod))


def norm(a) -> Column:
    a = _col(a)
    return F.sqrt(_sum_of(F.transform(a, lambda x: x.cast("double") * x.cast("double"))))


def cosine_similarity(a, b) -> Column:
    """dot / (|a| |b|); null when a norm is zero."""
    a, b = _col(a), _col(b)
    den = norm(a) * norm(b)
    return F.when(_same_length(a, b) & (den > 0), dot(a, b) / den)


def cosine_distance(a, b) -> Column:
    return F.lit(1.0) - cosine_similarity(a, b)


def euclidean(a, b) -> Column:
    a, b = _col(a), _col(b)
    sq = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.when(_same_length(a, b), F.sqrt(_sum_of(sq)))


def normalize(a) -> Column:
    """Unit-length copy of a vector (null for a zero vector)."""
    a = _col(a)
    n = norm(a)
    return F.when(n > 0, F.transform(a, lambda x: (x.cast("double") / n).cast("float")))


# The same metrics as SQL functions, for ad hoc statements over the vector tables.
_SQL_FUNCTIONS = {
    "vec_dot": """CASE WHEN size(a) = size(b) AND size(a) > 0
        THEN aggregate(zip_with(a, b, (x, y) -> CAST(x AS DOUBLE) * CAST(y AS DOUBLE)), CAST(0 AS DOUBLE), (s, v) -> s + v)
        END""",
    "vec_cosine_similarity": """CASE WHEN size(a) = size(b) AND size(a) > 0
        AND aggregate(a, CAST(0 AS DOUBLE), (s, x) -> s + CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) > 0
        AND aggregate(b, CAST(0 AS DOUBLE), (s, x) -> s + CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) > 0
        THEN aggregate(zip_with(a, b, (x, y) -> CAST(x AS DOUBLE) * CAST(y AS DOUBLE)), CAST(0 AS DOUBLE), (s, v) -> s + v)
             / (sqrt(aggregate(a, CAST(0 AS DOUBLE), (s, x) -> s + CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))
                * sqrt(aggregate(b, CAST(0 AS DOUBLE), (s, x) -> s + CAST(x AS DOUBLE) * CAST(x AS DOUBLE))))
        END""",
    "vec_euclidean": """CASE WHEN size(a) = size(b) AND size(a) > 0
        THEN sqrt(aggregate(zip_with(a, b, (x, y) -> (CAST(x AS DOUBLE) - CAST(y AS DOUBLE))
                                               * (CAST(x AS DOUBLE) - CAST(y AS DOUBLE))),
                            CAST(0 AS DOUBLE), (s, v) -> s + v))
        END""",
}


def register_sql_functions(spark) -> None:
    """Define ``vec_dot``, ``vec_cosine_similarity``, ``vec_cosine_distance`` and ``vec_euclidean`` in SQL."""
    for name, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a ARRAY<FLOAT>, b ARRAY<FLOAT>) "
                  f"RETURNS DOUBLE RETURN {body}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION vec_cosine_distance(a ARRAY<FLOAT>, b ARRAY<FLOAT>) "
              "RETURNS DOUBLE RETURN 1 - vec_cosine_similarity(a, b)")
