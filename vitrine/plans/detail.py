"""Detail layer: conformed dimensions and facts built from the source snapshots.

* ``dim_user`` / ``dim_product``: one row per snapshot row with defaults applied.
* ``fact_order_detail``: order lines joined to their headers, one row per line id.
* ``fact_user_behavior``: behaviour events, one row per event id, late rows kept.
* ``dim_date``: a gap-free calendar over the order history.

Repeated source rows (a load that ran twice, replayed events) share an id and
are dropped before anything is counted, so rebuilding is idempotent.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import lit_ts, run_instant, utc_date
from vitrine.operators.versions import one_per_key


def _load_time(as_of, load_time: _dt.datetime | None):
    return lit_ts(load_time or run_instant(as_of))


def dim_user(users: DataFrame, as_of=C.DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """User dimension: attributes copied as stored, defaults for missing values.

    The source delete flag is ignored on purpose: every user is kept and active.
    """
    return users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        "username",
        F.coalesce("gender", F.lit(C.DEFAULT_GENDER)).alias("gender"),
        F.coalesce("age", F.lit(0)).cast("int").alias("age"),
        F.coalesce("city", F.lit("")).alias("city"),
        utc_date("register_time").alias("register_date"),
        F.col("user_level").cast("int").alias("user_level"),
        F.lit(1).alias("is_active"),
        _load_time(as_of, load_time).alias("update_time"),
    )


def dim_product(products: DataFrame, as_of=C.DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """Product dimension: catalogue values copied as stored, nulls replaced by defaults."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("product_name", "category_1", "category_2", "brand")]
    return products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        *text,
        F.coalesce("price", F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("price"),
        F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce("description", F.lit("")).alias("description"),
        _load_time(as_of, load_time).alias("update_time"),
    )


FACT_ORDER_COLUMNS = (
    "order_detail_id", "order_id", "user_id", "product_id", "quantity", "price", "amount",
    "order_status", "payment_type", "order_date", "order_time", "payment_time", "etl_time",
    "data_source",
)


def fact_order_detail(lines: DataFrame, orders: DataFrame, as_of=C.DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """Order-line fact: lines inner-joined to their order headers, one row per line id.

    The join shuffles both sides on ``order_id``, as stored sizes tell little about
    the memory that a broadcast of all orders would take; repeated lines are removed
    after it on ``(order_id, id)``, which reuses that partitioning instead of
    shuffling the lines a second time (copies of a line share its order id).
    """
    l = lines.select("id", "order_id", "product_id", "quantity", "price")
    o = orders.select("order_id", "user_id", "order_status", "payment_type", "order_time", "payment_time")
    joined = l.join(o.hint("merge"), "order_id", "inner").dropDuplicates(["order_id", "id"])
    return joined.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        "user_id",
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(18,2)").alias("amount"),
        "order_status",
        F.coalesce("payment_type", F.lit("")).alias("payment_type"),
        utc_date("order_time").alias("order_date"),
        "order_time",
        F.coalesce("payment_time", "order_time").alias("payment_time"),
        _load_time(as_of, load_time).alias("etl_time"),
        F.lit(C.FACT_DATA_SOURCE).alias("data_source"),
    )


def fact_user_behavior(events: DataFrame, as_of=C.DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """Behaviour fact: one row per distinct event id, with the event date and default source."""
    return (
        one_per_key(events, "id")
        .select(
            "user_id",
            "product_id",
            F.coalesce("behavior_type", F.lit(C.DEFAULT_BEHAVIOR_TYPE)).alias("behavior_type"),
            utc_date("behavior_time").alias("behavior_date"),
            "behavior_time",
            F.coalesce("source", F.lit(C.DEFAULT_SOURCE)).alias("source"),
            _load_time(as_of, load_time).alias("etl_time"),
        )
    )


def dim_date(orders: DataFrame, holidays: Iterable = ()) -> DataFrame:
    """Calendar from the first to the last UTC order date, every day included.

    ISO-8601 weeks; weekday 1 = Monday .. 7 = Sunday.  The span is one
    aggregate row exploded into dates, so its size follows the calendar, not the data.
    """
    bounds = orders.agg(
        F.min(utc_date("order_time")).alias("lo"), F.max(utc_date("order_time")).alias("hi")
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_id"))
    holiday_list = sorted({_dt.date.fromisoformat(str(h)) for h in holidays})
    is_holiday = F.col("date_id").isin(*holiday_list) if holiday_list else F.lit(False)
    weekday = F.weekday("date_id") + 1
    return days.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"),
        F.weekofyear("date_id").alias("week"),
        weekday.cast("int").alias("weekday"),
        F.when(weekday >= 6, 1).otherwise(0).alias("is_weekend"),
        F.when(is_holiday, 1).otherwise(0).alias("is_holiday"),
    )


# DuckDB statements that state the same results over the source tables.
# Load-time columns carry the run instant (as_of + 1 day, 00:00 UTC).

DIM_USER_SQL = """
SELECT user_id, username, coalesce(gender, 'U') AS gender, coalesce(age, 0) AS age,
       coalesce(city, '') AS city, CAST(timezone('UTC', register_time) AS DATE) AS register_date,
       user_level, 1 AS is_active, TIMESTAMPTZ '2026-09-01 00:00:00+00' AS update_time
FROM shop_users
"""

DIM_PRODUCT_SQL = """
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(category_1, '') AS category_1,
       coalesce(category_2, '') AS category_2, coalesce(brand, '') AS brand,
       CAST(coalesce(price, 0) AS DECIMAL(10,2)) AS price, CAST(coalesce(stock, 0) AS BIGINT) AS stock,
       coalesce(description, '') AS description, TIMESTAMPTZ '2026-09-01 00:00:00+00' AS update_time
FROM shop_products
"""

FACT_ORDER_DETAIL_SQL = """
WITH l AS (SELECT DISTINCT ON (id) id, order_id, product_id, quantity, price FROM order_lines)
SELECT l.id AS order_detail_id, l.order_id, o.user_id, l.product_id, CAST(l.quantity AS BIGINT) AS quantity,
       l.price, CAST(l.quantity * l.price AS DECIMAL(18,2)) AS amount, o.order_status,
       coalesce(o.payment_type, '') AS payment_type, CAST(timezone('UTC', o.order_time) AS DATE) AS order_date,
       o.order_time, coalesce(o.payment_time, o.order_time) AS payment_time,
       TIMESTAMPTZ '2026-09-01 00:00:00+00' AS etl_time, 'mysql_cdc' AS data_source
FROM l JOIN shop_orders o ON l.order_id = o.order_id
"""

FACT_USER_BEHAVIOR_SQL = """
SELECT user_id, product_id, coalesce(behavior_type, 'view') AS behavior_type,
       CAST(timezone('UTC', behavior_time) AS DATE) AS behavior_date, behavior_time,
       coalesce(source, 'web') AS source, TIMESTAMPTZ '2026-09-01 00:00:00+00' AS etl_time
FROM (SELECT DISTINCT ON (id) * FROM user_actions)
"""

DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(timezone('UTC', order_time) AS DATE)) AS lo,
                  max(CAST(timezone('UTC', order_time) AS DATE)) AS hi FROM shop_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b WHERE lo IS NOT NULL)
SELECT date_id, CAST(year(date_id) AS INT) AS year, CAST(quarter(date_id) AS INT) AS quarter,
       CAST(month(date_id) AS INT) AS month, CAST(day(date_id) AS INT) AS day,
       CAST(weekofyear(date_id) AS INT) AS week, CAST(isodow(date_id) AS INT) AS weekday,
       CASE WHEN isodow(date_id) >= 6 THEN 1 ELSE 0 END AS is_weekend, 0 AS is_holiday
FROM d
"""
