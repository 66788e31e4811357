"""Daily summaries over the detail layer and the document store.

All are ``groupBy`` aggregations with partial (map-side) aggregation, so the
shuffle carries one row per key and map task, not one per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import (
    in_window, is_paid, lit_ts, money, ratio, round_half_up, run_instant, utc_date,
)
from vitrine.plans.detail import FACT_ORDER_DETAIL_SQL, FACT_USER_BEHAVIOR_SQL
from vitrine.plans.sqlparts import with_views


def _update_time(as_of, load_time) -> Column:
    return lit_ts(load_time or run_instant(as_of)).alias("update_time")


def trade_user_1d(fact: DataFrame, as_of=C.DEFAULT_AS_OF, days: int | None = 30, load_time=None) -> DataFrame:
    """Per user and day: orders and products of any status, paid lines, amount and mean price."""
    paid = is_paid()
    return (
        fact.where(in_window("order_date", as_of, days))
        .groupBy("user_id", F.col("order_date").alias("dt"))
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.count_if(paid).alias("payment_count"),
            money(F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0))).alias("total_amount"),
            F.countDistinct("product_id").alias("product_count"),
            F.coalesce(round_half_up(F.try_divide(
                F.sum(F.when(paid, F.col("price"))), F.count(F.when(paid, F.col("price")))), 2, 10), F.lit(0).cast("decimal(10,2)")).alias("avg_price"),
        )
        .select("user_id", "dt", "order_count", "payment_count", "total_amount", "product_count",
                "avg_price", _update_time(as_of, load_time))
    )


def product_sale_1d(fact: DataFrame, as_of=C.DEFAULT_AS_OF, days: int | None = 30, load_time=None) -> DataFrame:
    """Paid sales per product and day; the behaviour columns are filled by ``product_conversion``."""
    return (
        fact.where(is_paid() & in_window("order_date", as_of, days))
        .groupBy("product_id", F.col("order_date").alias("dt"))
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.sum("quantity").cast("bigint").alias("sale_count"),
            money(F.sum("amount")).alias("sale_amount"),
        )
        .select("product_id", "dt", "order_count", "sale_count", "sale_amount",
                F.lit(0).cast("bigint").alias("view_count"), F.lit(0).cast("bigint").alias("cart_count"),
                F.lit(0).cast("bigint").alias("favorite_count"), _update_time(as_of, load_time))
    )


def gmv_1d(fact: DataFrame) -> DataFrame:
    """Paid GMV, orders and buyers per order date over all history."""
    return (
        fact.where(is_paid())
        .groupBy(utc_date("order_time").alias("dt"))
        .agg(
            money(F.sum("amount")).alias("gmv"),
            F.countDistinct("order_id").alias("order_count"),
            F.countDistinct("user_id").alias("user_count"),
        )
    )


def _count_type(kind: str) -> Column:
    return F.count_if(F.col("behavior_type") == kind).alias(f"{kind}_count")


def product_behavior_1d(behavior: DataFrame) -> DataFrame:
    """View, cart and favourite counts per product and event date (clicks count nowhere)."""
    return behavior.groupBy("product_id", F.col("behavior_date").alias("dt")).agg(
        _count_type(C.VIEW), _count_type(C.CART), _count_type(C.FAVORITE)
    )


def product_conversion(sales: DataFrame, behavior_1d: DataFrame, as_of=C.DEFAULT_AS_OF, days: int | None = 30) -> DataFrame:
    """Daily product funnel: sales and behaviour per (product, day) with conversion rates.

    Both inputs are one row per key, so the full outer join shuffles each side once.
    """
    s = sales.select("product_id", "dt", "order_count", "sale_count", "sale_amount")
    b = behavior_1d.where(in_window("dt", as_of, days)).select(
        "product_id", "dt", "view_count", "cart_count", "favorite_count"
    )
    j = s.join(b, ["product_id", "dt"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "product_id", "dt",
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("sale_count", zero).alias("sale_count"),
        F.coalesce("sale_amount", F.lit(0).cast("decimal(18,2)")).alias("sale_amount"),
        F.coalesce("view_count", zero).alias("view_count"),
        F.coalesce("cart_count", zero).alias("cart_count"),
        F.coalesce("favorite_count", zero).alias("favorite_count"),
    ).select(
        "*",
        ratio(F.col("cart_count"), F.col("view_count")).alias("cart_rate"),
        ratio(F.col("order_count"), F.col("view_count")).alias("order_rate"),
    )


def sessions(behavior: DataFrame, gap_seconds: int = 1800, furthest: str | None = None, tasks: int | None = None) -> DataFrame:
    """Sessions per (user_id, source): a gap above ``gap_seconds`` starts a new one.

    Returns ``(user_id, source, start_time, end_time)`` and, if named, the session's largest
    value of column ``furthest``.  Events are first
    sessionised within (user, source, day) buckets, so a very busy account is
    spread over many tasks; sessions that run over midnight are then stitched
    from the first and last piece of each bucket, a table of at most two rows
    per key and active day.  ``tasks`` is the number of tasks that the events are sorted in.
    """
    gap = gap_seconds * 1_000_000
    carried = [furthest] if furthest else []
    largest = [F.max(c).alias(c) for c in carried]
    ev = behavior.select("user_id", "source", *carried, F.unix_micros("behavior_time").alias("t"),
                         utc_date("behavior_time").alias("day")).where(F.col("t").isNotNull())
    if tasks:
        ev = ev.repartition(tasks, "user_id", "source", "day")
    w_local = Window.partitionBy("user_id", "source", "day").orderBy("t")
    pieces = (
        ev.withColumn("prev", F.lag("t").over(w_local))
        .withColumn("new", (F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap)).cast("int"))
        .withColumn("piece", F.sum("new").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "source", "day", "piece")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"), *largest)
    )
    w_day = Window.partitionBy("user_id", "source", "day")
    pieces = pieces.withColumn("n_pieces", F.max("piece").over(w_day))
    inner = pieces.where((F.col("piece") > 1) & (F.col("piece") < F.col("n_pieces"))).select(
        "user_id", "source", "start", "end", *carried
    )
    edges = pieces.where((F.col("piece") == 1) | (F.col("piece") == F.col("n_pieces")))
    if tasks:
        edges = edges.repartition(tasks, "user_id", "source")
    # One row per piece at a bucket edge; the first piece of a day may continue the
    # last session of the previous active day.
    w_key = Window.partitionBy("user_id", "source").orderBy("start")
    edges = (
        edges.withColumn("prev_end", F.lag("end").over(w_key))
        .withColumn(
            "continues",
            (F.col("piece") == 1) & F.col("prev_end").isNotNull() & (F.col("start") - F.col("prev_end") <= gap),
        )
        .withColumn(
            "root",
            F.last(F.when(~F.col("continues"), F.col("start")), ignorenulls=True).over(
                w_key.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("user_id", "source", "root")
        .agg(F.max("end").alias("end"), *largest)
        .select("user_id", "source", F.col("root").alias("start"), "end", *carried)
    )
    return inner.unionByName(edges).select(
        "user_id", "source",
        F.timestamp_micros("start").alias("start_time"),
        F.timestamp_micros("end").alias("end_time"), *carried,
    )


def traffic_stat_1h(behavior: DataFrame, gap_seconds: int = 1800, tasks: int | None = None) -> DataFrame:
    """Hourly traffic per source: unique visitors, page views, sessions and mean session seconds."""
    hourly = behavior.groupBy(
        F.col("behavior_date").alias("dt"), F.hour("behavior_time").alias("hour"), "source"
    ).agg(
        F.countDistinct("user_id").alias("uv"),
        F.count_if(F.col("behavior_type") == C.VIEW).alias("pv"),
    )
    sess = (
        sessions(behavior, gap_seconds, tasks=tasks)
        .groupBy(utc_date("start_time").alias("dt"), F.hour("start_time").alias("hour"), "source")
        .agg(
            F.count("*").alias("session_count"),
            F.avg((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6).alias("avg_session_duration"),
        )
    )
    return hourly.join(sess, ["dt", "hour", "source"], "left").select(
        "dt", "hour", "source", "uv", "pv",
        F.coalesce("session_count", F.lit(0).cast("bigint")).alias("session_count"),
        F.coalesce("avg_session_duration", F.lit(0.0)).alias("avg_session_duration"),
    )


def _document_logs(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("target") == "documents")


def query_stats(logs: DataFrame, approx: bool = False) -> DataFrame:
    """Per day and cache flag: searches, mean latency, median and 99th percentile.

    Exact percentiles interpolate linearly; ``approx=True`` uses the
    mergeable quantile sketch (rank error about 1/10,000 of the group size).
    """
    lat = F.col("latency_ms").cast("double")
    if approx:
        p50 = F.percentile_approx(lat, 0.5, 10000)
        p99 = F.percentile_approx(lat, 0.99, 10000)
    else:
        p50 = F.percentile(lat, F.lit(0.5))
        p99 = F.percentile(lat, F.lit(0.99))
    return (
        _document_logs(logs)
        .groupBy(utc_date("requested_at").alias("query_date"), "cache_hit")
        .agg(
            F.count("*").alias("query_count"),
            F.avg(lat).alias("avg_latency"),
            p50.cast("double").alias("p50_latency"),
            p99.cast("double").alias("p99_latency"),
        )
    )


def doc_growth(docs: DataFrame) -> DataFrame:
    """Stored rows and deleted rows per creation day and source."""
    return docs.groupBy(utc_date("created_at").alias("doc_date"), "source_type").agg(
        F.count("*").alias("doc_count"),
        F.count_if(F.col("is_deleted") == 1).alias("deleted_count"),
    )


def document_stats(docs: DataFrame, logs: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Live documents in total and per source, with the last 24 hours of document searches.

    The search figures are one scalar subquery, evaluated once and attached to every row.
    """
    now = run_instant(as_of)
    recent = _document_logs(logs).where(
        (F.col("requested_at") > lit_ts(now) - F.expr("interval 24 hours")) & (F.col("requested_at") <= lit_ts(now))
    )
    live = docs.where(F.col("is_deleted") == 0)
    per_source = live.rollup("source_type").agg(F.countDistinct("doc_id").alias("doc_count"))
    return per_source.select(
        "source_type",
        "doc_count",
        recent.select(F.count("*")).scalar().alias("searches_24h"),
        recent.select(F.avg(F.col("latency_ms").cast("double"))).scalar().alias("avg_latency_ms"),
    )


PAID_SQL = "order_status IN ('paid', 'shipped', 'completed')"

TRADE_USER_1D_SQL = """
SELECT user_id, order_date AS dt, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (WHERE {paid}) AS payment_count,
       CAST(coalesce(sum(amount) FILTER (WHERE {paid}), 0) AS DECIMAL(18,2)) AS total_amount,
       count(DISTINCT product_id) AS product_count,
       CAST(coalesce((2 * CAST(sum(price * 100) FILTER (WHERE {paid}) AS BIGINT) + count(price) FILTER (WHERE {paid}))
                     // (2 * count(price) FILTER (WHERE {paid})), 0) / 100 AS DECIMAL(10,2)) AS avg_price
FROM fact WHERE order_date BETWEEN DATE '2026-08-31' - 30 AND DATE '2026-08-31'
GROUP BY user_id, order_date
""".format(paid=PAID_SQL)

PRODUCT_SALE_1D_SQL = """
SELECT product_id, order_date AS dt, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS sale_count, CAST(sum(amount) AS DECIMAL(18,2)) AS sale_amount,
       0 AS view_count, 0 AS cart_count, 0 AS favorite_count
FROM fact WHERE {paid} AND order_date BETWEEN DATE '2026-08-31' - 30 AND DATE '2026-08-31'
GROUP BY product_id, order_date
""".format(paid=PAID_SQL)

GMV_1D_SQL = """
SELECT order_date AS dt, CAST(sum(amount) AS DECIMAL(18,2)) AS gmv, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count
FROM fact WHERE {paid} GROUP BY order_date
""".format(paid=PAID_SQL)

PRODUCT_BEHAVIOR_1D_SQL = """
SELECT product_id, behavior_date AS dt, count(*) FILTER (WHERE behavior_type = 'view') AS view_count,
       count(*) FILTER (WHERE behavior_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior_type = 'favorite') AS favorite_count
FROM behavior GROUP BY product_id, behavior_date
"""

PRODUCT_CONVERSION_SQL = """
WITH s AS ({sales}), b AS (SELECT * FROM ({behavior}) WHERE dt BETWEEN DATE '2026-08-31' - 30 AND DATE '2026-08-31'),
j AS (
  SELECT coalesce(s.product_id, b.product_id) AS product_id, coalesce(s.dt, b.dt) AS dt,
         coalesce(s.order_count, 0) AS order_count, coalesce(s.sale_count, 0) AS sale_count,
         CAST(coalesce(s.sale_amount, 0) AS DECIMAL(18,2)) AS sale_amount, coalesce(b.view_count, 0) AS view_count,
         coalesce(b.cart_count, 0) AS cart_count, coalesce(b.favorite_count, 0) AS favorite_count
  FROM s FULL OUTER JOIN b ON s.product_id = b.product_id AND s.dt = b.dt)
SELECT *, CASE WHEN view_count = 0 THEN NULL ELSE cart_count / view_count END AS cart_rate,
       CASE WHEN view_count = 0 THEN NULL ELSE order_count / view_count END AS order_rate
FROM j
""".format(sales=PRODUCT_SALE_1D_SQL, behavior=PRODUCT_BEHAVIOR_1D_SQL)

TRAFFIC_STAT_1H_SQL = """
WITH e AS (SELECT user_id, source, behavior_type, behavior_date, behavior_time FROM behavior),
g AS (SELECT *, CASE WHEN lag(behavior_time) OVER w IS NULL
                       OR epoch_us(behavior_time) - epoch_us(lag(behavior_time) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY user_id, source ORDER BY behavior_time)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id, source ORDER BY behavior_time
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
s AS (SELECT source, min(behavior_time) AS st, (epoch_us(max(behavior_time)) - epoch_us(min(behavior_time))) / 1e6 AS dur
      FROM n GROUP BY user_id, source, sid),
sh AS (SELECT CAST(timezone('UTC', st) AS DATE) AS dt, CAST(hour(timezone('UTC', st)) AS INT) AS hour, source,
              count(*) AS session_count, avg(dur) AS avg_session_duration FROM s GROUP BY ALL),
h AS (SELECT behavior_date AS dt, CAST(hour(timezone('UTC', behavior_time)) AS INT) AS hour, source,
             count(DISTINCT user_id) AS uv, count(*) FILTER (WHERE behavior_type = 'view') AS pv
      FROM e GROUP BY ALL)
SELECT h.dt, h.hour, h.source, h.uv, h.pv, coalesce(sh.session_count, 0) AS session_count,
       coalesce(sh.avg_session_duration, 0.0) AS avg_session_duration
FROM h LEFT JOIN sh ON h.dt = sh.dt AND h.hour = sh.hour AND h.source = sh.source
"""

QUERY_STATS_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS query_date, cache_hit, count(*) AS query_count,
       avg(latency_ms) AS avg_latency, quantile_cont(latency_ms, 0.5) AS p50_latency,
       quantile_cont(latency_ms, 0.99) AS p99_latency
FROM search_requests WHERE target = 'documents' GROUP BY ALL
"""

DOC_GROWTH_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS doc_date, source_type, count(*) AS doc_count,
       count(*) FILTER (WHERE is_deleted = 1) AS deleted_count
FROM doc_chunks GROUP BY ALL
"""

DOCUMENT_STATS_SQL = """
WITH live AS (SELECT * FROM doc_chunks WHERE is_deleted = 0),
r AS (SELECT count(*) AS searches_24h, avg(latency_ms) AS avg_latency_ms FROM search_requests
      WHERE target = 'documents' AND requested_at > TIMESTAMPTZ '2026-09-01 00:00:00+00' - INTERVAL 24 HOUR
        AND requested_at <= TIMESTAMPTZ '2026-09-01 00:00:00+00'),
d AS (SELECT source_type, count(DISTINCT doc_id) AS doc_count FROM live GROUP BY source_type
      UNION ALL SELECT NULL, count(DISTINCT doc_id) FROM live)
SELECT d.source_type, d.doc_count, r.searches_24h, r.avg_latency_ms FROM d, r
"""


_FACT = {"fact": FACT_ORDER_DETAIL_SQL}
_BEHAVIOR = {"behavior": FACT_USER_BEHAVIOR_SQL}
PRODUCT_CONVERSION_SQL = with_views(PRODUCT_CONVERSION_SQL, **_FACT, **_BEHAVIOR)
TRADE_USER_1D_SQL = with_views(TRADE_USER_1D_SQL, **_FACT)
PRODUCT_SALE_1D_SQL = with_views(PRODUCT_SALE_1D_SQL, **_FACT)
GMV_1D_SQL = with_views(GMV_1D_SQL, **_FACT)
PRODUCT_BEHAVIOR_1D_SQL = with_views(PRODUCT_BEHAVIOR_1D_SQL, **_BEHAVIOR)
TRAFFIC_STAT_1H_SQL = with_views(TRAFFIC_STAT_1H_SQL, **_BEHAVIOR)
