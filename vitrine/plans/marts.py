"""Marts and reports: GMV dashboard, RFM, user portraits and leaderboards.

Everything here reads the daily summaries (one row per user or product and
day), so the heavy work has already been reduced by the summary layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import (
    in_window, is_paid, lit_date, lit_ts, money, price_band, ratio, round_half_up, run_instant,
)
from vitrine.operators.medians import medians
from vitrine.plans.detail import DIM_PRODUCT_SQL, DIM_USER_SQL, FACT_ORDER_DETAIL_SQL
from vitrine.plans.sqlparts import with_views
from vitrine.plans.summaries import PAID_SQL, PRODUCT_SALE_1D_SQL, TRADE_USER_1D_SQL


def _growth(cur: Column, prev: Column) -> Column:
    """Percent change, 0 when the earlier row is missing or not positive."""
    return F.when(prev > 0, (cur - prev).cast("double") / prev.cast("double") * 100.0).otherwise(0.0)


def gmv_daily(trade: DataFrame, approx: bool = False, lg_k: int = 12) -> DataFrame:
    """Per day: paid GMV, orders, buyers and products from the user-day summary.

    ``approx=True`` counts buyers with a mergeable HLL sketch, which keeps
    small days exact and large days within a few percent.
    """
    users = (
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
        if approx
        else F.countDistinct("user_id")
    )
    return trade.groupBy("dt").agg(
        money(F.sum("total_amount")).alias("gmv"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        users.cast("bigint").alias("user_count"),
        F.sum("product_count").cast("bigint").alias("product_count"),
    )


def gmv_growth(daily: DataFrame) -> DataFrame:
    """Growth against the previous row (``gmv_mom``) and the row seven back (``gmv_yoy``).

    Offsets count rows, not days, so missing dates shift them.  The window has
    no partition key: the input holds one row per day, a calendar-bounded size.
    """
    w = Window.orderBy("dt")
    return daily.select(
        "*",
        _growth(F.col("gmv"), F.lag("gmv", 7).over(w)).alias("gmv_yoy"),
        _growth(F.col("gmv"), F.lag("gmv", 1).over(w)).alias("gmv_mom"),
    )


def gmv_dashboard(trade: DataFrame, as_of=C.DEFAULT_AS_OF, approx: bool = False, load_time=None) -> DataFrame:
    out = gmv_growth(gmv_daily(trade, approx))
    return out.withColumn("update_time", lit_ts(load_time or run_instant(as_of)))


def _top_value(df: DataFrame, dim: str) -> DataFrame:
    """Per day, the non-empty value of ``dim`` with the largest paid amount (ties: smallest value)."""
    agg = (
        df.where(F.col(dim).isNotNull() & (F.col(dim) != ""))
        .groupBy("order_date", dim)
        .agg(F.sum("amount").alias("amt"))
    )
    w = Window.partitionBy("order_date").orderBy(F.col("amt").desc(), F.col(dim).asc())
    return (
        agg.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        .select(F.col("order_date").alias("dt"), F.col(dim).alias(f"top_{dim}"))
    )


def gmv_top_dimensions(fact: DataFrame, products: DataFrame, users: DataFrame,
                       as_of=C.DEFAULT_AS_OF, days: int | None = 30) -> DataFrame:
    """Top category, brand and buyer city of each day in the window, by paid amount."""
    lines = fact.where(is_paid() & in_window("order_date", as_of, days)).select(
        "order_date", "product_id", "user_id", "amount"
    )
    enriched = lines.join(
        products.select("product_id", F.col("category_1").alias("category"), "brand"), "product_id", "left"
    ).join(users.select("user_id", "city"), "user_id", "left")
    days_present = lines.select(F.col("order_date").alias("dt")).distinct()
    out = days_present
    for dim in ("category", "brand", "city"):
        out = out.join(_top_value(enriched, dim), "dt", "left")
    return out


def user_preferences(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer over all paid lines: sorted distinct categories and brands, mean price and band."""
    lines = fact.where(is_paid()).select("user_id", "product_id", "price").join(
        products.select("product_id", "category_1", "brand"), "product_id", "inner"
    )
    prefs = lines.groupBy("user_id").agg(
        F.array_sort(F.collect_set("category_1")).alias("prefer_category"),
        F.array_sort(F.collect_set("brand")).alias("prefer_brand"),
        F.avg("price").alias("_avg"),
    )
    return prefs.select(
        "user_id", "prefer_category", "prefer_brand",
        F.col("_avg").cast("double").alias("avg_price"),
        price_band(F.col("_avg")).alias("prefer_price_range"),
    )


def _score_tenths(recency: Column, frequency: Column, monetary: Column,
                  steps: tuple[int, int, int] = (30, 10, 1000)) -> Column:
    r = F.when(recency.isNull(), F.lit(0)).otherwise(5 - F.least(F.floor(recency / steps[0]), F.lit(5)))
    f = F.least(F.floor(frequency / steps[1]), F.lit(5))
    m = F.least(F.floor(monetary / steps[2]), F.lit(5))
    return (3 * r + 3 * f + 4 * m).cast("int")


def _user_type(tenths: Column) -> Column:
    expr = None
    for label, bound in C.RFM_TYPES:
        cond = tenths >= int(round(bound * 10))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(C.RFM_DEFAULT_TYPE)


def rfm_scores(users: DataFrame, trade: DataFrame, as_of=C.DEFAULT_AS_OF,
               steps: tuple[int, int, int] = (30, 10, 1000)) -> DataFrame:
    """Recency, frequency and monetary per user with fixed-step scores and customer types.

    The summary is aggregated per user before the join, so the join is one
    row per user on both sides.
    """
    per_user = trade.groupBy("user_id").agg(
        F.max("dt").alias("last_dt"),
        F.sum("order_count").alias("frequency"),
        money(F.sum("total_amount")).alias("monetary"),
    )
    j = users.select("user_id", "register_date").join(per_user, "user_id", "left")
    return scored_rfm(j, lit_date(as_of), steps=steps)


def scored_rfm(per_user: DataFrame, day: Column, *keep: str, steps: tuple[int, int, int] = (30, 10, 1000)) -> DataFrame:
    """Scores and customer type at ``day``, from each user's register date, last order day, frequency and amount."""
    recency = F.datediff(day, F.coalesce("last_dt", "register_date"))
    j = per_user.select(
        "user_id", *keep,
        recency.cast("int").alias("recency"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0).cast("decimal(18,2)")).alias("monetary"),
        "last_dt",
    )
    tenths = _score_tenths(F.col("recency"), F.col("frequency"), F.col("monetary"), steps)
    return j.select(
        "user_id", *keep, "recency", "frequency", "monetary",
        (tenths / 10.0).alias("rfm_score"),
        _user_type(tenths).alias("user_type"),
        "last_dt",
    )


def user_portrait(users: DataFrame, rfm: DataFrame, prefs: DataFrame | None, trade: DataFrame,
                  as_of=C.DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """One row per user: attributes, RFM, preferences, mean order amount and last order date.

    ``prefs=None`` gives the basic portrait with empty preferences.
    """
    avg_order = (
        trade.where(F.col("order_count") > 0)
        .groupBy("user_id")
        .agg(F.avg(F.col("total_amount") / F.col("order_count")).alias("_avg_order"))
    )
    out = users.select("user_id", "username", "gender", "age", "city", "user_level", "register_date").join(
        rfm.select("user_id", "recency", "frequency", "monetary", "rfm_score", "user_type", "last_dt"),
        "user_id", "left",
    ).join(avg_order, "user_id", "left")
    empty = F.array().cast("array<string>")
    if prefs is not None:
        out = out.join(prefs.select("user_id", "prefer_category", "prefer_brand", "prefer_price_range"),
                       "user_id", "left")
        cat, brand, band = F.col("prefer_category"), F.col("prefer_brand"), F.col("prefer_price_range")
    else:
        cat, brand, band = F.lit(None), F.lit(None), F.lit(None)
    return out.select(
        "user_id", "username", "gender", "age", "city", "user_level", "recency", "frequency", "monetary",
        "rfm_score", "user_type",
        F.coalesce(cat, empty).alias("prefer_category"),
        F.coalesce(brand, empty).alias("prefer_brand"),
        F.coalesce(band, F.lit(C.MASS_BAND)).alias("prefer_price_range"),
        F.coalesce(round_half_up(F.col("_avg_order"), 2, 10), F.lit(0).cast("decimal(10,2)")).alias("avg_order_amount"),
        F.col("frequency").alias("total_orders"),
        F.coalesce("last_dt", "register_date").alias("last_order_date"),
        lit_ts(load_time or run_instant(as_of)).alias("update_time"),
    )


def rfm_quantile_segments(rfm: DataFrame) -> DataFrame:
    """Eight segments from the exact medians of recency, frequency and monetary.

    ``rfm`` is read several times, so it should be a written table.
    """
    middle = medians(rfm, "recency", "frequency", "monetary")
    r_med, f_med, m_med = (F.lit(middle[c]).cast("double") for c in ("recency", "frequency", "monetary"))
    r_good = F.coalesce(F.col("recency") <= r_med, F.lit(False))
    f_high = F.coalesce(F.col("frequency") >= f_med, F.lit(False))
    m_high = F.coalesce(F.col("monetary") >= m_med, F.lit(False))
    prefix = F.when(m_high, C.SEGMENT_IMPORTANT).otherwise(C.SEGMENT_REGULAR)
    suffix = (
        F.when(r_good & f_high, C.SEGMENT_VALUE)
        .when(r_good, C.SEGMENT_GROWTH)
        .when(f_high, C.SEGMENT_KEEP)
        .otherwise(C.SEGMENT_WINBACK)
    )
    return rfm.select(
        "user_id", r_good.alias("r_good"), f_high.alias("f_high"), m_high.alias("m_high"),
        F.concat(prefix, suffix).alias("segment"),
    )


def leaderboard(df: DataFrame, order: list[Column], k: int = 20) -> DataFrame:
    """Top k rows of any table under ``order``, with a rank from 1 (dashboard lists).

    A distributed take-ordered (each partition keeps its k best, the driver
    merges k per partition), then a window over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top products by paid amount, grouped by name, brand and category rather than id."""
    g = (
        sales.join(products.select("product_id", "product_name", "brand", "category_1"), "product_id", "inner")
        .groupBy("product_name", "brand", "category_1")
        .agg(
            money(F.sum("sale_amount")).alias("sale_amount"),
            F.sum("sale_count").cast("bigint").alias("sale_count"),
            F.sum("order_count").cast("bigint").alias("order_count"),
        )
    )
    order = [F.col("sale_amount").desc(), F.col("product_name"), F.col("brand"), F.col("category_1")]
    return leaderboard(g, order, k).select(
        "rank", "product_name", "brand", "category_1", "sale_amount", "sale_count", "order_count"
    )


def gmv_trend(dashboard: DataFrame, as_of=C.DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The last week of the dashboard, newest first, with the average order value."""
    aov = F.when(
        F.col("order_count") != 0,
        round_half_up(F.col("gmv").cast("decimal(18,2)") / F.col("order_count"), 2),
    )
    return (
        dashboard.where(in_window("dt", as_of, days))
        .select("dt", "gmv", "order_count", "user_count", aov.alias("avg_order_value"))
        .orderBy(F.col("dt").desc())
    )


def segment_summary(portrait: DataFrame) -> DataFrame:
    return (
        portrait.groupBy("user_type")
        .agg(
            F.count("*").alias("user_count"),
            money(F.sum("monetary")).alias("total_monetary"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        )
        .orderBy(F.col("total_monetary").desc())
    )


def top_users(trade: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    per_user = trade.groupBy("user_id").agg(
        money(F.sum("total_amount")).alias("total_amount"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )
    top = leaderboard(per_user, [F.col("total_amount").desc(), F.col("user_id")], k)
    return top.join(users.select("user_id", "username"), "user_id", "left").select(
        "rank", "user_id", "username", "total_amount", "order_count"
    )


def catalog_stats(vectors: DataFrame, top_brands: int = 10) -> DataFrame:
    """Catalogue statistics from one grouping-sets pass over the latest vectors."""
    g = vectors.groupingSets([["category_1"], ["brand"], []], "category_1", "brand").agg(
        F.count("*").alias("value"), F.grouping_id().alias("gid")
    )
    # grouping_id bits: category_1 is the high bit, brand the low bit.
    by_cat = g.where(F.col("gid") == 1)
    by_brand = g.where(F.col("gid") == 2)
    total = g.where(F.col("gid") == 3)
    w = Window.orderBy(F.col("value").desc(), F.col("brand"))
    brands = by_brand.orderBy(F.col("value").desc(), F.col("brand")).limit(top_brands)
    rows = [
        total.select(F.lit("total_products").alias("stat"), F.lit(None).cast("string").alias("name"), "value"),
        by_cat.select(F.lit("category_count").alias("stat"), F.col("category_1").alias("name"), "value"),
        brands.withColumn("_rn", F.row_number().over(w)).select(
            F.lit("brand_count").alias("stat"), F.col("brand").alias("name"), "value"
        ),
        by_cat.agg(F.count("*").alias("value")).select(
            F.lit("distinct_categories").alias("stat"), F.lit(None).cast("string").alias("name"), "value"
        ),
        by_brand.agg(F.count("*").alias("value")).select(
            F.lit("distinct_brands").alias("stat"), F.lit(None).cast("string").alias("name"), "value"
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("stat", "name", F.col("value").cast("bigint").alias("value"))


def portrait_leaderboard(portrait: DataFrame, k: int = 20) -> DataFrame:
    top = leaderboard(portrait, [F.col("rfm_score").desc(), F.col("user_id")], k)
    return top.select("rank", "user_id", "username", "rfm_score", "user_type", "monetary")


_TRADE = {"fact": FACT_ORDER_DETAIL_SQL, "trade": TRADE_USER_1D_SQL}

_GMV_DASHBOARD_BODY = """
WITH d AS (SELECT dt, CAST(sum(total_amount) AS DECIMAL(18,2)) AS gmv, CAST(sum(order_count) AS BIGINT) AS order_count,
                  count(DISTINCT user_id) AS user_count, CAST(sum(product_count) AS BIGINT) AS product_count
           FROM trade GROUP BY dt),
l AS (SELECT *, lag(gmv, 7) OVER (ORDER BY dt) AS p7, lag(gmv, 1) OVER (ORDER BY dt) AS p1 FROM d)
SELECT dt, gmv, order_count, user_count, product_count,
       CASE WHEN p7 > 0 THEN CAST(gmv - p7 AS DOUBLE) / CAST(p7 AS DOUBLE) * 100 ELSE 0.0 END AS gmv_yoy,
       CASE WHEN p1 > 0 THEN CAST(gmv - p1 AS DOUBLE) / CAST(p1 AS DOUBLE) * 100 ELSE 0.0 END AS gmv_mom
FROM l
"""

GMV_DASHBOARD_SQL = with_views(_GMV_DASHBOARD_BODY, **_TRADE)

GMV_TOP_DIMENSIONS_SQL = with_views(
    """
WITH l AS (SELECT f.order_date, f.amount, p.category_1 AS category, p.brand, u.city
           FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
           LEFT JOIN dim_user u ON f.user_id = u.user_id
           WHERE {paid} AND f.order_date BETWEEN DATE '2026-08-31' - 30 AND DATE '2026-08-31'),
c AS (SELECT order_date, arg_min(category, (-s, category)) AS v FROM
        (SELECT order_date, category, sum(amount) AS s FROM l WHERE category <> '' GROUP BY ALL) GROUP BY order_date),
b AS (SELECT order_date, arg_min(brand, (-s, brand)) AS v FROM
        (SELECT order_date, brand, sum(amount) AS s FROM l WHERE brand <> '' GROUP BY ALL) GROUP BY order_date),
t AS (SELECT order_date, arg_min(city, (-s, city)) AS v FROM
        (SELECT order_date, city, sum(amount) AS s FROM l WHERE city <> '' GROUP BY ALL) GROUP BY order_date),
d AS (SELECT DISTINCT order_date FROM l)
SELECT d.order_date AS dt, c.v AS top_category, b.v AS top_brand, t.v AS top_city
FROM d LEFT JOIN c USING (order_date) LEFT JOIN b USING (order_date) LEFT JOIN t USING (order_date)
""".format(paid=PAID_SQL),
    fact=FACT_ORDER_DETAIL_SQL, dim_product=DIM_PRODUCT_SQL, dim_user=DIM_USER_SQL,
)

_PREFS_BODY = """
SELECT f.user_id, list_sort(list_distinct(list(p.category_1))) AS prefer_category,
       list_sort(list_distinct(list(p.brand))) AS prefer_brand, avg(f.price) AS avg_price,
       CASE WHEN avg(f.price) >= 5000 THEN '高端' WHEN avg(f.price) >= 2000 THEN '中高端'
            WHEN avg(f.price) >= 500 THEN '中端' ELSE '大众' END AS prefer_price_range
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
WHERE {paid} GROUP BY f.user_id
""".format(paid=PAID_SQL)

USER_PREFERENCES_SQL = with_views(_PREFS_BODY, fact=FACT_ORDER_DETAIL_SQL, dim_product=DIM_PRODUCT_SQL)

_RFM_BODY = """
WITH a AS (SELECT user_id, max(dt) AS last_dt, sum(order_count) AS frequency, sum(total_amount) AS monetary
           FROM trade GROUP BY user_id),
j AS (SELECT u.user_id, CAST(DATE '2026-08-31' - coalesce(a.last_dt, u.register_date) AS INT) AS recency,
             CAST(coalesce(a.frequency, 0) AS BIGINT) AS frequency,
             CAST(coalesce(a.monetary, 0) AS DECIMAL(18,2)) AS monetary
      FROM dim_user u LEFT JOIN a ON u.user_id = a.user_id),
s AS (SELECT *, CAST(3 * CASE WHEN recency IS NULL THEN 0 ELSE 5 - least(floor(recency / 30), 5) END
                   + 3 * least(floor(frequency / 10), 5) + 4 * least(floor(monetary / 1000), 5) AS INT) AS tenths FROM j)
SELECT user_id, recency, frequency, monetary, tenths / 10.0 AS rfm_score,
       CASE WHEN tenths >= 40 THEN '重要价值客户' WHEN tenths >= 30 THEN '重要发展客户'
            WHEN tenths >= 20 THEN '一般价值客户' ELSE '一般发展客户' END AS user_type
FROM s
"""

RFM_SCORES_SQL = with_views(_RFM_BODY, **_TRADE, dim_user=DIM_USER_SQL)

_PORTRAIT_BODY = """
WITH a AS (SELECT user_id, max(dt) AS last_dt,
                  round(avg(total_amount / order_count) FILTER (WHERE order_count > 0) + 1e-9, 2) AS aoa
           FROM trade GROUP BY user_id)
SELECT u.user_id, u.username, u.gender, u.age, u.city, u.user_level, r.recency, r.frequency, r.monetary,
       r.rfm_score, r.user_type, coalesce(p.prefer_category, []) AS prefer_category,
       coalesce(p.prefer_brand, []) AS prefer_brand, coalesce(p.prefer_price_range, '大众') AS prefer_price_range,
       CAST(coalesce(a.aoa, 0) AS DECIMAL(10,2)) AS avg_order_amount, r.frequency AS total_orders,
       coalesce(a.last_dt, u.register_date) AS last_order_date
FROM dim_user u LEFT JOIN rfm r ON u.user_id = r.user_id LEFT JOIN prefs p ON u.user_id = p.user_id
LEFT JOIN a ON u.user_id = a.user_id
"""

PORTRAIT_VIEWS = {
    **_TRADE, "dim_user": DIM_USER_SQL, "dim_product": DIM_PRODUCT_SQL,
    "rfm": _RFM_BODY, "prefs": _PREFS_BODY,
}

USER_PORTRAIT_SQL = with_views(_PORTRAIT_BODY, **PORTRAIT_VIEWS)

RFM_QUANTILE_SEGMENTS_SQL = with_views(
    """
WITH m AS (SELECT quantile_cont(recency, 0.5) AS r, quantile_cont(frequency, 0.5) AS f,
                  quantile_cont(monetary::DOUBLE, 0.5) AS mo FROM rfm),
x AS (SELECT user_id, coalesce(recency <= m.r, false) AS r_good, coalesce(frequency >= m.f, false) AS f_high,
             coalesce(monetary::DOUBLE >= m.mo, false) AS m_high FROM rfm, m)
SELECT user_id, r_good, f_high, m_high,
       CASE WHEN m_high THEN '重要' ELSE '一般' END ||
       CASE WHEN r_good AND f_high THEN '价值' WHEN r_good THEN '发展' WHEN f_high THEN '保持' ELSE '挽留' END AS segment
FROM x
""",
    **_TRADE, dim_user=DIM_USER_SQL, rfm=_RFM_BODY,
)

TOP_PRODUCTS_SQL = with_views(
    """
WITH g AS (SELECT p.product_name, p.brand, p.category_1, CAST(sum(s.sale_amount) AS DECIMAL(18,2)) AS sale_amount,
                  CAST(sum(s.sale_count) AS BIGINT) AS sale_count, CAST(sum(s.order_count) AS BIGINT) AS order_count
           FROM sales s JOIN dim_product p ON s.product_id = p.product_id GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY sale_amount DESC, product_name, brand, category_1) AS INT) AS rank, *
FROM g ORDER BY rank LIMIT 10
""",
    fact=FACT_ORDER_DETAIL_SQL, sales=PRODUCT_SALE_1D_SQL, dim_product=DIM_PRODUCT_SQL,
)

GMV_TREND_SQL = with_views(
    """
SELECT dt, gmv, order_count, user_count,
       CASE WHEN order_count = 0 THEN NULL
            ELSE CAST(round(gmv / order_count + 1e-9, 2) AS DECIMAL(18,2)) END AS avg_order_value
FROM dash WHERE dt BETWEEN DATE '2026-08-31' - 7 AND DATE '2026-08-31'
""",
    **_TRADE, dash=_GMV_DASHBOARD_BODY,
)

SEGMENT_SUMMARY_SQL = with_views(
    """
SELECT user_type, count(*) AS user_count, CAST(sum(monetary) AS DECIMAL(18,2)) AS total_monetary,
       avg(frequency) AS avg_frequency FROM portrait GROUP BY user_type
""",
    **PORTRAIT_VIEWS, portrait=_PORTRAIT_BODY,
)

TOP_USERS_SQL = with_views(
    """
WITH g AS (SELECT user_id, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount,
                  CAST(sum(order_count) AS BIGINT) AS order_count FROM trade GROUP BY user_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id) AS INT) AS rank, * FROM g)
SELECT t.rank, t.user_id, u.username, t.total_amount, t.order_count
FROM t LEFT JOIN dim_user u ON t.user_id = u.user_id WHERE t.rank <= 10
""",
    **_TRADE, dim_user=DIM_USER_SQL,
)

PORTRAIT_LEADERBOARD_SQL = with_views(
    """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rfm_score DESC, user_id) AS INT) AS rank,
                      user_id, username, rfm_score, user_type, monetary FROM portrait) WHERE rank <= 20
""",
    **PORTRAIT_VIEWS, portrait=_PORTRAIT_BODY,
)

CATALOG_STATS_SQL = with_views(
    """
SELECT 'total_products' AS stat, CAST(NULL AS VARCHAR) AS name, count(*) AS value FROM v
UNION ALL SELECT 'category_count', category_1, count(*) FROM v GROUP BY category_1
UNION ALL SELECT * FROM (SELECT 'brand_count', brand, count(*) AS c FROM v GROUP BY brand ORDER BY c DESC, brand LIMIT 10)
UNION ALL SELECT 'distinct_categories', NULL, count(DISTINCT category_1) FROM v
UNION ALL SELECT 'distinct_brands', NULL, count(DISTINCT brand) FROM v
""",
    v="""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY created_at DESC NULLS LAST, (len(embedding) = 64)::INT DESC, product_name ASC NULLS LAST,
                     description ASC NULLS LAST) AS rn
  FROM product_vectors) WHERE rn = 1
""",
)


def repeat_purchase_rate(fact: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Per month and top-level category: buyers, and the share who buy in that category again within ``days``.

    A buyer of category c in month m repeats when one of their purchase days
    of c in m is followed by another purchase day of c at most ``days`` later
    (possibly in the next month).  Purchase days are first reduced to one row
    per (user, category, day), so the window sorts days, not lines.
    """
    days_bought = (
        fact.where(is_paid()).select("user_id", "product_id", "order_date")
        .join(products.select("product_id", "category_1"), "product_id")
        .select("user_id", "category_1", "order_date").distinct()
    )
    w = Window.partitionBy("user_id", "category_1").orderBy("order_date")
    flagged = days_bought.withColumn("_next", F.lead("order_date").over(w)).withColumn(
        "_repeat", F.col("_next").isNotNull() & (F.datediff("_next", "order_date") <= days)
    )
    return flagged.groupBy(F.trunc("order_date", "month").alias("month"), "category_1").agg(
        F.countDistinct("user_id").alias("buyer_count"),
        F.countDistinct(F.when(F.col("_repeat"), F.col("user_id"))).alias("repeat_buyer_count"),
    ).withColumn("repeat_rate", ratio(F.col("repeat_buyer_count"), F.col("buyer_count")))


REPEAT_PURCHASE_RATE_SQL = with_views(
    """
SELECT date_trunc('month', d.order_date)::DATE AS month, d.category_1, count(DISTINCT d.user_id) AS buyer_count,
       count(DISTINCT d.user_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM days e WHERE e.user_id = d.user_id AND e.category_1 = d.category_1
             AND e.order_date > d.order_date AND e.order_date <= d.order_date + 30)) AS repeat_buyer_count,
       count(DISTINCT d.user_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM days e WHERE e.user_id = d.user_id AND e.category_1 = d.category_1
             AND e.order_date > d.order_date AND e.order_date <= d.order_date + 30)) / count(DISTINCT d.user_id)
         AS repeat_rate
FROM days d GROUP BY 1, 2
""",
    fact=FACT_ORDER_DETAIL_SQL, dim_product=DIM_PRODUCT_SQL,
    days="""SELECT DISTINCT f.user_id, p.category_1, f.order_date FROM fact f JOIN dim_product p USING (product_id)
            WHERE f.order_status IN ('paid', 'shipped', 'completed')""",
)
