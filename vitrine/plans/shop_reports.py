"""Reports on how visitors buy: session funnel, customer movement, discounts, baskets, dashboard lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import as_date, is_paid, money, ratio, utc_date
from vitrine.operators.versions import one_per_key, task_count
from vitrine.plans.detail import DIM_PRODUCT_SQL, FACT_ORDER_DETAIL_SQL
from vitrine.plans.marts import leaderboard, scored_rfm
from vitrine.plans.sqlparts import with_views
from vitrine.plans.summaries import PRODUCT_SALE_1D_SQL, TRADE_USER_1D_SQL, sessions, trade_user_1d

FUNNEL_STEPS = ("view", "cart", "favorite", "purchase")


def funnel_sessions(actions: DataFrame, checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits as ``user_id, source, start_time, end_time, furthest_step`` (0: none, else place in FUNNEL_STEPS).

    Events of the behaviour log and of the checkout tracker form one stream per user and
    source. A purchase counts as a step only when its order was paid.
    """
    paid = orders.where(is_paid()).select("order_id", F.lit(True).alias("_paid")).distinct()
    bought = one_per_key(checkouts, "id").join(paid, "order_id", "left").select(
        "user_id", "source", F.col("event_time").alias("behavior_time"),
        F.when((F.col("step") != "purchase") | F.col("_paid"), F.col("step")).alias("kind"))
    seen = one_per_key(actions, "id").select(
        "user_id", "source", "behavior_time", F.coalesce("behavior_type", F.lit(C.DEFAULT_BEHAVIOR_TYPE)).alias("kind"))
    place = F.coalesce(F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("kind")), F.lit(0)).cast("int")
    events = seen.unionByName(bought).select(
        "user_id", F.coalesce("source", F.lit(C.DEFAULT_SOURCE)).alias("source"), "behavior_time", place.alias("furthest_step"))
    return sessions(events, furthest="furthest_step", tasks=task_count(actions, checkouts))


def session_funnel(visits: DataFrame) -> DataFrame:
    """Per day: sessions, those that reached each step, and the conversion from step to step."""
    reached = [F.count_if(F.col("furthest_step") >= i).alias(f"{step}_sessions") for i, step in enumerate(FUNNEL_STEPS, 1)]
    return visits.groupBy(utc_date("start_time").alias("dt")).agg(F.count("*").alias("session_count"), *reached).select(
        "*", *[ratio(F.col(f"{step}_sessions"), F.col(f"{before}_sessions")).alias(f"{step}_rate")
               for before, step in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])])


SESSION_FUNNEL_SQL = """
WITH events AS (
  SELECT user_id, coalesce(source, 'web') AS source, behavior_time AS t,
         CASE coalesce(behavior_type, 'view') WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'favorite' THEN 3 ELSE 0 END AS step
  FROM (SELECT DISTINCT ON (id) * FROM user_actions)
  UNION ALL
  SELECT user_id, coalesce(source, 'web'), event_time,
         CASE WHEN step = 'view' THEN 1 WHEN step = 'cart' THEN 2 WHEN step = 'favorite' THEN 3
              WHEN step = 'purchase' AND order_id IN (SELECT order_id FROM shop_orders
                   WHERE order_status IN ('paid', 'shipped', 'completed')) THEN 4 ELSE 0 END
  FROM (SELECT DISTINCT ON (id) * FROM checkout_events)),
marked AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true)::INT AS new
           FROM events WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id, source ORDER BY t)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id, source ORDER BY t) AS visit FROM marked),
visits AS (SELECT timezone('UTC', min(t))::DATE AS dt, max(step) AS step FROM numbered GROUP BY user_id, source, visit),
counts AS (SELECT dt, count(*) AS session_count, count(*) FILTER (step >= 1) AS view_sessions,
                  count(*) FILTER (step >= 2) AS cart_sessions, count(*) FILTER (step >= 3) AS favorite_sessions,
                  count(*) FILTER (step >= 4) AS purchase_sessions FROM visits GROUP BY dt)
SELECT *, cart_sessions / nullif(view_sessions, 0) AS cart_rate, favorite_sessions / nullif(cart_sessions, 0) AS favorite_rate,
       purchase_sessions / nullif(favorite_sessions, 0) AS purchase_rate FROM counts
"""


def month_ends(as_of, months: int) -> list[dt.date]:
    """The latest ``months`` last days of a month that are not after ``as_of``, oldest first."""
    after = as_date(as_of) + dt.timedelta(days=1)
    found = []
    while len(found) < months:
        found.append(after.replace(day=1) - dt.timedelta(days=1))
        after = found[-1]
    return found[::-1]


def segment_migration(users: DataFrame, fact: DataFrame, as_of=C.DEFAULT_AS_OF, months: int = 11, window: int = 30) -> DataFrame:
    """Per month's end and pair of customer types: users who moved (or stayed), their share and spending change.

    The daily trade summary is built once for the whole span; each of its rows then counts for the
    month ends within ``window`` days after it. Users who registered after the earlier day are left out.
    """
    days = month_ends(as_of, months + 1)
    ends = F.array(*[F.lit(d) for d in days])
    trade = trade_user_1d(fact, days[-1], (days[-1] - days[0]).days + window)
    per_user = trade.select("*", F.explode(F.filter(
        ends, lambda d: (d >= F.col("dt")) & (d <= F.date_add("dt", window)))).alias("day")).groupBy("user_id", "day").agg(
        F.max("dt").alias("last_dt"), F.sum("order_count").alias("frequency"), money(F.sum("total_amount")).alias("monetary"))
    scored = scored_rfm(users.select("user_id", "register_date", F.explode(ends).alias("day"))
                        .join(per_user, ["user_id", "day"], "left"), F.col("day"), "register_date", "day")
    before = Window.partitionBy("user_id").orderBy("day")
    moves = scored.select(
        "register_date", F.col("day").alias("month_end"), F.lag("day").over(before).alias("_from"),
        F.lag("user_type").over(before).alias("from_type"), F.col("user_type").alias("to_type"),
        (F.col("monetary") - F.lag("monetary").over(before)).alias("change"),
    ).where(F.col("_from").isNotNull() & (F.col("register_date").isNull() | (F.col("register_date") <= F.col("_from"))))
    counted = moves.groupBy("month_end", "from_type", "to_type").agg(
        F.count("*").alias("user_count"), money(F.sum("change")).alias("monetary_change"))
    everyone = F.sum("user_count").over(Window.partitionBy("month_end", "from_type"))
    return counted.select("month_end", "from_type", "to_type", "user_count",
                          ratio(F.col("user_count"), everyone).alias("share"), "monetary_change")


def price_realisation(fact: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month and category: what buyers paid against the catalogue price valid when they ordered.

    The change feed becomes periods in which one price holds, so a line meets a single period.
    A line is unlisted when the product was deleted or without a price at that time.
    """
    in_time = Window.partitionBy("product_id").orderBy("change_time")
    periods = changes.groupBy("product_id", "change_time").agg(F.max(F.struct(
        "change_seq", F.when(F.col("op") != "delete", F.col("price")).alias("price"))).alias("change")).select(
        "product_id", F.col("change_time").alias("_since"), F.lead("change_time").over(in_time).alias("_until"),
        F.max("change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_valid"))
    lines = fact.where(is_paid() & F.col("order_time").isNotNull() & F.col("amount").isNotNull()).join(
        products.select("product_id", "category_1", F.col("price").alias("_price")), "product_id")
    priced = lines.alias("l").join(periods.alias("p"), (F.col("l.product_id") == F.col("p.product_id"))
                                   & (F.col("order_time") >= F.col("_since"))
                                   & (F.col("_until").isNull() | (F.col("order_time") < F.col("_until"))), "left")
    list_price = F.when(F.col("_valid").isNull(), F.col("_price")).otherwise(F.col("_valid.price"))
    total = lambda col: money(F.coalesce(F.sum(F.when(F.col("_list").isNotNull(), col)), F.lit(0)))
    return priced.withColumn("_list", list_price).groupBy(
        F.trunc("order_date", "month").alias("month"), "category_1").agg(
        F.count("*").alias("line_count"), F.count_if(F.col("_list").isNull()).alias("unlisted_count"),
        total(F.col("quantity").cast("decimal(10,0)") * F.col("_list")).alias("list_amount"),
        total(F.col("amount")).alias("paid_amount"),
    ).withColumn("discount_rate", 1 - ratio(F.col("paid_amount"), F.col("list_amount")))


PRICE_REALISATION_SQL = with_views(
    """
SELECT month, category_1, count(*) AS line_count, count(*) FILTER (list IS NULL) AS unlisted_count,
       coalesce(sum(quantity * list), 0) AS list_amount, coalesce(sum(amount) FILTER (list IS NOT NULL), 0) AS paid_amount,
       1 - sum(amount) FILTER (list IS NOT NULL) / nullif(sum(quantity * list), 0)::DOUBLE AS discount_rate
FROM priced GROUP BY month, category_1
""",
    fact=FACT_ORDER_DETAIL_SQL, dim_product=DIM_PRODUCT_SQL,
    valid="""SELECT f.order_detail_id, arg_max(struct_pack(op := c.op, price := c.price), c.change_seq) AS c
             FROM fact f JOIN product_changes c ON c.product_id = f.product_id AND c.change_time <= f.order_time
             GROUP BY f.order_detail_id""",
    priced="""SELECT date_trunc('month', f.order_date)::DATE AS month, p.category_1, f.quantity, f.amount,
                     CASE WHEN v.order_detail_id IS NULL THEN p.price WHEN v.c.op <> 'delete' THEN v.c.price END AS list
              FROM fact f JOIN dim_product p USING (product_id) LEFT JOIN valid v USING (order_detail_id)
              WHERE f.order_status IN ('paid', 'shipped', 'completed') AND f.order_time IS NOT NULL AND f.amount IS NOT NULL""",
)


def bought_together(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product, with confidence and lift.

    Each pair is counted once, from the smaller id, and then read in both directions.
    """
    baskets = fact.where(is_paid()).select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("own"))
    orders = baskets.select(F.countDistinct("order_id")).scalar()
    pairs = baskets.join(baskets.select("order_id", F.col("product_id").alias("other_product_id")), "order_id").where(
        F.col("product_id") < F.col("other_product_id")).groupBy("product_id", "other_product_id").agg(F.count("*").alias("pair_orders"))
    both = pairs.select("pair_orders", F.explode(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))).alias("p")
    ).select("p.*", "pair_orders")
    both = both.join(sizes.select(F.col("product_id").alias("other_product_id"), F.col("own").alias("other")), "other_product_id")
    best = Window.partitionBy("product_id").orderBy(F.desc("pair_orders"), "other", "other_product_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(sizes, "product_id")
    return top.select("product_id", "rank", "other_product_id", "pair_orders", ratio(F.col("pair_orders"), F.col("own")).alias("confidence"),
                      ratio(F.col("pair_orders").cast("double") * orders, F.col("own").cast("double") * F.col("other")).alias("lift"))


BOUGHT_TOGETHER_SQL = with_views(
    """
SELECT product_id, rank, other_product_id, pair_orders, confidence, confidence / (other / (SELECT count(DISTINCT order_id) FROM basket)) AS lift
FROM (SELECT p.*, p.pair_orders / a.n AS confidence, b.n AS other,
             row_number() OVER (PARTITION BY p.product_id ORDER BY pair_orders DESC, b.n, other_product_id)::INT AS rank
      FROM pairs p JOIN sizes a USING (product_id) JOIN sizes b ON b.product_id = p.other_product_id) WHERE rank <= 5
""",
    fact=FACT_ORDER_DETAIL_SQL,
    basket="SELECT DISTINCT order_id, product_id FROM fact WHERE order_status IN ('paid', 'shipped', 'completed')",
    sizes="SELECT product_id, count(*) AS n FROM basket GROUP BY product_id",
    pairs="""SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_orders
             FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL""",
)


def dashboard_lists(recommendations: DataFrame, trade: DataFrame, sales: DataFrame, k: int = 20) -> DataFrame:
    """The newest recommendations, and the newest and largest daily user and product summaries, ``k`` rows each."""
    lists = {
        "product_recommend": (recommendations, utc_date("recommend_time"),
                              [F.desc("recommend_time"), F.desc("recommend_score"), F.asc("user_id"), F.asc("product_id")]),
        "trade_user_1d": (trade.withColumn("amount", F.col("total_amount")), F.col("dt"),
                          [F.desc("dt"), F.desc("amount"), F.asc("user_id")]),
        "product_sale_1d": (sales.withColumn("amount", F.col("sale_amount")), F.col("dt"),
                            [F.desc("dt"), F.desc("amount"), F.asc("product_id")]),
    }
    types = {"user_id": "bigint", "product_id": "bigint", "amount": "decimal(18,2)", "recommend_score": "double"}
    parts = [leaderboard(df, order, k).select(
        F.lit(name).alias("list_name"), "rank", day.alias("dt"),
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        for name, (df, day, order) in lists.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DASHBOARD_LISTS_SQL = with_views(
    """
SELECT * FROM (
  SELECT 'product_recommend' AS list_name, row_number() OVER (ORDER BY recommend_time DESC NULLS LAST,
           recommend_score DESC NULLS LAST, user_id, product_id)::INT AS rank, timezone('UTC', recommend_time)::DATE AS dt,
         user_id, product_id, NULL::DECIMAL(18,2) AS amount, recommend_score::DOUBLE AS recommend_score FROM served_recs
  UNION ALL
  SELECT 'trade_user_1d', row_number() OVER (ORDER BY dt DESC, total_amount DESC NULLS LAST, user_id)::INT, dt, user_id,
         NULL, total_amount, NULL FROM trade
  UNION ALL
  SELECT 'product_sale_1d', row_number() OVER (ORDER BY dt DESC, sale_amount DESC NULLS LAST, product_id)::INT, dt, NULL,
         product_id, sale_amount, NULL FROM sales) WHERE rank <= 20
""",
    trade=TRADE_USER_1D_SQL, sales=PRODUCT_SALE_1D_SQL,
)
