"""Reports on how visitors buy, against plain SQL over the same tables and against the single-day scores."""

import datetime as dt
from collections import Counter

import pytest

from helpers import assert_same
from vitrine import jobs
from vitrine.plans import detail, marts, search, shop_reports, summaries
from vitrine.session import warehouse_dir
from vitrine.sources import sinks


@pytest.mark.parametrize("job, sql", [
    (jobs.session_funnel, shop_reports.SESSION_FUNNEL_SQL),
    (jobs.price_realisation, shop_reports.PRICE_REALISATION_SQL),
    (jobs.bought_together, shop_reports.BOUGHT_TOGETHER_SQL),
    (jobs.dashboard_lists, shop_reports.DASHBOARD_LISTS_SQL),
    (jobs.search_click_quality, search.SEARCH_CLICK_QUALITY_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_sql(spark, root, con, job, sql):
    assert_same(job(spark, root), con, sql)


def test_month_ends():
    assert shop_reports.month_ends(dt.date(2026, 3, 30), 2) == [dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    assert shop_reports.month_ends("2026-03-31", 1) == [dt.date(2026, 3, 31)]


def test_migration_follows_the_scores_of_both_days(spark, root):
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    users = detail.dim_user(read("shop_users"))
    fact = detail.fact_order_detail(read("order_lines"), read("shop_orders"))
    registered = {r.user_id: r.register_date for r in users.collect()}
    early, late = dt.date(2026, 6, 30), dt.date(2026, 7, 31)
    types = [{r.user_id: r.user_type for r in marts.rfm_scores(users, summaries.trade_user_1d(fact, day), day).collect()}
             for day in (early, late)]
    want = Counter((types[0][u], types[1][u]) for u, day in registered.items() if day is None or day <= early)
    got = jobs.segment_migration(spark, root).collect()
    assert len({r.month_end for r in got}) == 11
    assert {(r.from_type, r.to_type): r.user_count for r in got if r.month_end == late} == want
    shares = Counter()
    for r in got:
        shares[r.month_end, r.from_type] += r.share
    assert all(s == pytest.approx(1) for s in shares.values())


def test_order_semantics_holds_the_recent_orders_once(spark, root, con):
    for _ in range(2):
        jobs.order_semantics_load(spark, root)
    rows = sinks.read_table(spark, warehouse_dir(spark), "order_semantics").collect()
    want = con.sql("""SELECT DISTINCT order_id FROM order_lines JOIN shop_orders USING (order_id)
        WHERE order_time IS NULL OR timezone('UTC', order_time)::DATE + INTERVAL 6 MONTH > DATE '2026-09-01'""").fetchall()
    assert sorted(r.order_id for r in rows) == sorted(i for i, in want)
    for r in rows:
        assert r.intent_label in ("daily", "gift", "promotion")
        if any(c.isalnum() for c in r.order_text):
            assert sum(x * x for x in r.embedding) == pytest.approx(1, abs=1e-4)
        else:
            assert r.embedding == []
