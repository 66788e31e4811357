"""Jobs at other run dates, and the age of stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.functions.columns import utc_now
from vitrine.plans import refresh
from vitrine.session import warehouse_dir
from vitrine.sources import sinks
from vitrine.sources.tables import Sources

EARLIER = dt.date(2026, 5, 31)
FRESHNESS = "hours_since_last_update"


def test_tables_loaded_three_days_ago_are_flagged(spark, root):
    refresh.refresh(Sources(spark, root), warehouse_dir(spark), load_time=utc_now() - dt.timedelta(days=3))
    stale = {r.table_name: r for r in jobs.quality_suite(spark, root, stored=True).where(F.col("metric_name") == FRESHNESS).collect()}
    assert set(stale) == {"fact_order_detail", "trade_user_1d", "gmv_dashboard"}
    assert all(71 <= r.metric_value <= 73 and r.is_abnormal for r in stale.values())
    fresh = jobs.quality_suite(spark, root).where(F.col("metric_name") == FRESHNESS).collect()
    assert all(r.metric_value <= 1 and not r.is_abnormal for r in fresh)


@pytest.mark.parametrize("job", [jobs.gmv_dashboard, jobs.gmv_trend, jobs.product_conversion])
def test_windows_end_at_the_run_date(spark, root, job):
    rows = job(spark, root, as_of=EARLIER)
    newest = rows.agg(F.max("dt")).first()[0]
    assert EARLIER - dt.timedelta(days=3) <= newest <= EARLIER


def test_a_summary_of_an_earlier_date_keeps_later_ones(spark, root):
    jobs.trade_user_1d(spark, root)
    jobs.trade_user_1d(spark, root, as_of=EARLIER)
    stored = sinks.read_table(spark, warehouse_dir(spark), "trade_user_1d")
    dates = {r.dt for r in stored.select("dt").distinct().collect()}
    assert min(dates) <= EARLIER and max(dates) > dt.date(2026, 8, 1)
