"""Anomaly history from shared detail tables equals eight independent full suite runs."""

import datetime as dt

from helpers import _sort_key, spark_rows
from vitrine import jobs
from vitrine.functions import constants as C
from vitrine.operators.checks import union_all
from vitrine.plans import quality, refresh
from vitrine.sources.tables import Sources


def test_anomaly_history_equals_independent_runs(spark, root):
    got = jobs.anomaly_history(spark, root)
    src = Sources(spark, root)
    days = [C.DEFAULT_AS_OF - dt.timedelta(days=i) for i in range(7, -1, -1)]
    runs = [quality.quality_suite(refresh.build_all(src, d), d, with_freshness=False) for d in days]
    want = quality.anomaly_history(union_all(runs))
    cols = got.columns
    assert sorted(spark_rows(got, cols), key=_sort_key) == sorted(spark_rows(want, cols), key=_sort_key)
    assert {r.metric_name for r in got.collect()} and all(r.metric_name != "hours_since_last_update"
                                                          for r in got.collect())
