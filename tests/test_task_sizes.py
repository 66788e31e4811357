"""Tasks keep their size as tables grow, and the results do not depend on the number of tasks."""

import numpy as np
from pyspark.sql import functions as F

from vitrine.functions.columns import utc_date
from vitrine.operators import ivf
from vitrine.operators.versions import ROWS_PER_TASK
from vitrine.plans import detail, summaries


def _events(spark, n):
    return spark.range(n).select(
        "id", (F.col("id") % 50).alias("user_id"), (F.col("id") % 7).alias("product_id"), F.lit("view").alias("behavior_type"),
        F.timestamp_seconds(1_770_000_000 + F.col("id") * 37 % 400_000).alias("behavior_time"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))


def test_behavior_fact_gets_tasks_by_its_rows(spark):
    events = _events(spark, 2 * ROWS_PER_TASK + 1)
    fact = detail.fact_user_behavior(events.unionByName(events.where("id < 1000")))
    assert fact.count() == 2 * ROWS_PER_TASK + 1
    assert fact.rdd.getNumPartitions() == 3


def test_sessions_are_the_same_in_any_number_of_tasks(spark):
    events = _events(spark, 5000)
    split = summaries.sessions(events, tasks=13)
    assert split.rdd.getNumPartitions() >= 13
    assert sorted(split.collect()) == sorted(summaries.sessions(events).collect())
    assert split.select(utc_date("start_time")).distinct().count() > 1


def test_index_needs_few_steps_after_kmeans(spark, monkeypatch):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(3000, 8)))],
                               "product_id long, embedding array<float>")
    steps, step = [], ivf.lloyd_step
    monkeypatch.setattr(ivf, "lloyd_step", lambda *args: steps.append(1) or step(*args))
    ivf.build_ivf(df, dim=8, n_lists=16)
    assert len(steps) <= 3
