"""Feedback on served recommendations, on rows made up for the test."""

import datetime as dt

from vitrine import jobs


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _frames(spark):
    served = [
        (1, 1, "2026-03-01 12:00", "clicked at the same instant"),
        (1, 1, "2026-03-01 12:00", "a copy of the row"),
        (1, 1, "2026-03-01 12:01", "next click on the last day, just inside"),
        (1, 1, "2026-04-01 00:00", "no later click"),
        (1, 2, "2026-03-01 12:00", "click exactly at the end of the window, purchase inside"),
        (2, 1, "2026-03-01 12:00", "another user"),
    ]
    recs = spark.createDataFrame([(u, p, _at(t), 0.5, why) for u, p, t, why in served],
                                 "user_id bigint, product_id bigint, recommend_time timestamp, recommend_score double, "
                                 "recommend_reason string")
    clicks = [(1, 1, "2026-03-01 08:00"), (1, 1, "2026-03-01 12:00"), (1, 1, "2026-03-31 12:00:59"),
              (1, 2, "2026-03-31 12:00"), (None, 1, "2026-03-02 12:00")]
    behavior = spark.createDataFrame([(u, p, "click", _at(t)) for u, p, t in clicks],
                                     "user_id bigint, product_id bigint, behavior_type string, behavior_time timestamp")
    fact = spark.createDataFrame([(1, 2, "paid", _at("2026-03-15 00:00")), (2, 1, "cancelled", _at("2026-03-15 00:00"))],
                                 "user_id bigint, product_id bigint, order_status string, order_time timestamp")
    return recs, behavior, fact


def test_feedback_sends_no_table_through_the_driver(spark, root):
    plan = jobs.recommend_feedback(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
