"""The sweep keeps what the terms say, touches one month, and leaves the old rows when a write fails."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import sweep


@pytest.fixture()
def log(spark):
    """One made-up row at the start, in the middle and at the end of each day of eight months, one without a time, and repeated rows."""
    days = spark.range(243).select(F.col("id"), F.expr("timestamp'2026-01-01 00:00:00' + make_dt_interval(int(id))").alias("t"))
    rows = days.union(days.select("id", F.expr("t + interval 12 hours"))).union(days.select("id", F.expr("t + interval 1 day - interval 1 microsecond")))
    return rows.union(rows.where("id % 10 = 0")).union(spark.sql("SELECT -1L, CAST(NULL AS TIMESTAMP)"))


def _files(path):
    return {str(f.relative_to(path)) for f in path.rglob("*.parquet")}


def test_later_sweeps_touch_one_month(spark, log, tmp_path):
    path, before = tmp_path / "log", log.count()
    for as_of, unit, term in ((dt.date(2026, 2, 10), "days", 30), (dt.date(2026, 5, 31), "days", 30), (dt.date(2026, 8, 30), "months", 3)):
        now = dt.datetime.combine(as_of, dt.time()) + dt.timedelta(days=1)
        limit = now - dt.timedelta(days=30) if unit == "days" else dt.datetime(2026, 5, 31)
        want = log.where(F.col("t").isNull() | (F.col("t") > F.lit(limit))).count()
        files = _files(path) if path.exists() else set()
        assert sweep.sweep_table(log, str(path), "t", unit, term, as_of) == (want, before - want)
        assert sweep.sweep_table(log, str(path), "t", unit, term, as_of) == (want, 0)
        assert sweep.stored(log, str(path)).count() == want
        later = {f for f in files if f"{limit:%Y-%m}" < f.split("=")[1][:7]}
        assert later <= _files(path)
        before = want


def test_a_failed_write_keeps_the_old_rows(spark, log, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    kept, _ = sweep.sweep_table(log, path, "t", "days", 30, dt.date(2026, 2, 10))
    write = sweep._overwrite_partitions
    failing = F.raise_error(F.lit("disk full")).cast("long")
    monkeypatch.setattr(sweep, "_overwrite_partitions", lambda rows, *a: write(rows.withColumn("id", F.when(F.col("id") % 5 == 0, failing).otherwise(F.col("id"))), *a))
    with pytest.raises(Exception, match="disk full"):
        sweep.sweep_table(log, path, "t", "days", 30, dt.date(2026, 3, 15))
    assert sweep.stored(log, path).count() == kept


def test_all_tables_of_the_shop(spark, root):
    got = {r.table_name: (r.kept_rows, r.expired_rows) for r in jobs.retention_sweep(spark, root).collect()}
    now = "timestamp'2026-09-01 00:00:00'"
    for name, table, column, term in (("search_requests", "search_requests", "requested_at", "30 days"), ("served_recs", "served_recs", "recommend_time", "30 days"),
                                      ("doc_chunks", "doc_chunks", "created_at", "6 months")):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        kept = rows.where(f"{column} is null or {column} + interval {term} > {now}").count()
        assert got.pop(name) == (kept, rows.count() - kept)
    facts = {"fact_user_behavior": jobs.fact_user_behavior(spark, root).count(), "fact_order_detail": jobs.fact_order_detail(spark, root).count()}
    assert {name: sum(counts) for name, counts in got.items()} == facts and got["fact_order_detail"][1] == 0 < got["fact_user_behavior"][1]
    again = jobs.retention_sweep(spark, root).collect()
    assert {r.expired_rows for r in again} == {0}
