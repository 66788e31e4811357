"""Data-quality checks in the monitor's check-result shape.

Every check on one table is folded into a single aggregate over that table
(one scan, partial aggregation on every executor), and the resulting one-row
summary is unpivoted into one result row per metric with ``inline``.

Result columns: ``table_name, check_date, metric_name, metric_value,
threshold, is_abnormal``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import lit_date, lit_ts, run_instant

RESULT_COLUMNS = ("table_name", "check_date", "metric_name", "metric_value", "threshold", "is_abnormal")
STALE_HOURS = 999.0


@dataclass(frozen=True)
class Check:
    """One metric on a table.

    kind is ``row_count`` (abnormal below ``threshold``), ``null_ratio`` (of
    ``columns[0]``), ``duplicate_ratio`` (on the key tuple ``columns``) or
    ``freshness`` (hours since the newest ``columns[0]``); the last three are
    abnormal above ``threshold``.
    """

    kind: str
    threshold: float
    columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def metric_name(self) -> str:
        if self.kind == "null_ratio":
            return f"null_ratio_{self.columns[0]}"
        if self.kind == "freshness":
            return "hours_since_last_update"
        return self.kind


def row_count(min_rows: float) -> Check:
    return Check("row_count", float(min_rows))


def null_ratio(col: str, threshold: float) -> Check:
    return Check("null_ratio", float(threshold), (col,))


def duplicate_ratio(keys: Sequence[str], threshold: float) -> Check:
    return Check("duplicate_ratio", float(threshold), tuple(keys))


def freshness(col: str, hours: float) -> Check:
    return Check("freshness", float(hours), (col,))


def _hours_since(newest: Column, now) -> Column:
    now_h = F.date_trunc("hour", lit_ts(now))
    diff = (F.unix_seconds(now_h) - F.unix_seconds(F.date_trunc("hour", newest))) / 3600.0
    return F.coalesce(diff.cast("double"), F.lit(STALE_HOURS))


def run_checks(df: DataFrame, table: str, checks: Sequence[Check], as_of, now=None) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregate and return one result row per check."""
    now = now or run_instant(as_of)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(checks):
        if c.kind == "null_ratio":
            aggs.append(F.count_if(F.col(c.columns[0]).isNull()).alias(f"_a{i}"))
        elif c.kind == "duplicate_ratio":
            aggs.append(F.countDistinct(F.struct(*c.columns)).alias(f"_a{i}"))
        elif c.kind == "freshness":
            aggs.append(F.max(c.columns[0]).alias(f"_a{i}"))
    summary = df.agg(*aggs)
    n = F.col("_n")
    rows = []
    for i, c in enumerate(checks):
        if c.kind == "row_count":
            value = n.cast("double")
            abnormal = value < c.threshold
        elif c.kind == "null_ratio":
            value = F.try_divide(F.col(f"_a{i}").cast("double"), n.cast("double"))
            abnormal = value > c.threshold
        elif c.kind == "duplicate_ratio":
            value = F.try_divide((n - F.col(f"_a{i}")).cast("double"), n.cast("double"))
            abnormal = value > c.threshold
        elif c.kind == "freshness":
            value = _hours_since(F.col(f"_a{i}"), now)
            abnormal = value > c.threshold
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        rows.append(F.struct(
            F.lit(c.metric_name).alias("metric_name"),
            value.alias("metric_value"),
            F.lit(c.threshold).alias("threshold"),
            F.coalesce(abnormal, F.lit(False)).cast("int").alias("is_abnormal"),
        ))
    return summary.select(F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), lit_date(as_of).alias("check_date"),
        "metric_name", "metric_value", "threshold", "is_abnormal",
    )


def count_consistency(source: DataFrame, target: DataFrame, table: str, as_of, threshold: float = 0.05) -> DataFrame:
    """``|source rows - target rows| / source rows``; the two counts are scalar subqueries."""
    s = source.select(F.count(F.lit(1)).cast("double")).scalar()
    t = target.select(F.count(F.lit(1)).cast("double")).scalar()
    value = F.try_divide(F.abs(s - t), s)
    one = source.sparkSession.range(1)
    return one.select(
        F.lit(table).alias("table_name"), lit_date(as_of).alias("check_date"),
        F.lit("consistency_diff_ratio").alias("metric_name"), value.alias("metric_value"),
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(value > threshold, F.lit(False)).cast("int").alias("is_abnormal"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
