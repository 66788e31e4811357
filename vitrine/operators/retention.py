"""Retention policies: drop rows whose age has passed a time-to-live.

``now`` is the end of the run day (``as_of + 1 day`` at 00:00 UTC).  A row is
kept while ``time + ttl > now``; rows without a time are kept.  The filter is
a plain predicate, so on a table partitioned by date Catalyst prunes whole
partitions that are past the policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import lit_ts, run_instant


def keep_days(time_col: str, days: int, as_of) -> Column:
    now = lit_ts(run_instant(as_of))
    t = F.col(time_col)
    return t.isNull() | (t + F.make_interval(days=F.lit(days)) > now)


def keep_months(time_col: str, months: int, as_of) -> Column:
    """``time + months`` (day clipped to the month's end) later than now."""
    now = lit_ts(run_instant(as_of))
    t = F.col(time_col)
    return t.isNull() | (t + F.make_interval(months=F.lit(months)) > now)


def apply_retention(df: DataFrame, time_col: str, as_of, days: int | None = None, months: int | None = None) -> DataFrame:
    if (days is None) == (months is None):
        raise ValueError("give exactly one of days or months")
    cond = keep_days(time_col, days, as_of) if days is not None else keep_months(time_col, months, as_of)
    return df.where(cond)
