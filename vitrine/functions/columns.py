"""Column expressions shared by the jobs (all JVM-side, code-generated)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions import constants as C


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def run_instant(as_of) -> _dt.datetime:
    """The end of the run day: ``as_of + 1 day`` at 00:00 UTC."""
    d = as_date(as_of) + _dt.timedelta(days=1)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def lit_ts(value: _dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp (jobs run with the session zone set to UTC)."""
    return F.to_date(col)


def is_paid(status: str | Column = "order_status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return status.isin(*C.PAID_STATUSES)


def in_window(date_col: str | Column, as_of, days: int | None) -> Column:
    """``as_of - days <= date <= as_of``; all history up to ``as_of`` when days is None."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    end = lit_date(as_of)
    if days is None:
        return d <= end
    return (d >= F.date_sub(end, days)) & (d <= end)


def price_band(price: str | Column) -> Column:
    p = F.col(price) if isinstance(price, str) else price
    expr = None
    for label, bound in C.PRICE_BANDS:
        expr = F.when(p >= bound, label) if expr is None else expr.when(p >= bound, label)
    return expr.otherwise(C.MASS_BAND)


def round_half_up(col: Column, places: int, precision: int = 18) -> Column:
    """Round an exact decimal half up to ``places``, once (Spark's ``round`` is HALF_UP on decimals)."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def money(col: Column, precision: int = 18) -> Column:
    return col.cast(f"decimal({precision},2)")


def null_to_empty(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
