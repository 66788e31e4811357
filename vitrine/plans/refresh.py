"""Warehouse refresh: detail, daily summaries, marts and recommendations, then quality checks.

``build_detail`` / ``build_summaries`` / ``build_marts`` return lazy
DataFrames; ``refresh`` writes them in dependency order, each table through
an atomic version switch (``vitrine.sources.sinks``), so a rerun replaces
rather than appends and readers never see a half-written table.  Every layer
after the first reads the tables the previous layer wrote, which also cuts
the lineage between layers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import constants as C
from vitrine.functions.columns import in_window, utc_now
from vitrine.plans import detail, marts, quality, recommend, summaries
from vitrine.sources import sinks
from vitrine.sources.tables import Sources

MONITOR_TABLE = "data_quality_monitor"


def build_detail(src: Sources, as_of=C.DEFAULT_AS_OF, load_time: _dt.datetime | None = None) -> dict[str, DataFrame]:
    return {
        "dim_user": detail.dim_user(src.shop_users, as_of, load_time),
        "dim_product": detail.dim_product(src.shop_products, as_of, load_time),
        "fact_order_detail": detail.fact_order_detail(src.order_lines, src.shop_orders, as_of, load_time),
        "fact_user_behavior": detail.fact_user_behavior(src.user_actions, as_of, load_time),
    }


def build_summaries(dwd: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF, load_time=None) -> dict[str, DataFrame]:
    fact = dwd["fact_order_detail"]
    return {
        "trade_user_1d": summaries.trade_user_1d(fact, as_of, load_time=load_time),
        "product_sale_1d": summaries.product_sale_1d(fact, as_of, load_time=load_time),
    }


def build_marts(dwd: dict[str, DataFrame], dws: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF,
                load_time=None) -> dict[str, DataFrame]:
    users, products, fact = dwd["dim_user"], dwd["dim_product"], dwd["fact_order_detail"]
    trade = dws["trade_user_1d"]
    rfm = marts.rfm_scores(users, trade, as_of)
    prefs = marts.user_preferences(fact, products)
    portrait = marts.user_portrait(users, rfm, prefs, trade, as_of, load_time)
    return {
        "gmv_dashboard": marts.gmv_dashboard(trade, as_of, load_time=load_time),
        "user_portrait": portrait,
        "product_recommend": recommend.rule_recommend(portrait, products, as_of=as_of, load_time=load_time),
    }


def build_all(src: Sources, as_of=C.DEFAULT_AS_OF, load_time=None) -> dict[str, DataFrame]:
    """Every built table as one lazy plan per table (nothing is written)."""
    dwd = build_detail(src, as_of, load_time)
    dws = build_summaries(dwd, as_of, load_time)
    return {**dwd, **dws, **build_marts(dwd, dws, as_of, load_time)}


_DETAIL_LAYOUT = {
    "fact_order_detail": (["order_month"], "order_date", ["order_date", "order_id"]),
    "fact_user_behavior": (["behavior_month"], "behavior_date", ["behavior_date", "product_id"]),
}


def write_detail(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the detail tables, the facts partitioned by month; return them as written."""
    out = {}
    for name, df in tables.items():
        if name in _DETAIL_LAYOUT:
            parts, date_col, sort_by = _DETAIL_LAYOUT[name]
            df = df.withColumn(parts[0], F.date_format(date_col, "yyyyMM"))
            out[name] = sinks.replace_table(df, root, name, partition_by=parts, sort_by=sort_by).drop(parts[0])
        else:
            out[name] = sinks.replace_table(df, root, name)
    return out


def write_summaries(tables: dict[str, DataFrame], root: str, as_of=C.DEFAULT_AS_OF, days: int = 30) -> dict[str, DataFrame]:
    """Write the daily summaries, replacing all dates of the refreshed window and no others."""
    return {name: sinks.replace_where(df, root, name, in_window("dt", as_of, days), partition_by=["dt"])
            for name, df in tables.items()}


def write_marts(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    return {name: sinks.replace_table(df, root, name) for name, df in tables.items()}


def stored_tables(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The tables of the preset checks as the last refresh left them, the summaries for the window up to ``as_of``."""
    tables = _read(spark, root, quality.SUITE_CHECKS)
    return {n: df.where(_window_dates(as_of)) if n in ("trade_user_1d", "product_sale_1d") else df for n, df in tables.items()}


def _read(src_root_spark, root: str, names) -> dict[str, DataFrame]:
    return {n: sinks.read_table(src_root_spark, root, n) for n in names}


def refresh(src: Sources, root: str, as_of=C.DEFAULT_AS_OF, layers: str = "full",
            load_time: _dt.datetime | None = None) -> DataFrame:
    """Rebuild the chosen layers in dependency order; return ``(layer, table_name, row_count)``.

    ``full``: detail, summaries, marts and recommendations, then the quality
    suite (appended to the monitor).  ``dws``: the two summaries from the
    written detail tables.  ``ads``: marts and recommendations from the
    written summaries.  ``load_time`` stamps the tables, by default with the present.
    """
    if layers not in ("full", "dws", "ads"):
        raise ValueError("layers must be 'full', 'dws' or 'ads'")
    spark, load_time = src.spark, load_time or utc_now()
    written: list[tuple[str, str, DataFrame]] = []
    if layers == "full":
        dwd = write_detail(build_detail(src, as_of, load_time), root)
        written += [("dwd", n, df) for n, df in dwd.items()]
    else:
        dwd = _read(spark, root, ["dim_user", "dim_product", "fact_order_detail", "fact_user_behavior"])
    if layers in ("full", "dws"):
        dws_all = write_summaries(build_summaries(dwd, as_of, load_time), root, as_of)
        dws = {n: df.where(_window_dates(as_of)) for n, df in dws_all.items()}
        written += [("dws", n, df) for n, df in dws.items()]
    else:
        dws = {n: sinks.read_table(spark, root, n).where(_window_dates(as_of))
               for n in ("trade_user_1d", "product_sale_1d")}
    if layers in ("full", "ads"):
        marts_now = build_marts(dwd, dws, as_of, load_time)
        del marts_now["product_recommend"]
        ads = write_marts(marts_now, root)
        # Recommendations read the portrait several times: as written, not computed anew each time.
        recs = recommend.rule_recommend(ads["user_portrait"], dwd["dim_product"], as_of=as_of, load_time=load_time)
        ads |= write_marts({"product_recommend": recs}, root)
        written += [("ads", n, df) for n, df in ads.items()]
    if layers == "full":
        built = {**dwd, **dws, **ads}
        checks = quality.quality_suite(built, as_of)
        sinks.append_table(checks, root, MONITOR_TABLE)
        written.append(("quality", MONITOR_TABLE, checks))
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in written
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _window_dates(as_of, days: int = 30):

    return in_window("dt", as_of, days)
