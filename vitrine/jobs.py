"""Runnable jobs: each takes a session and the folder of source tables.

A job reads the source tables it needs, builds its result with the
``vitrine.plans`` functions, writes the tables that the job owns into the
warehouse folder (see ``vitrine.session``) and returns the result as a
DataFrame.  Jobs whose result depends on the run date take it as ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions import constants as C
from vitrine.functions.columns import in_window, utc_now
from vitrine.operators import versions
from vitrine.plans import detail, documents, marts, quality, recommend, refresh, search, shop_reports, stores, summaries, sweep, vectors
from vitrine.session import use_utc, warehouse_dir
from vitrine.sources import imports, sinks
from vitrine.sources.tables import Sources
from vitrine.streaming import order_fact
from vitrine.streaming import sources as stream_sources
from vitrine.streaming import summaries as stream_summaries


def _src(spark: SparkSession, root: str) -> Sources:
    use_utc(spark)
    return Sources(spark, root)


def _fact(src: Sources, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return detail.fact_order_detail(src.order_lines, src.shop_orders, as_of)


def _behavior(src: Sources, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return detail.fact_user_behavior(src.user_actions, as_of)


# Detail layer ---------------------------------------------------------------

def dim_user(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return sinks.replace_table(detail.dim_user(src.shop_users, as_of), warehouse_dir(spark), "dim_user")


def dim_product(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return sinks.replace_table(detail.dim_product(src.shop_products, as_of), warehouse_dir(spark), "dim_product")


def fact_order_detail(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    df = _fact(src, as_of).withColumn("order_month", _month("order_date"))
    out = sinks.replace_table(df, warehouse_dir(spark), "fact_order_detail", partition_by=["order_month"],
                              sort_by=["order_date", "order_id"])
    return out.drop("order_month")


def fact_user_behavior(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    df = _behavior(src, as_of).withColumn("behavior_month", _month("behavior_date"))
    out = sinks.replace_table(df, warehouse_dir(spark), "fact_user_behavior", partition_by=["behavior_month"],
                              sort_by=["behavior_date", "product_id"])
    return out.drop("behavior_month")


def _month(col: str):
    from pyspark.sql import functions as F

    return F.date_format(col, "yyyyMM")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return detail.dim_date(src.shop_orders)


# Summaries -------------------------------------------------------------------

def _daily(spark: SparkSession, df: DataFrame, name: str, as_of) -> DataFrame:
    """Replace the recent window of a daily summary."""
    return sinks.replace_where(df, warehouse_dir(spark), name, in_window("dt", as_of, 30), partition_by=["dt"])


def trade_user_1d(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    df = summaries.trade_user_1d(_fact(src, as_of), as_of)
    return _daily(spark, df, "trade_user_1d", as_of)


def product_sale_1d(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    df = summaries.product_sale_1d(_fact(src, as_of), as_of)
    return _daily(spark, df, "product_sale_1d", as_of)


def gmv_1d(spark: SparkSession, root: str) -> DataFrame:
    return summaries.gmv_1d(_fact(_src(spark, root)))


def product_behavior_1d(spark: SparkSession, root: str) -> DataFrame:
    return summaries.product_behavior_1d(_behavior(_src(spark, root)))


def product_conversion(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return summaries.product_conversion(
        summaries.product_sale_1d(_fact(src, as_of), as_of), summaries.product_behavior_1d(_behavior(src, as_of)), as_of
    )


def traffic_stat_1h(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return summaries.traffic_stat_1h(_behavior(src), tasks=versions.task_count(src.user_actions))


def query_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.query_stats(_src(spark, root).search_requests)


def query_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return summaries.query_stats(_src(spark, root).search_requests, approx=True)


def doc_growth(spark: SparkSession, root: str) -> DataFrame:
    return summaries.doc_growth(_src(spark, root).doc_chunks)


def document_stats(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return summaries.document_stats(src.doc_chunks, src.search_requests, as_of)


# Marts -------------------------------------------------------------------------

def _trade(src: Sources, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return summaries.trade_user_1d(_fact(src, as_of), as_of)


def _dim_user(src: Sources) -> DataFrame:
    return detail.dim_user(src.shop_users)


def _dim_product(src: Sources) -> DataFrame:
    return detail.dim_product(src.shop_products)


def _portrait(src: Sources, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    users, trade = _dim_user(src), _trade(src, as_of)
    rfm = marts.rfm_scores(users, trade, as_of)
    prefs = marts.user_preferences(_fact(src, as_of), _dim_product(src))
    return marts.user_portrait(users, rfm, prefs, trade, as_of)


def gmv_dashboard(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    df = marts.gmv_dashboard(_trade(src, as_of), as_of)
    return sinks.replace_table(df, warehouse_dir(spark), "gmv_dashboard")


def gmv_dashboard_approx(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return marts.gmv_dashboard(_trade(_src(spark, root), as_of), as_of, approx=True).drop("update_time")


def gmv_top_dimensions(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return marts.gmv_top_dimensions(_fact(src), _dim_product(src), _dim_user(src))


def user_preferences(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return marts.user_preferences(_fact(src), _dim_product(src))


def rfm_scores(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return marts.rfm_scores(_dim_user(src), _trade(src, as_of), as_of).drop("last_dt")


def user_portrait(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return sinks.replace_table(_portrait(src, as_of), warehouse_dir(spark), "user_portrait")


def rfm_quantile_segments(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    scores = marts.rfm_scores(_dim_user(src), _trade(src, as_of), as_of)
    return marts.rfm_quantile_segments(sinks.checkpoint_frame(scores, warehouse_dir(spark), "rfm_scores"))


def top_products(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return marts.top_products(summaries.product_sale_1d(_fact(src, as_of), as_of), _dim_product(src))


def gmv_trend(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return marts.gmv_trend(marts.gmv_dashboard(_trade(_src(spark, root), as_of), as_of), as_of)


def segment_summary(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return marts.segment_summary(_portrait(_src(spark, root), as_of))


def top_users(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return marts.top_users(_trade(src, as_of), _dim_user(src))


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    return marts.catalog_stats(stores.latest_product_vectors(_src(spark, root).product_vectors))


def portrait_leaderboard(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return marts.portrait_leaderboard(_portrait(_src(spark, root), as_of))


# Stores and retention -----------------------------------------------------------

def latest_doc_versions(spark: SparkSession, root: str) -> DataFrame:
    return stores.latest_doc_versions(_src(spark, root).doc_chunks)


def latest_product_vectors(spark: SparkSession, root: str) -> DataFrame:
    df = stores.latest_product_vectors(_src(spark, root).product_vectors)
    return sinks.replace_table(df, warehouse_dir(spark), "product_vectors", sort_by=["product_id"])


def merge_product_changes(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    df = stores.merge_product_changes(src.shop_products, src.product_changes)
    return sinks.replace_table(df, warehouse_dir(spark), "shop_products", sort_by=["product_id"])


def merge_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Base summary from the older half of the event ids, delta from the newer half."""
    from pyspark.sql import functions as F

    src = _src(spark, root)
    events = src.user_actions
    split_id = events.select(F.percentile_approx("id", 0.5)).scalar()
    base = summaries.product_behavior_1d(detail.fact_user_behavior(events.where(F.col("id") < split_id)))
    delta = summaries.product_behavior_1d(detail.fact_user_behavior(events.where(F.col("id") >= split_id)))
    return versions.merge_additive(base, delta, ["product_id", "dt"], ["view_count", "cart_count", "favorite_count"])


def _retained(spark, df, name, cols, partition_by=None):
    out = sinks.replace_table(df, warehouse_dir(spark), name, partition_by=partition_by)
    return out.select(*cols)


def retain_search_requests_30d(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    df = stores.retain_search_requests(_src(spark, root).search_requests, as_of)
    return _retained(spark, df, "search_requests", ["query_id", "requested_at"])


def retain_served_recs_30d(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    df = stores.retain_served_recs(_src(spark, root).served_recs, as_of)
    return _retained(spark, df, "served_recs", ["user_id", "product_id", "recommend_time"])


def _maintain_chunks(spark: SparkSession, root: str, change, cols: list[str]) -> DataFrame:
    """Apply ``change`` to the live chunk store; returns its outcome for the chunks of the source table."""
    src = _src(spark, root)
    sinks.replace_table(change(_chunk_store(spark, src)), warehouse_dir(spark), "doc_chunks")
    return change(src.doc_chunks).select(*cols)


def retain_doc_chunks_6m(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return _maintain_chunks(spark, root, lambda docs: stores.retain_doc_chunks(docs, as_of),
                            ["doc_id", "chunk_id", "version", "created_at"])


def retain_behavior_fact_6m(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    from pyspark.sql import functions as F

    df = stores.retain_behavior_fact(_behavior(_src(spark, root), as_of), as_of).withColumn("behavior_month", _month("behavior_date"))
    out = sinks.replace_table(df, warehouse_dir(spark), "fact_user_behavior", partition_by=["behavior_month"])
    return out.groupBy("behavior_date").agg(F.count("*").alias("row_count"))


def retention_sweep(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Apply the retention terms of all stored logs, facts and chunks; rows kept and expired per table.

    The first run takes the tables over from the source; later runs go on from what the last one kept.
    """
    src = _src(spark, root)
    tables = {"fact_user_behavior": _behavior(src, as_of), "fact_order_detail": _fact(src, as_of)}
    tables |= {name: getattr(src, name) for name in sweep.TERMS if name not in tables}
    return sweep.retention_sweep(tables, f"{warehouse_dir(spark)}/{_stream_name('retained', root)}", as_of)


def _empty_content_ids(docs: DataFrame) -> DataFrame:
    """Documents with an empty chunk: the clean-up set of the soft-delete job."""
    from pyspark.sql import functions as F

    return docs.where(F.length("content") == 0).select("doc_id")


def soft_delete_documents(spark: SparkSession, root: str) -> DataFrame:
    return _maintain_chunks(spark, root, lambda docs: stores.soft_delete(docs, _empty_content_ids(docs)),
                            ["doc_id", "chunk_id", "version", "is_deleted"])


def lookup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Look up every stored document id (each once), plus ids that are not stored."""
    docs = _src(spark, root).doc_chunks
    from pyspark.sql import functions as F

    ids = docs.select("doc_id").unionByName(docs.select(F.concat("doc_id", F.lit("_missing")).alias("doc_id")))
    return stores.lookup_documents(docs, ids)


# Quality and diagnostics ----------------------------------------------------------

def _all_sources(src: Sources) -> dict[str, DataFrame]:
    from vitrine.sources.tables import SOURCE_TABLES

    return {name: src.table(name) for name in SOURCE_TABLES}


def null_ratio_profile(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.null_ratio_profile(_all_sources(_src(spark, root)), as_of)


def duplicate_ratio_check(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.duplicate_ratio_check(_all_sources(_src(spark, root)), as_of)


def freshness_check(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.freshness_check(_all_sources(_src(spark, root)), as_of)


def row_volume_check(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.row_volume_check(_all_sources(_src(spark, root)), as_of)


def count_consistency(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return quality.count_consistency(_all_sources(src), refresh.build_detail(src, as_of), as_of)


def quality_suite(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, stored: bool = False) -> DataFrame:
    """Run the preset checks on the warehouse, append them to the monitor, list alerts, return them.

    The tables are built anew from the source; with ``stored`` they are those that the last
    ``warehouse_refresh`` wrote, so a refresh that did not run shows as a stale table.
    """
    src, warehouse = _src(spark, root), warehouse_dir(spark)
    tables = refresh.stored_tables(spark, warehouse, as_of) if stored else refresh.build_all(src, as_of, utc_now())
    results = sinks.checkpoint_frame(quality.quality_suite(tables, as_of), warehouse, "quality_suite_run")
    sinks.append_table(results, warehouse, refresh.MONITOR_TABLE)
    sinks.replace_table(quality.alerts(results), warehouse, "quality_alerts")
    return results


def anomaly_history(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Monitor rows of one suite run per check date over the last week, then their history.

    The detail layer does not depend on the check date (apart from load
    times, which only the excluded freshness checks read), so it is built
    and written once and the eight runs share it; only the windowed
    summaries and marts are rebuilt per date.
    """

    from vitrine.operators.checks import union_all

    src = _src(spark, root)
    wh = warehouse_dir(spark)
    dwd = {name: sinks.checkpoint_frame(df, wh, f"anomaly_history_{name}")
           for name, df in refresh.build_detail(src, as_of).items()}
    runs = []
    for i in range(7, -1, -1):
        day = as_of - dt.timedelta(days=i)
        dws = refresh.build_summaries(dwd, day)
        built = {**dwd, **dws, **refresh.build_marts(dwd, dws, day)}
        runs.append(quality.quality_suite(built, day, with_freshness=False))
    return quality.anomaly_history(union_all(runs), as_of)


def date_coverage(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.date_coverage(_fact(_src(spark, root), as_of), as_of)


def daily_order_profile(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return quality.daily_order_profile(_fact(_src(spark, root), as_of), as_of)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_distribution(_fact(_src(spark, root)))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return quality.table_counts({"ods": _all_sources(src), "dwd": refresh.build_detail(src)})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.document_quality(_src(spark, root).doc_chunks)


def embedding_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.embedding_audit(stores.latest_product_vectors(_src(spark, root).product_vectors))


# Refresh ------------------------------------------------------------------------------

def ods_to_dwd_sync(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Write the four detail tables and report the rows written to each."""
    from pyspark.sql import functions as F

    src = _src(spark, root)
    written = refresh.write_detail(refresh.build_detail(src, as_of), warehouse_dir(spark))
    from vitrine.operators.checks import union_all

    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in written.items()
    ])


def warehouse_refresh(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF, layers: str = "full") -> DataFrame:
    return refresh.refresh(_src(spark, root), warehouse_dir(spark), as_of, layers)


# Recommendations ----------------------------------------------------------------------

def rule_recommend(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Write the portrait mart, then score the catalogue against it (the portrait is read several times)."""
    src = _src(spark, root)
    portrait = sinks.replace_table(_portrait(src, as_of), warehouse_dir(spark), "user_portrait")
    df = recommend.rule_recommend(portrait, _dim_product(src), as_of=as_of)
    return sinks.replace_table(df, warehouse_dir(spark), "product_recommend")


def user_profile_text(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return recommend.user_profile_text(_fact(src), _dim_product(src))


def popular_products(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return recommend.popular_products(summaries.product_sale_1d(_fact(src, as_of), as_of), _dim_product(src))


def recommend_feedback(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return recommend.recommend_feedback(src.served_recs, _behavior(src), _fact(src))


# Document import ----------------------------------------------------------------------

def read_import_json(spark: SparkSession, root: str) -> DataFrame:
    """Parse the JSON import files; unreadable files go to the quarantine table."""
    rows, quarantine = imports.parse_json_files(_src(spark, root).import_files)
    sinks.replace_table(quarantine, warehouse_dir(spark), "import_quarantine")
    return rows


def split_text_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    return imports.split_text_paragraphs(_src(spark, root).import_files)


def validate_import_documents(spark: SparkSession, root: str) -> DataFrame:
    """Validate every import row; the per-outcome counts are written beside the rows."""
    rows, _ = documents.import_rows(_src(spark, root).import_files)
    validated = sinks.checkpoint_frame(documents.validate_documents(rows), warehouse_dir(spark), "import_validation")
    sinks.replace_table(documents.validation_counts(validated), warehouse_dir(spark), "import_validation_counts")
    return validated.select(*documents.VALIDATED_COLUMNS)


def _chunk_store(spark: SparkSession, src: Sources) -> DataFrame:
    root = warehouse_dir(spark)
    if sinks.table_exists(spark, root, "doc_chunks"):
        return sinks.read_table(spark, root, "doc_chunks")
    return src.doc_chunks


def batch_import_documents(spark: SparkSession, root: str) -> DataFrame:
    """Import the dropped files: quarantine, count outcomes, embed and append accepted chunks."""
    src = _src(spark, root)
    wh = warehouse_dir(spark)
    chunks, validated, quarantine = documents.batch_import(src.import_files)
    sinks.replace_table(quarantine, wh, "import_quarantine")
    sinks.replace_table(documents.validation_counts(validated), wh, "import_validation_counts")
    written = sinks.checkpoint_frame(chunks, wh, "import_chunks")
    sinks.replace_table(_chunk_store(spark, src).unionByName(written, allowMissingColumns=True), wh, "doc_chunks")
    return written


def wiki_to_documents(spark: SparkSession, root: str) -> DataFrame:
    return imports.wiki_to_documents(_src(spark, root).wiki_articles)


def wiki_document_sync(spark: SparkSession, root: str) -> DataFrame:
    """Embed published wiki articles and upsert them into the chunk store by chunk key."""
    src = _src(spark, root)
    wh = warehouse_dir(spark)
    chunks, rejected = documents.wiki_sync_rows(imports.wiki_to_documents(src.wiki_articles))
    chunks = sinks.checkpoint_frame(chunks, wh, "wiki_chunks")
    sinks.replace_table(rejected, wh, "wiki_rejected")
    store = documents.upsert_chunks(_chunk_store(spark, src), chunks)
    sinks.replace_table(store, wh, "doc_chunks")
    return chunks


# Search ---------------------------------------------------------------------------------

def search_documents(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_documents(src.search_requests, src.doc_chunks)


def rerank_document_hits(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.rerank_document_hits(src.search_requests, src.doc_chunks)


def search_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Answer the document searches, append one log row per request to the query log, return the rows."""
    src = _src(spark, root)
    hits = search.search_documents(src.search_requests, src.doc_chunks)
    rows = sinks.checkpoint_frame(search.search_log_rows(src.search_requests, hits), warehouse_dir(spark),
                                  "query_log_batch")
    sinks.append_table(rows, warehouse_dir(spark), "query_log")
    return rows


def search_products_vector(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_products_vector(src.search_requests, src.product_vectors)


def search_products_dot(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_products_dot(src.search_requests, src.product_vectors)


def search_products_keyword(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_products_keyword(src.search_requests, src.product_vectors)


def search_products_hybrid(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_products_hybrid(src.search_requests, src.product_vectors)


def search_threshold(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_threshold(src.search_requests, src.product_vectors)


def search_personalized(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.search_personalized(src.search_requests, src.search_callers, src.product_vectors,
                                      marts.user_preferences(_fact(src), _dim_product(src)))


def product_search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every product request in its mode; requests without an answer go to a rejects table."""
    src = _src(spark, root)
    hits, rejected = search.product_search_batch(src.search_requests, src.product_vectors)
    sinks.replace_table(rejected, warehouse_dir(spark), "product_search_rejected")
    return hits


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.similar_products(src.search_requests, src.product_vectors)


# Embeddings ------------------------------------------------------------------------------

def embed_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passage vector of every chunk's content."""
    chunks = _src(spark, root).doc_chunks.select("doc_id", "chunk_id", "version", "content")
    return vectors.passage_vectors(chunks, "content", out_col="content_embedding")


def embed_queries(spark: SparkSession, root: str) -> DataFrame:
    """Query vector of every logged search text."""
    reqs = _src(spark, root).search_requests.select("query_id", "query")
    return vectors.query_vectors(reqs, "query")


def embed_cached(spark: SparkSession, root: str) -> DataFrame:
    """Search texts through the query-vector cache; the refreshed cache replaces the stored one."""
    src = _src(spark, root)
    wh = warehouse_dir(spark)
    cache = sinks.read_table(spark, wh, "query_vector_cache") if sinks.table_exists(spark, wh, "query_vector_cache") \
        else None
    rows, new_cache = vectors.embed_cached(src.search_requests.select("query_id", "query"), cache,
                                          now=dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    rows = sinks.checkpoint_frame(rows, wh, "embed_cached_rows")
    sinks.replace_table(new_cache, wh, "query_vector_cache")
    return rows


def vectorize_products(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole product vector table from the catalogue."""
    src = _src(spark, root)
    wh = warehouse_dir(spark)
    rows = sinks.checkpoint_frame(vectors.vectorize_products(_dim_product(src)), wh, "vectorize_products")
    sinks.replace_table(rows.drop("product_text"), wh, "product_vectors", sort_by=["product_id"])
    return rows


def _vector_store(spark: SparkSession, src: Sources) -> DataFrame:
    wh = warehouse_dir(spark)
    if sinks.table_exists(spark, wh, "product_vectors"):
        return sinks.read_table(spark, wh, "product_vectors")
    return src.product_vectors


def vectorize_selected(spark: SparkSession, root: str) -> DataFrame:
    """Re-embed the products named by the change feed and upsert them into the vector table."""
    src = _src(spark, root)
    wh = warehouse_dir(spark)
    store = sinks.checkpoint_frame(_vector_store(spark, src), wh, "vector_store_before")
    report, new_vectors = vectors.vectorize_selected(_dim_product(src), src.product_changes.select("product_id"),
                                                     store)
    sinks.replace_table(new_vectors, wh, "product_vectors", sort_by=["product_id"])
    return report


def vector_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    return vectors.vector_pair_scores(_src(spark, root).doc_chunks)


def semantic_orders(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return vectors.semantic_orders(_fact(src), _dim_product(src))


def profile_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Vector recommendations for every live user, appended to the recommendation table."""
    src = _src(spark, root)
    wh = warehouse_dir(spark)
    fact = sinks.checkpoint_frame(_fact(src), wh, "profile_recommend_fact")
    products = _dim_product(src)
    popular = recommend.popular_products(summaries.product_sale_1d(fact, days=None), products)
    recs = vectors.profile_recommend(recommend.user_profile_text(fact, products), _dim_user(src), fact,
                                     stores.latest_product_vectors(src.product_vectors), popular,
                                     persist=lambda df, name: sinks.checkpoint_frame(df, wh, name))
    recs = sinks.checkpoint_frame(recs, warehouse_dir(spark), "profile_recommend")
    sinks.append_table(recs, warehouse_dir(spark), "product_recommend_vector")
    return recs


# Approximate search ------------------------------------------------------------------------

def _ann(spark: SparkSession, src: Sources, n_lists: int = 32):
    wh = warehouse_dir(spark)
    cents, assignment = search.ann_index(src.product_vectors, n_lists,
                                         persist=lambda df, name: sinks.checkpoint_frame(df, wh, name))
    from vitrine.operators.ivf import centroid_table

    sinks.replace_table(centroid_table(spark, cents), wh, "ann_centroids")
    assignment = sinks.replace_table(assignment, wh, "ann_assignment", sort_by=["list_id", "product_id"])
    return cents, assignment


def ann_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the inverted-file index; centroids and assignments are written as tables."""
    _, assignment = _ann(spark, _src(spark, root))
    return assignment


def ann_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer the product requests approximately through a freshly built index."""
    src = _src(spark, root)
    cents, assignment = _ann(spark, src)
    return search.ann_search(src.search_requests, src.product_vectors, cents, assignment)


# Streams ----------------------------------------------------------------------------------

def _stream_name(kind: str, root: str) -> str:
    """A stream's state belongs to its source folder: one checkpoint per (job, folder)."""
    import hashlib

    return f"{kind}_{hashlib.md5(root.rstrip('/').encode('utf-8')).hexdigest()[:10]}"


def stream_gmv_1d(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    lines = stream_sources.read_stream(spark, root, "order_lines")
    return stream_summaries.stream_gmv_1d(lines, src.shop_orders, name=_stream_name("stream_gmv_1d", root))


def stream_product_behavior(spark: SparkSession, root: str) -> DataFrame:
    _src(spark, root)
    events = stream_sources.read_stream(spark, root, "user_actions")
    return stream_summaries.stream_product_behavior(events, name=_stream_name("stream_product_behavior", root))


def stream_query_stats(spark: SparkSession, root: str) -> DataFrame:
    _src(spark, root)
    logs = stream_sources.read_stream(spark, root, "search_requests")
    return stream_summaries.stream_query_stats(logs, name=_stream_name("stream_query_stats", root))


def stream_doc_growth(spark: SparkSession, root: str) -> DataFrame:
    _src(spark, root)
    chunks = stream_sources.read_stream(spark, root, "doc_chunks")
    return stream_summaries.stream_doc_growth(chunks, name=_stream_name("stream_doc_growth", root))


def stream_order_fact(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """The order-line fact, kept current while orders and their lines arrive as two streams."""
    lines, orders = (stream_sources.read_stream(spark, root, name) for name in ("order_lines", "shop_orders"))
    return order_fact.stream_order_fact(lines, orders, as_of, name=_stream_name("stream_order_fact", root))


def stream_product_changes(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    changes = stream_sources.read_stream(spark, root, "product_changes")
    return stream_summaries.stream_product_changes(changes, src.shop_products,
                                                   name=_stream_name("stream_product_changes", root))


# Ad hoc export ----------------------------------------------------------------------------

def export_query_json(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's category report over the source and detail layers, as JSON lines."""
    from vitrine.plans import export

    src = _src(spark, root)
    tables = {name: src.table(name) for name in ("shop_users", "shop_products", "shop_orders", "order_lines",
                                                 "user_actions")}
    tables.update({"dim_user": _dim_user(src), "dim_product": _dim_product(src), "fact_order_detail": _fact(src),
                   "fact_user_behavior": _behavior(src)})
    return export.query_json(spark, export.CATEGORY_REPORT_SQL, tables)


# Further reports --------------------------------------------------------------------------

def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return marts.repeat_purchase_rate(_fact(src), _dim_product(src))


def zero_result_searches(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return search.zero_result_searches(src.search_requests, search.search_documents(src.search_requests,
                                                                                    src.doc_chunks))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily conversion from step to step; the visits behind it are written as a table."""
    src = _src(spark, root)
    visits = shop_reports.funnel_sessions(src.user_actions, src.checkout_events, src.shop_orders)
    return shop_reports.session_funnel(sinks.replace_table(visits, warehouse_dir(spark), "user_sessions"))


def segment_migration(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    return shop_reports.segment_migration(_dim_user(src), _fact(src, as_of), as_of)


def price_realisation(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return shop_reports.price_realisation(_fact(src), _dim_product(src), src.product_changes)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return shop_reports.bought_together(_fact(_src(spark, root)))


def dashboard_lists(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, root)
    fact = _fact(src, as_of)
    return shop_reports.dashboard_lists(src.served_recs, summaries.trade_user_1d(fact, as_of), summaries.product_sale_1d(fact, as_of))


def search_click_quality(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    hits, _ = search.product_search_batch(src.search_requests, src.product_vectors)
    return search.search_click_quality(src.search_requests, src.search_callers, hits, _behavior(src))


def order_semantics_load(spark: SparkSession, root: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Write the order-semantics table anew, by month of the order date, without orders past their term."""
    src = _src(spark, root)
    rows = vectors.order_semantics(_fact(src, as_of), _dim_product(src), as_of)
    out = sinks.replace_table(rows.withColumn("order_month", _month("order_date")), warehouse_dir(spark), "order_semantics",
                              partition_by=["order_month"])
    return out.drop("order_month")
