"""Jobs over a folder of source tables: each reads ``{folder}/documents.parquet`` whole."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_repeats import remove_repeated_bytes
from vitrine.llm.collocations import collocations
from vitrine.llm.exact_duplicates import DigestIndex
from vitrine.llm.languages import identify_languages, train_languages
from vitrine.llm.mixing import document_sizes, mix, taken_words
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.pieces import Pieces, encode_texts, fit_likelihoods
from vitrine.llm.quality import score_quality, train_quality
from vitrine.llm.ranking import build_index, search
from vitrine.llm.secrets import KINDS, find_secrets
from vitrine.llm.store import new_folder, written
from vitrine.llm.toxicity import score_toxicity, train_toxicity
from vitrine.llm.word_repeats import remove_repeated_words

RANKED_SEARCH_SQL = files("vitrine.llm").joinpath("ranked_search.sql").read_text(encoding="utf-8")
PHRASE_COLLOCATIONS_SQL = files("vitrine.llm").joinpath("collocations.sql").read_text(encoding="utf-8")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(parts: int = 3, part: int = 1) -> Column:
    """True for one of so many parts of all documents, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, their digest, and all spans."""
    found = find_secrets(_documents(spark, folder))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin(*KINDS[:3]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of them."""
    documents = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train_quality(documents.select("doc_id", "text").where(~_held_out()).join(labels, "doc_id"))
    return score_quality(documents, weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from two thirds of them."""
    documents = _documents(spark, folder)
    model = train_languages(documents.where(~_held_out()))
    return identify_languages(documents, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, through a new digest index."""
    return DigestIndex(spark, new_folder(spark, "digest-index")).append(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix to target weights takes from every document."""
    return taken_words(*mix(written(document_sizes(_documents(spark, folder)), "sizes")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with its three most likely segmentations."""
    documents = _documents(spark, folder)
    return encode_texts(documents, fit_likelihoods(documents, Pieces.load()))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has their passage, and a digest of the rest."""
    return remove_repeated_words(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because their string occurs elsewhere, and a digest of the rest."""
    return remove_repeated_bytes(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of three quarters of them."""
    documents = _documents(spark, folder)
    held_out = _held_out(4, 2)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each item of ``{folder}/benchmark.parquet``."""
    return search(build_index(_documents(spark, folder)), spark.read.parquet(f"{folder}/benchmark.parquet"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of every language."""
    return collocations(_documents(spark, folder))
