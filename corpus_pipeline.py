"""From raw documents to encoded training text.

Each stage takes the documents that the one before it kept. ``run`` applies all of them
to ``{folder}/documents.parquet`` and writes every stage's result to the shared checkpoint
folder before the next one reads it. The first stage numbers the rows, and the later ones
tell them apart by that number, as a ``doc_id`` may be null or stand in several rows. The numbers,
and with them which blocks a mix takes, follow from how Spark splits the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.exact_duplicates import DigestIndex
from vitrine.llm.languages import UNKNOWN, identify_languages, train_languages
from vitrine.llm.mixing import document_sizes, mix, mixed_documents
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.pieces import Pieces, encode_texts, fit_likelihoods
from vitrine.llm.store import new_folder, written


ROW = "row_number"


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with the row's number as their ``doc_id``."""
    return docs.drop("doc_id").withColumnRenamed(ROW, "doc_id")


def _one_of_each(docs: DataFrame, found: DataFrame, group: str, first: Column) -> DataFrame:
    """Of the rows that ``found`` puts in a group, the one that is least by ``first``."""
    rows = found.select(F.col("doc_id").alias(ROW), group).join(docs.select(ROW, "doc_id"), ROW)
    stays = rows.groupBy(group).agg(F.min_by(ROW, F.struct(F.col("doc_id").isNull(), first, ROW)).alias(ROW))
    return docs.join(stays.select(ROW), ROW, "left_semi").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language; the languages are learnt from the labelled ones."""
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    found = identify_languages(docs.select("doc_id", "text", others), train_languages(docs), keep=["text", "others"])
    known = found.where(F.col("lang_pred") != UNKNOWN).select("doc_id", "text", "others.*")
    return known.select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with equal texts."""
    found = DigestIndex(spark, new_folder(spark, "digest-index")).append(_by_row(docs))
    return _one_of_each(docs, found, "text_sha256", -F.col("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _one_of_each(docs, near_duplicates(_by_row(docs)), "component_id", F.col("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents by its target weight; a document read again has a row for each reading."""
    _, pieces = mix(written(document_sizes(_by_row(docs)), "sizes"))
    own = docs.withColumnRenamed("doc_id", "own_id").withColumnRenamed(ROW, "doc_id")
    return mixed_documents(own, pieces).withColumnRenamed("doc_id", ROW).withColumnRenamed("own_id", "doc_id")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    return encode_texts(docs, fit_likelihoods(docs, Pieces.load()))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
