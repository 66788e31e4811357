"""Toxicity of texts by logistic regression over scaled character n-grams.

A feature is whether a text has an n-gram of three to six characters, hashed into a fixed
number of features. Its value is the naive Bayes log-count ratio: how much more often toxic
texts have it than others. Only n-grams whose ratio stands out from chance enter the fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitrine.llm.store import written
from vitrine.llm.words import mixed, slices
from vitrine.session import ship_package

FEATURES_BITS = 20
SHORTEST, LONGEST = 3, 6
BLOCK_CHARACTERS = 1 << 19


@dataclass
class ToxicityModel:
    """Numbers of the n-grams that count, ascending, their weights, and the margin of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    margin: float


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of all n-grams, with the number of the text that has each; in blocks, so long texts take no more memory."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(padded), dtype=np.int32), [*map(len, padded)])
    for at in range(0, len(points), BLOCK_CHARACTERS):
        part, own = (x[at:at + BLOCK_CHARACTERS + LONGEST - 1] for x in (points, owner))
        hashes = np.zeros(min(len(part), BLOCK_CHARACTERS), np.uint64)
        for n in range(1, LONGEST + 1):
            count = min(len(hashes), len(part) - n + 1)
            hashes = hashes[:count] * np.uint64(0x9E3779B97F4A7C15) + (part[n - 1:n - 1 + count] + np.uint32(n))
            if n >= SHORTEST:
                whole = own[:count] == own[n - 1:n - 1 + count]
                yield (mixed(hashes[whole]) >> np.uint64(64 - FEATURES_BITS)).astype(np.int64), own[:count][whole]


def _present(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature numbers, once each, by text and then feature; only features that ``wanted`` marks."""
    keys = [np.zeros(0, np.int64)]
    for feature, text in _grams(texts):
        if wanted is not None:
            some = np.flatnonzero(wanted[feature])
            feature, text = feature[some], text[some]
        keys.append((text.astype(np.int64) << FEATURES_BITS) | feature)
    key = np.sort(np.concatenate(keys))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    return key >> FEATURES_BITS, key & ((1 << FEATURES_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of the partition have each feature."""
    counts = np.zeros((2, 1 << FEATURES_BITS), np.int64)
    for batch in batches:
        for part in slices(batch, most_bytes=1 << 20):
            text, feature = _present(part.column("text"))
            toxic = part.column("label").to_numpy()[text] == 1
            for k, some in enumerate((toxic, ~toxic)):
                counts[k] += np.bincount(feature[some], minlength=1 << FEATURES_BITS)
    found = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts[:, found])], ["feature", "toxic", "other"])


def train_toxicity(documents: DataFrame, labels: DataFrame, most_examples: int = 50_000, least_deviation: float = 3.0, least_ratio: float = 1.0,
                   penalty: float = 1e-3, iterations: int = 60) -> ToxicityModel:
    """Fit on the texts of ``documents`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``label``: 1 for toxic, 0 for others).

    A document with several labels is toxic if one of them says so; null labels don't count. If more than
    ``most_examples`` documents are labelled, a hash of ``doc_id`` chooses about so many of them. Their labels are small
    enough to be sent to the texts, so no text is shuffled.
    An n-gram's log-count ratio must be ``least_ratio`` and ``least_deviation`` standard deviations from
    zero at least, as more and more ratios differ from zero when texts become many. ``penalty`` weighs the squared weights. If no row or only one label is given, no n-gram
    counts and all texts get the smoothed share of toxic rows as their score.
    """
    spark = documents.sparkSession
    ship_package(spark)
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = most_examples / max(1, known.count())
    examples = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = documents.select("doc_id", "text").join(F.broadcast(examples), "doc_id").select("text", "label")
    size = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    none = np.zeros(0)
    if not toxic or not other:
        return ToxicityModel(none.astype(np.int64), none, math.log((toxic + 1) / (other + 1)))
    in_toxic, in_other = F.sum("toxic") + 1, F.sum("other") + 1
    ratios = (rows.mapInArrow(_count, "feature long, toxic long, other long").groupBy("feature")
              .agg((F.log(in_toxic / (toxic + 2)) - F.log(in_other / (other + 2))).alias("ratio"),
                   F.sqrt(1 / in_toxic + 1 / in_other).alias("deviation"))
              .where(F.abs("ratio") >= F.greatest(F.lit(least_ratio), least_deviation * F.col("deviation"))))
    # there are at most 2 ** FEATURES_BITS of them
    chosen = sorted((r.feature, r.ratio) for r in ratios.select("feature", "ratio").collect())
    features, ratio = np.array([f for f, _ in chosen], np.int64), np.array([r for _, r in chosen])
    if not chosen:
        return ToxicityModel(features, none, math.log((toxic + 1) / (other + 1)))
    shared = spark.sparkContext.broadcast((features, ratio))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, ratio = shared.value
        wanted = np.zeros(1 << FEATURES_BITS, bool)
        wanted[features] = True
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                text, feature = _present(part.column("text"), wanted)
                place = np.searchsorted(features, feature)
                first = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
                n = part.num_rows
                vectors = pa.StructArray.from_arrays([
                    pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, len(features), np.int32)),
                    pa.ListArray.from_arrays(first, pa.array(place.astype(np.int32))), pa.ListArray.from_arrays(first, pa.array(ratio[place])),
                ], ["type", "size", "indices", "values"])
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.float64()), vectors], ["label", "features"])

    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    fitted = LogisticRegression(regParam=penalty, maxIter=iterations, standardization=False).fit(
        written(rows.mapInArrow(scaled, schema), "toxicity-features"))
    return ToxicityModel(features, fitted.coefficients.toArray() * ratio, fitted.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``: the probability (0 to 1) that a text is toxic.

    Only ``text`` decides; other columns are ignored. A null or empty text has no n-grams and gets the
    score that the fit gives to such texts. One row per row; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        weights = np.zeros(1 << FEATURES_BITS)
        weights[own.features] = own.weights
        wanted = weights != 0
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                text, feature = _present(part.column("text"), wanted)
                margin = np.bincount(text, weights[feature], part.num_rows) + own.margin
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
