"""Text quality by logistic regression over hashed word n-grams, trained online.

Weights follow the regularised leader (FTRL-Proximal). Words are runs of letters and
digits and runs of other characters; features are single words, pairs, and words that the
text has had before, hashed into a fixed number of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import mixed, slices, words
from vitrine.session import ship_package

WEIGHTS_BITS = 18


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams of each text, and where each text's begin."""
    found = words(texts, marks=True)
    one, count = found.hash, found.count
    text = np.repeat(np.arange(len(count)), count).astype(np.uint64)
    two = mixed(one[:-1] * np.uint64(3) + one[1:])
    two[text[:-1] != text[1:]] = 0
    two = np.append(two, np.zeros(min(1, len(one)), np.uint64))
    # a pair that the text has had before counts as a repetition, whatever its words
    key = two + mixed(text + np.uint64(1))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), np.uint64)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    ids = np.stack([one, two, again], 1) >> np.uint64(1)
    ids = (mixed(ids + np.arange(3, dtype=np.uint64)) >> np.uint64(64 - WEIGHTS_BITS)).astype(np.int64)
    return ids.ravel(), found.first * 3


def _margins(weights: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.add.reduceat(np.append(weights[ids], 0.0), first[:-1])
    size = np.diff(first)
    return np.where(size > 0, total / np.maximum(size, 1), 0.0) * SCALE


#: Mean n-gram weight times this is the margin, so that long and short texts are alike.
SCALE = 20.0


def _train(batches: Iterator[pa.RecordBatch], passes: int, alpha: float, beta: float, l1: float, l2: float) -> Iterator[pa.RecordBatch]:
    """One row with the weights as float64 bytes; the last weight is that of every text."""
    size = (1 << WEIGHTS_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    examples = []
    for batch in batches:
        for part in slices(batch):
            ids, first = _features(part.column("text"))
            for k, label in enumerate(part.column("label").to_pylist()):
                own, count = np.unique(ids[first[k]:first[k + 1]], return_counts=True)
                value = SCALE * count / max(1, count.sum())
                examples.append((np.append(own, size - 1).astype(np.int32), np.append(value, 1.0).astype(np.float32), label))
    leader = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    for _ in range(passes):
        for own, value, label in examples:
            w = leader(z[own], n[own])
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[own] += gradient - (np.sqrt(n[own] + gradient ** 2) - np.sqrt(n[own])) / alpha * w
            n[own] += gradient ** 2
    yield pa.RecordBatch.from_arrays([pa.array([leader(z, n).tobytes()], pa.binary())], ["weights"])


def train_quality(labelled: DataFrame, most_examples: int = 12_000, passes: int = 3,
                  alpha: float = 0.1, beta: float = 1.0, l1: float = 0.01, l2: float = 1.0) -> bytes:
    """Fit the weights on ``doc_id``, ``text`` and ``label`` (0 or 1).

    Rows without a label are left out. The fit takes a sample of about
    ``most_examples`` rows, chosen by a hash of ``doc_id``: its one task holds no more, however
    large the table is. Without examples all weights are zero.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("label is not null")
    spread = F.xxhash64("doc_id")
    share = most_examples / max(1, rows.select("doc_id").count())
    sample = (rows.where(F.pmod(spread, F.lit(1_000_000)) < share * 1_000_000)
              .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
              .repartition(1).sortWithinPartitions(spread, "doc_id"))
    train = lambda batches: _train(batches, passes, alpha, beta, l1, l2)
    fitted = sample.mapInArrow(train, "weights binary").first()
    return bytes(fitted[0]) if fitted else bytes(8 * ((1 << WEIGHTS_BITS) + 1))


def score_quality(documents: DataFrame, weights: bytes) -> DataFrame:
    """``doc_id`` and ``score``: the probability (0 to 1) that a text's label is 1.

    Only ``text`` decides. A null or blank text gets the score that the fit gives to any
    text before its words count. An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.frombuffer(shared.value)
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                margin = _margins(w, *_features(part.column("text"))) + w[-1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
