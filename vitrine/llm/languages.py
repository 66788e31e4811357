"""Languages of texts as a mixture: shares by expectation-maximisation, the set by penalised likelihood.

Each language is a distribution over hashed byte trigrams of words. A text's words are
drawn from its languages by their shares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.words import slices, words
from vitrine.session import ship_package

BUCKETS = 1 << 16
UNKNOWN = "und"

_letters = np.zeros(256, np.uint8)
_letters[128:] = np.arange(128, 256)
_letters[65:91] = _letters[97:123] = np.arange(97, 123)
_mix = np.random.default_rng(5).integers(0, BUCKETS, (3, 256))
_first_code, _second_code, _third_code = (m[_letters].astype(np.uint16) for m in _mix)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram numbers at each byte; the bytes of each word with letters, as pairs of bounds; words before each text."""
    found = words(texts, marks=True)
    data = found.data
    letters = np.concatenate([[0], np.cumsum(_letters[data] > 0, dtype=np.int32)])
    real = letters[found.end] > letters[found.start]
    near = np.concatenate([[10], data, [10]])
    codes = _first_code[near[:-2]] ^ _second_code[near[1:-1]] ^ _third_code[near[2:]]
    bounds = np.stack([found.start[real], found.end[real]], 1).ravel()
    return codes, bounds, np.concatenate([[0], np.cumsum(real)])[found.first]


def train_languages(labelled: DataFrame, most_documents: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Trigram log-probabilities of each language, from ``doc_id``, ``text`` and ``lang``.

    Rows without a language are left out. Of a language with more than ``most_documents``
    documents, about so many are used, chosen by a hash of ``doc_id``; the share of each goes to
    all tasks, as the returned table has a column for each language anyway. Returns the languages in
    order and a table with a row for each trigram number.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("lang is not null").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(most_documents)) / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                codes, bounds, first = _trigrams(part.column("text"))
                inside = np.zeros(len(codes) + 1, np.int8)
                inside[bounds[::2]] += 1
                inside[bounds[1::2]] -= 1
                inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False) + 1
                ends = np.cumsum(sizes)
                for lang, start, end in zip(part.column("lang").to_pylist(), ends - sizes, ends):
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(codes[start:end][inside[start:end]], minlength=BUCKETS)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(total[some])], ["lang", "code", "n"])

    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.1)
    table[counts["code"].to_numpy(int), np.searchsorted(names, counts["lang"]) if len(names) else []] += counts["n"].to_numpy(float)
    return names, np.log(table / table.sum(0)).astype(np.float32)


def _shares(likely: np.ndarray, text: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text under ``allowed`` languages, and the log-likelihood they reach."""
    share = allowed / allowed.sum(1, keepdims=True)
    size = np.diff(first)[:, None]
    for _ in range(steps):
        part = likely * share[text]
        total = part.sum(1, keepdims=True)
        share = np.add.reduceat(part / total, first[:-1], axis=0) / size
    return share, np.add.reduceat(np.log((likely * share[text]).sum(1)), first[:-1])


def mixture(scores: np.ndarray, first: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Language shares of each text from its words' log-likelihoods; every text has words.

    Starting from the best single language, the next most frequent one joins the set as long
    as the log-likelihood grows by more than ``penalty`` times the logarithm of the word count.
    """
    n, languages = len(first) - 1, scores.shape[1]
    size = np.diff(first)
    text = np.repeat(np.arange(n), size)
    peak = scores.max(1, keepdims=True)
    likely = np.maximum(np.exp(scores - peak), 1e-30)
    single = np.add.reduceat(scores - peak, first[:-1], axis=0)
    best = single.max(1).astype(float)
    result = np.eye(languages)[single.argmax(1)]
    if languages == 1:
        return result
    # a text whose words all prefer its best language has nothing to gain from another
    open_ = np.flatnonzero(-best > penalty * np.log(size + 1))
    for k in range(2, languages + 1):
        if not len(open_):
            break
        own = np.isin(text, open_, kind="table")
        starts = np.concatenate([[0], np.cumsum(size[open_])])
        renamed = np.repeat(np.arange(len(open_)), size[open_])
        if k == 2:
            everything, _ = _shares(likely[own], renamed, starts, np.ones((len(open_), languages)))
            rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
        share, reached = _shares(likely[own], renamed, starts, (rank < k).astype(float))
        better = reached - best[open_] > penalty * np.log(size[open_] + 1)
        result[open_[better]] = share[better]
        best[open_[better]] = reached[better]
        open_, rank = open_[better], rank[better]
    return result


def identify_languages(documents: DataFrame, model: tuple[list[str], np.ndarray], keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (share of that language) and ``languages`` (all shares) of each text.

    Only ``text`` decides. A null text, one without letters, and any text under a model without
    languages is ``und`` with score 0 and no languages. The columns named in ``keep`` are returned
    as well. An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 19):
                texts = part.column("text")
                codes, bounds, first = _trigrams(texts)
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                some = np.flatnonzero((np.diff(first) > 0) & lettered) if names else np.zeros(0, int)
                share = np.zeros((part.num_rows, max(1, len(names))))
                if len(some):
                    scores = np.add.reduceat(np.concatenate([table[codes], np.zeros((1, len(names)), np.float32)]), bounds, axis=0)[::2]
                    text = np.repeat(np.arange(part.num_rows), np.diff(first))
                    used = np.isin(text, some, kind="table")
                    share[some] = mixture(scores[used], np.concatenate([[0], np.cumsum(np.diff(first)[some])]))
                top = share.argmax(1)
                known = share.max(1) > 0
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([names[t] if k else UNKNOWN for t, k in zip(top, known)], pa.string()),
                    pa.array(np.minimum(share.max(1), 1.0)),
                    pa.array([[(names[i], float(row[i])) for i in np.flatnonzero(row > 0)] for row in share], pa.map_(pa.string(), pa.float64())),
                    *map(part.column, keep),
                ], schema.names)

    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, languages map<string, double>")
    schema = StructType([*schema, *(documents.schema[c] for c in keep)])
    return documents.select("doc_id", "text", *(c for c in keep if c != "text")).mapInArrow(identify, schema)
