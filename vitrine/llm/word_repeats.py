"""Passages of words that an earlier document has, found by backward search in FM-indexes.

Texts are sharded by the anchors of their passages and by the words beside them, so that equal passages
meet in one shard, and a common phrase with other text around it makes no large one. Each shard's passages are indexed: a suffix order, its Burrows-Wheeler transform in
a wavelet matrix of packed bits, and symbol counts. All passages are then streamed
through the index; a window's interval of suffixes names every document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.passages import contents, shared_stretches, solved, stretches
from vitrine.llm.store import written
from vitrine.llm.words import mixed, slices, words
from vitrine.session import ship_package

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: A window has as many words before its anchor or after it, at least.
BESIDE = (WINDOW_WORDS - ANCHOR_WORDS) // 2


class FMIndex:
    """An index of a row of symbols (from 0) for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        rank, width = symbols.astype(np.int64), 1
        while True:
            following = np.zeros(n, np.int64)
            following[:n - width] = rank[width:] + 1
            key = rank * (n + int(symbols.max(initial=0)) + 2) + following
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            rank = np.empty(n, np.int64)
            rank[self.order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            width *= 2
            if width >= depth:
                break
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        last = symbols[self.order - 1]
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = ((last >> bit) & 1).astype(bool)
            packed = np.packbits(np.concatenate([ones, np.zeros(64 - n % 64, bool)]), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32)
            self.levels.append((packed, counts, n - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.size = n

    def count_before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first ``place`` symbols of the transform."""
        low = np.zeros_like(place)
        for level, (packed, counts, zeros) in enumerate(self.levels):
            one = ((symbol >> (len(self.levels) - 1 - level)) & 1).astype(bool)
            moved = []
            for at in (low, place):
                inside = (at & 63).astype(np.uint64)
                ones = counts[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << inside) - np.uint64(1)))
                moved.append(np.where(one, zeros + ones, at - ones))
            low, place = moved
        return place - low

    def find(self, symbols: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The interval of the suffix order for each pattern ``symbols[start:start + length]``."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size, np.int64)
        for k in reversed(range(length)):
            symbol = symbols[start + k]
            low, high = (self.before[symbol] + self.count_before(symbol, at) for at in (low, high))
        return low, high


def _find(texts: pa.Array) -> tuple:
    found = words(texts)
    keys = _runs_everywhere(found.hash)
    begin, end = found.first[:-1], found.first[1:] - WINDOW_WORDS + 1
    return keys, stretches(keys, begin, end, WINDOW_WORDS - ANCHOR_WORDS + 1), begin


def _runs_everywhere(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ANCHOR_WORDS words at each place of a batch, whatever text they are in."""
    total = np.zeros(max(len(hashes) - ANCHOR_WORDS + 1, 0), np.uint64)
    for k in range(ANCHOR_WORDS):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k:k + len(total)]
    return mixed(total)


def _cut(texts: pa.Array, wanted: list) -> list[bytes]:
    found = words(texts)
    data = found.data.tobytes()
    return [data[found.start[at + s["first"]]:found.end[at + s["first"] + s["windows"] + WINDOW_WORDS - 2]]
            for at, own in zip(found.first, wanted) for s in own]


def _sharded(pieces: DataFrame) -> DataFrame:
    """Each stretch in the ``shard`` of its anchor and the words after it, and in that of the words before it.

    Equal windows share one of the two.
    """
    own, at = F.split(F.col("piece").cast("string"), r"[\x20\x09-\x0D]+"), F.col("anchor_at")
    beside = lambda side, start: F.xxhash64("anchor", F.lit(side), F.slice(own, start + 1, F.lit(BESIDE)))
    after = F.when(F.col("windows") + WINDOW_WORDS - 1 >= at + ANCHOR_WORDS + BESIDE, beside("after", at + ANCHOR_WORDS))
    before = F.when(at >= BESIDE, beside("before", at - BESIDE))
    return pieces.withColumn("shard", F.explode(F.array_compact(F.array(after, before))))


def _first_documents(shard: pa.Table) -> pa.RecordBatch:
    """For each stretch, the smallest doc_id that has each of its windows."""
    found = words(shard.column("piece").combine_chunks())
    count, doc = found.count, shard.column("doc_id").to_numpy()
    _, codes = np.unique(found.hash, return_inverse=True)
    # a separator ends each stretch
    at = np.arange(len(codes)) + np.repeat(np.arange(len(count)), count)
    symbols = np.zeros(len(codes) + len(count), np.int64)
    symbols[at] = codes + 1
    owner = np.repeat(doc, count + 1)
    index = FMIndex(symbols, WINDOW_WORDS)
    windows = count - WINDOW_WORDS + 1
    start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(np.cumsum(count + 1) - count - 1, windows)
    low, high = index.find(symbols, start, WINDOW_WORDS)
    low, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(low), np.int64)
    ends[which] = high
    least = np.minimum.reduceat(np.append(owner[index.order], doc.max()), np.stack([low, ends], 1).ravel())[::2][which]
    return pa.RecordBatch.from_arrays(
        [shard.column("anchor").combine_chunks(), shard.column("content").combine_chunks(),
         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(windows)]), pa.int32()), pa.array(least))],
        ["anchor", "content", "first_docs"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            data, total = found.data.tobytes(), np.zeros(len(found.hash) + 1, np.int64)
            for at, own in zip(found.first, part.column("repeats").to_pylist()):
                for s in own or ():
                    total[at + s["start"]] += 1
                    total[at + s["end"]] -= 1
            # a passage may end where the next text begins, so sums go on over all texts
            gone = np.cumsum(total[:-1]) > 0
            kept, spans = [], []
            for a, b in zip(found.first[:-1], found.first[1:]):
                kept.append(b" ".join(data[found.start[i]:found.end[i]] for i in np.flatnonzero(~gone[a:b]) + a))
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]])))
                spans.append([{"start": x, "end": y} for x, y in zip(edge[::2].tolist(), edge[1::2].tolist())])
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), found.first[:-1]) * (found.count > 0)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(found.count, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "spans", "text"])


def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """Remove every word in a run of 13 words that a document with a smaller id has too.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (removed words from ``start`` to before
    ``end``) and ``text`` (kept words, joined by one space). All runs are judged on the input.
    Texts of fewer than 13 words are kept; a null text has no words. An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    shared = shared_stretches(documents, _find).where("doc_id > low_doc or not same")
    first = written(solved(_sharded(contents(documents, shared, _cut)), _first_documents,
                           "anchor long, content long, first_docs array<long>", by="shard"), "first-documents")
    later = F.filter(F.transform("first_docs", lambda d, i: F.when(d < F.col("doc_id"), i)), lambda i: i.isNotNull())
    span = lambda a, b: F.struct(a.cast("long").alias("start"), b.cast("long").alias("end"))
    whole = shared.where("same").select("doc_id", F.array(span(F.col("first"), F.col("first") + F.col("windows") + WINDOW_WORDS - 1)).alias("spans"))
    some = (shared.where("not same").join(first, ["anchor", "content"])
            .select("doc_id", F.transform(later, lambda i: span(F.col("first") + i, F.col("first") + i + WINDOW_WORDS)).alias("spans")))
    repeats = whole.unionByName(some).where(F.size("spans") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("repeats"))
    return documents.join(repeats, "doc_id", "left").mapInArrow(
        _removed, "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string")
