"""Long byte strings that occur more than once, found in suffix orders built by hash comparison.

Texts are sharded by the anchors of their passages and by what stands beside them, so that
equal passages meet in one shard, and a common line with other text around it makes no large one. There, the texts after the anchors are sorted as suffixes, and the texts before them
as reversed prefixes. Two of them are compared by a binary search for their common
extension over polynomial hashes, and each extension that counts is verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.passages import contents, shared_stretches, solved, stretches
from vitrine.llm.store import written
from vitrine.llm.words import BYTE_CODES, joined_bytes, mixed, powers, slices
from vitrine.session import ship_package

WINDOW_BYTES = 400
ANCHOR_BYTES = 32
#: A window has as many bytes before its anchor or after it, at least.
BESIDE = (WINDOW_BYTES - ANCHOR_BYTES) // 2


class Suffixes:
    """Strings ``data[start:end]`` with a group each, in the order of group and content."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray):
        self.data, self.start, self.size, self.group = np.append(data, np.uint8(0)), start, end - start, group
        self.powers = powers(0x9E3779B97F4A7C15, len(data) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * self.powers[:len(data)])])
        self.order = self._sorted()

    def _hash(self, i: np.ndarray, size: np.ndarray, top: int) -> np.ndarray:
        at = self.start[i]
        return (self.sums[at + size] - self.sums[at]) * self.powers[top - at]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common beginning of strings i and j, by binary search over prefix hashes."""
        most = np.minimum(self.size[i], self.size[j])
        low, high, top = np.zeros_like(most), most, len(self.data) - 1
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self._hash(i, middle, top) == self._hash(j, middle, top)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def verified(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """As ``common``, with all its bytes compared, so that a hash collision only shortens it to the truth."""
        size = self.common(i, j)
        if size.sum():
            pair = np.repeat(np.arange(len(size)), size)
            step = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
            wrong = np.flatnonzero(self.data[self.start[i][pair] + step] != self.data[self.start[j][pair] + step])
            np.minimum.at(size, pair[wrong], step[wrong])
        return size

    def _less(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether string i comes before string j; of equal ones the smaller number comes first."""
        size = self.common(i, j)
        a, b = self.data[self.start[i] + size].astype(int), self.data[self.start[j] + size].astype(int)
        a[size == self.size[i]], b[size == self.size[j]] = -1, -1
        within = (a < b) | ((a == b) & (i < j))
        return np.where(self.group[i] == self.group[j], within, self.group[i] < self.group[j])

    def _sorted(self) -> np.ndarray:
        """Mergesort: all pairs of neighbouring runs are merged at once, each element by its rank in the other run."""
        n, order, width = len(self.start), np.argsort(self.group, kind="stable"), 1
        place = np.arange(n)
        while width < n:
            run = place // width
            other = (run ^ 1) * width
            low, high = np.minimum(other, n), np.minimum(other + width, n)
            low0 = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                before = self._less(order[middle], order[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = np.empty_like(order)
            merged[place - run * width + (low - low0) + (run >> 1) * 2 * width] = order
            order, width = merged, 2 * width
        return order


def _repeated_windows(shard: pa.Table) -> pa.RecordBatch:
    """For each stretch, the ranges of its windows that also occur elsewhere."""
    column = lambda name: shard.column(name).to_numpy()
    data, offsets = joined_bytes(shard.column("piece").combine_chunks())
    start, end = offsets[:-1], offsets[1:] - 1
    anchor = start + column("anchor_at")
    _, group = np.unique(column("shard"), return_inverse=True)
    windows, before = column("windows").astype(np.int64), column("anchor_at").astype(np.int64)
    n = len(start)
    after = Suffixes(data, anchor, end, group)
    ahead = Suffixes(data[::-1].copy(), len(data) - anchor, len(data) - start, group)

    # a window that begins x bytes before its anchor is shared with j if x <= left and x >= WINDOW_BYTES - right
    shared = np.zeros(windows.sum() + 1, np.int64)
    first = np.cumsum(windows) - windows
    low, high = np.full(n, WINDOW_BYTES), np.full(n, -1)

    def cover(i: np.ndarray, least: np.ndarray, most: np.ndarray) -> None:
        a, b = np.maximum(before[i] - most, 0), np.minimum(before[i] - least, windows[i] - 1)
        ok = a <= b
        np.add.at(shared, first[i][ok] + a[ok], 1)
        np.add.at(shared, first[i][ok] + b[ok] + 1, -1)

    for order in (after.order, ahead.order):
        near = group[order[1:]] == group[order[:-1]]
        a, b = order[:-1][near], order[1:][near]
        left, right = ahead.verified(a, b), after.verified(a, b)
        for i in (a, b):
            cover(i, WINDOW_BYTES - right, left)
            np.minimum.at(low, i, WINDOW_BYTES - right)
            np.maximum.at(high, i, left)
    again = np.flatnonzero(column("times") > 1)
    cover(again, np.zeros(len(again), np.int64), before[again])

    # neighbours have the longest extensions to each side; windows between those bounds that no neighbour
    # has may still be shared with a third stretch, which their own hashes tell
    own = np.repeat(np.arange(n), windows)
    x = before[own] - (np.arange(len(own)) - first[own])
    found = np.cumsum(shared[:-1]) > 0
    unsure = ~found & (x >= low[own]) & (x <= high[own])
    if unsure.any():
        wanted = np.unique(group[own[unsure]] * 1024 + x[unsure])
        cell = group[own] * 1024 + x
        some = np.flatnonzero(np.isin(cell, wanted))
        at = anchor[own[some]] - x[some]
        hashes = (after.sums[at + WINDOW_BYTES] - after.sums[at]) * after.powers[len(data) - at]
        _, which, times = np.unique(mixed(hashes) ^ mixed(cell[some].astype(np.uint64)), return_inverse=True, return_counts=True)
        found[some] |= times[which] > 1
    # runs of shared windows, none of which goes on into the next stretch
    stretch_begins = np.zeros(len(found) + 1, bool)
    stretch_begins[np.append(first, len(found))] = True
    begin = np.flatnonzero(found & (stretch_begins[:-1] | ~np.concatenate([[False], found[:-1]])))
    stop = np.flatnonzero(found & (stretch_begins[1:] | ~np.concatenate([found[1:], [False]]))) + 1
    counts = np.searchsorted(begin, np.append(first, windows.sum()))
    base = first[own[begin]] if len(begin) else begin
    return pa.RecordBatch.from_arrays(
        [shard.column("anchor").combine_chunks(), shard.column("content").combine_chunks(),
         pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(
             [pa.array(begin - base, pa.int64()), pa.array(stop - base, pa.int64())], ["start", "end"]))],
        ["anchor", "content", "repeats"])


def _sharded(pieces: DataFrame) -> DataFrame:
    """Each stretch in the ``shard`` of its anchor and the bytes after it, and in that of the bytes before it.

    Equal windows share one of the two.
    """
    at, size = F.col("anchor_at"), F.lit(BESIDE)
    beside = lambda side, start: F.xxhash64("anchor", F.lit(side), F.substring("piece", start + 1, size))
    after = F.when(F.octet_length("piece") >= at + ANCHOR_BYTES + BESIDE, beside("after", at + ANCHOR_BYTES))
    before = F.when(at >= BESIDE, beside("before", at - BESIDE))
    return pieces.withColumn("shard", F.explode(F.array_compact(F.array(after, before))))


def _find(texts: pa.Array) -> tuple:
    data, offsets = joined_bytes(texts)
    padded = np.concatenate([data, np.zeros(ANCHOR_BYTES + 8, np.uint8)])
    eights = np.empty(len(data) + ANCHOR_BYTES, np.uint64)
    for k in range(8):
        own = padded[k:k + (len(padded) - k) // 8 * 8].view(np.uint64)
        eights[k::8] = own[:len(eights[k::8])]
    keys = np.zeros(len(data), np.uint64)
    for k in range(0, ANCHOR_BYTES, 8):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + eights[k:k + len(data)]
    begin = offsets[:-1]
    return (keys := mixed(keys)), stretches(keys, begin, offsets[1:] - WINDOW_BYTES, WINDOW_BYTES - ANCHOR_BYTES + 1), begin


def _cut(texts: pa.Array, wanted: list) -> list[bytes]:
    data, offsets = joined_bytes(texts)
    data = data.tobytes()
    return [data[at + s["first"]:at + s["first"] + s["windows"] + WINDOW_BYTES - 1]
            for at, own in zip(offsets.tolist(), wanted) for s in own]


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows = []
            for doc, text, repeats in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))):
                data = (text or "").encode("utf-8", "surrogatepass")
                spans: list[list[int]] = []
                for s in sorted(repeats or (), key=lambda s: s["start"]):
                    if spans and s["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], s["end"])
                    else:
                        spans.append([s["start"], s["end"]])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(data), len(data) - len(kept), [{"start": a, "end": b} for a, b in spans], kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()))],
                ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Remove every byte in a string of 400 bytes that also starts anywhere else, in the same document or another.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``spans`` (removed runs from ``start`` to before
    ``end``) and ``kept`` (the other bytes, which may cut a character in two). All strings are judged
    on the input. Texts of fewer than 400 bytes are kept; a null text is empty. An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    shared = shared_stretches(documents, _find)
    ranges = "array<struct<start: long, end: long>>"
    found = written(solved(_sharded(contents(documents, shared, _cut)), _repeated_windows,
                           f"anchor long, content long, repeats {ranges}", by="shard").where(F.size("repeats") > 0), "repeats")
    span = lambda a, b: F.struct(a.cast("long").alias("start"), b.cast("long").alias("end"))
    whole = shared.where("same").select("doc_id", F.array(span(F.col("first"), F.col("first") + F.col("windows") + WINDOW_BYTES - 1)).alias("spans"))
    some = (shared.where("not same").join(found, ["anchor", "content"])
            .select("doc_id", F.transform("repeats", lambda r: span(F.col("first") + r.start, F.col("first") + r.end + WINDOW_BYTES - 1)).alias("spans")))
    repeats = whole.unionByName(some).where(F.size("spans") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("repeats"))
    return documents.join(repeats, "doc_id", "left").mapInArrow(
        _removed, f"doc_id long, n_bytes long, n_removed long, spans {ranges}, kept binary")
