"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its distinct five-word shingles, A-Z lower-cased. Two
documents are linked when their sets have a Jaccard similarity of at least 0.75,
and a group is everything that links reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.store import written
from vitrine.llm.words import mixed, shingles, slices, words
from vitrine.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_ROWS = 32, 4


def circulant_minhash(items: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of each set ``items[first[i]:first[i + 1]]``; no set may be empty.

    One permutation of the 32-bit integers is applied once to every item. A second one,
    shifted around the circle by one place for each coordinate, gives all coordinates.
    """
    spread = (mixed(items) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((size, len(first) - 1), np.uint32)
    x, y = np.empty_like(spread), np.empty_like(spread)
    for k in range(size):
        np.subtract(spread, np.uint32(k), out=x)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        out[k] = np.minimum.reduceat(x, first[:-1])
    return out.T


def _bands(coordinates: np.ndarray, bands: int) -> np.ndarray:
    rows = coordinates.reshape(len(coordinates), bands, -1).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for r in range(rows.shape[2]):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
    return key


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most_bytes=1 << 19):
            items, first = shingles(words(part.column("text"), lower=True), SHINGLE_WORDS)
            sets = [np.unique(items[a:b]) for a, b in zip(first[:-1], first[1:])]
            some = np.flatnonzero(np.diff(first))
            keys = np.zeros((0, BANDS), np.uint64)
            if len(some):
                keys = _bands(circulant_minhash(items, np.append(first[some], first[-1]), BANDS * BAND_ROWS), BANDS)
            ends = np.zeros(part.num_rows + 1, np.int32)
            ends[some + 1] = BANDS
            digest = [mixed(s).sum(dtype=np.uint64) for s in sets], [mixed(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array(d, np.uint64).view(np.int64)) for d in digest),
                pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _similar_to_each(items: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that join differently labelled sets, at most one for each two labels that meet.

    Every pair with different labels has a member outside the most frequent label,
    so each of those is compared with all sets at once.
    """
    names, labels = np.unique(labels, return_inverse=True)
    labels = labels.copy()
    _, codes = np.unique(items, return_inverse=True)
    size = np.diff(first)
    inside = np.zeros(len(items) + 1, bool)
    links = []
    for x in np.flatnonzero(labels != np.bincount(labels).argmax()):
        own = codes[first[x]:first[x + 1]]
        inside[own] = True
        both = np.add.reduceat(inside[codes].astype(np.int64), first[:-1])
        inside[own] = False
        near = np.flatnonzero((100 * both >= PERCENT * (size + size[x] - both)) & (labels != labels[x]))
        for y in near:
            if labels[y] != labels[x]:
                links.append((x, y))
                labels[labels == labels[y]] = labels[x]
    return links


def _linked_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between groups that meet in a bucket; the rows of a bucket arrive together."""
    bucket, sets, docs, labels = None, [], [], []

    def links() -> Iterator[pa.RecordBatch]:
        if len(set(labels)) > 1:
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            found = [(docs[x], docs[y]) for x, y in _similar_to_each(np.concatenate(sets), first, np.array(labels))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    for batch in batches:
        for part in slices(batch):
            items, first = shingles(words(part.column("text"), lower=True), SHINGLE_WORDS)
            rows = zip(*(part.column(c).to_pylist() for c in ("key", "cell", "doc_id", "label")))
            for k, (key, cell, doc, label) in enumerate(rows):
                if (key, cell) != bucket:
                    yield from links()
                    bucket, sets, docs, labels = (key, cell), [], [], []
                sets.append(np.unique(items[first[k]:first[k + 1]]))
                docs.append(doc)
                labels.append(label)
    yield from links()


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a leader and a member that are alike; each leader's own text comes before its members'."""
    leader, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        for part in slices(batch):
            items, first = shingles(words(part.column("text"), lower=True), SHINGLE_WORDS)
            found = []
            for k, (lead, doc) in enumerate(zip(part.column("leader").to_pylist(), part.column("doc_id").to_pylist())):
                items_k = np.unique(items[first[k]:first[k + 1]])
                if lead == doc:
                    leader, own = lead, items_k
                    continue
                assert lead == leader
                least, most = sorted((len(own), len(items_k)))
                if 100 * least < PERCENT * most:
                    continue
                both = len(np.intersect1d(own, items_k, assume_unique=True))
                if 100 * both >= PERCENT * (least + most - both):
                    found.append((lead, doc))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def verified(pairs: DataFrame, texts: DataFrame, members_per_task: int = 500) -> DataFrame:
    """The pairs (``leader``, ``doc_id``) whose full shingle sets are alike, as links ``a``, ``b``.

    A leader's text is sent once for every ``members_per_task`` members, so a leader with
    very many members is spread over many tasks.
    """
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / members_per_task).cast("int").alias("parts"))
    members = pairs.join(parts, "leader").select("leader", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    leaders = parts.select("leader", F.col("leader").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (members.unionByName(leaders).join(texts, "doc_id")
            .select("leader", "part", "doc_id", "text")
            .repartition("leader", "part")
            .sortWithinPartitions("leader", "part", F.col("doc_id") != F.col("leader"))
            .mapInArrow(_linked, "a long, b long"))


def bucket_links(members: DataFrame, texts: DataFrame, block: int = 2000) -> DataFrame:
    """Links between differently labelled members of the same bucket, from their full shingle sets.

    ``members`` has ``key``, ``doc_id`` and ``label``. A bucket of more than ``block``
    members is compared block by block, so no task holds more than two blocks.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.greatest(own, other) * F.col("blocks") + F.least(own, other))
    return (members.join(blocks, "key")
            .select("key", F.explode(cells).alias("cell"), "doc_id", "label")
            .join(texts, "doc_id")
            .select("key", "cell", "doc_id", "label", "text")
            .repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(_linked_in_buckets, "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group)
    and ``kept`` (true for that one document). A null or blank text has no shingles and
    is a group of its own; equal texts are always grouped; an empty table gives no rows.

    Documents with equal sets are first represented by one of them. Representatives
    that share a band are candidates: each bucket's best connected member is compared
    with all others, then members that are still in different groups with each other.
    With 32 bands of 4 coordinates, a pair at the threshold shares no band once in
    200,000 times.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    signed = written(documents.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("same_id"))
    rows = (signed.join(same.select(F.col("same_id").alias("doc_id")), "doc_id", "left_semi")
            .select(F.explode("bands").alias("key"), "doc_id"))
    shared = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(rows.join(shared, "key"), "buckets")
    texts = written(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    met = members.groupBy("doc_id").agg(F.sum("size").alias("met"))
    leaders = members.join(met, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("leader"))
    others = written(members.join(leaders, "key").where("doc_id <> leader").select("key", "leader", "doc_id", "size"), "pairs")
    links = written(verified(others.select("leader", "doc_id").distinct(), texts), "links")
    groups = written(components(links), "groups")

    labelled = (others.where("size > 2").join(groups, F.col("doc_id") == F.col("node"), "left")
                .select("key", "doc_id", F.coalesce("component", "doc_id").alias("label")))
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    more = written(bucket_links(labelled.join(open_keys, "key", "left_semi"), texts), "links")
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(same, ["n_shingles", "set_a", "set_b"], "left")
            .join(groups, F.col("same_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "same_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
