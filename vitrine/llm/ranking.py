"""Ranked lexical search over an index that is stratified by document length.

A document's score for a term depends on the term's occurrences and on a normaliser that
follows from the document's length. Documents with equal normalisers form a stratum, and a
term's postings are ordered by occurrences within it, so an impact is computed once for all
documents that share both. The largest impacts of a stratum bound its scores: a search
visits strata from the highest bound down and stops when no other one can enter the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.groups import packed
from vitrine.llm.store import written
from vitrine.llm.words import MARKS, mixed, slices, words
from vitrine.session import ship_package

#: Lengths are counted in so many steps for each doubling, up to 2 ** 40 terms.
STEPS = 32
#: Terms (with repeats) of the documents in one shard, about; one task holds a shard.
SHARD_TERMS = 4_000_000
#: Searches that are answered together; one task holds their terms.
BLOCK_ITEMS = 1024
#: Stands for a null id inside the index.
NO_ID = -(1 << 63)


@dataclass
class RankedIndex:
    """An index of documents.

    ``postings`` has a row for each term and stratum of a shard: ``shard``, ``term`` (a 64-bit hash), ``m`` (the
    stratum's normaliser), and of each document with the term, by ascending occurrences, ``tf``, its
    number in the shard (``place``) and its ``doc_id``. ``documents`` counts those with a term, ``terms`` all their terms.
    """

    postings: DataFrame
    documents: int
    terms: int


def _step(length: np.ndarray) -> np.ndarray:
    return (np.log2(np.maximum(length, 1)) * STEPS).astype(np.int64)


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and terms of the partition by length step."""
    totals = np.zeros((2, 40 * STEPS), np.int64)
    for batch in batches:
        for part in slices(batch):
            count = words(part.column("text"), separators=MARKS).count
            np.add.at(totals, (slice(None), _step(count)), np.stack([count > 0, count]))
    found = np.flatnonzero(totals[1])
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, totals[:, found])], ["step", "documents", "terms"])


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of one shard."""
    filled = [batch for batch in batches if batch.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    table = table.combine_chunks()
    doc, m = table["doc_id"].to_numpy(), table["m"].to_numpy()
    order = np.lexsort((doc, m))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    terms, tfs = table["terms"].combine_chunks(), table["tfs"].combine_chunks()
    row = np.repeat(np.arange(len(doc)), terms.value_lengths().to_numpy())
    term, tf = terms.flatten().to_numpy(), tfs.flatten().to_numpy()
    order = np.lexsort((place[row], tf, m[row], term))
    row, term, tf = row[order], term[order], tf[order]
    new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (m[row[1:]] != m[row[:-1]])]))
    ends = np.append(new, len(term))
    shard = table["shard"][0].as_py()
    for a in range(0, len(new), 1 << 16):
        some = ends[a:a + (1 << 16) + 1]
        own = slice(some[0], some[-1])
        lists = lambda values: pa.ListArray.from_arrays(pa.array(some - some[0], pa.int32()), pa.array(values[own]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(some) - 1, shard, np.int32)), pa.array(term[some[:-1]]), pa.array(m[row[some[:-1]]]),
             lists(tf), lists(place[row].astype(np.int32)), lists(doc[row])],
            ["shard", "term", "m", "tf", "place", "doc_id"])


def build_index(documents: DataFrame, shard_terms: int = SHARD_TERMS) -> RankedIndex:
    """Index ``doc_id`` and ``text`` of all rows; other columns are ignored.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.
    Each row is a document of its own, even if its id or text is there twice. Documents without terms, with
    null or empty texts for example, are not indexed. An empty table gives an index without postings.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select("doc_id", "text")
    # at most 40 * STEPS rows
    lengths = documents.mapInArrow(_lengths, "step long, documents long, terms long").groupBy("step").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    by_step = np.zeros(40 * STEPS, np.int64)
    for r in lengths:
        by_step[r.step] = r.terms
    n_documents, n_terms = sum(r.documents for r in lengths), int(by_step.sum())
    first, parts = packed(by_step, shard_terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=2 << 20):
                found = words(part.column("text"), lower=True, separators=MARKS)
                count = found.count
                text = np.repeat(np.arange(len(count)), count)
                order = np.lexsort((found.hash, text))
                term, text = found.hash[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (text[1:] != text[:-1])])) if len(term) else text
                some = np.flatnonzero(count)
                ends = pa.array(np.searchsorted(text[new], np.append(some, len(count))), pa.int32())
                doc = _ids(part.column("doc_id"))[some]
                step = _step(count[some])
                spread = mixed(doc.view(np.uint64) + np.add.reduceat(found.hash, found.first[some]) if len(some) else doc.view(np.uint64))
                shard = first[step] + (spread % parts[step].astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.astype(np.int32)), pa.array(10 + 90 * count[some] * n_documents // n_terms), pa.array(doc),
                     pa.ListArray.from_arrays(ends, pa.array(term[new].view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(new, len(term))).astype(np.int32)))],
                    ["shard", "m", "doc_id", "terms", "tfs"])

    postings = (documents.mapInArrow(counted, "shard int, m long, doc_id long, terms array<long>, tfs array<int>")
                .repartitionById(int((first + parts).max()), "shard")
                .mapInArrow(_posted, "shard int, term long, m long, tf array<int>, place array<int>, doc_id array<long>"))
    return RankedIndex(written(postings, "postings"), n_documents, n_terms)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"), lower=True, separators=MARKS)
            item = np.repeat(_ids(part.column("item_id")), found.count)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(found.hash.view(np.int64))], ["item", "term"])


def _best(score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    if len(score) > k:
        some = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
        return some[np.lexsort((doc[some], -score[some]))[:k]]
    return np.lexsort((doc, -score))


def _search(postings: pa.Table, k: int) -> pa.Table:
    """The k best documents of one shard for each item of one block."""
    postings = postings.combine_chunks()
    column = lambda name: postings[name].combine_chunks()
    m, weight = column("m").to_numpy(), column("weight").to_numpy()
    size = column("tf").value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    tf, place = column("tf").flatten().to_numpy().astype(np.int64), column("place").flatten().to_numpy()
    ids = np.zeros(place.max() + 1, np.int64)
    ids[place] = column("doc_id").flatten().to_numpy()
    # one impact for all documents of a stratum in which a term occurs equally often
    row = np.repeat(np.arange(len(m)), size)
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (tf[1:] != tf[:-1])]))
    once = weight[row[new]] * (1_000_000_000 * tf[new] // (1000 * tf[new] + 8 * m[row[new]]))
    impact = np.repeat(once, np.diff(np.append(new, len(tf))))
    _, stratum = np.unique(m, return_inverse=True)
    members = np.bincount(stratum[row[np.unique(place, return_index=True)[1]]], minlength=stratum.max() + 1)

    items = column("items")
    user = np.repeat(np.arange(len(m)), items.value_lengths().to_numpy())
    item = items.flatten().to_numpy()
    order = np.argsort(item, kind="stable")
    user, item = user[order], item[order]
    starts = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]]))
    found = []
    for a, b in zip(starts, np.append(starts[1:], len(item))):
        rows = user[a:b]
        bound = np.bincount(stratum[rows], impact[ends[rows] - 1], len(members))
        visits = np.argsort(-bound, kind="stable")[:np.count_nonzero(bound)]
        reached = np.cumsum(members[visits])
        score, doc, at, batch = np.zeros(0), np.zeros(0, np.int64), 0, 1024
        while at < len(visits) and (len(score) < k or score[-1] <= bound[visits[at]]):
            stop = max(at + 1, int(np.searchsorted(reached, batch, "right")))
            now = np.zeros(len(members), bool)
            now[visits[at:stop]] = True
            own = rows[now[stratum[rows]]]
            places = np.arange(size[own].sum()) + np.repeat(ends[own] - np.cumsum(size[own]), size[own])
            # sums stay below 2 ** 53, so they are exact
            sums = np.bincount(place[places], impact[places])
            some = np.flatnonzero(sums)
            score, doc = np.append(score, sums[some]), np.append(doc, ids[some])
            best = _best(score, doc, k)
            score, doc, at, batch = score[best], doc[best], stop, 4 * int(reached[stop - 1])
        found.append((np.full(len(doc), item[a]), doc, score.astype(np.int64)))
    return pa.table([np.concatenate(x) for x in zip(*found)], ["item", "doc", "score"])


def search(index: RankedIndex, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Takes ``item_id`` and ``text``; rows with the same id are one item. A term's weight is 1000 times the logarithm of
    its rarity, rounded down, and its occurrences count less and less, and less in longer documents. Equal scores are
    ordered by ``doc_id``, null first. Items without a term that any document has give no rows.
    """
    ship_package(items.sparkSession)
    null = lambda name: F.when(F.col(name) != NO_ID, F.col(name))
    terms = written(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_terms, "item long, term long").distinct(), "item-terms")
    blocks = -(-terms.select("item").distinct().count() // BLOCK_ITEMS) or 1
    wanted = terms.select("term").distinct()
    rarity = (2.0 * index.documents + 2) / (2 * F.sum(F.size("doc_id")) + 1)
    weights = index.postings.join(wanted, "term", "left_semi").groupBy("term").agg(F.floor(1000 * F.log(rarity)).alias("weight"))
    users = written(terms.join(weights.where("weight > 0"), "term")
                    .groupBy("term", "weight", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")).agg(F.collect_list("item").alias("items")), "users")
    best = index.postings.join(users, "term").groupBy("shard", "block").applyInArrow(
        lambda postings: _search(postings, k), "item long, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(null("item").alias("item_id"), "rank", null("doc").alias("doc_id"), "score"))
