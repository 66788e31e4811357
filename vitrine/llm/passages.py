"""Which windows of a fixed length occur more than once, found by shared anchors.

Each window has an anchor: the k-gram in it with the least hash, the first of equal ones.
Equal windows have equal anchors. Neighbouring windows with one anchor form a stretch,
so a text has far fewer stretches than windows, and only stretches whose anchors also
occur elsewhere have to be compared. Stretches with the same content count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import written
from vitrine.llm.words import mixed, slices

#: Of a stretch: where it begins in the text, its number of windows, and its anchor's place in it.
STRETCH = ["first", "windows", "anchor_at"]
OCCURRENCE = "anchor long, content long, doc_id long, first long, windows int, anchor_at int"


def stretches(keys: np.ndarray, begin: np.ndarray, end: np.ndarray, grams: int) -> tuple[np.ndarray, ...]:
    """Stretches of the windows that start from ``begin[i]`` to before ``end[i]`` in text i.

    ``keys`` are hashes of the k-grams that start at every place, ``grams`` how many a window has.
    Returns each stretch's text, first window, number of windows, anchor's place and content hash.
    """
    count = np.maximum(end - begin, 0)
    if not count.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[:width - grams], least[grams - width:])
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[text]
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    first, windows = start[new], np.diff(np.append(new, len(start)))
    last = first + windows - 1 + grams
    plain = np.concatenate([[np.uint64(0)], np.cumsum(keys)])
    placed = np.concatenate([[np.uint64(0)], np.cumsum(keys * np.arange(len(keys), dtype=np.uint64))])
    total = plain[last] - plain[first]
    place = placed[last] - placed[first] - first.astype(np.uint64) * total
    content = mixed(total ^ mixed(place + (windows << 32).astype(np.uint64) + (anchor[new] - first).astype(np.uint64)))
    return text[new], first, windows, anchor[new], content


def _rows(part: pa.RecordBatch, keys: np.ndarray, found: tuple[np.ndarray, ...], origin: np.ndarray) -> pa.RecordBatch:
    text, first, windows, anchor, content = found
    return pa.RecordBatch.from_arrays([
        pa.array(keys[anchor].view(np.int64)) if len(anchor) else pa.array([], pa.int64()), pa.array(content.view(np.int64)),
        part.column("doc_id").take(pa.array(text)), pa.array(first - origin[text]),
        pa.array(windows.astype(np.int32)), pa.array((anchor - first).astype(np.int32)),
    ], ["anchor", "content", "doc_id", "first", "windows", "anchor_at"])


def shared_stretches(documents: DataFrame, find: Callable[[pa.Array], tuple]) -> DataFrame:
    """Stretches whose anchor occurs more than once, with ``low_doc`` and whether all have the same content (``same``).

    ``find`` gives a batch of texts' keys, their stretches and the places where the texts begin.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                yield _rows(part, *find(part.column("text")))

    # the frequent anchors are written apart: joined with them, the stretches of one anchor can be split over many tasks
    found = written(documents.select("doc_id", "text").mapInArrow(occurrences, OCCURRENCE), "occurrences")
    frequent = written(found.groupBy("anchor").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("low_doc"), (F.min("content") == F.max("content")).alias("same"),
    ).where("times > 1").drop("times"), "anchors")
    return written(found.join(frequent, "anchor"), "stretches")


def contents(documents: DataFrame, shared: DataFrame, cut: Callable[[pa.Array, list], list[bytes]]) -> DataFrame:
    """One stretch for each content of anchors with several contents: its numbers and the text itself as ``piece``.

    ``cut`` gives the pieces of a text for (first, windows) of its stretches.
    """
    one = (shared.where("not same").groupBy("anchor", "content")
           .agg(F.min(F.struct("doc_id", *STRETCH)).alias("s"), F.count("*").alias("times"))
           .select("anchor", "content", "times", "s.*")
           .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "times", *STRETCH)).alias("wanted")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                wanted = part.column("wanted")
                flat = wanted.flatten()
                found = cut(part.column("text"), wanted.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(flat.field(i) for i in range(6)),
                     part.column("doc_id").take(pa.array(np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy()))),
                     pa.array(found, pa.binary())],
                    ["anchor", "content", "times", *STRETCH, "doc_id", "piece"])

    return (documents.select("doc_id", "text").join(one, "doc_id")
            .mapInArrow(pieces, "anchor long, content long, times long, first long, windows int, anchor_at int, doc_id long, piece binary"))


def solved(pieces: DataFrame, solve: Callable[[pa.Table], pa.RecordBatch], schema: str, least_rows: int = 4096,
           by: str = "anchor") -> DataFrame:
    """Apply ``solve`` to the stretches of whole groups, which share ``by``, many groups at a time."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column(by).to_numpy()
            # rows before the last group of the batch belong to groups that are complete
            cut = int(np.searchsorted(group != group[-1], False)) if group[0] == group[-1] else int(np.flatnonzero(group != group[-1])[-1]) + 1
            if cut and sum(b.num_rows for b in waiting) + cut >= least_rows:
                yield solve(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = [batch.slice(cut)]
            else:
                waiting.append(batch)
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return pieces.repartition(by).sortWithinPartitions(by).mapInArrow(groups, schema)
