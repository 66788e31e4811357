"""Phrases whose words occur together more often than apart, counted in suffix trees of a bounded depth.

Every word begins a suffix of at most three words of its piece of text. Suffixes are divided
by their first word: prefixes share a group as long as it stays within the memory budget, and a prefix
that exceeds it is spread over several groups. Each group's tree is built on its own, as the
sorted order of its suffixes. A node's count is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.groups import packed
from vitrine.llm.store import written
from vitrine.llm.words import Words, mixed, slices, words
from vitrine.session import ship_package

PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Suffixes that one task holds, about.
GROUP_SUFFIXES = 1_000_000
PREFIX_BITS = 16
SLICE_BYTES = 8 << 20
#: Words that are counted together; their numbers and one more must fit in 21 bits.
BLOCK_WORDS = 1_000_000

_ends_piece = np.zeros(256, bool)
_ends_piece[list(PIECE_ENDS)] = True


def _words(part: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The words of all texts, and a key for each word of a language."""
    found = words(part.column("text"), lower=True, separators=b" \t" + PIECE_ENDS)
    langs = part.column("lang").dictionary_encode()
    codes = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.dictionary.to_pylist()] or [0], np.uint64)
    return found, mixed(found.hash ^ np.repeat(codes[langs.indices.to_numpy()], found.count))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most_bytes=SLICE_BYTES):
            found, key = _words(part)
            key, at, times = np.unique(key, return_index=True, return_counts=True)
            data = found.data.tobytes()
            text = np.searchsorted(found.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part.column("lang").take(pa.array(text)), pa.array(times),
                 pa.array([data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist())], pa.binary()).cast(pa.string())],
                ["key", "lang", "times", "word"])


def _prefix(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)


def _suffixes(part: pa.RecordBatch, first: np.ndarray, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different suffixes of two or three words, with their counts, in a row for each group and first word."""
    found, key = _words(part)
    piece = np.cumsum(_ends_piece[found.data])[found.start] if len(key) else key
    for at in range(0, len(key), BLOCK_WORDS):
        n = min(BLOCK_WORDS, len(key) - at)
        distinct, code = np.unique(key[at:at + n + 2], return_inverse=True)
        # codes from 1, of 21 bits; 0 means that the piece has ended
        code = np.append(code + 1, [0, 0]).astype(np.uint64)
        own = np.append(piece[at:at + n + 2], [-1, -1])
        second, third = (np.where(own[k:n + k] == own[:n], code[k:n + k], np.uint64(0)) for k in (1, 2))
        joined, times = np.unique((code[:n] << np.uint64(42) | second << np.uint64(21) | third)[second > 0], return_counts=True)
        keys = np.append(np.uint64(0), distinct)
        one, two, three = (keys[(joined >> np.uint64(shift) & np.uint64((1 << 21) - 1)).astype(np.int64)] for shift in (42, 21, 0))
        prefix = _prefix(one)
        group = first[prefix] + (mixed(mixed(two) + three) % groups[prefix].astype(np.uint64)).astype(np.int64)
        if (groups[prefix] > 1).any():
            order = np.lexsort((one, group))
            one, two, three, times, group = (x[order] for x in (one, two, three, times, group))
        new = np.flatnonzero((one != np.roll(one, 1)) | (group != np.roll(group, 1)))
        if len(one) and not (len(new) and new[0] == 0):
            new = np.append(0, new)
        ends = pa.array(np.append(new, len(one)), pa.int32())
        lists = lambda values: pa.ListArray.from_arrays(ends, pa.array(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(group[new].astype(np.int32)), pa.array(one[new].view(np.int64)),
             lists(two.view(np.int64)), lists(three.view(np.int64)), lists(times.astype(np.int32))],
            ["group", "one", "two", "three", "times"])


def _nodes(batches: Iterator[pa.RecordBatch], least: int, whole: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of one group's tree; those of two words are partial if their prefix is in several groups."""
    filled = [batch for batch in batches if batch.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    column = lambda name: table[name].combine_chunks()
    size = column("two").value_lengths().to_numpy()
    one = np.repeat(column("one").to_numpy(), size)
    two, three, times = (column(name).flatten().to_numpy() for name in ("two", "three", "times"))
    order = np.lexsort((three, two, one))
    one, two, three, times = one[order], two[order], three[order], times[order].astype(np.int64)
    branch = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
    leaf = branch | np.concatenate([[True], three[1:] != three[:-1]])
    for depth, starts in ((2, np.flatnonzero(branch)), (3, np.flatnonzero(leaf))):
        total = np.add.reduceat(times, starts)
        if depth == 3:
            some = (total >= least) & (three[starts] != 0)
        else:
            some = (total >= least) | ~whole[_prefix(one[starts].view(np.uint64))]
        at = starts[some]
        yield pa.RecordBatch.from_arrays(
            [pa.array(one[at]), pa.array(two[at]), pa.array(three[at] if depth == 3 else np.zeros(len(at), np.int64)), pa.array(total[some])],
            ["one", "two", "three", "a"])


def _score(a: Column, left: Column, right: Column) -> Column:
    exact = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact(a) * exact(a), exact(left) * exact(right))


def collocations(documents: DataFrame, least: int = 10, most: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language that occur ``least`` times or more.

    Takes ``text`` and ``lang`` (null: ``und``); other columns are ignored, and repeated rows count again.
    Only A-Z are lower-cased. Phrases don't reach over punctuation or line ends. A phrase with ``a`` occurrences is cut into two
    parts with ``l`` and ``r`` occurrences; its ``score`` is a million times ``a * a / (l * r)``, rounded down, of
    its lowest-scoring cut. A pair is left out if a phrase of three words that has it occurs half as often or more.
    ``n`` is the language's number of words. Texts that are null or have no words add nothing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    vocabulary = written(documents.mapInArrow(_vocabulary, "key long, lang string, times long, word string").groupBy("key").agg(
        F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("times").alias("times")), "vocabulary")
    # at most 2 ** PREFIX_BITS rows
    prefixes = vocabulary.groupBy(F.shiftrightunsigned("key", 64 - PREFIX_BITS).alias("prefix")).agg(F.sum("times").alias("times")).collect()
    sizes = np.zeros(1 << PREFIX_BITS, np.int64)
    for r in prefixes:
        sizes[r.prefix] = r.times
    first, groups = packed(sizes, group_suffixes)
    shared = spark.sparkContext.broadcast((first, groups))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                yield from _suffixes(part, *shared.value)

    nodes = (documents.mapInArrow(cut, "group int, one long, two array<long>, three array<long>, times array<int>")
             .repartitionById(int((first + groups).max()), "group")
             .mapInArrow(lambda batches: _nodes(batches, least, shared.value[1] == 1), "one long, two long, three long, a long"))
    phrases = written(nodes.groupBy("one", "two", "three").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases")
    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three <> 0")

    word = lambda name: vocabulary.where(F.col("times") >= least).select(
        F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("times").alias(f"{name}_times"))
    longer = (triples.select("one", "two", "a").union(triples.select("two", "three", "a"))
              .groupBy("one", "two").agg(F.max("a").alias("longer")))
    best_pairs = (pairs.join(longer, ["one", "two"], "left").where("longer is null or 100 * longer < 50 * a")
                  .join(word("one"), "one").join(word("two"), "two")
                  .select("one", F.concat_ws(" ", "one_word", "two_word").alias("phrase"), "a",
                          F.struct(_score(F.col("a"), F.col("one_times"), F.col("two_times")).alias("score"),
                                   F.lit(1).alias("k"), F.col("one_times").alias("l"), F.col("two_times").alias("r")).alias("cut")))
    heads = pairs.withColumnRenamed("a", "head")
    tails = pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("tail"))
    cut_at = lambda k, left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    best_triples = (triples.join(heads, ["one", "two"]).join(tails, ["two", "three"])
                    .join(word("one"), "one").join(word("two"), "two").join(word("three"), "three")
                    .select("one", F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"), "a",
                            F.least(cut_at(1, "one_times", "tail"), cut_at(2, "head", "three_times")).alias("cut")))
    lang = vocabulary.where(F.col("times") >= least).select(F.col("key").alias("one"), "lang")
    scored = best_pairs.union(best_triples).join(lang, "one").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # the best of each part of a language, then the best of those
    some = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best_first))).where(F.col("place") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long")).where(F.col("rank") <= most)
    return (ranked.join(vocabulary.groupBy("lang").agg(F.sum("times").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
