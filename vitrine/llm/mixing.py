"""Mix documents of several sources to target weights, in blocks of a fixed number of words.

The words of each source, one document after another, are cut into blocks. The mix is
a row of slots dealt into shards; each slot takes one block of its source, and which
one follows from a pseudorandom permutation of the source's block numbers. Only counts
and numbers are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
MOST_REPEATS = 3


def permuted(number: Column, size: Column, key: Column, rounds: int = 12) -> Column:
    """Place of ``number`` in a pseudorandom permutation of 0 .. ``size`` - 1, by the swap-or-not shuffle."""
    def step(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), size) - x, size)
        swap = F.xxhash64(key, r, F.greatest(x, partner)).bitwiseAND(1) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), number.cast("long"), step)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` has ``source`` and ``source_size``. In code-point order, null last, sources weigh
    1, 2, 3, 1, 2, 3 and so on. No target exceeds three times its source; what is over
    goes to the others by weight. Adds ``source_no``, ``weight`` and ``target``.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * MOST_REPEATS
    # sources reach their limit in the order of limit / weight as the common level rises
    before = Window.orderBy(limit / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sizes.withColumn("source_no", F.row_number().over(in_order))
            .withColumn("weight", (F.pmod(F.col("source_no") - 1, F.lit(3)) + 1).cast("double"))
            .withColumn("level", level)
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("level"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, and the words of each text as ``size``; a null text has none."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix(sizes: DataFrame, block_words: int = 256, shard_blocks: int = 1024, seed: int = 7,
        ranges: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. Returns the sizes with their
    source's ``source_size`` and ``target``, and the pieces of the mix: ``shard``,
    ``place`` in the shard, ``repeat`` (which reading of the source), ``doc_id``, the first
    word ``start`` and the number of words ``n_words``. The same input and seed give the
    same mix. Documents without words have no pieces; an empty table gives none.

    The source counts of the shards are a multinomial draw under the condition that
    every source reaches its target: all slots are dealt to the shards by one permutation.
    A source's documents are numbered in ``ranges`` parts, so that no task has to hold a
    large source.
    """
    targets = written(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    sized = sizes.join(targets.select(F.col("source").alias("its_source"), "source_no", "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")

    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(ranges))
    some = sized.where("size > 0").select("source_no", part.alias("part"), "doc_id", "size")
    offsets = some.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select(
        "source_no", "part",
        (F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words")).alias("offset"))
    begin = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("doc_id", "size")
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (some.withColumn("begin", begin).join(offsets, ["source_no", "part"])
              .select("source_no", "doc_id", "size", (F.col("begin") + F.col("offset")).alias("begin")))
    first, last = F.col("begin"), F.col("begin") + F.col("size")
    low, high = F.greatest(first, F.col("block") * block_words), F.least(last, (F.col("block") + 1) * block_words)
    blocks = (placed.withColumn("block", F.explode(F.sequence(
                  F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}"))))
              .select("source_no", "block", "doc_id", (low - first).alias("start"), (high - low).alias("n_words"),
                      (low - F.col("block") * block_words).alias("ahead")))

    counts = (targets.where("source_size > 0")
              .withColumn("words", F.round("target").cast("long"))
              .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
              .withColumn("whole", F.expr("words div source_size") * F.col("n_blocks"))
              .withColumn("left", F.expr("words % source_size"))
              .withColumn("slots", F.col("whole") + F.ceil(F.col("left") / block_words))
              .withColumn("above", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))
              .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())))
    run = 4096
    # slots are made after their runs are dealt out, as one source may own most of them
    runs = (counts.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {run}"))))
            .repartition(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run"))
    slot, in_full = F.col("slot"), F.col("slot") < F.col("whole")
    place = F.pmod(slot, "n_blocks")
    # the last reading takes a short last block only after all others, so that targets are met to the word
    among = F.when(in_full, F.col("n_blocks")).otherwise(F.greatest(F.lit(1), F.expr(f"source_size div {block_words}")))
    slots = (runs.withColumn("slot", F.explode(F.sequence(
                 F.col("run") * run, F.least(F.col("slots"), (F.col("run") + 1) * run) - 1)))
             .select("source_no",
                     F.when(place < among, permuted(place, among, F.xxhash64(F.lit(seed), "source_no"))).otherwise(place).alias("block"),
                     F.expr("slot div n_blocks").cast("int").alias("repeat"),
                     permuted(slot + F.col("above"), F.col("all_slots"), F.lit(seed).cast("long")).alias("at"),
                     F.when(in_full, block_words).otherwise(F.col("left") - (slot - F.col("whole")) * block_words).alias("most")))
    # both sides grow with the documents, whatever the few rows that slots are made from suggest
    pieces = (slots.hint("merge").join(blocks, ["source_no", "block"])
              .withColumn("n_words", F.least("n_words", F.col("most") - F.col("ahead")))
              .where("n_words > 0")
              .select(F.expr(f"at div {shard_blocks}").alias("shard"), F.pmod("at", F.lit(shard_blocks)).alias("place"),
                      "repeat", "doc_id", "start", "n_words"))
    return sized.drop("source_no"), pieces


def taken_words(sized: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per document: its source's size and target, and the words that the mix takes from it, repeats counted."""
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents as the mix takes them: one row per reading, with the words taken then.

    All columns are kept; a document that is taken whole keeps its text as it is, and
    ``n_chars``, where there is one, follows the text. A document read again has a row for each reading.
    """
    readings = pieces.groupBy("doc_id", "repeat").agg(
        F.sort_array(F.collect_list(F.struct("start", "n_words"))).alias("_taken_parts"), F.sum("n_words").alias("_taken_words")).drop("repeat")
    found = F.split(F.regexp_replace("text", f"^{SPACE}|{SPACE}$", ""), SPACE)
    parts = documents.join(readings, "doc_id").withColumn("_its_words", found)
    text = F.when(F.size("_its_words") == F.col("_taken_words"), F.col("text")).otherwise(F.array_join(F.flatten(F.transform(
        "_taken_parts", lambda p: F.slice("_its_words", (p.start + 1).cast("int"), p.n_words.cast("int")))), " "))
    parts = parts.withColumn("text", text)
    if "n_chars" in documents.columns:
        parts = parts.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return parts.select(*documents.columns)
