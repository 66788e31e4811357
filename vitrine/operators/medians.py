"""Exact medians by counting ranges, so that no task ever holds all values.

Each pass cuts the range that must hold the median into equal parts and counts the
values of each part; the next pass looks only into the part with the middle one.
Counts are added up before the shuffle, so a value that a third of all rows share is
one row of it. Amounts of money take three or four passes at any table size.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts per column and pass; as many counts reach the driver at most.
PARTS = 4096


def medians(df: DataFrame, *columns: str) -> dict[str, float | None]:
    """The median of each numeric column: the mean of the two middle values if their number is even.

    Nulls and NaN are ignored; values must be finite. A column without values has None.
    ``df`` is read once per pass, so an expensive one should be written first.
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)
    ]))).where(F.col("value").isNotNull() & ~F.isnan("value"))
    found: dict[str, float | None] = dict.fromkeys(columns)
    counted = [F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")]
    # column -> the range still open, the middle value's rank in it, and whether the next one counts too
    todo = {}
    for r in values.groupBy("column").agg(*counted).collect():
        todo[r["column"]] = (r.low, r.high, (r.n - 1) // 2, r.n % 2 == 0)
    while todo:
        for i, (low, high, _, _) in list(todo.items()):
            if low == high:
                found[columns[i]] = low
                del todo[i]
        if not todo:
            break
        part = F.coalesce(*[
            F.when(F.col("column") == i, F.least(F.floor((F.col("value") - low) / (high - low) * PARTS), F.lit(PARTS - 1)))
            for i, (low, high, _, _) in todo.items()])
        inside = reduce(or_, [(F.col("column") == i) & F.col("value").between(low, high) for i, (low, high, _, _) in todo.items()])
        parts = values.where(inside).groupBy("column", part.alias("part")).agg(*counted).collect()
        for i, (_, _, rank, even) in list(todo.items()):
            mine = sorted((r for r in parts if r["column"] == i), key=lambda r: r.part)
            at = 0
            while rank >= mine[at].n:
                rank -= mine[at].n
                at += 1
            if even and rank == mine[at].n - 1:  # the two middle values lie in neighbouring parts
                found[columns[i]] = math.fsum((mine[at].high / 2, mine[at + 1].low / 2))
                del todo[i]
            else:
                todo[i] = (mine[at].low, mine[at].high, rank, even)
    return found
