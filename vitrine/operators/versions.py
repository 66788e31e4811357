"""Table maintenance operators: newest version per key and additive merges.

These replace the storage engine's background merges with explicit,
idempotent DataFrame steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_TASK = 1 << 19


def task_count(*tables: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks that the rows of all ``tables`` need when each takes about ``rows_per_task`` of them."""
    return max(1, math.ceil(sum(df.count() for df in tables) / rows_per_task))


def one_per_key(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Keep one row of each ``key``, for tables whose rows of one key are copies.

    Copies are rare, so rows go to their tasks as they are, without a first pass over each input
    split. With the number of tasks from ``task_count`` no task holds more rows as the table grows.
    """
    return df.repartition(tasks or task_count(df), key).dropDuplicates([key])


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (newest first).

    One shuffle on the keys; the window only sorts rows that share a key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_additive(base: DataFrame, delta: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fold ``delta`` into ``base`` by adding the measures of equal keys.

    Only additive measures may be merged this way; distinct counts and
    percentiles must be recomputed from detail rows instead.
    """
    cols = list(keys) + list(measures)
    both = base.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
