"""Inverted-file (IVF) index over unit vectors: spherical k-means lists and probing.

Building runs Spark ML's ``KMeans`` with the cosine distance until its centres
stand still, and then Lloyd steps until the index obeys its laws: every vector sits in the
list whose centroid is most similar (ties to the smaller list id), every list
is non-empty, and each centroid is the unit-normalised mean of its members
(within ``tol``).  Each step is one pass: an Arrow-batched ``mapInPandas``
assigns vectors against the centroid matrix and reduces each batch to
per-list sums, which a ``groupBy`` adds up; only the ``n_lists x dim``
matrix reaches the driver.

Searching looks at each query's ``n_probe`` most similar lists at most.  It first
scores the members of the nearest ones, enough to fill the query's top k.
A list's reach, the largest angle between its centroid and a member, bounds
how similar any member can be to the query, so of the other lists only those
that can still enter the top k are read.  Members are scored exactly through
``blocked_top_k``; a large list is split over several cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from vitrine.functions.vectors import norm, normalize
from vitrine.session import ship_package

_COSINE_ERROR = 1e-6


def unit_vectors(df: DataFrame, key: str, vector: str, dim: int) -> DataFrame:
    """Rows with a non-zero ``dim``-long vector, scaled to unit length, as ``key, vector``."""
    return df.where((F.size(vector) == dim) & (norm(vector) > 0)).select(key, normalize(vector).alias(vector))


def assign(df: DataFrame, key: str, vector: str, centroids: np.ndarray) -> DataFrame:
    """``key, list_id, centroid_score``: the most similar centroid of each unit vector (ties: smaller id)."""
    ship_package(df.sparkSession)
    cents = np.asarray(centroids, dtype=np.float64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                yield pd.DataFrame({key: [], "list_id": [], "centroid_score": []})
                continue
            m = np.stack([np.asarray(v, dtype=np.float64) for v in b[vector]])
            sims = m @ cents.T
            best = np.argmax(sims, axis=1)
            yield pd.DataFrame({key: b[key].to_numpy(), "list_id": best.astype(np.int32),
                                "centroid_score": sims[np.arange(len(best)), best]})

    key_type = df.schema[key].dataType.simpleString()
    return df.select(key, vector).mapInPandas(run, f"{key} {key_type}, list_id int, centroid_score double")


def list_means(df: DataFrame, assignment: DataFrame, key: str, vector: str, n_lists: int, dim: int) -> np.ndarray:
    """Unit-normalised member mean of each list (a zero row for an empty list)."""
    sums = (
        df.join(assignment.select(key, "list_id"), key)
        .select("list_id", F.posexplode(vector).alias("d", "x"))
        .groupBy("list_id", "d").agg(F.sum(F.col("x").cast("double")).alias("s"))
        .collect()
    )
    out = np.zeros((n_lists, dim), dtype=np.float64)
    for r in sums:
        out[r["list_id"], r["d"]] = r["s"]
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return out / norms


def build_ivf(vectors: DataFrame, key: str = "product_id", vector: str = "embedding", dim: int = 64,
              n_lists: int = 32, tol: float = 1e-4, max_iter: int = 500, seed: int = 7,
              persist=None) -> tuple[np.ndarray, DataFrame]:
    """Cluster the valid vectors into at most ``n_lists`` lists; returns ``(centroids, assignment)``.

    Fewer lists are made only when there are fewer distinct vectors. An index that
    has not settled after ``max_iter`` steps is an error.

    ``persist(df, name) -> df`` materialises the unit vectors once (a
    written table, so each step reads them instead of recomputing their
    lineage); by default they are cached.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    base = unit_vectors(vectors, key, vector, dim)
    base = persist(base, "ivf_unit_vectors") if persist is not None else base.cache()
    n = base.select(vector).distinct().limit(n_lists).count()
    if n == 0:
        raise ValueError("no valid vectors to index")
    if n > 1:
        # KMeans compares cosine distances: centres that are ``tol`` apart have one of tol^2 / 2.
        km = KMeans(k=n, distanceMeasure="cosine", seed=seed, maxIter=10 * max_iter, tol=tol * tol / 2, featuresCol="_f")
        model = km.fit(base.select(array_to_vector(vector).alias("_f")))
        cents = np.asarray([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
        cents = cents / np.maximum(np.linalg.norm(cents, axis=1, keepdims=True), 1e-300)
        if len(cents) < n:
            cents = np.vstack([cents, np.zeros((n - len(cents), dim))])
    else:
        cents = list_means(base, base.select(key, F.lit(0).alias("list_id")), key, vector, 1, dim)

    for _ in range(max_iter):
        sizes, new = lloyd_step(base, key, vector, cents)
        empty = [i for i in range(n) if sizes[i] == 0]
        if empty:
            # Re-seed each empty list with one of the distinct vectors farthest from their centroids.
            far = assign(base, key, vector, cents).join(base, key).groupBy(vector).agg(F.min("centroid_score").alias("near"))
            seeds = far.orderBy("near", vector).limit(len(empty)).select(vector).collect()
            for i, row in zip(empty, seeds):
                cents[i] = np.asarray(row[0], dtype=np.float64)
            continue
        moved = float(np.max(np.abs(new - cents)))
        cents = new
        if moved <= tol:
            return cents, assign(base, key, vector, cents)
    raise RuntimeError(f"the index has not settled after {max_iter} steps")


def lloyd_step(df: DataFrame, key: str, vector: str, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass: list sizes and the unit-normalised member means under the current centroids.

    Each Arrow batch assigns its vectors and reduces them to per-list sums
    (``n_lists x dim`` numbers), so the shuffle carries partial sums, not
    vectors, and only the final ``n_lists x dim`` matrix reaches the driver.
    """
    ship_package(df.sparkSession)
    cents = np.asarray(centroids, dtype=np.float64)
    n, dim = cents.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            m = np.stack([np.asarray(v, dtype=np.float64) for v in b[vector]])
            best = np.argmax(m @ cents.T, axis=1)
            sums = np.zeros((n, dim))
            np.add.at(sums, best, m)
            counts = np.bincount(best, minlength=n)
            lists = np.flatnonzero(counts)
            yield pd.DataFrame({"list_id": lists.astype(np.int32), "members": counts[lists].astype(np.int64),
                                "sums": [sums[i] for i in lists]})

    parts = df.select(vector).mapInPandas(run, "list_id int, members bigint, sums array<double>")
    totals = parts.groupBy("list_id").agg(
        F.sum("members").alias("members"),
        F.array(*[F.sum(F.col("sums")[d]) for d in range(dim)]).alias("sums"),
    ).collect()
    sizes = np.zeros(n, dtype=np.int64)
    means = np.zeros((n, dim))
    for r in totals:
        sizes[r["list_id"]] = r["members"]
        means[r["list_id"]] = np.asarray(r["sums"], dtype=np.float64)
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return sizes, means / norms


def centroid_table(spark, cents: np.ndarray) -> DataFrame:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(cents)]
    return spark.createDataFrame(rows, "list_id int, centroid array<float>")


class Cells:
    """How the lists of an index are laid out in cells of at most about ``max_members`` vectors."""

    def __init__(self, assignment: DataFrame, n_lists: int, max_members: int = 32768):
        self.members, self.least = np.zeros(n_lists, dtype=np.int64), np.ones(n_lists)
        for r in assignment.groupBy("list_id").agg(F.count("*").alias("n"), F.min("centroid_score").alias("least")).collect():
            self.members[r["list_id"]], self.least[r["list_id"]] = r["n"], r["least"]
        self.parts = np.maximum(1, -(-self.members // max_members))
        self.first = np.cumsum(self.parts) - self.parts

    def cell_of(self, key: str) -> Column:
        """The cell of a member, from its ``list_id`` and key."""
        own = lambda values: F.element_at(F.lit(values.tolist()), F.col("list_id") + 1)
        return (own(self.first) + F.pmod(F.xxhash64(key), own(self.parts))).cast("int")


def probe_cells(queries: DataFrame, query_vector: str, k: str, cents: np.ndarray, cells: Cells, n_probe: int) -> DataFrame:
    """Add the cells of each query's ``n_probe`` most similar lists (ties: smaller id).

    ``_near`` has those of the nearest lists, which together hold ``k`` members; ``_far`` has the others, each with
    the highest cosine that a member can have with the query (``most``).
    """
    ship_package(queries.sparkSession)
    cents = np.asarray(cents, dtype=np.float64)
    members, parts, first = cells.members, cells.parts, cells.first
    # Cosines come from single-precision vectors: angles are taken a little wider, so that a bound is never too low.
    reach = np.arccos(np.clip(cells.least - _COSINE_ERROR, -1, 1))
    schema = StructType(queries.schema.fields + [
        StructField("_near", ArrayType(IntegerType())),
        StructField("_far", ArrayType(StructType([StructField("cell", IntegerType()), StructField("most", DoubleType())])))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            near, far = [], []
            for v, wanted in zip(b[query_vector], b[k]):
                size = 0.0 if v is None or len(v) != cents.shape[1] else float(np.linalg.norm(np.asarray(v, dtype=np.float64)))
                if size == 0:
                    near.append([])
                    far.append([])
                    continue
                sims = cents @ (np.asarray(v, dtype=np.float64) / size)
                order = np.argsort(-sims, kind="stable")[:n_probe]
                most = np.cos(np.maximum(np.arccos(np.clip(sims + _COSINE_ERROR, -1, 1)) - reach, 0))
                full = int(np.searchsorted(np.cumsum(members[order]), wanted)) + 1
                own = lambda i: range(int(first[i]), int(first[i] + parts[i]))
                near.append([c for i in order[:full] for c in own(i)])
                far.append([{"cell": c, "most": float(most[i])} for i in order[full:] for c in own(i)])
            yield b.assign(_near=near, _far=far)

    return queries.mapInPandas(run, schema)


def open_cells(queries: DataFrame, found: DataFrame, query_key: str, k: str) -> DataFrame:
    """Add ``_open``: the ``_far`` cells that can still change the top k, given what the nearest lists gave (``found``)."""
    worst = found.groupBy(query_key).agg(F.count("*").alias("_found"), F.min("score").alias("_worst"))
    can_enter = lambda c: F.coalesce(F.col("_found") < F.col(k), F.lit(True)) | (c.most >= F.col("_worst"))
    return (queries.join(worst, query_key, "left")
            .withColumn("_open", F.transform(F.filter("_far", can_enter), lambda c: c.cell)).drop("_found", "_worst"))
