"""Inverted-file index: its laws at convergence, recall at the defaults, exactness with every list probed."""

import numpy as np
import pytest

from vitrine.operators.ivf import Cells, build_ivf
from vitrine.plans import search
from vitrine.plans.stores import latest_product_vectors


@pytest.fixture(scope="module")
def index(spark, root):
    vectors = spark.read.parquet(f"{root}/product_vectors.parquet")
    cents, assignment = search.ann_index(vectors, n_lists=32)
    return vectors, cents, assignment.cache()


def test_index_laws(spark, index):
    vectors, cents, assignment = index
    rows = assignment.collect()
    latest = {r.product_id: np.asarray(r.embedding, float) for r in latest_product_vectors(vectors).collect()}
    valid = {p: v / np.linalg.norm(v) for p, v in latest.items() if len(v) == 64 and np.linalg.norm(v) > 0}
    assert {r.product_id for r in rows} == set(valid)
    n = len(cents)
    assert n == 32
    members = {i: [] for i in range(n)}
    for r in rows:
        sims = cents @ valid[r.product_id]
        assert sims[r.list_id] >= sims.max() - 1e-6
        assert abs(r.centroid_score - sims[r.list_id]) < 1e-6
        members[r.list_id].append(valid[r.product_id])
    for i, vs in members.items():
        assert vs, f"list {i} is empty"
        mean = np.sum(vs, axis=0)
        mean /= np.linalg.norm(mean)
        assert np.max(np.abs(mean - cents[i])) <= 1e-4


def test_large_lists_are_split_without_changing_the_result(spark, root, index):
    vectors, cents, assignment = index
    reqs = spark.read.parquet(f"{root}/search_requests.parquet")
    rows = lambda found: sorted((r.query_id, r.rank, r.product_id) for r in found.collect())
    cells = Cells(assignment, len(cents), max_members=3)
    sizes = assignment.groupBy(cells.cell_of("product_id").alias("cell")).count().collect()
    assert cells.parts.max() > 1 and max(r["count"] for r in sizes) < cells.members.max()
    assert rows(search.ann_search(reqs, vectors, cents, assignment, max_members=3)) == rows(
        search.ann_search(reqs, vectors, cents, assignment))
