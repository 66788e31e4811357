"""Exact medians against Python's own, with ties, nulls and far-off values."""

import random
from statistics import median

import pytest

from vitrine.operators.medians import medians

RNG = random.Random(3)
CASES = {
    "even": [RNG.uniform(-1e6, 1e6) for _ in range(5000)],
    "odd": [RNG.randint(-50, 50) / 4 for _ in range(5001)],
    "third_equal": [7.25] * 1000 + [RNG.uniform(0, 20) for _ in range(2000)],
    "far_off": [1e300, -1e300] + [RNG.random() for _ in range(40)],
    "small_steps": [1 + i * 2.0 ** -52 for i in range(100)],
    "two_values": [1.0, 4.0],
    "one_value": [3.0],
    "with_gaps": [None, float("nan"), 2.0, None, 8.0, 5.0],
}


@pytest.mark.parametrize("name", CASES)
def test_equals_the_middle_value(spark, name):
    rows = [(v, None if v is None else -v) for v in CASES[name]]
    known = [v for v in CASES[name] if v is not None and v == v]
    got = medians(spark.createDataFrame(rows, "a double, b double"), "a", "b")
    assert got == {"a": pytest.approx(median(known), rel=1e-15), "b": pytest.approx(-median(known), rel=1e-15)}


def test_columns_without_values(spark):
    frame = spark.createDataFrame([(None, 1)], "a double, b int")
    assert medians(frame, "a", "b") == {"a": None, "b": 1.0}
    assert medians(frame.limit(0), "a", "b") == {"a": None, "b": None}
