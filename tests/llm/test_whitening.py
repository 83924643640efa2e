"""Whitened embeddings against a direct eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm.whitening import fixed_point, pack_vectors, principal_components, whiten


def _rows(spark, x):
    return spark.createDataFrame([(i, [int(c) for c in row]) for i, row in enumerate(x)], "vec_id long, embedding array<long>").repartition(3)


def _direct(x):
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1], axes[:, ::-1]


def test_equals_eigendecomposition_far_from_the_origin(spark):
    x = np.random.default_rng(1).integers(-40, 40, (300, 12)) * np.arange(1, 13) + 1_000_000
    centred, values, axes = _direct(x)
    rows = sorted(whiten(_rows(spark, x), 5).collect())
    assert len(rows) == 1500
    got = np.array([row["whitened"] for row in rows]).reshape(300, 5)
    want = centred @ axes[:, :5] / np.sqrt(values[:5])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert [row["deviation"] for row in rows[::5]] == [int(d) for d in np.square(300 * x - x.sum(axis=0)).sum(axis=1)]
    assert np.allclose([row["explained"] for row in rows[:5]], values[:5] / values.sum(), rtol=1e-12)
    assert {row["n"] for row in rows} == {300} and rows[0]["identity_error"] < 1e-12


def test_stops_early_and_still_finds_equal_deviations(spark, monkeypatch):
    # Two far larger deviations, equal to the last bit, among small ones.
    x = np.zeros((160, 40), np.int64)
    for i in range(40):
        x[4 * i : 4 * i + 4, i] = np.array([1, -1, 1, -1]) * (10_000 if i < 2 else 1 + i % 3)
    packed, jobs = pack_vectors(_rows(spark, x)), []
    total = type(packed).total
    monkeypatch.setattr(type(packed), "total", lambda self, of: jobs.append(1) or total(self, of))
    values, _ = principal_components(packed, 2)
    assert values == pytest.approx([20_000, 20_000], rel=1e-12)
    assert len(jobs) < 40


def test_odd_vectors(spark):
    good = [(i, [float(i), float(i * i % 7), 1.0]) for i in range(8)] + [(3, [3.0, 2.0, 1.0]), (None, [0.5, 0.5, 1.0])]
    odd = [(100, None), (101, [1.0, None, 2.0]), (102, [float("nan"), 1.0, 1.0]), (103, [float("inf"), 1.0, 1.0]), (104, []), (105, [1.0])]
    schema = "vec_id long, embedding array<float>"
    extra = spark.createDataFrame(good + odd, schema).withColumn("component", F.lit("x")).withColumn("N", F.lit(1))
    rows = whiten(fixed_point(extra)).collect()
    # The third entry never varies, so two components are left.
    assert sorted((row["vec_id"] is None, row["vec_id"], row["component"]) for row in rows) == sorted((i is None, i, c) for i, _ in good for c in (1, 2))
    assert whiten(fixed_point(spark.createDataFrame(odd[:5], schema))).count() == 0
    assert whiten(fixed_point(spark.createDataFrame([(1, [2.0, 3.0])] * 3, schema))).count() == 0
