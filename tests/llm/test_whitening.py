"""Whitening against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from bazaar.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, component string, n string"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in enumerate(vectors, first)], VECTORS)


def made_up_vectors(count=300, width=8):
    rng = np.random.default_rng(1)
    spread = np.array([5, 3, 2, 1.5, 1, 0.7, 0.5, 0.3])[:width]
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
    return (3 + rng.normal(size=(count, width)) * spread @ turn).astype(np.float32).tolist()


def test_equals_eigenvectors_of_distinct_vectors(spark):
    good = made_up_vectors()
    copies = [good[0]] * 50
    bad = [None, [], [None] * 8, [1.0] * 7 + [float("nan")], [float("inf")] + [0.0] * 7, [1.0, 2.0]]
    rows = whiten(table(spark, good + copies + bad)).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 4 * 350 and sorted(rows.component.unique()) == [1, 2, 3, 4]
    x = np.floor(256 * np.array(good + copies, dtype=np.float64)).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    found = rows.whitened.to_numpy().reshape(-1, 4)
    assert abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    assert rows.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 4).tolist()
    assert rows.explained[:4].tolist() == pytest.approx((values[:4] / values.sum()).tolist(), rel=1e-9)
    assert set(rows.n) == {n} and rows.identity_error.max() < 1e-9


def test_dependent_dimensions_give_fewer_components(spark):
    flat = [[a, 2 * a, b, 1.0] for a, b, *_ in made_up_vectors()]
    rows = whiten(table(spark, flat)).toPandas()
    # The second entry isn't exactly twice the first after rounding down.
    assert rows.component.max() == 3 and rows.identity_error.max() < 1e-6
    line = [[float(i), 2.0 * i, 0.0] for i in range(20)]
    assert set(whiten(table(spark, line)).toPandas().component) == {1}


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whiten(table(spark, vectors)).count() == 0
