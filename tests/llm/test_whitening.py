"""Whitening against plain numpy, with exact integers where they are promised."""

import math

import numpy as np
import pytest

from stationlake.llm.whitening import cross_products, whitened

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def rows_of(spark, vectors) -> dict[tuple, object]:
    table = spark.createDataFrame([(k, v, "x") for k, v in vectors], SCHEMA)
    return {(r.vec_id, r.component): r for r in whitened(table).collect()}


@pytest.mark.parametrize("spread", [1, 300, 1 << 39])
def test_cross_products_are_exact(spread):
    rows = np.random.default_rng(2).integers(-spread, spread + 1, (150, 5))
    whole = rows.astype(object)
    assert (cross_products(rows) == whole.T @ whole).all()


def test_components_equal_numpy(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 6)) * [1, 2, 0.5, 3, 0.1, 1]).astype(np.float32)
    vectors[300:] = vectors[0]  # copies must not move the mean
    nan, inf = math.nan, math.inf
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [nan] + [1.0] * 5), (905, [-inf] + [1.0] * 5)]
    got = rows_of(spark, [*enumerate(vectors.tolist()), *odd])
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert set(got) == {(k, c) for k in range(400) for c in range(1, 5)}
    made = np.array([[got[k, c].whitened for c in range(1, 5)] for k in range(400)])
    want = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    assert np.allclose(made * np.sign(made[0]), want * np.sign(want[0]), atol=1e-9)
    for k in range(400):
        assert got[k, 1].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[k], sums, strict=True))
    assert all(r.n == n and r.identity_error < 1e-9 for r in got.values())
    assert np.allclose([got[0, c].explained for c in range(1, 5)], values[:4] / values.sum())


def test_no_variance_and_no_rows(spark):
    got = rows_of(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (None, [0.5, 0.25])])
    assert set(got) == {(k, c) for k in (1, 2, None) for c in (1, 2)}
    assert all((r.n, r.deviation, r.whitened, r.identity_error) == (1, 0, None, None) for r in got.values())
    assert rows_of(spark, []) == {} and rows_of(spark, [(1, None)]) == {}


def test_deviations_beyond_64_bits_are_null(spark):
    got = rows_of(spark, [(k, [2.0**31 * k, 1.0]) for k in range(3)])
    assert got[1, 1].deviation == 0 and got[0, 1].deviation is None
