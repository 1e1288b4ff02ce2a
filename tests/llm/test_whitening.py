"""Whitening against NumPy's own solvers, over made-up vectors."""

import math

import numpy as np
import pytest

from tidepool.llm.bidiagonal import principal_directions
from tidepool.llm.whitening import fit_whitening

RNG = np.random.default_rng(11)
TURN = np.linalg.qr(RNG.normal(size=(20, 20)))[0]
MATRICES = {
    "random": RNG.normal(size=(90, 20)),
    "falling": RNG.normal(size=(90, 20)) * 10.0 ** -np.arange(20),
    "fewer rows than columns": RNG.normal(size=(3, 20)),
    "equal values": np.diag([3.0] * 9 + [1.0] * 11) @ TURN,
    "nearly equal values": np.diag([3 + 1e-12 * i for i in range(9)] + [1.0] * 11) @ TURN,
    "separate parts": np.kron(np.eye(2), RNG.normal(size=(30, 10))),
    "one column": RNG.normal(size=(5, 1)),
    "zero": np.zeros((4, 6)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_are_eigenvectors(name):
    x = MATRICES[name]
    r = np.zeros((x.shape[1], x.shape[1]))
    found = np.linalg.qr(x, mode="r")
    r[: len(found)] = found
    values, directions = principal_directions(r, 8)
    wanted = np.linalg.svd(x, compute_uv=False) ** 2
    assert len(values) == min(8, (wanted > 1e-24 * (wanted[0] or 1)).sum())
    assert np.allclose(values, wanted[: len(values)], rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(x.T @ (x @ directions), directions * values, atol=1e-12 * (wanted[0] or 1))


def test_whitened_vectors_match_numpy(spark):
    vectors = (RNG.normal(size=(700, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 7).tolist()
    odd = [None, [1.0, None, 2.0], [math.nan] * 6, [1.0, -math.inf], [1e30]]
    short, again = [4.0, 5.0], vectors[0]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd, short, [], again])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(7)
    model = fit_whitening(df, components=4)

    used = {i: v + [0.0] * (6 - len(v)) for i, v, _ in rows if v not in odd}
    x = np.floor(1024 * np.array(list(used.values()))).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    white = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert (model.n, model.sums) == (n, tuple(sums))
    assert np.allclose(model.variances, values[:-5:-1], rtol=1e-12)

    got = {r.vec_id: r for r in model.transform(df).collect()}
    assert list(got[0].asDict()) == ["vec_id", "embedding", "deviation", "whitened"] and got.keys() == used.keys()
    assert [got[i].deviation for i in used] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    found = np.array([got[i].whitened for i in used])
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-9)
    assert model.identity_error(df) < 1e-10
    assert np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-10


def test_tables_without_variance_give_no_directions(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 0.1])], [(1, [0.5, 0.1])] * 5):
        df = spark.createDataFrame(rows, schema)
        model = fit_whitening(df)
        assert len(model.variances) == 0 and model.identity_error(df) == 0
        usable = [r for r in rows if r[1]]
        assert [(r.deviation, r.whitened) for r in model.transform(df).collect() if r.embedding] == [(0, [])] * len(usable)
