"""Imputation from sums per null pattern, against the same estimate made from all rows."""

import numpy as np
import pytest

from tidepool.operators.iterative import IterativeImputer


def estimate_from_rows(x):
    """Expectation-maximisation row by row, as a check of the sums."""
    n, d = x.shape
    known = ~np.isnan(x)
    mean, cov = np.nanmean(x, axis=0), np.diag(np.nanvar(x, axis=0))
    for _ in range(400):
        filled, extra = np.where(known, x, 0.0), np.zeros((d, d))
        for i in range(n):
            k, u = known[i], ~known[i]
            if u.any():
                weights = cov[np.ix_(u, k)] @ np.linalg.inv(cov[np.ix_(k, k)])
                filled[i, u] = mean[u] + weights @ (x[i, k] - mean[k])
                extra[np.ix_(u, u)] += cov[np.ix_(u, u)] - weights @ cov[np.ix_(k, u)]
        mean = filled.mean(axis=0)
        cov = np.cov(filled.T, bias=True) + extra / n
    return filled


def test_fills_match_the_estimate_from_all_rows(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(250, 4)) @ rng.normal(size=(4, 4)) * [1, 10, 1000, 0.1] + [5, 0, 1e5, 0]
    x[rng.random(x.shape) < 0.25] = np.nan
    x = x[~np.isnan(x).all(axis=1)]
    wanted = estimate_from_rows(x)
    rows = [(i, *(None if np.isnan(v) else float(v) for v in row)) for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double").repartition(4)
    got = np.array([tuple(r)[1:] for r in IterativeImputer.fit(df, list("abcd"), 1e-9).transform(df).orderBy("id").collect()])
    assert (got[~np.isnan(x)] == x[~np.isnan(x)]).all()
    assert np.abs((got - wanted) / np.nanstd(x, axis=0)).max() < 1e-3


def test_empty_columns_copies_and_unseen_nulls(spark):
    schema = "a double, copy double, none double, fixed long, text string"
    train = spark.createDataFrame([(float(i), float(i), None, 7, "x") for i in range(20)], schema)
    model = IterativeImputer.fit(train, ["a", "copy", "none", "fixed"])
    odd = spark.createDataFrame([(3.0, None, None, None, None), (None, None, None, None, "y"), (None, 40.0, 2.0, 1, "z")], schema)
    first, second, third = map(tuple, model.transform(odd).collect())
    assert first[:4] == pytest.approx((3.0, 3.0, 0.0, 7.0), abs=1e-3) and first[4] is None
    assert second == pytest.approx((9.5, 9.5, 0.0, 7.0, "y")) and third[0] == pytest.approx(40.0, abs=1e-3)
    nothing = IterativeImputer.fit(train.limit(0), ["a", "none"])
    assert [tuple(r)[:1] for r in nothing.transform(odd).select("a").collect()] == [(3.0,), (0.0,), (0.0,)]
