"""Exact neighbour searches against brute force on small built inputs and real rows."""

import numpy as np
import pandas as pd
import pytest

from helpers import data_dir
from tidepool.operators.neighbors import knn_impute, nearest_neighbors
from tidepool.sources.tables import read_table


def brute_dbscan(pts, eps, min_samples):
    ids = [p[0] for p in pts]
    xy = np.array([[p[1], p[2]] for p in pts], float)
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_samples
    comp = {}
    for i in np.argsort(ids):
        if not core[i] or i in comp:
            continue
        stack, members = [i], []
        comp[i] = -2
        while stack:
            u = stack.pop()
            members.append(u)
            for v in np.nonzero(nb[u] & core)[0]:
                if v not in comp:
                    comp[v] = -2
                    stack.append(v)
        label = min(ids[m] for m in members)
        for m in members:
            comp[m] = label
    order = sorted(set(comp.values()))
    num = {lab: i for i, lab in enumerate(order)}
    out = {}
    for i in range(len(pts)):
        if core[i]:
            out[ids[i]] = (num[comp[i]], True)
        else:
            near = [num[comp[j]] for j in np.nonzero(nb[i] & core)[0]]
            out[ids[i]] = (min(near) if near else -1, False)
    return out


def test_nearest_neighbors_brute_force(spark):
    df = read_table(spark, data_dir("sf0.001"), "mall_customers")
    got = {(r.customer_id, r["rank"]): (r.neighbor_id, round(r.distance, 9)) for r in
           nearest_neighbors(df, "customer_id", ["spending_score", "annual_income"], 3).collect()}
    pdf = df.toPandas().dropna(subset=["spending_score", "annual_income"])
    ids = pdf.customer_id.to_numpy()
    xy = pdf[["spending_score", "annual_income"]].to_numpy(float)
    for i, cid in enumerate(ids):
        d = np.sqrt(((xy - xy[i]) ** 2).sum(1))
        order = sorted((float(d[j]), int(ids[j])) for j in range(len(ids)) if ids[j] != cid)
        assert got[(cid, 1)] == (cid, 0.0)
        for r in (2, 3):
            assert got[(cid, r)] == (order[r - 2][1], round(order[r - 2][0], 9))


def test_knn_impute_fixture(spark):
    donors = [(1, 10.0, 1.0), (2, 20.0, 2.0), (3, 30.0, 3.0), (4, 90.0, 9.0)]
    df = spark.createDataFrame(donors + [(5, None, 2.0)], "k long, t double, f double")
    out = {r.k: r.t for r in knn_impute(df, "k", "t", ["f"], k=3).collect()}
    assert out[5] == pytest.approx(20.0) and out[1] == 10.0


def test_knn_impute_null_patterns(spark):
    """Brute force of the masked distance over mixed null patterns (odd rows)."""
    df = read_table(spark, data_dir("sf0.001"), "mall_customers").select("customer_id", "age", "annual_income", "spending_score")
    # made-up extra rows that exercise every null pattern
    extra = spark.createDataFrame(
        [(90001, None, 50, None), (90002, None, None, 40), (90003, None, None, None), (90004, 33, None, 70), (90005, 61, 80, None)],
        "customer_id long, age long, annual_income long, spending_score long",
    )
    df = df.unionByName(extra)
    got = {r.customer_id: r.age for r in knn_impute(df, "customer_id", "age", ["annual_income", "spending_score"], 3).collect()}
    pdf = df.toPandas()
    cols = ["age", "annual_income", "spending_score"]
    donors = pdf[pdf.age.notna()]
    for _, row in pdf[pdf.age.isna()].iterrows():
        cands = []
        for _, d in donors.iterrows():
            both = [c for c in cols if pd.notna(row[c]) and pd.notna(d[c])]
            if not both:
                continue
            dist = np.sqrt(3 / len(both) * sum((float(row[c]) - float(d[c])) ** 2 for c in both))
            cands.append((dist, d.customer_id, float(d.age)))
        cands.sort()
        want = np.mean([c[2] for c in cands[:3]]) if cands else donors.age.astype(float).mean()
        assert got[row.customer_id] == pytest.approx(want), row.customer_id
    for _, d in donors.iterrows():
        assert got[d.customer_id] == float(d.age)
