"""k-means invariants and profiles against pandas."""

import numpy as np
import pandas as pd
import pytest

from helpers import data_dir
from tidepool.operators import profile
from tidepool.operators.kmeans import fit_kmeans, weighted_points
from tidepool.sources.tables import read_table


def test_kmeans_is_a_fixed_point(spark):
    df = read_table(spark, data_dir("sf0.001"), "flower_measurements")
    m = fit_kmeans(df, ["petal_length", "petal_width"], 3, seeds=range(3))
    pdf = df.toPandas()
    x = pdf[["petal_length", "petal_width"]].to_numpy(float)
    c = np.array(m.centres)
    lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for i in range(3):
        assert (lab == i).any()
        assert np.allclose(x[lab == i].mean(0), c[i])
    assert list(map(tuple, c)) == sorted(map(tuple, c))
    assert m.inertia == pytest.approx(((x - c[lab]) ** 2).sum())
    got = [r.cluster for r in m.transform(df).orderBy("flower_id").collect()]
    assert got == list(lab[np.argsort(pdf.flower_id.to_numpy())])


def test_weighted_points_collapse_copies(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, None)], "a double, b double")
    assert [(r.a, r.b, r["__w"]) for r in weighted_points(df, ["a", "b"]).collect()] == [(1.0, 2.0, 2.0)]


def test_describe_matches_pandas(spark):
    df = read_table(spark, data_dir("sf0.01"), "properties_2017")
    got = {r.column_name: r for r in profile.describe(df).collect()}
    pdf = df.toPandas()
    for c in ["taxamount", "yearbuilt", "basementsqft", "id"]:
        s = pdf[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(s)
        assert r.p25 == pytest.approx(s.quantile(0.25)) and r.p50 == pytest.approx(s.quantile(0.5))
        assert r.p75 == pytest.approx(s.quantile(0.75)) and r.std == pytest.approx(s.std())
        assert r["range"] == pytest.approx(s.max() - s.min())


def test_distinct_profile_matches_pandas(spark):
    df = read_table(spark, data_dir("sf0.01"), "survey_responses")
    got = {r.column_name: r for r in profile.distinct_profile(df).collect()}
    pdf = df.toPandas()
    for c in ["Age", "Gender", "Respondent", "YearsCode"]:
        vals = pd.Series(pdf[c].dropna().unique())
        assert got[c].distinct_count == len(vals)
        smallest = sorted(vals)[:20]
        want = [str(v) if not isinstance(v, float) else repr(v) for v in smallest]
        assert got[c].sample_values == want


def test_approx_distinct_within_bounds(spark):
    df = read_table(spark, data_dir("sf0.01"), "survey_responses")
    est = {r.column_name: r.approx_distinct for r in profile.approx_distinct_profile(df).collect()}
    pdf = df.toPandas()
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        if exact <= 100:
            assert est[c] == exact, c
        else:
            assert abs(est[c] - exact) <= 0.05 * exact, c


def test_nulls_by_row_counts_key(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "id long, x double, s string")
    got = {r.id: (r.num_features_missing, r.percent_features_missing) for r in profile.nulls_by_row(df, "id").collect()}
    assert got == {1: (1, 100 / 3), 2: (2, 200 / 3)}
