"""Loops run until they are finished, and fits recover planted structure."""

import numpy as np
from pyspark.sql import functions as F
from tidepool.operators.iterative import IterativeImputer
from tidepool.operators.kmeans import polish, weighted_points


def test_polished_centres_are_the_means_of_their_members(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame(rng.normal(size=(2000, 2)).round(3).tolist(), "x double, y double")
    model = polish(weighted_points(df, ["x", "y"]), ["x", "y"], [(3.0, 3.0), (3.1, 3.0), (3.0, 3.1), (3.2, 3.2)])
    members = df.withColumn("c", model.nearest()).groupBy("c").agg(F.avg("x"), F.avg("y")).orderBy("c").collect()
    assert np.allclose([r[1:] for r in members], model.centres, atol=1e-9)


def test_imputer_recovers_a_linear_column_beside_large_ones(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(600):
        bath = float(rng.integers(1, 6))
        # made-up homes: coordinates are seven orders of magnitude larger than room counts
        rows.append((i, bath, None if i % 5 == 0 else 2 * bath + 1, 3.4e7 + rng.normal() * 1e5, -1.18e8 + rng.normal() * 1e5))
    df = spark.createDataFrame(rows, "id long, bath double, bed double, lat double, lon double")
    filled = IterativeImputer.fit(df, ["bath", "bed", "lat", "lon"]).transform(df).where("id % 5 = 0").collect()
    assert len(filled) == 120 and max(abs(r.bed - 2 * r.bath - 1) for r in filled) < 0.01
