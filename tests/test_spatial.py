"""The spatial index and searches through it, on made-up points of very uneven density."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import spatial
from tidepool.operators.neighbors import coords, knn_impute, nearest_neighbors
from tidepool.operators.spatial import find_cells, index_points


@pytest.fixture(scope="module")
def points():
    """Two dense heaps, one a millionth as wide as the space, on a thin background; some places hold several points."""
    rng = np.random.default_rng(1)
    heaps = [rng.normal(size=(1500, 2)) * 1e-4 + [30, 40], rng.normal(size=(1500, 2)) + [70, 10], rng.uniform(0, 100, (300, 2))]
    x = np.concatenate(heaps)
    return np.concatenate([x, x[::40], x[:2], x[:2]])


@pytest.fixture(scope="module")
def table(spark, points):
    return spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, x double, y double").repartition(6).persist()


def test_no_cell_holds_more_than_the_set_number(table, points, monkeypatch):
    monkeypatch.setattr(spatial, "SAMPLE_POINTS", 200)  # so few that later counts must mend the medians
    distinct = table.select(F.lit(0).alias("sub"), coords(["x", "y"]).alias("xs")).distinct()
    index = index_points(distinct, 20)
    cells = distinct.groupBy(find_cells(index, F.col("sub"), F.col("xs")).alias("cell")).count().collect()
    assert max(r["count"] for r in cells) <= 20
    assert sum(r["count"] for r in cells) == index[0].count[0] == len(np.unique(points, axis=0))
    assert {r["cell"]: r["count"] for r in cells} == {c: index[0].count[c] for c in np.flatnonzero((index[0].axis < 0) & (index[0].count > 0))}


def test_neighbours_match_brute_force_at_any_density(table, points):
    got = {(r.id, r["rank"]): (r.neighbor_id, r.distance) for r in nearest_neighbors(table, "id", ["x", "y"], 4, cell_points=16).collect()}
    assert len(got) == 4 * len(points)
    ids = np.arange(len(points))
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distances)) if j != i][:3]
        assert [got[i, r][0] for r in (2, 3, 4)] == order, i
        assert np.allclose([got[i, r][1] for r in (2, 3, 4)], distances[order])


def test_a_search_visits_few_cells(table, points):
    distinct = table.select(F.lit(0).alias("sub"), coords(["x", "y"]).alias("xs")).distinct()
    tree = index_points(distinct, 16)[0]
    owner, _ = tree.near(points, np.full(len(points), np.inf), 3)
    assert np.bincount(owner).mean() < 30 < (tree.count[tree.axis < 0] > 0).sum() / 5


def test_fills_match_brute_force_between_dense_and_thin_places(spark, table, points):
    asked = np.random.default_rng(4).uniform(0, 100, (60, 2)).tolist() + [[30.0, 40.0], [30.01, 40.0], [500.0, -3.0]]
    needy = spark.createDataFrame([(10_000 + i, None, x, y) for i, (x, y) in enumerate(asked)], "id long, t double, x double, y double")
    known = table.select("id", (F.col("id") % 97).cast("double").alias("t"), "x", "y")
    got = {r.id: r.t for r in knn_impute(known.unionByName(needy), "id", "t", ["x", "y"], 3).where("id >= 10000").collect()}
    for i, point in enumerate(asked):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = np.lexsort((np.arange(len(points)), distances))[:3]
        assert got[10_000 + i] == pytest.approx((nearest % 97).mean())


def test_few_odd_or_no_points(spark):
    schema = "id long, x double"
    assert nearest_neighbors(spark.createDataFrame([], schema), "id", ["x"], 3).count() == 0
    got = nearest_neighbors(spark.createDataFrame([(1, 2.0), (2, None), (3, 2.0), (4, float("inf"))], schema), "id", ["x"], 3).collect()
    assert {(r.id, r["rank"], r.neighbor_id) for r in got} >= {(1, 1, 1), (1, 2, 3), (3, 1, 3), (3, 2, 1), (4, 1, 4)}
