"""The best of many restarts, against k-means written in NumPy."""

import numpy as np

from helpers import data_dir
from tidepool.operators.kmeans import fit_kmeans_many
from tidepool.plans.customers import kmeans_elbow_job
from tidepool.plans.flowers import kmeans_multi_k_job


def _numpy_inertia(x, k, seed):
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), 1)]
    while len(centres) < k:
        d = ((x[:, None] - centres[None]) ** 2).sum(-1).min(1)
        centres = np.vstack([centres, x[rng.choice(len(x), 1, p=d / d.sum())]])
    for _ in range(60):
        near = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        centres = np.array([x[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
    return ((x[:, None] - centres[None]) ** 2).sum(-1).min(1).sum()


def test_elbow_is_within_one_percent_of_the_best_run(spark, duck):
    table = duck.execute("""select spending_score::double, annual_income::double from mall_customers
        where spending_score is not null and annual_income is not null""").fetchnumpy()
    x = np.stack([np.asarray(v, dtype=float) for v in table.values()], axis=1)
    found = {r.k: r.inertia for r in kmeans_elbow_job(spark, data_dir()).collect()}
    assert sorted(found) == list(range(2, 12))
    for k in found:
        assert found[k] <= 1.01 * min(_numpy_inertia(x, k, seed) for seed in range(10))
        assert k == 2 or found[k] <= 1.01 * found[k - 1]


def test_fewer_points_than_clusters_and_repeated_points(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 5 + [(4.0, 1.0), (None, 2.0)], "x double, y double")
    models = fit_kmeans_many(df, ["x", "y"], [1, 2, 3], seeds=[0, 1])
    assert models[1].centres == ((1.5, 1.0),)
    assert models[2].centres == models[3].centres == ((1.0, 1.0), (4.0, 1.0)) and models[3].inertia == 0


def test_few_far_heavy_places_are_never_missed(spark):
    """Made-up points: a wide cloud, and three far places that hold a third of all rows."""
    rng = np.random.default_rng(8)
    cloud = rng.normal(size=(30_000, 2))
    heavy = np.repeat([[40.0, 0.0], [40.0, 6.0], [-9.0, 50.0]], 5_000, axis=0)
    x = np.concatenate([cloud, heavy])
    df = spark.createDataFrame(x.tolist(), "x double, y double")
    for k, model in fit_kmeans_many(df, ["x", "y"], [4, 5, 7]).items():
        assert model.inertia <= 1.01 * min(_numpy_inertia(x, k, seed) for seed in range(5)), k


def test_labels_for_several_k_side_by_side(spark, duck):
    got = kmeans_multi_k_job(spark, data_dir()).toPandas().set_index("flower_id")
    table = duck.execute("select flower_id, petal_length, petal_width from flower_measurements where petal_width is not null").df()
    x = table[["petal_length", "petal_width"]].to_numpy(float)
    assert set(got.index) >= set(table.flower_id)
    for k in (2, 3, 4, 5):
        labels = got.loc[table.flower_id, f"cluster_k{k}"].to_numpy(int)
        centres = np.array([x[labels == i].mean(0) for i in range(k)])
        distances = ((x[:, None] - centres[None]) ** 2).sum(-1)
        assert np.allclose(distances[np.arange(len(x)), labels], distances.min(1))
        assert sorted(map(tuple, centres)) == list(map(tuple, centres))
        assert distances.min(1).sum() <= 1.01 * min(_numpy_inertia(x, k, seed) for seed in range(10))
