"""k-means with restarts, a polishing fixed point and canonical numbering.

Points with identical coordinates are collapsed into one weighted point
(an exact rewrite for k-means).  A few passes over all of them pick
representatives, each pass preferring heavy points far from those picked so
far (k-means||, Bahmani et al., VLDB 2012).  Every point counts towards the
nearest representative, so that restarts run on a small weighted table and cost
no passes over the points.  One pass then finds the most promising restarts for each k.
They are polished on all points with Lloyd steps, all k in one pass each, until
the assignment is a fixed point (every centre is the mean of its members and every
point sits with its nearest centre), and the best one is kept.  Clusters are numbered by
sorted centre, so labels do not depend on the seed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col

DEFAULT_SEEDS = tuple(range(10))
POINTS_PER_PARTITION = 250_000
PICK_TURNS = 3  # passes that pick representatives
PICKS_PER_CENTRE = 50  # representatives picked in each pass, for each centre wanted
POLISHED = 2  # restarts for each k that are followed to the end on all points
DISTANCES_AT_ONCE = 1 << 21
SEED_TRIALS = 4  # candidates for each starting centre; the one that helps most is taken


@dataclass(frozen=True)
class KMeansModel:
    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]
    inertia: float

    def sq_distance(self, i: int) -> Column:
        return sum(((col(f).cast("double") - F.lit(c)) ** 2 for f, c in zip(self.features, self.centres[i])), F.lit(0.0))

    def nearest(self) -> Column:
        """Index of the nearest centre; a tie goes to the lower index."""
        pairs = [F.struct(self.sq_distance(i).alias("d"), F.lit(i).alias("i")) for i in range(len(self.centres))]
        return F.array_min(F.array(*pairs))["i"]

    def min_sq_distance(self) -> Column:
        return F.least(*[self.sq_distance(i) for i in range(len(self.centres))]) if len(self.centres) > 1 else self.sq_distance(0)

    def transform(self, df: DataFrame, name: str = "cluster", centre_names: Sequence[str] | None = None) -> DataFrame:
        out = df.withColumn(name, self.nearest().cast("int"))
        if centre_names:
            cents = F.array(*[F.array(*[F.lit(v) for v in c]) for c in self.centres])
            out = out.withColumns({n: F.element_at(F.element_at(cents, F.col(name) + 1), j + 1) for j, n in enumerate(centre_names)})
        return out


def weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct coordinates with their multiplicity ``__w`` (rows with a null dropped)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & col(f).isNotNull()
    return df.where(cond).groupBy(*[col(f).cast("double").alias(f) for f in features]).agg(F.count(F.lit(1)).cast("double").alias("__w"))


def _sq_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((x[:, j, None] - centres[None, :, j]) ** 2 for j in range(x.shape[1]))


def _fit_sample(x: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++ starts and Lloyd steps on weighted points; fewer centres if there are fewer points."""
    rng = np.random.default_rng([seed, k])
    centres = x[rng.choice(len(x), 1, p=weight / weight.sum())]
    nearest = _sq_distances(x, centres)[:, 0]
    while len(centres) < min(k, len(x)):
        odds = weight * nearest
        trials = rng.choice(len(x), SEED_TRIALS, p=odds / odds.sum())
        reach = np.minimum(nearest[:, None], _sq_distances(x, x[trials]))
        best = int(np.argmin(weight @ reach))
        centres, nearest = np.vstack([centres, x[trials[best]]]), reach[:, best]
    cost = np.inf
    while True:
        distances = _sq_distances(x, centres)
        cluster = distances.argmin(axis=1)
        last, cost = cost, float(weight @ distances.min(axis=1))
        if not cost < last * (1 - 1e-12):  # the cost falls with every step until it settles
            break
        size = np.bincount(cluster, weight, len(centres))
        sums = np.stack([np.bincount(cluster, weight * x[:, j], len(centres)) for j in range(x.shape[1])], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
        for empty in np.flatnonzero(size == 0):
            centres[empty] = x[distances.min(axis=1).argmax()]
    return centres


def _pieces(x: np.ndarray, centres: int) -> list[np.ndarray]:
    """``x`` in parts with a bounded number of distances to ``centres`` centres each."""
    rows = max(1, DISTANCES_AT_ONCE // centres)
    return [x[i : i + rows] for i in range(0, len(x), rows)]


def _representatives(pts: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Rows of coordinates and weight that stand for all points, at most ``PICK_TURNS * PICKS_PER_CENTRE * k`` of them.

    Each turn draws without replacement, with odds in proportion to weight times
    squared distance from those picked before.
    """
    cols = [col(f) for f in features]
    picked = np.zeros((0, len(features)))
    for turn in range(PICK_TURNS):

        @F.pandas_udf("double")
        def apart(*values: pd.Series) -> pd.Series:
            x = np.stack([v.to_numpy(dtype=float) for v in values], axis=1)
            nearest = [_sq_distances(piece, picked).min(axis=1) for piece in _pieces(x, len(picked))]
            return pd.Series(np.concatenate([np.zeros(0), *nearest]))

        rows = pts.withColumn("__apart", apart(*cols) if turn else F.lit(1.0)).where("__apart > 0")
        share = (F.pmod(F.xxhash64(F.lit(turn), *cols), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        first = (-F.log(share) / (F.col("__w") * F.col("__apart"))).asc()
        new = rows.orderBy(first, *cols).limit(PICKS_PER_CENTRE * k).select(*cols).toPandas().to_numpy(dtype=float)
        picked = np.vstack([picked, new])
        if not len(new):  # every point is picked
            break
    if not len(picked):
        raise ValueError("k-means needs at least one row without nulls")
    found = _step(pts, features, {0: (picked, None)})
    found = found[found["weight"] > 0]
    weight = found["weight"].to_numpy()
    return np.column_stack([found[[f"__s{j}" for j in range(len(features))]].to_numpy() / weight[:, None], weight])


def _best_starts(pts: DataFrame, features: Sequence[str], ks: Sequence[int], seeds: Sequence[int]) -> dict[int, list[np.ndarray]]:
    """For each k the restarts with the smallest squared distance over all points."""
    spark = pts.sparkSession
    shared = spark.sparkContext.broadcast(_representatives(pts, features, max(ks)))  # their number depends on k alone

    def fit(batches):
        data = shared.value
        for batch in batches:
            yield pd.DataFrame({"job": batch["job"], "centres": [
                _fit_sample(data[:, :-1], data[:, -1], k, seed).ravel().tolist() for k, seed in zip(batch["k"], batch["seed"])]})

    jobs = [(i, int(k), int(seed)) for i, (k, seed) in enumerate((k, seed) for k in ks for seed in seeds)]
    table = spark.createDataFrame(jobs, "job int, k int, seed int").repartition(min(len(jobs), spark.sparkContext.defaultParallelism * 2))
    fitted = {r["job"]: np.reshape(r["centres"], (-1, len(features)))
              for r in table.mapInPandas(fit, "job int, centres array<double>").collect()}  # a few numbers a restart

    total = _step(pts, features, {job: (centres, None) for job, centres in fitted.items()}).groupby("model")["cost"].sum()
    best: dict[int, list[np.ndarray]] = {k: [] for k in ks}
    for job, k, _ in sorted(jobs, key=lambda job: (total[job[0]], job[0])):
        centres = fitted[job]
        known = any(np.allclose(np.sort(centres, axis=0), np.sort(other, axis=0), rtol=1e-9) for other in best[k])
        if len(best[k]) < POLISHED and not known:
            best[k].append(centres)
    return best


def _step(pts: DataFrame, features: Sequence[str], models: Mapping[int, tuple[np.ndarray, tuple | None]]) -> pd.DataFrame:
    """Members' weight, coordinate sums and squared distance per (model, cluster), from one pass over the points.

    A model is its centres and, for counting the points that moved, the
    centres before them with each one's present number.
    """
    sums = [f"__s{j}" for j in range(len(features))]
    columns = ["moved", "weight", "cost", *sums]

    def partial(batches):
        totals = {model: np.zeros((len(columns), len(centres))) for model, (centres, _) in models.items()}
        for batch in batches:
            data = batch.to_numpy(dtype=float)
            for model, (centres, last) in models.items():
                for piece in _pieces(data, len(centres)):
                    x, weight = piece[:, :-1], piece[:, -1]
                    distances = _sq_distances(x, centres)
                    cluster = distances.argmin(axis=1)
                    moved = np.ones(len(x)) if last is None else last[1][_sq_distances(x, last[0]).argmin(axis=1)] != cluster
                    amounts = [moved, weight, weight * distances.min(axis=1), *(weight * x[:, j] for j in range(x.shape[1]))]
                    totals[model] += [np.bincount(cluster, v, len(centres)) for v in amounts]
        for model, total in totals.items():
            yield pd.DataFrame({"model": model, "cluster": range(total.shape[1]), **dict(zip(columns, total))})

    schema = "model int, cluster int, " + ", ".join(f"{c} double" for c in columns)
    parts = pts.select(*map(col, features), "__w").mapInPandas(partial, schema)
    # a row per cluster of each model
    return parts.groupBy("model", "cluster").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values(["model", "cluster"])


def polish_many(pts: DataFrame, features: Sequence[str], starts: Mapping[int, Sequence]) -> dict[int, KMeansModel]:
    """Lloyd steps on weighted points until no point changes its cluster, for all models together.

    Each step is one pass that returns a row per cluster; clusters keep canonical
    (sorted-centre) numbering, so tie-breaking by lower number is stable.
    """
    moving = {k: (np.array(sorted(map(tuple, centres)), dtype=float), None) for k, centres in starts.items()}
    done: dict[int, KMeansModel] = {}
    while moving:  # a model leaves when no point changes its cluster
        rows = _step(pts, features, moving)
        for k, found in rows.groupby("model"):
            centres = moving[k][0]
            if not found["moved"].any():
                done[k] = KMeansModel(tuple(features), tuple(map(tuple, centres.tolist())), float(found["cost"].sum()))
                del moving[k]
                continue
            weight = found["weight"].to_numpy()[:, None]
            sums = found[[f"__s{j}" for j in range(len(features))]].to_numpy()
            means = np.where(weight > 0, sums / np.where(weight > 0, weight, 1), centres)
            order = np.lexsort(means.T[::-1])
            moving[k] = means[order], (centres, order.argsort())
    return done


def polish(pts: DataFrame, features: Sequence[str], centres) -> KMeansModel:
    """``polish_many`` for one model."""
    return polish_many(pts, features, {0: centres})[0]


def fit_kmeans_many(df: DataFrame, features: Sequence[str], ks: Sequence[int],
                    seeds: Sequence[int] = DEFAULT_SEEDS) -> dict[int, KMeansModel]:
    """Best polished k-means model for each k, over ``seeds`` restarts each."""
    raw = weighted_points(df, features).persist()
    # size partitions to the number of distinct points: many tiny tasks per Lloyd step cost more than the work
    n = raw.count()
    pts = raw.coalesce(max(1, math.ceil(n / POINTS_PER_PARTITION))).persist()
    try:
        starts = _best_starts(pts, features, ks, seeds)
        numbered = dict(enumerate((k, centres) for k in starts for centres in starts[k]))
        found = polish_many(pts, features, {i: centres for i, (_, centres) in numbered.items()})
        return {k: min((found[i] for i, (of_k, _) in numbered.items() if of_k == k), key=lambda m: m.inertia) for k in ks}
    finally:
        pts.unpersist()
        raw.unpersist()


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seeds: Sequence[int] = DEFAULT_SEEDS) -> KMeansModel:
    return fit_kmeans_many(df, features, [k], seeds)[k]


def elbow(df: DataFrame, features: Sequence[str], ks: Sequence[int], seeds: Sequence[int] = DEFAULT_SEEDS) -> DataFrame:
    """Rows of (k, inertia) for each k."""
    models = fit_kmeans_many(df, features, ks, seeds)
    return df.sparkSession.createDataFrame([(int(k), models[k].inertia) for k in ks], "k int, inertia double")
