"""Flower-measurement jobs: names, group summaries, pair densities and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import distributions, profile, relational, stats
from tidepool.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flower_measurements")


def normalize_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.normalize_names(flowers(spark, base_dir))


def group_aggregate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.group_aggregate(flowers(spark, base_dir), "species", MEASURES)


def pairwise_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.pairwise_density(flowers(spark, base_dir), MEASURES, "species", 0.5)


def cluster_difference_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = flowers(spark, base_dir)
    return stats.grouped_t_tests(df, MEASURES, F.col("species") == "riparia", F.col("species") == "litoralis", 0.05)


GROUP_AGGREGATE_SQL = """
SELECT species, count(*) AS n,
  avg(sepal_length) AS sepal_length_mean, min(sepal_length) AS sepal_length_min, max(sepal_length) AS sepal_length_max,
  avg(sepal_width) AS sepal_width_mean, min(sepal_width) AS sepal_width_min, max(sepal_width) AS sepal_width_max,
  avg(petal_length) AS petal_length_mean, min(petal_length) AS petal_length_min, max(petal_length) AS petal_length_max,
  avg(petal_width) AS petal_width_mean, min(petal_width) AS petal_width_min, max(petal_width) AS petal_width_max
FROM flower_measurements WHERE species IS NOT NULL GROUP BY species
"""


PETALS = ["petal_length", "petal_width"]


def kmeans_flowers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three k-means clusters on petal length and width, with each row's centre."""
    from tidepool.operators.kmeans import fit_kmeans

    df = flowers(spark, base_dir)
    model = fit_kmeans(df, PETALS, 3)
    return model.transform(df, "cluster", ["centre_length", "centre_width"]).select(
        "flower_id", "cluster", "centre_length", "centre_width"
    )


def kmeans_multi_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.kmeans import fit_kmeans_many

    df = flowers(spark, base_dir)
    models = fit_kmeans_many(df, PETALS, [2, 3, 4, 5])
    return df.select("flower_id", *[models[k].nearest().cast("int").alias(f"cluster_k{k}") for k in (2, 3, 4, 5)])


def compare_labelings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contingency table of species against k-means cluster (matched by flower_id)."""
    labels = kmeans_flowers_job(spark, base_dir).select("flower_id", "cluster")
    return flowers(spark, base_dir).join(labels, "flower_id").groupBy("species", "cluster").agg(F.count(F.lit(1)).alias("count"))


def _pair_sql(x: str, y: str | None) -> str:
    if y is None:
        return f"""SELECT '{x}' AS feature_x, '{x}' AS feature_y, species, 0.5 * floor({x} / 0.5) AS x_bin,
       CAST(NULL AS DOUBLE) AS y_bin, count(*) AS count FROM flower_measurements WHERE {x} IS NOT NULL GROUP BY ALL"""
    return f"""SELECT '{x}' AS feature_x, '{y}' AS feature_y, species, 0.5 * floor({x} / 0.5) AS x_bin,
       0.5 * floor({y} / 0.5) AS y_bin, count(*) AS count FROM flower_measurements
       WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY ALL"""


PAIRWISE_DENSITY_SQL = "\nUNION ALL\n".join(
    [_pair_sql(m, None) for m in MEASURES]
    + [_pair_sql(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
)
