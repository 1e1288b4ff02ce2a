"""Shopper jobs: encode, filter, scale, test and segment ``mall_customers``.

Shoppers have five groups visible in income and spending score.  Gender is
free text, so every job that needs it goes through ``gender_group``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import cut_bins, gender_group
from tidepool.operators import distributions, outliers, relational, stats
from tidepool.operators.encode import MinMaxScaler
from tidepool.operators.profile import value_counts
from tidepool.operators.resampling import bootstrap_mean_ci
from tidepool.operators.split import assign_splits, sizes_train_first
from tidepool.sources.tables import read_table

MEASURES = ["age", "annual_income", "spending_score"]
AGE_EDGES = (0, 40, 80)
INCOME_EDGES = (0, 40, 70, 140)
SPLIT_SEED = 123


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mall_customers")


def with_bins(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "age_bin": cut_bins(F.col("age"), AGE_EDGES),
        "income_bin": cut_bins(F.col("annual_income"), INCOME_EDGES),
    })


def is_male(gender) -> F.Column:
    return F.coalesce((gender_group(gender) == "male").cast("int"), F.lit(0))


def wrangle_customers(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Remove outliers in age, spending score and income (each refitted on the
    survivors), encode ``is_male`` and split 60/20/20 exactly; values stay unscaled."""
    kept = outliers.filter_outliers(df, ["age", "spending_score", "annual_income"], 1.5)
    enc = kept.select("customer_id", "age", "annual_income", "spending_score", is_male(F.col("gender")).alias("is_male"))
    return assign_splits(enc, "customer_id", seed, lambda n: sizes_train_first(n, 0.8, 0.75))


def min_max_scale_splits(wrangled: DataFrame, cols=("age", "annual_income", "spending_score", "is_male")) -> DataFrame:
    """Scale with min and max fitted on the train split only, applied to every split."""
    scaler = MinMaxScaler.fit(wrangled.where(F.col("split") == "train"), list(cols))
    return scaler.transform(wrangled).select("customer_id", "split", *cols)


# ---------------------------------------------------------------- jobs (spark, base_dir)

def gender_value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_counts(customers(spark, base_dir), "gender")


def cut_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_bins(customers(spark, base_dir)).select("customer_id", "age", "age_bin", "annual_income", "income_bin")


def filter_expr_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.filter_expr(customers(spark, base_dir), "annual_income > 70 AND spending_score >= 60")


def filter_bin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers in the age bin (40, 80], selected by the bin's bounds."""
    df = with_bins(customers(spark, base_dir))
    return df.where((F.col("age") > 40) & (F.col("age") <= 80)).select(
        "customer_id", "gender", "age", "annual_income", "spending_score", "age_bin"
    )


def upper_outlier_excess_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir).select("customer_id", *MEASURES)
    return outliers.upper_outlier_excess(df, MEASURES)


def outlier_excess_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.outlier_excess_summary(upper_outlier_excess_job(spark, base_dir), MEASURES)


def _gender_ab(df):
    g = gender_group(F.col("gender"))
    return g == "male", g == "female"


def levene_gender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    g = gender_group(F.col("gender"))
    label = F.when(g == "male", "a").when(g == "female", "b")
    return stats.levene_test(df, "spending_score", label)


def student_t_gender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    a, b = _gender_ab(df)
    return stats.student_t_test(df, "spending_score", a, b)


def welch_t_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = customers(spark, base_dir)
    return stats.welch_t_test(df, "spending_score", F.col("age") <= 40, F.col("age") > 40)


def box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.box_stats(with_bins(customers(spark, base_dir)), "age_bin", "spending_score")


def group_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.group_density(customers(spark, base_dir), gender_group(F.col("gender")), "spending_score",
                                       100, "gender_group")


def bootstrap_mean_ci_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean spending score of male and female shoppers with an interval from resampling."""
    return bootstrap_mean_ci(customers(spark, base_dir), gender_group(F.col("gender")), "spending_score", "gender_group")


def group_mean_ci_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.group_mean_ci(customers(spark, base_dir), cut_bins(F.col("annual_income"), INCOME_EDGES),
                                       "spending_score", "income_bin")


def scatter_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.scatter_density(
        customers(spark, base_dir), "age", "spending_score", 5, 5,
        {"facet": cut_bins(F.col("annual_income"), INCOME_EDGES), "gender_group": gender_group(F.col("gender"))},
    )


def wrangle_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return wrangle_customers(customers(spark, base_dir))


def min_max_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return min_max_scale_splits(wrangle_customers_job(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

GENDER_GROUP_SQL = """CASE WHEN lower(trim(gender)) IN ('male', 'm') THEN 'male'
            WHEN lower(trim(gender)) IN ('female', 'f') THEN 'female' END"""

VALUE_COUNTS_SQL = """
SELECT gender AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, gender) AS INTEGER) AS rank
FROM mall_customers WHERE gender IS NOT NULL GROUP BY gender
"""

CUT_BINS_SQL = """
SELECT customer_id, age,
  CASE WHEN age > 0 AND age <= 40 THEN '(0, 40]' WHEN age > 40 AND age <= 80 THEN '(40, 80]' END AS age_bin,
  annual_income,
  CASE WHEN annual_income > 0 AND annual_income <= 40 THEN '(0, 40]'
       WHEN annual_income > 40 AND annual_income <= 70 THEN '(40, 70]'
       WHEN annual_income > 70 AND annual_income <= 140 THEN '(70, 140]' END AS income_bin
FROM mall_customers
"""

FILTER_EXPR_SQL = "SELECT * FROM mall_customers WHERE annual_income > 70 AND spending_score >= 60"

FILTER_BIN_SQL = "SELECT *, '(40, 80]' AS age_bin FROM mall_customers WHERE age > 40 AND age <= 80"

STUDENT_T_SQL = f"""
WITH g AS (SELECT {GENDER_GROUP_SQL} AS grp, spending_score AS v FROM mall_customers),
m AS (SELECT count(v) FILTER (WHERE grp = 'male') AS n_a, count(v) FILTER (WHERE grp = 'female') AS n_b,
             avg(v) FILTER (WHERE grp = 'male') AS mean_a, avg(v) FILTER (WHERE grp = 'female') AS mean_b,
             var_samp(v) FILTER (WHERE grp = 'male') AS var_a, var_samp(v) FILTER (WHERE grp = 'female') AS var_b FROM g)
SELECT n_a, n_b, mean_a, mean_b,
  (mean_a - mean_b) / sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) * (1.0 / n_a + 1.0 / n_b)) AS statistic,
  CAST(n_a + n_b - 2 AS DOUBLE) AS df
FROM m
"""

GROUP_MEAN_CI_SQL = """
WITH b AS (SELECT CASE WHEN annual_income > 0 AND annual_income <= 40 THEN '(0, 40]'
       WHEN annual_income > 40 AND annual_income <= 70 THEN '(40, 70]'
       WHEN annual_income > 70 AND annual_income <= 140 THEN '(70, 140]' END AS income_bin, spending_score AS v
       FROM mall_customers)
SELECT income_bin, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       avg(v) - 1.96 * stddev_samp(v) / sqrt(count(*)) AS ci_low, avg(v) + 1.96 * stddev_samp(v) / sqrt(count(*)) AS ci_high
FROM b WHERE income_bin IS NOT NULL AND v IS NOT NULL GROUP BY income_bin
"""

SCATTER_DENSITY_SQL = f"""
SELECT CASE WHEN annual_income > 0 AND annual_income <= 40 THEN '(0, 40]'
       WHEN annual_income > 40 AND annual_income <= 70 THEN '(40, 70]'
       WHEN annual_income > 70 AND annual_income <= 140 THEN '(70, 140]' END AS facet,
       {GENDER_GROUP_SQL} AS gender_group,
       CAST(5 * floor(age / 5) AS BIGINT) AS x_bin, CAST(5 * floor(spending_score / 5) AS BIGINT) AS y_bin,
       count(*) AS count
FROM mall_customers WHERE age IS NOT NULL AND spending_score IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------- clustering and neighbours

SEGMENT_FEATURES = ["annual_income", "spending_score", "age"]  # centre sort order
# Segment names in ascending order of centre (income, then score, then age).
SEGMENT_NAMES = ["general-older", "target", "general-younger", "frugal-high-income", "spendthrift-young"]
SCORE_INCOME = ["spending_score", "annual_income"]


def segment_customers(df: DataFrame, k: int = 5, names=SEGMENT_NAMES) -> DataFrame:
    """Scale age, income and score to [0, 1], fit k-means and name the segments."""
    from tidepool.functions.columns import map_values
    from tidepool.operators.kmeans import fit_kmeans

    complete = df.where(F.col("age").isNotNull() & F.col("annual_income").isNotNull() & F.col("spending_score").isNotNull())
    scaled = MinMaxScaler.fit(complete, MEASURES).transform(complete).select("customer_id", *MEASURES)
    model = fit_kmeans(scaled, SEGMENT_FEATURES, k)
    out = model.transform(scaled, "cluster")
    return out.withColumn("cluster_name", map_values(F.col("cluster"), dict(enumerate(names))))


def segment_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_customers(customers(spark, base_dir))


def cluster_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import group_aggregate

    seg = segment_customers_job(spark, base_dir)
    prof = group_aggregate(seg, "cluster", MEASURES)
    names = seg.groupBy("cluster").agg(F.first("cluster_name").alias("cluster_name"))
    return prof.join(names, "cluster").select("cluster", "cluster_name", "n", *[c for c in prof.columns if c not in ("cluster", "n")])


def kmeans_elbow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.kmeans import elbow

    return elbow(customers(spark, base_dir), SCORE_INCOME, range(2, 12))


def dbscan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.dbscan import dbscan

    return dbscan(customers(spark, base_dir), "customer_id", SCORE_INCOME, 6.0, 4)


def nearest_neighbors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.neighbors import nearest_neighbors

    return nearest_neighbors(customers(spark, base_dir), "customer_id", SCORE_INCOME, 2)


def k_distance_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.ordering import with_position

    nn = nearest_neighbors_job(spark, base_dir).where(F.col("rank") == 2).select("customer_id", "distance")
    # most distances are equal; the id spreads them over the sorted partitions
    return with_position(nn, [F.col("distance").asc(), F.col("customer_id").asc()], "position", start=0).select("position", "distance")


def impute_knn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.neighbors import knn_impute

    df = customers(spark, base_dir).select("customer_id", "age", "annual_income", "spending_score")
    return knn_impute(df, "customer_id", "age", ["annual_income", "spending_score"], k=3)

BOX_STATS_SQL = """
WITH b AS (SELECT CASE WHEN age > 0 AND age <= 40 THEN '(0, 40]' WHEN age > 40 AND age <= 80 THEN '(40, 80]' END AS age_bin,
                  spending_score::DOUBLE AS v FROM mall_customers),
d AS (SELECT * FROM b WHERE age_bin IS NOT NULL AND v IS NOT NULL),
q AS (SELECT age_bin, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM d GROUP BY age_bin),
w AS (SELECT q.age_bin, q.n, q.q1, q.median, q.q3,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN d ON q.age_bin = d.age_bin GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM d WHERE d.age_bin = w.age_bin AND (v < whisker_low OR v > whisker_high)) AS flier_count
FROM w
"""


def name_and_encode_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper segments with the scaled features dropped and the segment name expanded to dummies."""
    from tidepool.operators.encode import one_hot

    seg = segment_customers_job(spark, base_dir).select("customer_id", "cluster_name")
    return one_hot(seg, "cluster_name", prefix="segment").drop("cluster_name")

_POINTS_SQL = """SELECT customer_id AS id, spending_score::DOUBLE AS x, annual_income::DOUBLE AS y FROM mall_customers
                 WHERE spending_score IS NOT NULL AND annual_income IS NOT NULL"""

NEAREST_NEIGHBORS_SQL = f"""
WITH p AS ({_POINTS_SQL}),
o AS (SELECT a.id, b.id AS neighbor_id, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance,
             row_number() OVER (PARTITION BY a.id ORDER BY sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2), b.id) AS r
      FROM p a JOIN p b ON a.id <> b.id)
SELECT id AS customer_id, 1 AS rank, id AS neighbor_id, 0.0 AS distance FROM p
UNION ALL
SELECT id, CAST(r + 1 AS INTEGER), neighbor_id, distance FROM o WHERE r = 1
"""

K_DISTANCE_CURVE_SQL = f"""
WITH p AS ({_POINTS_SQL}),
d AS (SELECT a.id, min(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS distance FROM p a JOIN p b ON a.id <> b.id GROUP BY a.id)
SELECT row_number() OVER (ORDER BY distance) - 1 AS position, distance FROM d
"""

IMPUTE_KNN_SQL = """
WITH t AS (SELECT * FROM mall_customers WHERE age IS NULL),
d AS (SELECT * FROM mall_customers WHERE age IS NOT NULL),
pairs AS (
  SELECT t.customer_id AS tid, d.customer_id AS did, d.age,
         (t.annual_income IS NOT NULL AND d.annual_income IS NOT NULL)::INTEGER
           + (t.spending_score IS NOT NULL AND d.spending_score IS NOT NULL)::INTEGER AS m,
         coalesce((t.annual_income - d.annual_income) ^ 2, 0) + coalesce((t.spending_score - d.spending_score) ^ 2, 0) AS sq
  FROM t, d),
ranked AS (SELECT tid, age, row_number() OVER (PARTITION BY tid ORDER BY sqrt(3.0 / m * sq), did) AS r FROM pairs WHERE m > 0),
fill AS (SELECT tid, avg(age) AS a FROM ranked WHERE r <= 3 GROUP BY tid)
SELECT c.customer_id, coalesce(c.age::DOUBLE, f.a, (SELECT avg(age) FROM d)) AS age, c.annual_income, c.spending_score
FROM mall_customers c LEFT JOIN fill f ON c.customer_id = f.tid
"""

_FENCES_SQL = """SELECT quantile_cont(age, 0.75) + 1.5 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) AS ua,
       quantile_cont(annual_income, 0.75) + 1.5 * (quantile_cont(annual_income, 0.75) - quantile_cont(annual_income, 0.25)) AS ui,
       quantile_cont(spending_score, 0.75) + 1.5 * (quantile_cont(spending_score, 0.75) - quantile_cont(spending_score, 0.25)) AS us
FROM mall_customers"""

UPPER_OUTLIER_EXCESS_SQL = f"""
WITH f AS ({_FENCES_SQL})
SELECT customer_id, age, annual_income, spending_score,
       CASE WHEN age IS NOT NULL THEN greatest(age - ua, 0.0) END AS age_outliers_upper,
       CASE WHEN annual_income IS NOT NULL THEN greatest(annual_income - ui, 0.0) END AS annual_income_outliers_upper,
       CASE WHEN spending_score IS NOT NULL THEN greatest(spending_score - us, 0.0) END AS spending_score_outliers_upper
FROM mall_customers, f
"""

OUTLIER_EXCESS_SUMMARY_SQL = f"""
WITH e AS ({UPPER_OUTLIER_EXCESS_SQL}),
l AS (SELECT 'age' AS column_name, age_outliers_upper AS v FROM e
      UNION ALL SELECT 'annual_income', annual_income_outliers_upper FROM e
      UNION ALL SELECT 'spending_score', spending_score_outliers_upper FROM e)
SELECT column_name, count(*) AS count, avg(v) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l WHERE v > 0 GROUP BY column_name
"""

WELCH_T_SQL = """
WITH m AS (SELECT count(spending_score) FILTER (WHERE age <= 40) AS n_a, count(spending_score) FILTER (WHERE age > 40) AS n_b,
                  avg(spending_score) FILTER (WHERE age <= 40) AS mean_a, avg(spending_score) FILTER (WHERE age > 40) AS mean_b,
                  var_samp(spending_score) FILTER (WHERE age <= 40) AS va, var_samp(spending_score) FILTER (WHERE age > 40) AS vb
           FROM mall_customers)
SELECT n_a, n_b, mean_a, mean_b, (mean_a - mean_b) / sqrt(va / n_a + vb / n_b) AS statistic,
       (va / n_a + vb / n_b) ^ 2 / ((va / n_a) ^ 2 / (n_a - 1) + (vb / n_b) ^ 2 / (n_b - 1)) AS df
FROM m
"""
