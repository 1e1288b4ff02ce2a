"""Laws of the composite jobs on the project's tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tidepool.operators import profile
from tidepool.operators.relational import normalize_names
from tidepool.plans import customers, properties, survey
from tidepool.sources.tables import read_table

SF = "sf0.01"


def test_wrangle_customers_sizes_and_filters(spark):
    out = customers.wrangle_customers_job(spark, data_dir(SF)).cache()
    n = out.count()
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    test = n - math.floor(0.8 * n)
    m = n - test
    assert sizes == {"test": test, "train": math.floor(0.75 * m), "validate": m - math.floor(0.75 * m)}
    assert out.select("customer_id").distinct().count() == n
    assert out.where(F.col("age").isNull() | F.col("annual_income").isNull() | F.col("spending_score").isNull()).count() == 0
    again = customers.wrangle_customers_job(spark, data_dir(SF))
    assert sorted(again.collect()) == sorted(out.collect())


def test_min_max_scale_uses_train_only(spark):
    out = customers.min_max_scale_job(spark, data_dir(SF))
    r = out.where(F.col("split") == "train").agg(*[F.min(c).alias(f"lo_{c}") for c in ("age", "annual_income", "spending_score")],
                                                  *[F.max(c).alias(f"hi_{c}") for c in ("age", "annual_income", "spending_score")]).first()
    for c in ("age", "annual_income", "spending_score"):
        assert r[f"lo_{c}"] == 0.0 and r[f"hi_{c}"] == 1.0


def test_clean_survey_laws(spark):
    out = survey.clean_survey_job(spark, data_dir(SF)).cache()
    assert out.where(F.col("Age").isNull()).count() == 0
    assert out.count() == out.select("Respondent").distinct().count()
    assert dict(out.dtypes)["YearsCode"] == "bigint"
    assert out.where(F.col("Age_capped") > F.col("Age")).count() == 0
    n = out.count()
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    test = math.ceil(0.2 * n)
    assert sizes["test"] == test and sizes["validate"] == math.ceil(0.25 * (n - test))


def test_segments_are_a_fixed_point(spark):
    seg = customers.segment_customers_job(spark, data_dir("sf0.001")).toPandas()
    feats = ["annual_income", "spending_score", "age"]
    x = seg[feats].to_numpy(float)
    cents = np.array([x[seg.cluster == i].mean(0) for i in range(5)])
    assert list(map(tuple, cents)) == sorted(map(tuple, cents))
    lab = ((x[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)
    assert (lab == seg.cluster.to_numpy()).all()
    names = dict(zip(range(5), customers.SEGMENT_NAMES))
    assert (seg.cluster.map(names) == seg.cluster_name).all()


def test_summarize_agrees_with_profiles(spark):
    df = read_table(spark, data_dir("sf0.001"), "properties_2017")
    s = profile.summarize(df, "id").cache()
    d = {r.column_name: r for r in profile.describe(df).collect()}
    got = {(r.column_name, r.item): r.value for r in s.where(F.col("section") == "describe").collect()}
    for c in ("taxamount", "yearbuilt"):
        assert got[(c, "p50")] == pytest.approx(d[c].p50) and got[(c, "count")] == d[c]["count"]
    rows = df.count()
    by_row = s.where(F.col("section") == "nulls_by_row").agg(F.sum("value")).first()[0]
    assert by_row == rows
    bins = s.where((F.col("section") == "binned_counts") & (F.col("column_name") == "taxamount")).agg(F.sum("value")).first()[0]
    assert bins == df.where(F.col("taxamount").isNotNull()).count()


def test_normalize_names_collision(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`Sepal.Length` double, `sepal_length` double")
    with pytest.raises(ValueError, match="sepal_length"):
        normalize_names(df)
    ok = normalize_names(spark.createDataFrame([(1.0,)], "`Petal.Width` double"))
    assert ok.columns == ["petal_width"] and normalize_names(ok).columns == ok.columns


def test_approx_quantiles_rank_error(spark):
    got = {r.probability: r.value for r in properties.logerror_approx_quantiles_job(spark, data_dir(SF)).collect()}
    vals = np.sort(read_table(spark, data_dir(SF), "predictions_2017").toPandas().logerror.to_numpy())
    n = len(vals)
    for p, v in got.items():
        exact = 1 + (n - 1) * p
        positions = np.nonzero(vals == v)[0] + 1
        assert min(abs(positions - exact)) <= 0.001 * n + 1e-9
    assert got[0.0] == vals[0] and got[1.0] == vals[-1]


def test_group_density_formula(spark):
    out = customers.group_density_job(spark, data_dir("sf0.001")).toPandas()
    pdf = read_table(spark, data_dir("sf0.001"), "mall_customers").toPandas().dropna(subset=["spending_score"])
    g = pdf.gender.str.strip().str.lower()
    x = pdf[g.isin(["male", "m"])].spending_score.to_numpy(float)
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 2 * h, x.max() + 2 * h, 100)
    dens = np.exp(-((grid[:, None] - x[None]) ** 2) / (2 * h * h)).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    male = out[out.gender_group == "male"].sort_values("grid_index")
    assert np.allclose(male.x.to_numpy(), grid) and np.allclose(male.density.to_numpy(), dens)


def test_csv_export_round_trip(spark):
    back = properties.csv_export_job(spark, data_dir(SF))
    clean = properties.clean_dataset_job(spark, data_dir(SF))
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_clean_dataset_names_a_dropped_column(spark):
    enriched = properties.acquire_latest_enriched_table(spark, data_dir(SF))
    with pytest.raises(ValueError, match="lotsizesquarefeet"):
        properties.clean_dataset(enriched.withColumn("lotsizesquarefeet", F.lit(None).cast("double")))


def test_prepare_features_laws(spark):
    out = properties.prepare_features_job(spark, data_dir(SF)).cache()
    capped = [c for c in out.columns if c.endswith("-capped")]
    assert capped and out.where(" OR ".join(f"`{c}` IS NULL" for c in capped)).count() == 0
    n = out.count()
    assert out.select("id", "sale_id").distinct().count() == n
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    test = math.ceil(0.2 * n)
    assert sizes["test"] == test and sizes["validate"] == math.ceil(0.3 * (n - test))
    assert "logerror" in out.columns and "transaction_month" in out.columns
