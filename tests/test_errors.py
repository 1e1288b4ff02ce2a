"""Correlations, the linear prediction and the county report against pandas, NumPy and DuckDB."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tidepool.operators.regression import correlations, fit_linear
from tidepool.plans import errors
from tidepool.plans.properties import acquire_latest_enriched_job
from tidepool.sources.tables import read_table
from tidepool.streaming.counties import COUNTY_ERRORS_SQL, county_sums, read_county_errors, start_county_errors
from tidepool.streaming.sales import sales_stream


def test_correlations_match_pandas(spark):
    table = acquire_latest_enriched_job(spark, data_dir()).toPandas()
    got = {r.feature: r for r in errors.error_correlations_job(spark, data_dir()).collect()}
    assert sorted(got) == sorted(errors.MEASURES)
    for name, r in got.items():
        pair = table[[name, "logerror"]].dropna().astype(float)
        assert r.n == len(pair)
        if len(pair) < 3 or (pair.nunique() == 1).any():
            assert (r.pearson, r.pearson_p, r.spearman, r.spearman_p) == (None,) * 4
        else:
            assert r.pearson == pytest.approx(pair.corr().iloc[0, 1], abs=1e-9)
            assert r.spearman == pytest.approx(pair.rank().corr().iloc[0, 1], abs=1e-9)


def test_correlation_edge_cases(spark):
    rows = [(float(i), float(2 * i), 1.0, None, float(i**3) if i < 2 else None, float(i % 2)) for i in range(4)]
    df = spark.createDataFrame(rows, "y double, line double, same double, none double, few double, flip double")
    got = {r.feature: tuple(r)[1:] for r in correlations(df, ["line", "same", "none", "few", "flip"], "y").collect()}
    assert got["line"] == pytest.approx((4, 1.0, 0.0, 1.0, 0.0))
    assert got["same"] == (4, None, None, None, None) and got["none"] == (0, None, None, None, None)
    assert got["few"] == (2, None, None, None, None)
    # with two degrees of freedom the two-sided p-value is 1 - |r|
    r = np.corrcoef([0, 1, 2, 3], [0, 1, 0, 1])[0, 1]
    assert got["flip"] == pytest.approx((4, r, 1 - r, r, 1 - r))
    assert [r.n for r in correlations(df.limit(0), ["line"], "y").collect()] == [0]


def test_prediction_is_the_least_squares_fit_of_train(spark):
    got = errors.predict_logerror_job(spark, data_dir()).toPandas()
    assert not got.isna().any().any() and not got.duplicated(["id", "sale_id"]).any()
    train = got[got.split == "train"]
    residual = train.logerror - train.prediction
    assert abs(residual.mean()) < 1e-6
    for c in errors.PRICE_FEATURES:
        if train[c].nunique() > 1:
            assert abs(np.corrcoef(train[c], residual)[0, 1]) < 1e-6
    x = np.column_stack([np.ones(len(got)), *[(got[c] - got[c].mean()) / got[c].std() for c in errors.PRICE_FEATURES]])
    weights = np.linalg.lstsq(x, got.prediction, rcond=None)[0]
    assert np.allclose(x @ weights, got.prediction, atol=1e-9)  # the same weights in every split


def test_linear_fit_of_known_weights(spark):
    df = spark.range(50).select(
        F.col("id").cast("double").alias("a"), (F.col("id") % 7 * 1e7).alias("b"), F.lit(0.1).alias("c")
    ).withColumn("y", 3 + 2 * F.col("a") - F.col("b") / 1e7)
    model = fit_linear(df, ["a", "b", "c"], "y")
    assert model.weights == pytest.approx({"a": 2.0, "b": -1e-7, "c": 0.0}) and model.intercept == pytest.approx(3.0)
    assert fit_linear(df.limit(0), ["a"], "y").weights == {"a": 0.0}


def test_county_sums_never_broadcast_the_properties(spark):
    sales = spark.range(60).selectExpr("id % 4 as parcelid", "'01/2017' as month", "double(id) as logerror")
    # made-up records: parcel 1 has two, parcel 2 has no county, parcel 3 has no record
    properties = spark.range(4).selectExpr("if(id = 3, 1, id) as parcelid", "if(id = 2, null, double(id)) as fips")
    sums = county_sums(sales, properties)
    got = sorted((r.fips, r.sales, r.sum_error) for r in sums.collect())
    assert got == [(0.0, 15, 420.0), (1.0, 15, 435.0), (3.0, 15, 435.0)]
    assert "Broadcast" not in sums._jdf.queryExecution().executedPlan().toString()


def test_county_report_after_restarts_and_late_sales(spark, duck):
    sales, properties = (read_table(spark, data_dir(), name) for name in ("predictions_2017", "properties_2017"))
    base = tempfile.mkdtemp(prefix="county-")
    assert read_county_errors(spark, base) is None
    for condition in ("id % 3 = 1", "id % 3 = 0", "id % 3 = 2", "id % 5 = 0"):  # out of order, and some rows again
        sales.where(condition).coalesce(1).write.mode("append").parquet(base + "/feed")
        start_county_errors(sales_stream(spark, base + "/feed"), properties, base).awaitTermination()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in read_county_errors(spark, base).collect()}
    want = {r[:2]: r[2:] for r in duck.execute(COUNTY_ERRORS_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)
