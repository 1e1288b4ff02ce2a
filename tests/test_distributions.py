"""Histograms, densities, resampled intervals and tests per group against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tidepool.operators.distributions import group_density, histogram
from tidepool.operators.resampling import bootstrap_mean_ci
from tidepool.operators.stats import one_sample_t_tests
from tidepool.plans.customers import bootstrap_mean_ci_job
from tidepool.plans.errors import auto_histogram_job, zip_error_test_job
from tidepool.plans.properties import acquire_latest_enriched_job

RNG = np.random.default_rng(21)


def one_column(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")


@pytest.mark.parametrize("values", [
    RNG.standard_t(2, 3000), RNG.integers(0, 9, 500), RNG.normal(size=40), [1, 2], [0.1, 0.3, 0.3, 0.7, 0.9, 0.9, None]])
def test_bins_match_numpy(spark, values):
    known = np.array([v for v in values if v is not None], dtype=float)
    got = histogram(one_column(spark, values), "v", None).orderBy("bin").collect()
    counts, edges = np.histogram(known, len(got))
    assert [r["count"] for r in got] == counts.tolist()
    assert np.allclose([r.lower for r in got] + [got[-1].upper], edges, rtol=1e-14)
    q1, q3 = np.quantile(known, [0.25, 0.75])
    assert len(got) == (np.ceil(np.ptp(known) / (2 * (q3 - q1) / len(known) ** (1 / 3))) if q3 > q1 else 1)


def test_bins_of_equal_values_and_of_none(spark):
    assert [tuple(r) for r in histogram(one_column(spark, [3, 3]), "v", None).collect()] == [(1, 2.5, 3.5, 2)]
    assert histogram(one_column(spark, [None]), "v", None).count() == 0


def test_bins_of_latest_sales(spark):
    x = acquire_latest_enriched_job(spark, data_dir()).select("logerror").toPandas().logerror.to_numpy()
    got = auto_histogram_job(spark, data_dir()).orderBy("bin").toPandas()
    assert len(got) == len(np.histogram_bin_edges(x, "fd")) - 1
    assert got["count"].tolist() == np.histogram(x, len(got))[0].tolist()


def test_density_of_values_without_repeats_matches_the_direct_sum(spark):
    groups = {"a": RNG.normal(size=3000), "b": RNG.exponential(size=700) * 100, "c": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", 1.0), ("same", 2.0), ("same", 2.0), ("a", None), (None, 1.0)]
    got = group_density(spark.createDataFrame(rows, "g string, v double"), F.col("g"), "v").toPandas()
    assert set(got.group) == set(groups)
    for g, values in groups.items():
        own = got[got.group == g].sort_values("grid_index")
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min() - 2 * h, values.max() + 2 * h, 100)
        peak = 1 / (h * np.sqrt(2 * np.pi))
        direct = peak * np.exp(-((grid[:, None] - values) ** 2) / (2 * h * h)).mean(axis=1)
        assert np.allclose(own.x, grid) and np.abs(own.density.to_numpy() - direct).max() < 1e-11 * peak


def test_resampled_interval_matches_numpy(spark):
    groups = {"skewed": RNG.exponential(size=400), "whole": RNG.integers(0, 5, 900).astype(float)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", 4.0), *[("same", 0.1)] * 7, (None, 1.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.group: r for r in bootstrap_mean_ci(df, F.col("g"), "v").collect()}
    for g, x in groups.items():
        means = RNG.choice(x, (20_000, len(x))).mean(axis=1)
        assert got[g].n == len(x) and got[g].mean == pytest.approx(x.mean())
        assert [got[g].ci_low, got[g].ci_high] == pytest.approx(np.quantile(means, [0.025, 0.975]), abs=0.3 * x.std() / len(x) ** 0.5)
    assert (got["one"].mean, got["one"].ci_low, got["one"].ci_high) == (4.0, None, None)
    assert got["same"].mean == got["same"].ci_low == got["same"].ci_high == 0.1
    again = {r.group: r for r in bootstrap_mean_ci(df.repartition(5), F.col("g"), "v").collect()}
    assert again["whole"] == got["whole"] and again["skewed"].ci_low == pytest.approx(got["skewed"].ci_low, rel=1e-12)


def test_interval_of_spending_scores(spark, duck):
    got = {r.gender_group: r for r in bootstrap_mean_ci_job(spark, data_dir()).collect()}
    groups = duck.execute("""select case when lower(trim(gender)) in ('male', 'm') then 'male' else 'female' end, count(*), avg(spending_score),
        stddev_samp(spending_score) from mall_customers where gender is not null and spending_score is not null group by 1""").fetchall()
    assert len(got) == len(groups) == 2
    for g, n, mean, std in groups:
        assert got[g].n == n and got[g].mean == pytest.approx(mean)
        half = 1.96 * std / n**0.5
        assert [got[g].ci_low, got[g].ci_high] == pytest.approx([mean - half, mean + half], abs=0.15 * half)


def two_sided_p(t, df):
    """Area of both tails beyond t, by integrating the density over an angle whose tangent is x / sqrt(df)."""
    angle = np.linspace(0, np.pi / 2, 200_001)
    area = np.cos(angle) ** (df - 1)
    return np.trapezoid(np.where(angle >= np.arctan(abs(t) / df**0.5), area, 0), angle) / np.trapezoid(area, angle)


def test_groups_tested_against_the_overall_mean(spark):
    groups = {1: RNG.normal(0.5, 1, 60), 2: RNG.normal(-0.6, 1, 80), 3: RNG.normal(0, 1, 5), 4: [0.1] * 3, 5: [2.0], None: [5.0, 6.0]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    got = {r.g: r for r in one_sample_t_tests(spark.createDataFrame(rows, "g long, v double"), "g", "v").collect()}
    overall = np.mean([v for _, v in rows])
    assert got.keys() == {1, 2, 3, 4, 5}
    for g in (1, 2, 3):
        x = groups[g]
        t = (x.mean() - overall) / (x.std(ddof=1) / len(x) ** 0.5)
        assert (got[g].n, got[g].df) == (len(x), len(x) - 1)
        assert [got[g].mean, got[g].overall_mean, got[g].statistic] == pytest.approx([x.mean(), overall, t])
        assert got[g].p_value == pytest.approx(two_sided_p(t, len(x) - 1), rel=1e-3)
        assert got[g].finding == ("no difference" if got[g].p_value >= 0.05 else "higher" if t > 0 else "lower")
    assert {got[1].finding, got[2].finding} == {"higher", "lower"}
    assert (got[4].std, got[4].statistic, got[4].finding) == (0.0, None, None)
    assert (got[5].std, got[5].p_value, got[5].finding) == (None, None, None)


def test_zip_codes_of_latest_sales(spark):
    sales = acquire_latest_enriched_job(spark, data_dir()).select("regionidzip", "logerror").toPandas()
    wanted = sales.groupby("regionidzip").logerror.agg(["size", "mean", "std"])
    got = zip_error_test_job(spark, data_dir()).toPandas().set_index("regionidzip").loc[wanted.index]
    assert got.n.tolist() == wanted["size"].tolist() and np.allclose(got.mean_logerror, wanted["mean"])
    assert np.allclose(got.overall_mean, sales.logerror.mean())
    assert np.allclose(got["std"].dropna(), wanted["std"].dropna())
