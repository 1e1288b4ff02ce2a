"""Small hand-built inputs with known answers, including nulls and ties."""

import math

import pytest
from pyspark.sql import functions as F

from tidepool.functions.columns import cut_bins
from tidepool.operators import missing, outliers, profile, stats
from tidepool.operators.distributions import histogram
from tidepool.operators.encode import MinMaxScaler, one_hot
from tidepool.operators.quantiles import exact_quantiles
from tidepool.operators.split import assign_splits, sizes_test_first


@pytest.fixture(scope="module")
def nine(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 100, None]
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(vals)], "k long, x double")


def test_quartiles_and_fences(nine):
    f = outliers.fit_fences(nine, ["x"])["x"]
    assert (f.q1, f.q3, f.lower, f.upper) == (2.75, 6.25, -2.5, 11.5)


@pytest.mark.parametrize("accuracy", [5, 10_000])
def test_quantiles_with_and_without_groups(nine, accuracy):
    q = {r.probability: r.value for r in exact_quantiles(nine, ["x"], [0.25, 0.5, 0.75], accuracy=accuracy).collect()}
    assert q == {0.25: 2.75, 0.5: 4.5, 0.75: 6.25}
    g = nine.withColumn("g", F.when(F.col("k") < 4, "a").otherwise("b"))
    grouped = {(r.g, r.probability): r.value for r in exact_quantiles(g, ["x"], [0.5], ["g"], accuracy=accuracy).collect()}
    assert grouped == {("a", 0.5): 2.5, ("b", 0.5): 6.5}


def test_cap_and_excess_keep_null(nine):
    f = outliers.fit_fences(nine, ["x"])
    capped = {r.k: r["x-capped"] for r in outliers.cap_outliers(nine, f).collect()}
    assert capped[7] == 11.5 and capped[8] is None and capped[0] == 1.0
    ex = {r.k: r.x_outliers_upper for r in outliers.upper_outlier_excess(nine, ["x"]).collect()}
    assert ex[7] == 88.5 and ex[8] is None and ex[0] == 0.0


def test_cut_bins_right_closed(spark):
    df = spark.range(0, 13).select(F.col("id").cast("double").alias("v"))
    labels = [r.b for r in df.select(cut_bins(F.col("v"), [0, 7, 9, 11]).alias("b")).collect()]
    counts = {lab: labels.count(lab) for lab in set(labels)}
    assert counts == {"(0, 7]": 7, "(7, 9]": 2, "(9, 11]": 2, None: 2}


def test_binned_counts_and_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 5, 10)], "v double")
    assert [r["count"] for r in profile.binned_counts(df, "v", 5).orderBy("bin").collect()] == [3, 0, 1, 0, 1]
    assert [r["count"] for r in histogram(df, "v", 5).orderBy("bin").collect()] == [2, 1, 1, 0, 1]


def test_constant_column_bins(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.binned_counts(df, "v", 10).orderBy("bin").collect()
    assert sum(r["count"] for r in rows) == 2 and rows[0].lower == pytest.approx(2.997)


def test_mode_smallest_wins_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    r = profile.column_mode(df).first()
    assert (r.mode_value, r.mode_count) == ("a", 2)


def test_one_hot_drop_first(spark):
    df = spark.createDataFrame([("M",), ("F",), (None,)], "g string")
    out = one_hot(df, "g", drop_first=True, prefix="")
    assert [r[1] for r in out.collect()] == [1, 0, 0]


def test_drop_nulls_float_quirk(spark):
    df = spark.createDataFrame([(1, None), (2, 1.0), (3, 1.0), (4, 1.0), (5, 1.0)], "k long, x double")
    assert "x" not in missing.drop_nulls(df, 0.8, 0.0).columns
    assert "x" in missing.drop_nulls(df, 0.8, 0.0, max_null_fraction=0.2).columns


def test_handle_missing_rounds_half_to_even(spark):
    # six columns and a 0.75 row share: 4.5 rounds to 4
    rows = [(1, 1, 1, 1, None, None), (1, 1, 1, None, None, None), (1, 1, 1, 1, 1, 1)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int")
    out = missing.handle_missing_values(df, 0.0, 0.75)
    assert out.count() == 2


def test_split_sizes(spark):
    df = spark.range(100).withColumnRenamed("id", "key")
    out = assign_splits(df, "key", 123, lambda n: sizes_test_first(n, 0.2, 0.3))
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"train": 56, "validate": 24, "test": 20}
    again = assign_splits(df.repartition(7).orderBy(F.rand(5)), "key", 123, lambda n: sizes_test_first(n, 0.2, 0.3))
    assert sorted(out.collect()) == sorted(again.collect())


def test_min_max_scale(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (9.0, 5.0)], "x double, c double")
    s = MinMaxScaler.fit(train, ["x", "c"])
    assert [r.x for r in s.transform(train).collect()] == [0.0, 0.25, 1.0]
    assert s.transform(train.sparkSession.createDataFrame([(13.0, 5.0)], "x double, c double")).first().x == 1.5
    assert s.transform(train).first().c == 0.0


def test_student_t(spark):
    df = spark.createDataFrame([(g, float(v)) for g, v in [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("b", 6)]], "g string, v double")
    r = stats.student_t_test(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert r.statistic == pytest.approx(-3.674235, abs=1e-6) and r.df == 4
    # two-sided p for t=-3.674235 with 4 degrees of freedom
    assert r.p_value == pytest.approx(0.021311641128756, rel=1e-6)


def test_welch_and_levene_null_on_tiny_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    assert stats.welch_t_test(df, "v", F.col("g") == "a", F.col("g") == "b").first().statistic is None
    assert stats.levene_test(df, "v", F.col("g")).first().statistic is None


def test_levene_against_formula(spark):
    a = [1.0, 2.0, 4.0, 8.0]
    b = [3.0, 3.5, 4.0, 4.5, 9.0]
    df = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b], "g string, v double")
    r = stats.levene_test(df, "v", F.col("g")).first()

    def med(x):
        s = sorted(x)
        n = len(s)
        return (s[(n - 1) // 2] + s[n // 2]) / 2

    za = [abs(v - med(a)) for v in a]
    zb = [abs(v - med(b)) for v in b]
    zall = za + zb
    zbar = sum(zall) / len(zall)
    ma, mb = sum(za) / len(za), sum(zb) / len(zb)
    num = len(za) * (ma - zbar) ** 2 + len(zb) * (mb - zbar) ** 2
    den = sum((z - ma) ** 2 for z in za) + sum((z - mb) ** 2 for z in zb)
    assert r.statistic == pytest.approx((len(zall) - 2) * num / den)
    assert 0 <= r.p_value <= 1 and not math.isnan(r.p_value)


def test_impute_mode_and_feature_target_split(spark):
    from tidepool.operators.relational import feature_target_split

    df = spark.createDataFrame([(1, "b", 1.0), (2, "a", 2.0), (3, "b", None), (4, None, 4.0)], "k long, s string, y double")
    filled = {r.k: r.s for r in missing.impute_mode(df, "s").collect()}
    assert filled == {1: "b", 2: "a", 3: "b", 4: "b"}
    x, y = feature_target_split(df, "y", ["k"])
    assert x.columns == ["k", "s"] and y.columns == ["k", "y"]


def test_one_hot_all_levels_and_recode(spark):
    from tidepool.functions.columns import map_values, recode_values

    df = spark.createDataFrame([("M",), ("F",), (None,)], "g string")
    out = one_hot(df, "g")
    assert out.columns == ["g", "g_F", "g_M"]
    assert [(r.g_F, r.g_M) for r in out.collect()] == [(0, 1), (1, 0), (0, 0)]
    codes = spark.createDataFrame([(6037.0,), (6000.0,), (None,)], "f double")
    rec = [r[0] for r in codes.select(recode_values(F.col("f"), {6037.0: "LA County"})).collect()]
    mapped = [r[0] for r in codes.select(map_values(F.col("f"), {6037.0: "LA County"})).collect()]
    assert rec == ["LA County", "6000.0", None] and mapped == ["LA County", None, None]


def test_data_prep_rejects_unknown_names(spark):
    from tidepool.plans.properties import data_prep

    df = spark.createDataFrame([(1, 2.0)], "a long, b double")
    with pytest.raises(KeyError, match="nope"):
        data_prep(df, ["nope"])
    assert data_prep(df, ["b"]).columns == ["a"]
