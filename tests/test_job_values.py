"""Job results against pandas and NumPy."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tidepool.operators.quantiles import exact_quantiles
from tidepool.operators.stats import levene_test
from tidepool.plans import customers, flowers, properties

SMALL = data_dir("sf0.001")


def _table(name):
    return pq.read_table(f"{SMALL}/{name}.parquet")


def test_table_info(spark):
    table = _table("properties_2017")
    names = {"int64": "bigint", "double": "double", "string": "string", "large_string": "string"}
    want = [(f.name, i + 1, names[str(f.type)], len(table) - table[f.name].null_count, len(table), table.num_columns)
            for i, f in enumerate(table.schema)]
    assert sorted(map(tuple, properties.table_info_job(spark, SMALL).collect())) == sorted(want)


def test_approximate_fences_are_close_in_rank(spark):
    table = _table("properties_2017")
    rows = properties.approx_iqr_fences_job(spark, SMALL).collect()
    assert {r.column_name for r in rows} == {f.name for f in table.schema if str(f.type) == "double"}
    for r in rows:
        x = np.sort(table[r.column_name].drop_null().to_numpy())
        if len(x) == 0:
            assert r.q1 is None and r.upper is None
            continue
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            first, last = np.searchsorted(x, q, "left") + 1, np.searchsorted(x, q, "right")
            position, slack = 1 + (len(x) - 1) * p, max(1, 0.001 * len(x))
            assert first <= last and first - slack <= position <= last + slack
        assert (r.iqr, r.lower, r.upper) == (r.q3 - r.q1, r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1))


def test_species_by_cluster(spark):
    labels = flowers.kmeans_flowers_job(spark, SMALL).select("flower_id", "cluster").toPandas()
    both = _table("flower_measurements").to_pandas()[["flower_id", "species"]].merge(labels, on="flower_id")
    want = both.groupby(["species", "cluster"], dropna=False).size()
    got = flowers.compare_labelings_job(spark, SMALL).toPandas().set_index(["species", "cluster"])["count"]
    assert got.to_dict() == want.to_dict() and len(labels) == got.sum()


def test_segment_profile_and_dummies(spark):
    seg = customers.segment_customers_job(spark, SMALL).toPandas()
    got = customers.cluster_profile_job(spark, SMALL).toPandas().set_index("cluster").sort_index()
    groups = seg.groupby("cluster")
    assert got["n"].tolist() == groups.size().tolist()
    assert got["cluster_name"].tolist() == groups["cluster_name"].first().tolist()
    for c in ("age", "annual_income", "spending_score"):
        for how in ("mean", "min", "max"):
            assert np.allclose(got[f"{c}_{how}"], groups[c].agg(how))
    coded = customers.name_and_encode_clusters_job(spark, SMALL).toPandas().set_index("customer_id").sort_index()
    want = pd.get_dummies(seg.set_index("customer_id")["cluster_name"]).sort_index()
    assert (coded.sum(axis=1) == 1).all() and sorted(coded.sum()) == sorted(want.sum())


def test_surviving_customers(spark):
    left = _table("mall_customers").to_pandas()
    for c in ("age", "spending_score", "annual_income"):
        q1, q3 = np.quantile(left[c].dropna(), [0.25, 0.75])
        left = left[(left[c] > q1 - 1.5 * (q3 - q1)) & (left[c] < q3 + 1.5 * (q3 - q1))]
    got = customers.wrangle_customers_job(spark, SMALL).select("customer_id").toPandas()
    assert sorted(got["customer_id"]) == sorted(left["customer_id"])


def test_levene_known_value(spark):
    a, b = [1.0, 2.0, 3.0, 4.0, 5.0], [1.0, 5.0, 9.0, 13.0, 17.0]
    df = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b], "g string, v double")
    r = levene_test(df, "v", F.col("g")).first()
    # distances from the medians have means 1.2 and 4.8 and squared deviations 2.8 and 44.8 in all
    assert r.statistic == pytest.approx(8 * 32.4 / 47.6)
    # with 1 and 8 degrees of freedom the tail of F is the two-sided tail of t
    t = np.linspace(np.sqrt(r.statistic), 2000, 4_000_001)
    density = 35 / (64 * np.sqrt(2)) * (1 + t**2 / 8) ** -4.5
    assert r.p_value == pytest.approx(2 * np.trapezoid(density, t), rel=1e-3)


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_quantiles_of_constant_and_distinct_columns(spark, accuracy):
    rng = np.random.default_rng(4)
    x = pd.DataFrame({"same": 7.0, "distinct": rng.normal(size=40_000), "few": rng.integers(0, 3, 40_000).astype(float)})
    probs = [0.0, 0.001, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(spark.createDataFrame(x).repartition(5), list(x), probs, accuracy=accuracy).collect()
    assert len(got) == 18
    for r in got:
        assert r.value == pytest.approx(np.quantile(x[r.column_name], r.probability), abs=1e-12)
