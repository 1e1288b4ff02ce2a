"""Property tests: results do not depend on partitioning or input order."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.ordering import with_position
from tidepool.operators.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, parts=st.integers(1, 6))
def test_quantiles_match_numpy_any_partitioning(spark, vals, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, x double").repartition(parts)
    present = np.array([v for v in vals if v is not None])
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    for accuracy in (10, 10_000):
        got = {r.probability: r.value for r in exact_quantiles(df, ["x"], probs, accuracy=accuracy).collect()}
        if len(present) == 0:
            assert got == {}
        else:
            for p in probs:
                assert abs(got[p] - float(np.quantile(present, p))) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 200), parts=st.integers(1, 9))
def test_positions_are_dense_and_ordered(spark, n, parts):
    df = spark.range(n).select(((F.col("id") * 7919) % 101).alias("v"), F.col("id")).repartition(parts)
    rows = with_position(df, [F.col("v"), F.col("id")], "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, n + 1))
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [(r.v, r.id) for r in ordered] == sorted((r.v, r.id) for r in rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 300), parts=st.integers(1, 7), seed=st.integers(0, 10**6))
def test_split_sizes_exact_for_any_count(spark, n, parts, seed):
    import math

    from tidepool.operators.split import assign_splits, sizes_test_first

    df = spark.range(n).withColumnRenamed("id", "key").repartition(parts)
    out = assign_splits(df, "key", seed, lambda m: sizes_test_first(m, 0.2, 0.3))
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    test = math.ceil(0.2 * n)
    validate = math.ceil(0.3 * (n - test))
    want = {"test": test, "validate": validate, "train": n - test - validate}
    assert sizes == {k: v for k, v in want.items() if v}
    assert out.select("key").distinct().count() == n
