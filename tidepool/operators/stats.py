"""Two-sample hypothesis tests as aggregates.

The data-sized work is one conditional aggregate (counts, means, sample
variances); the statistic and p-value are column expressions over that
single aggregated row.  Tail probabilities are regularized incomplete beta
values from Apache Commons Math, which ships with Spark:

* two-sided t:  I(df / (df + t^2); df/2, 1/2)
* upper F tail: I(d2 / (d2 + d1 W); d2/2, d1/2)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.quantiles import exact_quantiles


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null when any argument is null."""
    call = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    return regularized_beta(dof / (dof + t * t), dof / 2, F.lit(0.5))


def f_upper_p(w: Column, d1: Column, d2: Column) -> Column:
    return regularized_beta(d2 / (d2 + d1 * w), d2 / 2, d1 / 2)


def _moments(value: Column, in_a: Column, in_b: Column) -> list[Column]:
    va = F.when(in_a, value)
    vb = F.when(in_b, value)
    return [
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("var_a"), F.var_samp(vb).alias("var_b"),
    ]


def _pooled(df: DataFrame) -> DataFrame:
    na, nb = F.col("n_a"), F.col("n_b")
    dof = (na + nb - 2).cast("double")
    s2 = ((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b")) / dof
    ok = (na >= 2) & (nb >= 2) & (s2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(s2 * (F.lit(1.0) / na + F.lit(1.0) / nb)))
    return df.withColumns({"statistic": t, "df": dof}).withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))


def student_t_test(df: DataFrame, value: str, in_a: Column, in_b: Column) -> DataFrame:
    """Pooled-variance two-sample t-test; nulls skipped, counts used reported."""
    agg = df.agg(*_moments(col(value), in_a, in_b))
    return _pooled(agg).select("n_a", "n_b", "mean_a", "mean_b", "statistic", "df", "p_value")


def welch_t_test(df: DataFrame, value: str, in_a: Column, in_b: Column) -> DataFrame:
    """Welch's unequal-variance t-test with Welch-Satterthwaite degrees of freedom."""
    agg = df.agg(*_moments(col(value), in_a, in_b))
    na, nb = F.col("n_a"), F.col("n_b")
    sa, sb = F.col("var_a") / na, F.col("var_b") / nb
    ok = (na >= 2) & (nb >= 2) & ((sa + sb) > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    dof = F.when((na >= 2) & (nb >= 2) & ((sa + sb) > 0), (sa + sb) * (sa + sb) / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    out = agg.withColumns({"statistic": t, "df": dof})
    out = out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))
    return out.select("n_a", "n_b", "mean_a", "mean_b", "statistic", "df", "p_value")


def grouped_t_tests(df: DataFrame, features: Sequence[str], in_a: Column, in_b: Column, alpha: float = 0.05) -> DataFrame:
    """Pooled t-test of every feature between groups a and b, with a reject flag."""
    long = df.select(
        in_a.alias("__a"), in_b.alias("__b"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("double").alias("v")) for f in features])).alias("kv"),
    ).select("__a", "__b", "kv.*")
    agg = long.groupBy("feature").agg(*_moments(F.col("v"), F.col("__a"), F.col("__b")))
    out = _pooled(agg)
    return out.select(
        "feature", "n_a", "n_b", "mean_a", "mean_b", "statistic", "df", "p_value",
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha).alias("reject"),
    )


def one_sample_t_tests(df: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Per group, a t-test of its mean against the mean of all rows, which is taken as given.

    Rows without a group count towards the overall mean only.  ``finding`` tells
    whether a group lies significantly higher or lower; it and the figures behind it are
    null for groups of one row or of equal values.
    """
    v = col(value).cast("double")
    rows = df.where(col(group).isNotNull() & v.isNotNull()).groupBy(col(group)).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), (F.min(v) == F.max(v)).alias("__equal"))
    overall = df.agg(F.avg(v).alias("overall_mean"))
    t = (F.col("mean") - F.col("overall_mean")) / (F.col("std") / F.sqrt("n"))
    sure = F.col("p_value") < alpha
    return (
        rows.join(F.broadcast(overall))  # one row
        .withColumn("std", F.when(F.col("n") >= 2, F.when(F.col("__equal"), F.lit(0.0)).otherwise(F.col("std"))))
        .withColumn("statistic", F.when(F.col("std") > 0, t))
        .withColumn("df", (F.col("n") - 1).cast("double"))
        .withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))
        .withColumn("finding", F.when(sure & (F.col("statistic") > 0), "higher").when(sure & (F.col("statistic") < 0), "lower")
                    .when(F.col("p_value").isNotNull(), "no difference"))
        .select(col(group), "n", "mean", "overall_mean", "std", "statistic", "df", "p_value", "finding")
    )


def levene_test(df: DataFrame, value: str, group: Column) -> DataFrame:
    """Levene's test for equal variances centred on the median (Brown-Forsythe),
    for two groups labelled 'a' and 'b' by ``group``."""
    g = df.select(group.alias("__g"), col(value).cast("double").alias("__v")).where(
        F.col("__g").isin("a", "b") & F.col("__v").isNotNull()
    )
    med = exact_quantiles(g, ["__v"], (0.5,), ["__g"]).select("__g", F.col("value").alias("__m"))
    # two rows, one median per group
    z = g.join(F.broadcast(med), "__g").select("__g", F.abs(F.col("__v") - F.col("__m")).alias("z"))
    per = z.groupBy("__g").agg(F.count(F.lit(1)).alias("n"), F.avg("z").alias("zm"), F.var_samp("z").alias("zv"))
    tot = per.agg(
        F.sum(F.when(F.col("__g") == "a", F.col("n"))).alias("n_a"),
        F.sum(F.when(F.col("__g") == "b", F.col("n"))).alias("n_b"),
        (F.sum(F.col("n") * F.col("zm")) / F.sum("n")).alias("zbar"),
        F.collect_list(F.struct("n", "zm", "zv")).alias("g"),  # two rows: one per group
    )
    n = F.col("n_a") + F.col("n_b")
    between = F.aggregate("g", F.lit(0.0), lambda acc, r: acc + r["n"] * (r["zm"] - F.col("zbar")) * (r["zm"] - F.col("zbar")))
    within = F.aggregate("g", F.lit(0.0), lambda acc, r: acc + F.coalesce(r["zv"] * (r["n"] - 1), F.lit(0.0)))
    ok = (F.coalesce(F.col("n_a"), F.lit(0)) >= 2) & (F.coalesce(F.col("n_b"), F.lit(0)) >= 2) & (within > 0)
    w = F.when(ok, (n - 2) * between / within)
    out = tot.select(
        F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"), F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        w.alias("statistic"), F.lit(1.0).alias("df1"), (n - 2).cast("double").alias("df2"),
    )
    return out.withColumn("p_value", f_upper_p(F.col("statistic"), F.col("df1"), F.col("df2")))
