"""Tukey-fence outliers: fences, counts, capping, excess and filtering.

Fences are fitted once (one exact-quantile job for all columns) into a small
``Fences`` model; every other operator is then a projection or filter with
the fences as literals, so no data-sized result ever reaches the driver.
Null stays null through capping and excess (``least``/``greatest`` would
silently turn it into the bound or 0).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.quantiles import exact_quantiles, quantile_table


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    k: float = 1.5

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self):
        return None if self.q1 is None else self.q3 + self.k * self.iqr


def fit_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, Fence]:
    """Exact quartiles per column (nulls skipped) as a dict of fences."""
    qt = quantile_table(df, cols, (0.25, 0.75))
    out = {}
    for c in cols:
        q = qt.get((c,))
        out[c] = Fence(q[0.25], q[0.75], k) if q else Fence(None, None, k)
    return out


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per column: q1, q3, iqr, lower and upper; a column with no values gives nulls."""
    q = exact_quantiles(df, cols, (0.25, 0.75)).groupBy("column_name").agg(
        F.max(F.when(F.col("probability") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("probability") == 0.75, F.col("value"))).alias("q3"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    iqr = F.col("q3") - F.col("q1")
    return names.join(q, "column_name", "left").select(
        "column_name", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"), (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def approx_iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, rank_error: float = 0.001) -> DataFrame:
    """Fences from ``percentile_approx`` quartiles with rank error ``rank_error``."""
    acc = int(10 / rank_error)
    row = df.agg(*[F.percentile_approx(col(c), F.array(F.lit(0.25), F.lit(0.75)), acc).alias(f"__q{i}") for i, c in enumerate(cols)])
    long = row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__q{i}")[0].cast("double").alias("q1"),
                                     F.col(f"__q{i}")[1].cast("double").alias("q3")) for i, c in enumerate(cols)])).alias("kv")
    ).select("kv.*")
    iqr = F.col("q3") - F.col("q1")
    return long.select("column_name", "q1", "q3", iqr.alias("iqr"),
                       (F.col("q1") - F.lit(k) * iqr).alias("lower"), (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def outlier_counts(df: DataFrame, cols: Sequence[str], k: float = 1.5, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: upper fence and the count of values strictly above it.

    Columns without outliers are left out; rank orders by count descending,
    then column name.
    """
    cols = [c for c in cols if c not in exclude]
    fences = fit_fences(df, cols, k)
    usable = [c for c in cols if fences[c].upper is not None]
    spark = df.sparkSession
    schema = "feature string, upper_bound double, outlier_count long, rank int"
    if not usable:
        return spark.createDataFrame([], schema)
    agg = df.agg(*[F.count_if(col(c) > F.lit(fences[c].upper)).alias(f"__n{i}") for i, c in enumerate(usable)])
    long = agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(float(fences[c].upper)).alias("upper_bound"),
                                     F.col(f"__n{i}").alias("outlier_count")) for i, c in enumerate(usable)])).alias("kv")
    ).select("kv.*").where(F.col("outlier_count") > 0)
    # one row per column: the window is bounded by the column count
    w = Window.orderBy(F.col("outlier_count").desc(), F.col("feature").asc())
    return long.select("feature", "upper_bound", "outlier_count", F.row_number().over(w).cast("int").alias("rank"))


def cap_expr(c, upper: float, inclusive: bool = False):
    """``c`` clipped at ``upper``; null stays null."""
    cond = (c >= F.lit(upper)) if inclusive else (c > F.lit(upper))
    return F.when(c.isNull(), F.lit(None)).when(cond, F.lit(float(upper))).otherwise(c.cast("double"))


def cap_outliers(df: DataFrame, fences: dict[str, Fence], suffix: str = "-capped") -> DataFrame:
    """Replace each fenced column by its capped version named ``<col><suffix>``."""
    out = []
    for name in df.columns:
        f = fences.get(name)
        if f is not None and f.upper is not None:
            out.append(cap_expr(col(name), f.upper).alias(name + suffix))
        else:
            out.append(col(name))
    return df.select(*out)


def add_capped_column(df: DataFrame, name: str, fence: Fence, new_name: str | None = None) -> DataFrame:
    """Add ``<name>_capped`` = min(value, upper fence), values at the fence included."""
    return df.withColumn(new_name or f"{name}_capped", cap_expr(col(name), fence.upper, inclusive=True))


def upper_outlier_excess(df: DataFrame, cols: Sequence[str], k: float = 1.5, fences: dict[str, Fence] | None = None) -> DataFrame:
    """Add ``<col>_outliers_upper`` = max(value - upper fence, 0); null stays null."""
    fences = fences or fit_fences(df, cols, k)
    exprs = {}
    for c in cols:
        up = fences[c].upper
        exprs[f"{c}_outliers_upper"] = (
            F.lit(None).cast("double") if up is None
            else F.when(col(c).isNotNull(), F.greatest(col(c).cast("double") - F.lit(up), F.lit(0.0)))
        )
    return df.withColumns(exprs)


def outlier_excess_summary(excess: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the positive excesses per column."""
    names = [f"{c}_outliers_upper" for c in cols]
    long = excess.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(n).alias("value")) for c, n in zip(cols, names)])).alias("kv")
    ).select("kv.*").where(F.col("value") > 0)
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long.withColumnRenamed("column_name", "__c"), ["value"], (0.25, 0.5, 0.75), ["__c"]).groupBy("__c").agg(
        *[F.max(F.when(F.col("probability") == p, F.col("value"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    ).withColumnRenamed("__c", "column_name")
    return basic.join(q, "column_name", "left").select(
        "column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def outlier_rows(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows at or above the upper fence of ``column``, with ``upper_bound`` added."""
    f = fit_fences(df, [column], k)[column]
    if f.upper is None:
        return df.where(F.lit(False)).withColumn("upper_bound", F.lit(None).cast("double"))
    return df.where(col(column) >= F.lit(f.upper)).withColumn("upper_bound", F.lit(float(f.upper)))


def filter_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Column by column, keep ``lower < x < upper`` with fences refitted on the survivors.

    Nulls in a filtered column drop.  One exact-quantile job per column.
    """
    out = df
    for c in cols:
        f = fit_fences(out, [c], k)[c]
        if f.upper is None:
            out = out.where(F.lit(False))
            continue
        out = out.where((col(c) > F.lit(f.lower)) & (col(c) < F.lit(f.upper)))
    return out
