"""The numbers behind distribution charts, computed over the full table.

Histograms, box plots, kernel densities, interval means and binned scatter
counts are grouped aggregates; nothing is sampled and nothing is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.quantiles import exact_quantiles, quantile_table
from tidepool.operators.relational import broadcast_if_small

KERNEL_CELLS = 8  # cells to a bandwidth
KERNEL_TERMS = 8  # moments kept of each cell


def _equal_bins(df: DataFrame, column: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts in ``bins`` bins from ``lo`` to ``hi``, computed from the value itself however many bins there are."""
    step = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.lit(hi)).otherwise(i * F.lit(step) + F.lit(lo))

    x = col(column).cast("double")
    near = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(bins - 1))
    rounded = F.when(x < edge(near), near - 1).when(x >= edge(near + 1), near + 1).otherwise(near)
    place = F.least(rounded, F.lit(bins - 1)).alias("id")
    counts = df.where(col(column).isNotNull()).select(place).groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    return df.sparkSession.range(bins).join(counts, "id", "left").select(
        (F.col("id") + 1).cast("int").alias("bin"), edge(F.col("id")).alias("lower"), edge(F.col("id") + 1).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def histogram(df: DataFrame, column: str, bins: int | None = 20) -> DataFrame:
    """Equal-width bins, left-closed except the last, which also holds the maximum.

    Without a number of ``bins`` their width is twice the quartile range over the
    cube root of the row count (Freedman and Diaconis), a little less where that leaves a
    part of a bin; there is one bin if the quartiles are equal.
    """
    x = col(column).cast("double")
    found = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")).first()
    lo, hi = found["lo"], found["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count long")
    if bins is None:
        quartiles = quantile_table(df, [column], (0.25, 0.75))[(column,)]
        width = 2 * (quartiles[0.75] - quartiles[0.25]) / found["n"] ** (1 / 3)
        bins = math.ceil((hi - lo) / width) if width > 0 else 1
    if lo == hi:
        edges = np.linspace(lo - 0.5, lo + 0.5, bins + 1).tolist()
        rows = [(i + 1, edges[i], edges[i + 1], 0 if i else found["n"]) for i in range(bins)]
        return df.sparkSession.createDataFrame(rows, "bin int, lower double, upper double, count long")
    return _equal_bins(df, column, lo, hi, bins)


def box_stats(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: n, exact quartiles, whiskers at the last values inside the fences, flier count."""
    data = df.select(col(group).alias("__g"), col(value).cast("double").alias("__v")).where(
        F.col("__g").isNotNull() & F.col("__v").isNotNull()
    )
    q = exact_quantiles(data, ["__v"], (0.25, 0.5, 0.75), ["__g"]).groupBy("__g").agg(
        *[F.max(F.when(F.col("probability") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    # one row per group: broadcast only after its size is checked
    fenced = q.withColumns({"__lo": F.col("q1") - k * (F.col("q3") - F.col("q1")), "__hi": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    fenced = broadcast_if_small(fenced)
    j = data.join(fenced, "__g")
    agg = j.groupBy("__g", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("whisker_high"),
        F.count_if((F.col("__v") < F.col("__lo")) | (F.col("__v") > F.col("__hi"))).alias("flier_count"),
    )
    return agg.select(
        F.col("__g").alias(group), "n", "q1", "median", "q3", "whisker_low", "whisker_high", "flier_count"
    )


def group_density(df: DataFrame, group: Column, value: str, points: int = 100, group_name: str = "group") -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid (Scott bandwidth).

    Values fall into cells an eighth of the bandwidth wide.  A cell keeps the
    first moments of its values around its centre, from which its part of the
    density follows anywhere as a Hermite series (fast Gauss transform, Greengard
    and Strain 1991).  So the work against the grid grows with the cells, not with rows or
    distinct values.  The series ends where its error is below 1e-11 of the kernel's peak.
    """
    data = df.select(group.alias(group_name), col(value).cast("double").alias("__v")).where(
        F.col(group_name).isNotNull() & F.col("__v").isNotNull()
    )
    stats = data.groupBy(group_name).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("__v").alias("s"), F.min("__v").alias("lo"), F.max("__v").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    # one row per group: broadcast unless there are very many
    stats = broadcast_if_small(stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))

    width = F.col("h") / KERNEL_CELLS
    cell = F.floor((F.col("__v") - F.col("lo")) / width)
    centre = F.col("lo") + (F.col("__cell") + 0.5) * width
    placed = data.join(stats, group_name).withColumn("__cell", cell).withColumn("__u", (F.col("__v") - centre) / F.col("h"))
    powers = [F.sum(F.pow("__u", F.lit(float(m))) / math.factorial(m)).alias(f"__m{m}") for m in range(KERNEL_TERMS)]
    cells = placed.groupBy(group_name, "__cell", "n", "h", "lo", "hi").agg(*powers)
    # the Hermite polynomials of all terms, gathered by power of the distance
    hermite = [np.polynomial.hermite_e.herme2poly([0] * m + [1]) for m in range(KERNEL_TERMS)]
    series = [sum((F.col(f"__m{m}") * float(h[j]) for m, h in enumerate(hermite) if j < len(h) and h[j]), F.lit(0.0)).alias(f"__p{j}")
              for j in range(KERNEL_TERMS)]
    cells = cells.select(group_name, "n", "h", "lo", "hi", centre.alias("__centre"), *series)

    grid = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    span = F.col("hi") - F.col("lo") + 4 * F.col("h")
    grid = grid.withColumn("x", F.col("lo") - 2 * F.col("h") + span * F.col("grid_index") / F.lit(points - 1))
    grid = grid.withColumn("__t", (F.col("x") - F.col("__centre")) / F.col("h"))
    part = F.lit(0.0)
    for j in reversed(range(KERNEL_TERMS)):
        part = part * F.col("__t") + F.col(f"__p{j}")
    total = F.sum(part * F.exp(-F.col("__t") * F.col("__t") / 2))
    return grid.groupBy(group_name, "grid_index", "x", "n", "h").agg(total.alias("__s")).select(
        group_name, "grid_index", "x",
        (F.greatest("__s", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def group_mean_ci(df: DataFrame, group: Column, value: str, group_name: str = "group", z: float = 1.96) -> DataFrame:
    """Per group: n, mean, sample std and a normal interval ``mean ± z·s/sqrt(n)``."""
    data = df.select(group.alias(group_name), col(value).cast("double").alias("__v")).where(
        F.col(group_name).isNotNull() & F.col("__v").isNotNull()
    )
    agg = data.groupBy(group_name).agg(F.count(F.lit(1)).alias("n"), F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("s"))
    half = F.lit(z) * F.col("std") / F.sqrt(F.col("n"))
    return agg.select(group_name, "n", "mean", F.when(F.col("n") >= 2, F.col("s")).alias("std")).select(
        group_name, "n", "mean", "std", (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high")
    )


def scatter_density(df: DataFrame, x: str, y: str, x_width: float, y_width: float, facets: dict[str, Column]) -> DataFrame:
    """Row counts per (facets..., x_bin, y_bin) over rows with both measures."""
    data = df.where(col(x).isNotNull() & col(y).isNotNull())
    xb = (F.lit(x_width) * F.floor(col(x) / F.lit(x_width)))
    yb = (F.lit(y_width) * F.floor(col(y) / F.lit(y_width)))
    if float(x_width).is_integer():
        xb = xb.cast("long")
    if float(y_width).is_integer():
        yb = yb.cast("long")
    return data.groupBy(*[c.alias(n) for n, c in facets.items()], xb.alias("x_bin"), yb.alias("y_bin")).agg(
        F.count(F.lit(1)).alias("count")
    )


def pairwise_density(df: DataFrame, measures: Sequence[str], hue: str, width: float) -> DataFrame:
    """Binned counts per (hue, x bin, y bin) for every ordered pair of measures,
    plus single-measure counts on the diagonal (``y_bin`` null)."""
    def b(c):
        return F.lit(width) * F.floor(col(c) / F.lit(width))

    items = []
    for i, a in enumerate(measures):
        items.append(F.struct(F.lit(a).alias("feature_x"), F.lit(a).alias("feature_y"),
                              b(a).alias("x_bin"), F.lit(None).cast("double").alias("y_bin"),
                              col(a).isNotNull().alias("ok")))
        for c in measures[i + 1:]:
            items.append(F.struct(F.lit(a).alias("feature_x"), F.lit(c).alias("feature_y"),
                                  b(a).alias("x_bin"), b(c).cast("double").alias("y_bin"),
                                  (col(a).isNotNull() & col(c).isNotNull()).alias("ok")))
    long = df.select(col(hue).alias(hue), F.explode(F.array(*items)).alias("kv")).select(hue, "kv.*").where(F.col("ok"))
    return long.groupBy("feature_x", "feature_y", hue, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))
