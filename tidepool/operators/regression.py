"""Linear regression and correlations as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.ordering import with_running_total
from tidepool.operators.stats import regularized_beta


@dataclass(frozen=True)
class LinearModel:
    weights: dict[str, float]
    intercept: float
    target_mean: float

    def prediction(self) -> Column:
        return sum((col(c) * F.lit(w) for c, w in self.weights.items()), F.lit(self.intercept))


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Least-squares fit of ``target`` on ``features``, which hold no nulls.

    One aggregate takes means and spreads, a second the products of the centred
    and scaled columns; the driver solves one small system.  Columns that
    others determine share their weight, and constant ones get none.
    """
    names = [*features, target]
    stats = df.agg(
        *[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(names)],
        *[F.stddev_pop(col(c)).alias(f"s{i}") for i, c in enumerate(names)],
    ).first()
    if stats["m0"] is None:
        return LinearModel({c: 0.0 for c in features}, 0.0, 0.0)
    mean = np.array([stats[f"m{i}"] for i in range(len(names))])
    spread = np.array([stats[f"s{i}"] for i in range(len(names))])
    # what rounding leaves of a constant column is no spread
    spread = np.where(spread > 1e-12 * np.abs(mean), spread, np.inf)
    z = [(col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(names, mean, spread)]
    pairs = [(a, b) for a in range(len(z)) for b in range(a, len(z))]
    sums = df.agg(*[F.avg(z[a] * z[b]).alias(f"p{a}_{b}") for a, b in pairs]).first()
    products = np.zeros((len(z), len(z)))
    for a, b in pairs:
        products[a, b] = products[b, a] = sums[f"p{a}_{b}"]
    fit = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]
    weights = fit * (spread[-1] if np.isfinite(spread[-1]) else 0.0) / spread[:-1]
    return LinearModel(dict(zip(features, weights.tolist())), float(mean[-1] - weights @ mean[:-1]), float(mean[-1]))


def errors_by_split(predicted: DataFrame, target: str, train_mean: float) -> DataFrame:
    """Rows and root mean squared error per split, beside the error of always predicting ``train_mean``."""

    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(col(target) - guess, 2)))

    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(train_mean)).alias("rmse_of_mean")
    )


def correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson and Spearman correlation of each feature with ``target``, with two-sided p-values.

    A feature uses the rows where it and the target are not null; ``n`` counts
    them.  Equal values share their mean rank.  With fewer than three rows, or
    a single value on either side, the four results are null.

    Ranks come from counts of distinct values, so no task ranks a whole column.
    Target ranks are joined to the rows; a feature's own rank is only needed once
    per distinct value, after its rows have been summed.
    """
    names = F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("double").alias("x")) for f in features])
    rows = (
        df.select(col(target).cast("double").alias("y"), F.inline(names))
        .where("x is not null and y is not null")
        .groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("rows"))
    )

    def mean_rank(until: str, rows: str) -> Column:
        return F.col(until) - (F.col(rows) - 1) / F.lit(2.0)

    y_counts = rows.groupBy("feature", "y").agg(F.sum("rows").alias("same_y"))
    y_ranks = with_running_total(y_counts, ["feature"], ["y"], "same_y", "until_y").select(
        "feature", "y", mean_rank("until_y", "same_y").alias("y_rank")
    )
    middle = F.broadcast(  # one row per feature
        rows.groupBy("feature").agg(
            F.sum("rows").alias("n"), ((F.sum("rows") + 1) / F.lit(2.0)).alias("middle"),
            ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
        )
    )
    off = F.col("y_rank") - F.col("middle")
    by_x = rows.join(y_ranks, ["feature", "y"]).join(middle, "feature").groupBy("feature", "x").agg(
        F.sum("rows").alias("same_x"), F.sum(F.col("rows") * off).alias("y_off"), F.sum(F.col("rows") * off * off).alias("y_square")
    )
    x_off = mean_rank("until_x", "same_x") - F.col("middle")
    ranked = with_running_total(by_x, ["feature"], ["x"], "same_x", "until_x").join(middle, "feature").groupBy("feature").agg(
        F.first("n").alias("n"), F.first("varies").alias("varies"), F.sum(x_off * F.col("y_off")).alias("xy"),
        F.sum(F.col("same_x") * x_off * x_off).alias("xx"), F.sum("y_square").alias("yy"),
    )

    def pearson(feature: str) -> Column:
        x, y = F.when(col(target).isNotNull(), col(feature)), F.when(col(feature).isNotNull(), col(target))
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

    linear = df.agg(*[pearson(f).alias(f"r{i}") for i, f in enumerate(features)])
    linear = linear.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"r{i}").alias("r")) for i, f in enumerate(features)])))

    defined = F.col("varies") & (F.col("n") >= 3)

    def within(r: Column) -> Column:
        return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    def p_value(r: str) -> Column:
        # with t = r * sqrt(dof / (1 - r^2)), dof / (dof + t^2) is 1 - r^2
        tail = regularized_beta(1 - F.col(r) * F.col(r), (F.col("n") - 2) / F.lit(2.0), F.lit(0.5))
        return F.when(F.round(F.abs(F.col(r)), 9) >= 1, F.lit(0.0)).when(F.col(r).isNotNull(), tail)

    return (
        linear.join(ranked, "feature", "left")
        .withColumns({"pearson": within(F.col("r")), "spearman": within(F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy"))))})
        .select("feature", F.coalesce("n", F.lit(0)).alias("n"), "pearson", p_value("pearson").alias("pearson_p"),
                "spearman", p_value("spearman").alias("spearman_p"))
    )
