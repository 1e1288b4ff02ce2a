"""Regression imputation of numeric columns, fitted without passing over the rows again and again.

Every null is filled with its expected value given the row's other columns,
under means and covariances that are themselves estimated from incomplete rows
by expectation-maximisation (Dempster, Laird and Rubin 1977; Little and Rubin,
ch. 11).  All that a round needs of the table is, for each pattern of nulls, the
number of rows and the sums and products of the columns present.  One aggregate
collects these, and the rounds then run on that small table until the estimates
settle, however many they are.  Observed values are never changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col

RIDGE = 1e-6  # share of a column's variance taken as noise, so that columns that copy each other do no harm
TOLERANCE = 1e-6  # largest change of a standardised mean or covariance in the last round


def _regression(covariance: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Weights that predict the unknown columns from the known ones, a row for each unknown column."""
    return np.linalg.solve(covariance[np.ix_(known, known)] + RIDGE * np.eye(known.sum()), covariance[np.ix_(known, ~known)]).T


@dataclass(frozen=True)
class NullPattern:
    """What is kept of the rows that have the same nulls: their number, and sums and products of standardised columns."""

    known: np.ndarray
    n: int
    sums: np.ndarray
    products: np.ndarray


def _patterns(train: DataFrame, cols: Sequence[str], mean: np.ndarray, scale: np.ndarray) -> list[NullPattern]:
    d = len(cols)
    z = [F.coalesce((col(c).cast("double") - float(m)) / float(s), F.lit(0.0)) for c, m, s in zip(cols, mean, scale)]
    sums = [F.sum(z[a]).alias(f"s{a}") for a in range(d)]
    products = [F.sum(z[a] * z[b]).alias(f"p{a}_{b}") for a in range(d) for b in range(a, d)]
    known = F.array(*[col(c).isNotNull() for c in cols]).alias("known")
    out = []
    for r in train.groupBy(known).agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect():  # a row per pattern
        full = np.array([[r[f"p{min(a, b)}_{max(a, b)}"] for b in range(d)] for a in range(d)])
        out.append(NullPattern(np.array(r["known"]), r["n"], np.array([r[f"s{a}"] for a in range(d)]), full))
    return sorted(out, key=lambda p: p.known.tolist())


def estimate(patterns: Sequence[NullPattern], width: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance that make the incomplete rows likeliest, from their sums alone."""
    centre, covariance = np.zeros(width), np.eye(width)
    rows = sum(p.n for p in patterns)
    while rows:
        moved, spread = np.zeros(width), np.zeros((width, width))
        for p in patterns:
            k, u = p.known, ~p.known
            off = np.where(k, p.sums - p.n * centre, 0.0)
            about = p.products - np.outer(p.sums, centre) - np.outer(centre, p.sums) + p.n * np.outer(centre, centre)
            about = about * np.outer(k, k)
            if u.any():
                weights = _regression(covariance, k)
                off[u] = weights @ off[k]
                about[np.ix_(u, k)] = weights @ about[np.ix_(k, k)]
                about[np.ix_(k, u)] = about[np.ix_(u, k)].T
                about[np.ix_(u, u)] = weights @ about[np.ix_(k, u)] + p.n * (covariance[np.ix_(u, u)] - weights @ covariance[np.ix_(k, u)])
            moved += off
            spread += about
        step = moved / rows
        new = spread / rows - np.outer(step, step)
        change = max(np.abs(step).max(), np.abs(new - covariance).max())
        centre, covariance = centre + step, new
        if change < tolerance:
            break
    return centre, covariance


@dataclass(frozen=True)
class IterativeImputer:
    """Means, scales and standardised estimates of ``cols``."""

    cols: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray
    centre: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame, cols: Sequence[str], tolerance: float = TOLERANCE) -> "IterativeImputer":
        """Learn from ``train`` in two passes.  A column without values there is filled with 0."""
        found = train.agg(*[f(col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(cols)
                            for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
        mean = np.array([found[f"m{i}"] or 0.0 for i in range(len(cols))])
        scale = np.array([found[f"s{i}"] or 1.0 for i in range(len(cols))])
        centre, covariance = estimate(_patterns(train, cols, mean, scale), len(cols), tolerance)
        return cls(tuple(cols), mean, scale, centre, covariance)

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls in ``cols``, which become double; other columns pass through unchanged.

        A first look at the rows tells which patterns of nulls they have; each
        pattern's weights then join its rows.
        """
        cols = [col(c).cast("double") for c in self.cols]
        pattern = F.concat(F.lit(""), *[F.when(c.isNull(), "0").otherwise("1") for c in cols])
        usual = self.mean + self.centre * self.scale
        weights = []
        for (name,) in df.select(pattern).distinct().collect():  # a row per pattern
            known = np.array([flag == "1" for flag in name], dtype=bool)
            full = np.zeros((len(cols), len(cols)))
            full[np.ix_(~known, known)] = _regression(self.covariance, known)
            weights.append((name, (full * self.scale[:, None] / self.scale).tolist()))
        table = df.sparkSession.createDataFrame(weights, "__pattern string, __weights array<array<double>>")
        away = [F.coalesce(c - float(u), F.lit(0.0)) for c, u in zip(cols, usual)]
        filled = {
            name: F.coalesce(c, sum((F.col("__weights")[j][i] * a for i, a in enumerate(away)), F.lit(float(usual[j])))).alias(name)
            for j, (name, c) in enumerate(zip(self.cols, cols))
        }
        rows = df.withColumn("__pattern", pattern).join(F.broadcast(table), "__pattern")
        return rows.select(*[filled[c] if c in filled else col(c) for c in df.columns])
