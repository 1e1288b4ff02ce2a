"""Intervals from resampling, with all resamples drawn in one pass over the table.

A resample takes every row a Poisson-distributed number of times, once on
average, which is drawing as many rows as there are, with replacement, up to a small spread
of that number.  Rows need not know each other, so tasks add up their own part of
every resample.  Equal values are counted first and drawn together: the draws of
n equal rows add up to one Poisson draw with mean n.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.relational import broadcast_if_small

RESAMPLES = 2000


def bootstrap_mean_ci(
    df: DataFrame, group: Column, value: str, group_name: str = "group",
    *, level: float = 0.95, resamples: int = RESAMPLES, seed: int = 0,
) -> DataFrame:
    """Per group: n, mean and the interval that holds the middle ``level`` of the resamples' means.

    Rows without a group or value are left out.  Draws depend on the seed, the
    group and the value alone, so partitions and row order do not matter.  A
    group of one row has no interval.
    """
    data = df.select(group.alias("__g"), col(value).cast("double").alias("__v")).where("__g is not null and __v is not null")
    counts = data.groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__n"))
    lows = counts.groupBy("__g").agg(F.min("__v").alias("__low"))
    # distances from the lowest value are exactly 0 where all values are equal
    rows = counts.join(broadcast_if_small(lows), "__g").withColumn("__v", F.col("__v") - F.col("__low"))
    sizes = rows.groupBy("__g", "__low").agg(
        F.sum("__n").alias("n"), (F.col("__low") + F.sum(F.col("__n") * F.col("__v")) / F.sum("__n")).alias("mean"))

    def draw(batches):
        for batch in batches:
            for name, own in batch.groupby("__g", sort=False):
                weight, total = np.zeros((2, resamples))
                for key, n, distance in zip(own["__key"], own["__n"], own["__v"]):
                    times = np.random.default_rng([seed, key & (2**64 - 1)]).poisson(n, resamples)
                    weight += times
                    total += times * distance
                yield pd.DataFrame({"__g": name, "__resample": range(resamples), "__weight": weight, "__total": total})

    keyed = rows.select("__g", "__n", "__v", F.xxhash64("__g", "__v").alias("__key"))
    kind = rows.schema["__g"].dataType.simpleString()
    drawn = keyed.mapInPandas(draw, f"__g {kind}, __resample int, __weight double, __total double")
    drawn = drawn.groupBy("__g", "__resample").agg(F.sum("__weight").alias("__weight"), F.sum("__total").alias("__total"))
    tail = (1 - level) / 2
    ends = drawn.where("__weight > 0").groupBy("__g").agg(
        F.percentile(F.col("__total") / F.col("__weight"), F.array(F.lit(tail), F.lit(1 - tail))).alias("__ends"))
    end = lambda i: F.when(F.col("n") >= 2, F.col("__low") + F.col("__ends")[i])
    return sizes.join(ends, "__g", "left").select(
        F.col("__g").alias(group_name), "n", "mean", end(0).alias("ci_low"), end(1).alias("ci_high"))
