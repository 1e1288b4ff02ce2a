"""Exact, repeatable train / validate / test splits.

Rows are ordered by a seeded hash of their key (then the key), which does not
depend on partitioning or row order.  Sizes are exact.  Instead of a global
window, rows are counted per hash bucket (2^20 buckets); only the rows in the
few buckets that contain a cut point are ranked, by a window partitioned by
bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import col

BUCKET_SHIFT = 40  # 60-bit hash -> 2^20 buckets


def seeded_hash(key: Column, seed: int) -> Column:
    """Non-negative 60-bit hash: the first 15 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def sizes_test_first(n: int, test_size: float, validate_size: float) -> dict[str, int]:
    """test = ceil(test_size * n); of the rest, validate = ceil(validate_size * m)."""
    test = math.ceil(test_size * n)
    m = n - test
    validate = math.ceil(validate_size * m)
    return {"test": test, "validate": validate, "train": m - validate}


def sizes_train_first(n: int, train_size: float, train_share_of_rest: float) -> dict[str, int]:
    """train-of-all = floor(train_size * n); test is the rest; then train = floor(share * m)."""
    m = math.floor(train_size * n)
    test = n - m
    train = math.floor(train_share_of_rest * m)
    return {"test": test, "validate": m - train, "train": train}


def assign_splits(df: DataFrame, key: str | Sequence[str], seed: int, sizes_fn, split_col: str = "split",
                  order: Sequence[str] = ("test", "validate", "train")) -> DataFrame:
    """Add ``split_col``: the first rows in hash order go to ``order[0]``, and so on.

    ``key`` names a column, or several columns that together identify a row;
    ``sizes_fn(n)`` returns the exact size of each split.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_text = col(keys[0]).cast("string") if len(keys) == 1 else F.concat_ws(":", *[col(k).cast("string") for k in keys])
    h = df.withColumn("__key", key_text).withColumn("__h", seeded_hash(F.col("__key"), seed))
    h = h.withColumn("__b", F.shiftright("__h", BUCKET_SHIFT))
    counts = h.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    cum = counts.select(
        "__b", "__n",
        F.coalesce(F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
    )
    n = h.count()
    sizes = sizes_fn(n)
    cuts, acc = [], 0
    for name in order[:-1]:
        acc += sizes[name]
        cuts.append(acc)
    # buckets that hold a cut strictly inside them (bounded by the number of cuts)
    conds = F.lit(False)
    for c in cuts:
        conds = conds | ((F.col("__off") < c) & (F.col("__off") + F.col("__n") > c))
    cut_rows = cum.where(conds).select("__b", "__off").collect()
    cut_offsets = {r["__b"]: r["__off"] for r in cut_rows}

    def by_rank(rank: Column) -> Column:
        expr = None
        for name, c in zip(order, cuts):
            expr = F.when(rank < c, F.lit(name)) if expr is None else expr.when(rank < c, F.lit(name))
        return F.lit(order[-1]) if expr is None else expr.otherwise(F.lit(order[-1]))

    # at most 2^20 buckets, so the offsets table has a fixed size bound
    bucket_first = F.broadcast(cum.select("__b", "__off"))
    plain = h.where(~F.col("__b").isin(list(cut_offsets))) if cut_offsets else h
    # A row outside the cut buckets is on one side of every cut: its bucket's offset decides.
    plain = plain.join(bucket_first, "__b").withColumn(split_col, by_rank(F.col("__off")))
    parts = [plain]
    if cut_offsets:
        w = Window.partitionBy("__b").orderBy("__h", "__key")
        inside = (
            h.where(F.col("__b").isin(list(cut_offsets)))
            .join(bucket_first, "__b")
            .withColumn("__r", F.col("__off") + F.row_number().over(w) - 1)
            .withColumn(split_col, by_rank(F.col("__r")))
            .drop("__r")
        )
        parts.append(inside)
    out = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    return out.drop("__key", "__h", "__b", "__off")


SPLIT_SQL_TEMPLATE = """
WITH h AS (SELECT *, ('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT AS __h FROM {table}),
r AS (SELECT *, row_number() OVER (ORDER BY __h, {key}) - 1 AS __r, count(*) OVER () AS __n FROM h)
SELECT {key}, CASE WHEN __r < {test} THEN 'test' WHEN __r < {test} + {validate} THEN 'validate' ELSE 'train' END AS split
FROM r
"""
