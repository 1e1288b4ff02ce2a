"""Exact and approximate quantiles.

Exact quantiles use linear interpolation at position ``(n - 1) p`` over the
sorted non-null values.  A first pass brackets every wanted quantile between
two values of ``percentile_approx``.  A second pass counts the values inside
the brackets one by one and all others only by the gap they fall in.  The
counts are exact, grow with the brackets instead of the table, and give the
rank of every value that can be a quantile.  Repeated values are summed before
the shuffle and counts are ranked by a distributed sort, so neither a constant
column nor one without repeats burdens a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.ordering import with_running_total
from tidepool.operators.relational import broadcast_if_small
from tidepool.session import cut_lineage

# percentile_approx misses a rank by at most n / ACCURACY; a bracket reaches BRACKET_MARGIN times as far.
ACCURACY = 10_000
BRACKET_MARGIN = 4


def unpivot_values(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Long form (group..., column_name, value) of the non-null values of ``cols``."""
    stacked = df.select(
        *[col(g) for g in group_cols],
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("value")) for c in cols])
        ).alias("__kv"),
    )
    return stacked.select(*group_cols, "__kv.column_name", "__kv.value").where(F.col("value").isNotNull())


def quantiles_by_key(long: DataFrame, keys: Sequence[str], probs: Sequence[float], stats: Sequence[Column] = (),
                     *, accuracy: int = ACCURACY) -> DataFrame:
    """One row per key of a (keys..., value) table without null values: keys, ``n``,
    ``stats`` (named aggregates, taken along in the first pass) and the exact
    ``quantiles`` as an array in the order of ``probs``.

    Null is a key like any other.
    """
    reach = BRACKET_MARGIN / accuracy
    ends = [e for p in probs for e in (p - reach, p + reach)]
    near = long.groupBy(*map(col, keys)).agg(
        F.count(F.lit(1)).alias("n"), *stats,
        F.percentile_approx("value", [min(max(e, 0.0), 1.0) for e in ends], accuracy).alias("__near"),
    )

    def bracket_end(i: int, unbounded: str) -> str:
        bounded = f"n > {accuracy}" if 0 < ends[i] < 1 else "false"
        return f"if({bounded}, __near[{i}], double('{unbounded}'))"

    # stored, since another run of the sketch may give other brackets; NaN sorts above every other value
    los, his = [f"__lo{i}" for i in range(len(probs))], [f"__hi{i}" for i in range(len(probs))]
    brackets = cut_lineage(near.selectExpr(
        "*", "monotonically_increasing_id() as __key",
        *[f"{bracket_end(2 * i, '-Infinity')} as {lo}" for i, lo in enumerate(los)],
        *[f"{bracket_end(2 * i + 1, 'NaN')} as {hi}" for i, hi in enumerate(his)],
    ))

    names = [f"__k{i}" for i in range(len(keys))]
    lookup = brackets.select(*[col(k).alias(n) for k, n in zip(keys, names)], "__key", "n", *los, *his)
    inside = " or ".join(f"value between {lo} and {hi}" for lo, hi in zip(los, his))
    gap = "greatest(double('-Infinity'), " + ", ".join(f"if(value > {hi}, {hi}, null)" for hi in his) + ")"
    counts = (
        long.join(broadcast_if_small(lookup), reduce(and_, [col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]))
        .selectExpr("__key", "n", f"if({inside}, value, {gap}) as __at", f"not ({inside}) as __gap")
        .groupBy("__key", "n", "__at", "__gap")
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    ranked = with_running_total(counts, ["__key"], ["__at", "__gap"], "__rows", "__upto")

    positions = [f"(n - 1) * {p!r}D" for p in probs]
    low, high = [[
        f"min(if(__upto > {rounded}({position}), struct(__at, __gap), null)) as __{rounded}{i}"
        for i, position in enumerate(positions)] for rounded in ("floor", "ceil")]
    values = ", ".join(
        f"""case when __floor{i}.__gap or __ceil{i}.__gap then raise_error('a quantile lies outside its bracket')
                 when __floor{i}.__at = __ceil{i}.__at then __floor{i}.__at
                 else __floor{i}.__at + (__ceil{i}.__at - __floor{i}.__at) * ({position} - floor({position})) end"""
        for i, position in enumerate(positions))
    found = ranked.groupBy("__key", "n").agg(*map(F.expr, low + high)).selectExpr("__key", f"array({values}) as quantiles")
    return brackets.drop("__near", *los, *his).join(found, "__key").drop("__key")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], group_cols: Sequence[str] = (),
                    *, accuracy: int = ACCURACY) -> DataFrame:
    """Rows of (group..., column_name, probability, value), exact and interpolated.

    Columns and groups without a value have no rows.
    """
    probs = [float(p) for p in probs]
    keys = [*group_cols, "column_name"]
    found = quantiles_by_key(unpivot_values(df, cols, group_cols), keys, probs, accuracy=accuracy)
    labelled = F.arrays_zip(F.array(*map(F.lit, probs)).alias("probability"), F.col("quantiles").alias("value"))
    return found.select(*map(col, keys), F.explode(labelled).alias("__q")).select(
        *map(col, keys), F.col("__q")["probability"].alias("probability"), F.col("__q")["value"].alias("value"))


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], group_cols: Sequence[str] = ()) -> dict:
    """Collected exact quantiles: {(group..., column): {p: value}} (bounded size)."""
    out: dict = {}
    for r in exact_quantiles(df, cols, probs, group_cols).collect():
        key = tuple(r[g] for g in group_cols) + (r["column_name"],)
        out.setdefault(key, {})[round(r["probability"], 12)] = r["value"]
    return out


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], rank_error: float = 0.001) -> DataFrame:
    """Quantiles whose rank lies within ``rank_error * n`` of the exact position.

    ``percentile_approx`` guarantees a relative rank error of ``1/accuracy``;
    the accuracy is set ten times tighter than asked.  Probabilities 0 and 1
    are answered with the exact minimum and maximum.
    """
    accuracy = int(10 / rank_error)
    probs = [float(p) for p in probs]
    row = df.agg(
        F.percentile_approx(col(column), F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
        F.min(col(column)).alias("lo"),
        F.max(col(column)).alias("hi"),
    )
    return row.select(
        F.posexplode("q").alias("i", "v"), "lo", "hi"
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("probability"), "v", "lo", "hi"
    ).select(
        "probability",
        F.when(F.col("probability") == 0, F.col("lo")).when(F.col("probability") == 1, F.col("hi"))
        .otherwise(F.col("v")).cast("double").alias("value"),
    )
