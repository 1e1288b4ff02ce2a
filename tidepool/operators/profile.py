"""Column profiles: shape and types, summary statistics, nulls, frequencies, bins.

Each profile is one or two wide aggregates over the table, never a pass per
column, and the results are long-form DataFrames keyed by ``column_name``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.columns import col, numeric_columns, string_columns
from tidepool.operators.ordering import with_position
from tidepool.operators.quantiles import quantiles_by_key, unpivot_values
from tidepool.session import cut_lineage

DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def _rows_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def table_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name and non-null count,
    with the table's row and column counts repeated on every row."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(col(c)).alias(f"__c{i}") for i, c in enumerate(cols)]
    )
    meta = _rows_df(
        df.sparkSession,
        [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "column_name string, position int, data_type string",
    )
    long = counts.select(
        F.col("__rows").alias("row_count"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("non_null_count")) for i, c in enumerate(cols)])
        ).alias("kv"),
    ).select("kv.column_name", "kv.non_null_count", "row_count")
    # one row per column of the schema
    return meta.join(F.broadcast(long), "column_name").select(
        "column_name", "position", "data_type", "non_null_count", "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max and range per numeric column."""
    cols = list(numeric_columns(df) if cols is None else cols)
    stats = quantiles_by_key(unpivot_values(df, cols), ["column_name"], DESCRIBE_PROBS, [
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    ])
    order = _rows_df(df.sparkSession, [(c, i) for i, c in enumerate(cols)], "column_name string, __pos int")
    return order.join(stats, "column_name", "left").orderBy("__pos").selectExpr(
        "column_name", "coalesce(n, 0L) as count", "mean", "if(n >= 2, std, null) as std", "min",
        "quantiles[0] as p25", "quantiles[1] as p50", "quantiles[2] as p75", "max", "max - min as range",
    )


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Null count, fraction and percent per column (only SQL nulls are missing)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    return agg.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("num_rows_missing")) for i, c in enumerate(cols)])).alias("kv"),
    ).select(
        "kv.column_name",
        "kv.num_rows_missing",
        F.try_divide(F.col("kv.num_rows_missing").cast("double"), F.col("__rows")).alias("null_fraction"),
    ).withColumn("null_percent", F.col("null_fraction") * 100)


def nulls_by_row(df: DataFrame, key: str) -> DataFrame:
    """Per row: how many columns are null (key included) and the percent of all columns."""
    n = len(df.columns)
    missing = sum((col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return df.select(col(key), missing.cast("int").alias("num_features_missing")).withColumn(
        "percent_features_missing", F.col("num_features_missing") * 100.0 / n
    )


def value_counts(df: DataFrame, column: str, value_name: str = "value") -> DataFrame:
    """Non-null values with their counts, ranked by count descending then value."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column).alias(value_name)).agg(F.count(F.lit(1)).alias("count"))
    ranked = with_position(counts, [F.col("count").desc(), F.col(value_name).asc()], "rank")
    return ranked.select(value_name, "count", F.col("rank").cast("int").alias("rank"))


def bin_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Equal-width right-closed edges; the lowest edge is lowered by 0.1% of the range."""
    if lo == hi:
        adj = 0.001 * abs(lo) if lo != 0 else 0.001
        return [float(e) for e in np.linspace(lo - adj, hi + adj, bins + 1)]
    edges = np.linspace(lo, hi, bins + 1)
    edges[0] -= (hi - lo) * 0.001
    return [float(e) for e in edges]


def _bin_index(column: str, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed bin of ``column`` over ``edges``; null stays null."""
    name = "`" + column.replace("`", "``") + "`"
    return F.expr(" + ".join(["1", *[f"int(double({name}) > double('{e!r}'))" for e in edges[1:-1]]]))


def binned_counts(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width right-closed bins, empty bins included."""
    mm = df.agg(F.min(col(column)).alias("lo"), F.max(col(column)).alias("hi")).first()
    spark = df.sparkSession
    if mm["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    edges = bin_edges(float(mm["lo"]), float(mm["hi"]), bins)
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(_bin_index(column, edges).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    frame = _rows_df(spark, [(i + 1, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lower double, upper double")
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("count")
    )


def column_mode(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Most frequent non-null value per text column; the smallest wins a tie."""
    cols = list(string_columns(df) if cols is None else cols)
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("b"))
    names = _rows_df(df.sparkSession, [(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", F.col("b.value").alias("mode_value"), F.coalesce(-F.col("b.neg"), F.lit(0)).alias("mode_count")
    )


def distinct_profile(df: DataFrame, sample_size: int = 20) -> DataFrame:
    """Per column: type, distinct non-null count and its ``sample_size`` smallest
    distinct values as text, sorted by the column's own order."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    (col(f.name).cast("double") if f.name in numeric else F.lit(None).cast("double")).alias("num"),
                    (F.lit(None).cast("string") if f.name in numeric else col(f.name).cast("string")).alias("txt"),
                    col(f.name).cast("string").alias("label"),
                )
                for f in fields
            ])
        ).alias("kv")
    ).select("kv.*").where(F.col("label").isNotNull())
    distinct = stacked.groupBy("column_name", "num", "txt").agg(F.first("label").alias("label"))
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    w = Window.partitionBy("column_name").orderBy(F.col("num").asc(), F.col("txt").asc())
    sample = (
        distinct.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") <= sample_size)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("__r", "label"))).alias("s"))
        .select("column_name", F.col("s.label").alias("sample_values"))
    )
    meta = _rows_df(df.sparkSession, [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)],
                    "column_name string, data_type string, __pos int")
    return (
        meta.join(counts, "column_name", "left").join(sample, "column_name", "left")
        .orderBy("__pos")
        .select(
            "column_name", "data_type",
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
            F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"),
        )
    )


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct non-null count per column (HyperLogLog++).

    The sketch runs over a long (column, value-as-text) form grouped by
    column, one sketch per column.  Columns whose estimate is small are
    recounted exactly, which is cheap because they have few distinct values.
    """
    cols = df.columns
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("v")) for c in cols])).alias("kv")
    ).select("kv.*").where(F.col("v").isNotNull())
    est = {r["column_name"]: r["n"] for r in long.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("n")).collect()}
    small = [c for c in cols if est.get(c, 0) <= exact_below]
    exact = {}
    if small:
        few = long.where(F.col("column_name").isin(small)).distinct()
        exact = {r["column_name"]: r["n"] for r in few.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(c, int(exact.get(c, 0) if c in small else est[c])) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct long")


def group_aggregate(df: DataFrame, key: str, cols: Sequence[str], aggs: Sequence[str] = ("mean", "min", "max")) -> DataFrame:
    """Per non-null key: row count ``n`` and ``<col>_<agg>`` for each column and aggregate."""
    fns = {"mean": F.avg, "min": F.min, "max": F.max, "sum": F.sum, "std": F.stddev_samp, "count": F.count}
    exprs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        for a in aggs:
            exprs.append(fns[a](col(c)).alias(f"{c}_{a}"))
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*exprs)


def summarize(df: DataFrame, key: str, bins: int = 10) -> DataFrame:
    """One long report (section, column_name, item, value) bundling the profiles.

    The table is read three times: twice for the statistics of its numeric
    columns, and once to count text values, bins and nulls together.
    """
    spark = df.sparkSession
    desc = describe(df)
    edges = {r["column_name"]: bin_edges(r["min"], r["max"], bins)  # one row per column
             for r in desc.select("column_name", "min", "max").collect() if r["min"] is not None}
    texts = string_columns(df)

    def item(c: str) -> Column:
        if c in texts:
            return col(c).cast("string")
        return (_bin_index(c, edges[c]) if c in edges else F.when(col(c).isNotNull(), 1)).cast("string")

    cells = [F.struct(F.lit(i).alias("position"), item(c).alias("item")) for i, c in enumerate(df.columns, 1)]
    missing = F.size(F.filter(F.array(*[col(c).isNull() for c in df.columns]), lambda null: null))
    cells.append(F.struct(F.lit(0).alias("position"), missing.cast("string").alias("item")))
    # position 0 counts the rows by their number of nulls; a null item counts the nulls of a column
    counts = cut_lineage(
        df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.position", "cell.item").agg(F.count(F.lit(1)).alias("n"))
    )
    kinds = [(i, c, "value_counts" if c in texts else "binned_counts" if c in edges else None) for i, c in enumerate(df.columns, 1)]
    columns = _rows_df(spark, kinds, "position int, column_name string, section string")
    n_rows = counts.where("position = 0").agg(F.sum("n")).first()[0] or 0
    by_column = (
        columns.drop("section").join(counts.where("item is null"), "position", "left")
        .select("column_name", "position", F.lit(n_rows).alias("n_rows"), F.coalesce("n", F.lit(0)).alias("n_null"))
        .selectExpr("column_name", """stack(4,
            'info', 'non_null_count', double(n_rows - n_null), 'info', 'position', double(position),
            'nulls_by_column', 'num_rows_missing', double(n_null),
            'nulls_by_column', 'null_fraction', try_divide(double(n_null), n_rows)) as (section, item, value)""")
    )
    size = _rows_df(spark, [("info", "*", "row_count", float(n_rows)), ("info", "*", "column_count", float(len(df.columns)))],
                    "section string, column_name string, item string, value double")
    items = ["count", "mean", "std", "min", "p25", "p50", "p75", "max", "range"]
    described = desc.selectExpr("'describe' as section", "column_name", f"stack({len(items)}, "
                                + ", ".join(f"'{i}', double({i})" for i in items) + ") as (item, value)")
    empty_bins = _rows_df(spark, [(i, str(b), 0) for i, c, _ in kinds if c in edges for b in range(1, bins + 1)],
                          "position int, item string, n long")
    found = counts.where("item is not null")
    binned = found.unionByName(empty_bins).join(F.broadcast(columns.where("section = 'binned_counts'")), "position")
    valued = found.join(F.broadcast(columns.where("section = 'value_counts'")), "position")
    parts = [
        by_column, size, described,
        valued.selectExpr("section", "column_name", "item", "double(n) as value"),
        binned.groupBy("section", "column_name", "item").agg(F.sum("n").cast("double").alias("value")),
        found.where("position = 0").selectExpr("'nulls_by_row' as section", "'*' as column_name", "item", "double(n) as value"),
    ]
    return reduce(DataFrame.unionByName, parts).select("section", "column_name", "item", "value")
