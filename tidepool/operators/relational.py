"""Projections, filters, joins and ordering.

Joins never rely on row position: rows are matched by key.  Small dimension
tables are broadcast only after their row count has been checked; anything
larger takes a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import col, numeric_columns

# Largest dimension (in rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count is an action, but on a Parquet dimension it is answered from
    file footers.  Larger tables are returned unchanged and join by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[col(c) for c in cols])


def remove_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns; an unknown name is an error (unlike ``DataFrame.drop``)."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise KeyError(f"cannot remove unknown columns: {unknown}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names not in the table are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn '.' into '_'; fail on a collision."""
    new = [c.lower().replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def select_by_type(df: DataFrame, kind: str = "number") -> DataFrame:
    """Keep numeric (``'number'``) or text (``'string'``) columns in table order."""
    if kind == "number":
        keep = numeric_columns(df)
    elif kind == "string":
        keep = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return df.select(*[col(c) for c in keep])


def filter_expr(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is true; null makes it not true."""
    return df.where(F.expr(predicate))


def feature_target_split(df: DataFrame, target: str, key: Sequence[str]):
    """(features, target) projections that both keep the key columns."""
    feats = df.drop(target)
    return feats, df.select(*[col(k) for k in key], col(target))


def latest_per_key(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Rows whose date equals their key's latest non-null date; ties are kept.

    Written as a grouped maximum joined back on (key, date) rather than a window
    partitioned by key: the maximum is a partial aggregate, and joining on the
    pair spreads a key with very many rows over many tasks.
    """
    latest = (
        df.where(col(date_col).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(F.max(col(date_col)).alias(date_col))
    )
    return df.join(latest, [key, date_col], "inner")


def lookup_enrich(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, str]], *, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Left-join each (lookup, key) pair; unmatched rows keep a null description.

    All lookups are sized in one job; each is broadcast only when it holds at
    most ``max_rows`` rows and joins by shuffle otherwise.
    """
    if not lookups:
        return df
    sized = None
    for i, (lookup, _) in enumerate(lookups):
        part = lookup.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        sized = part if sized is None else sized.unionByName(part)
    rows = {r["i"]: r["n"] for r in sized.collect()}
    out = df
    for i, (lookup, key) in enumerate(lookups):
        out = out.join(F.broadcast(lookup) if rows[i] <= max_rows else lookup, key, "left")
    return out


def attach_by_key(left: DataFrame, right: DataFrame, key: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Add columns computed elsewhere to their rows by key (never by position)."""
    return left.join(right, key, how)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by one small
    merge, so no task ever sorts the whole table.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank_name), "*")


def sorted_distinct(df: DataFrame, c: Column, name: str) -> DataFrame:
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).distinct().orderBy(name)


def null_mask(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key columns, then one boolean per other column: true when null."""
    keys = list(key)
    return df.select(
        *[col(k) for k in keys],
        *[col(c).isNull().alias(c) for c in df.columns if c not in keys],
    )
