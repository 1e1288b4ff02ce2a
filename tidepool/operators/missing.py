"""Missing data: sparse column and row removal, sentinels and simple fills.

Thresholds follow two conventions found in practice: ``drop_nulls`` compares
null fractions against ``1 - share`` in floating point and truncates the row
threshold, while ``handle_missing_values`` rounds both thresholds half to
even.  Both need one aggregate (null counts per column) before the output
schema is known; everything after that is a single projection and filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.columns import col


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and per-column null counts in one pass."""
    cols = list(df.columns if cols is None else cols)
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    ).first()
    return row["__rows"], {c: row[f"__n{i}"] for i, c in enumerate(cols)}


def non_null_count(cols: Sequence[str]) -> Column:
    """Number of non-null values across ``cols`` in a row."""
    if not cols:
        return F.lit(0)
    return sum((col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def drop_nulls(
    df: DataFrame,
    required_column_percentage: float = 0.8,
    required_record_percentage: float = 0.8,
    *,
    max_null_fraction: float | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Drop columns whose null fraction exceeds ``1 - required_column_percentage``
    (or ``max_null_fraction`` when given), then keep rows with at least
    ``int(required_record_percentage * remaining columns)`` non-null values.

    Columns in ``exclude`` are carried unchanged and never counted.
    """
    counted = [c for c in df.columns if c not in exclude]
    rows, nulls = null_counts(df, counted)
    limit = (1 - required_column_percentage) if max_null_fraction is None else max_null_fraction
    kept = [c for c in counted if rows == 0 or nulls[c] / rows <= limit]
    thresh = int(required_record_percentage * len(kept))
    keep_order = [c for c in df.columns if c in kept or c in exclude]
    return df.select(*[col(c) for c in keep_order]).where(non_null_count(kept) >= thresh)


def handle_missing_values(
    df: DataFrame,
    prop_required_column: float = 0.5,
    prop_required_row: float = 0.75,
    *,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Keep columns with at least ``round(p_col * rows)`` values, then rows with at
    least ``round(p_row * kept columns)`` values; halves round to even."""
    counted = [c for c in df.columns if c not in exclude]
    rows, nulls = null_counts(df, counted)
    col_thresh = round(prop_required_column * rows)
    kept = [c for c in counted if rows - nulls[c] >= col_thresh]
    row_thresh = round(prop_required_row * len(kept))
    keep_order = [c for c in df.columns if c in kept or c in exclude]
    return df.select(*[col(c) for c in keep_order]).where(non_null_count(kept) >= row_thresh)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & col(c).isNotNull()
    return df.where(cond)


def sentinel_to_null(df: DataFrame, sentinel: str = "?") -> DataFrame:
    """In every text column, a value exactly equal to ``sentinel`` becomes null."""
    return df.select(
        *[
            F.nullif(col(f.name), F.lit(sentinel)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else col(f.name)
            for f in df.schema.fields
        ]
    )


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a column with its most frequent value (the smallest on a tie)."""
    from tidepool.operators.profile import column_mode

    mode = column_mode(df, [column]).first()["mode_value"]
    return df.withColumn(column, F.coalesce(col(column), F.lit(mode)))
