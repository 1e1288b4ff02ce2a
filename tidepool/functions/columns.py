"""Column-level helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """A column by its exact name; dots, hyphens and spaces are quoted."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame, *, only_double: bool = False) -> list[str]:
    """Names of numeric columns in table order (integer, long, decimal, double)."""
    out = []
    for f in df.schema.fields:
        if only_double:
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                out.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            out.append(f.name)
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_missing(name: str, dtype: T.DataType | None = None) -> Column:
    """True when a value is missing: SQL NULL, or NaN in a floating column."""
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def gender_group(c: Column) -> Column:
    """'male' or 'female' from free-text gender, trimmed and case-folded; else null."""
    g = F.lower(F.trim(c))
    return (
        F.when(g.isin("male", "m"), F.lit("male"))
        .when(g.isin("female", "f"), F.lit("female"))
        .otherwise(F.lit(None).cast("string"))
    )


def _fmt_edge(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def cut_bins(c: Column, edges: Sequence[float], *, labels: bool = True) -> Column:
    """Right-closed interval bins ``(a, b]`` over ascending ``edges``.

    A value equal to the lowest edge, outside the edges, or null gives null.
    With ``labels`` the result is text such as ``'(0, 40]'``; otherwise it is
    a struct of the bin index (from 0) and its bounds.
    """
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must be strictly ascending with at least two values")
    expr = None
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        if labels:
            val = F.lit(f"({_fmt_edge(a)}, {_fmt_edge(b)}]")
        else:
            val = F.struct(F.lit(i).alias("index"), F.lit(a).alias("lower"), F.lit(b).alias("upper"))
        cond = (c > F.lit(a)) & (c <= F.lit(b))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def _literal_map(mapping: Mapping) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def map_values(c: Column, mapping: Mapping) -> Column:
    """Replace each value by ``mapping[value]``; unmatched values become null."""
    return F.try_element_at(_literal_map(mapping), c)


def recode_values(c: Column, mapping: Mapping) -> Column:
    """Replace matched values, keep others as text; null stays null."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), c.cast("string"))
