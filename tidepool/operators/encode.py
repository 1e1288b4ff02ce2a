"""Encoding and scaling fitted on one split and applied to any other."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col

MAX_DUMMY_LEVELS = 1000


@dataclass(frozen=True)
class MinMaxScaler:
    """Fitted minimum and maximum per column; ``transform`` is one projection."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "MinMaxScaler":
        row = df.agg(*[F.min(col(c)).alias(f"__lo{i}") for i, c in enumerate(cols)],
                     *[F.max(col(c)).alias(f"__hi{i}") for i, c in enumerate(cols)]).first()
        return cls({c: (row[f"__lo{i}"], row[f"__hi{i}"]) for i, c in enumerate(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        """(x - min)/(max - min), or x - min when the fitted range is 0."""
        exprs = {}
        for c, (lo, hi) in self.bounds.items():
            x = col(c).cast("double")
            if lo is None:
                exprs[c] = F.lit(None).cast("double")
            elif hi == lo:
                exprs[c] = x - F.lit(float(lo))
            else:
                exprs[c] = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
        return df.withColumns(exprs)


def one_hot(df: DataFrame, column: str, *, drop_first: bool = False, prefix: str | None = None,
            max_levels: int = MAX_DUMMY_LEVELS) -> DataFrame:
    """0/1 integer columns per sorted level of ``column``; null gives all zeros.

    Levels are fitted with one distinct aggregate and capped at ``max_levels``
    so the output schema stays bounded.
    """
    levels = [r[0] for r in df.where(col(column).isNotNull()).select(col(column)).distinct().limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    levels = sorted(levels)
    if drop_first:
        levels = levels[1:]
    pre = column if prefix is None else prefix
    return df.withColumns({
        (f"{pre}_{lv}" if pre else str(lv)): col(column).eqNullSafe(F.lit(lv)).cast("int") for lv in levels
    })
