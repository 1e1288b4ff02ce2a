"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark's ordinary sort;
each task numbers its own rows, and a tiny table of per-partition counts
(one row per partition) turns those local numbers into global positions.

The sorted, numbered rows are checkpointed once before counting: a range
shuffle samples its bounds when it runs, so two evaluations could split the
rows differently, and the counts must describe exactly the rows they offset.
The checkpoint also lets a lost executor resume from the sorted data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage

_SHIFT = 1 << 33  # monotonically_increasing_id packs the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """``df`` sorted by ``order`` with a global ``name`` column counting from ``start``."""
    tagged = cut_lineage(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    # one row per partition
    out = tagged.join(F.broadcast(offsets), "__pid").select(
        "*",
        (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__mid") - F.col("__pid").cast("long") * _SHIFT + start)
        .alias(name),
    )
    return out.drop("__pid", "__mid", "__off")


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``amount`` in its key's rows up to and including this one in ``order``.

    Keys are not null.  A key's rows may span many partitions, as in ``with_position``.
    """
    tagged = cut_lineage(
        df.orderBy(*keys, *order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    parts = tagged.groupBy(*keys, "__pid").agg(F.sum(amount).alias("__sum"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, "__pid", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__off"))
    here = Window.partitionBy(*keys, "__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.withColumn(name, F.sum(amount).over(here))
        .join(offsets, [*keys, "__pid"])
        .withColumn(name, F.col(name) + F.col("__off"))
        .drop("__pid", "__mid", "__off")
    )
