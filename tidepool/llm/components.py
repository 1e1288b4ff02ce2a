"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import scratch_path


def component_roots(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for the nodes in ``links`` (a, b).

    Each round points every neighbour of a node at the smallest node around it,
    first among larger neighbours and then among smaller ones, until each
    component is a star.  Rounds are written to the work folder, so none is
    repeated when an executor is lost.  Loops and repeated links do no harm.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "components")
    edges, before, number = links.select("a", "b").where("a <> b"), None, 0
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("node"), F.least("a", "least").alias("root"))
        )
        small = large.groupBy("node").agg(F.min("root").alias("least"))
        edges = (
            large.join(small, "node")
            .select(F.explode(F.array("node", "root")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges.write.parquet(f"{path}/round={number}")
        edges = spark.read.parquet(f"{path}/round={number}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, number = state, number + 1
