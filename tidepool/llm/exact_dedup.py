"""Exact duplicate texts by a distributed content sort.

Sampled splitters cut all texts into ranges by their first characters and, for
texts that begin alike, a number drawn from the whole text.  Each range is sorted externally by whole texts,
so equal ones lie next to each other and are told apart by comparing whole neighbours.
Equal texts always share a range, except a text with more copies than a task should
hold: its copies are cut into several runs, and the few runs of such texts are put
together at the end.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import scratch_path

SPLIT_CHARS = 32  # characters the splitters see; comparisons use whole texts
SPREAD = 64  # sorted runs that a text with very many copies is cut into


def sorted_runs(docs: DataFrame, content: Column, order: Column) -> DataFrame:
    """Each row with its run of equal, neighbouring texts: doc_id, common, place, run_keep, run_size, text_sha256.

    ``place`` and ``run_keep``, the first doc_id, follow ``order``.  ``common`` marks
    texts with more copies than rows in an average task, which have several runs.
    """
    rows = docs.select("doc_id", content.alias("content")).withColumn("key", F.xxhash64("content"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = rows.groupBy("key").count().where(F.col("count") > docs.count() / tasks).select("key", F.lit(True).alias("common"))
    # fewer such texts than tasks, since all their copies together are no more than the rows
    rows = rows.join(F.broadcast(common), "key", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    rows = rows.select(
        "*", F.substring("content", 1, SPLIT_CHARS).alias("head"),
        F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0).alias("spread"),
    )
    same = Window.partitionBy("head", "key", "spread", "content").orderBy(order)
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.repartitionByRange("head", "key", "spread").select(
        "doc_id", "common", F.row_number().over(same).alias("place"),
        F.first("doc_id").over(whole).alias("run_keep"), F.count(F.lit(1)).over(whole).alias("run_size"),
        F.sha2("content", 256).alias("text_sha256"),
    )


def exact_duplicates(
    docs: DataFrame,
    *,
    keep_largest: bool = True,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their normalised forms (by default the texts
    themselves) are identical; a null text counts as empty.  Of equal texts the
    row with the largest doc_id stays (the smallest with
    ``keep_largest=False``); a null doc_id stays only when its group has no
    other.  If that row is itself repeated, exactly one of the repeats stays.
    Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    order = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    path = scratch_path(spark, "exact-runs")
    sorted_runs(docs, normalise(text) if normalise else text, order).write.parquet(path)
    placed = spark.read.parquet(path)

    best = F.max if keep_largest else F.min
    runs = placed.where("common and place = 1").groupBy("text_sha256")
    common = runs.agg(best("run_keep").alias("keep_id"), F.sum("run_size").alias("size"))
    placed = placed.join(F.broadcast(common), "text_sha256", "left")  # fewer rows than tasks, as above
    keep_id = F.when(F.col("common"), F.col("keep_id")).otherwise(F.col("run_keep"))
    return placed.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
