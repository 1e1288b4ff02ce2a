"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and all documents that the stage
before it kept.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.jaccard_join import near_duplicates
from tidepool.llm.jobs import held_out, ranks_file, table
from tidepool.llm.line_dedup import drop_common_lines
from tidepool.llm.packing import pack
from tidepool.llm.quality_model import score_quality, train_quality_model
from tidepool.llm.substring_dedup import drop_repeated_passages
from tidepool.session import scratch_path


def _as_before(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars counted anew where there is one."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, train_quality_model(docs, labels)).where("predicted = 1").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave each common line in one document only."""
    return _as_before(docs, drop_common_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates, and one row of it.

    Rows without a doc_id are in no group and stay.
    """
    keep = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("keep_id")).distinct()
    one = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())).orderBy("text")
    return (
        docs.join(keep, docs["doc_id"] == keep["keep_id"], "left")
        .where("doc_id is null or keep_id is not null")
        .withColumn("keep_id", F.row_number().over(one))
        .where("keep_id = 1")
        .select(docs.columns)
    )


def drop_shared_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document has; other texts keep their layout."""
    return _as_before(docs, drop_repeated_passages(docs, join_kept=False))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return pack(docs, ranks_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("substring dedup", drop_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    path = scratch_path(spark, "corpus-pipeline")
    docs = table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/stage={number}")
        docs = spark.read.parquet(f"{path}/stage={number}")
    return docs
