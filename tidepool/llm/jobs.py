"""Corpus jobs over the tables below a folder, each a function of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.byte_bpe import decode_ids, encoded_documents
from tidepool.llm.exact_dedup import exact_duplicates
from tidepool.llm.jaccard_join import near_duplicates
from tidepool.llm.license_scan import scan_licences
from tidepool.llm.line_dedup import drop_common_lines
from tidepool.llm.packing import pack, read_ranks
from tidepool.llm.quality_model import score_quality, train_quality_model
from tidepool.llm.rule_cascade import apply_rules
from tidepool.llm.source_mixing import plan_mix
from tidepool.llm.substring_dedup import drop_repeated_passages
from tidepool.llm.target_sampling import rank_documents
from tidepool.llm.warc_archive import archive_index, write_archive
from tidepool.llm.whitening import fit_whitening
from tidepool.session import scratch_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The byte-pair ranks in a folder of tokenizer files, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(doc_id):
    """A fixed quarter of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the labels that are not held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list the records read back from the archive."""
    folder = scratch_path(spark, "page-archive")
    write_archive(table(spark, base_dir, "pages"), folder)
    return archive_index(spark, folder)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    return pack(table(spark, base_dir, "documents"), ranks_file()).drop("ids")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and the rules' verdict for every document."""
    return apply_rules(table(spark, base_dir, "documents"))


def line_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    cleaned = drop_common_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical texts and the document that stays of each."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their five-word shingles."""
    return near_duplicates(table(spark, base_dir, "documents"))


def passages_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has."""
    kept = drop_repeated_passages(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents, with their coverage and place."""
    return scan_licences(table(spark, base_dir, "documents"))


def round_trip_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = read_ranks(ranks_file())
    encoded = encoded_documents(table(spark, base_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight main directions of all, with each direction's share of the variance."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    rows = model.transform(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources in given proportions takes."""
    plan = plan_mix(table(spark, base_dir, "documents"))
    document = ["row", "doc_id", "size", "source_size", "target"]
    return plan.groupBy(*document).agg((F.col("size") * F.count("shard")).alias("taken")).drop("row")


def resembling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weigh all documents by likeness to the benchmark texts and rank the twentieth that is drawn."""
    ranked = rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
