"""Concatenate-and-cut packing of documents into fixed token windows.

The corpus is one long stream of tokens: each document's ids followed by an
end id.  Pass one encodes every text once and stores its ids with their place
in the task's own part of the stream.  Pass two turns the parts' token totals
into global offsets by a prefix sum, and cuts the stream every ``window``
tokens.  A document that crosses a cut becomes several pieces, the records at
the boundary; no token is dropped, and only the last sequence can be short.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.byte_bpe import SPLIT_PATTERN, Merges, WordIds
from tidepool.session import bound_batches, scratch_path

WINDOW = 1024
END_ID = 0

_STORED = "doc_id long, ids binary, part int, part_start long"


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte-pair ranks of a ``.tiktoken`` file: base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def text_encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """A function from any text to its token ids.

    ``tiktoken`` refuses texts with a very long run of white space; these go to
    the slower encoder of ``byte_bpe``, which gives the same ids.
    """
    import tiktoken

    ranks = read_ranks(ranks_file)
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    merges: list[Merges] = []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            merges[:] = merges or [Merges(ranks)]
            return WordIds(merges[0]).encode(pa.array([text]))[0]

    return encode


def stored_tokens(docs: DataFrame, ranks_file: str, *, end_id: int = END_ID) -> DataFrame:
    """Encode each text once and store the ids: doc_id, ids, part, part_start.

    ``ids`` holds unsigned 32-bit little-endian numbers.  ``part_start`` counts
    the tokens that come before the document in the same part.
    """
    spark = docs.sparkSession
    bound_batches(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, done = text_encoder(ranks_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for first in range(0, len(batch), 500):
                ids = [
                    encode_text(t.as_py() or "").astype("<u4").tobytes() + end
                    for t in texts.slice(first, 500)
                ]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = done + np.cumsum(sizes) - sizes
                done += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, 500), pa.array(ids, pa.binary()),
                     pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(starts)],
                    names=["doc_id", "ids", "part", "part_start"],
                )

    path = scratch_path(spark, "packing-tokens")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _STORED).write.parquet(path)
    return spark.read.parquet(path)


def pack(docs: DataFrame, ranks_file: str, *, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents in sequences of ``window`` tokens.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens (with the end id), sequence_id, offset (in the
    sequence), ids (unsigned 32-bit little-endian) and padded_length (of the
    whole sequence: ``window``, or less where the token count is a power of
    two).  A null or empty text is just its end id.  Repeated rows and null
    ids are packed like any other row; other columns are ignored.
    """
    tokens = stored_tokens(docs, ranks_file, end_id=end_id)
    # one row per part of the stored stream, so this window is small at any corpus size
    totals = tokens.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select(
        "part",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"),
        F.sum("tokens").over(Window.partitionBy()).alias("stream"),
    )

    size, first = F.length("ids") / 4, F.col("place") % window  # first: the place in its sequence

    def piece(i: Column) -> Column:
        """The document's piece in the i-th sequence that it reaches."""
        start = F.greatest(i * window - F.col("first"), F.lit(0))
        length = F.least((i + 1) * window - F.col("first"), F.col("doc_tokens")) - start
        content = F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int"))
        return F.struct(start.alias("start"), length.alias("length"), i.alias("i"), content.alias("ids"))

    placed = (
        tokens.join(F.broadcast(parts), "part")
        .select("doc_id", "ids", (F.col("base") + F.col("part_start")).alias("place"), "stream")
        .withColumns({"doc_tokens": size.cast("long"), "first": first})
    )
    reached = F.sequence(F.lit(0).cast("long"), F.floor((F.col("first") + F.col("doc_tokens") - 1) / window))
    pieces = placed.select(
        "doc_id", "doc_tokens", "place", "stream", F.explode(F.transform(reached, piece)).alias("piece")
    ).select("doc_id", "doc_tokens", "place", "stream", "piece.*")
    sequence = F.floor(F.col("place") / window) + F.col("i")
    filled = F.least(F.lit(window), F.col("stream") - sequence * window)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        sequence.alias("sequence_id"),
        ((F.col("place") + F.col("start")) % window).alias("offset"),
        F.when(filled.bitwiseAND(filled - 1) == 0, filled).otherwise(window).cast("long").alias("padded_length"),
        "ids",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Put the pieces of each sequence together: sequence_id, ids, doc_ids, starts."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("starts"),
        )
    )
