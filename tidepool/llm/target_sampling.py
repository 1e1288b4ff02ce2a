"""Draw the documents that look most like a target collection.

Runs of one to three words are counted in hash buckets, over all documents and
over the target texts.  A bucket that the target uses more often than the
documents do has a positive gain; a document's weight is the sum of its runs'
gains.  Gumbel noise on the weights turns the highest scores into a draw
without replacement, in which heavier documents are likelier.

Texts are handled a batch at a time: joined with separators, one pattern pass
finds the words of all of them, and a search for each word's place among the
text offsets tells which runs cross from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import slices
from tidepool.operators.ordering import with_position
from tidepool.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3
SEPARATOR = b"\0"  # never part of a word
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORDS_AT_ONCE = 1 << 19  # words whose runs are hashed together; bounds the arrays, also for very long texts


def _byte_tables(columns: np.ndarray) -> np.ndarray:
    """For a linear map of 32-bit values, given by its image of each bit, the images of all values of each byte."""
    values = np.arange(256)
    tables = np.zeros((4, 256), dtype=np.uint32)
    for bit in range(8):
        tables ^= np.where(values >> bit & 1, columns.reshape(4, 8)[:, bit, None], 0).astype(np.uint32)
    return tables


def _mapped(tables: np.ndarray, x: np.ndarray) -> np.ndarray:
    return tables[0][x & 255] ^ tables[1][x >> 8 & 255] ^ tables[2][x >> 16 & 255] ^ tables[3][x >> 24]


def _append_tables() -> list[np.ndarray]:
    """Maps i that change a CRC-32 as 2**i further bytes do, apart from those bytes' own CRC-32."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bits = (bits >> 1) ^ np.where(bits & 1, 0xEDB88320, 0).astype(np.uint32)  # the polynomial of CRC-32
    out = [_byte_tables(bits)]
    while len(out) < 31:
        bits = _mapped(out[-1], bits)
        out.append(_byte_tables(bits))
    return out


_APPEND = _append_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def _joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts ``first + second`` from the CRC-32 of both and the bytes of ``second``."""
    out = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(length >> bit & 1)
        out[rows] = _mapped(_APPEND[bit], out[rows])
    return out ^ second


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(text, CRC-32, words) of the runs of 1 to ``LONGEST_RUN`` words, many at a time."""
    pieces = [(text or "").encode().lower() for text in texts.to_pylist()]  # of bytes, only A-Z change
    starts = np.concatenate(([0], np.cumsum([len(piece) + len(SEPARATOR) for piece in pieces])))
    found = WORD.finditer(SEPARATOR.join(pieces))
    before = np.zeros((0, 3), dtype=np.int64)  # the last words of the previous part begin runs that end in this one
    while True:
        spans = chain.from_iterable((m.start(), m.end() - m.start(), zlib.crc32(m[0])) for m in islice(found, WORDS_AT_ONCE))
        words = np.fromiter(spans, dtype=np.int64).reshape(-1, 3)
        if not len(words):
            return
        new, words = len(before), np.concatenate([before, words])
        owner = np.searchsorted(starts, words[:, 0], side="right") - 1
        length, crc = words[:, 1], words[:, 2].astype(np.uint32)
        run = crc
        for size in range(1, LONGEST_RUN + 1):
            if size > 1:
                spaced = _joined(run[:-1], _SPACE, np.ones(len(run) - 1, dtype=np.int64))
                run = _joined(spaced, crc[size - 1 :], length[size - 1 :])
            inside = owner[: len(run)] == owner[size - 1 :]
            inside[: max(new - size + 1, 0)] = False  # runs that the previous part already gave
            yield owner[: len(run)][inside], run[inside], size
            if len(run) == 1:
                break
        before = words[len(words) - min(len(words), LONGEST_RUN - 1) :]


def count_runs(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many runs of all whole texts fall into each bucket; tasks add up their own runs first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                for _, crc, _ in _runs(part):
                    total += np.bincount(crc % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(column).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in rows.collect():  # at most BUCKETS rows
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((target + 1.0) * all_corpus) / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket
    kind = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                n_words, n_runs, weight = np.zeros((3, len(part)), dtype=np.int64)
                for owner, crc, size in _runs(part):
                    runs = np.bincount(owner, minlength=len(part))
                    n_runs += runs
                    n_words += runs if size == 1 else 0
                    # whole numbers far below 2**53, so the sums are exact
                    weight += np.bincount(owner, shared.value[crc % BUCKETS], len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), *map(pa.array, (n_words, n_runs, weight))],
                    names=["doc_id", "n_words", "n_features", "weight"],
                )

    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_documents(docs: DataFrame, target: DataFrame, *, percent: int = 5, fewest_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document's weight and score, and its rank if it is drawn.

    ``percent`` of the documents with at least ``fewest_words`` words are
    drawn, highest score first and ties by smaller id; the others' rank is
    null.  ``docs`` has doc_id and text, ``target`` has text; other columns are
    ignored.  Words are runs of ASCII letters and digits and of all characters
    beyond ASCII, A-Z as a-z, of whole texts, however long.  Null and empty
    texts have no words, weight 0 and no rank.  Rows that repeat an id count one
    by one, a null id is one more id, and empty tables give no rows.
    """
    gains = bucket_gains(count_runs(docs), count_runs(target))
    scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    scored = cut_lineage(scored.withColumn("short", F.col("n_words") < fewest_words))  # a few numbers a document
    drawn = scored.where("not short").count() * percent // 100
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_features")]
    placed = with_position(scored, order, "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def draw_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id was drawn, with all their columns."""
    ids = ranked.where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["drawn_id"]), "left_semi")
