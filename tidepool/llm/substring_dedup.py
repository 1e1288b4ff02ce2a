"""Removal of long passages that an earlier document already has.

A passage is found by its windows of 50 words.  The smallest hash among the
short word runs of a window is its minimiser; equal windows have equal
minimisers, and neighbouring windows mostly share one.  Windows in a row with
one minimiser travel as a single string to the bucket of that minimiser, where
a sort brings equal windows together and each learns its first document.
The bucket of a minimiser that many documents have is split into parts by
document, and the first windows of the parts are then compared once more.
Minimisers that only one document has cannot repeat, and stay at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import Words, mix, runs_of, slices, words_of
from tidepool.session import bound_batches, scratch_path

WINDOW_WORDS = 50
SEED_WORDS = 8
WHOLE_BUCKET = 64  # documents; larger buckets have parts, whose number grows with the root of their size


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def minimiser_runs(words: Words, window: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with a whole window: its number, where runs of windows start (and end), their minimisers."""
    lowest = sliding_min(runs_of(words.hashes, seed).view(np.int64), window - seed + 1)
    for i in np.flatnonzero(np.diff(words.bounds) >= window):
        own = lowest[words.bounds[i] : words.bounds[i + 1] - window + 1]
        turns = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]))
        yield i, turns, own[turns[:-1]]


def window_digests(hashes: np.ndarray, window: int) -> np.ndarray:
    """128 bits for each window of word hashes."""
    other = mix(hashes ^ np.uint64(0x6A09E667F3BCC909))
    out = np.empty((max(len(hashes) - window + 1, 0), 2), dtype=np.uint64)
    for column, values in enumerate((hashes, other)):
        power = np.full(len(values), 0xD1342543DE82EF95, dtype=np.uint64)
        power[:1] = 1
        power = np.cumprod(power, dtype=np.uint64)
        back = np.full(len(values), pow(0xD1342543DE82EF95, -1, 1 << 64), dtype=np.uint64)
        back[:1] = 1
        back = np.cumprod(back, dtype=np.uint64)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values * power)))
        out[:, column] = mix((sums[window:] - sums[:-window]) * back[: len(out)]) if len(out) else 0
    return out


def drop_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS, seed: int = SEED_WORDS, join_kept: bool = True
) -> DataFrame:
    """All columns of ``docs`` with text reduced to its kept words; n_words and n_removed.

    Each word goes that lies in a window of ``window`` words which also starts
    in a document with a smaller doc_id.  All windows are judged on the input.
    Kept words are joined by one space; with ``join_kept=False`` a text that
    loses nothing stays as it is.  Null texts have no words and become empty.
    Rows with one doc_id count as one document, and rows with a null doc_id
    neither lose nor claim a passage.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, "passages")
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")
    )

    @F.arrow_udf("array<bigint>")
    def minimisers(column: pa.Array) -> pa.Array:
        out: list = []
        for first, part in slices(column):
            out.extend([None] * len(part))
            for i, _, own in minimiser_runs(words_of(part), window, seed):
                out[first + i] = np.unique(own)
        return pa.array(out, pa.list_(pa.int64()))

    texts.select("doc_id", F.explode(minimisers("text")).alias("minimiser")).write.parquet(path + "/minimisers")
    held = spark.read.parquet(path + "/minimisers")
    spread = held.groupBy("minimiser").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("documents")
    )
    spread.where("first_id < last_id").select(
        "minimiser", F.ceil(F.sqrt(F.col("documents") / WHOLE_BUCKET)).cast("int").alias("parts")
    ).write.parquet(path + "/shared")
    # part 0 is a whole bucket
    part = F.when(F.col("parts") > 1, 1 + F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(0).cast("int")
    wanted = (
        held.join(spark.read.parquet(path + "/shared"), "minimiser")
        .groupBy(F.col("doc_id").alias("wanted_id"))
        .agg(F.sort_array(F.collect_set(F.struct("minimiser", part.alias("part")))).alias("shared"))
    )

    @F.arrow_udf("array<struct<bucket:bigint,part:int,start:int,content:binary>>")
    def travelling(column: pa.Array, minimisers: pa.Array, parts: pa.Array) -> pa.Array:
        kind = pa.struct([("bucket", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("content", pa.binary())])
        out: list = []
        for first, part in slices(column):
            out.extend([None] * len(part))
            words = words_of(part)
            for i, turns, own in minimiser_runs(words, window, seed):
                rows, base = [], words.bounds[i]
                shared = minimisers[first + i].values.to_numpy()
                place = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
                part_of = parts[first + i].values.to_numpy()[place]
                for r in np.flatnonzero(shared[place] == own):
                    a, b = turns[r], turns[r + 1]
                    content = words.data[words.starts[base + a] : words.ends[base + b + window - 2]]
                    rows.append({"bucket": int(own[r]), "part": int(part_of[r]), "start": int(a),
                                 "content": content.tobytes()})
                out[first + i] = rows
        return pa.array(out, pa.list_(kind))

    runs = (
        texts.join(wanted, F.col("doc_id") == F.col("wanted_id"))
        .select("doc_id", "version", F.explode(travelling("text", "shared.minimiser", "shared.part")).alias("run"))
        .select("doc_id", "version", "run.*")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in slices(batch["content"]):
                rows = batch.slice(first, len(content))
                packed = words_of(content.cast(pa.string()))
                digests = [window_digests(packed.hashes[a:b], window) for a, b in zip(packed.bounds[:-1], packed.bounds[1:])]
                sizes = np.array([len(d) for d in digests])
                owner = np.repeat(np.arange(len(rows)), sizes)
                within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                both = np.concatenate(digests).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()),
                     *(pa.array(rows[c].to_numpy()[owner]) for c in ("part", "doc_id", "version")),
                     pa.array((rows["start"].to_numpy()[owner] + within).astype(np.int32))],
                    names=["high", "low", "part", "doc_id", "version", "start"],
                )

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From windows in order: those whose first document is another one, and the first ones of each part.

        Only the latter, which other parts may still precede, keep a part.
        """
        last, first_id = None, 0
        for batch in batches:
            if not len(batch):
                continue
            part, high, low, ids = (batch[c].to_numpy() for c in ("part", "high", "low", "doc_id"))
            new = (part[1:] != part[:-1]) | (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            new = np.concatenate(([(part[0], high[0], low[0]) != last], new))
            at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
            firsts = np.where(at >= 0, ids[at], first_id)
            last, first_id = (part[-1], high[-1], low[-1]), firsts[-1]
            gone = ids > firsts
            part = np.where(gone, 0, part)
            found = pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array(batch[c].to_numpy(), mask=gone) for c in ("high", "low")),
                 batch["doc_id"], batch["version"], batch["start"]],
                names=["part", "high", "low", "doc_id", "version", "start"],
            )
            yield found.filter(pa.array(gone | (part > 0)))

    window_row = "high long, low long, part int, doc_id long, version long, start int"
    windows = runs.repartition("bucket", "part").mapInArrow(unpack, window_row)
    order = ("part", "high", "low", "doc_id")
    found_row = "part int, high long, low long, doc_id long, version long, start int"
    windows.sortWithinPartitions(*order).mapInArrow(later, found_row).write.parquet(path + "/repeated")
    found = spark.read.parquet(path + "/repeated")
    # the first windows of all parts of a bucket meet as one part
    firsts = found.where("part > 0").withColumn("part", F.lit(0)).repartition("high", "low")
    repeated = found.where("part = 0").union(firsts.sortWithinPartitions(*order).mapInArrow(later, found_row))
    removed = repeated.groupBy(F.col("doc_id").alias("removed_id"), F.col("version").alias("removed_version")).agg(
        F.collect_list("start").alias("starts")
    )

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def without(column: pa.Array, starts: pa.Array) -> pa.Array:
        kept_texts, n_words, n_removed = [], [], []
        for text, own in zip(column, starts):
            text = text.as_py() or ""
            words, gone = text.encode().split(), 0
            n_words.append(len(words))
            if own.is_valid:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                places = np.unique(own.values.to_numpy())
                edges[places] += 1
                np.add.at(edges, places + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
                gone = len(words) - int(keep.sum())
                words = [w for w, k in zip(words, keep) if k]
            n_removed.append(gone)
            kept_texts.append(b" ".join(words).decode() if join_kept or gone else text)
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    same = (docs["doc_id"] == removed["removed_id"]) & (F.xxhash64(docs["text"]) == removed["removed_version"])
    joined = docs.join(removed, same, "left")
    result = joined.select(*(docs[c] for c in others), without(docs["text"], removed["starts"]).alias("passage_result"))
    return result.select(*others, "passage_result.*")
