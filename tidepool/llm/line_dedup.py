"""Reversible removal of lines that many documents share.

A :class:`LineIndex` keeps an exact reference table, one signed row for each
line and document that was inserted or deleted, and sharded cuckoo filters over
the lines that are common just now.  The filters tell the few candidate lines
of a document from the rest, so only candidates are looked up in the exact
counts.  The number of shards grows with the common lines, and a line meets the
filter of its shard in one task.  Deleting documents takes their references and, where a line is no
longer common, its fingerprint back out; lines removed before then return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import SPACES
from tidepool.session import bound_batches, scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 1 << 14  # common lines in a filter, on average at most
PART_REFERENCES = 1 << 18  # references that one task looks up, about
SLOTS = 4  # fingerprints in a bucket
MOST_MOVES = 200


class CuckooFilter:
    """16-bit fingerprints in buckets of four; supports insert, delete and lookup.

    A key is an unsigned 64-bit number.  When an insert finds no room, another
    table of twice the size is opened for what follows.
    """

    def __init__(self, buckets: int = 256, tables: list[np.ndarray] | None = None):
        self.tables = [np.zeros((buckets, SLOTS), dtype=np.uint16)] if tables is None else tables

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (keys & np.uint64(buckets - 1)).astype(np.int64)
        return mark, first, first ^ CuckooFilter._turn(mark, buckets)

    @staticmethod
    def _turn(mark, buckets: int):
        return (np.asarray(mark, dtype=np.int64) * 0x5BD1E995) & (buckets - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            mark, a, b = self._places(keys, len(table))
            found |= (table[a] == mark[:, None]).any(axis=1) | (table[b] == mark[:, None]).any(axis=1)
        return found

    def insert(self, key: int) -> None:
        table = self.tables[-1]
        mark, a, b = (x[0] for x in self._places(np.array([key], dtype=np.uint64), len(table)))
        before = table.copy() if (table[a] != 0).all() and (table[b] != 0).all() else None
        place = int(a)
        for move in range(MOST_MOVES):
            for bucket in (place, int(b)) if move == 0 else (place,):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    return
            slot = move % SLOTS
            mark, table[place, slot] = table[place, slot], mark
            place ^= int(self._turn(mark, len(table)))
        table[:] = before
        self.tables.append(np.zeros((2 * len(table), SLOTS), dtype=np.uint16))
        self.insert(key)

    def delete(self, key: int) -> None:
        """Take a key out again that was inserted.

        If several tables hold its fingerprint, one of them may belong to
        another key, so all stay: the filter may name a key too many, never one too few.
        """
        held = []
        for table in self.tables:
            mark, a, b = (x[0] for x in self._places(np.array([key], dtype=np.uint64), len(table)))
            places = [(table, bucket, slot) for bucket in (a, b) for slot in np.flatnonzero(table[bucket] == mark)]
            held += places[:1]
        if len(held) == 1:
            table, bucket, slot = held[0]
            table[bucket, slot] = 0

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @classmethod
    def from_bytes(cls, tables: list[bytes]) -> CuckooFilter:
        return cls(tables=[np.frombuffer(t, dtype=np.uint16).reshape(-1, SLOTS).copy() for t in tables])


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit key of a line without outer white space and with A-Z as a-z; None if short."""
    if len(line) < min_chars:
        return None
    line = line.strip(SPACES).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _number(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype=">u8")[::2].astype(np.uint64)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


class LineIndex:
    """Line references and filters in a folder; each change returns a new index."""

    def __init__(self, spark: SparkSession, references: list[str], state: str | None, *, min_chars: int,
                 min_documents: int, shards: int = 1):
        self.spark, self.references, self.state, self.shards = spark, references, state, shards
        self.min_chars, self.min_documents = min_chars, min_documents

    @classmethod
    def empty(cls, spark: SparkSession, *, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS):
        return cls(spark, [], None, min_chars=min_chars, min_documents=min_documents)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Count the lines of ``docs`` (doc_id, text), which were not in the index."""
        return self._change(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Take back documents with the same doc_id and text as were inserted."""
        return self._change(docs, -1)

    def common(self) -> DataFrame:
        """Lines found in enough documents: key, documents, keep_id (the largest doc_id)."""
        schema = "key binary, documents long, keep_id long"
        return self.spark.read.parquet(self.state + "/common") if self.state else self.spark.createDataFrame([], schema)

    def _count(self, references: list[str]) -> DataFrame:
        held = (
            self.spark.read.parquet(*references)
            .groupBy("key", "doc_id")
            .agg(F.sum("change").alias("times"))
            .where("times > 0")
        )
        return (
            held.groupBy("key")
            .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keep_id"))
            .where(F.col("documents") >= self.min_documents)
        )

    def _change(self, docs: DataFrame, sign: int) -> LineIndex:
        least = self.min_chars

        @F.arrow_udf("array<binary>")
        def keys(texts: pa.Array) -> pa.Array:
            out = []
            for text in texts.to_pylist():
                found = {line_key(line, least) for line in (text or "").encode().split(b"\n")}
                out.append(list(found - {None}))
            return pa.array(out, pa.list_(pa.binary()))

        path = scratch_path(self.spark, "line-index")
        docs.select(
            F.col("doc_id").cast("long"), F.explode(keys("text")).alias("key"), F.lit(sign).alias("change")
        ).write.parquet(path + "/references")
        references = [*self.references, path + "/references"]

        self._count(references).write.parquet(path + "/common")
        now = self.spark.read.parquet(path + "/common").select("key", F.lit(1).alias("is"))
        was = self.common().select("key", F.lit(1).alias("was"))
        shards, lines = self.shards, now.count()
        while lines > shards * SHARD_LINES:
            shards *= 2
        turned = now.join(was, "key", "full").where("is is null or was is null").select(
            _shard(shards), "key", F.col("is").isNotNull().alias("add")
        )
        schema = "shard int, tables array<binary>"
        if self.state and shards == self.shards:
            stored = self.spark.read.parquet(self.state + "/filters")
        else:  # more shards are filled anew
            stored = self.spark.createDataFrame([], schema)
            turned = now.select(_shard(shards), "key", F.lit(True).alias("add"))

        def update(changed: pa.Table, old: pa.Table) -> pa.Table:
            tables = old["tables"].to_pylist()
            shard = (changed if len(changed) else old)["shard"][0].as_py()
            filter_ = CuckooFilter.from_bytes(tables[0]) if tables else CuckooFilter()
            for batch in changed.to_batches(10_000):
                for key, add in zip(_number(batch["key"].to_pylist()), batch["add"].to_pylist()):
                    (filter_.insert if add else filter_.delete)(int(key))
            return pa.table({"shard": pa.array([shard], pa.int32()),
                             "tables": pa.array([filter_.to_bytes()], pa.list_(pa.binary()))})

        turned.groupBy("shard").cogroup(stored.groupBy("shard")).applyInArrow(update, schema).write.parquet(
            path + "/filters"
        )
        return LineIndex(self.spark, references, path, min_chars=least,
                         min_documents=self.min_documents, shards=shards)

    def _candidates(self) -> DataFrame:
        """References that the filters hold possible.

        A shard's references are looked up in parts, more of them where very
        common lines make a shard large; its filter goes to each part.
        """
        references = self.spark.read.parquet(*self.references).where("change > 0").select("key", "doc_id")
        usual = references.count() / self.shards
        # a row per shard
        parts = self.common().groupBy(_shard(self.shards)).agg(
            F.ceil((F.sum("documents") + usual) / PART_REFERENCES).cast("int").alias("parts")
        )
        asked = references.withColumn("shard", _shard(self.shards)).join(F.broadcast(parts), "shard").select(
            "shard", F.pmod(F.xxhash64("key", "doc_id"), "parts").cast("int").alias("part"), "key", "doc_id",
            F.lit(None).cast("array<binary>").alias("tables"),
        )
        filters = self.spark.read.parquet(self.state + "/filters").join(F.broadcast(parts), "shard").select(
            "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.lit(None).cast("binary").alias("key"), F.lit(None).cast("long").alias("doc_id"), "tables",
        )

        def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """From references in order of their shards, each shard after its filter."""
            filter_ = None
            for batch in batches:
                starts = np.flatnonzero(batch["tables"].is_valid().to_numpy(zero_copy_only=False))
                for a, b in zip([0, *starts], [*starts, len(batch)]):
                    rows = batch.slice(a, b - a)
                    if len(rows) and rows["tables"][0].is_valid:
                        filter_, rows = CuckooFilter.from_bytes(rows["tables"][0].as_py()), rows.slice(1)
                    if len(rows):
                        found = filter_.contains(_number(rows["key"].to_pylist()))
                        yield rows.select(["key", "doc_id"]).filter(pa.array(found))

        ordered = asked.union(filters).repartition("shard", "part").sortWithinPartitions("shard", F.isnull("tables"))
        return ordered.mapInArrow(possible, "key binary, doc_id long")

    def clean(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs``, which the index holds, without common lines; n_lines and n_dropped.

        A common line stays in the largest doc_id that has it.  Null and empty
        texts are one empty line, and a text that loses all lines is empty.
        Rows with one doc_id are judged as one document.
        """
        drops = (
            self._candidates()
            .join(self.common(), "key")
            .where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .groupBy(F.col("doc_id").alias("drop_id"))
            .agg(F.collect_set("key").alias("drop_keys"))
        )
        least = self.min_chars

        @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
        def without(texts: pa.Array, drop_keys: pa.Array) -> pa.Array:
            out = []
            for text, drop in zip(texts, drop_keys):
                text, drop = text.as_py() or "", drop.as_py()
                n, dropped = text.count("\n") + 1, 0
                if drop:
                    drop = set(drop)
                    lines = text.encode().split(b"\n")
                    kept = [line for line in lines if line_key(line, least) not in drop]
                    text, dropped = b"\n".join(kept).decode(), len(lines) - len(kept)
                out.append({"text": text, "n_lines": n, "n_dropped": dropped})
            return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

        others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
        joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["drop_id"]), "left")
        cleaned = joined.select(*(docs[c] for c in others), without(docs["text"], drops["drop_keys"]).alias("line_result"))
        return cleaned.select(*others, "line_result.*")


def drop_common_lines(docs: DataFrame, *, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Index all documents and clean them; see :meth:`LineIndex.clean`."""
    bound_batches(docs.sparkSession)
    index = LineIndex.empty(docs.sparkSession, min_chars=min_chars, min_documents=min_documents)
    return index.insert(docs).clean(docs)
