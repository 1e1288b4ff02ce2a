"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles have one global order, very frequent ones last.  Two similar documents
must share the first few shingles of their sets, their prefixes; a prefix that
is longer by k - 1 shingles must share k of them.  Each document picks the k
with the least estimated cost for its own prefix: frequent shingles in it make
a longer prefix with more required matches cheaper than many candidates.

Documents that share a prefix shingle meet in the group of the smallest
signature among them, so a document visits a few groups and not one for each
shingle.  As a pair shares at least k shingles, each side may stay away from
groups that account for less than half of k, which spares it the groups of
passing resemblances.  A group compares its members block by block and returns only links
that join parts not joined before, never all its pairs.  The components of these
links are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import component_roots
from tidepool.llm.words import mix, shingle_sets, slices
from tidepool.session import bound_batches, scratch_path

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT_SHARE = 200  # a shingle in one of so many documents is frequent
BLOCK_SHINGLES = 1 << 21  # shingles that one comparison task holds at most, on average
MATCH_PART = 20  # one more match is required for so many shingles
LENGTHEN = (1, 2, 4)  # times that number, to choose from
CHECK_COST = 0.2  # of comparing one shingle of a candidate, in units of reading one posting


def signature(shingles: np.ndarray) -> int:
    """A signed 64-bit number for a whole set."""
    total = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def least_matches(n):
    """Prefix shingles that a set of ``n`` shares with any similar set, at least."""
    return 1 + n // MATCH_PART


def least_matches_column(n: Column) -> Column:
    return 1 + F.floor(n / MATCH_PART)


def prefix(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a sorted set and how many of its shingles a similar set shares.

    ``frequent`` (sorted) and ``counts`` give the shingles that come last, and
    how many documents have them.
    """
    n = len(shingles)
    weight = np.ones(n, dtype=np.int64)
    if len(frequent) and n:
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        known = frequent[at] == shingles
        weight[known] = counts[at[known]]
        order = np.lexsort((shingles, weight))
        shingles, weight = shingles[order], weight[order]
    overlap = -(-percent * n // 100)
    read, others = np.cumsum(weight), np.cumsum(weight - 1)

    def cost(k: int) -> tuple[float, int]:
        end = n - overlap + k - 1
        return read[end] + CHECK_COST * n * others[end] / k, k

    best = min({min(k * least_matches(n), overlap) for k in LENGTHEN}, key=cost)
    return shingles[: n - overlap + best], best


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least one of FREQUENT_SHARE documents, and in how many.

    Each slice of texts names those that stand out in it.  Their number depends
    on the length of documents and FREQUENT_SHARE, not on how many documents
    there are.
    """

    def stand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                found = np.concatenate([*shingle_sets(texts, words), np.zeros(0, dtype=np.uint64)])
                found, counts = np.unique(found, return_counts=True)
                often = counts >= max(3, len(texts) // (2 * FREQUENT_SHARE))
                yield pa.RecordBatch.from_pydict({"shingle": found[often].view(np.int64), "n": counts[often]})

    seen = docs.select("text").mapInArrow(stand_out, "shingle long, n long")
    least = docs.count() / FREQUENT_SHARE
    rows = seen.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(least, 3)).toArrow()
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["n"].to_numpy()[order]


class _Index:
    """Which rows have a number, for many sorted number sets."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        numbers, self.number_of = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(self.number_of, kind="stable")
        self.rows = np.repeat(np.arange(len(sets)), sizes)[order]
        self.starts = np.searchsorted(self.number_of[order], np.arange(len(numbers) + 1))
        self.n = len(sets)

    def shared(self, row: int) -> np.ndarray:
        """How many numbers each row has in common with ``row``."""
        own = self.number_of[self.bounds[row] : self.bounds[row + 1]]
        sizes = self.starts[own + 1] - self.starts[own]
        shift = np.repeat(self.starts[own] - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.rows[shift + np.arange(len(shift))], minlength=self.n)


def joining_links(
    sets: list[np.ndarray], prefixes: list[np.ndarray], needs: np.ndarray, sides: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links between similar sets that join two parts not joined before.

    With two values in ``sides`` only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    across = sides.min() != sides.max()
    heads, whole = _Index(prefixes), _Index(sets)
    part = np.arange(len(sets))
    links = []
    for row in range(len(sets)):
        if across and sides[row] != sides.min():
            continue
        near = (heads.shared(row) >= np.minimum(needs, needs[row])) & (part != part[row])
        near &= (100 * sizes >= percent * sizes[row]) & (percent * sizes <= 100 * sizes[row])
        if across:
            near &= sides != sides[row]
        if not near.any():
            continue
        common = whole.shared(row)
        linked = near & (100 * common >= percent * (sizes + sizes[row] - common))
        for other in np.unique(part[linked], return_index=True)[1]:
            other = np.flatnonzero(linked)[other]
            links.append((row, int(other)))
            part[part == part[other]] = part[row]
    return links


def near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct ``words``-word shingles
    (A-Z as a-z; a shorter text is one shingle) have a Jaccard similarity of at
    least ``percent`` in a hundred.  ``component_id`` is the smallest doc_id that
    links lead to.  Null, empty and blank texts have no shingles and no links.
    Rows that repeat a doc_id each get a row.  Rows with a null doc_id are
    returned with a null component_id and link nothing.  Sets are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent, counts = frequent_shingles(docs, words)
    order = spark.sparkContext.broadcast((frequent, counts))

    @F.arrow_udf("struct<n:bigint,signature:bigint,rare:array<bigint>,frequent:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, signs, rare, common = [], [], [], []
        for _, part in slices(texts):
            for own in shingle_sets(part, words):
                sizes.append(len(own))
                signs.append(signature(own) if len(own) else None)
                head = prefix(own, *order.value, percent)[0] if len(own) else own
                often = np.isin(head, order.value[0])
                rare.append(head[~often].view(np.int64))
                common.append(head[often].view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(signs, pa.int64()),
             pa.array(rare, pa.list_(pa.int64())), pa.array(common, pa.list_(pa.int64()))],
            names=["n", "signature", "rare", "frequent"],
        )

    docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*").write.parquet(path + "/sets")
    sets = spark.read.parquet(path + "/sets")
    known = sets.where("signature is not null and doc_id is not null")

    # the smallest signature with a prefix shingle is the place to meet, if there is another one
    alike = Window.partitionBy("shingle")
    rare = known.select("signature", "n", F.explode("rare").alias("shingle")).select(
        "signature", "n", F.min("signature").over(alike).alias("place"), F.max("signature").over(alike).alias("last")
    )
    # copies of a set count once, or the frequent shingles of a text with many copies would flood the join
    frequent_ones = known.select("signature", "n", F.explode("frequent").alias("shingle")).distinct()
    places = frequent_ones.groupBy("shingle").agg(F.min("signature").alias("place"), F.max("signature").alias("last"))
    # as few rows as there are frequent shingles
    often = frequent_ones.join(F.broadcast(places), "shingle").select("signature", "n", "place", "last")
    spared = F.floor((least_matches_column(F.ceil(F.col("n") * percent / 100)) - 1) / 2)
    by_weight = Window.partitionBy("signature").orderBy("shingles", "place")
    visits = (
        rare.union(often)
        .where("place <> last")
        .groupBy("signature", "n", "place")
        .agg(F.count(F.lit(1)).alias("shingles"))
        .withColumn("so_far", F.sum("shingles").over(by_weight))
        .where(F.col("so_far") > spared)
        .select("signature", "n", "place")
    )
    visits.write.parquet(path + "/visits")
    visits = spark.read.parquet(path + "/visits")
    blocks = (
        visits.groupBy("place")
        .agg(F.count(F.lit(1)).alias("members"), F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
        .where("members > 1")
        .select("place", "blocks")
    )
    first = known.groupBy("signature").agg(F.min("doc_id").alias("first_id"))
    first.write.parquet(path + "/first")
    first = spark.read.parquet(path + "/first")
    tasks = (
        visits.join(blocks, "place")
        .groupBy("signature")
        .agg(F.collect_list(F.struct("place", "blocks")).alias("visits"))
        .join(first, "signature")
    )
    own_block = F.pmod(F.col("signature"), F.col("visit.blocks"))
    members = (
        docs.join(tasks, F.col("doc_id") == F.col("first_id"))
        .select("signature", "text", F.explode("visits").alias("visit"))
        .select("signature", "text", "visit.place", own_block.alias("block"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("visit.blocks") - 1)).alias("other"))
        .select("signature", "text", "place", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def link(group: pa.Table) -> pa.Table:
        own = [s for _, part in slices(group["text"].combine_chunks()) for s in shingle_sets(part, words)]
        signs = group["signature"].to_numpy()
        real = {signs[i]: i for i, s in enumerate(own) if len(s) and signature(s) == signs[i]}
        rows = list(real.values())
        links = []
        if len(rows) > 1:
            heads = [prefix(own[i], *order.value, percent) for i in rows]
            links = joining_links([own[i] for i in rows], [h for h, _ in heads], np.array([k for _, k in heads]),
                                  group["block"].to_numpy()[rows], percent)
        ends = np.array([(signs[rows[a]], signs[rows[b]]) for a, b in links], dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    members.groupBy("place", "low", "high").applyInArrow(link, "a long, b long").write.parquet(path + "/links")
    roots = component_roots(spark.read.parquet(path + "/links"))
    # the smallest doc_id of each component, then of each set in it
    joined = first.join(roots.withColumnRenamed("node", "signature"), "signature", "left")
    joined = joined.withColumn("root", F.coalesce("root", "signature"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined.join(smallest, "root").select("signature", "component_id").write.parquet(path + "/components")
    components = spark.read.parquet(path + "/components")
    # rows without a set join nothing; a key of their own keeps them from one task
    key = F.coalesce("signature", F.xxhash64("doc_id"))
    return (
        sets.withColumn("key", key)
        .join(components.withColumnRenamed("signature", "key"), "key", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("signature").isNull(), F.col("doc_id"))
            .when(F.col("doc_id").isNotNull(), F.col("component_id"))
            .alias("component_id"),
        )
    )
