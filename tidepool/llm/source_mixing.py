"""Mix sources of documents in given proportions and deal them out to shards.

Each source gets a target number of words.  Its documents stand in a line in
seeded random order, and the mix takes the line's beginning up to the target,
going round again where the target exceeds the source.  The line is cut into
blocks of about equal size.

A splitting tree deals the blocks to shards: the root holds every line's exact
number of blocks, and each node draws from the multivariate hypergeometric
distribution how many of each line go to its left half.  So every shard is a
fair draw from the whole mix and no block is lost or dealt twice.  The draw at a
node depends on the seed and the node alone, hence each shard finds its own
blocks by walking down from the root, without waiting for another.  Shards are
then shuffled one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import with_running_total
from tidepool.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
LONG_SHARE = 100  # a document with over 1/100 of its source's words is long


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float, most_copies: int) -> list[float]:
    """Words to take of each source: a part of ``share`` times all words by weight.

    No target exceeds ``most_copies`` times its source; what is above goes to
    the others by weight.
    """
    limits = [float(most_copies * size) for size in sizes]
    rest = min(share * sum(sizes), sum(limits))
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] >= limits[i]]
        for i in full or open_:
            out[i] = limits[i] if full else level * weights[i]
        if not full:
            break
        rest -= sum(limits[i] for i in full)
        open_ -= set(full)
    return out


def shard_blocks(blocks: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that a shard gets of each line.

    ``blocks`` has each line's number of blocks.  Over all shards, a line's
    ranges follow one another and cover it; shards get equally many blocks, give
    or take one.
    """
    total = int(blocks.sum())
    first, here = np.zeros(len(blocks), dtype=np.int64), blocks.astype(np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(here, total * middle // shards - total * low // shards, method="marginals")
        if shard < middle:
            here, high = left, middle
        else:
            first, here, low = first + left, here - left, middle
    return first, here


def _text_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _copies(target: Column, line_words: Column, most_copies: int) -> Column:
    """How often a document's middle lies before the target, on a line that repeats."""
    middle = F.col("line_end") - F.col("size") / 2
    rounds = F.ceil((target - middle) / F.nullif(line_words, F.lit(0)))
    return F.coalesce(F.greatest(F.lit(0), F.least(F.lit(most_copies), rounds)), F.lit(0)).cast("int")


def _corrections(missing: float, candidates: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(row, +1 or -1) of documents to add or take out so that few words are missing.

    Candidates are (row, words), with negative words for a document that could be taken out.
    """
    out, left = [], dict(candidates)
    while left:
        row = min(left, key=lambda r: (abs(missing - left[r]), r))
        if abs(missing - left[row]) >= abs(missing):
            break
        missing -= left[row]
        out.append((row, 1 if left.pop(row) > 0 else -1))
    return out


def plan_mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 0,
    block_words: int = 1 << 16,
    shard_words: int = 1 << 24,
) -> DataFrame:
    """Which documents the mix takes, and the shard of each copy.

    The mix has ``share`` times the words of all documents.  Sources in code
    point order, null last, have the ``weights``, repeated as needed; a source is
    taken ``most_copies`` times at most, and so is each document.

    ``docs`` has doc_id, source and text; other columns are ignored.  Words are
    runs of other characters than ASCII white space in whole texts, however
    long.  One row per document and copy, with doc_id, row (a number of the
    document's row), text_key, size, source_size, target (of its source), shard
    and draw (its order in the shard).  A document that is not taken has one row
    without a shard, as have null, empty and blank texts.  Rows that repeat an id or text are
    separate documents, and an empty table gives no rows.  The same table gives the same mix
    each time.  The driver and each task hold a few numbers for each source, and nothing
    else grows with the table there.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", F.col("source").cast("string"), _text_key().alias("text_key"), size.alias("size"))
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))  # a few numbers a document

    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r["size"] for r in sources]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most_copies)
    recipe = spark.createDataFrame(
        [(r["source"], i, r["size"], t) for i, (r, t) in enumerate(zip(sources, targets))],
        "name string, number int, source_size long, target double",
    )
    # Long documents have a line of their own; the short ones then make up for what the long ones miss.
    short = F.col("size") * LONG_SHARE <= F.col("source_size")
    lined = rows.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    lined = lined.withColumns({"line": 2 * F.col("number") + short.cast("int"), "place": F.xxhash64(F.lit(seed), "text_key")})
    lined = cut_lineage(with_running_total(lined, ["line"], ["place", "row"], "size", "line_end"))

    words = np.zeros(2 * len(sources), dtype=np.int64)
    for r in lined.groupBy("line").agg(F.sum("size").alias("n")).collect():
        words[r["line"]] = r["n"]
    goals = np.zeros(len(words))
    goals[::2] = np.array(targets) * words[::2] / np.maximum(sizes, 1)
    taken = _taken(lined, words, goals, most_copies)
    goals[1::2] = np.clip(np.array(targets) - taken[::2], 0, most_copies * words[1::2])
    taken = _taken(lined, words, goals, most_copies)
    chosen = _near_target(_with_copies(lined, words, goals, most_copies), np.array(targets) - taken[::2] - taken[1::2], most_copies)
    return _dealt(chosen, words, goals, seed, block_words, shard_words)


def _with_copies(lined: DataFrame, words: np.ndarray, goals: np.ndarray, most_copies: int) -> DataFrame:
    table = [(i, int(n), float(goal)) for i, (n, goal) in enumerate(zip(words, goals))]
    lines = lined.sparkSession.createDataFrame(table, "line int, line_words long, goal double")
    return lined.join(F.broadcast(lines), "line").withColumn("copies", _copies(F.col("goal"), F.col("line_words"), most_copies))


def _taken(lined: DataFrame, words: np.ndarray, goals: np.ndarray, most_copies: int) -> np.ndarray:
    out = np.zeros(len(words))
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    for r in _with_copies(lined, words, goals, most_copies).groupBy("line").agg(taken).collect():
        out[r["line"]] = r["taken"]
    return out


def _near_target(chosen: DataFrame, missing: np.ndarray, most_copies: int) -> DataFrame:
    """Add or take out single documents where a source's last document overshot or fell short of its target.

    Of each source and power of two, one document may be added and one taken out.
    """
    ways = F.array(F.when(F.col("copies") < most_copies, F.col("size")), F.when(F.col("copies") > 0, -F.col("size")))
    options = chosen.where("size > 0").select("number", "place", "row", F.explode(ways).alias("words")).where("words is not null")
    options = options.groupBy("number", F.signum("words"), F.floor(F.log2(F.abs("words"))))
    found: dict[int, list] = {}
    for r in options.agg(F.min(F.struct("place", "row", "words")).alias("first"), F.first("number").alias("source")).collect():
        found.setdefault(r["source"], []).append((r["first"]["row"], r["first"]["words"]))
    changes = [change for source, options in sorted(found.items()) for change in _corrections(missing[source], sorted(options))]
    table = chosen.sparkSession.createDataFrame(changes, "row long, change int")
    return chosen.join(F.broadcast(table), "row", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))


def _dealt(chosen: DataFrame, words: np.ndarray, goals: np.ndarray, seed: int, block_words: int, shard_words: int) -> DataFrame:
    """A row per copy with its shard, by way of its line's permuted blocks."""
    spark = chosen.sparkSession
    blocks = np.maximum(1, np.ceil(goals / block_words)).astype(np.int64)
    shards = max(1, math.ceil(goals.sum() / shard_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_blocks(blocks, int(shard), shards, seed)
                lines = np.flatnonzero(n)
                yield pd.DataFrame({"line": lines, "first": first[lines], "last": (first + n)[lines] - 1, "shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "line int, first long, last long, shard long")
    dealt = dealt.select("line", F.explode(F.sequence("first", "last")).alias("slot"), "shard")

    steps = []  # slot = (block * factor + shift) % blocks visits every slot once, as the factor has no divisor in common
    for line, n in enumerate(blocks.tolist()):
        rng = np.random.default_rng([seed, line])
        factor = next(f for f in iter(lambda: int(rng.integers(1, n + 1)), None) if math.gcd(f, n) == 1)
        steps.append((line, n, factor, int(rng.integers(n))))
    table = spark.createDataFrame(steps, "line int, blocks long, factor long, shift long")
    chosen = chosen.join(F.broadcast(table), "line")
    each = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    copies = chosen.select("*", F.explode_outer(each).alias("copy"))
    start = F.col("line_end") - F.col("size") + F.col("copy") * F.col("line_words")
    block = F.least(F.floor(start / block_words), F.col("blocks") - 1)
    taken = F.col("copy").isNotNull()
    copies = copies.withColumn("slot", F.when(taken, (block * F.col("factor") + F.col("shift")) % F.col("blocks")))
    draw = F.when(taken, F.xxhash64(F.lit(seed), "copy", "text_key"))
    return copies.join(dealt, ["line", "slot"], "left").select(
        "doc_id", "row", "text_key", "size", "source_size", "target", "shard", draw.alias("draw")
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` as planned, shard by shard, each in random order.

    All columns of ``docs`` and mix_shard, which replaces a column of that name.
    Where rows are equal in doc_id, source and text, other columns come from any one of them.
    """
    columns = [c for c in docs.columns if c != "mix_shard"]
    texts = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("id"), _text_key().alias("key")).dropDuplicates(["id", "key"])
    drawn = plan.where("shard is not null").select("doc_id", "text_key", "shard", "draw")
    mixed = drawn.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    return mixed.repartition("shard").sortWithinPartitions("shard", "draw").select("row.*", F.col("shard").alias("mix_shard"))
