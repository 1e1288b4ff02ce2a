"""A document quality classifier: gradient-boosted trees over text statistics.

Trees are grown on histograms of binned features and stored as flat arrays, so
a batch of documents walks all trees with array lookups.  Only a bounded sample
of labelled documents is gathered for the fit; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_stats import text_stats
from tidepool.llm.words import slices
from tidepool.session import bound_batches

MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7
BINS = 64


def features(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    s = {k: v.astype(np.float64) for k, v in text_stats(texts).items()}
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    lines = s["newlines"] + 1
    columns = [
        np.log1p(s["n_words"]),
        s["word_chars"] / words,
        s["n_symbols"] / words,
        s["n_repeat_words"] / words,
        s["n_dup_lines"] / lines,
        np.log1p(s["n_words"] / lines),
        s["spaces"] / chars,
        *(s[k] / chars for k in ("upper", "lower", "digits", "marks", "stops", "brackets", "non_ascii")),
    ]
    return np.column_stack(columns)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: node i has children 2i+1 and 2i+2."""

    edges: np.ndarray  # features x (bins - 1): upper limits of the bins
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes: bins above it go right
    leaf: np.ndarray  # trees x leaves
    prior: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.binned(x)
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        inner = self.feature.shape[1]
        while len(trees) and len(x) and node[0, 0] < inner:
            right = np.take_along_axis(bins, self.feature[trees, node], axis=1) > self.limit[trees, node]
            node = 2 * node + 1 + right
        margin = self.prior + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit_trees(
    x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 5.0
) -> BoostedTrees:
    """Fit on rows ``x`` with labels 0 and 1; without rows every score is 0.5."""
    n, width = x.shape
    inner = 2**depth - 1
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(x, cuts, axis=0).T if n else np.zeros((width, BINS - 1))
    share = (y.sum() + 1) / (n + 2)
    prior = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), dtype=np.int64)
    limit = np.full((trees, inner), BINS, dtype=np.int64)
    leaf = np.zeros((trees, inner + 1))
    model = BoostedTrees(edges, feature, limit, leaf, prior)
    if not n:
        return model
    bins = model.binned(x)
    slots = bins + np.arange(width) * BINS
    margin = np.full(n, prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * BINS) + slots).ravel()
            shape = (count, width, BINS)
            g, h = (
                np.bincount(cell, np.repeat(v, width), minlength=count * width * BINS).reshape(shape).cumsum(axis=2)
                for v in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            feature[t, first : first + count] = best // BINS
            limit[t, first : first + count] = np.where(useful, best % BINS, BINS)
            node = 2 * node + 1 + (bins[np.arange(n), feature[t, node]] > limit[t, node])
        place = node - inner
        leaf[t] = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, bend, inner + 1) + ridge)
        margin += leaf[t][place]
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents, those with the smallest id hashes.

    ``labels`` has doc_id and quality.  Rows whose quality is not 0 or 1, and
    documents with contradicting labels, are left out.
    """
    bound_batches(docs.sparkSession)
    one = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
    one = one.agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
    picked = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                rows = features(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(list(rows), pa.list_(pa.float64()))],
                    names=["quality", "x"],
                )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select(F.col("quality").cast("int"), "text")
        .mapInArrow(measure, "quality int, x array<double>")
        .toArrow()
    )
    width = features(pa.array([""])).shape[1]
    x = np.array(rows["x"].to_pylist(), dtype=np.float64).reshape(-1, width)
    y = rows["quality"].to_numpy().astype(np.float64)
    order = np.lexsort((*x.T, y))  # the fit does not depend on how rows arrived
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: BoostedTrees, *, keep_score: float = KEEP_SCORE) -> DataFrame:
    """All columns of ``docs`` with score (0 to 1) and predicted (1 from ``keep_score`` on).

    The score looks at the text alone; null and empty texts get one too.
    Columns already named score or predicted are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(features(part)) for _, part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    scored = docs.withColumn("score", score(F.coalesce(F.col("text"), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= keep_score).cast("int"))
