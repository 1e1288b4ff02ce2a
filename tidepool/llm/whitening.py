"""Whiten embeddings: project them on their main directions, each scaled to variance 1.

Entries become whole numbers, 1024 to the unit, so that means are exact.  Each
task reduces its centred rows to a small triangular matrix, block by block, with
QR factorisations, and triangles are reduced together in the same way.  The last
one has the covariance of all rows; its singular values and vectors give the
directions.  Rows are never squared, which would halve the digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tidepool.llm.bidiagonal import principal_directions

UNIT = 1024
ORIGIN = 100_000  # the whole number of an entry of 0
LARGEST = 2.0**40  # a vector with an entry beyond it is no more usable than one with an infinite entry
MERGING_TASKS = 64
ROWS_AT_ONCE = 4096


def _usable(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have a usable vector, and their vectors as whole numbers.

    ``width`` is at least that of the longest vector; shorter ones end in zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null as NaN
    owner = np.repeat(np.arange(len(vectors)), lengths)
    good = np.bincount(owner, ~(np.abs(entries) < LARGEST), len(vectors)) == 0
    good &= vectors.is_valid().to_numpy(zero_copy_only=False)
    place = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x = np.zeros((len(vectors), int(lengths.max(initial=0)) if width is None else width))
    kept = good[owner]
    x[owner[kept], place[kept]] = entries[kept]
    return np.flatnonzero(good), np.floor(UNIT * x[good]).astype(np.int64) + ORIGIN


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of usable vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, dtype=np.int64)
        for batch in _parts(batches):
            good, x = _usable(batch.column(0))
            width = max(len(total), x.shape[1])
            sums = np.pad(x.sum(axis=0), (0, width - x.shape[1]), constant_values=len(good) * ORIGIN)
            total = np.pad(total, (0, width - len(total)), constant_values=n * ORIGIN) + sums
            n += len(good)
        columns = [np.arange(len(total) + 1), np.concatenate(([n], total)), np.full(len(total) + 1, n)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["place", "total", "n"])

    rows = vectors.mapInArrow(add, "place long, total long, n long").groupBy("place")
    found = {r["place"]: r for r in rows.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()}  # a row per dimension
    n = found[0]["total"] if found else 0
    # tasks without a dimension saw only vectors that end before it
    return n, [found[i]["total"] + (n - found[i]["n"]) * ORIGIN for i in range(1, len(found))] if n else []


def _triangle(rows: Iterator[np.ndarray], width: int) -> np.ndarray:
    """A triangular matrix R with R'R = X'X for all rows X, taken a block at a time."""
    r = np.zeros((0, width))
    for block in rows:
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
    return r


def _as_batch(r: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["r"])


@dataclass(frozen=True)
class Whitening:
    """What was learned from n vectors: sums, unit directions as columns, their variances and that of all dimensions."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def _deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n times the distance of every entry from its mean, exact, and that distance."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], dtype=np.int64).reshape(-1, 2).T
        return self.n * (x - whole) - rest, (x - whole) - rest / self.n

    def whiten(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The usable rows, their exact deviations and their whitened vectors."""
        rows, x = _usable(vectors, len(self.sums))
        exact, centred = self._deviations(x)
        return rows, exact, centred @ self.directions / np.sqrt(self.variances)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """The rows with a usable vector, with all columns, deviation and whitened.

        whitened has an entry for each direction.  deviation is the sum over
        dimensions of (n * x - sum)^2, exact, and null where it exceeds a long.
        Columns already named so are replaced.
        """
        added = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
        df = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in ("deviation", "whitened")])
        place = df.columns.index(column)
        if not self.n:
            return df.limit(0).withColumns({f.name: F.lit(None).cast(f.dataType) for f in added})

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _parts(batches):
                rows, exact, white = self.whiten(batch.column(place))
                fits = (exact.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((exact**2).sum(axis=1), mask=~fits)
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, deviation, pa.array(list(white), pa.list_(pa.float64()))],
                    names=[*kept.schema.names, "deviation", "whitened"],
                )

        return df.mapInArrow(apply, StructType([*df.schema.fields, *added]))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """The largest entry of the whitened vectors' covariance minus the identity, measured on all rows."""
        k = len(self.variances)
        if not k:
            return 0.0

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k + 1, k))
            for batch in _parts(batches):
                white = self.whiten(batch.column(0))[2]
                total += np.vstack([white.sum(axis=0), white.T @ white])
            places = np.arange(total.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "total"])

        found = np.zeros(k * (k + 1))
        for r in df.select(column).mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
            found[r["place"]] = r["total"]
        mean, products = found[:k] / self.n, found[k:].reshape(k, k) / self.n
        return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def fit_whitening(df: DataFrame, column: str = "embedding", *, components: int = 8) -> Whitening:
    """Learn means and at most ``components`` main directions from all usable vectors of ``df``.

    An entry c counts as floor(1024 * c) + 100000.  Null vectors and those with
    a null, infinite or NaN entry, or one beyond 2^40, are left out.  Vectors shorter
    than the longest end in zeros.  Repeated rows count one by one.  Directions
    without variance are left out, so an empty table, one row or equal rows give none.
    Their sign is fixed by making the largest entry positive.
    """
    vectors = df.select(column)
    n, sums = _sums(vectors)
    width = len(sums)
    model = Whitening(n, tuple(sums), np.zeros((width, 0)), np.zeros(0), 0.0)
    if not width:
        return model

    def reduce_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _as_batch(_triangle((model._deviations(_usable(b.column(0), width)[1])[1] for b in _parts(batches)), width))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for b in _parts(batches))
        yield _as_batch(_triangle(blocks, width))

    triangles = vectors.mapInArrow(reduce_vectors, "r array<double>")  # at most a row per dimension and task
    merged = triangles.repartition(MERGING_TASKS).mapInArrow(reduce_rows, "r array<double>")
    last = merged.coalesce(1).mapInArrow(reduce_rows, "r array<double>")
    r = np.zeros((width, width))
    for i, row in enumerate(last.collect()):  # at most a row per dimension
        r[i] = row["r"]
    squares, directions = principal_directions(r, components)
    if len(squares):
        largest = np.abs(directions).argmax(axis=0)
        directions = directions * np.sign(directions[largest, np.arange(len(squares))])
    return Whitening(n, model.sums, directions, squares / n, float((r**2).sum()) / n)
