"""A spatial index whose cells hold few points however dense the points are.

Space is halved at medians until no cell holds more than a set number of
distinct points, so dense regions have small cells and empty ones large cells.
Medians come from a sample; all points are then counted, and a cell that still
holds too many is split again.  The index itself is one small tree of cells with
their bounding boxes and counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_POINTS = 64
MOST_CELLS = 1 << 18  # bounds the index, which every task holds; with more points cells grow instead
SAMPLE_POINTS = 100_000  # points that medians are taken from, a round


class CellTree:
    """A tree of cells.  An inner cell holds the points below its cut in its first child and the others in the next cell."""

    def __init__(self, width: int):
        self.axis, self.cut, self.child = np.array([-1]), np.zeros(1), np.zeros(1, dtype=np.int64)
        self.count = np.zeros(1, dtype=np.int64)
        self.low, self.high = np.full((1, width), np.inf), np.full((1, width), -np.inf)

    def __len__(self) -> int:
        return len(self.axis)

    def split(self, crowded: Mapping[int, np.ndarray], most: int) -> None:
        """Halve cells at the medians of their sampled points until each should hold at most ``most`` points."""
        axis, cut, child = self.axis.tolist(), self.cut.tolist(), self.child.tolist()
        todo = [(cell, x, self.count[cell], self.low[cell], self.high[cell]) for cell, x in crowded.items()]
        while todo:
            cell, x, expected, low, high = todo.pop()
            if expected <= most:
                continue
            low, high = (x.min(axis=0), x.max(axis=0)) if len(x) and (x != x[0]).any() else (low, high)
            widest = int(np.argmax(high - low))
            if not low[widest] < high[widest]:
                continue
            values = np.sort(x[:, widest])
            middle = values[len(values) // 2] if len(values) else low[widest]
            if middle <= low[widest]:  # cut above the lowest value, so that neither half is empty
                above = values[values > low[widest]]
                middle = above[0] if len(above) else (low[widest] + high[widest]) / 2
                middle = middle if middle > low[widest] else high[widest]
            axis[cell], cut[cell], child[cell] = widest, float(middle), len(axis)
            axis += [-1, -1]
            cut += [0.0, 0.0]
            child += [0, 0]
            below = x[:, widest] < middle
            share = below.mean() if len(x) else 0.5
            for place, half, part in ((child[cell], x[below], share), (child[cell] + 1, x[~below], 1 - share)):
                if len(half) > 1:  # of fewer sampled points nothing can be learned; the next count tells
                    todo.append((place, half, expected * part, low, high))
        self.axis, self.cut, self.child = np.array(axis), np.array(cut), np.array(child, dtype=np.int64)

    def set_boxes(self, rows: list[tuple[int, int, list[float], list[float]]]) -> None:
        """Take each leaf's (cell, count, low, high) and work out those of inner cells."""
        width = self.low.shape[1]
        self.count = np.zeros(len(self), dtype=np.int64)
        self.low, self.high = np.full((len(self), width), np.inf), np.full((len(self), width), -np.inf)
        for cell, n, low, high in rows:
            self.count[cell], self.low[cell], self.high[cell] = n, low, high
        for cell in np.flatnonzero(self.axis >= 0)[::-1]:  # children come after their parent
            both = slice(self.child[cell], self.child[cell] + 2)
            self.count[cell] = self.count[both].sum()
            self.low[cell], self.high[cell] = self.low[both].min(axis=0), self.high[both].max(axis=0)

    def find(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        cell = np.zeros(len(x), dtype=np.int64)
        moving = np.arange(len(x)) if len(self) > 1 else np.arange(0)
        while len(moving):
            at = cell[moving]
            cell[moving] = self.child[at] + ~(x[moving, self.axis[at]] < self.cut[at])
            moving = moving[self.axis[cell[moving]] >= 0]
        return cell

    def near(self, x: np.ndarray, within: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) for all leaves that may hold one of a point's ``k`` nearest.

        ``within`` has a distance inside which ``k`` points are known to lie, or
        infinity; boxes with ``k`` points lower it on the way down.
        """
        within = within * (1 + 1e-9)  # rounding must not lose an equally distant point
        point, cell = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        found = []
        while len(point):
            at, low, high = x[point], self.low[cell], self.high[cell]
            farthest = np.sqrt((np.maximum(np.abs(at - low), np.abs(high - at)) ** 2).sum(axis=1)) * (1 + 1e-9)
            full = self.count[cell] >= k
            np.minimum.at(within, point[full], farthest[full])
            nearest = np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1))
            keep = (self.count[cell] > 0) & (nearest <= within[point])
            point, cell, nearest = point[keep], cell[keep], nearest[keep]
            leaf = self.axis[cell] < 0
            found.append((point[leaf], cell[leaf], nearest[leaf]))
            point, cell = np.repeat(point[~leaf], 2), (self.child[cell[~leaf], None] + [0, 1]).ravel()
        if not found:
            return point, cell
        point, cell, nearest = map(np.concatenate, zip(*found))
        keep = nearest <= within[point]
        return point[keep], cell[keep]


def _matrix(xs: pa.Array, rows: np.ndarray) -> np.ndarray:
    return xs.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def find_cells(index: Mapping[int, CellTree], sub: Column, xs: Column) -> Column:
    """The cell of each coordinate array ``xs`` in the index of its subspace ``sub``."""
    if all(len(tree) == 1 for tree in index.values()):
        return F.lit(0).cast("long")

    @F.arrow_udf("long")
    def find(sub: pa.Array, xs: pa.Array) -> pa.Array:
        subs = sub.to_numpy(zero_copy_only=False)
        out = np.zeros(len(subs), dtype=np.int64)
        for one in np.unique(subs):
            rows = np.flatnonzero(subs == one)
            out[rows] = index[int(one)].find(_matrix(xs, rows))
        return pa.array(out)

    return find(sub, xs)


def near_cells(index: Mapping[int, CellTree], sub: Column, xs: Column, own: Column, within: Column, k: int) -> Column:
    """Cells other than ``own`` that may hold one of the ``k`` nearest points; a null ``within`` means no bound."""

    @F.arrow_udf("array<long>")
    def near(sub: pa.Array, xs: pa.Array, own: pa.Array, within: pa.Array) -> pa.Array:
        subs, own = sub.to_numpy(zero_copy_only=False), own.to_numpy(zero_copy_only=False)
        bound = within.fill_null(math.inf).to_numpy(zero_copy_only=False)
        points, cells = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for one in np.unique(subs):
            rows = np.flatnonzero(subs == one)
            point, cell = index[int(one)].near(_matrix(xs, rows), bound[rows], k)
            other = own[rows[point]] != cell
            points.append(rows[point[other]])
            cells.append(cell[other])
        point, cell = np.concatenate(points), np.concatenate(cells)
        ends = np.concatenate(([0], np.cumsum(np.bincount(point, minlength=len(subs)))))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(cell[np.argsort(point, kind="stable")]))

    return near(sub, xs, own, within)


def index_points(points: DataFrame, cell_points: int = CELL_POINTS) -> dict[int, CellTree]:
    """An index of distinct points (sub, xs) for each subspace; the points of a subspace have equally long ``xs``.

    No cell holds more than ``cell_points`` points, unless more than
    ``MOST_CELLS`` cells would be needed; then the number grows with the points.
    """
    subspaces = points.groupBy("sub").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("xs")).alias("width")).collect()
    index = {r["sub"]: CellTree(r["width"]) for r in subspaces}
    width = max((r["width"] for r in subspaces), default=0)
    most = max(cell_points, math.ceil(4 * sum(r["n"] for r in subspaces) / MOST_CELLS))
    ends = [f(F.get("xs", F.lit(i))).alias(f"{f.__name__}{i}") for i in range(width) for f in (F.min, F.max)]
    while index:
        placed = points.withColumn("cell", find_cells(index, F.col("sub"), F.col("xs")))
        stats = placed.groupBy("sub", "cell").agg(F.count(F.lit(1)).alias("n"), *ends).collect()  # a row per cell
        for sub, tree in index.items():
            tree.set_boxes([
                (r["cell"], r["n"], *([r[f"{end}{i}"] for i in range(tree.low.shape[1])] for end in ("min", "max")))
                for r in stats if r["sub"] == sub
            ])
        crowded = [(r["sub"], r["cell"]) for r in stats if r["n"] > most]
        before = sum(map(len, index.values()))
        if crowded:
            table = F.broadcast(points.sparkSession.createDataFrame(crowded, "sub int, cell long"))  # at most a row per cell
            one_in = math.ceil(sum(r["n"] for r in stats if r["n"] > most) / SAMPLE_POINTS)
            sample = placed.where(F.pmod(F.xxhash64("xs"), F.lit(one_in)) == 0).join(table, ["sub", "cell"]).select("sub", "cell", "xs")
            taken = {key: [] for key in crowded}
            for r in sample.collect():  # about SAMPLE_POINTS rows
                taken[r["sub"], r["cell"]].append(r["xs"])
            for sub, tree in index.items():
                tree.split({c: np.array(x, dtype=float).reshape(len(x), -1 if x else tree.low.shape[1])
                            for (s, c), x in taken.items() if s == sub}, most * 3 // 4)
        if sum(map(len, index.values())) == before:
            break
    return index
