"""Exact nearest neighbours through a spatial index with small cells.

Both sides are collapsed to distinct coordinates first.  Each donor
coordinate carries only its ``k`` smallest-key donors (a per-group limit
Spark applies before the shuffle), so a coordinate shared by a third of all
rows costs no more than any other.  A query first meets the donors of its own
cell.  The k-th best of them bounds its search, and only cells that reach
within the bound follow, so the result is exact and dense regions cost no more than
others.

A query may search several subspaces (null patterns), each with its own
distance scale; candidates from all of them compete on scaled distance.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import col
from tidepool.operators.spatial import CELL_POINTS, find_cells, index_points, near_cells
from tidepool.session import cut_lineage


def coords(cols: Sequence[str]) -> Column:
    return F.array(*[col(c).cast("double") for c in cols])


def donor_table(donors: DataFrame, sub: int, dims: Sequence[str], key: str, payload: Column, k: int) -> DataFrame:
    """Distinct donor coordinates in subspace ``dims`` with their ``k`` smallest-key donors."""
    base = donors.select(coords(dims).alias("xs"), col(key).cast("long").alias("id"), payload.cast("double").alias("payload"))
    w = Window.partitionBy("xs").orderBy("id")
    first = base.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
    return first.groupBy("xs").agg(
        F.sort_array(F.collect_list(F.struct("id", "payload"))).alias("cands")
    ).select(F.lit(sub).alias("sub"), "xs", "cands")


def _nearest(points: Column, k: int, width: int, within: Column | None = None) -> Column:
    """The ``k`` donors of ``points`` nearest to ``xs`` as sorted (dist, id, payload), by distance and key."""

    def distance(xs: Column) -> Column:
        steps = [F.get(xs, F.lit(i)) - F.get("xs", F.lit(i)) for i in range(width)]
        return F.col("scale") * F.sqrt(sum((F.coalesce(step * step, F.lit(0.0)) for step in steps), F.lit(0.0)))

    found = F.transform(points, lambda p: F.struct(distance(p["xs"]).alias("dist"), p["cands"].alias("cands")))
    if within is not None:
        found = F.filter(found, lambda p: within.isNull() | (p["dist"] <= within))
    # a coordinate's donors come by key, so no donor beyond the first k coordinates can be among the k nearest
    first = F.slice(F.sort_array(found), 1, k)
    donors = F.transform(first, lambda p: F.transform(
        p["cands"], lambda c: F.struct(p["dist"].alias("dist"), c["id"].alias("id"), c["payload"].alias("payload"))))
    return F.slice(F.sort_array(F.flatten(donors)), 1, k)


def exact_knn(queries: DataFrame, donors: DataFrame, k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """Top ``k`` candidates per query by (scaled distance, donor key).

    queries: (qkey long, sub, xs, scale); donors: (sub, xs, cands).  Returns
    (qkey, rank, id, payload, dist).
    """
    donors = donors.persist()
    index = index_points(donors.select("sub", "xs"), cell_points)
    if not index:
        donors.unpersist()
        return queries.sparkSession.createDataFrame([], "qkey long, rank int, id long, payload double, dist double")
    width = max(tree.low.shape[1] for tree in index.values())
    cells = donors.withColumn("cell", find_cells(index, F.col("sub"), F.col("xs")))
    cells = cut_lineage(cells.groupBy("sub", "cell").agg(F.collect_list(F.struct("xs", "cands")).alias("points")))
    donors.unpersist()

    asked = queries.where(F.col("sub").isin(list(index))).withColumn("cell", find_cells(index, F.col("sub"), F.col("xs")))
    own = asked.join(cells, ["sub", "cell"], "left").withColumn("best", F.coalesce(_nearest(F.col("points"), k, width), F.array()))
    own = cut_lineage(own.drop("points"))
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    bounds = own.groupBy("qkey").agg(merged).select("qkey", F.get("best", F.lit(k - 1))["dist"].alias("within"))
    around = near_cells(index, F.col("sub"), F.col("xs"), F.col("cell"), F.col("within") / F.col("scale"), k)
    others = own.join(bounds, "qkey").select("qkey", "sub", "xs", "scale", "within", F.explode(around).alias("cell"))
    others = others.join(cells, ["sub", "cell"]).select("qkey", _nearest(F.col("points"), k, width, F.col("within")).alias("best"))
    others = cut_lineage(others)  # the searches are not repeated when a caller reads the result twice
    top = own.select("qkey", "best").unionByName(others).groupBy("qkey").agg(merged)
    return top.select("qkey", F.posexplode("best").alias("place", "c")).select(
        "qkey", (F.col("place") + 1).alias("rank"), F.col("c.id").alias("id"), F.col("c.payload").alias("payload"), F.col("c.dist").alias("dist")
    )


def nearest_neighbors(df: DataFrame, key: str, dims: Sequence[str], k: int = 2, cell_points: int = CELL_POINTS) -> DataFrame:
    """Each point's ``k`` nearest points, itself first at rank 1, then by distance and key.

    Rows with a null coordinate are left out.  Returns (key, rank, neighbor_id, distance).
    """
    cond = F.lit(True)
    for c in dims:
        cond = cond & col(c).isNotNull()
    pts = df.where(cond).select(col(key).cast("long").alias("__id"), coords(dims).alias("xs"))
    donors = donor_table(df.where(cond), 0, dims, key, F.lit(0.0), k).persist()
    # the smallest key at a coordinate identifies that coordinate's query
    queries = donors.select(F.col("cands")[0]["id"].alias("qkey"), "sub", "xs", F.lit(1.0).alias("scale"))
    top = exact_knn(queries, donors, k, cell_points)
    lists = top.groupBy("qkey").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "dist"))).alias("nbrs"))
    by_coord = queries.select("qkey", "xs").join(lists, "qkey")
    joined = pts.join(by_coord, "xs")
    others = F.slice(F.filter("nbrs", lambda c: c["id"] != F.col("__id")), 1, k - 1)
    out = joined.select(
        "__id",
        F.concat(F.array(F.struct(F.lit(0).alias("rank"), F.col("__id").alias("id"), F.lit(0.0).alias("dist"))), others).alias("nb"),
    ).select("__id", F.posexplode("nb").alias("__p", "c"))
    return out.select(
        F.col("__id").alias(key), (F.col("__p") + 1).cast("int").alias("rank"),
        F.col("c.id").alias("neighbor_id"), F.col("c.dist").alias("distance"),
    )


def knn_impute(df: DataFrame, key: str, target: str, features: Sequence[str], k: int = 3,
               donors: DataFrame | None = None) -> DataFrame:
    """Fill null ``target`` with the mean target of the ``k`` nearest donors.

    Distance is ``sqrt(d/m * sum((a - b)^2))`` over the ``m`` of the ``d``
    columns (``target`` and ``features``) present in both rows; donors sharing
    none are unusable.  Ties go to the smaller key.  With fewer than ``k``
    usable donors their mean is used; with none, the mean of all donors.
    Donors default to the rows of ``df`` that have ``target``; observed values
    are never changed.  ``target`` becomes double.
    """
    donors = df.where(col(target).isNotNull()) if donors is None else donors.where(col(target).isNotNull())
    all_cols = [target, *features]
    d_total = len(all_cols)
    needy = df.where(col(target).isNull())
    feats = list(features)
    subs = []  # (sub id, target pattern T, shared S)
    donor_parts = []
    query_parts = []
    sub_id = 0
    for t_size in range(len(feats), 0, -1):
        for T in itertools.combinations(feats, t_size):
            t_cond = F.lit(True)
            for f in feats:
                t_cond = t_cond & (col(f).isNotNull() if f in T else col(f).isNull())
            pattern = "".join("1" if f in T else "0" for f in feats)
            for s_size in range(len(T), 0, -1):
                for S in itertools.combinations(T, s_size):
                    d_cond = F.lit(True)
                    for f in T:
                        d_cond = d_cond & (col(f).isNotNull() if f in S else col(f).isNull())
                    scale = math.sqrt(d_total / len(S))
                    donor_parts.append(donor_table(donors.where(d_cond), sub_id, S, key, col(target), k))
                    query_parts.append(
                        needy.where(t_cond).groupBy(coords(T).alias("__x")).agg(F.min(col(key)).cast("long").alias("qkey"))
                        .select("qkey", F.lit(sub_id).alias("sub"),
                                F.array(*[F.col("__x")[T.index(f)] for f in S]).alias("xs"), F.lit(scale).alias("scale"))
                    )
                    subs.append((sub_id, T, S))
                    sub_id += 1
    mean_all = donors.agg(F.avg(col(target).cast("double")).alias("m")).first()["m"]
    if not subs:
        return df.withColumn(target, F.coalesce(col(target).cast("double"), F.lit(mean_all)))
    d_all = donor_parts[0]
    for p in donor_parts[1:]:
        d_all = d_all.unionByName(p)
    q_all = query_parts[0]
    for p in query_parts[1:]:
        q_all = q_all.unionByName(p)
    top = exact_knn(q_all, d_all, k)
    fills = top.groupBy("qkey").agg(F.avg("payload").alias("__fill"))
    pattern_expr = F.concat(*[F.when(col(f).isNotNull(), F.lit("1")).otherwise(F.lit("0")) for f in feats])
    present = F.filter(coords(feats), lambda x: x.isNotNull())
    # each row with a missing target finds its query: the smallest key with the same pattern and values
    qid = needy.groupBy(pattern_expr.alias("__p"), present.alias("__x")).agg(F.min(col(key)).cast("long").alias("qkey"))
    # only rows without a target look for a fill
    keyed = needy.withColumns({"__p": pattern_expr, "__x": present})
    out = keyed.join(qid, ["__p", "__x"], "left").join(fills, "qkey", "left")
    out = out.unionByName(df.where(col(target).isNotNull()), allowMissingColumns=True)
    filled = F.coalesce(col(target).cast("double"), F.col("__fill"), F.lit(mean_all))
    return out.select(*[filled.alias(c) if c == target else col(c) for c in df.columns])
