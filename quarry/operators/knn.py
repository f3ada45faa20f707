"""Nearest neighbours through cells of nearby points, without pairing every query with every point.

Space is cut in two again and again, each time at the middle of the coordinate that is spread most,
until a cell holds a few hundred of the distinct training vectors. The cuts come from a bounded
sample; every vector is put into its cell. A query is first compared with the points of its own
cell. Its k-th best distance there then rules out each cell whose bounding box lies farther away, and
the query visits only the others, all in one second pass. So the answer is exact after two passes,
however the points are spread, and the driver holds one box per cell, never rows of the tables.
Of equal training vectors only the k with the smallest ids can be among the nearest, and equal queries
are answered once, so large groups of copies cost no more than one vector.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.cells import gaps, matrix, sampled_cuts
from quarry.sources.store import RoundStore

# An approximate search may miss neighbours beyond this share of the k-th distance found.
NEAR_ENOUGH = 0.6
QUERIES_AT_ONCE = 20_000  # queries of one cell that a task compares with its points at a time
_BLOCK = 1_000_000  # distances held at once

_NEAR = pa.list_(pa.struct([("dist", pa.float64()), ("tid", pa.int64()), ("label", pa.int32())]))
_FOUND = "qid long, features array<double>, near array<struct<dist:double,tid:long,label:int>>, visits array<int>"


def _comparable(features: str) -> Column:
    """The vector, or for one with NaN or infinite elements a vector with equal distances to all others.

    Every distance from a NaN is NaN, and beside an infinite element finite ones make no difference.
    """
    f = F.col(features)
    odd = F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, f).when(F.exists(f, F.isnan), F.transform(f, lambda x: F.lit(float("nan")))).otherwise(
        F.transform(f, lambda x: F.when(F.abs(x) == float("inf"), x).otherwise(0.0)))


def _is_finite(features: str) -> Column:
    return F.forall(features, lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _cell(axes: list[int], places: list[float], depth: int) -> Column:
    """The cell a vector lies in, found by following the cuts."""
    if not depth:
        return F.lit(0)
    axis, place = _constant(axes, "int"), _constant(places, "double")

    def half(node: Column, _: Column) -> Column:
        above = F.get("features", F.get(axis, node)) >= F.get(place, node)
        return (node * 2 + F.when(above, 2).otherwise(1)).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), half) - (2 ** depth - 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all of ``b``, summed in the order of the coordinates."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        diff = x[:, None] - y
        diff *= diff
        total += diff
    return np.sqrt(total, out=total)


def _nearest(dist: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` smallest values in order, ties to the first column, NaN last."""
    if dist.shape[1] <= k or not np.isfinite(dist).all():
        cols = np.argsort(dist, axis=1, kind="stable")[:, :k]
        return np.repeat(np.arange(len(dist)), cols.shape[1]), cols.reshape(-1)
    rows, cols = np.nonzero(dist <= np.partition(dist, k - 1, axis=1)[:, k - 1:k])
    order = np.lexsort((cols, dist[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], cols[place < k]


def _search(k: int, width: int, boxes: tuple[np.ndarray, np.ndarray, np.ndarray] | None,
            share: float) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Compares the queries of a cell with its points; with ``boxes``, also lists the cells left to visit."""

    def search(key: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("tid")
        q, t = matrix(asked["features"], width), matrix(known["features"], width)
        tid, label = known["tid"].combine_chunks(), known["label"].combine_chunks()
        counts, found, dists, visits = [], [], [], []
        with np.errstate(all="ignore"):
            step = max(1, _BLOCK // max(1, len(t), len(boxes[0]) if boxes else 0))
            for at in range(0, len(q), step):
                part = q[at:at + step]
                dist = _distances(part, t)
                rows, cols = _nearest(dist, k)
                counts.append(np.bincount(rows, minlength=len(part)))
                found.append(cols)
                dists.append(dist[rows, cols])
                if boxes:
                    cells, low, high = boxes
                    reach = np.full(len(part), np.inf)
                    full = counts[-1] >= k
                    reach[full] = dists[-1][np.cumsum(counts[-1])[full] - 1]
                    near = ~(gaps(part, low, high) > share * reach[:, None])  # also where either is NaN
                    near[~np.isfinite(part).all(axis=1)] = True
                    near[:, cells == key[0].as_py()] = False
                    visits += [cells[n] for n in near]
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts or [[]]))]).astype(np.int32)
        cols = pa.array(np.concatenate(found or [[]]).astype(np.int64))
        near = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(dists or [[]]).astype(float)), tid.take(cols), label.take(cols)],
            fields=list(_NEAR.value_type))
        return pa.table({"qid": asked["qid"], "features": asked["features"],
                         "near": pa.ListArray.from_arrays(pa.array(ends), near).cast(_NEAR),
                         "visits": pa.array(visits if boxes else [None] * len(q), pa.list_(pa.int32()))})

    return search


def _by_cell(asked: DataFrame, known: DataFrame, search: Callable) -> DataFrame:
    """Run ``search`` on every cell's queries and points; crowds of queries are dealt over several tasks."""
    counts = dict(asked.groupBy("cell").agg(F.count("*")).collect())
    slices = _constant([-(-counts.get(c, 0) // QUERIES_AT_ONCE) for c in range(max(counts, default=0) + 1)], "int")
    n = F.coalesce(F.get(slices, F.col("cell")), F.lit(0))
    asked = asked.withColumn("slice", F.pmod(F.xxhash64("qid"), n).cast("int"))
    known = known.where(n > 0).withColumn("slice", F.explode(F.sequence(F.lit(0), n - 1)))
    return asked.groupBy("cell", "slice").cogroup(known.groupBy("cell", "slice")).applyInArrow(search, _FOUND)


def nearest_neighbors(queries: DataFrame, train: DataFrame, k: int, store: RoundStore,
                      exact: bool = True, per_cell: int = 1000, features: str = "features") -> DataFrame:
    """The ``k`` nearest training rows of every query -> ``qid, rank, tid, label, dist``.

    ``queries`` has ``qid, features``; ``train`` has ``tid, features, label``. All vectors must have the
    same width. Order is distance, then ``tid``. A cell holds about ``per_cell`` distinct training
    vectors, and more once there are 4096 cells. With ``exact=False`` a query leaves out cells farther
    away than ``NEAR_ENOUGH`` times its k-th distance in its own cell. That rule follows distances, so it
    holds however many points there are. The vectors and what each pass finds are saved in ``store``.
    """
    copies = Window.partitionBy("features").orderBy("tid")
    known = store.save(0, train.select("tid", _comparable(features).alias("features"), F.col("label").cast("int"))
                       .withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k)
                       .drop("_copy"), "known")
    asked = store.save(0, queries.where(F.col(features).isNotNull()).groupBy(_comparable(features).alias("features"))
                       .agg(F.min("qid").alias("qid")), "asked")
    size = F.size("features")
    n, width, widest = known.agg(F.count("*"), F.min(size), F.max(size)).first()
    if not n:
        return known.sparkSession.createDataFrame([], "qid long, rank int, tid long, label int, dist double")
    if width != widest or not asked.where(size != width).isEmpty():
        raise ValueError("vectors of different lengths")

    axes, places, depth = sampled_cuts(known.where(_is_finite("features")), n, width, max(per_cell, k))
    cell = _cell(axes, places, depth)
    # Vectors that are not finite are at no finite distance from any other: they share a cell far away.
    known = known.withColumn("cell", F.when(_is_finite("features"), cell).otherwise(2 ** depth))
    asked = asked.withColumn("cell", cell)
    coords = [F.get("features", i) for i in range(width)]
    boxes = np.array(known.groupBy("cell").agg(*[F.min(c) for c in coords], *[F.max(c) for c in coords]).collect(),
                     dtype=float).reshape(-1, 1 + 2 * width)
    boxes[boxes[:, 0] == 2 ** depth, 1:] = np.inf
    boxes = boxes[:, 0].astype(np.int32), boxes[:, 1:1 + width], boxes[:, 1 + width:]

    own = store.save(1, _by_cell(asked, known, _search(k, width, boxes, 1.0 if exact else NEAR_ENOUGH)), "near")
    visits = own.select("qid", "features", F.explode("visits").alias("cell"))
    others = _by_cell(visits, known, _search(k, width, None, 1.0))
    found = own.select("qid", "near").unionByName(others.select("qid", "near")).select("qid", F.inline("near"))
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("dist", "tid"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    # Equal vectors make small files of large tables, so their size is no reason to broadcast them.
    answers = store.save(2, best.groupBy("qid").agg(F.collect_list(F.struct("rank", "tid", "label", "dist")).alias("e"))
                         .join(asked.select("qid", "features").hint("merge"), "qid").drop("qid"), "near")
    return (queries.select("qid", _comparable(features).alias("features")).join(answers.hint("merge"), "features")
            .select("qid", F.inline("e")))


def majority_vote(neighbors: DataFrame) -> DataFrame:
    """Most frequent neighbour label per query, ties to the lowest label -> ``qid, label``."""
    votes = neighbors.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("_v"))
    return votes.groupBy("qid").agg(
        F.min_by("label", F.struct(-F.col("_v"), F.col("label"))).alias("label"))
