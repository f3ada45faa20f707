"""Pairs of rows that are close to each other, without comparing every row with every other.

Vectors meet in cells of nearby points, and categorical rows through keys that leave one attribute out.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.cells import gaps, matrix, regions, sampled_cuts

CELL_POINTS = 50_000  # points of a cell, besides those that reach into it
SLICE_CELLS = 8  # a task holds at most about this many times the points of a cell, twice
_LEAF = 512  # points that are compared at once with all others near them
_BLOCK = 1_000_000  # distances held at once


def _leaves(x: np.ndarray) -> list[np.ndarray]:
    """Row numbers in small groups of nearby rows."""
    left, done = [np.arange(len(x))], []
    while left:
        part = left.pop()
        if len(part) <= _LEAF:
            done.append(part)
            continue
        along = x[part, np.argmax(np.ptp(x[part], axis=0))]
        half = len(part) // 2
        order = np.argpartition(along, half)
        left += [part[order[:half]], part[order[half:]]]
    return done


def _close(a: np.ndarray, b: np.ndarray | None, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers and distances of close rows of ``a`` and ``b``, or without ``b`` of ``a`` alone, each pair once."""
    leaves = _leaves(a) if len(a) else []
    order = np.concatenate(leaves) if b is None and leaves else np.arange(0 if b is None else len(b))
    other = a[order] if b is None else b
    start = 0
    for leaf in leaves:
        t = a[leaf]
        begin = start if b is None else 0
        near = begin + np.flatnonzero(gaps(other[begin:], t.min(axis=0)[None], t.max(axis=0)[None])[:, 0] <= reach)
        centre = t.mean(axis=0)
        right = t - centre
        norm = (right * right).sum(axis=1)
        right = np.column_stack([right, np.ones(len(t)), norm])
        for at in range(0, len(near), _BLOCK // _LEAF):
            part = near[at:at + _BLOCK // _LEAF]
            left = other[part] - centre
            size = (left * left).sum(axis=1)
            rough = np.column_stack([-2 * left, size, np.ones(len(part))]) @ right.T
            # The product is off by rounding, so it only rules out; what is left is measured exactly.
            rows, cols = np.nonzero(~(rough > reach * reach + 1e-12 * (size.max() + norm.max())))
            if b is None:
                once = part[rows] > start + cols
                rows, cols = rows[once], cols[once]
            dist = np.zeros(len(rows))
            for x, y in zip(other.T, t.T):
                diff = x[part[rows]] - y[cols]
                dist += diff * diff
            dist = np.sqrt(dist)
            found = dist <= reach
            yield leaf[cols[found]], order[part[rows[found]]], dist[found]
        start += len(leaf)


def _search(dim: int, reach: float) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the close pairs of two slices of a cell; of each pair one point at least lies in the cell."""

    def search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        first = rows["slice"].to_numpy() == key[1].as_py()
        own = rows["own"].to_numpy()
        x, ids = matrix(rows["features"], dim), rows["id"].combine_chunks()
        inside, around = np.flatnonzero(first & own), np.flatnonzero(first & ~own)
        pairs = [(inside, None), (inside, around)]
        if key[1] != key[2]:
            inside_2, around_2 = np.flatnonzero(~first & own), np.flatnonzero(~first & ~own)
            pairs = [(inside, inside_2), (inside, around_2), (inside_2, around)]
        with np.errstate(all="ignore"):
            for a, b in pairs:
                for i, j, dist in _close(x[a], None if b is None else x[b], reach):
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(a[i])), ids.take(pa.array((a if b is None else b)[j])), pa.array(dist)],
                        names=["a", "b", "dist"])

    return search


def pairs_within(vectors: DataFrame, id_col: str, features: str, dim: int, radius: float,
                 full: int = CELL_POINTS) -> DataFrame:
    """All pairs of vectors at most ``radius`` apart -> ``a, b, dist`` with ``a < b``.

    Distances are Euclidean and compared after rounding to 9 decimals. Ids must be unique. Vectors
    that are null, have another length than ``dim`` or hold a null, NaN or infinite element take no
    part. Space is cut into cells of about ``full`` points, and a point is also sent to the cells before
    its own that it reaches into. Points too close together to be cut apart fill a cell for good; it is
    dealt out in slices, and every two slices meet in a task.
    """
    finite = F.forall(features, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    points = vectors.where((F.size(features) == dim) & finite).select(
        F.col(id_col).alias("id"), F.col(features).cast("array<double>").alias("features"))
    axes, places, depth = sampled_cuts(points, points.count(), dim, full)
    low, high = regions(axes, places, depth, dim)
    reach = radius + 1e-9

    @F.arrow_udf("array<int>")
    def reached(rows: pa.Array) -> pa.Array:
        """The cell a vector lies in, then those before it within reach."""
        x, found = matrix(rows, dim), []
        step = max(1, _BLOCK // len(low))
        with np.errstate(all="ignore"):
            for at in range(0, len(x), step):
                part = x[at:at + step]
                node = np.zeros(len(part), dtype=int)
                for _ in range(depth):
                    above = part[np.arange(len(part)), np.take(axes, node)] >= np.take(places, node)
                    node = 2 * node + 1 + above
                own = node - (len(low) - 1)
                near = (gaps(part, low, high) <= reach) & (np.arange(len(low)) < own[:, None])
                found += [[c, *np.flatnonzero(n)] for c, n in zip(own, near)]
        return pa.array(found, pa.list_(pa.int32()))

    members = points.select("id", "features", F.posexplode(reached("features")).alias("place", "cell"))
    counts = dict(members.groupBy("cell").agg(F.count("*")).collect())
    slices = [-(-counts.get(c, 0) // (SLICE_CELLS * full)) for c in range(len(low))]
    n = F.get(F.from_json(F.lit(json.dumps(slices)), "array<int>"), F.col("cell"))
    # By the vector's and the id's hash, so that a slice is an even share of any cell.
    dealt = members.select("cell", "id", "features", (F.col("place") == 0).alias("own"), n.alias("n"),
                           F.pmod(F.xxhash64("id", "features"), n).cast("int").alias("slice"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "cell", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"),
        "id", "features", "own", "slice")
    kind = points.schema["id"].dataType.simpleString()
    pairs = met.groupBy("cell", "i", "j").applyInArrow(_search(dim, reach), f"a {kind}, b {kind}, dist double")
    return (pairs.where((F.col("a") != F.col("b")) & (F.round("dist", 9) <= radius))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "dist"))


def _masked(profile: str, width: int) -> Column:
    """For each attribute, its place and the others' values as one text."""
    return F.array(*[F.struct(F.lit(i).alias("place"), F.to_json(F.transform(
        profile, lambda v, j: F.when(j != i, v))).alias("others")) for i in range(width)])


def similar_groups(asked: DataFrame, known: DataFrame, attrs: Sequence[str], answer: str) -> DataFrame:
    """Groups of equal rows of two tables that differ in at most one attribute.

    -> ``profile, similar`` (attribute values), ``answer``, ``dist`` (0 or 1), ``to_predict`` and
    ``labelled`` (rows in each group). Values are compared as written, and null equals null. Groups
    meet on keys with one attribute left out, so the work follows the number of groups, not of rows.
    """
    profile = F.array(*[F.col(a).cast("string") for a in attrs])
    left = asked.groupBy(profile.alias("profile")).agg(F.count("*").alias("to_predict"))
    right = known.groupBy(profile.alias("similar"), F.col(answer).alias("answer")).agg(
        F.count("*").alias("labelled"))
    left = left.select("*", F.explode(_masked("profile", len(attrs))).alias("key"))
    right = right.select("*", F.explode(_masked("similar", len(attrs))).alias("key"))
    same = F.get("profile", F.col("key.place")).eqNullSafe(F.get("similar", F.col("key.place")))
    # Equal groups share every key; the first one counts.
    return (left.join(right, "key").where(~same | (F.col("key.place") == 0))
            .select("profile", "similar", "answer", F.when(same, 0).otherwise(1).alias("dist"),
                    "to_predict", "labelled"))
