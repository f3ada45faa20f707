"""K-means (Lloyd) over dense vectors.

The k centres are model-sized: they live on the driver between rounds and
enter each round's plan as literals, so assignment is unrolled arithmetic
inside the scan stage (no join, no broadcast of data). Each round is one
aggregation of per-cluster coordinate sums with map-side combining; only k
rows come back. Ties go to the lower cluster id and clusters that lose all
their points vanish.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import elementwise_sums, euclidean, nearest_center
from quarry.operators.vectors import uniform01
from quarry.session import scratch_path
from quarry.sources.store import RoundStore, fingerprint

Centers = list[tuple[int, list[float]]]


def first_rows_as_centers(points: DataFrame, k: int, order_col: str = "vec_id",
                          features: str = "features") -> Centers:
    """The features of the ``k`` rows with the smallest ``order_col``, as clusters 1..k."""
    rows = points.orderBy(order_col).limit(k).select(features).collect()
    return [(i + 1, [float(x) for x in r[0]]) for i, r in enumerate(rows)]


def seed_centers(points: DataFrame, k: int, seed: int, id_col: str = "vec_id",
                 features: str = "features") -> DataFrame:
    """``k`` distinct rows chosen uniformly and reproducibly -> ``cluster_id, <id_col>, center``.

    Rows are ranked by a seeded hash of their id; the top-k is a bounded
    ``TakeOrderedAndProject``.
    """
    key = uniform01(seed, F.col(id_col))
    chosen = points.select(id_col, features, key.alias("_u")).orderBy("_u", id_col).limit(k)
    w = Window.orderBy("_u", id_col)
    return chosen.select(F.row_number().over(w).cast("int").alias("cluster_id"), id_col,
                         F.col(features).alias("center"))


def assign(points: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """Add ``cluster_id`` (nearest centre, ties to the lower id) and ``dist2`` to each point."""
    nc = nearest_center(F.col(features), centers)
    return (points.withColumn("_nc", nc)
            .withColumn("cluster_id", F.col("_nc.id").cast("int"))
            .withColumn("dist2", F.col("_nc.dist2")).drop("_nc"))


def lloyd_step(points: DataFrame, centers: Centers, dim: int,
               features: str = "features") -> DataFrame:
    """One round: assign, then average -> ``cluster_id, n, center``."""
    a = assign(points, centers, features)
    agg = a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"),
                                       *elementwise_sums(F.col(features), dim))
    center = F.array(*[F.col(f"_s{d}") / F.col("n") for d in range(dim)])
    return agg.select("cluster_id", "n", center.alias("center"))


def centers_of(table: DataFrame) -> Centers:
    return sorted((int(r["cluster_id"]), [float(x) for x in r["center"]])
                  for r in table.select("cluster_id", "center").collect())


def kmeans(points: DataFrame, centers: Centers, rounds: int, dim: int, store: RoundStore,
           features: str = "features") -> Centers:
    """Run ``rounds`` Lloyd rounds from ``centers`` with no early stop; returns the final centres.

    Each round's centres (``cluster_id, n, center``, k rows) are saved and
    committed; a rerun with the same store continues after the last saved round, or returns the
    centres of round ``rounds`` if it was saved. Other starting centres are refused.
    """
    store.bind({"job": "kmeans", "features": features, "dim": dim, "start": centers})
    last = store.last_round()
    last = None if last is None else min(last, rounds)
    if last is not None:
        centers = sorted((int(r["cluster_id"]), r["center"]) for r in store.load_rows(last))
    start = 0 if last is None else last
    cached = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    for r in range(start + 1, rounds + 1):
        rows = lloyd_step(cached, centers, dim, features).collect()
        store.save_rows(r, [{"cluster_id": int(x["cluster_id"]), "n": int(x["n"]),
                             "center": [float(v) for v in x["center"]]} for x in rows])
        store.commit(r)
        centers = sorted((int(x["cluster_id"]), [float(v) for v in x["center"]]) for x in rows)
    cached.unpersist()
    return centers


def _as_data(centers: Centers) -> Column:
    """The centres as one constant array, so that a plan does not grow with their width."""
    rows = json.dumps([{"id": i, "center": center} for i, center in centers])
    return F.from_json(F.lit(rows), "array<struct<id:int,center:array<double>>>")


def assign_any_width(points: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """Add ``cluster_id``: the centre nearest to the vector, by distance to nine decimals.

    Ties go to the lower id. Vectors may have any width, but one unlike that of the centres is an error.
    """
    near = F.array_min(F.transform(_as_data(centers), lambda c: F.struct(
        F.round(euclidean(F.col(features), c["center"]), 9), c["id"].alias("id"))))
    return points.withColumn("cluster_id", near["id"])


def kmeans_any_width(points: DataFrame, centers: Centers, rounds: int, store: RoundStore,
                     features: str = "features") -> Centers:
    """Like :func:`kmeans`, for vectors as wide as the data has them, such as shares per category.

    Equal vectors are counted once and saved, and every round reads only these. A round sends one
    mean per cluster and coordinate to the driver. Other vectors or starting centres are refused by
    a store that holds saved rounds.
    """
    path = scratch_path(points.sparkSession, "distinct-vectors")
    points.groupBy(features).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    distinct = points.sparkSession.read.parquet(path)
    store.bind({"job": "kmeans of any width", "start": centers, "vectors": fingerprint(distinct)})
    done = min(store.last_round() or 0, rounds)
    if done:
        centers = [(r["cluster_id"], r["center"]) for r in store.load_rows(done)]
    for r in range(done + 1, rounds + 1):
        values = assign_any_width(distinct, centers, features).select(
            "cluster_id", "n", F.posexplode(features).alias("place", "value"))
        means = values.groupBy("cluster_id", "place").agg(
            F.sum("n").alias("n"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
        found: dict[int, dict] = {}
        for m in sorted(means.collect()):
            row = found.setdefault(m["cluster_id"], {"cluster_id": m["cluster_id"], "n": m["n"], "center": []})
            row["center"].append(m["mean"])
        store.save_rows(r, list(found.values()))
        store.commit(r)
        centers = [(c["cluster_id"], c["center"]) for c in found.values()]
    return centers


def saved_centers(store: RoundStore, n: int | None = None) -> DataFrame:
    """The centres saved after round ``n`` (default: the last) -> ``cluster_id, n, center``."""
    last = store.last_round() if n is None else n
    rows = store.load_rows(last) if last is not None else []
    return store.spark.createDataFrame(
        [(r["cluster_id"], r["n"], r["center"]) for r in rows],
        "cluster_id int, n long, center array<double>")


def update_clusters(clusters: DataFrame, new_points: DataFrame, dim: int,
                    features: str = "features") -> DataFrame:
    """Fold new points into running-mean clusters: (n0 * c + s) / (n0 + m).

    ``clusters`` has ``cluster_id, n, center``; each new point joins the
    cluster with the nearest centre. Clusters receiving no point keep theirs.
    """
    centers = centers_of(clusters)
    a = assign(new_points, centers, features)
    add = a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("m"),
                                       *elementwise_sums(F.col(features), dim))
    j = clusters.join(add, "cluster_id", "left").fillna(0, subset=["m"])
    n = F.col("n") + F.col("m")
    # A cluster that never had a point keeps the centre it was given.
    center = F.when(n == 0, F.col("center")).otherwise(
        F.array(*[(F.col("n") * F.get(F.col("center"), d)
                   + F.coalesce(F.col(f"_s{d}"), F.lit(0.0))) / n for d in range(dim)]))
    return j.select("cluster_id", n.alias("n"), center.alias("center"))


def _cluster_sums(state: dict[int, Centers],
                  dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up a task's vectors by their nearest centre under every k, ties to the lower id, NaN last."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {k: np.zeros((len(centers), dim + 2)) for k, centers in state.items()}
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            for k, centers in state.items():
                with np.errstate(all="ignore"):
                    dist = sum((x[:, d, None] - np.array([c[d] for _, c in centers])) ** 2 for d in range(dim))
                odd = np.isnan(dist)
                near = np.argmin(np.where(odd, np.inf, dist), axis=1)
                rows = np.arange(len(x))
                near = np.where(odd[rows, near], np.argmin(odd, axis=1), near)
                for at, values in enumerate([np.ones(len(x)), dist[rows, near], *x.T]):
                    found[k][:, at] += np.bincount(near, values, len(centers))
        rows = [{"k": k, "cluster_id": i, "n": int(row[0]), "cost": row[1], "sums": row[2:].tolist()}
                for k, centers in state.items() for (i, _), row in zip(centers, found[k]) if row[0]]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("k", pa.int32()), ("cluster_id", pa.int32()), ("n", pa.int64()), ("cost", pa.float64()),
            ("sums", pa.list_(pa.float64()))]))

    return sums


def cost_by_k(points: DataFrame, ks: Sequence[int], checkpoints: Sequence[int], dim: int,
              features: str = "features", order_col: str = "vec_id") -> DataFrame:
    """Within-cluster squared error after each round count in ``checkpoints``, for each k.

    All k run side by side: each pass assigns every point under every k's
    centres and aggregates per ``(k, cluster)``, so a pass is one job whatever
    the number of k. A task sends one row per cluster. Pass p assigns with the centres after p - 1 rounds, which
    gives both the next centres and the cost of the clustering after p - 1
    rounds. -> ``k, rounds, clusters, cost``.
    """
    spark = points.sparkSession
    init = first_rows_as_centers(points, max(ks), order_col, features)
    state = {k: init[:k] for k in ks}
    points = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for p in range(1, max(checkpoints) + 2):
        agg = (points.mapInArrow(_cluster_sums(state, dim),
                                 "k int, cluster_id int, n long, cost double, sums array<double>")
               .groupBy("k", "cluster_id").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"),
                                               *elementwise_sums(F.col("sums"), dim)).collect())
        if p - 1 in checkpoints:
            for k in ks:
                rows = [r for r in agg if r["k"] == k]
                results.append((k, p - 1, len(rows), float(sum(r["cost"] for r in rows))))
        for k in ks:
            rows = sorted((r for r in agg if r["k"] == k), key=lambda r: r["cluster_id"])
            state[k] = [(int(r["cluster_id"]), [r[f"_s{d}"] / r["n"] for d in range(dim)])
                        for r in rows]
    points.unpersist()
    return spark.createDataFrame(results, "k int, rounds int, clusters int, cost double")
