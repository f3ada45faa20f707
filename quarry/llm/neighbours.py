"""Approximate nearest neighbours by inner product in robust-pruned directed graphs.

Vectors are dealt to shards by a hash of their id. A shard's graph is built in growing batches:
greedy searches of the graph so far propose neighbours for each new vector, and relaxed distance
pruning keeps a diverse few, dropping a candidate if a kept neighbour is clearly nearer to it than
the new vector is. A query runs a beam search in every shard, and the shards' best are merged.

The largest inner product is turned into the nearest distance by one more coordinate that brings
all vectors of a shard to the same length, so vectors need not be normalised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEGREE = 32
RELAXED = 1.2  # how much nearer a kept neighbour must be to drop a candidate
STARTS = 16  # vectors at which every search begins
AT_ONCE = 512  # searches that advance together


class Graph:
    """A graph over the rows of ``vectors``; the same input always gives the same graph."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = 64):
        lengths = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
        order = np.random.default_rng(7).permutation(len(vectors))
        self.order = order  # row of each node
        self.points = np.column_stack([vectors, extra]).astype(np.float32)[order]
        self.squares = (self.points ** 2).sum(axis=1)
        self.edges = np.full((len(order), degree), -1, np.int32)
        self.degree = degree
        done = min(len(order), 2 * degree)
        self._connect(np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < len(order):
            new = np.arange(done, min(len(order), 2 * done, done + AT_ONCE))
            self._connect(new, self.search(self.points[new], beam, done)[0])
            done = new[-1] + 1

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances from each point to its row of nodes, up to the point's own length."""
        return self.squares[nodes] - 2 * np.matmul(self.points[nodes], points[:, :, None])[:, :, 0]

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        self.edges[nodes] = kept = self._prune(nodes, candidates)
        # Each new edge also leads back, which may call for pruning at its other end.
        to, back = kept.ravel(), np.repeat(nodes, self.degree)
        back, to = back[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        ends, first, n = np.unique(to[order], return_index=True, return_counts=True)
        for at in range(0, len(ends), AT_ONCE):
            some = slice(at, at + AT_ONCE)
            more = np.full((len(ends[some]), n[some].max()), -1, np.int32)
            column = np.arange(n[some].sum()) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
            start = first[some][0]
            more[np.repeat(np.arange(len(more)), n[some]), column] = \
                back[order][start:start + n[some].sum()]
            self.edges[ends[some]] = self._prune(
                ends[some], np.column_stack([self.edges[ends[some]], more]))

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        out = np.full((len(nodes), self.degree), -1, np.int32)
        for at in range(0, len(nodes), 64):  # bounds the table of distances between candidates
            own, some = nodes[at:at + 64], np.sort(candidates[at:at + 64], axis=1)
            gone = (some < 0) | (some == own[:, None])
            gone[:, 1:] |= some[:, 1:] == some[:, :-1]
            near = np.maximum(self._distances(self.points[own], some)
                              + self.squares[own][:, None], 0)
            points, squares = self.points[some], self.squares[some]
            between = np.maximum(squares[:, :, None] + squares[:, None, :]
                                 - 2 * np.matmul(points, points.transpose(0, 2, 1)), 0)
            near[gone] = np.inf
            rows = np.arange(len(own))
            left = near.copy()
            for k in range(self.degree):
                best = left.argmin(axis=1)
                found = np.isfinite(left[rows, best])
                if not found.any():
                    break
                out[at:at + 64, k][found] = some[rows, best][found]
                left[RELAXED ** 2 * between[rows, best] <= near] = np.inf
                left[rows, best] = np.inf
        return out

    def search(self, points: np.ndarray, beam: int, among: int | None = None
               ) -> tuple[np.ndarray, np.ndarray]:
        """Nodes (-1 where there are fewer) and distances of the ``beam`` nearest found."""
        n, rows = among or len(self.order), np.arange(len(points))[:, None]
        starts = np.tile(np.linspace(0, n - 1, min(STARTS, n)).astype(np.int32), (len(points), 1))
        seen = np.zeros((len(points), n + 1), bool)  # the last column is for missing edges
        seen[:, -1] = True
        seen[rows, starts] = True
        width = max(beam, starts.shape[1])
        nodes = np.full((len(points), width), -1, np.int32)
        far = np.full((len(points), width), np.inf, np.float32)
        nodes[:, :starts.shape[1]], far[:, :starts.shape[1]] = starts, self._distances(points, starts)
        used = nodes < 0
        while not used.all():
            # The four nearest nodes that are not used yet lead on.
            pick = np.argsort(np.where(used, np.inf, far), axis=1)[:, :4]
            step = np.where(used[rows, pick], -1, nodes[rows, pick])
            used[rows, pick] = True
            new = np.where(step[:, :, None] >= 0, self.edges[step], -1).reshape(len(points), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            distances = np.where(new >= 0, self._distances(points, new), np.inf)
            nodes, far = np.column_stack([nodes, new]), np.column_stack([far, distances])
            used = np.column_stack([used, new < 0])
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            nodes, far, used = nodes[rows, best], far[rows, best], used[rows, best]
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        return nodes[rows, best], far[rows, best]


def usable(vector: str) -> Column:
    """Whether a vector takes part: it and all its components are given, finite and not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20,
           beam: int = 96, shard_rows: int = 50_000, least_shards: int = 8) -> DataFrame:
    """The ``k`` nearest of all other rows, by inner product, for each row with ``is_query``.

    Result: ``query``, ``rank`` (from 1), ``key`` and ``score`` in double precision; ties go to the
    smaller key. Rows without a key or a usable vector take no part; vectors are compared with
    those of their own length. Rows that share a vector are one node with their smallest keys, of
    which no result can need more than ``k`` + 1. Shards hold about ``shard_rows`` rows, or fewer
    so that there are ``least_shards``; a task holds one shard, and queries pass through it.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("key"),
                           F.col(vector).cast("array<double>").alias("vector"),
                           is_query.alias("is_query"))
            .where(F.col("key").isNotNull() & usable("vector"))
            .withColumn("size", F.size("vector")))
    # One row for each length of vector.
    sizes = rows.groupBy("size").agg(F.count("*").alias("n")).select("size", F.greatest(
        F.lit(least_shards), F.ceil(F.col("n") / shard_rows)).cast("int").alias("shards"))
    first = Window.partitionBy("vector").orderBy("key")
    nodes = (rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
             .groupBy("size", "vector").agg(F.array_sort(F.collect_list("key")).alias("keys"))
             .join(F.broadcast(sizes), "size")
             .select("size", F.pmod(F.xxhash64("vector"), "shards").cast("int").alias("shard"),
                     F.lit(0).alias("nth"), F.lit(None).cast("long").alias("query"), "vector", "keys"))
    # nth tells rows apart that share a key.
    asked = (rows.where("is_query")
             .withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("vector")))
             .join(F.broadcast(sizes), "size")
             .select("size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                     "nth", F.col("key").alias("query"), "vector",
                     F.lit(None).cast("array<long>").alias("keys")))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, nodes before queries."""
        now, graph, waiting, keys, points = None, None, [], [], np.empty(0)
        for batch in batches:
            columns = [batch.column(i) for i in range(4)]
            shard = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns[:2]])
            asks = columns[2].to_numpy() > 0
            cuts = np.flatnonzero((shard[1:] != shard[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(asks)]):
                if a == b:
                    continue
                some = batch.slice(a, b - a)
                values = some.column(4).flatten().to_numpy().reshape(b - a, -1)
                if tuple(shard[a]) != now:
                    now, graph, waiting, keys = tuple(shard[a]), None, [], []
                if not asks[a]:
                    waiting.append(values)
                    keys += some.column(5).to_pylist()
                    continue
                if not keys:
                    continue
                if graph is None:
                    points = np.concatenate(waiting)
                    graph, waiting = Graph(points), []
                for at in range(0, len(values), AT_ONCE):
                    yield answers(graph, points, keys, some.slice(at, AT_ONCE),
                                  values[at:at + AT_ONCE])

    def answers(graph, points, keys, asked, values) -> pa.RecordBatch:
        # The coordinate that evens out lengths is 0 for a query.
        queries = np.column_stack([values, np.zeros(len(values))]).astype(np.float32)
        found = graph.search(queries, beam)[0]
        out = []
        for query, nth, value, near in zip(asked.column(3).to_pylist(), asked.column(2).to_pylist(),
                                           values, found):
            near = graph.order[near[near >= 0]]
            scores = (points[near] * value).sum(axis=1)
            hits = []
            for score, i in sorted(zip((-scores).tolist(), near.tolist()))[:k + 1]:
                own = list(keys[i])
                if query in own and np.array_equal(points[i], value):
                    own.remove(query)
                hits += [(score, key) for key in own]
            out += [(query, nth, key, -score) for score, key in sorted(hits)[:k]]
        return pa.record_batch([pa.array(list(x), t) for x, t in zip(
            zip(*out) if out else [()] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
            names=["query", "nth", "key", "score"])

    best = Window.partitionBy("query", "nth").orderBy(F.desc("score"), "key")
    return (nodes.unionByName(asked).select("size", "shard", "nth", "query", "vector", "keys")
            .repartition(parts, "size", "shard").sortWithinPartitions("size", "shard", "nth", "query")
            .mapInArrow(run, "query long, nth int, key long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "key", "score"))
