"""Link-graph operators: adjacency inversion, PageRank.

PageRank keeps the edge table, weighted by ``1 / outdegree`` and hash
partitioned by source, cached for all rounds; each round shuffles only the
vertex ranks (to meet the edges) and the per-target partial sums. Every round
is saved through a :class:`RoundStore`, which cuts the lineage and lets a
stopped job resume from its last finished round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_position
from quarry.session import checkpoint_root
from quarry.sources.store import RoundStore


def invert(edges: DataFrame, src: str = "src", dst: str = "dst",
           out: str = "sources") -> DataFrame:
    """For every target, the sorted distinct sources pointing at it -> ``<dst>, <out>``."""
    return (edges.select(src, dst).distinct().groupBy(dst)
            .agg(F.sort_array(F.collect_list(src)).alias(out)))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Edges ``src, dst`` (a bag) with ``w = 1 / outdegree(src)``."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return edges.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w"))


def vertices_of(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("page"))
            .unionByName(edges.select(F.col("dst").alias("page"))).distinct())


def pagerank_round(wedges: DataFrame, ranks: DataFrame, vertices: DataFrame,
                   damping: float = 0.85) -> DataFrame:
    """rank'(v) = (1 - d) + d * sum over u -> v of rank(u) * w(u, v); no in-edges gives 1 - d."""
    contrib = (wedges.join(ranks.withColumnRenamed("page", "src"), "src")
               .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("_s")))
    return (vertices.join(contrib.withColumnRenamed("dst", "page"), "page", "left")
            .select("page", (F.lit(1.0 - damping)
                             + F.lit(damping) * F.coalesce(F.col("_s"), F.lit(0.0))).alias("rank")))


def pagerank(edges: DataFrame, rounds: int, store: RoundStore, damping: float = 0.85,
             partitions: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """``rounds`` PageRank rounds from rank 1.0 over the bag of edges ``src, dst``.

    ``start`` gives other ranks to begin with, as ``page, rank`` for every vertex. Ranks are not divided by the vertex count; rank held by vertices without
    out-edges is lost. Vertices are every source and target. The weighted
    edge table is written once to the store; each finished round is saved and
    committed, and a rerun with the same store resumes after the last one, or
    returns round ``rounds`` if it was saved. Another damping is refused.
    """
    store.bind({"job": "pagerank", "damping": damping})
    spark = edges.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = store.last_round()
    if last is None:
        saved = store.save(0, weighted_edges(edges), part="edges")
        store.save(0, start or vertices_of(saved).withColumn("rank", F.lit(1.0)))
        store.commit(0)
        last = 0
    wedges = (store.load(0, part="edges").repartition(n, "src")
              .persist(StorageLevel.MEMORY_AND_DISK))
    vertices = store.load(0).select("page").repartition(n, "page").persist(
        StorageLevel.MEMORY_AND_DISK)
    ranks = store.load(min(last, rounds))
    for r in range(last + 1, rounds + 1):
        # The ranks meet the edges on the source: a shuffle join reuses the cached
        # edges' partitioning, and small ranks are broadcast by adaptive execution.
        nxt = pagerank_round(wedges, ranks, vertices, damping)
        ranks = store.save(r, nxt)
        store.commit(r)
    wedges.unpersist()
    vertices.unpersist()
    return ranks


# PageRank rounds between checks of how far the ranks still move.
ROUNDS_AT_ONCE = 8


def exact_pagerank(edges: DataFrame, error: float, damping: float = 0.85) -> DataFrame:
    """Ranks within a share ``error`` of their limits over many rounds -> ``page, rank, left``.

    ``left`` is what one more round would add to a rank. The limit lies within ``error`` of every
    rank as soon as no ``left`` exceeds ``(1 - damping) * error``.
    """
    checkpoint_root(edges.sparkSession)
    wedges = weighted_edges(edges).repartition("src").persist()
    vertices = vertices_of(edges).persist()
    ranks = vertices.withColumn("rank", F.lit(1.0))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            before, ranks = ranks, pagerank_round(wedges, ranks, vertices, damping)
        both = (before.join(ranks.withColumnRenamed("rank", "_next"), "page")
                .select("page", "rank", (F.col("_next") - F.col("rank")).alias("left"))
                .checkpoint(eager=True))
        if both.where(F.abs("left") > (1 - damping) * error).isEmpty():
            wedges.unpersist()
            vertices.unpersist()
            return both
        ranks = both.select("page", (F.col("rank") + F.col("left")).alias("rank"))


def push_changes(changes: DataFrame, links: DataFrame, least: float,
                 damping: float = 0.85) -> DataFrame:
    """Carry changes of rank along the links until each is at most ``least`` -> ``page, gained, left``.

    ``changes`` has ``page, left``: rank that a page has yet to take up. A page takes up all of it at
    once and passes ``damping`` times as much on, in equal parts to its links. ``gained`` sums what a
    page took up and ``left`` what remains. Only pages that changes reach are shuffled; ``links``
    (``title, links``) is scanned once a round.
    """
    checkpoint_root(changes.sparkSession)
    work = changes.select("page", F.lit(0.0).alias("gained"), "left").checkpoint(eager=True)
    moving = F.abs("left") > least
    while not work.where(moving).isEmpty():
        # Both uses of ``work`` share one computation, as they begin at the same shuffle.
        for _ in range(2):
            taken = F.when(moving, F.col("left")).otherwise(0.0)
            kept = work.select("page", F.col("gained") + taken, F.col("left") - taken)
            passed = (work.where(moving).join(links, F.col("page") == F.col("title"))
                      .select(F.explode("links"), F.lit(0.0), F.col("left") * damping / F.size("links")))
            work = (kept.union(passed).toDF("page", "gained", "left").groupBy("page")
                    .agg(F.sum("gained").alias("gained"), F.sum("left").alias("left")))
        work = work.checkpoint(eager=True)
    return work


def ranked_pages(ranks: DataFrame, limit: int | None = None) -> DataFrame:
    """Pages by rank descending, then page -> ``page, rank, position``.

    With ``limit`` this is a bounded top-n (each task keeps its best n);
    without, positions come from a range-partitioned global order.
    """
    if limit is not None:
        top = ranks.orderBy(F.col("rank").desc(), F.col("page")).limit(limit)
        w = Window.orderBy(F.col("rank").desc(), F.col("page"))
        return top.withColumn("position", F.row_number().over(w).cast("long"))
    return with_global_position(ranks, [F.col("rank").desc(), F.col("page").asc()])
