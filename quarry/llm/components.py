"""Connected components of an undirected graph, by joins that keep every hub spread out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for ``a``, ``b`` edges.

    Each round hangs every node and its neighbours on the smallest of them, which halves the
    longest way at least every other round. A round is written to the shared checkpoint folder,
    so plans stay short and a lost executor costs one round.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "components")

    def save(df: DataFrame, n: int) -> DataFrame:
        df.write.parquet(f"{folder}/{n}")
        return spark.read.parquet(f"{folder}/{n}")

    # Edges point from a node to a smaller one.
    now = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b")).distinct(), 0)
    total, n = None, 0
    while True:
        n += 1
        # Larger neighbours move to the smallest neighbour of all, then smaller ones do.
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                          F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").union(least.select("a", "low")).distinct())
        now = save(small, n)
        # Done when the edges are stars: no node is both an end and a centre, or an end twice.
        ends = now.groupBy("a").agg(F.count("*").alias("n"))
        state = (ends.select(F.max("n")).first()[0] or 1,
                 ends.join(now.select(F.col("b").alias("a")).distinct(), "a", "left_semi").count())
        if state == (1, 0):
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
