"""Sparse matrix product over coordinate cells ``i, j, v``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 4_000_000  # products of two cells that are worth a task of their own
BLOCK_CELLS = 1_000_000  # cells of the product that a task adds up at once
SPREAD = 200  # blocks that a product may have whatever its size


def unique_cells(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse identical repeated cells; a coordinate with two different values raises."""
    keys = keys or ["i", "j"]
    agg = cells.groupBy(*keys).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    v = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.raise_error(F.lit("a matrix coordinate holds two different values")))
    return agg.select(*keys, v.alias("v"))


def _blocks(m: DataFrame, n: DataFrame) -> tuple[int, int] | None:
    """Into how many blocks of M's rows and of N's columns the product is cut.

    None where copying the cells to all blocks that need them would take more room than the single
    products of two cells, as for matrices that hold few cells a row.
    """
    left = m.groupBy("j").agg(F.count("*").cast("double").alias("a"))
    right = n.groupBy(F.col("i").alias("j")).agg(F.count("*").cast("double").alias("b"))
    products = left.join(right, "j").agg(F.sum(F.col("a") * F.col("b"))).first()[0] or 0.0
    rows, m_cells = m.agg(F.approx_count_distinct("i"), F.count("*")).first()
    columns, n_cells = n.agg(F.approx_count_distinct("j"), F.count("*")).first()
    most = max(SPREAD, min(rows * columns, products) / BLOCK_CELLS)
    blocks = max(1.0, min(most, products / BLOCK_PRODUCTS))
    # The cells of M are copied once per block of columns, those of N once per block of rows.
    across = max(1, round((blocks * n_cells / max(m_cells, 1)) ** 0.5))
    down = max(1, math.ceil(blocks / across))
    return (down, across) if m_cells * across + n_cells * down < products else None


def matmul(m: DataFrame, n: DataFrame) -> DataFrame:
    """Product of sparse M(i, j) and N(j, k) -> ``i, j, v`` (``j`` is the product column).

    A cell is produced when some inner index has both factors stored, even if
    the sum is 0. The product is cut into blocks, and every block gets the cells
    of its rows and columns. So a sum is finished in the task that begins it, and
    only cells of the factors are shuffled, never products or partial sums.
    """
    cut = _blocks(m, n)
    m = unique_cells(m)
    n = unique_cells(n)
    if cut is None:
        right = n.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").alias("nv"))
        prod = m.join(right, "j").select("i", "k", (F.col("v") * F.col("nv")).alias("p"))
        return (prod.groupBy("i", "k").agg(F.sum("p").alias("v"))
                .select("i", F.col("k").alias("j"), "v"))
    down, across = cut
    blocks = down * across

    def lists(cells: DataFrame, at: str, inner: str, cut: int) -> DataFrame:
        """The cells of each inner index, in one list per block of rows or columns."""
        own = F.pmod(F.xxhash64(at), F.lit(cut)).cast("int")
        return (cells.select(F.col(inner).alias("inner"), own.alias("own"),
                             F.struct(F.col(at).alias("at"), "v").alias("cell"))
                .repartition(blocks, "inner", "own").groupBy("inner", "own")
                .agg(F.collect_list("cell").alias("cells")))

    def every(cut: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(cut - 1))).alias("other")

    left = lists(m, "i", "j", down).select("*", every(across)).select(
        (F.col("own") * across + F.col("other")).alias("block"), "inner", F.col("cells").alias("left"))
    right = lists(n, "j", "i", across).select("*", every(down)).select(
        (F.col("other") * across + F.col("own")).alias("block"), "inner", F.col("cells").alias("right"))
    met = (left.unionByName(right, allowMissingColumns=True).repartitionById(blocks, "block")
           .groupBy("block", "inner").agg(F.first("left", ignorenulls=True).alias("left"),
                                          F.first("right", ignorenulls=True).alias("right")))
    return (met.select("block", F.explode("left").alias("left"), "right")
            .select("block", "left", F.explode("right").alias("right"))
            .groupBy("block", F.col("left.at").alias("i"), F.col("right.at").alias("j"))
            .agg(F.sum(F.col("left.v") * F.col("right.v")).alias("v")).select("i", "j", "v"))


def matmul_full(m: DataFrame, n: DataFrame) -> DataFrame:
    """The product of M and N with a cell for every row of M and column of N, 0 where no cells meet.

    One more inner index, which no cell has, holds a 0 for every row of M and every column of N. Its
    products are the zeros of the grid, so they arise in the tasks that make the product and are not
    shuffled either.
    """
    # Decimals have room for an index beyond all 64-bit ones.
    wide, beyond = "decimal(20,0)", F.lit(str(2 ** 63)).cast("decimal(20,0)")
    zero = F.lit(0).cast("long").alias("v")
    rows = m.select("i").distinct().select("i", beyond.alias("j"), zero)
    columns = n.select("j").distinct().select(beyond.alias("i"), "j", zero)
    return matmul(m.select("i", F.col("j").cast(wide).alias("j"), "v").unionByName(rows),
                  n.select(F.col("i").cast(wide).alias("i"), "j", "v").unionByName(columns))
