"""Matrix jobs over ``matrix_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import linalg
from quarry.operators.vectors import random_matrix as make_random_matrix
from quarry.sources.files import read_matrix, write_lines
from quarry.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (read_table(spark, data_dir, "matrix_cells").filter(F.col("matrix") == name)
            .select("i", "j", "v"))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the sparse matrices M and N; a cell for every (i, k) with a shared inner index."""
    return linalg.matmul(_cells(spark, data_dir, "M"), _cells(spark, data_dir, "N"))


MATRIX_MULTIPLY_SQL = """
WITH m AS (SELECT DISTINCT i, j, v FROM matrix_cells WHERE matrix = 'M'),
n AS (SELECT DISTINCT i, j, v FROM matrix_cells WHERE matrix = 'N')
SELECT m.i, n.j AS j, CAST(sum(m.v * n.v) AS BIGINT) AS v
FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j
"""


def run_matrix_multiply(spark: SparkSession, m_path: str, n_path: str, output_path: str) -> None:
    """Entry point: read ``i,j<TAB>v`` cell files of M and N and write the product the same way."""
    prod = linalg.matmul(read_matrix(spark, m_path), read_matrix(spark, n_path))
    write_lines(prod.select(F.format_string("%d,%d\t%d", "i", "j", "v")), output_path)


def matrix_multiply_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of M and N with every cell of the grid, zeros included."""
    return linalg.matmul_full(_cells(spark, data_dir, "M"), _cells(spark, data_dir, "N"))


MATRIX_MULTIPLY_FULL_GRID_SQL = f"""
WITH p AS ({MATRIX_MULTIPLY_SQL}),
r AS (SELECT DISTINCT i FROM matrix_cells WHERE matrix = 'M'),
c AS (SELECT DISTINCT j FROM matrix_cells WHERE matrix = 'N')
SELECT r.i, c.j, coalesce(p.v, 0) AS v FROM r CROSS JOIN c LEFT JOIN p ON p.i = r.i AND p.j = c.j
"""


def run_matrix_multiply_full_grid(spark: SparkSession, m_path: str, n_path: str, output_path: str) -> None:
    """Entry point: like :func:`run_matrix_multiply`, with a line for every cell of the product."""
    prod = linalg.matmul_full(read_matrix(spark, m_path), read_matrix(spark, n_path))
    write_lines(prod.select(F.format_string("%d,%d\t%d", "i", "j", "v")), output_path)


def random_matrix(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """A dense random matrix of integers 0-99 with the shape of M (largest i by largest j)."""
    shape = _cells(spark, data_dir, "M").agg(F.max("i"), F.max("j")).first()
    rows, cols = int(shape[0] or 0), int(shape[1] or 0)
    return make_random_matrix(spark, rows, cols, seed)
