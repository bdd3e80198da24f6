"""Jobs multiplying the tall sparse matrix ``matrix_a_cells`` by the small ``matrix_b_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import matrix
from tidewell.session import materialize, run_folder
from tidewell.sources.tables import read_table

# Declared shapes: A has 64 columns; B is 64 x 16.
INNER, OUTER = 64, 16


def matrix_product_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """C = A x B as cells, zeros included, after checking both shapes."""
    a = read_table(spark, data_dir, "matrix_a_cells")
    b = read_table(spark, data_dir, "matrix_b_cells")
    return matrix.matmul_cells(a, b, INNER, OUTER)


def matrix_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """C = A x B as dense rows, A assembled into 64-element rows and B broadcast dense."""
    a = read_table(spark, data_dir, "matrix_a_cells")
    b = read_table(spark, data_dir, "matrix_b_cells")
    return matrix.matmul_cells_via_rows(a, b, INNER, OUTER)


def large_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the two large sparse matrices, kept as a table of cells."""
    p, q = (read_table(spark, data_dir, name) for name in ("matrix_p_cells", "matrix_q_cells"))
    return materialize(matrix.matmul_large(p, q), f"{run_folder(spark, 'large_matrix_product')}/cells")


LARGE_MATRIX_PRODUCT_SQL = """
    WITH p AS (SELECT DISTINCT i, j, v FROM matrix_p_cells WHERE v IS NOT NULL),
    q AS (SELECT DISTINCT i, j, v FROM matrix_q_cells WHERE v IS NOT NULL)
    SELECT p.i, q.j, sum(p.v * q.v) AS v FROM p JOIN q ON p.j = q.i GROUP BY p.i, q.j"""

# DuckDB statement for the product cells, over views named like the tables.
MATRIX_PRODUCT_CELLS_SQL = """
    WITH a AS (SELECT i, j, coalesce(first(v), 0) AS v FROM matrix_a_cells GROUP BY i, j),
    b AS (SELECT i, j, coalesce(first(v), 0) AS v FROM matrix_b_cells GROUP BY i, j),
    rows AS (SELECT DISTINCT i FROM matrix_a_cells),
    grid AS (SELECT i, c AS j FROM rows, range(16) t(c)),
    prod AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j)
    SELECT grid.i, grid.j::BIGINT AS j, coalesce(prod.v, 0) AS v
    FROM grid LEFT JOIN prod ON grid.i = prod.i AND grid.j = prod.j"""
