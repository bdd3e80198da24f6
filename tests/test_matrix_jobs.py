"""Matrix products against DuckDB, each other and a worked example."""

import os

import pytest

from tests.oracle import assert_same_rows
from tidewell.operators import matrix
from tidewell.plans import matrix as plans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_cells_match_duckdb(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(
        plans.matrix_product_cells(spark, data_dir), data_dir, plans.MATRIX_PRODUCT_CELLS_SQL,
        ["i", "j"], rel=1e-9, abs_tol=1e-9,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_equal_cells(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cells = {(r.i, r.j): r.v for r in plans.matrix_product_cells(spark, data_dir).collect()}
    rows = plans.matrix_product_rows(spark, data_dir).collect()
    assert len(rows) * plans.OUTER == len(cells)
    for r in rows:
        assert len(r.row) == plans.OUTER
        for j, v in enumerate(r.row):
            assert v == pytest.approx(cells[(r.i, j)], abs=1e-9)


def _cells(spark, dense):
    return spark.createDataFrame(
        [(i, j, float(v)) for i, row in enumerate(dense) for j, v in enumerate(row)],
        "i long, j long, v double",
    )


def test_worked_example_and_shape_error(spark):
    a = _cells(spark, [[1, 2, 3], [4, 5, 6]])
    b = _cells(spark, [[7, 8], [9, 10], [11, 12]])
    got = {(r.i, r.j): r.v for r in matrix.matmul_cells(a, b, 3, 2).collect()}
    assert got == {(0, 0): 58, (0, 1): 64, (1, 0): 139, (1, 1): 154}
    rows = {r.i: list(r.row) for r in matrix.matmul_cells_via_rows(a, b, 3, 2).collect()}
    assert rows == {0: [58, 64], 1: [139, 154]}
    with pytest.raises(matrix.ShapeError):
        matrix.matmul_cells(a, a, 3, 3, b_rows=2)
    with pytest.raises(matrix.ShapeError):
        matrix.matmul_cells(a, b, 2, 2)


def test_copies_and_nulls(spark):
    a = spark.createDataFrame(
        [(0, 0, 2.0), (0, 0, 2.0), (0, 1, None), (5, 1, None)], "i long, j long, v double"
    )
    b = _cells(spark, [[1, 1], [3, 3]])
    got = {(r.i, r.j): r.v for r in matrix.matmul_cells(a, b, 2, 2).collect()}
    assert got == {(0, 0): 2.0, (0, 1): 2.0, (5, 0): 0.0, (5, 1): 0.0}


def test_row_length_is_checked(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], "i long, row array<double>")
    with pytest.raises(Exception, match="elements"):
        matrix.matmul_rows(rows, [[1.0], [1.0]]).collect()


def test_row_dot(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0]), ([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    assert [r.dot for r in matrix.row_dot(df, "a", "b").collect()] == [11.0, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_large_product_matches_duckdb(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(plans.large_matrix_product(spark, data_dir), data_dir, plans.LARGE_MATRIX_PRODUCT_SQL, ["i", "j"])


def test_products_of_a_common_index_are_not_shuffled(spark):
    p = spark.createDataFrame([(i, i % 2, 1.0 + i) for i in range(300)], "i long, j long, v double")
    q = spark.createDataFrame([(k, j, 2.0 - k) for k in (0, 1, 5) for j in range(0, 300, k + 1)], "i long, j long, v double")
    product = matrix.matmul_large(p, q)
    assert {(r.i, r.j): r.v for r in product.collect()} == {
        (i, j): (1.0 + i) * (2.0 - i % 2) for i in range(300) for j in range(0, 300, i % 2 + 1)
    }
    assert "Join" not in product._jdf.queryExecution().executedPlan().toString()
