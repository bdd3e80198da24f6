"""Matrix products over tables.

A sparse matrix is a table of cells ``(i, j, v)``; missing cells and null values are zero
and a cell stored twice is one cell.  A dense matrix is a table of rows ``(i, row)``.
The products here multiply a tall matrix A (any number of rows) by a small matrix B whose
declared shape bounds its size, so B is broadcast and A streams through once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ShapeError(ValueError):
    """A matrix does not have the declared shape, or inner sizes disagree."""


def row_dot(df: DataFrame, a: str, b: str, out: str = "dot") -> DataFrame:
    """Sum of a[k] * b[k] for each row of a table of vector pairs (null when lengths differ)."""
    products = F.zip_with(F.col(a), F.col(b), lambda x, y: x * y)
    dot = F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)
    return df.withColumn(out, F.when(F.size(a) == F.size(b), dot))


def check_cells_shape(cells: DataFrame, n_rows: int | None, n_cols: int, name: str) -> None:
    """Fail unless every cell lies inside the declared shape (``n_rows`` None: rows are
    not declared, only the column range is checked)."""
    outside = (F.col("j") < 0) | (F.col("j") >= n_cols)
    if n_rows is not None:
        outside = outside | (F.col("i") < 0) | (F.col("i") >= n_rows)
    if cells.where(outside).limit(1).count() > 0:
        shape = f"{n_rows if n_rows is not None else 'any'} x {n_cols}"
        raise ShapeError(f"matrix {name} has cells outside its declared shape {shape}")


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One cell per (i, j) with null values as zero; copies are removed by a partial
    aggregation before the shuffle, so a cell stored many times costs one row per task."""
    return cells.groupBy("i", "j").agg(F.coalesce(F.first("v"), F.lit(0.0)).alias("v"))


def _dense_small(b_cells: DataFrame, n_inner: int, n_out: int) -> np.ndarray:
    """B as a dense array; its size is bounded by its checked shape."""
    dense = np.zeros((n_inner, n_out))
    for r in distinct_cells(b_cells).collect():
        dense[int(r["i"]), int(r["j"])] = float(r["v"])
    return dense


def check_inner_sizes(a_cols: int, b_rows: int) -> None:
    """Fail before any job when A's column count differs from B's row count."""
    if a_cols != b_rows:
        raise ShapeError(f"A has {a_cols} columns but B has {b_rows} rows")


def matmul_cells(
    a_cells: DataFrame, b_cells: DataFrame, n_inner: int, n_out: int, b_rows: int | None = None
) -> DataFrame:
    """C = A x B as cells ``(i, j, v)`` for every row i of A and every j < n_out, zeros included.

    Shapes are checked first: A has ``n_inner`` columns and B is ``b_rows x n_out``
    (``b_rows`` defaults to ``n_inner``), and the inner sizes must agree.  B's
    rows become one broadcast row per k holding its ``n_out`` values; each A cell
    (i, k, v) joins B's row k, and one aggregation per i sums ``v * B[k, j]`` for all j
    at once.  Every A row gets all ``n_out`` cells.
    """
    check_inner_sizes(n_inner, n_inner if b_rows is None else b_rows)
    check_cells_shape(a_cells, None, n_inner, "A")
    check_cells_shape(b_cells, n_inner, n_out, "B")
    b_rows = distinct_cells(b_cells).groupBy(F.col("i").alias("k")).agg(
        *[F.sum(F.when(F.col("j") == c, F.col("v"))).alias(f"b{c}") for c in range(n_out)]
    )
    a = distinct_cells(a_cells)
    joined = a.join(F.broadcast(b_rows), a["j"] == b_rows["k"], "left")
    sums = joined.groupBy("i").agg(
        *[F.sum(F.col("v") * F.coalesce(F.col(f"b{c}"), F.lit(0.0))).alias(f"c{c}") for c in range(n_out)]
    )
    row = F.array(*[F.col(f"c{c}") for c in range(n_out)])
    return sums.select("i", F.posexplode(row).alias("j", "v")).select(
        "i", F.col("j").cast("long").alias("j"), "v"
    )


def _multiply_block(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cells of the product of some rows of P and some columns of Q, about ``most`` products at a time.

    A cell has the ``line`` of the product that it adds to (P's row or Q's column), the inner
    index ``k`` and ``v``; ``left`` marks the cells of P.
    """
    cells = pa.Table.from_batches(batches)
    sides = []
    for side in (cells.filter(cells["left"]), cells.filter(pc.invert(cells["left"]))):
        lines = pc.dictionary_encode(side["line"].combine_chunks(), null_encoding="encode")
        sides.append((lines.dictionary, lines.indices.to_numpy().astype(np.int64), side["k"].to_numpy(), side["v"].to_numpy()))
    (rows, i, p_k, p), (columns, j, q_k, q) = sides
    order = np.argsort(q_k, kind="stable")
    j, q_k, q = j[order], q_k[order], q[order]
    order = np.lexsort((p_k, i))  # sums go by k, whatever order the cells come in
    i, p_k, p = i[order], p_k[order], p[order]
    first = np.searchsorted(q_k, p_k, "left")
    times = np.searchsorted(q_k, p_k, "right") - first
    done = np.append(0, np.cumsum(times))
    ends = np.flatnonzero(np.append(i[1:] != i[:-1], True)[: len(i)]) + 1  # a row of the product is summed at once
    at = 0
    while at < len(i):
        stop = ends[max(np.searchsorted(done[ends], done[at] + most, "right") - 1, np.searchsorted(ends, at, "right"))]
        left = np.repeat(np.arange(at, stop), times[at:stop])
        right = first[left] + np.arange(done[at], done[stop]) - done[left]
        cell, value = i[left] * len(columns) + j[right], p[left] * q[right]
        at = stop
        if len(cell):
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            cell = cell[begins]
            yield pa.record_batch(
                [rows.take(pa.array(cell // len(columns))), columns.take(pa.array(cell % len(columns))), pa.array(np.add.reduceat(value[order], begins))],
                ["i", "j", "v"],
            )


def matmul_large(p_cells: DataFrame, q_cells: DataFrame, blocks: int = 16) -> DataFrame:
    """C = P x Q as cells ``(i, j, v)`` where both sides may be of any size.

    Only cells to which a stored product adds are returned.  C is cut into ``blocks`` times
    ``blocks`` parts by the hashes of i and j.  Each part gets its rows of P and columns of Q, so
    that cells are copied ``blocks`` times but products, which are far more, are never shuffled,
    and an inner index with very many cells is spread over all parts.
    """
    p, q = (cells.where("v is not null").dropDuplicates(["i", "j"]) for cells in (p_cells, q_cells))
    part = lambda line: F.pmod(F.hash(line), F.lit(blocks))
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    p = p.where("j is not null").select(part("i").alias("down"), each.alias("across"), F.lit(True).alias("left"), F.col("i").alias("line"), F.col("j").alias("k"), "v")
    q = q.where("i is not null").select(each.alias("down"), part("j").alias("across"), F.lit(False).alias("left"), F.col("j").alias("line"), F.col("i").alias("k"), "v")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _multiply_block(batches)

    return p.union(q).groupBy("down", "across").applyInArrow(multiply, "i long, j long, v double")


def cells_to_rows(cells: DataFrame, n_cols: int) -> DataFrame:
    """Dense rows ``(i, row)`` of length ``n_cols`` from cells; missing cells are zero."""
    per_row = distinct_cells(cells).groupBy("i").agg(
        F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("_cells")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(n_cols - 1)),
        lambda k: F.coalesce(F.element_at(F.col("_cells"), k.cast("long")), F.lit(0.0)),
    )
    return per_row.select("i", dense.alias("row"))


def matmul_rows(a_rows: DataFrame, b: np.ndarray) -> DataFrame:
    """Dense product of row arrays with a small dense matrix, vectorized per Arrow batch.

    Each batch of A's rows becomes one NumPy matrix multiplied by the broadcast B.  A row
    whose length differs from B's row count fails the job.
    """
    b = np.asarray(b, dtype=float)
    n_inner, n_out = b.shape

    def multiply(batches):
        for batch in batches:
            ids = batch.column("i")
            rows = batch.column("row")
            lengths = np.diff(np.asarray(rows.offsets))
            if len(lengths) and (lengths != n_inner).any():
                raise ShapeError(f"a row of A does not have {n_inner} elements")
            values = rows.flatten().fill_null(0.0).to_numpy(zero_copy_only=False)
            product = values.reshape(len(batch), n_inner) @ b
            offsets = pa.array(np.arange(0, len(batch) * n_out + 1, n_out, dtype=np.int32))
            out_rows = pa.ListArray.from_arrays(offsets, pa.array(product.reshape(-1)))
            yield pa.RecordBatch.from_arrays([ids, out_rows], names=["i", "row"])

    return a_rows.select("i", "row").mapInArrow(multiply, "i long, row array<double>")


def matmul_cells_via_rows(
    a_cells: DataFrame, b_cells: DataFrame, n_inner: int, n_out: int, b_rows: int | None = None
) -> DataFrame:
    """The product as dense rows, from cell tables: A's rows assembled, B broadcast dense."""
    check_inner_sizes(n_inner, n_inner if b_rows is None else b_rows)
    check_cells_shape(a_cells, None, n_inner, "A")
    check_cells_shape(b_cells, n_inner, n_out, "B")
    b = _dense_small(b_cells, n_inner, n_out)
    return matmul_rows(cells_to_rows(a_cells, n_inner), b)
