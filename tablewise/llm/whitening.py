"""Whitening of vectors: uncorrelated components of unit variance, by distributed block matrices.

The centred vectors lie in a block matrix, one column each. Its product with
its own transpose is the scatter matrix, which is as small as the vectors are
long; its eigenvectors, scaled to unit variance, times the block matrix are the
whitened vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.windows import positions
from tablewise.session import saved

# Numbers in a block of vectors, and blocks that one task multiplies for the scatter matrix.
BLOCK_NUMBERS = 131_072
BLOCKS_A_TASK = 16


@dataclass
class Whitening:
    """A fitted whitening: one row of the matrix for each component, by falling variance."""

    n: int
    sums: list  # of the fitted vectors, by dimension
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    matrix: np.ndarray

    def centred(self, vector: F.Column) -> F.Column:
        return F.zip_with(vector, F.lit([float(s / self.n) for s in self.sums]), lambda x, mean: x - mean)


def _blocks(rows: DataFrame, vector: str, length: int) -> tuple[DataFrame, int, int]:
    """Blocks of vectors in the order of row_index (from 1): the table (block, numbers), their number and vectors in each."""
    width = max(1, BLOCK_NUMBERS // length)
    row = F.struct("row_index", F.col(vector).alias("vector"))
    grouped = rows.groupBy(F.floor((F.col("row_index") - 1) / width).alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    # Written once, as a product reads the blocks more than once and must find the same order.
    blocks = saved(grouped.select("block", F.flatten(F.transform("rows", lambda r: r["vector"])).alias("numbers")), "vector_blocks")
    return blocks, blocks.count(), width


def _matrix(blocks: DataFrame, length: int, width: int, across: int, down: int = 1) -> BlockMatrix:
    """A matrix with the vectors as columns; its blocks fill a grid of that size column by column.

    The last block is filled up with zeros.
    """

    def place(row) -> tuple:
        numbers = np.zeros(length * width)
        numbers[: len(row.numbers)] = row.numbers
        return (int(row.block) % down, int(row.block) // down), DenseMatrix(length, width, numbers)

    return BlockMatrix(blocks.rdd.map(place), length, width, length * down, width * across)


def scatter(rows: DataFrame, vector: str, length: int) -> np.ndarray:
    """Sum of the outer products of all vectors with themselves; rows has row_index."""
    blocks, n, width = _blocks(rows, vector, length)
    columns = _matrix(blocks, length, width, n)
    # The Python method has no argument for the number of tasks that share the inner dimension; one task would hold all vectors.
    product = columns._java_matrix_wrapper.call("multiply", columns.transpose()._java_matrix_wrapper._java_model, -(-n // BLOCKS_A_TASK))
    return BlockMatrix(product, length, length).toLocalMatrix().toArray()


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit a whitening to a table (vector) of equally long arrays; None if nothing varies.

    Components without variance, beyond rounding, can't be whitened and are left out.
    """
    rows = positions(vectors.select("vector"), ["vector"])
    rows = saved(rows, "whitening_rows")
    sums = [r[1] for r in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).orderBy("at").collect()]
    n = rows.count()
    if not sums:
        return None
    fit = Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((0, len(sums))))
    covariance = scatter(rows.select("row_index", fit.centred(F.col("vector")).alias("vector")), "vector", len(sums)) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [k for k in np.argsort(-variances) if variances[k] > 1e-12 * np.trace(covariance)][:components]
    if not order:
        return None
    fit.variances, fit.explained = variances[order], variances[order] / np.trace(covariance)
    axes = axes[:, order].T
    axes = axes * np.sign(axes[np.arange(len(order)), np.abs(axes).argmax(axis=1)])[:, None]  # the sign is free: the largest weight is positive
    fit.matrix = axes / np.sqrt(fit.variances)[:, None]
    return fit


def whitened(rows: DataFrame, fit: Whitening) -> DataFrame:
    """row_index and whitened (an array, by component) of rows (row_index, vector).

    The blocks lie in a square grid, because Spark divides the blocks of a
    product by rows and columns alike: one long row of blocks would use few
    partitions. The matrix therefore stands once for each row of the grid.
    """
    length, kept = len(fit.sums), len(fit.matrix)
    blocks, n, width = _blocks(rows.select("row_index", fit.centred(F.col("vector")).alias("vector")), "vector", length)
    down = max(1, math.isqrt(n))
    across = max(1, -(-n // down))
    grid = _matrix(blocks, length, width, across, down)
    weights = DenseMatrix(kept, length, fit.matrix.ravel(order="F"))
    diagonal = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((k, k), weights) for k in range(down)]), kept, length, kept * down, length * down)

    def columns(block: tuple) -> list[tuple]:
        (k, j), values = block
        first = (j * down + k) * width + 1
        return [(first + at, column) for at, column in enumerate(values.toArray().T.tolist())]

    return diagonal.multiply(grid).blocks.flatMap(columns).toDF("row_index bigint, whitened array<double>")


def identity_error(rows: DataFrame, components: int, n: int) -> float:
    """Largest distance of an entry of the covariance of n whitened vectors (row_index, whitened) from the identity."""
    return float(np.abs(scatter(rows, "whitened", components) / n - np.eye(components)).max())


def is_finite(vector: F.Column) -> F.Column:
    """Whether a vector is there and holds neither null nor non-finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def whiten(table: DataFrame, components: int | None = None) -> DataFrame:
    """Whiten table (id, vector of whole numbers or doubles): id, vector, component, whitened and more for each row and component.

    The fit takes each distinct vector once, with divisor n; n, sums (by
    dimension), explained (a component's share of the variance) and
    identity_error describe it. Rows whose vector is null, holds null or
    non-finite numbers or isn't of the commonest length are left out. Repeated
    rows stay. Without a component that varies the result is empty.
    """
    finite = table.where(is_finite(F.col("vector")) & (F.size("vector") > 0))
    kind = table.schema["vector"].dataType.simpleString()
    empty = f"id {table.schema['id'].dataType.simpleString()}, vector {kind}, component int, whitened double, n bigint, sums {kind}, explained double, identity_error double"
    usual = finite.agg(F.mode(F.size("vector"), True)).first()[0]
    if usual is None:
        return table.sparkSession.createDataFrame([], empty)
    rows = saved(positions(finite.where(F.size("vector") == usual).select("id", "vector"), ["id"]), "whitening_rows")
    # One row for each distinct vector stands for its copies.
    distinct = saved(rows.groupBy("vector").agg(F.min("row_index").alias("first")), "whitening_fit")
    fit = fit_whitening(distinct, components)
    if fit is None:
        return table.sparkSession.createDataFrame([], empty)
    found = saved(whitened(rows, fit), "whitened")
    fitted = saved(positions(found.join(distinct.select(F.col("first").alias("row_index")), "row_index").withColumnRenamed("row_index", "first"), ["first"]), "whitening_fit")
    error = identity_error(fitted, len(fit.matrix), fit.n)
    each = rows.join(found, "row_index").select("id", "vector", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "id",
        "vector",
        (F.col("at") + 1).alias("component"),
        "whitened",
        F.lit(fit.n).cast("bigint").alias("n"),
        F.lit(fit.sums).cast(kind).alias("sums"),
        F.element_at(F.lit(fit.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
