"""Distributed sparse matrices in coordinate (COO) format, for cross products too large for one machine.

They implement the subset of NumPy operations that the model uses, so the same formulas work for dense and sparse
matrices. Only vectors and tall-skinny matrices, a few values per level, are ever collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.session import (
    MAX_BROADCAST_BYTES,
    MAX_DENSE_LEVELS,
    get_size_limit,
    get_target_parallelism,
)
from staplestat.sources.scratch import materialize_compact

Batches = Iterator[pa.RecordBatch]

# Per-task partial sums are reduced in chunks of this many elements.
_SLAB = 1 << 16


def fits_dense_limit(spark: SparkSession, n_levels: int) -> bool:
    return n_levels <= get_size_limit(spark, MAX_DENSE_LEVELS)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as Python dicts, converting one at a time because each may be large."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def sum_over_tasks(
    rows: DataFrame, accumulate: Callable[[np.ndarray, Batches], None], shape: tuple
) -> np.ndarray:
    """Sum per-task arrays of `shape`. `accumulate` adds a task's rows to its array in place."""

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        accumulate(total, batches)
        for start in range(0, total.size, _SLAB):
            if (chunk := total.ravel()[start : start + _SLAB]).any():
                yield pa.record_batch({"start": [start], "slab": [chunk.tobytes()]})

    def merge_chunks(key: tuple, batches: Batches) -> Batches:
        chunk = sum(np.frombuffer(row["slab"]) for row in iter_rows(batches))
        yield pa.record_batch({"start": [key[0]], "slab": [chunk.tobytes()]})

    schema = "start bigint, slab binary"
    result = np.zeros(math.prod(shape))
    chunks = rows.coalesce(get_target_parallelism(rows.sparkSession)).mapInArrow(
        sum_partition, schema
    )
    for start, chunk in (
        chunks.groupBy("start").applyInArrow(merge_chunks, schema).collect()
    ):
        result[start : start + _SLAB] = np.frombuffer(chunk)
    return result.reshape(shape)


def distributed_matmul(
    matrix_df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches, np.ndarray], None],
    rhs: np.ndarray,
) -> np.ndarray:
    """Multiply a distributed square matrix by `rhs`, using `accumulate` to add each task's partial product in place.

    `rhs` is a vector or tall-skinny matrix. Each pass processes as many of its columns as can be broadcast.
    """
    spark = matrix_df.sparkSession
    columns = rhs.reshape(len(rhs), -1)
    block_width = max(
        1,
        max(get_size_limit(spark, MAX_BROADCAST_BYTES) // rhs.itemsize, _SLAB)
        // len(rhs),
    )

    def multiply_block(start: int) -> np.ndarray:
        block = np.ascontiguousarray(columns[:, start : start + block_width])
        broadcast = spark.sparkContext.broadcast(block)
        product = sum_over_tasks(
            matrix_df,
            lambda acc, batches: accumulate(acc, batches, broadcast.value),
            block.shape,
        )
        broadcast.destroy()
        return product

    return np.hstack(
        [multiply_block(start) for start in range(0, columns.shape[1], block_width)]
    ).reshape(rhs.shape)


class MatvecIndexingMixin:
    """Adds `matrix[rows, column]` indexing to a square matrix that has a `size` and supports matrix-vector products."""

    def __getitem__(self, key: tuple) -> np.ndarray:
        rows, column = key
        return (self @ np.eye(1, self.size, column % self.size)[0])[rows]


@dataclass(frozen=True, eq=False)
class SparseMatrix(MatvecIndexingMixin):
    """A square matrix stored as a DataFrame of (`row`, `column`, `value`) entries."""

    entries: DataFrame
    size: int

    @classmethod
    def summing(cls, terms: DataFrame, size: int) -> "SparseMatrix":
        """Build a matrix from `terms`, summing values with the same row and column."""
        return cls(
            materialize_compact(
                terms.groupBy("row", "column").agg(F.sum("value").alias("value"))
            ),
            size,
        )

    @cached_property
    def _diagonal(self) -> np.ndarray:
        diag_entries = self.entries.filter("row = column").toArrow()
        return np.bincount(
            diag_entries["row"].to_numpy(), diag_entries["value"].to_numpy(), self.size
        ).astype(float)

    def diagonal(self) -> np.ndarray:
        return self._diagonal

    def __sub__(self, other: "SparseMatrix") -> "SparseMatrix":
        return self.summing(
            self.entries.union(other.entries.withColumn("value", -F.col("value"))),
            self.size,
        )

    def __matmul__(self, rhs: np.ndarray) -> np.ndarray:
        def accumulate(total: np.ndarray, batches: Batches, block: np.ndarray) -> None:
            for batch in batches:
                rows, columns, values = (
                    batch[name].to_numpy() for name in ("row", "column", "value")
                )
                for target, vector in zip(total.T, block.T):
                    np.add.at(target, rows, values * vector[columns])

        return distributed_matmul(self.entries, accumulate, rhs)


Matrix = np.ndarray | SparseMatrix
