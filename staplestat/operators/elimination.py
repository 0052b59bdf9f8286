"""Solve high-cardinality normal equations by sparse block elimination on Spark, without forming the full inverse.

In a large model, most levels co-occur with few others: a month only with neighbouring months, a misspelt state only
with states that report the same commodity. Similar levels are grouped into blocks. Each step eliminates an
independent set of blocks in parallel, until the remaining system fits on one machine. The stored steps can solve any
right-hand side, and a backward pass computes only the required tiles of the inverse (selected inversion; Takahashi,
Fagan and Chin, 1973).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.functions.least_squares import (
    RANK_TOLERANCE,
    column_scale,
    dense_inverse,
)
from staplestat.operators.sparse import (
    Batches,
    MatvecIndexingMixin,
    SparseMatrix,
    iter_rows,
    fits_dense_limit,
)
from staplestat.operators.tiles import STORED_TILES_DDL, TiledMatrix, unpack_tile
from staplestat.session import MAX_DENSE_LEVELS, get_size_limit
from staplestat.sources.scratch import materialize

# Number of blocks in the largest system that is solved on a single machine.
_BLOCKS_PER_MACHINE = 4

_AXES = ["row", "column"]
_POSITIONS = ["_row_position", "_column_position"]


@dataclass(frozen=True, eq=False)
class _Blocks:
    """Block layout: levels are permuted by `order` and split into blocks of size `side`."""

    spark: SparkSession
    order: np.ndarray
    side: int

    @classmethod
    def of(cls, matrix: SparseMatrix, levels: np.ndarray) -> "_Blocks":
        """Build a layout that puts high-degree levels last and groups levels with the same neighbours."""
        spark = matrix.entries.sparkSession
        row_stats = (
            matrix.entries.groupBy("row")
            .agg(F.floor(F.log2(F.count("*"))), F.avg("column"))
            .toArrow()
        )
        rows, *metrics = (column.to_numpy() for column in row_stats.columns)
        log_degree, mean_column = (
            np.bincount(rows, metric, matrix.size)[levels] for metric in metrics
        )
        block_size = max(
            1, get_size_limit(spark, MAX_DENSE_LEVELS) // _BLOCKS_PER_MACHINE
        )
        return cls(spark, levels[np.lexsort([mean_column, log_degree])], block_size)

    @property
    def count(self) -> int:
        return math.ceil(len(self.order) / self.side)

    def arranged(self, by_level: np.ndarray) -> np.ndarray:
        """Permute values into block order, zero-padding the last block."""
        result = np.zeros((self.count * self.side, *by_level.shape[1:]))
        result[: len(self.order)] = by_level[self.order]
        return result

    def restored(self, by_position: np.ndarray, size: int) -> np.ndarray:
        result = np.zeros((size, *by_position.shape[1:]))
        result[self.order] = by_position[: len(self.order)]
        return result

    def with_positions(self, coordinates: DataFrame) -> DataFrame:
        """Add the permuted positions of `row` and `column`. Positions are null for excluded levels."""
        position_table = pa.table(
            {"level": self.order, "position": np.arange(len(self.order))}
        )
        positions = self.spark.createDataFrame(position_table)
        for axis, position in zip(_AXES, _POSITIONS):
            coordinates = coordinates.join(positions.toDF(axis, position), axis, "left")
        return coordinates

    def mask(self, tiles: DataFrame) -> np.ndarray:
        """Return a symmetric mask of the (`row`, `column`) block pairs present in `tiles`."""
        rows, columns = (
            column.to_numpy()
            for column in tiles.select(_AXES).dropna().distinct().toArrow().columns
        )
        mask = np.zeros((self.count, self.count), bool)
        mask[rows, columns] = mask[columns, rows] = True
        return mask


@dataclass(frozen=True, eq=False)
class _EliminationStep:
    """One step that eliminates the blocks in the `pivots` mask. Their solution is `inverses @ b + weights @ x`."""

    pivots: np.ndarray
    # Adjacency mask from each pivot to the remaining blocks.
    links: np.ndarray
    inverses: TiledMatrix
    weights: TiledMatrix


def _product_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sparsity pattern of a matrix product, given the patterns of its operands."""
    return left.astype(np.float32) @ right.astype(np.float32) > 0


@dataclass(frozen=True, eq=False)
class FactoredInverse(MatvecIndexingMixin):
    """A generalized inverse, stored as elimination steps plus the dense inverse of the remaining `core` blocks."""

    size: int
    blocks: _Blocks
    steps: list[_EliminationStep]
    core: np.ndarray
    core_inverse: np.ndarray

    def __matmul__(self, rhs: np.ndarray) -> np.ndarray:
        values = self.blocks.arranged(rhs)
        block_size = self.blocks.side
        for step in self.steps:
            values += step.weights.T.times(values)
        values[self.core.repeat(block_size)] = (
            self.core_inverse @ values[self.core.repeat(block_size)]
        )
        for step in reversed(self.steps):
            pivot_rows = step.pivots.repeat(block_size)
            values[pivot_rows] = step.inverses.beside(step.weights).times(values)[
                pivot_rows
            ]
        return self.blocks.restored(values, self.size)

    def tiles_at(self, tile_mask: np.ndarray) -> TiledMatrix:
        """Compute the inverse tiles selected by the symmetric `tile_mask`, along with the tiles they depend on."""
        plan = []
        for step in self.steps:
            pivot_mask = tile_mask & np.outer(step.pivots, step.pivots)
            cross_mask = tile_mask & np.outer(
                step.pivots, ~step.pivots
            ) | _product_mask(pivot_mask, step.links)
            dependency_mask = _product_mask(step.links.T, cross_mask)
            tile_mask = (
                tile_mask & np.outer(~step.pivots, ~step.pivots)
                | dependency_mask
                | dependency_mask.T
            )
            plan.append((step, pivot_mask, cross_mask))

        block_size = self.blocks.side
        core_index = np.cumsum(self.core) - 1
        core = self.core_inverse.reshape(
            self.core.sum(), block_size, self.core.sum(), block_size
        )
        arrays = {
            (row, column): core[core_index[row], :, core_index[column]]
            for row, column in np.argwhere(tile_mask)
        }
        result = TiledMatrix.from_arrays(self.blocks.spark, arrays, block_size)
        for step, pivot_mask, cross_mask in reversed(plan):
            cross_tiles = step.weights.product(result, only=cross_mask)
            pivot_tiles = cross_tiles.product(
                step.weights.T,
                plus=step.inverses.part(pivot_mask.diagonal(), step.pivots),
                only=pivot_mask,
            )
            result = result.beside(cross_tiles, cross_tiles.T, pivot_tiles)
        return result

    @cached_property
    def _diagonal(self) -> np.ndarray:
        entries = (
            self.tiles_at(np.eye(self.blocks.count, dtype=bool))
            .entries(only_diagonal=True)
            .toArrow()
        )
        by_position = np.bincount(
            entries["row"].to_numpy(),
            entries["value"].to_numpy(),
            len(self.blocks.order),
        )
        return self.blocks.restored(by_position, self.size)

    def diagonal(self) -> np.ndarray:
        return self._diagonal

    def with_values(self, coordinates: DataFrame) -> DataFrame:
        """Add a `value` column with the inverse entry at each (`row`, `column`), or null where the entry is zero."""
        positions = self.blocks.with_positions(coordinates)
        tile_indices = positions.select(
            *[F.floor(F.col(position) / self.blocks.side) for position in _POSITIONS]
        )
        entries = (
            self.tiles_at(self.blocks.mask(tile_indices.toDF(*_AXES)))
            .entries()
            .toDF(*_POSITIONS, "value")
        )
        # Force a sort-merge join: Spark estimates size from the tiles, which are far smaller than their entries.
        return positions.join(entries.hint("merge"), _POSITIONS, "left").drop(
            *_POSITIONS
        )


def with_inverse_values(
    coordinates: DataFrame, inverse: np.ndarray | FactoredInverse
) -> DataFrame:
    """Add a `value` column with the entry of a dense or factored inverse at each (`row`, `column`)."""
    if isinstance(inverse, FactoredInverse):
        return inverse.with_values(coordinates).fillna(0.0, ["value"])
    entries = pa.table([*np.nonzero(inverse), inverse[inverse != 0]], [*_AXES, "value"])
    return coordinates.join(
        coordinates.sparkSession.createDataFrame(entries), _AXES, "left"
    ).fillna(0.0, ["value"])


def _independent_blocks(adjacency: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Greedily select an independent set of blocks. High-degree blocks are deferred to limit fill-in."""
    degrees = adjacency.sum(axis=1)
    selected = np.zeros_like(remaining)
    is_candidate = remaining & (degrees <= 2 * np.median(degrees[remaining]))
    for block in np.argsort(degrees, kind="stable"):
        if is_candidate[block]:
            selected[block] = True
            is_candidate &= ~adjacency[block]
    return selected


def _invert_pivots(pivots: TiledMatrix, scale: np.ndarray) -> tuple[TiledMatrix, int]:
    """Return a generalized inverse of each pivot tile and the sum of their ranks."""
    block_scales = scale.reshape(-1, pivots.side)

    def invert_tiles(batches: Batches) -> Batches:
        for record in iter_rows(batches):
            block = record["row"]
            inverse, rank = dense_inverse(
                unpack_tile(record["tile"]), block_scales[block], RANK_TOLERANCE
            )
            yield pa.record_batch(
                {
                    "row": [block],
                    "column": [block],
                    "cells": [inverse.tobytes()],
                    "rank": [rank],
                }
            )

    inverses = materialize(
        pivots.tiles.mapInArrow(invert_tiles, f"{STORED_TILES_DDL}, rank bigint")
    )
    return (
        TiledMatrix.from_stored(inverses, pivots.side),
        inverses.agg(F.sum("rank")).first()[0] or 0,
    )


def _collect_core(schur: TiledMatrix, core: np.ndarray) -> np.ndarray:
    n_blocks = core.sum()
    core_index = np.cumsum(core) - 1
    dense = np.zeros((n_blocks, schur.side, n_blocks, schur.side))
    for row, column, tile in schur.tiles.collect():
        dense[core_index[row], :, core_index[column]] = unpack_tile(tile)
    return dense.reshape(n_blocks * schur.side, n_blocks * schur.side)


def factorize(matrix: SparseMatrix, counts: np.ndarray) -> tuple[FactoredInverse, int]:
    """Return a generalized inverse and the rank of X'X, the leading `len(counts)` rows and columns of `matrix`.

    `counts` holds the row count per level. Levels with a count of 0 are excluded.
    """
    blocks = _Blocks.of(matrix, np.flatnonzero(counts))
    entries = (
        blocks.with_positions(matrix.entries).select(*_POSITIONS, "value").dropna()
    )
    schur = TiledMatrix.from_entries(entries.toDF(*_AXES, "value"), blocks.side)
    effective_counts = blocks.arranged(counts)
    remaining = np.ones(blocks.count, bool)
    steps = []
    rank = 0
    while not fits_dense_limit(blocks.spark, remaining.sum() * blocks.side):
        schur = schur.remeasured() if steps else schur
        adjacency = blocks.mask(schur.tiles)
        pivots = _independent_blocks(adjacency, remaining)
        remaining = remaining & ~pivots
        inverses, pivot_rank = _invert_pivots(
            schur.part(pivots, pivots), column_scale(effective_counts)
        )
        off_diagonal = schur.part(pivots, remaining)
        weights = -inverses.product(off_diagonal)
        schur = off_diagonal.T.product(weights, plus=schur.part(remaining, remaining))
        # Propagate row counts from eliminated levels, since a remaining level's rounding error grows with them.
        effective_counts = effective_counts + weights.T.times(effective_counts, np.abs)
        steps.append(
            _EliminationStep(
                pivots, adjacency & np.outer(pivots, remaining), inverses, weights
            )
        )
        rank += pivot_rank

    scale = column_scale(effective_counts[remaining.repeat(blocks.side)])
    core_inverse, core_rank = dense_inverse(
        _collect_core(schur, remaining), scale, RANK_TOLERANCE
    )
    return (
        FactoredInverse(len(counts), blocks, steps, remaining, core_inverse),
        rank + core_rank,
    )
