"""Square matrices stored as DataFrames of dense tiles, the unit of work for tasks in `operators.elimination`."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.operators.joins import union_all
from staplestat.operators.sparse import Batches, iter_rows, distributed_matmul
from staplestat.sources.scratch import materialize, temporary_folder

STORED_TILES_DDL = "row bigint, column bigint, cells binary"

# Limit tiles per file: sparse tiles compress very well, and a reader may load a whole file in one batch.
_TILES_PER_FILE = 16


def unpack_tile(tile: Mapping) -> np.ndarray:
    cells = np.frombuffer(tile["cells"])
    cells = tile["sign"] * cells.reshape(math.isqrt(len(cells)), -1)
    return cells.T if tile["is_transposed"] else cells


@dataclass(frozen=True, eq=False)
class TiledMatrix:
    """A block matrix. `tiles` holds `row`, `column` and a `side` x `side` `tile`; all-zero tiles are omitted."""

    tiles: DataFrame
    side: int

    @classmethod
    def from_stored(cls, stored_tiles: DataFrame, side: int) -> "TiledMatrix":
        tile = F.struct(
            "cells", F.lit(1).alias("sign"), F.lit(False).alias("is_transposed")
        )
        return cls(stored_tiles.select("row", "column", tile.alias("tile")), side)

    @classmethod
    def _gather(
        cls, df: DataFrame, aggregate_fn: Callable[[Batches], np.ndarray], side: int
    ) -> "TiledMatrix":
        """Group `df` by row and column, reduce each group to a tile with `aggregate_fn`, and materialize the result."""

        def build_tile(key: tuple, batches: Batches) -> Batches:
            cells = aggregate_fn(batches)
            tile = pa.record_batch(
                {"row": [key[0]], "column": [key[1]], "cells": [cells.tobytes()]}
            )
            yield tile.slice(0, int(cells.any()))

        return cls.from_stored(
            materialize(
                df.groupBy("row", "column").applyInArrow(build_tile, STORED_TILES_DDL)
            ),
            side,
        )

    @classmethod
    def from_entries(cls, entries: DataFrame, side: int) -> "TiledMatrix":
        """Build a matrix from a DataFrame of `row`, `column` and `value` entries."""

        def scatter_add(batches: Batches) -> np.ndarray:
            return sum(
                np.bincount(batch["place"], batch["value"], side * side)
                for batch in batches
            )

        tile_indices = [
            F.floor(F.col(axis) / side).alias(axis) for axis in ("row", "column")
        ]
        flat_index = (F.col("row") % side * side + F.col("column") % side).alias(
            "place"
        )
        return cls._gather(
            entries.select(*tile_indices, flat_index, "value"), scatter_add, side
        )

    @classmethod
    def from_arrays(
        cls,
        spark: SparkSession,
        arrays: Mapping[tuple[int, int], np.ndarray],
        side: int,
    ) -> "TiledMatrix":
        rows, columns = np.array(list(arrays), np.int64).reshape(-1, 2).T
        cells = pa.array([array.tobytes() for array in arrays.values()], pa.binary())
        return cls.from_stored(
            spark.createDataFrame(
                pa.table({"row": rows, "column": columns, "cells": cells})
            ),
            side,
        )

    def remeasured(self) -> "TiledMatrix":
        """Round-trip the tiles through Parquet to reset Spark's size estimate to their size on disk.

        A checkpoint preserves the size estimate, and each join multiplies the estimates of its inputs. After
        squaring a matrix a dozen times, query planning would be dominated by numbers with millions of digits.
        """
        spark = self.tiles.sparkSession
        with temporary_folder(spark, "tiles") as folder:
            self.tiles.write.option("maxRecordsPerFile", _TILES_PER_FILE).parquet(
                folder
            )
            return replace(
                self,
                tiles=materialize(spark.read.schema(self.tiles.schema).parquet(folder)),
            )

    def entries(self, only_diagonal: bool = False) -> DataFrame:
        """Return `row`, `column` and `value` for nonzero entries, or for stored diagonal entries if `only_diagonal`."""
        side = self.side

        def extract_entries(batches: Batches) -> Batches:
            for record in iter_rows(batches):
                cells = unpack_tile(record["tile"])
                rows, columns = (
                    np.diag_indices(side) if only_diagonal else np.nonzero(cells)
                )
                indices = {
                    "row": rows + record["row"] * side,
                    "column": columns + record["column"] * side,
                }
                yield pa.record_batch({**indices, "value": cells[rows, columns]})

        tiles = self.tiles.filter("row = column") if only_diagonal else self.tiles
        return tiles.mapInArrow(
            extract_entries, "row bigint, column bigint, value double"
        )

    def part(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "TiledMatrix":
        """Filter to the tile rows and tile columns selected by the two masks."""
        row_ids, column_ids = (
            np.flatnonzero(mask).tolist() for mask in (row_mask, column_mask)
        )
        return replace(
            self,
            tiles=self.tiles.filter(
                F.col("row").isin(row_ids) & F.col("column").isin(column_ids)
            ),
        )

    def beside(self, *others: "TiledMatrix") -> "TiledMatrix":
        """Sum matrices by taking the union of their tiles, which must not overlap."""
        return replace(
            self, tiles=union_all(matrix.tiles for matrix in (self, *others))
        )

    @property
    def T(self) -> "TiledMatrix":
        transposed = F.col("tile").withField(
            "is_transposed", ~F.col("tile.is_transposed")
        )
        return replace(
            self,
            tiles=self.tiles.select("column", "row", transposed).toDF(
                *self.tiles.columns
            ),
        )

    def __neg__(self) -> "TiledMatrix":
        return replace(
            self,
            tiles=self.tiles.withColumn(
                "tile", F.col("tile").withField("sign", -F.col("tile.sign"))
            ),
        )

    def product(
        self,
        other: "TiledMatrix",
        plus: "TiledMatrix | None" = None,
        only: np.ndarray | None = None,
    ) -> "TiledMatrix":
        """Compute `self @ other`, adding `plus` if given. The mask `only` limits which product tiles are computed."""

        def sum_terms(batches: Batches) -> np.ndarray:
            return sum(
                (
                    unpack_tile(term["left"]) @ unpack_tile(term["right"])
                    if term["right"]
                    else unpack_tile(term["left"])
                )
                for term in iter_rows(batches)
            )

        right = other.tiles.toDF("via", "column", "right").hint("merge")
        terms = self.tiles.toDF("row", "via", "left").join(right, "via").drop("via")
        if only is not None:
            selected_keys = terms.sparkSession.createDataFrame(
                pa.table(list(np.nonzero(only)), ["row", "column"])
            )
            terms = terms.join(selected_keys, ["row", "column"], "left_semi")
        if plus is not None:
            terms = terms.unionByName(
                plus.tiles.toDF("row", "column", "left"), allowMissingColumns=True
            )
        return self._gather(terms, sum_terms, self.side)

    def times(
        self, operand: np.ndarray, elementwise_fn: Callable = np.positive
    ) -> np.ndarray:
        """Apply `elementwise_fn` to the stored tiles, then multiply by a vector or tall-and-skinny matrix."""
        side = self.side

        def accumulate(acc: np.ndarray, batches: Batches, factor: np.ndarray) -> None:
            for record in iter_rows(batches):
                target = acc[record["row"] * side :][:side]
                source = factor[record["column"] * side :][:side]
                target += elementwise_fn(unpack_tile(record["tile"])) @ source

        return distributed_matmul(self.tiles, accumulate, operand)
