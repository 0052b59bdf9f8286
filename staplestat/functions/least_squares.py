"""Least squares on one-hot encoded factors, solved from cross products whose size depends only on the level count."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Relative tolerances below which an eigenvalue, a residual or a contrast's non-estimable part is rounding error.
RANK_TOLERANCE = 1e-12
_RESIDUAL_TOLERANCE = 1e-13
CONTRAST_TOLERANCE = 1e-5

_NULL_SPACE_SAMPLES = 4


@dataclass(frozen=True)
class Design:
    """Design matrix layout with one indicator column per factor level, in ascending order within each factor."""

    levels: dict[str, list]

    @property
    def width(self) -> int:
        return sum(map(len, self.levels.values()))

    def first_column(self, factor: str) -> int:
        preceding_levels = list(self.levels.values())[: list(self.levels).index(factor)]
        return sum(map(len, preceding_levels))

    def columns(self, factor: str) -> np.ndarray:
        return self.first_column(factor) + np.arange(len(self.levels[factor]))

    def against_baseline(
        self, factor: str, baseline=None
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the non-baseline levels, their column indices and the baseline's index repeated for each.

        `baseline` defaults to the first level.
        """
        levels = self.levels[factor]
        columns = self.columns(factor)
        baseline_idx = 0 if baseline is None else levels.index(baseline)
        other_idx = [index for index in range(len(levels)) if index != baseline_idx]
        return (
            [levels[index] for index in other_idx],
            columns[other_idx],
            columns[[baseline_idx] * len(other_idx)],
        )

    def baseline_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices of all non-baseline levels and of their baselines (each factor's first level)."""
        _, columns, baselines = zip(*map(self.against_baseline, self.levels))
        return np.concatenate(columns), np.concatenate(baselines)


@dataclass(frozen=True, eq=False)
class Recoding:
    """Linear map between two factor encodings, stored as a sparse COO matrix with one or two entries per level."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def T(self) -> "Recoding":
        return Recoding(self.shape[::-1], self.columns, self.rows, self.values)

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        result = np.zeros((self.shape[0], *other.shape[1:]))
        np.add.at(result, self.rows, (other[self.columns].T * self.values).T)
        return result


@dataclass(frozen=True)
class Solution:
    """One solution of possibly singular normal equations, with a generalized inverse of their matrix.

    `ambiguity` holds a few random null space vectors. A contrast between two columns is not estimable if it changes
    along these vectors.
    """

    coefficients: np.ndarray
    inverse: Any
    rank: int
    ambiguity: np.ndarray
    residual_ss: float

    def differences(self, columns: np.ndarray, baselines: np.ndarray) -> np.ndarray:
        """Return each column's coefficient minus its baseline's, or NaN where the contrast is not estimable."""
        is_estimable = (
            np.linalg.norm(self.ambiguity[columns] - self.ambiguity[baselines], axis=1)
            < CONTRAST_TOLERANCE
        )
        return np.where(
            is_estimable,
            self.coefficients[columns] - self.coefficients[baselines],
            np.nan,
        )

    def variances(self, columns: np.ndarray, baseline: int) -> np.ndarray:
        """Return the variance of each column's contrast with `baseline`, in units of the residual variance."""
        diag = self.inverse.diagonal()
        return (
            diag[columns] + diag[baseline] - 2 * self.inverse[columns, baseline]
            if len(columns)
            else diag[:0]
        )


def cross_products(
    cells: pa.Table, factors: Sequence[str]
) -> tuple[Design, np.ndarray, float]:
    """Return the design, the matrix [X y]'[X y] with y centred, and the mean of y.

    `cells` has one row per combination of levels, with the `size`, `mean` and population `variance` of y.
    """
    levels = {factor: pc.unique(cells[factor]).sort() for factor in factors}
    design = Design({factor: values.to_pylist() for factor, values in levels.items()})
    columns = [
        design.columns(name)[pc.index_in(cells[name], levels[name]).to_numpy()]
        for name in factors
    ]
    size, mean, variance = (
        cells[name].to_numpy().astype(float) for name in ("size", "mean", "variance")
    )
    grand_mean = float(size @ mean / max(size.sum(), 1))
    matrix = np.zeros((design.width + 1, design.width + 1))
    for row_idx, col_idx in product(columns, repeat=2):
        np.add.at(matrix, (row_idx, col_idx), size)
    for column in columns:
        np.add.at(matrix[-1], column, size * (mean - grand_mean))
    matrix[:, -1] = matrix[-1]
    matrix[-1, -1] = size @ (variance + (mean - grand_mean) ** 2)
    return design, matrix, grand_mean


def values_differ(cells: pa.Table) -> bool:
    """Check whether y varies, based on the cells' `low` and `high`. If y is constant, its sums are rounding error."""
    return pc.min(cells["low"]).as_py() != pc.max(cells["high"]).as_py()


def between_group_cross_products(
    cells: pa.Table, design: Design, grand_mean: float, absorbed: str
) -> np.ndarray:
    """Return the component of `cross_products` explained by the group means of the `absorbed` factor."""
    group_idx = pc.index_in(cells[absorbed], pc.unique(cells[absorbed])).to_numpy()
    size = cells["size"].to_numpy().astype(float)
    totals = np.zeros((group_idx.max() + 1, design.width + 1))
    for factor, levels in design.levels.items():
        np.add.at(
            totals,
            (
                group_idx,
                design.columns(factor)[pc.index_in(cells[factor], pa.array(levels))],
            ),
            size,
        )
    totals[:, -1] = np.bincount(
        group_idx, size * (cells["mean"].to_numpy() - grand_mean)
    )
    return totals.T / np.bincount(group_idx, size) @ totals


def solve(matrix: np.ndarray, counts: np.ndarray) -> Solution:
    """Solve the normal equations in [X y]'[X y]. `counts` holds row counts per indicator; 0 excludes the column."""
    return solve_from_inverse(
        matrix, *dense_inverse(matrix[:-1, :-1], column_scale(counts), RANK_TOLERANCE)
    )


def dense_inverse(
    gram: np.ndarray, scale: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    """Compute a generalized inverse and the rank of a positive semi-definite matrix by scaled eigendecomposition."""
    eigenvalues, vectors = np.linalg.eigh(gram * np.outer(scale, scale))
    vectors = vectors * scale[:, None]
    is_nonzero = eigenvalues > tolerance
    return vectors[:, is_nonzero] / eigenvalues[is_nonzero] @ vectors[
        :, is_nonzero
    ].T, int(is_nonzero.sum())


def column_scale(counts: np.ndarray) -> np.ndarray:
    """Return scale factors so that one rank tolerance works even when level counts differ by orders of magnitude."""
    return (counts > 0) / np.sqrt(np.maximum(counts, 1))


def multiply_gram(matrix: Any, vectors: np.ndarray) -> np.ndarray:
    """Multiply X'X by the tall-and-skinny matrix `vectors`, given [X y]'[X y]."""
    return (matrix @ np.pad(vectors, [(0, 1), (0, 0)]))[:-1]


def sample_null_space(matrix: Any, inverse: Any, n_dimensions: int = 0) -> np.ndarray:
    """Sample random null space vectors of X'X, a few more than are needed to span `n_dimensions` dimensions."""
    n_columns = len(matrix.diagonal()) - 1
    vectors = np.random.default_rng(0).standard_normal(
        (n_columns, n_dimensions + _NULL_SPACE_SAMPLES)
    )
    # The second projection removes any estimable component left by rounding error.
    for _ in range(2):
        vectors = vectors - inverse @ multiply_gram(matrix, vectors)
    return vectors


def solve_from_inverse(matrix: Any, inverse: Any, rank: int) -> Solution:
    """Solve the normal equations given a generalized inverse of X'X.

    Both matrices may be any matrix-like objects that can multiply NumPy arrays.
    """
    moments = matrix[:, -1]
    coefficients = inverse @ moments[:-1]
    null_vectors = sample_null_space(matrix, inverse)
    residual_ss = float(moments[-1] - coefficients @ moments[:-1])
    is_exact_fit = residual_ss <= _RESIDUAL_TOLERANCE * abs(moments[-1])
    return Solution(
        coefficients, inverse, rank, null_vectors, 0.0 if is_exact_fit else residual_ss
    )


def quadratic_forms(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute r' M r for each row r."""
    return ((rows @ matrix) * rows).sum(axis=1)
