"""Diagnostics for a fixed-effects fit: goodness of fit, collinearity, and factor significance."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.least_squares import multiply_gram
from staplestat.functions.tails import f_tail
from staplestat.operators.effects import (
    baseline_coding,
    covariance_matmul,
    level_counts,
    non_baseline_profiles,
)
from staplestat.operators.regression import (
    FixedEffectsFit,
    solve_least_squares,
    sum_outer_products,
)
from staplestat.operators.sparse import Batches, iter_rows, sum_over_tasks
from staplestat.sources import tables

# Newton's method converges quadratically, so the remaining error is roughly the square of this tolerance.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 60
# Number of eigenvectors tracked at each end of the spectrum for sparse fits.
_TRACKED_VECTORS = 16


def fit_summary(fit: FixedEffectsFit, factor: str = "state") -> DataFrame:
    """Return one row with the observation and parameter counts, `factor` baseline, R-squared and condition number."""
    baseline = next(map(str, fit.design.levels[factor]), None)
    row = (fit.n_obs, fit.n_params, baseline, fit.r_squared, condition_number(fit))
    schema = f"n_obs bigint, n_params bigint, baseline_{factor} string, r_squared double, condition_number double"
    return tables.from_rows(fit.profiles.sparkSession, [row], schema)


def _apply_weighted_outer_products(
    profiles: DataFrame, weights: Sequence[Column], rhs: np.ndarray, is_sparse: bool
) -> np.ndarray:
    """Compute sum(w * p p') @ `rhs` for each weight w, where p is a profile's share vector and `rhs` is tall-skinny."""
    if not is_sparse:
        return sum_outer_products(profiles, len(rhs), weights)[:, :-1, :-1] @ rhs

    def accumulate(sums: np.ndarray, batches: Batches) -> None:
        for row in iter_rows(batches):
            columns = row["column"]
            shares = np.array(row["share"])
            sums[:, columns] += np.multiply.outer(
                row["weights"], np.outer(shares, shares @ rhs[columns])
            )

    weighted_shares = profiles.select(
        "shares.column", "shares.share", F.array(*weights).alias("weights")
    )
    return sum_over_tasks(weighted_shares, accumulate, (len(weights), *rhs.shape))


def _extend_basis(basis: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis spanning both `basis` and `directions`."""
    return np.linalg.qr(np.hstack([basis, directions])).Q


def condition_number(fit: FixedEffectsFit) -> float | None:
    """Return the ratio of the full 0/1 design's largest to smallest singular value, or None if it is rank deficient.

    The design has one column per absorbed level, so X'X is never materialized. The block for those columns is
    diagonal, and its Schur complement in X'X - sI is a dense matrix that is singular exactly when s is an
    eigenvalue. Newton's method on s finds both extreme eigenvalues, with one pass over the profiles per iteration.
    Sparse fits iterate in a subspace that is extended with the residuals at each step, as in Davidson's method.
    """
    if fit.rank < fit.n_params:
        return None
    coding = baseline_coding(fit)
    profiles = non_baseline_profiles(fit)
    size = F.col("size")
    n_terms = coding.shape[0]
    min_size, max_size = profiles.agg(F.min(size), F.max(size)).first()

    def multiply_dense_block(rhs: np.ndarray) -> np.ndarray:
        return coding @ multiply_gram(fit.cross, coding.T @ rhs)

    if fit.is_sparse:
        initial_vectors = np.random.default_rng(0).standard_normal(
            (n_terms, _TRACKED_VECTORS)
        )
        basis = _extend_basis(
            multiply_dense_block(initial_vectors),
            covariance_matmul(fit, initial_vectors),
        )
    else:
        basis = np.eye(n_terms)

    def compute_newton_steps(*shifts: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shift, yield the Newton steps to the eigenvalues (ascending) and the eigenvector residuals."""
        weights = [
            size * size / F.pow(size - shift, power)
            for shift in shifts
            for power in (1, 2)
        ]
        sums = np.hsplit(
            coding
            @ np.hstack(
                _apply_weighted_outer_products(
                    profiles, weights, coding.T @ basis, fit.is_sparse
                )
            ),
            len(weights),
        )
        unshifted = multiply_dense_block(basis)
        for shift, schur_update, update_derivative in zip(
            shifts, sums[0::2], sums[1::2]
        ):
            schur = unshifted - shift * basis - schur_update
            neg_derivative = basis + update_derivative
            inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ neg_derivative))
            vectors = (
                inv_cholesky.T
                @ np.linalg.eigh(
                    inv_cholesky @ basis.T @ schur @ inv_cholesky.T
                ).eigenvectors
            )
            products = schur @ vectors
            # Use Rayleigh quotients, since every eigenvalue from `eigh` has the rounding error of the largest one.
            steps = np.sum((basis @ vectors) * products, axis=0)
            yield steps, products - neg_derivative @ (vectors * steps)

    # The level sizes are poles of the Schur complement, and both extreme eigenvalues lie outside their range.
    low = 0.0
    high = max(float(fit.n_obs), 2 * (max_size or 0))
    for _ in range(_MAX_ITERATIONS + n_terms // _TRACKED_VECTORS):
        (steps_from_low, low_residuals), (steps_from_high, high_residuals) = (
            compute_newton_steps(low, high)
        )
        pole_distance = (min_size or math.inf) - low
        low_step = min(float(steps_from_low[0]), 0.9 * pole_distance)
        high_step = float(steps_from_high[-1])
        low, high = low + low_step, high + high_step
        roundoff = 100 * np.finfo(float).eps * high
        low_error = max(abs(low_step), np.linalg.norm(low_residuals[:, 0]))
        high_error = max(abs(high_step), np.linalg.norm(high_residuals[:, -1]))
        if (
            low_error <= max(_CONVERGENCE_TOLERANCE * min(low, pole_distance), roundoff)
            and high_error <= _CONVERGENCE_TOLERANCE * high
        ):
            return math.sqrt(high / low) if low > 0 else None
        if basis.shape[1] < n_terms:
            low_corrections = covariance_matmul(
                fit, low_residuals[:, :_TRACKED_VECTORS]
            )
            basis = _extend_basis(
                basis,
                np.hstack([low_corrections, high_residuals[:, -_TRACKED_VECTORS:]]),
            )
    raise ArithmeticError("The extreme eigenvalues of the design did not converge.")


def variance_inflation(fit: FixedEffectsFit, factor: str = "state") -> DataFrame:
    """Return the variance inflation factor (VIF) of each indicator of `factor`, plus the min, max and mean VIF.

    All VIFs reuse the fit's existing inverse. The VIF is null for an indicator that is perfectly collinear
    with the other columns.
    """
    levels, columns, baselines = fit.design.against_baseline(factor)
    counts = level_counts(fit, factor)
    variances = fit.within.variances(columns, fit.design.first_column(factor))
    effects = fit.within.differences(columns, baselines)
    rows = [
        (
            str(level),
            (
                None
                if math.isnan(effect)
                else variance * counts[level] * (1 - counts[level] / fit.n_obs)
            ),
        )
        for level, variance, effect in zip(levels, variances, effects)
    ]
    vifs = tables.from_rows(
        fit.profiles.sparkSession, rows, f"{factor} string, vif double"
    )
    aggregations = {"vif_min": F.min, "vif_max": F.max, "vif_mean": F.avg}
    return vifs.withColumns(
        {
            name: agg_func("vif").over(Window.partitionBy())
            for name, agg_func in aggregations.items()
        }
    )


def factor_f_tests(fit: FixedEffectsFit) -> DataFrame:
    """For each factor, F-test the model without it against the full model. Does not rescan the input rows."""
    reduced_models = {fit.absorbed: (solve_least_squares(fit.cross, fit.counts), 0)}
    for factor in fit.design.levels:
        reduced_counts = fit.counts.copy()
        reduced_counts[fit.design.columns(factor)] = 0
        reduced_models[factor] = (
            solve_least_squares(fit.within_cross, reduced_counts),
            fit.n_absorbed,
        )

    rows = []
    for factor, (solution, absorbed_rank) in reduced_models.items():
        dof = fit.rank - absorbed_rank - solution.rank
        extra_ss = (
            max(solution.residual_ss - fit.residual_ss, 0.0)
            if dof and fit.values_differ
            else 0.0
        )
        rows.append((factor, dof, fit.residual_degrees, extra_ss))
    schema = "factor string, df_factor bigint, df_residual bigint, gain double"
    tests = tables.from_rows(fit.profiles.sparkSession, rows, schema).withColumns(
        {
            "partial_r_squared": F.try_divide("gain", F.col("gain") + fit.residual_ss),
            "f_statistic": F.try_divide(
                F.try_divide("gain", "df_factor"), F.lit(fit.residual_variance)
            ),
        }
    )
    p_value = f_tail(F.col("f_statistic"), F.col("df_factor"), F.col("df_residual"))
    return tests.withColumn("p_value", p_value).drop("gain")
