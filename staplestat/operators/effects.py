"""Effect estimates from a fixed-effects fit, relative to the first (baseline) level of each factor.

Coefficients use treatment coding: an intercept and no columns for the baseline levels. If the design is
rank deficient, they are the minimum-norm solution, matching the pseudo-inverse.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.f_distribution import t_critical
from staplestat.functions.least_squares import (
    Recoding,
    multiply_gram,
    sample_null_space,
    quadratic_forms,
)
from staplestat.functions.tails import ALPHA, coefficient_p_value
from staplestat.operators.elimination import with_inverse_values
from staplestat.operators.outliers import margins_with_outlier_flag
from staplestat.operators.panel import margins
from staplestat.operators.ranking import small_table_row_number
from staplestat.operators.regression import (
    FixedEffectsFit,
    fit_fixed_effects,
    profile_matrix,
    share_products,
    shares_matmul,
    sum_outer_products,
    with_month,
)
from staplestat.session import run_concurrently
from staplestat.sources import tables

INTERCEPT = "intercept"
EXTREMES_PER_SIDE = 5

_ESTIMATES_DDL = (
    "factor string, level string, coefficient double, variance_factor double"
)


def fit_margin_model(panel: DataFrame) -> FixedEffectsFit:
    """Regress margin on state, controlling for commodity and month fixed effects."""
    return fit_fixed_effects(with_month(margins(panel)))


def baseline_coding(fit: FixedEffectsFit) -> Recoding:
    """Return the mapping from all dense indicators to the intercept and the non-baseline indicators."""
    design = fit.design
    first_factor_columns = design.columns(next(iter(design.levels)))
    terms = design.baseline_terms()[0]
    rows = np.append(np.zeros_like(first_factor_columns), 1 + np.arange(len(terms)))
    return Recoding(
        (1 + len(terms), design.width),
        rows,
        np.append(first_factor_columns, terms),
        np.ones(len(rows)),
    )


def non_baseline_profiles(fit: FixedEffectsFit) -> DataFrame:
    """Return the profiles of all absorbed levels except the baseline, which has no coefficient."""
    return fit.profiles.filter(F.col(fit.absorbed) != fit.first_profile[fit.absorbed])


@dataclass(frozen=True)
class DenseEstimates:
    """The intercept and the coefficients of the non-baseline dense levels.

    `slack` has one column per null-space direction, so it is empty at full rank. Projecting to the minimum-norm
    solution adds `slack @ correction.T` and its transpose to the matrix applied by `covariance_matmul`.
    """

    coefficients: np.ndarray
    slack: np.ndarray
    correction: np.ndarray


def _baseline_contrasts(fit: FixedEffectsFit) -> Recoding:
    """Return the mapping from all dense effects to their intercept contribution and the non-baseline coefficients."""
    design = fit.design
    terms, baselines = design.baseline_terms()
    intercept = [(design.first_column(factor), 1.0) for factor in design.levels]
    columns, weights = zip(
        *intercept, *[(column, -share) for column, share in fit.first_profile.shares]
    )
    term_rows = 1 + np.arange(len(terms))
    ones = np.ones(len(terms))
    return Recoding(
        (1 + len(terms), design.width),
        np.concatenate([np.zeros(len(columns), int), term_rows, term_rows]),
        np.concatenate([columns, terms, baselines]),
        np.concatenate([weights, ones, -ones]),
    )


def covariance_matmul(fit: FixedEffectsFit, rhs: np.ndarray) -> np.ndarray:
    """Compute (covariance / residual variance) @ `rhs` for the intercept and the dense coefficients."""
    contrasts = _baseline_contrasts(fit)
    product = contrasts @ (fit.within.inverse @ (contrasts.T @ rhs))
    product[0] += rhs[0] / fit.first_profile.size
    return product


def dense_estimates(fit: FixedEffectsFit) -> DenseEstimates:
    contrasts = _baseline_contrasts(fit)
    nullity = fit.n_params - fit.rank
    coefficients = contrasts @ fit.within.coefficients
    coefficients[0] += fit.first_profile.mean + fit.centre
    if not nullity:
        return DenseEstimates(coefficients, *np.zeros((2, len(coefficients), 0)))

    # Shift along the null space to the minimum-norm solution. The norm includes the absorbed
    # coefficients, each of which is its level's mean minus the part explained by the dense coefficients.
    coding = baseline_coding(fit)
    gram, weighted_gram = sum_outer_products(
        non_baseline_profiles(fit), fit.design.width, [F.lit(1), 1 / F.col("size")]
    )
    null_vectors = contrasts @ sample_null_space(
        fit.within_cross, fit.within.inverse, nullity
    )
    basis = np.linalg.svd(null_vectors, full_matrices=False).U[:, :nullity]
    metric_basis = basis + coding @ multiply_gram(gram, coding.T @ basis)
    normalizer = np.linalg.inv(np.linalg.cholesky(basis.T @ metric_basis)).T
    null_basis = basis @ normalizer
    dual_basis = metric_basis @ normalizer

    intercept = coding.T @ np.eye(1, len(coefficients))[0]
    target = coding @ (gram @ np.append(fit.centre * intercept, 1.0))[:-1]
    cross_cov = covariance_matmul(fit, dual_basis)
    shift_cov = dual_basis.T @ cross_cov + null_basis.T @ (
        coding @ multiply_gram(weighted_gram, coding.T @ null_basis)
    )
    shift = null_basis.T @ target - dual_basis.T @ coefficients
    return DenseEstimates(
        coefficients + null_basis @ shift,
        null_basis,
        null_basis @ shift_cov / 2 - cross_cov,
    )


def _dense_variances(fit: FixedEffectsFit, dense: DenseEstimates) -> np.ndarray:
    """Compute each coefficient's variance / residual variance from the inverse's diagonal and a few of its columns."""
    design = fit.design
    intercept = covariance_matmul(fit, np.eye(1, len(dense.coefficients))[0])[:1]
    terms = [
        fit.within.variances(design.columns(factor)[1:], design.first_column(factor))
        for factor in design.levels
    ]
    return np.concatenate([intercept, *terms]) + 2 * (
        dense.slack * dense.correction
    ).sum(axis=1)


def _with_quadratic_forms(profiles: DataFrame, fit: FixedEffectsFit) -> DataFrame:
    """Add `form` = p' H p for each share vector p by joining profiles to the matching entries of the inverse H."""
    terms = with_inverse_values(
        share_products(profiles, F.col("shares"), fit.absorbed), fit.within.inverse
    )
    forms = terms.groupBy(fit.absorbed).agg(
        F.sum(F.col("product") * F.col("value")).alias("form")
    )
    return profiles.join(forms, fit.absorbed)


def _absorbed_estimates(fit: FixedEffectsFit, dense: DenseEstimates) -> DataFrame:
    """Estimate each absorbed level's coefficient as its mean minus the part explained by the dense effects.

    The variance accounts for uncertainty in both terms and in the baseline level.
    """
    profiles = non_baseline_profiles(fit)
    width = fit.design.width
    centre = fit.centre
    baseline_shares = np.bincount(*zip(*fit.first_profile.shares), minlength=width)
    baseline_cov = fit.within.inverse @ baseline_shares
    baseline_var = 1 / fit.first_profile.size + baseline_shares @ baseline_cov
    recoded = baseline_coding(fit).T @ np.column_stack(
        [dense.coefficients, dense.slack, dense.correction]
    )
    rhs = np.column_stack([baseline_cov, recoded])
    profiles = _with_quadratic_forms(profiles, fit) if fit.is_sparse else profiles
    inverse = None if fit.is_sparse else fit.within.inverse

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if inverse is None:
                forms = batch["form"].to_numpy()
            else:
                forms = quadratic_forms(profile_matrix(batch, width)[:, :-1], inverse)
            size = batch["size"].to_numpy()
            products = shares_matmul(batch, rhs).T
            (cross_cov, explained), (null_basis, correction) = products[:2], np.split(
                products[2:], 2
            )
            coefficients = batch["mean"].to_numpy() + centre - explained
            variances = (
                1 / size
                + forms
                - 2 * cross_cov
                + baseline_var
                + 2 * (null_basis * (correction - null_basis / size)).sum(0)
            )
            columns = [batch["factor"], batch["level"], coefficients, variances]
            yield pa.record_batch(
                columns, ["factor", "level", "coefficient", "variance_factor"]
            )

    labels = {
        "factor": F.lit(fit.absorbed),
        "level": F.col(fit.absorbed).cast("string"),
    }
    return profiles.withColumns(labels).mapInArrow(estimate_partition, _ESTIMATES_DDL)


def coefficient_table(
    fit: FixedEffectsFit, alpha: float = ALPHA, with_absorbed: bool = True
) -> DataFrame:
    """Return coefficients by `factor` and `level`, with classical standard errors, confidence intervals and p-values.

    Standard errors, intervals and p-values are null if the fit has no residual degrees of freedom.
    """
    spark = fit.profiles.sparkSession
    estimates = tables.from_rows(spark, [], _ESTIMATES_DDL)
    if fit.n_obs:
        dense = dense_estimates(fit)
        terms = [
            (factor, str(level))
            for factor, levels in fit.design.levels.items()
            for level in levels[1:]
        ]
        term_stats = zip(dense.coefficients, _dense_variances(fit, dense))
        rows = [
            (*term, *stats)
            for term, stats in zip([(INTERCEPT, None), *terms], term_stats)
        ]
        estimates = tables.from_rows(spark, rows, _ESTIMATES_DDL)
        if with_absorbed:
            estimates = estimates.unionByName(_absorbed_estimates(fit, dense))

    dof = fit.residual_degrees
    coefficient = F.col("coefficient")
    std_error = F.sqrt(
        F.greatest("variance_factor", F.lit(0.0)) * F.lit(fit.residual_variance)
    )
    ci_half_width = std_error * F.lit(t_critical(dof, alpha) if dof else None)
    return estimates.select(
        "factor",
        "level",
        coefficient,
        std_error.alias("std_error"),
        (coefficient - ci_half_width).alias("ci_low"),
        (coefficient + ci_half_width).alias("ci_high"),
        coefficient_p_value(coefficient, std_error, F.lit(dof)).alias("p_value"),
    )


def factor_effects(
    fit: FixedEffectsFit, factor: str = "state", alpha: float = ALPHA
) -> DataFrame:
    """Return a dense factor's effects with confidence intervals and p-values, in descending order of effect."""
    effects = (
        coefficient_table(fit, alpha, with_absorbed=False)
        .filter(F.col("factor") == factor)
        .select(
            F.col("level").alias(factor),
            F.col("coefficient").alias("coef_vs_reference"),
            "ci_low",
            "ci_high",
            "p_value",
        )
    )
    rank = small_table_row_number(F.desc("coef_vs_reference"), factor)
    return effects.withColumn("effect_rank", rank).orderBy("effect_rank")


def level_counts(fit: FixedEffectsFit, factor: str) -> dict:
    """Return the row count for each level of a dense factor."""
    counts = fit.counts[fit.design.columns(factor)]
    return dict(zip(fit.design.levels[factor], map(int, counts)))


def estimable_effects(fit: FixedEffectsFit, factor: str, baseline=None) -> dict:
    """Map each non-baseline level to its effect relative to `baseline`, or None if it is not estimable."""
    levels, *pairs = fit.design.against_baseline(factor, baseline)
    return {
        level: None if np.isnan(value) else value
        for level, value in zip(levels, fit.within.differences(*pairs))
    }


def effects_without_outliers(panel: DataFrame) -> DataFrame:
    """Compare state effects with and without outlier prices, relative to the first state present in both fits."""
    fits = run_concurrently(
        panel.sparkSession,
        lambda: fit_margin_model(panel),
        lambda: fit_margin_model(
            margins_with_outlier_flag(panel).filter("not has_outlier")
        ),
    )
    full_counts, filtered_counts = (level_counts(fit, "state") for fit in fits)
    baseline = next(iter(filtered_counts), None)
    full_effects, filtered_effects = (
        estimable_effects(fit, "state", baseline) if filtered_counts else {}
        for fit in fits
    )
    rows = [
        (
            state,
            full_effects.get(state),
            filtered_effects.get(state),
            count - filtered_counts.get(state, 0),
        )
        for state, count in full_counts.items()
        if state != baseline
    ]
    schema = (
        "state string, coef_main double, coef_without_outliers double, n_dropped bigint"
    )
    return tables.from_rows(panel.sparkSession, rows, schema)


def with_error_bars(effects: DataFrame, key: str = "state") -> DataFrame:
    """Return each effect with its lower and upper error bar lengths and its sign, for plotting."""
    effect = F.col("coef_vs_reference")
    return effects.select(
        key,
        effect,
        (effect - F.col("ci_low")).alias("err_low"),
        (F.col("ci_high") - effect).alias("err_high"),
        (effect >= 0).alias("is_positive"),
    )


def with_effect_rank(effects: DataFrame, key: str = "state") -> DataFrame:
    """Add a `position` rank, starting at 1 for the lowest effect."""
    return effects.withColumn(
        "position", small_table_row_number("coef_vs_reference", key)
    ).orderBy("position")


def extreme_effects(
    effects: DataFrame, count: int = EXTREMES_PER_SIDE, key: str = "state"
) -> DataFrame:
    """Return the bottom and top `count` effects, each sorted ascending. The two overlap if there are few effects."""
    low, high = (
        with_effect_rank(
            effects.orderBy(direction("coef_vs_reference"), direction(key)).limit(
                count
            ),
            key,
        ).select(F.lit(side).alias("side"), "position", *effects.columns)
        for side, direction in (("low", F.asc), ("high", F.desc))
    )
    return low.unionByName(high)
