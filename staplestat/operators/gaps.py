"""Adjusted gaps (pairwise contrasts) between the levels of a factor, independent of the choice of baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.f_distribution import t_critical
from staplestat.functions.least_squares import CONTRAST_TOLERANCE
from staplestat.functions.tails import ALPHA, coefficient_p_value
from staplestat.operators.elimination import with_inverse_values
from staplestat.operators.ranking import with_false_discovery_control
from staplestat.operators.regression import FixedEffectsFit
from staplestat.sources import tables
from staplestat.sources.scratch import materialize

# Gaps equal to this many decimal places are treated as tied when selecting the widest.
_TIE_DECIMALS = 12


def _level_pairs(fit: FixedEffectsFit, factor: str) -> DataFrame:
    """Return each pair of levels as structs `a` (earlier) and `b` (later), with the `covariance` of their effects."""
    spark = fit.profiles.sparkSession
    solution = fit.within
    columns = fit.design.columns(factor)
    level_stats = (
        values[columns].tolist()
        for values in (
            solution.coefficients,
            solution.inverse.diagonal(),
            solution.ambiguity,
        )
    )
    levels = tables.from_rows(
        spark,
        zip(columns.tolist(), map(str, fit.design.levels[factor]), *level_stats),
        "place bigint, name string, effect double, variance double, ambiguity array<double>",
    ).select("place", F.struct("*"))
    column_index = F.explode(F.sequence("row", F.lit(int(columns.max(initial=0)))))
    pairs = (
        levels.toDF("row", "a")
        .withColumn("column", column_index)
        .filter("row < column")
    )
    covariances = with_inverse_values(pairs, solution.inverse).withColumnRenamed(
        "value", "covariance"
    )
    return covariances.join(levels.toDF("column", "b"), "column")


def adjusted_gaps(
    fit: FixedEffectsFit, factor: str = "state", alpha: float = ALPHA
) -> DataFrame:
    """Return the effect difference (a - b) for each pair of levels, with its classical confidence interval and t-test.

    The gap is null if it is not estimable. The interval and p-value are also null if there are no residual
    degrees of freedom. `p_value_bh` is Benjamini-Hochberg adjusted across all pairs, and `is_widest` flags the
    largest absolute gap.
    """
    pair_columns = [f"{factor}_a", f"{factor}_b"]
    dof = fit.residual_degrees
    null_space_diff = F.array_max(
        F.zip_with("a.ambiguity", "b.ambiguity", lambda a, b: F.abs(a - b))
    )
    gap = F.when(
        null_space_diff < CONTRAST_TOLERANCE, F.col("a.effect") - F.col("b.effect")
    )
    variance = F.greatest(
        F.col("a.variance") + F.col("b.variance") - 2 * F.col("covariance"), F.lit(0.0)
    )
    std_error = F.sqrt(variance * F.lit(fit.residual_variance))
    ci_half_width = std_error * F.lit(t_critical(dof, alpha) if dof else None)
    gaps = materialize(
        _level_pairs(fit, factor).select(
            F.col("a.name").alias(pair_columns[0]),
            F.col("b.name").alias(pair_columns[1]),
            gap.alias("gap"),
            (gap - ci_half_width).alias("ci_low"),
            (gap + ci_half_width).alias("ci_high"),
            coefficient_p_value(gap, std_error, F.lit(dof)).alias("p_value"),
        )
    )
    sort_key = F.when(
        F.isnotnull("gap"),
        F.struct(-F.round(F.abs("gap"), _TIE_DECIMALS), *pair_columns),
    )
    is_widest = F.coalesce(sort_key == gaps.agg(F.min(sort_key)).scalar(), F.lit(False))
    return (
        with_false_discovery_control(gaps)
        .drop("significant_bh")
        .withColumn("is_widest", is_widest)
    )
