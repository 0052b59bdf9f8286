"""Shapiro-Wilk normality test using Royston's approximation (1992, 1995)."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import is_present
from staplestat.functions.tails import ALPHA
from staplestat.operators.joins import broadcast_if_small, null_safe_join
from staplestat.operators.sampling import SEED, seeded_sample
from staplestat.sources.scratch import materialize
from staplestat.sources.tables import PANEL_KEY

# The approximation holds for samples of 3 to 5,000 values and p-values down to 1e-12.
MAX_SAMPLE_SIZE = 5000
_MIN_P_VALUE = 1e-12

# Royston's polynomial coefficients, constant term first: corrections to the two outermost weights in 1/sqrt(n),
# and the mean and log standard deviation of the transformed statistic in n (n <= 11) or ln n (n > 11).
_OUTER_WEIGHTS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_BOUND = (-2.273, 0.459)
_SMALL_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def _weights(n: int) -> np.ndarray:
    """Return the weights for the n // 2 differences between symmetric order statistics, outermost first."""
    if n == 3:
        return np.array([math.sqrt(0.5)])
    quantile = NormalDist().inv_cdf
    scores = -np.array(
        [quantile((i - 0.375) / (n + 0.25)) for i in range(1, n // 2 + 1)]
    )
    corrections = [
        polyval(n**-0.5, polynomial)
        for polynomial in _OUTER_WEIGHTS[: 2 if n > 5 else 1]
    ]
    outer, inner = np.split(scores, [len(corrections)])
    outer = outer / math.sqrt(2 * scores @ scores) + corrections
    return np.concatenate(
        [outer, inner * math.sqrt((0.5 - outer @ outer) / (inner @ inner))]
    )


def _p_value(w: float, n: int) -> float:
    if w >= 1:
        return 1.0
    if n == 3:
        return 6 / math.pi * math.asin(math.sqrt(w)) - 2
    log_one_minus_w = math.log1p(-w)
    if n <= 11:
        bound = polyval(n, _SMALL_BOUND)
        if log_one_minus_w >= bound:
            return 0.0
        z = (-math.log(bound - log_one_minus_w) - polyval(n, _SMALL_MEAN)) / math.exp(
            polyval(n, _SMALL_LOG_SD)
        )
    else:
        z = (log_one_minus_w - polyval(math.log(n), _LARGE_MEAN)) / math.exp(
            polyval(math.log(n), _LARGE_LOG_SD)
        )
    return math.erfc(z / math.sqrt(2)) / 2


def _shapiro_wilk(samples: pd.Series) -> pd.DataFrame:
    weights_by_size, results = {}, []
    for sorted_values in samples:
        n = 0 if sorted_values is None else len(sorted_values)
        if n < 3 or sorted_values[0] == sorted_values[-1]:
            results.append((math.nan, math.nan))
            continue
        if n not in weights_by_size:
            weights_by_size[n] = _weights(n)
        scaled = (sorted_values - sorted_values[n // 2]) / (
            sorted_values[-1] - sorted_values[0]
        )
        w = min(
            1.0,
            (weights_by_size[n] @ (scaled[::-1] - scaled)[: n // 2]) ** 2
            / (n * scaled.var()),
        )
        p = _p_value(w, n)
        results.append((w, p if p >= _MIN_P_VALUE else 0.0))
    return pd.DataFrame(results, columns=["shapiro_stat", "shapiro_p"])


def _with_normality_test(samples: DataFrame, alpha: float) -> DataFrame:
    test_result = F.pandas_udf(_shapiro_wilk, "shapiro_stat double, shapiro_p double")(
        "sample_values"
    )
    results_df = samples.withColumn("test", test_result).select(
        *samples.columns, "test.*"
    )
    return results_df.withColumn("is_normal", F.col("shapiro_p") > alpha)


def normality_of_sample(
    df: DataFrame,
    value_col: str = "margin_pct",
    key_cols: Sequence[str] = PANEL_KEY,
    sample_size: int = MAX_SAMPLE_SIZE,
    seed: int = SEED,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Shapiro-Wilk on a reproducible sample and return one row with the result and the sorted sample."""
    if sample_size > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"The Shapiro-Wilk test takes at most {MAX_SAMPLE_SIZE} values, not {sample_size}."
        )
    df = df.where(is_present(value_col)).select(*key_cols, value_col)
    n_rows = df.count()
    sample_df = seeded_sample(df, sample_size, key_cols, seed, n_rows).agg(
        F.count("*").alias("shapiro_n"),
        F.sort_array(F.collect_list(value_col)).alias("sample_values"),
    )
    n_margins = F.lit(n_rows).cast("long").alias("n_margins")
    return _with_normality_test(sample_df, alpha).select(
        n_margins,
        "shapiro_n",
        "shapiro_stat",
        "shapiro_p",
        "is_normal",
        "sample_values",
    )


def normality_by_group(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "margin_pct",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Shapiro-Wilk on all values in each group. Groups of unsupported size are counted but not tested."""
    df = df.where(is_present(value_col)).select(*by, value_col)
    n = F.count("*").alias("n")
    oversized_df = materialize(
        df.groupBy(*by).agg(n).where(F.col("n") > MAX_SAMPLE_SIZE)
    )
    testable_df = null_safe_join(df, broadcast_if_small(oversized_df), by, "left_anti")
    samples_df = testable_df.groupBy(*by).agg(
        n, F.sort_array(F.collect_list(value_col)).alias("sample_values")
    )
    return (
        _with_normality_test(samples_df, alpha)
        .drop("sample_values")
        .unionByName(oversized_df, allowMissingColumns=True)
    )
