"""Statistical power of tests across groups.

The Kruskal-Wallis test has no closed-form power, so it is approximated with one-way ANOVA, using the effect size
of Cohen (1988).
"""

import math
from collections.abc import Sequence
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.f_distribution import power_curve, required_noncentrality
from staplestat.functions.tails import ALPHA

TARGET_POWER = 0.8

# Lower bound on the effect size used to compute power, since an estimate can be zero or negative.
MIN_EFFECT_SIZE = 1e-6


def is_testable() -> Column:
    """Return true for designs with positive between-group and within-group degrees of freedom."""
    return (F.col("k_states") >= 2) & (F.col("n") > F.col("k_states"))


def cohens_f(eta_squared: Column) -> Column:
    """Convert a proportion of explained variance to Cohen's f; null if the proportion is 1 or more."""
    return F.when(eta_squared < 1, F.sqrt(F.try_divide(eta_squared, 1 - eta_squared)))


def design_sizes(
    rows: DataFrame, by: Sequence[str] = ("commodity",), group: str = "state"
) -> DataFrame:
    """Count rows (`n`) and groups (`k_states`) per family. The minimum detectable effect needs no other data."""
    return rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.count_distinct(group).alias("k_states")
    )


def with_achieved_power(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `cohens_f` and `achieved_power` to tests that have `n`, `k_states` and `epsilon_squared`."""

    @F.pandas_udf("double")
    def power_udf(
        sizes: pd.Series, n_groups: pd.Series, effects: pd.Series
    ) -> pd.Series:
        curve = cache(lambda n, k: power_curve(k - 1, n - k, alpha))
        powers = [
            math.nan if math.isnan(f) else curve(n, k)(n * f * f)
            for n, k, f in zip(sizes, n_groups, effects)
        ]
        return pd.Series(powers, dtype=float)

    effect = F.col("epsilon_squared")
    f = F.when(
        is_testable() & effect.isNotNull(),
        cohens_f(F.greatest(effect, F.lit(MIN_EFFECT_SIZE))),
    )
    return tests.withColumn("cohens_f", f).withColumn(
        "achieved_power", power_udf("n", "k_states", "cohens_f")
    )


def with_min_detectable_effect(
    designs: DataFrame, alpha: float = ALPHA, target_power: float = TARGET_POWER
) -> DataFrame:
    """Add `mde_cohens_f` and `mde_eta_squared`: the minimum detectable effect for `n` rows in `k_states` groups."""
    if not alpha < target_power < 1:
        raise ValueError("The target power must lie between alpha and 1.")

    @F.pandas_udf("double")
    def noncentrality_udf(sizes: pd.Series, n_groups: pd.Series) -> pd.Series:
        noncentralities = {
            (n, k): required_noncentrality(k - 1, n - k, alpha, target_power)
            for n, k in set(zip(sizes, n_groups))
            if n > k >= 2
        }
        return pd.Series(
            [noncentralities.get(design) for design in zip(sizes, n_groups)],
            dtype=float,
        )

    with_mde = designs.withColumn(
        "mde_cohens_f", F.sqrt(noncentrality_udf("n", "k_states") / F.col("n"))
    )
    f_squared = F.pow("mde_cohens_f", 2)
    return with_mde.withColumn("mde_eta_squared", f_squared / (1 + f_squared))
