"""Equal-variance tests across groups of margins and across regimes of wholesale price changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import is_present
from staplestat.functions.tails import ALPHA, f_tail
from staplestat.operators.joins import attach
from staplestat.operators.periods import with_in_period_flag
from staplestat.operators.quantiles import exact_quantiles
from staplestat.operators.series import price_changes
from staplestat.sources.scratch import materialize, materialize_compact

# Default cohort of commodities subject to export bans and stock limits.
INTERVENED_COMMODITIES = ("Onion",)

# Relative tolerance: the absolute deviations of two values from their midpoint can differ through rounding alone.
_ROUNDING_TOLERANCE = 1e-15


def _spread_by_group(
    rows: DataFrame,
    by: Sequence[str],
    group: str,
    value: str,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's size, variance, and mean and centred sum of squares of absolute deviations from the median."""
    keys = [*by, group]
    rows = rows.filter(is_present(value)).select(*keys, value)
    if medians is None:
        medians = exact_quantiles(rows, keys, value, {"median": 0.5}).drop("n")
    tolerance = _ROUNDING_TOLERANCE * F.max(F.abs(value))
    return (
        attach(rows, medians, keys)
        .withColumn("distance", F.abs(F.col(value) - F.col("median")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.var_samp(value).alias("variance"),
            F.avg("distance").alias("mean_distance"),
            (F.var_pop("distance") * F.count("*")).alias("scatter"),
            (F.max("distance") - F.min("distance") > tolerance).alias("distances_vary"),
        )
    )


def _levene(
    group_stats: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run a one-way ANOVA on the absolute deviations summarized by `_spread_by_group`."""
    size, mean = F.col("size"), F.col("mean_distance")
    group_stats = materialize_compact(group_stats)
    grand_means = group_stats.groupBy(*by).agg(
        (F.sum(size * mean) / F.sum(size)).alias("grand_mean")
    )
    n = F.coalesce(F.sum(size), F.lit(0))
    k = F.count("*")
    ss_between = F.sum(size * F.pow(mean - F.col("grand_mean"), 2))
    statistic = F.when(
        F.bool_or("distances_vary"),
        F.try_divide(ss_between * (n - k), F.sum("scatter") * (k - 1)),
    )
    grouped = attach(group_stats, grand_means, by).groupBy(*by)
    results = grouped.agg(
        n.alias("n"), k.alias("k_groups"), *aggregates, statistic.alias("levene_stat")
    )
    degrees_of_freedom = F.col("k_groups") - 1, F.col("n") - F.col("k_groups")
    return results.withColumn(
        "levene_p", f_tail(F.col("levene_stat"), *degrees_of_freedom)
    )


def levene_test(
    rows: DataFrame,
    group: str = "state",
    by: Sequence[str] = (),
    value: str = "margin_pct",
    alpha: float = ALPHA,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Run the median-centred Levene's test (Brown and Forsythe, 1974), which is robust to skewed distributions.

    The statistics are null if there are fewer than two groups or the absolute deviations are constant within every
    group. Pass `medians` to reuse a precomputed `median` for each group.
    """
    results = _levene(_spread_by_group(rows, by, group, value, medians), by)
    return results.withColumn("equal_variance", F.col("levene_p") > alpha)


def _compare_variances(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute sample sizes, variances and Levene's test for price changes flagged `inside` versus the rest."""
    changes = materialize(
        changes.filter(F.isnotnull("pct_change")).select(*by, "inside", "pct_change")
    )
    filters = {"inside": F.col("inside"), "outside": ~F.col("inside")}
    sizes = [
        F.coalesce(F.sum(F.when(cond, F.col("size"))), F.lit(0)).alias(f"n_{name}")
        for name, cond in filters.items()
    ]
    variances = [
        F.max(F.when(cond, F.col("variance"))).alias(f"variance_{name}")
        for name, cond in filters.items()
    ]
    group_stats = _spread_by_group(changes, by, "inside", "pct_change")
    return _levene(group_stats, by, *sizes, *variances).drop("n", "k_groups")


def cohort_volatility(
    panel: DataFrame,
    cohort: Sequence[str] = INTERVENED_COMMODITIES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return one row comparing the variance of wholesale price changes for `cohort` commodities versus all others."""
    changes = price_changes(panel).withColumn(
        "inside", F.col("commodity").isin(*cohort)
    )
    return _compare_variances(changes, []).select(
        F.col("n_inside").alias("n_intervened"),
        F.col("n_outside").alias("n_other"),
        F.col("variance_inside").alias("intervened_variance"),
        F.col("variance_outside").alias("other_variance"),
        F.try_divide("variance_inside", "variance_outside").alias("variance_ratio"),
        "levene_stat",
        "levene_p",
        (F.col("levene_p") < alpha).alias("different_variance"),
    )


def intervention_volatility(panel: DataFrame, interventions: DataFrame) -> DataFrame:
    """Compare the variance of wholesale price changes during and outside intervention periods, per commodity.

    Only commodities with at least two price changes in each group are returned.
    """
    intervened_panel = panel.join(interventions, "commodity", "left_semi")
    changes = with_in_period_flag(
        price_changes(intervened_panel), interventions, "inside"
    )
    return _compare_variances(changes, ["commodity"]).filter(
        "n_inside >= 2 and n_outside >= 2"
    )
