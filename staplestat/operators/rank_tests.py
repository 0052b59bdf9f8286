"""Rank tests for differences between groups, computed for all families of a table in one job.

A *family* (the `by` columns, usually a commodity) is the data for a single test and can be arbitrarily large. It
has a small number of *groups* (usually the states). Ties are determined by exact floating-point equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.functions.tails import ALPHA, chi_squared_tail, normal_two_sided
from staplestat.operators.ranking import (
    small_table_row_number,
    with_false_discovery_control,
    with_midranks,
)


def _rank_sum_stats(
    rows: DataFrame, by: Sequence[str], group: str, value: str
) -> DataFrame:
    """Compute each group's size, rank sum minus its expected value, and contribution to the tie term sum(t^3 - t)."""
    return (
        with_midranks(rows, by, value)
        .groupBy(*by, group)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("midrank") - (F.col("group_size") + 1) / 2).alias(
                "rank_excess"
            ),
            F.sum(F.pow("tie_size", 2) - 1).alias("tie_term"),
            F.bool_or(F.col("tie_size") < F.col("group_size")).alias("values_differ"),
        )
    )


def kruskal_wallis(
    rows: DataFrame,
    by: Sequence[str] = ("commodity",),
    group: str = "state",
    value: str = "margin_pct",
) -> DataFrame:
    """Compute the tie-corrected Kruskal-Wallis (1952) H statistic, p-value and effect size per family.

    `epsilon_squared` is (H - k + 1) / (n - k) and can be negative. A family with one group, or with all
    values equal, has null statistics.
    """
    family_stats = (
        _rank_sum_stats(rows, by, group, value)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("k_states"),
            F.sum(F.pow("rank_excess", 2) / F.col("n")).alias("between"),
            F.sum("tie_term").alias("tie_term"),
            F.bool_or("values_differ").alias("values_differ"),
        )
    )
    n = F.col("n").cast("double")
    k = F.col("k_states")
    h = F.col("h_statistic")
    statistic = F.try_divide(
        12 * (n - 1) * F.col("between"), n * n * n - n - F.col("tie_term")
    )
    tests = family_stats.select(
        *by,
        "n",
        k,
        F.when((k > 1) & F.col("values_differ"), statistic).alias("h_statistic"),
    )
    return tests.withColumns(
        {
            "p_value": chi_squared_tail(h, k - 1),
            "epsilon_squared": F.try_divide(h - k + 1, n - k),
        }
    )


def top_significant(
    tests: DataFrame, count: int = 3, key: str = "commodity"
) -> DataFrame:
    """Return the top `count` significant families by effect size, ranked in `top_rank`."""
    order = [F.desc("epsilon_squared"), key]
    top_tests = tests.filter("significant_bh").orderBy(*order).limit(count)
    return top_tests.withColumn("top_rank", small_table_row_number(*order))


def mann_whitney_p_value(
    u_excess: Column, n_a: Column, n_b: Column, tie_term: Column
) -> Column:
    """Return the two-sided Mann-Whitney p-value with tie and continuity corrections; `u_excess` is U minus its mean."""
    n = (n_a + n_b).cast("double")
    variance = n_a / 12 * n_b * (n + 1 - tie_term / (n * (n - 1)))
    deviation = F.abs(u_excess) - 0.5
    return F.when(
        deviation > 0, normal_two_sided(F.try_divide(deviation, F.sqrt(variance)))
    ).otherwise(1.0)


def hotspots(
    rows: DataFrame,
    by: Sequence[str] = ("commodity",),
    group: str = "state",
    value: str = "margin_pct",
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each group against the rest of its family, controlling the false discovery rate across all tests.

    `prob_higher` is the probability that a value from the group exceeds one from the rest, with ties counted as half.
    """
    window = Window.partitionBy(*by)
    totals = {
        "n_rest": F.sum("n").over(window) - F.col("n"),
        "tie_term": F.sum("tie_term").over(window),
    }
    n = F.col("n")
    n_rest = F.col("n_rest")
    rank_excess = F.col("rank_excess")
    tests = (
        _rank_sum_stats(rows, by, group, value)
        .withColumns(totals)
        .filter(n_rest > 0)
        .select(
            *by,
            group,
            "n",
            (0.5 + rank_excess / n / n_rest).alias("prob_higher"),
            mann_whitney_p_value(rank_excess, n, n_rest, F.col("tie_term")).alias(
                "p_value"
            ),
        )
    )
    adjusted = with_false_discovery_control(tests, alpha=alpha)
    is_hotspot = F.col("significant_bh") & (F.col("prob_higher") > 0.5)
    return adjusted.withColumn("is_hotspot", is_hotspot).drop("significant_bh")
