"""Post-hoc pairwise comparisons between groups, computed for all families of a table at once.

See `rank_tests` for the definitions of family and group. The result has one row per pair of groups, but values
are never cross-joined or duplicated per pair: all pair statistics are derived from cumulative counts per group.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import is_present
from staplestat.functions.tails import ALPHA
from staplestat.operators.joins import null_safe_join
from staplestat.operators.quantiles import exact_quantiles
from staplestat.operators.rank_tests import mann_whitney_p_value
from staplestat.operators.ranking import with_false_discovery_control
from staplestat.operators.slicing import SLICE, slice_large_groups
from staplestat.sources.scratch import materialize

# Without ties, the p-value is exact if either sample has at most this many values.
EXACT_SAMPLE_SIZE = 8

_PAIR_COUNT_COLUMNS = ("n_a", "n_b", "lead", "tie_term")
_PAIR_STAT_COLUMNS = (*_PAIR_COUNT_COLUMNS, "median_diff")


def pairwise_mann_whitney(
    rows: DataFrame,
    by: Sequence[str] = ("commodity",),
    group: str = "state",
    value: str = "margin_pct",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided Mann-Whitney (1947) test for each pair of groups, adjusting p-values within each family.

    `u_statistic` and `median_diff` are reported for the group that sorts first.
    """
    rows = rows.where(is_present(value) & F.isnotnull(group)).select(*by, group, value)
    sliced = slice_large_groups(rows, by, value)
    unsliced = rows if sliced is None else sliced.where(F.isnull(SLICE))
    pairs = _compute_pair_stats(
        unsliced.withColumn("weight", F.lit(1)), by, group, value, is_final=True
    )
    if sliced is not None:
        large_family_pairs = _compute_pair_stats_in_slices(
            sliced.where(F.isnotnull(SLICE)), by, group, value
        )
        pairs = pairs.unionByName(_with_exact_p(large_family_pairs))

    n_a = F.col("n_a")
    n_b = F.col("n_b")
    u_excess = F.col("lead") / 2
    tests = pairs.select(
        *by,
        f"{group}_a",
        f"{group}_b",
        "median_diff",
        (n_a * n_b / 2 + u_excess).alias("u_statistic"),
        F.coalesce(
            "exact_p", mann_whitney_p_value(u_excess, n_a, n_b, F.col("tie_term"))
        ).alias("p_value"),
    )
    return with_false_discovery_control(tests, by, alpha=alpha)


def _compare_groups(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray, k: int
) -> list[np.ndarray]:
    """Compute `_PAIR_STAT_COLUMNS` for each pair a < b of groups 0 to k - 1, using `weights` as frequencies.

    Returns both sample sizes, the lead (value pairs where a is greater minus those where it is smaller), the pooled
    sum of t^3 - t over ties of size t, and the difference of the medians.
    """
    distinct_values, value_idx = np.unique(values, return_inverse=True)
    cell_keys, cell_idx = np.unique(value_idx * k + group_ids, return_inverse=True)
    counts = np.bincount(cell_idx, weights)
    value_idx, group_idx = np.divmod(cell_keys, k)

    lead = np.zeros((k, k))
    cross_ties = np.zeros((k, k))
    medians = np.zeros(k)
    for j in range(k):
        value_counts = np.bincount(
            value_idx[group_idx == j], counts[group_idx == j], len(distinct_values)
        )
        cum_counts = np.cumsum(value_counts)
        below_minus_above = 2 * cum_counts - value_counts - cum_counts[-1]
        lead[:, j] = np.bincount(group_idx, counts * below_minus_above[value_idx])
        cross_ties[:, j] = np.bincount(group_idx, counts**2 * value_counts[value_idx])
        median_idx = [
            np.searchsorted(cum_counts, cum_counts[-1] / 2, side)
            for side in ("left", "right")
        ]
        medians[j] = distinct_values.take(median_idx, mode="clip").mean()

    sizes = np.bincount(group_idx, counts)
    within_ties = np.bincount(group_idx, counts**3 - counts)
    a, b = np.triu_indices(k, 1)
    tie_term = (
        within_ties[a] + within_ties[b] + 3 * (cross_ties[a, b] + cross_ties[b, a])
    )
    return [sizes[a], sizes[b], lead[a, b], tie_term, medians[a] - medians[b]]


def _compute_pair_stats(
    weighted: DataFrame,
    by: Sequence[str],
    group: str,
    value: str,
    is_final: bool = False,
) -> DataFrame:
    """Apply `_compare_groups` to each family, using `weight` as the row frequency. A family must fit in one task.

    If `is_final` is set, `exact_p` is computed in the same task.
    """
    pair_cols = [f"{group}_a", f"{group}_b"]

    def compute_family_stats(key: tuple, table: pa.Table) -> pa.Table:
        names = pc.unique(table[group]).sort()
        group_ids = pc.index_in(table[group], names).to_numpy()
        stats = _compare_groups(
            group_ids, table[value].to_numpy(), table["weight"].to_numpy(), len(names)
        )
        a, b = np.triu_indices(len(names), 1)
        labels = [pa.repeat(key_value, len(a)) for key_value in key] + [
            names.take(a),
            names.take(b),
        ]
        pairs = pa.table([*labels, *stats], [*by, *pair_cols, *_PAIR_STAT_COLUMNS])
        return (
            pairs.append_column("exact_p", _exact_p_values(pairs))
            if is_final
            else pairs
        )

    stat_cols = [*_PAIR_STAT_COLUMNS, "exact_p"] if is_final else _PAIR_STAT_COLUMNS
    output_template = weighted.select(
        *by,
        *[F.col(group).alias(name) for name in pair_cols],
        *[F.lit(0.0).alias(name) for name in stat_cols],
    )
    return weighted.groupBy(*by).applyInArrow(
        compute_family_stats, output_template.schema.toNullable()
    )


def _compute_pair_stats_in_slices(
    sliced: DataFrame, by: Sequence[str], group: str, value: str
) -> DataFrame:
    """Compute pair statistics for large families by summing the within-slice and between-slice counts.

    Comparisons between slices depend only on the slice number, so it is used in place of the value.
    """
    sliced = materialize(sliced)
    counts = sliced.groupBy(*by, SLICE, group, value).agg(F.count("*").alias("weight"))
    per_slice = counts.groupBy(*by, SLICE, group).agg(F.sum("weight").alias("weight"))
    # Add a zero-weight row per group and slice, so a slice also emits pairs where one of the groups is absent.
    key_sets = per_slice.groupBy(*by).agg(
        F.collect_set(SLICE).alias("slices"), F.collect_set(group).alias("groups")
    )
    placeholders = key_sets.withColumn(SLICE, F.explode("slices")).select(
        *by,
        SLICE,
        F.explode("groups").alias(group),
        F.lit(0.0).alias(value),
        F.lit(0).alias("weight"),
    )
    within_stats = _compute_pair_stats(
        counts.unionByName(placeholders), [*by, SLICE], group, value
    )
    pair_key = [*by, f"{group}_a", f"{group}_b"]
    between_stats = _compute_pair_stats(per_slice, by, group, SLICE).select(
        *pair_key, "lead"
    )
    partial_stats = within_stats.unionByName(between_stats, allowMissingColumns=True)
    pairs = partial_stats.groupBy(*pair_key).agg(
        *[F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS]
    )

    medians = materialize(
        exact_quantiles(sliced, [*by, group], value, {"median": 0.5}).drop("n")
    )
    for side in "ab":
        side_medians = medians.withColumnsRenamed(
            {name: f"{name}_{side}" for name in (group, "median")}
        )
        pairs = null_safe_join(pairs, side_medians, [*by, f"{group}_{side}"])
    return pairs.select(
        *pair_key,
        *_PAIR_COUNT_COLUMNS,
        (F.col("median_a") - F.col("median_b")).alias("median_diff"),
    )


def _exact_tails(max_u: int, n_small: int, n_large: int) -> np.ndarray:
    """Return 2 * P(U <= u) up to `max_u`, using U's generating function prod (1 - q^(n_large+i)) / (1 - q^i)."""
    pmf = np.zeros(max_u + 1)
    pmf[0] = 1.0
    for i in range(1, n_small + 1):
        shift = n_large + i
        pmf[shift:] -= pmf[:-shift].copy()
        for start in range(i):
            pmf[start::i] = np.cumsum(pmf[start::i])
        pmf *= i / shift
    return np.minimum(1.0, 2 * np.cumsum(pmf))


def _exact_p_values(pairs: pa.Table | pa.RecordBatch) -> pa.Array:
    """Return exact p-values for pairs with a small sample and no ties, and null for all other pairs.

    The distribution is computed once per combination of sample sizes.
    """
    n_a, n_b, lead, tie_term = (pairs[name].to_numpy() for name in _PAIR_COUNT_COLUMNS)
    exact_idx = np.flatnonzero(
        (np.minimum(n_a, n_b) <= EXACT_SAMPLE_SIZE) & (tie_term == 0)
    )
    lower_u = ((n_a * n_b - np.abs(lead))[exact_idx] / 2).astype(np.int64)
    sizes = np.sort([n_a[exact_idx], n_b[exact_idx]], axis=0).astype(np.int64)
    indices_by_sizes = defaultdict(list)
    for i, size_pair in enumerate(zip(*sizes.tolist())):
        indices_by_sizes[size_pair].append(i)
    p_values = np.full(len(pairs), np.nan)
    for (n_small, n_large), indices in indices_by_sizes.items():
        p_values[exact_idx[indices]] = _exact_tails(
            lower_u[indices].max(), n_small, n_large
        )[lower_u[indices]]
    return pa.array(p_values, from_pandas=True)


def _with_exact_p(pairs: DataFrame) -> DataFrame:
    """Add `exact_p` to aggregated pair statistics. Only pairs eligible for the exact test are sent to Python."""

    def append_exact_p(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("exact_p", _exact_p_values(batch)) for batch in batches
        )

    pairs = materialize(pairs)
    is_exact = (F.least("n_a", "n_b") <= EXACT_SAMPLE_SIZE) & (F.col("tie_term") == 0)
    exact_pairs = pairs.where(is_exact).mapInArrow(
        append_exact_p, pairs.schema.toNullable().add("exact_p", "double")
    )
    return exact_pairs.unionByName(pairs.where(~is_exact), allowMissingColumns=True)
