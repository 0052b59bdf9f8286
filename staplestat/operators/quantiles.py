"""Exact and approximate quantiles per group.

Exact quantiles of a large group are computed without sorting or shuffling the whole group. The first pass builds a
histogram of narrow value ranges to locate the range containing each target rank. The next pass keeps only the values
in those target ranges. If there are still too many for one task, the ranges are first subdivided in additional
passes, each of which narrows them by a factor of a few thousand.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.prices import nan_to_null
from staplestat.operators.joins import (
    attach_lookup,
    null_safe_join,
    materialize_lookup_with_metrics,
)
from staplestat.operators.slicing import slice_extents
from staplestat.session import MAX_GROUP_ROWS, get_size_limit, get_target_parallelism

# The initial ranges are log-scale buckets about 0.8% wide, so they work regardless of the values' scale.
_RANGES_PER_LOG_UNIT = 128
_SUBDIVISIONS = 4096

_RANGE_FIELDS = ("_bucket", "_low", "_high", "_size", "_before", "_ranks")

# The sketch's rank error is 1/4000 of the group size.
_SKETCH_ACCURACY = 4000


def order_statistics(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    ranks: Column,
    aggregates: Sequence[Column] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Look up the values at given sorted positions in every group.

    `ranks` is an array of 1-based positions; it may refer to the `by` columns and to `n`, the number of
    non-missing values in the group. The result has `by`, `n`, the `aggregates`, and `picked`: the
    values at those positions, in the same order.

    `rows` is read at least twice, so it should be a table scan or materialized. Set `small_groups` to skip the
    first pass when groups are known to be small, such as those within a single daily series.
    """
    rows = rows.withColumn(value, nan_to_null(value))
    large_groups = (
        None if small_groups else _locate_in_large_groups(rows, by, value, ranks)
    )
    if large_groups is None:
        groups = rows.groupBy(*by).agg(
            F.sort_array(F.collect_list(value)).alias("_sorted"), *aggregates
        )
        groups = groups.withColumn("n", F.size("_sorted").cast("long"))
        get_value_at_rank = _pick_from_all
    else:
        groups = _sort_candidates(rows, large_groups, by, value, aggregates)
        get_value_at_rank = _pick_from_candidates
    with_ranks = groups.withColumn("_ranks", ranks)
    return with_ranks.withColumn(
        "picked", F.transform("_ranks", get_value_at_rank)
    ).drop("_sorted", "_ranks", "_ranges")


def _sort_candidates(
    rows: DataFrame,
    large_groups: DataFrame,
    by: Sequence[str],
    value: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Collect values into `_sorted`: all values for a small group, only those in the target ranges for a large one.

    Ranges with a single distinct value are excluded, since they can be arbitrarily large and their value is known.
    """
    joined = attach_lookup(
        _with_range(rows, large_groups, by, value, "left"),
        large_groups.select(*by, "_total"),
        by,
    )
    is_small_group = F.isnull("_total")
    if not aggregates:
        joined = joined.filter(is_small_group | F.isnotnull("_low"))
    candidate = F.when(is_small_group | (F.col("_low") < F.col("_high")), F.col(value))
    groups = joined.groupBy(*by).agg(
        F.sort_array(F.collect_list(candidate)).alias("_sorted"), *aggregates
    )
    with_ranges = attach_lookup(
        groups, large_groups.select(*by, "_total", "_ranges"), by
    )
    return with_ranges.withColumn("n", F.coalesce("_total", F.size("_sorted"))).drop(
        "_total"
    )


def _pick_from_all(rank: Column) -> Column:
    return F.get("_sorted", (rank - 1).cast("int"))


def _pick_from_candidates(rank: Column) -> Column:
    """Return the value at `rank` from the output of `_sort_candidates`."""

    def add_candidate_count(acc: Column, extent: Column) -> Column:
        n_up_to_rank = F.greatest(
            F.least(rank - extent["_before"], extent["_size"]), F.lit(0)
        )
        return acc + F.when(extent["_low"] < extent["_high"], n_up_to_rank).otherwise(0)

    rank_range = F.get(
        F.filter("_ranges", lambda extent: F.array_contains(extent["_ranks"], rank)), 0
    )
    position = F.coalesce(
        F.aggregate("_ranges", F.lit(0).cast("long"), add_candidate_count), rank
    )
    return F.when(
        rank_range["_low"] == rank_range["_high"], rank_range["_low"]
    ).otherwise(_pick_from_all(position))


def _with_bucket(rows: DataFrame, value: str) -> DataFrame:
    """Add each value's log-scale `_bucket`. An offset of 1/4 separates positives from negatives; zero maps to null."""
    return rows.withColumn(
        "_bucket",
        F.rint(F.log(F.abs(value)) * _RANGES_PER_LOG_UNIT) + F.signum(value) / 4,
    )


def _with_range(
    rows: DataFrame, large_groups: DataFrame, by: Sequence[str], value: str, how: str
) -> DataFrame:
    """Join each row to the target range that contains its value."""
    ranges = large_groups.select(*by, F.inline("_ranges")).select(
        *by, "_bucket", "_low", "_high"
    )
    in_range = F.col(value).between(F.col("_low"), F.col("_high"))
    return null_safe_join(
        _with_bucket(rows, value), ranges, [*by, "_bucket"], how, in_range
    )


def _locate_in_large_groups(
    rows: DataFrame, by: Sequence[str], value: str, ranks: Column
) -> DataFrame | None:
    """Return each large group's `_total` size and the `_ranges` containing its ranks, or None if no group is large."""
    max_rows = get_size_limit(rows.sparkSession, MAX_GROUP_ROWS)
    values = rows.select(*by, value).filter(F.isnotnull(value))
    extents = slice_extents(_with_bucket(values, value), by, value, "_bucket").filter(
        F.col("_total") > max_rows
    )
    extents = extents.withColumn("n", F.col("_total")).withColumn("_ranks", ranks)
    while True:
        ranks_in_range = F.filter(
            "_ranks", lambda rank: (rank - F.col("_before")).between(1, F.col("_size"))
        )
        n_candidates = F.sum(
            F.when(F.col("_low") < F.col("_high"), F.col("_size")).otherwise(0)
        )
        large_groups, metrics = materialize_lookup_with_metrics(
            extents.withColumn("_ranks", ranks_in_range)
            .filter(F.size("_ranks") > 0)
            .groupBy(*by, "_total")
            .agg(
                F.collect_list(F.struct(*_RANGE_FIELDS)).alias("_ranges"),
                n_candidates.alias("_candidates"),
            ),
            most_candidates=F.max("_candidates"),
        )
        if metrics["most_candidates"] is None:
            return None
        if metrics["most_candidates"] <= max_rows:
            return large_groups
        extents = _subdivide(values, large_groups, by, value)


def _subdivide(
    values: DataFrame, large_groups: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Split the target ranges into equal-width subranges and return their extents.

    A range's minimum and maximum, if distinct, always fall into different subranges.
    """
    fraction = F.try_divide(
        F.col(value) - F.col("_low"), F.col("_high") - F.col("_low")
    )
    binned = _with_range(values, large_groups, by, value, "inner").select(
        *by,
        value,
        F.col("_low").alias("_parent"),
        F.floor(fraction * _SUBDIVISIONS).alias("_part")
    )
    parents = large_groups.select(*by, "_total", F.inline("_ranges")).select(
        *by,
        "_total",
        "_bucket",
        "_ranks",
        F.col("_low").alias("_parent"),
        F.col("_before").alias("_offset")
    )
    extents = slice_extents(binned, [*by, "_parent"], value, "_part").drop("_total")
    return null_safe_join(extents, parents, [*by, "_parent"]).withColumn(
        "_before", F.col("_offset") + F.col("_before")
    )


def _position(n: Column, probability: float) -> Column:
    """Return the 0-based sorted position of a quantile."""
    return (n - 1) * float(probability)


def _interpolate(position: Column, lower: Column, upper: Column) -> Column:
    weighted = (F.ceil(position) - position) * lower + (
        position - F.floor(position)
    ) * upper
    return F.when(lower == upper, lower).otherwise(weighted)


def array_quantile(sorted_array: Column | str, probability: float) -> Column:
    """Return the linearly interpolated quantile of an array sorted in ascending order, or null if it is empty."""
    position = _position(F.size(sorted_array), probability)
    lower, upper = (
        F.get(sorted_array, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return _interpolate(position, lower, upper)


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Compute the value count `n`, the `aggregates`, and one column per entry of `quantiles` for each group.

    Quantile q is interpolated at sorted position 1 + q(n - 1). It is null for a group without values.
    """
    positions = {
        name: _position(F.col("n"), probability)
        for name, probability in quantiles.items()
    }
    ranks = F.array(
        *[
            round_fn(position) + 1
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )
    interpolated = {
        name: _interpolate(
            position, F.get("picked", 2 * index), F.get("picked", 2 * index + 1)
        )
        for index, (name, position) in enumerate(positions.items())
    }
    return (
        order_statistics(rows, by, value, ranks, aggregates, small_groups)
        .withColumns(interpolated)
        .drop("picked")
    )


def approximate_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass, with a rank error within 0.1% of the group size."""
    # Every task sends one sketch per group to a single reducer, so cap the task count based on the cluster size.
    n_partitions = get_target_parallelism(rows.sparkSession)
    values = nan_to_null(value)
    estimates = F.percentile_approx(
        values, list(quantiles.values()), _SKETCH_ACCURACY
    ).alias("_estimates")
    groups = (
        rows.coalesce(n_partitions)
        .groupBy(*by)
        .agg(F.count(values).alias("n"), estimates)
    )
    return groups.select(
        *by,
        "n",
        *[F.get("_estimates", i).alias(name) for i, name in enumerate(quantiles)]
    )
