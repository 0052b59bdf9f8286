"""Range-partition large groups so that exact sort-based operations are distributed across tasks.

A window processes each group in a single task. That is optimal for small groups but does not scale under skew, such
as a state holding a third of the panel. Large groups are therefore split into *slices*: contiguous value ranges
sorted by separate tasks. Offsetting by the row count of earlier slices gives each row's exact position. A sample
determines which groups are large and their split points; it affects only load balancing, never the result.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staplestat.operators.joins import null_safe_join, materialize_lookup
from staplestat.session import MAX_GROUP_ROWS, get_size_limit, get_target_parallelism
from staplestat.sources.scratch import materialize

SLICE = "_slice"

# A group at the size limit has this many rows in the sample, and would be split into eight slices.
_SAMPLED_AT_LIMIT = 256
_SAMPLED_PER_SLICE = 32


def slice_large_groups(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame | None:
    """Add a `SLICE` column that is set for large groups and null for the rest. Return None if no group is large.

    A slice holds well under one shuffle partition's share of the rows, unless all its values are equal.
    `value_col` must not contain null or NaN. `df` is evaluated once here, so it should be a scan or be materialized.
    """
    spark = df.sparkSession
    limit = get_size_limit(spark, MAX_GROUP_ROWS)
    rate = min(1.0, _SAMPLED_AT_LIMIT / limit)
    # Adding zero normalizes -0.0 to 0.0: Spark treats the two as equal, but a binary search does not.
    keyed = df.withColumn("_key", F.col(value_col).cast("double") + 0.0)
    sample = materialize(keyed.select(*by, "_key").sample(rate, seed=0))
    large_groups = (
        sample.groupBy(*by)
        .agg(F.count("*").alias("_sampled"))
        .filter(F.col("_sampled") > limit * rate)
    )
    n_sampled = large_groups.agg(F.sum("_sampled")).first()[0]
    if not n_sampled:
        return None

    is_large = F.lit(True)
    if by:
        large_groups = materialize_lookup(large_groups)
        is_large = F.isnotnull("_sampled")
        sample = null_safe_join(sample, large_groups, by)
        keyed = null_safe_join(keyed, large_groups, by, "left")
    # The number of split points scales with parallelism, not data size, which bounds what the driver collects.
    target_size = _SAMPLED_PER_SLICE * 4 * get_target_parallelism(spark)
    keys = (
        sample.select("_key")
        .sample(min(1.0, target_size / n_sampled), seed=1)
        .toArrow()
        .column(0)
        .to_numpy()
    )
    split_points = np.sort(keys)[
        :: max(1, int(_SAMPLED_PER_SLICE * limit * rate / _SAMPLED_AT_LIMIT))
    ]
    # Each split point gets its own bucket, so a hot value never shares a slice with other values.
    edges = np.unique(
        np.concatenate(
            [[-np.inf, 0.0, np.inf], split_points, np.nextafter(split_points, np.inf)]
        )
    )
    bucketed = Bucketizer(
        splits=edges.tolist(), inputCol="_key", outputCol="_bucket"
    ).transform(keyed)
    return bucketed.select(
        *df.columns, F.when(is_large, F.col("_bucket").cast("int")).alias(SLICE)
    )


def slice_extents(
    sliced: DataFrame, by: Sequence[str], value_col: str, slice_col: str = SLICE
) -> DataFrame:
    """Return one row per group and slice, with its value range from `_low` to `_high`.

    `_size` is the slice's row count, `_before` the row count of the group's earlier slices, and `_total` the
    row count of the whole group.
    """
    aggregates = (
        F.count("*").alias("_size"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    window = Window.partitionBy(*by).orderBy("_low")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        "_before": F.sum("_size").over(window) - F.col("_size"),
        "_total": F.sum("_size").over(full_window),
    }
    return sliced.groupBy(*by, slice_col).agg(*aggregates).withColumns(offsets)
