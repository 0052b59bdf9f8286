"""Percentile bootstrap of the median (Efron, 1979), without materializing the resamples.

Resampling n values is equivalent to drawing n uniform variates u and taking the sorted values at ranks
ceil(n * u). The rank of a resample's median is therefore given by the middle uniform order statistic, which is
beta-distributed. Sampling it directly gives exactly the same distribution and needs only a few rank lookups.
"""

from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.functions.tails import ALPHA
from staplestat.operators.quantiles import array_quantile, order_statistics
from staplestat.operators.sampling import SEED

RESAMPLES = 500

_POSITIONS_PER_BATCH = 1 << 17


def _middle_positions(
    n: int, resamples: int, random: np.random.Generator
) -> np.ndarray:
    """Return the positions of the two middle values for the original sample, then for each resample."""
    if n == 0:
        return np.zeros(0, np.int64)
    half = (n + 1) // 2
    lower = random.beta(half, n + 1 - half, resamples)
    upper = (
        lower if n % 2 else lower + (1 - lower) * random.beta(1, n - half, resamples)
    )
    sampled_positions = (
        np.ceil(n * np.column_stack([lower, upper])).clip(1, n).astype(np.int64)
    )
    return np.concatenate([[half, n // 2 + 1], sampled_positions.ravel()])


def _position_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield batches of `_middle_positions`, given each group's size, resample count and random seed.

    Each group has three input values but two output values per resample, so batches are limited by output size:
    about 1 MiB, or a single group if that is larger.
    """
    for sizes, resample_counts, seeds in batches:
        groups = zip(
            sizes.to_pylist(),
            resample_counts.to_pylist(),
            map(np.random.default_rng, seeds.to_pylist()),
        )
        buffer, n_buffered = [], 0
        for positions in starmap(_middle_positions, groups):
            if buffer and n_buffered + len(positions) > _POSITIONS_PER_BATCH:
                yield pa.array(buffer, pa.list_(pa.int64()))
                buffer, n_buffered = [], 0
            buffer.append(positions)
            n_buffered += len(positions)
        yield pa.array(buffer, pa.list_(pa.int64()))


def middle_ranks(resamples: Column, by: Sequence[str] = (), seed: int = SEED) -> Column:
    """Return the `_middle_positions` of a group of `n` values as a ranks column for `order_statistics`."""
    positions_udf = F.arrow_udf(_position_batches, "array<bigint>")
    return positions_udf(
        "n", resamples, F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1)
    )


def median_of_draw(draw: Column | int) -> Column:
    """Compute a resample's median from `picked`, the values at `middle_ranks`. Draw 0 is the original sample."""
    return (F.get("picked", 2 * draw) + F.get("picked", 2 * draw + 1)) / 2


def percentile_interval(
    groups: DataFrame,
    by: Sequence[str] = (),
    resamples: int = RESAMPLES,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute the `bootstrap_median` result from the columns `n` and `picked`, the values at `middle_ranks`."""
    medians = F.sort_array(
        F.transform(F.sequence(F.lit(1), F.lit(resamples)), median_of_draw)
    )
    return groups.withColumn("medians", medians).select(
        *by,
        "n",
        F.lit(resamples).cast("long").alias("n_boot"),
        median_of_draw(0).alias("point_estimate"),
        array_quantile("medians", alpha / 2).alias("ci_low"),
        array_quantile("medians", 1 - alpha / 2).alias("ci_high"),
    )


def bootstrap_median(
    rows: DataFrame,
    by: Sequence[str] = (),
    value: str = "margin_pct",
    resamples: int = RESAMPLES,
    seed: int = SEED,
    alpha: float = ALPHA,
    small_groups: bool = False,
) -> DataFrame:
    """Compute each group's exact median and its (1 - alpha) bootstrap confidence interval.

    Groups are resampled independently, and the draws depend only on the seed, group key and group size. See
    `order_statistics` for `small_groups`.
    """
    ranks = middle_ranks(F.lit(resamples), by, seed)
    groups = order_statistics(
        rows.select(*by, value), by, value, ranks, small_groups=small_groups
    )
    return percentile_interval(groups, by, resamples, alpha)
