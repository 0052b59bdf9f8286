"""Row-level bootstrap for fixed-effects models, fitting all resamples in one pass over the rows.

Each resample is represented by per-row draw counts. Rows are numbered deterministically, and the counts for
any row range can be regenerated from the seed alone, so resampled tables are never materialized and the draws
are independent of partitioning. Tasks aggregate the counts into weighted totals, which are then reduced to one
small linear system per resample. Larger models instead solve all resamples together by conjugate gradients,
using the inverse from the original fit as the preconditioner.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.functions.least_squares import CONTRAST_TOLERANCE, solve
from staplestat.functions.prices import is_present, nan_to_null
from staplestat.functions.tails import ALPHA
from staplestat.operators.bootstrap import RESAMPLES
from staplestat.operators.effects import estimable_effects, level_counts
from staplestat.operators.ranking import with_distributed_row_number
from staplestat.operators.regression import FixedEffectsFit, with_design_columns
from staplestat.operators.sampling import SEED
from staplestat.operators.sparse import iter_rows, fits_dense_limit, sum_over_tasks
from staplestat.sources import tables
from staplestat.sources.scratch import materialize

# Draws are generated for this many consecutive rows at a time. Changing it changes the draws.
_CHUNK_ROWS = 4096

_LEVELS_PER_REDUCER = 20_000

# Record types a task emits per resample: an absorbed level's profile (counts, then sums, by dense column), counts by
# pair of dense levels, or the reduced system for the levels that the task eliminated locally.
_KINDS = _PROFILE, _PAIR_COUNTS, _SYSTEM = range(3)
# A task eliminates levels only if the systems of all resamples fit in this much memory.
_MAX_SYSTEM_BYTES = 160 << 20

# Conjugate gradients stop once the squared error, in the norm of the original fit, has fallen by this factor.
_CONVERGENCE_TOLERANCE = 1e-20


def draw_counts(chunk: int, n_rows: int, resamples: int, seed: int) -> np.ndarray:
    """Return the draw counts for one chunk as an array of shape (resamples, rows).

    The draws are split binomially between the two halves of the table, then recursively within the half that
    contains the chunk. Each split has its own seed, so all tasks compute the same split and every resample has
    exactly `n_rows` rows.
    """
    start, end = 0, math.ceil(n_rows / _CHUNK_ROWS)
    draws = np.full(resamples, n_rows)
    while True:
        rng = np.random.default_rng([seed, start, end])
        size = min(end * _CHUNK_ROWS, n_rows) - start * _CHUNK_ROWS
        if end - start == 1:
            return np.array(
                [
                    np.bincount(rng.integers(size, size=n), minlength=size)
                    for n in draws
                ],
                float,
            )
        middle = (start + end) // 2
        left_draws = rng.binomial(draws, (middle - start) * _CHUNK_ROWS / size)
        if chunk < middle:
            end, draws = middle, left_draws
        else:
            start, draws = middle, draws - left_draws


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def _build_resample_batch(
    kind: int, level: str | None, totals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "resample": np.arange(len(totals)),
            "kind": np.full(len(totals), kind),
            "level": pa.array([level] * len(totals), pa.string()),
            "totals": pa.array([vector.tobytes() for vector in totals], pa.binary()),
        }
    )


def _as_matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist())).reshape(-1, width)


def _weighted_cells(
    batches: Iterator[pa.RecordBatch], n_rows: int, resamples: int, seed: int
) -> Iterator[tuple]:
    """For each segment of an absorbed level, yield the level and its cells' two column indices, counts and sums."""
    get_draw_counts = lru_cache(maxsize=1)(
        partial(draw_counts, n_rows=n_rows, resamples=resamples, seed=seed)
    )
    for batch in batches:
        chunk, offset = np.divmod(batch["number"].to_numpy() - 1, _CHUNK_ROWS)
        first, second, value = (
            batch[name].to_numpy() for name in ("first", "second", "value")
        )
        starts = _run_starts(
            chunk, batch["level"].dictionary_encode().indices.to_numpy()
        )
        for segment in map(slice, starts, [*starts[1:], None]):
            weights = get_draw_counts(int(chunk[segment.start])).take(
                offset[segment], axis=1
            )
            cell_starts = _run_starts(first[segment], second[segment])
            counts, sums = (
                np.add.reduceat(terms, cell_starts, axis=1)
                for terms in (weights, weights * value[segment])
            )
            yield batch["level"][segment.start].as_py(), first[segment][
                cell_starts
            ], second[segment][cell_starts], counts, sums


def _absorbed_contributions(profiles: np.ndarray, n_first_levels: int) -> np.ndarray:
    """Compute contributions to a resample's X'X, X'y and counts. Each `profiles` row is a complete absorbed level."""
    counts, sums = np.hsplit(profiles, 2)
    proportions = counts / np.maximum(
        counts[:, :n_first_levels].sum(axis=1, keepdims=True), 1
    )
    gram = np.diag(counts.sum(axis=0)) - proportions.T @ counts
    moments = sums.sum(axis=0) - proportions.T @ sums[:, :n_first_levels].sum(axis=1)
    return np.vstack([gram, moments, counts.sum(axis=0)])


def _eliminate_inner_levels(
    profiles: Iterator[tuple[str, np.ndarray]], shape: tuple[int, int], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Reduce partition-local levels to one system whenever their buffered profiles use more memory than the system.

    The first and last levels may span adjacent partitions, so they are always emitted unreduced.
    """
    width, buffer, system = sum(shape), [], None
    fits_in_memory = 8 * resamples * (width + 2) * width <= _MAX_SYSTEM_BYTES
    for index, (level, profile) in enumerate(profiles):
        if index == 0 or not fits_in_memory:
            yield _build_resample_batch(_PROFILE, level, profile)
            continue
        if 2 * len(buffer) > width + 2:
            system = (
                np.zeros((resamples, width + 2, width)) if system is None else system
            )
            for resample in range(resamples):
                system[resample] += _absorbed_contributions(
                    np.array([totals[resample] for _, totals in buffer]), shape[0]
                )
            buffer = []
        buffer.append((level, profile))
    yield from (_build_resample_batch(_PROFILE, *entry) for entry in buffer)
    if system is not None:
        yield _build_resample_batch(_SYSTEM, None, system)


def _weighted_totals(
    numbered: DataFrame, shape: tuple[int, int], n_rows: int, resamples: int, seed: int
) -> DataFrame:
    """Compute per-partition totals for every resample, using the record types in `_KINDS`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((*shape, resamples))
        identity = np.eye(sum(shape))

        def iter_segments() -> Iterator[tuple[str, np.ndarray]]:
            for level, first, second, counts, sums in _weighted_cells(
                batches, n_rows, resamples, seed
            ):
                np.add.at(pair_counts, (first, second - shape[0]), counts.T)
                indicators = identity[first] + identity[second]
                yield level, np.hstack([counts @ indicators, sums @ indicators])

        profiles = (
            (level, sum(totals for _, totals in segments))
            for level, segments in groupby(iter_segments(), itemgetter(0))
        )
        yield from _eliminate_inner_levels(profiles, shape, resamples)
        yield _build_resample_batch(_PAIR_COUNTS, None, pair_counts.transpose(2, 0, 1))

    return numbered.mapInArrow(
        aggregate_partition, "resample bigint, kind bigint, level string, totals binary"
    )


def _normal_equations(
    totals_df: DataFrame, shape: tuple[int, int], n_absorbed: int
) -> DataFrame:
    """Compute partial sums of each resample's stacked X'X, X'y and counts, with the absorbed levels eliminated."""
    width = sum(shape)

    def eliminate_levels(key: tuple, table: pa.Table) -> pa.Table:
        profiles, pair_counts, systems = (
            table.filter(pc.equal(table["kind"], kind)) for kind in _KINDS
        )
        level_indices = pc.index_in(
            profiles["level"], pc.unique(profiles["level"])
        ).to_numpy()
        merged = np.zeros((level_indices.max(initial=0) + 1, 2 * width))
        np.add.at(merged, level_indices, _as_matrix(profiles["totals"], 2 * width))
        partial_system = _absorbed_contributions(merged, shape[0])
        partial_system += (
            _as_matrix(systems["totals"], partial_system.size)
            .sum(axis=0)
            .reshape(partial_system.shape)
        )

        pairs = (
            _as_matrix(pair_counts["totals"], math.prod(shape))
            .sum(axis=0)
            .reshape(shape)
        )
        partial_system[: shape[0], shape[0] :] += pairs
        partial_system[shape[0] : width, : shape[0]] += pairs.T
        return pa.table({"resample": [key[0]], "part": [partial_system.tobytes()]})

    n_reducers = math.ceil(n_absorbed / _LEVELS_PER_REDUCER)
    partition_key = F.when(F.isnull("level"), F.xxhash64("totals")).otherwise(
        F.xxhash64("level")
    )
    keyed_df = totals_df.withColumn("reducer", F.pmod(partition_key, F.lit(n_reducers)))
    return keyed_df.groupBy("resample", "reducer").applyInArrow(
        eliminate_levels, "resample bigint, part binary"
    )


def _solve_effects_directly(
    numbered: DataFrame, fit: FixedEffectsFit, resamples: int, seed: int
) -> DataFrame:
    """Solve each resample's normal equations directly in a single task, returning `level` and `effect`."""
    factor = next(iter(fit.design.levels))
    levels, *contrasts = fit.design.against_baseline(factor)
    shape = tuple(map(len, fit.design.levels.values()))
    width = fit.design.width

    def solve_resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = sum(
            _as_matrix(batch["part"], (width + 2) * width).sum(axis=0)
            for batch in batches
        ).reshape(-1, width)
        effects = solve(
            np.pad(system[:-1].T, [(0, 1), (0, 0)]), system[-1]
        ).differences(*contrasts)
        yield pa.record_batch(
            {"level": pa.array(map(str, levels), pa.string()), "effect": effects}
        )

    totals_df = _weighted_totals(numbered, shape, fit.n_obs, resamples, seed)
    equations_df = _normal_equations(totals_df, shape, fit.n_absorbed)
    return equations_df.groupBy("resample").applyInArrow(
        solve_resample, "level string, effect double"
    )


def _normal_equation_residuals(
    segments_df: DataFrame, effects: np.ndarray, with_values: bool
) -> np.ndarray:
    """Compute X'(y - Xb) per resample after demeaning by absorbed level. b has shape (columns, 2, resamples).

    y is always zero for the second set of effects, and is also zero for the first unless `with_values` is true.
    """
    resamples = effects.shape[-1]
    y_mask = np.array([[float(with_values)], [0.0]])

    def accumulate_residuals(
        totals: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for _, segments in groupby(iter_rows(batches), itemgetter("level")):
            fields = zip(
                *map(itemgetter("first", "second", "counts", "sums"), segments)
            )
            first, second, counts, sums = (
                np.frombuffer(b"".join(field)) for field in fields
            )
            columns, counts = [first.astype(int), second.astype(int)], counts.reshape(
                -1, 1, resamples
            )
            residuals = y_mask * sums.reshape(counts.shape) - counts * sum(
                effects[indices] for indices in columns
            )
            residuals -= counts * (
                residuals.sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
            )
            for indices in columns:
                np.add.at(totals, indices, residuals)

    return sum_over_tasks(segments_df, accumulate_residuals, effects.shape)


def _solve_effects_iteratively(
    numbered: DataFrame, fit: FixedEffectsFit, resamples: int, seed: int
) -> DataFrame:
    """Like `_solve_effects_directly`, but matrix-free: each iteration is one pass over the weighted cells.

    Each resample is solved twice by conjugate gradients. The second solve uses y = 0 and a random start, so it
    converges to a null-space vector that shows which effects are not estimable in that resample.
    """
    n_rows = fit.n_obs
    column_names = ["level", "first", "second", "counts", "sums"]

    def serialize_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level, *arrays in _weighted_cells(batches, n_rows, resamples, seed):
            yield pa.record_batch(
                [[level], *([array.T.astype(float).tobytes()] for array in arrays)],
                column_names,
            )

    serialized_df = numbered.mapInArrow(
        serialize_cells,
        "level string, first binary, second binary, counts binary, sums binary",
    )
    segments_df = materialize(
        serialized_df.repartition("level").sortWithinPartitions("level")
    )
    effects = np.zeros((fit.design.width, 2, resamples))
    effects[:, 1] = np.random.default_rng(seed).standard_normal(effects[:, 1].shape)
    residual = _normal_equation_residuals(segments_df, effects, with_values=True)
    direction = 0.0
    error = 1.0
    tolerance = None
    while True:
        correction = (fit.within.inverse @ residual.reshape(len(residual), -1)).reshape(
            residual.shape
        )
        error, prev_error = (residual * correction).sum(axis=0), error
        tolerance = (
            _CONVERGENCE_TOLERANCE
            * np.maximum(error, [[fit.cross.diagonal()[-1]], [1.0]])
            if tolerance is None
            else tolerance
        )
        if not (unconverged := error > tolerance).any():
            break
        direction = unconverged * (
            correction
            + error / np.where(prev_error > 0, prev_error, np.inf) * direction
        )
        residual_delta = _normal_equation_residuals(
            segments_df, direction, with_values=False
        )
        step_size = (
            unconverged
            * error
            / np.where(unconverged, -(direction * residual_delta).sum(axis=0), 1)
        )
        effects = effects + step_size * direction
        residual = residual + step_size * residual_delta

    levels, columns, baselines = fit.design.against_baseline(
        next(iter(fit.design.levels))
    )
    contrasts, null_space_contrasts = (effects[columns] - effects[baselines]).transpose(
        1, 0, 2
    )
    labels = pa.array(map(str, levels), pa.string()).take(
        np.repeat(np.arange(len(levels)), resamples)
    )
    estimates = np.where(
        np.abs(null_space_contrasts) < CONTRAST_TOLERANCE / 10, contrasts, np.nan
    ).ravel()
    return numbered.sparkSession.createDataFrame(
        pa.table({"level": labels, "effect": estimates})
    )


def bootstrap_effects(
    df: DataFrame,
    fit: FixedEffectsFit,
    resamples: int = RESAMPLES,
    seed: int = SEED,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute percentile confidence intervals for the first dense factor's effects. `fit` must be fitted on `df`.

    Unlike classical intervals, these do not assume equal variance. A resample in which an effect is not
    estimable, for example because a small state was not sampled, is excluded from that effect's interval.
    """
    if len(fit.design.levels) != 2:
        raise ValueError(
            "The model bootstrap needs a fit with exactly two dense factors."
        )
    factor, control = fit.design.levels
    counts = level_counts(fit, factor)
    estimates_df = tables.from_rows(
        df.sparkSession,
        [
            (str(level), counts[level], effect)
            for level, effect in estimable_effects(fit, factor).items()
        ],
        f"{factor} string, n bigint, coef_vs_reference double",
    )
    complete_df = df.filter(is_present(fit.value)).dropna(
        subset=[fit.absorbed, factor, control]
    )
    encoded_df = with_design_columns(complete_df, fit.design).select(
        F.col(fit.absorbed).cast("string").alias("level"),
        F.col(f"column_{factor}").alias("first"),
        F.col(f"column_{control}").alias("second"),
        (F.col(fit.value) - fit.centre).alias("value"),
    )
    # Rows that tie on every column are identical, so tie-breaking does not affect the result.
    numbered = with_distributed_row_number(
        encoded_df, encoded_df.columns, "number", fit.n_obs
    )
    # The direct solver holds one matrix per resample in memory, so its cutoff is well below the single-matrix limit.
    use_direct_solver = fits_dense_limit(df.sparkSession, 4 * fit.design.width)
    effects_df = (
        _solve_effects_directly if use_direct_solver else _solve_effects_iteratively
    )(numbered, fit, resamples, seed)
    intervals_df = effects_df.groupBy(F.col("level").alias(factor)).agg(
        F.percentile(nan_to_null("effect"), alpha / 2).alias("ci_low"),
        F.percentile(nan_to_null("effect"), 1 - alpha / 2).alias("ci_high"),
    )
    return estimates_df.join(intervals_df, factor, "left")
