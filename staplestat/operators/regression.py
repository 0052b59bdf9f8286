"""Fixed-effects least squares over a full panel in a single scan.

Every regressor is an indicator, so counts and means per pair of levels are sufficient statistics. There are two
kinds of factor. The *absorbed* factor (commodities) grows with the data. Its levels stay in a DataFrame of profiles
and are partialled out by a distributed sum (Frisch-Waugh-Lovell theorem). The remaining system for the *dense*
factors (states, months) is solved on the driver if it is small, and by sparse elimination on Spark otherwise.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staplestat.functions.least_squares import (
    Design,
    Solution,
    between_group_cross_products,
    cross_products,
    solve_from_inverse,
    solve,
    values_differ,
)
from staplestat.functions.prices import is_present, year_month
from staplestat.functions.tails import coefficient_p_value
from staplestat.operators.elimination import factorize
from staplestat.operators.joins import attach
from staplestat.operators.sparse import Matrix, SparseMatrix, fits_dense_limit
from staplestat.session import run_concurrently, get_target_parallelism
from staplestat.sources import tables
from staplestat.sources.scratch import materialize

DENSE_FACTORS = ("state", "year_month")
ABSORBED_FACTOR = "commodity"

# Collect up to this many cells (combinations of dense levels) to the driver to avoid a distributed sum.
_MAX_COLLECTED_CELLS = 100_000

# A margin is unusual if it lies more than this many residual standard deviations from its fitted value.
UNUSUAL_DEVIATIONS = 3.0


@dataclass(frozen=True)
class FixedEffectsFit:
    """A fitted model with no baseline levels chosen; `operators.effects` computes effects relative to baselines."""

    value: str
    absorbed: str
    design: Design
    # Per absorbed level: its `size`, its centred `mean`, and the `shares` of its rows in each dense column.
    profiles: DataFrame
    n_absorbed: int
    first_profile: Row | None
    n_obs: int
    values_differ: bool
    centre: float
    # [X y]'[X y] for the dense columns, with y centred on `centre`.
    cross: Matrix
    # The same cross products after demeaning within each absorbed level.
    within_cross: Matrix

    @property
    def is_sparse(self) -> bool:
        return isinstance(self.cross, SparseMatrix)

    @property
    def counts(self) -> np.ndarray:
        """The number of observations in each dense column."""
        return self.cross.diagonal()[:-1]

    @cached_property
    def within(self) -> Solution:
        """The within-estimator solution for the dense columns."""
        return solve_least_squares(self.within_cross, self.counts)

    @property
    def n_params(self) -> int:
        """The number of parameters: the intercept plus one per level, excluding each factor's first level."""
        level_counts = [self.n_absorbed, *map(len, self.design.levels.values())]
        return 1 + sum(max(count - 1, 0) for count in level_counts)

    @property
    def rank(self) -> int:
        return self.n_absorbed + self.within.rank

    @property
    def residual_degrees(self) -> int:
        return self.n_obs - self.rank

    @property
    def residual_ss(self) -> float:
        return self.within.residual_ss if self.values_differ else 0.0

    @property
    def residual_variance(self) -> float | None:
        return (
            self.residual_ss / self.residual_degrees if self.residual_degrees else None
        )

    @property
    def r_squared(self) -> float | None:
        return (
            1 - self.residual_ss / float(self.cross[-1, -1])
            if self.values_differ
            else None
        )


def with_month(df: DataFrame) -> DataFrame:
    """Add `year_month`, the margin model's time factor."""
    return df.withColumn("year_month", year_month())


def _cell_statistics(value: str) -> list[Column]:
    aggregates = {
        "size": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    return [aggregate(value).alias(name) for name, aggregate in aggregates.items()]


def solve_least_squares(matrix: Matrix, counts: np.ndarray) -> Solution:
    """Solve the normal equations like `least_squares.solve`, for a dense or sparse matrix."""
    if isinstance(matrix, SparseMatrix):
        return solve_from_inverse(matrix, *factorize(matrix, counts))
    return solve(matrix, counts)


def with_level_values(
    df: DataFrame, design: Design, values: np.ndarray, prefix: str
) -> DataFrame:
    """Add a `prefix` + factor column per dense factor, looking up `values` by the design column of the row's level.

    Spark knows the size of each lookup table and broadcasts it only if it is small.
    """
    for factor, levels in design.levels.items():
        value_type = "double" if values.dtype == float else "int"
        schema = f"{factor} {df.schema[factor].dataType.simpleString()}, {prefix}{factor} {value_type}"
        lookup_rows = zip(levels, values[design.columns(factor)].tolist())
        df = df.join(
            tables.from_rows(df.sparkSession, lookup_rows, schema), factor, "left"
        )
    return df


def with_design_columns(df: DataFrame, design: Design) -> DataFrame:
    """Add `column_` + factor for each dense factor, holding the design column index of the row's level."""
    return with_level_values(df, design, np.arange(design.width), "column_")


def _dense_cross_products(
    cells: DataFrame, factors: Sequence[str]
) -> tuple[Design, Matrix, float, bool]:
    """Compute `least_squares.cross_products` and `values_differ` for any number of cells and levels."""
    spark = cells.sparkSession
    collected = cells.limit(_MAX_COLLECTED_CELLS + 1).toArrow()
    n_levels = sum(pc.count_distinct(collected[factor]).as_py() for factor in factors)
    if len(collected) <= _MAX_COLLECTED_CELLS and fits_dense_limit(spark, n_levels):
        return *cross_products(collected, factors), values_differ(collected)

    design = Design(
        {
            name: cells.select(name).distinct().toArrow().column(0).sort().to_pylist()
            for name in factors
        }
    )
    size = F.col("size")
    centre, within_ss, has_variation = cells.agg(
        F.sum(size * F.col("mean")) / F.sum(size),
        F.sum(size * F.col("variance")),
        F.min("low") < F.max("high"),
    ).first()
    indicators = [
        F.struct(F.col(f"column_{name}").alias("column"), F.lit(1.0).alias("share"))
        for name in factors
    ]
    profiles = with_design_columns(cells, design).select(
        size.cast("double"),
        (F.col("mean") - centre).alias("mean"),
        F.array(*indicators).alias("shares"),
    )
    # Append a profile with no levels to account for the within-cell sum of squares of y.
    profiles = profiles.union(
        tables.from_rows(spark, [(within_ss, 1.0, [])], profiles.schema.simpleString())
    )
    return (
        design,
        sum_outer_products(profiles, design.width, [size])[0],
        centre,
        has_variation,
    )


def fit_fixed_effects(
    df: DataFrame,
    factors: Sequence[str] = DENSE_FACTORS,
    absorbed: str = ABSORBED_FACTOR,
    value: str = "margin_pct",
) -> FixedEffectsFit:
    """Regress `value` on an intercept and indicators of `factors` and `absorbed`. Incomplete rows are skipped."""
    df = df.filter(is_present(value)).dropna(subset=[absorbed, *factors])
    grouping_sets = [list(factors), *[[absorbed, factor] for factor in factors]]
    cell_stats = materialize(
        df.groupingSets(grouping_sets, absorbed, *factors).agg(*_cell_statistics(value))
    )

    design, cross, centre, has_variation = _dense_cross_products(
        cell_stats.filter(F.isnull(absorbed)), factors
    )
    profiles = materialize(
        _profiles(cell_stats.filter(F.isnotnull(absorbed)), design, absorbed, centre)
    )
    (between_cross,), (n_absorbed, first_profile) = run_concurrently(
        df.sparkSession,
        lambda: sum_outer_products(profiles, design.width, [F.col("size")]),
        profiles.agg(F.count("*"), F.min_by(F.struct("*"), absorbed)).first,
    )
    return FixedEffectsFit(
        value=value,
        absorbed=absorbed,
        design=design,
        profiles=profiles,
        n_absorbed=n_absorbed,
        first_profile=first_profile,
        cross=cross,
        centre=centre,
        n_obs=int(cross.diagonal()[design.columns(factors[0])].sum()),
        values_differ=has_variation,
        within_cross=cross - between_cross,
    )


def _profiles(
    pair_stats: DataFrame, design: Design, absorbed: str, centre: float
) -> DataFrame:
    """Build one row per absorbed level. `shares` has at most one entry per dense column, regardless of row count."""
    column = F.coalesce(*[f"column_{factor}" for factor in design.levels]).alias(
        "column"
    )
    level_stats = (
        with_design_columns(pair_stats, design)
        .groupBy(absorbed)
        .agg(
            (F.sum("size") / len(design.levels)).alias("rows"),
            (F.sum(F.col("size") * (F.col("mean") - centre)) / F.sum("size")).alias(
                "mean"
            ),
            F.collect_list(F.struct(column, "size")).alias("counts"),
        )
    )

    def to_share(entry: Column) -> Column:
        return F.struct(
            entry["column"].alias("column"),
            (entry["size"] / F.col("rows")).alias("share"),
        )

    shares = F.transform("counts", to_share).alias("shares")
    return level_stats.select(absorbed, F.col("rows").alias("size"), "mean", shares)


def profile_matrix(profiles: pa.RecordBatch, width: int) -> np.ndarray:
    """Build a dense matrix with one row per profile: its share in each dense column, followed by its mean."""
    shares = profiles["shares"]
    entries = shares.flatten()
    row_indices = np.repeat(np.arange(len(shares)), shares.value_lengths().to_numpy())
    matrix = np.zeros((len(shares), width + 1))
    matrix[row_indices, entries.field("column").to_numpy()] = entries.field(
        "share"
    ).to_numpy()
    matrix[:, -1] = profiles["mean"].to_numpy()
    return matrix


def shares_matmul(profiles: pa.RecordBatch, rhs: np.ndarray) -> np.ndarray:
    """Multiply each profile's sparse shares by the tall-skinny matrix `rhs`, without densifying them."""
    shares = profiles["shares"]
    entries = shares.flatten()
    row_indices = np.repeat(np.arange(len(shares)), shares.value_lengths().to_numpy())
    columns, values = (entries.field(name).to_numpy() for name in ("column", "share"))
    return np.column_stack(
        [
            np.bincount(row_indices, values * vector[columns], len(shares))
            for vector in rhs.T
        ]
    )


def share_products(
    profiles: DataFrame, shares: Column, *keep_cols: Column | str
) -> DataFrame:
    """Explode each profile's outer product p p' into its nonzero `row`, `column`, `product` entries and `keep_cols`."""
    exploded = profiles.select(*keep_cols, shares.alias("_all")).withColumn(
        "_a", F.explode("_all")
    )
    pairs = exploded.withColumn("_b", F.explode("_all"))
    entry = {
        "row": F.col("_a.column"),
        "column": F.col("_b.column"),
        "product": F.col("_a.share") * F.col("_b.share"),
    }
    return pairs.withColumns(entry).drop("_all", "_a", "_b")


def sum_outer_products(
    profiles: DataFrame, width: int, weights: Sequence[Column]
) -> Sequence[Matrix]:
    """For each weight w, sum w * p p' over all rows p of `profile_matrix`."""
    shape = (len(weights), width + 1, width + 1)
    if not fits_dense_limit(profiles.sparkSession, width):
        shares = F.array_append(
            "shares",
            F.struct(F.lit(width).alias("column"), F.col("mean").alias("share")),
        )
        products = [
            share_products(profiles, shares, weight.alias("weight"))
            for weight in weights
        ]
        value = F.col("weight") * F.col("product")
        return [
            SparseMatrix.summing(terms.withColumn("value", value), width + 1)
            for terms in products
        ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            matrix = profile_matrix(batch, width)
            for index, total in enumerate(sums):
                total += matrix.T * batch[f"weight{index}"].to_numpy() @ matrix
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums.flat[nonzero_indices]], ["position", "amount"]
        )

    weight_cols = [
        weight.cast("double").alias(f"weight{index}")
        for index, weight in enumerate(weights)
    ]
    weighted = profiles.select("shares", "mean", *weight_cols).coalesce(
        get_target_parallelism(profiles.sparkSession)
    )
    entries = (
        weighted.mapInArrow(sum_partition, "position bigint, amount double")
        .groupBy("position")
        .sum("amount")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[entries.column(0).to_numpy()] = entries.column(1).to_numpy()
    return result


def weighted_shares(effects: np.ndarray) -> Column:
    """Return the share-weighted sum of the dense columns' `effects`, i.e. the mean effect over a profile's rows."""
    effects_array = F.from_json(F.lit(json.dumps(effects.tolist())), "array<double>")
    return F.aggregate(
        "shares",
        F.lit(0.0),
        lambda acc, x: acc + x["share"] * F.get(effects_array, x["column"]),
    )


def with_fitted(
    df: DataFrame, fit: FixedEffectsFit, deviations: float = UNUSUAL_DEVIATIONS
) -> DataFrame:
    """Add each row's `fitted` value and an `is_unusual` flag for residuals beyond `deviations` standard deviations."""
    effects = fit.within.coefficients
    intercept = F.col("mean") + fit.centre - weighted_shares(effects)
    scored = attach(
        df, fit.profiles.select(fit.absorbed, intercept.alias("fitted")), [fit.absorbed]
    )
    level_effects = [F.col(f"_effect_{factor}") for factor in fit.design.levels]
    scored = with_level_values(scored, fit.design, effects, "_effect_")
    scored = scored.withColumn("fitted", sum(level_effects, F.col("fitted")))
    is_unusual = F.lit(False)
    if fit.residual_variance:
        is_unusual = (
            F.abs(F.col(fit.value) - F.col("fitted"))
            > deviations * fit.residual_variance**0.5
        )
    return scored.select(*df.columns, "fitted", is_unusual.alias("is_unusual"))


def effects_per_group(
    df: DataFrame,
    group: str = "commodity",
    factor: str = "state",
    control: str = "year_month",
    value: str = "margin_pct",
) -> DataFrame:
    """Fit `factor` and `control` per group, and return the effects of `factor` relative to the group's first level.

    A task receives only a group's cell aggregates, at most one per pair of levels. Groups that are
    rank-deficient or have no residual degrees of freedom produce no rows.
    """
    output_cols = [
        group,
        factor,
        f"baseline_{factor}",
        "n",
        "coef_vs_reference",
        "std_error",
        "degrees",
    ]

    def fit_group(cells: pa.Table) -> pa.Table:
        design, cross, centre = cross_products(cells, [factor])
        counts = cross.diagonal()[:-1]
        within_cross = cross - between_group_cross_products(
            cells, design, centre, control
        )
        if not values_differ(cells):
            within_cross[-1], within_cross[:, -1] = 0, 0
        solution = solve(within_cross, counts)
        residual_dof = (
            pc.sum(cells["size"]).as_py()
            - pc.count_distinct(cells[control]).as_py()
            - solution.rank
        )
        levels, columns, _ = design.against_baseline(factor)
        variances = (
            solution.variances(columns, 0) * solution.residual_ss / max(residual_dof, 1)
        )
        level_type = cells[factor].type
        effects = [
            pa.repeat(cells[group][0], len(levels)),
            pa.array(levels, level_type),
            pa.array(design.levels[factor][:1] * len(levels), level_type),
            counts[1:].astype(np.int64),
            solution.coefficients[columns] - solution.coefficients[0],
            np.sqrt(np.maximum(variances, 0)),
            np.full(len(levels), residual_dof),
        ]
        is_full_rank = solution.rank == design.width - 1
        return pa.table(effects, output_cols).slice(
            0, len(levels) if is_full_rank and residual_dof else 0
        )

    complete_rows = df.filter(is_present(value)).dropna(subset=[factor, control])
    cells = complete_rows.groupBy(group, factor, control).agg(*_cell_statistics(value))
    dtypes = dict(df.dtypes)
    output_types = [
        dtypes[group],
        dtypes[factor],
        dtypes[factor],
        "bigint",
        "double",
        "double",
        "bigint",
    ]
    fitted = cells.groupBy(group).applyInArrow(
        fit_group, ", ".join(map(" ".join, zip(output_cols, output_types)))
    )
    p_value = coefficient_p_value(
        F.col("coef_vs_reference"), F.col("std_error"), F.col("degrees")
    )
    return fitted.withColumn("p_value", p_value).drop("degrees")
