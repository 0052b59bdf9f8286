"""Exact ranks, row numbers and false discovery rate control, without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staplestat.functions.prices import is_present
from staplestat.functions.tails import ALPHA
from staplestat.operators.joins import attach, union_all
from staplestat.operators.slicing import SLICE, slice_extents, slice_large_groups
from staplestat.session import MAX_GROUP_ROWS, get_size_limit, get_target_parallelism
from staplestat.sources.scratch import materialize, materialize_with_count

_SALT = "_salt"
_MIN_ROWS_PER_RANGE = 40_000


def _tie_counts(ordered_window: WindowSpec) -> dict[str, Column]:
    """Build expressions that count the smaller, equal and total values in each row's window partition."""
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "_smaller": F.rank().over(ordered_window).cast("long") - 1,
        "tie_size": F.count("*").over(
            ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "group_size": F.count("*").over(unbounded_window),
    }


def _count_ties_unsliced(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    return rows.withColumns(_tie_counts(Window.partitionBy(*by).orderBy(value)))


def _count_ties_in_slices(
    sliced: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Add `_tie_counts` when large groups are sliced. Single-value slices need no ordering, so they are salted."""
    is_constant = F.col("_low") == F.col("_high")
    with_extents = attach(
        sliced,
        slice_extents(sliced.filter(F.isnotnull(SLICE)), by, value),
        [*by, SLICE],
    )
    salted = with_extents.withColumns(
        {
            _SALT: F.when(is_constant, F.xxhash64(*sliced.columns)),
            "_size": F.when(is_constant, F.col("_size")),
        }
    )
    local_counts = _tie_counts(Window.partitionBy(*by, SLICE, _SALT).orderBy(value))
    return salted.withColumns(
        {
            "_smaller": F.coalesce("_before", F.lit(0)) + local_counts["_smaller"],
            "tie_size": F.coalesce("_size", local_counts["tie_size"]),
            "group_size": F.coalesce("_total", local_counts["group_size"]),
        }
    )


def with_midranks(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Drop rows with a missing value and add `midrank`, `tie_size` and `group_size`.

    Ranks start at 1 within each group, and tied values get the average of their ranks. Include a column that
    distinguishes rows, such as the date, so that salting can spread a heavily skewed value across tasks.
    """
    present = rows.filter(is_present(value))
    sliced = slice_large_groups(present, by, value)
    ranked = (
        _count_ties_unsliced(present, by, value)
        if sliced is None
        else _count_ties_in_slices(sliced, by, value)
    )
    midrank = (F.col("_smaller") + (F.col("tie_size") + 1) / 2).alias("midrank")
    return ranked.select(*rows.columns, midrank, "tie_size", "group_size")


def with_false_discovery_control(
    tests: DataFrame,
    family: Sequence[str] = (),
    p_value: str = "p_value",
    alpha: float = ALPHA,
) -> DataFrame:
    """Add the Benjamini-Hochberg (1995) `p_value_bh` and `significant_bh` within each family of tests.

    Tests without a p-value are excluded from the family size and marked as not significant.
    """
    scaled_p = (
        F.col(p_value) * F.col("group_size") / (F.col("_smaller") + F.col("tie_size"))
    )

    def cumulative_min(*partition_cols: str) -> Column:
        return F.min(scaled_p).over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(p_value))
        )

    tests, n_tests = materialize_with_count(tests)
    valid_tests = tests.filter(is_present(p_value))
    fits_in_task = n_tests <= get_size_limit(tests.sparkSession, MAX_GROUP_ROWS)
    sliced = None if fits_in_task else slice_large_groups(valid_tests, family, p_value)
    if sliced is None:
        adjusted = _count_ties_unsliced(valid_tests, family, p_value).withColumn(
            "p_value_bh", cumulative_min(*family)
        )
    else:
        ranked = materialize(_count_ties_in_slices(sliced, family, p_value))
        higher_slices = (
            Window.partitionBy(*family)
            .orderBy(F.desc(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_minima = (
            ranked.filter(F.isnotnull(SLICE))
            .groupBy(*family, SLICE)
            .agg(F.min(scaled_p).alias("_least"))
        )
        upper_bounds = slice_minima.select(
            *family, SLICE, F.min("_least").over(higher_slices).alias("_ceiling")
        )
        adjusted_p = F.least(cumulative_min(*family, SLICE, _SALT), "_ceiling")
        adjusted = attach(ranked, upper_bounds, [*family, SLICE]).withColumn(
            "p_value_bh", adjusted_p
        )

    all_tests = union_all(
        [
            adjusted.select(*tests.columns, "p_value_bh"),
            tests.filter(~is_present(p_value)),
        ]
    )
    return all_tests.withColumn(
        "significant_bh", F.coalesce(F.col("p_value_bh") <= alpha, F.lit(False))
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number by `order`, which must have no ties. Only small tables are sorted in one task."""
    rows, n_rows = materialize_with_count(rows)
    if n_rows <= get_size_limit(rows.sparkSession, MAX_GROUP_ROWS):
        return rows.coalesce(1).withColumn(name, small_table_row_number(*order))
    return with_distributed_row_number(rows, order, name, n_rows)


def with_distributed_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    n_rows: int,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add row numbers like `with_row_number`, using a distributed sort. The result is sorted by `order`.

    `rows` should be a table scan or materialized, with `n_rows` rows. For wide rows, set `rows_per_task` to lower
    the target number of rows per task.
    """
    n_tasks = min(
        1 + n_rows // (rows_per_task or _MIN_ROWS_PER_RANGE),
        get_target_parallelism(rows.sparkSession),
    )
    # Checkpoint to freeze the sampled range partition boundaries, so the counts stay consistent with the rows.
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        rows.repartitionByRange(n_tasks, *order)
        .sortWithinPartitions(*order)
        .withColumns(id_cols)
    )
    partition_stats = ordered.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    offset = F.sum("_size").over(Window.orderBy("_range")) - F.col("_last")
    with_offsets = attach(
        ordered, partition_stats.select("_range", offset.alias("_shift")), ["_range"]
    )
    return with_offsets.select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def small_table_row_number(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number expression for a table known to be small, such as one with a row per state."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("long")
