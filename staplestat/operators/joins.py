"""Helpers for joining per-group aggregates back to their rows. Joins are null-safe, matching `groupBy` semantics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from staplestat.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    get_size_limit,
    get_target_parallelism,
)
from staplestat.sources.scratch import materialize_with_metrics

# Per-row overhead of a broadcast hash table, excluding the column values.
_BYTES_PER_ENTRY = 64
_BYTES_PER_TASK = 4 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimate_entry_bytes(n_columns: int) -> int:
    """Estimate the size in bytes of one numeric row in a broadcast hash table."""
    return _BYTES_PER_ENTRY + 8 * n_columns


def estimate_table_bytes(df: DataFrame) -> Column:
    """Estimate the hash table size of `df`: row overhead, eight bytes per value, and variable-length content."""
    row_bytes = F.lit(estimate_entry_bytes(len(df.columns))).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def fits_broadcast(spark: SparkSession, total_bytes: int) -> bool:
    """Return whether `total_bytes` is within the broadcast size limit."""
    return total_bytes <= get_size_limit(spark, MAX_BROADCAST_BYTES)


def _with_join_hint(materialized_df: DataFrame, total_bytes: int) -> DataFrame:
    """Hint a broadcast join if the table is small, otherwise a sort-merge join so AQE can split skewed partitions."""
    if not fits_broadcast(materialized_df.sparkSession, total_bytes):
        return materialized_df.hint("merge")
    # Coalesce first: a small aggregate of a large table can span thousands of nearly empty partitions.
    return materialized_df.coalesce(1 + total_bytes // _BYTES_PER_TASK).hint(
        "broadcast"
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Estimate the size of a materialized DataFrame and broadcast it only if it is within the limit."""
    return _with_join_hint(
        materialized_df,
        materialized_df.agg(estimate_table_bytes(materialized_df)).first()[0],
    )


def materialize_lookup(summary_df: DataFrame) -> DataFrame:
    """Materialize `summary_df` and add a size-based hint for joining it to a much larger table."""
    return materialize_lookup_with_metrics(summary_df)[0]


def materialize_lookup_with_metrics(
    summary_df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize_lookup`, but also return aggregate metrics collected in the same pass."""
    lookup_df, metrics = materialize_with_metrics(
        summary_df, total_bytes=estimate_table_bytes(summary_df), **aggregates
    )
    return _with_join_hint(lookup_df, metrics["total_bytes"]), metrics


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Perform a null-safe equi-join with optional extra `conditions`, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, *conditions], how
    ).drop(*right_keys.values())


def attach(df: DataFrame, summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join `summary_df`, which must have at most one row per group, onto `df`."""
    return attach_lookup(df, materialize_lookup(summary_df) if by else summary_df, by)


def attach_lookup(df: DataFrame, lookup_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join the output of `materialize_lookup`. With no join keys, add its single row as a scalar subquery."""
    if by:
        return null_safe_join(df, lookup_df, by, "left")
    return df.withColumn("_summary", lookup_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_summary.*"
    )


def attach_salted(
    df: DataFrame,
    summary_df: DataFrame,
    by: Sequence[str],
    count_col: str,
    *row_key: str,
) -> DataFrame:
    """Like `attach`, but for skewed join keys. `count_col` in `summary_df` holds each group's row count.

    If the summary is too large to broadcast, groups that exceed the per-task row target are salted by `row_key`.
    """
    spark = df.sparkSession
    lookup_df, metrics = materialize_with_metrics(
        summary_df,
        total_bytes=estimate_table_bytes(summary_df),
        n_rows=F.sum(count_col),
    )
    if fits_broadcast(spark, metrics["total_bytes"]):
        return null_safe_join(
            df, _with_join_hint(lookup_df, metrics["total_bytes"]), by, "left"
        )
    return salted_merge_join(
        df, lookup_df, by, count_col, row_key, metrics["n_rows"] or 0
    )


def salted_merge_join(
    df: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    count_col: str,
    row_key: Sequence[str],
    n_rows: int,
    how: str = "left",
) -> DataFrame:
    """Sort-merge join `df`, which has `n_rows` rows, to a materialized lookup table, salting the hot keys."""
    spark = df.sparkSession
    rows_per_task = max(
        get_size_limit(spark, MAX_GROUP_ROWS), n_rows // get_target_parallelism(spark)
    )
    n_salts = F.greatest(F.ceil(F.col(count_col) / rows_per_task), F.lit(1))
    # Safe to broadcast: the number of hot keys is bounded by the number of tasks.
    hot_keys_df = F.broadcast(
        lookup_df.filter(F.col(count_col) > rows_per_task).select(
            *by, n_salts.alias("_salt")
        )
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*row_key), "_salt"), F.lit(0))
    salted_df = null_safe_join(df, hot_keys_df, by, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*by, "_salt"], how
    ).drop("_salt")


def combine_single_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(dfs)
    return unioned_df.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in unioned_df.columns]
    )
