"""Contiguous, byte-balanced sharding based on a global prefix sum.

Documents are range-partitioned using a sample of the sort keys. Each document's exact byte offset is the total of
the preceding ranges plus a running sum within its own range, so the texts are shuffled once and never sorted in a
single partition. The sample affects only task balance, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.repeats import with_duplicate_salt
from staplestat.llm.rows import join_annotations, unused_column_name
from staplestat.session import get_target_parallelism
from staplestat.sources.scratch import materialize, materialize_with_metrics

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

_RANGES_PER_TASK = 8


def _find_range_index(key: Column, bounds: Column, max_bounds: int) -> Column:
    """Count the values <= `key` in the sorted array `bounds` (at most `max_bounds` long) using binary search."""
    steps = F.array(
        *[F.lit(1 << power) for power in reversed(range(max_bounds.bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def assign_shards(
    docs: DataFrame, n_shards: int, order: Column | str = "doc_id"
) -> DataFrame:
    """Add `size`, `byte_offset`, `shard` (0-based) and `slot` (0-based and consecutive within each shard).

    Documents are sorted by `order` and split at equal byte intervals; each is assigned to the shard containing its
    midpoint. A shard therefore deviates from its target size by less than the largest document, and may be empty if
    documents are few or very large. `size` is the text's UTF-8 byte length (0 for null) plus `RECORD_OVERHEAD`. Null
    keys sort first and ties are broken by text hash. Duplicate rows get consecutive positions and are spread across
    tasks when there are many. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    salt_col, key_col, range_col, offset_col, row_col, first_row_col = (
        unused_column_name(docs, f"_{name}")
        for name in ("repeat", "order", "part", "before", "row", "first")
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD
    salted = with_duplicate_salt(docs, salt_col, order, "text")
    sized_docs = salted.withColumns(
        {key_col: F.struct(order, F.xxhash64("text"), salt_col), "size": size}
    ).drop(salt_col)
    sizes, metrics = materialize_with_metrics(
        sized_docs.select(key_col, "size"), total=F.sum("size")
    )

    # The number of range bounds, and therefore of range totals, is limited by the cluster size.
    max_bounds = _RANGES_PER_TASK * get_target_parallelism(docs.sparkSession)
    bounds = materialize(
        sizes.orderBy(F.xxhash64(key_col))
        .limit(max_bounds)
        .agg(F.sort_array(F.collect_list(key_col)))
    )

    def with_range_index(df: DataFrame) -> DataFrame:
        return df.withColumn(range_col, bounds.scalar()).withColumn(
            range_col, _find_range_index(F.col(key_col), F.col(range_col), max_bounds)
        )

    range_totals = (
        with_range_index(sizes)
        .groupBy(range_col)
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    )
    prefix_sums = [
        (F.sum(name).over(Window.orderBy(range_col)) - F.col(name)).alias(name)
        for name in ("bytes", "rows")
    ]
    offsets = F.broadcast(
        materialize(
            range_totals.select(range_col, F.struct(*prefix_sums).alias(offset_col))
        )
    )

    def with_shard_positions(df: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy(range_col)
            .orderBy(key_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        positions = {
            "byte_offset": F.col(offset_col).bytes
            + F.sum("size").over(running_window)
            - F.col("size"),
            row_col: F.col(offset_col).rows + F.count("*").over(running_window),
        }
        twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast(
            "decimal(20, 0)"
        )
        shard = F.call_function(
            "div", twice_midpoint * n_shards, F.lit(2 * (metrics["total"] or 1))
        ).cast("int")
        return (
            join_annotations(
                with_range_index(df), offsets, {range_col: F.col(range_col)}
            )
            .withColumns(positions)
            .withColumn("shard", shard)
        )

    first_rows = F.broadcast(
        materialize(
            with_shard_positions(sizes)
            .groupBy("shard")
            .agg(F.min(row_col).alias(first_row_col))
        )
    )
    sharded = join_annotations(
        with_shard_positions(sized_docs), first_rows, {"shard": F.col("shard")}
    )
    return sharded.withColumn("slot", F.col(row_col) - F.col(first_row_col)).drop(
        key_col, range_col, offset_col, row_col, first_row_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by `shard`. `output_dir` must not already exist.

    Large shards are written by multiple tasks. Reading a shard's files in part-number order yields rows by `slot`.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
