"""Find all pairs of 64-bit values within a given Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes, counts the bits in which their prefixes differ, and prunes a pair once that
count exceeds the maximum distance. Two values within distance d match on at least one of d + 1 bit blocks, so there
is one trie per block, with that block rotated to the most significant bits. No mismatches are allowed in that block,
so a node there is paired only with itself. Spark expands any node pair with too many leaves for one task, and tasks
complete the traversal locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staplestat.llm.words import prefix_sums
from staplestat.operators.joins import broadcast_if_small, union_all
from staplestat.session import MAX_GROUP_ROWS, get_size_limit, get_target_parallelism
from staplestat.sources.scratch import materialize_with_count

# Number of trie levels that Spark descends per iteration.
_STRIDE = 4
# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 100_000

# Identifies a node pair by its trie, its depth, the lower of its two prefixes, and their XOR.
_NODE_PAIR_KEY = ("rotation", "depth", "lower", "difference")


def _rotate_left(value: Column, n_bits: int) -> Column:
    return F.shiftleft(value, n_bits).bitwiseOR(
        F.shiftrightunsigned(value, (64 - n_bits) % 64)
    )


def _assign_node_pairs(leaves: DataFrame, depth: int) -> DataFrame:
    """Add the node pair key at `depth` and the side flag `is_upper` to rows of `rotation`, `bits` and `difference`."""
    prefix = F.shiftrightunsigned("bits", 64 - depth)
    lower = F.least(prefix, prefix.bitwiseXOR(F.col("difference")))
    return leaves.withColumns(
        {"depth": F.lit(depth), "lower": lower, "is_upper": prefix != lower}
    )


def _expand_node_pairs(leaves: DataFrame, levels: int, max_distance: int) -> DataFrame:
    """Replicate each leaf to the descendant node pairs `levels` deeper that stay within `max_distance`."""
    flip_masks = F.explode(
        F.array(
            *[
                F.lit(mask)
                for mask in range(1 << levels)
                if mask.bit_count() <= max_distance
            ]
        )
    )
    difference = F.shiftleft("difference", levels).bitwiseOR(F.col("flips"))
    expanded = (
        leaves.withColumn("flips", flip_masks)
        .withColumn("difference", difference)
        .drop("flips")
    )
    return expanded.filter(F.bit_count("difference") <= max_distance)


def _traverse_node_pairs(
    bits: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs from `depth` to the leaves and yield the indices of matching leaf pairs.

    A node is a sorted range of `bits`. Each column of `pairs` holds the start and end of both nodes, followed by
    their accumulated Hamming distance.
    """
    cumulative_ones = {
        level: prefix_sums(bits >> (63 - level) & 1).astype(np.int32)
        for level in range(depth, 64)
    }
    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        if level == 64:
            yield pairs[[0, 2]]
            continue
        a_start, a_end, b_start, b_end, distances = pairs
        ones = cumulative_ones[level]
        a_split = a_end - ones[a_end] + ones[a_start]
        b_split = b_end - ones[b_end] + ones[b_start]
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a_start, a_split, b_split, b_end, distances + 1],
                # Use an empty range for a node paired with itself, to avoid duplicating the previous pair.
                [
                    a_split,
                    a_end,
                    b_start,
                    np.where(a_start == b_start, b_start, b_split),
                    distances + 1,
                ],
            ]
        )
        frontier = _prune_node_pairs(children, max_distance)
        stack += [
            (level + 1, frontier[:, start : start + _MAX_FRONTIER_SIZE])
            for start in range(0, frontier.shape[1], _MAX_FRONTIER_SIZE)
        ]


def _prune_node_pairs(pairs: np.ndarray, max_distance: int) -> np.ndarray:
    """Keep the node pairs within `max_distance` that can yield a pair of distinct leaves."""
    a_start, a_end, b_start, b_end, distances = pairs
    return pairs[
        :,
        (distances <= max_distance)
        & (b_end > b_start)
        & (a_end - a_start > (a_start == b_start)),
    ]


def _join_subtries(max_distance: int, leaves: pa.Table) -> pa.Table:
    """Traverse all node pairs in one bucket as a batch and return the matching value pairs."""
    leaves = leaves.sort_by(
        [(name, "ascending") for name in (*_NODE_PAIR_KEY, "is_upper", "bits")]
    )
    key_changed = np.any(
        [np.diff(leaves[name].to_numpy()) != 0 for name in _NODE_PAIR_KEY], axis=0
    )
    bounds = np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
    starts, ends = bounds[:-1], bounds[1:]
    splits = ends - np.diff(prefix_sums(leaves["is_upper"].to_numpy())[bounds])
    distances = np.bitwise_count(
        leaves["difference"].to_numpy()[starts].view(np.uint64)
    )
    pairs = np.array(
        [starts, splits, np.where(distances, splits, starts), ends, distances], np.int32
    )

    bits = leaves["bits"].to_numpy().view(np.uint64)
    depth = leaves["depth"][0].as_py()
    indices = np.hstack(
        [
            pairs[:2, :0],
            *_traverse_node_pairs(
                bits, _prune_node_pairs(pairs, max_distance), depth, max_distance
            ),
        ]
    )
    values = leaves["value"].to_numpy()[indices]
    return pa.table({"a": values.min(axis=0), "b": values.max(axis=0)})


def hamming_pairs(values: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs `a` < `b` within `max_distance` bits from a materialized single-column table of distinct longs."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    spark = values.sparkSession
    max_leaves = max(2, get_size_limit(spark, MAX_GROUP_ROWS))
    depth = 64 // (max_distance + 1)
    rotations = [
        F.struct(
            F.lit(block).alias("rotation"),
            _rotate_left(F.col("value"), block * depth).alias("bits"),
        )
        for block in range(max_distance + 1)
    ]
    leaves = values.toDF("value").select(
        "value",
        F.inline(F.array(*rotations)),
        F.lit(0).cast("long").alias("difference"),
    )
    n_leaves = values.count() * len(rotations)
    bucketed_dfs = []
    while True:
        paired = _assign_node_pairs(leaves, depth)
        sizes = paired.groupBy(*_NODE_PAIR_KEY).agg(
            F.count("*").alias("n_leaves"), F.count_if("is_upper").alias("n_upper")
        )
        oversized, n_oversized = materialize_with_count(
            sizes.filter(F.col("n_leaves") > max_leaves)
        )
        within_limit = (
            paired.join(
                broadcast_if_small(oversized), list(_NODE_PAIR_KEY), "left_anti"
            )
            if n_oversized
            else paired
        )
        n_buckets = max(get_target_parallelism(spark), n_leaves // max_leaves)
        bucketed_dfs.append(
            within_limit.withColumn(
                "bucket", F.pmod(F.xxhash64(*_NODE_PAIR_KEY), F.lit(n_buckets))
            )
        )
        if not n_oversized:
            break
        pairs_to_expand = broadcast_if_small(
            oversized.filter("difference = 0 OR n_upper BETWEEN 1 AND n_leaves - 1")
        )
        levels = min(_STRIDE, 64 - depth)
        expanded = _expand_node_pairs(
            paired.join(pairs_to_expand, list(_NODE_PAIR_KEY), "left_semi"),
            levels,
            max_distance,
        )
        (leaves, n_leaves), depth = materialize_with_count(expanded), depth + levels

    def join_bucket(bucket: pa.Table) -> pa.Table:
        return _join_subtries(max_distance, bucket)

    return (
        union_all(bucketed_dfs)
        .groupBy("depth", "bucket")
        .applyInArrow(join_bucket, "a long, b long")
        .distinct()
    )
