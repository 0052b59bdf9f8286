"""Mix sources to target weights using whole documents, solving each source's budget as a subset-sum problem.

Each source is repeated in full as many times as fits its target. The remainder is a knapsack problem over the
histogram of document lengths, which stays small regardless of source size. The solution gives the number of extra
documents to sample for each length, and a seeded ordering determines which ones.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.expressions import word_count
from staplestat.llm.repeats import with_duplicate_salt
from staplestat.llm.rows import join_annotations, unused_column_name
from staplestat.operators.joins import (
    attach,
    attach_salted,
    null_safe_join,
    materialize_lookup,
)
from staplestat.operators.ranking import with_row_number
from staplestat.session import MAX_GROUP_ROWS, get_size_limit, get_target_parallelism
from staplestat.sources.scratch import (
    materialize_compact,
    materialize_with_count,
    materialize_with_metrics,
)

# Words of each budget initially reserved for the knapsack. The rest is allocated proportionally across lengths.
KNAPSACK_WORDS = 20_000

_LENGTH_GROUP_KEY = ("source", "size")


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray
) -> np.ndarray:
    """Return the document count per length, capped at `counts`, whose total length is closest to `budget`.

    Lengths earlier in `order` are preferred.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = []
    for index in order:
        # Binary decomposition: bundles of 1, 2, 4, ... documents can represent any count.
        remaining = min(int(counts[index]), 2 * budget // int(lengths[index]))
        bundle_size = 1
        while remaining and not reachable[budget]:
            bundle_size = min(bundle_size, remaining)
            n_words = bundle_size * lengths[index]
            new_sums = n_words + np.flatnonzero(
                reachable[:-n_words] & ~reachable[n_words:]
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((index, bundle_size))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, bundle_size = bundles[backpointers[total]]
        selected[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected


def _allocate_then_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int, reserve: int
) -> np.ndarray:
    """Allocate `budget` proportionally, then solve a knapsack for the remainder.

    All but `reserve` words are allocated by sampling the same fraction of every length, which preserves the length
    distribution. Rounding errors carry over from the longest length to the shortest.
    """
    rng = np.random.default_rng([seed, budget])
    longest_first = np.argsort(-lengths)
    capacity = max(0, budget - reserve)
    fraction = capacity / max(1, int(lengths @ counts))
    carry = 0.0
    allocated = np.zeros(len(lengths), np.int64)
    for index, dither in zip(longest_first, rng.random(len(lengths))):
        length = int(lengths[index])
        carry += fraction * length * counts[index]
        allocated[index] = max(
            0, min(int(carry / length + dither), counts[index], capacity // length)
        )
        carry = carry - allocated[index] * length
        capacity = capacity - allocated[index] * length
    remaining_budget = budget - int(lengths @ allocated)
    return allocated + _bounded_knapsack(
        lengths, counts - allocated, remaining_budget, rng.permutation(longest_first)
    )


def _optimize_selection(
    lengths: np.ndarray, counts: np.ndarray, budget: int, selected: np.ndarray
) -> np.ndarray:
    """Swap documents in and out of `selected` to reach the closest possible total to `budget`.

    Memory use scales with the sum of `lengths`.
    """
    error = abs(int(lengths @ selected) - budget)
    # Any swap of more documents than this contains a smaller swap that leaves the total unchanged.
    max_swap_size = 2 * (int(lengths.max()) + error)
    solution = np.maximum(selected - max_swap_size, 0)
    order = np.argsort(lengths)
    remaining, bundle_size, bundles = (
        np.minimum(counts, selected + max_swap_size) - solution,
        1,
        [],
    )
    available_words = int(lengths @ remaining)
    while remaining.any():
        n_bundles = np.minimum(remaining, 2 - remaining % 2)
        bundles += [
            (index, bundle_size) for index in np.repeat(order, n_bundles[order])
        ]
        remaining, bundle_size = (remaining - n_bundles) // 2, 2 * bundle_size

    # Processing large bundles first keeps residuals a bundle size apart, so few are within reach of the remaining words.
    residuals = np.array([budget - int(lengths @ solution)])
    history = []
    for index, bundle_size in reversed(bundles):
        n_words = bundle_size * int(lengths[index])
        available_words -= n_words
        new_residuals = np.setdiff1d(
            residuals[residuals >= n_words - error] - n_words,
            residuals,
            assume_unique=True,
        )
        residuals = np.append(
            residuals[residuals <= available_words + error], new_residuals
        )
        history.append((index, bundle_size, new_residuals))
        if 0 in new_residuals:
            break
    residual = residuals[np.argmin(np.abs(residuals))]
    if abs(residual) == error:
        return selected
    for index, bundle_size, new_residuals in reversed(history):
        if residual in new_residuals:
            solution[index] += bundle_size
            residual += bundle_size * lengths[index]
    return solution


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select so that their total is closest to `budget`.

    `lengths` must be distinct and positive. While a closer total may exist, retries with more of the budget reserved
    for the knapsack. Once the reserve reaches the sum of `lengths`, an exhaustive swap search is cheaper and gives
    the final result.
    """
    divisor = max(1, int(np.gcd.reduce(lengths)))
    min_error = max(
        min(budget % divisor, -budget % divisor), budget - int(lengths @ counts)
    )
    reserve = KNAPSACK_WORDS
    while True:
        selected = _allocate_then_knapsack(lengths, counts, budget, seed, reserve)
        if reserve >= budget or abs(int(lengths @ selected) - budget) == min_error:
            return selected
        if reserve >= lengths.sum():
            return _optimize_selection(lengths, counts, budget, selected)
        reserve *= 2


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return sources.select(
        "source",
        weights[((F.col("number") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add a `target` proportional to `weight`, capped at `max_repeats * source_size`, redistributing any excess."""
    sources, metrics = materialize_with_metrics(sources, total=F.sum("source_size"))
    budget = total_share * (metrics["total"] or 0)
    cap = max_repeats * F.col("source_size").cast("double")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _build_sampling_plan(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add `source_size`, `target`, and the number of full `passes` and `extra` documents for each source and size."""
    passes = F.coalesce(
        F.floor(F.try_divide(F.round("target"), "source_size")), F.lit(0)
    )
    budgets = attach(
        length_counts,
        targets.select("source", "source_size", "target", passes.alias("passes")),
        ["source"],
    )

    def fit_source_budget(group: pa.Table) -> pa.Table:
        source_stats = group.slice(0, 1).to_pylist()[0]
        budget = max(
            0,
            round(source_stats["target"])
            - source_stats["passes"] * source_stats["source_size"],
        )
        sizes = group["size"].to_numpy()
        counts = group["n_docs"].to_numpy()
        extra = np.zeros(len(sizes), np.int64)
        extra[sizes > 0] = fit_budget(sizes[sizes > 0], counts[sizes > 0], budget, seed)
        return group.append_column("extra", pa.array(extra))

    return budgets.groupBy("source").applyInArrow(
        fit_source_budget, f"{budgets.schema.toDDL()}, extra long"
    )


def _compute_sampling_cutoffs(
    draws: DataFrame, sampling_plan: DataFrame, n_docs: int
) -> DataFrame:
    """Compute the cutoff `last_draw`, the `extra`-th smallest draw per source and size, to avoid sorting any text.

    Large groups are split into buckets of consecutive `draw` ranges, which are sorted by separate tasks.
    """
    spark = draws.sparkSession
    bucket_size = min(
        get_size_limit(spark, MAX_GROUP_ROWS),
        1 + n_docs // get_target_parallelism(spark),
    )
    bucket = F.floor(
        (F.col("draw") / 2.0**64 + 0.5) * F.ceil(F.col("n_docs") / bucket_size)
    )
    draws_with_plan = attach_salted(
        draws,
        sampling_plan.select(*_LENGTH_GROUP_KEY, "n_docs", "extra"),
        _LENGTH_GROUP_KEY,
        "n_docs",
        "draw",
    )
    bucketed = draws_with_plan.filter("extra > 0").withColumn("lot", bucket)

    bucket_counts = (
        bucketed.filter(F.col("n_docs") > bucket_size)
        .groupBy(*_LENGTH_GROUP_KEY, "lot")
        .count()
    )
    offset = F.sum("count").over(
        Window.partitionBy(*_LENGTH_GROUP_KEY).orderBy("lot")
    ) - F.col("count")
    with_offsets = attach(
        bucketed,
        bucket_counts.select(*_LENGTH_GROUP_KEY, "lot", offset.alias("earlier")),
        [*_LENGTH_GROUP_KEY, "lot"],
    )
    rank = F.coalesce("earlier", F.lit(0)) + F.row_number().over(
        Window.partitionBy(*_LENGTH_GROUP_KEY, "lot").orderBy("draw")
    )
    return (
        with_offsets.withColumn("rank", rank)
        .filter("rank = extra")
        .select(*_LENGTH_GROUP_KEY, F.col("draw").alias("last_draw"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
    size: Column | None = None,
) -> DataFrame:
    """Compute each document's copy count so that word totals per source follow `weights` (`source`, `weight`).

    Adds `size` (words, unless a token count is given as `size`), `source_size`, `target` and `copies`. The mix has
    `total_share` times the corpus word count. No document has more than `max_repeats` copies, and a source's
    shortfall is redistributed to the others by weight. Copy counts within a source differ by at most one.

    Null is treated as a regular source, and sources without a positive weight get no copies. A null or empty text has
    size 0 and is only included in full passes. Documents are never split, so a source with a few long documents may
    miss its target and gets the closest total found. Duplicate rows are sampled individually, regardless of their
    number. The sample depends on ids, texts and `seed`, but not on partitioning. Empty input returns no rows.
    """
    salt_col, draw_col, plan_col = (
        unused_column_name(docs, f"_{name}") for name in ("repeat", "draw", "plan")
    )
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    salted_docs = with_duplicate_salt(docs, salt_col, "doc_id", "text", most=1)
    sized_docs = salted_docs.withColumns(
        {"size": size, draw_col: F.xxhash64(F.lit(seed), "doc_id", "text", salt_col)}
    ).drop(salt_col)
    draws, n_docs = materialize_with_count(
        sized_docs.select(*_LENGTH_GROUP_KEY, F.col(draw_col).alias("draw"))
    )

    length_counts = materialize_compact(
        draws.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    )
    sources = length_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_docs")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = attach(sources, weights, ["source"]).withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sampling_plan = materialize_compact(
        _build_sampling_plan(
            length_counts,
            compute_source_targets(weighted_sources, total_share, max_repeats),
            seed,
        )
    )

    plan_with_cutoffs = null_safe_join(
        sampling_plan,
        _compute_sampling_cutoffs(draws, sampling_plan, n_docs),
        _LENGTH_GROUP_KEY,
        "left",
    )
    plan_lookup = materialize_lookup(
        plan_with_cutoffs.select(
            *_LENGTH_GROUP_KEY,
            "source_size",
            "target",
            F.struct("passes", "last_draw").alias(plan_col),
        )
    )
    copies = F.col(plan_col).passes + F.when(
        F.col(draw_col) <= F.col(plan_col).last_draw, 1
    ).otherwise(0)
    docs_with_plan = join_annotations(
        sized_docs, plan_lookup, {name: F.col(name) for name in _LENGTH_GROUP_KEY}
    )
    return docs_with_plan.withColumn("copies", copies.cast("int")).drop(
        draw_col, plan_col
    )


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Repeat each row by its copy count from `mix_sources`, leaving its columns unchanged."""
    nested = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed = mix_sources(nested, weights, total_share, max_repeats, seed)
    return mixed.select(F.inline(F.array_repeat("row", F.col("copies"))))
