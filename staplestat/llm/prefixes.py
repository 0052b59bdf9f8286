"""Compute a 128-bit digest for every prefix of every conversation.

A prefix's digest is the XOR of its turn hashes, each of which includes the turn's depth. Unlike a hash chain, this can
be computed in sections, so a very long conversation can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.repeats import with_row_numbers
from staplestat.operators.joins import (
    attach,
    null_safe_join,
    materialize_lookup_with_metrics,
    union_all,
)
from staplestat.session import MAX_GROUP_ROWS, get_size_limit

_DIGEST_HALVES = ("high", "low")


def turn_digest() -> Column:
    """Return a 128-bit digest of `role` and `text`, treating nulls as empty strings."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return F.unhex(
        F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32))
    )


def with_depths(
    turns: DataFrame, *order_cols: str
) -> tuple[DataFrame, DataFrame | None]:
    """Add `depth`, the 1-based row number within each `conv_id`, ordered by `order_cols`.

    Returns the turns of conversations small enough to sort in one task, and the turns of oversized conversations
    (None if there are none).
    """
    depth = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_cols))
        .cast("long")
    )
    turn_counts = turns.groupBy("conv_id").count()
    oversized_convs = turn_counts.filter(
        F.col("count") > get_size_limit(turns.sparkSession, MAX_GROUP_ROWS)
    )
    oversized_ids, metrics = materialize_lookup_with_metrics(
        oversized_convs.select("conv_id"), n_long=F.count("*")
    )
    if not metrics["n_long"]:
        return turns.withColumn("depth", depth), None
    ranked = with_row_numbers(
        null_safe_join(turns, oversized_ids, ["conv_id"], "left_semi"),
        "conv_id",
        *order_cols,
    )
    ranked = attach(
        ranked,
        ranked.groupBy("conv_id").agg(F.min("number").alias("first")),
        ["conv_id"],
    )
    oversized_turns = ranked.select(
        *turns.columns, (F.col("number") - F.col("first") + 1).alias("depth")
    )
    return (
        null_safe_join(turns, oversized_ids, ["conv_id"], "left_anti").withColumn(
            "depth", depth
        ),
        oversized_turns,
    )


def _with_step_hashes(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {
            f"{half}_step": F.xxhash64(F.lit(half), "depth", "content")
            for half in _DIGEST_HALVES
        }
    )


def _accumulate_prefixes(steps: DataFrame, *section_cols: str) -> DataFrame:
    """Add the digest halves and character count of all preceding rows, plus totals, per conversation or section."""
    window = Window.partitionBy("conv_id", *section_cols).orderBy("depth")
    running_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    halves = {
        half: F.bit_xor(f"{half}_step")
        .over(running_window)
        .bitwiseXOR(F.col(f"{half}_step"))
        for half in _DIGEST_HALVES
    }
    totals = {
        "n_turns": F.max("depth").over(full_window),
        "total_chars": F.sum("chars").over(full_window),
    }
    return steps.withColumns(
        {
            **halves,
            "chars_before": F.sum("chars").over(running_window) - F.col("chars"),
            **totals,
        }
    )


def _accumulate_prefixes_by_section(steps: DataFrame) -> DataFrame:
    steps = steps.withColumn(
        "section",
        F.floor(F.col("depth") / get_size_limit(steps.sparkSession, MAX_GROUP_ROWS)),
    )
    xor_aggs = [
        F.bit_xor(f"{half}_step").alias(f"{half}_step") for half in _DIGEST_HALVES
    ]
    sections = steps.groupBy("conv_id", "section").agg(
        *xor_aggs, F.sum("chars").alias("chars"), F.max("depth").alias("depth")
    )
    offset_struct = F.struct(
        *_DIGEST_HALVES, "chars_before", "n_turns", "total_chars"
    ).alias("carried")
    offsets = _accumulate_prefixes(sections).select("conv_id", "section", offset_struct)
    return attach(
        _accumulate_prefixes(steps, "section"), offsets, ["conv_id", "section"]
    ).withColumns(
        {
            **{
                half: F.col(half).bitwiseXOR(F.col("carried")[half])
                for half in _DIGEST_HALVES
            },
            "chars_before": F.col("chars_before") + F.col("carried.chars_before"),
            **{name: F.col("carried")[name] for name in ("n_turns", "total_chars")},
        }
    )


def build_prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation and `depth` (from 0), with the prefix digest `node` and its `parent` digest.

    `content` and `chars` describe the prefix's last turn, `chars_before` the preceding turns, and `n_turns` and
    `total_chars` the whole conversation. Text digests and lengths are computed map-side, so text is never shuffled.
    """
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    hashed_turns = turns.select(
        "conv_id", "turn", turn_digest().alias("content"), chars.alias("chars")
    )
    regular_turns, oversized_turns = with_depths(hashed_turns, "turn", "content")
    prefixes = _accumulate_prefixes(_with_step_hashes(regular_turns))
    if oversized_turns is not None:
        prefixes = union_all(
            [
                prefixes,
                _accumulate_prefixes_by_section(_with_step_hashes(oversized_turns)),
            ]
        )
    if conv_ids is not None:
        empty_convs = conv_ids.select("conv_id").subtract(
            turns.select("conv_id").distinct()
        )
        prefixes = union_all(
            [
                prefixes,
                empty_convs.withColumns(
                    dict.fromkeys(("depth", "n_turns", "total_chars"), F.lit(0))
                ),
            ]
        )

    prefix_exprs = {
        "depth": F.col("depth"),
        "node": F.struct(
            *[
                F.col(half).bitwiseXOR(F.col(f"{half}_step")).alias(half)
                for half in _DIGEST_HALVES
            ]
        ),
        "parent": F.struct(*_DIGEST_HALVES),
        **{name: F.col(name) for name in ("content", "chars", "chars_before")},
    }
    zero = F.lit(0).cast("long")
    root_exprs = {
        "node": F.struct(*map(zero.alias, _DIGEST_HALVES)),
        **dict.fromkeys(("depth", "chars", "chars_before"), zero),
    }
    # The first row of each conversation also emits the root (empty prefix) row.
    root_flags = F.array_compact(
        F.array(F.when(F.col("depth") <= 1, True), F.when(F.col("depth") >= 1, False))
    )
    columns = [
        F.when(F.col("is_root"), root_exprs.get(name)).otherwise(value).alias(name)
        for name, value in prefix_exprs.items()
    ]
    return prefixes.withColumn("is_root", F.explode(root_flags)).select(
        "conv_id", *columns, "n_turns", "total_chars"
    )
