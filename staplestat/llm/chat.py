"""Render conversations as ChatML with a loss mask, validated by round-trip parsing. Everything runs in the JVM.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Each turn is first rendered without escaping. If it does not round-trip exactly, progressively stricter escaping is
applied until it does. Ordinary text, including ampersands, therefore reaches the model unchanged.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staplestat.llm.repeats import with_row_numbers
from staplestat.operators.joins import (
    attach,
    null_safe_join,
    materialize_lookup_with_metrics,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Sequences that can conflict with the grammar, paired with their escaped forms.
_MARKER_ESCAPE = ("<|im_", "&lt;|im_")
_NEWLINE_ESCAPE = ("\n", "&#10;")
_AMPERSAND_ESCAPE = ("&", "&amp;")

# (role escapes, text escapes), tried in order. The last strategy always round-trips.
_ESCAPE_STRATEGIES = (
    ((), ()),
    ((_MARKER_ESCAPE, _NEWLINE_ESCAPE), (_MARKER_ESCAPE,)),
    (
        (_AMPERSAND_ESCAPE, _MARKER_ESCAPE, _NEWLINE_ESCAPE),
        (_AMPERSAND_ESCAPE, _MARKER_ESCAPE),
    ),
)


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )


def unescape(text: Column) -> Column:
    """Unescape a role or text extracted from a rendered conversation."""
    return _replace_all(
        text,
        [
            (escaped, plain)
            for plain, escaped in (_MARKER_ESCAPE, _NEWLINE_ESCAPE, _AMPERSAND_ESCAPE)
        ],
    )


def parse_conversation(rendered: Column) -> Column:
    """Parse a rendered conversation into turns (`role`, `text`). Markers act as delimiters at any position."""
    raw_turns = F.filter(
        F.split(rendered, re.escape(TURN_START)), lambda _, index: index > 0
    )
    fields = F.transform(
        raw_turns, lambda turn: F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)
    )
    return F.transform(
        fields,
        lambda turn: F.struct(
            unescape(F.get(turn, 0)).alias("role"),
            unescape(F.get(turn, 1)).alias("text"),
        ),
    )


def extract_masked_texts(rendered: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(rendered.substr(span.start + 1, span.end - span.start)),
    )


def _render_turn(role: Column, text: Column) -> Column:
    """Render a turn with the first escape strategy that round-trips exactly."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))
    candidates = [
        F.concat(
            F.lit(TURN_START),
            _replace_all(role, role_escapes),
            F.lit("\n"),
            _replace_all(text, text_escapes),
        )
        for role_escapes, text_escapes in _ESCAPE_STRATEGIES
    ]
    terminated = [
        F.concat(candidate, F.lit(f"{TURN_END}\n")) for candidate in candidates
    ]
    return F.coalesce(
        *[
            F.when(parse_conversation(candidate) == expected, candidate)
            for candidate in terminated
        ]
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part`, renumbering conversations whose duplicate turn numbers would make a part exceed `turns_per_part`."""
    part = F.floor(F.col("turn") / turns_per_part)
    oversized_parts = (
        df.groupBy("conv_id", part).count().filter(F.col("count") > turns_per_part)
    )
    overflow_ids, metrics = materialize_lookup_with_metrics(
        oversized_parts.select("conv_id").distinct(), n_crowded=F.count("*")
    )
    if metrics["n_crowded"]:
        ranked = with_row_numbers(
            null_safe_join(df, overflow_ids, ["conv_id"], "left_semi"), *df.columns
        )
        ranked = attach(
            ranked,
            ranked.groupBy("conv_id").agg(F.min("number").alias("first")),
            ["conv_id"],
        )
        renumbered = ranked.withColumn("turn", F.col("number") - F.col("first")).select(
            *df.columns
        )
        df = null_safe_join(df, overflow_ids, ["conv_id"], "left_anti").union(
            renumbered
        )
    return df.withColumn("part", part)


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as ChatML. Other columns are ignored.

    Returns `conv_id`, `part`, `formatted`, `loss_spans` and `round_trip`. A part holds at most `turns_per_part`
    turns, so no conversation has to fit in one task; concatenating its parts in order gives the full text. Loss
    spans are the zero-based, half-open code point ranges of the texts from `loss_roles`. `round_trip` is true if
    parsing `formatted` recovers all its turns.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are all rendered. Rows with a null `conv_id` form one conversation. Nothing is truncated.
    Empty input returns no rows.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    df = _assign_parts(
        turns.select("conv_id", turn_number.alias("turn"), role, text), turns_per_part
    )
    df = df.withColumn("rendered", _render_turn(F.col("role"), F.col("text")))

    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    with_offsets = df.withColumn(
        "reach", F.sum(F.length("rendered")).over(cumulative_window).cast("int")
    )
    span = F.struct(
        (F.col("reach") - F.length("rendered") + F.instr("rendered", "\n")).alias(
            "start"
        ),
        (F.col("reach") - len(TURN_END) - 1).alias("end"),
    )
    turn = F.struct("reach", "rendered", F.struct("role", "text").alias("source"))
    parts = with_offsets.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*loss_roles), span))
        ).alias("loss_spans"),
    )
    formatted = parts.withColumn("formatted", F.array_join("turns.rendered", ""))
    round_trip = (
        parse_conversation(F.col("formatted")) == F.col("turns.source")
    ).alias("round_trip")
    return formatted.select("conv_id", "part", "formatted", "loss_spans", round_trip)
