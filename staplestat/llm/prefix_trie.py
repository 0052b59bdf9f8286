"""A prefix trie over conversation turns, showing how much text conversations share and where they diverge.

Most conversations diverge early. A count-min sketch of all prefix digests finds that point: a prefix with an estimated
count of one is unique to a single conversation, as are all its extensions. The nodes of such a tail can be computed
without reading other rows. Only the prefixes above the tail are shuffled and aggregated exactly, so an overestimate
adds a little work but never changes the trie.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplestat.llm.count_min import build_sketch, is_definitely_unique
from staplestat.llm.prefixes import build_prefixes, turn_digest
from staplestat.operators.joins import attach_salted, null_safe_join, union_all
from staplestat.sources.scratch import materialize, stage, temporary_table

_PREFIX_COLUMNS = ("node", "parent", "depth", "content", "chars", "chars_before")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "n_ends", "saved_chars")
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *_COUNT_COLUMNS,
    "chars",
    "node",
    "parent",
    "content",
    "is_tail",
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two tables: `nodes` has one row per distinct prefix, and `ends` each `conv_id`'s final `node`.

    A node's members are the conversations that start with its prefix. It is keyed by its digest `node`, or by `depth`
    and `conv_id`, the smallest member id; `parent` and `parent_conv_id` are null at the root. `n_convs` counts its
    members, `n_ends` the members that end there, `n_children` its children, and `n_leaves` the leaves in its subtree.
    `chars` is the length of its last turn in code points, and `saved_chars` the code points saved in its subtree by
    storing each node's text once. In both tables, `is_tail` flags nodes that the sketch alone proved to have one member.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn, using the `turns` the trie was built from."""
        coalesced_cols = [
            F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
        ]
        texts = turns.select("conv_id", turn_digest().alias("content"), *coalesced_cols)
        return null_safe_join(
            self.nodes,
            texts.dropDuplicates(["conv_id", "content"]),
            ["conv_id", "content"],
            "left",
        )


def _flag_tails(sketch: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add `is_tail` and `parent_is_tail`. A row inherits its parent's uniqueness only if it directly follows that row."""
    follows_parent = np.append(False, batch["depth"].to_numpy()[1:] > 0)
    for node_half, parent_half in zip(
        batch["node"].flatten(), batch["parent"].flatten()
    ):
        follows_parent[1:] &= (
            parent_half.fill_null(0).to_numpy()[1:] == node_half.to_numpy()[:-1]
        )
    row_indices = np.arange(len(batch))
    last_unique, run_start = (
        np.maximum.accumulate(np.where(mask, row_indices, -1))
        for mask in (is_definitely_unique(sketch, batch["node"]), ~follows_parent)
    )
    is_tail = last_unique >= run_start
    flagged = batch.append_column("is_tail", pa.array(is_tail))
    return flagged.append_column(
        "parent_is_tail", pa.array(follows_parent & np.roll(is_tail, 1))
    )


def _build_flagged_prefixes(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    with temporary_table(build_prefixes(turns, conv_ids)) as prefixes:
        sketch = prefixes.sparkSession.sparkContext.broadcast(
            build_sketch(prefixes.select("node"), prefixes.count())
        )

        def flag_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_flag_tails(sketch.value, batch) for batch in batches)

        return stage(
            prefixes.mapInArrow(
                flag_partition,
                f"{prefixes.schema.toDDL()}, is_tail boolean, parent_is_tail boolean",
            )
        )


def _aggregate_candidate_nodes(
    candidates: DataFrame, tail_roots: DataFrame
) -> DataFrame:
    """Aggregate potentially shared prefixes into trie nodes.

    Subtree totals need no tree traversal. A conversation owns the nodes where it has the smallest `conv_id`, and these
    form a path from some depth to its last turn. It therefore contributes the text above that path to `saved_chars`,
    and one to `n_leaves` if it owns a leaf.
    """
    owners = candidates.groupBy(*_PREFIX_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        (F.max("n_turns") == F.col("depth")).alias("owns_leaf"),
    )
    owned_nodes = union_all(
        [
            materialize(owners),
            tail_roots.select(
                *_PREFIX_COLUMNS, "conv_id", F.lit(True).alias("owns_leaf")
            ),
        ]
    )
    divergence_aggs = F.min("chars_before").alias("shared_chars"), F.max(
        "owns_leaf"
    ).alias("owns_leaf")
    conv_stats = owned_nodes.groupBy("conv_id").agg(
        *divergence_aggs, F.max("depth").alias("n_candidates")
    )
    members = attach_salted(
        candidates, conv_stats, ["conv_id"], "n_candidates", "depth"
    )
    saved_chars = F.greatest(
        F.coalesce("shared_chars", "total_chars") - F.col("chars_before"), F.lit(0)
    )
    nodes = members.groupBy(*_PREFIX_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("owns_leaf").alias("n_leaves"),
        F.count_if(F.col("depth") == F.col("n_turns")).alias("n_ends"),
        F.sum(saved_chars).alias("saved_chars"),
    )
    child_counts = owned_nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    return materialize(
        nodes.join(child_counts, "node", "left").fillna({"n_children": 0})
    )


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from `turns` (`conv_id`, `turn`, `role`, `text`). Pass `conv_ids` to include empty conversations.

    Turns are equal if their role and full text match; a null role or text is treated as empty. Null turn numbers sort
    first, ties are broken by digest, and duplicate rows count as separate turns. Rows with a null `conv_id` form one
    conversation, whose id sorts last. Other columns are ignored. With no conversations the trie has no nodes, not
    even a root.
    """
    prefixes = _build_flagged_prefixes(turns, conv_ids)
    is_last = F.col("depth") == F.col("n_turns")
    one = F.lit(1)
    tail_counts = zip(_COUNT_COLUMNS, (one, ~is_last, one, is_last, F.lit(0)))
    tails = prefixes.filter("is_tail").withColumns(
        {name: value.cast("long") for name, value in tail_counts}
    )
    tail_roots = tails.filter("not parent_is_tail")
    aggregated_nodes = _aggregate_candidate_nodes(
        prefixes.filter("not is_tail"), tail_roots
    )

    parents = aggregated_nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
        F.col("n_children").alias("n_siblings"),
    )
    upper_nodes = union_all(
        [
            aggregated_nodes.withColumn("is_tail", F.lit(False)),
            tail_roots.withColumn("is_tail", F.lit(True)),
        ]
    )
    with_parents = attach_salted(
        upper_nodes, parents, ["parent"], "n_siblings", "conv_id"
    )
    nodes = union_all(
        [
            with_parents,
            tails.filter("parent_is_tail").withColumn("is_tail", F.lit(True)),
        ]
    )
    # A parent that was not aggregated is in the same conversation's tail, so it has the same `conv_id`.
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    ends = prefixes.filter(is_last).select("conv_id", "node", "is_tail")
    return PrefixTrie(
        nodes.withColumn("parent_conv_id", parent_conv_id).select(*_NODE_COLUMNS), ends
    )
