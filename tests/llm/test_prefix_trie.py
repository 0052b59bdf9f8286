"""Tests for the count-min sketch and prefix trie, checked against a pure Python trie on synthetic conversations."""

import random

import numpy as np
from pyspark.sql import functions as F

from staplestat.llm import count_min
from staplestat.llm.prefix_trie import build_trie
from staplestat.llm.queries import load, trie_report
from staplestat.session import MAX_BROADCAST_BYTES
from staplestat.sources.tables import from_rows
from tests.helpers import assert_same_rows, read_table, records, settings
from tests.llm.brute_force import trie_nodes
from tests.llm.corpus import prose, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def _make_branching_conversations():
    """Generate conversations from few distinct turns, so they share prefixes, have duplicates and extend each other."""
    rng = random.Random(3)
    turn_pool = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "né😀"),
        ("use", "rhi"),
        ("user", ""),
    ]
    ids = rng.sample(range(-200_000, 200_000), 300)
    conversations = {
        conv_id: rng.choices(turn_pool, [8, 3, 1, 1, 1], k=rng.randrange(9))
        for conv_id in ids
    }
    long_conv = [("user", str(i)) for i in range(70)]
    return conversations | {
        300_001: long_conv,
        300_002: [*long_conv[:50], *turn_pool],
        300_003: long_conv[::-1],
    }


def _report(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids = from_rows(spark, zip(conversations), "conv_id long")
    return trie_report(from_rows(spark, rows[::-1], TURNS_SCHEMA).repartition(3), ids)


def test_sketch_finds_most_unique_keys_and_never_misclassifies_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(count_min, "_KEYS_PER_TASK", 5000)
    key_id = F.col("id") % 18_000
    keys = spark.range(20_000, numPartitions=4).select(
        F.struct(F.xxhash64(key_id), F.xxhash64(key_id, key_id))
    )
    flagged_unique = count_min.is_definitely_unique(
        count_min.build_sketch(keys, 20_000), keys.toArrow()[0].combine_chunks()
    )
    is_unique = np.arange(20_000) % 18_000 >= 2000
    assert (
        not flagged_unique[~is_unique].any()
        and flagged_unique[is_unique].mean() > 0.995
    )


def test_sketch_finds_unique_keys_at_20x_broadcast_capacity(spark, monkeypatch):
    """One hot key covers a third of the rows, and 500 other keys appear in both the first and last partitions."""
    monkeypatch.setattr(count_min, "_KEYS_PER_TASK", 20_000)
    key_id = F.when(F.col("id").between(40_000, 79_999), -1).otherwise(
        F.col("id") % 119_500
    )
    keys = spark.range(120_000, numPartitions=4).select(
        F.struct(F.xxhash64(key_id), F.xxhash64(key_id, key_id))
    )
    with settings(spark, {MAX_BROADCAST_BYTES: 18_000}):
        sketch = count_min.build_sketch(keys, 120_000)
    flagged_unique = count_min.is_definitely_unique(
        sketch, keys.toArrow()[0].combine_chunks()
    )
    ids = np.arange(120_000)
    is_unique = (ids % 119_500 >= 500) & (ids // 40_000 != 1)
    assert len(sketch) == 18_000
    assert (
        not flagged_unique[~is_unique].any()
        and flagged_unique[is_unique].mean() > 0.995
    )


def test_trie_matches_reference(spark, either_plan):
    assert_same_rows(
        _report(spark, _make_branching_conversations()),
        trie_nodes(_make_branching_conversations()),
    )


def test_trie_is_unchanged_by_saturated_sketch_and_tails_spanning_batches(spark):
    with settings(
        spark,
        {MAX_BROADCAST_BYTES: 150, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    ):
        assert_same_rows(
            _report(spark, _make_branching_conversations()),
            trie_nodes(_make_branching_conversations()),
        )


def test_most_unique_prefixes_skip_aggregation(spark, sample_dir):
    turns = load(spark, sample_dir, "conversations")
    nodes = build_trie(turns).with_texts(turns).collect()
    assert np.mean([node.is_tail for node in nodes if node.n_convs == 1]) > 0.99
    rows = records(read_table(sample_dir, "conversations"))
    turn_lookup = {
        (row["conv_id"], row["turn"] + 1): (row["role"], row["text"]) for row in rows
    }
    assert all(
        (node.role, node.text)
        == turn_lookup.get((node.conv_id, node.depth), (None, None))
        for node in nodes
    )
    saved_chars = next(node.saved_chars for node in nodes if node.depth == 0)
    assert saved_chars + sum(node.chars for node in nodes) == sum(
        len(text) for _, text in turn_lookup.values()
    )


def test_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", long_text), (2, 1, "user", long_text)],
        *[(None, 0, "", None), (None, 1, "user", f"{long_text}!")],
    ]
    turns = with_clashing_columns(
        from_rows(spark, rows, TURNS_SCHEMA),
        "depth",
        "node",
        "content",
        "count",
        "number",
    )
    empty_turn = ("", "")
    user_turn = ("user", long_text)
    expected = {
        1: [empty_turn, user_turn],
        2: [empty_turn, user_turn, user_turn],
        None: [empty_turn, ("user", f"{long_text}!")],
    }
    assert_same_rows(trie_report(turns), trie_nodes(expected))
    assert trie_report(from_rows(spark, [], TURNS_SCHEMA)).collect() == []


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    assert [
        node.n_convs
        for node in build_trie(from_rows(spark, rows, TURNS_SCHEMA)).nodes.collect()
    ] == [2, 2, 2]


def test_single_conversation_forms_one_tail(spark):
    conversations = {4: [("user", "a"), ("user", "a")]}
    assert_same_rows(_report(spark, conversations), trie_nodes(conversations))
