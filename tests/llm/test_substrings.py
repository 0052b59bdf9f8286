"""Tests for recompression and substring deduplication, checked against brute-force n-gram counting."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staplestat.llm import queries, substrings
from staplestat.llm.recompression import find_anchors, recompress, window_signatures
from staplestat.llm.substrings import remove_repeated_passages
from staplestat.llm.words import splitmix64
from tests import helpers
from tests.helpers import assert_same_rows, read_table, records
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

_RUNS = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 5)), max_size=25)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(_RUNS, min_size=3, max_size=3), st.integers(1, 40))
def test_signatures_match_iff_windows_are_equal(passages, width):
    shared, first, second = (
        [word for word, run_length in runs for _ in range(run_length)]
        for runs in passages
    )
    tokens = first + shared + second + shared
    levels = recompress(splitmix64(np.array(tokens, np.uint64)), width)
    windows = brute_force.ngrams(tokens, width)
    keys = list(
        zip(
            find_anchors(levels, width)[1].tolist(),
            window_signatures(levels, np.arange(len(windows)), width).tolist(),
        )
    )
    assert (
        len(set(zip(windows, keys)))
        == len(set(windows))
        == len({signature for _, signature in keys})
    )


def test_adjacent_windows_share_anchors():
    occurrences, _ = find_anchors(
        recompress(splitmix64(np.arange(1, 20_000, dtype=np.uint64)), 35), 35
    )
    assert len(set(occurrences)) < len(occurrences) / 10


@pytest.mark.parametrize("width", [2, 12, 35])
def test_passage_removal_matches_brute_force(spark, width):
    rng = random.Random(width)
    passage = prose("shared", 300).split()
    texts = [
        f"{prose(n, 50)} {' '.join(passage[n : n + width - 2 + n % 5])} {prose(-n - 1, 50)}"
        for n in range(1, 30)
    ]
    texts += [
        " ".join(word if rng.random() < 0.97 else "edit" for word in passage)
        for _ in range(4)
    ]
    texts += [
        "la " * width,
        "do " * (width + 1),
        "re mi " * width,
        prose(99, width) + "\n" + prose(99, width),
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(3)]
    result = (
        remove_repeated_passages(documents(spark, texts), width)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in result] == brute_force.remove_repeated_ngrams(
        texts, width
    )


def test_preserves_whitespace_in_remaining_text(spark, low_limits):
    texts = ["one\ntwo  x y z three\tfour\n", "x y z five x y", "  untouched \n text "]
    result = (
        remove_repeated_passages(documents(spark, texts), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [
        "one\ntwo  three\tfour\n",
        "five x y",
        texts[2],
    ]
    assert [list(map(tuple, row.removed_spans)) for row in result] == [
        [(2, 5)],
        [(0, 3)],
        [],
    ]


def test_heavily_duplicated_passage_is_distributed_across_tasks(spark, low_limits):
    """Rows are identical, including IDs, and one window long. Each join task writes one file, which identifies it."""
    duplicates = spark.range(600).select(
        F.lit(7).cast("long").alias("doc_id"), F.lit(prose(1, 35)).alias("text")
    )
    with helpers.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates = substrings._find_candidate_ranges(duplicates, 35)
    rows_per_task = [
        row["count"]
        for row in candidates.filter("is_verified")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 600 and max(rows_per_task) < 300
    assert remove_repeated_passages(duplicates).filter("n_removed = 35").count() == 600


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = remove_repeated_passages(
        with_clashing_columns(odd_docs, "N_WORDS", "text_hash", "_shared")
    ).toArrow()
    assert_columns_preserved(result, "text_hash", "_shared")
    texts = [row[1] for row in edge_case_rows()]
    expected = [
        {
            "doc_id": row[0],
            "n_words": len(words),
            "n_removed": len(words) - len(retained),
        }
        for row, words, retained in zip(
            edge_case_rows(),
            map(brute_force.words, texts),
            brute_force.remove_repeated_ngrams(texts, 35),
        )
    ]
    assert_same_rows(result.select(list(expected[0])), expected)
    assert [row["text"] for row in records(result) if row["doc_id"] == 1] == [None]
    assert remove_repeated_passages(no_docs).collect() == []


def test_substring_dedup_query_on_sample_data(spark, sample_dir):
    texts = read_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    expected = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in brute_force.remove_repeated_ngrams(texts, 35)
    ]
    assert (
        queries.substring_dedup(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")["kept_sha256"]
        .to_pylist()
        == expected
    )
