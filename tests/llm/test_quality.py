"""Tests for quality rules: counts vs. brute force, distances vs. known values, and verdicts vs. labels."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staplestat.llm import queries
from staplestat.llm.quality import evaluate_quality, build_language_references
from staplestat.llm.text_statistics import (
    CHARACTER_CLASSES,
    _classify_character,
    jensen_shannon_distance,
)
from tests.helpers import assert_same_rows, read_table, records
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[3, 0], [0, 5], [2, 2], [0, 0]]), np.array([7, 0])
    )
    assert distances == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), math.nan], nan_ok=True
    )


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    # Synthetic text, deliberately corrupted.
    words = prose("junk", 400).split()
    reason_by_text = {
        " ".join(words[:49]): "too short",
        " ".join(words[:40] * 3): "repetitive",
        " ".join(words).upper(): "characters",
        "### ".join(words): "characters",
        " ".join(word for word in words if len(word) > 5): "common words",
    }
    clean_texts = [prose(seed, 50 + 40 * (seed % 10)) for seed in range(60)]
    docs = documents(spark, [*reason_by_text, *clean_texts])
    references = build_language_references(docs, n_common_words=10)
    result = evaluate_quality(docs, references).orderBy("doc_id").collect()
    assert [row.reason for row in result] == [
        *reason_by_text.values(),
        *[None] * len(clean_texts),
    ]
    assert [row.kept for row in result] == [row.reason is None for row in result]

    counts = Counter(
        word.strip(".")
        for text in [*reason_by_text, *clean_texts]
        for word in text.lower().split()
    )
    (reference,) = references.collect()
    assert dict(zip(reference.common_words, reference.word_counts)) == dict(
        counts.most_common(10)
    )
    assert sum(reference.word_counts) == counts.total()


def test_handles_edge_case_rows(odd_docs, no_docs, either_plan):
    docs = with_clashing_columns(odd_docs, "kept", "common_words", "_reference")
    result = evaluate_quality(docs, build_language_references(docs)).toArrow()
    assert_columns_preserved(result, "common_words", "_reference")
    expected = [
        {"doc_id": row[0], **brute_force.base_counts(row[1])}
        for row in edge_case_rows()
    ]
    assert_same_rows(result.select(list(expected[0])), expected)
    assert all(row["kept"] != row["base_failed"] for row in records(result))
    assert evaluate_quality(no_docs, build_language_references(no_docs)).collect() == []


def test_only_base_rules_apply_without_language_reference(spark, no_docs):
    blank_docs = documents(spark, [None, "", " "])
    docs = blank_docs.union(
        documents(spark, [prose(1, 60).upper()]).withColumn("lang", F.lit("unknown"))
    )
    result = evaluate_quality(docs, build_language_references(blank_docs)).collect()
    assert sorted((row.kept, row.word_distance) for row in result) == [
        (False, None)
    ] * 3 + [(True, None)]


def test_quality_rules_query_on_sample_data(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir).toArrow()
    expected = [
        {"doc_id": row["doc_id"], **brute_force.base_counts(row["text"])}
        for row in records(read_table(sample_dir, "documents"))
    ]
    assert_same_rows(result.select(list(expected[0])), expected)
    labelled = (
        result.to_pandas()
        .merge(read_table(sample_dir, "labels").to_pandas())
        .query("not base_failed")
    )
    pass_rate = labelled.groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05


def _js_divergence(counts, reference):
    p, q = (
        [value / sum(histogram) for value in histogram]
        for histogram in (counts, reference)
    )
    return sum(
        prob * math.log2(2 * prob / (a + b)) / 2
        for a, b in zip(p, q)
        for prob in (a, b)
        if prob
    )


def _reference_verdicts(texts):
    """Yield the squared class and word distances and the verdict for each text. Texts must share a language."""
    class_counts = [Counter(map(_classify_character, text)) for text in texts]
    class_medians = [
        statistics.median(round(2000 * c[name] / c.total()) for c in class_counts)
        for name in CHARACTER_CLASSES
    ]
    word_counts = [
        Counter(word.lower().strip(".,;:!?\"'()") for word in brute_force.words(text))
        for text in texts
    ]
    corpus_counts = Counter(
        word for counts in word_counts for word in counts.elements()
    )
    top_words = sorted(
        filter(str.isalpha, corpus_counts),
        key=lambda word: (-corpus_counts[word], word),
    )[:20]

    def bin_counts(counts):
        return [
            *(counts[word] for word in top_words),
            counts.total() - sum(counts[word] for word in top_words),
        ]

    for text, doc_class_counts, doc_word_counts in zip(
        texts, class_counts, word_counts
    ):
        base = brute_force.base_counts(text)
        noise = 1.5 / (8 * math.log(2))
        class_jsd = _js_divergence(
            [doc_class_counts[name] for name in CHARACTER_CLASSES], class_medians
        )
        word_jsd = _js_divergence(
            bin_counts(doc_word_counts), bin_counts(corpus_counts)
        )
        thresholds = (
            0.18**2 + noise * 6 / base["word_chars"],
            0.25**2 + noise * 20 / base["n_words"],
        )
        yield class_jsd, word_jsd, not base["base_failed"] and class_jsd <= thresholds[
            0
        ] and word_jsd <= thresholds[1]


def test_distances_and_verdicts_match_reference_implementation(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    for _, docs in read_table(sample_dir, "documents").to_pandas().groupby("lang"):
        for row, expected in zip(
            map(rows_by_id.get, docs.doc_id),
            _reference_verdicts(docs.text),
            strict=True,
        ):
            assert (
                row.class_distance**2,
                row.word_distance**2,
                row.kept,
            ) == pytest.approx(expected)
