"""Tests for budget fitting against exhaustive subset search, and source mixing against hand-computed targets."""

import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staplestat.llm import queries
from staplestat.llm.mixing import (
    sample_mix,
    fit_budget,
    mix_sources,
    assign_cyclic_weights,
)
from staplestat.sources.tables import from_rows
from tests.helpers import records
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), max_size=5),
    st.integers(0, 300),
)
def test_fit_budget_finds_nearest_subset_sum(histogram, budget):
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    selected = fit_budget(lengths, counts, budget, seed=1)
    sums = (
        lengths @ np.array(combo, np.int64)
        for combo in itertools.product(*[range(count + 1) for count in counts])
    )
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(total - budget) for total in sums
    )


def test_few_long_documents_meet_budget_for_every_seed():
    lengths = np.array([30_000, 25_000])
    counts = np.array([1, 2])
    assert {tuple(fit_budget(lengths, counts, 50_000, seed)) for seed in range(20)} == {
        (0, 2)
    }


@pytest.mark.parametrize(
    ("n_lengths", "longest", "most"), [(5, 60_000, 3), (3, 9000, 40), (2, 200, 1500)]
)
def test_fit_budget_finds_nearest_sum_for_large_budgets(n_lengths, longest, most):
    rng = np.random.default_rng(1)
    for seed in range(50):
        lengths, counts = 1 + rng.choice(
            longest, n_lengths, replace=False
        ), rng.integers(1, most + 1, n_lengths)
        budget = int(rng.integers(lengths @ counts))
        selected = fit_budget(lengths, counts, budget, seed)
        sums = sum(
            np.ix_(
                *[
                    length * np.arange(count + 1)
                    for length, count in zip(lengths, counts)
                ]
            )
        )
        assert ((0 <= selected) & (selected <= counts)).all()
        assert abs(lengths @ selected - budget) == np.abs(sums - budget).min()
        assert (
            fit_budget(lengths[::-1], counts[::-1], budget, seed)[::-1].tolist()
            == selected.tolist()
        )


def test_fit_budget_finds_nearest_sum_for_huge_unreachable_budget():
    lengths = np.array([1, 1000, 3000])
    counts = np.array([1, 10**9, 10**9])
    assert lengths @ fit_budget(lengths, counts, 10**12 + 400, seed=1) == 10**12 + 1


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 1 + 10**12 // lengths**2
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, abs=0.01)


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes = {"tiny": 10, "small": 110, "large": 1500, "huge": 2380}
    rows = [
        (doc_id, "word " * 10, "en", source)
        for source, size in sizes.items()
        for doc_id in range(size // 10)
    ]
    weights = from_rows(
        spark,
        [("tiny", 10.0), ("small", 1.0), ("large", 2.0), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = (
        mix_sources(from_rows(spark, rows, DOCUMENTS_SCHEMA), weights)
        .toPandas()
        .groupby("source")
    )
    assert mixed.target.max().to_dict() == {
        "tiny": 30,
        "small": 330,
        "large": 3640,
        "huge": 0,
    }
    assert mixed.copies.sum().to_dict() == {
        "tiny": 3,
        "small": 33,
        "large": 364,
        "huge": 0,
    }
    assert (mixed.copies.max() - mixed.copies.min()).max() == 1


def test_sampling_depends_on_seed_but_not_query_plan(spark, request):
    rows = [
        (
            doc_id,
            "word " * (5 if doc_id % 3 else 1 + doc_id % 40),
            "en",
            "ab"[doc_id % 5 == 0],
        )
        for doc_id in range(900)
    ]
    docs = from_rows(spark, rows, DOCUMENTS_SCHEMA)
    weights = from_rows(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS_SCHEMA)

    def get_copy_counts(n_partitions, seed):
        return {
            row.doc_id: row.copies
            for row in mix_sources(
                docs.repartition(n_partitions), weights, seed=seed
            ).collect()
        }

    baseline = get_copy_counts(1, 1)
    reseeded = get_copy_counts(1, 2)
    request.getfixturevalue("low_limits")
    assert get_copy_counts(5, 1) == baseline != reseeded


def test_edge_case_rows(odd_docs, no_docs):
    docs = with_clashing_columns(odd_docs, "size", "copies", "weight", "row", "_draw")
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    assert dict(weights.collect()) == {"books": 1, "web": 2, "ünï": 3, None: 1}
    mixed = mix_sources(docs, weights).toArrow()
    assert_columns_preserved(mixed, "weight", "row", "_draw")
    assert {row["copies"] for row in records(mixed) if row["source"] != "web"} == {3}

    sampled = sample_mix(docs, weights).toArrow()
    assert sampled.column_names == docs.columns
    assert Counter(sampled["text"].to_pylist()) == Counter(
        row["text"] for row in records(mixed) for _ in range(row["copies"])
    )
    assert sample_mix(no_docs, assign_cyclic_weights(no_docs, [1])).collect() == []


def test_query_on_sample_data_meets_every_target(spark, sample_dir):
    mixed = queries.source_mix(spark, sample_dir).toPandas()
    sources = mixed.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    weights = np.resize([1, 2, 3], len(sources))
    assert sources.target.to_numpy() == pytest.approx(
        mixed["size"].sum() * weights / weights.sum()
    )
    assert sources.taken.to_numpy() == pytest.approx(
        sources.target.to_numpy(), rel=1e-3
    )
    assert mixed.copies.max() <= 3


def test_upsampling_selects_lowest_seeded_hashes_per_length(spark, either_plan):
    docs = documents(spark, [prose(i, 5 + i % 3) for i in range(300)])
    mixed = mix_sources(docs, assign_cyclic_weights(docs, [1]), total_share=1.4, seed=7)
    rows = (
        mixed.withColumn("draw", F.xxhash64(F.lit(7), "doc_id", "text"))
        .toArrow()
        .to_pandas()
    )
    by_length = rows.sort_values("draw").groupby("size").copies
    assert by_length.is_monotonic_decreasing.all() and by_length.nunique().max() == 2
    assert (rows["size"] * rows.copies).sum() == round(1.4 * rows["size"].sum())


def test_texts_are_not_shuffled(spark, sample_dir, capsys):
    docs = queries.load(spark, sample_dir, "documents")
    sample_mix(docs, assign_cyclic_weights(docs, [1, 2])).explain()
    assert "Exchange hash" not in capsys.readouterr().out
