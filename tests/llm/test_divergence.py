"""Tests for the term index and source divergence, checked against a dense Python reference. All text is synthetic."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staplestat.llm.divergence import audit_sources, compare_sources
from staplestat.llm.term_index import merge_pages, term_frequencies
from staplestat.sources.scratch import stage
from staplestat.sources.tables import from_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _count_terms(rows, min_docs):
    """Return counts by language and source, including zeros, for terms that meet the `min_docs` threshold."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    vocab = {
        lang: [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        for lang in counts
    }
    return {
        lang: {
            source: {term: term_counts[term] for term in vocab[lang]}
            for source, term_counts in sources.items()
        }
        for lang, sources in counts.items()
    }


def _smoothed_frequencies(counts):
    total = sum(counts.values()) + 5 * len(counts)
    return {term: 1 + 10**9 * (count + 5) // total for term, count in counts.items()}


def _rank_items(lang, source, scores):
    ordered = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0].encode()))
    return [
        (lang, source, item, score, rank)
        for rank, (item, score) in enumerate(ordered, 1)
    ]


def _assert_audit(audit, counts, top_terms=50):
    distances, marked_terms = [], []
    for lang, sources in counts.items():
        freqs = {
            source: _smoothed_frequencies(term_counts)
            for source, term_counts in sources.items()
        }
        for source, p in freqs.items():
            q = _smoothed_frequencies(
                {
                    term: sum(term_counts[term] for term_counts in sources.values())
                    for term in p
                }
            )
            l1_dists = {
                other: sum(abs(p[term] - freqs[other][term]) for term in p)
                for other in freqs.keys() - {source}
            }
            distances += _rank_items(lang, source, l1_dists)
            excess = {
                term: p[term] - q[term]
                for term in p
                if sources[source][term] and p[term] > q[term]
            }
            marked_terms += _rank_items(lang, source, excess)[:top_terms]
    assert sorted(map(tuple, audit.distances.collect())) == sorted(distances)
    assert sorted(map(tuple, audit.marked_terms.collect())) == sorted(marked_terms)


def _build_corpus():
    rng = random.Random(1)
    sources = [*["hot"] * 6, *(f"s{i}" for i in range(9)), None, "é"]
    langs = rng.choices(["en", "de"], k=400)
    rows = [
        (n, prose(n, rng.randrange(60)), lang, rng.choice(sources))
        for n, lang in enumerate(langs)
    ]
    duplicate_docs = [
        (0, prose(1, 30), "en", source) for source in ("twin a", "twin b")
    ]
    return [
        *rows,
        *duplicate_docs,
        (0, "12 ?", "en", "no terms"),
        (0, "rare", "xx", "a"),
        (0, None, "xx", "b"),
    ]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.binary(min_size=1, max_size=2), min_size=1), max_size=8))
def test_merge_pages_orders_entries_by_term(pages):
    sorted_pages = sorted(
        [(term, i) for term in sorted(page)] for i, page in enumerate(pages)
    )
    merged = list(merge_pages(map(iter, sorted_pages)))
    assert sorted(merged) == sorted(sum(sorted_pages, [])) and merged == sorted(
        merged, key=lambda entry: entry[0]
    )


def test_merge_pages_opens_pages_lazily():
    pages = iter([iter([(b"a",), (b"b",)]), iter([(b"x",)]), iter([(b"y",)])])
    merged = merge_pages(pages)
    assert [next(merged), next(merged)] == [(b"a",), (b"b",)] and len(list(pages)) == 1


@pytest.mark.parametrize(
    "memory",
    [{}, {"block_bytes": 1, "page_terms": 3}],
    ids=["one run", "many runs and pages"],
)
def test_term_frequencies_are_independent_of_memory_limits(spark, low_limits, memory):
    rows = [*_build_corpus(), *edge_case_rows()]
    actual = term_frequencies(
        from_rows(spark, rows, DOCUMENTS_SCHEMA).repartition(2), 3, **memory
    ).collect()
    expected = [
        (lang, term, source, count)
        for lang, sources in _count_terms(rows, 3).items()
        for source, term_counts in sources.items()
        for term, count in term_counts.items()
        if count
    ]
    assert sorted(
        (row.lang, row.term, *posting) for row in actual for posting in row.postings
    ) == sorted(expected)
    assert all(
        row.total == sum(count for _, count in row.postings) >= row.n_docs >= 3
        for row in actual
    )


def test_audit_matches_dense_reference(spark):
    _assert_audit(
        audit_sources(
            from_rows(spark, _build_corpus(), DOCUMENTS_SCHEMA), 4, top_terms=7
        ),
        _count_terms(_build_corpus(), 4),
        7,
    )


def test_audit_is_unchanged_by_tiling_slicing_and_salted_joins(spark, low_limits):
    docs = from_rows(spark, _build_corpus(), DOCUMENTS_SCHEMA)
    groups = docs.select("lang", "source").fillna("").distinct()
    frequencies = stage(term_frequencies(docs, 4))
    _assert_audit(
        compare_sources(groups, frequencies, tile_sources=4, slice_postings=150),
        _count_terms(_build_corpus(), 4),
    )


def test_audit_is_exact_when_scaled_counts_exceed_int64(spark):
    counts = {
        "a": {"the": 7 * 10**15 + 1, "of": 3},
        "b": {"the": 10**12, "of": 5 * 10**14},
    }
    rows = [
        (
            "en",
            term,
            counts["a"][term] + counts["b"][term],
            [(source, tf[term]) for source, tf in counts.items()],
        )
        for term in ("the", "of")
    ]
    schema = "lang string, term string, total long, postings array<struct<source string, count long>>"
    groups = from_rows(spark, [("en", "a"), ("en", "b")], "lang string, source string")
    _assert_audit(
        compare_sources(groups, from_rows(spark, rows, schema)), {"en": counts}
    )


def test_edge_case_rows(odd_docs, no_docs):
    docs = with_clashing_columns(odd_docs, "term", "count", "rank", "shard", "other")
    _assert_audit(audit_sources(docs, min_docs=1), _count_terms(edge_case_rows(), 1))
    _assert_audit(audit_sources(no_docs), {})
