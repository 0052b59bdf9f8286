"""Tests for inverted index phrase and proximity search, checked against a brute-force sliding window reference."""

import hashlib
import random
import re

from staplestat.llm import inverted_index, queries
from staplestat.llm.decontamination import drop_contaminated, flag_contamination
from staplestat.llm.inverted_index import find_phrases, postings, terms
from staplestat.sources.scratch import stage
from staplestat.sources.tables import from_rows
from tests.helpers import assert_same_rows, metered, read_table, records
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def _expected_contamination(ids, texts, items, width=10):
    return [
        {
            "doc_id": doc_id,
            "n_words": n_words,
            "n_hit": n_hit,
            "item_ids": item_ids,
            "contaminated": n_hit > 0,
        }
        for doc_id, (n_words, n_hit, item_ids) in zip(
            ids, brute_force.contamination(texts, items, width)
        )
    ]


def test_contamination_matches_brute_force(spark, either_plan):
    rng = random.Random(3)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "Ä", "ä", "7"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [
        (i % 9, make_random_text(length))
        for i, length in enumerate([0, 2, 3, 4, 4, 5, 6, 9, 12, 12])
    ]
    items += [
        (20, items[5][1]),
        (21, "never seen words at all"),
        (22, None),
        (23, "?!"),
    ]
    texts = [make_random_text(length) for length in range(0, 80, 2)]
    flagged = flag_contamination(
        documents(spark, texts), from_rows(spark, items, BENCHMARK_SCHEMA), width=4
    )
    expected = _expected_contamination(range(len(texts)), texts, items, 4)
    assert 5 < sum(row["contaminated"] for row in expected) < len(texts)
    assert_same_rows(flagged.select(*expected[0]), expected)


def test_shared_preamble_reports_each_item_once(spark):
    preamble = prose("preamble", 40)
    items = [(item_id, f"{preamble} {prose(item_id, 12)}") for item_id in range(200)]
    texts = [preamble, items[7][1], prose(9, 12), prose("clean", 50)]
    flagged = flag_contamination(
        documents(spark, texts), from_rows(spark, items, BENCHMARK_SCHEMA)
    )
    expected = _expected_contamination(range(len(texts)), texts, items)
    assert [len(row["item_ids"]) for row in expected] == [200, 200, 1, 0]
    assert_same_rows(flagged.select(*expected[0]), expected)


def test_long_item_of_common_words_materializes_few_candidates(spark, monkeypatch):
    """Filtering on the rarest term alone would give over 600,000 candidate positions for the item's 991 phrases."""
    rng = random.Random(8)
    materialized = []
    materialize = inverted_index.materialize_compact
    item, *texts = (
        " ".join(f"w{rng.randrange(40)}" for _ in range(1000)) for _ in range(31)
    )
    texts.append(item[500:900])

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(inverted_index, "materialize_compact", materialize_spy)
    monkeypatch.setattr(inverted_index, "_SECTION_WORDS", 16)
    flagged = flag_contamination(
        documents(spark, texts), from_rows(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    expected = _expected_contamination(range(len(texts)), texts, [(1, item)])
    assert_same_rows(flagged.select(*expected[0]), expected)
    assert (
        expected[-1]["n_hit"] > 90 and max(df.count() for df in materialized) < 25_000
    )


def test_proximity_search_allows_insertions_and_transpositions(spark):
    texts = [
        "x red fox jumps high",
        "red fox jumps so high",
        "fox red jumps high",
        "red a b c fox jumps high",
        "red fox high",
    ]
    index = stage(postings(documents(spark, texts)))
    phrases = from_rows(
        spark, [(1, "Red fox jumps high")], "phrase_id long, text string"
    )
    phrases = phrases.withColumn("terms", terms("text"))
    assert [
        (row.doc_id, row.start) for row in find_phrases(index, phrases).collect()
    ] == [(0, 1)]
    assert sorted(
        row.doc_id for row in find_phrases(index, phrases, slop=1).collect()
    ) == [0, 1, 2]


def test_edge_case_rows(spark, odd_docs):
    items = [
        (1, prose(5, 15)),
        (2, prose(7, 11)),
        (None, prose(8, 10)),
        (4, " ".join(edge_case_rows()[3][1].split()[-10:])),
    ]
    docs = with_clashing_columns(odd_docs, "n_hit", "term", "position")
    benchmark = from_rows(spark, items, BENCHMARK_SCHEMA)
    flagged = flag_contamination(docs, benchmark).toArrow()
    expected = _expected_contamination(*list(zip(*edge_case_rows()))[:2], items)
    assert_columns_preserved(flagged, "term", "position")
    assert_same_rows(flagged.select(list(expected[0])), expected)

    clean_docs = drop_contaminated(docs, benchmark).toArrow()
    assert clean_docs.column_names == docs.columns
    assert_same_rows(
        clean_docs.select(["doc_id"]),
        [{"doc_id": row["doc_id"]} for row in expected if not row["contaminated"]],
    )


def test_empty_tables(spark, no_docs):
    assert (
        flag_contamination(
            no_docs, from_rows(spark, [(1, "word")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, ["word"]), from_rows(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_query_on_sample_data_runs_without_python_udfs(spark, sample_dir, capsys):
    docs = read_table(sample_dir, "documents").to_pydict()
    expected = _expected_contamination(
        docs["doc_id"],
        docs["text"],
        [tuple(row.values()) for row in records(read_table(sample_dir, "benchmark"))],
    )
    for row in expected:
        item_ids = sorted(map(str, row.pop("item_ids")))
        row |= {
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        }
    with metered(spark) as metrics:
        result = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(result, expected)
    assert metrics["rows_read"] < 2 * sum(row["n_words"] for row in expected)
    for df in (result, postings(queries.load(spark, sample_dir, "documents"))):
        df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange hash", capsys.readouterr().out)
