"""Tests for SimHash fingerprints, the trie join and connected components, each checked against brute force."""

import random

import pytest

from staplestat.llm import queries
from staplestat.llm.components import connected_components
from staplestat.llm.hamming_join import hamming_pairs
from staplestat.llm.simhash import drop_near_duplicates, near_duplicate_groups
from staplestat.session import MAX_GROUP_ROWS
from staplestat.sources.tables import from_rows
from tests.helpers import assert_same_rows, read_table, records, settings
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)


def _make_hash_clusters(bit_positions):
    """Return signed 64-bit hashes that differ from a few cluster centres in up to four of the given bits."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    hashes = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for centre in centres * 150
    }
    return sorted(value - 2**64 * (value >= 2**63) for value in hashes)


def _collect_hamming_pairs(spark, hashes, max_distance):
    return sorted(
        map(
            tuple,
            hamming_pairs(
                from_rows(spark, zip(hashes), "value long"), max_distance
            ).collect(),
        )
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_join_returns_each_pair_within_distance_once(spark, distance):
    hashes = _make_hash_clusters(range(64))
    assert _collect_hamming_pairs(spark, hashes, distance) == sorted(
        brute_force.close_pairs(hashes, distance)
    )


def test_oversized_subtries_are_split_without_losing_pairs(spark):
    hashes = _make_hash_clusters(range(24, 40))
    with settings(spark, {MAX_GROUP_ROWS: 60}):
        assert _collect_hamming_pairs(spark, hashes, 2) == sorted(
            brute_force.close_pairs(hashes, 2)
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(200)] + [
        (-1, -leaf) for leaf in range(1, 300)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(140)
    ]
    roots = dict(
        connected_components(from_rows(spark, edges, "a long, b long")).collect()
    )
    expected = brute_force.groups({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in roots if roots[other] == root}
        for node, root in roots.items()
    } == expected


def test_drops_near_duplicates_and_keeps_first(spark, low_limits):
    text = prose(1, 6000)
    edits = (f"{text} {prose(seed, 20)}" for seed in range(100))
    near_dup = next(
        edit
        for edit in edits
        if (brute_force.simhash(edit) ^ brute_force.simhash(text)).bit_count() == 2
    )
    texts = [
        prose(2, 6000),
        near_dup,
        text.upper(),
        text.replace(" ", "\n"),
        prose(3, 2),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ) == [0, 1, 4]


def test_handles_edge_case_rows(odd_docs, no_docs):
    docs = with_clashing_columns(odd_docs, "fingerprint", "is_first", "_fate")
    groups = near_duplicate_groups(docs).collect()
    assert sorted(row.fingerprint % 2**64 for row in groups) == sorted(
        brute_force.simhash(row[1]) for row in edge_case_rows()
    )
    assert {row.doc_id: row.component_id for row in groups} == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        None: None,
        -7: -7,
    }
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    assert_columns_preserved(deduplicated, "fingerprint", "is_first", "_fate")
    assert deduplicated["doc_id"].sort().to_pylist() == [-7, 1, 4, 5, 6, 6, None, None]
    assert drop_near_duplicates(no_docs).collect() == []


def test_simhash_groups_query_on_sample_data(spark, sample_dir):
    hashes = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in records(read_table(sample_dir, "documents"))
    }
    components = brute_force.groups(
        hashes.values(), brute_force.close_pairs(hashes.values(), 2)
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                other_id
                for other_id in hashes
                if hashes[other_id] in components[fingerprint]
            ),
        }
        for doc_id, fingerprint in hashes.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
