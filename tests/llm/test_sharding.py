"""Tests for shard assignment, checked against a single cumulative sum over the sorted rows."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staplestat.llm import queries
from staplestat.llm.sharding import assign_shards, write_shards
from tests.helpers import read_table, records
from tests.llm.corpus import assert_columns_preserved, documents, with_clashing_columns


def _expected_shard_assignments(texts, n_shards):
    sizes = [len((text or "").encode()) + 8 for text in texts]
    offset = 0
    total_bytes = sum(sizes)
    rows_per_shard = Counter()
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        yield size, shard, rows_per_shard[shard]
        offset, rows_per_shard[shard] = offset + size, rows_per_shard[shard] + 1


@pytest.mark.parametrize("n_shards", [1, 5000])
def test_handles_edge_case_rows(odd_docs, n_shards):
    sharded = assign_shards(
        with_clashing_columns(odd_docs, "shard", "size", "_row", "bytes"), n_shards
    ).toArrow()
    assert_columns_preserved(sharded, "_row", "bytes")
    rows = records(sharded.sort_by("byte_offset"))
    assert [row["doc_id"] for row in rows] == [None, None, -7, 1, 2, 3, 4, 5, 5, 6, 6]
    expected = _expected_shard_assignments([row["text"] for row in rows], n_shards)
    assert [(row["size"], row["shard"], row["slot"]) for row in rows] == list(expected)


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 4).collect() == []


def test_written_shards_preserve_document_order(spark, tmp_path):
    docs = documents(spark, ["é" * (i % 50) for i in range(2000)])
    write_shards(
        assign_shards(docs, 3, order=-F.col("doc_id")), str(tmp_path / "shards")
    )
    paths = sorted((tmp_path / "shards").glob("shard=*/part-*.parquet"))
    assert [
        doc_id for path in paths for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == list(range(1999, -1, -1))


def test_shard_assignment_query_on_sample_data(spark, sample_dir):
    texts = read_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    rows = queries.shard_assignment(spark, sample_dir).orderBy("doc_id").collect()
    assert [(row["size"], row.shard, row.slot) for row in rows] == list(
        _expected_shard_assignments(texts, 24)
    )
    assert [row.text_crc32 for row in rows] == [
        zlib.crc32(text.encode()) for text in texts
    ]
