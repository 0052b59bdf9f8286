"""Tests for data skew: duplicates forming a third of a table are spread across tasks with correct per-row results."""

import pytest
from pyspark.sql import functions as F

from staplestat.llm.html_extraction import extract_main_text
from staplestat.llm.mixing import mix_sources, assign_cyclic_weights
from staplestat.llm.repeats import MAX_REPEATS, with_duplicate_salt
from staplestat.llm.sharding import assign_shards
from staplestat.sources.tables import from_rows
from tests.helpers import settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    prose,
    with_clashing_columns,
)

N_COPIES = MAX_REPEATS + 200
DUPLICATE_TEXT = prose("copy", 10)


@pytest.fixture
def docs(spark):
    """Yield a skewed corpus of ten-word texts. The duplicates and one other document have a null ID."""
    rows = [(i or None, prose(i, 10), "en", "web") for i in range(2 * N_COPIES)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield from_rows(
            spark,
            rows + [(None, DUPLICATE_TEXT, "en", "web")] * N_COPIES,
            DOCUMENTS_SCHEMA,
        )


def _with_copies_spread(df):
    rows = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    duplicates_per_task = rows[rows.text == DUPLICATE_TEXT].task.value_counts()
    assert (
        duplicates_per_task.sum() == N_COPIES
        and duplicates_per_task.max() < N_COPIES / 2
    )
    return rows


def test_only_heavily_duplicated_rows_are_salted(docs):
    input_df = with_clashing_columns(docs, "identity", "row", "number", "count")
    table = with_duplicate_salt(input_df, "repeat", "doc_id", "text").toArrow()
    assert_columns_preserved(table, "identity", "row", "number", "count")
    salted = table.to_pandas().dropna(subset="repeat")
    assert set(salted.text) == {DUPLICATE_TEXT} and sorted(salted["repeat"]) == list(
        range(1, N_COPIES + 1)
    )


def test_duplicates_get_consecutive_shard_positions(docs):
    rows = _with_copies_spread(assign_shards(docs, 7)).sort_values(
        "byte_offset", ignore_index=True
    )
    assert (rows.byte_offset == rows["size"].cumsum() - rows["size"]).all()
    assert (rows.slot == rows.groupby("shard").cumcount()).all()
    positions = rows.index[rows.text == DUPLICATE_TEXT]
    assert positions.max() - positions.min() == N_COPIES - 1


def test_mixing_samples_skewed_duplicates_independently(docs):
    rows = _with_copies_spread(
        mix_sources(docs, assign_cyclic_weights(docs, [1]), total_share=0.5)
    )
    assert rows.copies.sum() == len(rows) / 2
    assert rows[rows.text == DUPLICATE_TEXT].copies.mean() == pytest.approx(
        0.5, abs=0.1
    )


def test_mixing_samples_duplicate_pairs_independently(spark):
    df = from_rows(
        spark,
        [(i, prose(i, 10), "en", "web") for i in range(200)] * 2,
        DOCUMENTS_SCHEMA,
    )
    mixed = (
        mix_sources(df, assign_cyclic_weights(df, [1]), total_share=0.5)
        .toArrow()
        .to_pandas()
    )
    assert (mixed.groupby("doc_id").copies.sum() == 1).mean() == pytest.approx(
        0.5, abs=0.15
    )


def test_duplicate_pages_are_distributed_across_host_partitions(docs):
    html = F.format_string(
        "<p>%s</p><div>%s</div>", "text", F.lit(prose("legal", 8))
    ).alias("html")
    pages = docs.select(
        F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), html
    )
    rows = _with_copies_spread(extract_main_text(pages, part_bytes=20_000))
    assert sorted(rows.text) == sorted(row.text for row in docs.collect())
