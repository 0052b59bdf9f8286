"""Tests for the scan and shuffle volume of deduplication and the transform job under large-input plans."""

import pytest
from pyspark.sql import functions as F

from staplestat.operators import bloom, cleaning, routing
from staplestat.operators.contracts import Rule
from staplestat.operators.dictionary import Dictionary
from staplestat.plans import cleaning as queries
from staplestat.plans.inputs import load_raw_and_registry
from staplestat.session import MAX_SYNOPSIS_BYTES
from staplestat.sources import tables
from tests.helpers import NO_BROADCASTS, assert_same_rows, metered, read_table, settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and scan repartitioning, since neither applies to large inputs."""
    monkeypatch.setattr(tables, "spread", lambda scan, *row_key: scan)
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.mark.parametrize(
    ("limit", "most_mistakes"),
    [(1 << 20, 0.003), (8200, 0.13)],
    ids=["roomy", "at capacity"],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, limit, most_mistakes
):
    df = spark.range(55_000).withColumn("hashed", F.xxhash64("id"))
    with settings(spark, {MAX_SYNOPSIS_BYTES: limit}):
        assert bloom.max_filter_keys(spark) >= 5000
        bloom_filter = bloom.BloomFilter.of(df.filter("id < 5000"), "hashed", 5000)
    matched_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in bloom_filter.split(df, "hashed")
    )
    assert (
        matched_ids >= set(range(5000))
        and unmatched_ids == set(range(55_000)) - matched_ids
    )
    assert (
        len(matched_ids) - 5000 < most_mistakes * 50_000
        and 64 * bloom_filter.blocks.count() <= limit
    )


@pytest.mark.parametrize(
    ("limit", "passes", "most_moved"),
    [(1 << 20, 1, 0.11), (1700, 1, 0.25), (300, 1, 1), (0, 0, 1)],
    ids=[
        "filter",
        "filter with many mistakes",
        "too many repeats",
        "no room for a filter",
    ],
)
def test_deduplicate_shuffles_rows_at_most_once_for_any_filter_size(
    spark, no_broadcasts, limit, passes, most_moved
):
    """The only shuffle overhead beyond the rows themselves is at most one pass over their hashes."""
    df = spark.range(20_000, numPartitions=4).withColumn(
        "key", (F.col("id") % 19_000).cast("string")
    )
    with settings(spark, {MAX_SYNOPSIS_BYTES: limit}), metered(spark) as metrics:
        deduplicated_rows = cleaning.deduplicate(df, ["key"], ["id"]).collect()
    assert sorted(deduplicated_rows) == [
        (i, str(i), int(i < 1000)) for i in range(19_000)
    ]
    assert metrics["rows_shuffled"] <= (passes + most_moved) * 20_000


def test_sparse_join_avoids_shuffling_unmatched_rows(spark, no_broadcasts):
    df = spark.range(20_000, numPartitions=4).withColumn(
        "key", F.nullif(F.col("id") % 5000, F.lit(7))
    )
    summary_df = tables.from_rows(
        spark, [(key, 4) for key in (None, *range(100, 200))], "key int, size long"
    )
    with metered(spark) as metrics:
        joined_rows = bloom.attach_sparse(
            df, summary_df, ["key"], "size", "id"
        ).collect()
    assert (
        sorted(row.id for row in joined_rows) == list(range(20_000))
        and metrics["rows_shuffled"] < 1000
    )
    assert all(
        row.size == (4 if row.key in (None, *range(100, 200)) else None)
        for row in joined_rows
    )


def test_dictionary_encoding_round_trips_and_is_skipped_when_too_large(spark):
    rows = [
        (1, "a", None),
        (2, None, "a"),
        (3, None, None),
        (4, "", ""),
        (5, "a", None),
    ]
    df = tables.from_rows(spark, rows, "id int, unit string, digest string")
    dictionary = Dictionary.of(df, ["unit", "digest"])
    encoded_df = dictionary.encode(df)
    assert [dtype for _, dtype in encoded_df.dtypes] == [
        "int",
        "bigint",
    ] and dictionary.entries.count() == 4
    assert_same_rows(dictionary.decode(encoded_df.repartition(3)), df)
    with settings(spark, {MAX_SYNOPSIS_BYTES: 100}):
        assert Dictionary.of(df, ["unit", "digest"]).encode(df) is df


def test_encoding_provenance_reduces_long_table_shuffle_bytes(
    spark, no_broadcasts, monkeypatch
):
    """Synthetic rows from 500 datasets are interleaved to mimic a table with many more partitions."""
    raw_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS row_id",
        "date_format(date_add(DATE '2020-01-01', int(id % 29000 div 20)), 'dd-MM-yyyy') AS date",
        *[
            "string(id % 20) AS state",
            "'Retail' AS market",
            "'Onion' AS commodity",
            "string(id % 97) AS price",
        ],
        *["'kg' AS unit", "'' AS note", "id % 500 AS source_dataset_id"],
        *[
            "sha2(string(id % 500), 256) AS source_file_sha256",
            "string(timestamp_seconds(id % 500)) AS ingested_at",
        ],
    )

    def clean_and_measure_shuffle():
        with metered(spark) as metrics:
            table = cleaning.clean_long(
                raw_df, spark.range(500).toDF("dataset_id")
            ).toArrow()
        return (
            table.sort_by([("date", "ascending"), ("state", "ascending")]).to_pydict(),
            metrics["bytes_shuffled"],
        )

    encoded_result, encoded_bytes = clean_and_measure_shuffle()
    monkeypatch.setattr(Dictionary, "of", lambda df, columns: Dictionary(columns))
    plain_result, plain_bytes = clean_and_measure_shuffle()
    assert (
        encoded_result == plain_result
        and len(encoded_result["date"]) == 29_000
        and encoded_bytes < plain_bytes / 2
    )


def test_transform_shuffles_rows_once_and_scans_fewer_than_seven_times(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tables, "spread", lambda scan, *row_key: scan)
    with metered(spark) as metrics:
        queries.job_transform(spark, sample_dir)
    n_raw = len(read_table(sample_dir, "raw_prices"))
    assert metrics["rows_read"] < 7 * n_raw and metrics["rows_shuffled"] < 1.5 * n_raw


def test_rules_are_evaluated_once_per_raw_row(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_df, registry_df = load_raw_and_registry(spark, awkward_dir)
    call_count = spark.sparkContext.accumulator(0)
    is_odd = F.udf(lambda row_id: call_count.add(1) or row_id % 2 == 1, "boolean")
    contract = cleaning.cleaning_contract(raw_df, registry_df).plus(
        Rule("row_id", "odd", is_odd("row_id"))
    )
    monkeypatch.setattr(
        cleaning, "cleaning_contract", lambda raw_df, registry_df: contract
    )

    routed = routing.route_raw_rows(
        raw_df.union(raw_df), registry_df, str(tmp_path / "routed")
    )
    n_rejected, n_clean, _ = (
        len(df.collect()) for df in (routed.rejected, routed.long(), routed.wide())
    )
    assert (
        call_count.value
        == 2 * raw_df.count()
        == n_rejected + n_clean + routed.dropped_rows["duplicates"]
    )
    assert n_rejected == routed.dropped_rows["invalid"]
    assert (
        routed.rule_failures["row_id.odd"]
        == 2 * raw_df.filter("row_id % 2 = 0").count()
    )


def test_deduplication_orders_by_dataset_then_position_for_extreme_ids(spark, tmp_path):
    sort_keys = [
        (-(2**63), 2**63 - 1),
        (-(2**63) + 1, 1),
        (0, 2),
        (0, 10),
        (0, None),
        (2**63 - 1, 1),
    ]
    rows = [
        (
            position,
            f"0{day + 1}-01-2021",
            "A",
            "Retail",
            "p",
            str(rank),
            "kg",
            None,
            dataset_id,
            "ab" * 32,
            "then",
        )
        for day in range(len(sort_keys))
        for rank, (dataset_id, position) in enumerate(sort_keys[day:], day)
    ]
    raw_df = tables.from_rows(spark, rows[::-1], tables.INGESTED_PRICES)
    registry_df = raw_df.select(
        F.col("source_dataset_id").alias("dataset_id")
    ).distinct()
    for deduplicated_df in (
        cleaning.deduplicate_valid_prices(raw_df, registry_df),
        routing.route_raw_rows(raw_df, registry_df, f"{tmp_path}/days").long(),
    ):
        assert [row.price for row in sorted(deduplicated_df.collect())] == list(
            range(len(sort_keys))
        )
