"""Tests for archive extraction and for full and incremental ingest. All archives are synthetic."""

import hashlib
import io
import re
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staplestat.jobs.incremental_ingest import ingest_changes, run_incremental_ingest
from staplestat.jobs.ingest import run_ingest
from staplestat.jobs.layout import OutputLayout
from staplestat.jobs.transform import read_raw, run_transform
from staplestat.operators.contracts import ContractError
from staplestat.plans import ingest, streams
from staplestat.sources import archives, files, tables, zip_csv
from staplestat.sources.failures import RejectedInputError
from tests.awkward_tables import (
    HEADER,
    archive_path,
    export,
    build_registry_and_archives,
)
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    land_archives,
    read_table,
    records,
    stopped_at,
    write_file,
    write_tables,
)


@pytest.fixture
def landing(tmp_path):
    """Write the edge-case archives to a directory whose name needs escaping; return it and the registry path."""
    registry_rows, archive_rows = build_registry_and_archives()
    landing_dir = land_archives(
        tmp_path / "landing #1 é 100%",
        {path: content for path, _, content in archive_rows},
    )
    return landing_dir, write_file(
        tmp_path / "registry.parquet", registry_rows, tables.SOURCE_REGISTRY
    )


def _read_raw_rows(spark, output_dir):
    return records(read_raw(spark, OutputLayout(output_dir).raw).drop("ingested_at"))


def test_scan_reads_fields_verbatim(spark, awkward_dir):
    rows = (
        ingest.scan_zip_csv(spark, awkward_dir)
        .orderBy("source_dataset_id", "source_row")
        .collect()
    )
    assert [row[1:9] for row in rows if row.source_dataset_id == 2] == [
        (
            1,
            "02-01-2021",
            "Birch, Outer",
            "Retail",
            'Rye "No. 1"',
            None,
            "kg",
            'two\r\nlines, "quoted" \\',
        ),
        (2, "02-01-2021", None, "Retail", "Maté", "7.5", " kg ", "null"),
        (3, "2021-01-02", "Alder", "retail", "Onion", "-1", "kg", None),
        (4, "31-02-2021", "Alder", "Retail", "Onion", "30", "kg", None),
        (5, "01-01-2021", "Alder", "Retail", "Onion", "26", "kg", None),
    ]
    assert Counter(row.source_dataset_id for row in rows) == {1: 2, 2: 5, 4: 3, 31: 2}
    assert max(len(row.note or "") for row in rows) == 200_000
    (load_time,) = {row.ingested_at for row in rows}
    assert datetime.fromisoformat(load_time).tzinfo == UTC


def test_scan_matches_pandas_csv_parser(spark, sample_dir):
    contents = {
        row["path"]: row["content"]
        for row in read_table(sample_dir, "landed_archives").to_pylist()
    }
    expected = []
    for source in read_table(sample_dir, "source_registry").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(contents[source["zip_path"]]))
            (member,) = [
                name
                for name in archive.namelist()
                if name.endswith(".csv") and name != "metadata.csv"
            ]
            pdf = pd.read_csv(
                archive.open(member),
                dtype=str,
                keep_default_na=False,
                na_values=zip_csv.MISSING_TOKENS,
            )
        except (KeyError, ValueError, zipfile.BadZipFile):
            continue
        if set(pdf) == set(tables.CSV_COLUMNS):
            digest = hashlib.sha256(contents[source["zip_path"]]).hexdigest()
            source_metadata = {
                "source_dataset_id": source["dataset_id"],
                "source_file_sha256": digest,
                "source_row": pdf.index + 1,
            }
            expected += (
                pdf.astype(object)
                .where(pdf.notna(), None)
                .assign(**source_metadata)
                .to_dict("records")
            )
    assert_same_rows(
        ingest.scan_zip_csv(spark, sample_dir).drop("ingested_at"), expected
    )

    valid_pdf = pd.DataFrame(
        row
        for row in expected
        if None not in (row["state"], row["commodity"], row["unit"])
        and row["market"] in ("Retail", "Wholesale")
        and re.fullmatch(r"\d\d-\d\d-\d{4}", row["date"] or "")
        and re.fullmatch(r"\d+(\.\d+)?", row["price"] or "0")
    )
    manifest = ingest.job_ingest(spark, sample_dir).collect()
    assert Counter({row.dataset_id: row.row_count for row in manifest}) == Counter(
        row["source_dataset_id"] for row in expected
    )
    assert Counter(
        {row.dataset_id: row.row_count - row.rejected_rows for row in manifest}
    ) == Counter(valid_pdf.source_dataset_id)
    totals = valid_pdf.groupby(["commodity", "market"], as_index=False).agg(
        n_rows=("price", "size"),
        n_missing=("price", lambda price: price.isna().sum()),
        n_datasets=("source_dataset_id", "nunique"),
    )
    assert_same_rows(
        streams.stream_archive_ingest(spark, sample_dir), totals.to_dict("records")
    )


_CSV_FIELD_STRATEGY = st.text('a é,"\r\n\\\ufeff\0', max_size=12)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(_CSV_FIELD_STRATEGY, min_size=7, max_size=7)),
    st.sampled_from(["\n", "\r\n", "\n\n"]),
    st.integers(1, 200),
)
def test_csv_fields_round_trip_across_block_boundaries(
    rows, line_terminator, block_bytes
):
    def quote_field(field):
        needs_quotes = field.startswith('"') or set(field) & set(",\r\n")
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    text = line_terminator.join(
        [HEADER, *[",".join(map(quote_field, row)) for row in rows]]
    )
    parsed_rows = [
        list(record.values())
        for block in zip_csv.read_blocks(io.BytesIO(export(text)), block_bytes)
        for record in block.to_pylist()
    ]
    assert parsed_rows == [[field or None for field in row] for row in rows]


def test_large_archive_is_split_across_partitions_and_loaded_atomically(
    spark, tmp_path
):
    text = HEADER + "".join(
        f'\n01-01-2021,Alder,Retail,Onion,{row},kg,"a\nnote"'
        for row in range(1, 400_001)
    )
    contents = {1: export(text), 2: export(text + "\n01-01-2021,Alder")}
    input_dir = write_tables(
        tmp_path,
        source_registry=[(key, "label", archive_path(key)) for key in contents],
        landed_archives=[
            (archive_path(key), datetime.now(UTC), content)
            for key, content in contents.items()
        ],
    )
    scanned_df = ingest.scan_zip_csv(spark, input_dir)
    assert scanned_df.groupBy(
        "source_dataset_id", F.expr("source_row = price")
    ).count().collect() == [(1, True, 400_000)]
    assert scanned_df.select(F.spark_partition_id()).distinct().count() > 1


def test_unreadable_and_missing_archives_report_failure_reason(spark, awkward_dir):
    failures = {
        row.dataset_id: row
        for row in ingest.archive_problems(spark, awkward_dir).collect()
    }
    assert {key: row.status for key, row in failures.items()} == {
        **dict.fromkeys(range(5, 17), "unreadable"),
        30: "missing",
    }
    for dataset_id, expected_text in {
        5: "not a zip",
        8: "CRC",
        9: "0 data CSV",
        10: "2 data CSV",
        11: "UTF-8",
        14: "header",
    }.items():
        assert expected_text in failures[dataset_id].reason


def test_directory_ingest_matches_table_ingest_and_reconciles_counts(
    spark, landing, awkward_dir, tmp_path
):
    layout = OutputLayout(tmp_path / "out")
    run_ingest(spark, *landing, str(tmp_path / "out"))
    manifest_df = run_ingest(
        spark,
        *landing,
        str(tmp_path / "out"),
        ingested_at=datetime(2025, 3, 1, tzinfo=UTC),
    )
    assert_same_rows(manifest_df, ingest.job_ingest(spark, awkward_dir))

    entries = {row.dataset_id: row for row in manifest_df.collect()}
    assert [entries[key][4:] for key in (1, 2, 3, 12, 30)] == [
        (2, 0),
        (5, 2),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    assert (entries[3].status, entries[5].sha256, entries[30].sha256) == (
        "ok",
        hashlib.sha256(b"").hexdigest(),
        None,
    )
    assert [row.ingested_at for row in spark.read.parquet(layout.raw).collect()] == [
        "2025-03-01T00:00:00.000000+00:00"
    ] * 10
    rejected_rows = spark.read.parquet(layout.rejected_records).collect()
    assert {
        row.source_row: [reason.column_name for reason in row.reasons]
        for row in rejected_rows
    } == {
        2: ["state"],
        3: ["date", "price", "market"],
    }
    assert spark.read.parquet(layout.bad_archives).count() == 13


def test_strict_ingest_reports_all_failures_and_writes_nothing(
    spark, landing, tmp_path
):
    with pytest.raises(ContractError) as exc_info:
        run_ingest(spark, *landing, str(tmp_path / "out"), strict=True)
    for expected_text in (
        archive_path(30),
        archive_path(11),
        "state fails not_null",
        "price fails pattern",
    ):
        assert expected_text in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_strict_matching_reports_missing_archives(spark, landing):
    registry_df = spark.read.parquet(landing[1])
    landed_df = archives.read_landing(spark, landing[0])
    with pytest.raises(RejectedInputError, match=archive_path(30)):
        archives.match_sources(registry_df, landed_df, strict=True)
    matches_df = archives.match_sources(
        registry_df.where("dataset_id != 30"), landed_df, strict=True
    )
    assert Counter(row.status for row in matches_df.collect()) == {
        "matched": 17,
        "unregistered": 2,
    }


def test_strict_job_error_report_includes_all_missing_archives(
    spark, landing, tmp_path
):
    paths = {key: archive_path(key) for key in range(1000, 2200)}
    registry_path = write_file(
        tmp_path / "long.parquet",
        [(key, "label", path) for key, path in paths.items()],
        tables.SOURCE_REGISTRY,
    )
    for job in (
        lambda: archives.match_sources(
            spark.read.parquet(registry_path),
            archives.read_landing(spark, landing[0]),
            strict=True,
        ),
        lambda: run_ingest(
            spark, landing[0], registry_path, str(tmp_path / "out"), strict=True
        ),
    ):
        with pytest.raises(RejectedInputError, match="missing 1200 time") as exc_info:
            job()
        assert {
            row.dataset_id: row.path
            for row in spark.read.parquet(exc_info.value.report_path).collect()
        } == paths


def test_list_empty_files_handles_special_characters(spark, tmp_path):
    names = ["a b/c+d.zip", "100%25 #1?.zip", "plain.zip"]
    landing_dir = land_archives(
        tmp_path / "landing + zone",
        {**dict.fromkeys(names, b""), "full %20+.zip": b"x"},
    )
    assert sorted(
        row.path for row in archives.list_empty_files(spark, landing_dir).collect()
    ) == sorted(names)


def test_empty_input_returns_empty_results(spark, empty_dir):
    for query in (
        ingest.scan_zip_csv,
        ingest.job_ingest,
        ingest.job_end_to_end,
        streams.stream_archive_ingest,
    ):
        assert query(spark, empty_dir).collect() == []


def _change_archives(landing_dir):
    """Simulate a delivery with one updated, one corrupted, one repaired and one new archive."""
    valid_zip = export(HEADER + "\n05-01-2021,Alder,Retail,Onion,27,kg,\n")
    land_archives(
        landing_dir,
        {
            archive_path(2): valid_zip,
            archive_path(4): b"broken",
            archive_path(5): valid_zip,
            archive_path(30): valid_zip,
        },
    )


def test_incremental_ingest_loads_only_changed_archives(spark, landing, tmp_path):
    incremental_dir = str(tmp_path / "incremental")
    full_dir = str(tmp_path / "full")
    run_incremental_ingest(spark, *landing, incremental_dir)
    _change_archives(landing[0])
    loaded_archives = run_incremental_ingest(spark, *landing, incremental_dir).collect()
    assert {row.dataset_id: row[2:] for row in loaded_archives} == {
        1: (1, 2),
        2: (2, 1),
        3: (1, 0),
        5: (2, 1),
        30: (2, 1),
        31: (1, 2),
    }

    mtimes_before = get_file_mtimes(incremental_dir)
    assert sorted(
        run_incremental_ingest(spark, *landing, incremental_dir).collect()
    ) == sorted(loaded_archives)
    assert get_file_mtimes(incremental_dir) == mtimes_before

    run_ingest(spark, *landing, full_dir)
    assert_same_rows(
        _read_raw_rows(spark, incremental_dir), _read_raw_rows(spark, full_dir)
    )
    assert_same_rows(
        *[
            run_transform(spark, OutputLayout(root).raw, landing[1], root)
            for root in (incremental_dir, full_dir)
        ]
    )


def test_deregistered_and_replaced_datasets_leave_no_stale_rows(
    spark, landing, tmp_path
):
    incremental_dir = str(tmp_path / "incremental")
    full_dir = str(tmp_path / "full")
    reduced_registry = [
        row for row in build_registry_and_archives()[0] if row[0] not in (1, 8)
    ]
    run_incremental_ingest(spark, *landing, incremental_dir)
    _change_archives(landing[0])
    for registry_path in (
        write_file(
            tmp_path / "shorter.parquet", reduced_registry, tables.SOURCE_REGISTRY
        ),
        landing[1],
    ):
        run_incremental_ingest(spark, landing[0], registry_path, incremental_dir)
        run_ingest(spark, landing[0], registry_path, full_dir)
        for table in ("raw", "rejected_records", "bad_archives", "loaded_archives"):
            output_dfs = (
                spark.read.parquet(getattr(OutputLayout(root), table))
                for root in (incremental_dir, full_dir)
            )
            assert_same_rows(
                *[df.drop("ingested_at", "load_run", "shard") for df in output_dfs]
            )


def test_replacing_dataset_preserves_other_shards(spark, landing, tmp_path):
    output_dir = str(tmp_path / "out")
    registry_df = spark.read.parquet(landing[1])
    ingest_changes(registry_df, archives.read_landing(spark, landing[0]), output_dir)
    files_before = set(Path(output_dir).glob("raw_prices/load_run=1/shard=*/*.parquet"))
    land_archives(landing[0], {archive_path(2): export(HEADER)})
    assert (
        ingest_changes(
            registry_df, archives.read_landing(spark, landing[0]), output_dir
        )
        == 1
    )
    assert (
        len(files_before) > 1 and sum(not path.exists() for path in files_before) == 1
    )
    assert Counter(
        row["source_dataset_id"] for row in _read_raw_rows(spark, output_dir)
    ) == {1: 2, 4: 3, 31: 2}


@pytest.mark.parametrize(
    "stop",
    [
        (tables, "overwrite", "load_history"),
        (files, "write_text", "_COMMITTED"),
        (files, "write_text", "partitions.json"),
        (tables, "read", "_pending"),
        (files, "write_text", "_SUPERSEDED"),
    ],
    ids=lambda stop: stop[2],
)
def test_incremental_ingest_recovers_after_interruption(spark, landing, tmp_path, stop):
    incremental_dir = str(tmp_path / "incremental")
    full_dir = str(tmp_path / "full")
    run_incremental_ingest(spark, *landing, incremental_dir)
    _change_archives(landing[0])
    with stopped_at(*stop):
        run_incremental_ingest(spark, *landing, incremental_dir)
    run_incremental_ingest(spark, *landing, incremental_dir)
    run_ingest(spark, *landing, full_dir)
    assert_same_rows(
        _read_raw_rows(spark, incremental_dir), _read_raw_rows(spark, full_dir)
    )
