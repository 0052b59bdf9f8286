"""Tests for chunked archive reads, materialized deliveries and the source catalog. All archives are synthetic."""

import csv
import hashlib
import io
import re
import tracemalloc
import zipfile
from collections import defaultdict
from datetime import date, datetime
from unittest import mock

import pyarrow as pa
import pytest

from staplestat.jobs.catalog import run_source_catalog
from staplestat.jobs.ingest import run_ingest
from staplestat.jobs.layout import OutputLayout
from staplestat.plans import ingest
from staplestat.plans.inputs import load_registry
from staplestat.session import MAX_WHOLE_FILE_BYTES
from staplestat.sources import archives, delivery, seekable, tables, zip_csv
from staplestat.streaming.archive_ingest import start_archive_ingest
from staplestat.streaming.runtime import await_all, read_landing_stream
from tests.awkward_tables import (
    HEADER,
    archive_path,
    export,
    build_registry_and_archives,
    build_zip,
)
from tests.helpers import (
    assert_same_rows,
    land_archives,
    read_table,
    records,
    settings,
    write_file,
)


@pytest.fixture
def all_large(spark, tmp_path):
    """Yield a landing directory of edge-case archives, all of which exceed the whole-file read limit."""
    with settings(
        spark, {MAX_WHOLE_FILE_BYTES: 0, "spark.sql.sources.binaryFile.maxLength": 1}
    ):
        yield land_archives(
            tmp_path / "landing #1 é 100%+",
            {path: content for path, _, content in build_registry_and_archives()[1]},
        )


def test_chunked_reads_match_whole_file_reads(spark, all_large, awkward_dir, capsys):
    landed_df = archives.read_landing(spark, all_large)
    registry_df = load_registry(spark, awkward_dir)
    assert_same_rows(
        archives.file_digests(landed_df), ingest.file_digests(spark, awkward_dir)
    )
    with delivery.opened(
        archives.get_registered_archives(registry_df, landed_df)
    ) as parsed:
        expected_df = ingest.scan_zip_csv(spark, awkward_dir)
        problems_df = archives.archive_problems(parsed.statuses(registry_df))
        assert_same_rows(
            parsed.records.drop("ingested_at"), expected_df.drop("ingested_at")
        )
        assert_same_rows(problems_df, ingest.archive_problems(spark, awkward_dir))
        for df in (
            parsed.accepted,
            parsed.rejected,
            parsed.manifest(registry_df),
            parsed.metadata,
        ):
            df.explain()
    assert not re.search("Python|Arrow|RLIKE", capsys.readouterr().out)


def test_streaming_ingest_reads_large_archives_in_chunks(
    spark, all_large, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    await_all(
        start_archive_ingest(
            read_landing_stream(spark, all_large),
            load_registry(spark, awkward_dir),
            output_dir,
        )
    )
    assert [
        spark.read.parquet(path).count()
        for path in (
            OutputLayout(output_dir).raw,
            OutputLayout(output_dir).bad_archives,
        )
    ] == [10, 12]


def test_hadoop_only_filesystem_falls_back_to_whole_file_reads(
    spark, awkward_dir, tmp_path
):
    land_archives(
        tmp_path,
        {path: content for path, _, content in build_registry_and_archives()[1]},
    )
    with settings(
        spark,
        {
            "fs.viewfs.mounttable.store.link./in": tmp_path.as_uri(),
            MAX_WHOLE_FILE_BYTES: 0,
        },
    ):
        digests = records(
            archives.file_digests(archives.read_landing(spark, "viewfs://store/in"))
        )
    assert_same_rows(digests, ingest.file_digests(spark, awkward_dir))


def test_task_memory_is_bounded_for_large_archives(tmp_path):
    path = tmp_path / "large.zip"
    lines = f"\n01-01-2021,Alder,Retail,Onion,25,kg,{'x' * 200}".encode() * 5000
    with zipfile.ZipFile(path, "w") as archive, archive.open(
        "prices.csv", "w"
    ) as member:
        member.writelines([HEADER.encode(), *[lines] * 100, b"\none field"])
    tracemalloc.start()
    with seekable.open_file(path.as_uri()) as file:
        batch_stats = [
            (pa.total_allocated_bytes(), batch["value"][0].as_py())
            for batch in delivery._read_archive_rows(1, file)
        ]
    _, python_peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    arrow_bytes, problems = zip(*batch_stats)
    assert (
        python_peak_bytes + max(arrow_bytes) - min(arrow_bytes)
        < path.stat().st_size / 8
    )
    assert "Expected 7 columns" in problems[-1] and not any(problems[:-1])


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path):
    land_archives(tmp_path, {"sound.zip": export(HEADER)})
    with seekable.open_file((tmp_path / "sound.zip").as_uri()) as file:
        file.raw.file = mock.Mock(
            wraps=file.raw.file,
            read_at=mock.Mock(side_effect=OSError("connection reset")),
        )
        with pytest.raises(seekable.StorageError):
            list(zip_csv.read_blocks(file))


def test_reads_minimal_metadata_entry():
    assert list(
        zip_csv.read_metadata(io.BytesIO(build_zip({"metadata.csv": "a,b"})))
    ) == [[["a", "b"]]]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_catalog_uses_first_entry_per_key_from_readable_metadata(
    spark, tmp_path, either_plan
):
    lines = [
        *["02-01-2021,A,Retail,é,,kg,"] * 2,
        "01-02-2021,B,Wholesale,Z,1,kg,",
        "31-02-2021,C,Retail,no such day,1,kg,",
        "01-01-2000,D,retail,rejected,1,kg,",
    ]
    metadata_csv = '\ufefftitle,"Two\r\nlines, ""quoted"" "\r\n\r\npublisher,a,b\nlone\npublisher,NA\npublisher,late\n,é'
    metadata = {
        1: metadata_csv,
        2: "title,\ntitle,late",
        3: b"title,x\nnote,\xff",
        4: 'title,x\nnote,"open',
        5: "title,x",
    }
    contents = {
        dataset_id: build_zip({"metadata.csv": text, "a.csv": HEADER})
        for dataset_id, text in metadata.items()
    }
    duplicate_metadata_zip = io.BytesIO(contents[5])
    with zipfile.ZipFile(duplicate_metadata_zip, "a") as archive:
        archive.writestr("metadata.csv", "title,y")
    contents |= {
        5: duplicate_metadata_zip.getvalue(),
        6: build_zip({"a.csv": "\n".join([HEADER, *lines])}),
        7: export("no,header"),
    }
    landing_dir = land_archives(
        tmp_path / "in",
        {archive_path(dataset_id): content for dataset_id, content in contents.items()},
    )
    registry_rows = [
        (dataset_id, "label", archive_path(dataset_id)) for dataset_id in range(1, 9)
    ]

    catalog = run_source_catalog(
        spark,
        landing_dir,
        write_file(
            tmp_path / "registry.parquet", registry_rows, tables.SOURCE_REGISTRY
        ),
        str(tmp_path),
    ).collect()
    empty_coverage = ([], 0, None, None, 0, 0, 0)
    assert {row.dataset_id: row[2:] for row in catalog} == {
        1: ("NA", 'Two\r\nlines, "quoted" ', *empty_coverage),
        **dict.fromkeys([2, 3, 4, 5], (None, None, *empty_coverage)),
        6: (None, None, ["Z", "é"], 2, date(2021, 1, 2), date(2021, 2, 1), 2, 1, 2),
    }
    assert all(
        row.sha256 == hashlib.sha256(contents[row.dataset_id]).hexdigest()
        for row in catalog
    )
    assert sorted(spark.read.parquet(OutputLayout(tmp_path).source_metadata).collect())[
        1:
    ] == [
        *[(1, 2, "publisher", "NA"), (1, 3, "publisher", "late"), (1, 4, "", "é")],
        *[(2, 1, "title", ""), (2, 2, "title", "late")],
    ]


def test_sample_catalog_matches_ingested_data(spark, sample_dir, tmp_path):
    input_paths = [
        tables.location(sample_dir, name)
        for name in ("landed_archives", "source_registry")
    ]
    run_ingest(spark, *input_paths, str(tmp_path))
    contents = {
        row["path"]: row["content"]
        for row in records(read_table(sample_dir, "landed_archives"))
    }
    rows_by_dataset, expected = defaultdict(list), []
    for row in spark.read.parquet(OutputLayout(tmp_path).raw).collect():
        try:
            rows_by_dataset[row.source_dataset_id].append(
                (datetime.strptime(row.date, "%d-%m-%Y").date(), row)
            )
        except ValueError:
            continue
    for dataset_id, path, digest in spark.read.parquet(
        OutputLayout(tmp_path).loaded_archives
    ).collect():
        archive = zipfile.ZipFile(io.BytesIO(contents[path]))
        metadata_csv = (
            archive.read("metadata.csv").decode("utf-8-sig")
            if "metadata.csv" in archive.namelist()
            else ""
        )
        metadata = dict(
            reversed(
                [
                    fields
                    for fields in csv.reader(io.StringIO(metadata_csv))
                    if len(fields) == 2
                ]
            )
        )
        days, rows = [day for day, _ in rows_by_dataset[dataset_id]], [
            row for _, row in rows_by_dataset[dataset_id]
        ]
        dimension_summary = sorted({row.commodity for row in rows}), len(
            {row.state for row in rows}
        )
        market_counts = [
            sum(row.market == market for row in rows)
            for market in ("Retail", "Wholesale")
        ]
        coverage = (
            *dimension_summary,
            min(days, default=None),
            max(days, default=None),
            *market_counts,
        )
        attribution = metadata.get("publisher") or None, metadata.get("title") or None
        expected.append(
            (
                dataset_id,
                digest,
                *attribution,
                *coverage,
                sum(row.price is None for row in rows),
            )
        )
    assert sorted(ingest.job_source_catalog(spark, sample_dir).collect()) == sorted(
        expected
    )
