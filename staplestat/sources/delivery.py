"""Unpack a set of archives into a Parquet staging table, so that downstream reads need no Python workers.

A task streams each archive through a zip reader and a CSV parser, buffering only a few blocks or its longest record.
Records are validated as they are written. The table is partitioned into accepted records, rejected records, metadata
entries and one outcome row per archive. The outcome is known only once the archive has been read. If the read fails,
any records already written remain in the staged files but are filtered out on read.

Zip decompression is sequential. After the first few megabytes of an archive, the task therefore just emits serialized
blocks, and the slower per-record processing is distributed across many tasks.
"""

import hashlib
import io
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staplestat.operators.contracts import VIOLATIONS_COLUMN, record_contract
from staplestat.operators.joins import materialize_lookup
from staplestat.session import get_target_parallelism
from staplestat.sources import files, seekable, tables
from staplestat.sources.archives import MISSING_ARCHIVE_REASON
from staplestat.sources.scratch import stage_partitioned, temporary_folder
from staplestat.sources.zip_csv import (
    UnreadableArchiveError,
    read_blocks,
    read_metadata,
)

_OWN_BLOCKS = 8

# Row kinds in the staging table. Validation relabels each record as accepted or rejected.
_RECORD = "record"
_ACCEPTED = "accepted"
_REJECTED = "rejected"
_ENTRY = "entry"
_OUTCOME = "outcome"
_BLOCK = "block"

# Outcome rows store the record count in `source_row` and the error message, if any, in `value`.
_ROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("source_dataset_id", "source_row"), pa.int64()),
        **dict.fromkeys(
            ("source_file_sha256", *tables.CSV_COLUMNS, "name", "value", "kind"),
            pa.string(),
        ),
        "block": pa.binary(),
    }
)


def _build_rows(n_rows: int, constants: dict[str, Any], **columns: Any) -> pa.Table:
    """Build staging rows from the `columns` arrays and repeated `constants`, leaving all other columns null."""
    arrays = {
        field.name: pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)
        for field in _ROW_SCHEMA
    }
    return pa.table(arrays | columns, _ROW_SCHEMA)


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _read_archive_rows(dataset_id: int, file: BinaryIO) -> Iterator[pa.Table]:
    lineage = {
        "source_dataset_id": dataset_id,
        "source_file_sha256": hashlib.file_digest(file, "sha256").hexdigest(),
    }
    n_records, n_entries, error_message = 0, 0, None
    try:
        for block_index, block in enumerate(read_blocks(file)):
            columns = dict(
                zip(block.column_names, block.columns),
                source_row=n_records + 1 + np.arange(len(block)),
            )
            rows = _build_rows(len(block), {**lineage, "kind": _RECORD}, **columns)
            if block_index >= _OWN_BLOCKS:
                rows = _build_rows(
                    1,
                    {
                        **lineage,
                        "kind": _BLOCK,
                        "source_row": n_records,
                        "block": _compress(rows),
                    },
                )
            yield rows
            n_records += len(block)
    except UnreadableArchiveError as error:
        error_message = str(error)
    for entries in () if error_message else filter(None, read_metadata(file)):
        (names, values), positions = zip(*entries), n_entries + 1 + np.arange(
            len(entries)
        )
        yield _build_rows(
            len(entries),
            {**lineage, "kind": _ENTRY},
            source_row=positions,
            name=names,
            value=values,
        )
        n_entries += len(entries)
    yield _build_rows(
        1,
        {**lineage, "kind": _OUTCOME, "source_row": n_records, "value": error_message},
    )


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for dataset_id, content, location in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        with (
            io.BytesIO(content.as_py())
            if content.is_valid
            else seekable.open_file(location.as_py())
        ) as file:
            for rows in _read_archive_rows(dataset_id.as_py(), file):
                yield from rows.to_batches()


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        rows
        for batch in batches
        for block in batch["block"]
        for rows in pa.ipc.open_stream(block.as_buffer())
    )


def _validate_and_store(df: DataFrame, folder: str) -> tuple[DataFrame, dict[str, int]]:
    kind = F.col("kind")
    status = F.when(F.col(VIOLATIONS_COLUMN) == "", _ACCEPTED).otherwise(_REJECTED)
    checked = (
        record_contract()
        .judged(df)
        .withColumn("kind", F.when(kind == _RECORD, status).otherwise(kind))
    )
    is_partial = (kind == _OUTCOME) & F.isnotnull("value") & (F.col("source_row") > 0)
    return stage_partitioned(
        checked,
        folder,
        "kind",
        n_blocks=F.count_if(kind == _BLOCK),
        n_void=F.count_if(is_partial),
    )


@dataclass(frozen=True)
class Delivery:
    """The contents of a set of archives, as staged by `unpack`."""

    stored: DataFrame

    @property
    def records(self) -> DataFrame:
        """All data records from readable archives, valid or not, with their lineage columns."""
        return self._of_kind(_ACCEPTED, _REJECTED).select(
            *tables.column_names(tables.INGESTED_PRICES)
        )

    @property
    def accepted(self) -> DataFrame:
        return self._of_kind(_ACCEPTED).select(
            *tables.column_names(tables.INGESTED_PRICES)
        )

    @property
    def rejected(self) -> DataFrame:
        """The records that violate the data contract, with their rejection reasons."""
        rejected_df = self._of_kind(_REJECTED).select(
            *tables.column_names(tables.INGESTED_PRICES), VIOLATIONS_COLUMN
        )
        return record_contract().explained(rejected_df)

    @property
    def metadata(self) -> DataFrame:
        """All metadata entries from readable archives: `dataset_id`, 1-based `position`, `name` and `value`."""
        entries = self._of_kind(_ENTRY).select(
            "source_dataset_id", "source_row", "name", "value"
        )
        return entries.toDF("dataset_id", "position", "name", "value")

    def statuses(self, registry: DataFrame) -> DataFrame:
        """Label each registered dataset as 'ok' with its `row_count`, or as 'missing' or 'unreadable' with a reason."""
        raw_outcomes = self._of_kind(_OUTCOME).select(
            "source_dataset_id", "source_file_sha256", "value", "source_row"
        )
        outcomes = raw_outcomes.toDF("dataset_id", "sha256", "reason", "row_count")
        is_missing = F.isnull("sha256")
        has_no_error = F.isnull("reason")
        return (
            registry.withColumnRenamed("zip_path", "path")
            .join(outcomes, "dataset_id", "left")
            .withColumns(
                {
                    "status": F.when(is_missing, "missing")
                    .when(has_no_error, "ok")
                    .otherwise("unreadable"),
                    "reason": F.when(is_missing, MISSING_ARCHIVE_REASON).otherwise(
                        F.col("reason")
                    ),
                    "row_count": F.when(
                        has_no_error & ~is_missing, F.col("row_count")
                    ).otherwise(0),
                }
            )
        )

    def manifest(self, registry: DataFrame) -> DataFrame:
        """Return `statuses` with a `rejected_rows` count for each dataset."""
        rejected_by_dataset = self.rejected.groupBy(
            F.col("source_dataset_id").alias("dataset_id")
        )
        rejected_counts = rejected_by_dataset.agg(F.count("*").alias("rejected_rows"))
        return (
            self.statuses(registry)
            .join(rejected_counts, "dataset_id", "left")
            .fillna({"rejected_rows": 0})
        )

    def _of_kind(self, *kinds: str) -> DataFrame:
        return self.stored.where(F.col("kind").isin(*kinds))


def unpack(
    registered: DataFrame, folder: str, ingested_at: datetime | None = None
) -> Delivery:
    """Read, hash and validate the archives from `get_registered_archives` once, staging them in the new `folder`."""
    raw_df = registered.select("dataset_id", "content", "location").mapInArrow(
        _unzip, from_arrow_schema(_ROW_SCHEMA)
    )
    staged_df, counts = _validate_and_store(raw_df, files.join(folder, "first_blocks"))
    if counts["n_blocks"]:
        n_tasks = min(
            counts["n_blocks"], get_target_parallelism(registered.sparkSession)
        )
        blocks_df = staged_df.where(F.col("kind") == _BLOCK).repartition(
            n_tasks, "source_dataset_id", "source_row"
        )
        deferred_df = blocks_df.select("block").mapInArrow(_decompress, raw_df.schema)
        staged_df = staged_df.union(
            _validate_and_store(deferred_df, files.join(folder, "later_blocks"))[0]
        )
    if counts["n_void"]:
        is_outcome = F.col("kind") == _OUTCOME
        failed_df = materialize_lookup(
            staged_df.where(is_outcome & F.isnotnull("value")).select(
                F.col("source_dataset_id").alias("void")
            )
        )
        staged_df = staged_df.join(
            failed_df,
            [F.col("source_dataset_id") == F.col("void"), ~is_outcome],
            "left_anti",
        )
    load_time = (
        (ingested_at or datetime.now(UTC))
        .astimezone(UTC)
        .isoformat(timespec="microseconds")
    )
    return Delivery(staged_df.withColumn("ingested_at", F.lit(load_time)))


@contextmanager
def opened(
    registered: DataFrame, ingested_at: datetime | None = None
) -> Iterator[Delivery]:
    """Run `unpack` in a temporary folder, so that all outputs written within the context use the same snapshot."""
    with temporary_folder(registered.sparkSession, "delivery") as folder:
        yield unpack(registered, folder, ingested_at)
