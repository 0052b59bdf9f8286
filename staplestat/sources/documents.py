"""Read and write reports as a single nested JSON document.

A document is a nested dict in which each DataFrame is serialized as an array of records. Some arrays grow with the
number of commodities, so executors write them and their bytes are streamed into the document rather than held in
memory. A sidecar index stores the byte range of each array, so that large arrays can be read back in parallel.
"""

import datetime
import json
import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.session import (
    MAX_WHOLE_FILE_BYTES,
    run_concurrently,
    get_size_limit,
    get_target_parallelism,
)
from staplestat.sources import files, seekable
from staplestat.sources.scratch import temporary_folder


def record(summary_df: DataFrame) -> dict[str, Any]:
    """Convert a single-row summary to a dict for use as a document section."""
    return summary_df.first().asDict(recursive=True)


def _to_json_value(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return [_to_json_value(item) for item in value]
    if isinstance(value, datetime.date):
        return value.isoformat()
    return None if isinstance(value, float) and not math.isfinite(value) else value


class _RecordsPlaceholder(NamedTuple):
    section: str
    table: DataFrame


def _iter_json_fragments(value: Any, *keys: str) -> Iterator[str | _RecordsPlaceholder]:
    """Yield a document's JSON fragments in order, with a placeholder for each DataFrame's records."""
    indent = "  " * len(keys)
    if isinstance(value, DataFrame):
        yield from ("[\n ", _RecordsPlaceholder(".".join(keys), value), f"{indent}]")
    elif isinstance(value, Mapping):
        yield "{"
        for i, (key, child) in enumerate(value.items()):
            yield f"{',' if i else ''}\n{indent}  {json.dumps(key, ensure_ascii=False)}: "
            yield from _iter_json_fragments(child, *keys, key)
        yield f"\n{indent}}}"
    else:
        yield json.dumps(_to_json_value(value), ensure_ascii=False)


def _write_records(table: DataFrame, folder: str) -> None:
    """Write each row as one comma-prefixed JSON line, preserving row order."""
    finite = {
        name: F.when(F.abs(name) < math.inf, F.col(name))
        for name, dtype in table.dtypes
        if dtype == "double"
    }
    json_line = F.concat(
        F.lit(","), F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )
    table.withColumns(finite).select(json_line).write.text(folder, compression="none")


def write_document(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write `document` as one UTF-8 JSON file. Dates become ISO strings and non-finite numbers become null."""
    fragments = [*_iter_json_fragments(document), "\n"]
    with temporary_folder(spark, "records") as temp_folder:
        arrays = {
            i: fragment
            for i, fragment in enumerate(fragments)
            if isinstance(fragment, _RecordsPlaceholder)
        }
        folders = {i: files.join(temp_folder, str(i)) for i in arrays}
        offsets = {}
        run_concurrently(
            spark,
            *[partial(_write_records, arrays[i].table, folders[i]) for i in arrays],
        )
        files.write_text(spark, _get_index_path(path), "")
        with files.created(spark, path) as stream:
            for i, fragment in enumerate(fragments):
                if i in arrays:
                    start = stream.getPos()
                    files.copy_parts(spark, folders[i], stream, skip=len(","))
                    offsets[fragment.section] = start, stream.getPos()
                else:
                    stream.write(fragment.encode("utf-8"))
    files.write_text(
        spark,
        _get_index_path(path),
        json.dumps([files.get_size_and_mtime(spark, path), offsets]) + "\n",
    )


def _get_index_path(path: str) -> str:
    return f"{path}.index"


def _get_section_byte_range(spark: SparkSession, path: str, section: str) -> range:
    """Return the byte range of an array, or an empty range if the index is missing, truncated or stale."""
    index_json = files.read_text(spark, _get_index_path(path))
    version, spans = json.loads(index_json) if index_json.endswith("\n") else (None, {})
    return (
        range(*spans[section])
        if section in spans and version == files.get_size_and_mtime(spark, path)
        else range(0)
    )


def _read_lines_in_range(
    spark: SparkSession, path: str, byte_range: range, split_bytes: int
) -> DataFrame:
    """Read a byte range of a file into a `line` column, in splits. Each line belongs to the split it starts in."""
    location = files.qualify_path(spark, path)
    offsets = byte_range[::split_bytes]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with seekable.open_file(location) as file:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                file.seek(start - 1)
                file.readline(1 if start == byte_range.start else -1)
                if (
                    remaining_bytes := min(start + split_bytes, byte_range.stop)
                    - file.tell()
                ) > 0:
                    lines = (
                        file.read(remaining_bytes - 1) + file.readline()
                    ).splitlines()
                    yield pa.record_batch(
                        {
                            "line": pa.array(
                                [line.lstrip(b",") for line in lines], pa.string()
                            )
                        }
                    )

    splits_df = spark.range(
        offsets.start,
        offsets.stop,
        offsets.step,
        min(len(offsets), get_target_parallelism(spark)),
    )
    return splits_df.mapInArrow(read_splits, "line string")


def read_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the document as a single row. `schema` only needs to include the sections to read."""
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def read_records(
    spark: SparkSession, path: str, section: str, record_schema: str
) -> DataFrame:
    """Read the array of records at `section`, such as 'confounder_model.state_effects', as a DataFrame.

    A small document is parsed by a single task. For a large one, only the array's byte range is read, in parallel.
    """
    byte_range = _get_section_byte_range(spark, path, section)
    max_bytes = get_size_limit(spark, MAX_WHOLE_FILE_BYTES)
    if (
        byte_range
        and files.get_size_and_mtime(spark, path)[0] > max_bytes
        and seekable.is_reachable(spark, path)
    ):
        parsed = F.from_json("line", record_schema, {"mode": "FAILFAST"}).alias(
            "record"
        )
        return (
            _read_lines_in_range(spark, path, byte_range, max(max_bytes, 1))
            .select(parsed)
            .select("record.*")
        )
    root_key, *nested_keys = section.split(".")
    nested_type = f"array<struct<{record_schema}>>"
    for key in reversed(nested_keys):
        nested_type = f"struct<{key}: {nested_type}>"
    return read_document(spark, path, f"{root_key} {nested_type}").select(
        F.inline(section)
    )
