"""Test helpers for writing small tables and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staplestat.session import MAX_BROADCAST_BYTES
from staplestat.sources.tables import STANDARD_TABLES

NO_BROADCASTS = {MAX_BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def write_file(path, rows, schema):
    """Write row tuples to a single Parquet file."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)
    return str(path)


def write_tables(folder, **rows_by_table):
    """Write each standard table as a directory of two part files, so that partial results must be merged."""
    for name, rows in rows_by_table.items():
        for part in range(2):
            write_file(
                Path(folder, f"{name}.parquet", f"part-{part}.parquet"),
                rows[part::2],
                STANDARD_TABLES[name],
            )
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql(data_dir, query):
    """Run a DuckDB query against the standard tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(query))


def records(result):
    """Convert a Spark DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    result = result.toArrow() if hasattr(result, "toArrow") else result
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def _sort_key(row):
    """Build a sort key with non-float columns first, so that rounding errors cannot misalign the compared rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        "" if value is None or isinstance(value, float) else str(value)
        for value in values
    ]
    return exact_values, [
        (value is None, value if isinstance(value, float) else 0.0) for value in values
    ]


def _values_match(left, right, rel, absolute):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=rel, abs_tol=absolute)
    return left == right


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-12):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(records(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], rel, absolute)
        ]
        assert not mismatched_cols, f"{mismatched_cols}: {actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def metered(spark):
    """Yield a counter of `rows_read`, `rows_shuffled` and `bytes_shuffled`, populated from the event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as folder:
        log_uri = jvm.java.net.URI(Path(folder).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_bytes().splitlines())
        for task_metrics in filter(
            None, (event.get("Task Metrics") for event in events)
        ):
            totals["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            totals["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(module, function, path_part):
    """Patch `function` to raise when its path contains `path_part`, and assert that the block fails with that error."""
    original = getattr(module, function)

    def crash_on_match(first_arg, path, *args, **kwargs):
        if path_part in path:
            raise SimulatedCrash(f"stopped at {path_part}")
        return original(first_arg, path, *args, **kwargs)

    with mock.patch.object(module, function, crash_on_match), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def land_archives(folder, archives):
    """Write archives, keyed by relative path, to a landing directory."""
    for path, content in archives.items():
        Path(folder, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, path).write_bytes(content)
    return str(folder)


def get_file_mtimes(folder):
    """Return the modification time of every file under `folder`, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
