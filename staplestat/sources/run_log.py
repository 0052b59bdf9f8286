"""Read and write the run log: JSON Lines lineage events with each job's input and output datasets and their schemas."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staplestat.functions.text import full_match
from staplestat.operators.ranking import with_row_number
from staplestat.sources import files, tables

NAMESPACE = "staplestat"
START = "START"
COMPLETE = "COMPLETE"
FAIL = "FAIL"

_DATASETS_SCHEMA = (
    "array<struct<namespace: string, name: string, "
    "facets: struct<schema: struct<fields: array<struct<name: string, type: string>>>>>>"
)
EVENT_SCHEMA = (
    "struct<eventType: string, eventTime: string, producer: string, run: struct<runId: string>, "
    f"job: struct<namespace: string, name: string>, inputs: {_DATASETS_SCHEMA}, outputs: {_DATASETS_SCHEMA}>"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for an ISO 8601 timestamp and its optional UTC offset.
_LOCAL_TIME_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
)
_UTC_OFFSET_PATTERN = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the log into `line_no` and `line` columns.

    `location` is a JSON Lines file, a folder of such files ordered by name, or a table of numbered
    lines whose name ends in '.parquet'. Large files are split across tasks as usual.
    """
    if files.is_parquet(location):
        return tables.read(spark, location, tables.LOG_LINES)
    # `serial` is not consecutive, but it increases monotonically within each file block.
    lines_df = spark.read.text(location).select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
    )
    return with_row_number(
        lines_df, ["file_path", "file_block_start", "serial"], "line_no"
    ).select("line_no", "line")


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset so that the session time zone has no effect."""
    with_offset = F.when(
        full_match(text, _LOCAL_TIME_PATTERN + _UTC_OFFSET_PATTERN), text
    )
    return with_offset.when(
        full_match(text, _LOCAL_TIME_PATTERN), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a typed row. Also supports streaming DataFrames.

    `is_event` is true if the line is one complete JSON object with an event type and a job name. For any other
    line, such as one truncated by a crash, all event fields are null. Missing arrays in an event default to empty.
    """
    # Spark would partially parse a malformed object and ignore trailing text after a valid one. To detect both, parse
    # the line as the first of two array elements and require the second, a sentinel no line can forge, to parse too.
    sentinel = F.xxhash64("line").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(',{"producer":"'), sentinel, F.lit('"}]')
    )
    # Passing the result through a generator (explode) keeps downstream filters from parsing the JSON again.
    objects = F.explode(
        F.array(
            F.from_json(wrapped_json, f"array<{EVENT_SCHEMA}>", _STRICT_JSON_OPTIONS)
        )
    )
    parsed = df.filter(F.col("line").rlike(r"(?U)\S")).select(
        "line_no", sentinel.alias("seal"), objects.alias("objects")
    )
    event = F.get("objects", 0)
    is_well_formed = F.get("objects", 1)["producer"] == F.col("seal")
    is_event = (
        is_well_formed
        & event["eventType"].isNotNull()
        & event["job"]["name"].isNotNull()
    )
    events_df = parsed.select("line_no", F.when(is_event, event).alias("event"))
    dataset_columns = [
        F.when(
            F.isnotnull("event"),
            F.coalesce(f"event.{name}", F.array().cast(_DATASETS_SCHEMA)),
        ).alias(name)
        for name in ("inputs", "outputs")
    ]
    return events_df.select(
        "line_no",
        F.isnotnull("event").alias("is_event"),
        F.col("event.eventType").alias("event_type"),
        _parse_timestamp(F.col("event.eventTime")).alias("event_time"),
        F.col("event.run.runId").alias("run_id"),
        F.col("event.job.name").alias("job_name"),
        *dataset_columns,
    )


def events(lines_df: DataFrame) -> DataFrame:
    """Return the parsed log events, skipping blank and malformed lines."""
    return parse_lines(lines_df).filter("is_event").drop("is_event")


def _serialize_datasets(datasets: Mapping[str, str]) -> list[dict]:
    def serialize_fields(schema: str) -> list[dict]:
        return [
            {"name": field.name, "type": field.dataType.simpleString()}
            for field in StructType.fromDDL(schema)
        ]

    return [
        {
            "namespace": NAMESPACE,
            "name": name,
            "facets": {"schema": {"fields": serialize_fields(schema)}},
        }
        for name, schema in datasets.items()
    ]


@contextmanager
def logged_run(
    spark: SparkSession,
    log_folder: str,
    job: str,
    inputs: Mapping[str, str],
    outputs: Mapping[str, str],
) -> Iterator[None]:
    """Log a START event on entry and a COMPLETE or FAIL event on exit.

    `inputs` and `outputs` map dataset names to their schemas. Object stores cannot append to a file, so each
    event is a one-line file whose name is prefixed with its write timestamp.
    """
    run_id = str(uuid.uuid4())
    event = {
        "eventTime": datetime.now(UTC).isoformat(timespec="microseconds"),
        "producer": NAMESPACE,
        "run": {"runId": run_id},
        "job": {"namespace": NAMESPACE, "name": job},
        "inputs": _serialize_datasets(inputs),
        "outputs": _serialize_datasets(outputs),
    }

    def write_event(event_type: str) -> None:
        filename = (
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{run_id}-{event_type.lower()}.jsonl"
        )
        files.write_text(
            spark,
            files.join(log_folder, filename),
            json.dumps({"eventType": event_type, **event}) + "\n",
        )

    write_event(START)
    try:
        yield
    except Exception:
        write_event(FAIL)
        raise
    write_event(COMPLETE)
