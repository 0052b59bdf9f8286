"""Helpers for reading streams and starting streaming queries.

Reports can arrive years late and must still be processed, so no stream uses a watermark. Checkpoints are stored
next to each query's output table and all writes are idempotent, so a restart neither loses nor duplicates rows.

A query with an `interval`, such as '1 minute', uses a processing-time trigger. Without one, it processes all
available input and then stops.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from staplestat.session import SHUFFLE_PARTITIONS, is_local
from staplestat.sources import archives, files, tables

_CORES_PER_BUCKET = 4

# State is never evicted, so it must be stored on disk rather than on the heap. Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    # By default, Spark ignores files whose modification time is over a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single Parquet file, as a stream."""
    if not files.is_folder(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent_dir, filename = files.qualify_path(spark, path).rsplit("/", 1)
        path = files.join(parent_dir, f"{{{filename}}}")
    return (
        _build_stream_reader(spark, schema, files_per_batch)
        .parquet(path)
        .select(*tables.column_names(schema))
    )


def read_landing_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing directory or a Parquet table of binary files as a stream. Files must be added atomically."""
    if files.is_parquet(path):
        return read_table_stream(spark, path, tables.LANDED_ARCHIVES, files_per_batch)
    reader = _build_stream_reader(
        spark, archives.BINARY_FILE_SCHEMA, files_per_batch
    ).option("recursiveFileLookup", True)
    landed_df = archives.normalize_binary_files(
        reader.format("binaryFile").load(path), path
    )
    return landed_df.withMetadata("path", {"folder": str(path)})


def get_source_folder(landed_df: DataFrame) -> str | None:
    """Return the landing directory read by `read_landing_stream`, if any. Its stream omits zero-byte files."""
    return landed_df.schema["path"].metadata.get("folder")


def deduplicate_stream(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate a stream on the integer `key_column`, keeping the first row per key.

    Spark's streaming deduplication shuffles every duplicate, so a frequently resent row would overload one
    task. Deduplicating within each Arrow batch first avoids this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_column]
    )


def default_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new month-partitioned table, assuming monthly volume scales with cluster size."""
    return max(1, spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET)


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_path: str,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to `write_batch`, which must be idempotent."""
    return _start(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(write_batch),
        table_path,
        interval,
    )


def start_parquet_append(
    df: DataFrame, table_path: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", table_path)
    return _start(df.sparkSession, writer, table_path, interval)


def _start(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option("checkpointLocation", f"{table_path}.progress")
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    overrides = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if key not in original_conf
    }
    # Each shuffle partition gets a state store, and unlike in batch jobs Spark never coalesces small partitions.
    # In local mode, there is no benefit to having more state stores than cores.
    if (
        is_local(sc.master)
        and int(spark.conf.get(SHUFFLE_PARTITIONS)) > sc.defaultParallelism
    ):
        overrides[SHUFFLE_PARTITIONS] = str(sc.defaultParallelism)
    # A query copies the session config on start, so the original values can be restored immediately afterwards.
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in overrides:
            spark.conf.unset(key)
            if key in original_conf:
                spark.conf.set(key, original_conf[key])


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
